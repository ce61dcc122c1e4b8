"""Global ordering without a single-partition window: row numbers, ranks,
previews, seeded samples and first-of-order picks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigia.session import Workspace


def _order_cols(order: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def number_rows(df: DataFrame, order: Sequence[str | Column], name: str = "position",
                start: int = 1, partitions: int | None = None) -> DataFrame:
    """Adds a global row number in ``order`` (1-based by default).

    The rows are range-partitioned on the order, numbered inside each range,
    and shifted by the row counts of all earlier ranges.  Only one row per
    range reaches the offset window, so no task ever holds the whole table.
    The range of each row is written to the shared checkpoint folder before
    both passes read it: range bounds come from a sample, and a second
    evaluation of the partitioning could draw other bounds.
    Rows that tie on the whole order get an arbitrary but gap-free number;
    give a total order for a repeatable result.
    """
    order = _order_cols(order)
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).withColumn("_range", F.spark_partition_id())
    ranged = Workspace(df.sparkSession).checkpoint(ranged)
    local = ranged.withColumn("_local", F.row_number().over(Window.partitionBy("_range").orderBy(*order)))
    sizes = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_range", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    out = local.join(F.broadcast(offsets), "_range")
    return out.withColumn(name, F.col("_local") + F.col("_offset") + F.lit(start - 1)).drop(
        "_range", "_local", "_offset")


def rank_by(df: DataFrame, order: Sequence[str | Column], name: str = "rank") -> DataFrame:
    """1, 2, ... in ``order``, as an integer column; ties must be broken by the order."""
    return number_rows(df, order, name).withColumn(name, F.col(name).cast("int"))


def value_counts(df: DataFrame, col: str, name: str = "rows") -> DataFrame:
    """Frequency of each non-null value (map-side partial counts first)."""
    return df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias(name))


def most_frequent_first(df: DataFrame, col: str, count: str = "rows", name: str = "rank") -> DataFrame:
    return rank_by(df, [F.col(count).desc(), F.col(col).asc()], name)


def rarest_first(df: DataFrame, col: str, count: str = "rows", name: str = "rank") -> DataFrame:
    return rank_by(df, [F.col(count).asc(), F.col(col).asc()], name)


def preview(df: DataFrame, n: int, order: Sequence[str | Column], name: str = "position") -> DataFrame:
    """First ``n`` rows in ``order`` with their 1-based position.  The sort is a
    per-partition top-n followed by a merge of at most n rows per partition."""
    order = _order_cols(order)
    top = df.orderBy(*order).limit(n)
    return top.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def sample_rows(df: DataFrame, n: int, seed: int, cols: Sequence[str] | None = None, among: int | None = None) -> DataFrame:
    """Seeded sample of ``min(n, N)`` rows without replacement.

    Each row is ranked by a hash of the seed and its own values, so the same
    seed and input give the same rows whatever the partitioning; copies of a
    row tie and are interchangeable.  The top-n runs per partition first.

    With the number of rows, ``among``, only those are ranked whose hash is so low that about 2 ``n`` + 100
    rows have one.  As a filter this comes before all steps of ``df`` that it can pass, such as the
    merging of repeated rows.  The sample is stored, and drawn from all rows if these were too few.
    """
    cols = list(cols or df.columns)
    key = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])
    first = lambda rows: rows.orderBy(key, *[F.col(c).asc_nulls_first() for c in cols]).limit(n)
    wanted = 2 * n + 100
    if among is not None and among > wanted:
        low = Workspace(df.sparkSession).checkpoint(first(df.where(key < F.lit((wanted << 64) // among - (1 << 63)))))
        if low.count() == n:
            return low
    return first(df)


def first_point(df: DataFrame, order: Sequence[str | Column], lat: str, lon: str,
                default: tuple[float, float]) -> DataFrame:
    """One row: the coordinates of the first row in ``order``, or ``default``
    when ``df`` is empty."""
    order = _order_cols(order)
    spark = df.sparkSession
    first = df.orderBy(*order).limit(1).select(F.col(lat), F.col(lon), F.lit(0).alias("_p"))
    fallback = spark.createDataFrame([(float(default[0]), float(default[1]), 1)],
                                     f"{lat} double, {lon} double, _p int")
    return first.unionByName(fallback).orderBy("_p").limit(1).drop("_p")
