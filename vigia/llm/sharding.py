"""Sharding by sampled splitters: shards of near-equal bytes over a key order."""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigia.session import Workspace, table_path

CELLS_PER_SHARD = 50
ROWS_PER_CELL = 500_000
SAMPLES_PER_CELL = 8


def _splitters(records: DataFrame, cells: int, total: int, seed: int) -> list[float]:
    """Quantile boundaries of a size-weighted key sample.

    Each record draws an exponential waiting time at a rate of its size; the
    shortest waits form a sample in which every draw stands for equal bytes.  Waits
    in which twice the sample is expected are cut off in the scan, so what tasks
    send on doesn't grow with their number.
    A key that fills more than one quantile gets a range of its own.
    """
    unit = (F.pmod(F.xxhash64(F.lit(seed), "_key", "_tie"), F.lit(1 << 52)) + F.lit(0.5)) / F.lit(float(1 << 52))
    size = cells * SAMPLES_PER_CELL
    drawn = (records.select("_key", (-F.log(unit) / F.col("_size")).alias("_wait")).where(F.col("_wait") <= 2 * size / total)
             .orderBy("_wait", "_key").limit(size).collect())
    keys = sorted(r["_key"] for r in drawn)
    cuts = [keys[i * len(keys) // cells] for i in range(1, cells)] if keys else []
    own = {math.nextafter(a, math.inf) for a, b in zip(cuts, cuts[1:]) if a == b}
    return sorted(set(cuts) | own)


def shard_by_size(records: DataFrame, shards: int, key: str, size: str, tie: str, seed: int = 7) -> DataFrame:
    """Adds ``shard`` (0 to ``shards`` - 1) and ``slot`` (0, 1, ... in each shard).

    Records are ordered by a hash of ``key``, cut into fine ranges at sampled
    splitters, and whole ranges are dealt to shards by their exact bytes.  A
    range that holds more than its share, as when one key has a third of all
    rows, is subdivided by a hash of ``tie``.  Shards therefore differ by about
    one range or one record, whichever is larger, and equal keys stay together
    unless they overfill a range.

    NULL keys form one key, NULL or non-positive sizes count as one byte, and
    rows equal in key and tie keep separate slots.  Columns named ``shard`` or
    ``slot`` are replaced.  An empty table gives an
    empty table.  Only splitters and per-range totals reach the driver.
    """
    keyed = records.select(
        F.struct("*").alias("_row"), F.xxhash64(F.col(key)).cast("double").alias("_key"),
        F.xxhash64(F.lit(seed + 1), F.col(tie)).alias("_tie"),
        F.greatest(F.coalesce(F.col(size).cast("long"), F.lit(1)), F.lit(1)).alias("_size"))
    total, rows = keyed.agg(F.sum("_size"), F.count(F.lit(1))).first()
    cells = max(shards * CELLS_PER_SHARD, math.ceil(rows / ROWS_PER_CELL))
    cuts = _splitters(keyed, cells, total, seed) if rows else []
    ranged = Bucketizer(splits=[-math.inf, *(cuts or [0.0]), math.inf], inputCol="_key", outputCol="_range").transform(keyed)

    share = max(1.0, (total or 1) / cells)
    sizes = ranged.groupBy("_range").agg(F.sum("_size").alias("_bytes"))
    parts = sizes.select("_range", F.ceil(F.col("_bytes") / F.lit(2 * share)).cast("long").alias("_parts"))
    celled = (ranged.join(F.broadcast(parts), "_range")  # a row for each splitter
              .withColumn("_part", F.pmod("_tie", "_parts")))

    cell = ["_range", "_part"]
    totals = celled.groupBy(*cell).agg(F.sum("_size").alias("_bytes"), F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy(*cell).rowsBetween(Window.unboundedPreceding, -1)  # over cells, not records
    middle = F.coalesce(F.sum("_bytes").over(before), F.lit(0)) + F.col("_bytes") / 2
    placed = totals.withColumn("shard", F.least(F.floor(middle * shards / F.lit(total or 1)), F.lit(shards - 1)).cast("int"))
    earlier = Window.partitionBy("shard").orderBy(*cell).rowsBetween(Window.unboundedPreceding, -1)
    placed = placed.select(*cell, "shard", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_first"))

    inside = Window.partitionBy(*cell).orderBy("_key", "_tie", F.col("_row")[tie])
    return (celled.withColumn("_rank", F.row_number().over(inside) - 1)
            .join(F.broadcast(placed), cell)
            .select(*[F.col("_row")[c].alias(c) for c in records.columns if c not in ("shard", "slot")],
                    "shard", (F.col("_first") + F.col("_rank")).cast("long").alias("slot")))


def run_document_shards(spark, tables_dir: str, shards: int = 40) -> DataFrame:
    """Deals all documents to shards of near-equal bytes, copies of a text together."""
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("text_key"))
    docs = Workspace.for_tables(spark, tables_dir).checkpoint(docs)
    return shard_by_size(docs, shards, key="text_key", size="size", tie="doc_id").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
