"""Aggregations: grouped counts, distinct values, bounds and the age mean."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def count_rows_by(df: DataFrame, keys: Sequence[str], name: str = "Count") -> DataFrame:
    """Rows per group; rows with a missing key are left out."""
    keys = list(keys)
    return df.dropna(subset=keys).groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def count_present_by(df: DataFrame, keys: Sequence[str], col: str, name: str = "Count") -> DataFrame:
    """Non-missing values of ``col`` per group (not distinct, not a sum)."""
    keys = list(keys)
    return df.dropna(subset=keys).groupBy(*keys).agg(F.count(col).alias(name))


def distinct_values(df: DataFrame, col: str) -> DataFrame:
    """Distinct values of ``col``; a NULL is kept as one row."""
    return df.select(col).distinct()


def distinct_count(df: DataFrame, col: str) -> DataFrame:
    """One row: the number of distinct values, a NULL counting as one value."""
    return df.agg((F.count_distinct(col) + F.max(F.col(col).isNull().cast("int"))).cast("long").alias("distinct"))


def period_bounds(df: DataFrame, period: str) -> DataFrame:
    """One row: first and last period over the whole table."""
    return df.agg(F.min(period).alias("first_month"), F.max(period).alias("last_month"))


def impute_mean(df: DataFrame, col: str, mean: Column | None = None) -> DataFrame:
    """Fills missing ``col`` with the unrounded mean of its present values.

    Unless ``mean`` is given, it is a scalar subquery that reads ``df`` a second time; pass a
    stored frame where that is costly.
    """
    mean = df.agg(F.avg(col)).scalar() if mean is None else mean
    return df.withColumn(col, F.coalesce(F.col(col), mean))
