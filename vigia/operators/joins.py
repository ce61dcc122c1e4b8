"""Joins: recoding through a lookup, unmapped keys, and filling a key grid."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest side broadcast to every executor, in rows.  Lookups and calendars
# are far below it; a side above it is joined by shuffle instead.
BROADCAST_ROW_LIMIT = 1_000_000


def bounded_broadcast(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Marks ``df`` for broadcast only after checking its row count.

    Beyond ``limit`` rows the frame is returned as is and the join shuffles
    both sides (adaptive execution may still pick a broadcast at run time).
    """
    n = df.limit(limit + 1).count()
    return F.broadcast(df) if n <= limit else df


def recode(df: DataFrame, lookup: DataFrame, key: str, lookup_key: str = "Delito",
           dedupe: bool = False, broadcast_limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Left equi-join of ``df[key]`` to the lookup, compared exactly.

    A key listed k times yields k rows unless ``dedupe`` keeps one copy of
    each repeated lookup row.  Unmatched rows keep NULL lookup values.
    """
    if dedupe:
        lookup = lookup.dropDuplicates()
    lookup = bounded_broadcast(lookup, broadcast_limit)
    joined = df.join(lookup, df[key] == lookup[lookup_key], "left")
    return joined.drop(lookup[lookup_key]) if lookup_key != key else joined


def unmapped_keys(df: DataFrame, lookup: DataFrame, key: str, lookup_key: str = "Delito",
                  value: str = "new_cats") -> DataFrame:
    """Distinct non-null ``df[key]`` values that no lookup row with a
    non-null value matches, with the number of rows carrying each."""
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
    mapped = bounded_broadcast(lookup.where(F.col(value).isNotNull()).select(F.col(lookup_key).alias("_k")).distinct())
    return counts.join(mapped, counts[key] == mapped["_k"], "left_anti")


def densify(grid: DataFrame, values: DataFrame, keys: Sequence[str], fill_cols: Sequence[str],
            fill=0) -> DataFrame:
    """Left-joins a key grid to observed values; gaps in ``fill_cols`` become ``fill``."""
    out = grid.join(values, list(keys), "left")
    return out.fillna(fill, subset=list(fill_cols))
