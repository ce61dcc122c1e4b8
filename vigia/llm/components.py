"""Connected components of a link table, as Spark jobs."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigia.session import Workspace

ROWS_PER_TASK = 50_000


def tasks_for(rows: int) -> int:
    """How many tasks a table of ``rows`` short rows is worth.  Coalescing small tables
    to it keeps the many shuffles of an iterative job from writing mostly tiny files."""
    return max(16, math.ceil(rows / ROWS_PER_TASK))


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (smallest node reachable) for every linked node.

    ``links`` has the columns ``a`` and ``b``; direction, repeats and self-links
    don't matter.  Alternates two steps until nothing changes: every node links
    its larger neighbours to its smallest one, then its smaller neighbours.  Each
    step is a grouped minimum and a join, so a hub with very many links is
    combined before the shuffle and may be split in the join.  The links stay in
    the shared folder between rounds.
    """
    work = Workspace(links.sparkSession)
    edges = _oriented(links.select(F.col("a").alias("u"), F.col("b").alias("v")))
    edges, before = work.checkpoint(edges), None
    tasks = tasks_for(edges.count())
    edges = edges.coalesce(tasks)
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        edges = _oriented(both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                          .coalesce(tasks)).coalesce(tasks)
        least = edges.groupBy("u").agg(F.min("v").alias("m"))
        smaller = edges.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = smaller.unionByName(least.select("u", F.col("m").alias("v"))).coalesce(tasks)
        edges = work.checkpoint(_oriented(edges).coalesce(tasks))
        now = edges.agg(F.count(F.lit(1)), F.sum(F.hash("u", "v").cast("long")), F.bit_xor(F.xxhash64("u", "v"))).first()
        if now == before:
            break
        before = now
    hubs = edges.select(F.col("v").alias("node")).distinct()
    return (edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
            .unionByName(hubs.select("node", F.col("node").alias("component"))))


def _oriented(edges: DataFrame) -> DataFrame:
    """Distinct links from the larger node to the smaller one."""
    return edges.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()
