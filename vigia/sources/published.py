"""Published tables: fixed names that always lead to the newest complete run.

A run writes its tables to new folders and then adds one entry to a log, which names
all of them.  Readers follow the newest entry, so they switch to a run's tables all at
once or, if it stopped before, not at all.  Earlier folders are left alone, and whoever
still reads them can go on.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vigia.session import Workspace
from vigia.sources.io import parquet_exists

_LOG = "release long, published_at timestamp, name string, paths array<string>"


def _releases(workspace: Workspace) -> DataFrame | None:
    path = workspace.path("published")
    return workspace.spark.read.schema(_LOG).parquet(path) if parquet_exists(workspace.spark, path) else None


def publish(workspace: Workspace, **tables: str | list[str]) -> None:
    """Makes each name lead to the folder, or folders, that hold its table now.

    The entry is a single small file, which appears whole or not at all.
    """
    log = _releases(workspace)
    last = log.agg(F.max("release")).first()[0] if log else None
    now = dt.datetime.now(dt.timezone.utc)
    rows = [((last or 0) + 1, now, name, [paths] if isinstance(paths, str) else paths) for name, paths in tables.items()]
    workspace.spark.createDataFrame(rows, _LOG).coalesce(1).write.mode("append").parquet(workspace.path("published"))


def published_names(workspace: Workspace) -> dict[str, list[str]]:
    """Every published name with the folders that it leads to."""
    log = _releases(workspace)
    newest = log.groupBy("name").agg(F.max_by("paths", F.struct("release", "published_at")).alias("paths")).collect() if log else []
    return {r["name"]: r["paths"] for r in newest}


def published_paths(workspace: Workspace, *names: str) -> dict[str, list[str]]:
    """Folders of the named tables.  Tables that a run publishes together are found together."""
    found = published_names(workspace)
    if missing := [n for n in names if n not in found]:
        raise LookupError(f"not published yet: {missing}")
    return {n: found[n] for n in names}


def published_table(workspace: Workspace, name: str) -> DataFrame:
    """The newest table published under ``name``."""
    return workspace.spark.read.parquet(*published_paths(workspace, name)[name])


def upsert(workspace: Workspace, table: str, rows: DataFrame, keys: list[str], part: str) -> None:
    """Replaces or adds ``rows`` by ``keys`` in a table that is published part by part.

    Only parts with changes are written again, to a new folder, and all of them are switched at
    once.  ``part`` is one of the keys and has few values, such as a month.
    """
    rows = workspace.checkpoint(rows)
    changed = [str(r[0]) for r in rows.select(part).distinct().collect()]
    if not changed:
        return
    found = published_names(workspace)
    if paths := [p for value in changed for p in found.get(f"{table}/{value}", [])]:
        rows = workspace.spark.read.schema(rows.schema).parquet(*paths).join(rows, keys, "left_anti").unionByName(rows)
    folder = workspace.fresh(table)
    rows.withColumn("part", F.col(part).cast("string")).write.partitionBy("part").parquet(folder)
    publish(workspace, **{f"{table}/{value}": f"{folder}/part={value}" for value in changed})


def upserted_table(workspace: Workspace, table: str, schema: StructType) -> DataFrame:
    """All parts of a table that ``upsert`` writes."""
    paths = [p for name, found in published_names(workspace).items() if name.startswith(f"{table}/") for p in found]
    return workspace.spark.read.schema(schema).parquet(*paths) if paths else workspace.spark.createDataFrame([], schema)
