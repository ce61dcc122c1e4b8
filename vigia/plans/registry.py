"""Append-only model table: one row per weight tensor of each saved version."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigia.schemas import MODEL_SCHEMA
from vigia.sources.io import conform, parquet_exists, read_table
from vigia.sources.tables import Tables


def latest_model(models: DataFrame) -> DataFrame:
    """Rows of the version with the latest ``saved_at`` (then the greatest
    version text).  An empty table gives no rows.  Only the distinct
    versions are sorted, and only the top one is kept."""
    top = (models.select("version", "saved_at").distinct()
           .orderBy(F.col("saved_at").desc(), F.col("version").desc()).limit(1))
    return models.join(top, ["version", "saved_at"], "left_semi")


def version_of(saved_at: dt.datetime) -> str:
    """``yyyyMMdd-HHmmss`` of a save time, in UTC."""
    if saved_at.tzinfo is None:
        saved_at = saved_at.replace(tzinfo=dt.timezone.utc)
    return saved_at.astimezone(dt.timezone.utc).strftime("%Y%m%d-%H%M%S")


def tensor_rows(spark: SparkSession, tensors: Mapping[str, np.ndarray], saved_at: dt.datetime) -> DataFrame:
    """Model-table rows of one version (a model is about ten thousand numbers)."""
    if saved_at.tzinfo is None:
        saved_at = saved_at.replace(tzinfo=dt.timezone.utc)
    version = version_of(saved_at)
    rows = [(version, saved_at, name, [int(d) for d in np.shape(v)], [float(x) for x in np.ravel(v)])
            for name, v in tensors.items()]
    return spark.createDataFrame(rows, MODEL_SCHEMA)


def register_model(spark: SparkSession, table: str, tensors: Mapping[str, np.ndarray],
                   saved_at: dt.datetime) -> DataFrame:
    """Appends a version to the model table unless that version already exists.

    Earlier rows are never rewritten, and a rerun after a stop adds no second
    copy: the version is derived from the save time and checked first.
    """
    new = tensor_rows(spark, tensors, saved_at)
    version = version_of(saved_at)
    if parquet_exists(spark, table):
        present = read_table(spark, table).where(F.col("version") == F.lit(version)).limit(1).count() > 0
        if present:
            return read_table(spark, table, MODEL_SCHEMA)
    new.write.mode("append").parquet(table)
    return read_table(spark, table, MODEL_SCHEMA)


def seed_table(spark: SparkSession, table: str, models: DataFrame) -> None:
    """Creates a model table from existing versions if it does not exist yet."""
    if not parquet_exists(spark, table):
        conform(models, MODEL_SCHEMA, "model table").write.mode("append").parquet(table)


# ---------------------------------------------------------------- jobs

CHECK_SAVE_TIME = dt.datetime(2023, 6, 2, 0, 0, 0, tzinfo=dt.timezone.utc)


def run_latest_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_model(Tables(spark, tables_dir).model_versions())


def run_register_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saves the newest stored model again at 2023-06-02 00:00:00 UTC into a
    registry seeded from the folder's model table."""
    t = Tables(spark, tables_dir)
    models = t.model_versions()
    table = t.workspace.path("model_registry")
    seed_table(spark, table, models)
    newest = latest_model(models).collect()
    tensors = {r["tensor"]: np.asarray(r["values"], dtype=np.float64).reshape(tuple(r["shape"])) for r in newest}
    return register_model(spark, table, tensors, CHECK_SAVE_TIME)


LATEST_MODEL_SQL = """
SELECT * FROM model_versions
WHERE (version, saved_at) IN (
    SELECT (version, saved_at) FROM model_versions ORDER BY saved_at DESC, version DESC LIMIT 1)
"""

REGISTER_MODEL_SQL = """
SELECT * FROM model_versions
UNION ALL
SELECT '20230602-000000', TIMESTAMPTZ '2023-06-02 00:00:00+00', tensor, shape, "values"
FROM model_versions
WHERE (version, saved_at) IN (
    SELECT (version, saved_at) FROM model_versions ORDER BY saved_at DESC, version DESC LIMIT 1)
  AND NOT EXISTS (SELECT 1 FROM model_versions WHERE version = '20230602-000000')
"""
