"""Access to the input tables of one data folder (``<dir>/<name>.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigia.schemas import MODEL_SCHEMA, POINT_SCHEMA
from vigia.session import Workspace, table_path
from vigia.sources.io import conform, read_lookup, read_victim_reports


class Tables:
    """Typed readers for the incident tables of one folder, plus the shared
    workspace where jobs over that folder write their outputs."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.dir = tables_dir.rstrip("/")
        self._workspace: Workspace | None = None

    @property
    def workspace(self) -> Workspace:
        if self._workspace is None:
            self._workspace = Workspace.for_tables(self.spark, self.dir)
        return self._workspace

    def path(self, name: str) -> str:
        return table_path(self.dir, name)

    def victim_reports(self, after: int | None = None) -> DataFrame:
        return read_victim_reports(self.spark, self.path("victim_reports"), after=after)

    def offence_lookup(self) -> DataFrame:
        return read_lookup(self.spark, self.path("offence_lookup"))

    def model_versions(self) -> DataFrame:
        return conform(self.spark.read.parquet(self.path("model_versions")), MODEL_SCHEMA, "model table")

    def map_points(self) -> DataFrame:
        return conform(self.spark.read.parquet(self.path("map_points")), POINT_SCHEMA, "map points")

    def map_selections(self) -> DataFrame:
        return self.spark.read.parquet(self.path("map_selections"))

    def forecast_requests(self) -> DataFrame:
        return self.spark.read.parquet(self.path("forecast_requests"))


def most_frequent_value(df: DataFrame, col: str) -> str | None:
    """The most frequent non-null value of ``col`` (ties: smallest text).
    A single bounded value reaches the driver."""
    row = (df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("n"))
           .orderBy(F.col("n").desc(), F.col(col).asc()).limit(1).collect())
    return row[0][0] if row else None
