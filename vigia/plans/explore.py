"""Profiling and hand-over jobs over the clean incidents: frequencies, distinct
counts, a preview, a seeded sample, the CSV hand-over and the published map
point table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigia.functions.columns import parse_date
from vigia.operators.ordering import most_frequent_first, preview, rarest_first, sample_rows, value_counts
from vigia.plans.cleaning import CLEAN_INCIDENTS_SQL, clean_table
from vigia.plans.panel import COUNTED_ROWS_SQL
from vigia.schemas import CATEGORIES, CLEAN_COLUMNS, CLEAN_SCHEMA, POINT_SCHEMA
from vigia.sources.io import read_csv, read_table, write_csv
from vigia.sources.published import publish
from vigia.sources.tables import Tables

PREVIEW_ORDER = ("Year", "Date", "Neighborhood", "Category", "Sex", "Age", "Latitude", "Longitude", "Month")


def category_frequencies(clean: DataFrame) -> DataFrame:
    return most_frequent_first(value_counts(clean, "Category"), "Category")


def neighbourhood_frequencies(clean: DataFrame) -> DataFrame:
    return rarest_first(value_counts(clean, "Neighborhood"), "Neighborhood")


def distinct_neighbourhoods(clean: DataFrame) -> DataFrame:
    """One row: distinct neighbourhood keys (a NULL counts as one) and the
    number of panel entities, in one aggregation."""
    counted = (parse_date("Date").isNotNull() & F.col("Neighborhood").isNotNull()
               & F.col("Category").isin(list(CATEGORIES)))
    return clean.agg(
        (F.count_distinct("Neighborhood") + F.coalesce(F.max(F.col("Neighborhood").isNull().cast("int")), F.lit(0)))
        .cast("long").alias("neighbourhoods"),
        F.count_distinct(F.when(counted, F.col("Neighborhood"))).cast("long").alias("panel_entities"),
    )


def clean_preview(clean: DataFrame, n: int = 10) -> DataFrame:
    out = preview(clean, n, [F.col(c).asc_nulls_first() for c in PREVIEW_ORDER])
    return out.select("position", *CLEAN_COLUMNS)


def sample_incidents(clean: DataFrame, n: int = 100, seed: int = 42) -> DataFrame:
    return sample_rows(clean, n, seed).select(*CLEAN_COLUMNS)


def map_points_from_clean(clean: DataFrame) -> DataFrame:
    """The map's point table: one row per clean incident, repeats kept."""
    return clean.select(
        F.col("Year").alias("year_column"),
        F.month(parse_date("Date")).cast("long").alias("month_column"),
        F.col("Neighborhood").alias("alcaldia_colonia"),
        F.col("Category").alias("Categoria"),
        F.col("Latitude").alias("latitud"),
        F.col("Longitude").alias("longitud"),
    )


# ---------------------------------------------------------------- jobs

def run_category_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return category_frequencies(clean_table(spark, tables_dir, ages=False))


def run_neighbourhood_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return neighbourhood_frequencies(clean_table(spark, tables_dir, ages=False))


def run_distinct_neighbourhood_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_neighbourhoods(clean_table(spark, tables_dir, ages=False))


def run_clean_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_preview(clean_table(spark, tables_dir))


def run_sample_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sample_incidents(clean_table(spark, tables_dir))


def run_export_clean_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publishes the clean incidents as a headed CSV and reads them back typed."""
    workspace = Tables(spark, tables_dir).workspace
    path = workspace.fresh("clean_incidents_csv")
    write_csv(clean_table(spark, tables_dir), path)
    publish(workspace, clean_incidents_csv=path)
    return read_csv(spark, path, CLEAN_SCHEMA)


def run_publish_map_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replaces the published map point table (never appends)."""
    workspace = Tables(spark, tables_dir).workspace
    path = workspace.fresh("map_data")
    map_points_from_clean(clean_table(spark, tables_dir, ages=False)).write.parquet(path)
    publish(workspace, map_data=path)
    return read_table(spark, path, POINT_SCHEMA)


# ---------------------------------------------------------------- reference SQL

CATEGORY_FREQUENCIES_SQL = f"""
SELECT Category, count(*) AS "rows",
       CAST(row_number() OVER (ORDER BY count(*) DESC, Category) AS INTEGER) AS rank
FROM ({CLEAN_INCIDENTS_SQL}) WHERE Category IS NOT NULL GROUP BY Category
"""

NEIGHBOURHOOD_FREQUENCIES_SQL = f"""
SELECT Neighborhood, count(*) AS "rows",
       CAST(row_number() OVER (ORDER BY count(*), Neighborhood) AS INTEGER) AS rank
FROM ({CLEAN_INCIDENTS_SQL}) WHERE Neighborhood IS NOT NULL GROUP BY Neighborhood
"""

DISTINCT_NEIGHBOURHOOD_COUNT_SQL = f"""
SELECT (SELECT count(*) FROM (SELECT DISTINCT Neighborhood FROM ({CLEAN_INCIDENTS_SQL}))) AS neighbourhoods,
       (SELECT count(DISTINCT Neighborhood) FROM ({COUNTED_ROWS_SQL})) AS panel_entities
"""

CLEAN_PREVIEW_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY "Year" NULLS FIRST, "Date" NULLS FIRST, Neighborhood NULLS FIRST,
            Category NULLS FIRST, Sex NULLS FIRST, Age NULLS FIRST, Latitude NULLS FIRST,
            Longitude NULLS FIRST, "Month" NULLS FIRST) AS INTEGER) AS position, *
FROM ({CLEAN_INCIDENTS_SQL})
ORDER BY position LIMIT 10
"""

EXPORT_CLEAN_CSV_SQL = CLEAN_INCIDENTS_SQL

PUBLISH_MAP_POINTS_SQL = f"""
SELECT "Year" AS year_column,
       CAST(month(coalesce(try_strptime("Date", '%Y-%m-%d'), try_strptime("Date", '%d/%m/%Y'))) AS BIGINT) AS month_column,
       Neighborhood AS alcaldia_colonia, Category AS Categoria, Latitude AS latitud, Longitude AS longitud
FROM ({CLEAN_INCIDENTS_SQL})
"""
