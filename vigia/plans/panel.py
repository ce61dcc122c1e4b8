"""Panel job: clean incidents -> gap-free neighbourhood x month panel.

Counts are pivoted into one column per category in the same aggregation that
groups by (neighbourhood, month), so the only large shuffle carries partial
counts.  The calendar is global: every entity gets every month from the first
to the last counted month.  The grid is built by exploding each entity's
month range (no join of entities with a calendar), then left-joined to the
observed cells.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigia.functions.columns import key_head, month_bucket, month_range, months_between_starts, parse_date
from vigia.operators.joins import densify
from vigia.operators.ordering import number_rows, rank_by
from vigia.plans.cleaning import CLEAN_INCIDENTS_SQL, clean_table
from vigia.schemas import CATEGORIES, category_column
from vigia.session import Workspace
from vigia.sources.io import read_table, write_json_lines
from vigia.sources.published import publish
from vigia.sources.tables import Tables


def counted_rows(clean: DataFrame, categories: Sequence[str] = CATEGORIES, keep: Sequence[str] = ()) -> DataFrame:
    """Clean rows the panel counts: month read from ``Date`` (ISO, else day
    first), with month, a listed category and a neighbourhood all present.
    ``keep`` names further columns to keep."""
    return (clean.select(month_bucket(parse_date("Date")).alias("year_month"), "Category", "Neighborhood", *keep)
            .where(F.col("year_month").isNotNull() & F.col("Neighborhood").isNotNull()
                   & F.col("Category").isin(list(categories))))


def sparse_counts(clean: DataFrame, categories: Sequence[str] = CATEGORIES) -> DataFrame:
    """Observed (month, category, neighbourhood) cells and their counts."""
    return (counted_rows(clean, categories).groupBy("year_month", "Category", "Neighborhood")
            .agg(F.count(F.lit(1)).alias("Count")))


def wide_counts(counted: DataFrame, categories: Sequence[str] = CATEGORIES) -> DataFrame:
    """One row per observed (neighbourhood, month) with a count per category.
    A declared category with no rows is a column of zeros."""
    aggs = [F.count_if(F.col("Category") == F.lit(c)).cast("long").alias(category_column(c)) for c in categories]
    return counted.groupBy("Neighborhood", "year_month").agg(*aggs)


def neighbourhood_ids(entities: DataFrame, entity: str = "Neighborhood", name: str = "Neighborhood_ID") -> DataFrame:
    """Dense 1-based ids in binary code-point order of the entity text."""
    return number_rows(entities.select(entity).distinct(), [entity], name)


def fill_panel(wide: DataFrame, categories: Sequence[str] = CATEGORIES) -> tuple[DataFrame, DataFrame]:
    """(panel, id dictionary) from stored counts per observed (neighbourhood, month)."""
    ids = neighbourhood_ids(wide)
    first = wide.agg(F.min("year_month")).scalar()
    last = wide.agg(F.max("year_month")).scalar()
    grid = ids.select("Neighborhood", "Neighborhood_ID", F.explode(month_range(first, last)).alias("year_month"))
    cols = [category_column(c) for c in categories]
    panel = densify(grid, wide, ["Neighborhood", "year_month"], cols)
    return panel.select("Neighborhood", "year_month", *cols, "Neighborhood_ID"), ids


def build_panel(counted: DataFrame, categories: Sequence[str] = CATEGORIES) -> tuple[DataFrame, DataFrame]:
    """(panel, id dictionary) from the counted rows.

    The observed (neighbourhood, month) counts are checkpointed to the shared
    folder first: the calendar bounds, the id numbering and the fill join all
    read that small aggregate, so the pipeline over the raw reports (with
    its row-merging shuffle) runs exactly once.
    """
    return fill_panel(Workspace(counted.sparkSession).checkpoint(wide_counts(counted, categories)), categories)


def monthly_panel(clean: DataFrame, categories: Sequence[str] = CATEGORIES) -> DataFrame:
    return build_panel(counted_rows(clean, categories), categories)[0]


def month_bounds(counted: DataFrame) -> DataFrame:
    """One row: first and last counted month and the month count (NULLs if none)."""
    b = counted.agg(F.min("year_month").alias("first_month"), F.max("year_month").alias("last_month"))
    return b.withColumn("months", (months_between_starts("last_month", "first_month") + F.lit(1)).cast("int"))


def cumulative_share(counted: DataFrame) -> DataFrame:
    """Running percentage of counted rows by calendar month.  The window runs
    over one row per month, never over incidents."""
    per_month = counted.groupBy("year_month").agg(F.count(F.lit(1)).alias("rows"))
    bounds = per_month.agg(F.min("year_month").alias("f"), F.max("year_month").alias("l"))
    calendar = bounds.where(F.col("f").isNotNull()).select(F.explode(month_range("f", "l")).alias("year_month"))
    months = calendar.join(per_month, "year_month", "left").fillna(0, subset=["rows"])
    running = Window.orderBy("year_month").rowsBetween(Window.unboundedPreceding, 0)
    everything = Window.partitionBy()
    return months.select(
        "year_month", "rows",
        (F.lit(100.0) * F.sum("rows").over(running) / F.sum("rows").over(everything)).alias("cumulative_pct"),
    )


def observed_cells(sparse: DataFrame) -> DataFrame:
    """Observed (month, category) cells and incidents per neighbourhood, most cells first."""
    per = sparse.groupBy("Neighborhood").agg(F.count(F.lit(1)).alias("cells"), F.sum("Count").cast("long").alias("incidents"))
    return rank_by(per, [F.col("cells").desc(), F.col("Neighborhood").asc()])


def rows_per_id(panel: DataFrame, categories: Sequence[str] = CATEGORIES) -> DataFrame:
    total = sum((F.col(category_column(c)) for c in categories), F.lit(0))
    return panel.groupBy("Neighborhood_ID").agg(F.count(F.lit(1)).alias("rows"), F.sum(total).cast("long").alias("incidents"))


def rows_per_month(panel: DataFrame, categories: Sequence[str] = CATEGORIES) -> DataFrame:
    """Panel rows and incidents per calendar month.  In a gap-free panel every
    month carries every neighbourhood, so the row count is constant."""
    total = sum((F.col(category_column(c)) for c in categories), F.lit(0))
    return panel.groupBy("year_month").agg(F.count(F.lit(1)).alias("rows"), F.sum(total).cast("long").alias("incidents"))


def borough_coverage(panel: DataFrame, categories: Sequence[str] = CATEGORIES) -> DataFrame:
    """Per borough and category: neighbourhoods, panel cells (neighbourhood
    months), cells with no incident and their share, and incidents.

    The panel is first reduced to one row per neighbourhood over its wide
    category columns, so the shuffle carries one partial row per
    neighbourhood and the ten-way unpivot runs on that small table.  The
    borough is the left part of the neighbourhood key.
    """
    cols = [category_column(c) for c in categories]
    per = panel.groupBy("Neighborhood").agg(
        F.count(F.lit(1)).alias("_cells"),
        *[F.count_if(F.col(c) == F.lit(0)).alias(f"_z_{c}") for c in cols],
        *[F.sum(c).cast("long").alias(f"_n_{c}") for c in cols],
    )
    long = per.select(key_head("Neighborhood").alias("Borough"), "_cells", F.inline(F.array(*[
        F.struct(F.lit(c).alias("category"), F.col(f"_z_{c}").alias("_zero"), F.col(f"_n_{c}").alias("_incidents"))
        for c in cols
    ])))
    out = long.groupBy("Borough", "category").agg(
        F.count(F.lit(1)).alias("neighbourhoods"),
        F.sum("_cells").cast("long").alias("cells"),
        F.sum("_zero").cast("long").alias("zero_cells"),
        F.sum("_incidents").cast("long").alias("incidents"),
    )
    return out.select("Borough", "category", "neighbourhoods", "cells", "zero_cells",
                      (F.col("zero_cells") / F.col("cells")).alias("zero_share"), "incidents")


# ---------------------------------------------------------------- jobs

def panel_tables(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return build_panel(counted_rows(clean_table(spark, tables_dir, ages=False)))


def write_panel(panel: DataFrame, ids: DataFrame, path: str) -> DataFrame:
    """Writes the panel table and the id dictionary beside it as JSON lines."""
    spark = panel.sparkSession
    panel.write.parquet(f"{path}/panel")
    written = read_table(spark, f"{path}/panel")
    write_json_lines(ids, f"{path}/neighbourhood_ids")
    return written


def current_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The panel of a folder for jobs that read it several times; publishes nothing."""
    return Tables(spark, tables_dir).workspace.checkpoint(panel_tables(spark, tables_dir)[0])


def published_panel(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, str]:
    """Builds the panel of a folder and publishes it with its id dictionary; returns
    the written table and its folder."""
    workspace = Tables(spark, tables_dir).workspace
    path = workspace.fresh("monthly_panel")
    panel = write_panel(*panel_tables(spark, tables_dir), path)
    publish(workspace, monthly_panel=f"{path}/panel", neighbourhood_ids=f"{path}/neighbourhood_ids")
    return panel, path


def run_monthly_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return published_panel(spark, tables_dir)[0]


def run_neighbourhood_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = published_panel(spark, tables_dir)[1]
    return spark.read.schema("Neighborhood string, Neighborhood_ID bigint").json(f"{path}/neighbourhood_ids")


def run_sparse_monthly_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sparse_counts(clean_table(spark, tables_dir, ages=False))


def run_period_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return month_bounds(counted_rows(clean_table(spark, tables_dir, ages=False)))


def run_monthly_cumulative_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cumulative_share(counted_rows(clean_table(spark, tables_dir, ages=False)))


def run_panel_rows_per_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rows_per_id(panel_tables(spark, tables_dir)[0])


def run_observed_cells_per_neighbourhood(spark: SparkSession, tables_dir: str) -> DataFrame:
    return observed_cells(sparse_counts(clean_table(spark, tables_dir, ages=False)))


def run_panel_rows_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rows_per_month(panel_tables(spark, tables_dir)[0])


def run_panel_coverage_by_borough(spark: SparkSession, tables_dir: str) -> DataFrame:
    return borough_coverage(panel_tables(spark, tables_dir)[0])


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the input tables, built on the clean incidents
# statement of the cleaning job.

COUNTED_ROWS_SQL = f"""
WITH clean AS ({CLEAN_INCIDENTS_SQL}),
counted AS (
    SELECT CAST(date_trunc('month', coalesce(try_strptime("Date", '%Y-%m-%d'), try_strptime("Date", '%d/%m/%Y'))) AS DATE) AS year_month,
           Category, Neighborhood
    FROM clean
)
SELECT * FROM counted
WHERE year_month IS NOT NULL AND Neighborhood IS NOT NULL
  AND Category IN ('burglary', 'danger of well-being', 'domestic violence', 'fraud', 'homicide',
                   'property damage', 'robbery with violence', 'robbery without violence',
                   'sexual crime', 'threats')
"""

SPARSE_MONTHLY_COUNTS_SQL = f"""
SELECT year_month, Category, Neighborhood, count(*) AS "Count"
FROM ({COUNTED_ROWS_SQL}) GROUP BY ALL
"""

MONTHLY_PANEL_SQL = f"""
WITH counted AS ({COUNTED_ROWS_SQL}),
ids AS (
    SELECT Neighborhood, row_number() OVER (ORDER BY Neighborhood COLLATE "binary") AS Neighborhood_ID
    FROM (SELECT DISTINCT Neighborhood FROM counted)
),
months AS (
    SELECT CAST(unnest(generate_series(min(year_month), max(year_month), INTERVAL 1 MONTH)) AS DATE) AS year_month
    FROM counted
),
wide AS (
    SELECT Neighborhood, year_month,
           count(*) FILTER (WHERE Category = 'burglary') AS burglary,
           count(*) FILTER (WHERE Category = 'danger of well-being') AS danger_of_well_being,
           count(*) FILTER (WHERE Category = 'domestic violence') AS domestic_violence,
           count(*) FILTER (WHERE Category = 'fraud') AS fraud,
           count(*) FILTER (WHERE Category = 'homicide') AS homicide,
           count(*) FILTER (WHERE Category = 'property damage') AS property_damage,
           count(*) FILTER (WHERE Category = 'robbery with violence') AS robbery_with_violence,
           count(*) FILTER (WHERE Category = 'robbery without violence') AS robbery_without_violence,
           count(*) FILTER (WHERE Category = 'sexual crime') AS sexual_crime,
           count(*) FILTER (WHERE Category = 'threats') AS threats
    FROM counted GROUP BY ALL
)
SELECT i.Neighborhood, m.year_month,
       coalesce(burglary, 0) AS burglary, coalesce(danger_of_well_being, 0) AS danger_of_well_being,
       coalesce(domestic_violence, 0) AS domestic_violence, coalesce(fraud, 0) AS fraud,
       coalesce(homicide, 0) AS homicide, coalesce(property_damage, 0) AS property_damage,
       coalesce(robbery_with_violence, 0) AS robbery_with_violence,
       coalesce(robbery_without_violence, 0) AS robbery_without_violence,
       coalesce(sexual_crime, 0) AS sexual_crime, coalesce(threats, 0) AS threats,
       i.Neighborhood_ID
FROM ids i CROSS JOIN months m
LEFT JOIN wide w ON w.Neighborhood = i.Neighborhood AND w.year_month = m.year_month
"""

NEIGHBOURHOOD_IDS_SQL = f"""
SELECT Neighborhood, row_number() OVER (ORDER BY Neighborhood COLLATE "binary") AS Neighborhood_ID
FROM (SELECT DISTINCT Neighborhood FROM ({COUNTED_ROWS_SQL}))
"""

PERIOD_BOUNDS_SQL = f"""
SELECT min(year_month) AS first_month, max(year_month) AS last_month,
       CAST(date_diff('month', min(year_month), max(year_month)) + 1 AS INTEGER) AS months
FROM ({COUNTED_ROWS_SQL})
"""

MONTHLY_CUMULATIVE_SHARE_SQL = f"""
WITH counted AS ({COUNTED_ROWS_SQL}),
months AS (
    SELECT CAST(unnest(generate_series(min(year_month), max(year_month), INTERVAL 1 MONTH)) AS DATE) AS year_month
    FROM counted
),
per AS (SELECT year_month, count(*) AS n FROM counted GROUP BY 1)
SELECT m.year_month, coalesce(per.n, 0) AS "rows",
       100.0 * sum(coalesce(per.n, 0)) OVER (ORDER BY m.year_month) / (SELECT count(*) FROM counted) AS cumulative_pct
FROM months m LEFT JOIN per USING (year_month)
"""

PANEL_ROWS_PER_ID_SQL = f"""
SELECT Neighborhood_ID, count(*) AS "rows",
       sum(burglary + danger_of_well_being + domestic_violence + fraud + homicide + property_damage
           + robbery_with_violence + robbery_without_violence + sexual_crime + threats) AS incidents
FROM ({MONTHLY_PANEL_SQL}) GROUP BY Neighborhood_ID
"""

PANEL_ROWS_PER_MONTH_SQL = f"""
SELECT year_month, count(*) AS "rows",
       sum(burglary + danger_of_well_being + domestic_violence + fraud + homicide + property_damage
           + robbery_with_violence + robbery_without_violence + sexual_crime + threats) AS incidents
FROM ({MONTHLY_PANEL_SQL}) GROUP BY year_month
"""

OBSERVED_CELLS_PER_NEIGHBOURHOOD_SQL = f"""
SELECT Neighborhood, count(*) AS cells, sum("Count") AS incidents,
       CAST(row_number() OVER (ORDER BY count(*) DESC, Neighborhood COLLATE "binary") AS INTEGER) AS rank
FROM ({SPARSE_MONTHLY_COUNTS_SQL}) GROUP BY Neighborhood
"""

STACK_NEIGHBOURHOODS_SQL = f"""
SELECT * EXCLUDE (Neighborhood_ID) FROM ({MONTHLY_PANEL_SQL})
"""

CATEGORY_SERIES_SQL = f"""
SELECT Neighborhood, min(year_month) AS first_month, list(burglary ORDER BY year_month) AS series
FROM ({MONTHLY_PANEL_SQL}) GROUP BY Neighborhood
"""

NEIGHBOURHOOD_MATRICES_SQL = f"""
SELECT Neighborhood, min(year_month) AS first_month,
       list([burglary, danger_of_well_being, domestic_violence, fraud, homicide, property_damage,
             robbery_with_violence, robbery_without_violence, sexual_crime, threats] ORDER BY year_month) AS matrix
FROM ({MONTHLY_PANEL_SQL}) GROUP BY Neighborhood
"""

TEMPORAL_SPLIT_SQL = f"""
WITH p AS (SELECT Neighborhood, year_month FROM ({MONTHLY_PANEL_SQL})),
b AS (SELECT min(year_month) AS f, CAST(date_diff('month', min(year_month), max(year_month)) + 1 AS DOUBLE) AS t FROM p),
idx AS (
    SELECT Neighborhood, year_month, CAST(date_diff('month', b.f, year_month) AS INTEGER) AS month_index,
           round_even(0.7 * b.t, 0) AS cut, round_even(0.7 * b.t - 12, 0) AS test_start
    FROM p, b
)
SELECT 'train' AS fold, Neighborhood, year_month, month_index FROM idx WHERE month_index < cut
UNION ALL
SELECT 'test', Neighborhood, year_month, month_index FROM idx WHERE month_index >= test_start
"""

PANEL_COVERAGE_BY_BOROUGH_SQL = f"""
WITH long AS (
    UNPIVOT ({MONTHLY_PANEL_SQL})
    ON burglary, danger_of_well_being, domestic_violence, fraud, homicide, property_damage,
       robbery_with_violence, robbery_without_violence, sexual_crime, threats
    INTO NAME category VALUE n
)
SELECT split_part(Neighborhood, ' || ', 1) AS "Borough", category,
       count(DISTINCT Neighborhood) AS neighbourhoods, count(*) AS cells,
       count(*) FILTER (WHERE n = 0) AS zero_cells,
       CAST(count(*) FILTER (WHERE n = 0) AS DOUBLE) / count(*) AS zero_share,
       sum(n) AS incidents
FROM long GROUP BY ALL
"""
