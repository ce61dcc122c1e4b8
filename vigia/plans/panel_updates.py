"""A stored panel that newly filed reports are added to, without counting earlier ones again.

Beside the panel lie its observed counts and a digest of every incident in them, by month of
the event.  An update reads the digests of the months it touches, drops the reports that repeat
an earlier incident, and adds the rest to the counts.  All of it is published in one step, so
a run that stops before has counted nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigia.functions.columns import compound_key
from vigia.operators.filters import exclude_value, keep_present
from vigia.operators.joins import recode
from vigia.plans.cleaning import YEAR_BOUND, recent
from vigia.plans.panel import counted_rows, fill_panel, wide_counts
from vigia.plans.refresh import filed_month
from vigia.schemas import CATEGORIES, CATEGORY_COLUMNS, IGNORE
from vigia.session import Workspace
from vigia.sources.published import publish, published_paths
from vigia.sources.tables import Tables

CELL = ("Neighborhood", "year_month")


def counted_incidents(raw: DataFrame, lookup: DataFrame) -> DataFrame:
    """The rows that the panel counts, each with a digest of the merged report it comes from."""
    merged = keep_present(recent(raw), "sexo")
    digest = F.unhex(F.md5(F.to_json(F.struct(*merged.columns)).cast("binary")))
    coded = exclude_value(recode(merged.withColumn("incident", digest), lookup, "delito_texto"), "new_cats", IGNORE)
    return counted_rows(coded.select(
        F.col("fecha_hecho").alias("Date"), F.col("new_cats").alias("Category"),
        compound_key("alcaldia_hechos", "colonia_datos").alias("Neighborhood"), "incident"), keep=["incident"])


def _store(workspace: Workspace, counts: DataFrame, incidents: DataFrame, earlier: list[str]) -> None:
    """Publishes counts, panel and digests; those of earlier runs stay where they are."""
    folder = workspace.fresh("stored_panel")
    incidents.select("year_month", "incident").distinct().write.partitionBy("year_month").parquet(f"{folder}/incidents")
    counts.write.parquet(f"{folder}/counts")
    panel, _ = fill_panel(workspace.spark.read.parquet(f"{folder}/counts"))
    panel.write.parquet(f"{folder}/panel")
    publish(workspace, stored_panel=f"{folder}/panel", stored_counts=f"{folder}/counts",
            stored_incidents=[*earlier, f"{folder}/incidents"])


def store_panel(workspace: Workspace, raw: DataFrame, lookup: DataFrame) -> None:
    """Publishes the panel of ``raw`` with what later updates need."""
    incidents = workspace.checkpoint(counted_incidents(raw, lookup))
    _store(workspace, wide_counts(incidents), incidents, [])


def update_panel(workspace: Workspace, raw: DataFrame, lookup: DataFrame) -> DataFrame:
    """Adds new reports to the stored panel and returns the counts that changed: ``before`` and
    ``after`` for each neighbourhood, month and category.

    A report that equals an earlier one in all columns that the cleaning job keeps adds nothing,
    so repeating an update changes nothing either.
    """
    paths = published_paths(workspace, "stored_counts", "stored_incidents")
    reported = workspace.checkpoint(counted_incidents(raw, lookup))
    months = [r[0] for r in reported.select("year_month").distinct().collect()]
    known = [workspace.spark.read.schema("incident binary, year_month date").parquet(p).where(F.col("year_month").isin(months))
             for p in paths["stored_incidents"]]
    new = workspace.checkpoint(reported.join(reduce(DataFrame.unionByName, known), ["year_month", "incident"], "left_anti"))
    before = workspace.spark.read.parquet(*paths["stored_counts"])
    added = workspace.checkpoint(wide_counts(new))
    if added.isEmpty():
        return _changes(added, before)
    sums = [F.sum(c).cast("long").alias(c) for c in CATEGORY_COLUMNS]
    _store(workspace, before.unionByName(added).groupBy(*CELL).agg(*sums), new, paths["stored_incidents"])
    return _changes(added, before)


def _changes(added: DataFrame, before: DataFrame) -> DataFrame:
    """Counts with additions, as one row for each changed cell and category."""
    earlier = before.select(*CELL, *[F.col(c).alias(f"before_{c}") for c in CATEGORY_COLUMNS])
    cells = F.array(*[F.struct(F.lit(name).alias("Category"), F.coalesce(f"before_{c}", F.lit(0)).alias("before"), F.col(c).alias("more"))
                      for name, c in zip(CATEGORIES, CATEGORY_COLUMNS)])
    return (added.join(earlier, list(CELL), "left").select(*CELL, F.inline(cells)).where("more > 0")
            .select(*CELL, "Category", "before", (F.col("before") + F.col("more")).alias("after")))


def run_update_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stores the panel of all but the newest month's reports, then updates it with those."""
    t = Tables(spark, tables_dir)
    newest = t.victim_reports().agg(F.max(filed_month())).first()[0]
    late = filed_month().eqNullSafe(F.lit(newest)) & F.lit(newest is not None)
    raw = t.victim_reports(after=YEAR_BOUND)
    store_panel(t.workspace, raw.where(~late), t.offence_lookup())
    return update_panel(t.workspace, raw.where(late), t.offence_lookup())
