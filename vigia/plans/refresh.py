"""The monthly refresh: new map points and a new forecast, published together."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigia.functions.columns import month_bucket
from vigia.plans.cleaning import YEAR_BOUND, clean_incidents
from vigia.plans.explore import map_points_from_clean
from vigia.plans.forecast import fit_forecaster, model_table, store_version, write_forecast
from vigia.plans.panel import build_panel, counted_rows
from vigia.schemas import MODEL_SCHEMA
from vigia.session import Workspace
from vigia.sources.io import read_table
from vigia.sources.published import publish, published_paths
from vigia.sources.tables import Tables


class Refresh(NamedTuple):
    """Folders of the two tables that a refresh published, and the model version behind the forecast."""

    map_data: str
    forecast: str
    version: str


def filed_month() -> Column:
    """Month in which a raw report was filed; NULL if its date is unreadable."""
    return month_bucket(F.try_to_date("fecha_inicio", "yyyy-MM-dd"))


def refresh(workspace: Workspace, raw: DataFrame, lookup: DataFrame, models: str, train: bool = False,
            epochs: int = 200) -> Refresh:
    """Publishes the map points and the forecast of ``raw`` as ``map_data`` and ``forecast``.

    The forecast comes from the newest version in the model table ``models``; with ``train`` a
    model is fitted and added to it first.  Readers get both new tables at once, when both
    are complete.  A run that stops earlier leaves them with the tables of the run before.
    """
    clean = workspace.checkpoint(clean_incidents(raw, lookup, ages=False))
    panel = workspace.checkpoint(build_panel(counted_rows(clean))[0])
    if train:
        store_version(workspace, models, fit_forecaster(panel, epochs=epochs))
    points = workspace.fresh("map_data")
    map_points_from_clean(clean).write.parquet(points)
    forecast, version = write_forecast(workspace, panel, read_table(workspace.spark, models, MODEL_SCHEMA))
    publish(workspace, map_data=points, forecast=forecast)
    return Refresh(points, forecast, version)


def replay_last_refreshes(spark: SparkSession, tables_dir: str, epochs: int = 200) -> DataFrame:
    """Runs the refresh as in the last two months: before the newest month's reports came in,
    with training, and after, without.  Returns what each run published and what readers find."""
    t = Tables(spark, tables_dir)
    newest = t.victim_reports().agg(F.max(filed_month())).first()[0]
    raw, models = t.victim_reports(after=YEAR_BOUND), model_table(spark, tables_dir)
    earlier = raw.where(~filed_month().eqNullSafe(F.lit(newest)) | F.lit(newest is None))
    runs = [refresh(t.workspace, earlier, t.offence_lookup(), models, train=True, epochs=epochs),
            refresh(t.workspace, raw, t.offence_lookup(), models)]
    current = published_paths(t.workspace, "map_data", "forecast")
    rows = []
    for number, run in enumerate(runs, 1):
        for name, path, version in (("map_data", run.map_data, None), ("forecast", run.forecast, run.version)):
            rows.append((number, name, read_table(spark, path).count(), version, current[name] == [path]))
    return spark.createDataFrame(rows, "run int, table_name string, rows long, version string, current boolean")


def run_monthly_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    return replay_last_refreshes(spark, tables_dir)
