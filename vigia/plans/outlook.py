"""Which stored model to trust, how far, and what it says about each neighbourhood."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigia.models.lstm import MULTISTEP, TENSORS, forward
from vigia.models.scoring import SCORE_CHUNK, params_from_rows, score, step_rows
from vigia.plans.forecast import newest_params
from vigia.plans.panel import current_panel
from vigia.plans.sequences import INPUT_LENGTH, OUTPUT_LENGTH, entity_matrices, panel_windows
from vigia.schemas import CATEGORIES, CATEGORY_COLUMNS
from vigia.sources.tables import Tables

# Versions scored in one pass over the windows: about 80 kB of weights each.
VERSIONS_AT_ONCE = 100
LAST_YEAR = "last year"


def last_inputs(panel: DataFrame) -> DataFrame:
    """The last twelve panel months of each neighbourhood as ``x``, and the first month to
    forecast as ``start``.  A shorter panel gives no rows."""
    mats = entity_matrices(panel).where(F.size("months") >= INPUT_LENGTH)
    return mats.select("Neighborhood", F.slice("matrix", -INPUT_LENGTH, INPUT_LENGTH).alias("x"),
                       F.add_months(F.element_at("months", -1), 1).alias("start"))


# ---------------------------------------------------------------- versions

def _version_errors(windows: DataFrame, models: Mapping[str, Mapping[str, np.ndarray]]) -> DataFrame:
    """Squared and absolute errors of each model over each batch of windows."""
    shared = windows.sparkSession.sparkContext.broadcast(dict(models))

    def run(batches):
        for rows in batches:
            for at in range(0, len(rows), SCORE_CHUNK):
                part = rows[at:at + SCORE_CHUNK]
                x, y = (np.stack(part[c].to_numpy()).reshape(len(part), -1, MULTISTEP.features).astype(float) for c in ("x", "y"))
                guesses = {v: forward(p, x, MULTISTEP)[0] for v, p in shared.value.items()} | {LAST_YEAR: x}
                yield pd.DataFrame([(v, ((g - y) ** 2).sum(), np.abs(g - y).sum(), y.size, len(y)) for v, g in guesses.items()],
                                   columns=["version", "squared", "absolute", "values", "samples"])

    return windows.select(F.flatten("x").alias("x"), F.flatten("y").alias("y")).mapInPandas(
        run, "version string, squared double, absolute double, values long, samples long")


def compare_versions(windows: DataFrame, models: DataFrame) -> DataFrame:
    """Mean squared and absolute error of every complete version over the windows, beside
    those of forecasting each month with the count of a year before (``last year``).

    All versions are scored in the same pass.  Versions that lack a tensor are left out.
    """
    complete = sorted(r["version"] for r in models.where(F.col("tensor").isin(*TENSORS)).groupBy("version")
                      .agg(F.count_distinct("tensor").alias("n")).where(F.col("n") == len(TENSORS)).collect())
    errors = None
    for at in range(0, max(1, len(complete)), VERSIONS_AT_ONCE):
        names = complete[at:at + VERSIONS_AT_ONCE]
        rows = models.where(F.col("version").isin(names)).collect()
        params = {v: params_from_rows([r for r in rows if r["version"] == v], MULTISTEP) for v in names}
        found = _version_errors(windows, params)
        errors = found if errors is None else errors.unionByName(found.where(F.col("version") != LAST_YEAR))
    return errors.groupBy("version").agg(
        (F.sum("squared") / F.sum("values")).alias("mse"), (F.sum("absolute") / F.sum("values")).alias("mae"),
        F.sum("samples").alias("samples"))


# ---------------------------------------------------------------- ranges

def error_bounds(windows: DataFrame, params: Mapping[str, np.ndarray]) -> DataFrame:
    """``low`` and ``high`` error of each neighbourhood and category: the smallest ones that a
    tenth and nine tenths of all errors, target minus forecast, don't exceed.

    A neighbourhood has one error for each window and step, however many incidents it has.
    """
    flat = windows.select("Neighborhood", "x", F.flatten("y").alias("y"))
    errors = score(flat, dict(params), MULTISTEP, ["Neighborhood", "y"]).select(
        "Neighborhood", F.zip_with("y", "pred", lambda y, guess: y - guess).alias("errors"))
    of_category = lambda i: F.filter("errors", lambda _, k: k % len(CATEGORIES) == i)
    each = errors.select("Neighborhood", F.inline(F.array(*[
        F.struct(F.lit(c).alias("Category"), of_category(i).alias("errors")) for i, c in enumerate(CATEGORIES)])))
    pools = each.groupBy("Neighborhood", "Category").agg(F.array_sort(F.flatten(F.collect_list("errors"))).alias("e"))
    share = lambda tenths: F.element_at("e", F.floor((F.size("e") * tenths + 9) / 10).cast("int"))
    return pools.select("Neighborhood", "Category", share(1).alias("low"), share(9).alias("high"))


def forecast_ranges(panel: DataFrame, params: Mapping[str, np.ndarray]) -> DataFrame:
    """Next year's forecasts with the range in which the count will probably lie, by the
    model's errors in that neighbourhood over all test windows."""
    bounds = error_bounds(panel_windows(panel, folds=("test",)), params)
    ahead = step_rows(score(last_inputs(panel), dict(params), MULTISTEP, ["Neighborhood", "start"]),
                      ["Neighborhood"], "start", CATEGORY_COLUMNS, OUTPUT_LENGTH)
    each = ahead.select("Neighborhood", "year_month", F.inline(F.array(*[
        F.struct(F.lit(c).alias("Category"), F.col(column).alias("expected")) for c, column in zip(CATEGORIES, CATEGORY_COLUMNS)])))
    least = lambda error: F.greatest(F.col("expected") + F.col(error), F.lit(0.0)).alias(error)
    return each.join(bounds, ["Neighborhood", "Category"]).select("Neighborhood", "year_month", "Category", "expected", least("low"), least("high"))


# ---------------------------------------------------------------- neighbourhoods

def neighbourhood_outlook(panel: DataFrame, params: Mapping[str, np.ndarray]) -> DataFrame:
    """Incidents of the last twelve panel months, those expected in the next twelve, and the
    category with most incidents (ties: panel order; NULL without incidents)."""
    scored = score(last_inputs(panel), dict(params), MULTISTEP, ["Neighborhood", "x"])
    total = lambda values: F.aggregate(values, F.lit(0.0), lambda a, v: a + v)
    of_category = lambda i: total(F.transform("x", lambda month: month[i]))
    sums = F.array(*[F.struct(of_category(i).alias("n"), F.lit(-i).alias("order"), F.lit(c).alias("category"))
                     for i, c in enumerate(CATEGORIES)])
    return scored.withColumn("most", F.array_max(sums)).select(
        "Neighborhood", total(F.flatten("x")).cast("long").alias("last_year"), total("pred").alias("next_year"),
        F.when(F.col("most.n") > 0, F.col("most.category")).alias("main_category"))


# ---------------------------------------------------------------- jobs

def run_compare_model_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    windows = panel_windows(current_panel(spark, tables_dir), folds=("test",))
    return compare_versions(windows, Tables(spark, tables_dir).model_versions())


def run_forecast_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forecast_ranges(current_panel(spark, tables_dir), newest_params(Tables(spark, tables_dir).model_versions()))


def run_neighbourhood_outlook(spark: SparkSession, tables_dir: str) -> DataFrame:
    return neighbourhood_outlook(current_panel(spark, tables_dir), newest_params(Tables(spark, tables_dir).model_versions()))
