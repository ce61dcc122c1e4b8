"""Forecasting jobs: train and store the shared forecaster, score the newest
stored model, evaluate and backtest it, publish the forecast table and
answer forecast API requests from it."""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigia.models.lstm import MULTISTEP, NEXT_STEP, Architecture
from vigia.models.scoring import error_sums, params_from_rows, score, step_rows
from vigia.models.training import TrainConfig, TrainResult, fit, target_means
from vigia.operators.joins import bounded_broadcast
from vigia.operators.ordering import rank_by
from vigia.plans.panel import current_panel
from vigia.plans.registry import latest_model, register_model, seed_table, version_of
from vigia.plans.sequences import (
    INPUT_LENGTH, OUTPUT_LENGTH, RATIO, VALIDATION_FRACTION, Split, area_series, axis_labels, cut_windows,
    default_area, entity_matrices, next_step_windows, panel_months, panel_windows, with_month_index,
    with_positions,
)
from vigia.schemas import CATEGORIES, CATEGORY_COLUMNS, MODEL_SCHEMA
from vigia.session import Workspace
from vigia.sources.io import read_table, write_json_lines, write_table
from vigia.sources.published import publish, published_paths
from vigia.sources.tables import Tables

FORECAST_KEYS = ("Neighborhood", "year_month")

# Largest long-form forecast (neighbourhood, month, category, value rows of
# about 50 bytes) broadcast to every task answering requests.
FORECAST_BROADCAST_ROWS = 2_000_000


# ---------------------------------------------------------------- folds and samples

def test_fold(panel: DataFrame, ratio: float = RATIO, input_length: int = INPUT_LENGTH) -> DataFrame:
    """Panel rows of the test fold, with their counts."""
    first, months = panel_months(panel)
    split = Split(months, ratio, input_length)
    return with_month_index(panel, first).where(F.col("month_index") >= split.test_start).drop("month_index")


def fold_last_windows(fold: DataFrame, input_length: int = INPUT_LENGTH,
                      output_length: int = OUTPUT_LENGTH) -> DataFrame:
    """The last input/target window of each neighbourhood in a saved fold."""
    _, months = panel_months(fold)
    return cut_windows(entity_matrices(fold), months, [("test", 0, months)], input_length, output_length,
                       1, False, True)


def fold_windows(fold: DataFrame, input_length: int = INPUT_LENGTH, output_length: int = OUTPUT_LENGTH) -> DataFrame:
    _, months = panel_months(fold)
    return cut_windows(entity_matrices(fold), months, [("test", 0, months)], input_length, output_length,
                       1, False, False)


def training_samples(panel: DataFrame, all_windows: bool) -> DataFrame:
    """Train-fold windows as samples (position, x, y, validation) in (window
    start, neighbourhood id) order; the last fifth is held out."""
    ids = panel.select("Neighborhood", "Neighborhood_ID").distinct()
    windows = panel_windows(panel, folds=("train",), last_only=not all_windows)
    pos = with_positions(windows, ids, VALIDATION_FRACTION)
    return pos.select("position", F.flatten("x").alias("x"), F.flatten("y").alias("y"), "validation")


# ---------------------------------------------------------------- scoring

def newest_params(models: DataFrame, arch: Architecture = MULTISTEP) -> dict[str, np.ndarray]:
    """Weights of the newest stored version (seven small tensors)."""
    rows = latest_model(models).collect()
    if not rows:
        raise ValueError("the model table holds no version")
    return params_from_rows(rows, arch)


def score_windows(windows: DataFrame, params, arch: Architecture = MULTISTEP) -> DataFrame:
    """Unrounded forecasts per (Neighborhood, year_month), dated from the
    month after each input window ends."""
    scored = score(windows.withColumn("_start", F.add_months("window_start", INPUT_LENGTH)),
                   params, arch, ["Neighborhood", "_start"])
    return step_rows(scored, ["Neighborhood"], "_start", CATEGORY_COLUMNS, OUTPUT_LENGTH)


def evaluate(windows: DataFrame, params, arch: Architecture = MULTISTEP, by: Sequence[str] = ()) -> DataFrame:
    """Mean squared and absolute error over all windows (or per ``by``),
    steps and categories, before rounding."""
    flat = windows.select("Neighborhood", "window_start", "x", F.flatten("y").alias("y"))
    scored = score(flat, params, arch, ["Neighborhood", "window_start", "y"])
    sums = error_sums(scored)
    return sums.groupBy(*by).agg(
        (F.sum("se") / F.sum("elems")).alias("mse"),
        (F.sum("ae") / F.sum("elems")).alias("mae"),
        F.count(F.lit(1)).alias("samples"),
    )


def category_errors(windows: DataFrame, params, arch: Architecture = MULTISTEP,
                    measures: Sequence[str] = CATEGORY_COLUMNS) -> DataFrame:
    """Mean squared and absolute error per category over all windows and
    steps, before rounding.  Each window's errors are split by category
    inside its arrays, so only ten partial rows per task are shuffled."""
    flat = windows.select("Neighborhood", "window_start", "x", F.flatten("y").alias("y"))
    scored = score(flat, params, arch, ["Neighborhood", "window_start", "y"])
    diffs = F.zip_with(F.col("y"), F.col("pred"), lambda a, b: b - a)
    n = len(measures)

    def of_category(i: int) -> F.Column:
        return F.filter(diffs, lambda v, k: k % F.lit(n) == F.lit(i))

    parts = []
    for i, m in enumerate(measures):
        d = of_category(i)
        parts.append(F.struct(
            F.lit(m).alias("category"),
            F.aggregate(d, F.lit(0.0), lambda acc, v: acc + v * v).alias("se"),
            F.aggregate(d, F.lit(0.0), lambda acc, v: acc + F.abs(v)).alias("ae"),
            F.size(d).alias("elems"),
        ))
    per = scored.select(F.inline(F.array(*parts)))
    return per.groupBy("category").agg(
        (F.sum("se") / F.sum("elems")).alias("mse"),
        (F.sum("ae") / F.sum("elems")).alias("mae"),
        F.count(F.lit(1)).alias("samples"),
    )


def next_year(panel: DataFrame, params, arch: Architecture = MULTISTEP) -> DataFrame:
    """Forecast of the twelve months after the panel ends, from each
    neighbourhood's last twelve panel months, rounded half to even."""
    mats = entity_matrices(panel)
    inputs = mats.select("Neighborhood", F.slice("matrix", -INPUT_LENGTH, INPUT_LENGTH).alias("x"),
                         F.add_months(F.element_at("months", -1), 1).alias("_start"))
    scored = score(inputs, params, arch, ["Neighborhood", "_start"])
    return step_rows(scored, ["Neighborhood"], "_start", CATEGORY_COLUMNS, OUTPUT_LENGTH, rounded=True)


def round_forecast(forecast: DataFrame) -> DataFrame:
    return forecast.select(*FORECAST_KEYS, *[F.bround(c, 0).cast("long").alias(c) for c in CATEGORY_COLUMNS])


# ---------------------------------------------------------------- API lookups

# Request names accepted for each category: written with spaces or with underscores.
ACCEPTED_NAMES = {**{c: col for c, col in zip(CATEGORIES, CATEGORY_COLUMNS)},
                  **{col: col for col in CATEGORY_COLUMNS}}


def category_of(name) -> F.Column:
    """Underscored category named by a request, or NULL for other names."""
    pairs = []
    for k, v in ACCEPTED_NAMES.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), name)


def long_forecast(forecast: DataFrame) -> DataFrame:
    """One row per (Neighborhood, year_month, category) of a published forecast."""
    return forecast.select(*FORECAST_KEYS, F.inline(F.array(*[
        F.struct(F.lit(c).alias("category"), F.col(c).cast("long").alias("predicted")) for c in CATEGORY_COLUMNS
    ])))


def forecast_for_neighbourhood(forecast: DataFrame, neighbourhood: str, names: Sequence[str]) -> DataFrame:
    cats = sorted({ACCEPTED_NAMES[n] for n in names if n in ACCEPTED_NAMES})
    rows = long_forecast(forecast.where(F.col("Neighborhood") == F.lit(neighbourhood)))
    return rows.where(F.col("category").isin(cats)).select("Neighborhood", "year_month", "category", "predicted")


def answer_requests(requests: DataFrame, forecast: DataFrame,
                    broadcast_limit: int = FORECAST_BROADCAST_ROWS) -> DataFrame:
    """Rows of the published forecast for each request's neighbourhood and
    distinct named categories.  The forecast side has twelve rows per
    neighbourhood and category and is broadcast when its size allows."""
    wanted = (requests.select("request_id", F.col("neighbourhood").alias("Neighborhood"),
                              F.explode(F.array_distinct(F.transform("crime_types", category_of))).alias("category"))
              .where(F.col("category").isNotNull() & F.col("Neighborhood").isNotNull()))
    rows = bounded_broadcast(long_forecast(forecast), broadcast_limit)
    return wanted.join(rows, ["Neighborhood", "category"]).select("request_id", "year_month", "category", "predicted")


# ---------------------------------------------------------------- jobs

def _workspace(spark: SparkSession, tables_dir: str):
    return Tables(spark, tables_dir).workspace


def save_test_fold(workspace: Workspace, panel: DataFrame) -> DataFrame:
    """Publishes the test fold for the scoring job, with the axis labels beside it;
    returns the saved fold read back."""
    folder = workspace.fresh("forecaster/test_fold")
    test_fold(panel).write.parquet(f"{folder}/panel")
    write_json_lines(axis_labels(panel.select("Neighborhood", "Neighborhood_ID").distinct()), f"{folder}/axis_labels")
    publish(workspace, test_fold=f"{folder}/panel", axis_labels=f"{folder}/axis_labels")
    return read_table(workspace.spark, f"{folder}/panel")


def fit_forecaster(panel: DataFrame, all_windows: bool = False, epochs: int = 200, seed: int = 0) -> TrainResult:
    """Fits the shared model on the panel's training fold and stores nothing."""
    samples = Workspace(panel.sparkSession).checkpoint(training_samples(panel, all_windows))
    config = TrainConfig(arch=MULTISTEP, optimizer="adam", epochs=epochs, batch_size=32, patience=10, seed=seed)
    return fit(samples, config, output_bias=target_means(samples, MULTISTEP.outputs))


def model_table(spark: SparkSession, tables_dir: str) -> str:
    """Path of the lasting model table, which starts with the folder's stored versions."""
    t = Tables(spark, tables_dir)
    path = t.workspace.path("forecaster/models")
    seed_table(spark, path, t.model_versions())
    return path


def store_version(workspace: Workspace, table: str, result: TrainResult) -> str:
    """Appends a fitted model to the model table as a version of its own, saved at the first
    free second, and its epoch history to the history table; returns the version."""
    used = {r[0] for r in read_table(workspace.spark, table, MODEL_SCHEMA).select("version").distinct().collect()}
    saved_at = dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
    while version_of(saved_at) in used:
        saved_at += dt.timedelta(seconds=1)
    history = history_frame(workspace.spark, result).withColumn("version", F.lit(version_of(saved_at)))
    history.coalesce(1).write.mode("append").parquet(workspace.path("forecaster/history"))
    register_model(workspace.spark, table, result.params, saved_at)
    return version_of(saved_at)


def train_forecaster(spark: SparkSession, tables_dir: str, all_windows: bool = False,
                     epochs: int = 200, seed: int = 0) -> DataFrame:
    """Fits the shared model, saves the test fold and labels, and appends the model
    to the lasting model table; returns the new version's tensors."""
    ws, panel = _workspace(spark, tables_dir), current_panel(spark, tables_dir)
    save_test_fold(ws, panel)
    table = model_table(spark, tables_dir)
    version = store_version(ws, table, fit_forecaster(panel, all_windows, epochs, seed))
    return read_table(spark, table, MODEL_SCHEMA).where(F.col("version") == F.lit(version))


def history_frame(spark: SparkSession, result: TrainResult) -> DataFrame:
    rows = [(h["epoch"], h["loss"], h["val_loss"], h["mae"], h["val_mae"]) for h in result.history]
    finite = [(r[2] if not math.isnan(r[2]) else math.inf) for r in rows]
    best = (finite.index(min(finite)) + 1) if rows else None
    return spark.createDataFrame(
        [(*r, best) for r in rows],
        "epoch int, loss double, val_loss double, mae double, val_mae double, best_epoch int")


def run_train_forecaster(spark: SparkSession, tables_dir: str) -> DataFrame:
    return train_forecaster(spark, tables_dir)


def run_train_forecaster_all_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return train_forecaster(spark, tables_dir, all_windows=True)


def run_axis_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saves the test fold with its labels and returns the labels."""
    ws = _workspace(spark, tables_dir)
    save_test_fold(ws, current_panel(spark, tables_dir))
    path = published_paths(ws, "axis_labels")["axis_labels"]
    return spark.read.schema("axis string, position int, label string").json(path)


def run_training_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history_frame(spark, fit_forecaster(current_panel(spark, tables_dir)))


def _scoring_inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, dict]:
    """Test fold and the newest stored model's weights."""
    return test_fold(current_panel(spark, tables_dir)), newest_params(Tables(spark, tables_dir).model_versions())


def run_score_last_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    fold, params = _scoring_inputs(spark, tables_dir)
    return score_windows(fold_last_windows(fold), params)


def run_evaluate_forecaster(spark: SparkSession, tables_dir: str) -> DataFrame:
    fold, params = _scoring_inputs(spark, tables_dir)
    return evaluate(fold_last_windows(fold), params)


def run_backtest_forecaster(spark: SparkSession, tables_dir: str) -> DataFrame:
    fold, params = _scoring_inputs(spark, tables_dir)
    return evaluate(fold_windows(fold), params, by=["window_start"])


def run_forecast_error_by_neighbourhood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test-fold error of the newest model per neighbourhood over every test
    window, worst (highest squared error) first."""
    fold, params = _scoring_inputs(spark, tables_dir)
    errors = evaluate(fold_windows(fold), params, by=["Neighborhood"])
    return rank_by(errors, [F.col("mse").desc(), F.col("Neighborhood").asc()])


def run_forecast_error_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test-fold error of the newest model per category over every test window."""
    fold, params = _scoring_inputs(spark, tables_dir)
    return category_errors(fold_windows(fold), params)


def run_forecast_next_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    panel = current_panel(spark, tables_dir)
    return next_year(panel, newest_params(Tables(spark, tables_dir).model_versions()))


def current_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest model's rounded forecast, for jobs that only read it."""
    fold, params = _scoring_inputs(spark, tables_dir)
    return _workspace(spark, tables_dir).checkpoint(round_forecast(score_windows(fold_last_windows(fold), params)))


def write_forecast(workspace: Workspace, panel: DataFrame, models: DataFrame) -> tuple[str, str]:
    """Writes the forecast that the newest of ``models`` makes from the panel's saved test
    fold to a new folder; returns the folder and the version."""
    newest = latest_model(models).collect()
    if not newest:
        raise ValueError("the model table holds no version")
    fold = save_test_fold(workspace, panel)
    path = workspace.fresh("forecast")
    write_table(round_forecast(score_windows(fold_last_windows(fold), params_from_rows(newest, MULTISTEP))), path, truncate=True)
    return path, newest[0]["version"]


def run_publish_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publishes the newest stored model's forecast as ``forecast``, replacing the earlier one."""
    ws = _workspace(spark, tables_dir)
    path, _ = write_forecast(ws, current_panel(spark, tables_dir), Tables(spark, tables_dir).model_versions())
    publish(ws, forecast=path)
    return read_table(spark, path)


def train_and_publish(spark: SparkSession, tables_dir: str, epochs: int = 200) -> DataFrame:
    """Trains on the current panel, appends the model to the lasting model table, and publishes
    the forecast of the newest version in that table, which every row names."""
    ws, panel, table = _workspace(spark, tables_dir), current_panel(spark, tables_dir), model_table(spark, tables_dir)
    store_version(ws, table, fit_forecaster(panel, epochs=epochs))
    path, version = write_forecast(ws, panel, read_table(spark, table, MODEL_SCHEMA))
    publish(ws, forecast=path)
    return read_table(spark, path).withColumn("version", F.lit(version))


def run_train_and_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    return train_and_publish(spark, tables_dir)


def default_request(forecast: DataFrame) -> tuple[str | None, list[str]]:
    """The first published neighbourhood and a mixed list of category names."""
    row = forecast.agg(F.min("Neighborhood")).collect()[0]
    return row[0], ["sexual crime", "burglary", "robbery_with_violence", "burglary", "arson"]


def run_forecast_for_neighbourhood(spark: SparkSession, tables_dir: str) -> DataFrame:
    forecast = current_forecast(spark, tables_dir)
    name, cats = default_request(forecast)
    return forecast_for_neighbourhood(forecast, name, cats)


def run_forecast_for_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    forecast = current_forecast(spark, tables_dir)
    return answer_requests(Tables(spark, tables_dir).forecast_requests(), forecast)


def run_write_forecast_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the published forecast to a warehouse table with truncate, then
    appends it once more: every forecast row ends up twice."""
    forecast = current_forecast(spark, tables_dir)
    path = _workspace(spark, tables_dir).fresh("warehouse/forecast")
    write_table(forecast, path, truncate=True)
    write_table(forecast, path, truncate=False)
    return read_table(spark, path)


# ---------------------------------------------------------------- prototype model

def fit_next_step(spark: SparkSession, tables_dir: str, epochs: int = 75, seed: int = 0) -> TrainResult:
    """Fits the next-month model on one borough's train-fold windows and
    records its test-fold error beside the history."""
    t = Tables(spark, tables_dir)
    raw = t.victim_reports()
    borough, category = default_area(raw)
    windows = next_step_windows(area_series(raw, borough, category))
    ws = t.workspace
    windows = ws.checkpoint(windows)
    train = windows.where(F.col("fold") == "train")
    n = train.count()
    cut = math.floor(n * (1.0 - VALIDATION_FRACTION))
    samples = train.select(F.col("sample").alias("position"), "x", F.array("y").alias("y"),
                           (F.col("sample") >= F.lit(cut)).alias("validation"))
    config = TrainConfig(arch=NEXT_STEP, optimizer="rmsprop", epochs=epochs, batch_size=256, patience=10,
                         seed=seed)
    result = fit(samples, config, output_bias=target_means(samples, NEXT_STEP.outputs))
    test = windows.where(F.col("fold") == "test").select("colonia_datos", "x", F.array("y").alias("y"))
    scored = error_sums(score(test, result.params, NEXT_STEP, ["colonia_datos", "y"]))
    metrics = scored.agg((F.sum("se") / F.sum("elems")).alias("mse"), (F.sum("ae") / F.sum("elems")).alias("mae"),
                         F.count(F.lit(1)).alias("samples"))
    folder = ws.fresh("next_step")
    metrics.write.parquet(f"{folder}/test_error")
    history_frame(spark, result).write.parquet(f"{folder}/history")
    return result


def run_fit_next_step(spark: SparkSession, tables_dir: str) -> DataFrame:
    result = fit_next_step(spark, tables_dir)
    rows = [(name, [int(d) for d in v.shape], [float(x) for x in v.ravel()]) for name, v in result.params.items()]
    return spark.createDataFrame(rows, "tensor string, shape array<int>, values array<double>")
