"""Tables found by name, and panels and models that live on from run to run."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.helpers import spark_rows
from vigia.plans import cleaning, explore, forecast, panel, panel_updates, refresh
from vigia.schemas import MODEL_SCHEMA
from vigia.session import Workspace
from vigia.sources.io import read_table
from vigia.sources.published import publish, published_names, published_paths, published_table, upsert, upserted_table
from vigia.sources.tables import Tables


@pytest.fixture
def workspace(spark):
    return Workspace(spark, base=tempfile.mkdtemp(prefix="vigia-test-"))


def test_names_lead_to_the_newest_complete_run(spark, workspace):
    with pytest.raises(LookupError):
        published_paths(workspace, "a")
    runs = [{name: workspace.fresh(name) for name in ("a", "b")} for _ in range(3)]
    for i, run in enumerate(runs):
        spark.range(i + 1).write.parquet(run["a"])
        if i < 2:  # the third run stops before its second table
            spark.range(10 * i).write.parquet(run["b"])
            publish(workspace, **run)
    assert published_paths(workspace, "a", "b") == {name: [path] for name, path in runs[1].items()}
    assert published_table(workspace, "a").count() == 2 and spark.read.parquet(runs[0]["a"]).count() == 1


@pytest.mark.parametrize("job,name", [
    (cleaning.run_clean_incidents, "clean_incidents"), (panel.run_monthly_panel, "monthly_panel"), (explore.run_publish_map_points, "map_data"),
    (explore.run_export_clean_csv, "clean_incidents_csv"), (forecast.run_publish_forecast, "forecast")])
def test_a_second_run_replaces_the_published_table(spark, data_root, job, name):
    workspace = Tables(spark, f"{data_root}/sf0.001").workspace
    first = job(spark, f"{data_root}/sf0.001")
    before = published_paths(workspace, name)[name]
    second = job(spark, f"{data_root}/sf0.001")
    after = published_paths(workspace, name)[name]
    assert before != after and all(f.startswith("file:" + after[0]) or after[0] in f for f in second.inputFiles())
    assert first.count() == second.count() > 0


def test_labels_lie_beside_the_saved_fold(spark, data_root):
    forecast.run_axis_labels(spark, f"{data_root}/sf0.001")
    paths = published_paths(Tables(spark, f"{data_root}/sf0.001").workspace, "test_fold", "axis_labels")
    assert os.path.dirname(paths["test_fold"][0]) == os.path.dirname(paths["axis_labels"][0])


def test_upserts_change_only_their_parts(spark, workspace):
    rows = lambda *r: spark.createDataFrame(r, "month string, k int, n int")
    upsert(workspace, "counts", rows(("1", 1, 5), ("1", 2, 6), ("2", 1, 7)), ["month", "k"], "month")
    kept = published_names(workspace)["counts/2"]
    upsert(workspace, "counts", rows(("1", 2, 8), ("3", 1, 9)), ["month", "k"], "month")
    upsert(workspace, "counts", rows(("1", 2, 8), ("3", 1, 9)).limit(0), ["month", "k"], "month")
    assert spark_rows(upserted_table(workspace, "counts", rows().schema)) == [("1", 1, 5), ("1", 2, 8), ("2", 1, 7), ("3", 1, 9)]
    assert published_names(workspace)["counts/2"] == kept


def test_updated_panel_equals_a_new_one(spark, data_root, workspace):
    tables = Tables(spark, f"{data_root}/odd" if os.path.isdir(f"{data_root}/odd") else f"{data_root}/sf0.001")
    raw, lookup = tables.victim_reports(after=2018), tables.offence_lookup()
    late = F.coalesce(refresh.filed_month() >= F.lit(dt.date(2022, 11, 1)), F.lit(False))
    # Copies of earlier reports under another case number, filed late.
    copies = raw.where(~late).limit(300).withColumn("id_carpeta", F.lit(-1).cast("long"))
    panel_updates.store_panel(workspace, raw.where(~late), lookup)
    before = spark_rows(published_table(workspace, "stored_panel"))
    changes = panel_updates.update_panel(workspace, raw.where(late).unionByName(copies), lookup)
    added = changes.agg(F.sum(F.col("after") - F.col("before"))).first()[0]
    after = published_table(workspace, "stored_panel")
    assert spark_rows(after) == spark_rows(panel.monthly_panel(cleaning.clean_incidents(raw, lookup, ages=False)))
    total = lambda rows: sum(sum(r[2:12]) for r in rows)
    assert added == total(spark_rows(after)) - total(before) > 0 and changes.where("before >= after").count() == 0
    paths = published_names(workspace)
    assert panel_updates.update_panel(workspace, raw.where(late), lookup).count() == 0 and published_names(workspace) == paths


def test_second_refresh_scores_with_the_model_that_the_first_one_trained(spark, data_root):
    folder = f"{data_root}/sf0.001"
    rows = {(r["run"], r["table_name"]): r for r in refresh.replay_last_refreshes(spark, folder, epochs=2).collect()}
    assert [rows[k]["current"] for k in sorted(rows)] == [False, False, True, True]
    version = rows[1, "forecast"]["version"]
    stored = {r[0] for r in Tables(spark, folder).model_versions().select("version").distinct().collect()}
    assert rows[2, "forecast"]["version"] == version and version not in stored
    assert rows[2, "map_data"]["rows"] > rows[1, "map_data"]["rows"] > 0
    workspace = Tables(spark, folder).workspace
    history = spark.read.parquet(workspace.path("forecaster/history")).where(F.col("version") == version)
    assert [r["epoch"] for r in history.orderBy("epoch").collect()] == [1, 2]
    models = read_table(spark, forecast.model_table(spark, folder), MODEL_SCHEMA)
    assert models.where(F.col("version") == version).count() == 7


def test_training_reports_its_best_epoch(spark):
    from vigia.models.training import TrainResult

    # Made-up losses; the second epoch is best for validation.
    epochs = [{"epoch": i, "loss": 1.0, "mae": 1.0, "val_loss": v, "val_mae": v} for i, v in enumerate([3.0, 1.0, 2.0, float("nan")], 1)]
    assert {r["best_epoch"] for r in forecast.history_frame(spark, TrainResult({}, epochs)).collect()} == {2}
