"""Results stay readable after later jobs ran over the same folder."""

from pyspark.sql import functions as F

from vigia.plans import cleaning, forecast, mapping, sequences
from vigia.plans.explore import run_publish_map_points
from vigia.sources.io import read_csv, write_csv
from vigia.sources.tables import Tables


def test_results_survive_later_jobs(spark, data_root):
    folder = f"{data_root}/sf0.001"
    series = sequences.run_category_series(spark, folder)
    matrices = sequences.run_neighbourhood_matrices(spark, folder)
    published = forecast.run_publish_forecast(spark, folder)
    answers = forecast.run_forecast_for_requests(spark, folder)
    clean = [cleaning.run_clean_incidents(spark, folder) for _ in range(2)]
    places = series.select("Neighborhood").distinct().count()
    joined = series.select("Neighborhood").join(matrices, "Neighborhood").join(published, "Neighborhood")
    assert joined.count() == 12 * places
    assert answers.join(published.select("year_month").distinct(), "year_month").count() == answers.count() > 0
    assert clean[0].count() == clean[1].count() > 0


def test_cleaning_scans_and_merges_the_raw_rows_once(spark, data_root):
    tables = Tables(spark, f"{data_root}/sf0.001")
    plan = cleaning.clean_incidents(tables.victim_reports(after=2018), tables.offence_lookup())._jdf.queryExecution().toString()
    assert "victim_reports" not in plan  # both branches read the stored merged rows
    scan = tables.victim_reports(after=2018)._jdf.queryExecution().toString()
    assert "GreaterThan(anio_hecho,2018.0)" in scan


def test_csv_keeps_line_breaks_in_text(spark, tmp_path):
    # Made-up text with the line breaks that a CSV reader tends to split at.
    rows = spark.createDataFrame([(1, "a\nb"), (2, "c\r\nd"), (3, "e\rf"), (4, ""), (5, None)], "k int, t string")
    write_csv(rows, str(tmp_path / "csv"))
    assert sorted(read_csv(spark, str(tmp_path / "csv"), rows.schema).collect()) == sorted(rows.collect())


def test_map_selection_reads_the_published_points(spark, data_root):
    folder = f"{data_root}/sf0.001"
    points = run_publish_map_points(spark, folder)
    assert mapping.publish_and_query_map(spark, folder, {"year_column": "ALL"}).count() == points.count()
    year = mapping.publish_and_query_map(spark, folder, {"year_column": 2021}).count()
    assert year == points.where(F.col("year_column") == 2021).count() > 0


def test_the_model_just_trained_makes_the_forecast(spark, data_root):
    folder = f"{data_root}/sf0.001"
    rows = forecast.train_and_publish(spark, folder, epochs=1)
    known = {r[0] for r in Tables(spark, folder).model_versions().select("version").distinct().collect()}
    versions = {r[0] for r in rows.select("version").distinct().collect()}
    assert len(versions) == 1 and not versions & known
    assert rows.groupBy("Neighborhood").count().where("count <> 12").count() == 0
