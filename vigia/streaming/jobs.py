"""Structured Streaming jobs: incident counts kept current while raw reports
arrive, and map selections and forecast requests answered as they arrive.

Each job keeps its progress and state in a checkpoint under the shared
folder.  Answers go to exactly-once sinks: the file sink's commit log for
appended answers, and an update by key for the counts table, so a restart
after a stop neither repeats nor misses a row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vigia.functions.columns import compound_key, month_bucket, parse_date, row_digest
from vigia.operators.filters import drop_columns, exclude_value, keep_after, keep_present
from vigia.operators.joins import bounded_broadcast, recode
from vigia.plans.cleaning import YEAR_BOUND, city_persons
from vigia.plans.forecast import answer_requests, current_forecast
from vigia.plans.mapping import CUBE_BROADCAST_ROWS, answer_selections, stored_cube
from vigia.plans.panel import counted_rows
from vigia.schemas import CATEGORIES, CLEANING_DROP, IGNORE, RAW_SCHEMA
from vigia.session import Workspace
from vigia.sources.io import conform
from vigia.sources.published import upsert, upserted_table
from vigia.sources.tables import Tables



def table_stream(spark: SparkSession, tables_dir: str, name: str, schema: StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Streams the files of table ``<dir>/<name>.parquet`` as they arrive.

    The glob matches the table whether it is one file or a folder of files.
    """
    reader = spark.readStream.schema(schema).option("basePath", tables_dir.rstrip("/"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{tables_dir.rstrip('/')}/{name}.parque[t]")


def monthly_count_updates(raw: DataFrame, lookup: DataFrame) -> DataFrame:
    """Counts per (month, category, neighbourhood) over a stream of raw rows.

    Repeated rows are removed over the dropped-column projection by a
    stateful deduplication, so copies arriving in different micro-batches
    still count once.  Reports that can't be counted, for want of a month, a neighbourhood or
    a listed category, never reach it, and it shuffles and keeps a digest of each report
    instead of all its columns.  The age repair does not bear on counts and is skipped.
    The reports carry no arrival time to bound that state by a watermark,
    so it holds one digest per distinct report: on a cluster, run the stream
    with the RocksDB state store, which keeps it on local disk and in the
    checkpoint rather than in executor memory.
    """
    wanted = keep_present(keep_after(city_persons(raw), "anio_hecho", YEAR_BOUND), "sexo")
    rows = drop_columns(wanted, CLEANING_DROP)
    month, place = month_bucket(parse_date("fecha_hecho")), compound_key("alcaldia_hechos", "colonia_datos")
    rows = rows.select(*row_digest(rows.columns), "delito_texto", month.alias("Date"), place.alias("Neighborhood"))
    rows = keep_present(keep_present(rows, "Date"), "Neighborhood")
    listed = lookup.where(F.col("new_cats").isin(list(CATEGORIES))).select(F.col("Delito").alias("delito_texto")).distinct()
    rows = rows.join(bounded_broadcast(listed), "delito_texto", "left_semi").dropDuplicates(["digest_1", "digest_2"])
    rows = exclude_value(recode(rows, lookup, "delito_texto"), "new_cats", IGNORE)
    clean = rows.select("Date", F.col("new_cats").alias("Category"), "Neighborhood")
    return (counted_rows(clean).groupBy("year_month", "Category", "Neighborhood")
            .agg(F.count(F.lit(1)).alias("Count")))


def run_counts_stream(raw: DataFrame, lookup: DataFrame, ws: Workspace, name: str = "monthly_counts",
                      available_now: bool = True) -> DataFrame:
    """Runs the counts stream until the available input is consumed and
    returns the counts table.

    Each batch brings the new totals of the counts that changed, and only months with such
    a count are written again.  A batch repeated after a stop sets the same totals once more.
    State that holds whole reports, under ``checkpoint``, can't be continued: such a stream starts
    over with the first file and sets all totals anew.
    """
    table, keys = f"streams/{name}/table", ["year_month", "Category", "Neighborhood"]
    counts = monthly_count_updates(raw, lookup)

    def update(batch: DataFrame, batch_id: int) -> None:
        upsert(ws, table, batch, keys, "year_month")

    writer = (counts.writeStream.outputMode("update").foreachBatch(update)
              .option("checkpointLocation", ws.path(f"streams/{name}/digests")))
    query = (writer.trigger(availableNow=True) if available_now else writer).start()
    query.awaitTermination()
    return upserted_table(ws, table, counts.schema)


def run_answer_stream(answers: DataFrame, ws: Workspace, name: str) -> DataFrame:
    """Appends a stream's answers to an exactly-once file sink and returns the
    sink table once the available input is consumed."""
    spark = answers.sparkSession
    sink = ws.path(f"streams/{name}/answers")
    query = (answers.writeStream.format("parquet").outputMode("append")
             .option("checkpointLocation", ws.path(f"streams/{name}/checkpoint"))
             .trigger(availableNow=True).start(sink))
    query.awaitTermination()
    return spark.read.parquet(sink)


# ---------------------------------------------------------------- jobs

def run_stream_monthly_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    raw = conform(table_stream(spark, tables_dir, "victim_reports", RAW_SCHEMA), RAW_SCHEMA, "victim reports")
    return run_counts_stream(raw, t.offence_lookup(), t.workspace)


def run_stream_selection_point_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answers streamed map selections from a cube of the static point table."""
    t = Tables(spark, tables_dir)
    cube = bounded_broadcast(stored_cube(spark, tables_dir, "streams/selection_points/cube"), CUBE_BROADCAST_ROWS)
    selections = table_stream(spark, tables_dir, "map_selections", t.map_selections().schema)
    answers = answer_selections(selections, cube).select("selection_id", "points")
    return run_answer_stream(answers, t.workspace, "selection_points")


def run_stream_forecast_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answers streamed forecast requests from the published forecast table."""
    t = Tables(spark, tables_dir)
    forecast = current_forecast(spark, tables_dir)
    requests = table_stream(spark, tables_dir, "forecast_requests", t.forecast_requests().schema)
    return run_answer_stream(answer_requests(requests, forecast), t.workspace,
                             "forecast_requests")
