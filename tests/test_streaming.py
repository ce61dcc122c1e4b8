"""Streaming counts equal the batch counts whatever the batch split, with
copies of a row arriving in different micro-batches, and across a restart."""

from __future__ import annotations

import os
import re
import tempfile

from tests.helpers import spark_rows
from vigia.plans import cleaning, panel
from vigia.schemas import RAW_SCHEMA
from vigia.session import Workspace
from vigia.sources.io import conform
from vigia.sources.tables import Tables
from vigia.streaming.jobs import monthly_count_updates, run_counts_stream, table_stream


def _split_reports(spark, source: str, folder: str, parts: int):
    raw = Tables(spark, source).victim_reports()
    copies = raw.limit(40)
    table = os.path.join(folder, "victim_reports.parquet")
    for k in range(parts):
        chunk = raw.where(f"pmod(hash(id_carpeta), {parts}) = {k}")
        if k == parts - 1:
            chunk = chunk.unionByName(copies)
        chunk.coalesce(1).write.mode("append").parquet(table)
    return raw.unionByName(copies)


def _stream(spark, folder, ws):
    raw = conform(table_stream(spark, folder, "victim_reports", RAW_SCHEMA, max_files_per_trigger=1), RAW_SCHEMA)
    lookup = Tables(spark, folder).offence_lookup()
    return run_counts_stream(raw, lookup, ws)


def test_stream_counts_equal_batch_counts_across_batches_and_restart(spark, data_root):
    source = os.path.join(data_root, "sf0.001")
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    Tables(spark, source).offence_lookup().write.parquet(os.path.join(folder, "offence_lookup.parquet"))
    ws = Workspace(spark, base=os.path.join(folder, "shared"))
    all_rows = _split_reports(spark, source, folder + "/first", 2)
    first = conform(spark.read.parquet(os.path.join(folder, "first", "victim_reports.parquet")), RAW_SCHEMA)
    first.write.mode("append").parquet(os.path.join(folder, "victim_reports.parquet"))
    lookup = Tables(spark, folder).offence_lookup()
    want_first = spark_rows(panel.sparse_counts(cleaning.clean_incidents(first, lookup)))
    got_first = spark_rows(_stream(spark, folder, ws))
    assert got_first == want_first
    second = _split_reports(spark, source, folder + "/second", 3)
    conform(spark.read.parquet(os.path.join(folder, "second", "victim_reports.parquet")), RAW_SCHEMA) \
        .write.mode("append").parquet(os.path.join(folder, "victim_reports.parquet"))
    both = conform(all_rows, RAW_SCHEMA).unionByName(conform(second, RAW_SCHEMA))
    want = spark_rows(panel.sparse_counts(cleaning.clean_incidents(both, lookup)))
    got = spark_rows(_stream(spark, folder, ws))
    assert got == want


def test_reports_are_told_apart_by_a_digest(spark):
    # Made-up reports: the same one twice, others that differ in one value or only in where a value is
    # missing, and some that can't be counted.
    base = {"delito_texto": "FRAUDE", "sexo": "Femenino", "tipo_persona": "FISICA", "anio_hecho": 2020.0,
            "fecha_hecho": "2020-05-11", "alcaldia_hechos": "A", "colonia_datos": "X", "latitud": 19.5}
    changes = [{}, {"id_carpeta": 7}, {"edad": 30.0}, {"latitud": None, "longitud": 19.5}, {"categoria_fuente": "Mayo"},
               {"mes_hecho": "Mayo"}, {"fecha_hecho": "12/05/2020"}, {"delito_texto": "TWICE"},
               {"colonia_datos": None}, {"fecha_hecho": "?"}, {"delito_texto": "OTHER"}, {"delito_texto": None}]
    rows = [tuple((base | change).get(f) for f in RAW_SCHEMA.names) for change in changes]
    raw = spark.createDataFrame(rows, RAW_SCHEMA)
    lookup = spark.createDataFrame([("FRAUDE", "fraud"), ("TWICE", "threats"), ("TWICE", "threats"), ("TWICE", "ignore"),
                                    ("OTHER", "ignore"), ("OTHER", None)], "Delito string, new_cats string")
    got = spark_rows(monthly_count_updates(raw, lookup))
    assert got == spark_rows(panel.sparse_counts(cleaning.clean_incidents(raw, lookup)))
    assert [r[1:] for r in got] == [("fraud", "A || X", 6), ("threats", "A || X", 2)]
    folder = tempfile.mkdtemp(prefix="vigia-reports-")
    raw.write.parquet(os.path.join(folder, "victim_reports.parquet"))
    stream = monthly_count_updates(table_stream(spark, folder, "victim_reports", RAW_SCHEMA), lookup)
    keys = re.search(r"Deduplicate \[(.*?)\]", stream._jdf.queryExecution().analyzed().toString())[1]
    assert re.findall(r"(\w+)#", keys) == ["digest_1", "digest_2"]


def test_request_answers_arrive_once_across_a_restart(spark):
    import datetime as dt

    from vigia.plans.forecast import answer_requests
    from vigia.schemas import CATEGORY_COLUMNS
    from vigia.streaming.jobs import run_answer_stream

    # Made-up published forecast and requests, the requests arriving in two files.
    cols = ", ".join(f"{c} bigint" for c in CATEGORY_COLUMNS)
    forecast = spark.createDataFrame(
        [(n, dt.date(2023, m, 1), *[10 * i + m for i in range(10)]) for n in ("A || X", "B || Y") for m in (1, 2)],
        f"Neighborhood string, year_month date, {cols}")
    schema = "request_id long, neighbourhood string, crime_types array<string>"
    first = [(1, "A || X", ["fraud", "burglary"]), (2, "B || Y", ["arson"])]
    second = [(3, "B || Y", ["threats", "threats"]), (4, None, ["fraud"]), (5, "A || X", ["sexual crime"])]
    folder = tempfile.mkdtemp(prefix="vigia-requests-")
    table = os.path.join(folder, "forecast_requests.parquet")
    ws = Workspace(spark, base=os.path.join(folder, "shared"))

    def run():
        requests = table_stream(spark, folder, "forecast_requests", spark.createDataFrame([], schema).schema)
        return run_answer_stream(answer_requests(requests, forecast), ws, "requests")

    spark.createDataFrame(first, schema).coalesce(1).write.mode("append").parquet(table)
    once = spark_rows(run())
    spark.createDataFrame(second, schema).coalesce(1).write.mode("append").parquet(table)
    twice = spark_rows(run())
    batch = spark_rows(answer_requests(spark.createDataFrame(first + second, schema), forecast))
    assert once == spark_rows(answer_requests(spark.createDataFrame(first, schema), forecast))
    assert twice == batch and len(batch) == 8
