"""Forecast rows and API answers, the borough series and its next-month
windows, model registration and warehouse writes, against answers worked
out by hand or by plain Python loops."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import numpy as np

from vigia.models.scoring import step_rows
from vigia.plans import forecast, registry, sequences
from vigia.schemas import CATEGORY_COLUMNS, RAW_SCHEMA
from vigia.sources.io import read_table, write_table


def _forecast(spark):
    # Made-up published forecast: two neighbourhoods, three months.
    rows = []
    for j, n in enumerate(["A || X", "B || Y"]):
        for k in range(3):
            rows.append((n, dt.date(2023, 1 + k, 1), *[100 * j + 10 * i + k for i in range(10)]))
    cols = ", ".join(f"{c} bigint" for c in CATEGORY_COLUMNS)
    return spark.createDataFrame(rows, f"Neighborhood string, year_month date, {cols}")


def test_step_rows_are_dated_and_rounded_half_to_even(spark):
    pred = [0.5, 1.5, 2.5, -0.0, 3.49, 3.5, 4.5, 10.0, 0.0, 1.0] + [i + 0.5 for i in range(10)]
    df = spark.createDataFrame([("N1", dt.date(2022, 11, 1), pred)],
                               "Neighborhood string, _start date, pred array<double>")
    rows = step_rows(df, ["Neighborhood"], "_start", CATEGORY_COLUMNS, 2, rounded=True).orderBy("year_month").collect()
    assert [r["year_month"] for r in rows] == [dt.date(2022, 11, 1), dt.date(2022, 12, 1)]
    assert [rows[0][c] for c in CATEGORY_COLUMNS] == [0, 2, 2, 0, 3, 4, 4, 10, 0, 1]
    assert [rows[1][c] for c in CATEGORY_COLUMNS] == [round(i + 0.5) for i in range(10)]


def test_forecast_for_one_neighbourhood(spark):
    names = ["sexual crime", "burglary", "robbery_with_violence", "burglary", "arson"]
    got = forecast.forecast_for_neighbourhood(_forecast(spark), "A || X", names).collect()
    cats = {"sexual_crime", "burglary", "robbery_with_violence"}
    want = {("A || X", dt.date(2023, 1 + k, 1), c, 10 * CATEGORY_COLUMNS.index(c) + k) for k in range(3) for c in cats}
    assert sorted(tuple(r) for r in got) == sorted(want)


def test_answer_requests_matches_a_loop(spark):
    f = _forecast(spark)
    requests = [(1, "A || X", ["burglary", "fraud", "burglary"]), (2, "B || Y", ["arson"]), (3, None, ["fraud"]),
                (4, "C || Z", ["fraud"]), (5, "B || Y", ["sexual crime", "sexual_crime", None]), (6, "A || X", []),
                (7, "A || X", None)]
    df = spark.createDataFrame(requests, "request_id long, neighbourhood string, crime_types array<string>")
    got = sorted(tuple(r) for r in forecast.answer_requests(df, f).collect())
    table = [r.asDict() for r in f.collect()]
    want = []
    for rid, name, types in requests:
        cats = {forecast.ACCEPTED_NAMES[t] for t in (types or []) if t in forecast.ACCEPTED_NAMES}
        for row in table:
            if row["Neighborhood"] == name:
                want += [(rid, row["year_month"], c, row[c]) for c in cats]
    assert got == sorted(want)


def _raw(spark, rows):
    names = [f.name for f in RAW_SCHEMA.fields]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], RAW_SCHEMA)


def test_area_series_fills_gaps_on_a_shared_calendar(spark):
    # Made-up reports of one borough and source category, plus rows the series must skip.
    def r(i, colonia, year, month, borough="B1", category="ROBO"):
        return {"id_carpeta": i, "categoria_fuente": category, "anio_hecho": year, "mes_hecho": month,
                "alcaldia_hechos": borough, "colonia_datos": colonia}
    rows = [r(1, "C1", 2019.0, "Enero"), r(2, "C1", 2019.0, "Enero"), r(3, "C1", 2019.0, "Marzo"),
            r(4, "C2", 2019.0, "Febrero"), r(5, "C2", 2019.0, "Junio", borough="B2"),
            r(6, "C2", 2019.0, "Abril", category="FRAUDE"), r(7, "C1", 2018.0, "Mayo"),
            r(8, "C1", 2019.0, "Foo"), r(9, None, 2019.0, "Enero")]
    got = {x["colonia_datos"]: (x["first_month"], list(x["series"]))
           for x in sequences.area_series(_raw(spark, rows), "B1", "ROBO").collect()}
    assert got == {"C1": (dt.date(2019, 1, 1), [2, 0, 1]), "C2": (dt.date(2019, 1, 1), [0, 1, 0])}


def test_next_step_windows_match_a_loop(spark):
    rng = np.random.default_rng(3)
    months = 40
    series = {f"C{k}": [int(v) for v in rng.integers(0, 9, months)] for k in (3, 1, 2)}
    df = spark.createDataFrame([(k, dt.date(2019, 1, 1), v) for k, v in series.items()],
                               "colonia_datos string, first_month date, series array<bigint>")
    got = sorted((r["fold"], r["colonia_datos"], r["window_start"], r["sample"], tuple(r["x"]), r["y"])
                 for r in sequences.next_step_windows(df).collect())
    split = sequences.Split(months)
    ranks = {k: i for i, k in enumerate(sorted(series))}
    want = []
    for fold in ("train", "test"):
        lo, hi = split.bounds(fold)
        for w, a in enumerate(range(0, hi - lo - 13)):  # windows stop once start + 13 reaches the fold length
            s = lo + a
            start = dt.date(2019 + s // 12, s % 12 + 1, 1)
            for k, v in series.items():
                want.append((fold, k, start, w * len(series) + ranks[k], tuple(float(x) for x in v[s:s + 12]),
                             float(v[s + 12])))
    assert got == sorted(want)


def test_register_model_appends_once_and_latest_reads_back(spark):
    table = os.path.join(tempfile.mkdtemp(prefix="vigia-models-"), "models")
    one = {"a": np.arange(6.0).reshape(2, 3), "b": np.array([0.25])}
    two = {"a": np.ones((2, 3)), "b": np.array([-1.5])}
    t1 = dt.datetime(2023, 1, 2, 3, 4, 5, tzinfo=dt.timezone.utc)
    t2 = dt.datetime(2023, 2, 1, tzinfo=dt.timezone.utc)
    registry.register_model(spark, table, one, t1)
    registry.register_model(spark, table, one, t1)
    models = registry.register_model(spark, table, two, t2)
    assert models.count() == 4
    latest = {r["tensor"]: np.asarray(r["values"]).reshape(r["shape"]) for r in registry.latest_model(models).collect()}
    assert {r["version"] for r in registry.latest_model(models).collect()} == {"20230201-000000"}
    assert set(latest) == {"a", "b"} and all(np.array_equal(latest[k], two[k]) for k in two)


def test_warehouse_replace_and_append(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="vigia-wh-"), "t")
    df = spark.createDataFrame([(1, "á,\"b\""), (2, None)], "`a b` int, c string")
    write_table(df, path, truncate=True)
    write_table(df, path, truncate=False)
    assert sorted(tuple(r) for r in read_table(spark, path).collect()) == sorted([(1, "á,\"b\""), (2, None)] * 2)
    write_table(df, path, truncate=True)
    back = read_table(spark, path)
    assert back.columns == ["a_b", "c"] and back.count() == 2
