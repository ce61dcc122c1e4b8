"""Late reports, model comparison, forecast ranges, heat cells and spelling variants
against hand-worked values and plain loops.  All counts and names are made up."""

import datetime as dt
import math
import random

import numpy as np
import pytest

from tests.helpers import norm, spark_rows
from tests.test_forecast_errors import _panel
from vigia.models.lstm import MULTISTEP, forward, init_params
from vigia.operators.ordering import sample_rows
from vigia.plans import cleaning, forecast, mapping, outlook, places, reporting_delay, sequences
from vigia.plans.registry import tensor_rows
from vigia.schemas import CATEGORIES, CATEGORY_COLUMNS, POINT_SCHEMA, RAW_SCHEMA, SAMPLING_DROP
from vigia.session import Workspace


def test_young_months_grow_as_older_ones_did(spark):
    month = lambda m: dt.date(2022, m, 1)
    # January: 4 filed at once, 4 a month later.  February: 6 and 2.  March, the newest: 5.
    rows = [(month(1), month(1))] * 4 + [(month(1), month(2))] * 4 + [(month(2), month(2))] * 6 + [(month(2), month(3))] * 2 + [(month(3), month(3))] * 5
    incidents = spark.createDataFrame([(m, f, "fraud") for m, f in rows], "year_month date, filed date, Category string")
    got = {(r["year_month"].month, r["Category"]): (r["filed"], r["estimated"]) for r in reporting_delay.estimate_unfiled(incidents).collect()}
    assert len(got) == 30 and got[1, "fraud"] == got[2, "fraud"] == (8, 8.0) and got[1, "threats"] == (0, 0.0)
    assert got[3, "fraud"] == (5, pytest.approx(5 * 16 / 10))
    assert reporting_delay.estimate_unfiled(incidents.limit(0)).count() == 0


@pytest.fixture(scope="module")
def case(spark):
    panel = _panel(spark)
    models = {dt.datetime(2023, 1, d, tzinfo=dt.timezone.utc): init_params(MULTISTEP, d, output_bias=np.full(10, 2.0)) for d in (1, 2, 3)}
    windows = sequences.panel_windows(panel, folds=("test",)).collect()
    return panel, models, windows, *(np.array([r[c] for r in windows], float) for c in ("x", "y"))


def test_versions_are_compared_with_last_year(spark, case, monkeypatch):
    panel, models, windows, x, y = case
    monkeypatch.setattr(outlook, "VERSIONS_AT_ONCE", 2)
    table = None
    for saved_at, params in models.items():
        rows = tensor_rows(spark, params, saved_at)
        table = rows if table is None else table.unionByName(rows)
    lacking = table.where("version like '20230101%' and tensor <> 'dense/bias'").selectExpr("'x' version", "saved_at", "tensor", "shape", "values")
    test = sequences.panel_windows(panel, folds=("test",))
    got = {r["version"]: norm((r["mse"], r["mae"], r["samples"])) for r in outlook.compare_versions(test, table.unionByName(lacking)).collect()}
    guesses = {f"202301{t.day:02}-000000": forward(p, x, MULTISTEP)[0] for t, p in models.items()} | {"last year": x}
    assert got == {v: norm((float(((g - y) ** 2).mean()), float(abs(g - y).mean()), len(windows))) for v, g in guesses.items()}
    short = sequences.panel_windows(_panel(spark, months=14), folds=("test",))
    assert outlook.compare_versions(short, table).count() == 0


def test_ranges_and_outlook_match_plain_loops(spark, case):
    panel, models, windows, x, y = case
    params = next(iter(models.values()))
    errors = y - forward(params, x, MULTISTEP)[0]
    names = np.array([r["Neighborhood"] for r in windows])
    counts = {}
    for r in panel.orderBy("year_month").collect():
        counts.setdefault(r["Neighborhood"], []).append([r[c] for c in CATEGORY_COLUMNS])
    rows = {(r["Neighborhood"], r["year_month"], r["Category"]): r for r in outlook.forecast_ranges(panel, params).collect()}
    about = {r["Neighborhood"]: r for r in outlook.neighbourhood_outlook(panel, params).collect()}
    assert len(rows) == len(counts) * 120 and len(about) == len(counts)
    for name, months in counts.items():
        ahead = forward(params, np.array([months[-12:]], float), MULTISTEP)[0][0]
        year = np.sum(months[-12:], axis=0)
        assert about[name]["last_year"] == year.sum() and about[name]["next_year"] == pytest.approx(ahead.sum())
        assert about[name]["main_category"] == (CATEGORIES[int(np.argmax(year))] if year.any() else None)
        for k, category in enumerate(CATEGORIES):
            pool = np.sort(errors[names == name, :, k].ravel())
            for step in range(12):
                r = rows[name, dt.date(2023 + (3 + step) // 12, (3 + step) % 12 + 1, 1), category]
                bounds = [max(0, ahead[step, k] + pool[math.ceil(len(pool) * t / 10) - 1]) for t in (1, 9)]
                assert [r["expected"], r["low"], r["high"]] == pytest.approx([ahead[step, k], *bounds])
    assert outlook.neighbourhood_outlook(_panel(spark, months=11), params).count() == 0
    assert outlook.forecast_ranges(_panel(spark, months=14), params).count() == 0


def halved(lat, lon, length=6):
    """Geohash by halving both ranges in turn."""
    ranges, bits = [[-180.0, 180.0], [-90.0, 90.0]], ""
    for i in range(5 * length):
        span = ranges[i % 2]
        middle = sum(span) / 2
        above = (lon, lat)[i % 2] >= middle
        span[not above] = middle
        bits += str(int(above))
    return "".join("0123456789bcdefghjkmnpqrstuvwxyz"[int(bits[i:i + 5], 2)] for i in range(0, len(bits), 5)), sum(ranges[1]) / 2, sum(ranges[0]) / 2


def test_heat_cells_match_halving(spark):
    assert halved(19.4326, -99.1332)[0] == "9g3w81"
    draw = random.Random(7)
    places_ = [(19.4326, -99.1332), (90.0, 180.0), (-90.0, -180.0), (45.0, 90.0), (np.nextafter(45.0, 0), np.nextafter(90.0, 0))]
    places_ += [(draw.uniform(-90, 90), draw.uniform(-180, 180)) for _ in range(200)]
    edges = [(draw.randrange(1, 1 << 15) * 180 / (1 << 15) - 90, draw.randrange(1, 1 << 15) * 360 / (1 << 15) - 180) for _ in range(100)]
    places_ += edges + [(float(np.nextafter(a, -200)), float(np.nextafter(b, -200))) for a, b in edges]
    places_ = [(float(a), float(b)) for a, b in places_ if a and b]
    unplaced = [(0.0, -99.0), (19.0, 0.0), (float("nan"), -99.0), (19.0, float("nan")), (91.0, 5.0), (None, None)]
    rows = [(2021, 1, None, c, a, b) for a, b in places_ + unplaced for c in ("fraud", None, None)]
    got = {(r["cell"], r["Categoria"]): r for r in mapping.heat_cells(spark.createDataFrame(rows, POINT_SCHEMA)).collect()}
    want = {}
    for a, b in places_:
        cell, *center = halved(a, b)
        want.setdefault(cell, [0, center])[0] += 1
    assert {k: (r["points"], [r["center_latitud"], r["center_longitud"]]) for k, r in got.items()} == {
        (cell, c): (n * times, center) for cell, (n, center) in want.items() for c, times in (("fraud", 1), (None, 2))}


def test_spellings_of_one_place_share_the_most_frequent(spark):
    names = {"A || PEÑÓN": 3, "A || Peñon": 3, "a ||  penon ": 1, "B || PEÑÓN": 9, "A || PEÑON": 2, "A || 'PEÑÓN'": 4, "C || X": 1, "C || x\t": 2}
    rows = spark.createDataFrame([(n,) for n, times in names.items() for _ in range(times)], "Neighborhood string")
    got = {r["Neighborhood"]: (r["incidents"], r["keep"]) for r in places.spelling_variants(rows).collect()}
    first = {n: "A || PEÑÓN" for n in ("A || PEÑÓN", "A || Peñon", "a ||  penon ", "A || PEÑON")} | {n: "C || x\t" for n in ("C || X", "C || x\t")}
    assert got == {n: (names[n], keep) for n, keep in first.items()}


def test_sample_merges_whole_rows_only_near_it(spark, monkeypatch):
    # Made-up reports: some twice under another id, some without sex or age, some with an impossible age.
    values = {"id_carpeta": "id", "delito_texto": "'ROBO'", "categoria_fuente": "if(k % 3 = 0, null, 'ROBO')",
              "sexo": "if(k % 4 = 0, null, 'Femenino')", "edad": "if(k % 5 = 0, null, k % 130)", "tipo_persona": "'FISICA'",
              "anio_hecho": "2020", "latitud": "if(k % 7 = 0, null, 19 + k / 10000)", "longitud": "-99 - k / 10000"}
    raw = spark.range(3000).selectExpr("id", "id % 2000 AS k").selectExpr(
        *[f"cast({values.get(f.name, 'null')} AS {f.dataType.simpleString()}) AS {f.name}" for f in RAW_SCHEMA])
    whole = cleaning.sampling_rows(raw)
    ages = cleaning.merged_age_mean(raw, SAMPLING_DROP).first()
    assert ages["rows"] == whole.count() == 1500
    expected = sorted(sample_rows(whole, 50, 3).where("categoria_fuente = 'ROBO'").select("latitud", "longitud").collect())
    stored, checkpoint = [], Workspace.checkpoint

    def measured(self, df):
        stored.append((table := checkpoint(self, df)).count())
        return table

    monkeypatch.setattr(Workspace, "checkpoint", measured)
    assert sorted(mapping.sampled_points(raw, "robo", n=50, seed=3).collect()) == expected and 0 < len(expected) < 50
    assert stored == [50]
    assert spark_rows(sample_rows(whole, 50, 3, among=10 ** 6)) == spark_rows(sample_rows(whole, 50, 3))  # far fewer rows than told
    nobody = raw.where("edad IS NULL")
    assert mapping.sampled_points(nobody, "robo", n=50).count() > 0 == mapping.sampled_points(raw.limit(0), "robo").count()


def test_sampled_points_come_from_the_sample(spark, data_root):
    from vigia.sources.tables import Tables

    raw = Tables(spark, f"{data_root}/sf0.001").victim_reports(after=2018)
    everything = mapping.sampled_points(raw, ".", n=10 ** 6).count()
    assert mapping.sampled_points(raw, ".", n=100).count() <= 100 < everything
    assert sorted(mapping.sampled_points(raw, "asalto").collect()) == sorted(mapping.run_sampled_points(spark, f"{data_root}/sf0.001").collect())
    assert mapping.sampled_points(raw, "ROBO", n=10 ** 6).count() == mapping.sampled_points(raw, "robo", n=10 ** 6).count() < everything
    assert forecast.run_forecast_next_year(spark, f"{data_root}/sf0.001").groupBy("Neighborhood").count().where("count <> 12").count() == 0
