"""Per-neighbourhood and per-category forecast errors equal a plain NumPy
computation over the same windows, and weight back to the overall error."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from vigia.models.lstm import MULTISTEP, forward, init_params
from vigia.plans import forecast
from vigia.schemas import CATEGORY_COLUMNS


def _panel(spark, entities=7, months=51):
    # Made-up counts: a seasonal pattern scaled per entity, with one entity
    # all zeros and one with a single busy month.
    rows = []
    for e in range(entities):
        for t in range(months):
            d = dt.date(2019 + t // 12, t % 12 + 1, 1)
            if e == 0:
                vals = [0] * 10
            elif e == 1:
                vals = [50 if t == 45 else 0] * 10
            else:
                vals = [(e % 4) * (1 + (t + c) % 12) for c in range(10)]
            rows.append((f"B{e % 3} || N{e:02d}", d, *vals, e + 1))
    cols = ", ".join(f"{c} bigint" for c in CATEGORY_COLUMNS)
    return spark.createDataFrame(rows, f"Neighborhood string, year_month date, {cols}, Neighborhood_ID bigint")


@pytest.fixture(scope="module")
def case(spark):
    panel = _panel(spark)
    params = init_params(MULTISTEP, 5, output_bias=np.full(MULTISTEP.outputs, 2.0))
    windows = forecast.fold_windows(forecast.test_fold(panel))
    rows = windows.collect()
    x = np.array([np.array(r["x"], dtype=float) for r in rows])
    y = np.array([np.array(r["y"], dtype=float) for r in rows])
    pred, _ = forward(params, x, MULTISTEP)
    names = [r["Neighborhood"] for r in rows]
    return windows, params, names, pred.reshape(y.shape) - y


def test_errors_by_neighbourhood_match_numpy(case):
    windows, params, names, diff = case
    got = {r["Neighborhood"]: r for r in forecast.evaluate(windows, params, by=["Neighborhood"]).collect()}
    assert set(got) == set(names)
    for name in set(names):
        d = diff[[i for i, n in enumerate(names) if n == name]]
        assert got[name]["mse"] == pytest.approx(float(np.mean(d ** 2)), rel=1e-9)
        assert got[name]["mae"] == pytest.approx(float(np.mean(np.abs(d))), rel=1e-9)
        assert got[name]["samples"] == len(d)


def test_errors_by_category_match_numpy_and_weight_to_total(case):
    windows, params, _, diff = case
    got = {r["category"]: r for r in forecast.category_errors(windows, params).collect()}
    assert list(sorted(got)) == sorted(CATEGORY_COLUMNS)
    for i, c in enumerate(CATEGORY_COLUMNS):
        assert got[c]["mse"] == pytest.approx(float(np.mean(diff[:, :, i] ** 2)), rel=1e-9)
        assert got[c]["mae"] == pytest.approx(float(np.mean(np.abs(diff[:, :, i]))), rel=1e-9)
        assert got[c]["samples"] == diff.shape[0]
    total = forecast.evaluate(windows, params).collect()[0]
    assert np.mean([got[c]["mse"] for c in CATEGORY_COLUMNS]) == pytest.approx(total["mse"], rel=1e-9)
