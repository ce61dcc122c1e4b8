"""Time split and window arithmetic, and the window table on a small panel."""

from __future__ import annotations

import datetime as dt

import pytest

from vigia.plans import sequences
from vigia.schemas import CATEGORY_COLUMNS


@pytest.mark.parametrize("months,cut,test_start,train_w,test_w", [
    (35, 24, 12, 0, 0), (41, 29, 17, 5, 0), (42, 29, 17, 5, 1), (45, 31, 19, 7, 2),
    (51, 36, 24, 12, 3), (80, 56, 44, 32, 12),
])
def test_split_and_window_counts(months, cut, test_start, train_w, test_w):
    s = sequences.Split(months)
    assert (s.cut, s.test_start) == (cut, test_start)
    assert len(sequences.window_starts(cut, 12, 12, 1, False)) == train_w
    assert len(sequences.window_starts(months - test_start, 12, 12, 1, False)) == test_w


def test_negative_test_start_is_an_error():
    with pytest.raises(ValueError):
        sequences.Split(10)


def test_include_last_adds_the_complete_window():
    assert sequences.window_starts(24, 12, 12, 1, False) == []
    assert sequences.window_starts(24, 12, 12, 1, True) == [0]
    assert sequences.window_starts(30, 12, 12, 2, False) == [0, 2, 4]


def _panel(spark, entities=3, months=51):
    rows = []
    for e in range(entities):
        for t in range(months):
            d = dt.date(2019 + t // 12, t % 12 + 1, 1)
            counts = [(1 + e % 5) * (1 + (t + c) % 12) for c in range(10)]
            rows.append((f"E{e}", d, *counts, e + 1))
    cols = ", ".join(f"{c} bigint" for c in CATEGORY_COLUMNS)
    return spark.createDataFrame(rows, f"Neighborhood string, year_month date, {cols}, Neighborhood_ID bigint")


def test_last_windows_on_51_months(spark):
    p = _panel(spark)
    got = {(r["fold"], r["Neighborhood"]): r for r in sequences.panel_windows(p, last_only=True).collect()}
    assert len(got) == 6
    test = got[("test", "E1")]
    assert test["window_start"] == dt.date(2021, 3, 1)
    assert test["x"][0][0] == 2.0 * (1 + 26 % 12)
    assert test["y"][-1][0] == 2.0 * (1 + 49 % 12)
    train = got[("train", "E0")]
    assert train["window_start"] == dt.date(2019, 12, 1)


def test_all_windows_and_positions(spark):
    p = _panel(spark)
    w = sequences.panel_windows(p, folds=("train",))
    assert w.count() == 3 * 12
    ids = p.select("Neighborhood", "Neighborhood_ID").distinct()
    pos = sequences.with_positions(w, ids).collect()
    positions = sorted(r["position"] for r in pos)
    assert positions == list(range(36))
    held = sorted(r["position"] for r in pos if r["validation"])
    assert held == list(range(28, 36))
    latest = {r["window_start"] for r in pos if r["validation"]}
    assert max(latest) == dt.date(2019, 12, 1)


def test_short_fold_gives_no_rows(spark):
    p = _panel(spark, months=35)
    assert sequences.panel_windows(p).count() == 0


def test_month_wide_round_trip(spark):
    p = _panel(spark, entities=3, months=5).drop("Neighborhood_ID")
    maps = sequences.stack_wide_maps(sequences.month_wide_maps(p))
    assert sorted(maps.collect()) == sorted(p.select(*maps.columns).collect())
