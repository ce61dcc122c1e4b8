"""Column helpers against their Python equivalents on generated inputs:
half-to-even rounding, month names, month ranges and horizons, and the
plain-decimal rule for numeric facet values."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from vigia.functions.columns import horizon_months, month_number, month_range, months_between_starts, round_count
from vigia.operators.filters import _decimal_text
from vigia.schemas import SPANISH_MONTHS

FAST = settings(max_examples=15, deadline=None)

halves = st.integers(-10_000, 10_000).map(lambda k: k / 2)
doubles = st.floats(-1e9, 1e9, allow_nan=False, allow_infinity=False)
month_starts = st.builds(lambda y, m: dt.date(y, m, 1), st.integers(1990, 2060), st.integers(1, 12))


def _add(d: dt.date, k: int) -> dt.date:
    t = d.year * 12 + d.month - 1 + k
    return dt.date(t // 12, t % 12 + 1, 1)


@FAST
@given(st.lists(st.one_of(halves, doubles), min_size=1, max_size=40))
def test_round_count_is_half_to_even(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [r[0] for r in df.select(round_count("v")).collect()]
    assert got == [round(v) for v in values]


@FAST
@given(st.lists(st.one_of(st.sampled_from(SPANISH_MONTHS), st.text(max_size=12),
                          st.sampled_from(SPANISH_MONTHS).map(str.upper),
                          st.sampled_from(SPANISH_MONTHS).map(lambda m: m + " ")), min_size=1, max_size=40))
def test_month_number_needs_the_exact_name(spark, names):
    df = spark.createDataFrame([(n,) for n in names], "m string")
    got = [r[0] for r in df.select(month_number("m")).collect()]
    assert got == [SPANISH_MONTHS.index(n) + 1 if n in SPANISH_MONTHS else None for n in names]


@FAST
@given(st.lists(st.tuples(month_starts, st.integers(0, 60)), min_size=1, max_size=20))
def test_month_ranges_and_horizons(spark, pairs):
    df = spark.createDataFrame([(d, _add(d, k), k) for d, k in pairs], "f date, l date, k int")
    rows = df.select(month_range("f", "l").alias("r"), months_between_starts("l", "f").alias("n"),
                     horizon_months(F.col("f"), 3).alias("h")).collect()
    for (d, k), row in zip(pairs, rows):
        assert row["r"] == [_add(d, i) for i in range(k + 1)]
        assert row["n"] == k
        assert row["h"] == [_add(d, i) for i in range(3)]


@given(st.one_of(st.integers(-10**6, 10**6), st.integers(-10**6, 10**6).map(str), st.text(max_size=6),
                 st.integers(0, 999).map(lambda n: f"0{n}")))
def test_decimal_text_accepts_only_plain_decimals(value):
    got = _decimal_text(value)
    if isinstance(value, int):
        assert got == value
    else:
        assert got == (int(value) if re.fullmatch(r"-?(0|[1-9][0-9]*)", value) else None)
