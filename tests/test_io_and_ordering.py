"""CSV hand-over round trip, warehouse names, global numbering and the
seeded sample."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from vigia.functions.columns import warehouse_name
from vigia.operators.ordering import number_rows, sample_rows
from vigia.schemas import CLEAN_SCHEMA
from vigia.sources.io import read_csv, warehouse_columns, write_csv

# Made-up clean rows with awkward text: quotes, commas, padding, empty text.
ODD_ROWS = [
    ("Femenino", 30.5, 2021, "Enero", "2021-01-02", 19.1, -99.1, "fraud", 'N || "EL" PASO, NORTE'),
    ("Masculino", None, 2022, " Marzo ", "02/03/2022", 0.0, 0.0, None, "ÁLAMO || Ñ"),
    ("", 50.2, 2020, "", None, 19.0, 19.0, "", None),
    (None, 1.0e-7, None, "Abril", "", -0.5, 1.5, "threats", "  lead || trail  "),
]


def test_csv_round_trip_keeps_nulls_and_text(spark):
    df = spark.createDataFrame(ODD_ROWS, CLEAN_SCHEMA)
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "clean_csv")
    write_csv(df, path)
    write_csv(df, path)
    back = read_csv(spark, path, CLEAN_SCHEMA)
    assert sorted(back.collect(), key=repr) == sorted(df.collect(), key=repr)


def test_warehouse_names():
    assert warehouse_name("danger of well-being") == "danger_of_well_being"
    assert warehouse_name("4-NOT SPECIFIED") == "_4_NOT_SPECIFIED"
    assert warehouse_name("_x") == "_x"


def test_warehouse_name_clash_is_an_error(spark):
    df = spark.createDataFrame([(1, 2)], "`a b` int, `a-b` int")
    with pytest.raises(ValueError):
        warehouse_columns(df)


def test_number_rows_matches_a_global_window(spark):
    rows = [(f"k{i % 37}", i) for i in range(500)]
    df = spark.createDataFrame(rows, "k string, v int").repartition(5)
    got = {(r["k"], r["v"]): r["n"] for r in number_rows(df, ["k", "v"], "n", partitions=4).collect()}
    want = {(r["k"], r["v"]): r["n"] for r in
            df.withColumn("n", F.row_number().over(Window.orderBy("k", "v"))).collect()}
    assert got == want


def test_number_rows_is_gap_free_without_shuffle_reuse(spark):
    keys = ("spark.sql.exchange.reuse", "spark.sql.adaptive.enabled")
    before = {k: spark.conf.get(k) for k in keys}
    try:
        for k in keys:
            spark.conf.set(k, "false")
        rows = [(f"n{(i * 7919) % 3001:05d}",) for i in range(12000)]
        names = spark.createDataFrame(rows, "k string").repartition(6).distinct()
        got = sorted((r["n"], r["k"]) for r in number_rows(names, ["k"], "n", partitions=8).collect())
        assert [n for n, _ in got] == list(range(1, 3002))
        assert [k for _, k in got] == sorted({r[0] for r in rows})
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_sample_is_repeatable_and_without_replacement(spark):
    rows = [(i % 50, f"t{i % 7}") for i in range(400)]
    df = spark.createDataFrame(rows, "a int, b string")
    one = sorted(sample_rows(df.repartition(3), 100, 42).collect())
    two = sorted(sample_rows(df.repartition(7), 100, 42).collect())
    assert one == two and len(one) == 100
    counts = {}
    for r in rows:
        counts[r] = counts.get(r, 0) + 1
    for r in set(one):
        assert one.count(r) <= counts[(r["a"], r["b"])]
    assert sample_rows(df.limit(10), 100, 42).count() == 10
    assert sorted(sample_rows(df, 100, 7).collect()) != one
