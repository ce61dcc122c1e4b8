"""Plan shape and result properties: filters and column pruning reach the
Parquet scans, no Python runs outside the model's scoring and training,
panel totals equal the counted rows, and results do not depend on how many
partitions the shuffles use."""

from __future__ import annotations

import os
import re

import pytest

from tests.helpers import spark_rows
from vigia.plans import cleaning, mapping, panel
from vigia.schemas import CATEGORY_COLUMNS, CLEANING_DROP
from vigia.sources.tables import Tables

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "PythonMapInArrow", "MapInArrow")


def _plan(df) -> str:
    """The physical plan with scan metadata (pushed filters, read schema) in full."""
    spark = df.sparkSession
    key = "spark.sql.maxMetadataStringLength"
    before = spark.conf.get(key)
    spark.conf.set(key, "100000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(key, before)


def _scans(plan: str, table: str) -> list[str]:
    return [line for line in plan.splitlines() if "FileScan parquet" in line and f"/{table}.parquet" in line]


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


def test_cleaning_filters_and_pruning_reach_the_scan(spark, folder):
    plan = _plan(cleaning.clean_table(spark, folder, ages=False))
    scans = _scans(plan, "victim_reports")
    assert len(scans) == 1
    for scan in scans:
        pushed = re.search(r"PushedFilters: \[([^\]]*)", scan).group(1)
        assert "IsNull(municipio_hechos)" in pushed
        assert "EqualTo(tipo_persona,FISICA)" in pushed
        assert "GreaterThan(anio_hecho,2018.0)" in pushed
        schema = re.search(r"ReadSchema: struct<([^>]*)", scan).group(1)
        read = {f.split(":")[0] for f in schema.split(",")}
        dropped = set(CLEANING_DROP) - {"municipio_hechos", "tipo_persona"}
        assert not (read & dropped), read & dropped


def test_facet_selection_reaches_the_point_scan(spark, folder):
    points = Tables(spark, folder).map_points()
    selection = {"year_column": 2021, "month_column": "ALL", "alcaldia_colonia": "X || Y", "Categoria": "fraud"}
    scans = _scans(_plan(mapping.incident_points(points, selection)), "map_points")
    assert scans
    assert "EqualTo(year_column,2021)" in scans[0]
    assert "EqualTo(Categoria,fraud)" in scans[0]
    assert "month_column" not in re.search(r"ReadSchema: struct<([^>]*)", scans[0]).group(1)


def test_no_python_outside_the_model(spark, folder):
    t = Tables(spark, folder)
    frames = [
        cleaning.clean_table(spark, folder),
        *panel.panel_tables(spark, folder),
        panel.sparse_counts(cleaning.clean_table(spark, folder)),
        mapping.answer_selections(t.map_selections(), mapping.facet_cube(t.map_points())),
        mapping.facet_values(t.map_points()),
    ]
    for df in frames:
        plan = _plan(df)
        assert not [n for n in PYTHON_NODES if n in plan]


def test_panel_total_equals_counted_rows(spark, folder):
    clean = cleaning.clean_table(spark, folder)
    p, ids = panel.build_panel(panel.counted_rows(clean))
    total = p.selectExpr(f"sum({' + '.join(CATEGORY_COLUMNS)}) AS n").collect()[0]["n"]
    assert total == panel.counted_rows(clean).count()
    months = p.select("year_month").distinct().count()
    assert p.count() == ids.count() * months
    assert sorted(r[0] for r in ids.select("Neighborhood_ID").collect()) == list(range(1, ids.count() + 1))


@pytest.mark.parametrize("name", ["monthly_panel", "observed_cells", "selection_cube"])
def test_results_do_not_depend_on_partition_counts(spark, folder, name):
    t = Tables(spark, folder)

    def build():
        raw = t.victim_reports().repartition(int(spark.conf.get("spark.sql.shuffle.partitions")))
        clean = cleaning.clean_incidents(raw, t.offence_lookup())
        if name == "monthly_panel":
            return panel.build_panel(panel.counted_rows(clean))[0]
        if name == "observed_cells":
            return panel.observed_cells(panel.sparse_counts(clean))
        return mapping.answer_selections(t.map_selections(), mapping.facet_cube(t.map_points().repartition(5)))

    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        one = spark_rows(build())
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        two = spark_rows(build())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == two and one


AGGREGATES = ("HashAggregate", "ObjectHashAggregate", "SortAggregate")
LIMITS = ("GlobalLimit", "CollectLimit", "TakeOrderedAndProject", "LocalTableScan")
# An aggregate bounds its output by groups when it groups on a few keys; the
# row-merging aggregate groups on every column and bounds nothing.
MAX_GROUP_KEYS = 4


def _bounded_below(node) -> bool:
    """True when every path from ``node`` down to a leaf passes a limit or a
    grouping on a few keys first (so the rows reaching ``node`` are bounded
    by groups, not by incidents)."""
    name = node.nodeName()
    if name in LIMITS:
        return True
    if name in AGGREGATES and node.groupingExpressions().size() <= MAX_GROUP_KEYS:
        return True
    children = node.children()
    if children.size() == 0:
        return False
    return all(_bounded_below(children.apply(i)) for i in range(children.size()))


def _global_windows(node, found):
    if node.nodeName() == "Window" and node.partitionSpec().isEmpty():
        found.append(node)
    children = node.children()
    for i in range(children.size()):
        _global_windows(children.apply(i), found)
    return found


def test_unpartitioned_windows_only_run_over_aggregates(spark, folder):
    from vigia.plans import explore

    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        clean = cleaning.clean_table(spark, folder)
        counted = panel.counted_rows(clean)
        frames = [
            panel.build_panel(counted)[0], panel.cumulative_share(counted),
            panel.observed_cells(panel.sparse_counts(clean)), explore.category_frequencies(clean),
            explore.neighbourhood_frequencies(clean), explore.clean_preview(clean),
        ]
        seen = 0
        for df in frames:
            for window in _global_windows(df._jdf.queryExecution().executedPlan(), []):
                seen += 1
                assert _bounded_below(window), window.toString()
        assert seen >= 3
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)
