"""Map queries on small point tables with NULLs, quotes, repeated rows and
numbers written with leading zeros, against brute-force answers."""

from __future__ import annotations

import itertools

from vigia.plans import mapping
from vigia.schemas import ALL, DEFAULT_CENTER, POINT_SCHEMA

POINTS = [
    (2021, 7, "A || X", "fraud", 19.1, -99.1),
    (2021, 7, "A || X", "fraud", 19.1, -99.1),
    (2021, 8, "A || X", "threats", 19.2, -99.2),
    (2022, 7, "B || O'Y", "fraud", 0.0, 0.0),
    (2022, 1, None, "fraud", 19.3, -99.3),
    (2020, 12, "B || O'Y", None, 19.4, -99.4),
    (2021, 7, "a || x", "fraud", 19.5, -99.5),
]

SELECTIONS = [
    (1, ALL, ALL, ALL, ALL), (2, "2021", ALL, ALL, ALL), (3, "2021", "7", "A || X", "fraud"),
    (4, "2021", "07", ALL, ALL), (5, ALL, ALL, "B || O'Y", ALL), (6, ALL, ALL, ALL, "fraud"),
    (7, "2030", ALL, ALL, ALL), (8, ALL, "7", ALL, ALL), (9, ALL, ALL, "ALL ", ALL),
]


def _nulls_first(p):
    return tuple((v is not None, v) for v in p)


def _brute(sel):
    _, y, m, n, c = sel
    hits = [p for p in POINTS
            if (y == ALL or y == str(p[0])) and (m == ALL or m == str(p[1]))
            and (n == ALL or n == p[2]) and (c == ALL or c == p[3])]
    first = min(hits, key=_nulls_first) if hits else None
    return len(hits), (first[4], first[5]) if first else DEFAULT_CENTER


def test_selection_batch_matches_brute_force(spark):
    points = spark.createDataFrame(POINTS, POINT_SCHEMA)
    sels = spark.createDataFrame(SELECTIONS, "selection_id long, year_column string, month_column string, "
                                             "alcaldia_colonia string, Categoria string")
    got = {r["selection_id"]: (r["points"], (r["center_latitud"], r["center_longitud"]))
           for r in mapping.answer_selections(sels, mapping.facet_cube(points)).collect()}
    assert got == {s[0]: _brute(s) for s in SELECTIONS}


def test_single_selection_queries(spark):
    points = spark.createDataFrame(POINTS, POINT_SCHEMA)
    for sel in SELECTIONS:
        choice = dict(zip(["year_column", "month_column", "alcaldia_colonia", "Categoria"], sel[1:]))
        n, centre = _brute(sel)
        assert mapping.point_count(points, choice).collect()[0]["points"] == n
        assert mapping.incident_points(points, choice).count() == n
        row = mapping.map_center(points, choice).collect()[0]
        assert (row["latitud"], row["longitud"]) == centre


def test_bound_sql_selection_matches_brute_force(spark):
    points = spark.createDataFrame(POINTS, POINT_SCHEMA)
    # The last selection is a made-up SQL-injection text; bound, it matches nothing.
    for sel in SELECTIONS + [(10, ALL, ALL, "x' OR '1'='1", ALL)]:
        choice = dict(zip(["year_column", "month_column", "alcaldia_colonia", "Categoria"], sel[1:]))
        rows = mapping.selected_points(points, choice).collect()
        assert len(rows) == _brute(sel)[0]


def test_keyword_search_is_unicode_case_insensitive(spark):
    rows = [(2021, 1, "k", "ROBO CON VIOLENCIA", 1.0, 1.0), (2021, 1, "k", "robo con violéncia", 1.0, 1.0),
            (2021, 1, "k", None, 1.0, 1.0), (2021, 1, "k", "VIOLÉNCIA", 1.0, 1.0)]
    points = spark.createDataFrame(rows, POINT_SCHEMA)
    assert mapping.keyword_search(points, "violéncia").count() == 2
    assert mapping.keyword_search(points, "^robo").count() == 2
    assert mapping.keyword_search(points, ".").count() == 3


def test_facet_values_keep_one_null(spark):
    points = spark.createDataFrame(POINTS, POINT_SCHEMA)
    got = {(r["facet"], r["value"]) for r in mapping.facet_values(points).collect()}
    want = set()
    for i, f in enumerate(["year_column", "month_column", "alcaldia_colonia", "Categoria"]):
        want |= {(f, None if p[i] is None else str(p[i])) for p in POINTS}
    assert got == want
    assert mapping.facet_values(points).count() == len(want)


def test_approximate_distinct_is_close(spark):
    rows = [(2021, 1, f"N{i % 700}", "fraud", 1.0, 1.0) for i in range(3000)] + [(2021, 1, None, "x", 1.0, 1.0)]
    est = mapping.approx_distinct(spark.createDataFrame(rows, POINT_SCHEMA)).collect()[0][0]
    assert abs(est - 700) <= 35
    empty = spark.createDataFrame([], POINT_SCHEMA)
    assert mapping.approx_distinct(empty).collect()[0][0] == 0


def test_all_facet_combinations_cover_sixteen_grouping_sets(spark):
    points = spark.createDataFrame(POINTS, POINT_SCHEMA)
    gids = {r["gid"] for r in mapping.facet_cube(points).select("gid").distinct().collect()}
    assert gids == set(range(16))
    assert len(list(itertools.product([0, 1], repeat=4))) == 16
