"""Map page queries over the published point table: facet filters, point
counts, the map centre, keyword search, facet option lists and the seeded
sample of lightly cleaned rows.

A batch of recorded selections is answered without pairing selections with
points: the points are first rolled up into a cube over the four facets
(count and first point per cell, for every combination of selected and
``ALL`` facets), and each selection becomes one equi-join lookup into it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigia.functions.columns import regex_contains
from vigia.operators.filters import filter_facets, search_keyword
from vigia.operators.ordering import first_point, sample_rows
from vigia.plans.cleaning import YEAR_BOUND, merged_age_mean, sampling_rows
from vigia.schemas import ALL, DEFAULT_CENTER, FACETS, NUMERIC_FACETS, SAMPLING_DROP
from vigia.operators.joins import bounded_broadcast
from vigia.plans.explore import run_publish_map_points
from vigia.sources.io import query_table, read_table
from vigia.sources.published import publish, published_table
from vigia.sources.tables import Tables, most_frequent_value

# Largest selection cube broadcast to every task, in rows.
CUBE_BROADCAST_ROWS = 1_000_000

POINT_ORDER = ("year_column", "month_column", "alcaldia_colonia", "Categoria", "latitud", "longitud")


def incident_points(points: DataFrame, selection: Mapping[str, object]) -> DataFrame:
    """Coordinates of the points matching a facet selection, repeats kept."""
    return filter_facets(points, selection).select("latitud", "longitud")


# The map page's selection as one parameterised statement: a facet bound to
# 'ALL' matches every row, numbers compare as plain decimal text.
SELECTED_POINTS_SQL = """
SELECT latitud, longitud FROM {points}
WHERE (:year_column = 'ALL' OR CAST(year_column AS STRING) = :year_column)
  AND (:month_column = 'ALL' OR CAST(month_column AS STRING) = :month_column)
  AND (:alcaldia_colonia = 'ALL' OR alcaldia_colonia = :alcaldia_colonia)
  AND (:Categoria = 'ALL' OR Categoria = :Categoria)
"""


def selected_points(points: DataFrame, selection: Mapping[str, object]) -> DataFrame:
    """As ``incident_points``, written as the page's SQL with bound values."""
    args = {f: str(selection.get(f, ALL)) for f in FACETS}
    return query_table(points.sparkSession, SELECTED_POINTS_SQL, args, points=points)


def point_count(points: DataFrame, selection: Mapping[str, object]) -> DataFrame:
    return filter_facets(points, selection).agg(F.count(F.lit(1)).alias("points"))


def map_center(points: DataFrame, selection: Mapping[str, object],
               order: Sequence[str | Column] = POINT_ORDER,
               default: tuple[float, float] = DEFAULT_CENTER) -> DataFrame:
    """Coordinates of the first matching point in ``order`` (ascending, NULLs
    first by default), or the default centre when nothing matches."""
    order = [F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in order]
    return first_point(filter_facets(points, selection), order, "latitud", "longitud", default)


def facet_values(points: DataFrame, facets: Sequence[str] = FACETS) -> DataFrame:
    """Distinct values of each facet as text, in one pass; NULL kept once."""
    pairs = points.select(F.explode(F.array(*[
        F.struct(F.lit(f).alias("facet"), F.col(f).cast("string").alias("value")) for f in facets
    ])).alias("p")).select("p.*")
    return pairs.distinct()


def neighbourhood_options(points: DataFrame) -> DataFrame:
    return points.select("alcaldia_colonia").distinct()


def approx_distinct(points: DataFrame, col: str = "alcaldia_colonia", rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-null values (relative error ~rsd)."""
    return points.agg(F.coalesce(F.approx_count_distinct(col, rsd), F.lit(0)).cast("long").alias("neighbourhoods_estimate"))


def keyword_search(points: DataFrame, pattern: str) -> DataFrame:
    return search_keyword(points, "Categoria", pattern)


def sampled_points(raw: DataFrame, pattern: str, n: int = 100, seed: int = 42) -> DataFrame:
    """Samples ``n`` lightly cleaned rows, then keeps those whose source
    category matches the keyword; the search runs after the sample.

    The age mean and the number of rows are taken first, so that whole rows are
    merged only where they can be in the sample."""
    ages = merged_age_mean(raw, SAMPLING_DROP).first()
    rows = sampling_rows(raw, mean=F.lit(ages["mean"]).cast("double"))
    sample = sample_rows(rows, n, seed, among=ages["rows"])
    return sample.where(regex_contains("categoria_fuente", pattern)).select("latitud", "longitud")


# ---------------------------------------------------------------- selection cube

def _key_text(facet: str) -> Column:
    """A facet as the text selections compare with (numbers in plain decimal)."""
    c = F.col(facet)
    return c.cast("string") if facet in NUMERIC_FACETS else c


def facet_cube(points: DataFrame) -> DataFrame:
    """Count and first point (in the default order) for every combination of
    facet values, including rolled-up (``ALL``) facets.

    Numeric facets are keyed by their plain decimal text.  ``gid`` has one
    bit per rolled-up facet, so a rolled-up facet never meets a real NULL.
    The points are first reduced to one row per finest cell (partial counts
    map-side), so the sixteen-way expansion of the cube runs over cells,
    whose number is bounded by the facet domains, not over points.
    """
    keys = [f"k_{f}" for f in FACETS]
    keyed = points.select(*[_key_text(f).alias(f"k_{f}") for f in FACETS],
                          F.struct(*[F.col(c) for c in POINT_ORDER]).alias("pt"))
    cells = keyed.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.min("pt").alias("pt"))
    return cells.cube(*keys).agg(
        F.grouping_id().alias("gid"),
        F.sum("n").cast("long").alias("points"),
        F.min("pt").alias("first"),
    )


def selection_keys(selections: DataFrame) -> DataFrame:
    """Cube coordinates of each selection: its rolled-up bits and the values of
    the selected facets."""
    n = len(FACETS)
    gid = sum(((F.col(f) == F.lit(ALL)).cast("int") * F.lit(1 << (n - 1 - i)) for i, f in enumerate(FACETS)),
              F.lit(0))
    return selections.select(
        "*",
        gid.cast("long").alias("s_gid"),
        *[F.when(F.col(f) != F.lit(ALL), F.col(f)).alias(f"s_{f}") for f in FACETS],
    )


def answer_selections(selections: DataFrame, cube: DataFrame,
                      default: tuple[float, float] = DEFAULT_CENTER) -> DataFrame:
    """Point count and map centre of each selection, by lookup into the cube."""
    keys = selection_keys(selections)
    cond = keys["s_gid"] == cube["gid"]
    for f in FACETS:
        cond = cond & keys[f"s_{f}"].eqNullSafe(cube[f"k_{f}"])
    joined = keys.join(cube, cond, "left")
    return joined.select(
        "selection_id",
        F.coalesce(F.col("points"), F.lit(0)).cast("long").alias("points"),
        F.coalesce(F.col("first.latitud"), F.lit(default[0])).alias("center_latitud"),
        F.coalesce(F.col("first.longitud"), F.lit(default[1])).alias("center_longitud"),
    )


def selection_table(points: DataFrame) -> DataFrame:
    """Points and distinct neighbourhoods of every selection that matches a point.

    Facets are text, ``ALL`` where nothing is selected.  The points are first counted by
    their four facets.  Selections with one neighbourhood are rolled up from these counts,
    and those with all of them from the selections with one, so that counting distinct
    neighbourhoods means counting rows.
    """
    place, others = "alcaldia_colonia", [f for f in FACETS if f != "alcaldia_colonia"]
    cells = (points.select(*[_key_text(f).alias(f) for f in FACETS]).groupBy(*FACETS).agg(F.count(F.lit(1)).alias("points")))
    rolled = F.explode(F.array(*[F.array(*[F.lit(bool(k >> i & 1)) for i in range(len(others))]) for k in range(1 << len(others))]))
    chosen = lambda f, i: F.when(F.col("rolled")[i], ALL).otherwise(F.when(F.col(f) != ALL, F.col(f))).alias(f)
    single = (cells.withColumn("rolled", rolled).select(place, "points", *[chosen(f, i) for i, f in enumerate(others)])
              .dropna(subset=others).groupBy(place, *others).agg(F.sum("points").alias("points")))
    every = single.groupBy(*others).agg(F.lit(ALL).alias(place), F.sum("points").alias("points"), F.count(place).alias("neighbourhoods"))
    single = single.where(F.col(place) != ALL).withColumn("neighbourhoods", F.lit(1).cast("long"))
    return single.unionByName(every).select(*FACETS, "points", "neighbourhoods")


# ---------------------------------------------------------------- heat cells

# The 32 characters of a geohash, in the order of their value.
GEOHASH = "0123456789bcdefghjkmnpqrstuvwxyz"


def _halvings(value: str, reach: float, bits: int) -> Column:
    """Number of the interval that holds ``value`` after halving -reach..reach ``bits`` times."""
    width = 2 * reach / (1 << bits)  # intervals start at exact multiples, division may round across one
    near = F.floor((F.col(value) + reach) / width)
    shift = (F.col(value) >= -reach + (near + 1) * width).cast("int") - (F.col(value) < -reach + near * width).cast("int")
    return F.least(near + shift, F.lit((1 << bits) - 1))


def _geohash(lat: Column, lon: Column, length: int) -> Column:
    """Geohash text from the interval numbers: their bits in turn, longitude first."""
    total, bit = 5 * length, lambda n, k: F.shiftright(n, k).bitwiseAND(F.lit(1))
    bits = [bit(lon if i % 2 == 0 else lat, (total - i - 1) // 2) for i in range(total)]
    digit = lambda five: sum((b * (16 >> i) for i, b in enumerate(five)), F.lit(1)).cast("int")
    return F.concat(*[F.substring(F.lit(GEOHASH), digit(bits[i:i + 5]), F.lit(1)) for i in range(0, total, 5)])


def heat_cells(points: DataFrame, length: int = 6) -> DataFrame:
    """Points per geohash cell, year and category, with the middle of each cell.

    Points without a known place (a coordinate is 0, missing or out of range) are left out.
    Cells are grouped by two integers; their text is written once for each group.
    """
    lat_bits, lon_bits = 5 * length // 2, (5 * length + 1) // 2
    placed = points.where((F.col("latitud") != 0) & (F.col("longitud") != 0)
                          & F.col("latitud").between(-90, 90) & F.col("longitud").between(-180, 180))
    counts = (placed.groupBy(_halvings("latitud", 90.0, lat_bits).alias("lat"), _halvings("longitud", 180.0, lon_bits).alias("lon"),
                             "year_column", "Categoria").agg(F.count(F.lit(1)).alias("points")))
    middle = lambda k, reach, bits: -reach + (F.col(k) + 0.5) * (2 * reach / (1 << bits))
    return counts.select(_geohash(F.col("lat"), F.col("lon"), length).alias("cell"), "year_column", "Categoria", "points",
                         middle("lat", 90.0, lat_bits).alias("center_latitud"), middle("lon", 180.0, lon_bits).alias("center_longitud"))


# ---------------------------------------------------------------- jobs

def default_selection(points: DataFrame) -> dict[str, object]:
    """Year 2021, every month, the busiest neighbourhood, robbery without violence."""
    return {
        "year_column": 2021,
        "month_column": ALL,
        "alcaldia_colonia": most_frequent_value(points, "alcaldia_colonia"),
        "Categoria": "robbery without violence",
    }


def run_incident_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    points = Tables(spark, tables_dir).map_points()
    return incident_points(points, default_selection(points))


def run_incident_point_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    points = Tables(spark, tables_dir).map_points()
    return point_count(points, default_selection(points))


def run_map_center(spark: SparkSession, tables_dir: str) -> DataFrame:
    points = Tables(spark, tables_dir).map_points()
    return map_center(points, default_selection(points))


def run_keyword_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    return keyword_search(Tables(spark, tables_dir).map_points(), "robbery")


def run_map_facet_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return facet_values(Tables(spark, tables_dir).map_points())


def run_map_neighbourhoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    return neighbourhood_options(Tables(spark, tables_dir).map_points())


def run_approx_distinct_neighbourhoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_distinct(Tables(spark, tables_dir).map_points())


def run_sampled_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sampled_points(Tables(spark, tables_dir).victim_reports(after=YEAR_BOUND), "asalto")


def publish_and_query_map(spark: SparkSession, tables_dir: str, selection: Mapping[str, object] | None = None) -> DataFrame:
    """Publishes the map's point table from the raw reports and answers a selection from
    the table of that name: by default one crime in the busiest neighbourhood in 2021."""
    run_publish_map_points(spark, tables_dir)
    points = published_table(Tables(spark, tables_dir).workspace, "map_data")
    selection = selection or {"year_column": 2021, "alcaldia_colonia": most_frequent_value(points, "alcaldia_colonia"),
                              "Categoria": "robbery without violence"}
    return selected_points(points, selection).select("latitud", "longitud")


def run_publish_and_query_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    return publish_and_query_map(spark, tables_dir)


def stored_cube(spark: SparkSession, tables_dir: str, name: str = "selection_cube") -> DataFrame:
    """Builds the facet cube of a folder's point table, writes it to the
    workspace and returns it read back."""
    t = Tables(spark, tables_dir)
    path = t.workspace.fresh(name)
    facet_cube(t.map_points()).write.parquet(path)
    return read_table(spark, path)


def run_selection_point_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answers every recorded selection.  The stored cube is broadcast when
    its row count allows, so the selections are never shuffled and a
    selection repeated by a third of all requests costs no single task more
    than its share; beyond the bound both sides are shuffled."""
    cube = bounded_broadcast(stored_cube(spark, tables_dir), CUBE_BROADCAST_ROWS)
    return answer_selections(Tables(spark, tables_dir).map_selections(), cube)


def run_map_heat_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return heat_cells(Tables(spark, tables_dir).map_points())


def run_map_selection_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publishes the counts of every selection as ``map_selection_table``."""
    t = Tables(spark, tables_dir)
    path = t.workspace.fresh("map_selection_table")
    selection_table(t.map_points()).write.parquet(path)
    publish(t.workspace, map_selection_table=path)
    return read_table(spark, path)


# ---------------------------------------------------------------- reference SQL

SELECTION_POINT_COUNTS_SQL = """
WITH matches AS (
    SELECT s.selection_id, p.latitud, p.longitud,
           row_number() OVER (PARTITION BY s.selection_id
                              ORDER BY p.year_column NULLS FIRST, p.month_column NULLS FIRST,
                                       p.alcaldia_colonia NULLS FIRST, p.Categoria NULLS FIRST,
                                       p.latitud NULLS FIRST, p.longitud NULLS FIRST) AS k,
           count(*) OVER (PARTITION BY s.selection_id) AS points
    FROM map_selections s
    JOIN map_points p
      ON (s.year_column = 'ALL' OR s.year_column = CAST(p.year_column AS VARCHAR))
     AND (s.month_column = 'ALL' OR s.month_column = CAST(p.month_column AS VARCHAR))
     AND (s.alcaldia_colonia = 'ALL' OR s.alcaldia_colonia = p.alcaldia_colonia)
     AND (s.Categoria = 'ALL' OR s.Categoria = p.Categoria)
)
SELECT s.selection_id, coalesce(m.points, 0) AS points,
       coalesce(m.latitud, 19.4326) AS center_latitud, coalesce(m.longitud, -99.1332) AS center_longitud
FROM map_selections s LEFT JOIN (SELECT * FROM matches WHERE k = 1) m USING (selection_id)
"""

MAP_FACET_VALUES_SQL = """
SELECT DISTINCT 'year_column' AS facet, CAST(year_column AS VARCHAR) AS value FROM map_points
UNION SELECT DISTINCT 'month_column', CAST(month_column AS VARCHAR) FROM map_points
UNION SELECT DISTINCT 'alcaldia_colonia', alcaldia_colonia FROM map_points
UNION SELECT DISTINCT 'Categoria', Categoria FROM map_points
"""

MAP_NEIGHBOURHOODS_SQL = "SELECT DISTINCT alcaldia_colonia FROM map_points"

KEYWORD_SEARCH_SQL = "SELECT * FROM map_points WHERE regexp_matches(Categoria, 'robbery', 'i')"

_BUSIEST_SQL = """(SELECT alcaldia_colonia FROM map_points WHERE alcaldia_colonia IS NOT NULL
                  GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)"""

INCIDENT_POINTS_SQL = f"""
SELECT latitud, longitud FROM map_points
WHERE year_column = 2021 AND alcaldia_colonia = {_BUSIEST_SQL} AND Categoria = 'robbery without violence'
"""

INCIDENT_POINT_COUNT_SQL = f"""
SELECT count(*) AS points FROM map_points
WHERE year_column = 2021 AND alcaldia_colonia = {_BUSIEST_SQL} AND Categoria = 'robbery without violence'
"""

MAP_CENTER_SQL = f"""
SELECT latitud, longitud FROM (
    SELECT latitud, longitud, 0 AS p, year_column, month_column, alcaldia_colonia, Categoria
    FROM map_points
    WHERE year_column = 2021 AND alcaldia_colonia = {_BUSIEST_SQL} AND Categoria = 'robbery without violence'
    UNION ALL SELECT 19.4326, -99.1332, 1, NULL, NULL, NULL, NULL
)
ORDER BY p, year_column NULLS FIRST, month_column NULLS FIRST, alcaldia_colonia NULLS FIRST,
         Categoria NULLS FIRST, latitud NULLS FIRST, longitud NULLS FIRST
LIMIT 1
"""

STREAM_SELECTION_POINT_COUNTS_SQL = f"""
SELECT selection_id, points FROM ({SELECTION_POINT_COUNTS_SQL})
"""

MAP_SELECTION_TABLE_SQL = """
WITH p AS (
    SELECT CAST(year_column AS VARCHAR) AS y, CAST(month_column AS VARCHAR) AS m, alcaldia_colonia AS a, Categoria AS c
    FROM map_points
)
SELECT CASE WHEN grouping(y) = 1 THEN 'ALL' ELSE y END AS year_column,
       CASE WHEN grouping(m) = 1 THEN 'ALL' ELSE m END AS month_column,
       CASE WHEN grouping(a) = 1 THEN 'ALL' ELSE a END AS alcaldia_colonia,
       CASE WHEN grouping(c) = 1 THEN 'ALL' ELSE c END AS Categoria,
       count(*) AS points, count(DISTINCT a) AS neighbourhoods
FROM p GROUP BY CUBE (y, m, a, c)
HAVING count(*) > 0
   AND (grouping(y) = 1 OR y IS NOT NULL) AND (grouping(m) = 1 OR m IS NOT NULL)
   AND (grouping(a) = 1 OR a <> 'ALL') AND (grouping(c) = 1 OR c <> 'ALL')
"""
