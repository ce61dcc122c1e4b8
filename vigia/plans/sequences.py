"""Sequence layouts of the panel: time split, training windows, series and
matrices, label axes, and the month-wide layout with its inverse.

Each entity's months are gathered once into a time-ordered matrix (one
shuffle by entity; a group holds at most one row per calendar month, however
many incidents a neighbourhood has), and windows are cut from it with array
slices.  Because the panel is dense, every entity has the same window
starts, so sample positions in (window start, entity id) order follow from
arithmetic instead of a global sort.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigia.functions.columns import month_number, month_range, month_start, months_between_starts
from vigia.operators.ordering import number_rows
from vigia.plans.panel import MONTHLY_PANEL_SQL, NEIGHBOURHOOD_IDS_SQL, current_panel
from vigia.schemas import CATEGORIES, CATEGORY_COLUMNS, SPANISH_MONTHS
from vigia.session import Workspace
from vigia.sources.io import read_table
from vigia.sources.tables import Tables, most_frequent_value

INPUT_LENGTH = 12
OUTPUT_LENGTH = 12
RATIO = 0.7
VALIDATION_FRACTION = 0.2


# ---------------------------------------------------------------- split

class Split:
    """Month index bounds of the train and test folds for ``T`` months.

    ``cut = round_half_even(r*T)`` and ``test_start = round_half_even(r*T - I)``,
    both in binary floating point (45 months give 31; 35 give 24).
    """

    def __init__(self, months: int, ratio: float = RATIO, input_length: int = INPUT_LENGTH):
        self.months = months
        self.cut = round(ratio * months)
        self.test_start = round(ratio * months - input_length)
        if self.test_start < 0:
            raise ValueError(f"{months} months leave the test fold a negative start ({self.test_start})")

    def bounds(self, fold: str) -> tuple[int, int]:
        return (0, self.cut) if fold == "train" else (self.test_start, self.months)


def panel_months(panel: DataFrame, period: str = "year_month") -> tuple[object, int]:
    """First month and month count of a panel (one small aggregate)."""
    row = panel.agg(F.min(period).alias("f"), F.max(period).alias("l")).collect()[0]
    if row["f"] is None:
        return None, 0
    return row["f"], (row["l"].year - row["f"].year) * 12 + row["l"].month - row["f"].month + 1


def with_month_index(panel: DataFrame, first, period: str = "year_month") -> DataFrame:
    return panel.withColumn("month_index", months_between_starts(period, F.lit(first)))


def temporal_split(panel: DataFrame, ratio: float = RATIO, input_length: int = INPUT_LENGTH,
                   entity: str = "Neighborhood") -> DataFrame:
    """Each panel row once per fold it falls in; the months between the test
    start and the cut belong to both folds."""
    first, months = panel_months(panel)
    split = Split(months, ratio, input_length)
    idx = with_month_index(panel, first)
    folds = F.array_compact(F.array(
        F.when(F.col("month_index") < split.cut, F.lit("train")),
        F.when(F.col("month_index") >= split.test_start, F.lit("test")),
    ))
    return idx.select(F.explode(folds).alias("fold"), entity, "year_month", "month_index")


# ---------------------------------------------------------------- matrices

def entity_matrices(panel: DataFrame, measures: Sequence[str] = CATEGORY_COLUMNS,
                    entity: str = "Neighborhood", period: str = "year_month",
                    as_double: bool = True) -> DataFrame:
    """One row per entity: its months and a month x measure matrix, in month order."""
    kind = "double" if as_double else "bigint"
    row = F.array(*[F.col(m).cast(kind) for m in measures])
    gathered = panel.groupBy(entity).agg(F.array_sort(F.collect_list(F.struct(F.col(period).alias("t"), row.alias("v")))).alias("s"))
    return gathered.select(entity, F.col("s.t").alias("months"), F.col("s.v").alias("matrix"))


def _check_span(months: Column, start: Column, span: int, total: int) -> Column:
    """Raises unless the entity has all ``total`` months and the ``span``
    months from 0-based ``start`` are consecutive calendar months."""
    lo = F.element_at(months, start + 1)
    hi = F.element_at(months, start + span)
    ok = (F.size(months) == F.lit(total)) & (months_between_starts(hi, lo) == F.lit(span - 1))
    return F.when(ok, F.lit(True)).otherwise(F.raise_error(F.lit(f"a window does not span {span} calendar months")))


def window_starts(length: int, input_length: int, output_length: int, stride: int,
                  include_last: bool) -> list[int]:
    """Starts i = 0, s, 2s, ... with i + I + O < L (<= with ``include_last``)."""
    last = length - input_length - output_length - (0 if include_last else 1)
    return list(range(0, last + 1, stride)) if last >= 0 else []


def cut_windows(mats: DataFrame, months: int, folds: Sequence[tuple[str, int, int]], input_length: int,
                output_length: int, stride: int, include_last: bool, last_only: bool,
                entity: str = "Neighborhood") -> DataFrame:
    """Windows of each entity inside each fold ``(name, lo, hi)``.

    ``x`` holds the input months and ``y`` the following target months;
    ``w`` is the window's number within its fold.
    """
    span = input_length + output_length
    parts = []
    for name, lo, hi in folds:
        starts = window_starts(hi - lo, input_length, output_length, stride, include_last)
        if not starts:
            continue
        if last_only:
            starts = starts[-1:]
        first_w = len(window_starts(hi - lo, input_length, output_length, stride, include_last)) - len(starts)
        seq = F.array(*[F.lit(lo + s) for s in starts])
        win = F.transform(seq, lambda a, k: F.struct(
            (k + F.lit(first_w)).alias("w"),
            F.element_at(F.col("months"), a + 1).alias("window_start"),
            F.slice(F.col("matrix"), a + 1, input_length).alias("x"),
            F.slice(F.col("matrix"), a + 1 + input_length, output_length).alias("y"),
            _check_span(F.col("months"), a, span, months).alias("ok"),
        ))
        checked = mats.select(entity, F.explode(win).alias("z"))
        parts.append(checked.select(F.lit(name).alias("fold"), entity, "z.w", "z.window_start", "z.x", "z.y", "z.ok")
                     .where(F.col("ok")).drop("ok"))
    if not parts:
        schema = (f"fold string, {entity} string, w int, window_start date, "
                  "x array<array<double>>, y array<array<double>>")
        return mats.sparkSession.createDataFrame([], schema)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def panel_windows(panel: DataFrame, folds: Sequence[str] = ("train", "test"), input_length: int = INPUT_LENGTH,
                  output_length: int = OUTPUT_LENGTH, stride: int = 1, include_last: bool = False,
                  last_only: bool = False, ratio: float = RATIO) -> DataFrame:
    """Every (or only the last) input/target window per neighbourhood and fold."""
    first, months = panel_months(panel)
    if months == 0:
        return cut_windows(entity_matrices(panel), 0, [], input_length, output_length, stride, include_last, last_only)
    if months <= input_length + output_length:  # too short for a window in any fold
        folds = ()
    bounds = [(f, *Split(months, ratio, input_length).bounds(f)) for f in folds]
    mats = entity_matrices(panel)
    return cut_windows(mats, months, bounds, input_length, output_length, stride, include_last, last_only)


def with_positions(windows: DataFrame, ids: DataFrame, validation_fraction: float = VALIDATION_FRACTION) -> DataFrame:
    """Sample position in (window start, entity id) order, and the validation flag.

    Every entity has every window, so position = k * N + id - 1, with k the
    window's rank among the sample's starts and N the number of entities; the held-out tail is position >= floor(n * (1 - f)).
    """
    n_entities = ids.count()
    starts = sorted(r[0] for r in windows.select("w").distinct().collect())
    n = n_entities * len(starts)
    cut = math.floor(n * (1.0 - validation_fraction))
    first_w = starts[0] if starts else 0
    out = windows.join(ids, "Neighborhood").withColumn(
        "position", ((F.col("w") - F.lit(first_w)) * F.lit(n_entities) + F.col("Neighborhood_ID") - F.lit(1)).cast("long"))
    return out.withColumn("validation", F.col("position") >= F.lit(cut))


# ---------------------------------------------------------------- layouts

def category_series(panel: DataFrame, category: str = "burglary") -> DataFrame:
    col = category if category in CATEGORY_COLUMNS else CATEGORY_COLUMNS[CATEGORIES.index(category)]
    mats = entity_matrices(panel, [col], as_double=False)
    return mats.select("Neighborhood", F.element_at("months", 1).alias("first_month"),
                       F.transform("matrix", lambda r: r[0]).alias("series"))


def neighbourhood_matrices(panel: DataFrame) -> DataFrame:
    mats = entity_matrices(panel, as_double=False)
    return mats.select("Neighborhood", F.element_at("months", 1).alias("first_month"), "matrix")


def axis_labels(ids: DataFrame) -> DataFrame:
    """Category labels at positions 0-9 and neighbourhood labels at id - 1."""
    spark = ids.sparkSession
    cats = spark.createDataFrame([("category", i, c) for i, c in enumerate(CATEGORIES)],
                                 "axis string, position int, label string")
    ents = ids.select(F.lit("neighbourhood").alias("axis"), (F.col("Neighborhood_ID") - 1).cast("int").alias("position"),
                      F.col("Neighborhood").alias("label"))
    return cats.unionByName(ents)


def month_wide_maps(panel: DataFrame, measures: Sequence[str] = CATEGORY_COLUMNS) -> DataFrame:
    """One row per month; each category column maps neighbourhood -> count.

    This is the month-wide layout with the neighbourhood axis held as map
    keys, so the schema stays fixed however many neighbourhoods there are.
    """
    aggs = [F.map_from_entries(F.collect_list(F.struct("Neighborhood", F.col(m)))).alias(m) for m in measures]
    return panel.groupBy("year_month").agg(*aggs)


def stack_wide_maps(wide: DataFrame, measures: Sequence[str] = CATEGORY_COLUMNS) -> DataFrame:
    """Inverse of ``month_wide_maps``: one row per (neighbourhood, month).

    Each map's entries are sorted by neighbourhood once and the sorted value
    arrays are zipped by position, so a month costs n log n per category
    instead of a linear map lookup per (neighbourhood, category).  Maps of
    one month with different neighbourhoods raise an error.
    """
    entries = {m: F.array_sort(F.map_entries(F.col(m))) for m in measures}
    keys = entries[measures[0]].getField("key")
    same = F.lit(True)
    for m in measures[1:]:
        same = same & (entries[m].getField("key") == keys)
    checked = F.when(same, keys).otherwise(F.raise_error(F.lit("month-wide maps hold different neighbourhoods")))
    zipped = F.arrays_zip(checked.alias("Neighborhood"), *[entries[m].getField("value").alias(m) for m in measures])
    rows = wide.select("year_month", F.inline(zipped))
    return rows.select("Neighborhood", "year_month", *[F.col(m).cast("long").alias(m) for m in measures])


# ---------------------------------------------------------------- borough series (prototype model)

def area_counts(raw: DataFrame, borough: str, category: str, year_bound: int = 2018) -> DataFrame:
    """Rows per (neighbourhood, month) of one borough and one source category,
    from uncleaned rows; the month comes from the year and the exact month name."""
    rows = raw.where((F.col("categoria_fuente") == F.lit(category)) & (F.col("anio_hecho") > F.lit(year_bound))
                     & (F.col("alcaldia_hechos") == F.lit(borough)))
    rows = rows.select("colonia_datos", "id_carpeta",
                       month_start("anio_hecho", month_number("mes_hecho")).alias("month"))
    rows = rows.where(F.col("colonia_datos").isNotNull() & F.col("month").isNotNull())
    return rows.groupBy("colonia_datos", "month").agg(F.count("id_carpeta").alias("n"))


def area_series(raw: DataFrame, borough: str, category: str) -> DataFrame:
    """Gap-free monthly count series per neighbourhood; all series share the
    first-to-last counted month calendar.  The small per-(neighbourhood,
    month) counts are checkpointed, so the raw table is scanned once for the
    calendar bounds, the series and any numbering that follows."""
    counts = Workspace(raw.sparkSession).checkpoint(area_counts(raw, borough, category))
    bounds = counts.agg(F.min("month").alias("f"), F.max("month").alias("l")).collect()[0]
    per = counts.groupBy("colonia_datos").agg(F.map_from_entries(F.collect_list(F.struct("month", "n"))).alias("m"))
    if bounds["f"] is None:
        return per.select("colonia_datos", F.lit(None).cast("date").alias("first_month"),
                          F.array().cast("array<bigint>").alias("series"))
    calendar = month_range(F.lit(bounds["f"]), F.lit(bounds["l"]))
    series = F.transform(calendar, lambda t: F.coalesce(F.element_at(F.col("m"), t), F.lit(0)).cast("long"))
    return per.select("colonia_datos", F.lit(bounds["f"]).alias("first_month"), series.alias("series"))


def default_area(raw: DataFrame) -> tuple[str | None, str | None]:
    """The borough with most rows and its most frequent source category."""
    borough = most_frequent_value(raw, "alcaldia_hechos")
    category = most_frequent_value(raw.where(F.col("alcaldia_hechos") == F.lit(borough)), "categoria_fuente")
    return borough, category


def next_step_windows(series: DataFrame, ratio: float = RATIO, input_length: int = INPUT_LENGTH) -> DataFrame:
    """Twelve-in, one-out windows of each series inside each fold, with the
    sample position in (window start, neighbourhood) order within the fold."""
    row = series.agg(F.max(F.size("series")).alias("T"), F.min("first_month").alias("f")).collect()[0]
    months, first = row["T"] or 0, row["f"]
    spark = series.sparkSession
    schema = "fold string, colonia_datos string, window_start date, sample bigint, x array<double>, y double"
    if months == 0:
        return spark.createDataFrame([], schema)
    split = Split(months, ratio, input_length)
    ranks = number_rows(series.select("colonia_datos"), ["colonia_datos"], "r", start=0)
    n_entities = ranks.count()
    parts = []
    for fold in ("train", "test"):
        lo, hi = split.bounds(fold)
        starts = window_starts(hi - lo, input_length, 1, 1, False)
        if not starts:
            continue
        seq = F.array(*[F.lit(lo + s) for s in starts])
        win = F.transform(seq, lambda a, k: F.struct(
            k.alias("w"), F.add_months(F.lit(first), a).alias("window_start"),
            F.transform(F.slice("series", a + 1, input_length), lambda v: v.cast("double")).alias("x"),
            F.element_at("series", a + 1 + input_length).cast("double").alias("y")))
        w = series.select("colonia_datos", F.explode(win).alias("z")).join(ranks, "colonia_datos")
        parts.append(w.select(F.lit(fold).alias("fold"), "colonia_datos", "z.window_start",
                              (F.col("z.w") * F.lit(n_entities) + F.col("r")).cast("long").alias("sample"),
                              "z.x", "z.y"))
    if not parts:
        return spark.createDataFrame([], schema)
    return parts[0].unionByName(parts[1]) if len(parts) > 1 else parts[0]


# ---------------------------------------------------------------- jobs

def _panel_and_ids(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    p = current_panel(spark, tables_dir)
    return p, p.select("Neighborhood", "Neighborhood_ID").distinct()


def run_temporal_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return temporal_split(current_panel(spark, tables_dir))


def run_training_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return panel_windows(current_panel(spark, tables_dir)).drop("w")


def run_last_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return panel_windows(current_panel(spark, tables_dir), last_only=True).drop("w")


def run_validation_holdout(spark: SparkSession, tables_dir: str) -> DataFrame:
    panel, ids = _panel_and_ids(spark, tables_dir)
    windows = panel_windows(panel, folds=("train",), last_only=True)
    return with_positions(windows, ids).select("Neighborhood", "window_start", "position", "validation")


def run_category_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return category_series(current_panel(spark, tables_dir))


def run_neighbourhood_matrices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return neighbourhood_matrices(current_panel(spark, tables_dir))


def run_month_by_neighbourhood_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    return month_wide_maps(current_panel(spark, tables_dir).drop("Neighborhood_ID"))


def run_stack_neighbourhoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the month-wide layout, then stacks it back into rows."""
    t = Tables(spark, tables_dir)
    path = t.workspace.fresh("month_wide")
    run_month_by_neighbourhood_wide(spark, tables_dir).write.mode("overwrite").parquet(path)
    return stack_wide_maps(read_table(spark, path))


def run_area_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = Tables(spark, tables_dir).victim_reports()
    borough, category = default_area(raw)
    return area_series(raw, borough, category)


def run_area_next_step_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = Tables(spark, tables_dir).victim_reports()
    borough, category = default_area(raw)
    return next_step_windows(area_series(raw, borough, category))


# ---------------------------------------------------------------- reference SQL
# DuckDB statement over the input tables: the busiest borough, its most
# frequent source category, and that pair's gap-free series per neighbourhood.

_MONTH_CASE = "CASE mes_hecho " + " ".join(
    f"WHEN '{m}' THEN {i}" for i, m in enumerate(SPANISH_MONTHS, start=1)) + " END"

AREA_SERIES_SQL = f"""
WITH b AS (
    SELECT alcaldia_hechos AS borough FROM victim_reports WHERE alcaldia_hechos IS NOT NULL
    GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1
),
c AS (
    SELECT categoria_fuente AS category FROM victim_reports, b
    WHERE alcaldia_hechos = b.borough AND categoria_fuente IS NOT NULL
    GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1
),
picked AS (
    SELECT colonia_datos, id_carpeta, anio_hecho, {_MONTH_CASE} AS m
    FROM victim_reports, b, c
    WHERE categoria_fuente = c.category AND alcaldia_hechos = b.borough
      AND anio_hecho > 2018 AND NOT isnan(anio_hecho)
),
counts AS (
    SELECT colonia_datos, make_date(CAST(trunc(anio_hecho) AS INTEGER), m, 1) AS month, count(id_carpeta) AS n
    FROM picked WHERE colonia_datos IS NOT NULL AND m IS NOT NULL GROUP BY ALL
),
bounds AS (SELECT min(month) AS f, max(month) AS l FROM counts),
cal AS (SELECT CAST(unnest(generate_series(f, l, INTERVAL 1 MONTH)) AS DATE) AS month FROM bounds),
grid AS (
    SELECT e.colonia_datos, cal.month, coalesce(counts.n, 0) AS n
    FROM (SELECT DISTINCT colonia_datos FROM counts) e CROSS JOIN cal
    LEFT JOIN counts USING (colonia_datos, month)
)
SELECT colonia_datos, (SELECT f FROM bounds) AS first_month, list(n ORDER BY month) AS series
FROM grid GROUP BY colonia_datos
"""

# Fold bounds and per-neighbourhood month x category matrices of the panel:
# the train fold is [0, round(0.7 T)), the test fold [round(0.7 T - 12), T),
# and a window starting at a fits when a + 24 < the fold's end.
_WINDOW_BASE_SQL = f"""
WITH p AS ({MONTHLY_PANEL_SQL}),
m AS (
    SELECT Neighborhood, list(year_month ORDER BY year_month) AS months,
           list([CAST(burglary AS DOUBLE), CAST(danger_of_well_being AS DOUBLE), CAST(domestic_violence AS DOUBLE),
                 CAST(fraud AS DOUBLE), CAST(homicide AS DOUBLE), CAST(property_damage AS DOUBLE),
                 CAST(robbery_with_violence AS DOUBLE), CAST(robbery_without_violence AS DOUBLE),
                 CAST(sexual_crime AS DOUBLE), CAST(threats AS DOUBLE)] ORDER BY year_month) AS matrix
    FROM p GROUP BY Neighborhood
),
b AS (SELECT CAST(date_diff('month', min(year_month), max(year_month)) + 1 AS DOUBLE) AS t FROM p),
f AS (
    SELECT 'train' AS fold, 0 AS lo, CAST(round_even(0.7 * t, 0) AS INTEGER) AS hi FROM b
    UNION ALL
    SELECT 'test', CAST(round_even(0.7 * t - 12, 0) AS INTEGER), CAST(t AS INTEGER) FROM b
)
"""

TRAINING_WINDOWS_SQL = _WINDOW_BASE_SQL + """,
s AS (SELECT fold, unnest(generate_series(lo, hi - 25)) AS a FROM f WHERE hi - lo >= 25)
SELECT s.fold, m.Neighborhood, m.months[s.a + 1] AS window_start,
       m.matrix[s.a + 1 : s.a + 12] AS x, m.matrix[s.a + 13 : s.a + 24] AS y
FROM s CROSS JOIN m
"""

LAST_WINDOWS_SQL = _WINDOW_BASE_SQL + """,
s AS (SELECT fold, hi - 25 AS a FROM f WHERE hi - lo >= 25)
SELECT s.fold, m.Neighborhood, m.months[s.a + 1] AS window_start,
       m.matrix[s.a + 1 : s.a + 12] AS x, m.matrix[s.a + 13 : s.a + 24] AS y
FROM s CROSS JOIN m
"""

VALIDATION_HOLDOUT_SQL = f"""
WITH w AS ({LAST_WINDOWS_SQL}),
ids AS ({NEIGHBOURHOOD_IDS_SQL}),
n AS (SELECT CAST(count(*) AS DOUBLE) AS n FROM ids)
SELECT w.Neighborhood, w.window_start, CAST(ids.Neighborhood_ID - 1 AS BIGINT) AS position,
       ids.Neighborhood_ID - 1 >= floor(n.n * (1.0 - 0.2)) AS validation
FROM w JOIN ids USING (Neighborhood), n
WHERE w.fold = 'train'
"""

AXIS_LABELS_SQL = f"""
SELECT 'category' AS axis, CAST(position AS INTEGER) AS position, label
FROM (VALUES {", ".join(f"({i}, '{c}')" for i, c in enumerate(CATEGORIES))}) AS c(position, label)
UNION ALL
SELECT 'neighbourhood', CAST(Neighborhood_ID - 1 AS INTEGER), Neighborhood FROM ({NEIGHBOURHOOD_IDS_SQL})
"""

MONTH_BY_NEIGHBOURHOOD_WIDE_SQL = f"""
SELECT year_month,
       {", ".join(f"map_from_entries(list(struct_pack(k := Neighborhood, v := {c}))) AS {c}" for c in CATEGORY_COLUMNS)}
FROM ({MONTHLY_PANEL_SQL}) GROUP BY year_month
"""

# Twelve-in, one-out windows of the borough series: a window starting at a
# fits when a + 13 < the fold's end; samples run in (start, neighbourhood) order.
AREA_NEXT_STEP_WINDOWS_SQL = f"""
WITH sr AS ({AREA_SERIES_SQL}),
b AS (SELECT CAST(max(len(series)) AS DOUBLE) AS t, min(first_month) AS f, count(*) AS n FROM sr),
fo AS (
    SELECT 'train' AS fold, 0 AS lo, CAST(round_even(0.7 * t, 0) AS INTEGER) AS hi FROM b
    UNION ALL
    SELECT 'test', CAST(round_even(0.7 * t - 12, 0) AS INTEGER), CAST(t AS INTEGER) FROM b
),
s AS (SELECT fold, lo, unnest(generate_series(0, hi - lo - 14)) AS k FROM fo WHERE hi - lo >= 14),
r AS (SELECT colonia_datos, series, row_number() OVER (ORDER BY colonia_datos) - 1 AS r FROM sr)
SELECT s.fold, r.colonia_datos, CAST(b.f + to_months(CAST(s.lo + s.k AS INTEGER)) AS DATE) AS window_start,
       CAST(s.k * b.n + r.r AS BIGINT) AS sample,
       CAST(r.series[s.lo + s.k + 1 : s.lo + s.k + 12] AS DOUBLE[]) AS x,
       CAST(r.series[s.lo + s.k + 13] AS DOUBLE) AS y
FROM s CROSS JOIN r CROSS JOIN b
"""
