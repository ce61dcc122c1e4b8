"""How many incidents of recent months are still to be reported.

Incidents are filed days to years after they happen, so the latest months look quieter than
they were.  How earlier months grew while they aged tells by how much.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigia.functions.columns import compound_key, month_bucket, months_between_starts
from vigia.operators.filters import exclude_value, keep_after, keep_present
from vigia.operators.joins import recode
from vigia.plans.cleaning import YEAR_BOUND, city_persons
from vigia.plans.panel import COUNTED_ROWS_SQL, counted_rows
from vigia.schemas import CATEGORIES, CLEANING_DROP, IGNORE
from vigia.session import Workspace
from vigia.sources.tables import Tables


def filed_incidents(raw: DataFrame, lookup: DataFrame) -> DataFrame:
    """The incidents that the panel counts, with the month in which each was first filed.

    Repeated rows are merged as in the cleaning job, keeping their earliest readable filing
    date.  Without one, or if it lies before the event, the event's month stands in.
    """
    wanted = keep_after(city_persons(raw), "anio_hecho", YEAR_BOUND)
    kept = [c for c in wanted.columns if c not in CLEANING_DROP]
    merged = wanted.groupBy(*kept).agg(F.min(F.try_to_date("fecha_inicio", "yyyy-MM-dd")).alias("filed"))
    coded = exclude_value(recode(keep_present(merged, "sexo"), lookup, "delito_texto"), "new_cats", IGNORE)
    clean = coded.select(F.col("fecha_hecho").alias("Date"), F.col("new_cats").alias("Category"),
                         compound_key("alcaldia_hechos", "colonia_datos").alias("Neighborhood"), month_bucket("filed").alias("filed"))
    return counted_rows(clean, keep=["filed"]).withColumn("filed", F.greatest("filed", "year_month"))


def estimate_unfiled(incidents: DataFrame) -> DataFrame:
    """Incidents of each month and category: filed by now, and estimated once all are filed.

    A month that is ``a`` months old has all incidents filed after at most ``a`` months.  Of the
    months that are older than ``d``, the ratio of incidents filed after at most ``d + 1`` and at
    most ``d`` months is the growth at age ``d``; an estimate is the filed number times the growth at
    all ages still to come.  Both counts follow from the incidents by delay and by age, so only
    one row for each category and month of age is left after the first aggregation.
    """
    cells = Workspace(incidents.sparkSession).checkpoint(
        incidents.groupBy("year_month", "filed", "Category").agg(F.count(F.lit(1)).alias("n")))
    first, last, now = cells.agg(F.min("year_month"), F.max("year_month"), F.max("filed")).first()
    by_age = cells.groupBy("Category", months_between_starts(F.lit(now), "year_month").alias("age")).agg(F.sum("n").alias("filed"))
    by_delay = cells.groupBy("Category", months_between_starts("filed", "year_month").alias("age")).agg(F.sum("n").alias("delayed"))
    categories = incidents.sparkSession.createDataFrame([(c,) for c in CATEGORIES if first], "Category string")
    ages = categories.withColumn("age", F.explode(F.sequence(F.lit(0), months_between_starts(F.lit(now), F.lit(first)))))
    rows = ages.join(by_age, ["Category", "age"], "left").join(by_delay, ["Category", "age"], "left").fillna(0, ["filed", "delayed"])
    aging = Window.partitionBy("Category").orderBy("age")
    before = F.sum(F.col("delayed") - F.col("filed")).over(aging.rowsBetween(Window.unboundedPreceding, 0))
    growth = F.when(before > 0, 1 + F.lead("delayed").over(aging) / before)
    rows = rows.withColumn("growth", F.coalesce(growth, F.lit(1.0)))
    ahead = F.product("growth").over(aging.rowsBetween(0, Window.unboundedFollowing))
    return (rows.withColumn("estimated", F.col("filed") * ahead)
            .select(F.add_months(F.lit(now), -F.col("age")).alias("year_month"), "Category", "filed", "estimated")
            .where(F.col("year_month") <= F.lit(last)))


def run_estimate_unfiled_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return estimate_unfiled(filed_incidents(t.victim_reports(after=YEAR_BOUND), t.offence_lookup()))


# Every cell of the triangle counted by its definition.
ESTIMATE_UNFILED_INCIDENTS_SQL = f"""
WITH persons AS (
    SELECT delito_texto, sexo, anio_hecho, fecha_hecho, alcaldia_hechos, colonia_datos,
           min(CAST(try_strptime(fecha_inicio, '%Y-%m-%d') AS DATE)) AS d
    FROM victim_reports
    WHERE municipio_hechos IS NULL AND tipo_persona = 'FISICA' AND anio_hecho > 2018
    GROUP BY delito_texto, categoria_fuente, sexo, edad, anio_hecho, mes_hecho, fecha_hecho,
             alcaldia_hechos, colonia_datos, latitud, longitud
), counted AS (
    SELECT CAST(date_trunc('month', coalesce(try_strptime(fecha_hecho, '%Y-%m-%d'), try_strptime(fecha_hecho, '%d/%m/%Y'))) AS DATE) AS m,
           CAST(date_trunc('month', d) AS DATE) AS f, l.new_cats AS c
    FROM persons p JOIN offence_lookup l ON p.delito_texto = l.Delito
    WHERE sexo IS NOT NULL AND l.new_cats <> 'ignore' AND alcaldia_hechos IS NOT NULL AND colonia_datos IS NOT NULL
), incidents AS (SELECT c, m, greatest(m, coalesce(f, m)) AS f FROM counted WHERE m IS NOT NULL),
b AS (SELECT min(m) AS first, max(m) AS last, max(f) AS s FROM incidents),
months AS (SELECT CAST(unnest(generate_series(first, last, INTERVAL 1 MONTH)) AS DATE) AS m FROM b),
cats AS (SELECT unnest({list(CATEGORIES)}) AS c),
delays AS (SELECT unnest(generate_series(0, date_diff('month', first, s))) AS d FROM b),
cell AS (
    SELECT cats.c, months.m, delays.d, count(i.m) AS n
    FROM cats CROSS JOIN months CROSS JOIN delays CROSS JOIN b
    LEFT JOIN incidents i ON i.c = cats.c AND i.m = months.m AND date_diff('month', i.m, i.f) <= delays.d
    GROUP BY ALL
), growth AS (
    SELECT x.c, x.d, CASE WHEN sum(x.n) > 0 THEN sum(y.n) / sum(x.n) ELSE 1 END AS g
    FROM cell x JOIN cell y ON y.c = x.c AND y.m = x.m AND y.d = x.d + 1 CROSS JOIN b
    WHERE date_diff('month', x.m, b.s) >= x.d + 1 GROUP BY ALL
)
SELECT cell.m AS year_month, cell.c AS Category, cell.n AS filed,
       cell.n * coalesce((SELECT product(g) FROM growth WHERE growth.c = cell.c AND growth.d >= cell.d), 1) AS estimated
FROM cell CROSS JOIN b WHERE cell.d = date_diff('month', cell.m, b.s)
"""
