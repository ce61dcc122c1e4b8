"""Cleaning job: raw victim rows -> clean, recoded city incidents.

The step order is fixed because it changes the result: repeated rows are
merged after the case id and times are dropped, so look-alike victims merge;
the age mean is taken after the year filter and the outlier step but before
the sex and category filters; rows multiply where a lookup key repeats.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigia.functions.columns import compound_key, row_digest, to_integer
from vigia.operators.aggregates import impute_mean
from vigia.operators.filters import (
    drop_columns, exclude_value, fill_missing, keep_after, keep_equal, keep_null, keep_present,
    null_above, repair_coordinates,
)
from vigia.operators.joins import bounded_broadcast, recode, unmapped_keys
from vigia.session import Workspace
from vigia.schemas import CLEAN_COLUMNS, CLEAN_SCHEMA, CLEANING_DROP, IGNORE, SAMPLING_DROP
from vigia.sources.io import read_table
from vigia.sources.published import publish
from vigia.sources.tables import Tables

YEAR_BOUND = 2018
AGE_LIMIT = 100


def city_persons(raw: DataFrame) -> DataFrame:
    """In-city events with a natural person as victim."""
    return keep_equal(keep_null(raw, "municipio_hechos"), "tipo_persona", "FISICA")


def deduplicated(raw: DataFrame, drop: Sequence[str] = CLEANING_DROP) -> DataFrame:
    """City persons with the bookkeeping columns dropped and repeated rows
    merged (missing values compare equal).  Copies collapse map-side first."""
    return drop_columns(city_persons(raw), drop).dropDuplicates()


def recent(raw: DataFrame, drop: Sequence[str] = CLEANING_DROP, year_bound: int = YEAR_BOUND) -> DataFrame:
    """Deduplicated rows whose event year is after ``year_bound``."""
    return keep_after(deduplicated(raw, drop), "anio_hecho", year_bound)


def repaired(raw: DataFrame, drop: Sequence[str] = CLEANING_DROP, year_bound: int = YEAR_BOUND,
             age_limit: int = AGE_LIMIT, ages: bool = True, mean: Column | None = None) -> DataFrame:
    """Everything up to and including the coordinate repair.

    The merged rows are written to the shared folder, from which both the age mean
    and the rows themselves are read: the raw table is scanned and merged once.
    With a ``mean`` that is known already they are not stored.
    Without ``ages`` nothing needs the mean, so the rows are not stored and lose
    their age after merging.
    """
    df = recent(raw, drop, year_bound)
    if ages:
        df = Workspace(raw.sparkSession).checkpoint(df) if mean is None else df
        df = impute_mean(null_above(df, "edad", age_limit), "edad", mean)
    else:
        df = drop_columns(df, ["edad"])
    df = keep_present(df, "sexo")
    df = fill_missing(df, ["latitud", "longitud"], 0.0)
    return repair_coordinates(df, "latitud", "longitud")


def clean_incidents(raw: DataFrame, lookup: DataFrame, year_bound: int = YEAR_BOUND,
                    age_limit: int = AGE_LIMIT, dedupe_lookup: bool = False, ages: bool = True) -> DataFrame:
    """Raw rows -> clean incidents with the English schema, as one lazy plan.

    Jobs that don't use the age pass ``ages=False``: the same rows without that
    column, and without the stored copy that its mean needs.
    """
    df = recode(repaired(raw, CLEANING_DROP, year_bound, age_limit, ages), lookup, "delito_texto",
                dedupe=dedupe_lookup)
    df = exclude_value(df, "new_cats", IGNORE)
    columns = {
        "Sex": F.col("sexo"),
        "Age": F.col("edad") if ages else None,
        "Year": to_integer("anio_hecho"),
        "Month": F.col("mes_hecho"),
        "Date": F.col("fecha_hecho"),
        "Latitude": F.col("latitud"),
        "Longitude": F.col("longitud"),
        "Category": F.col("new_cats"),
        "Neighborhood": compound_key("alcaldia_hechos", "colonia_datos"),
    }
    return df.select(*[value.alias(name) for name, value in columns.items() if value is not None])


def stage_counts(raw: DataFrame, lookup: DataFrame, year_bound: int = YEAR_BOUND) -> DataFrame:
    """Rows and columns after each counted cleaning step.

    One aggregation covers the raw rows.  The merged rows are counted once by
    offence; that small table gives the later stages, weighted by how often the
    lookup lists each offence.  The age and coordinate repairs change no counts.
    """
    n_raw = len(raw.columns)
    n_dedup = n_raw - len(CLEANING_DROP)
    muni_null = F.col("municipio_hechos").isNull()
    person = F.col("tipo_persona") == F.lit("FISICA")
    first = raw.agg(
        F.count(F.lit(1)).alias("raw"),
        F.count_if(muni_null).alias("in_city"),
        F.count_if(muni_null & F.coalesce(person, F.lit(False))).alias("persons"),
    )
    after = F.coalesce(F.col("anio_hecho") > F.lit(year_bound), F.lit(False))
    merged = Workspace(raw.sparkSession).checkpoint(deduplicated(raw).groupBy("delito_texto").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(after).alias("after"),
        F.count_if(after & F.col("sexo").isNotNull()).alias("sexed")))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0))
    second = merged.agg(total("rows").alias("deduplicated"), total("after").alias("after_2018"), total("sexed").alias("sex_present"))
    third = recode(merged, lookup, "delito_texto").agg(
        total("sexed").alias("recoded"),
        total(F.when(~F.col("new_cats").eqNullSafe(F.lit(IGNORE)), F.col("sexed"))).alias("not_ignored"))
    stages = {
        "raw": (1, n_raw, first, "raw"), "in_city": (2, n_raw, first, "in_city"),
        "persons": (3, n_raw, first, "persons"), "deduplicated": (4, n_dedup, second, "deduplicated"),
        "after_2018": (5, n_dedup, second, "after_2018"), "sex_present": (6, n_dedup, second, "sex_present"),
        "recoded": (7, n_dedup + 1, third, "recoded"), "not_ignored": (8, n_dedup + 1, third, "not_ignored"),
        "clean": (9, len(CLEAN_COLUMNS), third, "not_ignored"),
    }
    parts = []
    for frame in (first, second, third):
        structs = [
            F.struct(F.lit(name).alias("stage"), F.lit(pos).alias("position"),
                     F.col(src).cast("long").alias("rows"), F.lit(cols).alias("columns"))
            for name, (pos, cols, f, src) in stages.items() if f is frame
        ]
        parts.append(frame.select(F.inline(F.array(*structs))))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def imputed_age(raw: DataFrame, year_bound: int = YEAR_BOUND, age_limit: int = AGE_LIMIT) -> DataFrame:
    """One row: the mean age put in place of missing or implausible ages, and
    how many rows receive it."""
    df = recent(raw, CLEANING_DROP, year_bound)
    valid = F.when(F.col("edad") <= F.lit(age_limit), F.col("edad"))
    return df.agg(F.avg(valid).alias("imputed_age"),
                  F.count_if(valid.isNull()).cast("long").alias("rows_filled"))


def merged_age_mean(raw: DataFrame, drop: Sequence[str] = CLEANING_DROP, year_bound: int = YEAR_BOUND,
                    age_limit: int = AGE_LIMIT) -> DataFrame:
    """One row: the ``mean`` age that ``repaired`` fills in, and how many ``rows`` it returns.

    Repeated rows are merged by their digest, so only that is shuffled with the age.
    """
    df = keep_after(drop_columns(city_persons(raw), drop), "anio_hecho", year_bound)
    merged = df.select(*row_digest(df.columns), "edad", F.col("sexo").isNotNull().alias("kept")).distinct()
    return null_above(merged, "edad", age_limit).agg(F.avg("edad").alias("mean"), F.count_if("kept").alias("rows"))


def sampling_rows(raw: DataFrame, year_bound: int = YEAR_BOUND, age_limit: int = AGE_LIMIT,
                  mean: Column | None = None) -> DataFrame:
    """The map sampler's light cleaning: the shorter drop list, no recoding."""
    return repaired(raw, SAMPLING_DROP, year_bound, age_limit, mean=mean)


def lookup_repeated_keys(lookup: DataFrame) -> DataFrame:
    """Keys listed more than once, with their distinct categories."""
    return (lookup.groupBy("Delito")
            .agg(F.count(F.lit(1)).alias("times"), F.array_sort(F.collect_set("new_cats")).alias("categories"))
            .where(F.col("times") >= 2))


def lookup_spacing_variants(lookup: DataFrame) -> DataFrame:
    """Distinct keys whose white-space-normalised text is shared with another
    distinct key.  Case is not folded."""
    norm = F.regexp_replace(F.regexp_replace(F.col("Delito"), r"^\s+|\s+$", ""), r"\s+", " ")
    keys = (lookup.groupBy("Delito").agg(F.array_sort(F.collect_set("new_cats")).alias("categories"))
            .withColumn("normalized", norm))
    shared = (keys.groupBy("normalized").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= 2)
              .select("normalized"))
    return keys.join(shared, "normalized", "left_semi").select("normalized", "Delito", "categories")


def unmapped_offences(raw: DataFrame, lookup: DataFrame) -> DataFrame:
    """Offence texts that no lookup key with a category matches."""
    return unmapped_keys(raw, lookup, "delito_texto").select(
        F.col("delito_texto").alias("Delito"), F.col("rows"))


def raw_value_frequencies(raw: DataFrame, columns: Sequence[str] = (
        "tipo_persona", "sexo", "mes_hecho", "categoria_fuente", "delito_texto", "alcaldia_hechos")) -> DataFrame:
    """Frequency tables of coded columns in one pass: the rows are exploded
    into (column, value) pairs and counted with map-side partial counts."""
    pairs = raw.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns
    ])).alias("p")).select("p.*").where(F.col("value").isNotNull())
    counts = pairs.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))
    w = Window.partitionBy("column_name").orderBy(F.col("rows").desc(), F.col("value").asc())
    return counts.withColumn("rank", F.row_number().over(w).cast("int"))


# ---------------------------------------------------------------- jobs

def write_clean(clean: DataFrame, path: str) -> DataFrame:
    """Writes the clean table, partitioned by year, and reads it back."""
    clean.write.partitionBy("Year").parquet(path)
    spark: SparkSession = clean.sparkSession
    return read_table(spark, path, CLEAN_SCHEMA).select(*CLEAN_COLUMNS)


def clean_table(spark: SparkSession, tables_dir: str, ages: bool = True) -> DataFrame:
    """The clean incidents plan over a data folder (not written)."""
    t = Tables(spark, tables_dir)
    return clean_incidents(t.victim_reports(after=YEAR_BOUND), t.offence_lookup(), ages=ages)


def run_clean_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleans the folder's victim reports and publishes them as ``clean_incidents``."""
    workspace = Tables(spark, tables_dir).workspace
    path = workspace.fresh("clean_incidents")
    clean = write_clean(clean_table(spark, tables_dir), path)
    publish(workspace, clean_incidents=path)
    return clean


def run_cleaning_stage_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return stage_counts(t.victim_reports(), t.offence_lookup())


def run_unmapped_offences(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return unmapped_offences(t.victim_reports(), t.offence_lookup())


def run_lookup_repeated_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lookup_repeated_keys(Tables(spark, tables_dir).offence_lookup())


def run_lookup_spacing_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lookup_spacing_variants(Tables(spark, tables_dir).offence_lookup())


def run_imputed_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    return imputed_age(Tables(spark, tables_dir).victim_reports(after=YEAR_BOUND))


def run_raw_value_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return raw_value_frequencies(Tables(spark, tables_dir).victim_reports())


__all__ = [
    "bounded_broadcast", "clean_incidents", "stage_counts", "imputed_age", "sampling_rows",
    "lookup_repeated_keys", "lookup_spacing_variants", "unmapped_offences", "raw_value_frequencies",
]


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over tables registered under their own names; tests
# compare the Spark jobs above with them.

CLEAN_INCIDENTS_SQL = """
WITH persons AS (
    SELECT delito_texto, categoria_fuente, sexo, edad, anio_hecho, mes_hecho, fecha_hecho,
           alcaldia_hechos, colonia_datos, latitud, longitud
    FROM victim_reports
    WHERE municipio_hechos IS NULL AND tipo_persona = 'FISICA'
), dedup AS (
    SELECT DISTINCT * FROM persons
), recent AS (
    SELECT * REPLACE (CASE WHEN edad <= 100 THEN edad END AS edad)
    FROM dedup WHERE anio_hecho > 2018
), repaired AS (
    SELECT * REPLACE (
        coalesce(edad, (SELECT avg(edad) FROM recent)) AS edad,
        coalesce(latitud, 0.0) AS latitud,
        CASE WHEN coalesce(longitud, 0.0) = coalesce(latitud, 0.0) THEN 0.0 ELSE coalesce(longitud, 0.0) END AS longitud)
    FROM recent WHERE sexo IS NOT NULL
)
SELECT sexo AS Sex, edad AS Age, CAST(anio_hecho AS BIGINT) AS "Year", mes_hecho AS "Month",
       fecha_hecho AS "Date", latitud AS Latitude, longitud AS Longitude, l.new_cats AS Category,
       alcaldia_hechos || ' || ' || colonia_datos AS Neighborhood
FROM repaired r LEFT JOIN offence_lookup l ON r.delito_texto = l.Delito
WHERE l.new_cats IS DISTINCT FROM 'ignore'
"""

CLEANING_STAGE_COUNTS_SQL = """
WITH in_city AS (SELECT * FROM victim_reports WHERE municipio_hechos IS NULL),
persons AS (SELECT * FROM in_city WHERE tipo_persona = 'FISICA'),
dedup AS (
    SELECT DISTINCT delito_texto, categoria_fuente, sexo, edad, anio_hecho, mes_hecho, fecha_hecho,
           alcaldia_hechos, colonia_datos, latitud, longitud FROM persons),
after_2018 AS (SELECT * FROM dedup WHERE anio_hecho > 2018),
sex_present AS (SELECT * FROM after_2018 WHERE sexo IS NOT NULL),
recoded AS (SELECT s.*, l.new_cats FROM sex_present s LEFT JOIN offence_lookup l ON s.delito_texto = l.Delito),
not_ignored AS (SELECT * FROM recoded WHERE new_cats IS DISTINCT FROM 'ignore')
SELECT * FROM (VALUES
    ('raw', 1, (SELECT count(*) FROM victim_reports), 22),
    ('in_city', 2, (SELECT count(*) FROM in_city), 22),
    ('persons', 3, (SELECT count(*) FROM persons), 22),
    ('deduplicated', 4, (SELECT count(*) FROM dedup), 11),
    ('after_2018', 5, (SELECT count(*) FROM after_2018), 11),
    ('sex_present', 6, (SELECT count(*) FROM sex_present), 11),
    ('recoded', 7, (SELECT count(*) FROM recoded), 12),
    ('not_ignored', 8, (SELECT count(*) FROM not_ignored), 12),
    ('clean', 9, (SELECT count(*) FROM not_ignored), 9)
) AS t(stage, position, "rows", "columns")
"""

UNMAPPED_OFFENCES_SQL = """
SELECT delito_texto AS Delito, count(*) AS "rows"
FROM victim_reports
WHERE delito_texto IS NOT NULL
  AND delito_texto NOT IN (SELECT Delito FROM offence_lookup WHERE new_cats IS NOT NULL AND Delito IS NOT NULL)
GROUP BY delito_texto
"""

LOOKUP_REPEATED_KEYS_SQL = """
SELECT Delito, count(*) AS times, list_sort(list_distinct(list(new_cats))) AS categories
FROM offence_lookup GROUP BY Delito HAVING count(*) >= 2
"""

LOOKUP_SPACING_VARIANTS_SQL = """
WITH keys AS (
    SELECT Delito, list_sort(list_distinct(list(new_cats))) AS categories,
           regexp_replace(regexp_replace(Delito, '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g') AS normalized
    FROM offence_lookup GROUP BY Delito
)
SELECT normalized, Delito, categories FROM keys
WHERE normalized IN (SELECT normalized FROM keys GROUP BY normalized HAVING count(*) >= 2)
"""

IMPUTED_AGE_SQL = """
WITH recent AS (
    SELECT DISTINCT delito_texto, categoria_fuente, sexo, edad, anio_hecho, mes_hecho, fecha_hecho,
           alcaldia_hechos, colonia_datos, latitud, longitud
    FROM victim_reports WHERE municipio_hechos IS NULL AND tipo_persona = 'FISICA'
)
SELECT avg(CASE WHEN edad <= 100 THEN edad END) AS imputed_age,
       count(*) FILTER (WHERE edad IS NULL OR edad > 100) AS rows_filled
FROM recent WHERE anio_hecho > 2018
"""

RAW_VALUE_FREQUENCIES_SQL = """
WITH pairs AS (
    SELECT 'tipo_persona' AS column_name, tipo_persona AS value FROM victim_reports
    UNION ALL SELECT 'sexo', sexo FROM victim_reports
    UNION ALL SELECT 'mes_hecho', mes_hecho FROM victim_reports
    UNION ALL SELECT 'categoria_fuente', categoria_fuente FROM victim_reports
    UNION ALL SELECT 'delito_texto', delito_texto FROM victim_reports
    UNION ALL SELECT 'alcaldia_hechos', alcaldia_hechos FROM victim_reports
), counts AS (
    SELECT column_name, value, count(*) AS "rows" FROM pairs WHERE value IS NOT NULL GROUP BY ALL
)
SELECT column_name, value, "rows",
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY "rows" DESC, value) AS INTEGER) AS rank
FROM counts
"""
