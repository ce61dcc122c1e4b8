"""Readers and writers: raw reports, lookups, CSV hand-over, JSON dictionaries
and warehouse tables."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigia.functions.columns import null_nan, unique_names, warehouse_name
from vigia.schemas import LOOKUP_SCHEMA, RAW_SCHEMA


def conform(df: DataFrame, schema: T.StructType, what: str = "table") -> DataFrame:
    """Selects the declared columns in declared order, cast to declared types.

    Raises if a declared column is missing; Spark would otherwise fill it
    with NULLs silently.  NaN in floating columns becomes NULL.
    """
    have = set(df.columns)
    missing = [f.name for f in schema.fields if f.name not in have]
    if missing:
        raise ValueError(f"{what} lacks declared columns: {missing}")
    cols = []
    for f in schema.fields:
        c = F.col(f.name)
        if df.schema[f.name].dataType != f.dataType:
            c = c.cast(f.dataType)
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            c = null_nan(c)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def read_victim_reports(spark: SparkSession, path: str, fmt: str = "parquet",
                        after: int | None = None) -> DataFrame:
    """Raw victim reports with the declared 22-column schema.

    ``after`` skips event years up to that one while scanning.  NaN years pass, as
    they are only told from numbers later.
    """
    if fmt == "csv":
        df = read_csv(spark, path, RAW_SCHEMA)
    else:
        df = spark.read.format(fmt).load(path)
    if after is not None:
        df = df.where(F.col("anio_hecho") > F.lit(float(after)))
    return conform(df, RAW_SCHEMA, "victim reports")


def read_lookup(spark: SparkSession, path: str, key: str = "Delito", value: str = "new_cats",
                fmt: str = "parquet") -> DataFrame:
    """Two-column offence -> category lookup.  A CSV lookup is named by
    position, as its header may be blank."""
    if fmt == "csv":
        df = (spark.read.schema(LOOKUP_SCHEMA).option("header", True).option("escape", '"')
              .option("multiLine", True).csv(path))
    else:
        df = spark.read.format(fmt).load(path)
        df = df.select(F.col(df.columns[0]).alias("Delito"), F.col(df.columns[1]).alias("new_cats"))
    return df.withColumnsRenamed({"Delito": key, "new_cats": value}) if (key, value) != ("Delito", "new_cats") else df


_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    "encoding": "UTF-8",
    "multiLine": "true",  # text may hold line breaks
}


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Headed CSV.  With a schema, types are declared; without, inferred.

    Unquoted empty fields are NULL and quoted empty fields are empty text,
    so the two stay distinct through a round trip.
    """
    # An unquoted empty field comes back from the parser as the null marker,
    # and a quoted empty field as the empty value; a marker no text holds
    # keeps the two apart.
    reader = spark.read.options(**_CSV_OPTIONS).option("nullValue", "\u0000").option("emptyValue", "")
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    return reader.option("mode", "FAILFAST").csv(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Replaces a headed CSV folder (no index column, whitespace kept)."""
    df.write.mode("overwrite").options(**_CSV_OPTIONS).csv(path)


def write_json_lines(df: DataFrame, path: str) -> None:
    """Replaces a JSON-lines folder, one object per row."""
    df.write.mode("overwrite").json(path)


def warehouse_columns(df: DataFrame) -> DataFrame:
    """Renames columns to names the warehouse accepts; a clash is an error."""
    return df.toDF(*unique_names(df.columns, warehouse_name))


def write_table(df: DataFrame, path: str, truncate: bool) -> None:
    """Replaces (``truncate``) or appends to a Parquet table."""
    warehouse_columns(df).write.mode("overwrite" if truncate else "append").parquet(path)


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """A stored Parquet table, with the given schema if there is one."""
    return (spark.read.schema(schema) if schema is not None else spark.read).parquet(path)


def query_table(spark: SparkSession, sql: str, args: dict | None = None, **tables: DataFrame) -> DataFrame:
    """Runs a SELECT whose ``{name}`` placeholders name the given tables and
    whose ``:name`` markers are bound to ``args``.

    Values travel as bound parameters, never pasted into the statement, so a
    value holding a quote or SQL text is compared as plain text.
    """
    return spark.sql(sql, args=args or {}, **tables)


def parquet_exists(spark: SparkSession, path: str) -> bool:
    """True when a readable Parquet table exists at ``path``."""
    try:
        spark.read.parquet(path).schema
    except AnalysisException:
        return False
    return True
