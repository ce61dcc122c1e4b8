"""Neighbourhood names that stand for the same place."""

from __future__ import annotations

import unicodedata

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigia.plans.cleaning import clean_table
from vigia.plans.panel import counted_rows


def plain_spelling(name: str) -> str:
    """``name`` without accents and other combining marks, in lower case, with single spaces."""
    letters = (c for c in unicodedata.normalize("NFD", name) if not unicodedata.category(c).startswith("M"))
    return " ".join("".join(letters).lower().split())


def spelled_alike(name: Column) -> Column:
    """``plain_spelling`` of a column; meant for distinct names, not for every incident."""

    @F.arrow_udf("string")
    def plain(names: pa.Array) -> pa.Array:
        return pa.array([None if n is None else plain_spelling(n) for n in names.to_pylist()], pa.string())

    return plain(name)


def spelling_variants(incidents: DataFrame, name: str = "Neighborhood") -> DataFrame:
    """Names that differ from another one only in accents, case or white space.

    ``incidents`` has one row for each counted incident.  ``keep`` is the variant with most
    incidents; on ties the first in binary order.
    """
    counts = incidents.groupBy(name).agg(F.count(F.lit(1)).alias("incidents"))
    alike = Window.partitionBy("plain")
    return (counts.withColumn("plain", spelled_alike(F.col(name)))
            .select(name, "incidents", F.min_by(name, F.struct(-F.col("incidents"), name)).over(alike).alias("keep"),
                    F.count(F.lit(1)).over(alike).alias("variants"))
            .where("variants > 1").drop("variants"))


def run_neighbourhood_spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spelling_variants(counted_rows(clean_table(spark, tables_dir, ages=False)))
