"""Row filters, column repairs and renames.  Each takes and returns a DataFrame
and stays a narrow, pushed-down or code-generated step of the plan."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigia.functions.columns import regex_contains, unique_names, underscore_name, warehouse_name
from vigia.schemas import ALL, NUMERIC_FACETS


def keep_null(df: DataFrame, col: str) -> DataFrame:
    """Rows whose ``col`` is missing (for example, events inside the city)."""
    return df.where(F.col(col).isNull())


def keep_equal(df: DataFrame, col: str, value) -> DataFrame:
    """Rows whose ``col`` equals ``value`` exactly; NULL never matches."""
    return df.where(F.col(col) == F.lit(value))


def keep_after(df: DataFrame, col: str, bound) -> DataFrame:
    """Rows with ``col > bound``; a missing value fails."""
    return df.where(F.col(col) > F.lit(bound))


def keep_present(df: DataFrame, col: str) -> DataFrame:
    return df.where(F.col(col).isNotNull())


def exclude_value(df: DataFrame, col: str, value) -> DataFrame:
    """Drops rows equal to ``value`` but keeps rows where ``col`` is missing."""
    return df.where(~F.col(col).eqNullSafe(F.lit(value)))


def search_keyword(df: DataFrame, col: str, pattern: str) -> DataFrame:
    """Rows whose ``col`` contains a match of the regular expression, compared
    case-insensitively with Unicode case folding."""
    return df.where(regex_contains(col, pattern))


def drop_columns(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Drops columns, raising on a name the frame lacks (Spark would ignore it)."""
    cols = list(cols)
    missing = [c for c in cols if c not in df.columns]
    if missing:
        raise ValueError(f"cannot drop unknown columns: {missing}")
    return df.drop(*cols)


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    missing = [c for c in mapping if c not in df.columns]
    if missing:
        raise ValueError(f"cannot rename unknown columns: {missing}")
    return df.withColumnsRenamed(dict(mapping))


def underscore_names(df: DataFrame) -> DataFrame:
    """Spaces and hyphens in column names become underscores."""
    return df.toDF(*unique_names(df.columns, underscore_name))


def prefix_names(df: DataFrame) -> DataFrame:
    """Column names start with a letter or underscore."""
    return df.toDF(*unique_names(df.columns, warehouse_name))


def null_above(df: DataFrame, col: str, limit) -> DataFrame:
    """Values above ``limit`` become missing; the row stays and ``limit`` is valid."""
    return df.withColumn(col, F.when(F.col(col) <= F.lit(limit), F.col(col)))


def fill_missing(df: DataFrame, cols: Iterable[str], value) -> DataFrame:
    return df.fillna(value, subset=list(cols))


def repair_coordinates(df: DataFrame, lat: str = "latitud", lon: str = "longitud") -> DataFrame:
    """Zeroes a longitude that equals its latitude; the latitude stays."""
    return df.withColumn(lon, F.when(F.col(lon) == F.col(lat), F.lit(0.0)).otherwise(F.col(lon)))


def _decimal_text(value) -> int | None:
    """The integer a facet value spells in plain decimal, or None."""
    if isinstance(value, bool):
        return None
    if isinstance(value, int):
        return value
    text = str(value)
    body = text[1:] if text.startswith("-") else text
    if body.isdigit() and body.isascii() and (body == "0" or not body.startswith("0")):
        return int(text)
    return None


def facet_condition(selection: Mapping[str, object], numeric: Iterable[str] = NUMERIC_FACETS) -> Column:
    """AND of one equality per selected facet; ``ALL`` skips a facet.

    Values are bound as literals, never pasted into query text.  Numeric
    facets compare as plain decimal text ('7' equals 7, '07' matches
    nothing); a NULL column value never matches.
    """
    return F.coalesce(_conjunction(_facet_equalities(selection, numeric)), F.lit(False))


def _facet_equalities(selection: Mapping[str, object], numeric: Iterable[str] = NUMERIC_FACETS) -> list[Column]:
    numeric = set(numeric)
    conds: list[Column] = []
    for col, value in selection.items():
        if value is None or value == ALL:
            continue
        if col in numeric:
            n = _decimal_text(value)
            conds.append(F.col(col) == F.lit(n) if n is not None else F.lit(False))
        else:
            conds.append(F.col(col) == F.lit(str(value)))
    return conds


def _conjunction(conds: Sequence[Column]) -> Column:
    return reduce(lambda a, b: a & b, conds) if conds else F.lit(True)


def filter_facets(df: DataFrame, selection: Mapping[str, object]) -> DataFrame:
    """Rows matching a facet selection.  Each selected facet is its own
    equality, so the optimizer pushes them to the Parquet scan (row groups
    whose statistics exclude the value are skipped); a NULL comparison
    drops the row as a false one would."""
    return df.where(_conjunction(_facet_equalities(selection)))
