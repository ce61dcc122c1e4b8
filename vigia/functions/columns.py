"""Scalar column expressions.  All are built-in Spark expressions, so they stay
inside whole-stage code generation."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from vigia.schemas import DATE_FORMATS, KEY_SEPARATOR, SPANISH_MONTHS


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_nan(c: str | Column) -> Column:
    """NaN becomes SQL NULL, so comparisons and means treat it as missing."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def compound_key(left: str | Column, right: str | Column, sep: str = KEY_SEPARATOR) -> Column:
    """``left || sep || right``; missing when either part is missing."""
    return F.concat(_col(left), F.lit(sep), _col(right))


def row_digest(columns: Iterable[str | Column]) -> list[Column]:
    """Two 64-bit hashes that together stand for a row of these columns.

    Equal rows have equal digests, and different ones practically never do, at 128 bits.
    Missing values are hashed as such, since a hash alone skips them.
    """
    columns = [_col(c) for c in columns]
    return [F.xxhash64(F.lit(seed), *[c.isNull() for c in columns], *columns).alias(f"digest_{seed}") for seed in (1, 2)]


def key_head(c: str | Column, sep: str = KEY_SEPARATOR) -> Column:
    """The left part of a compound key (text before the first separator)."""
    return F.substring_index(_col(c), sep, 1)


def parse_date(c: str | Column, formats: Sequence[str] = DATE_FORMATS) -> Column:
    """Date from text tried against each format in turn; NULL if none fits."""
    c = _col(c)
    return F.coalesce(*[F.try_to_date(c, f) for f in formats])


def month_bucket(c: str | Column) -> Column:
    """First day of the date's month."""
    return F.trunc(_col(c), "month")


def month_number(c: str | Column, names: Sequence[str] = SPANISH_MONTHS) -> Column:
    """1-12 for an exactly spelled month name (case and spaces matter), else NULL."""
    pairs = []
    for i, name in enumerate(names, start=1):
        pairs += [F.lit(name), F.lit(i)]
    return F.try_element_at(F.create_map(*pairs), _col(c))


def month_start(year: str | Column, month: str | Column) -> Column:
    """First day of a month from a numeric year and a month number."""
    return F.make_date(_col(year).cast("int"), _col(month).cast("int"), F.lit(1))


def period_label(year: str | Column, month_text: str | Column, sep: str = "_") -> Column:
    """``YYYY_MM`` from a numeric year and a two-digit month text."""
    return F.concat(_col(year).cast("long").cast("string"), F.lit(sep), _col(month_text))


def to_integer(c: str | Column) -> Column:
    """Truncates a float-valued year or count to an integer."""
    return _col(c).cast("double").cast("long")


def round_count(c: str | Column) -> Column:
    """Rounds half to even, then casts to an integer."""
    return F.bround(_col(c), 0).cast("long")


def month_range(first: str | Column, last: str | Column) -> Column:
    """Array of every month start from ``first`` to ``last`` inclusive."""
    return F.sequence(_col(first), _col(last), F.expr("interval 1 month"))


def months_between_starts(later: str | Column, earlier: str | Column) -> Column:
    """Whole months between two month starts."""
    return F.months_between(_col(later), _col(earlier)).cast("int")


def horizon_months(start: str | Column, periods: int) -> Column:
    """Array of ``periods`` month starts beginning at ``start``."""
    return F.transform(F.sequence(F.lit(0), F.lit(periods - 1)), lambda k: F.add_months(_col(start), k))


def regex_contains(c: str | Column, pattern: str) -> Column:
    """Case-insensitive regular-expression search with Unicode case folding.
    A NULL value never matches."""
    return F.coalesce(_col(c).rlike("(?iu)" + pattern), F.lit(False))


def underscore_name(name: str) -> str:
    """Spaces and hyphens in a column name become underscores."""
    return name.replace(" ", "_").replace("-", "_")


def warehouse_name(name: str) -> str:
    """A name the warehouse accepts: underscores for spaces and hyphens, and a
    leading underscore when the name starts with neither a letter nor ``_``."""
    name = underscore_name(name)
    if not name or not (name[0].isalpha() or name[0] == "_"):
        name = "_" + name
    return name


def unique_names(names: Iterable[str], rename) -> list[str]:
    """Applies ``rename`` to each name and raises if two results collide."""
    out = [rename(n) for n in names]
    seen: dict[str, int] = {}
    for n in out:
        seen[n] = seen.get(n, 0) + 1
    clashes = sorted(n for n, k in seen.items() if k > 1)
    if clashes:
        raise ValueError(f"column names collide after renaming: {clashes}")
    return out
