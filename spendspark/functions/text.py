"""String column helpers that stay inside Spark's JVM expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from spendspark.config import WHITESPACE_CLASS


def strip(c: Column) -> Column:
    """Remove leading and trailing Unicode white space; null becomes empty.

    ``trim`` only removes spaces, so tabs, newlines and no-break spaces that
    form posts carry would survive it.
    """
    pattern = f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$"
    return F.regexp_replace(F.coalesce(c, F.lit("")), pattern, "")


def blank_to_null(c: Column) -> Column:
    """Null for a null or empty string, else the value."""
    return F.when(c == "", F.lit(None)).otherwise(c)


def or_default(c: Column, default: str) -> Column:
    """The value, or ``default`` when it is null or empty."""
    return F.coalesce(blank_to_null(c), F.lit(default))


def first_chars(c: Column, n: int) -> Column:
    """The first ``n`` Unicode characters of ``c``."""
    return F.substring(c, 1, n)


def fold_case(c: Column) -> Column:
    """Lower and then upper case, so that letters whose cases differ in length or form are equal."""
    return F.upper(F.lower(c))


def contains_literal(c: Column, needle: Column) -> Column:
    """Literal substring test; ``%`` and ``_`` carry no meaning here."""
    return F.instr(c, needle) > 0


def strip_sql(column: str) -> str:
    """SQL text of :func:`strip` for ``column``, for the DuckDB reference queries."""
    return f"regexp_replace(coalesce({column}, ''), '^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$', '', 'g')"
