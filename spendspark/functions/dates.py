"""Date and month helpers.

Months are ``yyyy-MM`` text keys. Helpers that turn timestamps into dates
work in UTC whatever the session time zone is.
"""

from __future__ import annotations

import calendar
import datetime as _dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_MONTH_RE = re.compile(r"^(\d{4})-(\d{1,2})$")
_MONTH_NAMES = (
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
)


def normalise_month(m: str | None, as_of: _dt.date | str | None = None) -> str:
    """A ``yyyy-MM`` key for ``m``; the month of ``as_of`` when ``m`` is missing or unreadable.

    ``m`` may have a one- or two-digit month. A month outside 1..12 is unreadable.
    """
    if m is not None:
        hit = _MONTH_RE.match(str(m).strip())
        if hit and 1 <= int(hit.group(2)) <= 12:
            return f"{hit.group(1)}-{int(hit.group(2)):02d}"
    if as_of is None:
        raise ValueError(f"unreadable month {m!r} and no as_of date to fall back on")
    return month_of(to_date(as_of))


def to_date(d: _dt.date | str) -> _dt.date:
    """A Python date from a date or ``yyyy-MM-dd`` text."""
    if isinstance(d, _dt.datetime):
        return d.date()
    if isinstance(d, _dt.date):
        return d
    return _dt.date.fromisoformat(str(d))


def month_of(d: _dt.date) -> str:
    """``yyyy-MM`` key of a Python date."""
    return f"{d.year:04d}-{d.month:02d}"


def month_bounds(m: str) -> tuple[_dt.date, _dt.date]:
    """First and last day of month ``m``."""
    first = _dt.date.fromisoformat(m + "-01")
    return first, first.replace(day=calendar.monthrange(first.year, first.month)[1])


def shift_month(m: str, k: int) -> str:
    """Month ``m`` moved by ``k`` calendar months."""
    first = _dt.date.fromisoformat(m + "-01")
    idx = first.year * 12 + first.month - 1 + k
    return f"{idx // 12:04d}-{idx % 12 + 1:02d}"


def month_label_text(m: str) -> str:
    """English label such as ``June 2026``."""
    first = _dt.date.fromisoformat(m + "-01")
    return f"{_MONTH_NAMES[first.month - 1]} {first.year}"


def in_month(date_col: Column, m: str) -> Column:
    """Predicate: ``date_col`` lies in month ``m``.

    Written as a closed date range so that Parquet row-group statistics can
    skip data; a predicate on a formatted date could not be pushed down.
    """
    first, last = month_bounds(m)
    return date_col.between(F.lit(first), F.lit(last))


def rows_in_months(df, months) -> "DataFrame":
    """Rows of ``df`` dated in any of ``months``.

    The date range is pushed into the Parquet reader. When ``df`` has a
    ``year_month`` column (the month key, which the ledger loaders guarantee
    equals the month of ``expense_date``), the same months are also required
    there: for a month-partitioned ledger folder that prunes whole
    partitions, and otherwise it is a redundant check.
    """
    months = sorted(set(months))
    lo, hi = month_bounds(months[0])[0], month_bounds(months[-1])[1]
    cond = F.col("expense_date").between(F.lit(lo), F.lit(hi))
    if len(months) < (hi.year * 12 + hi.month) - (lo.year * 12 + lo.month) + 1:
        cond = cond & month_key(F.col("expense_date")).isin(months)
    if "year_month" in df.columns:
        cond = cond & F.col("year_month").isin(months)
    return df.where(cond)


def month_key(date_col: Column) -> Column:
    """``yyyy-MM`` text of a date column."""
    return F.date_format(date_col, "yyyy-MM")


def month_label(month_col: Column) -> Column:
    """English label such as ``June 2026`` of a ``yyyy-MM`` column."""
    return F.date_format(F.to_date(F.concat(month_col, F.lit("-01")), "yyyy-MM-dd"), "MMMM yyyy")


def utc_date(ts_col: Column) -> Column:
    """The UTC calendar date of a timestamp, independent of the session time zone."""
    days = F.floor(F.unix_micros(ts_col) / F.lit(86_400_000_000)).cast("int")
    return F.date_from_unix_date(days)
