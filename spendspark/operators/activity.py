"""Days on which users spent, kept as one bitmap a month, from which any period is counted exactly."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendspark.functions.dates import to_date
from spendspark.operators.aggregates import users_left


def day_bitmaps(expenses: DataFrame) -> DataFrame:
    """``user_id, year_month, days``: bit d - 1 of ``days`` is set if the user spent on day d of the month.

    Bitmaps of different batches of expenses can be put in one table: a user's month may have several.
    """
    return expenses.groupBy("user_id", F.date_format("expense_date", "yyyy-MM").alias("year_month")).agg(
        F.bit_or(F.expr("shiftleft(1, day(expense_date) - 1)")).alias("days"))


def active_days_between(bitmaps: DataFrame, users: DataFrame, start, end) -> DataFrame:
    """Every user's number of days with an expense from ``start`` to ``end``, both included, and the period's length.

    Reads only the bitmaps of :func:`day_bitmaps`. A period that ends before it starts has no days.
    """
    start, end = to_date(start), to_date(end)
    # The days before the period are shifted out of its first month, and those after it are masked in its last.
    days = (F.when(F.col("year_month") == f"{start:%Y-%m}", F.lit(-1 << (start.day - 1))).otherwise(-1)
            .bitwiseAND(F.when(F.col("year_month") == f"{end:%Y-%m}", F.lit((1 << end.day) - 1)).otherwise(-1)))
    counted = (bitmaps.where(F.col("year_month").between(f"{start:%Y-%m}", f"{end:%Y-%m}"))
                      .groupBy("user_id", "year_month").agg(F.bit_or("days").alias("days"))
                      .groupBy("user_id").agg(F.sum(F.bit_count(F.col("days").bitwiseAND(days))).alias("n")))
    return users_left(users, counted).select(
        "user_id", F.coalesce("n", F.lit(0)).cast("int").alias("active_days"),
        F.lit(max(0, (end - start).days + 1)).alias("days_in_period"))


# DuckDB reference for active_days_between from 2026-04-10 to 2026-06-20.
ACTIVE_DAYS_BETWEEN_SQL = """
SELECT u.user_id, CAST(count(DISTINCT e.expense_date) AS INTEGER) AS active_days, 72 AS days_in_period
FROM users u LEFT JOIN expenses e ON e.user_id = u.user_id AND e.expense_date BETWEEN DATE '2026-04-10' AND DATE '2026-06-20'
GROUP BY u.user_id
"""
