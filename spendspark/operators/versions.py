"""Differences between two versions of the ledger, and its cleaning from forms that were sent twice."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendspark.sources.tables import EXPENSE_COLUMNS


def ledger_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Expenses that were added, removed or changed from ``old`` to ``new``: ``change`` and the ledger's columns.

    A changed expense gives two rows, 'before' and 'after'. Null equals only null. Both
    versions are first summed up per month, as the number of rows and the sum of their hashes; months
    that agree in both are not compared row by row, so of a month-partitioned ledger
    only changed months are read twice. ``old`` without its 'removed' and 'before' rows
    and with the 'added' and 'after' rows is ``new``.
    """
    row = F.struct(*EXPENSE_COLUMNS)
    # A hash skips nulls, so it also takes in where they are. Months that differ would have to agree in the sums of two.
    values = [*map(F.col, EXPENSE_COLUMNS), *(F.col(c).isNull() for c in EXPENSE_COLUMNS)]
    sums = lambda df, sign: df.groupBy("year_month").agg(*(F.sum(h.cast("decimal(20,0)") * sign).alias(name) for name, h in (
        ("n", F.lit(1)), ("x", F.xxhash64(*values)), ("y", F.xxhash64(F.lit(1), *values)))))
    differing = sums(old, 1).unionAll(sums(new, -1)).groupBy("year_month").agg(
        *(F.sum(c).alias(c) for c in "nxy")).where("n <> 0 or x <> 0 or y <> 0")
    months = [r[0] for r in differing.select("year_month").collect()]  # one for each month of the calendar
    touched = F.col("year_month").isin([m for m in months if m is not None]) | (F.col("year_month").isNull() & F.lit(None in months))
    side = lambda df, name: df.where(touched).select("expense_id", row.alias(name))
    pairs = side(old, "was").join(side(new, "now"), "expense_id", "full").where(~F.col("was").eqNullSafe(F.col("now")))
    change = lambda name, row: F.struct(F.lit(name).alias("change"), F.col(row).alias("row"))
    kinds = (F.when(F.col("was").isNull(), F.array(change("added", "now")))
             .when(F.col("now").isNull(), F.array(change("removed", "was")))
             .otherwise(F.array(change("before", "was"), change("after", "now"))))
    return pairs.select(F.inline(kinds)).select("change", "row.*")


ALIKE = ["user_id", "expense_date", "category", "amount", "description", "payment_method"]


def double_submissions(expenses: DataFrame, seconds: int = 60) -> DataFrame:
    """Expenses stored again within ``seconds`` of an alike one: ``expense_id, original_id, user_id, year_month, amount``.

    Alike are expenses that agree in all but id and time of entry. Each is compared with the one entered just
    before it, so a form sent five times at short intervals gives four repeats of one
    original. Expenses without a time of entry take no part.
    """
    order = Window.partitionBy(*ALIKE).orderBy("created_at", "expense_id")
    gap = F.unix_micros("created_at") - F.lag(F.unix_micros("created_at")).over(order)
    marked = expenses.where("created_at is not null").withColumn("_first", F.coalesce(gap > seconds * 1_000_000, F.lit(True)))
    original = F.last(F.when(F.col("_first"), F.col("expense_id")), ignorenulls=True).over(
        order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return marked.withColumn("original_id", original).where(~F.col("_first")).select(
        "expense_id", "original_id", "user_id", "year_month", "amount")


# DuckDB reference for double_submissions within 60 seconds.
DOUBLE_SUBMISSIONS_SQL = """
WITH e AS (
  SELECT *, epoch_us(created_at) - lag(epoch_us(created_at)) OVER alike > 60000000 AS apart FROM expenses
  WHERE created_at IS NOT NULL
  WINDOW alike AS (PARTITION BY user_id, expense_date, category, amount, description, payment_method ORDER BY created_at, expense_id)
), o AS (
  SELECT *, last_value(CASE WHEN coalesce(apart, true) THEN expense_id END IGNORE NULLS) OVER (
    PARTITION BY user_id, expense_date, category, amount, description, payment_method ORDER BY created_at, expense_id) AS original_id
  FROM e
)
SELECT expense_id, original_id, user_id, year_month, amount FROM o WHERE NOT apart
"""
