"""Budgets against spending: effective budget, history, progress and alerts.

A month's effective budget is the explicit ``budgets`` row for exactly that
``yyyy-MM`` key, else the user's recurring budget, else the default of 2000.
An explicit 0 wins, and a recurring budget applies to past months as well.

Every job here works for all users at once: spending is aggregated per
(user, month) over a date-range-pruned scan first, and only those small
aggregates are joined to the per-user month spine.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendspark.config import LIMITS
from spendspark.functions.dates import month_bounds, month_key, month_label, month_of, rows_in_months, shift_month, to_date
from spendspark.functions.money import MONEY, TOTAL, ratio_pct


def explicit_budgets(budgets: DataFrame) -> DataFrame:
    """One explicit budget per (user, month text); stored copies collapse."""
    return budgets.groupBy("user_id", "year_month").agg(F.max("amount").alias("explicit_amount"))


def month_spine(users: DataFrame, months: Sequence[str]) -> DataFrame:
    """One row per user and requested month (a generator, not a join)."""
    if not months:
        raise ValueError("at least one month is required")
    arr = F.array(*[F.lit(m) for m in months])
    return users.select("user_id", "recurring_budget", F.explode(arr).alias("year_month"))


def spending_by_month(expenses: DataFrame, months: Sequence[str]) -> DataFrame:
    """Exact spending per (user, month) for the given months, from one pruned scan."""
    scan = rows_in_months(expenses, months)
    return (scan.groupBy("user_id", month_key(F.col("expense_date")).alias("year_month"))
                .agg(F.sum("amount").alias("spent")))


def _resolve(spine: DataFrame, budgets: DataFrame) -> DataFrame:
    budget = F.coalesce(F.col("explicit_amount"), F.col("recurring_budget"),
                        F.lit(LIMITS.default_budget)).cast(MONEY)
    return (spine.join(explicit_budgets(budgets), ["user_id", "year_month"], "left")
                 .withColumn("budget", budget)
                 .drop("explicit_amount"))


def effective_budget(users: DataFrame, budgets: DataFrame, months: Sequence[str]) -> DataFrame:
    """Per user and month: the effective budget. Columns user_id, year_month, budget."""
    return _resolve(month_spine(users, months), budgets).select("user_id", "year_month", "budget")


def last_months(as_of: _dt.date | str, n: int) -> list[str]:
    """The month of ``as_of`` and the ``n - 1`` before it, oldest first."""
    if n < 1:
        raise ValueError("months must be at least 1")
    end = month_of(to_date(as_of))
    return [shift_month(end, -i) for i in range(n - 1, -1, -1)]


def _spend_vs_budget(expenses: DataFrame, users: DataFrame, budgets: DataFrame,
                     months: Sequence[str]) -> DataFrame:
    resolved = _resolve(month_spine(users, months), budgets)
    spent = spending_by_month(expenses, months)
    return (resolved.join(spent, ["user_id", "year_month"], "left")
                    .withColumn("spent", F.coalesce(F.col("spent"), F.lit(0)).cast(TOTAL)))


def history_status(spent: Column, budget: Column) -> Column:
    """'Over Budget' above 100%, 'Near Limit' above 90%, else 'On Track' (exact)."""
    return (F.when(spent > budget, "Over Budget")
             .when(spent * 10 > budget * 9, "Near Limit")
             .otherwise("On Track"))


def alert_level(spent: Column, budget: Column) -> Column:
    """'danger' at 100% or more, 'warning' at 90% or more, else 'none'; never with a zero budget."""
    return (F.when(budget <= 0, "none")
             .when(spent >= budget, "danger")
             .when(spent * 10 >= budget * 9, "warning")
             .otherwise("none"))


def progress_band(spent: Column, budget: Column) -> Column:
    """Progress bar colour: 'danger' above 90%, 'warning' above 75%, else 'success'.

    The percentage is 0 for a budget of 0 or less, so such a budget is 'success'.
    """
    return (F.when(budget <= 0, "success")
             .when(spent * 10 > budget * 9, "danger")
             .when(spent * 4 > budget * 3, "warning")
             .otherwise("success"))


def budget_history(expenses: DataFrame, users: DataFrame, budgets: DataFrame,
                   as_of: _dt.date | str, months: int = LIMITS.history_months) -> DataFrame:
    """Exactly ``months`` rows per user ending at the month of ``as_of``.

    Columns: user_id, year_month, month (label), budget, spending, status, remaining.
    """
    spine_months = last_months(as_of, months)
    rows = _spend_vs_budget(expenses, users, budgets, spine_months)
    return rows.select(
        "user_id", "year_month", month_label(F.col("year_month")).alias("month"), "budget",
        F.col("spent").alias("spending"),
        history_status(F.col("spent"), F.col("budget")).alias("status"),
        (F.col("budget") - F.col("spent")).cast(TOTAL).alias("remaining"),
    )


def budget_history_for_month(expenses: DataFrame, users: DataFrame, budgets: DataFrame, m: str,
                             months: int = LIMITS.history_months) -> DataFrame:
    """The budget history ending at month ``m``, with ``rank`` 1 for the oldest month."""
    end = month_bounds(m)[1]
    oldest_first = F.array(*[F.lit(x) for x in last_months(end, months)])
    history = budget_history(expenses, users, budgets, end, months)
    return history.withColumn("rank", F.array_position(oldest_first, F.col("year_month")).cast("int")).select(
        "user_id", "year_month", "rank", "month", "budget", "spending", "status", "remaining")


def budget_progress(expenses: DataFrame, users: DataFrame, budgets: DataFrame,
                    as_of: _dt.date | str) -> DataFrame:
    """Current-month spending against budget, one row per user."""
    m = month_of(to_date(as_of))
    rows = _spend_vs_budget(expenses, users, budgets, [m])
    pct = ratio_pct(F.col("spent"), F.col("budget"))
    remaining = (F.col("budget") - F.col("spent")).cast(TOTAL)
    return rows.select(
        "user_id", "spent", "budget", pct.alias("pct"),
        F.least(pct, F.lit(100.0)).alias("bar_pct"),
        progress_band(F.col("spent"), F.col("budget")).alias("band"),
        remaining.alias("remaining"),
        F.greatest(remaining, F.lit(0)).cast(TOTAL).alias("remaining_floor"),
        F.greatest(F.col("spent") - F.col("budget"), F.lit(0)).cast(TOTAL).alias("over_by"),
    )


def budget_alerts(expenses: DataFrame, users: DataFrame, budgets: DataFrame,
                  as_of: _dt.date | str) -> DataFrame:
    """Alert level for the month of ``as_of``, one row per user."""
    m = month_of(to_date(as_of))
    rows = _spend_vs_budget(expenses, users, budgets, [m])
    return rows.select("user_id", "year_month",
                       alert_level(F.col("spent"), F.col("budget")).alias("level"),
                       ratio_pct(F.col("spent"), F.col("budget")).alias("pct"))


#: How many consecutive ids one task adds up at most for a user's month.
IDS_PER_PIECE = 1_000_000


USER_MONTH = ["user_id", "year_month"]


def with_pieces(rows: DataFrame) -> DataFrame:
    """The rows with ``piece``, the number of the range of consecutive ids that an expense falls in."""
    return rows.select(*USER_MONTH, "expense_id", "amount", F.floor(F.col("expense_id") / IDS_PER_PIECE).alias("piece"))


def spending_of_pieces(rows: DataFrame) -> DataFrame:
    """What each user's month spent in every piece; such sums can be added up over batches of rows."""
    return rows.groupBy(*USER_MONTH, "piece").agg(F.sum("amount").cast(TOTAL).alias("spending"))


def alerting_pieces(spending: DataFrame, users: DataFrame, budgets: DataFrame) -> DataFrame:
    """The pieces, two at most for each user's month, in which spending reaches another alert level.

    Returns them with ``before``, the month's spending in earlier pieces, and its ``budget``.
    Amounts are above 0, so a level once reached stays.
    """
    earlier = Window.partitionBy(*USER_MONTH).orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    budget = F.coalesce("explicit_amount", "recurring_budget", F.lit(LIMITS.default_budget)).cast(MONEY)
    level = lambda spent: alert_level(spent.cast(TOTAL), F.col("budget"))
    return (spending.withColumn("before", F.coalesce(F.sum("spending").over(earlier), F.lit(0)).cast(TOTAL))
                    .join(explicit_budgets(budgets), USER_MONTH, "left")
                    .join(users.select("user_id", "recurring_budget"), "user_id", "left")
                    .withColumn("budget", budget)
                    .where((F.col("budget") > 0) & (level(F.col("before")) != level(F.col("before") + F.col("spending"))))
                    .select(*USER_MONTH, "piece", "before", "budget"))


def first_alerts(rows: DataFrame, users: DataFrame, budgets: DataFrame) -> DataFrame:
    """The expense that first took each user's month to 'warning' or 'danger', in ``expense_id`` order.

    ``rows`` has user_id, year_month, expense_id and amount. Returns user_id,
    year_month, level, expense_id and ``spent``, the running total after that
    expense; a jump straight to danger gives no warning, and a budget of 0 or
    less no alert.
    """
    rows = with_pieces(rows)
    return alerts_in_pieces(rows, alerting_pieces(spending_of_pieces(rows), users, budgets))


def alerts_in_pieces(rows: DataFrame, starts: DataFrame) -> DataFrame:
    """The alerts of :func:`first_alerts`, from the rows of the pieces that :func:`alerting_pieces` returned."""
    month = USER_MONTH
    so_far = (Window.partitionBy(*month, "piece").orderBy("expense_id")
                    .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    spent = (F.col("before") + F.sum("amount").over(so_far)).cast(TOTAL)
    totals = rows.join(starts, [*month, "piece"]).withColumn("spent", spent)
    level = alert_level(F.col("spent"), F.col("budget"))
    at = F.struct("expense_id", "spent")
    firsts = totals.groupBy(*month).agg(F.min(F.when(level != "none", at)).alias("_first"),
                                        F.min(F.when(level == "danger", at)).alias("_danger"))
    warned = F.col("_danger").isNull() | (F.col("_first.expense_id") < F.col("_danger.expense_id"))
    alerts = F.array(F.struct(F.lit("warning").alias("level"), F.when(warned, F.col("_first")).alias("at")),
                     F.struct(F.lit("danger").alias("level"), F.col("_danger").alias("at")))
    return (firsts.select(*month, F.explode(alerts).alias("a")).where(F.col("a.at").isNotNull())
                  .select(*month, "a.level", "a.at.expense_id", "a.at.spent"))


# DuckDB reference for budget_history_for_month with month 2026-01 and six months.
BUDGET_HISTORY_FOR_MONTH_SQL = """
WITH months AS (
  SELECT DATE '2026-01-01' - to_months(6 - i) AS first_day, i AS rank FROM range(1, 7) t(i)
), explicit AS (
  SELECT user_id, year_month, max(amount) AS amount FROM budgets GROUP BY ALL
), spent AS (
  SELECT user_id, date_trunc('month', expense_date) AS first_day, sum(amount) AS spending FROM expenses GROUP BY ALL
), r AS (
  SELECT u.user_id, strftime(m.first_day, '%Y-%m') AS year_month, CAST(m.rank AS INTEGER) AS rank,
         strftime(m.first_day, '%B %Y') AS month, coalesce(e.amount, u.recurring_budget, 2000) AS budget,
         coalesce(s.spending, 0) AS spending
  FROM users u CROSS JOIN months m
  LEFT JOIN explicit e ON e.user_id = u.user_id AND e.year_month = strftime(m.first_day, '%Y-%m')
  LEFT JOIN spent s ON s.user_id = u.user_id AND s.first_day = m.first_day
)
SELECT *, CASE WHEN spending > budget THEN 'Over Budget' WHEN spending * 10 > budget * 9 THEN 'Near Limit'
               ELSE 'On Track' END AS status, budget - spending AS remaining FROM r
"""

# DuckDB reference for budget_history with as_of 2026-06-30 and six months,
# over views named users, expenses and budgets.
BUDGET_HISTORY_SQL = """
WITH months AS (
  SELECT strftime(DATE '2026-06-01' - to_months(i), '%Y-%m') AS year_month,
         strftime(DATE '2026-06-01' - to_months(i), '%B %Y') AS month
  FROM range(6) t(i)
), explicit AS (
  SELECT user_id, year_month, max(amount) AS amount FROM budgets GROUP BY ALL
), spent AS (
  SELECT user_id, strftime(expense_date, '%Y-%m') AS year_month, sum(amount) AS spent
  FROM expenses GROUP BY ALL
), rows AS (
  SELECT u.user_id, m.year_month, m.month,
         CAST(coalesce(b.amount, u.recurring_budget, 2000) AS DECIMAL(18,2)) AS budget,
         CAST(coalesce(s.spent, 0) AS DECIMAL(28,2)) AS spending
  FROM users u CROSS JOIN months m
  LEFT JOIN explicit b ON b.user_id = u.user_id AND b.year_month = m.year_month
  LEFT JOIN spent s ON s.user_id = u.user_id AND s.year_month = m.year_month
)
SELECT user_id, year_month, month, budget, spending,
       CASE WHEN spending > budget THEN 'Over Budget'
            WHEN spending * 10 > budget * 9 THEN 'Near Limit'
            ELSE 'On Track' END AS status,
       CAST(budget - spending AS DECIMAL(28,2)) AS remaining
FROM rows
"""

# DuckDB reference for effective_budget over the months 2026-01 to 2026-06.
EFFECTIVE_BUDGET_SQL = """
WITH months AS (
  SELECT strftime(DATE '2026-01-01' + to_months(i), '%Y-%m') AS year_month FROM range(6) t(i)
), explicit AS (
  SELECT user_id, year_month, max(amount) AS amount FROM budgets GROUP BY ALL
)
SELECT u.user_id, m.year_month,
       CAST(coalesce(b.amount, u.recurring_budget, 2000) AS DECIMAL(18,2)) AS budget
FROM users u CROSS JOIN months m
LEFT JOIN explicit b ON b.user_id = u.user_id AND b.year_month = m.year_month
"""

# DuckDB reference for budget_progress and budget_alerts with as_of 2026-06-30.
_CURRENT_MONTH_SQL = """
WITH explicit AS (
  SELECT user_id, year_month, max(amount) AS amount FROM budgets GROUP BY ALL
), spent AS (
  SELECT user_id, sum(amount) AS spent FROM expenses
  WHERE expense_date BETWEEN DATE '2026-06-01' AND DATE '2026-06-30' GROUP BY ALL
), rows AS (
  SELECT u.user_id, CAST(coalesce(s.spent, 0) AS DECIMAL(28,2)) AS spent,
         CAST(coalesce(b.amount, u.recurring_budget, 2000) AS DECIMAL(18,2)) AS budget
  FROM users u
  LEFT JOIN explicit b ON b.user_id = u.user_id AND b.year_month = '2026-06'
  LEFT JOIN spent s ON s.user_id = u.user_id
), pct AS (
  SELECT *, CASE WHEN budget > 0 THEN CAST(spent AS DOUBLE) / CAST(budget AS DOUBLE) * 100.0
                 ELSE 0.0 END AS pct
  FROM rows
)
"""

BUDGET_PROGRESS_SQL = _CURRENT_MONTH_SQL + """
SELECT user_id, spent, budget, pct, least(pct, 100.0) AS bar_pct,
       CASE WHEN budget <= 0 THEN 'success' WHEN spent * 10 > budget * 9 THEN 'danger'
            WHEN spent * 4 > budget * 3 THEN 'warning' ELSE 'success' END AS band,
       CAST(budget - spent AS DECIMAL(28,2)) AS remaining,
       CAST(greatest(budget - spent, 0) AS DECIMAL(28,2)) AS remaining_floor,
       CAST(greatest(spent - budget, 0) AS DECIMAL(28,2)) AS over_by
FROM pct
"""

BUDGET_ALERTS_SQL = _CURRENT_MONTH_SQL + """
SELECT user_id, '2026-06' AS year_month,
       CASE WHEN budget <= 0 THEN 'none' WHEN spent >= budget THEN 'danger'
            WHEN spent * 10 >= budget * 9 THEN 'warning' ELSE 'none' END AS level,
       pct
FROM pct
"""
