"""Per-user totals: all-time, per month, per category and per payment method.

Grouped totals are ranked largest first. Equal totals are ordered by the
group whose first row comes first in a given row order:

* ledger order (``expense_date`` descending, ``expense_id`` ascending) for
  all-time figures, so the most recently used group wins;
* amount order (``amount`` descending, ``expense_id`` ascending) for a
  month's figures, so the group holding the largest single expense wins.

For ledger order, that first row is found with two hash aggregations: per (group, date)
the sum and smallest id, then per group the largest date and, with ``max_by``, the
smallest id at it. Dates repeat, amounts hardly do, so for amount order a row's place is one
number (:func:`amount_place`) whose maximum is taken along with the sum. Neither
orders structs, so all stay hash aggregates with map-side partial aggregation.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendspark.functions.dates import month_bounds, month_key, month_of, rows_in_months, to_date
from spendspark.functions.money import TOTAL, round_half_even

LEDGER = "ledger"
AMOUNT = "amount"


def month_rows(expenses: DataFrame, m: str) -> DataFrame:
    """Expenses dated in month ``m`` (a pushed-down date range, and partition pruning when possible)."""
    return rows_in_months(expenses, [m])


def amount_place() -> Column:
    """A row's place in amount order as one number: larger for a larger amount, then for a smaller id."""
    ids = F.lit(str(10 ** 19)).cast("decimal(20,0)")  # above every id
    cents = (F.col("amount") * 100).cast("decimal(18,0)")
    return (cents * ids + (ids - F.col("expense_id"))).cast("decimal(38,0)")


def group_leads(expenses: DataFrame, group: Column | str, name: str) -> DataFrame:
    """First aggregation step of :func:`ranked_totals` in ledger order, per (user, group, date).

    Columns: user_id, ``name``, _sub (the date), _t (sum), _id (smallest id), _n (rows).
    """
    group = F.col(group) if isinstance(group, str) else group
    level1 = (expenses.groupBy("user_id", group.alias(name), F.col("expense_date").alias("_sub"))
                      .agg(F.sum("amount").alias("_t"), F.min("expense_id").alias("_id"),
                           F.count(F.lit(1)).alias("_n")))
    return by_user(level1)


def by_user(per_user_days: DataFrame) -> DataFrame:
    """Hash-partition small per-user aggregates by user, so later per-user steps need no shuffle.

    Only for frames with a bounded number of rows per user (such as one row
    per group and day); raw ledger rows must never be partitioned this way,
    as one user may own a large share of them.
    """
    return per_user_days.repartition("user_id")


def rank_leads(level1: DataFrame, name: str) -> DataFrame:
    """Second step of :func:`ranked_totals`: totals per (user, group) ranked, ties by first row."""
    level2 = (level1.groupBy("user_id", name)
                    .agg(F.sum("_t").cast(TOTAL).alias("total"),
                         F.max("_sub").alias("_lead"),
                         F.max_by("_id", "_sub").alias("_lead_id")))
    w = Window.partitionBy("user_id").orderBy(F.desc("total"), F.desc("_lead"), F.asc("_lead_id"))
    return level2.withColumn("rank", F.row_number().over(w)).drop("_lead", "_lead_id")


def ranked_totals(expenses: DataFrame, group: Column | str, name: str, tie: str) -> DataFrame:
    """Totals per (user, group) with a 1-based ``rank`` by total, ties per ``tie`` order.

    Columns: user_id, ``name``, total, rank.
    """
    if tie == LEDGER:
        return rank_leads(group_leads(expenses, group, name), name)
    group = F.col(group) if isinstance(group, str) else group
    sums = expenses.groupBy("user_id", group.alias(name)).agg(F.sum("amount").cast(TOTAL).alias("total"),
                                                              F.max(amount_place()).alias("_lead"))
    w = Window.partitionBy("user_id").orderBy(F.desc("total"), F.desc("_lead"))
    return sums.withColumn("rank", F.row_number().over(w)).drop("_lead")


def with_share(ranked: DataFrame) -> DataFrame:
    """Add ``share_pct``: total over the user's grand total x 100, to 1 decimal."""
    grand = F.sum("total").over(Window.partitionBy("user_id"))
    share = F.when(grand > 0, F.col("total").cast("double") / grand.cast("double") * F.lit(100.0)).otherwise(0.0)
    return ranked.withColumn("share_pct", round_half_even(share, 1))


def users_left(users: DataFrame, per_user: DataFrame) -> DataFrame:
    """Every user, with ``per_user`` figures where they exist."""
    return users.select("user_id").join(per_user, "user_id", "left")


def lifetime_totals(expenses: DataFrame, users: DataFrame) -> DataFrame:
    """All-time total and expense count per user; zeros for users without expenses."""
    agg = expenses.groupBy("user_id").agg(F.sum("amount").alias("total"), F.count(F.lit(1)).alias("n"))
    return users_left(users, agg).select(
        "user_id", F.coalesce("total", F.lit(0)).cast(TOTAL).alias("total"),
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))


def category_totals(expenses: DataFrame) -> DataFrame:
    """All-time total per (user, category), ranked by total with ledger-order ties, with its share."""
    ranked = ranked_totals(expenses, "category", "category", LEDGER)
    return with_share(ranked).select("user_id", "category", "total", "share_pct", "rank")


def payment_method_totals(expenses: DataFrame) -> DataFrame:
    """All-time total per (user, stored payment method), ranked; null and empty are own groups."""
    return ranked_totals(expenses, "payment_method", "payment_method", LEDGER) \
        .select("user_id", "payment_method", "total", "rank")


def monthly_totals(expenses: DataFrame, m: str | None = None) -> DataFrame:
    """Total per (user, month with expenses), ranked newest month first; only month ``m`` if given."""
    rows = month_rows(expenses, m) if m else expenses
    agg = (rows.groupBy("user_id", month_key(F.col("expense_date")).alias("year_month"))
               .agg(F.sum("amount").cast(TOTAL).alias("total")))
    w = Window.partitionBy("user_id").orderBy(F.desc("year_month"))
    return agg.withColumn("rank", F.row_number().over(w))


def category_breakdown(expenses: DataFrame, m: str) -> DataFrame:
    """Month ``m`` total per (user, category), ranked with amount-order ties, with its share."""
    ranked = ranked_totals(month_rows(expenses, m), "category", "category", AMOUNT)
    return with_share(ranked).select("user_id", "category", "total", "share_pct", "rank")


def payment_breakdown(expenses: DataFrame, m: str) -> DataFrame:
    """Month ``m`` total per (user, method), null or empty methods merged into Other, ranked."""
    method = F.coalesce(F.when(F.col("payment_method") != "", F.col("payment_method")), F.lit("Other"))
    return ranked_totals(month_rows(expenses, m), method, "payment_method", AMOUNT) \
        .select("user_id", "payment_method", "total", "rank")


def month_total(expenses: DataFrame, users: DataFrame, m: str) -> DataFrame:
    """Every user's exact total in month ``m`` (0 if none): user_id, total."""
    agg = month_rows(expenses, m).groupBy("user_id").agg(F.sum("amount").alias("total"))
    return users_left(users, agg).select("user_id", F.coalesce("total", F.lit(0)).cast(TOTAL).alias("total"))


def days_in(m: str) -> int:
    """Number of calendar days of month ``m``."""
    first, last = month_bounds(m)
    return (last - first).days + 1


def active_days(expenses: DataFrame, users: DataFrame, m: str) -> DataFrame:
    """Distinct expense dates in month ``m`` per user, and the month's length."""
    agg = month_rows(expenses, m).groupBy("user_id").agg(F.count_distinct("expense_date").alias("d"))
    return users_left(users, agg).select(
        "user_id", F.coalesce("d", F.lit(0)).cast("int").alias("active_days"),
        F.lit(days_in(m)).cast("int").alias("days_in_month"))


def burn_rate(expenses: DataFrame, users: DataFrame, as_of: _dt.date | str) -> DataFrame:
    """Spending in the month of ``as_of`` divided by its day of month, per user."""
    d = to_date(as_of)
    return month_total(expenses, users, month_of(d)).select(
        "user_id", (F.col("total").cast("double") / F.lit(float(d.day))).alias("avg_daily"))


def calendar_daily_average(expenses: DataFrame, users: DataFrame, m: str) -> DataFrame:
    """Spending in month ``m`` divided by all days of the month, per user."""
    return month_total(expenses, users, m).select(
        "user_id", (F.col("total").cast("double") / F.lit(float(days_in(m)))).alias("avg_daily"))


def lifetime_daily_average(expenses: DataFrame, users: DataFrame, as_of: _dt.date | str) -> DataFrame:
    """All-time spending divided by max(1, days from the first expense to ``as_of``), per user."""
    d = to_date(as_of)
    agg = expenses.groupBy("user_id").agg(F.sum("amount").alias("t"), F.min("expense_date").alias("first"))
    days = F.greatest(F.lit(1), F.datediff(F.lit(d), F.col("first")) + 1)
    avg = F.when(F.col("t").isNull(), F.lit(0.0)).otherwise(F.col("t").cast("double") / days.cast("double"))
    return users_left(users, agg).select("user_id", avg.alias("avg_daily"))


def top_category(expenses: DataFrame, users: DataFrame) -> DataFrame:
    """Category with the largest all-time total; the text 'None' without expenses."""
    top = ranked_totals(expenses, "category", "category", LEDGER).where("rank = 1")
    return users_left(users, top.select("user_id", "category")).select(
        "user_id", F.coalesce("category", F.lit("None")).alias("category"))


def top_payment_method(expenses: DataFrame, users: DataFrame) -> DataFrame:
    """Raw payment method with the largest all-time total; 'None' without expenses."""
    top = (ranked_totals(expenses, "payment_method", "payment_method", LEDGER)
           .where("rank = 1").select("user_id", "payment_method", F.lit(True).alias("_has")))
    method = F.when(F.col("_has").isNull(), F.lit("None")).otherwise(F.col("payment_method"))
    return users_left(users, top).select("user_id", method.alias("payment_method"))


def facet_totals(expenses: DataFrame) -> DataFrame:
    """The filter options of each user with totals: categories, raw methods and months.

    One scan feeds all three facets: rows are first summed per (user,
    category, method, date), and each facet re-aggregates that result.
    """
    base = by_user(expenses.groupBy("user_id", "category", "payment_method", F.col("expense_date").alias("_sub"))
                           .agg(F.sum("amount").alias("_t"), F.min("expense_id").alias("_id")))

    def facet(col: str) -> DataFrame:
        level1 = (base.groupBy("user_id", F.col(col).alias("value"), "_sub")
                      .agg(F.sum("_t").alias("_t"), F.min("_id").alias("_id")))
        return rank_leads(level1, "value").withColumn("facet", F.lit(col))

    month_sums = (base.groupBy("user_id", month_key(F.col("_sub")).alias("value"))
                      .agg(F.sum("_t").cast(TOTAL).alias("total")))
    months = month_sums.withColumn(
        "rank", F.row_number().over(Window.partitionBy("user_id").orderBy(F.desc("value")))
    ).withColumn("facet", F.lit("year_month"))
    cols = ["user_id", "facet", "value", "total", "rank"]
    return facet("category").select(cols).unionByName(facet("payment_method").select(cols)) \
        .unionByName(months.select(cols))


def ranked_sql(source: str, group_expr: str, name: str, tie: str) -> str:
    """DuckDB reference for :func:`ranked_totals` over the relation ``source``."""
    sub = "expense_date" if tie == LEDGER else "amount"
    return f"""
    SELECT user_id, {name}, total,
           CAST(row_number() OVER (PARTITION BY user_id ORDER BY total DESC, lead DESC, lead_id) AS INTEGER) AS rank
    FROM (SELECT user_id, {name}, CAST(sum(t) AS DECIMAL(28,2)) AS total, max(sub) AS lead, arg_max(id, sub) AS lead_id
          FROM (SELECT user_id, {group_expr} AS {name}, {sub} AS sub, sum(amount) AS t, min(expense_id) AS id
                FROM {source} GROUP BY ALL) GROUP BY ALL)"""


def _share_sql(inner: str, name: str) -> str:
    return f"""
    SELECT user_id, {name}, total, rank,
           CAST(printf('%.1f', CAST(total AS DOUBLE) / CAST(sum(total) OVER (PARTITION BY user_id) AS DOUBLE) * 100.0)
                AS DOUBLE) AS share_pct
    FROM ({inner})"""


_JUNE = "(SELECT * FROM expenses WHERE expense_date BETWEEN DATE '2026-06-01' AND DATE '2026-06-30')"

# DuckDB references with the standard parameters (month 2026-06, date 2026-06-30).
CATEGORY_TOTALS_SQL = _share_sql(ranked_sql("expenses", "category", "category", LEDGER), "category")
PAYMENT_METHOD_TOTALS_SQL = ranked_sql("expenses", "payment_method", "payment_method", LEDGER)
CATEGORY_BREAKDOWN_SQL = _share_sql(ranked_sql(_JUNE, "category", "category", AMOUNT), "category")
PAYMENT_BREAKDOWN_SQL = ranked_sql(_JUNE, "coalesce(nullif(payment_method, ''), 'Other')", "payment_method", AMOUNT)

MONTHLY_TOTALS_SQL = """
SELECT user_id, year_month, total,
       CAST(row_number() OVER (PARTITION BY user_id ORDER BY year_month DESC) AS INTEGER) AS rank
FROM (SELECT user_id, strftime(expense_date, '%Y-%m') AS year_month, CAST(sum(amount) AS DECIMAL(28,2)) AS total
      FROM expenses GROUP BY ALL)
"""

LIFETIME_TOTALS_SQL = """
SELECT u.user_id, CAST(coalesce(sum(e.amount), 0) AS DECIMAL(28,2)) AS total, count(e.expense_id) AS n
FROM users u LEFT JOIN expenses e USING (user_id) GROUP BY u.user_id
"""

ACTIVE_DAYS_SQL = f"""
SELECT u.user_id, CAST(count(DISTINCT e.expense_date) AS INTEGER) AS active_days, 30 AS days_in_month
FROM users u LEFT JOIN {_JUNE} e USING (user_id) GROUP BY u.user_id
"""

BURN_RATE_SQL = f"""
SELECT u.user_id, CAST(coalesce(sum(e.amount), 0) AS DOUBLE) / 30.0 AS avg_daily
FROM users u LEFT JOIN {_JUNE} e USING (user_id) GROUP BY u.user_id
"""

CALENDAR_DAILY_AVERAGE_SQL = BURN_RATE_SQL

LIFETIME_DAILY_AVERAGE_SQL = """
SELECT u.user_id,
       CASE WHEN count(e.expense_id) = 0 THEN 0.0
            ELSE CAST(sum(e.amount) AS DOUBLE)
                 / greatest(1, date_diff('day', min(e.expense_date), DATE '2026-06-30') + 1) END AS avg_daily
FROM users u LEFT JOIN expenses e USING (user_id) GROUP BY u.user_id
"""

TOP_CATEGORY_SQL = f"""
SELECT u.user_id, coalesce(t.category, 'None') AS category
FROM users u LEFT JOIN ({ranked_sql("expenses", "category", "category", LEDGER)}) t
  ON t.user_id = u.user_id AND t.rank = 1
"""

TOP_PAYMENT_METHOD_SQL = f"""
SELECT u.user_id, CASE WHEN t.user_id IS NULL THEN 'None' ELSE t.payment_method END AS payment_method
FROM users u LEFT JOIN ({ranked_sql("expenses", "payment_method", "payment_method", LEDGER)}) t
  ON t.user_id = u.user_id AND t.rank = 1
"""

FACET_TOTALS_SQL = f"""
SELECT user_id, 'category' AS facet, category AS value, total, rank
FROM ({ranked_sql("expenses", "category", "category", LEDGER)})
UNION ALL
SELECT user_id, 'payment_method', payment_method, total, rank
FROM ({ranked_sql("expenses", "payment_method", "payment_method", LEDGER)})
UNION ALL
SELECT user_id, 'year_month', year_month, total, rank FROM ({MONTHLY_TOTALS_SQL})
"""

