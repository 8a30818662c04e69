"""What users do regularly: bills paid every week or month, and how long they keep recording expenses."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendspark.config import WHITESPACE_CLASS
from spendspark.functions.dates import month_key, month_of, to_date, utc_date
from spendspark.functions.money import TOTAL
from spendspark.functions.text import strip, strip_sql

#: Days between payments of a period, and between those around a missed one.
GAPS = {"weekly": ((6, 8), (13, 15)), "monthly": ((27, 32), (58, 63))}


def regular_payments(expenses: DataFrame) -> DataFrame:
    """Series of at least four similar payments at weekly or monthly distance, with at most one in five missed.

    Similar are a user's expenses of one category whose descriptions agree but for case and
    white space; those of one day are one payment. A series goes on while the distances are of
    one period, so a payment can end one series and start the next. Returns ``user_id, category, description,
    period, payments, missed, first_date, last_date`` and ``total``.

    Expenses are summed per day before anything is ordered, so a group's size is
    bounded by the days of its user, however many expenses they hold.
    """
    group = ["user_id", "category", "description"]
    text = F.lower(F.regexp_replace(strip(F.col("description")), f"{WHITESPACE_CLASS}+", " "))
    days = (expenses.select("user_id", "category", text.alias("description"), "expense_date", "amount").where("description <> ''")
            .groupBy(*group, "expense_date").agg(F.sum("amount").alias("total")))
    order = Window.partitionBy(*group).orderBy("expense_date")
    gap = F.datediff("expense_date", F.lag("expense_date").over(order))
    period, missed = F.lit(None).cast("string"), F.lit(0)
    for name, (whole, double) in GAPS.items():
        period = F.when(gap.between(*whole) | gap.between(*double), name).otherwise(period)
        missed = F.when(gap.between(*double), 1).otherwise(missed)
    # Each payment is described by the distance before it; a series begins one payment before its first distance.
    steps = days.select("*", period.alias("period"), missed.alias("missed"), F.lag("expense_date").over(order).alias("from"),
                        F.lag("total").over(order).alias("from_total"))
    starts = ~F.col("period").eqNullSafe(F.lag("period").over(order))
    runs = steps.withColumn("starts", starts).withColumn("run", F.sum(F.col("starts").cast("int")).over(order)).where("period is not null")
    series = runs.groupBy(*group, "run", "period").agg(
        (F.count("*") + 1).alias("payments"), F.sum("missed").alias("missed"), F.min("from").alias("first_date"),
        F.max("expense_date").alias("last_date"),
        (F.sum("total") + F.sum(F.when(F.col("starts"), F.col("from_total")))).cast(TOTAL).alias("total"))
    return series.where("payments >= 4 and 4 * missed <= payments").drop("run")


def user_retention(users: DataFrame, expenses: DataFrame, as_of) -> DataFrame:
    """For the users who joined in a month, how many recorded an expense in each month since, up to that of ``as_of``.

    Returns ``cohort, year_month, months_since, users, active, active_pct``. What counts is when an expense was
    entered, not its date. Users without a date of joining are left out.
    """
    joined = users.where("registered_at is not null").select("user_id", F.trunc(utc_date(F.col("registered_at")), "month").alias("cohort"))
    end = F.lit(to_date(month_of(to_date(as_of)) + "-01"))
    sizes = joined.where(F.col("cohort") <= end).groupBy("cohort").agg(F.count("*").alias("users"))
    spine = sizes.select("*", F.explode(F.sequence("cohort", end, F.expr("interval 1 month"))).alias("month"))
    # One row per user and month before the join, so a very active user is no more than that.
    recorded = expenses.where("created_at is not null").select(
        "user_id", F.trunc(utc_date(F.col("created_at")), "month").alias("month")).distinct()
    active = recorded.join(joined, "user_id").groupBy("cohort", "month").agg(F.count("*").alias("active"))
    found = F.coalesce("active", F.lit(0))
    return spine.join(active, ["cohort", "month"], "left").select(
        month_key(F.col("cohort")).alias("cohort"), month_key(F.col("month")).alias("year_month"),
        F.round(F.months_between("month", "cohort")).cast("int").alias("months_since"), "users", found.alias("active"),
        (found / F.col("users") * 100).alias("active_pct"))


# DuckDB references; retention is as of 2026-06-30.
REGULAR_PAYMENTS_SQL = f"""
WITH d AS (
  SELECT user_id, category, lower(regexp_replace({strip_sql('description')}, '{WHITESPACE_CLASS}+', ' ', 'g')) AS description,
         expense_date AS day, sum(amount) AS total FROM expenses GROUP BY ALL
), g AS (
  SELECT *, day - lag(day) OVER w AS gap, row_number() OVER w AS i FROM d WHERE description <> ''
  WINDOW w AS (PARTITION BY user_id, category, description ORDER BY day)
), p AS (
  SELECT *, CASE WHEN gap BETWEEN 6 AND 8 OR gap BETWEEN 13 AND 15 THEN 'weekly'
                 WHEN gap BETWEEN 27 AND 32 OR gap BETWEEN 58 AND 63 THEN 'monthly' END AS period FROM g
), r AS (
  SELECT *, i - row_number() OVER (PARTITION BY user_id, category, description, period ORDER BY day) AS run
  FROM p WHERE period IS NOT NULL
), s AS (
  SELECT user_id, category, description, period, min(i) - 1 AS a, max(i) AS b,
         count(*) FILTER (gap BETWEEN 13 AND 15 OR gap BETWEEN 58 AND 63) AS missed
  FROM r GROUP BY user_id, category, description, period, run
)
SELECT s.user_id, s.category, s.description, s.period, b - a + 1 AS payments, missed, min(day) AS first_date,
       max(day) AS last_date, CAST(sum(total) AS DECIMAL(28,2)) AS total
FROM s JOIN g ON g.user_id = s.user_id AND g.category = s.category AND g.description = s.description AND g.i BETWEEN a AND b
WHERE b - a + 1 >= 4 AND 4 * missed <= b - a + 1 GROUP BY s.user_id, s.category, s.description, s.period, a, b, missed
"""

USER_RETENTION_SQL = """
WITH u AS (SELECT user_id, date_trunc('month', registered_at) AS c FROM users WHERE registered_at < TIMESTAMPTZ '2026-07-01 00:00:00+00'),
e AS (SELECT DISTINCT user_id, date_trunc('month', created_at) AS m FROM expenses WHERE created_at IS NOT NULL),
s AS (SELECT c, count(*) AS users FROM u GROUP BY c),
t AS (SELECT *, unnest(range(0, CAST(date_diff('month', c, TIMESTAMPTZ '2026-06-01 00:00:00+00') AS BIGINT) + 1)) AS k FROM s)
SELECT strftime(t.c, '%Y-%m') AS cohort, strftime(t.c + to_months(CAST(k AS INTEGER)), '%Y-%m') AS year_month,
       CAST(k AS INTEGER) AS months_since, users, count(e.user_id) AS active, count(e.user_id) / users * 100 AS active_pct
FROM t LEFT JOIN u ON u.c = t.c LEFT JOIN e ON e.user_id = u.user_id AND e.m = t.c + to_months(CAST(k AS INTEGER))
GROUP BY t.c, k, users
"""
