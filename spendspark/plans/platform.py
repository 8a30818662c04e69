"""Monthly figures of the whole user base."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendspark.config import LIMITS
from spendspark.functions.dates import month_key
from spendspark.functions.money import MONEY, TOTAL
from spendspark.operators.budgets import explicit_budgets, history_status
from spendspark.operators.ordered import rank_within


def monthly_platform_report(expenses: DataFrame, users: DataFrame, budgets: DataFrame) -> DataFrame:
    """One row per calendar month from the first expense to the last, months without expenses included.

    Holds the number of spenders, their rows and total, the exact median of
    their month totals, how many were on track, near or over their budget, and
    the category with the largest total (ties: first in binary text order).

    The median is read at the middle ranks of the spenders' totals, so no task
    holds all spenders of a month.
    """
    month = month_key(F.col("expense_date")).alias("year_month")
    spent = expenses.groupBy("user_id", month).agg(F.sum("amount").cast(TOTAL).alias("spent"),
                                                   F.count(F.lit(1)).alias("rows"))
    budget = F.coalesce("explicit_amount", "recurring_budget", F.lit(LIMITS.default_budget)).cast(MONEY)
    judged = (spent.join(explicit_budgets(budgets), ["user_id", "year_month"], "left")
                   .join(users.select("user_id", "recurring_budget"), "user_id", "left")
                   .withColumn("status", history_status(F.col("spent"), budget)))
    figures = judged.groupBy("year_month").agg(
        F.count(F.lit(1)).alias("spenders"), F.sum("rows").alias("n"), F.sum("spent").alias("total"),
        *[F.count_if(F.col("status") == status).alias(name) for status, name in
          (("On Track", "on_track"), ("Near Limit", "near_limit"), ("Over Budget", "over_budget"))])
    ranked = rank_within(spent.select("year_month", "user_id", "spent"), ["year_month"],
                         (("spent", False), ("user_id", False)))
    middle = (ranked.join(figures.select("year_month", "spenders"), "year_month")
                    .where(F.col("rank").between(F.floor((F.col("spenders") + 1) / 2), F.floor(F.col("spenders") / 2) + 1))
                    .groupBy("year_month").agg((F.sum("spent").cast("double") / F.count(F.lit(1))).alias("median_spent")))
    leaders = (expenses.groupBy(month, "category").agg(F.sum("amount").alias("_t"))
                       .groupBy("year_month").agg(F.min_by("category", F.struct(-F.col("_t"), "category")).alias("top_category")))
    ends = expenses.agg(F.trunc(F.min("expense_date"), "month").alias("first"), F.max("expense_date").alias("last"))
    months = (ends.where(F.col("first").isNotNull())
                  .select(F.explode(F.expr("sequence(first, last, interval 1 month)")).alias("_day"))
                  .select(month_key(F.col("_day")).alias("year_month")))
    out = months.join(figures, "year_month", "left").join(middle, "year_month", "left").join(leaders, "year_month", "left")

    def filled(name: str, kind: str = "bigint"):
        return F.coalesce(name, F.lit(0)).cast(kind).alias(name)

    return out.select("year_month", filled("spenders"), filled("n"), filled("total", TOTAL), "median_spent",
                      filled("on_track"), filled("near_limit"), filled("over_budget"), "top_category")


# DuckDB reference for monthly_platform_report.
MONTHLY_PLATFORM_REPORT_SQL = """
WITH ends AS (SELECT date_trunc('month', min(expense_date)) AS a, max(expense_date) AS b FROM expenses),
months AS (SELECT strftime(unnest(generate_series(a, b, INTERVAL 1 MONTH)), '%Y-%m') AS year_month FROM ends),
spent AS (
  SELECT user_id, strftime(expense_date, '%Y-%m') AS year_month, sum(amount) AS spent, count(*) AS n
  FROM expenses GROUP BY ALL
), explicit AS (
  SELECT user_id, year_month, max(amount) AS amount FROM budgets GROUP BY ALL
), judged AS (
  SELECT s.*, coalesce(e.amount, u.recurring_budget, 2000) AS budget
  FROM spent s LEFT JOIN explicit e USING (user_id, year_month) LEFT JOIN users u USING (user_id)
), figures AS (
  SELECT year_month, count(*) AS spenders, sum(n) AS n, sum(spent) AS total, median(CAST(spent AS DOUBLE)) AS median_spent,
         count(*) FILTER (spent * 10 <= budget * 9) AS on_track,
         count(*) FILTER (spent * 10 > budget * 9 AND spent <= budget) AS near_limit,
         count(*) FILTER (spent > budget) AS over_budget
  FROM judged GROUP BY ALL
), categories AS (
  SELECT strftime(expense_date, '%Y-%m') AS year_month, category, sum(amount) AS t FROM expenses GROUP BY ALL
), leaders AS (
  SELECT year_month, category AS top_category FROM categories
  QUALIFY row_number() OVER (PARTITION BY year_month ORDER BY t DESC, category) = 1
)
SELECT year_month, coalesce(spenders, 0) AS spenders, coalesce(n, 0) AS n, coalesce(total, 0) AS total, median_spent,
       coalesce(on_track, 0) AS on_track, coalesce(near_limit, 0) AS near_limit, coalesce(over_budget, 0) AS over_budget,
       top_category
FROM months LEFT JOIN figures USING (year_month) LEFT JOIN leaders USING (year_month)
"""
