"""Composite per-user reports: dashboard, month summary and statements.

Each report is a join on ``user_id`` of small per-user results (one row per
user or per user and category). Those results come from aggregations that
combine map-side, so no report moves raw ledger rows more than once per
figure, and joins of per-user tables let adaptive execution pick broadcast
or shuffle joins from their measured sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendspark.functions.dates import month_bounds, month_of, rows_in_months, shift_month, to_date
from spendspark.functions.money import TOTAL, ratio_pct
from spendspark.operators import aggregates as agg
from spendspark.operators import budgets as bud
from spendspark.operators import transactions as tx
from spendspark.operators import trends


def dashboard_summary(expenses: DataFrame, users: DataFrame, budgets: DataFrame, as_of) -> DataFrame:
    """One row per user: lifetime total and count, month total, burn rate, top category, budget, progress, alert.

    The all-time figures share one scan: a single aggregation per (user,
    category, date) feeds the lifetime totals, the month total and the
    category ranking.
    """
    return dashboard_rows(agg.group_leads(expenses, "category", "category"), users, budgets, as_of)


def dashboard_rows(base: DataFrame, users: DataFrame, budgets: DataFrame, as_of) -> DataFrame:
    """The dashboard of ``users`` from spending per user, category and day (see :func:`aggregates.group_leads`)."""
    d = to_date(as_of)
    m = month_of(d)
    first, last = month_bounds(m)
    in_m = F.col("_sub").between(F.lit(first), F.lit(last))
    per_user = base.groupBy("user_id").agg(
        F.sum("_t").alias("_total"), F.sum("_n").alias("_count"), F.sum(F.when(in_m, F.col("_t"))).alias("_month"))
    top = agg.rank_leads(base, "category").where("rank = 1").select("user_id", F.col("category").alias("_top"))
    budget = bud.effective_budget(users, budgets, [m]).select("user_id", "budget")
    out = (users.select("user_id", "recurring_budget")
                .join(per_user, "user_id", "left").join(top, "user_id", "left").join(budget, "user_id"))
    month_total = F.coalesce("_month", F.lit(0)).cast(TOTAL)
    return out.select(
        "user_id", F.coalesce("_total", F.lit(0)).cast(TOTAL).alias("total"),
        F.coalesce("_count", F.lit(0)).cast("bigint").alias("n"), month_total.alias("month_total"),
        (month_total.cast("double") / F.lit(float(d.day))).alias("avg_daily"),
        F.coalesce("_top", F.lit("None")).alias("top_category"), "budget", "recurring_budget",
        ratio_pct(month_total, F.col("budget")).alias("pct"),
        bud.alert_level(month_total, F.col("budget")).alias("alert_level"))


def month_summary(expenses: DataFrame, users: DataFrame, m: str) -> DataFrame:
    """One row per user of month analytics for ``m``.

    Every figure comes from one scan of ``m`` and the month before: rows are
    first summed per (user, category, day, amount, month), with the smallest
    id of each such group, and all figures re-aggregate that result.

    * The biggest expense is the first such group in amount order (its
      smallest id is the expense's id), taken with a per-partition top-1.
    * Peak day and biggest category increase break ties by the group holding
      the first row in amount order, found per (user, day or category, amount).
    """
    prev = shift_month(m, -1)
    first, last = month_bounds(m)
    days_in_m = (last - first).days + 1
    cur = F.col("expense_date").between(F.lit(first), F.lit(last))
    base = (rows_in_months(expenses, [prev, m])
            .groupBy("user_id", "category", "expense_date", "amount", cur.alias("_cur"))
            .agg(F.sum("amount").alias("_t"), F.min("expense_id").alias("_id")))
    now = base.where("_cur")

    per_user = base.groupBy("user_id").agg(
        F.sum(F.when(F.col("_cur"), F.col("_t"))).alias("_total"),
        F.sum(F.when(~F.col("_cur"), F.col("_t"))).alias("_prev"),
        F.count_distinct(F.when(F.col("_cur"), F.col("expense_date"))).alias("_days"))

    biggest = tx.top_rows(now, [F.col("amount").desc(), F.col("_id").asc()], 1).select(
        "user_id", F.col("amount").alias("biggest_amount"), F.col("category").alias("biggest_category"),
        F.col("expense_date").alias("biggest_date"))

    day_level = (now.groupBy("user_id", F.col("expense_date").alias("day"), F.col("amount").alias("_sub"))
                    .agg(F.sum("_t").alias("_t"), F.min("_id").alias("_id")))
    peak = agg.rank_leads(day_level, "day").where("rank = 1").select(
        "user_id", F.col("day").alias("peak_day"), F.col("total").alias("_peak_total"))

    cat_level = (base.groupBy("user_id", "category", "_cur", "amount")
                     .agg(F.sum("_t").alias("_t"), F.min("_id").alias("_id")))
    cur_amount = F.when(F.col("_cur"), F.col("amount"))
    cats = (cat_level.groupBy("user_id", "category")
            .agg(F.sum(F.when(F.col("_cur"), F.col("_t"))).alias("_ct"),
                 F.sum(F.when(~F.col("_cur"), F.col("_t"))).alias("_cp"),
                 F.max(cur_amount).alias("_lead"),
                 F.max_by(F.when(F.col("_cur"), F.col("_id")), cur_amount).alias("_lead_id"))
            .where(F.col("_ct").isNotNull())
            .withColumn("_delta", (F.col("_ct") - F.coalesce("_cp", F.lit(0))).cast(TOTAL)))
    w = Window.partitionBy("user_id").orderBy(F.desc("_delta"), F.desc("_lead"), F.asc("_lead_id"))
    increase = (cats.withColumn("_r", F.row_number().over(w)).where("_r = 1")
                    .select("user_id", F.col("category").alias("increase_category"), "_delta"))

    out = (users.select("user_id").join(per_user, "user_id", "left").join(biggest, "user_id", "left")
           .join(peak, "user_id", "left").join(increase, "user_id", "left"))
    total = F.coalesce("_total", F.lit(0)).cast(TOTAL)
    prev_total = F.coalesce("_prev", F.lit(0)).cast(TOTAL)
    change = F.when(prev_total != 0, (total - prev_total).cast("double") / prev_total.cast("double")
                    * F.lit(100.0)).otherwise(F.lit(0.0))
    direction = F.when(change > 0, "up").when(change < 0, "down").otherwise("flat")
    delta = F.coalesce("_delta", F.lit(0)).cast(TOTAL)
    return out.select(
        "user_id", total.alias("total"), prev_total.alias("prev_total"), change.alias("change_pct"),
        direction.alias("direction"), F.coalesce("_days", F.lit(0)).cast("int").alias("active_days"),
        F.lit(days_in_m).cast("int").alias("days_in_month"),
        (total.cast("double") / F.lit(float(days_in_m))).alias("avg_daily"),
        "biggest_amount", "biggest_category", "biggest_date", "peak_day",
        F.coalesce("_peak_total", F.lit(0)).cast(TOTAL).alias("peak_total"),
        "increase_category", delta.alias("increase_delta"), (delta > 0).alias("is_increase"))


def statement_categories(expenses: DataFrame, m: str) -> DataFrame:
    """Month category totals for statements: ties go to the category used most recently."""
    ranked = agg.ranked_totals(agg.month_rows(expenses, m), "category", "category", agg.LEDGER)
    return agg.with_share(ranked)


def statements(expenses: DataFrame, users: DataFrame, budgets: DataFrame, m: str) -> DataFrame:
    """One nested statement per user: header, category breakdown and listed lines.

    The lines array holds one user's statement rows for the month (or the
    fallback 50); it is the document's content, collected per user.
    """
    header = trends.statement_summary(expenses, users, budgets, m)
    header = header.select("user_id", F.struct("username", "email", "period", "total", "budget", "remaining",
                                               "n").alias("header"))
    cats = (statement_categories(expenses, m)
            .groupBy("user_id")
            .agg(F.sort_array(F.collect_list(F.struct("rank", "category", "total", "share_pct"))).alias("categories")))
    lines = (trends.statement_lines(expenses, m)
             .groupBy("user_id")
             .agg(F.first("scope").alias("scope"), F.first("listed_total").alias("listed_total"),
                  F.sort_array(F.collect_list(F.struct("rank", "expense_id", "expense_date", "category",
                                                       "description", "payment_method", "amount"))).alias("lines")))
    out = header.join(cats, "user_id", "left").join(lines, "user_id", "left")
    empty_cats = F.array().cast("array<struct<rank:int,category:string,total:decimal(28,2),share_pct:double>>")
    empty_lines = F.array().cast("array<struct<rank:int,expense_id:bigint,expense_date:date,category:string,"
                                 "description:string,payment_method:string,amount:decimal(18,2)>>")
    return out.select("user_id", "header", F.coalesce("categories", empty_cats).alias("categories"), "scope",
                      F.coalesce("lines", empty_lines).alias("lines"),
                      F.coalesce("listed_total", F.lit(0)).cast(TOTAL).alias("listed_total"))


# DuckDB references with the standard parameters (month 2026-06, date 2026-06-30);
# the month summary joins the references of its parts.
DASHBOARD_SUMMARY_SQL = """
WITH life AS (SELECT user_id, sum(amount) AS t, count(*) AS n FROM expenses GROUP BY ALL),
mon AS (SELECT user_id, sum(amount) AS t FROM expenses
        WHERE expense_date BETWEEN DATE '2026-06-01' AND DATE '2026-06-30' GROUP BY ALL),
l1 AS (SELECT user_id, category, expense_date, sum(amount) AS t, min(expense_id) AS id FROM expenses GROUP BY ALL),
l2 AS (SELECT user_id, category, sum(t) AS total, max(expense_date) AS lead, arg_max(id, expense_date) AS lead_id
       FROM l1 GROUP BY ALL),
top AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY total DESC, lead DESC, lead_id) AS rn
                       FROM l2) WHERE rn = 1),
explicit AS (SELECT user_id, year_month, max(amount) AS amount FROM budgets GROUP BY ALL),
r AS (
  SELECT u.user_id, CAST(coalesce(life.t, 0) AS DECIMAL(28,2)) AS total, coalesce(life.n, 0) AS n,
         CAST(coalesce(mon.t, 0) AS DECIMAL(28,2)) AS month_total, coalesce(top.category, 'None') AS top_category,
         CAST(coalesce(b.amount, u.recurring_budget, 2000) AS DECIMAL(18,2)) AS budget, u.recurring_budget
  FROM users u LEFT JOIN life USING (user_id) LEFT JOIN mon USING (user_id) LEFT JOIN top USING (user_id)
  LEFT JOIN explicit b ON b.user_id = u.user_id AND b.year_month = '2026-06'
)
SELECT user_id, total, n, month_total, CAST(month_total AS DOUBLE) / 30.0 AS avg_daily, top_category, budget,
       recurring_budget,
       CASE WHEN budget > 0 THEN CAST(month_total AS DOUBLE) / CAST(budget AS DOUBLE) * 100.0 ELSE 0.0 END AS pct,
       CASE WHEN budget <= 0 THEN 'none' WHEN month_total >= budget THEN 'danger'
            WHEN month_total * 10 >= budget * 9 THEN 'warning' ELSE 'none' END AS alert_level
FROM r
"""

MONTH_SUMMARY_SQL = f"""
SELECT mom.user_id, mom.total, mom.prev_total, mom.change_pct, mom.direction, ad.active_days, ad.days_in_month,
       av.avg_daily, be.amount AS biggest_amount, be.category AS biggest_category, be.expense_date AS biggest_date,
       pd.day AS peak_day, pd.total AS peak_total, bi.category AS increase_category, bi.delta AS increase_delta,
       bi.is_increase
FROM ({trends.MONTH_OVER_MONTH_SQL}) mom
JOIN ({agg.ACTIVE_DAYS_SQL}) ad USING (user_id)
JOIN ({agg.CALENDAR_DAILY_AVERAGE_SQL}) av USING (user_id)
JOIN ({tx.BIGGEST_EXPENSE_SQL}) be USING (user_id)
JOIN ({trends.PEAK_DAY_SQL}) pd USING (user_id)
JOIN ({trends.BIGGEST_CATEGORY_INCREASE_SQL}) bi USING (user_id)
"""
