"""Month analytics: comparisons with the previous month, daily series, calendar and statements.

Each job scans only the months it needs (a date range pushed down to the
Parquet reader), aggregates per user first, and fills gaps (empty days,
months and users) afterwards, so spines never multiply raw ledger rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendspark.config import FALLBACK_SCOPE, LIMITS
from spendspark.functions.dates import (in_month, month_bounds, month_key, month_label, month_label_text,
                                        rows_in_months, shift_month)
from spendspark.functions.orders import LEDGER_SPEC, ledger_order
from spendspark.functions.money import MONEY, TOTAL, round_half_even
from spendspark.operators.aggregates import AMOUNT, amount_place, days_in, month_rows, ranked_totals, users_left
from spendspark.operators.budgets import effective_budget, last_months, spending_by_month
from spendspark.operators.ordered import rank_within


def _two_months(expenses: DataFrame, m: str) -> DataFrame:
    """Rows of ``m`` and the month before, tagged ``_cur`` (True for ``m``)."""
    return rows_in_months(expenses, [shift_month(m, -1), m]).withColumn("_cur", in_month(F.col("expense_date"), m))


def _cond_sum(flag) -> F.Column:
    return F.sum(F.when(flag, F.col("amount")))


def month_over_month(expenses: DataFrame, users: DataFrame, m: str) -> DataFrame:
    """Month total against the previous calendar month, one row per user."""
    agg = (_two_months(expenses, m).groupBy("user_id")
           .agg(_cond_sum(F.col("_cur")).alias("t"), _cond_sum(~F.col("_cur")).alias("p")))
    rows = users_left(users, agg).select(
        "user_id", F.coalesce("t", F.lit(0)).cast(TOTAL).alias("total"),
        F.coalesce("p", F.lit(0)).cast(TOTAL).alias("prev_total"))
    change = F.when(F.col("prev_total") != 0,
                    (F.col("total") - F.col("prev_total")).cast("double") / F.col("prev_total").cast("double")
                    * F.lit(100.0)).otherwise(F.lit(0.0))
    rows = rows.withColumn("change_pct", change)
    direction = F.when(F.col("change_pct") > 0, "up").when(F.col("change_pct") < 0, "down").otherwise("flat")
    return rows.withColumn("direction", direction)


def category_deltas(expenses: DataFrame, m: str, with_lead: bool = False) -> DataFrame:
    """Per (user, category) spent on in ``m``: total, prev_total and delta.

    With ``with_lead``, ``_lead`` is the place of its first row in amount order.
    """
    lead = [F.max(F.when(F.col("_cur"), amount_place())).alias("_lead")] if with_lead else []
    agg = (_two_months(expenses, m).groupBy("user_id", "category")
           .agg(_cond_sum(F.col("_cur")).alias("t"), _cond_sum(~F.col("_cur")).alias("p"), *lead)
           .where(F.col("t").isNotNull()))
    out = agg.select("user_id", "category", F.col("t").cast(TOTAL).alias("total"),
                     F.coalesce("p", F.lit(0)).cast(TOTAL).alias("prev_total"), *(["_lead"] if with_lead else []))
    return out.withColumn("delta", (F.col("total") - F.col("prev_total")).cast(TOTAL))


def biggest_category_increase(expenses: DataFrame, users: DataFrame, m: str) -> DataFrame:
    """Category with the largest change from the previous month, one row per user."""
    deltas = category_deltas(expenses, m, with_lead=True)
    w = Window.partitionBy("user_id").orderBy(F.desc("delta"), F.desc("_lead"))
    top = deltas.withColumn("_r", F.row_number().over(w)).where("_r = 1").select("user_id", "category", "delta")
    return users_left(users, top).select(
        "user_id", "category", F.coalesce("delta", F.lit(0)).cast(TOTAL).alias("delta"),
        (F.coalesce("delta", F.lit(0)) > 0).alias("is_increase"))


def monthly_trend(expenses: DataFrame, users: DataFrame, as_of, months: int = LIMITS.history_months) -> DataFrame:
    """Exactly ``months`` months per user up to the month of ``as_of``, oldest first, zero-filled."""
    ms = last_months(as_of, months)
    spine = users.select("user_id", F.posexplode(F.array(*[F.lit(x) for x in ms])).alias("_i", "year_month"))
    spent = spending_by_month(expenses, ms)
    return (spine.join(spent, ["user_id", "year_month"], "left")
                 .select("user_id", "year_month", (F.col("_i") + 1).cast("int").alias("rank"),
                         F.coalesce("spent", F.lit(0)).cast(TOTAL).alias("total")))


def daily_totals(expenses: DataFrame, m: str) -> DataFrame:
    """Exact total per (user, day) for the days of ``m`` that have rows."""
    return month_rows(expenses, m).groupBy("user_id", F.col("expense_date").alias("day")) \
        .agg(F.sum("amount").alias("total"))


def daily_series(expenses: DataFrame, users: DataFrame, m: str) -> DataFrame:
    """Every day of ``m`` for every user, zero-filled."""
    first, last = month_bounds(m)
    spine = users.select("user_id", F.explode(F.sequence(F.lit(first), F.lit(last))).alias("day"))
    return (spine.join(daily_totals(expenses, m), ["user_id", "day"], "left")
                 .select("user_id", "day", F.coalesce("total", F.lit(0)).cast(TOTAL).alias("total")))


def peak_day(expenses: DataFrame, users: DataFrame, m: str) -> DataFrame:
    """Day of ``m`` with the largest total; ties go to the day holding the largest expense."""
    top = (ranked_totals(month_rows(expenses, m), "expense_date", "day", AMOUNT)
           .where("rank = 1").select("user_id", "day", "total"))
    return users_left(users, top).select("user_id", "day", F.coalesce("total", F.lit(0)).cast(TOTAL).alias("total"))


def calendar_heatmap(expenses: DataFrame, users: DataFrame, m: str) -> DataFrame:
    """Monday-first calendar of ``m`` with each day's intensity against the peak day.

    Cells ``c = 0 .. 7 * weeks - 1``; the first ``o`` (weekday of the 1st)
    and the trailing cells are padding with a null day.
    """
    first, _ = month_bounds(m)
    offset, n_days = first.weekday(), days_in(m)
    n_cells = 7 * -(-(offset + n_days) // 7)
    daily = daily_totals(expenses, m)
    peak = daily.groupBy("user_id").agg(F.max("total").alias("_peak"))
    cells = users.select("user_id", F.explode(F.sequence(F.lit(0), F.lit(n_cells - 1))).alias("c"))
    idx = F.col("c") - F.lit(offset)
    cells = cells.withColumn("day", F.when((idx >= 0) & (idx < n_days), F.date_add(F.lit(first), idx)))
    out = (cells.join(daily, ["user_id", "day"], "left")
                .join(peak, "user_id", "left"))
    real = F.col("day").isNotNull()
    total = F.when(real, F.coalesce("total", F.lit(0))).cast(TOTAL)
    ratio = F.when(F.coalesce(F.col("_peak"), F.lit(0)) > 0,
                   F.coalesce("total", F.lit(0)).cast("double") / F.col("_peak").cast("double")).otherwise(0.0)
    intensity = F.when(real, round_half_even(ratio, 2))
    return out.select(
        "user_id", (F.col("c") / 7).cast("int").alias("week"), (F.col("c") % 7).cast("int").alias("weekday"),
        "day", total.alias("total"), intensity.alias("intensity"),
        F.coalesce(intensity >= 0.95, F.lit(False)).alias("is_peak"))


def available_months(expenses: DataFrame, users: DataFrame, m: str) -> DataFrame:
    """Months a user can pick, newest first; ``m`` first when the user has no rows in it."""
    # Rows are reduced to months before they meet the users, so a very active one is a few rows by then.
    months = expenses.select("user_id", month_key(F.col("expense_date")).alias("year_month")).distinct()
    have = months.join(users.select("user_id"), "user_id", "left_semi").withColumn("_added", F.lit(0))
    chosen = users.select("user_id", F.lit(m).alias("year_month"), F.lit(1).alias("_added"))
    months = have.unionByName(chosen).groupBy("user_id", "year_month").agg(F.min("_added").alias("_added"))
    w = Window.partitionBy("user_id").orderBy(F.desc("_added"), F.desc("year_month"))
    return months.select("user_id", "year_month", month_label(F.col("year_month")).alias("label"),
                         F.row_number().over(w).alias("rank"))


STATEMENT_COLUMNS = ["expense_id", "user_id", "scope", "rank", "expense_date", "category", "description",
                     "payment_method", "amount", "listed_total"]


def statement_lines(expenses: DataFrame, m: str) -> DataFrame:
    """Rows printed on each user's statement for ``m``.

    All of the month's rows in ledger order; a user with none in ``m`` gets
    the latest 50 rows of all time instead.
    """
    in_m = month_rows(expenses, m)
    month_part = (rank_within(in_m, ["user_id"], LEDGER_SPEC, group_sums={"listed_total": "amount"})
                  .withColumn("scope", F.lit(month_label_text(m))))
    active = in_m.select("user_id").distinct()
    # The latest rows of every user are cut first (a per-partition limit
    # before the shuffle), so only those few rows per user meet the anti join.
    w = Window.partitionBy("user_id").orderBy(*ledger_order())
    latest = expenses.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= LIMITS.statement_fallback)
    fallback = (latest.join(active, "user_id", "left_anti")
                      .withColumn("scope", F.lit(FALLBACK_SCOPE))
                      .withColumn("listed_total", F.sum("amount").over(Window.partitionBy("user_id"))))
    cols = STATEMENT_COLUMNS
    lines = month_part.select(cols).unionByName(fallback.select(cols))
    return lines.withColumn("listed_total", F.col("listed_total").cast(TOTAL))


def statement_summary(expenses: DataFrame, users: DataFrame, budgets: DataFrame, m: str) -> DataFrame:
    """Statement header per user: identity, period, month total and count, budget and remaining."""
    agg = month_rows(expenses, m).groupBy("user_id").agg(F.sum("amount").alias("t"), F.count(F.lit(1)).alias("c"))
    budget = effective_budget(users, budgets, [m]).select("user_id", "budget")
    rows = (users.select("user_id", "username", "email").join(agg, "user_id", "left").join(budget, "user_id"))
    total = F.coalesce("t", F.lit(0)).cast(TOTAL)
    return rows.select("user_id", "username", "email", F.lit(month_label_text(m)).alias("period"),
                       total.alias("total"), F.col("budget").cast(MONEY).alias("budget"),
                       (F.col("budget") - total).cast(TOTAL).alias("remaining"),
                       F.coalesce("c", F.lit(0)).cast("bigint").alias("n"))


# DuckDB references with the standard parameters (month 2026-06, date 2026-06-30).
_JUNE = "expense_date BETWEEN DATE '2026-06-01' AND DATE '2026-06-30'"
_MAY = "expense_date BETWEEN DATE '2026-05-01' AND DATE '2026-05-31'"

MONTH_OVER_MONTH_SQL = f"""
WITH t AS (
  SELECT u.user_id,
         CAST(coalesce(sum(e.amount) FILTER (WHERE e.{_JUNE}), 0) AS DECIMAL(28,2)) AS total,
         CAST(coalesce(sum(e.amount) FILTER (WHERE e.{_MAY}), 0) AS DECIMAL(28,2)) AS prev_total
  FROM users u LEFT JOIN expenses e USING (user_id) GROUP BY u.user_id
), c AS (
  SELECT *, CASE WHEN prev_total <> 0 THEN CAST(total - prev_total AS DOUBLE) / CAST(prev_total AS DOUBLE) * 100.0
                 ELSE 0.0 END AS change_pct FROM t
)
SELECT *, CASE WHEN change_pct > 0 THEN 'up' WHEN change_pct < 0 THEN 'down' ELSE 'flat' END AS direction FROM c
"""

CATEGORY_DELTAS_SQL = f"""
SELECT user_id, category, CAST(total AS DECIMAL(28,2)) AS total, CAST(prev_total AS DECIMAL(28,2)) AS prev_total,
       CAST(total - prev_total AS DECIMAL(28,2)) AS delta
FROM (SELECT user_id, category, sum(amount) FILTER (WHERE {_JUNE}) AS total,
             coalesce(sum(amount) FILTER (WHERE {_MAY}), 0) AS prev_total
      FROM expenses GROUP BY ALL)
WHERE total IS NOT NULL
"""

MONTHLY_TREND_SQL = """
WITH months AS (
  SELECT strftime(DATE '2026-06-01' - to_months(i), '%Y-%m') AS year_month, CAST(6 - i AS INTEGER) AS rank
  FROM range(6) t(i)
), spent AS (
  SELECT user_id, strftime(expense_date, '%Y-%m') AS year_month, sum(amount) AS s FROM expenses GROUP BY ALL
)
SELECT u.user_id, m.year_month, m.rank, CAST(coalesce(s.s, 0) AS DECIMAL(28,2)) AS total
FROM users u CROSS JOIN months m LEFT JOIN spent s ON s.user_id = u.user_id AND s.year_month = m.year_month
"""

DAILY_SERIES_SQL = f"""
WITH days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2026-06-01', DATE '2026-07-01', INTERVAL 1 DAY) t(d)),
daily AS (SELECT user_id, expense_date AS day, sum(amount) AS s FROM expenses WHERE {_JUNE} GROUP BY ALL)
SELECT u.user_id, d.day, CAST(coalesce(x.s, 0) AS DECIMAL(28,2)) AS total
FROM users u CROSS JOIN days d LEFT JOIN daily x ON x.user_id = u.user_id AND x.day = d.day
"""

PEAK_DAY_SQL = f"""
WITH l1 AS (SELECT user_id, expense_date AS day, amount, sum(amount) AS t, min(expense_id) AS id
            FROM expenses WHERE {_JUNE} GROUP BY ALL),
l2 AS (SELECT user_id, day, sum(t) AS total, max(amount) AS lead, arg_max(id, amount) AS lead_id FROM l1 GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY total DESC, lead DESC, lead_id) AS rn FROM l2)
SELECT u.user_id, r.day, CAST(coalesce(r.total, 0) AS DECIMAL(28,2)) AS total
FROM users u LEFT JOIN r ON r.user_id = u.user_id AND r.rn = 1
"""

BIGGEST_CATEGORY_INCREASE_SQL = f"""
WITH l1 AS (SELECT user_id, category, amount, sum(amount) AS t, min(expense_id) AS id
            FROM expenses WHERE {_JUNE} GROUP BY ALL),
lead AS (SELECT user_id, category, max(amount) AS lead, arg_max(id, amount) AS lead_id FROM l1 GROUP BY ALL),
d AS (SELECT x.*, lead.lead, lead.lead_id FROM ({CATEGORY_DELTAS_SQL}) x JOIN lead USING (user_id, category)),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY delta DESC, lead DESC, lead_id) AS rn FROM d)
SELECT u.user_id, r.category, CAST(coalesce(r.delta, 0) AS DECIMAL(28,2)) AS delta,
       coalesce(r.delta, 0) > 0 AS is_increase
FROM users u LEFT JOIN r ON r.user_id = u.user_id AND r.rn = 1
"""

CALENDAR_HEATMAP_SQL = f"""
WITH cells AS (SELECT CAST(c AS INTEGER) AS c FROM range(35) t(c)),
daily AS (SELECT user_id, expense_date AS day, sum(amount) AS s FROM expenses WHERE {_JUNE} GROUP BY ALL),
peak AS (SELECT user_id, max(s) AS p FROM daily GROUP BY ALL),
grid AS (
  SELECT u.user_id, c.c, CASE WHEN c.c - 0 BETWEEN 0 AND 29 THEN DATE '2026-06-01' + (c.c - 0) END AS day
  FROM users u CROSS JOIN cells c
)
SELECT g.user_id, CAST(g.c // 7 AS INTEGER) AS week, CAST(g.c % 7 AS INTEGER) AS weekday, CAST(g.day AS DATE) AS day,
       CASE WHEN g.day IS NOT NULL THEN CAST(coalesce(d.s, 0) AS DECIMAL(28,2)) END AS total,
       CASE WHEN g.day IS NOT NULL THEN
         CASE WHEN coalesce(p.p, 0) > 0 THEN CAST(printf('%.2f', CAST(coalesce(d.s, 0) AS DOUBLE) / CAST(p.p AS DOUBLE)) AS DOUBLE)
              ELSE 0.0 END END AS intensity,
       coalesce(g.day IS NOT NULL AND coalesce(p.p, 0) > 0
                AND CAST(printf('%.2f', CAST(coalesce(d.s, 0) AS DOUBLE) / CAST(p.p AS DOUBLE)) AS DOUBLE) >= 0.95, false)
         AS is_peak
FROM grid g LEFT JOIN daily d ON d.user_id = g.user_id AND d.day = g.day LEFT JOIN peak p ON p.user_id = g.user_id
"""

AVAILABLE_MONTHS_SQL = """
WITH m AS (
  SELECT user_id, year_month, min(added) AS added FROM (
    SELECT user_id, strftime(expense_date, '%Y-%m') AS year_month, 0 AS added FROM expenses
    WHERE user_id IN (SELECT user_id FROM users)
    UNION ALL SELECT user_id, '2026-06', 1 FROM users) GROUP BY ALL
)
SELECT user_id, year_month, strftime(CAST(year_month || '-01' AS DATE), '%B %Y') AS label,
       CAST(row_number() OVER (PARTITION BY user_id ORDER BY added DESC, year_month DESC) AS INTEGER) AS rank
FROM m
"""

STATEMENT_LINES_SQL = f"""
WITH cur AS (
  SELECT *, 'June 2026' AS scope,
         row_number() OVER (PARTITION BY user_id ORDER BY expense_date DESC, expense_id) AS rank
  FROM expenses WHERE {_JUNE}
), fb AS (
  SELECT * FROM (
    SELECT *, 'All Time (latest 50)' AS scope,
           row_number() OVER (PARTITION BY user_id ORDER BY expense_date DESC, expense_id) AS rank
    FROM expenses WHERE user_id NOT IN (SELECT user_id FROM cur)) WHERE rank <= 50
), lines AS (
  SELECT expense_id, user_id, scope, CAST(rank AS INTEGER) AS rank, expense_date, category, description,
         payment_method, amount FROM cur
  UNION ALL
  SELECT expense_id, user_id, scope, CAST(rank AS INTEGER), expense_date, category, description,
         payment_method, amount FROM fb
)
SELECT *, CAST(sum(amount) OVER (PARTITION BY user_id) AS DECIMAL(28,2)) AS listed_total FROM lines
"""

STATEMENT_SUMMARY_SQL = f"""
WITH explicit AS (SELECT user_id, year_month, max(amount) AS amount FROM budgets GROUP BY ALL),
t AS (SELECT user_id, sum(amount) AS t, count(*) AS c FROM expenses WHERE {_JUNE} GROUP BY ALL)
SELECT u.user_id, u.username, u.email, 'June 2026' AS period, CAST(coalesce(t.t, 0) AS DECIMAL(28,2)) AS total,
       CAST(coalesce(b.amount, u.recurring_budget, 2000) AS DECIMAL(18,2)) AS budget,
       CAST(coalesce(b.amount, u.recurring_budget, 2000) - coalesce(t.t, 0) AS DECIMAL(28,2)) AS remaining,
       coalesce(t.c, 0) AS n
FROM users u LEFT JOIN explicit b ON b.user_id = u.user_id AND b.year_month = '2026-06'
LEFT JOIN t ON t.user_id = u.user_id
"""
