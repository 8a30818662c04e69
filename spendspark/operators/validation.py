"""Validation of raw form posts: expenses, edits, sign-ups and budget commands.

Each validator returns one row per post with a nullable ``reject_reason``;
the first failing rule wins, so the order of the ``when`` chain is part of
the rules. All rules are column expressions (regular expressions, exact
decimal casts, set membership), so validation runs inside whole-stage code
generation with no Python on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendspark.config import ADD_ACTIONS, CATEGORIES, LIMITS, PAYMENT_METHODS, SUBTRACT_ACTIONS
from spendspark.functions.dates import utc_date
from spendspark.functions.money import MONEY, is_number, parse_amount
from spendspark.functions.text import first_chars, strip, strip_sql

DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
USERNAME_CHARS = r"^[A-Za-z0-9_]+$"
# Largest value a decimal(18,2) column can hold.
MONEY_MAX = "9999999999999999.99"


def _chain(rules: list[tuple[Column, str]]) -> Column:
    """First rule whose condition holds gives the reason; null when none does."""
    out = None
    for cond, reason in rules:
        out = F.when(cond, F.lit(reason)) if out is None else out.when(cond, F.lit(reason))
    return out.otherwise(F.lit(None).cast("string"))


def _expense_checks(df: DataFrame, upper_limit: bool) -> DataFrame:
    """Shared rules of new expenses and edits; adds the reason and the typed ``_`` columns.

    Fields are stripped and parsed once in their own projection, so each
    regular expression runs once per row however many rules read it.
    """
    fields = ("date", "category", "amount", "description", "payment_method")
    stripped = df.select("*", *[strip(F.col(c)).alias(f"_s_{c}") for c in fields])
    text = F.col("_s_amount")
    parsed = stripped.select(
        "*",
        F.when(F.col("_s_date").rlike(DATE_SHAPE) & ~F.col("_s_date").startswith("0000"),
               F.try_to_date(F.col("_s_date"), "yyyy-MM-dd")).alias("_p_date"),
        parse_amount(text).alias("_p_amount"), is_number(text).alias("_p_number"))
    date, amount, number = F.col("_p_date"), F.col("_p_amount"), F.col("_p_number")
    rules = [
        (date.isNull(), "invalid_date"),
        (date > utc_date(F.col("submitted_at")), "future_date"),
        (~F.col("_s_category").isin(list(CATEGORIES)), "invalid_category"),
    ]
    if upper_limit:
        rules.append((text == "", "amount_required"))
        rules.append((~number | text.startswith("-") & amount.isNull() | (amount <= 0), "invalid_amount"))
        rules.append((amount.isNull() | (amount > F.lit(LIMITS.max_amount)), "amount_too_large"))
    else:
        rules.append((~number | amount.isNull() | (amount <= 0) | (amount > F.lit(MONEY_MAX).cast("decimal(38,2)")),
                      "invalid_amount"))
    rules.append((~F.col("_s_payment_method").isin(list(PAYMENT_METHODS)), "invalid_method"))
    judged = parsed.withColumn("reject_reason", _chain(rules))
    ok = F.col("reject_reason").isNull()
    return judged.select(
        *df.columns, "reject_reason",
        F.when(ok, date).alias("_date"),
        F.when(ok, F.col("_s_category")).alias("_category"),
        F.when(ok, amount.cast(MONEY)).alias("_amount"),
        F.when(ok, first_chars(F.col("_s_description"), LIMITS.description_max)).alias("_description"),
        F.when(ok, F.col("_s_payment_method")).alias("_method"),
    )


def _typed(checked: DataFrame, extra: list[str]) -> DataFrame:
    return checked.select(
        "seq", "user_id", "reject_reason", F.col("_date").alias("expense_date"), F.col("_category").alias("category"),
        F.col("_amount").alias("amount"), F.col("_description").alias("description"),
        F.col("_method").alias("payment_method"), *extra)


def distinct_posts(raw: DataFrame) -> DataFrame:
    """One row per ``seq``: redelivered copies of a post are identical, so any one stands for all."""
    return raw.dropDuplicates(["seq"])


def validate_expenses(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Judge add-expense posts; ``as_of`` is the UTC date of each post's ``submitted_at``.

    Reasons in order: invalid_date, future_date, invalid_category,
    amount_required, invalid_amount, amount_too_large, invalid_method.
    ``keep`` names raw columns to carry through (e.g. ``submitted_at``).
    Copies are dropped after the checks, so that a filter on the reason reads it from there. Moved
    below the checks, it would repeat every regular expression for each rule that reads its result.
    """
    return distinct_posts(_typed(_expense_checks(raw, upper_limit=True), list(keep)))


def validate_expense_edits(edits: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Judge edit posts: no upper amount limit, and a blank amount is invalid_amount.

    An amount too large for the ledger's ``decimal(18,2)`` column cannot be
    stored and is also invalid_amount.
    """
    return _typed(_expense_checks(edits, upper_limit=False), ["expense_id", *keep])


def validate_registrations(raw: DataFrame) -> DataFrame:
    """Judge sign-up posts: username_short, username_long, username_chars, invalid_email."""
    user, mail = strip(F.col("username")), strip(F.col("email"))
    after_at = F.substring_index(mail, "@", -1)
    reason = _chain([
        (F.length(user) < 3, "username_short"),
        (F.length(user) > 30, "username_long"),
        (~user.rlike(USERNAME_CHARS), "username_chars"),
        (~mail.contains("@") | ~after_at.contains("."), "invalid_email"),
    ])
    return raw.select("seq", user.alias("username"), mail.alias("email"), reason.alias("reject_reason"))


def _budget_output(df: DataFrame, reason: Column, ym: Column, action: Column, amount: Column,
                   recurring: Column, source: str) -> DataFrame:
    ok = reason.isNull()
    return df.select(
        F.lit(source).alias("source"), "seq", "user_id", reason.alias("reject_reason"),
        F.when(ok, ym).alias("year_month"), F.when(ok, action).alias("action"),
        F.when(ok, amount.cast(MONEY)).alias("amount"), F.when(ok, recurring).alias("recurring"))


def _amount_rules(text: Column, amount: Column, null_is_zero: bool) -> list[tuple[Column, str]]:
    too_big = amount > F.lit(MONEY_MAX).cast("decimal(38,2)")
    not_number = ~is_number(text) | (amount.isNull() & ~text.startswith("-")) | too_big
    if null_is_zero:
        return [(F.col("amount").isNull(), "not_positive"),
                (not_number, "invalid_amount"),
                (amount.isNull() | (amount <= 0), "not_positive")]
    return [(F.col("amount").isNull() | not_number, "invalid_amount"),
            (amount.isNull() | (amount <= 0), "not_positive")]


def _stripped(df: DataFrame, *names: str) -> DataFrame:
    """``df`` with ``_s_<name>`` stripped copies, so each strip runs once per row."""
    return df.select("*", *[strip(F.col(n)).alias(f"_s_{n}") for n in names])


def validate_budget_sets(commands: DataFrame) -> DataFrame:
    """Judge set-budget posts: invalid_amount, not_positive, then invalid_month."""
    df = _stripped(commands, "amount", "year", "month")
    df = df.withColumn("_p_amount", parse_amount(F.col("_s_amount")))
    text, amount = F.col("_s_amount"), F.col("_p_amount")
    year, month = F.col("_s_year"), F.col("_s_month")
    month_ok = year.rlike(r"^[0-9]{4}$") & month.rlike(r"^[0-9]{1,2}$") & month.try_cast("int").between(1, 12)
    ym = F.concat(year, F.lit("-"), F.lpad(month, 2, "0"))
    reason = _chain(_amount_rules(text, amount, null_is_zero=False) + [(~month_ok, "invalid_month")])
    return _budget_output(df, reason, ym, F.lit("set"), amount, F.col("recurring"), "set")


def validate_budget_adjustments(adjustments: DataFrame) -> DataFrame:
    """Judge adjust-budget posts: a missing amount counts as 0; then action and month."""
    df = _stripped(adjustments, "amount", "action", "year_month")
    df = df.withColumn("_p_amount", parse_amount(F.col("_s_amount")))
    text, amount = F.col("_s_amount"), F.col("_p_amount")
    action, ym = F.col("_s_action"), F.col("_s_year_month")
    month_ok = ym.rlike(r"^[0-9]{4}-(0[1-9]|1[0-2])$")
    reason = _chain(_amount_rules(text, amount, null_is_zero=True) + [
        (~action.isin(list(ADD_ACTIONS + SUBTRACT_ACTIONS)), "invalid_action"),
        (~month_ok, "invalid_month"),
    ])
    return _budget_output(df, reason, ym, action, amount, F.lit(None).cast("boolean"), "adjust")


def validate_budget_commands(commands: DataFrame, adjustments: DataFrame) -> DataFrame:
    """Both budget feeds judged and stacked, tagged by ``source`` ('set' or 'adjust')."""
    return validate_budget_sets(commands).unionByName(validate_budget_adjustments(adjustments))


def _violations(df: DataFrame, table: str, rule: str, key: Column, where: Column | None = None) -> DataFrame:
    rows = df if where is None else df.where(where)
    return (rows.groupBy(key.cast("string").alias("key_value")).count()
                .select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), "key_value",
                        F.col("count").alias("n")))


def _repeats(df: DataFrame, table: str, rule: str, key: Column) -> DataFrame:
    v = _violations(df, table, rule, key, key.isNotNull())
    return v.where(F.col("n") > 1)


def check_constraints(expenses: DataFrame, users: DataFrame, budgets: DataFrame) -> DataFrame:
    """Violations of declared keys, not-null columns and user references.

    Columns: table_name, rule, key_value, n (rows involved). Plain Parquet
    enforces none of these, so this job is how a pipeline notices them.
    """
    u_key = F.col("user_id").cast("string")
    e_key = F.col("expense_id").cast("string")
    b_key = F.concat_ws("|", F.col("user_id").cast("string"), F.col("year_month"))
    parts = [
        _repeats(users, "users", "primary_key", u_key),
        _repeats(expenses, "expenses", "primary_key", e_key),
        _repeats(budgets, "budgets", "primary_key", b_key),
        _repeats(users, "users", "unique_username", F.col("username")),
        _repeats(users, "users", "unique_email", F.col("email")),
    ]
    for c in ("user_id", "username", "email"):
        parts.append(_violations(users, "users", f"not_null_{c}", u_key, F.col(c).isNull()))
    for c in ("user_id", "expense_date", "category", "amount"):
        parts.append(_violations(expenses, "expenses", f"not_null_{c}", e_key, F.col(c).isNull()))
    for c in ("year_month", "amount"):
        parts.append(_violations(budgets, "budgets", f"not_null_{c}", b_key, F.col(c).isNull()))
    known = users.select("user_id").where(F.col("user_id").isNotNull()).distinct()
    for name, df in (("expenses", expenses), ("budgets", budgets)):
        # Rows are counted per user first (combined map-side), so only one row
        # per user, not a busy user's whole ledger, meets the anti join.
        per_user = df.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
        orphans = per_user.join(known, "user_id", "left_anti")
        parts.append(orphans.select(F.lit(name).alias("table_name"), F.lit("foreign_key_user").alias("rule"),
                                    F.col("user_id").cast("string").alias("key_value"), "n"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# DuckDB reference for check_constraints.
CHECK_CONSTRAINTS_SQL = """
SELECT 'users' AS table_name, 'primary_key' AS rule, CAST(user_id AS VARCHAR) AS key_value, count(*) AS n
FROM users WHERE user_id IS NOT NULL GROUP BY 3 HAVING count(*) > 1
UNION ALL SELECT 'expenses', 'primary_key', CAST(expense_id AS VARCHAR), count(*)
FROM expenses WHERE expense_id IS NOT NULL GROUP BY 3 HAVING count(*) > 1
UNION ALL SELECT 'budgets', 'primary_key', concat_ws('|', CAST(user_id AS VARCHAR), year_month), count(*)
FROM budgets GROUP BY 3 HAVING count(*) > 1
UNION ALL SELECT 'users', 'unique_username', username, count(*) FROM users WHERE username IS NOT NULL
GROUP BY 3 HAVING count(*) > 1
UNION ALL SELECT 'users', 'unique_email', email, count(*) FROM users WHERE email IS NOT NULL
GROUP BY 3 HAVING count(*) > 1
UNION ALL SELECT 'users', 'not_null_user_id', CAST(user_id AS VARCHAR), count(*) FROM users WHERE user_id IS NULL GROUP BY 3
UNION ALL SELECT 'users', 'not_null_username', CAST(user_id AS VARCHAR), count(*) FROM users WHERE username IS NULL GROUP BY 3
UNION ALL SELECT 'users', 'not_null_email', CAST(user_id AS VARCHAR), count(*) FROM users WHERE email IS NULL GROUP BY 3
UNION ALL SELECT 'expenses', 'not_null_user_id', CAST(expense_id AS VARCHAR), count(*) FROM expenses
WHERE user_id IS NULL GROUP BY 3
UNION ALL SELECT 'expenses', 'not_null_expense_date', CAST(expense_id AS VARCHAR), count(*) FROM expenses
WHERE expense_date IS NULL GROUP BY 3
UNION ALL SELECT 'expenses', 'not_null_category', CAST(expense_id AS VARCHAR), count(*) FROM expenses
WHERE category IS NULL GROUP BY 3
UNION ALL SELECT 'expenses', 'not_null_amount', CAST(expense_id AS VARCHAR), count(*) FROM expenses
WHERE amount IS NULL GROUP BY 3
UNION ALL SELECT 'budgets', 'not_null_year_month', concat_ws('|', CAST(user_id AS VARCHAR), year_month), count(*)
FROM budgets WHERE year_month IS NULL GROUP BY 3
UNION ALL SELECT 'budgets', 'not_null_amount', concat_ws('|', CAST(user_id AS VARCHAR), year_month), count(*)
FROM budgets WHERE amount IS NULL GROUP BY 3
UNION ALL SELECT 'expenses', 'foreign_key_user', CAST(user_id AS VARCHAR), count(*) FROM expenses
WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM users WHERE user_id IS NOT NULL) GROUP BY 3
UNION ALL SELECT 'budgets', 'foreign_key_user', CAST(user_id AS VARCHAR), count(*) FROM budgets
WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM users WHERE user_id IS NOT NULL) GROUP BY 3
"""


# DuckDB reference for validate_registrations.
VALIDATE_REGISTRATIONS_SQL = f"""
WITH s AS (
  SELECT seq, {strip_sql('username')} AS username, {strip_sql('email')} AS email
  FROM registrations
)
SELECT seq, username, email,
       CASE WHEN length(username) < 3 THEN 'username_short'
            WHEN length(username) > 30 THEN 'username_long'
            WHEN NOT regexp_full_match(username, '[A-Za-z0-9_]+') THEN 'username_chars'
            WHEN strpos(email, '@') = 0 OR strpos(string_split(email, '@')[-1], '.') = 0 THEN 'invalid_email'
       END AS reject_reason
FROM s
"""
