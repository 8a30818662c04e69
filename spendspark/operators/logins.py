"""Login attempt classification and the audit event log."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendspark.config import LIMITS
from spendspark.functions.text import strip, strip_sql


def login_identifiers(users: DataFrame) -> DataFrame:
    """One row per text a user can log in with: identifier, user_id.

    Usernames and emails are unpivoted so the match is an equi-join; when a
    text is one user's username and another's email, the username wins.
    """
    ids = (users.select(F.col("username").alias("identifier"), "user_id", F.lit(0).alias("_pref"))
                .unionByName(users.select(F.col("email").alias("identifier"), "user_id", F.lit(1).alias("_pref")))
                .where(F.col("identifier").isNotNull()))
    return ids.groupBy("identifier").agg(F.min_by("user_id", F.struct("_pref", "user_id")).alias("matched_user"))


def resolve_logins(attempts: DataFrame, users: DataFrame) -> DataFrame:
    """Classify each attempt: missing_identifier, missing_password, unknown_user, wrong_password or success."""
    ident = strip(F.col("identifier"))
    rows = attempts.select("seq", "client_key", "has_password", "password_ok", ident.alias("_ident"))
    rows = rows.join(login_identifiers(users), rows._ident == F.col("identifier"), "left")
    outcome = (F.when(F.col("_ident") == "", "missing_identifier")
                .when(~F.col("has_password"), "missing_password")
                .when(F.col("matched_user").isNull(), "unknown_user")
                .when(~F.col("password_ok"), "wrong_password")
                .otherwise("success"))
    rows = rows.withColumn("outcome", outcome)
    user = F.when(F.col("outcome").isin("wrong_password", "success"), F.col("matched_user"))
    return rows.select("seq", "client_key", user.alias("user_id"), "outcome", F.col("_ident").alias("identifier"))


def rate_limited_logins(attempts: DataFrame, users: DataFrame, limit: int = LIMITS.login_limit,
                        window: str = LIMITS.login_window) -> DataFrame:
    """Each attempt's outcome where an address may try ``limit`` times in a window: seq, client_key, user_id, outcome.

    Within an address and window, attempts count by time, then ``seq``. Those
    past the limit are 'blocked' without a look at their password. Only the
    allowed ones are ranked: Spark cuts the rest before the shuffle, so a
    flood from one address never meets in one task.
    """
    turn = Window.partitionBy("client_key", F.window("attempted_at", window)).orderBy("attempted_at", "seq")
    allowed = attempts.withColumn("_turn", F.row_number().over(turn)).where(F.col("_turn") <= limit).drop("_turn")
    checked = resolve_logins(allowed, users).select("seq", "user_id", "outcome")
    return attempts.select("seq", "client_key").join(checked, "seq", "left").select(
        "seq", "client_key", "user_id", F.coalesce("outcome", F.lit("blocked")).alias("outcome"))


def login_security_report(outcomes: DataFrame) -> DataFrame:
    """Per client address: attempts, what became of them, and the accounts it tried and entered.

    ``outcomes`` comes from :func:`rate_limited_logins`. Rows are first combined
    per address and account, so accounts are counted without a distinct sort.
    """
    names = {"blocked": "blocked", "successes": "success", "wrong_passwords": "wrong_password",
             "unknown_users": "unknown_user"}
    per_account = outcomes.groupBy("client_key", "user_id").agg(
        F.count(F.lit(1)).alias("attempts"), *[F.count_if(F.col("outcome") == o).alias(n) for n, o in names.items()])
    return per_account.groupBy("client_key").agg(
        *[F.sum(c).alias(c) for c in ("attempts", *names)], F.count("user_id").alias("accounts_tried"),
        F.count_if(F.col("user_id").isNotNull() & (F.col("successes") > 0)).alias("accounts_entered"))


def _events(df: DataFrame, source: str, level: str, event: str, message) -> DataFrame:
    return df.select(F.lit(source).alias("source"), "seq", F.lit(level).alias("level"),
                     F.lit(event).alias("event"), message.alias("message"))


def audit_trail(registrations: DataFrame, logins: DataFrame, ingested: DataFrame, ingested_rows: DataFrame,
                edits: DataFrame, deletes: DataFrame, users: DataFrame) -> DataFrame:
    """Log events from job outcomes: source, seq, level, event, message.

    ``registrations``: register_users outcomes; ``logins``: resolve_logins
    output; ``ingested``: ingest outcomes, with ``ingested_rows`` the rows
    they appended (only those, not the whole ledger); ``edits`` and
    ``deletes``: outcome tables of those jobs. Rejections, not-found posts
    and missing identifiers or passwords log nothing, and neither do budget
    or profile changes.
    """
    reg = _events(registrations.where(F.col("outcome") == "registered"), "registrations", "INFO", "registered",
                  F.format_string("New user registered: %s (%s)", F.col("username"), F.col("email")))
    names = users.select("user_id", F.col("username").alias("_name"))
    ok = logins.where(F.col("outcome") == "success").join(names, "user_id", "left")
    log_ok = _events(ok, "login_attempts", "INFO", "logged_in", F.format_string("User logged in: %s", F.col("_name")))
    unknown = _events(logins.where(F.col("outcome") == "unknown_user"), "login_attempts", "WARNING", "unknown_user",
                      F.format_string("Login attempt for unknown user: %s", F.col("identifier")))
    wrong = _events(logins.where(F.col("outcome") == "wrong_password"), "login_attempts", "WARNING",
                    "wrong_password", F.format_string("Wrong password for user: %s", F.col("identifier")))
    added_rows = ingested.where(F.col("outcome") == "accepted").join(
        ingested_rows.select("expense_id", "amount", "category"), "expense_id")
    added = _events(added_rows, "raw_expenses", "INFO", "expense_added",
                    F.format_string("Expense added: user=%s amount=%s category=%s", F.col("user_id").cast("string"),
                                    F.col("amount").cast("string"), F.col("category")))
    edited = _events(edits.where(F.col("outcome") == "updated"), "expense_edits", "INFO", "expense_edited",
                     F.format_string("Expense edited: user=%s id=%s", F.col("user_id").cast("string"),
                                     F.col("expense_id").cast("string")))
    deleted = _events(deletes.where(F.col("outcome") == "deleted"), "expense_deletes", "INFO", "expense_deleted",
                      F.format_string("Expense deleted: user=%s id=%s", F.col("user_id").cast("string"),
                                      F.col("expense_id").cast("string")))
    out = reg
    for part in (log_ok, unknown, wrong, added, edited, deleted):
        out = out.unionByName(part)
    return out


# DuckDB reference for login_security_report over the table login_bursts.
LOGIN_SECURITY_REPORT_SQL = f"""
WITH a AS (
  SELECT *, {strip_sql('identifier')} AS ident,
         row_number() OVER (PARTITION BY client_key, floor(epoch_us(attempted_at) / 900000000)
                            ORDER BY attempted_at, seq) AS turn
  FROM login_bursts
), ids AS (
  SELECT identifier, arg_min(user_id, pref * 1e19 + user_id) AS matched FROM (
    SELECT username AS identifier, user_id, 0 AS pref FROM users
    UNION ALL SELECT email, user_id, 1 FROM users) WHERE identifier IS NOT NULL GROUP BY ALL
), o AS (
  SELECT a.client_key, ids.matched,
         CASE WHEN turn > 5 THEN 'blocked' WHEN ident = '' OR NOT has_password THEN 'missing'
              WHEN ids.matched IS NULL THEN 'unknown' WHEN NOT password_ok THEN 'wrong' ELSE 'success' END AS outcome
  FROM a LEFT JOIN ids ON ids.identifier = a.ident
)
SELECT client_key, count(*) AS attempts, count(*) FILTER (outcome = 'blocked') AS blocked,
       count(*) FILTER (outcome = 'success') AS successes, count(*) FILTER (outcome = 'wrong') AS wrong_passwords,
       count(*) FILTER (outcome = 'unknown') AS unknown_users,
       count(DISTINCT matched) FILTER (outcome IN ('wrong', 'success')) AS accounts_tried,
       count(DISTINCT matched) FILTER (outcome = 'success') AS accounts_entered
FROM o GROUP BY client_key
"""

# DuckDB reference for resolve_logins.
RESOLVE_LOGINS_SQL = f"""
WITH a AS (
  SELECT seq, client_key, has_password, password_ok,
         {strip_sql('identifier')} AS ident FROM login_attempts
), ids AS (
  SELECT identifier, arg_min(user_id, pref * 1e19 + user_id) AS matched FROM (
    SELECT username AS identifier, user_id, 0 AS pref FROM users
    UNION ALL SELECT email, user_id, 1 FROM users) WHERE identifier IS NOT NULL GROUP BY ALL
), o AS (
  SELECT a.*, ids.matched,
         CASE WHEN ident = '' THEN 'missing_identifier' WHEN NOT has_password THEN 'missing_password'
              WHEN ids.matched IS NULL THEN 'unknown_user' WHEN NOT password_ok THEN 'wrong_password'
              ELSE 'success' END AS outcome
  FROM a LEFT JOIN ids ON ids.identifier = a.ident
)
SELECT seq, client_key, CASE WHEN outcome IN ('wrong_password', 'success') THEN matched END AS user_id, outcome FROM o
"""
