"""Report-ready text: formatted ledger rows and user profiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendspark.config import DEFAULT_AVATAR, ELLIPSIS, EM_DASH
from spendspark.functions.dates import utc_date
from spendspark.functions.money import rupees
from spendspark.functions.text import first_chars, or_default

# Description width per display style, and whether a cut is marked with an
# ellipsis (list styles) or an empty description shows a dash (print styles).
STYLES = {
    "list": (60, True),
    "dashboard": (45, True),
    "top": (40, False),
    "statement": (45, False),
}


def description_text(desc: Column, style: str) -> Column:
    """Description as shown in ``style``: cut, with an ellipsis or a dash for empty text."""
    width, ellipsis = STYLES[style]
    text = F.coalesce(desc, F.lit(""))
    if ellipsis:
        return F.when(F.length(text) > width, F.concat(first_chars(text, width), F.lit(ELLIPSIS))).otherwise(text)
    return F.when(text == "", F.lit(EM_DASH)).otherwise(first_chars(text, width))


def display_ledger(expenses: DataFrame, style: str = "list") -> DataFrame:
    """Each expense as text: rupee amount, cut description and method or a dash."""
    if style not in STYLES:
        raise ValueError(f"unknown style {style!r}; expected one of {sorted(STYLES)}")
    return expenses.select(
        "expense_id", "user_id",
        rupees(F.col("amount"), grouped=(style == "statement")).alias("amount_text"),
        description_text(F.col("description"), style).alias("description_text"),
        or_default(F.col("payment_method"), EM_DASH).alias("method_text"))


def user_profiles(users: DataFrame) -> DataFrame:
    """Shown name, avatar with default, and membership date such as 'July 09, 2026'."""
    since = F.date_format(utc_date(F.col("registered_at")), "MMMM dd, yyyy")
    return users.select(
        "user_id", "username", "email",
        or_default(F.col("display_name"), "").alias("_dn"),
        or_default(F.col("avatar"), DEFAULT_AVATAR).alias("avatar"),
        F.coalesce(since, F.lit("Unknown")).alias("member_since"),
    ).select("user_id", "username", "email",
             F.when(F.col("_dn") == "", F.col("username")).otherwise(F.col("_dn")).alias("shown_name"),
             "avatar", "member_since")


# DuckDB references with the default style.
DISPLAY_LEDGER_SQL = """
SELECT expense_id, user_id, '₹' || printf('%.2f', amount) AS amount_text,
       CASE WHEN length(coalesce(description, '')) > 60 THEN substring(description, 1, 60) || '…'
            ELSE coalesce(description, '') END AS description_text,
       coalesce(nullif(payment_method, ''), '—') AS method_text
FROM expenses
"""

USER_PROFILES_SQL = """
SELECT user_id, username, email, coalesce(nullif(display_name, ''), username) AS shown_name,
       coalesce(nullif(avatar, ''), 'avatar_1') AS avatar,
       coalesce(strftime(CAST(timezone('UTC', registered_at) AS DATE), '%B %d, %Y'), 'Unknown') AS member_since
FROM users
"""
