"""Validators against a plain-Python model of the same rules, over the sample feeds."""

from __future__ import annotations

import datetime as _dt
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pyarrow.parquet as pq
import pytest

from spendspark.config import CATEGORIES, PAYMENT_METHODS
from spendspark.plans import jobs

from .conftest import data_root

NUMBER = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")
MONEY_MAX = Decimal("9999999999999999.99")


def _s(x):
    return "" if x is None else x.strip()


def _amount(text):
    """(is_number, rounded value or None when it cannot be represented)."""
    if not NUMBER.fullmatch(text):
        return False, None
    try:
        return True, Decimal(text).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return True, None


def _date(text):
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text) or text.startswith("0000"):
        return None
    try:
        return _dt.date.fromisoformat(text)
    except ValueError:
        return None


def model_expense(row, edit=False):
    d, cat, amt, desc, method = (_s(row[c]) for c in ("date", "category", "amount", "description", "payment_method"))
    as_of = row["submitted_at"].astimezone(_dt.timezone.utc).date()
    date = _date(d)
    if date is None:
        return "invalid_date", None
    if date > as_of:
        return "future_date", None
    if cat not in CATEGORIES:
        return "invalid_category", None
    is_num, value = _amount(amt)
    if edit:
        if not is_num or value is None and not amt.startswith("-") or value is not None and (value <= 0 or value > MONEY_MAX) \
                or value is None:
            return "invalid_amount", None
    else:
        if amt == "":
            return "amount_required", None
        if not is_num or (value is None and amt.startswith("-")) or (value is not None and value <= 0):
            return "invalid_amount", None
        if value is None or value > Decimal("10000000"):
            return "amount_too_large", None
    if method not in PAYMENT_METHODS:
        return "invalid_method", None
    return None, (date, cat, value, desc[:255], method)


def _spark_rows(df):
    return {r["seq"]: r for r in df.collect()}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_validate_expenses_matches_model(spark, scale):
    got = _spark_rows(jobs.validate_expenses(spark, data_root(scale)))
    raw = pq.read_table(f"{data_root(scale)}/raw_expenses.parquet").to_pylist()
    assert len(got) == len({r["seq"] for r in raw})
    for row in raw:
        reason, typed = model_expense(row)
        g = got[row["seq"]]
        assert g["reject_reason"] == reason, (row, g)
        if typed:
            assert (g["expense_date"], g["category"], g["amount"], g["description"], g["payment_method"]) == typed


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_validate_expense_edits_matches_model(spark, scale):
    got = _spark_rows(jobs.validate_expense_edits(spark, data_root(scale)))
    raw = pq.read_table(f"{data_root(scale)}/expense_edits.parquet").to_pylist()
    for row in raw:
        reason, typed = model_expense(row, edit=True)
        g = got[row["seq"]]
        assert g["reject_reason"] == reason, (row, g)
        assert g["expense_id"] == row["expense_id"]
        if typed:
            assert (g["expense_date"], g["category"], g["amount"], g["description"], g["payment_method"]) == typed


def model_registration(row):
    user, mail = _s(row["username"]), _s(row["email"])
    if len(user) < 3:
        return "username_short"
    if len(user) > 30:
        return "username_long"
    if not re.fullmatch(r"[A-Za-z0-9_]+", user):
        return "username_chars"
    if "@" not in mail or "." not in mail.split("@")[-1]:
        return "invalid_email"
    return None


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_validate_registrations_matches_model(spark, scale):
    got = _spark_rows(jobs.validate_registrations(spark, data_root(scale)))
    for row in pq.read_table(f"{data_root(scale)}/registrations.parquet").to_pylist():
        g = got[row["seq"]]
        assert g["reject_reason"] == model_registration(row), (row, g)
        assert g["username"] == _s(row["username"]) and g["email"] == _s(row["email"])


def model_budget_set(row):
    text = _s(row["amount"])
    is_num, value = _amount(text)
    if row["amount"] is None or not is_num or (value is None and not text.startswith("-")) \
            or (value is not None and value > MONEY_MAX):
        return "invalid_amount", None
    if value is None or value <= 0:
        return "not_positive", None
    y, m = _s(row["year"]), _s(row["month"])
    if not (re.fullmatch(r"[0-9]{4}", y) and re.fullmatch(r"[0-9]{1,2}", m) and 1 <= int(m) <= 12):
        return "invalid_month", None
    return None, (f"{y}-{int(m):02d}", value)


def model_budget_adjust(row):
    if row["amount"] is None:
        return "not_positive", None
    text = _s(row["amount"])
    is_num, value = _amount(text)
    if not is_num or (value is None and not text.startswith("-")) or (value is not None and value > MONEY_MAX):
        return "invalid_amount", None
    if value is None or value <= 0:
        return "not_positive", None
    if _s(row["action"]) not in ("increase", "decrease", "add", "subtract"):
        return "invalid_action", None
    ym = _s(row["year_month"])
    if not re.fullmatch(r"[0-9]{4}-(0[1-9]|1[0-2])", ym):
        return "invalid_month", None
    return None, (ym, value)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_validate_budget_commands_matches_model(spark, scale):
    got = {(r["source"], r["seq"]): r for r in jobs.validate_budget_commands(spark, data_root(scale)).collect()}
    for source, table, model in (("set", "budget_commands", model_budget_set),
                                 ("adjust", "budget_adjustments", model_budget_adjust)):
        for row in pq.read_table(f"{data_root(scale)}/{table}.parquet").to_pylist():
            reason, typed = model(row)
            g = got[(source, row["seq"])]
            assert g["reject_reason"] == reason, (row, g)
            if typed:
                assert (g["year_month"], g["amount"]) == typed


def test_constraint_violations_on_made_up_rows(spark):
    from spendspark.operators.validation import check_constraints

    users = spark.createDataFrame([(1, "a", "a@x.org"), (1, "a", "b@x.org"), (None, "c", None)],
                                  "user_id long, username string, email string")
    exp = spark.createDataFrame(
        [(10, 1, _dt.date(2026, 1, 1), "Food", Decimal("1")), (10, 7, None, "Food", Decimal("2")),
         (11, 7, _dt.date(2026, 1, 1), None, Decimal("3"))],
        "expense_id long, user_id long, expense_date date, category string, amount decimal(18,2)")
    bud = spark.createDataFrame([(1, "2026-01", Decimal("5")), (1, "2026-01", Decimal("6")), (9, None, None)],
                                "user_id long, year_month string, amount decimal(18,2)")
    got = {tuple(r) for r in check_constraints(exp, users, bud).collect()}
    assert got == {
        ("users", "primary_key", "1", 2), ("expenses", "primary_key", "10", 2),
        ("budgets", "primary_key", "1|2026-01", 2), ("users", "unique_username", "a", 2),
        ("users", "not_null_user_id", None, 1), ("users", "not_null_email", None, 1),
        ("expenses", "not_null_expense_date", "10", 1), ("expenses", "not_null_category", "11", 1),
        ("budgets", "not_null_year_month", "9", 1), ("budgets", "not_null_amount", "9", 1),
        ("expenses", "foreign_key_user", "7", 2), ("budgets", "foreign_key_user", "9", 1),
    }
