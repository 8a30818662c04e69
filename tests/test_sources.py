"""Typed loading: declared schemas are enforced and month keys are recomputed."""

from __future__ import annotations

import datetime as _dt
import re
import tempfile
from decimal import Decimal

import pytest

from spendspark.sources.tables import SchemaMismatch, load_ledger, read_table, table_path

from .conftest import data_root


def _write_ledger(spark, root, expenses):
    users = read_table(spark, data_root("sf0.001"), "users")
    budgets = read_table(spark, data_root("sf0.001"), "budgets")
    users.write.parquet(table_path(root, "users"))
    budgets.write.parquet(table_path(root, "budgets"))
    expenses.write.parquet(table_path(root, "expenses"))


def test_wrong_column_type_fails_the_read(spark):
    root = tempfile.mkdtemp(prefix="ledger-")
    # Amount stored as a double instead of decimal(18,2).
    bad = spark.createDataFrame(
        [(1, 1, _dt.date(2026, 6, 1), "Food", 10.5, "x", "Cash", None, "2026-06")],
        "expense_id long, user_id long, expense_date date, category string, amount double, description string, "
        "payment_method string, created_at timestamp, year_month string")
    _write_ledger(spark, root, bad)
    with pytest.raises(SchemaMismatch, match="amount"):
        load_ledger(spark, root)


def test_month_key_is_recomputed_and_rows_are_kept(spark):
    root = tempfile.mkdtemp(prefix="ledger-")
    rows = spark.createDataFrame(
        [(1, 1, _dt.date(2026, 6, 1), "Food", Decimal("10.50"), None, None, None, "2026-05"),
         (2, 1, _dt.date(2026, 6, 1), "Food", Decimal("10.50"), None, None, None, "2026-06"),
         (3, 999, _dt.date(2021, 1, 31), "Other", Decimal("1.00"), "  padded ", "", None, None)],
        "expense_id long, user_id long, expense_date date, category string, amount decimal(18,2), "
        "description string, payment_method string, created_at timestamp, year_month string")
    _write_ledger(spark, root, rows)
    expenses, _, _ = load_ledger(spark, root)
    got = {r["expense_id"]: (r["year_month"], r["description"], r["payment_method"]) for r in expenses.collect()}
    assert got == {1: ("2026-06", None, None), 2: ("2026-06", None, None), 3: ("2021-01", "  padded ", "")}


@pytest.mark.parametrize("other", ["cast(id as int) user_id, '2026-06' year_month, cast(1 as decimal(18,2)) amount",
                                   "id user_id, '2026-06' year_month, cast(1 as decimal(9,2)) amount", "id user_id, '2026-06' year_month"])
@pytest.mark.parametrize("first", [True, False])
def test_every_file_of_a_table_is_checked(spark, tmp_path, other, first):
    path = table_path(f"{tmp_path}/a b", "budgets")
    good = "id user_id, '2026-06' year_month, cast(1 as decimal(18,2)) amount"
    spark.range(3).selectExpr(*good.split(", ")).coalesce(1).write.parquet(path)
    assert read_table(spark, f"{tmp_path}/a b", "budgets").count() == 3
    for columns in (other, good) if first else (good, other):
        spark.range(3).selectExpr(*re.split(", (?!2)", columns)).coalesce(1).write.mode("append").parquet(path)
    with pytest.raises(SchemaMismatch):
        read_table(spark, f"{tmp_path}/a b", "budgets")


def test_each_user_gets_one_csv_file_with_the_header_first(spark, tmp_path):
    from spendspark.sources import sinks

    lines = spark.createDataFrame([(7, 2, "b"), (7, 1, "a\nmore"), (8, 1, "c"), (7, 3, "d")], "user_id long, rank int, line string")
    sinks.write_csv_per_user(lines, f"{tmp_path}/csv", "Head")
    files = {f.parent.name: f.read_text() for f in (tmp_path / "csv").glob("user_id=*/*.txt")}
    assert files == {"user_id=7": "Head\na\nmore\nb\nd\n", "user_id=8": "Head\nc\n"}
    assert len(list((tmp_path / "csv").glob("user_id=*/*.txt"))) == 2
