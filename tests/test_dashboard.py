"""Dashboards kept by adding changes equal those computed from the whole ledger."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from spendspark.operators.maintenance import id_offset
from spendspark.plans import jobs
from spendspark.plans.command_log import cut_into_runs, replay_expenses
from spendspark.plans.dashboard import Dashboard, changed_figures, leads
from spendspark.plans.reports import dashboard_summary
from spendspark.sources.tables import SCHEMAS, load_ledger, read_table

from .conftest import data_root


def by_user(df):
    return {r.user_id: tuple(r) for r in df.collect()}


@pytest.mark.parametrize("scale, runs", [("odd", 2), ("sf0.001", 3)])
def test_changed_rows_lead_from_run_to_run(spark, scale, runs, tmp_path):
    root = data_root(scale)
    changes = jobs.dashboard_changes(spark, root, runs=runs, target=str(tmp_path))
    expenses, users, budgets = load_ledger(spark, root)
    feeds = {name: read_table(spark, root, name) for name in jobs.EXPENSE_FEEDS}
    base, last = id_offset(expenses, "expense_id", feeds["raw_expenses"]), -1
    now = by_user(dashboard_summary(expenses, users, budgets, "2026-06-30"))
    for run in range(1, runs + 1):
        last = cut_into_runs(feeds, runs)[run].last
        ledger, _ = replay_expenses(expenses, *(f.where(F.col("seq") <= last) for f in feeds.values()), base)
        after = by_user(dashboard_summary(ledger, users, budgets, "2026-06-30"))
        found = by_user(changes.where(F.col("run") == run).drop("run"))
        assert found and found == {user: row for user, row in after.items() if row != now[user]}
        now = after


def test_ties_repeated_batches_and_users_without_a_row(spark, tmp_path):
    day = dt.date(2026, 6, 3)
    row = lambda i, user, category, amount: (i, user, day, category, Decimal(amount), None, None, None, "2026-06")
    frame = lambda *rows: spark.createDataFrame(rows, SCHEMAS["expenses"])
    users = spark.createDataFrame([(1, "a", "a@example.org", None, None, None, None), (2, "b", "b@example.org", None, None, None, None)],
                                  SCHEMAS["users"])
    budgets = spark.createDataFrame([], SCHEMAS["budgets"])
    old = frame(row(1, 1, "Food", 5), row(2, 1, "Home", 5), row(3, 9, "Food", 1))
    board = Dashboard(spark, str(tmp_path), users, budgets, "2026-06-30")
    board.start(old, 0)
    assert {r.user_id: r.top_category for r in board.rows().collect()} == {1: "Food", 2: "None"}
    new = frame(row(2, 1, "Home", 5), row(4, 1, "Food", 5), row(3, 9, "Food", 2))  # the same sums, but Home has the smallest id now
    for _ in range(2):  # the second time replaces the first
        board.add(changed_figures(new, old), 1, lambda: new)
    assert [(r.user_id, r.total, r.n, r.top_category) for r in board.changes().where("batch_id = 1").collect()] == [(1, 10, 2, "Home")]


def test_days_are_summed_up_before_their_figures_are_used(spark):
    days = [(1, "Food", dt.date(2026, month, day), Decimal(day), 1) for month in (4, 5, 6) for day in range(1, 11)]
    gone = [(1, "Food", dt.date(2026, 6, 10), Decimal(-10), -1)]
    figures = spark.createDataFrame(days + gone, "user_id long, category string, expense_date date, total decimal(28,2), n long")
    rows = leads(figures, spark.createDataFrame([], SCHEMAS["expenses"]), "2026-06-30").collect()
    assert sorted((r["_sub"], r["_t"], r["_n"]) for r in rows) == [(dt.date(2026, 5, 10), 110, 20), (dt.date(2026, 6, 9), 45, 9)]
