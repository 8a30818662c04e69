"""Active days counted from bitmaps equal those counted from the expenses, for any period and any batches."""

import datetime as dt

import pytest

from spendspark.operators.activity import active_days_between, day_bitmaps
from spendspark.sources.tables import load_ledger

from .conftest import data_root

PERIODS = [("2026-06-01", "2026-06-30"), ("2026-06-09", "2026-06-09"), ("2026-06-05", "2026-06-20"), ("2025-12-31", "2026-01-01"),
           ("2024-02-29", "2026-03-30"), ("1999-01-01", "2030-12-31"), ("2026-06-20", "2026-06-05"), ("2026-06-01", "2026-05-31")]


@pytest.fixture(scope="module")
def tables(spark):
    expenses, users, _ = load_ledger(spark, data_root("odd"))
    # The days of two overlapping batches are stored one below the other.
    batches = day_bitmaps(expenses.where("expense_id % 3 > 0")).unionAll(day_bitmaps(expenses.where("expense_id % 3 < 2"))).persist()
    return batches, users, expenses.select("user_id", "expense_date").distinct().collect()


@pytest.mark.parametrize("start, end", PERIODS)
def test_bitmaps_count_the_days_of_any_period(tables, start, end):
    bitmaps, users, days = tables
    first, last = dt.date.fromisoformat(start), dt.date.fromisoformat(end)
    want = dict.fromkeys((r.user_id for r in users.collect()), 0)
    for r in days:
        if r.user_id in want:
            want[r.user_id] += first <= r.expense_date <= last
    got = active_days_between(bitmaps, users, start, end).collect()
    assert {r.user_id: r.active_days for r in got} == want
    assert {r.days_in_period for r in got} == {max(0, (last - first).days + 1)}
