"""A hand-worked ledger with known answers for the read jobs.

The rows are made up for the test. As of 2026-07-20, month 2026-07; users 1, 2
and 3 have no recurring budget and user 3 has no expenses.
"""

from __future__ import annotations

import datetime as _dt
from decimal import Decimal

import pytest

from spendspark.operators import aggregates as agg
from spendspark.operators import budgets as bud
from spendspark.operators import transactions as tx
from spendspark.operators import trends

AS_OF = _dt.date(2026, 7, 20)
M = "2026-07"
D = Decimal

ROWS = [
    (1, 1, "2026-05-31", "Travel", "400.00", "Train", "Credit Card"),
    (2, 1, "2026-06-10", "Food", "300.00", "Groceries", "Cash"),
    (3, 1, "2026-06-15", "Health", "300.00", "", "UPI"),
    (4, 1, "2026-07-01", "Food", "100.00", 'Lunch, "set menu"', "UPI"),
    (5, 1, "2026-07-01", "Transport", "200.00", "Taxi", None),
    (6, 1, "2026-07-09", "Shopping", "300.00", "Shoes", "Cash"),
    (7, 1, "2026-07-15", "Food", "200.00", "Dinner", "Other"),
    (8, 1, "2026-07-20", "Transport", "100.00", "Bus 50%", "Cash"),
    (9, 2, "2026-06-02", "Food", "50.00", "Snack", "Cash"),
]


@pytest.fixture(scope="module")
def ledger(spark):
    expenses = spark.createDataFrame(
        [(i, u, _dt.date.fromisoformat(d), c, D(a), desc, m, None, d[:7]) for i, u, d, c, a, desc, m in ROWS],
        "expense_id long, user_id long, expense_date date, category string, amount decimal(18,2), "
        "description string, payment_method string, created_at timestamp, year_month string")
    users = spark.createDataFrame(
        [(u, f"user{u}", f"user{u}@example.org", None, None, None, None) for u in (1, 2, 3)],
        "user_id long, username string, email string, recurring_budget decimal(18,2), registered_at timestamp, "
        "avatar string, display_name string")
    budgets = spark.createDataFrame([(1, "2026-07", D("1000")), (2, "2026-06", D("0"))],
                                    "user_id long, year_month string, amount decimal(18,2)")
    return expenses, users, budgets


def by_user(df, *cols):
    return {r["user_id"]: tuple(r[c] for c in cols) for r in df.collect()}


def test_lifetime_figures(ledger):
    e, u, _ = ledger
    assert by_user(agg.lifetime_totals(e, u), "total", "n") == {1: (D("1900.00"), 8), 2: (D("50.00"), 1), 3: (0, 0)}
    assert by_user(agg.top_category(e, u), "category") == {1: ("Food",), 2: ("Food",), 3: ("None",)}
    assert by_user(agg.top_payment_method(e, u), "payment_method") == {1: ("Cash",), 2: ("Cash",), 3: ("None",)}


def test_month_breakdowns_break_ties_by_largest_expense(ledger):
    e, _, _ = ledger
    cats = sorted((r["rank"], r["category"], r["total"], r["share_pct"])
                  for r in agg.category_breakdown(e, M).where("user_id = 1").collect())
    assert cats == [(1, "Shopping", D("300.00"), 33.3), (2, "Transport", D("300.00"), 33.3),
                    (3, "Food", D("300.00"), 33.3)]
    pays = sorted((r["rank"], r["payment_method"], r["total"])
                  for r in agg.payment_breakdown(e, M).where("user_id = 1").collect())
    assert pays == [(1, "Cash", D("400.00")), (2, "Other", D("400.00")), (3, "UPI", D("100.00"))]


def test_averages(ledger):
    e, u, _ = ledger
    assert by_user(agg.active_days(e, u, M), "active_days", "days_in_month")[1] == (4, 31)
    assert by_user(agg.burn_rate(e, u, AS_OF), "avg_daily")[1] == (900 / 20,)
    assert by_user(agg.calendar_daily_average(e, u, M), "avg_daily")[1] == (900 / 31,)
    assert by_user(agg.lifetime_daily_average(e, u, AS_OF), "avg_daily") == {1: (1900 / 51,), 2: (50 / 49,), 3: (0.0,)}


def test_budget_scales_at_exactly_ninety_percent(ledger):
    e, u, b = ledger
    hist = {(r["user_id"], r["year_month"]): (r["status"], r["remaining"])
            for r in bud.budget_history(e, u, b, AS_OF).collect()}
    assert hist[(1, "2026-07")] == ("On Track", D("100.00"))
    assert hist[(2, "2026-06")] == ("Over Budget", D("-50.00"))
    assert len(hist) == 18
    assert by_user(bud.budget_progress(e, u, b, AS_OF), "band")[1] == ("warning",)
    assert by_user(bud.budget_alerts(e, u, b, AS_OF), "level")[1] == ("warning",)


def test_month_over_month_and_deltas(ledger):
    e, u, _ = ledger
    mom = by_user(trends.month_over_month(e, u, M), "change_pct", "direction")
    assert mom == {1: (50.0, "up"), 2: (-100.0, "down"), 3: (0.0, "flat")}
    deltas = {r["category"]: r["delta"] for r in trends.category_deltas(e, M).where("user_id = 1").collect()}
    assert deltas == {"Shopping": D("300.00"), "Transport": D("300.00"), "Food": D("0.00")}
    inc = by_user(trends.biggest_category_increase(e, u, M), "category", "delta", "is_increase")
    assert inc[1] == ("Shopping", D("300.00"), True)
    assert inc[3] == (None, D("0.00"), False)


def test_peak_day_and_heatmap(ledger):
    e, u, _ = ledger
    assert by_user(trends.peak_day(e, u, M), "day", "total")[1] == (_dt.date(2026, 7, 9), D("300.00"))
    cells = trends.calendar_heatmap(e, u, M).where("user_id = 1").orderBy("week", "weekday").collect()
    assert len(cells) == 35
    assert [c["day"] for c in cells[:2] + cells[-2:]] == [None] * 4
    intensity = {c["day"].day: c["intensity"] for c in cells if c["day"] and c["total"] > 0}
    assert intensity == {1: 1.0, 9: 1.0, 15: 0.67, 20: 0.33}


def test_top_and_recent_rows(ledger):
    e, _, _ = ledger
    top = [r["expense_id"] for r in tx.top_expenses(e, M).where("user_id = 1").orderBy("rank").collect()]
    assert top == [6, 5, 7, 4, 8]
    recent = [r["expense_id"] for r in tx.recent_transactions(e).where("user_id = 1").orderBy("rank").collect()]
    assert recent == [8, 7, 6, 4, 5]
    oldest = [r["expense_id"] for r in tx.recent_transactions(e, oldest=True).where("user_id = 1")
              .orderBy("rank").collect()]
    assert oldest == [1, 2, 3, 5, 4]


def test_search_is_literal_and_case_blind(ledger):
    e, _, _ = ledger
    assert sorted(r["expense_id"] for r in tx.search_expenses(e, "%").collect()) == [8]
    assert sorted(r["expense_id"] for r in tx.search_expenses(e, "FOOD").collect()) == [2, 4, 7, 9]


def test_available_months_put_missing_month_first(ledger):
    e, u, _ = ledger
    got = [(r["year_month"], r["label"]) for r in
           trends.available_months(e, u, "2026-01").where("user_id = 2").orderBy("rank").collect()]
    assert got == [("2026-01", "January 2026"), ("2026-06", "June 2026")]


def test_statement_for_an_empty_month_lists_fallback_rows(ledger):
    e, u, b = ledger
    head = by_user(trends.statement_summary(e, u, b, M), "total", "n", "remaining", "period")
    assert head[2] == (D("0.00"), 0, D("2000.00"), "July 2026")
    lines = trends.statement_lines(e, M).where("user_id = 2").collect()
    assert [(r["scope"], r["listed_total"]) for r in lines] == [("All Time (latest 50)", D("50.00"))]


def test_pages_clamp_to_the_last_page(ledger):
    e, _, _ = ledger
    page = tx.paginate(e, page=9).where("user_id = 1").collect()
    assert sorted(r["rank"] for r in page) == list(range(1, 9))
    assert {r["page"] for r in page} == {1}


def test_facets_and_ranges(ledger):
    e, _, _ = ledger
    assert sorted(r["expense_id"] for r in tx.filter_facets(e, method="N/A").collect()) == [5]
    assert sorted(r["expense_id"] for r in tx.filter_facets(e, category="Food", month="2026-07").collect()) == [4, 7]
    assert tx.filter_facets(e, month="2026-7").count() == 0
    assert sorted(r["expense_id"] for r in tx.filter_amount_range(e, lo=0, hi="100").collect()) == [4, 8, 9]
    assert tx.filter_date_range(e, start="2026-07-10", end="2026-07-01").count() == 0
    summary = {r["user_id"]: (r["n"], r["total"], r["pages"]) for r in
               tx.filtered_summary(e, e.select("user_id").distinct(), tx.Filters(q="food")).collect()}
    assert summary[1] == (3, D("600.00"), 1)


def test_month_text_is_read_leniently_with_a_fallback(ledger):
    e, _, _ = ledger
    assert sorted(r["expense_id"] for r in tx.month_expenses(e, "2026-7", AS_OF).collect()) == [4, 5, 6, 7, 8]
    assert sorted(r["expense_id"] for r in tx.month_expenses(e, "2026-06", AS_OF).collect()) == [2, 3, 9]
    assert sorted(r["expense_id"] for r in tx.month_expenses(e, "June", AS_OF).collect()) == [4, 5, 6, 7, 8]
    assert sorted(r["expense_id"] for r in tx.month_expenses(e, None, _dt.date(2026, 5, 2)).collect()) == [1]
