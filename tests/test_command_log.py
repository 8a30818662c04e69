"""Replay of interleaved feeds: small made-up cases, and the odd tables against a sequential model."""

from __future__ import annotations

import datetime as _dt
from decimal import Decimal

from spendspark.operators.maintenance import set_recurring_budgets
from spendspark.operators.validation import validate_expenses
from spendspark.plans.command_log import apply_command_log, replay_budgets, replay_expenses

TS = _dt.datetime(2026, 6, 20, 12, 0, tzinfo=_dt.timezone.utc)
USERS = ("user_id long, username string, email string, recurring_budget decimal(18,2), registered_at timestamp, "
         "avatar string, display_name string")
EXPENSES = ("expense_id long, user_id long, expense_date date, category string, amount decimal(18,2), "
            "description string, payment_method string, created_at timestamp, year_month string")
RAW = ("seq long, user_id long, submitted_at timestamp, date string, category string, amount string, "
       "description string, payment_method string")
EDITS = ("seq long, user_id long, expense_id long, submitted_at timestamp, date string, category string, "
         "amount string, description string, payment_method string")


def _feeds(spark, raw=(), edits=(), deletes=(), sets=(), adjusts=()):
    return {
        "raw_expenses": spark.createDataFrame(list(raw), RAW),
        "expense_edits": spark.createDataFrame(list(edits), EDITS),
        "expense_deletes": spark.createDataFrame(list(deletes),
                                                 "seq long, user_id long, expense_id long, submitted_at timestamp"),
        "budget_commands": spark.createDataFrame(
            list(sets), "seq long, user_id long, submitted_at timestamp, year string, month string, amount string, "
                        "recurring boolean"),
        "budget_adjustments": spark.createDataFrame(
            list(adjusts), "seq long, user_id long, submitted_at timestamp, year_month string, action string, "
                           "amount string"),
        "registrations": spark.createDataFrame([], "seq long, submitted_at timestamp, username string, email string"),
        "profile_updates": spark.createDataFrame(
            [], "seq long, user_id long, submitted_at timestamp, username string, email string, avatar string, "
                "display_name string"),
    }


def _tables(spark):
    users = spark.createDataFrame([(1, "asha_k", "asha@example.org", None, TS, None, None)], USERS)
    expenses = spark.createDataFrame(
        [(100, 1, _dt.date(2026, 6, 1), "Food", Decimal("50.00"), "Lunch", "Cash", TS, "2026-06")], EXPENSES)
    budgets = spark.createDataFrame([(1, "2026-05", Decimal("900.00"))], "user_id long, year_month string, amount decimal(18,2)")
    return users, expenses, budgets


def test_edits_and_deletes_follow_arrival(spark):
    users, expenses, budgets = _tables(spark)
    new_id = 101  # the first above all ids in use
    feeds = _feeds(
        spark,
        raw=[(10, 1, TS, "2026-06-10", "Travel", "300", "Train", "UPI")],
        edits=[(5, 1, new_id, TS, "2026-06-10", "Food", "1", "", "Cash"),        # before the row exists
               (20, 1, new_id, TS, "2026-06-11", "Health", "310", "Clinic", "UPI"),
               (40, 1, 100, TS, "2026-06-01", "Food", "60", "", "Cash")],        # after its delete
        deletes=[(30, 1, 100, TS), (35, 1, 100, TS)])
    nxt = apply_command_log(users, expenses, budgets, feeds)
    ledger = {r["expense_id"]: r for r in nxt.expenses.collect()}
    assert set(ledger) == {new_id}
    assert (ledger[new_id]["category"], ledger[new_id]["amount"]) == ("Health", Decimal("310.00"))
    out = {(r["source"], r["seq"]): r["outcome"] for r in nxt.outcomes.collect()}
    assert out[("expense_edits", 5)] == "not_found"
    assert out[("expense_edits", 20)] == "updated"
    assert out[("expense_edits", 40)] == "not_found"
    assert out[("expense_deletes", 30)] == "deleted"
    assert out[("expense_deletes", 35)] == "not_found"


def test_budget_sets_reset_adjustments_and_recurring_applies_from_its_post(spark):
    users, expenses, budgets = _tables(spark)
    feeds = _feeds(
        spark,
        sets=[(2, 1, TS, "2026", "6", "500", False), (6, 1, TS, "2026", "07", "3000", True)],
        adjusts=[(1, 1, TS, "2026-06", "subtract", "100"), (3, 1, TS, "2026-06", "add", "50"),
                 (4, 1, TS, "2026-09", "add", "10"), (7, 1, TS, "2026-08", "add", "10"),
                 (8, 1, TS, "2026-05", "decrease", "1000")])
    nxt = apply_command_log(users, expenses, budgets, feeds)
    got = {r["year_month"]: r["amount"] for r in nxt.budgets.collect()}
    assert got == {"2026-05": Decimal("0.00"), "2026-06": Decimal("550.00"), "2026-07": Decimal("3000.00"),
                   "2026-08": Decimal("3010.00"), "2026-09": Decimal("2010.00")}
    assert [r["recurring_budget"] for r in nxt.users.collect()] == [Decimal("3000.00")]
    out = {(r["source"], r["seq"]): r["outcome"] for r in nxt.outcomes.collect()}
    assert out[("budget_adjustments", 1)] == "replaced_by_set"
    assert out[("budget_adjustments", 3)] == "applied"


def test_replayed_ledger_equals_sequential_model(spark):
    import pyarrow.parquet as pq

    from spendspark.plans.command_log import replay_expenses
    from spendspark.sources.tables import load_ledger, read_table

    from .conftest import data_root
    from .test_validation import model_expense

    root = data_root("odd")

    def table(name):
        return pq.read_table(f"{root}/{name}.parquet").to_pylist()

    ledger = {r["expense_id"]: dict(r) for r in table("expenses")}
    base = max(ledger)
    posts = {r["seq"]: ("add", r) for r in table("raw_expenses")}
    posts.update({r["seq"]: ("edit", r) for r in table("expense_edits")})
    posts.update({r["seq"]: ("delete", r) for r in table("expense_deletes")})
    want_out = {}
    for seq in sorted(posts):
        kind, post = posts[seq]
        if kind == "add":
            reason, typed = model_expense(post)
            want_out[("raw_expenses", seq)] = reason or "accepted"
            if typed:
                ledger[base + seq] = {"user_id": post["user_id"], "expense_date": typed[0], "category": typed[1],
                                      "amount": typed[2], "description": typed[3], "payment_method": typed[4]}
            continue
        row = ledger.get(post["expense_id"])
        owned = row is not None and row["user_id"] == post["user_id"]
        if kind == "delete":
            want_out[("expense_deletes", seq)] = "deleted" if owned else "not_found"
            if owned:
                del ledger[post["expense_id"]]
            continue
        if not owned:
            want_out[("expense_edits", seq)] = "not_found"
            continue
        reason, typed = model_expense(post, edit=True)
        want_out[("expense_edits", seq)] = reason or "updated"
        if typed:
            row.update(dict(zip(("expense_date", "category", "amount", "description", "payment_method"), typed)))
    expenses, _, _ = load_ledger(spark, root)
    got_ledger, got_out = replay_expenses(expenses, read_table(spark, root, "raw_expenses"),
                                          read_table(spark, root, "expense_edits"),
                                          read_table(spark, root, "expense_deletes"), base)
    got = {r["expense_id"]: r for r in got_ledger.collect()}
    assert set(got) == set(ledger)
    for k, row in ledger.items():
        assert (got[k]["category"], got[k]["amount"], got[k]["expense_date"]) == \
            (row["category"], row["amount"], row["expense_date"]), k
    assert {(r["source"], r["seq"]): r["outcome"] for r in got_out.collect()} == want_out


def test_replayed_budgets_equal_sequential_model(spark):
    import pyarrow.parquet as pq

    from spendspark.plans.command_log import replay_budgets
    from spendspark.sources.tables import load_ledger, read_table

    from .conftest import data_root
    from .test_validation import model_budget_adjust, model_budget_set

    root = data_root("odd")

    def table(name):
        return pq.read_table(f"{root}/{name}.parquet").to_pylist()

    budgets = {(r["user_id"], r["year_month"]): r["amount"] for r in table("budgets")}
    recurring = {r["user_id"]: r["recurring_budget"] for r in table("users")}
    posts = {r["seq"]: ("set", r) for r in table("budget_commands")}
    posts.update({r["seq"]: ("adjust", r) for r in table("budget_adjustments")})
    for seq in sorted(posts):
        kind, post = posts[seq]
        if kind == "set":
            reason, typed = model_budget_set(post)
            if reason:
                continue
            budgets[(post["user_id"], typed[0])] = typed[1]
            if post["recurring"] and post["user_id"] in recurring:
                recurring[post["user_id"]] = typed[1]
            continue
        reason, typed = model_budget_adjust(post)
        if reason:
            continue
        key = (post["user_id"], typed[0])
        if key not in budgets:
            rec = recurring.get(post["user_id"])
            budgets[key] = rec if rec is not None else Decimal("2000")
        if post["action"].strip() in ("increase", "add"):
            budgets[key] = budgets[key] + typed[1]
        else:
            budgets[key] = max(Decimal("0"), budgets[key] - typed[1])
    _, users, stored = load_ledger(spark, root)
    got, _ = replay_budgets(users, stored, read_table(spark, root, "budget_commands"),
                            read_table(spark, root, "budget_adjustments"))
    assert {(r["user_id"], r["year_month"]): r["amount"] for r in got.collect()} == budgets


def test_posts_are_judged_once_however_often_the_verdict_is_read(spark):
    feeds = _feeds(spark, raw=[(5, 1, TS, "2026-06-01", "Food", "10", "", "Cash")],
                   edits=[(6, 1, 1, TS, "2026-06-02", "Food", "20", "", "Cash")], deletes=[(7, 1, 5, TS)])
    expenses = spark.createDataFrame([(1, 1, _dt.date(2026, 6, 1), "Food", Decimal("5.00"), "", "Cash", TS, "2026-06")], EXPENSES)
    patterns = lambda df: df._jdf.queryExecution().optimizedPlan().toString().count("regexp_replace")
    judged = validate_expenses(feeds["raw_expenses"])
    assert patterns(judged.where("reject_reason IS NULL")) == patterns(judged) > 0
    ledger, outcomes = replay_expenses(expenses, feeds["raw_expenses"], feeds["expense_edits"], feeds["expense_deletes"], 0)
    assert patterns(ledger) == patterns(outcomes) == 0
    assert [(r["expense_id"], r["amount"]) for r in ledger.collect()] == [(1, Decimal("20.00"))]


def test_budget_posts_are_judged_once_too(spark):
    feeds = _feeds(spark, sets=[(5, 1, TS, "2026", "6", "100", True)], adjusts=[(6, 1, TS, "2026-06", "add", "5")])
    users = spark.createDataFrame([(1, "made_up", "m@example.org", None, TS, None, None)], USERS)
    recurring = set_recurring_budgets(users, feeds["budget_commands"]).table
    budgets, _ = replay_budgets(users, spark.createDataFrame([], "user_id long, year_month string, amount decimal(18,2)"),
                                feeds["budget_commands"], feeds["budget_adjustments"])
    for table in (recurring, budgets):
        assert "regexp_replace" not in table._jdf.queryExecution().optimizedPlan().toString()
    assert [r["recurring_budget"] for r in recurring.collect()] == [100]
    assert [r["amount"] for r in budgets.collect()] == [105]
