"""Maintenance jobs against a sequential model that handles posts one by one in seq order."""

from __future__ import annotations

import datetime as _dt
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from spendspark.operators import maintenance as mnt
from spendspark.plans import jobs
from spendspark.sources import sinks
from spendspark.sources.tables import load_ledger, read_table

from .conftest import data_root
from .test_validation import model_budget_adjust, model_budget_set, model_expense, model_registration

SCALES = ["sf0.01", "odd"]


def _table(scale, name):
    return pq.read_table(f"{data_root(scale)}/{name}.parquet").to_pylist()


@pytest.mark.parametrize("scale", SCALES)
def test_edits_equal_sequential_model(spark, scale):
    ledger = {r["expense_id"]: dict(r) for r in _table(scale, "expenses")}
    outcomes = {}
    for post in sorted(_table(scale, "expense_edits"), key=lambda r: r["seq"]):
        row = ledger.get(post["expense_id"])
        if row is None or row["user_id"] != post["user_id"]:
            outcomes[post["seq"]] = "not_found"
            continue
        reason, typed = model_expense(post, edit=True)
        outcomes[post["seq"]] = reason or "updated"
        if typed:
            row["expense_date"], row["category"], row["amount"], row["description"], row["payment_method"] = typed
            row["year_month"] = typed[0].strftime("%Y-%m")
    e, _, _ = load_ledger(spark, data_root(scale))
    result = mnt.apply_expense_edits(e, read_table(spark, data_root(scale), "expense_edits"))
    got = {r["expense_id"]: r.asDict() for r in result.table.collect()}
    assert len(got) == len(ledger)
    for k, row in ledger.items():
        g = got[k]
        for c in ("user_id", "expense_date", "category", "amount", "description", "payment_method", "year_month"):
            assert g[c] == row[c], (k, c, g[c], row[c])
    assert {r["seq"]: r["outcome"] for r in result.outcomes.collect()} == outcomes


@pytest.mark.parametrize("scale", SCALES)
def test_deletes_equal_sequential_model(spark, scale):
    ledger = {r["expense_id"]: r for r in _table(scale, "expenses")}
    outcomes = {}
    for post in sorted(_table(scale, "expense_deletes"), key=lambda r: r["seq"]):
        row = ledger.get(post["expense_id"])
        if row is not None and row["user_id"] == post["user_id"]:
            del ledger[post["expense_id"]]
            outcomes[post["seq"]] = "deleted"
        else:
            outcomes[post["seq"]] = "not_found"
    e, _, _ = load_ledger(spark, data_root(scale))
    result = mnt.apply_expense_deletes(e, read_table(spark, data_root(scale), "expense_deletes"))
    assert sorted(r["expense_id"] for r in result.table.collect()) == sorted(ledger)
    assert {r["seq"]: r["outcome"] for r in result.outcomes.collect()} == outcomes


def _budget_model(scale):
    budgets = {(r["user_id"], r["year_month"]): r["amount"] for r in _table(scale, "budgets")}
    users = {r["user_id"]: r for r in _table(scale, "users")}
    return budgets, users


@pytest.mark.parametrize("scale", SCALES)
def test_upsert_and_recurring_equal_sequential_model(spark, scale):
    budgets, users = _budget_model(scale)
    recurring = {u: r["recurring_budget"] for u, r in users.items()}
    for post in sorted(_table(scale, "budget_commands"), key=lambda r: r["seq"]):
        reason, typed = model_budget_set(post)
        if reason:
            continue
        budgets[(post["user_id"], typed[0])] = typed[1]
        if post["recurring"] and post["user_id"] in recurring:
            recurring[post["user_id"]] = typed[1]
    got = {(r["user_id"], r["year_month"]): r["amount"] for r in jobs.upsert_budgets(spark, data_root(scale)).collect()}
    assert got == budgets
    got_r = {r["user_id"]: r["recurring_budget"] for r in jobs.set_recurring_budgets(spark, data_root(scale)).collect()}
    assert got_r == recurring


@pytest.mark.parametrize("scale", SCALES)
def test_adjustments_equal_sequential_model(spark, scale):
    budgets, users = _budget_model(scale)
    before = dict(budgets)
    for post in sorted(_table(scale, "budget_adjustments"), key=lambda r: r["seq"]):
        reason, typed = model_budget_adjust(post)
        if reason:
            continue
        key = (post["user_id"], typed[0])
        if key not in budgets:
            user = users.get(post["user_id"])
            rec = user["recurring_budget"] if user else None
            budgets[key] = before.get(key, rec if rec is not None else Decimal("2000"))
        if post["action"].strip() in ("increase", "add"):
            budgets[key] = budgets[key] + typed[1]
        else:
            budgets[key] = max(Decimal("0"), budgets[key] - typed[1])
    got = {(r["user_id"], r["year_month"]): r["amount"] for r in jobs.adjust_budgets(spark, data_root(scale)).collect()}
    assert got == budgets


def test_adjustment_floor_is_applied_at_every_step(spark):
    users = spark.createDataFrame([(1, None)], "user_id long, recurring_budget decimal(18,2)")
    budgets = spark.createDataFrame([], "user_id long, year_month string, amount decimal(18,2)")
    adj = spark.createDataFrame(
        [(1, 1, "2026-06", "subtract", "2500"), (2, 1, "2026-06", "add", "100")],
        "seq long, user_id long, year_month string, action string, amount string")
    out = mnt.adjust_budgets(users, budgets, adj).table.collect()
    assert [(r["year_month"], r["amount"]) for r in out] == [("2026-06", Decimal("100.00"))]


def _register_model(users, posts):
    names = {u["username"] for u in users}
    mails = {u["email"] for u in users}
    out = {}
    for post in sorted(posts, key=lambda r: r["seq"]):
        reason = model_registration(post)
        user, mail = (post["username"] or "").strip(), (post["email"] or "").strip()
        if reason is None:
            if user in names:
                reason = "username_taken"
            elif mail in mails:
                reason = "email_taken"
            else:
                reason = "registered"
                names.add(user)
                mails.add(mail)
        out[post["seq"]] = reason
    return out


@pytest.mark.parametrize("scale", SCALES)
def test_registrations_equal_sequential_model(spark, scale):
    want = _register_model(_table(scale, "users"), _table(scale, "registrations"))
    got = {r["seq"]: r["outcome"] for r in jobs.register_users(spark, data_root(scale)).collect()}
    assert got == want


def test_registration_chain_lets_later_post_through(spark):
    users = spark.createDataFrame(
        [(1, "zed_1", "zed@example.org", None, None, "avatar_1", None)],
        "user_id long, username string, email string, recurring_budget decimal(18,2), registered_at timestamp, "
        "avatar string, display_name string")
    ts = _dt.datetime(2026, 6, 1, tzinfo=_dt.timezone.utc)
    posts = spark.createDataFrame(
        [(1, ts, "u1_name", "e1@example.org"), (2, ts, "u1_name", "e2@example.org"),
         (3, ts, "u2_name", "e2@example.org"), (4, ts, " zed_1 ", "new@example.org"),
         (5, ts, "u3_name", "zed@example.org")],
        "seq long, submitted_at timestamp, username string, email string")
    result = mnt.register_users(users, posts)
    got = {r["seq"]: (r["outcome"], r["user_id"]) for r in result.outcomes.collect()}
    assert got == {1: ("registered", 2), 2: ("username_taken", None), 3: ("registered", 4),
                   4: ("username_taken", None), 5: ("email_taken", None)}
    assert result.table.count() == 3


@pytest.mark.parametrize("scale", SCALES)
def test_profile_updates_follow_rules(spark, scale):
    users = {r["user_id"]: dict(r) for r in _table(scale, "users")}
    latest = {}
    for post in _table(scale, "profile_updates"):
        if post["user_id"] in users and (post["user_id"] not in latest or post["seq"] > latest[post["user_id"]]["seq"]):
            latest[post["user_id"]] = post
    names = {u["username"]: uid for uid, u in users.items()}
    mails = {u["email"]: uid for uid, u in users.items()}
    expected = {uid: dict(u) for uid, u in users.items()}
    for uid, post in latest.items():
        cur = users[uid]

        def taken(field, holders):
            v = post[field]
            if v is None or v == cur[field]:
                return False
            if holders.get(v, uid) != uid:
                return True
            return any(o[field] == v and o["seq"] < post["seq"] for ou, o in latest.items() if ou != uid)

        if taken("username", names) or taken("email", mails):
            continue
        row = expected[uid]
        row["username"] = post["username"] if post["username"] is not None else cur["username"]
        row["email"] = post["email"] if post["email"] is not None else cur["email"]
        row["avatar"] = post["avatar"] if post["avatar"] is not None else cur["avatar"]
        dn = (post["display_name"] or "").strip()
        row["display_name"] = dn or None
    got = {r["user_id"]: r.asDict() for r in jobs.apply_profile_updates(spark, data_root(scale)).collect()}
    for uid, row in expected.items():
        for c in ("username", "email", "avatar", "display_name"):
            assert got[uid][c] == row[c], (uid, c, got[uid][c], row[c])


@pytest.mark.parametrize("scale", SCALES)
def test_ingest_appends_accepted_posts(spark, scale):
    raw = {r["seq"]: r for r in _table(scale, "raw_expenses")}
    e, _, _ = load_ledger(spark, data_root(scale))
    first_seq = min(r["seq"] for r in _table(scale, "raw_expenses"))
    base = max(0, max(r["expense_id"] for r in _table(scale, "expenses")) + 1 - first_seq)
    result = mnt.ingest_expenses(e, read_table(spark, data_root(scale), "raw_expenses"))
    out = {r["seq"]: r for r in result.outcomes.collect()}
    assert set(out) == set(raw)
    for seq, row in raw.items():
        reason, _ = model_expense(row)
        assert out[seq]["outcome"] == (reason or "accepted")
        assert out[seq]["expense_id"] == (None if reason else base + seq)
    n_acc = sum(1 for r in out.values() if r["outcome"] == "accepted")
    assert result.table.count() == e.count() + n_acc
    assert result.rejects.count() == len(raw) - n_acc


def test_cascade_counts(spark):
    e, u, b = load_ledger(spark, data_root("sf0.01"))
    ids = [r["user_id"] for r in u.limit(3).collect()]
    report = {r["table_name"]: (r["rows_removed"], r["rows_kept"])
              for r in mnt.delete_users_cascade(e, u, b, ids).report.collect()}
    assert report["users"] == (3, u.count() - 3)
    n_e = e.where(e.user_id.isin(ids)).count()
    assert report["expenses"] == (n_e, e.count() - n_e)


def test_cascade_removes_every_tenth_user_by_default(spark, tmp_path):
    root = data_root("sf0.01")
    tables = dict(zip(("expenses", "users", "budgets"), load_ledger(spark, root)))
    report = {r["table_name"]: (r["rows_removed"], r["rows_kept"])
              for r in jobs.delete_users_cascade(spark, root, target=str(tmp_path)).collect()}
    for name, old in tables.items():
        read = sinks.read_ledger_version(spark, f"{tmp_path}/{name}") if name == "expenses" else \
            sinks.read_table_version(spark, f"{tmp_path}/{name}", name)
        kept = old.where("user_id % 10 <> 0")
        assert report[name] == (old.count() - kept.count(), kept.count()) and report[name][0] > 0
        assert read.columns == old.columns and read.exceptAll(kept).isEmpty() and kept.exceptAll(read).isEmpty()


def test_cascade_of_an_empty_list_removes_nobody(spark):
    report = mnt.delete_users_cascade(*load_ledger(spark, data_root("sf0.01")), []).report
    assert {r["rows_removed"] for r in report.collect()} == {0}
