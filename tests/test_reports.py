"""Composite reports agree with their parts; sinks round-trip; display text on made-up rows."""

from __future__ import annotations

import datetime as _dt
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from spendspark.operators import display
from spendspark.plans import jobs
from spendspark.sources.tables import load_ledger

from .conftest import data_root, rows_of_spark

ROOT_SCALE = "sf0.01"


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_month_summary_columns_equal_their_jobs(spark, scale):
    root = data_root(scale)
    summary = jobs.month_summary(spark, root)
    parts = {
        "month_over_month": (["total", "prev_total", "change_pct", "direction"], None),
        "active_days": (["active_days", "days_in_month"], None),
        "calendar_daily_average": (["avg_daily"], None),
        "biggest_expense": (["amount", "category", "expense_date"], ["biggest_amount", "biggest_category",
                                                                     "biggest_date"]),
        "peak_day": (["day", "total"], ["peak_day", "peak_total"]),
        "biggest_category_increase": (["category", "delta", "is_increase"],
                                      ["increase_category", "increase_delta", "is_increase"]),
    }
    for name, (cols, renamed) in parts.items():
        part = getattr(jobs, name)(spark, root).select("user_id", *cols)
        want = rows_of_spark(part)
        got = rows_of_spark(summary, ["user_id", *(renamed or cols)])
        assert got == want, name


def test_dashboard_columns_equal_their_jobs(spark):
    root = data_root(ROOT_SCALE)
    dash = jobs.dashboard_summary(spark, root)
    assert rows_of_spark(dash, ["user_id", "total", "n"]) == rows_of_spark(jobs.lifetime_totals(spark, root))
    assert rows_of_spark(dash, ["user_id", "avg_daily"]) == rows_of_spark(jobs.burn_rate(spark, root))
    assert rows_of_spark(dash, ["user_id", "top_category"]) == rows_of_spark(jobs.top_category(spark, root))
    progress = jobs.budget_progress(spark, root).select("user_id", "budget", "pct")
    assert rows_of_spark(dash, ["user_id", "budget", "pct"]) == rows_of_spark(progress)
    alerts = jobs.budget_alerts(spark, root).select("user_id", "level")
    assert rows_of_spark(dash, ["user_id", "alert_level"]) == rows_of_spark(alerts)


def test_statements_round_trip_and_match_lines(spark):
    root = data_root(ROOT_SCALE)
    target = tempfile.mkdtemp(prefix="statements-")
    docs = jobs.export_statements(spark, root, target=target)
    assert docs.count() == jobs.user_profiles(spark, root).count()
    flat = docs.select("user_id", F.explode("lines").alias("l")).select("user_id", "l.rank", "l.expense_id")
    lines = jobs.statement_lines(spark, root).select("user_id", "rank", "expense_id")
    assert rows_of_spark(flat) == rows_of_spark(lines)
    headers = docs.select("user_id", "header.total", "header.n", "header.budget")
    summary = jobs.statement_summary(spark, root).select("user_id", "total", "n", "budget")
    assert rows_of_spark(headers) == rows_of_spark(summary)


def test_csv_export_writes_one_file_per_user_with_header(spark):
    root = data_root(ROOT_SCALE)
    parent = tempfile.mkdtemp(prefix="csv-")
    lines = jobs.export_transactions_csv(spark, root, target=parent)
    target = os.path.join(parent, "transactions")
    folders = [d for d in os.listdir(target) if d.startswith("user_id=")]
    assert len(folders) == lines.select("user_id").distinct().count()
    some = sorted(folders)[0]
    files = [f for f in os.listdir(os.path.join(target, some)) if f.endswith(".txt")]
    assert len(files) == 1
    with open(os.path.join(target, some, files[0]), encoding="utf-8") as fh:
        text = fh.read().splitlines()
    assert text[0] == "Date,Category,Description,Payment Method,Amount"
    uid = int(some.split("=")[1])
    want = [r["line"] for r in lines.where(F.col("user_id") == uid).orderBy("rank").collect()]
    assert text[1:] == want


def test_publish_replaces_whole_versions(spark):
    root = data_root(ROOT_SCALE)
    target = tempfile.mkdtemp(prefix="ledger-")
    first = jobs.publish_ledger_version(spark, root, target=target)
    assert first.count() == jobs.load_ledger_job(spark, root).count()
    from spendspark.sources import sinks
    fewer = first.where(F.col("year_month") != "2026-06")
    sinks.publish_ledger_version(fewer, target)
    again = sinks.read_ledger_version(spark, target)
    assert again.where(F.col("year_month") == "2026-06").count() == 0
    assert again.count() == fewer.count()


def test_display_styles_on_made_up_rows(spark):
    long_text = "x" * 70
    rows = spark.createDataFrame(
        [(1, 1, Decimal("1234.50"), long_text, None), (2, 1, Decimal("5.00"), "", ""),
         (3, 1, Decimal("10.00"), None, "UPI")],
        "expense_id long, user_id long, amount decimal(18,2), description string, payment_method string")
    lst = {r["expense_id"]: r for r in display.display_ledger(rows, "list").collect()}
    assert lst[1]["amount_text"] == "₹1234.50"
    assert lst[1]["description_text"] == "x" * 60 + "…"
    assert lst[1]["method_text"] == "—" and lst[2]["method_text"] == "—" and lst[3]["method_text"] == "UPI"
    assert lst[3]["description_text"] == ""
    stm = {r["expense_id"]: r for r in display.display_ledger(rows, "statement").collect()}
    assert stm[1]["amount_text"] == "₹1,234.50"
    assert stm[1]["description_text"] == "x" * 45
    assert stm[2]["description_text"] == "—"


def test_profiles_on_made_up_rows(spark):
    users = spark.createDataFrame(
        [(1, "kari_40", "kari@example.org", None, _dt.datetime(2026, 7, 9, 23, 30, tzinfo=_dt.timezone.utc),
          None, " Kari "),
         (2, "Kari_40", "k2@example.org", None, None, "", "")],
        "user_id long, username string, email string, recurring_budget decimal(18,2), registered_at timestamp, "
        "avatar string, display_name string")
    got = {r["user_id"]: r for r in display.user_profiles(users).collect()}
    assert (got[1]["shown_name"], got[1]["avatar"], got[1]["member_since"]) == (" Kari ", "avatar_1", "July 09, 2026")
    assert (got[2]["shown_name"], got[2]["member_since"]) == ("Kari_40", "Unknown")


def test_audit_trail_levels_and_messages(spark):
    root = data_root(ROOT_SCALE)
    events = jobs.audit_trail(spark, root, target=tempfile.mkdtemp(prefix="audit-"))
    kinds = {(r["source"], r["level"], r["event"]) for r in events.select("source", "level", "event").distinct().collect()}
    assert ("registrations", "INFO", "registered") in kinds
    assert ("raw_expenses", "INFO", "expense_added") in kinds
    assert ("login_attempts", "WARNING", "wrong_password") in kinds
    added = events.where("event = 'expense_added'").count()
    accepted = jobs.ingest_expenses(spark, root, target=tempfile.mkdtemp(prefix="ingest-")) \
        .where("outcome = 'accepted'").count()
    assert added == accepted
    sample = events.where("event = 'expense_added'").first()["message"]
    assert sample.startswith("Expense added: user=") and " amount=" in sample and " category=" in sample


def test_ingested_posts_join_the_ledger_once(spark, tmp_path):
    root, target = data_root(ROOT_SCALE), str(tmp_path)
    before = load_ledger(spark, root)[0].count()
    outcomes = jobs.ingest_expenses(spark, root, target).collect()
    accepted = {r.expense_id for r in outcomes if r.outcome == "accepted"}
    assert sorted(map(str, jobs.ingest_expenses(spark, root, target).collect())) == sorted(map(str, outcomes))
    ledger = load_ledger(spark, target)[0]
    assert accepted and ledger.count() == before + len(accepted)
    assert ledger.where(F.col("expense_id").isin(list(accepted))).count() == len(accepted)


def test_nightly_refresh_writes_the_report_tables(spark):
    root = data_root(ROOT_SCALE)
    manifest = {r["report"]: (r["path"], r["rows"]) for r in
                jobs.refresh_user_reports(spark, root, target=tempfile.mkdtemp(prefix="reports-")).collect()}
    assert set(manifest) == {"dashboard", "budget_history", "monthly_trend", "month_summary"}
    direct = {"dashboard": jobs.dashboard_summary(spark, root), "budget_history": jobs.budget_history(spark, root),
              "monthly_trend": jobs.monthly_trend(spark, root), "month_summary": jobs.month_summary(spark, root)}
    for name, df in direct.items():
        path, rows = manifest[name]
        written = spark.read.parquet(path)
        assert rows == written.count()
        assert rows_of_spark(written, df.columns) == rows_of_spark(df)
