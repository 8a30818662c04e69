"""Physical plans: filters reach the scan, columns are pruned, no Python, Cartesian or one-partition steps."""

from __future__ import annotations

import contextlib
import io

import pytest

from spendspark.plans import jobs

from .conftest import data_root

MONTH_JOBS = ["category_breakdown", "payment_breakdown", "active_days", "calendar_heatmap", "top_expenses",
              "peak_day", "month_over_month", "statement_summary", "daily_series"]
BATCH_JOBS = MONTH_JOBS + ["budget_history", "dashboard_summary", "month_summary", "category_totals", "facet_totals",
                           "validate_expenses", "validate_budget_commands", "resolve_logins", "check_constraints",
                           "query_transactions", "sort_expenses"]


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", MONTH_JOBS)
def test_month_filter_reaches_the_parquet_scan(spark, name):
    text = plan_text(getattr(jobs, name)(spark, data_root("sf0.001")))
    assert "GreaterThanOrEqual(expense_date" in text and "LessThanOrEqual(expense_date" in text, text


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_python_or_cartesian_steps(spark, name):
    text = plan_text(getattr(jobs, name)(spark, data_root("sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "SinglePartition"):
        assert bad not in text, (name, bad)


def test_scan_reads_only_needed_columns(spark):
    text = plan_text(jobs.category_breakdown(spark, data_root("sf0.001")))
    schemas = [line for line in text.splitlines() if "ReadSchema" in line]
    assert schemas and all("description" not in s and "created_at" not in s for s in schemas)


def test_month_jobs_prune_partitions_of_a_published_ledger(spark):
    import tempfile

    from spendspark.operators import aggregates
    from spendspark.sources import sinks
    from spendspark.sources.tables import load_ledger

    expenses, _, _ = load_ledger(spark, data_root("sf0.001"))
    target = tempfile.mkdtemp(prefix="published-")
    sinks.publish_ledger_version(expenses, target)
    published = sinks.read_ledger_version(spark, target)
    df = aggregates.category_breakdown(published, "2026-06")
    text = plan_text(df)
    assert "PartitionFilters: [isnotnull(year_month" in text and "2026-06" in text, text
    want = sorted(map(tuple, aggregates.category_breakdown(expenses, "2026-06").collect()))
    assert sorted(map(tuple, df.collect())) == want
