"""Jobs that stream a stored table take many files in a few micro-batches."""

from __future__ import annotations

import os

import pytest

from spendspark.plans import jobs
from spendspark.sources.tables import read_table, table_path

from .conftest import data_root

STREAMED = {
    "live_dashboard": "raw_expenses",
    "stream_ingest_expenses": "raw_expenses",
    "login_sessions": "login_bursts",
    "stream_budget_alerts": "expenses",
    "stream_monthly_totals": "expenses",
}


@pytest.mark.parametrize("job", STREAMED)
def test_many_files_take_few_micro_batches(spark, job, tmp_path):
    root, src, work = data_root("sf0.001"), str(tmp_path / "src"), str(tmp_path / "work")
    for name in {STREAMED[job], "users", "expenses", "budgets"}:
        rows = read_table(spark, root, name)
        rows.repartition(7 if name == STREAMED[job] else 1).write.parquet(table_path(src, name))
    assert not getattr(jobs, job)(spark, src, work=work).isEmpty()
    batches = [name for name in os.listdir(f"{work}/checkpoint/commits") if name.isdigit()]
    assert 2 <= len(batches) <= 3
