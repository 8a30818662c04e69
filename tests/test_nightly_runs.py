"""Successive runs end in the tables that one replay of all posts gives."""

from __future__ import annotations

import pytest

from spendspark.plans import jobs
from spendspark.session import new_work_dir
from spendspark.sources.tables import load_ledger

from .conftest import data_root, duck, rows_of_spark


def test_runs_end_where_one_replay_does_and_go_on_after_a_stop(spark, monkeypatch):
    root, once, cut = data_root("odd"), new_work_dir(spark, "once"), new_work_dir(spark, "cut")
    jobs.apply_command_log(spark, root, target=once)

    publish, calls = jobs.sinks.publish_ledger_version, []

    def stops_in_second_run(*args):
        calls.append(args)
        if len(calls) == 2:
            raise OSError("made up for the test")
        return publish(*args)

    monkeypatch.setattr(jobs.sinks, "publish_ledger_version", stops_in_second_run)
    with pytest.raises(OSError):
        jobs.nightly_ledger_runs(spark, root, runs=2, target=cut)
    report = jobs.nightly_ledger_runs(spark, root, runs=2, target=cut).orderBy("run").collect()
    assert len(calls) == 3  # the first run wasn't repeated

    for got, want in zip(load_ledger(spark, f"{cut}/run-2"), load_ledger(spark, once)):
        assert rows_of_spark(got) == rows_of_spark(want)
    feeds = " UNION ALL ".join(f"SELECT DISTINCT seq FROM {name}" for name in jobs.FEEDS)
    posts = duck("odd").sql(f"SELECT count(*) FROM ({feeds})").fetchall()[0][0]
    assert [(r["run"], r["posts"]) for r in report] == [(1, -(-posts // 2)), (2, posts // 2)]
    expenses, users, budgets = load_ledger(spark, once)
    assert [report[1][c] for c in ("user_rows", "expense_rows", "budget_rows")] == [
        users.count(), expenses.count(), budgets.count()]
    assert report[1]["expense_total"] == expenses.agg({"amount": "sum"}).first()[0]


def test_a_run_count_below_one_is_an_error(spark):
    with pytest.raises(ValueError):
        jobs.nightly_ledger_runs(spark, data_root("odd"), runs=0)
