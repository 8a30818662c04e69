"""Differences between ledger versions lead from one to the other; repeats are gone after one run."""

from collections import Counter

from pyspark.sql import functions as F

from spendspark.operators.versions import double_submissions, ledger_changes
from spendspark.plans import jobs
from spendspark.sources.sinks import read_ledger_version
from spendspark.sources.tables import EXPENSE_COLUMNS, load_ledger

from .conftest import data_root


def rows(df, *kinds):
    return Counter(tuple(r[c] for c in EXPENSE_COLUMNS) for r in df.collect() if not kinds or r.change in kinds)


def test_changes_lead_from_the_old_version_to_the_new(spark, tmp_path):
    root = data_root("odd")
    changes = jobs.ledger_changes(spark, root, target=str(tmp_path)).persist()
    old, new = rows(load_ledger(spark, root)[0]), rows(read_ledger_version(spark, f"{tmp_path}/expenses"))
    assert rows(changes, "added", "after") == new - old and rows(changes, "removed", "before") == old - new
    kinds = {r.expense_id: set() for r in changes.collect()}
    for r in changes.collect():
        kinds[r.expense_id].add(r.change)
    assert {frozenset(k) for k in kinds.values()} == {frozenset(k) for k in ({"added"}, {"removed"}, {"before", "after"})}


def test_a_value_that_moves_to_the_next_column_is_a_change(spark):
    old = load_ledger(spark, data_root("sf0.001"))[0].where("expense_id % 50 = 0").withColumn("payment_method", F.lit(None).cast("string"))
    moved = old.withColumns({"payment_method": F.col("description"), "description": F.lit(None).cast("string")})
    assert ledger_changes(old, old).count() == 0
    assert ledger_changes(old, moved).count() == 2 * old.where("description is not null").count()


def test_a_ledger_without_repeats_stays_as_it_is(spark, tmp_path):
    repeats = jobs.remove_double_submissions(spark, data_root("odd"), target=str(tmp_path)).count()
    kept = read_ledger_version(spark, f"{tmp_path}/expenses")
    assert repeats > 0 and double_submissions(kept).count() == 0
    assert kept.count() + repeats == load_ledger(spark, data_root("odd"))[0].count()
