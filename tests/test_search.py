"""A search of the index returns what a search of the whole ledger does, and reads few files for a rare word."""

import pytest
from pyspark.sql import functions as F

from spendspark.operators.search import index_changes, index_expenses, search_index
from spendspark.operators.transactions import search_expenses
from spendspark.plans import jobs
from spendspark.sources.sinks import read_ledger_version
from spendspark.sources.tables import load_ledger

from .conftest import data_root

TEXTS = ["food", "FOOD", " lunch with team ", "e", "0%", "%", "_", "", "é", "#89", "emi", "no such text", "\t", "personal care", "x\0"]


def found(df):
    return sorted(tuple(map(str, r)) for r in df.collect())


@pytest.fixture(scope="module")
def index(spark, tmp_path_factory):
    target = str(tmp_path_factory.mktemp("index"))
    index_expenses(load_ledger(spark, data_root("odd"))[0], target, part_rows=100)
    return target


@pytest.mark.parametrize("q", TEXTS)
def test_the_index_finds_what_a_scan_finds(spark, index, q):
    assert found(search_index(spark, index, q)) == found(search_expenses(load_ledger(spark, data_root("odd"))[0], q))


def test_a_rare_word_reads_few_files(spark, tmp_path):
    rare = F.when(F.col("expense_id") == F.lit(77), F.lit("Xylophone strings")).otherwise(F.col("description"))
    expenses = load_ledger(spark, data_root("sf0.01"))[0].withColumn("description", rare)
    index_expenses(expenses, str(tmp_path), part_rows=1000)
    every, few = (search_index(spark, str(tmp_path), q) for q in ("", "xylophone"))
    files = lambda df: df.select(F.input_file_name()).distinct().count()
    assert [r.expense_id for r in few.collect()] == [77]
    assert files(few) == 1 and files(every) > 20


def test_changes_bring_the_index_up_to_date(spark, tmp_path):
    root, target = data_root("odd"), f"{tmp_path}/search"
    jobs.indexed_search(spark, root, target=str(tmp_path))
    changes = jobs.ledger_changes(spark, root, target=f"{tmp_path}/next")
    index_changes(changes, target)
    new = read_ledger_version(spark, f"{tmp_path}/next/expenses")
    for q in ("", "food", "emi"):
        assert found(search_index(spark, target, q)) == found(search_expenses(new, q))


def test_an_empty_ledger_has_an_empty_index(spark, tmp_path):
    index_expenses(load_ledger(spark, data_root("odd"))[0].where("false"), str(tmp_path))
    assert search_index(spark, str(tmp_path), "food").count() == search_index(spark, str(tmp_path), "").count() == 0
