"""What one run publishes is what the next one reads, and small corner cases of the rules. All rows are made up."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from spendspark.functions.dates import month_bounds
from spendspark.functions.money import parse_amount
from spendspark.operators import maintenance as mnt
from spendspark.operators import transactions as tx
from spendspark.operators.trends import available_months
from spendspark.sources import sinks
from spendspark.sources.tables import SCHEMAS, load_ledger
from spendspark.streaming.sources import read_batches, write_batch

NOON = dt.datetime(2026, 6, 3, 12, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def ledger(spark):
    rows = [(i, 1 + i % 2, dt.date(2026, 4 + i % 3, 5), "Food", Decimal(10 + i), "Stra\xdfe", "Cash", NOON, "x") for i in range(12)]
    return spark.createDataFrame(rows, SCHEMAS["expenses"])


@pytest.fixture(scope="module")
def users(spark):
    return spark.createDataFrame([(1, "kari_40", "k@example.org", None, NOON, None, None)], SCHEMAS["users"])


def test_next_run_reads_the_published_version_and_skips_months(spark, ledger, users, tmp_path):
    root = str(tmp_path)
    for name, table in (("expenses", ledger), ("users", users), ("budgets", spark.createDataFrame([], SCHEMAS["budgets"]))):
        table.write.parquet(f"{root}/{name}.parquet")
    assert load_ledger(spark, root)[0].count() == 12
    edit = spark.createDataFrame([(1, 1, 0, NOON, "2026-06-01", "Food", "99", "new", "Cash")], SCHEMAS["expense_edits"])
    sinks.publish_ledger_version(mnt.apply_expense_edits(load_ledger(spark, root)[0], edit).table, f"{root}/expenses")
    june = load_ledger(spark, root)[0].where(tx.facets_predicate(None, "2026-06", None))
    assert {r.expense_id for r in june.collect()} == {0, 2, 5, 8, 11}
    plan = june._jdf.queryExecution().executedPlan().toString()
    filters = plan[plan.index("PartitionFilters"):].split("]")[0]
    assert "year_month" in filters and "2026-06" in filters


def test_ids_stay_small_over_batches(spark, ledger):
    first = 180_000_000_000_000_000
    for batch in range(3):
        posts = spark.createDataFrame([(first + 10 * batch + i, 1, NOON, "2026-06-01", "Food", "5", "", "Cash") for i in (0, 1)],
                                      SCHEMAS["raw_expenses"])
        result = mnt.ingest_expenses(ledger, posts)
        assert {r.expense_id for r in result.outcomes.collect()} == {first + 10 * batch, first + 10 * batch + 1}
        ledger = result.table


def test_a_long_chain_of_clashing_sign_ups_is_settled(spark, users):
    names = [(2 * i + k, NOON, f"name_{i + k}", f"m{i}@example.org") for i in range(8) for k in (0, 1)]
    posts = spark.createDataFrame(names, SCHEMAS["registrations"])
    taken, mails, want = set(), set(), {}
    for seq, _, name, mail in names:
        want[seq] = "username_taken" if name in taken else "email_taken" if mail in mails else "registered"
        if want[seq] == "registered":
            taken.add(name)
            mails.add(mail)
    assert {r.seq: r.outcome for r in mnt.register_users(users, posts).outcomes.collect()} == want


def test_stream_outputs_are_found_without_looking_at_the_local_disk(spark, tmp_path, monkeypatch):
    rows = spark.range(3)
    write_batch(rows, str(tmp_path), 0)
    monkeypatch.setattr("os.path.isdir", lambda path: False)
    assert read_batches(spark, str(tmp_path), rows.schema).count() == 3
    assert read_batches(spark, f"{tmp_path}/none", rows.schema).count() == 0


def test_search_ignores_case_of_letters_that_change_length(ledger):
    assert {ledger.where(tx.search_predicate(q)).count() for q in ("stra\xdfe", "STRASSE", "Strasse")} == {12}


def test_only_known_users_have_months_and_are_removed(spark, ledger, users):
    assert {r.user_id for r in available_months(ledger, users, "2026-06").collect()} == {1}
    gone = mnt.delete_users_cascade(ledger, users, spark.createDataFrame([], SCHEMAS["budgets"]), [2, 1])
    assert {r.table_name: r.rows_removed for r in gone.report.collect()} == {"users": 1, "expenses": 6, "budgets": 0}


def test_zero_with_an_exponent_and_the_last_month(spark):
    texts = spark.createDataFrame([("0e50",), ("1e-999999999999",), ("-0.00E9",), ("12.5",), ("1e60",), ("x",),
                                   ("1e-99999999",), ("1e99999999",), ("12345e-3",), ("0.5e-2",), ("0.0000001e6",)], "t string")
    assert [r[0] for r in texts.select(parse_amount(F.col("t"))).collect()] == [
        0, 0, 0, Decimal("12.5"), None, None, 0, None, Decimal("12.35"), Decimal("0.01"), Decimal("0.1")]
    assert month_bounds("9999-12") == (dt.date(9999, 12, 1), dt.date(9999, 12, 31))


def test_a_budget_stops_at_the_largest_amount_the_column_holds(spark, users):
    posts = spark.createDataFrame([(i, 1, NOON, "2026-06", "add", "9000000000000000") for i in (1, 2)] +
                                  [(3, 1, NOON, "2026-05", "add", "5")], SCHEMAS["budget_adjustments"])
    table = mnt.adjust_budgets(users, spark.createDataFrame([], SCHEMAS["budgets"]), posts).table
    assert {r.year_month: r.amount for r in table.collect()} == {"2026-06": Decimal("9999999999999999.99"), "2026-05": 2005}
