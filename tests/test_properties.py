"""Properties that hold whatever the data: parts add up, pages partition, users are independent."""

from __future__ import annotations

from pyspark.sql import functions as F

from spendspark.operators import aggregates as agg
from spendspark.operators import transactions as tx
from spendspark.operators import trends
from spendspark.sources.tables import load_ledger

from .conftest import data_root, rows_of_spark

M = "2026-06"


def _ledger(spark, scale="odd"):
    return load_ledger(spark, data_root(scale))


def _sum_by_user(df, col="total"):
    return {r["user_id"]: r["s"] for r in df.groupBy("user_id").agg(F.sum(col).alias("s")).collect()}


def test_daily_category_and_method_totals_add_up_to_the_month(spark):
    e, u, _ = _ledger(spark)
    month = {r["user_id"]: r["total"] for r in agg.month_total(e, u, M).collect()}
    for part in (trends.daily_series(e, u, M), agg.category_breakdown(e, M), agg.payment_breakdown(e, M)):
        sums = _sum_by_user(part)
        assert all(sums.get(k, 0) == v for k, v in month.items())


def test_pages_partition_the_filtered_rows(spark):
    e, _, _ = _ledger(spark, "sf0.01")
    filters = tx.Filters(q="a", category="Travel", lo="100")
    matching = e.where(filters.predicate())
    n_max = matching.groupBy("user_id").count().agg(F.max("count")).first()[0]
    seen = []
    for page in range(1, -(-n_max // 15) + 1):
        seen += [r["expense_id"] for r in tx.query_transactions(e, filters, "category", page)
                 .where(F.col("page") == page).collect()]
    assert len(seen) == len(set(seen))
    assert sorted(seen) == sorted(r["expense_id"] for r in matching.collect())


def test_results_do_not_depend_on_partitioning(spark):
    e, u, b = _ledger(spark)
    shuffled = e.repartition(5, "category")
    for job in (lambda x: agg.category_totals(x), lambda x: trends.calendar_heatmap(x, u, M),
                lambda x: tx.sort_expenses(x, "amount-desc"), lambda x: trends.statement_lines(x, M)):
        assert rows_of_spark(job(e)) == rows_of_spark(job(shuffled))


def test_one_users_rows_never_change_another_users_results(spark):
    e, u, _ = _ledger(spark)
    busiest = e.groupBy("user_id").count().orderBy(F.desc("count")).first()["user_id"]
    without = e.where(F.col("user_id") != busiest)
    for job in (lambda x: trends.month_over_month(x, u, M), lambda x: agg.facet_totals(x),
                lambda x: tx.recent_transactions(x), lambda x: tx.sort_expenses(x, "category")):
        before = rows_of_spark(job(e).where(F.col("user_id") != busiest))
        after = rows_of_spark(job(without).where(F.col("user_id") != busiest))
        assert before == after
