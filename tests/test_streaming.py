"""Streaming jobs equal their batch forms, across several micro-batches and a restart."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from spendspark.operators import maintenance as mnt
from spendspark.operators.budgets import first_alerts
from spendspark.plans.reports import dashboard_summary
from spendspark.sources.tables import load_ledger, read_table, table_path
from spendspark.streaming import jobs as streams
from spendspark.streaming.sources import read_stream

from .conftest import data_root


def _split(df, folder, name, key, parts):
    """Write ``df`` as ``parts`` files of table ``name`` under ``folder``, cut by ``key`` ranges."""
    bounds = df.approxQuantile(key, [i / parts for i in range(1, parts)], 0.0)
    lo = None
    for hi in bounds + [None]:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col(key) > lo)
        if hi is not None:
            cond = cond & (F.col(key) <= hi)
        df.where(cond).coalesce(1).write.mode("append").parquet(table_path(folder, name))
        lo = hi
        yield


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_login_windows_survive_restart(spark):
    root = data_root("sf0.01")
    attempts = read_table(spark, root, "login_attempts")
    work = tempfile.mkdtemp(prefix="logins-")
    src = f"{work}/src"
    parts = _split(attempts, src, "login_attempts", "seq", 3)
    next(parts)
    next(parts)
    streams.start_login_windows(read_stream(spark, src, "login_attempts", 1), f"{work}/out", f"{work}/ckpt")
    next(parts)
    streams.start_login_windows(read_stream(spark, src, "login_attempts", 1), f"{work}/out", f"{work}/ckpt")
    got = streams.login_breaches(spark, f"{work}/out")
    want = (attempts.groupBy("client_key", F.window("attempted_at", "15 minutes").start.alias("window_start"))
            .count().withColumn("blocked", F.greatest(F.lit(0), F.col("count") - 5)))
    cols = ["client_key", "window_start", "attempts", "blocked"]
    assert _rows(got, cols) == _rows(want.withColumnRenamed("count", "attempts"), cols)


def test_stream_ingest_equals_batch_with_redelivery(spark):
    root = data_root("odd")
    raw = read_table(spark, root, "raw_expenses")
    expenses, _, _ = load_ledger(spark, root)
    base = mnt.id_offset(expenses, "expense_id", raw)
    work = tempfile.mkdtemp(prefix="ingest-")
    src = f"{work}/src"
    parts = _split(raw, src, "raw_expenses", "seq", 3)
    next(parts)
    next(parts)
    streams.start_ingest(read_stream(spark, src, "raw_expenses", 1), base, f"{work}/out", f"{work}/ckpt")
    next(parts)
    # A redelivered copy of already processed posts arrives in a later file.
    raw.orderBy("seq").limit(50).coalesce(1).write.mode("append").parquet(table_path(src, "raw_expenses"))
    streams.start_ingest(read_stream(spark, src, "raw_expenses", 1), base, f"{work}/out", f"{work}/ckpt")
    got = streams.ingest_outcomes(spark, f"{work}/out")
    want = mnt.ingest_expenses(expenses, raw).outcomes
    cols = ["seq", "user_id", "outcome", "expense_id"]
    assert _rows(got, cols) == _rows(want, cols)
    ledger = spark.read.parquet(f"{work}/out/ledger")
    assert ledger.count() == want.where("outcome = 'accepted'").count()


def _alerts_one_by_one(expenses, users, budgets):
    """The alert rule applied to one expense after the other."""
    recurring = {r.user_id: r.recurring_budget for r in users.collect()}
    explicit = {(r.user_id, r.year_month): r.amount for r in budgets.collect()}
    spent, levels, out = {}, {}, []
    for r in sorted(expenses.collect(), key=lambda r: r.expense_id):
        key = (r.user_id, r.year_month)
        budget = explicit.get(key, recurring.get(r.user_id))
        budget = 2000 if budget is None else budget
        spent[key] = spent.get(key, 0) + r.amount
        level = 0 if budget <= 0 else 2 if spent[key] >= budget else 1 if spent[key] * 10 >= budget * 9 else 0
        if level > levels.get(key, 0):
            levels[key] = level
            out.append((*key, ("warning", "danger")[level - 1], r.expense_id, spent[key]))
    return sorted(out)


def test_budget_alerts_follow_ids_whatever_file_comes_first(spark, monkeypatch):
    monkeypatch.setattr("spendspark.operators.budgets.IDS_PER_PIECE", 5000)
    expenses, users, budgets = load_ledger(spark, data_root("sf0.01"))
    work = tempfile.mkdtemp(prefix="alerts-")
    src = f"{work}/src"
    # Files cut by date, so ids come out of order within a month of backdated rows, and the last days first.
    for days in ("day(expense_date) > 20", "day(expense_date) <= 10", "day(expense_date) between 11 and 20"):
        expenses.where(days).coalesce(1).write.mode("append").parquet(table_path(src, "expenses"))
        streams.start_budget_alerts(read_stream(spark, src, "expenses", 1), users, budgets, f"{work}/out", f"{work}/ckpt")
    want = _alerts_one_by_one(expenses, users, budgets)
    for got in (streams.budget_alerts_table(spark, f"{work}/out"), first_alerts(expenses, users, budgets)):
        assert _rows(got, ["user_id", "year_month", "level", "expense_id", "spent"]) == want


def test_a_late_low_id_looks_at_one_range_again(spark, monkeypatch):
    monkeypatch.setattr("spendspark.operators.budgets.IDS_PER_PIECE", 10)
    _, users, budgets = load_ledger(spark, data_root("odd"))
    # Made-up expenses of one user without a budget: 30 in every range of ten ids; the budget is 2000.
    expense = lambda ids, amount: spark.range(*ids).selectExpr(
        "-5L AS user_id", "id AS expense_id", f"CAST({amount} AS decimal(18,2)) AS amount", "DATE '2026-06-09' AS expense_date")
    work = tempfile.mkdtemp(prefix="late-")
    schema = expense((0, 1), 3).schema
    found = []
    for batch in (expense((10, 1000), 3), expense((4, 5), 500)):
        batch.coalesce(1).write.mode("append").parquet(f"{work}/src")
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{work}/src")
        streams.start_budget_alerts(stream, users, budgets, f"{work}/out", f"{work}/ckpt")
        ranges = streams.alerting_ranges(spark, f"{work}/out", len(found), users, budgets)
        alerts = _rows(streams.budget_alerts_table(spark, f"{work}/out"), ["level", "expense_id", "spent"])
        found.append((_rows(ranges, ["piece", "before"]), alerts))
    assert found == [([(60, 1770), (67, 1980)], [("danger", 676, 2001), ("warning", 609, 1800)]),
                     ([(44, 1790), (50, 1970)], [("danger", 509, 2000), ("warning", 443, 1802)])]


def test_monthly_totals_stream_equals_batch(spark):
    root = data_root("odd")
    expenses, _, _ = load_ledger(spark, root)
    work = tempfile.mkdtemp(prefix="totals-")
    src = f"{work}/src"
    parts = _split(expenses, src, "expenses", "expense_id", 3)
    next(parts)
    next(parts)
    streams.start_monthly_totals(read_stream(spark, src, "expenses", 1), f"{work}/out", f"{work}/ckpt")
    next(parts)
    streams.start_monthly_totals(read_stream(spark, src, "expenses", 1), f"{work}/out", f"{work}/ckpt")
    got = streams.monthly_totals_table(spark, f"{work}/out")
    want = (expenses.groupBy("user_id", "year_month")
            .agg(F.sum("amount").cast("decimal(28,2)").alias("total"), F.count(F.lit(1)).alias("n")))
    cols = ["user_id", "year_month", "total", "n"]
    assert _rows(got, cols) == _rows(want, cols)


def test_login_windows_block_attempts_past_the_limit(spark):
    import datetime as _dt

    # Made-up attempts: eight from one address inside one 15-minute window,
    # one of them delivered in a later file, and one attempt in the next window.
    base = _dt.datetime(2026, 6, 1, 10, 0, tzinfo=_dt.timezone.utc)
    rows = [(i, "198.51.100.7", base + _dt.timedelta(minutes=i), "kari_40", True, False) for i in range(8)]
    rows.append((8, "198.51.100.7", base + _dt.timedelta(minutes=16), "kari_40", True, True))
    work = tempfile.mkdtemp(prefix="burst-")
    src = f"{work}/src"
    frame = spark.createDataFrame(
        rows, "seq long, client_key string, attempted_at timestamp, identifier string, has_password boolean, "
              "password_ok boolean")
    frame.where("seq != 3").coalesce(1).write.parquet(table_path(src, "login_attempts"))
    streams.start_login_windows(read_stream(spark, src, "login_attempts", 1), f"{work}/out", f"{work}/ckpt")
    frame.where("seq = 3").coalesce(1).write.mode("append").parquet(table_path(src, "login_attempts"))
    streams.start_login_windows(read_stream(spark, src, "login_attempts", 1), f"{work}/out", f"{work}/ckpt")
    got = sorted((r["window_start"].minute, r["attempts"], r["blocked"])
                 for r in streams.login_breaches(spark, f"{work}/out").collect())
    assert got == [(0, 8, 3), (15, 1, 0)]


def test_dashboard_stays_current_over_restarts_and_redelivery(spark):
    root = data_root("odd")
    raw = read_table(spark, root, "raw_expenses")
    expenses, users, budgets = load_ledger(spark, root)
    work = tempfile.mkdtemp(prefix="live-")
    src = f"{work}/src"
    for table in ("users", "expenses", "budgets"):
        read_table(spark, root, table).write.parquet(table_path(src, table))
    parts = _split(raw, src, "raw_expenses", "seq", 3)
    next(parts)
    next(parts)
    streams.start_dashboard(spark, src, f"{work}/out", "2026-06-30", read_stream(spark, src, "raw_expenses", 1))
    next(parts)
    raw.orderBy("seq").limit(50).coalesce(1).write.mode("append").parquet(table_path(src, "raw_expenses"))
    streams.start_dashboard(spark, src, f"{work}/out", "2026-06-30", read_stream(spark, src, "raw_expenses", 1))
    grown = mnt.ingest_expenses(expenses, raw).table
    stored = load_ledger(spark, f"{work}/out")[0]
    assert _rows(stored, ["expense_id", "amount"]) == _rows(grown, ["expense_id", "amount"])
    want = dashboard_summary(grown, users, budgets, "2026-06-30")
    got = streams.dashboard_table(spark, f"{work}/out")
    assert sorted(map(str, got.select(want.columns).collect())) == sorted(map(str, want.collect()))
