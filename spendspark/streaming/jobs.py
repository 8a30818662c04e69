"""Structured Streaming jobs over the ledger's feeds.

None of these puts a watermark on an event time, because the ledger keeps
every late row: a backdated expense or an attempt logged days late still
counts. Instead:

* login windows and monthly totals keep no unbounded per-row state: the
  monthly totals hold one state row per (user, month), and login windows
  are counted per micro-batch and summed when read;
* ingestion de-duplicates redelivered posts against the outcomes already
  committed, not against state;
* budget alerts keep sums over ranges of ids, and look again only at the ranges
  in which a user month that a micro-batch touches reaches an alert level.

Every micro-batch output goes to a folder named by its batch id and is
written with overwrite, so a retried batch never doubles rows; each query
has its own checkpoint, so a restart resumes after the last committed batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from spendspark.config import LIMITS
from spendspark.functions.dates import month_key
from spendspark.operators import budgets as bud
from spendspark.operators.logins import RESOLVE_LOGINS_SQL, resolve_logins
from spendspark.operators.maintenance import accept_posts, id_offset
from spendspark.plans.dashboard import DASHBOARD_SCHEMA, Dashboard, changed_figures
from spendspark.sources import sinks
from spendspark.sources.tables import (additions_path, load_ledger, published_path, read_if_written, read_table,
                                       table_folder)
from spendspark.streaming.sources import BATCH, latest_per_key, read_batches, write_batch


#: Batch id of rows written before the first micro-batch.
BEFORE_ALL = -1


def _run(query: StreamingQuery, wait: bool) -> StreamingQuery:
    if wait:
        query.awaitTermination()
    return query


# ---------------------------------------------------------------- login windows

LOGIN_PARTIAL_SCHEMA = T.StructType([
    T.StructField("client_key", T.StringType()), T.StructField("window_start", T.TimestampType()),
    T.StructField("attempts", T.LongType())])


def start_login_windows(attempts: DataFrame, sink: str, checkpoint: str, window: str = LIMITS.login_window,
                        available_now: bool = True, wait: bool = True) -> StreamingQuery:
    """Count login attempts per client address and epoch-aligned window, per micro-batch.

    Each batch appends its partial counts; :func:`login_breaches` sums them.
    """
    def per_batch(df: DataFrame, batch_id: int) -> None:
        counts = (df.groupBy("client_key", F.window("attempted_at", window).start.alias("window_start"))
                    .agg(F.count(F.lit(1)).alias("attempts")))
        write_batch(counts, sink, batch_id)

    writer = attempts.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return _run(writer.start(), wait and available_now)


def login_breaches(spark: SparkSession, sink: str, limit: int = LIMITS.login_limit) -> DataFrame:
    """Attempts per (client_key, window_start) over all committed batches, and how many were past ``limit``."""
    partials = read_batches(spark, sink, LOGIN_PARTIAL_SCHEMA)
    totals = partials.groupBy("client_key", "window_start").agg(F.sum("attempts").cast("bigint").alias("attempts"))
    return totals.withColumn("blocked", F.greatest(F.lit(0), F.col("attempts") - F.lit(limit)).cast("bigint"))


# ---------------------------------------------------------------- login sessions

SESSION_COUNTS = {"successes": "success", "wrong_passwords": "wrong_password", "unknown_users": "unknown_user"}
SESSION_PARTIAL_SCHEMA = T.StructType([
    T.StructField("client_key", T.StringType()), T.StructField("slot", T.LongType()), T.StructField("user_id", T.LongType()),
    T.StructField("session_start", T.TimestampType()), T.StructField("session_end", T.TimestampType()),
    T.StructField("attempts", T.LongType()), *(T.StructField(name, T.LongType()) for name in SESSION_COUNTS)])


def start_login_sessions(attempts: DataFrame, users: DataFrame, sink: str, checkpoint: str, quiet_minutes: int = 15,
                         available_now: bool = True, wait: bool = True) -> StreamingQuery:
    """Count login posts per client address, account and time slot as long as the quiet gap between sessions.

    Posts of an address in one slot are always of one session, so a flood of them is combined
    before it is shuffled. Each micro-batch appends its counts, and :func:`login_sessions` puts slots together.
    """
    slot = F.floor(F.unix_micros("attempted_at") / (quiet_minutes * 60_000_000)).alias("slot")

    def per_batch(df: DataFrame, batch_id: int) -> None:
        posts = df.join(resolve_logins(df, users).select("seq", "user_id", "outcome"), "seq")
        counts = posts.groupBy("client_key", slot, "user_id").agg(
            F.min("attempted_at").alias("session_start"), F.max("attempted_at").alias("session_end"), F.count("*").alias("attempts"),
            *(F.count_if(F.col("outcome") == outcome).alias(name) for name, outcome in SESSION_COUNTS.items()))
        write_batch(counts, sink, batch_id)

    writer = attempts.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return _run(writer.start(), wait and available_now)


def login_sessions(spark: SparkSession, sink: str, quiet_minutes: int = 15) -> DataFrame:
    """Sessions of each client address over all committed batches; one ends when nothing comes for ``quiet_minutes``.

    A late post counts at its own time, so it can extend a session or join two.
    """
    parts = read_batches(spark, sink, SESSION_PARTIAL_SCHEMA)
    slots = parts.groupBy("client_key", "slot").agg(F.min("session_start").alias("first"), F.max("session_end").alias("last"))
    order = Window.partitionBy("client_key").orderBy("slot")
    gap = F.unix_micros("first") - F.lag(F.unix_micros("last")).over(order)
    starts = F.coalesce(gap > quiet_minutes * 60_000_000, F.lit(True)).cast("int")
    numbered = slots.withColumn("starts", starts).select("client_key", "slot", F.sum("starts").over(order).alias("session"))
    counts = ["attempts", *SESSION_COUNTS]
    totals = [F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
                           *(F.sum(c).alias(c) for c in counts)]
    accounts = parts.join(numbered, ["client_key", "slot"]).groupBy("client_key", "session", "user_id").agg(*totals)
    return accounts.groupBy("client_key", "session").agg(*totals, F.count("user_id").alias("accounts_tried")).drop("session")


# DuckDB reference for login_sessions over the table login_bursts.
LOGIN_SESSIONS_SQL = f"""
WITH r AS ({RESOLVE_LOGINS_SQL.replace("login_attempts", "login_bursts")}),
a AS (SELECT b.client_key, b.attempted_at, b.seq, r.user_id, r.outcome,
             coalesce(epoch_us(attempted_at) - lag(epoch_us(attempted_at)) OVER w > 900000000, true) AS fresh
      FROM login_bursts b JOIN r USING (seq) WINDOW w AS (PARTITION BY b.client_key ORDER BY attempted_at, b.seq)),
s AS (SELECT *, sum(CAST(fresh AS INTEGER)) OVER (PARTITION BY client_key ORDER BY attempted_at, seq) AS session FROM a)
SELECT client_key, min(attempted_at) AS session_start, max(attempted_at) AS session_end, count(*) AS attempts,
       count(*) FILTER (outcome = 'success') AS successes, count(*) FILTER (outcome = 'wrong_password') AS wrong_passwords,
       count(*) FILTER (outcome = 'unknown_user') AS unknown_users, count(DISTINCT user_id) AS accounts_tried
FROM s GROUP BY client_key, session
"""


# ---------------------------------------------------------------- ingestion

INGEST_OUTCOME_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()), T.StructField("user_id", T.LongType()),
    T.StructField("outcome", T.StringType()), T.StructField("expense_id", T.LongType())])


def open_ledger(spark: SparkSession, root: str, target: str) -> tuple[str, int]:
    """Where a stream adds expenses to the ledger under ``target``, and the offset of their ids.

    The first start publishes the tables of ``root`` under ``target`` unless a version is there, and
    stores the offset, so that a restart gives every post the id it had. No maintenance job may publish a
    new version under ``target`` while the stream runs.
    """
    if published_path(spark, target, "expenses") is None:
        expenses, users, budgets = load_ledger(spark, root)
        sinks.publish_table(users, table_folder(target, "users"))
        sinks.publish_table(budgets, table_folder(target, "budgets"))
        sinks.publish_ledger_version(expenses, table_folder(target, "expenses"))
    stored = f"{target}/id_offset"
    kept = read_if_written(spark, stored, "id_offset long")
    offset = kept and kept.first()
    if not offset:
        found = id_offset(load_ledger(spark, target)[0], "expense_id", read_table(spark, root, "raw_expenses"))
        spark.createDataFrame([(found,)], "id_offset long").write.mode("append").parquet(stored)
    return additions_path(published_path(spark, target, "expenses")), offset[0] if offset else found


def start_ingest(raw: DataFrame, base_id: int, target: str, checkpoint: str, ledger: str | None = None,
                 after_batch: Callable[[DataFrame, int], None] | None = None,
                 available_now: bool = True, wait: bool = True) -> StreamingQuery:
    """Validate raw expense posts continuously; accepted rows go to ``ledger`` (default: ``target/ledger``).

    ``after_batch`` is called with each micro-batch's accepted rows, once they are stored, and its id.
    Rejected posts go to ``target/quarantine`` and every outcome to
    ``target/outcomes``. A ``seq`` already committed by an earlier batch is
    skipped, so redelivered posts add nothing; ids are ``base_id + seq``, the
    same as the batch ingestion gives.
    """
    def per_batch(df: DataFrame, batch_id: int) -> None:
        ingest_batch(df, batch_id, base_id, target, ledger or f"{target}/ledger", after_batch)

    writer = raw.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return _run(writer.start(), wait and available_now)


def ingest_batch(raw: DataFrame, batch_id: int, base_id: int, target: str, ledger: str,
                 after_batch: Callable[[DataFrame, int], None] | None = None) -> None:
    """Judge the posts of one batch that no earlier one has handled, and store what becomes of them.

    The outcomes are written last and mark the batch as done. If it stops before that, doing it
    again under the same id replaces what it left.
    """
    spark, posts = raw.sparkSession, raw.dropDuplicates(["seq"])
    lo, hi = raw.agg(F.min("seq"), F.max("seq")).first()
    if lo is None:
        return
    # Only committed outcomes in this batch's seq range can be copies; the
    # range is pushed into the Parquet reader, so old batches are skipped
    # by their file statistics instead of being read.
    seen = (read_batches(spark, f"{target}/outcomes", INGEST_OUTCOME_SCHEMA)
            .where((F.col(BATCH) != batch_id) & F.col("seq").between(lo, hi)).select("seq"))
    fresh = posts.join(seen, "seq", "left_anti").persist()
    try:
        outcomes, new_rows, rejects = accept_posts(fresh, base_id)
        write_batch(new_rows.hint("rebalance", "year_month"), ledger, batch_id, ["year_month"])
        write_batch(rejects, f"{target}/quarantine", batch_id)
        if after_batch:
            after_batch(new_rows, batch_id)
        write_batch(outcomes.sortWithinPartitions("seq"), f"{target}/outcomes", batch_id)
    finally:
        fresh.unpersist()


#: Batches that don't come from a stream are numbered from here, so a stream never writes over them.
FIRST_OWN_BATCH = 1 << 40


def next_batch(spark: SparkSession, target: str) -> int:
    """The number after the last batch that was ingested under ``target`` without a stream."""
    last = read_batches(spark, f"{target}/outcomes", INGEST_OUTCOME_SCHEMA).agg(F.max(BATCH)).first()[0]
    return max(FIRST_OWN_BATCH, (last or 0) + 1)


def ingest_outcomes(spark: SparkSession, target: str) -> DataFrame:
    """One row per processed ``seq``: seq, user_id, outcome, expense_id."""
    return read_batches(spark, f"{target}/outcomes", INGEST_OUTCOME_SCHEMA).drop(BATCH)


# ---------------------------------------------------------------- dashboard


def start_dashboard(spark: SparkSession, root: str, target: str, as_of, raw: DataFrame,
                    available_now: bool = True, wait: bool = True) -> StreamingQuery:
    """Ingest expense posts into the ledger under ``target`` and keep every user's dashboard row current.

    The first start sums the ledger up once per published version; after that, a micro-batch adds its
    expenses to those figures and computes only the rows of the users they belong to. Use one ``as_of`` per
    ``target``. :func:`dashboard_table` reads the rows.
    """
    ledger, offset = open_ledger(spark, root, target)
    expenses, users, budgets = load_ledger(spark, target)
    board = Dashboard(spark, dashboard_path(spark, target), users, budgets, as_of)
    if read_if_written(spark, f"{board.folder}/rows", DASHBOARD_SCHEMA) is None:
        board.start(expenses, BEFORE_ALL)

    def refresh(new_rows: DataFrame, batch_id: int) -> None:
        board.add(changed_figures(new_rows), batch_id, lambda: load_ledger(spark, target)[0])

    return start_ingest(raw, offset, target, f"{target}/checkpoint", ledger, refresh, available_now, wait)


def dashboard_path(spark: SparkSession, target: str) -> str:
    """Folder of the dashboard that follows the ledger version published last under ``target``."""
    return f"{published_path(spark, target, 'expenses')}-dashboard"


def dashboard_table(spark: SparkSession, target: str) -> DataFrame:
    """Every user's dashboard row as last written."""
    return latest_per_key(read_batches(spark, f"{dashboard_path(spark, target)}/rows", DASHBOARD_SCHEMA), ["user_id"])


# ---------------------------------------------------------------- monthly totals

TOTALS_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()), T.StructField("year_month", T.StringType()),
    T.StructField("total", T.DecimalType(28, 2)), T.StructField("n", T.LongType())])


def start_monthly_totals(expenses: DataFrame, sink: str, checkpoint: str,
                         available_now: bool = True, wait: bool = True) -> StreamingQuery:
    """Keep running (user, month) totals; each batch writes the keys it changed."""
    totals = (expenses.groupBy("user_id", month_key(F.col("expense_date")).alias("year_month"))
                      .agg(F.sum("amount").cast("decimal(28,2)").alias("total"), F.count(F.lit(1)).alias("n")))

    def per_batch(df: DataFrame, batch_id: int) -> None:
        write_batch(df.hint("rebalance"), sink, batch_id)

    writer = (totals.writeStream.outputMode("update").foreachBatch(per_batch)
                    .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return _run(writer.start(), wait and available_now)


def monthly_totals_table(spark: SparkSession, sink: str) -> DataFrame:
    """The latest total of every (user, month) over all committed batches."""
    return latest_per_key(read_batches(spark, sink, TOTALS_SCHEMA), ["user_id", "year_month"])


# ---------------------------------------------------------------- budget alerts

SPENDING_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()), T.StructField("expense_id", T.LongType()),
    T.StructField("amount", T.DecimalType(18, 2)), T.StructField("year_month", T.StringType())])
PIECE_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()), T.StructField("piece", T.LongType()),
    T.StructField("spending", T.DecimalType(28, 2)), T.StructField("year_month", T.StringType())])
ALERT_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()), T.StructField("year_month", T.StringType()),
    T.StructField("level", T.StringType()), T.StructField("expense_id", T.LongType()),
    T.StructField("spent", T.DecimalType(28, 2))])


def start_budget_alerts(expenses: DataFrame, users: DataFrame, budgets: DataFrame, target: str, checkpoint: str,
                        available_now: bool = True, wait: bool = True) -> StreamingQuery:
    """Find the expense that first takes each user's month to warning or danger, in id order.

    Files may arrive in any order, so an expense with a lower id can come after
    an alert was raised, and moves it. Each micro-batch adds its spending to stored
    sums per user, month and range of ids. They show in which ranges the user months
    that it touches reach a level, and only rows of these are read
    again. :func:`budget_alerts_table` gives the alerts that stand.
    """
    spark = expenses.sparkSession

    def per_batch(df: DataFrame, batch_id: int) -> None:
        rows = df.select("user_id", "expense_id", "amount", month_key(F.col("expense_date")).alias("year_month"))
        # Brought together by month first, or every task would write a file for every month.
        by_month = rows.hint("rebalance", "year_month").sortWithinPartitions("year_month", "expense_id")
        write_batch(by_month, f"{target}/seen", batch_id, ["year_month"])
        seen = read_batches(spark, f"{target}/seen", SPENDING_SCHEMA, before=batch_id + 1)
        new = bud.spending_of_pieces(bud.with_pieces(seen.where(F.col(BATCH) == batch_id)))
        write_batch(new.hint("rebalance", "year_month"), f"{target}/sums", batch_id, ["year_month"])
        starts = alerting_ranges(spark, target, batch_id, users, budgets).persist()
        try:
            write_batch(bud.alerts_in_pieces(bud.with_pieces(rows_in_ranges(seen, starts)), starts), f"{target}/alerts", batch_id)
        finally:
            starts.unpersist()

    writer = expenses.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return _run(writer.start(), wait and available_now)


def alerting_ranges(spark: SparkSession, target: str, batch_id: int, users: DataFrame, budgets: DataFrame) -> DataFrame:
    """Where the user months that a micro-batch touched reach an alert level, by the stored sums alone."""
    sums = read_batches(spark, f"{target}/sums", PIECE_SCHEMA, before=batch_id + 1)
    touched = sums.where(F.col(BATCH) == batch_id).select(*bud.USER_MONTH).distinct()
    months = [r[0] for r in touched.select("year_month").distinct().collect()]  # one for each month of the calendar
    spending = (sums.where(F.col("year_month").isin(months)).join(touched, bud.USER_MONTH, "left_semi")
                    .groupBy(*bud.USER_MONTH, "piece").agg(F.sum("spending").cast("decimal(28,2)").alias("spending")))
    return bud.alerting_pieces(spending, users, budgets)


def rows_in_ranges(seen: DataFrame, starts: DataFrame) -> DataFrame:
    """Stored rows between the first and the last range to look at in each month; file statistics skip the others."""
    spans = starts.groupBy("year_month").agg(F.min("piece").alias("low"), F.max("piece").alias("high")).collect()
    wanted = F.lit(False)
    for month, low, high in spans:
        wanted = wanted | ((F.col("year_month") == month) & (F.col("expense_id") >= low * bud.IDS_PER_PIECE)
                           & (F.col("expense_id") < (high + 1) * bud.IDS_PER_PIECE))
    return seen.where(wanted)


def budget_alerts_table(spark: SparkSession, target: str) -> DataFrame:
    """The alerts of every user's month as its last micro-batch left them."""
    return latest_per_key(read_batches(spark, f"{target}/alerts", ALERT_SCHEMA), ["user_id", "year_month"])
