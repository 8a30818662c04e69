"""Dashboards kept current by adding changes to stored figures, without reading the ledger again.

The figures are totals and counts per user, category and day. A batch of added, edited
or deleted expenses adds its signed changes as one more part, and only the users it touches
get a new dashboard row, from the sums of their figures.

One thing can't be had from sums: where two categories share a user's first place, by total
and last day, the one with the smallest expense id of that day wins. Only for such ties,
expenses of the months in question are looked up.

Parts are written per batch with overwrite, the dashboard rows last, so a batch that is
repeated after a failure replaces what it left and counts nothing twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendspark.functions.dates import month_bounds, month_key, month_of, rows_in_months, to_date
from spendspark.functions.money import TOTAL
from spendspark.operators.lookups import rows_named_by
from spendspark.plans.reports import dashboard_rows
from spendspark.session import checkpoint_root
from spendspark.streaming.sources import BATCH, latest_per_key, read_batches, write_batch

GROUP = ["user_id", "category", "expense_date"]
FIGURES_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()), T.StructField("category", T.StringType()),
    T.StructField("expense_date", T.DateType()), T.StructField("total", T.DecimalType(28, 2)),
    T.StructField("n", T.LongType()), T.StructField("part", T.IntegerType())])
DASHBOARD_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()), T.StructField("total", T.DecimalType(28, 2)), T.StructField("n", T.LongType()),
    T.StructField("month_total", T.DecimalType(28, 2)), T.StructField("avg_daily", T.DoubleType()),
    T.StructField("top_category", T.StringType()), T.StructField("budget", T.DecimalType(18, 2)),
    T.StructField("recurring_budget", T.DecimalType(18, 2)), T.StructField("pct", T.DoubleType()),
    T.StructField("alert_level", T.StringType())])
#: Figures are stored in this many parts by user, so that a batch reads only those of its users.
PARTS = 16


def changed_figures(added: DataFrame, removed: DataFrame | None = None) -> DataFrame:
    """What ledger rows that came and went change per user, category and day: ``total`` and ``n``, with their sign.

    A row that is in both changes nothing. One that takes another's place with the same sums still gives
    a row of zeros, as the smallest id may be another one now.
    """
    row = [*GROUP, "expense_id", "amount"]
    rows = added.select(*row, F.lit(1).alias("sign"))
    if removed is not None:
        rows = rows.unionAll(removed.select(*row, F.lit(-1))).groupBy(*row).agg(F.sum("sign").alias("sign")).where("sign <> 0")
    return rows.groupBy(*GROUP).agg(F.sum(F.col("amount") * F.col("sign")).cast(TOTAL).alias("total"), F.sum("sign").alias("n"))


def leads(figures: DataFrame, expenses: DataFrame, as_of) -> DataFrame:
    """``figures`` in the form that :func:`dashboard_rows` takes, with ids where a tie for the first place needs them.

    Days are first summed up per user and category, apart for the month of ``as_of``, each sum under its last
    day. Only these few rows are used several times. ``expenses`` is the current ledger; without a tie, it isn't read.
    """
    checkpoint_root(figures.sparkSession)
    first_day, last_day = month_bounds(month_of(to_date(as_of)))
    days = figures.groupBy(*GROUP).agg(F.sum("total").alias("_t"), F.sum("n").alias("_n")).where("_n > 0")
    current = F.col("expense_date").between(F.lit(first_day), F.lit(last_day))
    sums = days.groupBy("user_id", "category", current.alias("_current")).agg(
        F.sum("_t").alias("_t"), F.sum("_n").alias("_n"), F.max("expense_date").alias("expense_date")).drop("_current").checkpoint()
    categories = sums.groupBy("user_id", "category").agg(F.sum("_t").alias("total"), F.max("expense_date").alias("expense_date"))
    first = F.rank().over(Window.partitionBy("user_id").orderBy(F.desc("total"), F.desc("expense_date")))
    ties = (categories.withColumn("_first", first).where("_first = 1")
            .withColumn("_rivals", F.count("*").over(Window.partitionBy("user_id"))).where("_rivals > 1").select(*GROUP))
    months = [row[0] for row in ties.select(month_key(F.col("expense_date"))).distinct().collect()]
    if months:
        ids = rows_named_by(rows_in_months(expenses, months), ties, GROUP).groupBy(*GROUP).agg(F.min("expense_id").alias("_id"))
        sums = sums.join(ids, GROUP, "left")
    else:
        sums = sums.withColumn("_id", F.lit(None).cast("long"))
    return sums.withColumnRenamed("expense_date", "_sub")


class Dashboard:
    """The stored figures and dashboard rows under one folder, for one date."""

    def __init__(self, spark: SparkSession, folder: str, users: DataFrame, budgets: DataFrame, as_of) -> None:
        self.spark, self.folder, self.users, self.budgets, self.as_of = spark, folder, users, budgets, as_of

    def start(self, expenses: DataFrame, batch: int) -> None:
        """Store the figures of a whole ledger and every user's row as batch number ``batch``, below all others."""
        self.add_figures(changed_figures(expenses), batch)
        figures = read_batches(self.spark, f"{self.folder}/figures", FIGURES_SCHEMA)
        write_batch(dashboard_rows(leads(figures, expenses, self.as_of), self.users, self.budgets, self.as_of), f"{self.folder}/rows", batch)

    def add_figures(self, changes: DataFrame, batch: int) -> None:
        part = F.pmod(F.hash("user_id"), F.lit(PARTS)).alias("part")
        write_batch(changes.select("*", part).repartition("part"), f"{self.folder}/figures", batch, ["part"])

    def add(self, changes: DataFrame, batch: int, expenses: Callable[[], DataFrame]) -> None:
        """Add a batch of :func:`changed_figures` and store the rows of users whose dashboard it changes.

        ``expenses`` gives the ledger as it is after the batch.
        """
        self.add_figures(changes, batch)
        figures = read_batches(self.spark, f"{self.folder}/figures", FIGURES_SCHEMA, before=batch + 1)
        touched = figures.where(F.col(BATCH) == batch).select("user_id", "part").distinct()
        parts = [row[0] for row in touched.select("part").distinct().collect()]
        own = rows_named_by(figures.where(F.col("part").isin(parts)), touched, ["user_id"])
        users, budgets = (rows_named_by(table, touched, ["user_id"]) for table in (self.users, self.budgets))
        now = dashboard_rows(leads(own, expenses(), self.as_of), users, budgets, self.as_of)
        before = rows_named_by(self.rows(before=batch), touched, ["user_id"])
        write_batch(now.subtract(before.select(now.columns)), f"{self.folder}/rows", batch)

    def changes(self) -> DataFrame:
        """The rows that each batch changed, with its number."""
        return read_batches(self.spark, f"{self.folder}/rows", DASHBOARD_SCHEMA)

    def rows(self, before: int | None = None) -> DataFrame:
        """Every user's row as last written, or as it was before a batch."""
        return latest_per_key(read_batches(self.spark, f"{self.folder}/rows", DASHBOARD_SCHEMA, before=before), ["user_id"])
