"""Writers: versioned ledger folders, report tables, CSV exports and statement documents.

Plain Parquet has no transactions, ``MERGE`` or ``DELETE``, and a dynamic
partition overwrite leaves old rows behind in a month that became empty. So
every maintenance job writes the *whole* next version of a table to a new
folder, and readers find the current version in a small append-only log of
versions written after the data. Nothing here deletes or overwrites an
existing folder: every write goes to a folder that must not exist yet, so a
version is either complete and logged or never read, and rows are never
doubled.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendspark.functions.dates import month_key
from spendspark.sources.tables import EXPENSE_COLUMNS, SCHEMAS, VERSIONS

def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as Parquet to the new folder ``path``; an existing folder is an error."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def _log_version(spark: SparkSession, target: str, version: str) -> None:
    """Append ``version`` to the version log of ``target`` with the time it was published."""
    spark.createDataFrame([(time.time_ns(), version)], "published_ns long, version string").coalesce(1) \
        .write.mode("append").parquet(f"{target}/{VERSIONS}")


def current_version(spark: SparkSession, target: str) -> str:
    """Name of the latest version folder logged under ``target``."""
    log = spark.read.schema("published_ns long, version string").parquet(f"{target}/{VERSIONS}")
    return log.orderBy(F.desc("published_ns")).first()["version"]


def publish_ledger_version(ledger: DataFrame, target: str, version: str | None = None) -> str:
    """Write ``ledger`` as a new version under ``target``, partitioned by month, and point readers at it.

    ``year_month`` is recomputed from ``expense_date`` so each partition
    holds exactly its month. Returns the version folder path.
    """
    spark = ledger.sparkSession
    version = version or f"v-{uuid.uuid4().hex[:12]}"
    path = f"{target}/{version}"
    rows = ledger.select(*[month_key(F.col("expense_date")).alias(c) if c == "year_month" else F.col(c)
                           for c in EXPENSE_COLUMNS])
    # Range-partitioning on (month, user, date) gives each task a contiguous
    # slice, so a task writes files for one or two months only, a large month
    # (or a very active user's month) is split over several tasks, and files
    # come out sorted by user and date for row-group pruning.
    order = ["year_month", "user_id", "expense_date", "expense_id"]
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = rows.repartitionByRange(n, *order).sortWithinPartitions(*order)
    write_table(rows, path, ["year_month"])
    _log_version(spark, target, version)
    return path


def read_ledger_version(spark: SparkSession, target: str) -> DataFrame:
    """The current ledger version under ``target`` with its declared column order."""
    path = f"{target}/{current_version(spark, target)}"
    df = spark.read.schema(SCHEMAS["expenses"]).parquet(path)
    return df.select(EXPENSE_COLUMNS)


def publish_table(df: DataFrame, target: str, version: str | None = None) -> str:
    """Write a whole table as a new version under ``target`` and point readers at it."""
    version = version or f"v-{uuid.uuid4().hex[:12]}"
    path = f"{target}/{version}"
    write_table(df, path)
    _log_version(df.sparkSession, target, version)
    return path


def read_table_version(spark: SparkSession, target: str, name: str | None = None) -> DataFrame:
    """The current version of a table published with :func:`publish_table`."""
    reader = spark.read
    if name:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(f"{target}/{current_version(spark, target)}")


def write_csv_per_user(lines: DataFrame, path: str, header: str) -> None:
    """Write ``(user_id, rank, line)`` rows as one CSV file per user, header first, in rank order.

    Ranks start at 1 for each user, whose first line brings the header along. Each task moves its own
    files into place; by default, one process would move those of all users in turn.
    """
    first = F.when(F.col("rank") == 1, F.concat(F.lit(f"{header}\n"), "line"))
    (lines.select("user_id", "rank", F.coalesce(first, "line").alias("line"))
          .repartition("user_id").sortWithinPartitions("user_id", "rank").drop("rank")
          .write.mode("errorifexists").option("mapreduce.fileoutputcommitter.algorithm.version", "2")
          .partitionBy("user_id").text(path))


def write_documents(docs: DataFrame, path: str) -> None:
    """Write one JSON document per row to the new folder ``path``."""
    docs.write.mode("errorifexists").json(path)
