"""Streaming reads of ledger tables and exactly-once micro-batch writes.

Every streaming job here writes each micro-batch to a folder named after its
batch id with ``overwrite``. A batch that is retried after a failure or a
restart replaces its own partial output instead of adding to it, and the
checkpoint records which batches are committed, so outputs are exact
without a transactional table format.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendspark.sources.tables import SCHEMAS, read_if_written, table_path

BATCH = "batch_id"


def stream_path(path: str) -> str:
    """A path the file stream source accepts for a table stored as one file or as a folder.

    The stream source lists files under a folder or matching a glob, so a
    single-file table is named by a glob that matches only that file.
    """
    local = path[len("file:"):] if path.startswith("file:") else path
    if "://" not in local and os.path.isfile(local):
        head, name = os.path.split(path)
        return os.path.join(head, f"{name[:-1]}[{name[-1]}]")
    return path


def read_stream(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Table ``name`` under ``root`` as a stream of Parquet files, with its declared schema."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(stream_path(table_path(root, name)))


def read_backlog(spark: SparkSession, root: str, name: str, batches: int = 3) -> DataFrame:
    """Table ``name`` under ``root`` as a stream that takes the files there are now in at most ``batches`` micro-batches.

    Each micro-batch starts jobs, reads state and writes files of its own, however few rows it has. With
    one file at a time, that work would grow with the number of files.
    """
    files = len(spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name)).inputFiles())
    return read_stream(spark, root, name, max_files_per_trigger=max(1, -(-files // batches)))


def write_batch(df: DataFrame, root: str, batch_id: int, partition_by: Sequence[str] = ()) -> None:
    """Write one micro-batch's rows to ``root/batch_id=<id>``.

    The folder belongs to that batch of this streaming query alone. Only a
    re-run of the same batch (after a failure, before its commit) writes it
    again, and then replaces its own earlier attempt, which is what keeps a
    retried batch from doubling rows.
    """
    df.write.mode("overwrite").partitionBy(*partition_by).parquet(f"{root}/{BATCH}={batch_id}")


def latest_per_key(batches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The rows that the last micro-batch to write them left for each of ``keys``."""
    latest = F.max(BATCH).over(Window.partitionBy(*keys))
    return batches.withColumn("_latest", latest).where(F.col(BATCH) == F.col("_latest")).drop("_latest", BATCH)


def read_batches(spark: SparkSession, root: str, schema, before: int | None = None) -> DataFrame:
    """All committed batch outputs under ``root`` (those below ``before`` if given).

    Returns an empty frame of ``schema`` (plus ``batch_id``) when nothing was written yet.
    """
    full = T.StructType(list(schema.fields))
    if BATCH not in full.fieldNames():
        full = full.add(BATCH, "long")
    df = read_if_written(spark, root, full)
    if df is None:
        return spark.createDataFrame([], full)
    return df if before is None else df.where(F.col(BATCH) < before)
