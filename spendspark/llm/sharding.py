"""Contiguous shards of nearly equal size, cut along global prefix sums; Spark expressions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendspark.llm.tasks import stored
from spendspark.operators.ordered import BLOCK, POS, in_range_blocks


def balanced_shards(rows: DataFrame, size: Column, shards: int, id_col: str = "doc_id") -> DataFrame:
    """Deal ``rows``, in order of their id, to ``shards`` contiguous shards of nearly equal size.

    Returns the columns of ``rows`` with ``size``, ``shard`` (from 0) and ``slot``,
    the row's place in its shard (gapless from 0); columns of those names are
    replaced. ``size`` is a row's size in bytes, above 0. A shard's size differs from
    the equal share by less than the largest row, so a row larger than a share
    can leave a shard empty. Null ids come first, and rows of equal ids are
    ordered by a hash of all their columns.

    Rows are sorted into parts once. Running sums of the parts' totals say how
    many bytes and rows lie before each part, and running sums within a part do the rest,
    so no task sees more than a part. Whole rows move, so give only the columns
    that should: ids are enough to look a document's shard up.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    whole = rows.select(F.struct("*").alias("row"), size.cast("long").alias("size"))
    parts = stored(in_range_blocks(whole, [f"row.`{id_col}`"], [F.xxhash64("row")]), "sizes")

    # One row for each part, of which there are as many as shuffle partitions.
    earlier = Window.orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    before = lambda total: F.coalesce(F.sum(total).over(earlier), F.lit(0))
    offsets = parts.groupBy(BLOCK).agg(F.sum("size").alias("bytes"), F.count("*").alias("n")).select(
        BLOCK, before("bytes").alias("bytes_before"), before("n").alias("rows_before"),
        F.sum("bytes").over(Window.partitionBy()).alias("total"))
    within = Window.partitionBy(BLOCK).orderBy(POS)
    start = F.col("bytes_before") + F.sum("size").over(within) - F.col("size")
    middle_twice = 2 * start + F.col("size")
    placed = parts.join(F.broadcast(offsets), BLOCK).select(
        "row", "size", (F.col("rows_before") + F.row_number().over(within) - 1).alias("place"),
        F.floor(middle_twice / (2 * F.col("total")) * shards).cast("int").alias("shard"))
    firsts = placed.groupBy("shard").agg(F.min("place").alias("first"))
    return placed.join(F.broadcast(firsts), "shard").select(
        *(F.col(f"row.`{c}`") for c in rows.columns if c not in ("size", "shard", "slot")),
        "size", "shard", (F.col("place") - F.col("first")).alias("slot"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write each shard to a folder ``shard=<number>`` of the new folder ``path``, its rows in order of ``slot``."""
    parts = sharded.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
    parts.write.mode("errorifexists").partitionBy("shard").parquet(path)
