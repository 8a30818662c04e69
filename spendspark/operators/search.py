"""An index for text search in the ledger, so that a search reads only the parts that can hold its text.

The index keeps a copy of the expenses sorted by category and description, in numbered parts, and for
every three letters in a row the blocks of that copy in which they occur. A search keeps the
blocks with all its pieces, reads only their parts, and tests every row there as
:func:`spendspark.operators.transactions.search_expenses` does, so both return the same rows.
"""

from __future__ import annotations

import time
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendspark.functions.text import fold_case
from spendspark.operators.transactions import LIST_COLUMNS, search_predicate
from spendspark.sources.sinks import write_table
from spendspark.sources.tables import SCHEMAS, read_if_written

PIECE = 3           # letters in a piece
BLOCK = 4096        # expenses in a block
MOST_PARTS = 10_000  # parts of a segment, so that a search can name those it reads

ROWS = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in SCHEMAS["expenses"].fields if f.name in LIST_COLUMNS)
PLACE = "segment long, part int"


def pieces_of_row() -> Column:
    """The pieces of an expense's description and category, each once; padded, so that every letter begins one."""
    text = F.concat(*(F.concat(fold_case(F.coalesce(F.col(c), F.lit(""))), F.lit("\0" * (PIECE - 1)))
                      for c in ("description", "category")))
    return F.array_distinct(F.transform(F.sequence(F.lit(1), F.length(text)), lambda i: F.substring(text, i, F.lit(PIECE))))


def index_expenses(expenses: DataFrame, target: str, removed: DataFrame | None = None, part_rows: int = 1_000_000) -> None:
    """Add ``expenses`` to the index in the folder ``target``, which the first call starts.

    ``removed`` names, by ``expense_id``, expenses of earlier calls that no longer count. Searches see all of
    a call or nothing: it writes a segment of its own, which is noted as finished last.
    """
    spark, segment = expenses.sparkSession, time.time_ns()
    tasks = max(1, -(-expenses.count() // part_rows))
    parts = min(tasks, MOST_PARTS)
    order = ["category", "description", "expense_id"]
    placed = expenses.select(LIST_COLUMNS).repartitionByRange(tasks, *order).sortWithinPartitions(*order).select(
        "*", F.floor(F.monotonically_increasing_id() / BLOCK).alias("block"),
        F.floor(F.spark_partition_id().cast("long") * parts / tasks).cast("int").alias("part"))
    rows = f"{target}/rows/segment={segment}"
    write_table(placed, rows, ["part"])
    stored = spark.read.schema(f"{ROWS}, block long, part int").parquet(rows)
    pieces = stored.select(F.explode(pieces_of_row()).alias("piece"), "part", "block").distinct()
    write_table(pieces.repartitionByRange("piece", "part", "block").sortWithinPartitions("piece"),
                f"{target}/pieces/segment={segment}")
    if removed is not None:
        write_table(removed.select("expense_id").distinct(), f"{target}/removed/segment={segment}")
    spark.createDataFrame([(segment,)], "segment long").coalesce(1).write.mode("append").parquet(f"{target}/finished")


def index_changes(changes: DataFrame, target: str) -> None:
    """Bring the index in ``target`` up to date with the rows of :func:`spendspark.operators.versions.ledger_changes`.

    They are read several times, so store them first if finding them takes long.
    """
    index_expenses(changes.where("change in ('added', 'after')"), target, changes.where("change in ('removed', 'before')"))


def parts_with(spark: SparkSession, target: str, q: str) -> dict[int, list[int]]:
    """The parts, by segment, that have a block with every piece of ``q``; a shorter ``q`` begins a piece."""
    text = spark.sql("SELECT upper(lower(:q))", args={"q": q}).first()[0]
    finished = [row["segment"] for row in spark.read.schema("segment long").parquet(f"{target}/finished").collect()]
    pieces = spark.read.schema(f"piece string, {PLACE}, block long").parquet(f"{target}/pieces").where(
        F.col("segment").isin(finished))
    wanted = sorted({text[i:i + PIECE] for i in range(len(text) - PIECE + 1)})
    if wanted:
        pieces = pieces.where(F.col("piece").isin(wanted)).groupBy("segment", "part", "block").count().where(
            F.col("count") == len(wanted))
    else:
        pieces = pieces.where(F.col("piece").startswith(text))
    found = {segment: [] for segment in finished}
    for row in pieces.select("segment", "part").distinct().collect():  # at most MOST_PARTS for each segment
        found[row["segment"]].append(row["part"])
    return found


def search_index(spark: SparkSession, target: str, q: str) -> DataFrame:
    """The indexed expenses whose description or category contains ``q`` (stripped), whatever the case."""
    places = [(F.col("segment") == segment) & F.col("part").isin(parts)
              for segment, parts in parts_with(spark, target, q.strip()).items() if parts]
    rows = spark.read.schema(f"{ROWS}, {PLACE}").parquet(f"{target}/rows").where(
        reduce(lambda a, b: a | b, places, F.lit(False))).where(search_predicate(q))
    removed = read_if_written(spark, f"{target}/removed", "expense_id long, segment long")
    if removed is not None:
        finished = spark.read.schema("segment long").parquet(f"{target}/finished")
        last = removed.join(finished, "segment").groupBy("expense_id").agg(F.max("segment").alias("gone"))
        rows = rows.join(last, "expense_id", "left").where("gone is null or segment >= gone")
    return rows.select(LIST_COLUMNS)


# DuckDB reference for a search for 'cylinder'.
INDEXED_SEARCH_SQL = """
SELECT expense_id, user_id, expense_date, category, amount, description, payment_method FROM expenses
WHERE strpos(lower(coalesce(description, '')), 'cylinder') > 0 OR strpos(lower(category), 'cylinder') > 0
"""
