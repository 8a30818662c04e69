"""Ordered work inside a group without giving the whole group to one task.

One account may own a large share of the ledger. A window partitioned by
``user_id`` would sort and scan that account's rows in a single task, so full
per-user rankings and running values are computed in pieces instead: the rows
are cut into contiguous ranges of the group's order, each piece is handled by
its own task, and a small table of per-piece summaries gives each piece its
offset within the group.

* :func:`rank_within` cuts by the values of the leading sort columns (a date, a
  whole amount, a category and date), so a row's piece follows from the row.
* :func:`floored_running_total` has no such values to cut by and reads its
  pieces in one chain of steps, so ``repartitionByRange`` serves it directly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendspark.functions.orders import columns

BLOCK = "_block"
POS = "_pos"


def in_range_blocks(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """``df`` cut into sorted range blocks, with block id and in-order position columns."""
    spec = [F.col(k) for k in keys] + list(order)
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (df.repartitionByRange(n, *spec)
              .sortWithinPartitions(*spec)
              .withColumn(BLOCK, F.spark_partition_id())
              .withColumn(POS, F.monotonically_increasing_id()))


def leading_values(df: DataFrame, spec) -> list[tuple[Column, bool]]:
    """What rows are cut by for the order ``spec``: (value, descending) pairs that never run against it.

    Text is taken as it is and refined by the next sort column; a number is
    rounded down to a whole one, and a date stands for itself. Either ends the list.
    """
    kinds = {f.name: f.dataType for f in df.schema.fields}
    values = []
    for name, desc in spec:
        if isinstance(kinds[name], T.StringType):
            values.append((F.col(name), desc))
            continue
        values.append((F.floor(name) if isinstance(kinds[name], T.NumericType) else F.col(name), desc))
        break
    return values


def rank_within(df: DataFrame, keys: Sequence[str], spec, name: str = "rank",
                group_sums: dict[str, str] | None = None) -> DataFrame:
    """Add ``name``: the 1-based position of each row within its ``keys`` group in order ``spec``.

    ``spec`` is a tuple of (column, descending) pairs and must be a total
    order within a group (end it with a unique column). Equals
    ``row_number().over(Window.partitionBy(keys).orderBy(spec))``, without
    sending a large group to one task:

    1. Rows are counted per group and :func:`leading_values`, combined before
       the shuffle. Running sums of these counts say how many rows of the group
       come before each piece.
    2. Rows are shuffled once, by group and leading values, numbered there, and
       joined with those offsets on the same key.

    ``group_sums`` maps new column names to columns whose sum over the whole
    group is added to every row of it, computed the same way.
    """
    keys = list(keys)
    sums = dict(group_sums or {})
    values = leading_values(df, spec)
    # A struct compares its null fields as equal, so rows without a value stay in the join.
    pieces = df.withColumn(BLOCK, F.struct(*[value.alias(f"v{i}") for i, (value, _) in enumerate(values)]))
    order = [F.col(f"{BLOCK}.v{i}").desc() if desc else F.col(f"{BLOCK}.v{i}").asc()
             for i, (_, desc) in enumerate(values)]
    group = Window.partitionBy(*keys)
    earlier = group.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    counts = pieces.groupBy(*keys, BLOCK).agg(F.count(F.lit(1)).alias("_n"),
                                              *[F.sum(source).alias(f"_{c}") for c, source in sums.items()])
    offsets = counts.select(*keys, BLOCK, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"),
                            *[F.sum(f"_{c}").over(group).alias(c) for c in sums])
    local = Window.partitionBy(*keys, BLOCK).orderBy(*columns(spec))
    ranked = pieces.withColumn("_local", F.row_number().over(local)).join(offsets, [*keys, BLOCK])
    return ranked.select(*df.columns, (F.col("_local") + F.col("_before")).cast("int").alias(name), *sums)


def floored_running_total(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                          start: str, delta: str, name: str = "final") -> DataFrame:
    """Per group, fold ``b = max(0, b + delta)`` over rows in ``order`` from ``start``.

    Returns one row per group with ``keys``, ``start`` and the final balance
    ``name``. Uses the identity ``b_n = S_n - min(0, min_k S_k)`` where ``S_k``
    is ``start`` plus the first ``k`` deltas, so the fold needs only a prefix
    sum and its minimum. Both are computed per range block and combined
    across blocks with block offsets. ``start`` must be the same on every
    row of a group and not below 0.
    """
    keys = list(keys)
    blocked = in_range_blocks(df, keys, order)
    local = Window.partitionBy(BLOCK, *keys).orderBy(POS).rowsBetween(Window.unboundedPreceding, 0)
    blocked = blocked.withColumn("_prefix", F.sum(delta).over(local))
    blocks = (blocked.groupBy(BLOCK, *keys)
                     .agg(F.first(start).alias("_start"), F.sum(delta).alias("_sum"),
                          F.min("_prefix").alias("_min")))
    before = Window.partitionBy(*keys).orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_offset", F.coalesce(F.sum("_sum").over(before), F.lit(0)))
    per_group = (blocks.groupBy(*keys)
                       .agg(F.first("_start").alias(start), F.sum("_sum").alias("_total"),
                            F.min(F.col("_offset") + F.col("_min")).alias("_lowest")))
    final = (F.col(start) + F.col("_total")
             - F.least(F.lit(0), F.col(start) + F.col("_lowest")))
    return per_group.select(*keys, start, final.alias(name))
