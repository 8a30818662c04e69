"""Block-wise ranking and floored running totals equal their one-task definitions.

Inputs are generated with one very large group, so the group spans several
range blocks, plus many small groups and repeated order values.
"""

from __future__ import annotations

import random
from decimal import Decimal

from pyspark.sql import Window
from pyspark.sql import functions as F

from spendspark.operators.ordered import floored_running_total, rank_within


def _rows(seed: int, n: int = 3000):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        user = 1 if rng.random() < 0.4 else rng.randint(2, 60)
        rows.append((i, user, rng.randint(0, 30), rng.choice([-3, -1, 0, 2, 5, 7])))
    return rows


def test_rank_within_equals_row_number(spark):
    for seed in (1, 2):
        df = spark.createDataFrame(_rows(seed), "id long, user_id long, day int, v int")
        spec = (("day", True), ("id", False))
        order = [F.col("day").desc(), F.col("id").asc()]
        got = rank_within(df, ["user_id"], spec, group_sums={"total_v": "v"})
        want = df.withColumn("rank", F.row_number().over(Window.partitionBy("user_id").orderBy(*order)))
        want = want.withColumn("total_v", F.sum("v").over(Window.partitionBy("user_id")))
        assert sorted(map(tuple, got.select("id", "rank", "total_v").collect())) == \
            sorted(map(tuple, want.select("id", "rank", "total_v").collect()))


def test_floored_running_total_equals_sequential_fold(spark):
    for seed in (3, 4):
        rows = _rows(seed)
        starts = {u: Decimal(random.Random(u).randint(0, 20)) for u in {r[1] for r in rows}}
        df = spark.createDataFrame([(i, u, Decimal(v), starts[u]) for i, u, _, v in rows],
                                   "id long, user_id long, delta decimal(18,2), start decimal(28,2)")
        got = {r["user_id"]: r["final"] for r in
               floored_running_total(df, ["user_id"], [F.col("id").asc()], "start", "delta").collect()}
        want = {}
        for i, u, _, v in sorted(rows):
            b = want.get(u, starts[u])
            want[u] = max(Decimal(0), b + Decimal(v))
        assert got == want


def test_a_busy_user_with_a_large_id_is_split_over_tasks(spark):
    busy = 178_283_742_141_405_100
    df = spark.createDataFrame([(i, busy if u == 1 else u, d, v) for i, u, d, v in _rows(5, 4000)],
                               "id long, user_id long, day int, v int")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        tasks = (rank_within(df, ["user_id"], (("day", True), ("id", False))).where(F.col("user_id") == busy)
                 .groupBy(F.spark_partition_id()).count().collect())
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert len(tasks) >= 3
    assert max(r["count"] for r in tasks) < sum(r["count"] for r in tasks) * 0.6


def test_rows_without_a_value_are_ranked_too(spark):
    df = spark.createDataFrame([(1, 7, None), (2, 7, 3), (3, 7, None), (4, 7, 5)], "id long, user_id long, day int")
    ranks = {r["id"]: r["rank"] for r in rank_within(df, ["user_id"], (("day", True), ("id", False))).collect()}
    assert ranks == {4: 1, 2: 2, 1: 3, 3: 4}
