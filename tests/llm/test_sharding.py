"""Balanced shards on made-up rows."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from spendspark.llm.sharding import balanced_shards, write_shards


@pytest.fixture(scope="module")
def rows(spark):
    sizes = [(i * 7 % 501, 1 + i * i % 97) for i in range(500)] + [(3, 5), (3, 5), (None, 8), (None, 9), (1000, 900)]
    return spark.createDataFrame([(*r, "s", 7) for r in sizes], "doc_id long, n long, shard string, row int").repartition(6)


def test_shards_are_contiguous_and_of_nearly_equal_size(rows):
    got = balanced_shards(rows, F.col("n"), 5).collect()
    assert len(got) == rows.count() and got[0].row == 7
    assert sorted((r.doc_id or -1, r.n) for r in got) == sorted((r.doc_id or -1, r.n) for r in rows.collect())
    shards, share = defaultdict(list), sum(r.n for r in got) / 5
    for r in sorted(got, key=lambda r: (r.shard, r.slot)):
        shards[r.shard].append(r)
    assert sorted(shards) == list(range(5))
    for some in shards.values():
        assert [r.slot for r in some] == list(range(len(some)))
        assert abs(sum(r.size for r in some) - share) < 900
    ids = [-1 if r.doc_id is None else r.doc_id for s in range(5) for r in shards[s]]
    assert ids == sorted(ids)


def test_only_spark_expressions_are_used(rows):
    plan = balanced_shards(rows, F.col("n"), 5)._jdf.queryExecution().executedPlan().toString()
    assert not any(word in plan for word in ("Python", "Arrow", "Pandas"))


def test_small_and_empty_tables(spark, rows):
    assert balanced_shards(rows.where("false"), F.col("n"), 4).count() == 0
    one = balanced_shards(rows.where("doc_id = 1000"), F.col("n"), 4).collect()
    assert len(one) == 1 and 0 <= one[0].shard < 4 and one[0].slot == 0


def test_written_shards_hold_their_rows_in_order(spark, rows, tmp_path):
    sharded = balanced_shards(rows, F.col("n"), 3)
    write_shards(sharded, f"{tmp_path}/shards")
    for shard in range(3):
        slots = [r.slot for r in spark.read.parquet(f"{tmp_path}/shards/shard={shard}").collect()]
        assert len(slots) > 50 and sorted(slots) == list(range(len(slots)))
