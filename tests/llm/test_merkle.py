"""Manifests against a plain recursive version, on made-up rows."""

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from spendspark.llm import merkle


def digest(parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(leaves):
    levels = [leaves]
    while len(levels[-1]) > 1:
        levels.append([digest(levels[-1][i:i + 8]) for i in range(0, len(levels[-1]), 8)])
    return levels


def plain_proofs(leaves, received):
    """For each group and place: the group's root, the digest of all siblings, and the root they lead to."""
    groups = sorted(leaves, key=lambda g: (g is not None, g or ""))
    trees = {g: plain_tree(leaves[g]) for g in groups}
    top, found = plain_tree([trees[g][-1][0] for g in groups]), {}
    for number, g in enumerate(groups):
        for k, value in enumerate(received[g]):
            siblings = []
            for tree, place in ((trees[g], k), (top, number)):
                for level in tree[:-1]:
                    first = place - place % 8
                    left, right = level[first:place], level[place + 1:first + 8]
                    siblings += left + right
                    value, place = digest([*left, value, *right]), place // 8
            found[g, k] = (trees[g][-1][0], top[-1][0], digest(siblings), value, value == top[-1][0])
    return found


def test_proofs_equal_a_plain_tree(spark):
    sizes = {None: 9, "": 1, "a": merkle.LEAVES + 700, "b": 8, "\xe9": 65}  # one group has more than a block
    rows = [(i, g, f"{g}{i}", "clash") for g, n in sizes.items() for i in range(n)]
    text = lambda row, changed: None if row[0] == 3 else row[2] + "!" * changed
    docs = spark.createDataFrame([(*r[:2], text(r, False), text(r, r[0] % 5 == 0), r[3]) for r in rows],
                                 "doc_id long, lang string, text string, later string, tree string").repartition(5)
    docs = docs.withColumn("received", merkle.row_digest(F.col("doc_id"), F.col("later")))
    manifest = merkle.build(docs, merkle.row_digest(F.col("doc_id"), F.col("text")))
    got = merkle.prove(manifest, "received").collect()
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaves, received = ({g: [digest([field(r[0]), field(text(r, changed and r[0] % 5 == 0))]) for r in rows if r[1] == g]
                         for g in sizes} for changed in (False, True))
    want = plain_proofs(leaves, received)
    assert {(r.lang, r.doc_id): r[-5:] for r in got} == want and len(got) == len(rows)
    assert all(r.leaf == leaves[r.lang][r.doc_id] and r.tree == "clash" for r in got)
    assert all(r.verified == (r.doc_id % 5 != 0) for r in got)


def test_repeated_and_null_ids_and_an_empty_table(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (1, "b"), (None, "c"), (None, None)], "doc_id long, lang string")
    build = lambda df: merkle.prove(merkle.build(df, merkle.row_digest(F.col("doc_id"), F.col("lang")), group_col="lang"))
    got = build(docs).collect()
    assert len(got) == 5 and all(r.verified for r in got) and len({r.root for r in got}) == 1
    assert build(docs.where("false")).count() == 0


@pytest.mark.parametrize("levels", [1, 2, 3, 5])
def test_layout_gives_each_node_its_own_place_and_keeps_subtrees_together(levels):
    at = [merkle.address(levels, depth, np.arange(8 ** depth)) for depth in range(levels)]
    assert sorted(np.concatenate(at).tolist()) == list(range(merkle.nodes_in(levels)))
    if levels == 5:  # two levels on top, then 64 subtrees of three levels
        subtree = np.concatenate([at[2][5:6], at[3][40:48], at[4][320:384]])
        assert sorted(subtree.tolist()) == list(range(9 + 5 * 73, 9 + 6 * 73))
