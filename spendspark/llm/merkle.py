"""Merkle manifest of a dataset: one digest for all rows, and a proof for each of them.

Rows are the leaves of one tree for each group, in order of their id, and the groups'
roots are the leaves of one more tree. Eight neighbours are hashed into their parent.

Trees are cut into aligned blocks of ``HEIGHT`` levels of parents. The roots of a tree's blocks are
the leaves of its next blocks, and so on, so no task holds more than a block,
however large a group is. In a block, nodes have the van Emde Boas layout: the tree is
split at half its height, the top comes first and then each subtree below it, all
laid out the same way. A path from a leaf to the root so stays within few memory pages.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendspark.llm.tasks import stored
from spendspark.operators.ordered import BLOCK, POS, in_range_blocks

FAN = 8
HEIGHT = 4
LEAVES = FAN ** HEIGHT


class Manifest(NamedTuple):
    """``leaves``: a row for each dataset row; ``blocks``, ``groups``: stored tree blocks, from the leaves up."""

    leaves: DataFrame
    blocks: list[DataFrame]
    subroots: DataFrame
    groups: list[DataFrame]


def row_digest(*values: Column) -> Column:
    """SHA-256 of a row: for each value a dash if it is null, else its length in bytes, a colon and its text."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts)), 256)


def build(rows: DataFrame, digest: Column, id_col: str = "doc_id", group_col: str = "lang") -> Manifest:
    """The manifest of ``rows``, whose leaves are their ``digest`` (hex).

    ``leaves`` keeps all columns of ``rows`` as the struct ``row``, so select only what proofs
    should come back with. Groups are ordered with null first, then by bytes; rows
    within them by id, null first, and equal ids by digest. An empty table has no root.
    """
    named = rows.select(F.struct("*").alias("row"), digest.alias("digest"))
    group, key = f"row.`{group_col}`", f"row.`{id_col}`"
    placed = in_order(named, [group, key, "digest"])
    trees = placed.groupBy(F.col(group).alias("group")).agg(F.min("place").alias("tree"), F.count("*").alias("size"))
    leaves = placed.join(trees, F.col(group).eqNullSafe(F.col("group"))).select(
        "row", "digest", "tree", (F.col("place") - F.col("tree")).alias("place"), "size")
    blocks, subroots = build_blocks(leaves)
    # A tree's number is the place of its first row, so trees are in the order of their groups.
    subroots = stored(in_order(subroots.withColumnRenamed("tree", "group"), ["group"]).select(
        "group", "digest", "place", F.lit(0).cast("long").alias("tree"), F.lit(subroots.count()).alias("size")), "subroots")
    return Manifest(leaves, blocks, subroots, build_blocks(subroots)[0])


def in_order(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with ``place``, the number of rows before each in the given order, without one task for them all."""
    parts = stored(in_range_blocks(rows, order, []), "ordered")
    earlier = Window.orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)  # one row for each part
    offsets = parts.groupBy(BLOCK).agg(F.count("*").alias("n"), F.min(POS).alias("first")).select(
        BLOCK, "first", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    return parts.join(F.broadcast(offsets), BLOCK).select(
        *rows.columns, (F.col("before") + F.col(POS) - F.col("first")).alias("place"))


def build_blocks(leaves: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Blocks of all trees from ``tree, place, digest, size`` (leaves of the tree), and each tree's root."""
    levels = []
    while True:
        keyed = leaves.select("tree", F.floor(F.col("place") / LEAVES).alias("block"), "place", "digest", "size")
        levels.append(stored(keyed.groupBy("tree", "block").applyInPandas(
            built, "tree long, block long, size long, nodes binary, digest string"), "blocks"))
        lower = levels[-1].where(F.col("size") > LEAVES)
        if lower.isEmpty():
            tops = (level.where(F.col("size") <= LEAVES).select("tree", "digest") for level in levels)
            return levels, reduce(DataFrame.unionAll, tops)
        leaves = lower.select("tree", F.col("block").alias("place"), "digest", F.ceil(F.col("size") / LEAVES).alias("size"))


def nodes_in(levels: int) -> int:
    """Nodes of a full tree of so many levels."""
    return (FAN ** levels - 1) // (FAN - 1)


def address(levels: int, depth: int, index: np.ndarray) -> np.ndarray:
    """Where the van Emde Boas layout of a tree puts nodes, given by their depth and place within it."""
    if levels == 1:
        return np.zeros_like(index)
    top = levels // 2
    if depth < top:
        return address(top, depth, index)
    bottom, width = levels - top, FAN ** (depth - top)
    return nodes_in(top) + index // width * nodes_in(bottom) + address(bottom, depth - top, index % width)


def height_of(size: int) -> int:
    """Levels of parents in each block of a tree with ``size`` leaves."""
    return next((h for h in range(HEIGHT) if FAN ** h >= size), HEIGHT)


def parent(digests: list[str]) -> str:
    return sha256("".join(digests).encode()).hexdigest()


def built(leaves: pd.DataFrame) -> pd.DataFrame:
    """One block from its leaves."""
    tree, block, size = (int(leaves[c].iloc[0]) for c in ("tree", "block", "size"))
    height, level = height_of(size), leaves.sort_values("place")["digest"].to_list()
    nodes = np.zeros((nodes_in(height + 1), 32), np.uint8)
    for depth in range(height, -1, -1):
        nodes[address(height + 1, depth, np.arange(len(level)))] = np.frombuffer(bytes.fromhex("".join(level)), np.uint8).reshape(-1, 32)
        if depth:
            level = [parent(level[i:i + FAN]) for i in range(0, len(level), FAN)]
    return pd.DataFrame({"tree": [tree], "block": [block], "size": [size], "nodes": [nodes.tobytes()], "digest": level})


def paths(block: int, size: int, nodes: bytes) -> list[list[str]]:
    """For each leaf of a block, the siblings left and right of its path: a pair of texts for each level, from the leaf up."""
    height, count = height_of(size), min(LEAVES, size - block * LEAVES)
    table, steps = np.frombuffer(nodes, np.uint8).reshape(-1, 32), [[]]
    for depth in range(1, height + 1):
        width = -(-count // FAN ** (height - depth))
        level = table[address(height + 1, depth, np.arange(width))].tobytes().hex()
        digests = [level[at:at + 64] for at in range(0, len(level), 64)]
        steps = [["".join(digests[i - i % FAN:i]), "".join(digests[i + 1:i - i % FAN + FAN]), *steps[i // FAN]]
                 for i in range(width)]
    return steps


def fold(digest: str, path: list[str]) -> str:
    """The root that follows from a leaf's digest and the siblings on its path."""
    for left, right in zip(path[::2], path[1::2]):
        digest = parent([left, digest, right])
    return digest


def prove(manifest: Manifest, received: str | None = None) -> DataFrame:
    """Check every row against the root, by its proof.

    ``received`` names a column of the manifest's rows with the digest of the row as it was
    received; by default nothing has changed. Returns the columns of the rows with ``leaf``,
    ``subroot`` (of the group), ``root``, ``proof_sha256`` (digest of all siblings from the
    leaf to the root, left to right), ``folded_root`` (what the received row and
    the proof lead to) and ``verified`` (whether that is the root).
    """
    whole = reduce(DataFrame.unionAll, manifest.groups).where(F.col("size") <= LEAVES).select(
        "tree", F.array().cast("array<string>").alias("path"), F.col("digest").alias("subroot"), F.col("digest").alias("root"))
    to_root = with_paths(manifest.groups, whole).mapInPandas(children, CHILDREN).select(F.col("block").alias("place"), "path", "root")
    tops = manifest.subroots.join(to_root, "place").select(F.col("group").alias("tree"), "path", F.col("digest").alias("subroot"), "root")
    blocks = with_paths(manifest.blocks, tops)
    rows = manifest.leaves.select("tree", F.floor(F.col("place") / LEAVES).alias("block"), "place", "digest",
                                  F.col(f"row.`{received}`" if received else "digest").alias("received"), "row")

    def check(leaves: pa.Table, block: pa.Table) -> pa.Table:
        top = block.drop_columns(["digest"]).to_pylist()[0]
        steps = [path + top["path"] for path in paths(top["block"], top["size"], top["nodes"])]
        at = [steps[place % LEAVES] for place in leaves["place"].to_pylist()]
        folded = [fold(digest, path) for digest, path in zip(leaves["received"].to_pylist(), at)]
        text = lambda values: pa.array(values, pa.string())
        return pa.table({"row": leaves["row"], "leaf": leaves["digest"], "subroot": text([top["subroot"]] * len(at)),
                         "root": text([top["root"]] * len(at)), "proof_sha256": text([parent(path) for path in at]),
                         "folded_root": text(folded), "verified": pa.array([root == top["root"] for root in folded])})

    kind = manifest.leaves.schema["row"].dataType.simpleString()
    checked = rows.groupBy("tree", "block").cogroup(blocks.groupBy("tree", "block")).applyInArrow(
        check, f"row {kind}, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean")
    return checked.select("row.*", *checked.columns[1:])


CHILDREN = "tree long, block long, path array<string>, subroot string, root string"


def with_paths(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The lowest blocks with the ``path`` from each block's root to the root of all; ``tops`` has that of whole trees."""
    here = None
    for blocks in reversed(levels):
        highest = blocks.where(F.col("size") <= LEAVES).join(tops, "tree")
        if here is not None:
            below = here.mapInPandas(children, CHILDREN)
            highest = highest.unionByName(blocks.where(F.col("size") > LEAVES).join(below, ["tree", "block"]))
        here = highest
    return here


def children(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The blocks (or leaves) whose roots are the leaves of the given ones, with their paths."""
    for frame in frames:
        for top in frame.itertuples():
            found = [path + list(top.path) for path in paths(top.block, top.size, top.nodes)]
            yield pd.DataFrame({"tree": top.tree, "block": top.block * LEAVES + np.arange(len(found)), "path": found,
                                "subroot": top.subroot, "root": top.root})
