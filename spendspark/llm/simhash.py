"""Near-duplicate documents by SimHash fingerprints, joined by walking a binary trie against itself."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendspark.llm.components import connected_components, spanning_links
from spendspark.llm.tasks import stored, whole_groups

BITS = 64
HASH_SEED = 42
#: Shingles hashed, and node pairs walked, in one vectorised step; they bound a task's memory, not its results.
SHINGLES_AT_ONCE = 1 << 16
PAIRS_AT_ONCE = 1 << 20


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle: int = 4, max_distance: int = 4) -> DataFrame:
    """Fingerprint whole texts and group those linked by at most ``max_distance`` differing bits.

    Returns one row per row of ``docs``: the id column, ``fingerprint`` (long)
    and ``component_id``, the smallest id reachable through links. A null,
    empty or blank text has fingerprint zero and is linked like any other.
    A null id stays in the result and never names a component while another
    id is there. Other columns of ``docs`` are not read.
    """
    prints = stored(fingerprints(docs, id_col, text_col, shingle), "fingerprints")
    classes = prints.groupBy("fingerprint").agg(F.min(id_col).alias("first_id"))
    near = connected_components(linked_fingerprints(classes.select("fingerprint"), max_distance))
    named = classes.join(near.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component"))
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = named.join(smallest, "component").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select(id_col, "fingerprint", "component_id")


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle: int) -> DataFrame:
    """SimHash of each whole text: ASCII lower case, words between ASCII white space, every shingle counted."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [simhash(t.as_py() or b"", shingle) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.array(prints, np.uint64).view(np.int64), pa.int64())],
                names=[id_col, "fingerprint"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, F.col(text_col).cast("binary")).mapInArrow(run, f"`{id_col}` {kind}, fingerprint long")


def simhash(text: bytes, shingle: int) -> int:
    """The fingerprint of one UTF-8 text; a bit is set if more than half of the shingles' hashes have it."""
    words = text.lower().split()
    if not words:
        return 0
    if len(words) <= shingle:
        return xxhash.xxh64_intdigest(b" ".join(words), HASH_SEED)
    line = b" ".join(words)
    starts = [0, *accumulate(len(w) + 1 for w in words)]
    spans = map(slice, starts, (end - 1 for end in starts[shingle:]))
    hashes = map(xxhash.xxh64_intdigest, map(line.__getitem__, spans), repeat(HASH_SEED))
    total, counts = len(words) - shingle + 1, np.zeros(BITS, np.int64)
    for done in range(0, total, SHINGLES_AT_ONCE):
        some = np.fromiter(hashes, np.uint64, min(SHINGLES_AT_ONCE, total - done))
        counts += np.unpackbits(some.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > total, bitorder="little").tobytes(), "little")


def linked_fingerprints(prints: DataFrame, max_distance: int) -> DataFrame:
    """Links ``a, b`` that connect all distinct fingerprints differing in at most ``max_distance`` bits.

    The bits are cut into ``max_distance + 1`` blocks on a ring. For any two
    fingerprints within the distance, some rotation of the ring has no
    difference in the first block, at most one in the first two, and so on
    (otherwise the blocks would hold more differences than there are). So each
    rotation is dealt out by its first block, and each task walks the trie of
    every such group against itself under that growing budget.
    """
    if not 0 <= max_distance < BITS:
        raise ValueError("max_distance must lie between 0 and 63")
    edges = [BITS * i // (max_distance + 1) for i in range(max_distance + 2)]
    turn = lambda by: (F.shiftleft("fingerprint", by).bitwiseOR(F.shiftrightunsigned("fingerprint", BITS - by))
                       if by else F.col("fingerprint"))
    turned = prints.select(F.inline(F.array(*(
        F.struct(F.lit(i).alias("rotation"), F.shiftrightunsigned(turn(start), BITS - (end - start)).alias("head")
                 if end - start < BITS else F.lit(0).cast("long").alias("head"), turn(start).alias("turned"))
        for i, (start, end) in enumerate(zip(edges, edges[1:]))))))
    widths = [end - start for start, end in zip(edges, edges[1:])]

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in whole_groups(frames, ["rotation", "head"]):
            for rotation, rows in frame.groupby("rotation"):
                values = np.sort(rows["turned"].to_numpy().view(np.uint64))
                order = widths[rotation:] + widths[:rotation]
                budget = np.repeat(np.arange(len(order)), order)
                near = near_classes(values, order[0], budget)
                moved = np.flatnonzero(near != np.arange(len(near)))
                back, rest = np.uint64(edges[rotation]), np.uint64((BITS - edges[rotation]) % BITS)
                own = ((values >> back) | (values << rest) if rotation else values).view(np.int64)
                yield pd.DataFrame({"a": own[near[moved]], "b": own[moved]})

    return turned.repartition("rotation", "head").sortWithinPartitions("rotation", "head").mapInPandas(
        run, "a long, b long")


def near_classes(values: np.ndarray, head: int, budget: np.ndarray) -> np.ndarray:
    """Walk the binary tries of sorted distinct ``values`` against themselves; one trie per ``head`` first bits.

    ``budget[d]`` is the most differences allowed among the bits up to ``d``.
    A trie node is a range of ``values``. Pairs of nodes go down together, one
    bit at a time, adding up differing bits; a pair over budget is dropped, two
    single leaves are compared at once, and two nodes already known to be
    connected need no further look. Returns for each value the smallest index
    it is connected to.
    """
    count, limit = len(values), int(budget[-1])
    root = np.arange(count)
    heads = values >> np.uint64(BITS - head) if head < BITS else values
    first = np.flatnonzero(np.r_[True, heads[1:] != heads[:-1]]) if count else np.zeros(0, np.int64)
    last = np.r_[first[1:], count] if count else first
    wide = last - first > 1
    stack = [(head, first[wide], last[wide], first[wide], last[wide], np.zeros(wide.sum(), np.int64))]
    while stack:
        depth, a, a_end, b, b_end, diff = stack.pop()
        if len(a) > PAIRS_AT_ONCE:
            half = len(a) // 2
            stack += [(depth, *(x[half:] for x in (a, a_end, b, b_end, diff))),
                      (depth, *(x[:half] for x in (a, a_end, b, b_end, diff)))]
            continue
        if depth == BITS or not len(a):
            continue
        ones = np.r_[0, np.cumsum((values >> np.uint64(BITS - 1 - depth)) & np.uint64(1), dtype=np.int64)]
        a_mid, b_mid = a_end - (ones[a_end] - ones[a]), b_end - (ones[b_end] - ones[b])
        cross = a != b
        parts = [(a, a_mid, b, b_mid, diff), (a_mid, a_end, b_mid, b_end, diff), (a, a_mid, b_mid, b_end, diff + 1),
                 tuple(x[cross] for x in (a_mid, a_end, b, b_mid, diff + 1))]
        a, a_end, b, b_end, diff = (np.concatenate(x) for x in zip(*parts))
        keep = (a < a_end) & (b < b_end) & (diff <= budget[depth]) & ((a != b) | (a_end - a > 1))
        a, a_end, b, b_end, diff = (x[keep] for x in (a, a_end, b, b_end, diff))
        leaves = (a_end - a == 1) & (b_end - b == 1)
        x, y = a[leaves], b[leaves]
        close = np.bitwise_count(values[x] ^ values[y]) <= limit
        if close.any():
            root = spanning_links(count, np.r_[np.arange(count), x[close]], np.r_[root, y[close]])
        edge = np.r_[0, np.cumsum(root[1:] != root[:-1])] if count else root
        known = (edge[a] == edge[a_end - 1]) & (edge[b] == edge[b_end - 1]) & (root[a] == root[b])
        rest = ~leaves & ~known
        stack.append((depth + 1, *(x[rest] for x in (a, a_end, b, b_end, diff))))
    return root
