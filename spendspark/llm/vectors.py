"""Near-duplicate vectors by cross-polytope hashing, and nearest neighbours by projected kd-trees."""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendspark.llm.components import connected_components, spanning_links
from spendspark.llm.tasks import stored, whole_groups

TABLES = 2
HASHES = 2
PROBES = 4
SEED = 11
#: Members of a bucket that one task compares at once; larger buckets are cut into blocks and every two blocks meet.
BLOCK = 4096
#: Queries and indexed vectors that meet in one task.
QUERY_BLOCK, INDEX_BLOCK = 4096, 16_384
LEAF = 64


def usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Rows whose vector can be compared: not null, not all zero, and without null or non-finite components."""
    vector = F.col(f"`{vector_col}`").cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return vectors.where(F.col(f"`{id_col}`").isNotNull() & finite & F.exists(vector, lambda x: x != 0))


def near_duplicates(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                    label_col: str = "label", min_cosine: float = 0.98) -> DataFrame:
    """Link vectors of one label whose cosine is at least ``min_cosine``, and group what is linked.

    Returns one row per row of ``vectors``: the id column, ``n_links`` (others
    linked directly), ``component_id`` (smallest id reachable) and ``kept``
    (whether that is its own). Rows with a null label, a null id, or a vector that
    is null, zero, or holds null or non-finite components link with nothing.
    Vectors of different lengths are never linked.

    Every link found is checked by its cosine in double precision. A pair at
    cosine 0.98 in 64 dimensions is found with a probability above 0.999, closer
    ones more surely. Equal vectors are one node until the end, so copies make no pairs.
    """
    key, vector = F.col(f"`{id_col}`"), F.col(f"`{vector_col}`").cast("array<double>")
    rows = usable(vectors.where(F.col(f"`{label_col}`").isNotNull()), id_col, vector_col).select(
        key.cast("long").alias("id"), F.col(f"`{label_col}`").cast("string").alias("label"), vector.alias("vector"))
    rows = stored(rows.withColumn("same", F.struct("label", F.xxhash64("vector", F.lit(1)).alias("x"),
                                                   F.xxhash64("vector", F.lit(2)).alias("y"))), "vectors")
    copies = rows.groupBy("same").agg(F.min("id").alias("node"), F.count("*").alias("copies"))
    nodes = stored(with_buckets(rows.join(copies.select(F.col("node").alias("id"), "copies"), "id").select(
        "id", "label", "vector", "copies")), "buckets")

    crowded = nodes.select("label", F.explode("buckets").alias("bucket")).groupBy("label", "bucket").agg(
        F.ceil(F.count("*") / BLOCK).alias("blocks"), F.count("*").alias("n")).where("n > 1")
    places = nodes.select("id", "label", F.explode("buckets").alias("bucket")).join(crowded, ["label", "bucket"]).select(
        "id", "bucket", "blocks", F.pmod(F.xxhash64("id"), "blocks").alias("own"))
    # Blocks i <= j meet in cell (i, j); a vector of block k goes to every cell that has k.
    places = places.select("id", "bucket", "own", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other"))
    cells = places.join(nodes, "id").select(
        "label", "bucket", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"),
        "own", "id", "vector", "copies", "buckets")
    keys = ["label", "bucket", "i", "j"]
    links = stored(cells.repartition(*keys).sortWithinPartitions(*keys).mapInPandas(
        lambda frames: compared(frames, keys, min_cosine), "a long, b long, n long"), "cosines")
    counts = links.groupBy("a").agg(F.sum("n").alias("n")).withColumnRenamed("a", "node")
    groups = connected_components(links.select("a", "b"))
    found = copies.join(counts, "node", "left").join(groups, "node", "left").select(
        "same", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "node").alias("component_id"))
    found = rows.select("id", "same").join(found, "same").select("id", "n_links", "component_id")
    own = key.cast("long")
    return vectors.select(key).join(found, own == F.col("id"), "left").select(
        key, F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", own).alias("component_id"),
        F.coalesce(F.col("component_id") == own, F.lit(True)).alias("kept"))


def hadamard(x: np.ndarray) -> np.ndarray:
    """Fast Walsh-Hadamard transform of each row; their length is a power of two."""
    n, h = x.shape[1], 1
    while h < n:
        x = x.reshape(len(x), -1, 2, h)
        x = np.stack([x[:, :, 0] + x[:, :, 1], x[:, :, 0] - x[:, :, 1]], axis=2).reshape(-1, n)
        h *= 2
    return x / math.sqrt(n)


def bucket_numbers(x: np.ndarray) -> np.ndarray:
    """The ``TABLES * PROBES`` buckets of each unit vector.

    A hash is the axis closest to the vector after three rounds of random signs
    and a Hadamard transform. A table joins ``HASHES`` of them and also probes
    the combinations that would have been hit next.
    """
    dims = 1 << max(1, (x.shape[1] - 1).bit_length())
    x = np.pad(x, ((0, 0), (0, dims - x.shape[1])))
    random, choices, found = np.random.default_rng(SEED), min(3, dims), []
    for table in range(TABLES):
        axes, loss = [], []
        for _ in range(HASHES):
            turned = x
            for signs in random.choice([-1.0, 1.0], (3, dims)):
                turned = hadamard(turned * signs)
            best = np.argsort(-np.abs(turned), axis=1, kind="stable")[:, :choices]
            size = np.take_along_axis(turned, best, 1)
            axes.append(2 * best + (size > 0))
            loss.append((np.abs(size[:, :1]) - np.abs(size)) ** 2)
        number, total = [], []
        for picks in product(range(choices), repeat=HASHES):
            code = np.full(len(x), table, np.int64)
            for axis, pick in zip(axes, picks):
                code = code * 2 * dims + axis[:, pick]
            number.append(code)
            total.append(sum(cost[:, pick] for cost, pick in zip(loss, picks)))
        first = np.argsort(np.stack(total, 1), axis=1, kind="stable")[:, :PROBES]
        found.append(np.take_along_axis(np.stack(number, 1), first, 1))
    return np.concatenate(found, axis=1)


def by_length(vectors: pd.Series) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions and unit vectors, for each length that occurs."""
    lengths = vectors.map(len).to_numpy()
    for length in np.unique(lengths):
        at = np.flatnonzero(lengths == length)
        x = np.stack(vectors.iloc[at].to_list()).astype(np.float64)
        x /= np.abs(x).max(axis=1, keepdims=True)  # so that squares neither overflow nor vanish
        yield at, x / np.linalg.norm(x, axis=1, keepdims=True)


def with_buckets(nodes: DataFrame) -> DataFrame:
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for at, x in by_length(frame["vector"]) if len(frame) else ():
                yield frame.iloc[at].assign(buckets=list(bucket_numbers(x)))

    return nodes.mapInPandas(run, "id long, label string, vector array<double>, copies long, buckets array<long>")


def compared(frames: Iterator[pd.DataFrame], keys: list[str], min_cosine: float) -> Iterator[pd.DataFrame]:
    """Links within each cell: what each vector adds to its count, and as few links as connect them.

    A pair that meets in several buckets counts in the lowest one only.
    """
    for frame in whole_groups(frames, keys):
        for at, x in by_length(frame["vector"]):
            rows = frame.iloc[at]
            cell = rows[keys]
            starts = np.flatnonzero(np.r_[True, (cell.iloc[1:].to_numpy() != cell.iloc[:-1].to_numpy()).any(axis=1)])
            ids, copies, own = (rows[c].to_numpy() for c in ("id", "copies", "own"))
            buckets, mine = np.stack(rows["buckets"].to_list()), rows["bucket"].to_numpy()
            crossed = (rows["i"] != rows["j"]).to_numpy()
            count, links = np.zeros(len(rows), np.int64), []
            for start, end in zip(starts, [*starts[1:], len(rows)]):
                for row in range(start, end, 512):
                    a, b = np.nonzero(x[row:min(row + 512, end)] @ x[start:end].T >= min_cosine)
                    a, b = a + row, b + start
                    fresh = (a < b) & ((own[a] != own[b]) | ~crossed[a])
                    if fresh.any():
                        links.append((a[fresh], b[fresh]))
            if not links:
                continue
            found = []
            for a, b in links:
                lowest = np.full(len(a), np.iinfo(np.int64).max)
                for p, q in product(range(buckets.shape[1]), repeat=2):
                    same = buckets[a, p] == buckets[b, q]
                    lowest[same] = np.minimum(lowest[same], buckets[a[same], p])
                a, b = a[lowest == mine[a]], b[lowest == mine[a]]
                np.add.at(count, a, copies[b])
                np.add.at(count, b, copies[a])
                found.append((a, b))
            linked = np.flatnonzero(count)
            root = spanning_links(len(rows), *map(np.concatenate, zip(*found)))
            yield pd.DataFrame({"a": ids[linked], "b": ids[root[linked]], "n": count[linked]})


def nearest(vectors: DataFrame, queries: DataFrame, count: int = 20, certainty: float = 0.99,
            id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``count`` vectors of largest inner product for each query, itself left out.

    Returns ``query_id, rank`` (from 1), ``vec_id`` and ``score`` in double
    precision, ties to the smaller id. Rows with a null id, or a vector that is
    null, zero, or holds null or non-finite components take no part; a query
    meets only vectors of its own length. Repeated rows are separate candidates.

    Index and queries are cut into blocks, and every query block meets every
    index block in a task of its own. There, vectors are projected to a few
    dimensions and put into a kd-tree; a query takes them in order of projected
    distance until a chi-square test says that with probability ``certainty`` no
    closer one is left. One more component turns the largest inner product
    into the smallest distance. Of equal vectors only the first ``count + 1``
    can be among the nearest, so no more of them are indexed.
    """
    pick = lambda df: usable(df, id_col, vector_col).select(
        F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{vector_col}`").cast("array<double>").alias("vector"))
    copy = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    index = stored(pick(vectors).withColumn("copy", copy).where(F.col("copy") <= count + 1).drop("copy"), "index")
    asked = stored(pick(queries), "queries")
    size = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    n_index, n_asked, reach = index.select(F.count("*"), F.lit(asked.count()), F.max(size)).first()
    rows, columns = -(-n_index // INDEX_BLOCK) or 1, -(-n_asked // QUERY_BLOCK) or 1
    spread = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    deal = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    cells = index.select("id", "vector", F.lit(False).alias("asked"), deal(rows).alias("i"), spread(columns).alias("j")).unionAll(
        asked.select("id", "vector", F.lit(True), spread(rows).alias("i"), deal(columns)))

    def run(cell: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"query_id": [], "vec_id": [], "score": []})]
        lengths = cell["vector"].map(len)
        for _, same in cell.groupby(lengths):
            known, new = same[~same["asked"]].sort_values("id"), same[same["asked"]]
            if len(known) and len(new):
                tree = ProjectedTree(known["id"].to_numpy(), np.stack(known["vector"].to_list()), reach)
                found += [tree.search(q, np.asarray(v), count, certainty) for q, v in zip(new["id"], new["vector"])]
        return pd.concat(found).astype({"query_id": "int64", "vec_id": "int64"})

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (cells.groupBy("i", "j").applyInPandas(run, "query_id long, vec_id long, score double")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count)
            .select("query_id", "rank", "vec_id", "score"))


class ProjectedTree:
    """A kd-tree over stable projections of vectors, searched in order of projected distance."""

    DIMS = 6

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, reach: float) -> None:
        """``reach``: at least the largest squared length of any vector, the same for all trees."""
        self.reach = max(reach, 1e-300)
        rest = np.sqrt(np.maximum(self.reach - (vectors ** 2).sum(1), 0))
        self.plane = np.random.default_rng(SEED).normal(size=(vectors.shape[1] + 1, self.DIMS))
        flat = np.c_[vectors, rest] @ self.plane
        leaves, todo = [], [np.arange(len(ids))]
        while todo:
            at = todo.pop()
            if len(at) <= LEAF:
                leaves.append(np.sort(at))
                continue
            axis = np.ptp(flat[at], axis=0).argmax()
            at = at[np.argpartition(flat[at, axis], len(at) // 2)]
            todo += [at[:len(at) // 2], at[len(at) // 2:]]
        order = np.concatenate(leaves)
        self.ids, self.vectors = ids[order], vectors[order]
        self.starts = np.r_[0, np.cumsum([len(leaf) for leaf in leaves])]
        self.low = np.minimum.reduceat(flat[order], self.starts[:-1])
        self.high = np.maximum.reduceat(flat[order], self.starts[:-1])

    def search(self, query_id: int, query: np.ndarray, count: int, certainty: float) -> pd.DataFrame:
        """Verify whole leaves, nearest first, until the test holds for the ``count``-th best so far."""
        flat = query @ self.plane[:-1]
        gap = np.maximum(0, np.maximum(self.low - flat, flat - self.high))
        near = (gap ** 2).sum(1)
        order, length = np.argsort(near, kind="stable"), float(query @ query)
        best_ids, best = np.zeros(0, np.int64), np.zeros(0)
        step = 4
        for done in range(0, len(order), step):
            if len(best) == count:
                distance = max(self.reach + length - 2 * best[-1], 1e-300)
                if chi_square(near[order[done]] / distance, self.DIMS) >= certainty:
                    break
            at = np.concatenate([np.arange(self.starts[leaf], self.starts[leaf + 1]) for leaf in order[done:done + step]])
            at = at[self.ids[at] != query_id]
            ids = np.r_[best_ids, self.ids[at]]
            score = np.r_[best, (self.vectors[at] * query).sum(1)]
            first = np.lexsort((ids, -score))[:count]
            best_ids, best = ids[first], score[first]
        return pd.DataFrame({"query_id": query_id, "vec_id": best_ids, "score": best})


def chi_square(x: float, dims: int) -> float:
    """Probability that a chi-square variable with an even number of ``dims`` is at most ``x``."""
    term = total = 1.0
    for i in range(1, dims // 2):
        term *= x / 2 / i
        total += term
    return 1 - math.exp(-x / 2) * total
