"""Hard negatives for contrastive training, found with the threshold algorithm over sorted components."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendspark.llm.tasks import stored

#: Anchors and candidates that meet in one task.
ANCHOR_BLOCK, BLOCK = 1024, 16_384
#: Components are scored as whole multiples of one part in SCALE.
SCALE = 256
FIRST_DEPTH = 32


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 10,
                   window: tuple[int, int] = (30, 90), id_col: str = "vec_id", vector_col: str = "embedding",
                   label_col: str = "label") -> DataFrame:
    """For each anchor and each of its positives, the most similar rows of other labels that are not too similar.

    Components x count as floor(256 x), and a row's score is its inner product with
    the anchor; ties go to the smaller id. An anchor's positives are the first
    ``positives`` rows of its label. The negatives of a positive are the first ``negatives``
    rows of other labels whose score lies within ``window``, in percent of the positive's.

    Returns ``anchor_id, positive_id, rank`` (from 1), ``negative_id, positive_score,
    negative_score``. Rows with a null id, label or vector, or with null or non-finite
    components take no part; of rows that share an id, one does. Anchors meet only
    vectors of their own length. A score beyond a long is held at its end.

    Rows and anchors are dealt into blocks by a hash, and every block of anchors meets every
    block of rows in a task of its own, once for the positives and once for the negatives.
    """
    named = {"id": F.col(f"`{id_col}`").cast("long"), "label": F.col(f"`{label_col}`").cast("string"),
             "vector": F.col(f"`{vector_col}`").cast("array<double>")}
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    pick = lambda df: stored(df.select(*(c.alias(name) for name, c in named.items())).where(
        F.col("id").isNotNull() & F.col("label").isNotNull() & finite).groupBy("id").agg(
        F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*"), "vectors")
    rows, asked = pick(vectors), pick(anchors)

    def nearest_of_label(candidates: pd.DataFrame, some: pd.DataFrame) -> pd.DataFrame:
        found = []
        for label, anchors in some.groupby("label"):
            lists = SortedLists(candidates[candidates["label"] == label])
            for anchor in anchors.itertuples():
                for at, score in lists.search(anchor.vector, lists.ids != anchor.id, [(None, None)], positives):
                    found.append(pd.DataFrame({"anchor_id": anchor.id, "positive_id": lists.ids[at], "positive_score": score}))
        return pd.concat(found) if found else pd.DataFrame()

    first = lambda group, score, row: F.row_number().over(Window.partitionBy(*group).orderBy(F.desc(score), row))
    near = meet(rows, asked, nearest_of_label, "anchor_id long, positive_id long, positive_score long").withColumn(
        "rank", first(["anchor_id"], "positive_score", "positive_id")).where(F.col("rank") <= positives)
    near = near.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("near"))
    near = near.select("id", F.col("near.positive_id").alias("positive_ids"), F.col("near.positive_score").alias("scores"))
    asked = stored(asked.join(near, "id"), "positives")
    low, high = window

    def negatives_of(candidates: pd.DataFrame, some: pd.DataFrame) -> pd.DataFrame:
        found, lists = [], SortedLists(candidates)
        for anchor in some.itertuples():
            bounds = [(-(-low * s // 100), high * s // 100) for s in map(int, anchor.scores)]
            windows = lists.search(anchor.vector, lists.labels != anchor.label, bounds, negatives)
            for positive, own, (at, score) in zip(anchor.positive_ids, anchor.scores, windows):
                found.append(pd.DataFrame({"anchor_id": anchor.id, "positive_id": positive, "negative_id": lists.ids[at],
                                           "positive_score": own, "negative_score": score}))
        return pd.concat(found) if found else pd.DataFrame()

    return (meet(rows, asked, negatives_of, "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long")
            .withColumn("rank", first(["anchor_id", "positive_id"], "negative_score", "negative_id"))
            .where(F.col("rank") <= negatives)
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))


def meet(rows: DataFrame, asked: DataFrame, found: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """What ``found`` returns for each block of ``rows`` and each block of ``asked``."""
    blocks, columns = (-(-df.count() // size) or 1 for df, size in ((rows, BLOCK), (asked, ANCHOR_BLOCK)))
    deal = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    spread = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    known = rows.select("*", deal(blocks).alias("i"), spread(columns).alias("j"))
    new = asked.select("*", spread(blocks).alias("i"), deal(columns).alias("j"))
    names = [column.split()[0] for column in schema.split(", ")]

    def run(candidates: pd.DataFrame, anchors: pd.DataFrame) -> pd.DataFrame:
        parts = [pd.DataFrame({name: pd.Series(dtype="int64") for name in names})]
        for length, some in anchors.groupby(anchors["vector"].map(len)):
            parts.append(found(candidates[candidates["vector"].map(len) == length], some))
        return pd.concat([p for p in parts if len(p)] or parts[:1])[names]

    return known.groupBy("i", "j").cogroup(new.groupBy("i", "j")).applyInPandas(run, schema)


class SortedLists:
    """Rows of one length, with their order along each component."""

    def __init__(self, rows: pd.DataFrame) -> None:
        rows = rows.sort_values("id")
        self.ids, self.labels = rows["id"].to_numpy(), rows["label"].to_numpy()
        self.rows = whole(np.stack(rows["vector"].to_list())) if len(rows) else np.zeros((0, 0))
        self.order = np.argsort(self.rows, axis=0, kind="stable")
        self.largest = np.abs(self.rows).max(initial=0)

    def search(self, vector: np.ndarray, allowed: np.ndarray, windows: list[tuple[int | None, int | None]],
               count: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each window of scores, the first ``count`` allowed rows in it: their places and scores.

        Each component's list is read from the end where the anchor gains most. What is
        met there is scored at once. A row not met yet can't score more than the
        last values read would together, so when that falls below the last place of every
        window, no better row is left. The depth doubles, and at the full depth all rows are met.
        """
        n, anchor = len(self.ids), whole(np.asarray(vector, float))
        axes = np.flatnonzero(anchor)
        up, lists = anchor[axes] > 0, self.order[:, axes] if n else self.order
        met, score = np.zeros(n, bool), np.zeros(n, np.int64)
        depth = done = 0
        while depth < n:
            depth = min(n, 2 * depth or FIRST_DEPTH)
            now = met.copy()
            now[lists[n - depth:n - done, up]] = True
            now[lists[done:depth, ~up]] = True
            if depth == n:
                now[:] = True
            fresh = np.flatnonzero(now & ~met)
            score[fresh], met, done = self.scores(fresh, anchor), now, depth
            last = np.where(up, lists[n - depth], lists[depth - 1])
            bound = float(anchor[axes] @ self.rows[last, axes])
            bound += 1e-12 * abs(bound)  # sums too large for a double are rounded
            if depth < n and all(bound < self.last_place(score[met & allowed], window, count) for window in windows):
                break
        found, ready = [], np.flatnonzero(met & allowed)
        for low, high in windows:
            at = ready[inside(score[ready], low, high)]
            at = at[np.argsort(-score[at], kind="stable")[:count]]
            found.append((at, score[at]))
        return found

    def scores(self, at: np.ndarray, anchor: np.ndarray) -> np.ndarray:
        """Exact inner products: in doubles where they hold every sum, else in whole numbers of any size."""
        if self.largest * np.abs(anchor).sum() < 2 ** 53:
            return (self.rows[at] @ anchor).astype(np.int64)
        anchor, most = [int(x) for x in anchor], np.iinfo(np.int64).max
        return np.array([max(-most, min(most, sum(int(x) * a for x, a in zip(row, anchor)))) for row in self.rows[at]], np.int64)

    @staticmethod
    def last_place(score: np.ndarray, window: tuple[int | None, int | None], count: int) -> float:
        """The score that a further row has to reach to enter a window."""
        low, high = window
        if low is not None and low > high:
            return np.inf
        score = score[inside(score, low, high)]
        return np.partition(score, -count)[-count] if len(score) >= count else -np.inf if low is None else low


def inside(score: np.ndarray, low: int | None, high: int | None) -> np.ndarray:
    return np.ones(len(score), bool) if low is None else (score >= low) & (score <= high)


def whole(vector: np.ndarray) -> np.ndarray:
    """Components as whole multiples of one part in SCALE, rounded down."""
    with np.errstate(over="ignore"):
        return np.nan_to_num(np.floor(SCALE * vector))
