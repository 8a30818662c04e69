"""Hard negatives against all pairs, on made-up vectors."""

import numpy as np
import pytest

from spendspark.llm import negatives
from spendspark.llm.negatives import hard_negatives

KIND = "vec_id long, embedding array<double>, label int, row string"


def plain(rows, anchors):
    """All scores of every anchor, sorted; components are whole numbers of any size."""
    whole = {i: [int(np.floor(256 * x)) for x in v] for i, v, _ in rows}
    label, found = {i: kind for i, _, kind in rows}, set()
    for a in anchors:
        score = {i: sum(x * y for x, y in zip(v, whole[a])) for i, v in whole.items() if i != a and len(v) == len(whole[a])}
        order = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in order if label[i] == label[a]][:5]:
            fit = [i for i in order if label[i] != label[a] and 30 * score[p] <= 100 * score[i] <= 90 * score[p]]
            found |= {(a, p, k, i, score[p], score[i]) for k, i in enumerate(fit[:10], 1)}
    return found


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(6, 12))
    found = [(i, (centres[i % 6] + rng.normal(size=12)).tolist(), i * i % 4) for i in range(700)]
    found += [(700 + i, found[10][1], i % 4) for i in range(40)]  # ties
    found += [(800, [0.0] * 12, 1), (801, [], 1), (802, [1.0, 2.0], 1), (803, [2.0, 4.0], 1), (804, [1.0, 1.0], 2)]
    return found + [(900 + i, (rng.normal(size=3) * 1e6).tolist(), i % 2) for i in range(40)]  # squares past 2 ** 53


@pytest.mark.parametrize("block", [16_384, 64])
def test_negatives_equal_all_pairs(spark, rows, block, monkeypatch):
    monkeypatch.setattr(negatives, "BLOCK", block)
    monkeypatch.setattr(negatives, "ANCHOR_BLOCK", block)
    nan = float("nan")
    odd = [(None, [1.0] * 12, 1), (1001, None, 1), (1002, [nan] * 12, 1), (1003, [None] * 12, 1), (1004, [1.0] * 12, None)]
    frame = spark.createDataFrame([(*r, "x") for r in [*rows, rows[0], *odd]], KIND)  # one row comes twice
    anchors = [i for i, _, _ in rows if i % 20 == 0 or i in (801, 802)]
    got = hard_negatives(frame, frame.where("vec_id % 20 = 0 or vec_id in (801, 802, 1001, 1004)"))
    want = plain(rows, anchors)
    assert len(want) > 1000 and {tuple(r) for r in got.collect()} == want


def test_empty_tables(spark, rows):
    frame = spark.createDataFrame([(*r, "x") for r in rows[:5]], KIND)
    none = frame.where("false")
    assert hard_negatives(none, none).count() == hard_negatives(frame, none).count() == hard_negatives(none, frame).count() == 0


def test_search_stops_before_it_has_met_all_rows(rows):
    import pandas as pd
    rng = np.random.default_rng(1)
    table = pd.DataFrame({"id": range(4000), "label": "a", "vector": list(rng.normal(size=(4000, 3)))})
    lists, met = negatives.SortedLists(table), []
    score = lists.scores
    lists.scores = lambda at, anchor: met.append(len(at)) or score(at, anchor)
    (at, _), = lists.search(np.array([3.0, 0.1, -0.1]), np.ones(4000, bool), [(None, None)], 5)
    assert len(at) == 5 and sum(met) < 2000
