"""Vector operators against all pairs, on made-up vectors."""

from collections import defaultdict

import numpy as np
import pytest

from spendspark.llm import vectors
from spendspark.llm.components import spanning_links


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(30, 24))
    found = [(i, (centres[i % 30] * (1 + i % 3) + rng.normal(size=24) * 0.03 * (i % 7)).tolist(), i % 3) for i in range(900)]
    found += [(1000 + i, found[5][1], 2) for i in range(60)]  # copies
    nan, inf = float("nan"), float("inf")
    return found + [(2000, None, 1), (2001, [0.0] * 24, 1), (2002, [nan] + [1.0] * 23, 1), (2003, [inf] + [1.0] * 23, 1),
                    (2004, [None] + [1.0] * 23, 1), (2005, found[0][1], None), (2006, [], 1), (2007, [1.0, 2.0], 1), (2008, [2.0, 4.0], 1)]


@pytest.fixture(scope="module")
def frame(spark, rows):
    return spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<double>, label int, n string")


@pytest.mark.parametrize("block", [4096, 16])  # small blocks split every larger bucket
def test_near_duplicates_match_all_pairs(frame, rows, block, monkeypatch):
    monkeypatch.setattr(vectors, "BLOCK", block)
    got = {r.vec_id: r for r in vectors.near_duplicates(frame).collect()}
    assert len(got) == len(rows)
    good = [r for r in rows if r[0] < 2000]
    x, label = np.array([r[1] for r in good]), np.array([r[2] for r in good])
    x /= np.linalg.norm(x, axis=1)[:, None]
    links = (x @ x.T >= 0.98) & (label[:, None] == label)
    np.fill_diagonal(links, False)
    component = spanning_links(len(good), *np.nonzero(links))
    wrong = sum(got[r[0]].n_links != n or got[r[0]].component_id != good[c][0] for r, n, c in zip(good, links.sum(1), component))
    assert links.sum() > 1000 and wrong <= 0.01 * len(good)
    assert all((got[i].n_links, got[i].component_id, got[i].kept) == (0, i, True) for i in range(2000, 2007))
    assert got[2008].component_id == 2007 and got[2008].n_links == 1


def test_nearest_reach_the_recall_of_a_full_search(frame, rows):
    found = defaultdict(list)
    for r in vectors.nearest(frame, frame.where("vec_id % 20 = 0"), count=20).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.vec_id, r.score))
    good = [r for r in rows if r[0] < 2000 or r[0] == 2005]
    ids, x, hits = np.array([r[0] for r in good]), np.array([r[1] for r in good]), []
    for query in ids[ids % 20 == 0]:
        score = (x * x[ids == query][0]).sum(1)
        score[ids == query] = -np.inf
        best = np.lexsort((ids, -score))[:20]
        hits.append(len({*ids[best].tolist()} & {i for i, _ in found[query]}) / 20)
        assert [s for _, s in found[query]] == sorted((s for _, s in found[query]), reverse=True)
    assert len(found) == len(hits) and np.mean(hits) >= 0.9


def test_empty_tables(frame):
    none = frame.where("false")
    assert vectors.near_duplicates(none).count() == vectors.nearest(none, none).count() == vectors.nearest(frame, none).count() == 0
