"""Rows made up for the tests of the operators on training text."""

from __future__ import annotations

import random

import pytest

SYLLABLES = "the er in of and re ti on an es that with a to ing".split()


def sentence(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(words))


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Documents with nulls, blanks, copies, near copies, shared lines, one long text and a clashing column name."""
    rng = random.Random(3)
    rows: list[tuple] = [(1, None), (2, ""), (3, " \t\n "), (4, "one"), (5, "one"), (6, "\x1c  odd\r\n\x85space\n")]
    base, shared = sentence(rng, 300), "  A line of more than forty characters that MANY documents share. "
    rows += [(10 + i, base) for i in range(5)]
    rows += [(20 + i, base.replace(" ", "  ", i) + " end" * (i > 2)) for i in range(5)]
    rows += [(30 + i, f"{sentence(rng, 20)}\n{shared if i % 2 else shared.strip().upper()}\n{sentence(rng, 9)}") for i in range(8)]
    rows += [(50 + i, sentence(rng, rng.randint(1, 80))) for i in range(60)]
    rows += [(200, sentence(rng, 30_000)), (201, "x" * 20_000)]
    return spark.createDataFrame([(*r, "en" if r[0] % 9 else None, "n", "k") for r in rows],
                                 "doc_id long, text string, lang string, n string, line string").repartition(5)
