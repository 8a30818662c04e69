"""Document quality learned from trusted good documents and unlabelled ones."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HIDDEN, STEPS, BATCH, RATE, DECAY, SEED = 8, 800, 512, 0.005, 1e-4, 5


def features(text: bytes | None) -> list[float]:
    """Shares of kinds of bytes, repetition of words and lines, and lengths, of a whole text."""
    text = text or b""
    count = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    words, lines, size = text.split(), text.split(b"\n"), max(1, len(text))
    upper, lower, digits = count[65:91].sum(), count[97:123].sum(), count[48:58].sum()
    stops, white, other = count[44] + count[46], count[9:14].sum() + count[32], count[128:].sum()
    n = max(1, len(words))
    distinct = Counter(words)
    shares = [upper / size, digits / size, stops / size, (size - upper - lower - digits - stops - white - other) / size,
              other / size, count[0xE0:].sum() / size, len(distinct) / n ** 0.9, max(distinct.values(), default=0) / n,
              sum(map(eq, words, words[1:])) / n, (size - white) / n / 10, len(set(lines)) / len(lines), np.log1p(n) / 5]
    return [*shares, *np.sqrt(np.maximum(shares, 0))]  # roots tell small shares apart


def fit(positive: np.ndarray, unlabelled: np.ndarray, prior: float) -> Callable[[np.ndarray], np.ndarray]:
    """A small network minimising the non-negative unbiased risk; returns its probability of being good.

    The risk of calling unlabelled rows bad, less what the good ones among them
    (a share of ``prior``) add to it, can't truly be negative. Where a batch says
    so, the network has begun to memorise it, and the step goes the other way.
    """
    random = np.random.default_rng(SEED)
    mean, spread = unlabelled.mean(0), unlabelled.std(0) + 1e-9
    scaled = lambda x: np.clip((x - mean) / spread, -8, 8)
    wide = positive.shape[1]
    weights = [random.normal(size=(wide, HIDDEN)) / wide ** 0.5, np.zeros(HIDDEN),
               random.normal(size=HIDDEN) / HIDDEN ** 0.5, np.zeros(1)]
    first, second = [0 * w for w in weights], [0 * w for w in weights]

    def forward(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.tanh(x @ weights[0] + weights[1])
        return hidden, 1 / (1 + np.exp(-np.clip(hidden @ weights[2] + weights[3], -30, 30)))

    def gradient(x: np.ndarray, hidden: np.ndarray, slope: np.ndarray) -> list[np.ndarray]:
        back = np.outer(slope, weights[2]) * (1 - hidden ** 2)
        return [x.T @ back, back.sum(0), hidden.T @ slope, np.array([slope.sum()])]

    good, mixed = scaled(positive), scaled(unlabelled)
    for step in range(1, STEPS + 1):
        p, u = random.integers(0, len(good), BATCH), random.integers(0, len(mixed), BATCH)
        (p_hidden, p_score), (u_hidden, u_score) = forward(good[p]), forward(mixed[u])
        bad_risk = -np.log1p(-u_score).mean() + prior * np.log1p(-p_score).mean()
        bad = [a - prior * b for a, b in zip(gradient(mixed[u], u_hidden, u_score / len(u)),
                                             gradient(good[p], p_hidden, p_score / len(p)))]
        if bad_risk >= 0:
            slopes = [a + prior * b for a, b in zip(bad, gradient(good[p], p_hidden, (p_score - 1) / len(p)))]
        else:
            slopes = [-a for a in bad]
        for k, slope in enumerate(slopes):
            slope = slope + DECAY * weights[k]
            first[k], second[k] = 0.9 * first[k] + 0.1 * slope, 0.999 * second[k] + 0.001 * slope ** 2
            weights[k] = weights[k] - RATE * first[k] / (1 - 0.9 ** step) / (
                np.sqrt(second[k] / (1 - 0.999 ** step)) + 1e-8)
    return lambda x: forward(scaled(x))[1]


def measured(texts: DataFrame, most: int) -> np.ndarray:
    """Features of up to ``most`` of the ``texts`` (columns ``id`` and ``text``), picked by a hash of the id."""
    share = min(1.0, 1.1 * most / max(1, texts.count()))
    picked = texts.where(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < int(share * (1 << 30)))

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame({"x": [features(text) for text in frame["text"]]})

    rows = picked.select("id", F.col("text").cast("binary")).mapInPandas(run, "x array<double>").limit(most).toPandas()
    return np.stack(rows["x"].to_list()) if len(rows) else np.zeros((0, 1))


def score(docs: DataFrame, labels: DataFrame, train: Column, id_col: str = "doc_id", text_col: str = "text",
          max_positives: int = 10_000, max_unlabelled: int = 20_000) -> DataFrame:
    """Score the quality of every whole text: the columns of ``docs`` and ``quality_score`` from 0 to 1.

    ``labels`` has the id column and ``quality``; ``train`` says, from the id, which
    rows may be learned from. Trusted positives are the texts labelled 1, the
    unlabelled ones are any texts; of the labels 0 only their share is used, as
    the estimate of the class prior. At most ``max_positives`` and
    ``max_unlabelled`` texts are learned from. Null and empty texts are scored
    as empty. Without a positive nothing can be learned, and every score is 0.5.
    """
    key = F.col(f"`{id_col}`")
    trusted = labels.where(train & F.col("quality").isNotNull()).select(key.alias("id"), "quality").distinct()
    texts = docs.where(train).select(key.alias("id"), F.col(f"`{text_col}`").alias("text"))
    prior = trusted.agg(F.avg("quality")).first()[0]
    positive = measured(texts.join(trusted.where("quality = 1").select("id"), "id", "left_semi"), max_positives)
    unlabelled = measured(texts, max_unlabelled)
    model = fit(positive, unlabelled, min(prior, 0.99)) if len(positive) and len(unlabelled) else None

    @F.pandas_udf("double")
    def predict(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for some in texts:
            yield pd.Series(model(np.array([features(text) for text in some])) if len(some) else [], dtype=float)

    result = predict(F.col(f"`{text_col}`").cast("binary")) if model else F.lit(0.5)
    return docs.withColumn("quality_score", result)
