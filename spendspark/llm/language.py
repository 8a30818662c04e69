"""Language identification: piece probabilities per language, summed over every way to cut a word into pieces."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendspark.llm.tasks import read_bytes, stored, tokenizer_file

UNKNOWN = "und"
#: Runs of letters (and of signs like ², which count as no text by themselves).
WORD = re.compile(r"[^\W\d_]+")
START = chr(0x2581)  # marks the beginning of a word in the vocabulary
#: Probability of a letter that the vocabulary doesn't have.
FLOOR = 1e-8
#: Characters of words whose likelihoods a worker remembers before it starts anew.
REMEMBERED = 4_000_000
#: Words of up to so many letters are summed together, longer runs, as in scripts without spaces, one by one.
SHORT = 32
#: Probabilities are kept multiplied by this for each letter they cover, so that those of short words don't vanish.
PER_LETTER = 1e4


def read_pieces(model: bytes) -> dict[str, int]:
    """The vocabulary's pieces in lower case, numbered from 0."""
    pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
    text = {pieces.id_to_piece(i).lower() for i in range(pieces.get_piece_size())
            if not (pieces.is_control(i) or pieces.is_unknown(i) or pieces.is_byte(i))}
    return {p: i for i, p in enumerate(sorted(text))}


def words_of(text: str | None) -> list[str]:
    return WORD.findall((text or "").lower())


class Lattice:
    """All segmentations of words into pieces of a fixed vocabulary."""

    def __init__(self, pieces: dict[str, int]) -> None:
        self.pieces, self.letter, self.none = pieces, len(pieces), len(pieces) + 1
        self.longest = max(map(len, pieces), default=1)

    def by_length(self, words: list[str]) -> Iterator[tuple[list[int], list[tuple[int, int]], np.ndarray]]:
        """For words of each length: their positions, the spans a piece may take, and the piece at each span."""
        lengths = defaultdict(list)
        for i, word in enumerate(words):
            if len(word) <= SHORT:
                lengths[len(word) + 1].append(i)
        for n, at in lengths.items():
            spans = [(i, j) for j in range(1, n + 1) for i in range(max(0, j - self.longest), j)]
            find, missing = self.pieces.get, [self.letter if j - i == 1 else self.none for i, j in spans]
            yield at, spans, np.array([[find(word[i:j], m) for (i, j), m in zip(spans, missing)]
                                       for word in (START + words[k] for k in at)], np.int32)

    def table(self, probability: np.ndarray) -> np.ndarray:
        """Piece probabilities with one row for unknown letters and one for strings that are no piece."""
        langs, letters = probability.shape[1], np.fromiter(map(len, self.pieces), float, len(self.pieces))
        return np.vstack([probability * PER_LETTER ** letters[:, None], np.full((1, langs), FLOOR * PER_LETTER), np.zeros((1, langs))])

    def log_likelihood(self, words: list[str], table: np.ndarray) -> np.ndarray:
        """Log of the summed probability of all segmentations, by word and language."""
        found = np.zeros((len(words), table.shape[1]))
        for at, spans, ids in self.by_length(words):
            forward = np.zeros((spans[-1][1] + 1, len(at), table.shape[1]))
            forward[0] = 1
            for k, (i, j) in enumerate(spans):
                forward[j] += forward[i] * table[ids[:, k]]
            found[at] = np.log(forward[-1])
        for i, word in enumerate(words):
            if len(word) > SHORT:
                for found[i] in self.log_sums(START + word, table):  # the last sum stays
                    pass
        return found - np.log(PER_LETTER) * np.fromiter((len(word) + 1 for word in words), float, len(words))[:, None]

    def log_sums(self, run: str, table: np.ndarray, back: bool = False) -> Iterator[np.ndarray]:
        """Log sums for ever longer parts of a run, from its start, or from its end if ``back``.

        Only as many sums as the longest piece has letters are held, divided by the last of them.
        """
        window, log_total = np.ones((1, table.shape[1])), np.zeros(table.shape[1])
        yield log_total
        for j in range(1, len(run) + 1):
            ids = self.pieces_at(run, len(run) - j, 1) if back else self.pieces_at(run, j, -1)
            total = (window[:len(ids)] * table[ids]).sum(0)
            window = np.vstack([total, window[:self.longest - 1]]) / total
            log_total = log_total + np.log(total)
            yield log_total

    def pieces_at(self, run: str, place: int, step: int) -> list[int]:
        """The pieces that start (``step`` 1) or end (-1) at a place of a run, by length."""
        most = min(self.longest, len(run) - place if step > 0 else place)
        parts = (run[place:place + n] if step > 0 else run[place - n:place] for n in range(1, most + 1))
        return [self.pieces.get(part, self.none if len(part) > 1 else self.letter) for part in parts]

    def expected(self, words: list[str], langs: np.ndarray, counts: np.ndarray, table: np.ndarray) -> np.ndarray:
        """How often each language uses each piece, on average over all segmentations of its words."""
        used = np.zeros_like(table)
        for at, spans, ids in self.by_length(words):
            lang, n = langs[at], spans[-1][1]
            forward, backward = np.zeros((n + 1, len(at))), np.zeros((n + 1, len(at)))
            forward[0] = backward[n] = 1
            for k, (i, j) in enumerate(spans):
                forward[j] += forward[i] * table[ids[:, k], lang]
            for k, (i, j) in reversed(list(enumerate(spans))):
                backward[i] += backward[j] * table[ids[:, k], lang]
            weight = counts[at] / forward[n]
            for k, (i, j) in enumerate(spans):
                np.add.at(used, (ids[:, k], lang), forward[i] * table[ids[:, k], lang] * backward[j] * weight)
        for word, lang, count in zip(words, langs, counts):
            if len(word) > SHORT:
                run, own = START + word, table[:, [lang]]
                before, after = (np.concatenate(list(self.log_sums(run, own, back))) for back in (False, True))
                for i in range(len(run)):
                    ids = self.pieces_at(run, i, 1)
                    rest = after[len(run) - i - np.arange(1, len(ids) + 1)]
                    np.add.at(used, (ids, lang), own[ids, 0] * np.exp(before[i] + rest - before[-1]) * count)
        return used[:len(self.pieces)]


def learn(docs: DataFrame, pieces: dict[str, int], docs_per_language: int = 2000, steps: int = 3,
          id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> tuple[list[str], np.ndarray]:
    """Languages, and the probability of each piece (rows) in each of them (columns).

    Expectation-maximisation over the words of about ``docs_per_language``
    documents of each language, picked by a hash. Word counts stay in Spark; only
    counts by language and sums by piece and language, whose number the vocabulary
    bounds, come to the driver. Rows with a null text or language are left out.
    """
    key, lang, text = (F.col(f"`{c}`") for c in (id_col, lang_col, text_col))
    labelled = docs.where(lang.isNotNull() & text.isNotNull())
    sizes = labelled.groupBy(lang.alias("lang")).agg(F.count("*").alias("n")).collect()
    if not sizes:
        return [], np.zeros((len(pieces), 0))
    share = F.create_map(*(F.lit(x) for name, n in sizes for x in (name, int(min(1, docs_per_language / n) * (1 << 30)))))
    sample = labelled.where(F.pmod(F.xxhash64(key, text), F.lit(1 << 30)) < share[lang]).select(
        lang.alias("lang"), text.alias("text"))

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            counts = Counter((lang, word) for lang, text in zip(frame["lang"], frame["text"]) for word in words_of(text))
            yield pd.DataFrame([(*k, n) for k, n in counts.items()], columns=["lang", "word", "n"])

    words = stored(sample.mapInPandas(count, "lang string, word string, n long").groupBy("lang", "word").agg(
        F.sum("n").alias("n")), "words")
    langs = sorted(row[0] for row in words.select("lang").distinct().collect())
    lattice, probability = Lattice(pieces), np.full((len(pieces), len(langs)), 1 / len(pieces))
    for _ in range(steps):
        model = words.sparkSession.sparkContext.broadcast((pieces, lattice.table(probability)))

        def expect(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            pieces, table = model.value
            used = np.zeros((len(pieces), len(langs)))
            for frame in frames:
                lang = np.searchsorted(langs, frame["lang"].to_numpy(str))
                used += Lattice(pieces).expected(frame["word"].to_list(), lang, frame["n"].to_numpy(float), table)
            piece, lang = np.nonzero(used)
            yield pd.DataFrame({"piece": piece, "lang": lang, "n": used[piece, lang]})

        sums = words.mapInPandas(expect, "piece int, lang int, n double").groupBy("piece", "lang").agg(F.sum("n").alias("n"))
        sums = sums.toPandas()
        probability = np.full_like(probability, 0.01)
        probability[sums["piece"], sums["lang"]] += sums["n"]
        probability /= probability.sum(0)
    return langs, probability


def identify(docs: DataFrame, train: Column, pieces_file: str | None = None, id_col: str = "doc_id",
             text_col: str = "text", lang_col: str = "lang", **learning: int) -> DataFrame:
    """Predict the language of every whole text from rows where ``train`` holds.

    Returns the columns of ``docs`` with ``lang_pred``, ``lang_score``, the
    probability of that language given the text, all being equally likely
    before, and ``lang_fit``, the text's log-likelihood in that language per
    letter, which is low if no learned language explains it. A text that is null
    or has no letter is ``und`` with score 0 and the lowest fit, and so is every
    text if nothing is labelled. Only the text is used to predict.
    ``pieces_file`` defaults to ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names.
    """
    pieces = read_pieces(read_bytes(pieces_file or tokenizer_file("piece_bpe_32k.model")))
    langs, probability = learn(docs.where(train), pieces, id_col=id_col, text_col=text_col, lang_col=lang_col, **learning)
    model = docs.sparkSession.sparkContext.broadcast((pieces, Lattice(pieces).table(probability)))

    @F.pandas_udf("lang_pred string, lang_score double, lang_fit double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        pieces, table = model.value
        lattice, known, scores, chars = Lattice(pieces), {}, np.zeros((0, len(langs))), 0
        for texts in batches:
            found = []
            for begin in range(0, len(texts), 500):
                split = [words_of(text) for text in texts.iloc[begin:begin + 500]]
                if chars > REMEMBERED:
                    known, scores, chars = {}, np.zeros((0, len(langs))), 0
                new = list({word for words in split for word in words if word not in known}) if langs else []
                known.update(zip(new, range(len(known), len(known) + len(new))))
                chars += sum(map(len, new))
                scores = np.vstack([scores, lattice.log_likelihood(new, table)]) if new else scores
                for words in split:
                    if not langs or not any(map(str.isalpha, chain.from_iterable(words))):
                        found.append((UNKNOWN, 0.0, -np.inf))
                        continue
                    total = scores[[known[word] for word in words]].sum(0)
                    best = int(total.argmax())
                    found.append((langs[best], float(1 / np.exp(total - total[best]).sum()), float(total[best] / sum(map(len, words)))))
            yield pd.DataFrame(found, columns=["lang_pred", "lang_score", "lang_fit"])

    found = predict(F.col(f"`{text_col}`"))
    return docs.select(*(f"`{c}`" for c in docs.columns if c not in ("lang_pred", "lang_score", "lang_fit")), found.alias("_found")).select(
        "*", "_found.*").drop("_found")
