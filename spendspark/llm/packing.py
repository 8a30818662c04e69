"""Packing of tokenized documents into training sequences of a fixed length."""

from __future__ import annotations

import os
import zlib
from array import array
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from spendspark.llm.tasks import read_bytes, stored, tokenizer_file

#: Pieces that one group packs among themselves. Larger groups hardly fill sequences better.
GROUP = 16_384
#: Characters of words that a worker remembers before it starts anew; they take some 50 MB with their ids.
REMEMBERED = 3_000_000
#: Texts, and bytes of text, that are split into words at once; a longer text comes alone.
TEXTS_AT_ONCE, BYTES_AT_ONCE = 2000, 8_000_000
#: New words joined into one text for the tokenizer, for which many short texts are more work.
JOINED = 500
#: A sign after a letter starts a new token. Only letters that normalisation never takes apart are listed.
SIGN_AFTER_LETTER = r"([a-z\x{df}-\x{f6}\x{f8}-\x{ff}])([^\pL\pM\s])"


class WordTokenizer:
    """Token ids of words, for a tokenizer that splits lower-cased text at white space and between letters and other signs.

    Words repeat, so each is encoded once while it is remembered, and those that a batch of
    texts brings anew are encoded together.
    """

    def __init__(self, definition: bytes) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs as many workers as there are cores
        self.tokenizer = Tokenizer.from_str(definition.decode())
        self.tokenizer.encode_special_tokens = True
        suffix = self.tokenizer.model.end_of_word_suffix
        self.ends_word = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.ends_word[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith(suffix)]] = True
        self.forget()

    def forget(self) -> None:
        self.places: dict[str, int] = {}
        self.chars, self.ids = 0, pa.array([], pa.large_binary())

    def encode(self, texts: pa.Array) -> list[memoryview]:
        """Packed little-endian 32-bit ids of each text."""
        if not len(texts):
            return []
        split = pc.replace_substring_regex(pc.ascii_lower(pc.fill_null(texts, "")), SIGN_AFTER_LETTER, r"\1 \2")
        words = pc.split_pattern(pc.replace_substring(split, "\n", " "), " ")
        distinct = words.flatten().dictionary_encode()
        ids = self.look_up(distinct.dictionary.to_numpy(zero_copy_only=False).tolist()).take(distinct.indices)
        bounds = np.frombuffer(ids.buffers()[1], np.int64)[words.offsets.to_numpy() - words.offsets[0].as_py()].tolist()
        packed = memoryview(ids.buffers()[2] or b"")
        return [packed[a:b] for a, b in zip(bounds, bounds[1:])]

    def look_up(self, words: list[str]) -> pa.Array:
        """Packed ids of each of these distinct words, encoding those that are new."""
        if self.chars > REMEMBERED:
            self.forget()
        new = [w for w in words if w not in self.places]
        new.sort(key=str.isalpha)
        first = len(self.places)
        self.places.update(zip(new, range(first, first + len(new))))
        self.chars += sum(map(len, new))
        signs = sum(not w.isalpha() for w in new)
        self.ids = pa.concat_arrays([self.ids, self.one_by_one(new[:signs]), *(
            self.joined(new[at:at + JOINED]) for at in range(signs, len(new), JOINED))])
        return self.ids.take(pa.array(np.fromiter(map(self.places.__getitem__, words), np.int64, len(words))))

    def joined(self, words: list[str]) -> pa.Array:
        """Packed ids of words of letters. Each has at least one token that ends a word; if none has more, those part them."""
        ids = np.array(self.tokenizer.encode_batch_fast([" ".join(words)], add_special_tokens=False)[0].ids, np.uint32)
        ends = np.flatnonzero(self.ends_word[ids]) + 1
        if len(ends) != len(words):
            return self.one_by_one(words)
        return pa.Array.from_buffers(pa.large_binary(), len(words), [
            None, pa.py_buffer(4 * np.r_[0, ends].astype(np.int64)), pa.py_buffer(ids)])

    def one_by_one(self, words: list[str]) -> pa.Array:
        found = self.tokenizer.encode_batch_fast(words, add_special_tokens=False)
        return pa.array([array("I", e.ids).tobytes() for e in found], pa.large_binary())


def token_pieces(docs: DataFrame, capacity: int = 2048, tokenizer: str | None = None, end_id: int = 0,
                 id_col: str = "doc_id", text_col: str = "text", with_ids: bool = True) -> DataFrame:
    """Tokenize whole texts, each closed by ``end_id``, and cut those longer than ``capacity``.

    One row per piece: the id column, ``piece`` (from 0), ``start`` (ids of the
    document before it), ``length``, ``ids_crc32`` (of its packed little-endian unsigned 32-bit
    ids) and, unless ``with_ids`` is false, these ids as ``token_ids``. Without them, only
    lengths leave the workers. A null text is taken as empty and has ``end_id`` only.
    """
    definition = docs.sparkSession.sparkContext.broadcast(read_bytes(tokenizer or tokenizer_file("word_bpe_49k.json")))
    end, width = array("I", [end_id]).tobytes(), 4 * capacity

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordTokenizer(definition.value)
        for batch in chain.from_iterable(map(parts, batches)):
            texts = [bytes(ids) + end for ids in words.encode(batch.column(1))]
            cuts = [(row, at) for row, ids in enumerate(texts) for at in range(0, len(ids), width)]
            pieces = [texts[row][at:at + width] for row, at in cuts]
            columns = {
                id_col: batch.column(0).take(pa.array([row for row, _ in cuts], pa.int64())),
                "piece": pa.array([at // width for _, at in cuts], pa.int32()),
                "start": pa.array([at // 4 for _, at in cuts], pa.int64()),
                "length": pa.array([len(p) // 4 for p in pieces], pa.int64()),
                "ids_crc32": pa.array(map(zlib.crc32, pieces), pa.int64())}
            yield pa.RecordBatch.from_pydict(columns | ({"token_ids": pa.array(pieces, pa.binary())} if with_ids else {}))

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(f"`{id_col}`"), F.col(f"`{text_col}`")).mapInArrow(
        run, f"`{id_col}` {kind}, piece int, start long, length long, ids_crc32 long" + ", token_ids binary" * with_ids)


def parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """A batch in parts small enough to tokenize at once."""
    size = np.cumsum(pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(), dtype=np.int64)
    part = size // BYTES_AT_ONCE + np.arange(len(batch)) // TEXTS_AT_ONCE
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(batch)]
    return (batch.slice(a, b - a) for a, b in zip(cuts, cuts[1:]) if b > a)


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Place pieces into as few sequences of at most ``capacity`` tokens as best-two-fit finds.

    ``pieces`` has a ``length`` of at most ``capacity`` and any other columns;
    they come back with ``sequence_id`` and ``offset``. Pieces are dealt into
    groups of about ``GROUP`` at random, which are packed side by side, so the
    work spreads however large or lopsided the input is. A null length counts as 0.
    Only what is small should be a column here: rows move once to their group.
    """
    pieces = stored(pieces, "pieces")
    groups = -(-pieces.count() // GROUP) or 1
    names = pieces.columns
    dealt = pieces.withColumn("_group", F.pmod(F.xxhash64(*(f"`{c}`" for c in names)), F.lit(groups)))

    def run(group: pa.Table) -> pa.Table:
        lengths = group["length"].fill_null(0).to_numpy().astype(np.int64)
        if len(lengths) and lengths.max() > capacity:
            raise ValueError("a piece is longer than a sequence")
        sequence, offset = best_two_fit(lengths, capacity)
        first = group["_group"][0].as_py() << 32
        return group.select(names).append_column("sequence_id", pa.array(first + sequence)).append_column("offset", pa.array(offset))

    kinds = [f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema] + ["sequence_id long", "offset long"]
    return dealt.groupBy("_group").applyInArrow(run, ", ".join(kinds))


def best_two_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece.

    A sequence takes the longest piece that still fits, again and again. Then,
    if room is left, its smallest piece gives way to the two unpacked ones that
    fill the widened gap best, if they fill it better. ``waiting`` has a bit
    for each length that is left, so the longest that fits is one bit search.
    """
    left: dict[int, list[int]] = defaultdict(list)
    for i in np.argsort(-lengths, kind="stable")[::-1].tolist():
        left[int(lengths[i])].append(i)
    waiting = sum(1 << length for length in left)
    sequence, offset, number = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64), 0

    def longest(room: int, bits: int) -> int:
        return (bits & ((2 << room) - 1)).bit_length() - 1

    while waiting:
        packed, gap = [], capacity
        while (length := longest(gap, waiting)) >= 0:
            packed.append(left[length].pop())
            gap -= length
            if not left[length]:
                waiting ^= 1 << length
        smallest = int(lengths[packed[-1]])
        best, pair, room = smallest, None, gap + smallest
        x = longest(room, waiting) if gap else -1
        while x > 0 and 2 * x > best and best < room:
            y = longest(min(x, room - x), waiting if len(left[x]) > 1 else waiting & ~(1 << x))
            if y > 0 and x + y > best:
                best, pair = x + y, (x, y)
            x = longest(x - 1, waiting)
        if pair:
            back = packed.pop()
            for length in pair:
                packed.append(left[length].pop())
                if not left[length]:
                    waiting ^= 1 << length
            left[smallest].append(back)
            waiting |= 1 << smallest
        at = 0
        for i in packed:
            sequence[i], offset[i] = number, at
            at += int(lengths[i])
        number += 1
    return sequence, offset
