"""Byte-level BPE: encoding with a bitmap queue over merge ranks, and decoding."""

from __future__ import annotations

import base64
import heapq
import re
from array import array
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendspark.llm.tasks import read_bytes, tokenizer_file

#: Unicode white space, spelled out because re, regex and the tokenizer's own engine differ on U+001C to U+001F.
WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: The split pattern of the vocabulary.
PRE_TOKEN = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{WHITE}\p{{L}}\p{{N}}]+|[{WHITE}]+(?![^{WHITE}])|[{WHITE}]+")
#: White space and the text up to the next white space: no pre-token reaches over the end of such a chunk.
CHUNK = re.compile(rf"[{WHITE}]*[^{WHITE}]+|[{WHITE}]+")
#: Chunks remembered by a worker, and the longest one worth remembering; they bound its memory, not its results.
REMEMBERED, LONGEST = 1_000_000, 48


def read_ranks(content: bytes) -> dict[bytes, int]:
    """Merge ranks by token from the content of a rank file: a base64 token and its rank on each line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines()) if token}


class RankQueue:
    """Places waiting for a merge, taken by lowest rank and then from the left.

    Each rank has a bucket of places. A word of 256 bits marks which of 256
    neighbouring ranks have any, and one more word marks which of those words
    aren't zero, so the next rank is two find-first-set steps away.
    """

    __slots__ = ("top", "words", "buckets")

    def __init__(self) -> None:
        self.top, self.words, self.buckets = 0, {}, {}

    def push(self, rank: int, place: int) -> None:
        bucket = self.buckets.get(rank)
        if bucket:
            heapq.heappush(bucket, place)
            return
        self.buckets[rank] = [place]
        word = rank >> 8
        self.words[word] = self.words.get(word, 0) | 1 << (rank & 255)
        self.top |= 1 << word

    def pop(self) -> tuple[int, int]:
        word = (self.top & -self.top).bit_length() - 1
        bits = self.words[word]
        rank = word << 8 | (bits & -bits).bit_length() - 1
        bucket = self.buckets[rank]
        place = heapq.heappop(bucket) if len(bucket) > 1 else bucket.pop()
        if not bucket:
            self.words[word] = bits = bits & (bits - 1)
            if not bits:
                self.top &= self.top - 1
        return rank, place


def merge(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one pre-token: always merge the adjacent pair of lowest rank, the leftmost of equals.

    Tokens are a linked list over byte places: ``end[i]`` is where the token
    that starts at ``i`` ends and the next one starts. A waiting place whose
    pair has changed since is stale and skipped, so n bytes take about n log n steps.
    """
    if piece in ranks:
        return [ranks[piece]]
    size = len(piece)
    end, start_before = list(range(1, size + 1)), list(range(-1, size))
    waiting, queue = [-1] * size, RankQueue()
    for i in range(size - 1):
        rank = ranks.get(piece[i:i + 2])
        if rank is not None:
            waiting[i] = rank
            queue.push(rank, i)
    while queue.top:
        rank, i = queue.pop()
        if waiting[i] != rank:
            continue
        gone = end[i]
        end[i] = after = end[gone]
        waiting[gone] = -1
        start_before[after] = i
        for left in (start_before[i], i):
            if left < 0:
                continue
            middle = end[left]
            new = ranks.get(piece[left:end[middle]]) if middle < size else None
            waiting[left] = -1 if new is None else new
            if new is not None:
                queue.push(new, left)
    ids, i = [], 0
    while i < size:
        ids.append(ranks[piece[i:end[i]]])
        i = end[i]
    return ids


class Encoder:
    """Encodes whole texts to packed little-endian 32-bit ids, remembering the chunks it has met."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks, self.known = ranks, {}

    def encode(self, text: str) -> bytes:
        known, found = self.known, []
        for chunk in CHUNK.findall(text):
            ids = known.get(chunk)
            found.append(self.encode_chunk(chunk) if ids is None else ids)
        return b"".join(found)

    def encode_chunk(self, chunk: str) -> bytes:
        pieces = PRE_TOKEN.findall(chunk)
        if len(pieces) == 1:
            ids = array("I", merge(chunk.encode(), self.ranks)).tobytes()
        else:  # most pre-tokens are chunks elsewhere
            ids = b"".join([self.known.get(piece) or self.encode_chunk(piece) for piece in pieces])
        if len(chunk) <= LONGEST:
            if len(self.known) >= REMEMBERED:
                self.known.clear()
            self.known[chunk] = ids
        return ids


def encode(docs: DataFrame, ranks_file: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every whole text: the id column and ``token_ids``.

    ``token_ids`` is binary: packed little-endian unsigned 32-bit ids, as
    training files hold them. A null or empty text has none. Texts that look
    like special tokens are ordinary text. Rows keep their number, whatever
    their ids; other columns are not read. ``ranks_file`` defaults to
    ``byte_bpe_50k.tiktoken`` in the folder that TOKENIZER_DIR names.
    """
    content = docs.sparkSession.sparkContext.broadcast(read_bytes(ranks_file or tokenizer_file("byte_bpe_50k.tiktoken")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(read_ranks(content.value))
        for batch in batches:
            ids = [encoder.encode(t.as_py() or "") for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.binary())], names=[id_col, "token_ids"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(f"`{id_col}`"), F.col(f"`{text_col}`")).mapInArrow(run, f"`{id_col}` {kind}, token_ids binary")


def decode(tokens: DataFrame, ranks_file: str | None = None) -> DataFrame:
    """Replace ``token_ids`` as :func:`encode` gives them by ``decoded``, the text's bytes; other columns stay."""
    content = tokens.sparkSession.sparkContext.broadcast(read_bytes(ranks_file or tokenizer_file("byte_bpe_50k.tiktoken")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = {rank: token for token, rank in read_ranks(content.value).items()}
        for batch in batches:
            texts = [b"".join(map(token.__getitem__, array("I", t.as_py() or b""))) for t in batch.column("token_ids")]
            at = batch.schema.get_field_index("token_ids")
            yield batch.set_column(at, "decoded", pa.array(texts, pa.binary()))

    kinds = (f"`{f.name}` {f.dataType.simpleString()}" if f.name != "token_ids" else "decoded binary" for f in tokens.schema)
    return tokens.mapInArrow(run, ", ".join(kinds))
