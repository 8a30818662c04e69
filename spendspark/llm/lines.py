"""Removal of lines that many documents share, found with a pair of Bloom filters."""

from __future__ import annotations

import hashlib
import string
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendspark.llm.tasks import stored

SPACE = " \t\n\x0b\x0c\r"
#: Filters travel in this many slices, so that no task merges more than a slice of all of them at once.
SLICES = 64
#: Scans are first merged in this many parts, then the parts.
PARTS = 16


def drop_shared_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = 40,
                      min_docs: int = 5, filter_bits: int = 1 << 26) -> DataFrame:
    """Drop lines found in at least ``min_docs`` documents, except in the document with the largest id.

    Lines are compared without ASCII white space at their ends and without
    ASCII case; shorter ones than ``min_chars`` code points always stay.
    Returns the columns of ``docs`` with the remaining text, plus ``n_lines``
    and ``n_dropped``. A null text counts as one empty line and becomes empty.
    Each row counts as a document; a row without an id keeps all its lines.

    A first pass notes every line's hash in a filter of hashes seen once and,
    if it was there already, in a filter of hashes seen twice. Only lines that
    the second filter knows are shuffled, as digests, to be counted exactly.
    The filters take ``filter_bits`` bits each, whatever the input; full ones
    let more single lines through to the exact count and change no result, so
    give about 16 bits for each distinct long line of a larger corpus.
    """
    doc_id, text = F.col(f"`{id_col}`"), F.col(f"`{text_col}`")
    seen_twice = docs.sparkSession.sparkContext.broadcast(
        repeated_hashes(docs.select(text.cast("binary")), min_chars, filter_bits))

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = np.frombuffer(seen_twice.value, np.uint8)
        for batch in batches:
            keys = [line_keys(t.as_py(), min_chars) for t in batch.column(1)]
            row = np.repeat(np.arange(len(keys)), [len(k) for k in keys])
            keys = [k for some in keys for k in some]
            found = np.flatnonzero(contains(known, hashes(keys)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row[found])),
                 pa.array([hashlib.md5(keys[i]).hexdigest() for i in found], pa.string())], names=["id", "line"])

    kind = docs.schema[id_col].dataType.simpleString()
    suspected = stored(docs.select(doc_id, text.cast("binary")).mapInArrow(suspects, f"id {kind}, line string"), "lines")
    # Stored, so that Spark can split a very common line's rows when it joins them.
    shared = stored(suspected.groupBy("line").agg(F.count("*").alias("n"), F.max("id").alias("keeper")).where(
        F.col("n") >= min_docs), "shared-lines")
    drops = suspected.join(shared, "line").where("id <> keeper").groupBy("id").agg(
        F.collect_set("line").alias("_drops")).withColumnRenamed("id", "_drop_id")
    lines = F.split(F.coalesce(text, F.lit("")), "\n", -1)
    kept = F.filter(lines, lambda line: ~F.array_contains("_drops", F.md5(line_key(line))))
    joined = docs.join(drops, doc_id == F.col("_drop_id"), "left").withColumns(
        {"n_lines": F.size(lines).cast("long"), "_kept": F.when(F.col("_drops").isNotNull(), kept)})
    return joined.withColumns({
        text_col: F.coalesce(F.array_join("_kept", "\n"), text, F.lit("")),
        "n_dropped": F.coalesce(F.col("n_lines") - F.size("_kept"), F.lit(0)).cast("long"),
    }).select(*(f"`{c}`" for c in docs.columns if c not in ("n_lines", "n_dropped")), "n_lines", "n_dropped")


def line_key(line: Column) -> Column:
    """What lines are compared by; the same as :func:`line_keys` computes inside tasks."""
    return F.translate(F.btrim(line, F.lit(SPACE)), string.ascii_uppercase, string.ascii_lowercase)


def line_keys(text: bytes | None, min_chars: int) -> list[bytes]:
    """The distinct keys of a text's lines of at least ``min_chars`` code points."""
    keys = {line.strip(SPACE.encode()).lower() for line in (text or b"").split(b"\n") if len(line) >= min_chars}
    return [k for k in keys if len(k) >= min_chars and (k.isascii() or len(k.decode(errors="replace")) >= min_chars)]


def hashes(keys: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, keys), np.uint64, len(keys))


def places(filter_: np.ndarray, found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte and bit of the two places that a filter keeps for each hash."""
    place = np.concatenate([found, found >> np.uint64(32)]) % np.uint64(8 * len(filter_))
    return (place >> np.uint64(3)).astype(np.int64), np.uint8(1) << (place & np.uint64(7)).astype(np.uint8)


def contains(filter_: np.ndarray, found: np.ndarray) -> np.ndarray:
    at, bit = places(filter_, found)
    return ((filter_[at] & bit) != 0).reshape(2, -1).all(0)


def add(filter_: np.ndarray, found: np.ndarray) -> None:
    np.bitwise_or.at(filter_, *places(filter_, found))


def repeated_hashes(texts: DataFrame, min_chars: int, filter_bits: int) -> bytes:
    """The filter of line hashes seen at least twice in all of ``texts`` (one binary column)."""
    size = filter_bits // 8
    if size % SLICES or size & (size - 1):
        raise ValueError("filter_bits must be a power of two of at least 512")

    def scan(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        once, twice = np.zeros(size, np.uint8), np.zeros(size, np.uint8)
        for frame in frames:
            keys = [k for text in frame.iloc[:, 0] for k in line_keys(text, min_chars)]
            found, count = np.unique(hashes(keys), return_counts=True)
            add(twice, found[(count > 1) | contains(once, found)])
            add(once, found)
        if once.any():
            part = TaskContext.get().partitionId() % PARTS
            yield pd.DataFrame([(i, *(zlib.compress(x.reshape(SLICES, -1)[i].tobytes(), 1) for x in (once, twice)), part)
                                for i in range(SLICES)], columns=["slice", "once", "twice", "part"])

    def merge(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        merged: dict[tuple[int, int], list[np.ndarray]] = {}
        for frame in frames:
            for slice_, once, twice, part in frame.itertuples(index=False):
                once, twice = (np.frombuffer(zlib.decompress(x), np.uint8) for x in (once, twice))
                seen = merged.setdefault((slice_, part), [np.zeros_like(once), np.zeros_like(twice)])
                seen[1] |= twice | (seen[0] & once)  # all places of a hash that both sides saw are in both
                seen[0] |= once
        yield pd.DataFrame([(s, zlib.compress(once.tobytes(), 1), zlib.compress(twice.tobytes(), 1), 0)
                            for (s, _), (once, twice) in merged.items()], columns=["slice", "once", "twice", "part"])

    kind = "slice int, once binary, twice binary, part int"
    slices = texts.mapInPandas(scan, kind)
    for keys in (["slice", "part"], ["slice"]):  # in two steps, so that many scans don't meet in one task
        slices = slices.repartition(*keys).mapInPandas(merge, kind)
    whole = np.zeros((SLICES, size // SLICES), np.uint8)
    for row in slices.select("slice", "twice").collect():  # one row for each slice
        whole[row["slice"]] |= np.frombuffer(zlib.decompress(row["twice"]), np.uint8)
    return whole.tobytes()
