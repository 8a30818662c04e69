"""Token counts that follow edits: only what an edit touches is encoded again."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendspark.llm.bpe import WHITE, Encoder, read_ranks
from spendspark.llm.tasks import read_bytes, tokenizer_file

#: Least characters of a leaf.
LEAF = 256
#: Where text can be cut without changing its tokens: after text, before white space.
CUT = re.compile(rf"(?<=[^{WHITE}])(?=[{WHITE}])")


def segments(text: str) -> list[str]:
    """The text cut into segments of at least :data:`LEAF` characters, the last one aside."""
    parts, at = [], 0
    while at < len(text):
        cut = CUT.search(text, at + LEAF)
        end = cut.start() if cut else len(text)
        parts.append(text[at:end])
        at = end
    return parts


class CountTree:
    """Characters and tokens of a text's segments, with their sums in a binary tree.

    ``chars[1]`` and ``tokens[1]`` are the totals, node k sums nodes 2k and 2k + 1,
    and the leaves are the last half. Segments end where no pre-token reaches over.
    """

    def __init__(self, text: str, encoder: Encoder, chars: list[int] | None = None, tokens: list[int] | None = None) -> None:
        self.encoder, self.encoded = encoder, 0
        if chars is None:
            parts = segments(text)
            self.build(parts, [self.count(part) for part in parts])
        else:
            self.chars, self.tokens, self.leaves, at = list(chars), list(tokens), len(chars) // 2, 0
            self.parts = []
            for size in chars[self.leaves:]:
                self.parts.append(text[at:at + size])
                at += size

    def build(self, parts: list[str], tokens: list[int]) -> None:
        """Lay the tree over segments whose tokens are counted."""
        self.leaves = 1 << max(0, len(parts) - 1).bit_length()
        free = self.leaves - len(parts)
        self.parts = parts + [""] * free
        self.chars = [0] * self.leaves + [len(part) for part in self.parts]
        self.tokens = [0] * self.leaves + tokens + [0] * free
        for node in range(self.leaves - 1, 0, -1):
            self.add_up(node)

    def count(self, part: str) -> int:
        self.encoded += len(part)
        return len(self.encoder.encode(part)) // 4

    def add_up(self, node: int) -> None:
        self.chars[node] = self.chars[2 * node] + self.chars[2 * node + 1]
        self.tokens[node] = self.tokens[2 * node] + self.tokens[2 * node + 1]

    def put(self, leaf: int, part: str) -> None:
        """Replace one segment and update the sums above it."""
        self.parts[leaf], node = part, leaf + self.leaves
        self.chars[node], self.tokens[node] = len(part), self.count(part)
        while node > 1:
            node //= 2
            self.add_up(node)

    def find(self, place: int) -> tuple[int, int]:
        """The segment that holds a place of the text, and the place within it."""
        node = 1
        while node < self.leaves:
            node *= 2
            if place >= self.chars[node] and self.chars[node + 1]:
                place -= self.chars[node]
                node += 1
        return node - self.leaves, place

    def replace(self, start: int, removed: int, inserted: str) -> None:
        """Put ``inserted`` in place of ``removed`` characters from ``start`` on."""
        start = min(max(start, 0), self.chars[1])
        removed = min(max(removed, 0), self.chars[1] - start)
        (first, before), (last, after) = self.find(start), self.find(start + removed)
        text = self.parts[first][:before] + inserted + self.parts[last][after:]
        low, high = first, last
        while low > 0 and (not text or not CUT.match((self.parts[low - 1] or " ")[-1] + text[0], 1)):
            low -= 1
            text = self.parts[low] + text
        while high < self.leaves - 1 and (not text or not CUT.match(text[-1] + (self.parts[high + 1] or "x")[0], 1)):
            high += 1
            text += self.parts[high]
        # A segment that has grown to twice its size is cut, so that later edits encode little.
        new = segments(text) if len(text) > 2 * LEAF else [text]
        if len(new) <= high - low + 1:
            for leaf, part in enumerate(new + [""] * (high - low + 1 - len(new)), low):
                if part != self.parts[leaf]:
                    self.put(leaf, part)
            return
        # Only segments with text move to the new tree, with the counts they have.
        kept = list(zip(self.parts, self.tokens[self.leaves:]))
        leaves = [x for x in kept[:low] + [(part, self.count(part)) for part in new] + kept[high + 1:] if x[0]]
        self.build([part for part, _ in leaves], [n for _, n in leaves])


def count_tokens(docs: DataFrame, edits: Column | None = None, ranks_file: str | None = None,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Count the tokens of every whole text and keep the count up to date through ``edits``.

    ``edits`` is an array of ``start, removed, inserted`` (places in code points),
    applied in order, each to the text that the one before left; places outside the
    text are moved to its ends and null entries change nothing. Returns the id
    column, the edited ``text``, ``n_tokens`` before and ``edited_tokens`` after,
    ``encoded_again`` (characters encoded for the edits), and the tree, ``tree_chars``
    and ``tree_tokens``, from which :func:`update_counts` goes on. A null text is
    taken as empty. One document's edits depend on each other and stay in one task.
    """
    start = docs.select(F.col(f"`{id_col}`"), F.col(f"`{text_col}`").alias("text"),
                        F.lit(None).cast("array<int>").alias("tree_chars"), F.lit(None).cast("array<int>").alias("tree_tokens"),
                        (F.array() if edits is None else edits).cast(EDITS).alias("edits"))
    return counted(start, id_col, ranks_file)


EDITS = "array<struct<start:int,removed:int,inserted:string>>"


def update_counts(kept: DataFrame, edits: DataFrame, ranks_file: str | None = None, id_col: str = "doc_id") -> DataFrame:
    """Apply a table of edits to documents that :func:`count_tokens` returned, without counting them anew.

    ``edits`` has the id column, ``seq`` (their order), ``start``, ``removed`` and ``inserted``.
    """
    lists = edits.groupBy(id_col).agg(F.sort_array(F.collect_list(F.struct("seq", "start", "removed", "inserted"))).alias("e"))
    listed = kept.join(lists, id_col, "left").select(
        id_col, "text", "tree_chars", "tree_tokens",
        F.transform("e", lambda e: F.struct(e["start"].alias("start"), e["removed"].alias("removed"),
                                            e["inserted"].alias("inserted"))).cast(EDITS).alias("edits"))
    return counted(listed, id_col, ranks_file)


def counted(docs: DataFrame, id_col: str, ranks_file: str | None) -> DataFrame:
    content = docs.sparkSession.sparkContext.broadcast(read_bytes(ranks_file or tokenizer_file("byte_bpe_50k.tiktoken")))

    usable = F.filter("edits", lambda e: e["start"].isNotNull())
    docs = docs.withColumn("edits", F.transform(usable, lambda e: F.struct(
        e["start"].alias("start"), F.coalesce(e["removed"], F.lit(0)).alias("removed"),
        F.coalesce(e["inserted"], F.lit("")).alias("inserted"))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(read_ranks(content.value))
        for batch in batches:
            found = []
            for text, chars, tokens, edits in zip(*(column.to_pylist() for column in batch.columns[1:])):
                tree = CountTree(text or "", encoder, chars, tokens)
                before, tree.encoded = tree.tokens[1], 0
                for edit in edits or ():
                    tree.replace(edit["start"], edit["removed"], edit["inserted"])
                found.append(("".join(tree.parts), before, tree.tokens[1], tree.encoded, tree.chars, tree.tokens))
            kinds = [pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int32())]
            columns = zip(*found) if found else [[]] * len(kinds)
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, map(list, columns), kinds)], names=[
                id_col, "text", "n_tokens", "edited_tokens", "encoded_again", "tree_chars", "tree_tokens"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.mapInArrow(run, f"`{id_col}` {kind}, text string, n_tokens long, edited_tokens long, "
                                "encoded_again long, tree_chars array<int>, tree_tokens array<int>")
