"""Whole-text operators against brute-force versions on made-up rows."""

import hashlib
import math
import os
import string
import zlib
from collections import defaultdict
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from spendspark.llm import bpe, counts, language, lines, packing, quality, simhash
from spendspark.llm.components import connected_components, spanning_links
from spendspark.llm.tasks import tokenizer_file

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECES = ["a", "b", " ", "  ", "\n", "\t", "'s", "'LL", "1", "\x1c", "\x85", "\r\n", "\xa0", "the", "ing", "!", "</w>", "<|endoftext|>",
          *map(chr, (0xE9, 0xBD, 0x3000, 0x5B57, 0x1F600, 0x301, 0x3A3, 0x130, 0xDF))]
texts = st.lists(st.sampled_from(PIECES), max_size=30).map("".join)


@pytest.fixture(scope="module")
def ranks():
    with open(tokenizer_file("byte_bpe_50k.tiktoken"), "rb") as f:
        return bpe.read_ranks(f.read())


def test_near_duplicates_match_all_pairs(odd_docs):
    rows = {r.doc_id: r.text for r in odd_docs.collect()}
    got = {r.doc_id: r for r in simhash.near_duplicates(odd_docs).collect()}
    ids = np.array(sorted(rows))
    prints = np.array([simhash.simhash((rows[i] or "").encode(), 4) for i in ids], np.uint64)
    a, b = np.nonzero(np.bitwise_count(prints[:, None] ^ prints[None]) <= 4)
    want = ids[spanning_links(len(ids), a, b)]
    assert [got[i].component_id for i in ids] == want.tolist()
    assert got[1].fingerprint == got[3].fingerprint == 0 and got[3].component_id == 1
    assert got[14].component_id == 10


@pytest.mark.parametrize("distance", [0, 1, 3, 4, 7])
def test_trie_join_finds_every_close_pair(spark, distance):
    rng = np.random.default_rng(distance)
    values = rng.choice(rng.integers(-2**62, 2**62, 12), 200)
    for i in range(len(values)):
        for bit in rng.integers(0, 64, rng.integers(0, 6)):
            values[i] ^= np.int64(np.uint64(1 << int(bit)).view(np.int64))
    values = np.unique(values)
    found = simhash.linked_fingerprints(spark.createDataFrame([(int(v),) for v in values], "fingerprint long"), distance)
    at = {int(v): i for i, v in enumerate(values)}
    links = np.array([(at[r.a], at[r.b]) for r in found.collect()] or [(0, 0)])
    a, b = np.nonzero(np.bitwise_count(values.view(np.uint64)[:, None] ^ values.view(np.uint64)[None]) <= distance)
    assert (spanning_links(len(values), *links.T) == spanning_links(len(values), a, b)).all()


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (None, 3)]
    got = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 160)}}


@pytest.mark.parametrize("bits", [1 << 26, 1 << 9])  # the small filter is full and lets every line through
def test_shared_lines_match_a_plain_count(odd_docs, bits):
    fold = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").translate(fold)
    rows, holders = {r.doc_id: r.text or "" for r in odd_docs.collect()}, defaultdict(set)
    for i, text in rows.items():
        for line in text.split("\n"):
            if len(key(line)) >= 40:
                holders[key(line)].add(i)
    got = {r.doc_id: r for r in lines.drop_shared_lines(odd_docs, filter_bits=bits).collect()}
    for i, text in rows.items():
        kept = [x for x in text.split("\n") if len(holders[key(x)]) < 5 or i == max(holders[key(x)])]
        assert (got[i].text, got[i].n_lines, got[i].n_dropped) == (
            "\n".join(kept), text.count("\n") + 1, text.count("\n") + 1 - len(kept))
        assert got[i].line == "k"
    assert sum(r.n_dropped for r in got.values()) > 10


@settings(max_examples=300, deadline=None)
@given(texts)
def test_byte_pairs_equal_the_tokenizer_library(ranks, text):
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    assert bpe.Encoder(ranks).encode(text) == np.array(library.encode_ordinary(text), np.uint32).tobytes()


def test_byte_pairs_round_trip(odd_docs):
    rows = {r.doc_id: r.text or "" for r in odd_docs.collect()}
    got = {r.doc_id: bytes(r.decoded).decode() for r in bpe.decode(bpe.encode(odd_docs)).collect()}
    assert got == rows


@settings(max_examples=200, deadline=None)
@given(texts, st.lists(st.tuples(st.integers(-2, 60), st.integers(0, 30), texts), max_size=5))
def test_edited_counts_equal_a_new_count(ranks, text, edits):
    encoder, leaf = bpe.Encoder(ranks), counts.LEAF
    counts.LEAF = 6
    try:
        tree = counts.CountTree(text, encoder)
        for start, removed, inserted in edits:
            start = min(max(start, 0), len(text))
            text = text[:start] + inserted + text[start + removed:]
            tree.replace(start, removed, inserted)
            assert "".join(tree.parts) == text and tree.tokens[1] == len(encoder.encode(text)) // 4
    finally:
        counts.LEAF = leaf


def test_appended_text_is_not_encoded_again_and_again(ranks):
    encoder = bpe.Encoder(ranks)
    tree, more = counts.CountTree("", encoder), "twenty more letters added "
    for n in range(800):
        tree.replace(n * len(more), 0, more)
    assert tree.tokens[1] == len(encoder.encode(more * 800)) // 4
    assert tree.encoded < 500_000 and max(map(len, tree.parts)) <= 2 * counts.LEAF


def test_counts_go_on_from_a_kept_tree(spark, odd_docs, ranks):
    kept = counts.count_tokens(odd_docs)
    edits = spark.createDataFrame([(200, 2, 5000, 3000, "new "), (200, 1, 0, 0, "Start "), (1, 1, 9, 9, "text"), (4, 1, None, 1, "x")],
                                  "doc_id long, seq long, start int, removed int, inserted string")
    rows = {r.doc_id: r for r in counts.update_counts(kept, edits).collect()}
    encoder = bpe.Encoder(ranks)
    assert len(rows) == odd_docs.count() and rows[1].text == "text" and rows[4].text == "one"
    assert all(r.edited_tokens == len(encoder.encode(r.text)) // 4 for r in rows.values())
    assert 0 < rows[200].encoded_again < 6000 < len(rows[200].text)


def test_packing_places_every_token_once(odd_docs):
    library = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    library.encode_special_tokens = True
    pieces = packing.token_pieces(odd_docs, capacity=256)
    assert pieces.where(F.crc32("token_ids") != F.col("ids_crc32")).count() == 0
    placed = packing.pack(pieces.drop("token_ids"), capacity=256).collect()
    found, filled, total = defaultdict(list), defaultdict(list), 0
    for r in placed:
        found[r.doc_id].append((r.piece, r.start, r.length, r.ids_crc32))
        filled[r.sequence_id].append((r.offset, r.length))
    for r in odd_docs.collect():
        ids = np.array(library.encode(r.text or "", add_special_tokens=False).ids + [0], np.uint32)
        total += len(ids)
        assert sorted(found[r.doc_id]) == [(i // 256, i, len(ids[i:i + 256]), zlib.crc32(ids[i:i + 256].tobytes()))
                                           for i in range(0, len(ids), 256)]
    for spans in filled.values():
        ends = np.cumsum([length for _, length in sorted(spans)])
        assert [at for at, _ in sorted(spans)] == [0, *ends[:-1]] and ends[-1] <= 256
    assert len(filled) <= 1.02 * total / 256 + 1


def test_two_pieces_replace_one_that_fits_less_well():
    sequence, _ = packing.best_two_fit(np.array([6, 3, 2, 2]), 10)  # 6 + 3 leaves a gap, 6 + 2 + 2 none
    assert sequence[0] == sequence[2] == sequence[3] != sequence[1]


def test_words_tokenize_like_whole_texts():
    path = tokenizer_file("word_bpe_49k.json")
    library, own = Tokenizer.from_file(path), packing.WordTokenizer(open(path, "rb").read())
    library.encode_special_tokens = True
    rng = np.random.default_rng(1)
    # Letters that normalisation takes apart, joins with a mark, or lower-cases to two characters, next to signs.
    signs = ["\u0130", "\u0958", "e\u0301", "\u212a", "K", ",", ".", "'", "'s", "\u20ac", "7", "\xbd", "\x01", " ", "z", "\xfc", "\ufb2a"]
    for pieces in (PIECES, signs, PIECES + signs):
        some = ["".join(rng.choice(pieces, rng.integers(0, 20))) for _ in range(1500)] + [None]
        for text, ids in zip(some, own.encode(pa.array(some))):
            assert np.frombuffer(ids, np.uint32).tolist() == library.encode(text or "", add_special_tokens=False).ids


def test_lattice_sums_all_segmentations():
    lattice = language.Lattice({language.START: 0, language.START + "a": 1, "a": 2, "b": 3, "ab": 4})
    table = lattice.table(np.array([[0.1], [0.2], [0.3], [0.25], [0.15]]))
    want = 0.1 * 0.3 * 0.25 + 0.1 * 0.15 + 0.2 * 0.25
    assert np.isclose(np.exp(lattice.log_likelihood(["ab"], table))[0, 0], want)
    used = lattice.expected(["ab"], np.array([0]), np.array([2.0]), table)[:, 0]
    assert np.isclose(used[4], 2 * 0.1 * 0.15 / want) and np.isclose(used[3], 2 * (1 - 0.1 * 0.15 / want))


@pytest.mark.parametrize("length", [3, 31, 32, 33, 100])
def test_runs_of_any_length_sum_exactly(length):
    rng = np.random.default_rng(length)
    word = "".join(rng.choice(list("abcx"), length))
    pieces = {p: i for i, p in enumerate([language.START, "a", "b", "c", "ab", "bc", "cab", "abca", language.START + "a"])}
    chance = rng.random(len(pieces)) * 1e-9  # so rare that a product over the run is no double
    run, sums = language.START + word, [Fraction(1)]
    part = lambda i, j: Fraction(chance[pieces[run[i:j]]]) if run[i:j] in pieces else Fraction(language.FLOOR) * (j - i == 1)
    for j in range(1, len(run) + 1):
        sums.append(sum(sums[i] * part(i, j) for i in range(max(0, j - 4), j)))
    lattice = language.Lattice(pieces)
    table = lattice.table(chance[:, None])
    want = math.log(sums[-1].numerator) - math.log(sums[-1].denominator)
    assert np.isclose(lattice.log_likelihood([word], table)[0, 0], want, rtol=1e-12)
    rest = [Fraction(1)]
    for i in range(len(run) - 1, -1, -1):
        rest.insert(0, sum(rest[j - i - 1] * part(i, j) for j in range(i + 1, min(len(run), i + 4) + 1)))
    used = lattice.expected([word], np.array([0]), np.array([3.0]), table)[:, 0]
    for piece, number in pieces.items():
        spans = [i for i in range(len(run)) if run.startswith(piece, i)]
        assert np.isclose(used[number], float(3 * sum(sums[i] * part(i, i + len(piece)) * rest[i + len(piece)] for i in spans) / sums[-1]))


def test_long_pieces_count_as_segmentations():
    with open(tokenizer_file("piece_bpe_32k.model"), "rb") as f:
        pieces = language.read_pieces(f.read())
    word = "representations"
    whole = np.zeros((len(pieces), 1))
    whole[pieces[language.START + word]] = 0.5
    lattice = language.Lattice(pieces)
    assert np.isclose(np.exp(lattice.log_likelihood([word], lattice.table(whole)))[0, 0], 0.5)


@pytest.fixture(scope="module")
def sample(spark):
    return spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))


def test_languages_of_held_out_documents(sample):
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    found = language.identify(sample, train=~held_out).where(held_out & F.col("lang").isNotNull() & (F.col("lang_pred") != "und"))
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95


def test_texts_without_letters_have_no_language(spark, odd_docs):
    found = {r.doc_id: r for r in language.identify(odd_docs, train=F.lit(True)).collect()}
    assert (found[1].lang_pred, found[2].lang_pred, found[3].lang_score) == ("und", "und", 0.0)
    assert found[50].lang_pred == "en"
    assert {r.lang_pred for r in language.identify(odd_docs, train=F.lit(False)).collect()} == {"und"}


def test_number_signs_are_no_letters(spark):
    docs = spark.createDataFrame([(1, "½ ²", None), (2, "hello there", "en")], "doc_id long, text string, lang string")
    assert {r.doc_id: r.lang_pred for r in language.identify(docs, train=F.lit(True)).collect()} == {1: "und", 2: "en"}


def test_quality_of_held_out_labels(spark, sample):
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    labels = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "labels.parquet"))
    found = quality.score(sample, labels, train=~held_out).where(held_out).join(labels, "doc_id").where("quality is not null")
    assert found.agg(F.avg(((F.col("quality_score") >= 0.5).cast("int") == F.col("quality")).cast("int"))).first()[0] > 0.9


def test_quality_without_positives_is_undecided(spark, odd_docs):
    labels = spark.createDataFrame([(1, 0), (2, None)], "doc_id long, quality int")
    assert {r.quality_score for r in quality.score(odd_docs, labels, train=F.lit(True)).collect()} == {0.5}


def test_empty_tables_give_empty_results(spark, odd_docs):
    none = odd_docs.where("false")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    for found in (simhash.near_duplicates(none), lines.drop_shared_lines(none), bpe.decode(bpe.encode(none)),
                  packing.pack(packing.token_pieces(none)), language.identify(none, train=F.lit(True)),
                  quality.score(none, labels, train=F.lit(True)), counts.count_tokens(none)):
        assert found.count() == 0


def test_digest_of_lines_is_the_same_in_tasks_and_expressions(spark):
    line = "  A Line \x0b with \xc9 and more than forty characters, PADDED \r"
    native = spark.range(1).select(F.md5(lines.line_key(F.lit(line)))).first()[0]
    assert native == hashlib.md5(lines.line_keys(line.encode(), 40)[0]).hexdigest()
