"""Corpus jobs over a folder of tables: each applies one operator to its whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendspark.llm import bpe, language, lines, packing, quality, sharding, simhash, vectors
from spendspark.llm.tasks import table


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and group of every document: ``doc_id, fingerprint`` (hex), ``component_id``."""
    found = simhash.near_duplicates(table(spark, folder, "documents"), shingle=4, max_distance=4)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def documents_without_shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines that each document had and lost, and the digest of what stays."""
    kept = lines.drop_shared_lines(table(spark, folder, "documents"), min_chars=40, min_docs=5)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every tokenized document lies among sequences of 2,048 tokens."""
    return place_documents(table(spark, folder, "documents"))


def place_documents(docs: DataFrame) -> DataFrame:
    """Tokenize and pack ``docs``; a piece's ids are described by their CRC-32, so that only lengths move."""
    return packing.pack(packing.token_pieces(docs, capacity=2048, with_ids=False), capacity=2048)


def byte_pair_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, and digests of its ids and of the bytes decoded from them."""
    tokens = bpe.encode(table(spark, folder, "documents")).withColumns(
        {"n_tokens": (F.octet_length("token_ids") / 4).cast("long"), "ids_sha256": F.sha2("token_ids", 256)})
    return bpe.decode(tokens).select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of embeddings of one label at a cosine of 0.98 or more."""
    return vectors.near_duplicates(table(spark, folder, "embeddings"), min_cosine=0.98)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 embeddings of largest inner product for every one whose id is divisible by 20."""
    embeddings = table(spark, folder, "embeddings")
    return vectors.nearest(embeddings, embeddings.where("vec_id % 20 = 0"), count=20)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; a quarter of the labelled ones is held out from learning."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    found = language.identify(table(spark, folder, "documents"), train=~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; a third of the labels is held out from learning."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    scored = quality.score(table(spark, folder, "documents"), table(spark, folder, "labels"), train=~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), F.col("quality_score").alias("score"),
                         (F.col("quality_score") >= 0.5).cast("int").alias("predicted"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document among 16 contiguous shards of nearly equal bytes; each text counts one byte more."""
    text = F.coalesce("text", F.lit(""))
    docs = table(spark, folder, "documents").select("doc_id", F.octet_length(text).alias("bytes"), F.crc32(text).alias("text_crc32"))
    placed = sharding.balanced_shards(docs, F.col("bytes") + 1, shards=16)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
