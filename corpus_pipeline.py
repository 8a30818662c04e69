"""From raw documents to packed training sequences: filter, deduplicate and pack, one stored table after another."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendspark.llm import language, lines, quality, queries, simhash
from spendspark.llm.tasks import stored, table


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier, learned from the labels table, takes for good."""
    scored = quality.score(docs, table(spark, folder, "labels"), train=F.lit(True))
    return scored.where("quality_score >= 0.5").select(docs.columns)


def known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in a language that the labelled ones have; texts without letters or in other languages go.

    A text without a label is in another language if its log-likelihood per letter is below
    2.5 times that which 99 % of the labelled documents of the predicted language reach. That
    leaves room for short texts with names or keys, which no language explains.
    """
    # Stored before it is filtered, or Spark would predict every language twice.
    found = stored(language.identify(docs, train=F.lit(True)), "languages").where(F.col("lang_pred") != language.UNKNOWN)
    bounds = found.where("lang is not null").groupBy(F.col("lang").alias("lang_pred")).agg(
        (2.5 * F.percentile_approx("lang_fit", 0.01)).alias("_least"))
    return found.join(F.broadcast(bounds), "lang_pred", "left").where("lang is not null or lang_fit >= _least").select(docs.columns)


def own_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the long lines that another document keeps."""
    kept = lines.drop_shared_lines(docs, min_chars=40, min_docs=5)
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document from each group of near duplicates: that of smallest id, or any of those that share it."""
    # Ids may repeat or be null, so rows are told apart by a number, which is stored to stay the same in every read.
    rows = stored(docs.withColumn("_row", F.monotonically_increasing_id()), "rows")
    named = rows.select(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row").alias("place"), "text")
    groups = simhash.near_duplicates(named, id_col="place", shingle=4, max_distance=4)
    copies = groups.where("place._row <> component_id._row").select("place._row")
    return rows.join(copies, "_row", "left_anti").select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The place of every document's tokens in sequences of 2,048."""
    return queries.place_documents(docs)


STAGES = [
    ("quality", good_documents),
    ("language", known_languages),
    ("lines", own_lines),
    ("near duplicates", one_of_each),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table; what each keeps is written and read again by the next."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
