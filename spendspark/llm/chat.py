"""Chat transcripts as training text, built and read back with Spark expressions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROLE, TEXT, NEXT, END = "<|role|>", "<|text|>", "<|next|>", "<|end|>"
#: Control strings: all that start with <|, and the sentence and instruction marks of other common templates.
_CONTROL = r"(<|\[)(\\*)(\||/?s>|/?INST\])"
_ESCAPED = r"(<|\[)\\(\\*)(\||/?s>|/?INST\])"


def escape(text: Column) -> Column:
    """Put a backslash inside every control string, one more where there are some already."""
    return F.regexp_replace(text, _CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """Undo :func:`escape` exactly."""
    return F.regexp_replace(text, _ESCAPED, "$1$2$3")


def format_conversations(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One row per conversation: ``conv_id`` and its ``segments``, an array of ``text`` and ``trained``.

    ``turns`` has the columns ``conv_id, turn, role, text``. The segments'
    texts in order are the formatted conversation; those marked ``trained``
    hold the texts of ``trained_role`` and nothing else, and are what a loss
    mask covers. Adjacent turns of one role share one role header and are
    parted by a mark, so every turn can be read back (:func:`read_turns`).

    Turns are ordered by ``turn``, nulls first, then by role and text, so that
    repeated turn numbers have one defined order; repeated rows all stay. A
    null role or text is taken as empty. A null ``conv_id`` is a conversation
    like any other. A conversation is one row, so it has to fit into a task.
    """
    empty = F.lit("")
    ordered = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(
        "turn", F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text")))).alias("turns"))
    starts = F.filter(F.sequence(F.lit(0), F.size("turns") - 1),
                      lambda i: (i == 0) | (F.col("turns")[i]["role"] != F.col("turns")[i - 1]["role"]))
    bounds = F.concat("starts", F.array(F.size("turns")))
    merged = F.transform("starts", lambda start, i: F.slice("turns", start + 1, F.col("bounds")[i + 1] - start))
    segment = lambda text, trained: F.struct(text.alias("text"), trained.alias("trained"))
    mark = lambda text: segment(F.lit(text), F.lit(False))
    pieces = lambda run: F.concat(
        F.array(segment(F.concat(F.lit(ROLE), escape(run[0]["role"]), F.lit(TEXT)), F.lit(False))),
        F.flatten(F.transform(run, lambda x, i: F.concat(
            F.when(i > 0, F.array(mark(NEXT))).otherwise(F.array().cast("array<struct<text:string,trained:boolean>>")),
            F.array(segment(escape(x["text"]), x["role"] == trained_role))))),
        F.array(mark(END + "\n")))
    return (ordered.withColumn("starts", starts).withColumn("bounds", bounds)
            .select("conv_id", F.flatten(F.transform(merged, pieces)).alias("segments")))


def formatted(segments: Column) -> Column:
    """The formatted conversation as one string."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def trained_text(segments: Column) -> Column:
    """All text under the loss mask, unescaped."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["trained"]), lambda s: unescape(s["text"])), "")


def read_turns(text: Column) -> Column:
    """The turns of a formatted conversation, as an array of ``role`` and ``text``."""
    blocks = F.filter(F.split(text, r"<\|end\|>\n", -1), lambda block: block != "")
    return F.flatten(F.transform(
        F.transform(blocks, lambda block: F.split(block, r"<\|role\|>|<\|text\|>|<\|next\|>", -1)),
        lambda parts: F.transform(F.slice(parts, 3, F.size(parts)), lambda text: F.struct(
            unescape(parts[1]).alias("role"), unescape(text).alias("text")))))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format ``turns`` and describe what reads back from the result, one row per conversation.

    ``conv_id``, ``n_turns``, ``turns_sha256`` (of role, newline, text, newline
    for each turn), ``loss_chars``, ``loss_sha256`` (of the text under the loss
    mask) and ``formatted_chars``.
    """
    texts = format_conversations(turns).select(
        "conv_id", formatted(F.col("segments")).alias("formatted"), trained_text(F.col("segments")).alias("loss"))
    read = texts.withColumn("turns", read_turns(F.col("formatted")))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
