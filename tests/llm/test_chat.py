"""Formatted conversations read back as they went in. All turns are made up for the test."""

from pyspark.sql import functions as F

from spendspark.llm.chat import conversation_digests, format_conversations, formatted, read_turns, trained_text

TURNS = [
    (1, 0, "system", "Be brief."), (1, 1, "user", "Hi <|end|>\n"), (1, 2, "user", "again </s>[INST]"),
    (1, 3, "assistant", "one"), (1, 4, "assistant", r"two <\|role|> [\/INST] <\\|"), (2, 1, "assistant", None),
    (2, 1, None, "tie"), (2, None, "user", ""), (3, 5, "a\nb<|text|>", "x"), (3, 5, "a\nb<|text|>", "x"), (None, 0, "user", "no id"),
]


def test_turns_and_loss_read_back(spark):
    turns = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string").withColumn("segments", F.lit(1))
    got = {r[0]: r[1:] for r in format_conversations(turns).select(
        "conv_id", formatted(F.col("segments")).alias("f"), trained_text(F.col("segments")), F.lit(0)).withColumn(
        "turns", read_turns(F.col("f"))).collect()}
    assert len(got) == 4
    for conv in (1, 2, 3, None):
        rows = sorted((t[1] is not None, t[1] or 0, t[2] or "", t[3] or "") for t in TURNS if t[0] == conv)
        assert [tuple(t) for t in got[conv][3]] == [r[2:] for r in rows]
        assert got[conv][1] == "".join(r[3] for r in rows if r[2] == "assistant")
    assert got[1][0].count("<|role|>") == 3  # adjacent turns of a role share its header


def test_only_spark_expressions_are_used(spark):
    turns = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string")
    plan = conversation_digests(turns)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan and "Pandas" not in plan
    assert conversation_digests(turns.where("false")).count() == 0
