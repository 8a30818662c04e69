"""Generated form text: stripping, number and date parsing agree with plain Python."""

from __future__ import annotations

import datetime as _dt
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from spendspark.functions.money import parse_amount
from spendspark.functions.text import strip

# White space of several kinds, digits, signs and separators, so that
# generated text often looks almost like a number or a date.
ALPHABET = list("0123456789-+.eE_,₹ ") + ["\t", "\n", "\xa0", " ", "　", "\x1c", "​", "a", "n", "i"]
TEXT = st.text(alphabet=ALPHABET, max_size=14)
NUMBER = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")


def py_amount(text: str):
    if not NUMBER.fullmatch(text):
        return None
    try:
        value = Decimal(text).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return value if abs(value) < Decimal(10) ** 36 else None


def py_date(text: str):
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text) or text.startswith("0000"):
        return None
    try:
        return _dt.date.fromisoformat(text)
    except ValueError:
        return None


@settings(max_examples=1, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(TEXT, min_size=400, max_size=400))
def test_strip_and_parse_match_python(spark, texts):
    texts = texts + ["  12.345 ", "\t1e3\n", "0.005", "-0.004", "2024-02-29", "2023-02-29", " 2026-06-30　"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    s = strip(F.col("t"))
    date = F.when(s.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$") & ~s.startswith("0000"), F.try_to_date(s, "yyyy-MM-dd"))
    got = {r["i"]: (r["s"], r["a"], r["d"]) for r in
           df.select("i", s.alias("s"), parse_amount(s).alias("a"), date.alias("d")).collect()}
    for i, t in enumerate(texts):
        stripped = t.strip()
        assert got[i] == (stripped, py_amount(stripped), py_date(stripped)), repr(t)
