"""Money parsing, ratios and rounding.

Amounts are ``decimal(18,2)`` so that totals are exact and do not depend on
how rows are partitioned. Ratios are computed as doubles from the exact
operands.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from spendspark.config import CURRENCY_SIGN

MONEY = "decimal(18,2)"
TOTAL = "decimal(28,2)"

# A decimal number as typed in a form: optional sign, digits with an optional
# fraction, optional exponent. No nan, inf, grouping commas, underscores or signs.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

ZERO_PATTERN = r"^[+-]?[0.]+([eE].*)?$"
NEGATIVE_EXPONENT = r"[eE]-0*([0-9]+)$"


def is_number(text: Column) -> Column:
    """True where ``text`` is a plain decimal number (see :data:`NUMBER_PATTERN`)."""
    return text.rlike(NUMBER_PATTERN)


def parse_amount(text: Column) -> Column:
    """The number in ``text`` rounded half up to 2 decimals, or null if it is not one.

    The wide ``decimal(38,2)`` keeps values such as ``1e30`` visible to range
    checks instead of overflowing; only larger ones come back null. Zero with any
    exponent gives 0, and so does a number that its exponent moves further right than its
    text is long: reading that exactly would take as many digits as the exponent says.
    """
    exponent = F.regexp_extract(text, NEGATIVE_EXPONENT, 1)
    vanishes = (F.length(exponent) > 9) | F.coalesce(exponent.try_cast("int") > F.length(text), F.lit(False))
    zero = text.rlike(ZERO_PATTERN) | vanishes
    return F.when(is_number(text), F.when(zero, F.lit(0)).otherwise(text.try_cast("decimal(38,2)")))


def total(c: Column) -> Column:
    """Exact sum as ``decimal(28,2)``, 0 for no rows."""
    return F.coalesce(F.sum(c), F.lit(0)).cast(TOTAL)


def ratio_pct(num: Column, den: Column) -> Column:
    """``num / den * 100`` as a double; 0 when ``den`` is not above 0."""
    return F.when(den > 0, num.cast("double") / den.cast("double") * F.lit(100.0)).otherwise(F.lit(0.0))


def round_half_even(x: Column, digits: int) -> Column:
    """Round a double to ``digits`` decimals from its exact binary value, halves to even.

    This is what Python's ``round`` does. ``format_number`` rounds the same
    way, whereas ``round`` and ``bround`` first go through the shortest decimal
    text of the double and so differ on some inputs.
    """
    return F.regexp_replace(F.format_number(x, digits), ",", "").cast("double")


def rupees(amount: Column, grouped: bool = False) -> Column:
    """Amount as text with the rupee sign and two decimals, e.g. ``₹1234.50``.

    With ``grouped`` thousands are separated by commas, e.g. ``₹1,234.50``.
    """
    text = F.format_number(amount, 2)
    if not grouped:
        text = F.regexp_replace(text, ",", "")
    return F.concat(F.lit(CURRENCY_SIGN), text)
