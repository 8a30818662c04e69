"""Domains, limits and defaults of the expense ledger.

These values define what a valid ledger row is and how reports are shaped;
every job reads them from here rather than repeating literals.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

# The twelve expense categories, case-sensitive, in form order.
CATEGORIES = (
    "Food", "Transport", "Shopping", "Entertainment", "Health", "Utilities",
    "Education", "Travel", "Personal Care", "Home", "Insurance", "Other",
)

# The seven payment methods, case-sensitive, in form order.
PAYMENT_METHODS = (
    "Cash", "UPI", "Credit Card", "Debit Card", "Net Banking", "Digital Wallet", "Other",
)

# Budget adjustment actions: the first two add, the last two subtract.
ADD_ACTIONS = ("increase", "add")
SUBTRACT_ACTIONS = ("decrease", "subtract")

# Characters Python's str.strip() removes (every character whose isspace() is true), as a
# regular-expression class that both Java and RE2 read.
WHITESPACE_CLASS = (
    "[\\t\\n\\x0b\\x0c\\r\\x1c-\\x1f \\x85\\xa0\\x{1680}\\x{2000}-\\x{200a}"
    "\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]"
)


@dataclass(frozen=True)
class LedgerLimits:
    """Limits and display sizes used across the jobs."""

    max_amount: Decimal = Decimal("10000000")   # largest amount a new expense may have
    default_budget: Decimal = Decimal("2000")   # budget when no explicit or recurring one exists
    history_months: int = 6                     # length of budget history and spending trend
    top_k: int = 5                              # rows in top-expense and recent lists
    statement_fallback: int = 50                # rows listed on a statement for an empty month
    page_size: int = 15                         # rows per transaction page
    login_limit: int = 5                        # login posts allowed per window
    login_window: str = "15 minutes"            # rate-limit window
    description_max: int = 255                  # stored description length


LIMITS = LedgerLimits()

CURRENCY_SIGN = "₹"   # rupee sign
EM_DASH = "—"         # placeholder for an empty description or method
ELLIPSIS = "…"        # marks a shortened description
FALLBACK_SCOPE = "All Time (latest 50)"
DEFAULT_AVATAR = "avatar_1"
