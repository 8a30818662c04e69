"""Pages and sort keys on a sample ledger against plain Python sorting."""

from __future__ import annotations

from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from spendspark.operators import transactions as tx
from spendspark.sources.tables import load_ledger

from .conftest import data_root

KEYS = {
    "date-desc": lambda r: (-r["expense_date"].toordinal(), r["expense_id"]),
    "date-asc": lambda r: (r["expense_date"].toordinal(), r["expense_id"]),
    "amount-desc": lambda r: (-r["amount"], -r["expense_date"].toordinal(), r["expense_id"]),
    "amount-asc": lambda r: (r["amount"], -r["expense_date"].toordinal(), r["expense_id"]),
    "category": lambda r: (r["category"].encode("utf-8"), -r["expense_date"].toordinal(), r["expense_id"]),
}


@pytest.mark.parametrize("by", sorted(KEYS))
def test_sort_keys_match_python(spark, by):
    rows = pq.read_table(f"{data_root('odd')}/expenses.parquet").to_pylist()
    per_user = defaultdict(list)
    for r in rows:
        per_user[r["user_id"]].append(r)
    want = {}
    for user_rows in per_user.values():
        for i, r in enumerate(sorted(user_rows, key=KEYS[by]), start=1):
            want[r["expense_id"]] = i
    expenses, _, _ = load_ledger(spark, data_root("odd"))
    got = {r["expense_id"]: r["rank"] for r in tx.sort_expenses(expenses, by).collect()}
    assert got == want


@pytest.mark.parametrize("page", [2, 7, 70])
def test_pages_clamp_per_user(spark, page):
    rows = pq.read_table(f"{data_root('sf0.01')}/expenses.parquet").to_pylist()
    per_user = defaultdict(list)
    for r in rows:
        per_user[r["user_id"]].append(r)
    want = {}
    for user_rows in per_user.values():
        ordered = sorted(user_rows, key=KEYS["amount-desc"])
        pages = max(1, -(-len(ordered) // 15))
        p = min(page, pages)
        for i, r in enumerate(ordered, start=1):
            if (p - 1) * 15 < i <= p * 15:
                want[r["expense_id"]] = (p, i)
    expenses, _, _ = load_ledger(spark, data_root("sf0.01"))
    got = {r["expense_id"]: (r["page"], r["rank"]) for r in tx.paginate(expenses, page, by="amount-desc").collect()}
    assert got == want
