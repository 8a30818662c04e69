"""The transaction list: filters, search, sorting, pages, top rows and lookups.

Filters are plain predicates, so Catalyst pushes the comparable ones (dates,
amounts, exact facets) into the Parquet scan. Full per-user rankings use
:func:`spendspark.operators.ordered.rank_within`, which splits a very active
user's rows over several tasks; short top-k lists use a row-number window
that Spark limits per map partition before the shuffle.
"""

from __future__ import annotations

import datetime as _dt
import re
from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendspark.config import LIMITS
from spendspark.functions.dates import in_month, normalise_month
from spendspark.functions.orders import LEDGER_SPEC, amount_order, ledger_order, sort_order, sort_spec
from spendspark.functions.money import TOTAL
from spendspark.functions.text import contains_literal, fold_case
from spendspark.operators.aggregates import month_rows, users_left
from spendspark.operators.lookups import rows_named_by
from spendspark.operators.ordered import rank_within

LIST_COLUMNS = ["expense_id", "user_id", "expense_date", "category", "amount", "description", "payment_method"]


def shown_method(method: Column) -> Column:
    """Payment method as the list shows it: 'N/A' when null or empty."""
    return F.coalesce(F.when(method != "", method), F.lit("N/A"))


@dataclass(frozen=True)
class Filters:
    """The transaction list's filters; ``None`` means no filter on that field."""

    q: str | None = None
    category: str | None = None
    month: str | None = None
    method: str | None = None
    start: _dt.date | str | None = None
    end: _dt.date | str | None = None
    lo: Decimal | str | None = None
    hi: Decimal | str | None = None

    def predicate(self) -> Column:
        conds: list[Column] = [F.lit(True)]
        if self.q is not None:
            conds.append(search_predicate(self.q))
        conds.append(facets_predicate(self.category, self.month, self.method))
        conds.append(date_range_predicate(self.start, self.end))
        conds.append(amount_range_predicate(self.lo, self.hi))
        out = conds[0]
        for c in conds[1:]:
            out = out & c
        return out


def search_predicate(q: str) -> Column:
    """``q`` (stripped) occurs literally in the description or category, whatever the case.

    Spark folds both sides to lower and then upper case, so letters whose cases
    differ in length or form are found from either.
    """
    if not q.strip():
        return F.lit(True)
    return (contains_literal(fold_case(F.coalesce(F.col("description"), F.lit(""))), fold_case(F.lit(q.strip())))
            | contains_literal(fold_case(F.col("category")), fold_case(F.lit(q.strip()))))


def facets_predicate(category: str | None, month: str | None, method: str | None) -> Column:
    """Exact category, month and shown-method filters; ``None`` leaves a facet open."""
    cond = F.lit(True)
    if category is not None:
        cond = cond & (F.col("category") == category)
    if month is not None:
        # Only a well-formed yyyy-MM key can equal a row's month key.
        valid = re.fullmatch(r"[0-9]{4}-(0[1-9]|1[0-2])", month) is not None
        cond = cond & (in_month(F.col("expense_date"), month) & (F.col("year_month") == month) if valid else F.lit(False))
    if method is not None:
        cond = cond & (shown_method(F.col("payment_method")) == method)
    return cond


def date_range_predicate(start, end) -> Column:
    """``start <= expense_date <= end``, each bound optional; months outside are skipped where stored by month."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col("expense_date") >= F.lit(_dt.date.fromisoformat(str(start)))) & (
            F.col("year_month") >= str(start)[:7])
    if end is not None:
        cond = cond & (F.col("expense_date") <= F.lit(_dt.date.fromisoformat(str(end)))) & (
            F.col("year_month") <= str(end)[:7])
    return cond


def amount_range_predicate(lo, hi) -> Column:
    """``lo <= amount <= hi`` on the exact amount, each bound optional (0 is a bound)."""
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (F.col("amount") >= F.lit(Decimal(str(lo))))
    if hi is not None:
        cond = cond & (F.col("amount") <= F.lit(Decimal(str(hi))))
    return cond


def user_expenses(expenses: DataFrame, user_ids: Sequence[int] | None = None) -> DataFrame:
    """The given users' rows (all users if None) with their ledger-order ``rank``."""
    rows = expenses if user_ids is None else expenses.where(F.col("user_id").isin(list(user_ids)))
    return rank_within(rows.select(LIST_COLUMNS), ["user_id"], LEDGER_SPEC)


def month_expenses(expenses: DataFrame, m: str | None, as_of) -> DataFrame:
    """Every row dated in month ``m``; an unreadable ``m`` means the month of ``as_of``."""
    return month_rows(expenses, normalise_month(m, as_of)).select(LIST_COLUMNS)


def search_expenses(expenses: DataFrame, q: str) -> DataFrame:
    """Rows whose description or category contains ``q`` (stripped, lower-cased) literally."""
    return expenses.where(search_predicate(q)).select(LIST_COLUMNS)


def filter_facets(expenses: DataFrame, category=None, month=None, method=None) -> DataFrame:
    """Rows matching every given facet."""
    return expenses.where(facets_predicate(category, month, method)).select(LIST_COLUMNS)


def filter_date_range(expenses: DataFrame, start=None, end=None) -> DataFrame:
    """Rows dated between ``start`` and ``end``, both inclusive."""
    return expenses.where(date_range_predicate(start, end)).select(LIST_COLUMNS)


def filter_amount_range(expenses: DataFrame, lo=None, hi=None) -> DataFrame:
    """Rows with an amount between ``lo`` and ``hi``, both inclusive."""
    return expenses.where(amount_range_predicate(lo, hi)).select(LIST_COLUMNS)


def ranked_rows(expenses: DataFrame, by: str = "date-desc") -> DataFrame:
    """List columns plus ``rank``, the 1-based position within the user for sort key ``by``."""
    return rank_within(expenses.select(LIST_COLUMNS), ["user_id"], sort_spec(by))


def sort_expenses(expenses: DataFrame, by: str = "date-desc") -> DataFrame:
    """1-based position of each row within its user for sort key ``by``."""
    return ranked_rows(expenses, by).select("expense_id", "user_id", "rank")


def _pages(n: Column, size: int) -> Column:
    return F.greatest(F.lit(1), F.ceil(n / F.lit(size))).cast("int")


def _page_of(rows: DataFrame, by: str, page: int, size: int) -> DataFrame:
    """Rows of the (clamped) ``page`` of each user's ``rows`` sorted by ``by``, with n, total and pages.

    The clamped page is never after ``page``, so only the first
    ``page * size`` rows of a user can be shown. They are ranked with a
    row-number window limited to that many rows, which Spark cuts per
    partition before the shuffle; counts and totals come from a separate
    aggregation that combines map-side. Spark makes no such cut above its own
    threshold, so later pages use the full ranking, which splits a busy user.
    Neither way gives one user's whole ledger to one task.
    """
    per_user = rows.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"),
                                           F.sum("amount").cast(TOTAL).alias("total"))
    last_shown = max(page, 1) * size
    cut_early = int(rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold"))
    ranked = (top_rows(rows.select(LIST_COLUMNS), sort_order(by), last_shown) if last_shown <= cut_early
              else ranked_rows(rows, by))
    out = ranked.join(per_user, "user_id")
    pages = _pages(F.col("n"), size)
    p = F.least(F.greatest(F.lit(page), F.lit(1)), pages)
    out = out.withColumn("pages", pages).withColumn("page", p.cast("int"))
    return out.where((F.col("rank") > (F.col("page") - 1) * size) & (F.col("rank") <= F.col("page") * size))


def paginate(expenses: DataFrame, page: int = 1, size: int = LIMITS.page_size, by: str = "date-desc") -> DataFrame:
    """One page of each user's rows sorted by ``by``, clamped to the user's last page."""
    return _page_of(expenses, by, page, size).select("expense_id", "user_id", "page", "rank")


def query_transactions(expenses: DataFrame, filters: Filters = Filters(), by: str = "date-desc",
                       page: int = 1, size: int = LIMITS.page_size) -> DataFrame:
    """One page of each user's filtered, sorted rows with figures of all matching rows."""
    rows = expenses.where(filters.predicate())
    return _page_of(rows, by, page, size).select("expense_id", "user_id", "rank", "page", "n", "total", "pages")


def filtered_summary(expenses: DataFrame, users: DataFrame, filters: Filters = Filters(),
                     size: int = LIMITS.page_size) -> DataFrame:
    """Per user: rows passing ``filters``, their total and the pages they fill."""
    agg = expenses.where(filters.predicate()).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").alias("total"))
    rows = users_left(users, agg).select("user_id", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
                                         F.coalesce("total", F.lit(0)).cast(TOTAL).alias("total"))
    return rows.withColumn("pages", _pages(F.col("n"), size))


def top_rows(rows: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows per user in ``order``, with ``rank``.

    The window's ``rank <= k`` filter is planned as a per-partition limit
    before the shuffle, so no user sends more than ``k`` rows per partition.
    """
    w = Window.partitionBy("user_id").orderBy(*order)
    return rows.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def top_expenses(expenses: DataFrame, m: str, k: int = LIMITS.top_k) -> DataFrame:
    """Each user's ``k`` largest rows of month ``m`` (ties do not extend the list)."""
    return top_rows(month_rows(expenses, m), amount_order(), k) \
        .select("expense_id", "user_id", "rank", "amount", "category", "expense_date")


def biggest_expense(expenses: DataFrame, users: DataFrame, m: str) -> DataFrame:
    """Each user's largest row of month ``m``; nulls for an empty month."""
    top = top_rows(month_rows(expenses, m), amount_order(), 1) \
        .select("user_id", "expense_id", "amount", "category", "expense_date")
    return users_left(users, top)


def recent_transactions(expenses: DataFrame, k: int = LIMITS.top_k, oldest: bool = False) -> DataFrame:
    """The ``k`` newest rows per user, or with ``oldest`` the last ``k`` of ledger order reversed."""
    order = (F.col("expense_date").asc(), F.col("expense_id").desc()) if oldest else ledger_order()
    return top_rows(expenses, order, k).select("expense_id", "user_id", "rank")


def lookup_expenses(requests: DataFrame, expenses: DataFrame) -> DataFrame:
    """Each request's row if the requesting user owns it; 'found' or 'not_found'."""
    cols = ["expense_id", "user_id", "expense_date", "category", "amount", "description", "payment_method"]
    found = rows_named_by(expenses.select(cols), requests, ["expense_id", "user_id"]) \
        .withColumn("outcome", F.lit("found"))
    out = requests.select("seq", "user_id", "expense_id").join(found, ["expense_id", "user_id"], "left")
    return out.select("seq", "user_id", "expense_id", F.coalesce("outcome", F.lit("not_found")).alias("outcome"),
                      "expense_date", "category", "amount", "description", "payment_method")


def csv_line(df: DataFrame) -> Column:
    """A CSV line: date, category, always-quoted description, method or N/A, plain 2-decimal amount."""
    desc = F.concat(F.lit('"'), F.replace(F.coalesce(F.col("description"), F.lit("")), F.lit('"'), F.lit('""')),
                    F.lit('"'))
    return F.concat_ws(",", F.date_format("expense_date", "yyyy-MM-dd"), F.col("category"), desc,
                       shown_method(F.col("payment_method")), F.col("amount").cast("string"))


CSV_HEADER = "Date,Category,Description,Payment Method,Amount"


def transaction_csv_lines(expenses: DataFrame, filters: Filters = Filters(), by: str = "date-desc") -> DataFrame:
    """All filtered rows of each user as CSV text lines in the chosen order: user_id, rank, line."""
    ranked = ranked_rows(expenses.where(filters.predicate()), by)
    return ranked.select("user_id", "rank", csv_line(ranked).alias("line"))


# DuckDB references with the standard parameters.
_RANK = "CAST(row_number() OVER (PARTITION BY user_id ORDER BY {o}) AS INTEGER)"
_LEDGER_SQL = "expense_date DESC, expense_id"
_COLS = "expense_id, user_id, expense_date, category, amount, description, payment_method"

USER_EXPENSES_SQL = f"SELECT {_COLS}, {_RANK.format(o=_LEDGER_SQL)} AS rank FROM expenses"
MONTH_EXPENSES_SQL = (f"SELECT {_COLS} FROM expenses "
                      "WHERE expense_date BETWEEN DATE '2026-06-01' AND DATE '2026-06-30'")
SEARCH_EXPENSES_SQL = (f"SELECT {_COLS} FROM expenses WHERE strpos(lower(coalesce(description, '')), 'food') > 0 "
                       "OR strpos(lower(category), 'food') > 0")
FILTER_FACETS_SQL = f"SELECT {_COLS} FROM expenses"
FILTER_DATE_RANGE_SQL = f"SELECT {_COLS} FROM expenses"
FILTER_AMOUNT_RANGE_SQL = f"SELECT {_COLS} FROM expenses"
SORT_EXPENSES_SQL = f"SELECT expense_id, user_id, {_RANK.format(o=_LEDGER_SQL)} AS rank FROM expenses"
PAGINATE_SQL = f"""
SELECT expense_id, user_id, CAST(1 AS INTEGER) AS page, rank FROM ({SORT_EXPENSES_SQL}) WHERE rank <= 15
"""
TOP_EXPENSES_SQL = f"""
SELECT expense_id, user_id, rank, amount, category, expense_date FROM (
  SELECT *, {_RANK.format(o="amount DESC, expense_id")} AS rank FROM expenses
  WHERE expense_date BETWEEN DATE '2026-06-01' AND DATE '2026-06-30') WHERE rank <= 5
"""
BIGGEST_EXPENSE_SQL = f"""
SELECT u.user_id, t.expense_id, t.amount, t.category, t.expense_date FROM users u
LEFT JOIN ({TOP_EXPENSES_SQL}) t ON t.user_id = u.user_id AND t.rank = 1
"""
RECENT_TRANSACTIONS_SQL = f"""
SELECT expense_id, user_id, rank FROM (
  SELECT *, {_RANK.format(o=_LEDGER_SQL)} AS rank FROM expenses) WHERE rank <= 5
"""
LOOKUP_EXPENSES_SQL = """
SELECT r.seq, r.user_id, r.expense_id, CASE WHEN e.expense_id IS NULL THEN 'not_found' ELSE 'found' END AS outcome,
       e.expense_date, e.category, e.amount, e.description, e.payment_method
FROM expense_edits r LEFT JOIN expenses e ON e.expense_id = r.expense_id AND e.user_id = r.user_id
"""
QUERY_TRANSACTIONS_SQL = f"""
SELECT expense_id, user_id, rank, CAST(1 AS INTEGER) AS page, n, total,
       CAST(greatest(1, ceil(n / 15)) AS INTEGER) AS pages
FROM (SELECT *, {_RANK.format(o=_LEDGER_SQL)} AS rank, count(*) OVER (PARTITION BY user_id) AS n,
             CAST(sum(amount) OVER (PARTITION BY user_id) AS DECIMAL(28,2)) AS total FROM expenses)
WHERE rank <= 15
"""
FILTERED_SUMMARY_SQL = """
SELECT u.user_id, count(e.expense_id) AS n, CAST(coalesce(sum(e.amount), 0) AS DECIMAL(28,2)) AS total,
       CAST(greatest(1, ceil(count(e.expense_id) / 15)) AS INTEGER) AS pages
FROM users u LEFT JOIN expenses e USING (user_id) GROUP BY u.user_id
"""
EXPORT_TRANSACTIONS_CSV_SQL = f"""
SELECT user_id, {_RANK.format(o=_LEDGER_SQL)} AS rank,
       strftime(expense_date, '%Y-%m-%d') || ',' || category || ',"' || replace(coalesce(description, ''), '"', '""')
       || '",' || coalesce(nullif(payment_method, ''), 'N/A') || ',' || CAST(amount AS VARCHAR) AS line
FROM expenses
"""
