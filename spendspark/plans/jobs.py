"""Ready-to-run ledger jobs: each reads the tables under a folder and returns a DataFrame.

Every job takes ``(spark, root)``, where ``root`` holds one Parquet folder
per table (``users.parquet``, ``expenses.parquet``, ...), plus keyword
parameters whose defaults describe a standard run (the month 2026-06 and the
date 2026-06-30). The operator functions they call take DataFrames, so the
same logic runs over any other source.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendspark.functions.dates import month_of, to_date
from spendspark.operators import aggregates as agg
from spendspark.operators import budgets as bud
from spendspark.operators import activity, display, habits, logins, search
from spendspark.operators import maintenance as mnt
from spendspark.operators import transactions as tx
from spendspark.operators import trends
from spendspark.operators import validation as val
from spendspark.operators import versions
from spendspark.operators.lookups import rows_named_by
from spendspark.plans import command_log, platform, reports
from spendspark.plans.dashboard import DASHBOARD_SCHEMA, Dashboard, changed_figures
from spendspark.session import new_work_dir
from spendspark.sources import imports, sinks
from spendspark.sources.tables import EXPENSE_COLUMNS, SCHEMAS, load_ledger, read_if_written, read_table
from spendspark.streaming import jobs as streams
from spendspark.streaming.sources import BATCH, read_backlog, read_batches, read_stream, write_batch

DEFAULT_AS_OF = _dt.date(2026, 6, 30)
DEFAULT_MONTH = "2026-06"
DEFAULT_MONTHS = tuple(f"2026-{i:02d}" for i in range(1, 7))


def load_ledger_job(spark: SparkSession, root: str) -> DataFrame:
    """The typed expense ledger with its month key recomputed."""
    expenses, _, _ = load_ledger(spark, root)
    return expenses


def effective_budget(spark: SparkSession, root: str, months=DEFAULT_MONTHS) -> DataFrame:
    """Each user's budget for each month: explicit row, else recurring budget, else 2000."""
    _, users, budgets = load_ledger(spark, root)
    return bud.effective_budget(users, budgets, list(months))


def budget_history(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, months: int = 6) -> DataFrame:
    """Budget against spending for the ``months`` months ending at the month of ``as_of``, with a status."""
    expenses, users, budgets = load_ledger(spark, root)
    return bud.budget_history(expenses, users, budgets, as_of, months)


def budget_history_for_month(spark: SparkSession, root: str, m: str = "2026-01", months: int = 6) -> DataFrame:
    """Budget against spending for the ``months`` months ending at ``m``, numbered from the oldest."""
    expenses, users, budgets = load_ledger(spark, root)
    return bud.budget_history_for_month(expenses, users, budgets, m, months)


def budget_progress(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Current-month spending against budget: percentage, capped bar, colour band and remaining amounts."""
    expenses, users, budgets = load_ledger(spark, root)
    return bud.budget_progress(expenses, users, budgets, as_of)


def budget_alerts(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Current-month alert level per user: danger at 100% or more, warning at 90% or more."""
    expenses, users, budgets = load_ledger(spark, root)
    return bud.budget_alerts(expenses, users, budgets, as_of)


def lifetime_totals(spark: SparkSession, root: str) -> DataFrame:
    """All-time total and number of expenses per user (zero for users without expenses)."""
    expenses, users, _ = load_ledger(spark, root)
    return agg.lifetime_totals(expenses, users)


def category_totals(spark: SparkSession, root: str) -> DataFrame:
    """All-time total per user and category, ranked, with each category's share."""
    expenses, _, _ = load_ledger(spark, root)
    return agg.category_totals(expenses)


def payment_method_totals(spark: SparkSession, root: str) -> DataFrame:
    """All-time total per user and stored payment method, ranked."""
    expenses, _, _ = load_ledger(spark, root)
    return agg.payment_method_totals(expenses)


def monthly_totals(spark: SparkSession, root: str, m: str | None = None) -> DataFrame:
    """Total per user and month that has expenses, newest month first (only ``m`` if given)."""
    expenses, _, _ = load_ledger(spark, root)
    return agg.monthly_totals(expenses, m)


def category_breakdown(spark: SparkSession, root: str, m: str = DEFAULT_MONTH) -> DataFrame:
    """Month ``m`` total per user and category, ranked, with each category's share of the month."""
    expenses, _, _ = load_ledger(spark, root)
    return agg.category_breakdown(expenses, m)


def payment_breakdown(spark: SparkSession, root: str, m: str = DEFAULT_MONTH) -> DataFrame:
    """Month ``m`` total per user and payment method, missing methods counted as Other, ranked."""
    expenses, _, _ = load_ledger(spark, root)
    return agg.payment_breakdown(expenses, m)


def active_days(spark: SparkSession, root: str, m: str = DEFAULT_MONTH) -> DataFrame:
    """Distinct days with spending in month ``m`` per user, and the month's length."""
    expenses, users, _ = load_ledger(spark, root)
    return agg.active_days(expenses, users, m)


def active_days_between(spark: SparkSession, root: str, start="2026-04-10", end="2026-06-20", target: str | None = None) -> DataFrame:
    """Store every user's days with expenses as bitmaps in ``target/days``, and count those of a period from them."""
    expenses, users, _ = load_ledger(spark, root)
    days = f"{target or new_work_dir(spark, 'days')}/days"
    sinks.publish_table(activity.day_bitmaps(expenses), days)
    return activity.active_days_between(sinks.read_table_version(spark, days), users, start, end)


def burn_rate(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Spending so far in the month of ``as_of`` divided by the day of the month reached."""
    expenses, users, _ = load_ledger(spark, root)
    return agg.burn_rate(expenses, users, as_of)


def calendar_daily_average(spark: SparkSession, root: str, m: str = DEFAULT_MONTH) -> DataFrame:
    """Month ``m`` spending divided by all days of the month."""
    expenses, users, _ = load_ledger(spark, root)
    return agg.calendar_daily_average(expenses, users, m)


def lifetime_daily_average(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """All-time spending divided by the days from the first expense to ``as_of``."""
    expenses, users, _ = load_ledger(spark, root)
    return agg.lifetime_daily_average(expenses, users, as_of)


def top_category(spark: SparkSession, root: str) -> DataFrame:
    """Each user's category with the largest all-time total ('None' without expenses)."""
    expenses, users, _ = load_ledger(spark, root)
    return agg.top_category(expenses, users)


def top_payment_method(spark: SparkSession, root: str) -> DataFrame:
    """Each user's payment method with the largest all-time total ('None' without expenses)."""
    expenses, users, _ = load_ledger(spark, root)
    return agg.top_payment_method(expenses, users)


def facet_totals(spark: SparkSession, root: str) -> DataFrame:
    """Each user's filter options (categories, methods, months) with totals and ranks."""
    expenses, _, _ = load_ledger(spark, root)
    return agg.facet_totals(expenses)


def month_over_month(spark: SparkSession, root: str, m: str = DEFAULT_MONTH) -> DataFrame:
    """Month ``m`` total against the previous calendar month: change in percent and direction."""
    expenses, users, _ = load_ledger(spark, root)
    return trends.month_over_month(expenses, users, m)


def category_deltas(spark: SparkSession, root: str, m: str = DEFAULT_MONTH) -> DataFrame:
    """Per user and category spent on in ``m``: total, previous month's total and the change."""
    expenses, _, _ = load_ledger(spark, root)
    return trends.category_deltas(expenses, m)


def biggest_category_increase(spark: SparkSession, root: str, m: str = DEFAULT_MONTH) -> DataFrame:
    """Each user's category with the largest change from the previous month."""
    expenses, users, _ = load_ledger(spark, root)
    return trends.biggest_category_increase(expenses, users, m)


def monthly_trend(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, months: int = 6) -> DataFrame:
    """Spending of the ``months`` months up to ``as_of``, oldest first, empty months as zero."""
    expenses, users, _ = load_ledger(spark, root)
    return trends.monthly_trend(expenses, users, as_of, months)


def daily_series(spark: SparkSession, root: str, m: str = DEFAULT_MONTH) -> DataFrame:
    """Spending on every day of month ``m`` per user, zero-filled."""
    expenses, users, _ = load_ledger(spark, root)
    return trends.daily_series(expenses, users, m)


def peak_day(spark: SparkSession, root: str, m: str = DEFAULT_MONTH) -> DataFrame:
    """Each user's day of month ``m`` with the largest spending."""
    expenses, users, _ = load_ledger(spark, root)
    return trends.peak_day(expenses, users, m)


def calendar_heatmap(spark: SparkSession, root: str, m: str = DEFAULT_MONTH) -> DataFrame:
    """Month ``m`` as a Monday-first calendar grid with each day's intensity."""
    expenses, users, _ = load_ledger(spark, root)
    return trends.calendar_heatmap(expenses, users, m)


def available_months(spark: SparkSession, root: str, m: str = DEFAULT_MONTH) -> DataFrame:
    """Months each user can pick, newest first, with ``m`` always present."""
    expenses, users, _ = load_ledger(spark, root)
    return trends.available_months(expenses, users, m)


def statement_lines(spark: SparkSession, root: str, m: str = DEFAULT_MONTH) -> DataFrame:
    """Rows printed on each user's statement for ``m`` (latest 50 of all time for an empty month)."""
    expenses, _, _ = load_ledger(spark, root)
    return trends.statement_lines(expenses, m)


def statement_summary(spark: SparkSession, root: str, m: str = DEFAULT_MONTH) -> DataFrame:
    """Statement header per user for ``m``: identity, period, total, budget, remaining, count."""
    expenses, users, budgets = load_ledger(spark, root)
    return trends.statement_summary(expenses, users, budgets, m)


def user_expenses(spark: SparkSession, root: str, user_ids=None) -> DataFrame:
    """The given users' expenses (all users by default) with their ledger-order rank."""
    expenses, _, _ = load_ledger(spark, root)
    return tx.user_expenses(expenses, user_ids)


def month_expenses(spark: SparkSession, root: str, m: str | None = DEFAULT_MONTH, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Every expense dated in month ``m`` (the month of ``as_of`` when ``m`` is unreadable)."""
    expenses, _, _ = load_ledger(spark, root)
    return tx.month_expenses(expenses, m, as_of)


def search_expenses(spark: SparkSession, root: str, q: str = "food") -> DataFrame:
    """Expenses whose description or category contains ``q``, ignoring case."""
    expenses, _, _ = load_ledger(spark, root)
    return tx.search_expenses(expenses, q)


def indexed_search(spark: SparkSession, root: str, q: str = "cylinder", target: str | None = None) -> DataFrame:
    """Index the ledger's text under ``target``, and find there the expenses that contain ``q``.

    Further searches of that index take :func:`spendspark.operators.search.search_index` alone.
    """
    expenses, _, _ = load_ledger(spark, root)
    target = f"{target or new_work_dir(spark, 'search')}/search"
    search.index_expenses(expenses, target)
    return search.search_index(spark, target, q)


def filter_facets(spark: SparkSession, root: str, category=None, month=None, method=None) -> DataFrame:
    """Expenses matching the given category, month and payment method."""
    expenses, _, _ = load_ledger(spark, root)
    return tx.filter_facets(expenses, category, month, method)


def filter_date_range(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """Expenses dated between ``start`` and ``end``, both inclusive."""
    expenses, _, _ = load_ledger(spark, root)
    return tx.filter_date_range(expenses, start, end)


def filter_amount_range(spark: SparkSession, root: str, lo=None, hi=None) -> DataFrame:
    """Expenses with an amount between ``lo`` and ``hi``, both inclusive."""
    expenses, _, _ = load_ledger(spark, root)
    return tx.filter_amount_range(expenses, lo, hi)


def sort_expenses(spark: SparkSession, root: str, by: str = "date-desc") -> DataFrame:
    """Each expense's rank within its user for sort key ``by``."""
    expenses, _, _ = load_ledger(spark, root)
    return tx.sort_expenses(expenses, by)


def paginate(spark: SparkSession, root: str, page: int = 1, by: str = "date-desc") -> DataFrame:
    """One 15-row page of each user's sorted expenses, clamped to the last page."""
    expenses, _, _ = load_ledger(spark, root)
    return tx.paginate(expenses, page, by=by)


def query_transactions(spark: SparkSession, root: str, filters: tx.Filters = tx.Filters(), by: str = "date-desc",
                       page: int = 1) -> DataFrame:
    """One page of each user's filtered, sorted expenses with the count and total of all matches."""
    expenses, _, _ = load_ledger(spark, root)
    return tx.query_transactions(expenses, filters, by, page)


def filtered_summary(spark: SparkSession, root: str, filters: tx.Filters = tx.Filters()) -> DataFrame:
    """Count, total and page count of each user's expenses passing ``filters``."""
    expenses, users, _ = load_ledger(spark, root)
    return tx.filtered_summary(expenses, users, filters)


def top_expenses(spark: SparkSession, root: str, m: str = DEFAULT_MONTH, k: int = 5) -> DataFrame:
    """Each user's ``k`` largest expenses of month ``m``."""
    expenses, _, _ = load_ledger(spark, root)
    return tx.top_expenses(expenses, m, k)


def biggest_expense(spark: SparkSession, root: str, m: str = DEFAULT_MONTH) -> DataFrame:
    """Each user's single largest expense of month ``m``."""
    expenses, users, _ = load_ledger(spark, root)
    return tx.biggest_expense(expenses, users, m)


def recent_transactions(spark: SparkSession, root: str, k: int = 5, oldest: bool = False) -> DataFrame:
    """Each user's ``k`` newest expenses (or, with ``oldest``, the last ``k`` of ledger order)."""
    expenses, _, _ = load_ledger(spark, root)
    return tx.recent_transactions(expenses, k, oldest)


def lookup_expenses(spark: SparkSession, root: str) -> DataFrame:
    """Ownership-checked fetch of the rows named by the edit posts."""
    expenses, _, _ = load_ledger(spark, root)
    return tx.lookup_expenses(read_table(spark, root, "expense_edits"), expenses)


def validate_expenses(spark: SparkSession, root: str) -> DataFrame:
    """First failing rule, or typed values, of every add-expense post."""
    return val.validate_expenses(read_table(spark, root, "raw_expenses"))


def validate_expense_edits(spark: SparkSession, root: str) -> DataFrame:
    """First failing rule, or typed values, of every edit post."""
    return val.validate_expense_edits(read_table(spark, root, "expense_edits"))


def validate_registrations(spark: SparkSession, root: str) -> DataFrame:
    """First failing rule of every sign-up post."""
    return val.validate_registrations(read_table(spark, root, "registrations"))


def validate_budget_commands(spark: SparkSession, root: str) -> DataFrame:
    """First failing rule, or typed values, of every set-budget and adjust-budget post."""
    return val.validate_budget_commands(read_table(spark, root, "budget_commands"),
                                        read_table(spark, root, "budget_adjustments"))


def check_constraints(spark: SparkSession, root: str) -> DataFrame:
    """Violations of declared keys, not-null columns and user references."""
    expenses, users, budgets = load_ledger(spark, root)
    return val.check_constraints(expenses, users, budgets)


def publish_ledger_version(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Write the ledger as a new month-partitioned version and return what readers now see."""
    expenses, _, _ = load_ledger(spark, root)
    target = target or new_work_dir(spark, "ledger")
    sinks.publish_ledger_version(expenses, target)
    return sinks.read_ledger_version(spark, target)


def ingest_expenses(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Validate the add-expense feed, append accepted rows to the ledger, quarantine the rest; return outcomes.

    The ledger is the one under ``target``, where ``load_ledger`` shows the accepted rows from
    then on; it starts from the tables of ``root``, and ``root`` itself can be given. Posts that
    an earlier call or a stream has handled there keep their outcome and add nothing.
    """
    raw, target = read_table(spark, root, "raw_expenses"), target or new_work_dir(spark, "ingest")
    ledger, offset = streams.open_ledger(spark, root, target)
    streams.ingest_batch(raw, streams.next_batch(spark, target), offset, target, ledger)
    return streams.ingest_outcomes(spark, target).join(raw.select("seq").distinct(), "seq", "left_semi")


def apply_expense_edits(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Apply the edit posts and publish the new ledger version; return the ledger read back."""
    expenses, _, _ = load_ledger(spark, root)
    result = mnt.apply_expense_edits(expenses, read_table(spark, root, "expense_edits"))
    target = target or new_work_dir(spark, "edits")
    sinks.publish_table(result.outcomes, f"{target}/outcomes")
    sinks.publish_ledger_version(result.table, f"{target}/expenses")
    return sinks.read_ledger_version(spark, f"{target}/expenses")


def apply_expense_deletes(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Apply the delete posts and publish the new ledger version; return the ledger read back."""
    expenses, _, _ = load_ledger(spark, root)
    result = mnt.apply_expense_deletes(expenses, read_table(spark, root, "expense_deletes"))
    target = target or new_work_dir(spark, "deletes")
    sinks.publish_table(result.outcomes, f"{target}/outcomes")
    sinks.publish_ledger_version(result.table, f"{target}/expenses")
    return sinks.read_ledger_version(spark, f"{target}/expenses")


def upsert_budgets(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Apply valid set-budget posts and publish the new budgets version; return it read back."""
    _, _, budgets = load_ledger(spark, root)
    result = mnt.upsert_budgets(budgets, read_table(spark, root, "budget_commands"))
    target = target or new_work_dir(spark, "budgets")
    sinks.publish_table(result.table, f"{target}/budgets")
    return sinks.read_table_version(spark, f"{target}/budgets", "budgets")


def set_recurring_budgets(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Apply valid recurring set-budget posts to the users table; return recurring budgets."""
    _, users, _ = load_ledger(spark, root)
    result = mnt.set_recurring_budgets(users, read_table(spark, root, "budget_commands"))
    target = target or new_work_dir(spark, "recurring")
    sinks.publish_table(result.table, f"{target}/users")
    return sinks.read_table_version(spark, f"{target}/users", "users").select("user_id", "recurring_budget")


def adjust_budgets(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Apply budget adjustments (floored at zero) and publish the new budgets version."""
    _, users, budgets = load_ledger(spark, root)
    result = mnt.adjust_budgets(users, budgets, read_table(spark, root, "budget_adjustments"))
    target = target or new_work_dir(spark, "adjust")
    sinks.publish_table(result.table, f"{target}/budgets")
    return sinks.read_table_version(spark, f"{target}/budgets", "budgets")


def register_users(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Decide every sign-up post, publish the grown users table; return the outcomes."""
    _, users, _ = load_ledger(spark, root)
    result = mnt.register_users(users, read_table(spark, root, "registrations"))
    target = target or new_work_dir(spark, "register")
    sinks.publish_table(result.table, f"{target}/users")
    sinks.publish_table(result.outcomes, f"{target}/outcomes")
    return sinks.read_table_version(spark, f"{target}/outcomes")


def apply_profile_updates(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Apply each user's latest profile post and publish the new users table."""
    _, users, _ = load_ledger(spark, root)
    result = mnt.apply_profile_updates(users, read_table(spark, root, "profile_updates"))
    target = target or new_work_dir(spark, "profiles")
    sinks.publish_table(result.outcomes, f"{target}/outcomes")
    sinks.publish_table(result.table, f"{target}/users")
    return sinks.read_table_version(spark, f"{target}/users", "users").select(
        "user_id", "username", "email", "avatar", "display_name")


def delete_users_cascade(spark: SparkSession, root: str, user_ids=None, target: str | None = None) -> DataFrame:
    """Remove the given users with their expenses and budgets; report rows removed and kept.

    By default the users whose id is divisible by 10 go.
    """
    expenses, users, budgets = load_ledger(spark, root)
    result = mnt.delete_users_cascade(expenses, users, budgets, user_ids)
    target = target or new_work_dir(spark, "cascade")
    sinks.publish_table(result.users, f"{target}/users")
    sinks.publish_ledger_version(result.expenses, f"{target}/expenses")
    sinks.publish_table(result.budgets, f"{target}/budgets")
    return result.report


def display_ledger(spark: SparkSession, root: str, style: str = "list") -> DataFrame:
    """Each expense as report text in display ``style``."""
    expenses, _, _ = load_ledger(spark, root)
    return display.display_ledger(expenses, style)


def user_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Each user's shown name, avatar and membership date."""
    _, users, _ = load_ledger(spark, root)
    return display.user_profiles(users)


def resolve_logins(spark: SparkSession, root: str) -> DataFrame:
    """Classify each login attempt and name the matched user."""
    _, users, _ = load_ledger(spark, root)
    out = logins.resolve_logins(read_table(spark, root, "login_attempts"), users)
    return out.select("seq", "client_key", "user_id", "outcome")


def login_security_report(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """What each client address tried, entered and was refused; every post's outcome goes to ``target/outcomes``."""
    _, users, _ = load_ledger(spark, root)
    outcomes = logins.rate_limited_logins(read_table(spark, root, "login_bursts"), users)
    target = target or new_work_dir(spark, "login-report")
    sinks.publish_table(outcomes, f"{target}/outcomes")
    return logins.login_security_report(sinks.read_table_version(spark, f"{target}/outcomes"))


def audit_trail(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Log events of one batch of sign-ups, logins, adds, edits and deletes, appended to an audit table."""
    expenses, users, _ = load_ledger(spark, root)
    registered = mnt.register_users(users, read_table(spark, root, "registrations"))
    attempts = logins.resolve_logins(read_table(spark, root, "login_attempts"), users)
    raw = read_table(spark, root, "raw_expenses")
    added, new_rows, _ = mnt.accept_posts(raw, mnt.id_offset(expenses, "expense_id", raw))
    edits = mnt.apply_expense_edits(expenses, read_table(spark, root, "expense_edits"))
    deletes = mnt.apply_expense_deletes(expenses, read_table(spark, root, "expense_deletes"))
    events = logins.audit_trail(registered.outcomes, attempts, added, new_rows,
                                edits.outcomes, deletes.outcomes, users)
    target = target or new_work_dir(spark, "audit")
    events.write.mode("append").parquet(target)
    return spark.read.parquet(target)


def dashboard_summary(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Each user's dashboard figures in one row as of ``as_of``."""
    expenses, users, budgets = load_ledger(spark, root)
    return reports.dashboard_summary(expenses, users, budgets, as_of)


EXPENSE_FEEDS = ("raw_expenses", "expense_edits", "expense_deletes")


def dashboard_changes(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, runs: int = 3, target: str | None = None) -> DataFrame:
    """Take the expense feeds in ``runs`` successive batches; return the dashboard rows that each batch changed.

    The ledger is read once, for the first figures and for the expenses that posts name. Each
    batch then works on those expenses and adds what it changes to the figures
    (:mod:`spendspark.plans.dashboard`). Calling this again with the same ``target`` gives the same result.
    """
    if runs < 1:
        raise ValueError("runs must be at least 1")
    feeds = {name: read_table(spark, root, name) for name in EXPENSE_FEEDS}
    target = target or new_work_dir(spark, "dashboard")
    batches = command_log.cut_into_runs(feeds, runs)
    expenses, users, budgets = load_ledger(spark, root)
    base_id = mnt.id_offset(expenses, "expense_id", feeds["raw_expenses"])
    named = feeds["expense_edits"].select("expense_id").union(feeds["expense_deletes"].select("expense_id"))
    write_batch(rows_named_by(expenses, named, ["expense_id"]).select(EXPENSE_COLUMNS), f"{target}/named", 0)
    rest = expenses.join(named.distinct(), "expense_id", "left_anti").select(EXPENSE_COLUMNS)
    board = Dashboard(spark, target, users, budgets, as_of)
    board.start(expenses, 0)
    version = lambda run: read_batches(spark, f"{target}/named", SCHEMAS["expenses"]).where(F.col(BATCH) == run).select(EXPENSE_COLUMNS)
    for run in range(1, runs + 1):
        batch = batches.get(run, command_log.Batch(0, -1, 0))
        posts = (feed.where(F.col("seq").between(batch.first, batch.last)) for feed in feeds.values())
        write_batch(command_log.replay_expenses(version(run - 1), *posts, base_id)[0], f"{target}/named", run)
        board.add(changed_figures(version(run), version(run - 1)), run, lambda: rest.unionAll(version(run)))
    return board.changes().where(F.col(BATCH) > 0).select(F.col(BATCH).cast("int").alias("run"), *DASHBOARD_SCHEMA.names)


def ledger_changes(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Publish the ledger after all posts of the expense feeds; return what differs from the one before."""
    expenses, _, _ = load_ledger(spark, root)
    feeds = [read_table(spark, root, name) for name in EXPENSE_FEEDS]
    grown, _ = command_log.replay_expenses(expenses, *feeds, mnt.id_offset(expenses, "expense_id", feeds[0]))
    target = target or new_work_dir(spark, "changes")
    sinks.publish_ledger_version(grown, f"{target}/expenses")
    return versions.ledger_changes(expenses, sinks.read_ledger_version(spark, f"{target}/expenses"))


def remove_double_submissions(spark: SparkSession, root: str, seconds: int = 60, target: str | None = None) -> DataFrame:
    """Publish the ledger without expenses stored again by a form sent twice; return these, from ``target/quarantine``."""
    expenses, _, _ = load_ledger(spark, root)
    target = target or new_work_dir(spark, "repeats")
    sinks.publish_table(versions.double_submissions(expenses, seconds), f"{target}/quarantine")
    repeats = sinks.read_table_version(spark, f"{target}/quarantine")
    sinks.publish_ledger_version(expenses.join(repeats, "expense_id", "left_anti"), f"{target}/expenses")
    return repeats


def regular_payments(spark: SparkSession, root: str) -> DataFrame:
    """Bills and subscriptions that users pay weekly or monthly, also with a missed payment."""
    return habits.regular_payments(load_ledger(spark, root)[0])


def user_retention(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """For each month of joining, how many of its users recorded expenses in every month since."""
    expenses, users, _ = load_ledger(spark, root)
    return habits.user_retention(users, expenses, as_of)


def monthly_platform_report(spark: SparkSession, root: str) -> DataFrame:
    """Every month's spenders, total, median, budget keeping and leading category over all users."""
    expenses, users, budgets = load_ledger(spark, root)
    return platform.monthly_platform_report(expenses, users, budgets)


def month_summary(spark: SparkSession, root: str, m: str = DEFAULT_MONTH) -> DataFrame:
    """Each user's month analytics for ``m`` in one row."""
    expenses, users, _ = load_ledger(spark, root)
    return reports.month_summary(expenses, users, m)


def export_statements(spark: SparkSession, root: str, m: str = DEFAULT_MONTH, target: str | None = None) -> DataFrame:
    """Write one JSON statement document per user for month ``m`` to ``target/statements``; return them read back."""
    expenses, users, budgets = load_ledger(spark, root)
    docs = reports.statements(expenses, users, budgets, m)
    path = f"{target or new_work_dir(spark, 'statements')}/statements"
    sinks.write_documents(docs, path)
    return spark.read.schema(docs.schema).json(path)


def export_transactions_csv(spark: SparkSession, root: str, filters: tx.Filters = tx.Filters(),
                            by: str = "date-desc", target: str | None = None) -> DataFrame:
    """Write one CSV file per user of the filtered, sorted list (all pages) to ``target/transactions``.

    Returns the lines (without the header) with their user and rank.
    """
    expenses, _, _ = load_ledger(spark, root)
    lines = tx.transaction_csv_lines(expenses, filters, by)
    path = f"{target or new_work_dir(spark, 'csv')}/transactions"
    sinks.write_csv_per_user(lines, path, tx.CSV_HEADER)
    return lines


def import_transactions_csv(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Write every user's CSV file and rebuild typed rows from the files; malformed records go to ``target/quarantine``."""
    target = target or new_work_dir(spark, "csv-import")
    export_transactions_csv(spark, root, target=target)
    records = imports.read_transaction_files(spark, f"{target}/transactions")
    sinks.publish_table(records, f"{target}/records")
    rows, rejects = imports.typed_transactions(sinks.read_table_version(spark, f"{target}/records"))
    sinks.publish_table(rejects, f"{target}/quarantine")
    return rows


def login_rate_breaches(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Stream login attempts into 15-minute window counts; return attempts and blocked counts."""
    work = work or new_work_dir(spark, "logins")
    streams.start_login_windows(read_stream(spark, root, "login_attempts"), f"{work}/windows", f"{work}/checkpoint")
    return streams.login_breaches(spark, f"{work}/windows")


def login_sessions(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Stream login posts into the sessions of each client address, which end after a quiet quarter of an hour."""
    work = work or new_work_dir(spark, "sessions")
    users = load_ledger(spark, root)[1]
    streams.start_login_sessions(read_backlog(spark, root, "login_bursts"), users, f"{work}/sessions", f"{work}/checkpoint")
    return streams.login_sessions(spark, f"{work}/sessions")


def stream_ingest_expenses(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Stream the add-expense feed into the ledger under ``work`` and a quarantine; return the outcomes."""
    work = work or new_work_dir(spark, "stream-ingest")
    ledger, offset = streams.open_ledger(spark, root, work)
    streams.start_ingest(read_backlog(spark, root, "raw_expenses"), offset, work, f"{work}/checkpoint", ledger)
    return streams.ingest_outcomes(spark, work)


def live_dashboard(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, work: str | None = None) -> DataFrame:
    """Stream the add-expense feed into the ledger under ``work``; return the dashboard rows it keeps current."""
    work = work or new_work_dir(spark, "live")
    streams.start_dashboard(spark, root, work, as_of, read_backlog(spark, root, "raw_expenses"))
    return streams.dashboard_table(spark, work)


def stream_budget_alerts(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Stream the ledger's inserts and emit first-time warning and danger alerts per user and month."""
    _, users, budgets = load_ledger(spark, root)
    work = work or new_work_dir(spark, "alerts")
    streams.start_budget_alerts(read_backlog(spark, root, "expenses"), users, budgets, work, f"{work}/checkpoint")
    return streams.budget_alerts_table(spark, work)


def stream_monthly_totals(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Stream the ledger's inserts into running (user, month) totals; return the latest totals."""
    work = work or new_work_dir(spark, "totals")
    streams.start_monthly_totals(read_backlog(spark, root, "expenses"), f"{work}/totals", f"{work}/checkpoint")
    return streams.monthly_totals_table(spark, f"{work}/totals")


FEEDS = ("raw_expenses", "expense_edits", "expense_deletes", "budget_commands", "budget_adjustments",
         "registrations", "profile_updates")


def apply_command_log(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Replay every feed in arrival order, publish the next users, expenses and budgets; return outcomes."""
    feeds = {name: read_table(spark, root, name) for name in FEEDS}
    target = target or new_work_dir(spark, "replay")
    return _replay(spark, root, feeds, target)


def _replay(spark: SparkSession, root: str, feeds: dict[str, DataFrame], target: str) -> DataFrame:
    """Apply ``feeds`` to the tables under ``root``, publish the next ones under ``target``; return outcomes."""
    expenses, users, budgets = load_ledger(spark, root)
    nxt = command_log.apply_command_log(users, expenses, budgets, feeds)
    sinks.publish_table(nxt.users, f"{target}/users")
    sinks.publish_ledger_version(nxt.expenses, f"{target}/expenses")
    sinks.publish_table(nxt.budgets, f"{target}/budgets")
    sinks.publish_table(nxt.outcomes, f"{target}/outcomes")
    return sinks.read_table_version(spark, f"{target}/outcomes")


def nightly_ledger_runs(spark: SparkSession, root: str, runs: int = 3, target: str | None = None) -> DataFrame:
    """Apply all feeds in ``runs`` successive runs, each starting from what the one before published.

    The state after run r is published under ``<target>/run-r``, where
    ``load_ledger`` finds it, and then noted as finished. Calling this again with the
    same ``target`` goes on after the last finished run, so a run that stopped half-way
    leaves no trace. Returns one row per run: the number of posts, and rows and totals of
    the published tables.
    """
    if runs < 1:
        raise ValueError("runs must be at least 1")
    feeds = {name: read_table(spark, root, name) for name in FEEDS}
    batches = command_log.cut_into_runs(feeds, runs)
    target = target or new_work_dir(spark, "nightly")
    log = read_if_written(spark, f"{target}/finished", "run int")
    finished = {row["run"] for row in log.collect()} if log else set()
    before, states = root, []
    for run in range(1, runs + 1):
        batch, after = batches.get(run, command_log.Batch(0, -1, 0)), f"{target}/run-{run}"
        if run not in finished:
            _replay(spark, before, {name: feed.where(F.col("seq").between(batch.first, batch.last))
                                    for name, feed in feeds.items()}, after)
            spark.createDataFrame([(run,)], "run int").coalesce(1).write.mode("append").parquet(f"{target}/finished")
        expenses, users, budgets = load_ledger(spark, after)
        rows = F.count("*")
        for state in (users.agg(rows.alias("user_rows")),
                      expenses.agg(rows.alias("expense_rows"), F.sum("amount").alias("expense_total")),
                      budgets.agg(rows.alias("budget_rows"), F.sum("amount").alias("budget_total"))):
            states.append(state.select(F.lit(run).alias("run"), F.lit(batch.posts).cast("long").alias("posts"), "*"))
        before = after
    report = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), states).groupBy("run", "posts")
    total = lambda name: F.coalesce(F.max(name), F.lit(0)).cast("decimal(28,2)").alias(name)
    return report.agg(*(F.max(name).alias(name) for name in ("user_rows", "expense_rows", "budget_rows")),
                      total("expense_total"), total("budget_total"))


def refresh_user_reports(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, target: str | None = None) -> DataFrame:
    """Nightly refresh: write dashboard, budget history, trend and month summary tables as of a date.

    Returns one row per report table written: report, path, rows.
    """
    expenses, users, budgets = load_ledger(spark, root)
    d = to_date(as_of)
    built = {
        "dashboard": reports.dashboard_summary(expenses, users, budgets, d),
        "budget_history": bud.budget_history(expenses, users, budgets, d),
        "monthly_trend": trends.monthly_trend(expenses, users, d),
        "month_summary": reports.month_summary(expenses, users, month_of(d)),
    }
    target = target or new_work_dir(spark, "reports")
    manifest = None
    for name, df in built.items():
        path = sinks.publish_table(df, f"{target}/{name}")
        rows = spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("report"), F.lit(path).alias("path"), "rows")
        manifest = rows if manifest is None else manifest.unionByName(rows)
    return manifest
