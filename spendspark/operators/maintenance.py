"""Table maintenance from batches of form posts.

Each job takes the current table(s) and a batch of posts ordered by ``seq``
and returns the next version of the table plus an outcome per post. The
result equals handling the posts one by one in ``seq`` order, but is
computed with joins, aggregations and windows:

* for keyed replacements (edits, budget sets, recurring budgets, profiles)
  the last valid post per key wins, found with ``max_by(..., seq)``;
* floored budget adjustments use a block-wise prefix sum and minimum
  (see :func:`spendspark.operators.ordered.floored_running_total`);
* sign-ups, where an accepted post can block later ones on two unique keys,
  are decided in rounds until no post is left.

New ids are ``seq`` plus an offset that is 0 wherever the posts' numbers already
lie above all ids in use (see :func:`id_offset`), so they are unique, grow with
``seq``, stay as small as ``seq`` over any number of batches, and do not depend on
partitioning or retries.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendspark.config import ADD_ACTIONS, DEFAULT_AVATAR, LIMITS
from spendspark.functions.dates import month_key
from spendspark.functions.money import MONEY
from spendspark.functions.text import blank_to_null, strip
from spendspark.operators.budgets import explicit_budgets
from spendspark.operators.lookups import rows_named_by
from spendspark.operators.ordered import floored_running_total
from spendspark.operators.validation import (MONEY_MAX, validate_budget_adjustments, validate_budget_sets,
                                             validate_expense_edits, validate_expenses, validate_registrations)
from spendspark.sources.tables import EXPENSE_COLUMNS
from spendspark.session import checkpoint_root


class Applied(NamedTuple):
    """A maintenance result: the next table, the outcome per post, and rejected posts."""

    table: DataFrame
    outcomes: DataFrame
    rejects: DataFrame | None = None


def max_id(df: DataFrame, col: str) -> int:
    """Largest id in use (0 for an empty table); a single scalar aggregate."""
    value = df.agg(F.max(col)).first()[0]
    return int(value or 0)


def id_offset(table: DataFrame, col: str, posts: DataFrame) -> int:
    """What to add to each post's ``seq`` so that new ids lie above all ids in ``table``.

    Nothing, once ids come from earlier posts, whose ``seq`` is lower.
    """
    return max(0, max_id(table, col) + 1 - int(posts.agg(F.min("seq")).first()[0] or 0))


def accept_posts(raw: DataFrame, base_id: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Judge add-expense posts: (outcomes, new ledger rows, rejected posts with reason).

    Accepted posts get ``expense_id = base_id + seq``; redelivered copies of
    a ``seq`` count once.
    """
    checkpoint_root(raw.sparkSession)
    judged = validate_expenses(raw, keep=("submitted_at",)).checkpoint()  # read several times, judged once
    accepted = judged.where(F.col("reject_reason").isNull())
    new_id = (F.lit(base_id) + F.col("seq")).cast("bigint")
    outcomes = judged.select("seq", "user_id", F.coalesce("reject_reason", F.lit("accepted")).alias("outcome"),
                             F.when(F.col("reject_reason").isNull(), new_id).alias("expense_id"))
    new_rows = accepted.select(
        new_id.alias("expense_id"), "user_id", "expense_date", "category", "amount", "description",
        "payment_method", F.col("submitted_at").alias("created_at"),
        month_key(F.col("expense_date")).alias("year_month"))
    rejects = distinct_raw(raw).join(judged.where(F.col("reject_reason").isNotNull())
                                     .select("seq", "reject_reason"), "seq")
    return outcomes, new_rows, rejects


def ingest_expenses(expenses: DataFrame, raw: DataFrame, base_id: int | None = None) -> Applied:
    """Append valid add-expense posts to the ledger under ids ``base_id + seq``.

    ``base_id`` defaults to :func:`id_offset`. ``outcomes`` has
    seq, user_id, outcome ('accepted' or the reason) and expense_id;
    ``rejects`` holds rejected posts with their reason (the quarantine).
    """
    base = id_offset(expenses, "expense_id", raw) if base_id is None else base_id
    outcomes, new_rows, rejects = accept_posts(raw, base)
    return Applied(expenses.select(EXPENSE_COLUMNS).unionByName(new_rows), outcomes, rejects)


def distinct_raw(raw: DataFrame) -> DataFrame:
    """One row per ``seq`` of a feed whose redelivered rows are identical copies."""
    return raw.dropDuplicates(["seq"])


def apply_expense_edits(expenses: DataFrame, edits: DataFrame) -> Applied:
    """Apply edit posts: ownership first, then the edit rules; the last valid edit per row wins."""
    keys = ["expense_id", "user_id"]
    owned = rows_named_by(expenses.select(*keys), edits, keys).withColumn("_owned", F.lit(True))
    judged = validate_expense_edits(edits.join(owned, keys, "left"), keep=("_owned",))
    outcome = (F.when(F.col("_owned").isNull(), "not_found")
                .when(F.col("reject_reason").isNotNull(), F.col("reject_reason"))
                .otherwise("updated"))
    outcomes = judged.select("seq", "user_id", "expense_id", outcome.alias("outcome"))
    fields = ["expense_date", "category", "amount", "description", "payment_method"]
    latest = (judged.where(F.col("_owned").isNotNull() & F.col("reject_reason").isNull())
                    .groupBy("expense_id")
                    .agg(F.max_by(F.struct(*[F.col(c).alias(f"_new_{c}") for c in fields]), "seq").alias("_new")))
    joined = expenses.join(latest, "expense_id", "left")
    edited = F.col("_new").isNotNull()
    cols = []
    for c in EXPENSE_COLUMNS:
        if c in fields:
            cols.append(F.when(edited, F.col(f"_new._new_{c}")).otherwise(F.col(c)).alias(c))
        elif c == "year_month":
            cols.append(F.when(edited, month_key(F.col("_new._new_expense_date"))).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return Applied(joined.select(cols), outcomes)


def apply_expense_deletes(expenses: DataFrame, deletes: DataFrame) -> Applied:
    """Remove rows named by delete posts of their owner; later repeats are 'not_found'."""
    keys = ["expense_id", "user_id"]
    hits = deletes.join(rows_named_by(expenses.select(*keys), deletes, keys), keys, "left_semi")
    first = hits.groupBy("expense_id").agg(F.min("seq").alias("seq"), F.first("user_id").alias("user_id"))
    outcomes = (deletes.join(first.select("seq", F.lit("deleted").alias("_o")), "seq", "left")
                       .select("seq", "user_id", "expense_id", F.coalesce("_o", F.lit("not_found")).alias("outcome")))
    remaining = expenses.join(first.select("expense_id", "user_id"), keys, "left_anti")
    return Applied(remaining.select(EXPENSE_COLUMNS), outcomes)


def replace_budgets(budgets: DataFrame, updates: DataFrame) -> DataFrame:
    """Budgets with ``updates`` (user_id, year_month, new_amount) inserted or replacing old amounts.

    An amount that additions took past what the column can hold is stored as the largest it can.
    """
    old = explicit_budgets(budgets)
    out = old.join(updates, ["user_id", "year_month"], "full")
    return out.select("user_id", "year_month",
                      F.least(F.coalesce("new_amount", "explicit_amount"), F.lit(MONEY_MAX).cast(MONEY))
                      .cast(MONEY).alias("amount"))


def upsert_budgets(budgets: DataFrame, commands: DataFrame) -> Applied:
    """Insert or replace monthly budgets from valid set posts; the highest valid seq per key wins."""
    judged = validate_budget_sets(commands)
    latest = (judged.where(F.col("reject_reason").isNull())
                    .groupBy("user_id", "year_month").agg(F.max_by("amount", "seq").alias("new_amount")))
    outcomes = judged.select("seq", "user_id", F.coalesce("reject_reason", F.lit("set")).alias("outcome"))
    return Applied(replace_budgets(budgets, latest), outcomes)


def set_recurring_budgets(users: DataFrame, commands: DataFrame) -> Applied:
    """Overwrite recurring budgets from valid set posts flagged recurring (highest seq wins)."""
    checkpoint_root(users.sparkSession)
    judged = validate_budget_sets(commands).checkpoint()
    latest = (judged.where(F.col("reject_reason").isNull() & F.col("recurring"))
                    .groupBy("user_id").agg(F.max_by("amount", "seq").alias("_new")))
    out = users.join(latest, "user_id", "left")
    table = out.select(*[F.coalesce("_new", "recurring_budget").cast(MONEY).alias(c) if c == "recurring_budget"
                         else F.col(c) for c in users.columns])
    outcomes = judged.select("seq", "user_id", F.when(F.col("reject_reason").isNotNull(), F.col("reject_reason"))
                             .when(F.col("recurring"), "recurring_set").otherwise("not_recurring").alias("outcome"))
    return Applied(table, outcomes)


def adjust_budgets(users: DataFrame, budgets: DataFrame, adjustments: DataFrame) -> Applied:
    """Apply valid adjustments per (user, month) in seq order, flooring at 0 after every step.

    The start is the month's effective budget before the batch. Touched
    months end as explicit rows with the final value.
    """
    judged = validate_budget_adjustments(adjustments)
    valid = judged.where(F.col("reject_reason").isNull())
    delta = F.when(F.col("action").isin(list(ADD_ACTIONS)), F.col("amount")).otherwise(-F.col("amount"))
    start = F.coalesce(F.col("explicit_amount"), F.col("recurring_budget"), F.lit(LIMITS.default_budget))
    steps = (valid.select("seq", "user_id", "year_month", delta.alias("delta"))
                  .join(explicit_budgets(budgets), ["user_id", "year_month"], "left")
                  .join(users.select("user_id", "recurring_budget"), "user_id", "left")
                  .withColumn("start", start.cast("decimal(28,2)")))
    final = floored_running_total(steps, ["user_id", "year_month"], [F.col("seq").asc()], "start", "delta")
    updates = final.select("user_id", "year_month", F.col("final").alias("new_amount"))
    outcomes = judged.select("seq", "user_id", F.coalesce("reject_reason", F.lit("applied")).alias("outcome"))
    return Applied(replace_budgets(budgets, updates), outcomes)


def register_users(users: DataFrame, registrations: DataFrame) -> Applied:
    """Create accounts from sign-up posts with the same outcome as handling them one by one.

    A post is 'username_taken' when an existing account or one created by an
    earlier post has its username, else 'email_taken' likewise for email,
    else 'registered'. Posts are decided in rounds, each of which settles at
    least the lowest pending ``seq``:

    * a clash with an account created before the post settles it;
    * a post that is first among pending posts on both its username and its
      email, with no such clash, registers.

    Rounds run until nothing is pending; each round's state is checkpointed.
    """
    spark = users.sparkSession
    checkpoint_root(spark)
    base = id_offset(users, "user_id", registrations)
    judged = validate_registrations(registrations).join(
        registrations.select("seq", "submitted_at"), "seq")
    decided = [judged.where(F.col("reject_reason").isNotNull())
                     .select("seq", F.col("reject_reason").alias("outcome"))]
    pending = judged.where(F.col("reject_reason").isNull()).select("seq", "username", "email").checkpoint()
    # Only accounts sharing a username or email with some post can clash;
    # picking them once keeps every round's joins as small as the feed.
    holders = (rows_named_by(users.select("username", "email"), pending, ["username"])
               .unionByName(rows_named_by(users.select("username", "email"), pending, ["email"])).distinct())
    accounts = holders.select("username", "email", F.lit(-1).cast("bigint").alias("acc_seq")).checkpoint()
    while not pending.isEmpty():
        earlier = F.col("acc_seq") < F.col("seq")
        user_clash = (pending.join(accounts.select(F.col("username").alias("_u"), "acc_seq"),
                                   F.col("username") == F.col("_u"))
                             .where(earlier).select("seq").distinct().withColumn("_ut", F.lit(True)))
        mail_clash = (pending.join(accounts.select(F.col("email").alias("_e"), "acc_seq"),
                                   F.col("email") == F.col("_e"))
                             .where(earlier).select("seq").distinct().withColumn("_et", F.lit(True)))
        first_u = pending.groupBy("username").agg(F.min("seq").alias("_fu"))
        first_e = pending.groupBy("email").agg(F.min("seq").alias("_fe"))
        flags = (pending.join(user_clash, "seq", "left").join(mail_clash, "seq", "left")
                        .join(first_u, "username").join(first_e, "email"))
        # A post with no earlier pending namesake cannot lose its username to
        # a later decision, so an email clash settles it.
        first_on_name = F.col("seq") == F.col("_fu")
        outcome = (F.when(F.col("_ut").isNotNull(), "username_taken")
                    .when(F.col("_et").isNotNull() & first_on_name, "email_taken")
                    .when(F.col("_et").isNull() & first_on_name & (F.col("seq") == F.col("_fe")), "registered"))
        step = flags.select("seq", "username", "email", outcome.alias("outcome")).checkpoint()
        decided.append(step.where(F.col("outcome").isNotNull()).select("seq", "outcome"))
        winners = step.where(F.col("outcome") == "registered")
        accounts = accounts.unionByName(winners.select("username", "email", F.col("seq").alias("acc_seq"))).checkpoint()
        pending = step.where(F.col("outcome").isNull()).select("seq", "username", "email")
    outcome_rows = decided[0]
    for d in decided[1:]:
        outcome_rows = outcome_rows.unionByName(d)
    new_id = F.when(F.col("outcome") == "registered", (F.lit(base) + F.col("seq")).cast("bigint"))
    outcomes = judged.join(outcome_rows, "seq").select("seq", "outcome", "username", "email",
                                                       new_id.alias("user_id"))
    new_accounts = outcomes.where(F.col("outcome") == "registered").join(
        judged.select("seq", "submitted_at"), "seq").select(
        "user_id", "username", "email", F.lit(None).cast(MONEY).alias("recurring_budget"),
        F.col("submitted_at").alias("registered_at"), F.lit(DEFAULT_AVATAR).alias("avatar"),
        F.lit(None).cast("string").alias("display_name"))
    return Applied(users.unionByName(new_accounts.select(users.columns)), outcomes)


def apply_profile_updates(users: DataFrame, updates: DataFrame) -> Applied:
    """Apply each user's latest profile post unless a changed username or email is taken.

    Only the highest ``seq`` per user counts; posts of unknown users are
    ignored. A changed value is taken when another user holds it before the
    batch, or another counted post with a lower ``seq`` asks for it.
    Comparisons are exact and no format rules apply.
    """
    post = F.struct("seq", "username", "email", "avatar", "display_name")
    latest = (updates.groupBy("user_id").agg(F.max_by(post, "seq").alias("p"))
                     .select("user_id", "p.*")
                     .join(users.select("user_id", F.col("username").alias("cur_u"), F.col("email").alias("cur_e")),
                           "user_id"))
    changed_u = latest.where(F.col("username").isNotNull() & (F.col("username") != F.col("cur_u")))
    changed_e = latest.where(F.col("email").isNotNull() & (F.col("email") != F.col("cur_e")))

    def taken(changed: DataFrame, field: str) -> DataFrame:
        asked = changed.select("user_id", F.col(field).alias("_v"))
        holders = users.select(F.col("user_id").alias("_holder"), F.col(field).alias("_v"))
        by_user = (holders.join(asked, "_v")
                   .where(F.col("_holder") != F.col("user_id")).select("user_id"))
        # A user has one counted post, so an earlier claim is another user's.
        claims = latest.where(F.col(field).isNotNull()).groupBy(F.col(field).alias("_v")).agg(F.min("seq").alias("_first"))
        by_post = changed.join(claims, changed[field] == claims._v).where(F.col("_first") < F.col("seq")).select("user_id")
        return by_user.unionByName(by_post).distinct()

    user_taken = taken(changed_u, "username").withColumn("_ut", F.lit(True))
    mail_taken = taken(changed_e, "email").withColumn("_et", F.lit(True))
    judged = latest.join(user_taken, "user_id", "left").join(mail_taken, "user_id", "left")
    outcome = (F.when(F.col("_ut").isNotNull(), "username_taken")
                .when(F.col("_et").isNotNull(), "email_taken").otherwise("updated"))
    judged = judged.withColumn("outcome", outcome)
    outcomes = judged.select("user_id", "seq", "outcome")
    ok = judged.where(F.col("outcome") == "updated").select(
        "user_id", F.col("username").alias("_nu"), F.col("email").alias("_ne"), F.col("avatar").alias("_na"),
        blank_to_null(strip(F.col("display_name"))).alias("_nd"), F.lit(True).alias("_upd"))
    out = users.join(ok, "user_id", "left")
    upd = F.col("_upd").isNotNull()

    def pick(new: str, old: str, keep_when_null: bool) -> Column:
        if keep_when_null:
            return F.when(upd, F.coalesce(F.col(new), F.col(old))).otherwise(F.col(old))
        return F.when(upd, F.col(new)).otherwise(F.col(old))

    table = out.select(*[
        pick("_nu", "username", True).alias("username") if c == "username" else
        pick("_ne", "email", True).alias("email") if c == "email" else
        pick("_na", "avatar", True).alias("avatar") if c == "avatar" else
        pick("_nd", "display_name", False).alias("display_name") if c == "display_name" else
        F.col(c) for c in users.columns])
    return Applied(table, outcomes)


class Cascade(NamedTuple):
    users: DataFrame
    expenses: DataFrame
    budgets: DataFrame
    report: DataFrame


def delete_users_cascade(expenses: DataFrame, users: DataFrame, budgets: DataFrame,
                         user_ids: Sequence[int] | None = None) -> Cascade:
    """The three tables without the given users' rows, and removed/kept counts per table.

    By default every user whose id is divisible by 10 is removed; an empty list
    removes nobody. Ids that no user has are ignored, so rows without a user stay.
    """
    if user_ids is None:
        listed = users.where(F.col("user_id") % 10 == 0)
    else:
        ids = users.sparkSession.createDataFrame([(int(i),) for i in user_ids], "user_id long")
        listed = users.join(ids, "user_id", "left_semi")
    gone = listed.select("user_id").distinct()

    def counts(df: DataFrame, name: str) -> DataFrame:
        # Rows are counted by user before the join, so a very active user is one row in it.
        sizes = df.groupBy("user_id").agg(F.count("*").alias("_n")).join(
            gone.withColumn("_gone", F.lit(True)), "user_id", "left")
        total = lambda rows: F.coalesce(F.sum(F.when(rows, F.col("_n"))), F.lit(0)).cast("bigint")
        return sizes.agg(total(F.col("_gone").isNotNull()).alias("rows_removed"),
                         total(F.col("_gone").isNull()).alias("rows_kept")).select(
            F.lit(name).alias("table_name"), "rows_removed", "rows_kept")

    report = counts(users, "users").unionByName(counts(expenses, "expenses")).unionByName(counts(budgets, "budgets"))
    kept = (df.join(gone, "user_id", "left_anti").select(df.columns) for df in (users, expenses, budgets))
    return Cascade(*kept, report)


# DuckDB reference for delete_users_cascade with its default: the users whose id is divisible by 10.
DELETE_USERS_CASCADE_SQL = """
WITH gone AS (SELECT DISTINCT user_id FROM users WHERE user_id % 10 = 0)
SELECT 'users' AS table_name, count(g.user_id) AS rows_removed, count(*) - count(g.user_id) AS rows_kept
FROM users t LEFT JOIN gone g ON t.user_id = g.user_id
UNION ALL SELECT 'expenses', count(g.user_id), count(*) - count(g.user_id)
FROM expenses t LEFT JOIN gone g ON t.user_id = g.user_id
UNION ALL SELECT 'budgets', count(g.user_id), count(*) - count(g.user_id)
FROM budgets t LEFT JOIN gone g ON t.user_id = g.user_id
"""
