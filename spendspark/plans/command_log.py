"""Replay of all command feeds of a period, interleaved by arrival, into the next version of every table.

Posts carry a ``seq`` that orders arrival across all feeds. The replay keeps
the order where one post's effect depends on another's:

* expenses: a row added by a post exists from that post's ``seq``; a delete
  removes a row from its ``seq`` on; an edit applies only to a row that
  exists at the edit's ``seq`` (added before it, not yet deleted) and
  belongs to the poster; the last such valid edit wins;
* budgets: per (user, month), a set post replaces the value, so only the
  adjustments after the last set count, starting from that set's amount;
  without a set they start from the month's budget at the first adjustment:
  the stored row, else the recurring budget in force at that moment (the
  latest recurring set before it, found as an as-of lookup with a window),
  else the default; every step floors at zero;
* users: sign-ups and profile posts compete for names and emails in ``seq`` order
  (:mod:`spendspark.operators.accounts`); recurring budgets take the latest valid
  recurring set.

So the tables do not depend on how the feeds are cut into runs (:func:`cut_into_runs`).
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendspark.config import ADD_ACTIONS, LIMITS
from spendspark.functions.dates import month_key
from spendspark.functions.money import MONEY
from spendspark.operators import maintenance as mnt
from spendspark.operators.accounts import replay_account_posts
from spendspark.operators.budgets import explicit_budgets
from spendspark.operators.lookups import rows_named_by
from spendspark.operators.ordered import BLOCK, floored_running_total, in_range_blocks
from spendspark.operators.validation import validate_budget_adjustments, validate_budget_sets, validate_expense_edits
from spendspark.session import checkpoint_root
from spendspark.sources.tables import EXPENSE_COLUMNS


class NextVersion(NamedTuple):
    users: DataFrame
    expenses: DataFrame
    budgets: DataFrame
    outcomes: DataFrame


def _outcomes(df: DataFrame, source: str) -> DataFrame:
    return df.select(F.lit(source).alias("source"), "seq", "outcome")


def replay_expenses(expenses: DataFrame, raw: DataFrame, edits: DataFrame, deletes: DataFrame,
                    base_id: int) -> tuple[DataFrame, DataFrame]:
    """Next ledger after adds, deletes and edits interleaved by seq, and the outcome of every post.

    The ledger is read for the expenses that posts name, and once more for its next version. What the
    posts do to them is decided on tables as small as the feeds, which are checkpointed where several results use them.
    """
    checkpoint_root(expenses.sparkSession)
    added_out, new_rows, _ = mnt.accept_posts(raw, base_id)
    new_rows = new_rows.where("expense_id IS NOT NULL")
    key = lambda df, born: df.select("expense_id", F.col("user_id").alias("_owner"), born.cast("bigint").alias("_born"))
    born = key(expenses, F.lit(None)).unionByName(key(new_rows, F.col("expense_id") - F.lit(base_id)))
    named = edits.select("expense_id").unionByName(deletes.select("expense_id"))
    keys = rows_named_by(born, named, ["expense_id"]).checkpoint()
    hits = (keys.join(deletes, "expense_id")
                .where((F.col("_owner") == F.col("user_id"))
                       & (F.col("_born").isNull() | (F.col("_born") < F.col("seq")))))
    death = hits.groupBy("expense_id").agg(F.min("seq").alias("_death")).checkpoint()
    del_out = (deletes.join(death.select(F.col("_death").alias("seq"), F.lit("deleted").alias("_o")), "seq", "left")
                      .select("seq", F.coalesce("_o", F.lit("not_found")).alias("outcome")))
    alive = (edits.join(keys.join(death, "expense_id", "left"), "expense_id", "left")
                  .withColumn("_ok", (F.col("_owner") == F.col("user_id"))
                              & (F.col("_born").isNull() | (F.col("_born") < F.col("seq")))
                              & (F.col("_death").isNull() | (F.col("seq") < F.col("_death")))))
    owned_edits = alive.withColumn("_owned", F.when(F.coalesce("_ok", F.lit(False)), F.lit(True)))
    judged = validate_expense_edits(owned_edits.drop("_owner", "_born", "_death", "_ok"), keep=("_owned",)).checkpoint()
    edit_out = judged.select("seq", F.when(F.col("_owned").isNull(), "not_found")
                             .when(F.col("reject_reason").isNotNull(), F.col("reject_reason"))
                             .otherwise("updated").alias("outcome"))
    valid = judged.where(F.col("_owned").isNotNull() & F.col("reject_reason").isNull())
    fields = ["expense_date", "category", "amount", "description", "payment_method"]
    latest = valid.groupBy("expense_id").agg(F.max_by(F.struct(*fields), "seq").alias("_new"))
    fates = latest.join(death, "expense_id", "full")
    ledger = (expenses.select(*EXPENSE_COLUMNS).unionByName(new_rows).join(fates, "expense_id", "left")
                      .where(F.col("_death").isNull()))
    edited = F.col("_new").isNotNull()
    cols = [F.when(edited, F.col(f"_new.{c}")).otherwise(F.col(c)).alias(c) if c in fields
            else F.when(edited, month_key(F.col("_new.expense_date"))).otherwise(F.col(c)).alias(c)
            if c == "year_month" else F.col(c) for c in EXPENSE_COLUMNS]
    outcomes = (_outcomes(added_out, "raw_expenses").unionByName(_outcomes(del_out, "expense_deletes"))
                .unionByName(_outcomes(edit_out, "expense_edits")))
    return ledger.select(cols), outcomes


def replay_budgets(users: DataFrame, budgets: DataFrame, commands: DataFrame,
                   adjustments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Next budgets after set and adjust posts interleaved by seq, and the outcome of every post."""
    checkpoint_root(users.sparkSession)
    sets = validate_budget_sets(commands).checkpoint()
    adjs = validate_budget_adjustments(adjustments).checkpoint()
    valid_sets = sets.where(F.col("reject_reason").isNull())
    last_set = valid_sets.groupBy("user_id", "year_month").agg(
        F.max("seq").alias("_set_seq"), F.max_by("amount", "seq").alias("_set_amount"))
    delta = F.when(F.col("action").isin(list(ADD_ACTIONS)), F.col("amount")).otherwise(-F.col("amount"))
    steps = (adjs.where(F.col("reject_reason").isNull())
                 .select("seq", "user_id", "year_month", delta.alias("delta"))
                 .join(last_set, ["user_id", "year_month"], "left"))
    counted = steps.where(F.col("_set_seq").isNull() | (F.col("seq") > F.col("_set_seq")))
    # Recurring budget in force at each key's first counted adjustment: an
    # as-of lookup done with a window over the user's posts in seq order.
    firsts = counted.groupBy("user_id", "year_month").agg(F.min("seq").alias("seq"))
    # Recurring sets change only known accounts, as in set_recurring_budgets.
    rec_sets = (valid_sets.where(F.col("recurring")).join(users.select("user_id"), "user_id", "left_semi")
                          .select("user_id", "seq", F.col("amount").alias("_rec")))
    events = (firsts.select("user_id", "year_month", "seq", F.lit(None).cast(MONEY).alias("_rec"))
              .unionByName(rec_sets.select("user_id", F.lit(None).cast("string").alias("year_month"), "seq", "_rec")))
    before = Window.partitionBy("user_id").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    as_of = (events.withColumn("_rec_then", F.last("_rec", ignorenulls=True).over(before))
                   .where(F.col("year_month").isNotNull()).select("user_id", "year_month", "_rec_then"))
    start = F.coalesce(F.col("_set_amount"), F.col("explicit_amount"), F.col("_rec_then"), F.col("recurring_budget"),
                       F.lit(LIMITS.default_budget)).cast("decimal(28,2)")
    counted = (counted.join(explicit_budgets(budgets), ["user_id", "year_month"], "left")
                      .join(as_of, ["user_id", "year_month"], "left")
                      .join(users.select("user_id", "recurring_budget"), "user_id", "left")
                      .withColumn("start", start))
    finals = floored_running_total(counted, ["user_id", "year_month"], [F.col("seq").asc()], "start", "delta")
    set_only = last_set.join(finals, ["user_id", "year_month"], "left_anti").select(
        "user_id", "year_month", F.col("_set_amount").alias("new_amount"))
    updates = finals.select("user_id", "year_month", F.col("final").alias("new_amount")).unionByName(set_only)
    table = mnt.replace_budgets(budgets, updates)
    adj_out = steps.select("seq", F.when(F.col("_set_seq").isNull() | (F.col("seq") > F.col("_set_seq")), "applied")
                           .otherwise("replaced_by_set").alias("outcome"))
    adj_out = adj_out.unionByName(adjs.where(F.col("reject_reason").isNotNull())
                                  .select("seq", F.col("reject_reason").alias("outcome")))
    set_out = sets.select("seq", F.coalesce("reject_reason", F.lit("set")).alias("outcome"))
    outcomes = _outcomes(set_out, "budget_commands").unionByName(_outcomes(adj_out, "budget_adjustments"))
    return table, outcomes


def apply_command_log(users: DataFrame, expenses: DataFrame, budgets: DataFrame, feeds: dict[str, DataFrame]
                      ) -> NextVersion:
    """Next users, expenses and budgets tables from all feeds, with one outcome per post.

    ``feeds`` maps feed names (raw_expenses, expense_edits, expense_deletes,
    budget_commands, budget_adjustments, registrations, profile_updates) to
    their DataFrames.
    """
    accounts = replay_account_posts(users, feeds["registrations"], feeds["profile_updates"])
    recurring = mnt.set_recurring_budgets(accounts.table, feeds["budget_commands"])
    base = mnt.id_offset(expenses, "expense_id", feeds["raw_expenses"])
    ledger, exp_out = replay_expenses(expenses, feeds["raw_expenses"], feeds["expense_edits"],
                                      feeds["expense_deletes"], base)
    new_budgets, bud_out = replay_budgets(accounts.table, budgets, feeds["budget_commands"], feeds["budget_adjustments"])
    return NextVersion(recurring.table, ledger, new_budgets, accounts.outcomes.unionByName(exp_out).unionByName(bud_out))


class Batch(NamedTuple):
    """Consecutive posts of all feeds, by the range of their ``seq``."""

    first: int
    last: int
    posts: int


def cut_into_runs(feeds: dict[str, DataFrame], runs: int) -> dict[int, Batch]:
    """The posts of all feeds in ``runs`` consecutive batches of equal size, give or take one post.

    Redelivered copies count once. With N posts, post p (from 1) belongs to run
    ``(p - 1) * runs // N + 1``; runs without a post are not listed.
    """
    seqs = reduce(DataFrame.unionByName, (feed.select("seq") for feed in feeds.values())).distinct()
    blocks = in_range_blocks(seqs, [], [F.col("seq")]).checkpoint()
    earlier = Window.orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)  # one row per block
    sizes = blocks.groupBy(BLOCK).agg(F.count("*").alias("n")).select(
        BLOCK, F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    place = F.row_number().over(Window.partitionBy(BLOCK).orderBy("seq"))
    placed = blocks.withColumn("place", place).join(sizes, BLOCK).select("seq", (F.col("before") + F.col("place") - 1).alias("place"))
    found = placed.groupBy(F.expr(f"place * {runs} div {max(1, blocks.count())}").alias("run")).agg(
        F.min("seq"), F.max("seq"), F.count("*"))
    return {run + 1: Batch(*batch) for run, *batch in found.collect()}
