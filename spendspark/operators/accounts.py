"""Sign-ups and profile posts of one period, decided as if they were handled one by one.

Both kinds of post compete for the same usernames and emails, and a profile post
may also set one free, so the outcome of a post can depend on any earlier one.
:func:`replay_account_posts` settles them in rounds, all posts side by side:

* A post that asks for no new name or email can't fail. It is settled once no
  earlier post of its user may still change what the user has.
* While an account holds a name and has no earlier post waiting, every other post
  that asks for the name fails, however many there are.
* Otherwise a post is settled when no earlier one is waiting that asks for, or
  may set free, a name or email it touches.

The waiting post with the lowest ``seq`` always meets one of these, so the rounds
end by themselves. There are as many as the longest chain of changes that depend
on each other.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendspark.config import DEFAULT_AVATAR
from spendspark.functions.money import MONEY
from spendspark.functions.text import blank_to_null, strip
from spendspark.operators.lookups import rows_named_by
from spendspark.operators.maintenance import Applied, id_offset
from spendspark.operators.validation import validate_registrations
from spendspark.session import checkpoint_root

NEVER = (1 << 63) - 1
FIELDS = ("username", "email")


def replay_account_posts(users: DataFrame, registrations: DataFrame, updates: DataFrame) -> Applied:
    """Next users table after sign-ups and profile posts in ``seq`` order, and each post's outcome.

    Sign-ups end as 'registered' or with the rule they break, profile posts as
    'updated', 'username_taken', 'email_taken' or 'unknown_user'. A profile post
    that is turned down changes nothing. Null names, emails and avatars in it mean
    unchanged, the display name is always replaced. ``outcomes`` has ``source,
    seq, outcome``.
    """
    checkpoint_root(users.sparkSession)
    judged = validate_registrations(registrations)
    new_id = F.col("seq") + F.lit(id_offset(users, "user_id", registrations))
    signups = judged.where(F.col("reject_reason").isNull()).select(
        "seq", new_id.alias("user_id"), *FIELDS, F.lit(True).alias("is_new"))
    posts = signups.unionByName(updates.select("seq", "user_id", *FIELDS, F.lit(False).alias("is_new"))).checkpoint()

    known = users.select("user_id", *FIELDS)
    accounts = reduce(DataFrame.unionByName, (rows_named_by(known, posts, [key]).select(known.columns)
                                              for key in known.columns)).distinct().checkpoint()
    waiting, settled = posts, []
    while not waiting.isEmpty():
        step = _decide(waiting, accounts).checkpoint()
        done = step.where(F.col("outcome").isNotNull())
        settled.append(done.select("seq", "outcome"))
        accounts = _renamed(accounts, done.where("changes AND outcome IN ('updated', 'registered')")).checkpoint()
        waiting = step.where(F.col("outcome").isNull()).select(posts.columns)
    outcomes = reduce(DataFrame.unionByName, settled, judged.where(F.col("reject_reason").isNotNull()).select(
        "seq", F.col("reject_reason").alias("outcome"))).checkpoint()
    source = lambda feed, name: feed.select("seq").join(outcomes, "seq").select(F.lit(name).alias("source"), "seq", "outcome")
    return Applied(_next_users(users, registrations, updates, accounts, posts, outcomes),
                   source(registrations, "registrations").unionByName(source(updates, "profile_updates")))


def _decide(waiting: DataFrame, accounts: DataFrame) -> DataFrame:
    """``waiting`` with ``changes`` (asks for a new name or email) and the ``outcome`` of posts that can be settled."""
    current = accounts.select("user_id", *(F.col(f).alias(f"own_{f}") for f in FIELDS))
    differs = {f: F.col(f).isNotNull() & (F.col("is_new") | F.coalesce(F.col(f) != F.col(f"own_{f}"), F.lit(False)))
               for f in FIELDS}
    posts = waiting.join(current, "user_id", "left").withColumns({f"new_{f}": differs[f] for f in FIELDS})
    posts = posts.withColumn("changes", F.col("new_username") | F.col("new_email"))
    # The first waiting post of each user that may change the account, or only its name.
    heads = posts.where("changes").groupBy("user_id").agg(
        F.min("seq").alias("head"), F.min(F.when(F.col("new_username"), F.col("seq"))).alias("name_head"))
    posts = posts.join(heads, "user_id", "left")
    holders = accounts.join(heads, "user_id", "left")
    open_posts = posts.where("seq >= head")
    for f in FIELDS:
        leaving = open_posts.where((F.col("seq") == F.col("head")) & F.col(f"new_{f}") & F.col(f"own_{f}").isNotNull())
        touched = open_posts.select(F.col(f).alias("value"), "seq").unionByName(
            leaving.select(F.col(f"own_{f}").alias("value"), "seq")).where("value IS NOT NULL")
        first = touched.groupBy("value").agg(F.min("seq").alias("first"))
        held = holders.groupBy(F.col(f).alias("value")).agg(F.max(F.coalesce("head", F.lit(NEVER))).alias("held_until"))
        values = first.join(held, "value", "left")
        posts = posts.join(values.toDF(f, f"first_{f}", f"held_{f}"), f, "left").join(
            first.toDF(f"own_{f}", f"first_own_{f}"), f"own_{f}", "left")

    at_head = F.col("seq") == F.col("head")
    exists = F.col("is_new") | F.col("own_username").isNotNull()

    def in_turn(f: str) -> Column:
        """No earlier post waits for this post's value, or for the one that it would set free."""
        free = (F.col(f"first_{f}") == F.col("seq")) & (F.coalesce(f"first_own_{f}", F.lit(NEVER)) >= F.col("seq"))
        return at_head & (~F.col(f"new_{f}") | free)

    taken = lambda f: F.col(f"new_{f}") & F.col(f"held_{f}").isNotNull()
    surely_taken = lambda f: exists & taken(f) & (F.col(f"held_{f}") > F.col("seq"))
    keeps_name = ~F.col("new_username") & (F.col("username").isNull() | (
        F.coalesce("name_head", F.lit(NEVER)) > F.col("seq")))
    outcome = (
        F.when(F.coalesce("head", F.lit(NEVER)) > F.col("seq"), F.when(exists, "updated").otherwise("unknown_user"))
        .when(surely_taken("username") | (in_turn("username") & taken("username")), "username_taken")
        .when((keeps_name | in_turn("username")) & surely_taken("email"), "email_taken")
        .when(in_turn("username") & in_turn("email"), F.when(taken("email"), "email_taken").when(
            F.col("is_new"), "registered").otherwise("updated")))
    return posts.select(*waiting.columns, "changes", outcome.alias("outcome"))


def _renamed(accounts: DataFrame, accepted: DataFrame) -> DataFrame:
    """Accounts after accepted changes, at most one for each user."""
    wanted = accepted.select("user_id", *(F.col(f).alias(f"new_{f}") for f in FIELDS))
    return accounts.join(wanted, "user_id", "full").select(
        "user_id", *(F.coalesce(f"new_{f}", f).alias(f) for f in FIELDS))


def _next_users(users: DataFrame, registrations: DataFrame, updates: DataFrame, accounts: DataFrame,
                posts: DataFrame, outcomes: DataFrame) -> DataFrame:
    created = (posts.where("is_new").select("seq", "user_id", *FIELDS)
               .join(outcomes.where("outcome = 'registered'").select("seq"), "seq")
               .join(registrations.select("seq", "submitted_at"), "seq")
               .select("user_id", *FIELDS, F.lit(None).cast(MONEY).alias("recurring_budget"),
                       F.col("submitted_at").alias("registered_at"), F.lit(DEFAULT_AVATAR).alias("avatar"),
                       F.lit(None).cast("string").alias("display_name")))
    profiles = updates.join(outcomes.where("outcome = 'updated'").select("seq"), "seq").groupBy("user_id").agg(
        F.max_by("avatar", F.when(F.col("avatar").isNotNull(), F.col("seq"))).alias("_avatar"),
        F.max_by(F.struct(blank_to_null(strip(F.col("display_name"))).alias("name")), "seq").alias("_display"))
    names = accounts.toDF("user_id", *(f"_{f}" for f in FIELDS))
    changed = names.join(profiles, "user_id", "left")
    new = {f: F.coalesce(f"_{f}", f) for f in (*FIELDS, "avatar")} | {
        "display_name": F.when(F.col("_display").isNotNull(), F.col("_display.name")).otherwise(F.col("display_name"))}
    return users.unionByName(created.select(users.columns)).join(changed, "user_id", "left").select(
        *(new[c].alias(c) if c in new else F.col(c) for c in users.columns))
