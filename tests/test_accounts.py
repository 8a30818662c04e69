"""Sign-ups and profile posts against a model that handles them one by one."""

from __future__ import annotations

import random

from spendspark.operators.accounts import replay_account_posts

from .test_command_log import TS, USERS

SIGNUPS = "seq long, submitted_at timestamp, username string, email string"
UPDATES = ("seq long, user_id long, submitted_at timestamp, username string, email string, avatar string, "
           "display_name string")


def one_by_one(users, signups, updates):
    """Accounts by id as [username, email, avatar, display name], and outcomes by seq."""
    accounts = {u[0]: [u[1], u[2], u[5], u[6]] for u in users}
    offset = max(0, max(accounts) + 1 - min((s[0] for s in signups), default=0))
    outcomes = {}
    for post in sorted([*signups, *updates]):
        is_new = len(post) == 4
        seq, user_id = post[0], post[0] + offset if is_new else post[1]
        username, email = post[2:4] if is_new else post[3:5]
        own = accounts.get(user_id)
        if not is_new and own is None:
            outcomes[seq] = "unknown_user"
            continue
        held = lambda k, value: value is not None and (is_new or value != own[k]) and any(
            a[k] == value for i, a in accounts.items() if i != user_id)
        if held(0, username) or held(1, email):
            outcomes[seq] = "username_taken" if held(0, username) else "email_taken"
        elif is_new:
            accounts[user_id], outcomes[seq] = [username, email, "avatar_1", None], "registered"
        else:
            accounts[user_id] = [username or own[0], email or own[1], post[5] or own[2], (post[6] or "").strip() or None]
            outcomes[seq] = "updated"
    return accounts, outcomes


def check(spark, users, signups, updates):
    got = replay_account_posts(spark.createDataFrame(users, USERS), spark.createDataFrame(signups, SIGNUPS),
                               spark.createDataFrame(updates, UPDATES))
    accounts, outcomes = one_by_one(users, signups, updates)
    assert {r["seq"]: r["outcome"] for r in got.outcomes.collect()} == outcomes
    columns = ("username", "email", "avatar", "display_name")
    assert {r["user_id"]: [r[c] for c in columns] for r in got.table.collect()} == accounts
    return outcomes


def user(i, name):
    return (i, name, f"{name}@example.org", None, TS, "avatar_1", None)


def test_a_name_set_free_can_be_taken_and_one_taken_by_a_profile_post_is_gone(spark):
    outcomes = check(
        spark, [user(1, "asha"), user(2, "binu")],
        [(10, TS, "ccc", "c@example.org"), (20, TS, "asha", "new@example.org"), (30, TS, "asha", "late@example.org")],
        [(5, 1, TS, "ccc", None, None, " Asha "), (40, 2, TS, "binu", "new@example.org", "avatar_3", None),
         (50, 9, TS, "ddd", None, None, None), (60, 2, TS, None, None, None, "Binu")])
    assert outcomes == {5: "updated", 10: "username_taken", 20: "registered", 30: "username_taken", 40: "email_taken",
                        50: "unknown_user", 60: "updated"}


def test_many_posts_for_few_names_equal_one_by_one_handling(spark):
    """Made-up posts in which everybody wants the same few names and emails."""
    rng = random.Random(7)
    names = [f"name{i}" for i in range(9)]
    signups, updates = [], []
    for seq in range(100, 170):
        name, email = rng.choice(names), f"{rng.choice(names)}@example.org"
        if rng.random() < 0.3:
            signups.append((seq, TS, name, email))
        else:
            updates.append((seq, rng.choice([1, 1, 1, 2, 3, 4, 5]), TS, rng.choice([None, name]), rng.choice([None, email]),
                            rng.choice([None, f"avatar_{seq}"]), rng.choice([None, " ", f"N{seq}"])))
    check(spark, [user(i, names[i]) for i in range(1, 6)], signups, updates)


def test_no_posts_change_nothing(spark):
    check(spark, [user(1, "asha")], [], [])
