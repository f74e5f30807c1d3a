"""Skew-aware variants equal the plain operators on skewed input."""

from __future__ import annotations

import datetime as dt

import pytest

from clickscope import schemas
from clickscope.operators import categories as cat
from clickscope.operators import sessions as ses
from clickscope.operators import skew

HOT_USER = 7


@pytest.fixture(scope="module")
def skewed(spark):
    # One user owns 90% of 2,000 sessions; users 1000+ are unknown to the user table.
    start = dt.datetime(2026, 3, 1, 10, 0, 0)
    sessions = []
    for i in range(2000):
        user = HOT_USER if i % 10 else 100 + i % 37
        if i % 97 == 0:
            user = 1000 + i
        if i % 211 == 0:
            user = None
        sessions.append((f"s{i:05d}", user, [], [i % 5], start, i % 700, 1 + i % 70))
    sess = spark.createDataFrame(
        sessions,
        "session_id string, user_id bigint, search_keywords array<string>, click_category_ids array<bigint>, "
        "start_time timestamp_ntz, visit_length bigint, step_length bigint",
    )
    users = spark.createDataFrame(
        [(u, f"u{u}", None, 20 + u % 30, "p", "c", "male") for u in [HOT_USER] + list(range(100, 137))],
        schemas.USERS,
    )
    return sess, users


def _rows(df):
    return sorted(tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in df.collect())


def test_join_variants_equal_plain_join(skewed):
    sess, users = skewed
    plain = _rows(ses.session_profiles(sess, users))
    assert len(plain) > 1700
    assert _rows(skew.profiles_broadcast_join(sess, users)) == plain
    assert _rows(skew.profiles_broadcast_join(sess, users, max_users=0)) == plain
    for hot in ([], [HOT_USER], [HOT_USER, 5555, 100]):
        assert _rows(skew.skew_split_join(sess, users, hot)) == plain
    for n in (1, 3, 10):
        assert _rows(skew.salted_join(sess, users, n)) == plain


def test_hot_keys_finds_the_hot_user(spark):
    # 20,000 sessions, 90% of them the hot user's: the 10% sample holds ~1,800.
    sess = spark.range(20000).selectExpr(
        "concat('s', id) AS session_id",
        f"CASE WHEN id % 10 = 0 THEN 100 + id % 37 WHEN id % 211 = 0 THEN NULL ELSE {HOT_USER} END AS user_id",
    )
    top = skew.hot_keys(sess, k=3, fraction=0.1, seed=1).collect()
    assert top[0].rank == 1 and top[0].user_id == HOT_USER
    true_count = sess.where(f"user_id = {HOT_USER}").count()
    assert abs(top[0].est_sessions - true_count) <= 0.1 * true_count
    assert [r.rank for r in top] == [1, 2, 3]


def test_salted_count_equals_click_counts(spark):
    rows = [("s1", 5 if i % 4 else i % 7, i) for i in range(500)] + [("s2", None, 1)] * 3
    details = spark.createDataFrame(rows, "session_id string, click_category_id bigint, page_id bigint")
    plain = _rows(cat.category_click_counts(details))
    for n in (1, 4, 10):
        assert _rows(skew.salted_count(details, n)) == plain
