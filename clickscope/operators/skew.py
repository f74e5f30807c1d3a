"""Skew-aware variants of the session-to-user join and the click count.

All variants return exactly what the plain operators return; they only
change how the work is spread when a few users or categories hold a large
share of the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickscope import schemas
from clickscope.operators.sessions import _demographics

DEFAULT_SALTS = 10


def profiles_broadcast_join(sessions: DataFrame, users: DataFrame, max_users: int = 2_000_000) -> DataFrame:
    """:func:`session_profiles` with the user table shipped to every task.

    The user table grows with the shop, so it is counted first (a scan of
    Parquet footers and one column) and broadcast only when it holds at most
    ``max_users`` rows: five short demographic columns, some 100 MB at the
    default.  Beyond it the plain shuffle join runs instead.  Unknown and
    NULL users drop out, as in the inner join.
    """
    dims = _demographics(users)
    side = F.broadcast(dims) if dims.count() <= max_users else dims
    return sessions.join(side, "user_id", "inner").select(*schemas.PROFILE_COLUMNS)


def skew_split_join(sessions: DataFrame, users: DataFrame, hot_user_ids: Sequence[int]) -> DataFrame:
    """:func:`session_profiles` with the hot users joined apart.

    Sessions of the hot users meet a broadcast slice of the user table (at
    most ``len(hot_user_ids)`` rows), so their volume never funnels into one
    shuffle partition; all other sessions take the ordinary shuffle join.
    The two parts are disjoint by user id, so their union is exact whatever
    the list holds.
    """
    dims = _demographics(users)
    hot = list(dict.fromkeys(int(u) for u in hot_user_ids))
    if not hot:
        return sessions.join(dims, "user_id", "inner").select(*schemas.PROFILE_COLUMNS)
    is_hot = F.col("user_id").isin(hot)
    hot_part = sessions.where(is_hot).join(F.broadcast(dims.where(is_hot)), "user_id", "inner")
    rest = sessions.where(~is_hot).join(dims.where(~is_hot), "user_id", "inner")
    return hot_part.select(*schemas.PROFILE_COLUMNS).unionByName(rest.select(*schemas.PROFILE_COLUMNS))


def salted_join(sessions: DataFrame, users: DataFrame, salts: int = DEFAULT_SALTS) -> DataFrame:
    """:func:`session_profiles` with the user side copied ``salts`` times and
    each session sent to one salt by a hash of its id, so one user's
    sessions spread over ``salts`` shuffle partitions."""
    if salts < 1:
        raise ValueError("salts must be at least 1")
    dims = _demographics(users).withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    salted = sessions.withColumn("_salt", F.pmod(F.xxhash64(F.col("session_id")), F.lit(salts)).cast("int"))
    return salted.join(dims, ["user_id", "_salt"], "inner").select(*schemas.PROFILE_COLUMNS)


def salted_count(details: DataFrame, salts: int = DEFAULT_SALTS) -> DataFrame:
    """Click rows per category counted in two stages: per (category, salt),
    then per category.  Equals :func:`category_click_counts` for every
    ``salts``."""
    if salts < 1:
        raise ValueError("salts must be at least 1")
    clicks = details.where(F.col("click_category_id").isNotNull())
    # The same row has the same salt on every recomputation; a long session's clicks lie on different pages.
    salt = F.pmod(F.xxhash64("session_id", "page_id"), F.lit(salts))
    stage1 = clicks.groupBy(F.col("click_category_id").alias("category_id"), salt.alias("_salt")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    return stage1.groupBy("category_id").agg(F.sum("_n").cast("bigint").alias("click_count"))


def hot_keys(
    sessions: DataFrame, k: int = 1, fraction: float = 0.1, seed: int = 0
) -> DataFrame:
    """The ``k`` users owning most sessions in a repeatable ``fraction``
    sample, with ``est_sessions = sampled / fraction`` and ``rank`` from 1
    (most sessions first, ties by user id).

    A session is kept when the hash of (seed, session id) falls under the
    fraction, which is repeatable for a seed and independent per session.
    The count is a partial aggregation and the top-k a global limit, so only
    k rows reach the driver.
    """
    bucket = F.pmod(F.xxhash64(F.lit(seed), F.col("session_id")), F.lit(1_000_000))
    sampled = sessions.where(F.col("user_id").isNotNull() & (bucket < F.lit(int(round(fraction * 1_000_000)))))
    counts = sampled.groupBy("user_id").agg(F.count(F.lit(1)).alias("_n"))
    order = (F.desc("_n"), F.asc("user_id"))
    top = counts.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "user_id",
        (F.col("_n") / F.lit(fraction)).cast("double").alias("est_sessions"),
    )
