"""Per-day reports over all sessions of known users, in one pass each.

Each day is its own date range: sessions are cut at the day edge, so the
rollup is keyed by (date, session).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickscope import schemas
from clickscope.operators import categories as cat
from clickscope.operators import distributions as dist
from clickscope.operators.sessions import session_profiles, session_rollup
from clickscope.sources.tables import ShopTables
from clickscope.sources.users import scan_user_info


def daily_session_distribution(tables: ShopTables) -> DataFrame:
    """Per date with valid actions: session count and bucket shares over the
    day's sessions of known users (count 0 and NULL shares if none)."""
    sessions = session_rollup(tables.typed_actions(), keys=("date",))
    # A left join keeps every day with sessions in one pass; only sessions of
    # known users are counted (user ids are unique in the user table).
    known = scan_user_info(tables.users()).selectExpr("user_id", "TRUE AS _known")
    stats = dist.session_aggr_stat(sessions.join(known, "user_id", "left"), keys=("date",), member="_known IS TRUE")
    return stats.select("date", "session_count", *schemas.AGGR_STAT_RATIO_COLUMNS)


def top_categories_per_day(tables: ShopTables, k: int = 10) -> DataFrame:
    """Per date, the first ``k`` categories of the day's sessions of known
    users, by clicks, orders and payments (descending), then category id."""
    actions = tables.typed_actions()
    sessions = session_rollup(actions, keys=("date",))
    profiles = session_profiles(sessions, scan_user_info(tables.users()), keys=("date",))
    # Counting per (date, session, category) first, partially map-side, means
    # only those counts, not the log, are matched to the known-user sessions.
    per_session = cat.category_counts(cat.category_events(actions, keys=("date",)), keys=("date", "session_id"))
    known = per_session.join(profiles.select("date", "session_id"), ["date", "session_id"], "left_semi")
    counts = known.groupBy("date", "category_id").agg(
        *[F.expr(f"CAST(sum({c}) AS BIGINT) AS {c}") for c in ("click_count", "order_count", "pay_count")]
    )
    return cat.top_categories_per_group(counts, ["date"], k)
