"""What users do over time: retention, search conversion, unpaid orders and audiences."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickscope.functions.rounding import half_up_2_sql

HAS_PAYMENT = "coalesce(size(pay_category_ids) > 0, FALSE)"
HAS_ORDER = "coalesce(size(order_category_ids) > 0, FALSE)"


def _share(part: str, whole: str) -> str:
    return half_up_2_sql(f"CAST({part} AS DOUBLE) / {whole}")


def user_retention(actions: DataFrame) -> DataFrame:
    """Of the users first seen on each day, how many are active some days after.

    Each user is reduced to the set of their active days map-side, so a crawler
    weighs no more than anyone else.
    """
    days = actions.where("user_id IS NOT NULL").groupBy("user_id").agg(F.expr("collect_set(date) AS _days"))
    seen = days.selectExpr("array_min(_days) AS first_date", "explode(_days) AS _day")
    counts = seen.selectExpr("first_date", "datediff(_day, first_date) AS days_after").groupBy("first_date", "days_after")
    counts = counts.agg(F.expr("count(1) AS active_users"))
    new_users = "max(IF(days_after = 0, active_users, NULL)) OVER (PARTITION BY first_date)"
    counted = counts.selectExpr("*", f"{new_users} AS new_users")
    return counted.selectExpr(
        "first_date", "days_after", "new_users", "active_users", f"{_share('active_users', 'new_users')} AS retention"
    )


def search_keyword_conversion(actions: DataFrame) -> DataFrame:
    """Per searched keyword: its searches, the sessions with one, and those that then clicked, ordered and paid.

    Something was done after a search if the last time that the session did it is
    not before the session's first search for the keyword, so no search is paired with later actions.
    """
    per_word = actions.groupBy("session_id", "search_keyword").agg(
        F.expr("count(1) AS _searches"),
        F.expr("min(action_time) AS _first"),
        F.expr("max(action_time) FILTER (WHERE click_category_id IS NOT NULL) AS _click"),
        F.expr(f"max(action_time) FILTER (WHERE {HAS_ORDER}) AS _order"),
        F.expr(f"max(action_time) FILTER (WHERE {HAS_PAYMENT}) AS _pay"),
    )
    last = [f"coalesce(max(_{what}) OVER (PARTITION BY session_id) >= _first, FALSE) AS _{what}" for what in ("click", "order", "pay")]
    sessions = per_word.selectExpr("search_keyword", "_searches", *last).where("search_keyword IS NOT NULL")
    counts = sessions.groupBy("search_keyword").agg(
        F.expr("sum(_searches) AS search_count"),
        F.expr("count(1) AS session_count"),
        *[F.expr(f"count_if(_{what}) AS {what}_sessions") for what in ("click", "order", "pay")],
    )
    return counts.selectExpr("*", f"{_share('pay_sessions', 'session_count')} AS pay_rate")


def unpaid_orders(actions: DataFrame) -> DataFrame:
    """Per user and category with unpaid items: the items ordered, those unpaid, and when the first and last of these were ordered.

    A payment settles the oldest open item ordered until then, and none if there
    is none.  So the open items are the last ones ordered, and their number is the
    final balance of orders and payments less its lowest point below zero.  Rows are first summed
    by second, which bounds what one user and category can bring together.
    """
    tagged = [f"transform(coalesce({ids}, array()), c -> struct(c AS category_id, {n} AS _n))" for ids, n in (("order_category_ids", 1), ("pay_category_ids", -1))]
    events = actions.where(f"user_id IS NOT NULL AND ({HAS_ORDER} OR {HAS_PAYMENT})").selectExpr("user_id", "action_time", f"inline(concat({', '.join(tagged)}))")
    keys = ["user_id", "category_id"]
    by_time = events.groupBy(*keys, "action_time").agg(F.expr("count_if(_n > 0) AS _ordered"), F.expr("count_if(_n < 0) AS _paid"))
    until = "OVER (PARTITION BY user_id, category_id ORDER BY action_time)"
    balance = by_time.selectExpr("*", f"sum(_ordered - _paid) {until} AS _balance", f"sum(_ordered) {until} AS _so_far")
    totals = "least(min(_balance) OVER (PARTITION BY user_id, category_id), 0)"
    final = balance.selectExpr(
        *keys, "action_time", "_ordered", "_so_far", f"{totals} AS _lowest",
        "sum(_ordered) OVER (PARTITION BY user_id, category_id) AS ordered_items",
        "sum(_ordered - _paid) OVER (PARTITION BY user_id, category_id) AS _last",
    ).selectExpr("*", "_last - _lowest AS unpaid_items")
    # The last ``unpaid_items`` items are open; those ordered at a time are numbered up to ``_so_far``.
    open_ = final.where("_ordered > 0 AND unpaid_items > 0 AND _so_far > ordered_items - unpaid_items")
    return open_.groupBy(*keys, "ordered_items", "unpaid_items").agg(
        F.expr("min(action_time) AS oldest_unpaid"), F.expr("max(action_time) AS latest_unpaid")
    )


def audience_breakdown(actions: DataFrame, users: DataFrame) -> DataFrame:
    """Sessions, users and paying sessions by profession, city and sex, with every subtotal.

    Sessions are summed per user first: a user has one profile, so distinct users
    are then counted as rows and only those rows are copied for the subtotals.
    """
    sessions = actions.groupBy("session_id").agg(F.expr("min(user_id) AS user_id"), F.expr(f"max({HAS_PAYMENT}) AS _paid"))
    per_user = sessions.where("user_id IS NOT NULL").groupBy("user_id").agg(F.expr("count(1) AS _sessions"), F.expr("count_if(_paid) AS _paying"))
    groups = ["professional", "city", "sex"]
    counts = per_user.join(users.select("user_id", *groups), "user_id").cube(*groups).agg(
        *[F.grouping(c).cast("boolean").alias(f"all_{name}") for c, name in zip(groups, ("professionals", "cities", "sexes"))],
        F.expr("sum(_sessions) AS session_count"),
        F.expr("count(1) AS user_count"),
        F.expr("sum(_paying) AS pay_sessions"),
    )
    counts = counts.where("session_count > 0")
    return counts.selectExpr(
        "all_professionals", "all_cities", "all_sexes", *groups, "session_count", "user_count", "pay_sessions",
        f"{_share('pay_sessions', 'session_count')} AS pay_rate",
    )
