"""Category counts and the two top-k rankings of a cohort.

All counts come from one pass: each action is unfolded into its category
occurrences (``inline`` over three tagged arrays) and counted with three
``count_if`` in a single hash aggregation, so Spark combines partial counts
map-side and a heavily clicked category never lands whole on one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _tagged(ids: str, kind: str) -> str:
    return (
        f"transform(coalesce({ids}, CAST(array() AS ARRAY<BIGINT>)), "
        f"c -> named_struct('category_id', c, 'kind', '{kind}'))"
    )


_OCCURRENCES = (
    "inline(concat("
    + ", ".join(
        [
            _tagged("array_compact(array(click_category_id))", "click"),
            _tagged("order_category_ids", "order"),
            _tagged("pay_category_ids", "pay"),
        ]
    )
    + "))"
)


def category_events(details: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """One row (session_id, category_id, kind) per click and per element of
    the order and pay lists; repeats kept, no NULL or 0 invented."""
    return details.selectExpr(*keys, "session_id", _OCCURRENCES)


def distinct_categories(events: DataFrame) -> DataFrame:
    """Categories clicked, ordered or paid for."""
    return events.select("category_id").distinct()


def category_counts(events: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Click, order and pay counts per category touched; 0 where absent."""
    return events.groupBy(*keys, "category_id").agg(
        F.expr("count_if(kind = 'click') AS click_count"),
        F.expr("count_if(kind = 'order') AS order_count"),
        F.expr("count_if(kind = 'pay') AS pay_count"),
    )


def category_click_counts(details: DataFrame) -> DataFrame:
    """Click rows per category (NULL click ids not counted)."""
    clicks = details.where("click_category_id IS NOT NULL").selectExpr("click_category_id AS category_id")
    return clicks.groupBy("category_id").agg(F.expr("count(1) AS click_count"))


def _list_counts(details: DataFrame, column: str, name: str) -> DataFrame:
    items = details.selectExpr(f"explode({column}) AS category_id")
    return items.groupBy("category_id").agg(F.expr(f"count(1) AS {name}"))


def category_order_counts(details: DataFrame) -> DataFrame:
    """Occurrences per category in order lists, repeats within a list counted."""
    return _list_counts(details, "order_category_ids", "order_count")


def category_pay_counts(details: DataFrame) -> DataFrame:
    """Occurrences per category in pay lists, repeats within a list counted."""
    return _list_counts(details, "pay_category_ids", "pay_count")


_RANK_ORDER = "click_count DESC, order_count DESC, pay_count DESC, category_id ASC"
_COUNT_COLUMNS = ("category_id", "click_count", "order_count", "pay_count")


def top_categories(counts: DataFrame, k: int = 10) -> DataFrame:
    """The first ``k`` categories by clicks, orders, payments (all descending),
    ties by category id, with ``rank`` from 1.

    ``orderBy(...).limit(k)`` plans as a global top-k
    (TakeOrderedAndProject): each task keeps only its k best rows.
    """
    order = [F.desc("click_count"), F.desc("order_count"), F.desc("pay_count"), F.asc("category_id")]
    top = counts.orderBy(*order).limit(k)
    return top.selectExpr(f"CAST(row_number() OVER (ORDER BY {_RANK_ORDER}) AS INT) AS rank", *_COUNT_COLUMNS)


def rank_stored_top_categories(rows: DataFrame, keys: Sequence[str] = ("task_id",)) -> DataFrame:
    """Stored top-category rows (at most k per group) with their ``rank``
    restored: the ranking order is total, so it is recomputed exactly."""
    part = f"PARTITION BY {', '.join(keys)} " if keys else ""
    return rows.selectExpr(
        *keys, f"CAST(row_number() OVER ({part}ORDER BY {_RANK_ORDER}) AS INT) AS rank", *_COUNT_COLUMNS
    )


def top_categories_per_group(counts: DataFrame, keys: Sequence[str], k: int = 10) -> DataFrame:
    """:func:`top_categories` within each group of ``keys`` (e.g. per day).

    A literal ``k`` lets Spark insert a partial per-group limit before the
    shuffle, so a group's whole category list never crosses the network.
    """
    part = ", ".join(keys)
    ranked = counts.selectExpr(
        "*", f"CAST(row_number() OVER (PARTITION BY {part} ORDER BY {_RANK_ORDER}) AS INT) AS rank"
    ).where(f"rank <= {int(k)}")
    return ranked.select(*keys, "rank", *_COUNT_COLUMNS)


def session_category_clicks(details: DataFrame) -> DataFrame:
    """Clicks per (session, category)."""
    clicks = details.where("click_category_id IS NOT NULL").selectExpr(
        "session_id", "click_category_id AS category_id"
    )
    return clicks.groupBy("session_id", "category_id").agg(F.expr("count(1) AS click_count"))


def top_category_session_clicks(session_clicks: DataFrame, top: DataFrame) -> DataFrame:
    """Session click counts restricted to the top categories.  The top list is
    at most k rows, so it is broadcast."""
    return session_clicks.join(F.broadcast(top.select("category_id")), "category_id", "left_semi").select(
        "session_id", "category_id", "click_count"
    )


def top_sessions_per_category(top_clicks: DataFrame, n: int = 10) -> DataFrame:
    """Per top category, the ``n`` sessions with most clicks on it (ties by
    session id), with ``rank`` from 1.

    ``row_number() <= n`` with a literal n plans as a WindowGroupLimit: a
    partial limit runs before the shuffle, so a category clicked by millions
    of sessions ships only n rows per map task.
    """
    ranked = top_clicks.selectExpr(
        "*",
        "CAST(row_number() OVER (PARTITION BY category_id ORDER BY click_count DESC, session_id ASC) AS INT) AS rank",
    ).where(f"rank <= {int(n)}")
    return ranked.select("category_id", "rank", "session_id", "click_count")


def rank_stored_top_sessions(rows: DataFrame, keys: Sequence[str] = ("task_id",)) -> DataFrame:
    """Stored top-session rows (at most n per category) with their ``rank``
    restored from the same total order."""
    part = ", ".join([*keys, "category_id"])
    return rows.selectExpr(
        *keys,
        "category_id",
        f"CAST(row_number() OVER (PARTITION BY {part} ORDER BY click_count DESC, session_id ASC) AS INT) AS rank",
        "session_id",
        "click_count",
    )


def top_session_details(details: DataFrame, top_sessions: DataFrame) -> DataFrame:
    """Actions of the top sessions, once per top category the session ranks
    in.  The ranking holds at most k*n rows, so it is broadcast."""
    ids = F.broadcast(top_sessions.select("session_id"))
    return details.join(ids, "session_id", "inner").select(*details.columns)
