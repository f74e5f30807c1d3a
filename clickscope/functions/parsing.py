"""Parsing of the raw log's text columns into typed values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted action time text: yyyy-MM-dd, one space, a one or two digit hour,
# two digit minutes and seconds.  Calendar validity is checked by the cast.
ACTION_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{1,2}:[0-9]{2}:[0-9]{2}\\z"
# Both patterns stand in SQL text, where a backslash is written twice.
DAY_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\\z"


def action_time_sql(text: str) -> str:
    """SQL of the zone-less timestamp of an action time text, NULL when it is
    not a real ``yyyy-MM-dd H:mm:ss`` time (ISO ``T`` forms and impossible
    dates included)."""
    return f"CASE WHEN {text} RLIKE '{ACTION_TIME_PATTERN}' THEN try_cast({text} AS TIMESTAMP_NTZ) END"


def day_sql(text: str) -> str:
    """SQL of the date of a ``yyyy-MM-dd`` text, NULL if not a real day."""
    return f"CASE WHEN {text} RLIKE '{DAY_PATTERN}' THEN try_cast({text} AS DATE) END"


def id_list_sql(text: str) -> str:
    """SQL of a comma list of integers as ``array<bigint>``.

    Items are trimmed; empty and non-integer items are dropped, order and
    repeats kept.  NULL or empty text gives NULL.
    """
    return (
        f"CASE WHEN {text} IS NOT NULL AND {text} <> '' THEN "
        f"filter(transform(split({text}, ','), x -> try_cast(trim(x) AS BIGINT)), x -> x IS NOT NULL) END"
    )


def parse_action_time(text: str) -> Column:
    """Column form of :func:`action_time_sql` over the named text column."""
    return F.expr(action_time_sql(text))


def parse_day(text: str) -> Column:
    """Column form of :func:`day_sql` over the named text column."""
    return F.expr(day_sql(text))


def id_list(text: str) -> Column:
    """Column form of :func:`id_list_sql` over the named text column."""
    return F.expr(id_list_sql(text))
