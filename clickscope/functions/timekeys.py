"""Calendar keys of action times, with no time zone applied."""

from __future__ import annotations

import datetime as dt

from clickscope.functions.sqltext import literal


def _seconds(start: str, end: str) -> str:
    """SQL of the whole seconds from one zone-less timestamp to another.
    (``timestampdiff`` and ``date_format`` would go through the session's zone.)"""
    return f"CAST(CAST({end} - {start} AS INTERVAL SECOND) AS BIGINT)"


def time_text(ts: str) -> str:
    """SQL of a zone-less timestamp as ``yyyy-MM-dd HH:mm:ss``."""
    return f"substring(CAST({ts} AS STRING), 1, 19)"


def time_keys(ts: str, instant: dt.datetime) -> dict[str, str]:
    """SQL of the day, hour and minute keys of timestamp column ``ts`` and
    its offset from ``instant``.

    Returns ``date_key`` (yyyyMMdd), ``date_hour`` (yyyy-MM-dd_HH),
    ``minute_key`` (yyyyMMddHHmm) and ``offset_seconds`` (ts minus instant,
    negative when earlier).
    """
    origin, text = literal(instant, "TIMESTAMP_NTZ"), f"CAST({ts} AS STRING)"
    return {
        "date_key": f"translate(substring({text}, 1, 10), '-', '')",
        "date_hour": f"translate(substring({text}, 1, 13), ' ', '_')",
        "minute_key": f"translate(substring({text}, 1, 16), '- :', '')",
        "offset_seconds": _seconds(origin, ts),
    }


def parse_date_key(text: str) -> str:
    """SQL of the date of a ``yyyyMMdd`` key, NULL if it is not a real day."""
    return f"CASE WHEN {text} RLIKE '^[0-9]{{8}}$' THEN try_to_date({text}, 'yyyyMMdd') END"


def is_before(a: str, b: str) -> str:
    """SQL: timestamp ``a`` strictly before ``b``; FALSE if either is NULL."""
    return f"coalesce({a} < {b}, FALSE)"


def seconds_between(a: str, b: str) -> str:
    """SQL: ``a`` minus ``b`` in whole seconds; 0 if either is NULL."""
    return f"coalesce({_seconds(b, a)}, 0)"


def day_of(as_of: dt.datetime | None = None, days_back: int = 0) -> str:
    """SQL of the calendar day of ``as_of`` (default: the query's current
    time) minus ``days_back`` days."""
    base = "current_date()" if as_of is None else f"to_date({literal(as_of, 'TIMESTAMP_NTZ')})"
    return f"date_sub({base}, {int(days_back)})" if days_back else base
