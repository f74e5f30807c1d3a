"""Hourly-proportional session sample of a cohort.

A fixed total N is spread evenly over the cohort's start days and, within a
day, over hours in proportion to their sessions.  Each hour then yields
exactly its quota of sessions, uniformly and without replacement: sessions
are ordered by ``md5(seed:session_id)``, a repeatable uniform permutation,
and the first ``quota`` are kept.

Selecting the first ``quota`` per hour is done in two stages so that a busy
hour is never ranked on one task: sessions are spread over ``salts``
sub-groups, each keeps its own first ``quota``, and only those candidates
are ranked per hour.  The global first ``quota`` are always among the
per-salt first ``quota``, so the result is exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickscope.functions.sqltext import quote

DEFAULT_TOTAL = 100
DEFAULT_SEED = 0
DEFAULT_SALTS = 16

_START = ("CAST(start_time AS DATE) AS start_date", "CAST(hour(start_time) AS INT) AS start_hour")


def sample_order_sql(seed: int) -> str:
    """SQL of a uniform, repeatable sort key of a session for a seed."""
    return f"md5(concat({quote(str(seed) + ':')}, session_id))"


def hourly_session_counts(cohort: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Cohort sessions per date and hour of session start."""
    starts = cohort.selectExpr(*keys, *_START)
    return starts.groupBy(*keys, "start_date", "start_hour").agg(F.expr("count(1) AS session_count"))


def hourly_sample_quotas(hourly: DataFrame, total: int = DEFAULT_TOTAL, keys: Sequence[str] = ()) -> DataFrame:
    """Quota per hour: ``per_day = total div days``; ``floor(count / day_total
    * per_day)`` in doubles, in that order, capped at the hour's count.

    The input has at most 24 rows per day, so both windows are small.
    """
    by_day = f"(PARTITION BY {', '.join([*keys, 'start_date'])})"
    all_days = f"(PARTITION BY {', '.join(keys)})" if keys else "()"
    staged = hourly.selectExpr(
        *keys,
        "start_date",
        "start_hour",
        "session_count",
        f"sum(session_count) OVER {by_day} AS _day_total",
        f"size(collect_set(start_date) OVER {all_days}) AS _days",
    )
    quota = (
        f"least(floor(CAST(session_count AS DOUBLE) / CAST(_day_total AS DOUBLE) "
        f"* CAST({int(total)} div _days AS DOUBLE)), session_count)"
    )
    return staged.selectExpr(*keys, "start_date", "start_hour", "session_count", f"CAST({quota} AS BIGINT) AS quota")


def stratified_session_sample(
    cohort: DataFrame,
    quotas: DataFrame,
    seed: int = DEFAULT_SEED,
    keys: Sequence[str] = (),
    salts: int = DEFAULT_SALTS,
) -> DataFrame:
    """Exactly ``quota`` cohort sessions from each start hour.

    ``quotas`` has one row per (keys, start_date, start_hour): at most 24
    rows per day and task, so it is broadcast.
    """
    hour_keys = [*keys, "start_date", "start_hour"]
    sessions = cohort.selectExpr(
        *keys,
        "session_id",
        *_START,
        "start_time",
        "search_keywords",
        "click_category_ids",
        f"{sample_order_sql(seed)} AS _order",
        f"pmod(xxhash64(session_id), {int(salts)}) AS _salt",
    )
    wanted = F.broadcast(quotas.where("quota > 0").select(*hour_keys, "quota"))
    candidates = sessions.join(wanted, hour_keys, "inner")
    part = ", ".join(hour_keys)
    local = candidates.selectExpr(
        "*", f"row_number() OVER (PARTITION BY {part}, _salt ORDER BY _order) AS _local"
    ).where("_local <= quota")
    chosen = local.selectExpr("*", f"row_number() OVER (PARTITION BY {part} ORDER BY _order) AS _rank").where(
        "_rank <= quota"
    )
    return chosen.select(
        *keys, "session_id", "start_date", "start_hour", "start_time", "search_keywords", "click_category_ids"
    )


def sampled_session_details(details: DataFrame, sample: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Cohort actions of the sampled sessions.  The sample holds at most
    ``total`` sessions per task, so it is broadcast."""
    ids = F.broadcast(sample.select(*keys, "session_id"))
    return details.join(ids, [*keys, "session_id"], "left_semi").select(*details.columns)
