"""Session summaries, demographics and cohort selection.

A session is the set of rows sharing the site's ``session_id``; there is no
gap-based sessionisation.  The rollup is one hash aggregation with partial
(map-side) aggregation, so even a session holding a large share of the log
only sends one partial row per map task across the shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickscope import schemas
from clickscope.functions.sqltext import literal
from clickscope.functions.timekeys import seconds_between

_ROLLUP_AGGS = (
    "min(user_id) AS user_id",
    "array_sort(collect_set(search_keyword)) AS search_keywords",
    "array_sort(collect_set(click_category_id)) AS click_category_ids",
    "min(action_time) AS start_time",
    "max(action_time) AS _end_time",
    "count(1) AS step_length",
)


def session_rollup(actions: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """One row per session: smallest user, sorted distinct keywords and clicked
    categories, start, duration in seconds and number of rows.

    ``keys`` are extra grouping columns placed before ``session_id`` (used
    when several date ranges are rolled up in one pass).
    """
    grouped = actions.groupBy(*keys, "session_id").agg(*[F.expr(a) for a in _ROLLUP_AGGS])
    return grouped.selectExpr(
        *keys,
        "session_id",
        "user_id",
        "search_keywords",
        "click_category_ids",
        "start_time",
        f"{seconds_between('_end_time', 'start_time')} AS visit_length",
        "step_length",
    )


_PARTIAL_AGGS = (
    "min(user_id) AS user_id",
    "collect_set(search_keyword) AS _keywords",
    "collect_set(click_category_id) AS _categories",
    "min(action_time) AS _start",
    "max(action_time) AS _end",
    "count(1) AS _rows",
)

_MERGED = (
    "array_min(_own.user_id) AS user_id",
    "array_sort(array_distinct(flatten(_own._keywords))) AS search_keywords",
    "array_sort(array_distinct(flatten(_own._categories))) AS click_category_ids",
    "array_min(_own._start) AS start_time",
    "array_max(_own._end) AS _end_time",
    "aggregate(_own._rows, 0L, (n, rows) -> n + rows) AS step_length",
)

#: Columns that say which days a merged summary covers, and the session's nearest days outside.
SPAN_COLUMNS = ("_first_day", "_last_day", "_day_before", "_day_after")


def session_day_partials(actions: DataFrame) -> DataFrame:
    """Per (session, date): the pieces of a session summary that merge
    across days (smallest user, keyword and category sets, first and last
    time, row count).  A summary over any set of days is a merge of its days'
    pieces, so many date ranges can share one pass over the log."""
    return actions.groupBy("session_id", "date").agg(*[F.expr(a) for a in _PARTIAL_AGGS])


def in_range_condition(date: str, start: str = "start_date", end: str = "end_date") -> str:
    """Whether ``date`` lies in an inclusive range whose end may be open (NULL)."""
    return f"({date} >= {start} AND ({end} IS NULL OR {date} <= {end}))"


def span_condition(start: str = "start_date", end: str = "end_date") -> str:
    """Whether exactly the days of a merged summary are the session's days in a date range."""
    first, last, before, after = SPAN_COLUMNS
    return (
        f"{in_range_condition(first, start, end)} AND {in_range_condition(last, start, end)}"
        f" AND ({before} IS NULL OR {before} < {start}) AND ({after} IS NULL OR coalesce({after} > {end}, FALSE))"
    )


def merge_session_partials(partials: DataFrame, ranges: DataFrame) -> DataFrame:
    """:func:`session_rollup` from :func:`session_day_partials` rows for all ``ranges`` (start_date, end_date; few rows).

    A session gets one summary for all ranges that hold the same of its days, so
    a session of one day has one whatever the number of ranges.
    :func:`span_condition` tells which summary belongs to a range.
    """
    ranges = F.broadcast(ranges.agg(F.expr("collect_set(struct(start_date, end_date)) AS _ranges")))
    days = partials.groupBy("session_id").agg(F.expr(f"array_sort(collect_list(struct({', '.join(partials.drop('session_id').columns)}))) AS _days"))
    held = f"filter(_days.date, day -> {in_range_condition('day', 'r.start_date', 'r.end_date')})"
    several = f"array_distinct(transform(transform(_ranges, r -> {held}), held -> struct(array_min(held) AS _first_day, array_max(held) AS _last_day)))"
    one = "array(struct(_days[0].date AS _first_day, _days[0].date AS _last_day))"
    spans = days.crossJoin(ranges).selectExpr("session_id", "_days", f"inline(CASE WHEN size(_days) = 1 THEN {one} ELSE {several} END)")
    merged = spans.where("_first_day IS NOT NULL").selectExpr(
        "session_id",
        "_first_day",
        "_last_day",
        "array_max(filter(_days.date, day -> day < _first_day)) AS _day_before",
        "array_min(filter(_days.date, day -> day > _last_day)) AS _day_after",
        "filter(_days, day -> day.date BETWEEN _first_day AND _last_day) AS _own",
    )
    return merged.selectExpr("session_id", *SPAN_COLUMNS, *_MERGED).selectExpr(
        *SPAN_COLUMNS,
        "session_id",
        "user_id",
        "search_keywords",
        "click_category_ids",
        "start_time",
        f"{seconds_between('_end_time', 'start_time')} AS visit_length",
        "step_length",
    )


def _demographics(users: DataFrame) -> DataFrame:
    return users.select("user_id", "age", "professional", "city", "sex")


def session_profiles(sessions: DataFrame, users: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Sessions with their user's demographics; sessions of NULL or unknown
    users drop out (inner equi-join on ``user_id``).

    The join strategy is left to Spark: a broadcast hash join while the user
    table is under the broadcast threshold, else a sort-merge join whose
    skewed partitions (a crawler's sessions) AQE splits at run time.
    """
    joined = sessions.join(_demographics(users), "user_id", "inner")
    return joined.select(*keys, *schemas.PROFILE_COLUMNS)


# --- cohort filters ---------------------------------------------------------
#
# Each condition is SQL over the profile columns whose parameters are SQL
# too: typed literals for a single task (Catalyst folds an absent parameter
# to TRUE) or columns of a task table when many tasks run in one pass.


def range_condition(value: str, low: str, high: str) -> str:
    """TRUE if either bound is NULL, else ``low <= value <= high`` with a NULL
    value rejected."""
    return f"({low} IS NULL OR {high} IS NULL OR coalesce({value} IS NOT NULL AND {value} BETWEEN {low} AND {high}, FALSE))"


def in_condition(value: str, allowed: str) -> str:
    """TRUE if ``allowed`` is NULL or empty, else value is one of its items
    (exact, case-sensitive, untrimmed)."""
    return f"({allowed} IS NULL OR size({allowed}) = 0 OR coalesce(array_contains({allowed}, {value}), FALSE))"


def equal_condition(value: str, wanted: str) -> str:
    """TRUE if ``wanted`` is NULL or empty, else value equals it exactly."""
    return f"({wanted} IS NULL OR {wanted} = '' OR coalesce({value} = {wanted}, FALSE))"


def overlap_condition(values: str, wanted: str) -> str:
    """TRUE if ``wanted`` is NULL or empty, else the two arrays share an item."""
    return f"({wanted} IS NULL OR size({wanted}) = 0 OR coalesce(arrays_overlap({values}, {wanted}), FALSE))"


def cohort_condition(params: Mapping[str, str]) -> str:
    """AND of the six optional session filters of a task; ``params`` maps
    each parameter name to its SQL."""
    return " AND ".join(
        [
            range_condition("age", params["start_age"], params["end_age"]),
            in_condition("professional", params["professionals"]),
            in_condition("city", params["cities"]),
            equal_condition("sex", params["sex"]),
            overlap_condition("search_keywords", params["keywords"]),
            overlap_condition("click_category_ids", params["category_ids"]),
        ]
    )


def filter_range(profiles: DataFrame, start_age: int | None, end_age: int | None) -> DataFrame:
    """Sessions whose user's age lies in [start_age, end_age]; no filter
    unless both bounds are given."""
    return profiles.where(range_condition("age", literal(start_age, "INT"), literal(end_age, "INT")))


def filter_in(profiles: DataFrame, field: str, values: Sequence[str] | None) -> DataFrame:
    """Sessions whose ``field`` (professional or city) is one of ``values``."""
    if field not in ("professional", "city"):
        raise ValueError(f"filter_in applies to professional or city, not {field}")
    return profiles.where(in_condition(field, literal(values, "ARRAY<STRING>")))


def filter_equal(profiles: DataFrame, value: str | None, field: str = "sex") -> DataFrame:
    """Sessions whose ``field`` equals ``value`` exactly."""
    return profiles.where(equal_condition(field, literal(value, "STRING")))


def filter_overlap(profiles: DataFrame, field: str, values: Sequence | None) -> DataFrame:
    """Sessions whose ``field`` (search_keywords or click_category_ids) shares
    an item with ``values``."""
    sql_type = {"search_keywords": "ARRAY<STRING>", "click_category_ids": "ARRAY<BIGINT>"}.get(field)
    if sql_type is None:
        raise ValueError(f"filter_overlap applies to search_keywords or click_category_ids, not {field}")
    return profiles.where(overlap_condition(field, literal(values, sql_type)))


def filter_sessions(profiles: DataFrame, params: Mapping[str, str]) -> DataFrame:
    """The cohort: profiled sessions passing all of a task's filters."""
    return profiles.where(cohort_condition(params))


def cohort_details(actions: DataFrame, cohort: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """All actions (already cut to the task's range) of the cohort's sessions.

    A left-semi join keeps exact repeats and never widens a row; AQE splits a
    hot session's partition on the action side.
    """
    joined = actions.join(cohort.select(*keys, "session_id"), [*keys, "session_id"], "left_semi")
    return joined.select(*actions.columns)


def unmatched_session_users(sessions: DataFrame, users: DataFrame) -> DataFrame:
    """Per session user that is NULL or missing from the user table: its
    session and action counts.  NULL forms a single row."""
    known = users.select("user_id").distinct()
    lost = sessions.join(known, "user_id", "left_anti")
    return lost.groupBy("user_id").agg(
        F.expr("count(1) AS session_count"), F.expr("CAST(sum(step_length) AS BIGINT) AS action_count")
    )
