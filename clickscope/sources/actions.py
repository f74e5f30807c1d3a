"""Typing and validation of the raw action log.

A raw row is valid when it has a non-empty session id and an action time
that parses as ``yyyy-MM-dd H:mm:ss`` (one or two digit hour, real calendar
time).  Valid rows become the typed action log; the others go to a
quarantine with the reason.  Both are single projections over the scan, so
they stay inside one whole-stage-codegen span.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope import schemas
from clickscope.functions.parsing import action_time_sql, day_sql, id_list_sql
from clickscope.functions.sqltext import literal

_HAS_SESSION = "session_id IS NOT NULL AND session_id <> ''"
_TS = action_time_sql("action_time")

# Projection from raw to typed columns, in log order.
_TYPED = [
    f"coalesce({day_sql('date')}, to_date({_TS})) AS date",
    "user_id",
    "session_id",
    "page_id",
    f"{_TS} AS action_time",
    "nullif(search_keyword, '') AS search_keyword",
    "click_category_id",
    "click_product_id",
] + [f"{id_list_sql(c)} AS {c}" for c in schemas.LIST_COLUMNS]


def normalize_actions(raw: DataFrame) -> DataFrame:
    """Valid raw rows as the typed action log (exact repeats kept)."""
    return raw.where(f"{_HAS_SESSION} AND ({_TS}) IS NOT NULL").selectExpr(*_TYPED)


def action_log_quarantine(raw: DataFrame) -> DataFrame:
    """Raw rows rejected by :func:`normalize_actions`, unchanged, with a reason.

    ``no_session`` when the session id is NULL or empty, else ``bad_time``.
    Together with the typed log this accounts for every raw row once.
    """
    reason = f"CASE WHEN NOT coalesce({_HAS_SESSION}, FALSE) THEN 'no_session' WHEN ({_TS}) IS NULL THEN 'bad_time' END"
    names = [f.name for f in schemas.RAW_ACTIONS.fields]
    return raw.selectExpr(*names, f"{reason} AS reason").where("reason IS NOT NULL")


def scan_actions_by_date(
    actions: DataFrame, start: dt.date | Column, end: dt.date | Column | None
) -> DataFrame:
    """Typed actions whose date lies in the inclusive range [start, end].

    ``end`` of None leaves the range open.  On a log stored partitioned by
    ``date`` this becomes partition pruning.
    """
    if start is None:
        raise ValueError("a start date is required")
    if isinstance(start, Column) or isinstance(end, Column):
        cond = F.col("date") >= start
        if end is not None:
            cond = cond & (F.col("date") <= end)
        return actions.where(cond)
    cond = f"date >= {literal(start, 'DATE')}"
    if end is not None:
        cond += f" AND date <= {literal(end, 'DATE')}"
    return actions.where(cond)


def read_typed_actions(spark: SparkSession, table_path: str) -> DataFrame:
    """The stored typed action table (see :func:`normalize_actions`), columns
    in log order.  A date filter on it prunes partitions."""
    return spark.read.schema(schemas.ACTIONS).parquet(table_path).select(*schemas.ACTION_COLUMNS)
