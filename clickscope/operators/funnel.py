"""Sessions that reach the steps of a page flow in order.

A session's state is the number of steps it has reached.  What a stretch of
its rows does to that state, whatever it was before, is a short array: the
state after the stretch for each state before it.  Such arrays are worked out
per (session, time slice) and applied one after the other, so a session
that holds a large share of the log is spread over as many tasks as it has slices.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickscope.functions.rounding import half_up_2_sql
from clickscope.functions.sqltext import literal
from clickscope.operators.pageflow import DEFAULT_SLICE_UNIT


def steps_reached(actions: DataFrame, flow: Sequence[int], slice_unit: str = DEFAULT_SLICE_UNIT) -> DataFrame:
    """(session_id, reached): how many steps of ``flow`` each session reaches.

    A step is reached by a row on its page after the row that reached the step
    before; other pages may lie between, and a page that the flow repeats needs
    a row each time.  Rows are in order of time, equal times by page id.  Sessions
    without a row on any page of the flow are left out.
    """
    pages, steps = literal(list(flow), "ARRAY<BIGINT>"), len(flow)
    rows = actions.where(f"array_contains({pages}, page_id)").selectExpr(
        "session_id", "page_id", "action_time", f"date_trunc('{slice_unit}', action_time) AS _slice"
    )
    ordered = F.expr("array_sort(collect_list(struct(action_time, page_id))).page_id AS _pages")
    after = (
        f"aggregate(_pages, sequence(0, {steps}), (states, page) -> "
        f"transform(states, s -> IF(s < {steps} AND get({pages}, s) = page, s + 1, s)))"
    )
    slices = rows.groupBy("session_id", "_slice").agg(ordered).selectExpr("session_id", "_slice", f"{after} AS _after")
    whole = slices.groupBy("session_id").agg(F.expr("array_sort(collect_list(struct(_slice, _after)))._after AS _after"))
    return whole.selectExpr("session_id", "aggregate(_after, 0, (s, after) -> get(after, s)) AS reached")


def session_funnel(reached: DataFrame, flow: Sequence[int]) -> DataFrame:
    """One row per step of ``flow``, from 1: its page, the sessions that reach it, and their share of those at the step before."""
    if not flow:
        return reached.sparkSession.createDataFrame([], "step int, page_id bigint, session_count bigint, funnel_rate double")
    counts = reached.groupBy("reached").agg(F.expr("count(1) AS n"))
    steps = reached.sparkSession.createDataFrame([(i + 1, page) for i, page in enumerate(flow)], "step int, page_id bigint")
    # Both sides have a row per step at most.
    joined = steps.join(F.broadcast(counts), F.expr("reached >= step"), "left").groupBy("step", "page_id")
    totals = joined.agg(F.expr("CAST(coalesce(sum(n), 0) AS BIGINT) AS session_count"))
    rate = half_up_2_sql("try_divide(CAST(session_count AS DOUBLE), _before)")
    before = totals.selectExpr("*", "lag(session_count) OVER (ORDER BY step) AS _before")
    return before.selectExpr("step", "page_id", "session_count", f"{rate} AS funnel_rate")
