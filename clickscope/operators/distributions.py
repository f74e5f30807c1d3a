"""Session duration and depth distributions of a cohort.

Both histograms and the share report come from one aggregation pass with a
``count_if`` per bucket: partial counts are combined map-side, so the
shuffle carries one row per map task (or per group key), whatever the
cohort's size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickscope import schemas
from clickscope.functions.rounding import half_up_2_sql

_GROUPS = (
    ("visit_length", schemas.VISIT_LENGTH_BUCKETS),
    ("step_length", schemas.STEP_LENGTH_BUCKETS),
)


def _in_bucket(col: str, low: int, high: int | None) -> str:
    return f"{col} >= {low}" if high is None else f"{col} BETWEEN {low} AND {high}"


def _bucket_counts(prefix: str, buckets, member: str | None = None) -> list[str]:
    def cond(lo, hi):
        return _in_bucket(prefix, lo, hi) if member is None else f"({member}) AND {_in_bucket(prefix, lo, hi)}"

    return [f"count_if({cond(lo, hi)}) AS {prefix}_{name}" for name, lo, hi in buckets]


def _histogram(cohort: DataFrame, prefix: str, buckets) -> DataFrame:
    counts = cohort.agg(*[F.expr(e) for e in _bucket_counts(prefix, buckets)])
    rows = ", ".join(
        f"named_struct('bucket', '{name}', 'bucket_order', {i + 1}, 'session_count', {prefix}_{name})"
        for i, (name, _, _) in enumerate(buckets)
    )
    return counts.selectExpr(f"inline(array({rows}))")


def visit_length_histogram(cohort: DataFrame) -> DataFrame:
    """Cohort sessions in the nine duration buckets; a 0-second session is in
    none.  All buckets are present, zero when empty."""
    return _histogram(cohort, "visit_length", schemas.VISIT_LENGTH_BUCKETS)


def step_length_histogram(cohort: DataFrame) -> DataFrame:
    """Cohort sessions in the six depth buckets; every session is in one."""
    return _histogram(cohort, "step_length", schemas.STEP_LENGTH_BUCKETS)


def session_aggr_stat(
    cohort: DataFrame,
    keys: Sequence[str] = (),
    key_values: dict[str, str] | None = None,
    member: str | None = None,
) -> DataFrame:
    """Cohort size and the share of sessions in each bucket, rounded half-up
    to two places on the exact double.  An empty cohort gives count 0 and
    NULL shares.

    With ``keys`` the report is computed per group (one pass for many tasks
    or days); ``key_values`` prepends constant columns (name to SQL) such as
    the task id.  ``member`` (SQL) restricts the counted sessions while every
    group still gets a row, count 0 when none qualifies.
    """
    aggs = ["count(1) AS session_count" if member is None else f"count_if({member}) AS session_count"]
    for prefix, buckets in _GROUPS:
        aggs += _bucket_counts(prefix, buckets, member)
    counted = cohort.groupBy(*keys).agg(*[F.expr(a) for a in aggs])
    ratios = [
        f"{half_up_2_sql(f'try_divide(CAST({prefix}_{name} AS DOUBLE), session_count)')} AS {prefix}_{name}_ratio"
        for prefix, buckets in _GROUPS
        for name, _, _ in buckets
    ]
    lead = [f"{v} AS {k}" for k, v in (key_values or {}).items()]
    return counted.selectExpr(*lead, *keys, "CAST(session_count AS BIGINT) AS session_count", *ratios)
