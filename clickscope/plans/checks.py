"""Consistency check of stored conversion reports against the log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickscope.operators.pageflow import unpack_conversion_reports


def stored_rates(reports: DataFrame) -> DataFrame:
    """Distinct (task_id, hop, stored_rate) over all stored texts of each task.

    A hop listed twice in one text has its last rate there; a task's texts have
    no order, so different rates from different texts all stay.
    """
    texts = reports.select("task_id", "convert_rate").distinct()
    items = unpack_conversion_reports(texts, keep=("convert_rate",))
    # A struct keeps a NULL rate that comes last from being passed over.
    last = items.groupBy("task_id", "convert_rate", "hop").agg(F.expr("max(struct(position, rate)).rate AS stored_rate"))
    return last.select("task_id", "hop", "stored_rate").distinct()


def conversion_report_check(stored_reports: DataFrame, computed_rates: DataFrame) -> DataFrame:
    """Stored rates that differ from the recomputed rate of their hop (two
    NULLs are equal), and hops that exist on one side only, with status
    ``differs``, ``only_stored`` or ``only_computed``.

    Both sides are a few rows per task, so the full outer join is cheap.
    """
    stored = stored_rates(stored_reports).selectExpr("*", "TRUE AS _s")
    computed = computed_rates.groupBy("task_id", "hop").agg(F.expr("max(struct(step, rate)).rate AS computed_rate"))
    both = stored.join(computed.selectExpr("*", "TRUE AS _c"), ["task_id", "hop"], "full_outer")
    status = (
        "CASE WHEN _c IS NULL THEN 'only_stored' WHEN _s IS NULL THEN 'only_computed' "
        "WHEN NOT (stored_rate <=> computed_rate) THEN 'differs' END"
    )
    return both.selectExpr(
        "CAST(task_id AS BIGINT) AS task_id",
        "hop",
        "CAST(stored_rate AS DOUBLE) AS stored_rate",
        "CAST(computed_rate AS DOUBLE) AS computed_rate",
        f"{status} AS status",
    ).where("status IS NOT NULL")
