"""Batch ingest of the raw action log into the typed, date-partitioned table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickscope.sources.actions import action_log_quarantine, normalize_actions, read_typed_actions


def run_ingest_action_log(spark: SparkSession, raw: DataFrame, table_path: str, quarantine_path: str) -> DataFrame:
    """Type and validate ``raw``; store the valid rows partitioned by date and
    the rejected rows, with their reason, in the quarantine.

    Both tables are overwritten, so a rerun over the same input replaces
    them rather than adding rows.  Returns the stored typed table.
    """
    # A writer sorts its rows by date, all in one go; brought together by date first, they come in parts of even size.
    normalize_actions(raw).hint("rebalance", "date").write.mode("overwrite").partitionBy("date").parquet(table_path)
    action_log_quarantine(raw).write.mode("overwrite").parquet(quarantine_path)
    return read_typed_actions(spark, table_path)

