"""Streaming ingest of the action log into the typed table and quarantine.

Two queries share the source: valid rows are appended to the typed table
partitioned by date, rejected rows to the quarantine.  Both use Spark's file
sink, whose commit log makes each micro-batch visible exactly once; rows are
never dropped for arriving late, since no watermark or window applies.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from clickscope.plans.ingest import read_typed_actions
from clickscope.sources.actions import action_log_quarantine, normalize_actions
from clickscope.streaming.sources import read_action_stream


def start_action_ingest(
    spark: SparkSession, source_dir: str, table_path: str, quarantine_path: str, checkpoint_dir: str, available_now=True
):
    """Start the two ingest queries; returns them."""
    raw = read_action_stream(spark, source_dir)
    queries = []
    for name, frame, path, parts in (
        ("actions", normalize_actions(raw), table_path, ["date"]),
        ("quarantine", action_log_quarantine(raw), quarantine_path, []),
    ):
        writer = (
            frame.writeStream.format("parquet")
            .outputMode("append")
            .option("path", path)
            .option("checkpointLocation", os.path.join(checkpoint_dir, name))
        )
        if parts:
            writer = writer.partitionBy(*parts)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
        queries.append(writer.start())
    return queries


def run_action_ingest(
    spark: SparkSession, source_dir: str, table_path: str, quarantine_path: str, checkpoint_dir: str
) -> DataFrame:
    """Process every file that has arrived, then stop; returns the typed table
    as stored (only committed batches are visible)."""
    for query in start_action_ingest(spark, source_dir, table_path, quarantine_path, checkpoint_dir):
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return read_typed_actions(spark, table_path)
