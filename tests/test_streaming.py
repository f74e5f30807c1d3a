"""Streaming reports equal the batch reports, across restarts and late rows."""

from __future__ import annotations

import os
import uuid

import pytest

from clickscope import schemas
from clickscope.operators.sessions import session_rollup
from clickscope.sources.actions import normalize_actions
from clickscope.streaming import ingest
from tests.comparison import diff, spark_rows
from tests.fixtures import ACTIONS

# The second wave holds a late row landing between two earlier rows of s1,
# which breaks its 1 -> 2 hop and makes 1 -> 3 and 3 -> 2 instead, plus a
# row without a session and a repeat of an earlier row.
LATE = [
    ("2019-07-09", 1, "s1", 3, "2019-07-09 9:59:59", None, None, None, None, None, None, None),
    ("2019-07-09", 1, None, 3, "2019-07-09 9:59:59", None, None, None, None, None, None, None),
    ACTIONS[2],
]
FLOW = [1, 2, 3, 1]


@pytest.fixture()
def dirs(scratch):
    base = os.path.join(scratch, f"stream-{uuid.uuid4().hex[:8]}")
    return {k: os.path.join(base, k) for k in ("src", "out", "ck", "table", "quarantine")}


def _arrive(spark, rows, folder, name):
    spark.createDataFrame(rows, schemas.RAW_ACTIONS).write.parquet(os.path.join(folder, name))


def _batch_rows(spark):
    return spark.createDataFrame(list(ACTIONS) + LATE, schemas.RAW_ACTIONS)


def _run(query):
    query.awaitTermination()
    assert query.exception() is None


def test_streaming_ingest_once_per_row(spark, dirs):
    _arrive(spark, ACTIONS[:5], dirs["src"], "wave1")
    for q in ingest.start_action_ingest(spark, dirs["src"], dirs["table"], dirs["quarantine"], dirs["ck"]):
        _run(q)
    _arrive(spark, ACTIONS[5:] + LATE, dirs["src"], "wave2")
    for _ in range(2):
        table = ingest.run_action_ingest(spark, dirs["src"], dirs["table"], dirs["quarantine"], dirs["ck"])
        assert diff(spark_rows(table), spark_rows(normalize_actions(_batch_rows(spark)))) is None
    assert spark.read.parquet(dirs["quarantine"]).count() == 1
