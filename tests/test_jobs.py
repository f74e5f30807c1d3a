"""Jobs store their reports per task and replace a task's rows on rerun."""

from __future__ import annotations

import os

import pytest

from clickscope import schemas
from clickscope.plans.ingest import run_ingest_action_log
from clickscope.plans.session_job import run_session_analysis_job
from tests.fixtures import ACTIONS, write_shop


@pytest.fixture(scope="module")
def shop(spark, scratch):
    return write_shop(spark, os.path.join(scratch, "job_shop"))


def test_unknown_task_writes_nothing(shop, scratch):
    out = os.path.join(scratch, "job_reports_unknown")
    with pytest.raises(LookupError):
        run_session_analysis_job(shop, 404, out)
    assert not os.path.exists(out)


def test_ingest_brings_each_day_together(spark, scratch):
    table = os.path.join(scratch, "days_table")
    raw = spark.createDataFrame(ACTIONS, schemas.RAW_ACTIONS).repartition(6)
    assert run_ingest_action_log(spark, raw, table, os.path.join(scratch, "days_quarantine")).count() == len(ACTIONS)
    files = {day: [f for f in os.listdir(os.path.join(table, day)) if f.endswith(".parquet")] for day in os.listdir(table) if day.startswith("date=")}
    assert {day: len(found) for day, found in files.items()} == {"date=2019-07-09": 1, "date=2019-07-10": 1}
