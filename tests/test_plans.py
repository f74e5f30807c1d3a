"""Physical plans keep the work JVM-side, pruned and partially aggregated."""

from __future__ import annotations

import contextlib
import io
import os

import pytest

from clickscope.plans.context import TaskInputs
from clickscope.plans.ingest import read_typed_actions, run_ingest_action_log
from clickscope.plans.session_job import SessionReports
from clickscope.sources.actions import scan_actions_by_date
from clickscope.sources.tables import ShopTables
from tests.fixtures import write_shop


@pytest.fixture(scope="module")
def shop(spark, scratch):
    return write_shop(spark, os.path.join(scratch, "plan_shop"))


def _plan(df, extended: bool = False) -> str:
    """The text ``df.explain`` prints: the physical plan, and with
    ``extended`` the logical plans before it."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(extended=extended)
    return out.getvalue()


def test_top_k_nodes(shop):
    job = SessionReports(TaskInputs(shop, 1))
    job.top_sessions.collect()
    assert "TakeOrderedAndProject" in _plan(job.top_categories)
    assert "WindowGroupLimit" in _plan(job.top_sessions, extended=True)


def test_scan_prunes_columns(shop):
    plan = _plan(TaskInputs(shop, 1).sessions.select("session_id", "step_length"))
    assert "ReadSchema: struct<date:string,session_id:string,action_time:string>" in plan


def test_stored_log_prunes_date_partitions(spark, shop, scratch):
    table = os.path.join(scratch, "plan_actions")
    run_ingest_action_log(spark, shop.raw_actions(), table, os.path.join(scratch, "plan_quarantine"))
    import datetime as dt

    cut = scan_actions_by_date(read_typed_actions(spark, table), dt.date(2019, 7, 10), None)
    plan = _plan(cut)
    assert "PartitionFilters: [isnotnull(date" in plan and "2019-07-10" in plan
    assert cut.count() == 1


def test_rerun_of_ingest_replaces(spark, shop, scratch):
    table = os.path.join(scratch, "rerun_actions")
    quarantine = os.path.join(scratch, "rerun_quarantine")
    first = run_ingest_action_log(spark, shop.raw_actions(), table, quarantine).count()
    second = run_ingest_action_log(spark, ShopTables(spark, shop.base_dir).raw_actions(), table, quarantine).count()
    assert first == second == 13


def test_replaced_tasks_are_read_afresh(spark, scratch):
    from clickscope.plans.session_job import session_task_params

    folder = os.path.join(scratch, "replaced_tasks")
    for task_id in (7, 77):
        row = (task_id, "t", None, None, None, "session", "NEW", '{"startDate": ["2026-03-01"]}')
        columns = "task_id long, task_name string, create_time string, start_time string, finish_time string, task_type string, task_status string, task_param string"
        spark.createDataFrame([row], columns).write.mode("overwrite").parquet(os.path.join(folder, "tasks.parquet"))
        assert [r.task_id for r in session_task_params(ShopTables(spark, folder)).collect()] == [task_id]
