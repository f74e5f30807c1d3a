"""Runs the stored queue of new tasks, each on its own."""

from __future__ import annotations

import logging
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame

from clickscope.plans.page_job import run_page_conversion_job
from clickscope.plans.session_job import run_session_analysis_job
from clickscope.sources.tables import ShopTables

log = logging.getLogger(__name__)

OUTCOMES = "task_id bigint, task_type string, succeeded boolean, session_count bigint, convert_rate string"


def _run_task(tables: ShopTables, task_id: int, task_type: str | None, report_dir: str) -> tuple:
    """One row of :data:`OUTCOMES`; a task that fails has written nothing."""
    try:
        if task_type == "session":
            count = run_session_analysis_job(tables, task_id, report_dir).first().session_count
            return task_id, task_type, True, count, None
        if task_type == "page":
            rate = run_page_conversion_job(tables, task_id, report_dir).first().convert_rate
            return task_id, task_type, True, None, rate
        log.warning("task %s has the unknown type %s", task_id, task_type)
    except Exception as error:
        # One task's failure, whatever it is, must not stop the rest of the queue.
        log.warning("task %s failed: %s", task_id, error)
    return task_id, task_type, False, None, None


def run_pending_tasks(tables: ShopTables, report_dir: str, at_once: int = 1) -> DataFrame:
    """Run the session or page job of every task whose status is ``NEW`` and say how each ended.

    Each task's reports are those of its single job and replace its earlier
    ones; other tasks' reports stay.  ``at_once`` tasks run at the same time: more than
    one keeps the cluster busy during their small last stages, but each takes some
    hundred megabytes of the driver's memory for its plans.  The status column is only
    read: whoever owns the queue marks the tasks done from the returned rows.
    """
    pending = defaultdict(list)
    for row in tables.tasks().where("task_status = 'NEW'").select("task_id", "task_type").toLocalIterator():
        pending[row.task_id].append(row.task_type)

    def run(task_id: int) -> list[tuple]:
        # Rows that share an id share their reports, so they run one after the other.
        return [_run_task(tables, task_id, task_type, report_dir) for task_type in pending[task_id]]

    with ThreadPoolExecutor(at_once) as pool:
        waiting = [pool.submit(inheritable_thread_target(tables.spark)(run), task_id) for task_id in sorted(pending)]
        outcomes = [row for task in waiting for row in task.result()]
    return tables.spark.createDataFrame(outcomes, OUTCOMES)
