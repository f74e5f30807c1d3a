"""Named reports where the tasks that they usually show can't be run."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from clickscope import schemas
from clickscope.plans import named
from clickscope.sources.tasks import runnable_task
from tests.comparison import diff, duck_rows, spark_rows
from tests.fixtures import _DAY, ACTIONS, USERS, tasks_frame
from tests.test_report_sql import CASES

# Task 38 has a misspelt start date, 48 no flow and 49 a cut-off text; 40 is the next for sessions, 50 for pages.
TASKS = {
    38: {"start_date": ["2019-07-09"]},
    39: {},
    40: {**_DAY, "startAge": ["20"], "endAge": ["50"]},
    48: _DAY,
    49: None,
    50: {**_DAY, "targetPageFlow": ["1,2,3"]},
}

REPORTS = [
    "category_events",
    "category_counts",
    "category_order_counts",
    "category_click_counts",
    "distinct_categories",
    "category_pay_counts",
    "cohort_details",
    "hourly_sample_quotas",
    "filter_sessions",
    "hourly_session_counts",
    "match_page_flow",
    "page_conversion_rates",
    "page_conversion_job",
    "page_split_convert_rate",
    "page_split_pv",
    "salted_count",
    "page_transitions",
    "sampled_session_details",
    "session_aggr_stat",
    "scan_actions_by_date",
    "session_analysis_job",
]


@pytest.fixture(scope="module")
def shop_dir(spark, scratch):
    folder = os.path.join(scratch, "shop_of_unusable_tasks")
    os.makedirs(folder)
    tables = {
        "visit_actions": spark.createDataFrame(ACTIONS, schemas.RAW_ACTIONS),
        "user_info": spark.createDataFrame(USERS, schemas.USERS),
        "tasks": tasks_frame(spark, TASKS),
        "split_rate_reports": spark.createDataFrame([], schemas.SPLIT_RATE_REPORTS),
    }
    for name, rows in tables.items():
        pq.write_table(rows.toArrow(), os.path.join(folder, f"{name}.parquet"))
    return folder


@pytest.mark.parametrize("name", REPORTS)
def test_report_shows_the_next_task_that_runs(spark, shop_dir, name):
    report, query = CASES[name]
    rows = spark_rows(report(spark, shop_dir))
    assert rows[1]
    assert diff(rows, duck_rows(shop_dir, query)) is None


def test_next_runnable_task(spark):
    tasks = tasks_frame(spark, TASKS)
    assert runnable_task(tasks, named.SESSION_TASK) == 40
    assert runnable_task(tasks, named.PAGE_TASK, with_flow=True) == 50
    assert runnable_task(tasks, 48) == 48
    assert runnable_task(tasks, 51) == 40
    with pytest.raises(LookupError):
        runnable_task(tasks.where("task_id < 40"), 38)
