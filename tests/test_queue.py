"""The queue of new tasks over files and catalog tables, and the check of stored rates."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from clickscope import schemas
from clickscope.plans import checks, insights, queue, session_job
from clickscope.sources.tables import ShopTables
from tests.fixtures import TASKS, write_shop

_DAY = TASKS[2]
# (type, status, parameters)
QUEUE = {
    1: ("page", "NEW", TASKS[1]),
    2: ("session", "NEW", TASKS[2]),
    3: ("session", "NEW", {**_DAY, "cities": ["nowhere"]}),  # an empty cohort
    4: ("session", "NEW", "{broken"),
    5: ("page", "NEW", _DAY),  # no flow
    6: ("report", "NEW", _DAY),
    7: (None, "NEW", _DAY),
    8: ("session", "FINISHED", _DAY),
    9: ("session", "new", _DAY),
    10: ("session", "NEW", {"cities": ["cityA"]}),  # no start date
}
OUTCOMES = [
    (1, "page", True, None),
    (2, "session", True, 2),
    (3, "session", True, 0),
    (4, "session", False, None),
    (5, "page", False, None),
    (6, "report", False, None),
    (7, None, False, None),
    (10, "session", False, None),
]
SESSION_REPORTS = ("session_aggr_stat", "session_random_extract", "session_detail", "top10_category", "top10_session")


def _tasks(spark):
    rows = [
        (i, f"task {i}", "2019-07-01 00:00:00", None, None, kind, status, p if isinstance(p, str) else json.dumps(p))
        for i, (kind, status, p) in QUEUE.items()
    ]
    return spark.createDataFrame(rows, schemas.TASKS)


@pytest.fixture(scope="module")
def shop(spark, scratch):
    folder = os.path.join(scratch, "queue-shop")
    write_shop(spark, folder)
    return ShopTables(spark, folder, given={"tasks": _tasks(spark)})


def test_a_task_that_fails_half_way_writes_nothing(spark, scratch, shop, monkeypatch):
    """The last report of the session job fails while it is computed."""
    folder = os.path.join(scratch, "queue-failing")
    reports = session_job.SessionReports.report_frames

    def failing(job):
        frames = reports(job)
        broken = F.raise_error(F.lit("made to fail")).cast("bigint")
        return frames | {"top10_session": frames["top10_session"].withColumn("click_count", broken)}

    monkeypatch.setattr(session_job.SessionReports, "report_frames", failing)
    rows = {r.task_id: r.succeeded for r in queue.run_pending_tasks(shop, folder).collect()}
    assert rows[1] and not rows[2]
    # Task 3 has no rows to fail on; task 2 has left nothing behind.
    assert rows[3] and not any(os.path.exists(os.path.join(folder, table, "task_id=2")) for table in SESSION_REPORTS)


def test_stored_rates_are_all_compared(spark):
    texts = [
        (1, "1_2=0.5|2_3=0.4|1_2=0.7"),  # the last rate of a repeated hop counts
        (1, "1_2=0.7|2_3="),
        (1, "1_2=0.9|5_6=1"),
        (1, "1_2=0.9|5_6=1"),
        (2, "1_2="),
        (3, "7_8=0.1"),
        (4, None),
    ]
    computed = [(1, 1, "1_2", 0.3), (1, 2, "2_3", 0.4), (1, 3, "1_2", 0.9), (1, 4, "3_4", None), (2, 1, "1_2", None), (4, 1, "1_2", 0.2)]
    found = checks.conversion_report_check(
        spark.createDataFrame(texts, schemas.SPLIT_RATE_REPORTS),
        spark.createDataFrame(computed, "task_id long, step int, hop string, rate double"),
    )
    assert sorted(map(tuple, found.collect()), key=str) == [
        (1, "1_2", 0.7, 0.9, "differs"),
        (1, "2_3", None, 0.4, "differs"),
        (1, "3_4", None, None, "only_computed"),
        (1, "5_6", 1.0, None, "only_stored"),
        (3, "7_8", 0.1, None, "only_stored"),
        (4, "1_2", None, 0.2, "only_computed"),
    ]


def test_funnel_report_stands_next_to_hop_rates(shop):
    # Sessions s1 and s2 start on page 1; s1 goes on to 2 and 3, s2 to 4, 2 and 3; s3 stays on page 1.
    rows = insights.session_funnel_report(shop, 1).orderBy("step").collect()
    assert [(r.step, r.page_id, r.session_count, r.funnel_rate) for r in rows] == [(1, 1, 3, None), (2, 2, 2, 0.67), (3, 3, 2, 1.0)]
    assert rows[0].hop_rate is None and [r.hop_rate for r in rows[1:]] == [0.5, 1.5]  # three sessions go from 2 to 3, one without page 1
    with pytest.raises(ValueError, match="no target page flow"):
        insights.session_funnel_report(shop, 5)
