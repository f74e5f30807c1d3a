"""Session, category, sampling and page-flow reports on the hand-worked shop."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from clickscope.operators import categories as cat
from clickscope.operators import distributions as dist
from clickscope.operators import sessions as ses
from clickscope.plans.context import TaskInputs
from clickscope.plans.session_job import SessionReports
from tests.fixtures import write_shop


@pytest.fixture(scope="module")
def shop(spark, scratch):
    return write_shop(spark, os.path.join(scratch, "hand_shop"))


def _ids(df, col="session_id"):
    return sorted(r[col] for r in df.collect())


def test_cohort_sessions(shop):
    cohort = {r.session_id: (r.visit_length, r.step_length) for r in TaskInputs(shop, 1).cohort.collect()}
    assert cohort == {"s1": (30, 5), "s2": (3, 4), "s3": (0, 1)}


@pytest.mark.parametrize(
    "task_id, expected",
    [
        (2, ["s1", "s2"]),
        (3, ["s1", "s2", "s3"]),
        (4, ["s1", "s2", "s3"]),
        (5, ["s1"]),
        (6, ["s3"]),
        (7, ["s1"]),
        (8, ["s1", "s2"]),
        (9, []),
        (10, []),
    ],
)
def test_cohort_filters(shop, task_id, expected):
    assert _ids(TaskInputs(shop, task_id).cohort) == expected


def test_session_aggr_stat(shop):
    row = SessionReports(TaskInputs(shop, 1)).aggr_stat.collect()[0].asDict()
    assert row["task_id"] == 1 and row["session_count"] == 3
    assert row["visit_length_1s_3s_ratio"] == 0.33
    assert row["visit_length_10s_30s_ratio"] == 0.33
    assert row["step_length_1_3_ratio"] == 0.33
    assert row["step_length_4_6_ratio"] == 0.67
    others = [k for k in row if k.endswith("_ratio") and k not in (
        "visit_length_1s_3s_ratio", "visit_length_10s_30s_ratio", "step_length_1_3_ratio", "step_length_4_6_ratio")]
    assert all(row[k] == 0.0 for k in others)


def test_empty_cohort_gives_null_shares(shop):
    row = SessionReports(TaskInputs(shop, 9)).aggr_stat.collect()[0].asDict()
    assert row["session_count"] == 0
    assert all(v is None for k, v in row.items() if k.endswith("_ratio"))


def test_top_categories(shop):
    top = SessionReports(TaskInputs(shop, 1)).top_categories.collect()
    assert [(r.category_id, r.click_count, r.order_count, r.pay_count) for r in top] == [
        (1, 3, 2, 0),
        (12, 2, 0, 0),
        (5, 1, 0, 0),
        (7, 0, 1, 0),
        (8, 0, 0, 1),
    ]
    assert [r.rank for r in top] == [1, 2, 3, 4, 5]


def test_top_sessions_and_details(shop):
    job = SessionReports(TaskInputs(shop, 1))
    top = sorted((r.category_id, r.rank, r.session_id, r.click_count) for r in job.top_sessions.collect())
    assert top == [(1, 1, "s2", 2), (1, 2, "s1", 1), (5, 1, "s3", 1), (12, 1, "s1", 1), (12, 2, "s2", 1)]
    details = job.top_details.collect()
    assert len(details) == 19
    assert len({tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in details}) == 10


def test_stratified_sample_sizes(shop):
    for total, expected in ((2, []), (3, ["s1", "s2", "s3"]), (100, ["s1", "s2", "s3"])):
        job = SessionReports(TaskInputs(shop, 1), total=total)
        assert _ids(job.sample) == expected


def test_random_extract_rows(shop):
    rows = {r.session_id: r for r in SessionReports(TaskInputs(shop, 1), total=3).random_extract_rows.collect()}
    assert rows["s1"].start_time == "2019-07-09 09:59:58"
    assert rows["s1"].search_keywords == "tea,teapot"
    assert rows["s1"].click_category_ids == "1,12"
    assert rows["s3"].search_keywords is None


def test_category_counts_match_separate_counts(shop):
    details = TaskInputs(shop, 1).details
    counts = {r.category_id: (r.click_count, r.order_count, r.pay_count) for r in cat.category_counts(cat.category_events(details)).collect()}
    clicks = {r.category_id: r.click_count for r in cat.category_click_counts(details).collect()}
    orders = {r.category_id: r.order_count for r in cat.category_order_counts(details).collect()}
    pays = {r.category_id: r.pay_count for r in cat.category_pay_counts(details).collect()}
    for cid, (c, o, p) in counts.items():
        assert (clicks.get(cid, 0), orders.get(cid, 0), pays.get(cid, 0)) == (c, o, p)
    assert set(counts) == {r.category_id for r in cat.distinct_categories(cat.category_events(details)).collect()}


def test_histograms_sum_to_cohort(shop):
    cohort = TaskInputs(shop, 1).cohort
    steps = dist.step_length_histogram(cohort).collect()
    visits = dist.visit_length_histogram(cohort).collect()
    assert [r.bucket_order for r in steps] == list(range(1, 7))
    assert [r.bucket_order for r in visits] == list(range(1, 10))
    assert sum(r.session_count for r in steps) == 3
    assert sum(r.session_count for r in visits) == 2  # the 0-second session is in no bucket


def test_aggr_stat_counts_members_only(spark):
    rows = [
        ("d1", 5, 2, True),
        ("d1", 40, 12, None),  # not a member: ignored in every count
        ("d1", 0, 1, True),  # 0 seconds: counted, in no duration bucket
        ("d2", 7, 4, None),  # a group with no member keeps its row
    ]
    sessions = spark.createDataFrame(rows, "day string, visit_length bigint, step_length bigint, _known boolean")
    got = {r.day: r for r in dist.session_aggr_stat(sessions, keys=("day",), member="_known IS TRUE").collect()}
    assert got["d1"].session_count == 2
    assert got["d1"].visit_length_4s_6s_ratio == 0.5 and got["d1"].visit_length_30s_60s_ratio == 0.0
    assert got["d1"].step_length_1_3_ratio == 1.0 and got["d1"].step_length_10_30_ratio == 0.0
    assert got["d2"].session_count == 0 and got["d2"].visit_length_7s_9s_ratio is None


def test_sessions_are_summarised_once_for_all_ranges_that_hold_the_same_days(spark):
    day = [dt.date(2026, 3, d) for d in range(1, 8)]
    visits = {"one": [2], "night": [2, 3], "long": [0, 2, 3, 6]}
    rows = [(day[d], 10 - d, s, dt.datetime(2026, 3, d + 1, h), f"k{d}", d) for s, days in visits.items() for d in days for h in (8, 9)]
    actions = spark.createDataFrame(rows, "date date, user_id long, session_id string, action_time timestamp_ntz, search_keyword string, click_category_id long")
    spans = [(a, b) for i, a in enumerate(day) for b in [*day[i:], None]]
    ranges = spark.createDataFrame(spans, "start_date date, end_date date")
    merged = ses.merge_session_partials(ses.session_day_partials(actions), ranges).cache()
    # Any neighbouring days of a session may be in a range: 1, 3 and 10 such sets.
    assert merged.count() == 14
    found = merged.join(ranges, F.expr(ses.span_condition())).collect()
    for start, end in spans:
        own = ses.session_rollup(actions.where(actions.date.between(start, end or day[-1])))
        got = [tuple(r[c] for c in own.columns) for r in found if (r.start_date, r.end_date) == (start, end)]
        assert sorted(got) == sorted(tuple(r) for r in own.collect())
