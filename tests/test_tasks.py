"""Decoding and validation of stored task parameters."""

from __future__ import annotations

import datetime as dt

import pytest

from clickscope import schemas
from clickscope.sources.tasks import decode_task_params, resolve_task, task_lookup, task_param_validation

PARAMS = {
    1: '{"startDate": ["2026-03-01"], "endDate": ["2026-03-05"], "startAge": ["20"], "endAge": ["30"], '
    '"professionals": ["a,b,"], "cities": ["x", "y"], "sex": ["male"], "keywords": ["tea, tea"], '
    '"categoryIds": ["3,1,3"], "targetPageFlow": ["1,2,1"]}',
    2: "{'startDate': ['2026-03-02'], 'sex': ['Male']}",
    3: "{}",
    4: None,
    5: '{"startDate": [["2026-03-09"]]}',
    6: '{"startDate": ["2026-03-01"], "endDate": ["2026-03-05"], "startAge": ["20"], "targetPageFlow": ["1,2',
    7: '{"start_date": ["2026-03-01"], "startAge": ["40"], "endAge": ["30"]}',
    8: '{"startDate": ["2026-13-01"]}',
    9: '{"startDate": ["2026-03-05"], "endDate": ["2026-03-01"], "categoryIds": ["1,x"]}',
    10: '[1, 2]',
    11: '{"startDate": ["2026-03-05"], "endDate": ["2026-03-01"], "keywords": []}',
}


@pytest.fixture(scope="module")
def tasks(spark):
    rows = [(tid, f"t{tid}", None, None, None, "page" if tid in (3, 7) else "session", "NEW", p) for tid, p in PARAMS.items()]
    return spark.createDataFrame(rows, schemas.TASKS)


def test_decoding(tasks):
    rows = {r.task_id: r for r in decode_task_params(tasks).collect()}
    one = rows[1]
    assert one.valid
    assert (one.start_date, one.end_date) == (dt.date(2026, 3, 1), dt.date(2026, 3, 5))
    assert (one.start_age, one.end_age) == (20, 30)
    assert one.professionals == ["a", "b"]
    assert one.cities == ["x"]  # only element 0 is read
    assert one.keywords == ["tea", " tea"]
    assert one.category_ids == [3, 1, 3]
    assert one.target_page_flow == [1, 2, 1]
    assert rows[2].valid and rows[2].sex == "Male" and rows[2].start_date == dt.date(2026, 3, 2)
    assert rows[3].valid and rows[3].start_date is None
    for bad in (4, 5, 6, 8, 9, 10):
        assert not rows[bad].valid, bad
        assert rows[bad].start_date is None
    assert rows[7].valid and rows[7].start_date is None  # misspelt key is absent
    assert rows[11].valid and rows[11].keywords is None


def test_validation(tasks):
    got = sorted((r.task_id, r.problem) for r in task_param_validation(tasks).collect())
    problems = {}
    for tid, p in got:
        problems.setdefault(tid, set()).add(p)
    assert problems[1] == {"extra_elements"}
    assert 2 not in problems
    assert problems[3] == {"no_start_date", "no_flow"}
    for bad in (4, 5, 6, 8, 9, 10):
        assert problems[bad] == {"unparsable"}, bad
    assert problems[7] == {"no_start_date", "ages_reversed", "no_flow"}
    assert problems[11] == {"dates_reversed"}


def test_resolve_and_lookup_errors(tasks):
    params, frame = resolve_task(tasks, 1)
    assert params.target_page_flow == (1, 2, 1)
    assert frame.count() == 1
    with pytest.raises(LookupError, match="99"):
        resolve_task(tasks, 99)
    with pytest.raises(ValueError):
        resolve_task(tasks, 5)
    assert task_lookup(tasks, 2).collect()[0].task_param == PARAMS[2]
    with pytest.raises(LookupError, match="42"):
        task_lookup(tasks, 42)
