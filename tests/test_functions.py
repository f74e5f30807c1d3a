"""Edge cases of the shared expressions and of the bucket edges."""

from __future__ import annotations

import datetime as dt

from clickscope import schemas
from clickscope.functions.rounding import half_up_2
from clickscope.operators import distributions as dist
from clickscope.sources.actions import action_log_quarantine, normalize_actions


def test_half_up_on_exact_binary_value(spark):
    df = spark.createDataFrame([(29.0, 200.0), (3.0, 40.0), (1.0, 8.0), (1.0, 3.0), (2.0, 3.0)], "n double, d double")
    got = [r.r for r in df.select(half_up_2("n / d").alias("r")).collect()]
    assert got == [0.14, 0.07, 0.13, 0.33, 0.67]


def _cohort(spark, visit=None, step=None):
    rows = [(f"s{i}", v, s) for i, (v, s) in enumerate(zip(visit or [1] * len(step), step or [1] * len(visit)))]
    return spark.createDataFrame(rows, "session_id string, visit_length bigint, step_length bigint")


def test_visit_length_edges(spark):
    edges = [0, 1, 3, 4, 6, 7, 9, 10, 30, 31, 60, 61, 180, 181, 600, 601, 1800, 1801]
    got = [r.session_count for r in dist.visit_length_histogram(_cohort(spark, visit=edges)).collect()]
    assert got == [2, 2, 2, 2, 2, 2, 2, 2, 1]


def test_step_length_edges(spark):
    edges = [1, 3, 4, 6, 7, 9, 10, 30, 31, 60, 61]
    got = [r.session_count for r in dist.step_length_histogram(_cohort(spark, step=edges)).collect()]
    assert got == [2, 2, 2, 2, 2, 1]


def _raw(spark, rows):
    full = [r + (None,) * (12 - len(r)) for r in rows]
    return spark.createDataFrame(full, schemas.RAW_ACTIONS)


def test_action_validation(spark):
    raw = _raw(
        spark,
        [
            ("2026-03-01", 1, "a", 1, "2026-03-01 1:05:07"),
            ("2026-03-01", 1, "a", 1, "2026-03-01 01:05:07"),
            ("2026-03-01", 1, "a", 1, "2026-02-30 10:00:00"),
            ("2026-03-01", 1, "a", 1, "2026-03-01 24:61:00"),
            ("2026-03-01", 1, "a", 1, "2026-03-01T10:00:00"),
            ("2026-03-01", 1, "a", 1, "junk"),
            ("2026-03-01", 1, "a", 1, ""),
            ("2026-03-01", 1, "a", 1, None),
            ("2026-03-01", 1, None, 1, "2026-03-01 10:00:00"),
            ("2026-03-01", 1, "", 1, "2026-03-01 10:00:00"),
        ],
    )
    typed = normalize_actions(raw).collect()
    assert [r.action_time for r in typed] == [dt.datetime(2026, 3, 1, 1, 5, 7)] * 2
    reasons = [r.reason for r in action_log_quarantine(raw).collect()]
    assert reasons == ["bad_time"] * 6 + ["no_session"] * 2


def test_id_lists_and_keywords(spark):
    raw = _raw(
        spark,
        [
            ("2026-03-01", 1, "a", 1, "2026-03-01 10:00:00", "", None, None, "1,2,", "5,,", " 3, n/a ,4", ""),
            ("bad", 1, "a", 1, "2026-03-02 10:00:00", " tea", None, None, "n/a", None, "7,7", " "),
        ],
    )
    rows = normalize_actions(raw).collect()
    assert rows[0].order_category_ids == [1, 2]
    assert rows[0].order_product_ids == [5]
    assert rows[0].pay_category_ids == [3, 4]
    assert rows[0].pay_product_ids is None
    assert rows[0].search_keyword is None
    assert rows[1].date == dt.date(2026, 3, 2)  # unreadable date text falls back to the action time
    assert rows[1].search_keyword == " tea"
    assert rows[1].order_category_ids == []
    assert rows[1].pay_category_ids == [7, 7]
    assert rows[1].pay_product_ids == []


def test_time_helpers(spark):
    from clickscope.functions import timekeys as tk

    instant = dt.datetime(2026, 3, 15, 12, 0, 0)
    df = spark.createDataFrame(
        [(dt.datetime(2026, 3, 1, 1, 5, 7), "20260301"), (dt.datetime(2026, 3, 15, 12, 0, 30), "20260230"), (None, None)],
        "ts timestamp_ntz, k string",
    )
    keys = tk.time_keys("ts", instant)
    rows = df.selectExpr(
        *[f"{v} AS {n}" for n, v in keys.items()],
        f"{tk.parse_date_key('k')} AS d",
        f"{tk.is_before('ts', tk.literal(instant, 'TIMESTAMP_NTZ'))} AS before",
        f"{tk.seconds_between('ts', tk.literal(instant, 'TIMESTAMP_NTZ'))} AS secs",
        f"{tk.day_of(instant, 1)} AS yesterday",
    ).collect()
    assert (rows[0].date_key, rows[0].date_hour, rows[0].minute_key) == ("20260301", "2026-03-01_01", "202603010105")
    assert rows[0].offset_seconds == -(14 * 86400 + 10 * 3600 + 54 * 60 + 53)
    assert rows[1].offset_seconds == 30
    assert (rows[0].d, rows[1].d) == (dt.date(2026, 3, 1), None)
    assert (rows[0].before, rows[1].before, rows[2].before) == (True, False, False)
    assert (rows[1].secs, rows[2].secs) == (30, 0)
    assert rows[0].yesterday == dt.date(2026, 3, 14)


def test_times_take_no_zone(spark):
    """02:30 on this day does not exist in New York."""
    import datetime as dt

    from clickscope.functions.parsing import action_time_sql
    from clickscope.functions.timekeys import seconds_between, time_keys, time_text

    keys = time_keys("t", dt.datetime(2026, 3, 8, 1, 30))
    wanted = [f"{sql} AS {name}" for name, sql in keys.items()]
    wanted += [f"{time_text('t')} AS text", f"{seconds_between('t', 'TIMESTAMP_NTZ \'2026-03-08 00:30:00\'')} AS since"]
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = spark.sql("SELECT TIMESTAMP_NTZ '2026-03-08 02:30:00' AS t").selectExpr(*wanted).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert tuple(row) == ("20260308", "2026-03-08_02", "202603080230", 3600, "2026-03-08 02:30:00", 7200)
    times = spark.createDataFrame([("2026-03-08 1:30:00\n",), ("2026-03-08 1:30:00",)], "t string")
    assert [r[0] is None for r in times.selectExpr(action_time_sql("t")).collect()] == [True, False]
