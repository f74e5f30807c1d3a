"""Reports on how users move, return, search and buy, against plain Python over made-up rows.

The rows hold ties in time, exact repeats, missing users, pages and keywords, and
one session that is far longer than the others.
"""

from __future__ import annotations

import collections
import datetime as dt
import itertools
import os
import random

import pytest
from pyspark.sql import functions as F

from clickscope import schemas
from clickscope.operators import affinity, behaviour, funnel, paths, visitors
from clickscope.operators.sessions import session_rollup

FLOW = [1, 2, 1, 3]
START = dt.datetime(2026, 3, 1, 22)


def _rows(seed: int = 4) -> list[dict]:
    draw = random.Random(seed)
    rows = []
    for s in range(120):
        size = 400 if s == 0 else draw.randint(1, 12)
        start = START + dt.timedelta(hours=draw.randint(0, 90))
        for _ in range(size):
            time = start + dt.timedelta(seconds=draw.randint(0, 40 if s else 90_000) * 60)
            row = dict.fromkeys(schemas.ACTION_COLUMNS)
            row |= {"date": time.date(), "session_id": f"s{s}", "action_time": time}
            row["user_id"] = draw.choice([None, s % 17, s % 17, s % 17])
            row["page_id"] = draw.choice([None, 0, 1, 1, 2, 3])
            kind = draw.randrange(4)
            if kind == 0:
                row["search_keyword"] = draw.choice(["tea", "Tea", "a,b"])
            elif kind == 1:
                row["click_category_id"] = draw.randrange(200 if s == 0 else 12)
            else:
                ids = [draw.randrange(3) for _ in range(draw.randint(0, 3))]
                row["order_category_ids" if kind == 2 else "pay_category_ids"] = ids or None
            rows.append(row)
    return rows + rows[:30]


ROWS = _rows()


@pytest.fixture(scope="module")
def actions(spark):
    return spark.createDataFrame([tuple(r[c] for c in schemas.ACTION_COLUMNS) for r in ROWS], schemas.ACTIONS).repartition(5)


def _sessions() -> dict[str, list[dict]]:
    found = collections.defaultdict(list)
    for row in sorted(ROWS, key=lambda r: (r["action_time"], r["page_id"] is not None, r["page_id"] or 0)):
        found[row["session_id"]].append(row)
    return found


def _got(frame) -> list[tuple]:
    return sorted(map(tuple, frame.collect()), key=str)


def _follows(pages: list, path) -> int:
    """Steps of ``path`` that ``pages`` reach in order."""
    step = 0
    for page in pages:
        step += step < len(path) and page == path[step]
    return step


@pytest.mark.parametrize("unit", ["minute", "hour", "month"])
def test_funnel_counts_sessions_step_by_step(actions, unit):
    reached = [_follows([r["page_id"] for r in rows], FLOW) for rows in _sessions().values()]
    expected = [sum(n >= step for n in reached) for step in range(1, len(FLOW) + 1)]
    rows = funnel.session_funnel(funnel.steps_reached(actions, FLOW, unit), FLOW).orderBy("step").collect()
    assert [(r.step, r.page_id, r.session_count) for r in rows] == list(zip(itertools.count(1), FLOW, expected))
    assert rows[0].funnel_rate is None and rows[1].funnel_rate == pytest.approx(expected[1] / expected[0], abs=0.0051)


def test_funnel_of_pages_nobody_visits(actions):
    rows = funnel.session_funnel(funnel.steps_reached(actions, [77, 78]), [77, 78]).orderBy("step").collect()
    assert [tuple(r) for r in rows] == [(1, 77, 0, None), (2, 78, 0, None)]
    assert funnel.session_funnel(funnel.steps_reached(actions, []), []).count() == 0


@pytest.mark.parametrize("part_size", [3, 1000])
def test_pairs_are_counted_once_per_set(actions, part_size):
    sets = [{r["click_category_id"] for r in rows} - {None} for rows in _sessions().values()]
    expected = collections.Counter(pair for s in sets for pair in itertools.combinations(sorted(s), 2))
    found = affinity.pair_counts(session_rollup(actions), "click_category_ids", part_size)
    assert {(r.a, r.b): r.n for r in found.collect()} == expected


def test_related_categories(actions):
    sets = [{r["click_category_id"] for r in rows} - {None} for rows in _sessions().values()]
    of = {c: {i for i, s in enumerate(sets) if c in s} for c in set().union(*sets)}
    expected = []
    for a in of:
        near = sorted((-len(of[a] & of[b]) / len(of[a] | of[b]), b) for b in of if b != a and of[a] & of[b])[:4]
        expected += [(a, rank, b, len(of[a] & of[b]), -score) for rank, (score, b) in enumerate(near, 1)]
    assert _got(affinity.related_categories(session_rollup(actions), 4)) == sorted(expected, key=str)


def test_recommendations_are_new_to_the_user_and_complete(actions):
    seen = collections.defaultdict(set)
    for r in ROWS:
        if r["user_id"] is not None and r["click_category_id"] is not None:
            seen[r["user_id"]].add(r["click_category_id"])
    every = set().union(*seen.values())
    found = collections.defaultdict(list)
    for r in affinity.recommend_categories(actions, 10).orderBy("user_id", "rank").collect():
        found[r.user_id].append(r)
    assert set(found) == set(seen)
    for user, rows in found.items():
        ids = [r.category_id for r in rows]
        assert len(set(ids)) == len(ids) == min(10, len(every - seen[user])) and not set(ids) & seen[user] and set(ids) <= every
        assert [r.rank for r in rows] == list(range(1, len(rows) + 1))
        assert [r.score for r in rows] == sorted((r.score for r in rows), reverse=True)


def test_recommendations_move_only_each_users_clicks(actions):
    plan = affinity.recommend_categories(actions)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


def test_recommendations_rank_by_chance_then_popularity(spark):
    rows = [(1, c) for c in (1, 2, 3)] + [(2, c) for c in (1, 2)] + [(3, 1), (4, 9), (5, 9), (5, 8), (6, 7)]
    clicks = spark.createDataFrame(rows, "user_id long, click_category_id long")
    found = affinity.recommend_categories(clicks, 3, doubt=0).where("user_id = 3").orderBy("rank").collect()
    assert [(r.rank, r.category_id, round(r.score, 6)) for r in found] == [(1, 2, 0.666667), (2, 3, 0.333333), (3, 9, 0)]


def test_recommendations_stay_in_a_group_of_users(spark):
    """A small group next to a large one; the groups click disjoint categories."""
    draw = random.Random(8)
    rows = []
    for user in range(1300):
        group = int(user < 100)
        for category in draw.sample(range(40), 6):
            rows.append((user, group * 1000 + category))
    clicks = spark.createDataFrame(rows, "user_id long, click_category_id long")
    found = affinity.recommend_categories(clicks, 10).where("user_id < 100").collect()
    assert len(found) == 1000 and sum(r.category_id >= 1000 for r in found) >= 900


def test_recommendations_find_what_users_click_next(spark, data_root):
    """On the sample log, at least as good as the most-clicked categories new to each user, less a tenth."""
    from clickscope.sources.tables import ShopTables

    clicks = ShopTables(spark, os.path.join(data_root, "sf0.1")).typed_actions().where("user_id IS NOT NULL AND click_category_id IS NOT NULL")
    clicks = clicks.select("date", "user_id", F.col("click_category_id").alias("category_id")).cache()
    before, after = clicks.where("date < '2026-03-25'"), clicks.where("date >= '2026-03-25'").select("user_id", "category_id").distinct()
    seen = before.select("user_id", "category_id").distinct()
    users = seen.select("user_id").distinct().join(after.select("user_id").distinct(), "user_id")
    popular = [r.category_id for r in seen.groupBy("category_id").count().orderBy(F.desc("count"), "category_id").collect()]
    known = {r.user_id: set(r.c) for r in seen.join(users, "user_id").groupBy("user_id").agg(F.collect_set("category_id").alias("c")).collect()}
    later = {r.user_id: set(r.c) for r in after.join(users, "user_id").groupBy("user_id").agg(F.collect_set("category_id").alias("c")).collect()}
    by_popularity = sum(bool(later[u] & set(itertools.islice((c for c in popular if c not in known[u]), 10))) for u in later)
    found = affinity.recommend_categories(before.withColumnRenamed("category_id", "click_category_id"), 10)
    hits = found.join(after, ["user_id", "category_id"]).select("user_id").distinct().count()
    assert len(later) >= 1000 and hits >= 0.9 * by_popularity
    clicks.unpersist()


def test_user_retention(actions):
    days = collections.defaultdict(set)
    for r in ROWS:
        if r["user_id"] is not None:
            days[r["user_id"]].add(r["date"])
    counts = collections.Counter((min(own), (day - min(own)).days) for own in days.values() for day in own)
    found = behaviour.user_retention(actions).collect()
    assert {(r.first_date, r.days_after): r.active_users for r in found} == counts
    assert all(r.new_users == counts[r.first_date, 0] and r.retention == pytest.approx(r.active_users / r.new_users, abs=0.0051) for r in found)
    assert sum(r.new_users for r in found if r.days_after == 0) == len(days)


def test_search_keyword_conversion(actions):
    expected = {}
    for word in ("tea", "Tea", "a,b"):
        searches = [r for r in ROWS if r["search_keyword"] == word]
        first = {}
        for r in searches:
            first[r["session_id"]] = min(first.get(r["session_id"], r["action_time"]), r["action_time"])
        done = [
            {r["session_id"] for r in ROWS if r[kind] is not None and r["session_id"] in first and r["action_time"] >= first[r["session_id"]]}
            for kind in ("click_category_id", "order_category_ids", "pay_category_ids")
        ]
        expected[word] = (len(searches), len(first), *map(len, done))
    rows = behaviour.search_keyword_conversion(actions).collect()
    assert {r.search_keyword: tuple(r)[1:6] for r in rows} == expected
    assert all(r.pay_rate == pytest.approx(r.pay_sessions / r.session_count, abs=0.0051) for r in rows)


def test_unpaid_orders(actions):
    events = collections.defaultdict(list)
    for r in ROWS:
        for kind, column in enumerate(("order_category_ids", "pay_category_ids")):
            for category in r[column] or ():
                if r["user_id"] is not None:
                    events[r["user_id"], category].append((r["action_time"], kind))
    expected = []
    for key, own in events.items():
        unpaid = []
        for time, paid in sorted(own):
            if not paid:
                unpaid.append(time)
            elif unpaid:
                unpaid.pop(0)
        if unpaid:
            expected.append((*key, sum(not paid for _, paid in own), len(unpaid), min(unpaid), max(unpaid)))
    assert _got(behaviour.unpaid_orders(actions)) == sorted(expected, key=str)


def test_audience_breakdown(spark, actions):
    people = {u: (["nurse", "Nurse", None][u % 3], ["cityA", None][u % 2], "male") for u in range(15)}
    users = spark.createDataFrame([(u, "", "", 30, *p) for u, p in people.items()], schemas.USERS)
    expected = collections.defaultdict(lambda: [0, set(), 0])
    for rows in _sessions().values():
        user = min((r["user_id"] for r in rows if r["user_id"] is not None), default=None)
        if user not in people:
            continue
        for left_out in itertools.product((False, True), repeat=3):
            group = expected[left_out + tuple(None if out else v for out, v in zip(left_out, people[user]))]
            group[0] += 1
            group[1].add(user)
            group[2] += any(r["pay_category_ids"] for r in rows)
    rows = behaviour.audience_breakdown(actions, users).collect()
    assert {tuple(r)[:6]: tuple(r)[6:9] for r in rows} == {k: (n, len(u), p) for k, (n, u, p) in expected.items()}
    assert len(rows) == len(expected)


def test_visitors_of_ranges_and_of_a_changed_day(spark, actions, scratch):
    path = os.path.join(scratch, "daily-visitors")
    visitors.store_daily_visitors(actions, path)
    days = sorted({r["date"] for r in ROWS})
    ranges = [(a, b) for a in days for b in days] + [(dt.date(2020, 1, 1), dt.date(2020, 1, 2))] * 2
    frame = spark.createDataFrame(ranges, "start_date date, end_date date")

    def check(rows):
        for r in visitors.visitors_in_ranges(visitors.read_daily_visitors(spark, path), frame).collect():
            exact = {x["user_id"] for x in rows if r.start_date <= x["date"] <= r.end_date} - {None}
            assert abs(r.visitors - len(exact)) <= max(1, 0.03 * len(exact))

    check(ROWS)
    new = [dict(ROWS[0], date=days[1], user_id=n) for n in range(5000)]
    visitors.store_daily_visitors(spark.createDataFrame([tuple(r[c] for c in schemas.ACTION_COLUMNS) for r in new], schemas.ACTIONS), path)
    check([r for r in ROWS if r["date"] != days[1]] + new)


def test_frequent_page_paths(actions):
    sessions = [[r["page_id"] for r in rows] for rows in _sessions().values()]
    expected, level = {}, [(p,) for p in range(4)]
    while level:
        counts = {path: sum(_follows(pages, path) == len(path) for pages in sessions) for path in level}
        kept = [path for path, n in counts.items() if n >= 0.1 * len(sessions)]
        expected |= {",".join(map(str, path)): counts[path] for path in kept if len(path) > 1}
        level = [(*path, p) for path in kept for p in range(4)]
    rows = paths.frequent_page_paths(actions, 0.1).collect()
    assert {r.page_flow: r.session_count for r in rows} == expected
    assert all(r.share == r.session_count / len(sessions) for r in rows)


def test_frequent_page_paths_hold_few_sessions_at_once(actions, monkeypatch):
    expected = sorted(paths.frequent_page_paths(actions, 0.1).collect())
    monkeypatch.setattr(paths, "_SESSIONS", 5)
    monkeypatch.setattr(paths, "_CELLS", 40)
    assert sorted(paths.frequent_page_paths(actions, 0.1).collect()) == expected
