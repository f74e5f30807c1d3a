"""The payment forecast, on made-up users whose payments follow a rule and on the sample log."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from clickscope.operators.forecast import forecast_payments
from clickscope.sources.tables import ShopTables

DAY = dt.date(2026, 3, 25)
COLUMNS = "user_id long, date date, click_category_id long, pay_category_ids array<long>"


def accuracy(scored, payers: set[int]) -> float:
    """Share of pairs of a payer and another user in which the payer scores higher; ties count half."""
    scores = scored.toPandas()
    ranks, pays = scores["score"].rank(), scores["user_id"].isin(payers)
    n = int(pays.sum())
    return (ranks[pays].sum() - n * (n + 1) / 2) / (n * (len(scores) - n))


def test_finds_a_category_that_payments_follow(spark):
    """Those who click category 7 in one week are the ones who pay in the next."""
    draw, rows, due = random.Random(3), [], set()
    for week in (3, 2, 1):
        start = DAY - dt.timedelta(days=7 * week)
        chosen = set(draw.sample(range(2000), 1000))
        for user in range(2000):
            day = start + dt.timedelta(days=draw.randrange(7))
            rows += [(user, day, draw.randrange(100, 400), None) for _ in range(draw.randrange(1, 5))]
            if user in chosen:
                rows.append((user, day, 7, None))
            if user in due:
                rows.append((user, day, None, [draw.randrange(50)]))
        due = chosen
    assert accuracy(forecast_payments(spark.createDataFrame(rows, COLUMNS), DAY), due) >= 0.95


def test_ranks_users_of_the_sample_log(spark, data_root):
    """No more than a hundredth worse than ranking users by their earlier actions."""
    actions = ShopTables(spark, os.path.join(data_root, "sf0.1")).typed_actions().select("user_id", "date", "click_category_id", "pay_category_ids").where("user_id IS NOT NULL").cache()
    later = actions.where("date BETWEEN '2026-03-25' AND '2026-03-31' AND size(pay_category_ids) > 0")
    payers = {r.user_id for r in later.select("user_id").distinct().collect()}
    by_actions = actions.where("date < '2026-03-25'").groupBy("user_id").agg(F.count("*").alias("score"))
    found = forecast_payments(actions, DAY).cache()
    assert found.count() == by_actions.count() == found.select("user_id").distinct().count()
    assert found.where("score BETWEEN 0 AND 1").count() == found.count()
    assert accuracy(found, payers) >= accuracy(by_actions, payers) - 0.01
    actions.unpersist()


@pytest.mark.parametrize("paid", [None, [1]])
def test_more_active_users_come_first_while_nothing_can_be_learned(spark, paid):
    """Nobody paid before the day, or only in the first week; later rows and rows without a user don't count."""
    before, after = DAY - dt.timedelta(days=1), DAY
    rows = [(1, before, 5, paid), (2, before, None, None), (2, before, 5, None), (3, after, 5, [1]), (None, before, 5, [1])]
    found = {r.user_id: r.score for r in forecast_payments(spark.createDataFrame(rows, COLUMNS), DAY).collect()}
    assert found.keys() == {1, 2} and 0 < found[1] < found[2] < 1
    assert forecast_payments(spark.createDataFrame([], COLUMNS), DAY).count() == 0
