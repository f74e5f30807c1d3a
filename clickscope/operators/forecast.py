"""How likely each user is to pay soon, learned from what users did before.

Time is cut into periods of equal length, counted back from the day of the
forecast.  Each earlier period is an example: what a user had done until then,
and whether they paid in it.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickscope.functions.sqltext import literal
from clickscope.operators.behaviour import HAS_PAYMENT

#: What a user did in all earlier periods (``_before``) and in the last one (``_last``).
_HABITS = {
    "n_actions": "log1p(aggregate(_before, 0L, (n, x) -> n + x.n))",
    "n_recent": "log1p(coalesce(_last.n, 0L))",
    "n_paid": "log1p(size(filter(_before, x -> x.paid)))",
    "paid_last": "CAST(coalesce(_last.paid, FALSE) AS INT)",
}


def user_periods(actions: DataFrame, day: dt.date, days: int) -> DataFrame:
    """(user_id, periods): per user, an entry for each period before ``day`` with any action; the last is period -1."""
    before = actions.where(f"user_id IS NOT NULL AND date < {literal(day, 'DATE')}")
    period = f"CAST(floor(datediff(date, {literal(day, 'DATE')}) / {int(days)}) AS INT) AS period"
    summed = before.selectExpr("*", period).groupBy("user_id", "period").agg(
        F.expr("count(1) AS n"),
        F.expr(f"bool_or({HAS_PAYMENT}) AS paid"),
        F.expr("collect_set(click_category_id) AS clicked"),
    )
    return summed.groupBy("user_id").agg(F.expr("collect_list(struct(period, n, paid, clicked)) AS periods"))


def described(users: DataFrame, first: int, last: int) -> DataFrame:
    """Each user with earlier actions at the start of each period from ``first`` to ``last``.

    Next to the habits, ``n`` counts the earlier actions, ``clicked`` has the
    categories of the period before, and ``label`` is 1 if the user then pays.
    """
    rows = users.selectExpr("*", f"explode(sequence({int(first)}, {int(last)})) AS period").selectExpr(
        "user_id",
        "period",
        "filter(periods, x -> x.period < period) AS _before",
        "get(filter(periods, x -> x.period = period - 1), 0) AS _last",
        "CAST(exists(periods, x -> x.period = period AND x.paid) AS DOUBLE) AS label",
    ).where("size(_before) > 0")
    habits = [f"CAST({sql} AS DOUBLE) AS {name}" for name, sql in _HABITS.items()]
    return rows.selectExpr("user_id", "period", "aggregate(_before, 0L, (n, x) -> n + x.n) AS n", "label", "_last.clicked AS clicked", *habits)


def telling_categories(examples: DataFrame, share: float, most: int) -> DataFrame:
    """(category_id, lift) of the ``most`` categories after whose clicks users pay more often than the ``share`` of all.

    ``lift`` is what is left of the difference after taking off four standard
    errors, so that a category few users clicked doesn't stand out by chance.
    """
    rates = examples.selectExpr("explode(clicked) AS category_id", "label").groupBy("category_id").agg(
        F.expr(f"avg(label) - {share!r}D - 4 * sqrt({share * (1 - share)!r}D / count(1)) AS lift")
    )
    return rates.where("lift > 0").orderBy(F.desc("lift"), "category_id").limit(most)


def with_features(rows: DataFrame, telling: DataFrame) -> DataFrame:
    """``rows`` of :func:`described` with their ``features``: the habits, the largest lift of a clicked category,
    and the period, as earlier actions add up over time."""
    clicks = rows.selectExpr("user_id", "period", "explode(clicked) AS category_id").join(F.broadcast(telling), "category_id")
    lifts = clicks.groupBy("user_id", "period").agg(F.expr("max(lift) AS lift"))
    rows = rows.join(lifts, ["user_id", "period"], "left").fillna(0.0, ["lift"])
    return VectorAssembler(inputCols=[*_HABITS, "lift", "period"], outputCol="features").transform(rows).select("user_id", "label", "features")


def forecast_payments(actions: DataFrame, day: dt.date, days: int = 7, learn_periods: int = 8, most_categories: int = 10_000) -> DataFrame:
    """(user_id, score) for each user with an action before ``day``.

    ``score`` is the chance that the user pays within ``days`` days from ``day``
    on.  It is learned from the last ``learn_periods`` periods of that length, by
    a logistic regression on how active users were, how often they paid, and
    whether they had just clicked a category that payments follow; the model
    keeps at most ``most_categories`` of these.  While there is nothing to learn
    from, as nobody or everybody paid, more active users score higher.  Actions
    from ``day`` on are never read.
    """
    users = user_periods(actions, day, days)
    now = described(users, 0, 0)
    examples = described(users, -learn_periods, -1).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        share = examples.agg(F.avg("label")).first()[0] or 0.0
        if not 0 < share < 1:
            return now.selectExpr("user_id", "n / (n + 1D) AS score")
        telling = telling_categories(examples, share, most_categories)
        telling = actions.sparkSession.createDataFrame(telling.collect(), telling.schema)
        model = LogisticRegression(regParam=1e-4, maxIter=50).fit(with_features(examples, telling))
    finally:
        examples.unpersist()
    return model.transform(with_features(now, telling)).select("user_id", vector_to_array("probability")[1].alias("score"))
