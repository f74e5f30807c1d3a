"""A small hand-worked shop: three known users, one unknown, five sessions.

The expected results in the tests were worked out by hand from these rows.
"""

from __future__ import annotations

import json
import os
import random

from clickscope import schemas
from clickscope.sources.tables import ShopTables

USERS = [
    (1, "user1", "name1", 20, "teacher", "cityA", "male"),
    (2, "user2", "name2", 50, "doctor", "cityB", "female"),
    (3, "user3", "name3", 51, "teacher", "cityB", "female"),
]


def _action(date, user, session, page, time, kw=None, click=None, order=None, pay=None):
    return (
        date,
        user,
        session,
        page,
        f"{date} {time}",
        kw,
        click,
        click * 10000 + 1 if click is not None else None,
        order,
        order,
        pay,
        pay,
    )


ACTIONS = [
    _action("2019-07-09", 1, "s1", 1, "9:59:58", kw="teapot"),
    _action("2019-07-09", 1, "s1", 2, "10:00:00", kw="tea"),
    _action("2019-07-09", 1, "s1", 3, "10:00:10", click=12),
    _action("2019-07-09", 1, "s1", 1, "10:00:20", click=1),
    _action("2019-07-09", 1, "s1", 2, "10:00:28", order="1,1,7"),
    _action("2019-07-09", 2, "s2", 1, "10:05:00", click=1),
    _action("2019-07-09", 2, "s2", 4, "10:05:01", click=1),
    _action("2019-07-09", 2, "s2", 2, "10:05:02", pay="8"),
    _action("2019-07-09", 2, "s2", 3, "10:05:03", click=12),
    _action("2019-07-09", 3, "s3", 1, "11:00:00", click=5),
    _action("2019-07-09", 9, "s4", 2, "11:30:00", click=5),
    _action("2019-07-09", 9, "s4", 3, "11:31:00", click=5),
    _action("2019-07-10", 1, "s5", 1, "08:00:00", click=12),
]

_DAY = {"startDate": ["2019-07-09"], "endDate": ["2019-07-09"]}

TASKS = {
    1: {**_DAY, "targetPageFlow": ["1,2,3"]},
    2: {**_DAY, "startAge": ["20"], "endAge": ["50"]},
    3: {**_DAY, "startAge": ["51"]},
    4: {**_DAY, "cities": ["cityA,cityB"]},
    5: {**_DAY, "cities": ["cityA", "cityB"]},
    6: {**_DAY, "professionals": ["teacher"], "sex": ["female"]},
    7: {**_DAY, "keywords": ["tea"]},
    8: {**_DAY, "categoryIds": ["1"]},
    9: {**_DAY, "categoryIds": ["7"]},
    10: {**_DAY, "categoryIds": ["0"]},
    11: {**_DAY, "targetPageFlow": ["1,3,1"]},
}


def tasks_frame(spark, tasks):
    """The task table of ``tasks``, parameters by task id; None stands for a text that was cut off."""
    rows = [
        (tid, f"task {tid}", "2019-07-01 00:00:00", None, None, "session", "NEW", '{"startDate": ["' if p is None else json.dumps(p))
        for tid, p in tasks.items()
    ]
    return spark.createDataFrame(rows, schemas.TASKS)


def write_shop(spark, folder: str, actions=ACTIONS, users=USERS, tasks=TASKS, reports=()) -> ShopTables:
    """Write the tables as Parquet under ``folder`` (actions shuffled) and
    return a reader over them."""
    rows = list(actions)
    random.Random(7).shuffle(rows)
    spark.createDataFrame(rows, schemas.RAW_ACTIONS).write.mode("overwrite").parquet(
        os.path.join(folder, "visit_actions.parquet")
    )
    spark.createDataFrame(list(users), schemas.USERS).write.mode("overwrite").parquet(
        os.path.join(folder, "user_info.parquet")
    )
    tasks_frame(spark, tasks).write.mode("overwrite").parquet(os.path.join(folder, "tasks.parquet"))
    spark.createDataFrame(list(reports), schemas.SPLIT_RATE_REPORTS).write.mode("overwrite").parquet(
        os.path.join(folder, "split_rate_reports.parquet")
    )
    return ShopTables(spark, folder)
