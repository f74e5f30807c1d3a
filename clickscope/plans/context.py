"""The shared front half of every task report: parameters, actions in the
task's range, session summaries, profiles, cohort and cohort actions.

Everything here is lazy; only the task's own row is collected (to turn its
parameters into literals that Catalyst can fold and push down).
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame

from clickscope.operators.sessions import (
    cohort_details,
    filter_sessions,
    session_profiles,
    session_rollup,
)
from clickscope.sources.actions import scan_actions_by_date
from clickscope.sources.tables import ShopTables
from clickscope.sources.tasks import TaskParams, resolve_task
from clickscope.sources.users import scan_user_info


class TaskInputs:
    """Lazily built frames of one task over one set of shop tables."""

    def __init__(self, tables: ShopTables, task_id: int):
        self.tables = tables
        self.task_id = task_id
        self.params: TaskParams
        self.params, self.params_frame = resolve_task(tables.tasks(), task_id)

    def require_start_date(self) -> None:
        if self.params.start_date is None:
            raise ValueError(f"task {self.task_id} has no start date")

    @property
    def task_id_sql(self) -> str:
        return f"CAST({int(self.task_id)} AS BIGINT)"

    @cached_property
    def typed_actions(self) -> DataFrame:
        return self.tables.typed_actions()

    @cached_property
    def actions(self) -> DataFrame:
        """Valid actions in the task's inclusive date range."""
        self.require_start_date()
        return scan_actions_by_date(self.typed_actions, self.params.start_date, self.params.end_date)

    @cached_property
    def sessions(self) -> DataFrame:
        return session_rollup(self.actions)

    @cached_property
    def users(self) -> DataFrame:
        return scan_user_info(self.tables.users())

    @cached_property
    def profiles(self) -> DataFrame:
        return session_profiles(self.sessions, self.users)

    @cached_property
    def cohort(self) -> DataFrame:
        return filter_sessions(self.profiles, self.params.sql_params())

    @cached_property
    def details(self) -> DataFrame:
        return cohort_details(self.actions, self.cohort)
