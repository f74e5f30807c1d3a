"""The session job: distribution, sample, rankings and detail reports of one
task, and the distribution report of every task in one pass."""

from __future__ import annotations

from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickscope import schemas
from clickscope.operators import categories as cat
from clickscope.operators import distributions as dist
from clickscope.operators import sampling as smp
from clickscope.operators.sessions import (
    SPAN_COLUMNS,
    cohort_condition,
    merge_session_partials,
    session_day_partials,
    session_profiles,
    span_condition,
)
from clickscope.plans.context import TaskInputs
from clickscope.sinks import reports, writers
from clickscope.sources.tables import ShopTables
from clickscope.sources.tasks import decode_task_params
from clickscope.sources.users import scan_user_info


class SessionReports:
    """Every report of the session job for one task, built lazily."""

    def __init__(
        self,
        inputs: TaskInputs,
        total: int = smp.DEFAULT_TOTAL,
        seed: int = smp.DEFAULT_SEED,
        k: int = 10,
        n: int = 10,
    ):
        self.inputs = inputs
        self.total, self.seed, self.k, self.n = total, seed, k, n

    @property
    def task_id(self) -> str:
        return self.inputs.task_id_sql

    @cached_property
    def aggr_stat(self) -> DataFrame:
        return dist.session_aggr_stat(self.inputs.cohort, key_values={"task_id": self.task_id})

    @cached_property
    def hourly_counts(self) -> DataFrame:
        return smp.hourly_session_counts(self.inputs.cohort)

    @cached_property
    def quotas(self) -> DataFrame:
        return smp.hourly_sample_quotas(self.hourly_counts, self.total)

    @cached_property
    def sample(self) -> DataFrame:
        return smp.stratified_session_sample(self.inputs.cohort, self.quotas, self.seed)

    @cached_property
    def sampled_details(self) -> DataFrame:
        return smp.sampled_session_details(self.inputs.details, self.sample)

    @cached_property
    def events(self) -> DataFrame:
        return cat.category_events(self.inputs.details)

    @cached_property
    def counts(self) -> DataFrame:
        return cat.category_counts(self.events)

    @cached_property
    def top_categories(self) -> DataFrame:
        top = cat.top_categories(self.counts, self.k)
        return top.selectExpr(f"{self.task_id} AS task_id", *top.columns)

    @cached_property
    def session_clicks(self) -> DataFrame:
        return cat.session_category_clicks(self.inputs.details)

    @cached_property
    def top_clicks(self) -> DataFrame:
        return cat.top_category_session_clicks(self.session_clicks, self.top_categories)

    @cached_property
    def top_sessions(self) -> DataFrame:
        top = cat.top_sessions_per_category(self.top_clicks, self.n)
        return top.selectExpr(f"{self.task_id} AS task_id", *top.columns)

    @cached_property
    def top_details(self) -> DataFrame:
        return cat.top_session_details(self.inputs.details, self.top_sessions)

    @cached_property
    def random_extract_rows(self) -> DataFrame:
        return reports.session_random_extract_rows(self.sample, self.task_id)

    @cached_property
    def detail_rows(self) -> DataFrame:
        rows = reports.session_detail_rows(self.sampled_details, self.task_id)
        return rows.unionByName(reports.session_detail_rows(self.top_details, self.task_id))

    def report_frames(self) -> dict[str, DataFrame]:
        """The stored tables of the job, in report order."""
        return {
            "session_aggr_stat": self.aggr_stat,
            "session_random_extract": self.random_extract_rows,
            "session_detail": self.detail_rows,
            "top10_category": reports.top10_category_rows(self.top_categories),
            "top10_session": reports.top10_session_rows(self.top_sessions),
        }


def run_session_analysis_job(
    tables: ShopTables, task_id: int, report_dir: str, **options
) -> DataFrame:
    """Compute and store the five session reports of ``task_id``.

    Returns the task's stored ``session_aggr_stat`` row.  The cohort and its
    actions feed every report, so they are persisted for the run and
    released after it; a lost executor only recomputes its own blocks.
    An unknown task, unusable parameters or no start date raise before
    anything is written.
    """
    inputs = TaskInputs(tables, task_id)
    inputs.require_start_date()
    job = SessionReports(inputs, **options)
    cohort = inputs.cohort.persist(StorageLevel.MEMORY_AND_DISK)
    details = inputs.details.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        writers.replace_task_reports(job.report_frames(), report_dir, task_id)
    finally:
        details.unpersist()
        cohort.unpersist()
    return writers.read_report(tables.spark, report_dir, "session_aggr_stat", [task_id])


# --- every task in one pass -------------------------------------------------


def range_key(start: str = "start_date", end: str = "end_date") -> str:
    """SQL of an exact text key of an inclusive date range (open end as
    empty)."""
    return f"concat_ws('/', CAST({start} AS STRING), coalesce(CAST({end} AS STRING), ''))"


def actions_per_range(actions: DataFrame, params: DataFrame) -> DataFrame:
    """Each action once per distinct task date range
    that holds its ``date``, tagged with ``range_id``.

    The distinct ranges are a few rows (one per distinct task range), a
    broadcast side; the range condition is evaluated map-side, with no
    shuffle of the log.
    """
    ranges = params.selectExpr(f"{range_key()} AS range_id", "start_date AS _lo", "end_date AS _hi").distinct()
    cond = F.expr("date >= _lo AND (_hi IS NULL OR date <= _hi)")
    return actions.join(F.broadcast(ranges), cond, "inner").drop("_lo", "_hi")


def task_cohorts(tables: ShopTables, params: DataFrame) -> DataFrame:
    """The cohort of every task in ``params`` (decoded, valid, with a start
    date), keyed by ``task_id``, computed with one scan of the log.

    The log is first reduced to one partial summary per (session, date), and
    these to one summary for each set of a session's days that some task's range
    holds, which for nearly all sessions is a single one.  Summaries are profiled
    once and then matched to the tasks, whose ranges and filters are evaluated as
    expressions over the task's parameter columns.
    """
    partials = session_day_partials(tables.typed_actions())
    sessions = merge_session_partials(partials, params.select("start_date", "end_date"))
    profiles = session_profiles(sessions, scan_user_info(tables.users()), keys=SPAN_COLUMNS)
    tasks = params.selectExpr(*[f"{c} AS p_{c}" for c in schemas.TASK_PARAM_COLUMNS])
    cond = f"{span_condition('p_start_date', 'p_end_date')} AND {cohort_condition({c: f'p_{c}' for c in schemas.TASK_PARAM_COLUMNS})}"
    return profiles.join(F.broadcast(tasks), F.expr(cond), "inner").selectExpr("p_task_id AS task_id", *schemas.PROFILE_COLUMNS)


def session_task_params(tables: ShopTables) -> DataFrame:
    """Decoded parameters of the tasks the reports can run: valid and with a
    start date.

    The tasks are read once, here: they are a row each, used by several
    branches of a report plan, and a local copy keeps the optimizer from
    copying the JSON decoding into every filter that reads a parameter.
    """
    decoded = decode_task_params(tables.tasks())
    decoded = tables.spark.createDataFrame(decoded.collect(), decoded.schema)
    return decoded.where("valid AND start_date IS NOT NULL").drop("valid")


def session_aggr_stat_all_tasks(tables: ShopTables) -> DataFrame:
    """``session_aggr_stat`` of every task with valid parameters and a start
    date, in one pass (tasks with no cohort get count 0 and NULL shares)."""
    params = session_task_params(tables)
    stats = dist.session_aggr_stat(task_cohorts(tables, params), keys=("task_id",))
    return params.select("task_id").join(stats, "task_id", "left").selectExpr(
        "task_id", "CAST(coalesce(session_count, 0) AS BIGINT) AS session_count", *schemas.AGGR_STAT_RATIO_COLUMNS
    )


def run_session_aggr_stat_all_tasks(tables: ShopTables, report_dir: str) -> DataFrame:
    """Store every task's ``session_aggr_stat`` row, replacing earlier rows of
    the same tasks, and return the stored rows of those tasks."""
    rows = session_aggr_stat_all_tasks(tables).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        ids = [r.task_id for r in rows.select("task_id").collect()]
        writers.replace_task_rows(rows, report_dir, "session_aggr_stat")
    finally:
        rows.unpersist()
    return writers.read_report(tables.spark, report_dir, "session_aggr_stat", ids)
