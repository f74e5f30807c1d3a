"""The named reports over a directory of shop tables.

Each function takes ``(spark, data_dir)`` where ``data_dir`` holds
``visit_actions``, ``user_info``, ``tasks`` and ``split_rate_reports`` as
Parquet, runs one report with the standard parameters below, and returns
its DataFrame.  Jobs that store tables write under :mod:`outputs` and return
what they stored.  The operators themselves take any parameters; these
defaults only fix what the standard reports show.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from clickscope import schemas
from clickscope.functions.timekeys import time_keys
from clickscope.operators import categories as cat
from clickscope.operators import distributions as dist
from clickscope.operators import pageflow as pf
from clickscope.operators import sampling as smp
from clickscope.operators import sessions as ses
from clickscope.operators import skew
from clickscope.plans import daily, outputs
from clickscope.plans.context import TaskInputs
from clickscope.plans.ingest import run_ingest_action_log
from clickscope.plans.page_job import (
    page_reports_all_tasks,
    page_reports_for_task,
    run_page_conversion_all_tasks,
    run_page_conversion_job,
)
from clickscope.plans.session_job import (
    SessionReports,
    run_session_aggr_stat_all_tasks,
    run_session_analysis_job,
)
from clickscope.sinks import writers
from clickscope.sources import actions as act
from clickscope.sources import tasks as tsk
from clickscope.sources.tables import ShopTables
from clickscope.sources import users as usr

# Standard parameters of the named reports.  Where the stored task of that id
# can't be run, the next one by id that can takes its place.
SESSION_TASK = 38  # a session task with age, profession and sex filters
PAGE_TASK = 48  # a page task whose flow repeats a hop
WHOLE_LOG = (dt.date.min, None)  # date range covering the whole log
SAMPLE_TOTAL = smp.DEFAULT_TOTAL
SAMPLE_SEED = smp.DEFAULT_SEED
TOP_CATEGORIES = 10
TOP_SESSIONS = 10
FILTER_AGES = (25, 54)
FILTER_PROFESSIONALS = ("engineer", "nurse")
FILTER_SEX = "male"
FILTER_KEYWORDS = ("tea", "teapot")
TIME_KEY_INSTANT = dt.datetime(2026, 3, 15, 12, 0, 0)
SALTS = 10


def _tables(spark: SparkSession, data_dir: str) -> ShopTables:
    return ShopTables(spark, data_dir)


def session_task(tables: ShopTables) -> int:
    """The stored task that the session reports show."""
    return tsk.runnable_task(tables.tasks(), SESSION_TASK)


def page_task(tables: ShopTables) -> int:
    """The stored task that the page reports show."""
    return tsk.runnable_task(tables.tasks(), PAGE_TASK, with_flow=True)


def _session(spark, data_dir) -> SessionReports:
    t = _tables(spark, data_dir)
    return SessionReports(TaskInputs(t, session_task(t)), SAMPLE_TOTAL, SAMPLE_SEED, TOP_CATEGORIES, TOP_SESSIONS)


def _session_from_stored_actions(spark, data_dir, report: str) -> SessionReports:
    """Reports of the standard session task whose cohort and its actions are stored first, as several parts of the
    detail reports start from them; the log is then read once for each of the two."""
    job = _session(spark, data_dir)
    for part in ("cohort", "details"):
        frame, path = getattr(job.inputs, part), outputs.table_dir(spark, data_dir, f"{report}_{part}")
        frame.write.mode("overwrite").parquet(path)
        setattr(job.inputs, part, spark.read.schema(frame.schema).parquet(path))
    return job


def _whole_log_sessions(spark, data_dir) -> tuple[DataFrame, DataFrame]:
    t = _tables(spark, data_dir)
    actions = act.scan_actions_by_date(t.typed_actions(), *WHOLE_LOG)
    return ses.session_rollup(actions), usr.scan_user_info(t.users())


# --- jobs -------------------------------------------------------------------


def session_analysis_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the five session reports of the standard session task; returns
    its distribution row."""
    t = _tables(spark, data_dir)
    return run_session_analysis_job(
        t,
        session_task(t),
        outputs.report_dir(spark, data_dir),
        total=SAMPLE_TOTAL,
        seed=SAMPLE_SEED,
        k=TOP_CATEGORIES,
        n=TOP_SESSIONS,
    )


def page_conversion_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the packed conversion text of the standard page task."""
    t = _tables(spark, data_dir)
    return run_page_conversion_job(t, page_task(t), outputs.report_dir(spark, data_dir))


def session_aggr_stat_all_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the distribution row of every runnable task."""
    return run_session_aggr_stat_all_tasks(_tables(spark, data_dir), outputs.report_dir(spark, data_dir))


def page_conversion_all_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the packed conversion text of every task with a flow."""
    return run_page_conversion_all_tasks(_tables(spark, data_dir), outputs.report_dir(spark, data_dir))


def ingest_action_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the typed action table (partitioned by date) and its quarantine;
    returns the stored typed table."""
    t = _tables(spark, data_dir)
    return run_ingest_action_log(
        spark,
        t.raw_actions(),
        outputs.table_dir(spark, data_dir, "actions"),
        outputs.table_dir(spark, data_dir, "action_quarantine"),
    )


# --- sources ----------------------------------------------------------------


def resolve_task(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded parameters of the standard session task."""
    t = _tables(spark, data_dir)
    return tsk.resolve_task(t.tasks(), session_task(t))[1]


def task_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded parameters of every task, with ``valid``."""
    return tsk.decode_task_params(_tables(spark, data_dir).tasks())


def task_param_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Problems of every task's parameters."""
    return tsk.task_param_validation(_tables(spark, data_dir).tasks())


def action_log_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected raw action rows with their reason."""
    return act.action_log_quarantine(_tables(spark, data_dir).raw_actions())


def scan_user_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """The user table with typed columns."""
    return usr.scan_user_info(_tables(spark, data_dir).users())


def scan_actions_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid actions in the standard session task's date range."""
    return _session(spark, data_dir).inputs.actions


def action_time_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid action with day, hour and minute keys and its offset from
    the standard instant."""
    actions = _tables(spark, data_dir).typed_actions()
    keys = time_keys("action_time", TIME_KEY_INSTANT)
    return actions.selectExpr(*schemas.ACTION_COLUMNS, *[f"{sql} AS {name}" for name, sql in keys.items()])


# --- sessions and cohort ----------------------------------------------------


def session_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary of every session of the whole log."""
    return _whole_log_sessions(spark, data_dir)[0]


def session_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Session summaries of the whole log with demographics."""
    sessions, users = _whole_log_sessions(spark, data_dir)
    return ses.session_profiles(sessions, users)


def _profiles(spark, data_dir) -> DataFrame:
    return session_profiles(spark, data_dir)


def filter_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profiled sessions whose user is aged within the standard range."""
    return ses.filter_range(_profiles(spark, data_dir), *FILTER_AGES)


def filter_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profiled sessions whose user has one of the standard professions."""
    return ses.filter_in(_profiles(spark, data_dir), "professional", FILTER_PROFESSIONALS)


def filter_equal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profiled sessions whose user's sex is exactly the standard value."""
    return ses.filter_equal(_profiles(spark, data_dir), FILTER_SEX)


def filter_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profiled sessions that searched one of the standard keywords."""
    return ses.filter_overlap(_profiles(spark, data_dir), "search_keywords", FILTER_KEYWORDS)


def filter_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The standard session task's cohort."""
    return _session(spark, data_dir).inputs.cohort


def cohort_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actions of the standard session task's cohort."""
    return _session(spark, data_dir).inputs.details


def unmatched_session_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users of the whole log's sessions that are NULL or missing from the
    user table, with their session and action counts."""
    sessions, users = _whole_log_sessions(spark, data_dir)
    return ses.unmatched_session_users(sessions, users)


# --- distributions ----------------------------------------------------------


def visit_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return dist.visit_length_histogram(_session(spark, data_dir).inputs.cohort)


def step_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return dist.step_length_histogram(_session(spark, data_dir).inputs.cohort)


def session_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution row of the standard session task, computed only."""
    return _session(spark, data_dir).aggr_stat


def session_aggr_stat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution row of the standard session task, also stored."""
    job = _session(spark, data_dir)
    writers.replace_task_rows(job.aggr_stat, outputs.report_dir(spark, data_dir), "session_aggr_stat", job.inputs.task_id)
    return writers.read_report(spark, outputs.report_dir(spark, data_dir), "session_aggr_stat", [job.inputs.task_id])


def daily_session_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily.daily_session_distribution(_tables(spark, data_dir))


# --- sampling ---------------------------------------------------------------


def hourly_session_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _session(spark, data_dir).hourly_counts


def hourly_sample_quotas(spark: SparkSession, data_dir: str) -> DataFrame:
    return _session(spark, data_dir).quotas


def stratified_session_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    return _session(spark, data_dir).sample


def session_random_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample report rows of the standard session task, also stored."""
    job = _session(spark, data_dir)
    rows = job.random_extract_rows
    writers.replace_task_rows(rows, outputs.report_dir(spark, data_dir), "session_random_extract", job.inputs.task_id)
    return writers.read_report(spark, outputs.report_dir(spark, data_dir), "session_random_extract", [job.inputs.task_id])


def sampled_session_details(spark: SparkSession, data_dir: str) -> DataFrame:
    return _session(spark, data_dir).sampled_details


# --- categories -------------------------------------------------------------


def category_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return _session(spark, data_dir).events


def distinct_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.distinct_categories(_session(spark, data_dir).events)


def category_click_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.category_click_counts(_session(spark, data_dir).inputs.details)


def category_order_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.category_order_counts(_session(spark, data_dir).inputs.details)


def category_pay_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.category_pay_counts(_session(spark, data_dir).inputs.details)


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _session(spark, data_dir).counts


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top categories of the standard session task, also stored."""
    job = _session(spark, data_dir)
    rdir = outputs.report_dir(spark, data_dir)
    writers.replace_task_rows(job.report_frames()["top10_category"], rdir, "top10_category", job.inputs.task_id)
    return cat.rank_stored_top_categories(writers.read_report(spark, rdir, "top10_category", [job.inputs.task_id]))


def top_categories_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily.top_categories_per_day(_tables(spark, data_dir), TOP_CATEGORIES)


def session_category_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    return _session(spark, data_dir).session_clicks


def top_category_session_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    return _session(spark, data_dir).top_clicks


def top_sessions_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top sessions per top category of the standard task, also stored."""
    job = _session(spark, data_dir)
    rdir = outputs.report_dir(spark, data_dir)
    writers.replace_task_rows(job.report_frames()["top10_session"], rdir, "top10_session", job.inputs.task_id)
    return cat.rank_stored_top_sessions(writers.read_report(spark, rdir, "top10_session", [job.inputs.task_id]))


def top_session_details(spark: SparkSession, data_dir: str) -> DataFrame:
    return _session_from_stored_actions(spark, data_dir, "top_session").top_details


def session_detail_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detail rows of the sampled and the top sessions, also stored."""
    job = _session_from_stored_actions(spark, data_dir, "detail_report")
    rows = job.detail_rows
    writers.replace_task_rows(rows, outputs.report_dir(spark, data_dir), "session_detail", job.inputs.task_id)
    return writers.read_report(spark, outputs.report_dir(spark, data_dir), "session_detail", [job.inputs.task_id])


# --- page flow --------------------------------------------------------------


def _page(spark, data_dir):
    t = _tables(spark, data_dir)
    return page_reports_for_task(t, page_task(t))


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    return _page(spark, data_dir).transitions.select("session_id", "from_page", "to_page")


def match_page_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _page(spark, data_dir).matched
    return m.select("session_id", "from_page", "to_page")


def page_split_pv(spark: SparkSession, data_dir: str) -> DataFrame:
    return _page(spark, data_dir).split_pv.select("from_page", "to_page", "pv")


def start_page_pv(spark: SparkSession, data_dir: str) -> DataFrame:
    return _page(spark, data_dir).start_pv.select("start_page", "pv")


def page_conversion_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return _page(spark, data_dir).rates


def page_split_convert_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Packed conversion text of the standard page task, also stored."""
    return page_conversion_job(spark, data_dir)


def unpack_conversion_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.unpack_conversion_reports(_tables(spark, data_dir).split_rate_reports())


def conversion_report_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored packed rates that disagree with rates recomputed from the log."""
    from clickscope.plans.checks import conversion_report_check as check

    t = _tables(spark, data_dir)
    return check(t.split_rate_reports(), page_reports_all_tasks(t).rates)


# --- skew handling ----------------------------------------------------------


def profiles_broadcast_join(spark: SparkSession, data_dir: str) -> DataFrame:
    sessions, users = _whole_log_sessions(spark, data_dir)
    return skew.profiles_broadcast_join(sessions, users)


def skew_split_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profiles of the whole log with the hottest users (found by
    :func:`hot_keys`) joined apart."""
    sessions, users = _whole_log_sessions(spark, data_dir)
    hot = [r.user_id for r in skew.hot_keys(sessions, k=5).collect()]
    return skew.skew_split_join(sessions, users, hot)


def salted_join(spark: SparkSession, data_dir: str) -> DataFrame:
    sessions, users = _whole_log_sessions(spark, data_dir)
    return skew.salted_join(sessions, users, SALTS)


def salted_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return skew.salted_count(_session(spark, data_dir).inputs.details, SALTS)


def hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """The user owning most sessions of the whole log, from a 10% sample."""
    return skew.hot_keys(_whole_log_sessions(spark, data_dir)[0], k=1, fraction=0.1, seed=SAMPLE_SEED)
