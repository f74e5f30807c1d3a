"""Named reports on how users move, return, search and buy.

Each function takes ``(spark, data_dir)`` like those of :mod:`named` and covers
the whole log unless it belongs to a task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from clickscope.functions.sqltext import literal
from clickscope.operators import affinity, behaviour, forecast, funnel, paths, visitors
from clickscope.operators.sessions import session_rollup
from clickscope.plans import outputs
from clickscope.plans.ingest import run_ingest_action_log
from clickscope.plans.named import page_task
from clickscope.plans.page_job import page_reports_for_task
from clickscope.plans.queue import run_pending_tasks
from clickscope.sources.tables import ShopTables
from clickscope.sources.tasks import resolve_task
from clickscope.sources.users import scan_user_info

#: Day from which recommendations and forecasts are to be used; what came before it is learned from.
FORECAST_FROM = dt.date(2026, 3, 25)


def _actions(spark: SparkSession, data_dir: str) -> DataFrame:
    return ShopTables(spark, data_dir).typed_actions()


def pending_tasks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every new task of the queue; returns how each ended.

    The log is typed and stored by date once, so that each task reads its own days only.
    """
    typed = outputs.table_dir(spark, data_dir, "queue_actions")
    run_ingest_action_log(spark, ShopTables(spark, data_dir).raw_actions(), typed, outputs.table_dir(spark, data_dir, "queue_quarantine"))
    return run_pending_tasks(ShopTables(spark, data_dir, typed), outputs.report_dir(spark, data_dir))


def session_funnel_report(tables: ShopTables, task_id: int) -> DataFrame:
    """Sessions that reach each step of a task's flow, next to its hop-by-hop rates."""
    pages = page_reports_for_task(tables, task_id)
    flow = resolve_task(tables.tasks(), task_id)[0].target_page_flow
    steps = funnel.session_funnel(funnel.steps_reached(pages.actions, flow), flow)
    hops = pages.rates.selectExpr("step + 1 AS step", "rate AS hop_rate")
    return steps.join(hops, "step", "left").selectExpr(
        f"{literal(task_id, 'BIGINT')} AS task_id", "step", "page_id", "session_count", "funnel_rate", "hop_rate"
    )


def session_funnel_pv(spark: SparkSession, data_dir: str) -> DataFrame:
    """:func:`session_funnel_report` of the standard page task."""
    tables = ShopTables(spark, data_dir)
    return session_funnel_report(tables, page_task(tables))


def related_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categories clicked in the same sessions, for "also viewed" suggestions."""
    return affinity.related_categories(session_rollup(_actions(spark, data_dir)))


def category_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categories to recommend to each user, learned from all clicks before the standard day."""
    return affinity.recommend_categories(_actions(spark, data_dir).where(f"date < {literal(FORECAST_FROM, 'DATE')}"))


def payment_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each user is to pay in the week from the standard day on."""
    return forecast.forecast_payments(_actions(spark, data_dir), FORECAST_FROM)


def user_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return visits of the users first seen on each day."""
    return behaviour.user_retention(_actions(spark, data_dir))


def search_keyword_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """What sessions did after searching each keyword."""
    return behaviour.search_keyword_conversion(_actions(spark, data_dir))


def unpaid_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered items never paid for, per user and category."""
    return behaviour.unpaid_orders(_actions(spark, data_dir))


def audience_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traffic and payments of all audiences at once."""
    return behaviour.audience_breakdown(_actions(spark, data_dir), scan_user_info(ShopTables(spark, data_dir).users()))


def visitors_any_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visitors of the 1, 7 and 28 days up to each day of the log, from the sketches stored per day."""
    path = outputs.table_dir(spark, data_dir, "daily_visitors")
    visitors.store_daily_visitors(_actions(spark, data_dir), path)
    summaries = visitors.read_daily_visitors(spark, path)
    return visitors.visitors_in_ranges(summaries, visitors.ranges_ending_each_day(summaries))


def frequent_page_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page paths that at least a twentieth of all sessions follow."""
    return paths.frequent_page_paths(_actions(spark, data_dir))
