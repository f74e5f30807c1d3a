"""Row formats of the stored report tables.

Reports are stored as text where the report tables hold text: times as
``yyyy-MM-dd HH:mm:ss`` with a two-digit hour, lists joined by commas with an
empty list stored as NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from clickscope.functions.timekeys import time_text

# Report tables and their columns, in stored order.
REPORT_TABLES = {
    "session_aggr_stat": None,  # the columns of session_aggr_stat itself
    "session_random_extract": ("task_id", "session_id", "start_time", "search_keywords", "click_category_ids"),
    "session_detail": (
        "task_id",
        "user_id",
        "session_id",
        "page_id",
        "action_time",
        "search_keyword",
        "click_category_id",
        "click_product_id",
        "order_category_ids",
        "order_product_ids",
        "pay_category_ids",
        "pay_product_ids",
    ),
    "top10_category": ("task_id", "category_id", "click_count", "order_count", "pay_count"),
    "top10_session": ("task_id", "category_id", "session_id", "click_count"),
    "page_split_convert_rate": ("task_id", "convert_rate"),
}



def joined_list_sql(values: str) -> str:
    """SQL of a comma-joined list, NULL when the list is NULL or empty."""
    return f"nullif(array_join(CAST({values} AS ARRAY<STRING>), ','), '')"


def session_random_extract_rows(sample: DataFrame, task_id: str) -> DataFrame:
    """Sample rows as stored text; ``task_id`` is SQL of the task id."""
    return sample.selectExpr(
        f"{task_id} AS task_id",
        "session_id",
        f"{time_text('start_time')} AS start_time",
        f"{joined_list_sql('search_keywords')} AS search_keywords",
        f"{joined_list_sql('click_category_ids')} AS click_category_ids",
    )


def session_detail_rows(details: DataFrame, task_id: str) -> DataFrame:
    """Action rows as stored text; ``task_id`` is SQL of the task id."""
    return details.selectExpr(
        f"{task_id} AS task_id",
        "user_id",
        "session_id",
        "page_id",
        f"{time_text('action_time')} AS action_time",
        "search_keyword",
        "click_category_id",
        "click_product_id",
        *[
            f"{joined_list_sql(c)} AS {c}"
            for c in ("order_category_ids", "order_product_ids", "pay_category_ids", "pay_product_ids")
        ],
    )


def top10_category_rows(top: DataFrame) -> DataFrame:
    return top.select(*REPORT_TABLES["top10_category"])


def top10_session_rows(top_sessions: DataFrame) -> DataFrame:
    return top_sessions.select(*REPORT_TABLES["top10_session"])
