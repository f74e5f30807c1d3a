"""The named reports against DuckDB SQL stating the same results."""

from __future__ import annotations

import os

import pytest

from clickscope.plans import insight_sql, insights, named
from clickscope.plans import report_sql as sql
from tests.comparison import diff, duck_rows, spark_rows

CASES = {
    "session_aggr_stat": (named.session_aggr_stat, sql.SESSION_AGGR_STAT),
    "session_analysis_job": (named.session_analysis_job, sql.SESSION_AGGR_STAT),
    "page_conversion_job": (named.page_conversion_job, sql.PAGE_SPLIT_CONVERT_RATE),
    "resolve_task": (named.resolve_task, sql.RESOLVE_TASK),
    "ingest_action_log": (named.ingest_action_log, sql.VALID_ACTIONS),
    "action_log_quarantine": (named.action_log_quarantine, sql.ACTION_LOG_QUARANTINE),
    "scan_user_info": (named.scan_user_info, sql.SCAN_USER_INFO),
    "scan_actions_by_date": (named.scan_actions_by_date, sql.SCAN_ACTIONS_BY_DATE),
    "hourly_session_counts": (named.hourly_session_counts, sql.HOURLY_SESSION_COUNTS),
    "hourly_sample_quotas": (named.hourly_sample_quotas, sql.HOURLY_SAMPLE_QUOTAS),
    "stratified_session_sample": (named.stratified_session_sample, sql.STRATIFIED_SESSION_SAMPLE),
    "session_random_extract": (named.session_random_extract, sql.SESSION_RANDOM_EXTRACT),
    "sampled_session_details": (named.sampled_session_details, sql.SAMPLED_SESSION_DETAILS),
    "category_events": (named.category_events, sql.CATEGORY_EVENTS),
    "distinct_categories": (named.distinct_categories, sql.DISTINCT_CATEGORIES),
    "category_counts": (named.category_counts, sql.CATEGORY_COUNTS),
    "category_click_counts": (named.category_click_counts, sql.CATEGORY_CLICK_COUNTS),
    "category_order_counts": (named.category_order_counts, sql.CATEGORY_ORDER_COUNTS),
    "category_pay_counts": (named.category_pay_counts, sql.CATEGORY_PAY_COUNTS),
    "top_categories": (named.top_categories, sql.TOP_CATEGORIES),
    "session_rollup": (named.session_rollup, sql.SESSION_ROLLUP),
    "session_profiles": (named.session_profiles, sql.SESSION_PROFILES),
    "filter_range": (named.filter_range, sql.FILTER_RANGE),
    "filter_in": (named.filter_in, sql.FILTER_IN),
    "filter_equal": (named.filter_equal, sql.FILTER_EQUAL),
    "filter_overlap": (named.filter_overlap, sql.FILTER_OVERLAP),
    "filter_sessions": (named.filter_sessions, sql.FILTER_SESSIONS),
    "cohort_details": (named.cohort_details, sql.COHORT_DETAILS),
    "visit_length_histogram": (named.visit_length_histogram, sql.VISIT_LENGTH_HISTOGRAM),
    "step_length_histogram": (named.step_length_histogram, sql.STEP_LENGTH_HISTOGRAM),
    "session_category_clicks": (named.session_category_clicks, sql.SESSION_CATEGORY_CLICKS),
    "top_category_session_clicks": (named.top_category_session_clicks, sql.TOP_CATEGORY_SESSION_CLICKS),
    "top_sessions_per_category": (named.top_sessions_per_category, sql.TOP_SESSIONS_PER_CATEGORY),
    "top_session_details": (named.top_session_details, sql.TOP_SESSION_DETAILS),
    "session_detail_report": (named.session_detail_report, sql.SESSION_DETAIL_REPORT),
    "page_transitions": (named.page_transitions, sql.PAGE_TRANSITIONS),
    "match_page_flow": (named.match_page_flow, sql.MATCH_PAGE_FLOW),
    "page_split_pv": (named.page_split_pv, sql.PAGE_SPLIT_PV),
    "start_page_pv": (named.start_page_pv, sql.START_PAGE_PV),
    "page_conversion_rates": (named.page_conversion_rates, sql.PAGE_CONVERSION_RATES),
    "page_split_convert_rate": (named.page_split_convert_rate, sql.PAGE_SPLIT_CONVERT_RATE),
    "unpack_conversion_reports": (named.unpack_conversion_reports, sql.UNPACK_CONVERSION_REPORTS),
    "profiles_broadcast_join": (named.profiles_broadcast_join, sql.SESSION_PROFILES),
    "skew_split_join": (named.skew_split_join, sql.SESSION_PROFILES),
    "salted_join": (named.salted_join, sql.SESSION_PROFILES),
    "salted_count": (named.salted_count, sql.CATEGORY_CLICK_COUNTS),
    "action_time_keys": (named.action_time_keys, sql.ACTION_TIME_KEYS),
    "daily_session_distribution": (named.daily_session_distribution, sql.DAILY_SESSION_DISTRIBUTION),
    "top_categories_per_day": (named.top_categories_per_day, sql.TOP_CATEGORIES_PER_DAY),
    "user_retention": (insights.user_retention, insight_sql.USER_RETENTION),
    "search_keyword_conversion": (insights.search_keyword_conversion, insight_sql.SEARCH_KEYWORD_CONVERSION),
    "related_categories": (insights.related_categories, insight_sql.RELATED_CATEGORIES),
    "audience_breakdown": (insights.audience_breakdown, insight_sql.AUDIENCE_BREAKDOWN),
    "unmatched_session_users": (named.unmatched_session_users, sql.UNMATCHED_SESSION_USERS),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_report_sql(spark, data_root, name):
    data_dir = os.path.join(data_root, "sf0.01")
    report, query = CASES[name]
    problem = diff(spark_rows(report(spark, data_dir)), duck_rows(data_dir, query))
    assert problem is None, problem
