"""Schemas of the raw inputs, the typed action log and the report tables."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Raw action log as the site writes it: every column text or integer.
RAW_ACTIONS = StructType(
    [
        StructField("date", StringType()),
        StructField("user_id", LongType()),
        StructField("session_id", StringType()),
        StructField("page_id", LongType()),
        StructField("action_time", StringType()),
        StructField("search_keyword", StringType()),
        StructField("click_category_id", LongType()),
        StructField("click_product_id", LongType()),
        StructField("order_category_ids", StringType()),
        StructField("order_product_ids", StringType()),
        StructField("pay_category_ids", StringType()),
        StructField("pay_product_ids", StringType()),
    ]
)

LIST_COLUMNS = (
    "order_category_ids",
    "order_product_ids",
    "pay_category_ids",
    "pay_product_ids",
)

# Typed action log: one row per valid raw row.
ACTIONS = StructType(
    [
        StructField("date", DateType()),
        StructField("user_id", LongType()),
        StructField("session_id", StringType()),
        StructField("page_id", LongType()),
        StructField("action_time", TimestampNTZType()),
        StructField("search_keyword", StringType()),
        StructField("click_category_id", LongType()),
        StructField("click_product_id", LongType()),
    ]
    + [StructField(c, ArrayType(LongType())) for c in LIST_COLUMNS]
)
ACTION_COLUMNS = tuple(f.name for f in ACTIONS.fields)

USERS = StructType(
    [
        StructField("user_id", LongType()),
        StructField("username", StringType()),
        StructField("name", StringType()),
        StructField("age", IntegerType()),
        StructField("professional", StringType()),
        StructField("city", StringType()),
        StructField("sex", StringType()),
    ]
)

TASKS = StructType(
    [
        StructField("task_id", LongType()),
        StructField("task_name", StringType()),
        StructField("create_time", StringType()),
        StructField("start_time", StringType()),
        StructField("finish_time", StringType()),
        StructField("task_type", StringType()),
        StructField("task_status", StringType()),
        StructField("task_param", StringType()),
    ]
)

SPLIT_RATE_REPORTS = StructType(
    [StructField("task_id", LongType()), StructField("convert_rate", StringType())]
)

SESSION_COLUMNS = (
    "session_id",
    "user_id",
    "search_keywords",
    "click_category_ids",
    "start_time",
    "visit_length",
    "step_length",
)
PROFILE_COLUMNS = SESSION_COLUMNS + ("age", "professional", "city", "sex")

# Decoded task parameters, one typed column per key.
TASK_PARAMS = StructType(
    [
        StructField("task_id", LongType()),
        StructField("start_date", DateType()),
        StructField("end_date", DateType()),
        StructField("start_age", IntegerType()),
        StructField("end_age", IntegerType()),
        StructField("professionals", ArrayType(StringType())),
        StructField("cities", ArrayType(StringType())),
        StructField("sex", StringType()),
        StructField("keywords", ArrayType(StringType())),
        StructField("category_ids", ArrayType(LongType())),
        StructField("target_page_flow", ArrayType(LongType())),
    ]
)
TASK_PARAM_COLUMNS = tuple(f.name for f in TASK_PARAMS.fields)

# Duration buckets in seconds, both ends inclusive; the last is open.
VISIT_LENGTH_BUCKETS = (
    ("1s_3s", 1, 3),
    ("4s_6s", 4, 6),
    ("7s_9s", 7, 9),
    ("10s_30s", 10, 30),
    ("30s_60s", 31, 60),
    ("1m_3m", 61, 180),
    ("3m_10m", 181, 600),
    ("10m_30m", 601, 1800),
    ("30m", 1801, None),
)

# Depth buckets in actions per session, both ends inclusive; the last is open.
STEP_LENGTH_BUCKETS = (
    ("1_3", 1, 3),
    ("4_6", 4, 6),
    ("7_9", 7, 9),
    ("10_30", 10, 30),
    ("30_60", 31, 60),
    ("60", 61, None),
)

AGGR_STAT_RATIO_COLUMNS = tuple(
    [f"visit_length_{b}_ratio" for b, _, _ in VISIT_LENGTH_BUCKETS]
    + [f"step_length_{b}_ratio" for b, _, _ in STEP_LENGTH_BUCKETS]
)

SESSION_AGGR_STAT = StructType(
    [StructField("task_id", LongType()), StructField("session_count", LongType())]
    + [StructField(c, DoubleType()) for c in AGGR_STAT_RATIO_COLUMNS]
)

BOOL = BooleanType()
