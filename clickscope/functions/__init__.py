"""Column expressions shared by the operators (all JVM-side built-ins)."""

from clickscope.functions.parsing import (
    ACTION_TIME_PATTERN,
    action_time_sql,
    day_sql,
    id_list,
    id_list_sql,
    parse_action_time,
    parse_day,
)
from clickscope.functions.rounding import half_up_2, half_up_2_sql
from clickscope.functions.timekeys import time_keys

__all__ = [
    "ACTION_TIME_PATTERN",
    "action_time_sql",
    "day_sql",
    "half_up_2",
    "half_up_2_sql",
    "id_list",
    "id_list_sql",
    "parse_action_time",
    "parse_day",
    "time_keys",
]
