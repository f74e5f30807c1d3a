"""Readers for the shop's tables: action log, users, tasks and stored reports."""

from clickscope.sources.actions import (
    action_log_quarantine,
    normalize_actions,
    scan_actions_by_date,
)
from clickscope.sources.tables import ShopTables
from clickscope.sources.tasks import (
    TaskParams,
    decode_task_params,
    resolve_task,
    task_lookup,
    task_param_validation,
)
from clickscope.sources.users import scan_user_info

__all__ = [
    "ShopTables",
    "TaskParams",
    "action_log_quarantine",
    "decode_task_params",
    "normalize_actions",
    "resolve_task",
    "scan_actions_by_date",
    "scan_user_info",
    "task_lookup",
    "task_param_validation",
]
