"""The user dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame

from clickscope import schemas


def scan_user_info(users: DataFrame) -> DataFrame:
    """All user rows with their seven columns copied exactly.

    No trimming or case folding: the cohort filters match exact values.
    """
    return users.select(*[f.name for f in schemas.USERS.fields])
