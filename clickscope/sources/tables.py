"""Access to the shop's tables: Parquet under one directory, catalog tables, or frames."""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope import schemas
from clickscope.sources.actions import normalize_actions, read_typed_actions

_DECLARED = {
    "visit_actions": schemas.RAW_ACTIONS,
    "user_info": schemas.USERS,
    "tasks": schemas.TASKS,
    "split_rate_reports": schemas.SPLIT_RATE_REPORTS,
}


class ShopTables:
    """Reads ``<base_dir>/<name>.parquet`` with each table's declared schema.

    Declaring the schema keeps the plan independent of file footers and lets
    Parquet column pruning and filter pushdown apply from the first operator.

    Reports read actions through :meth:`typed_actions`: by default the raw
    log typed and validated on the fly; with ``typed_actions_path`` the
    table stored by the ingest job instead, which is parsed once and whose
    date partitions a task's date range prunes.

    ``given`` replaces files by table name: a text is the name of a catalog
    table (``shop.visit_actions``), a frame is used as it is, such as a task
    table read from a database.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        typed_actions_path: str | None = None,
        given: Mapping[str, str | DataFrame] | None = None,
    ):
        self.spark = spark
        self.base_dir = base_dir
        self.typed_actions_path = typed_actions_path
        self.given = dict(given or {})

    def path(self, name: str) -> str:
        return os.path.join(self.base_dir, f"{name}.parquet")

    def table(self, name: str) -> DataFrame:
        if name in self.given:
            source = self.given[name]
            frame = self.spark.table(source) if isinstance(source, str) else source
            return frame.select(*[F.col(f.name).cast(f.dataType) for f in _DECLARED[name].fields])
        reader = self.spark.read
        if name in _DECLARED:
            reader = reader.schema(_DECLARED[name])
        return reader.parquet(self.path(name))

    def raw_actions(self) -> DataFrame:
        return self.table("visit_actions")

    def typed_actions(self) -> DataFrame:
        """Valid actions with typed columns (exact repeats kept)."""
        if self.typed_actions_path is not None:
            return read_typed_actions(self.spark, self.typed_actions_path)
        return normalize_actions(self.raw_actions())

    def users(self) -> DataFrame:
        return self.table("user_info")

    def tasks(self) -> DataFrame:
        return self.table("tasks")

    def split_rate_reports(self) -> DataFrame:
        return self.table("split_rate_reports")

