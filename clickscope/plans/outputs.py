"""Where jobs store their tables.

The root comes from the session setting ``spark.clickscope.outputDir``; when
it is unset, Spark's warehouse directory is used.  Each source directory gets
its own sub-folder so reports of different inputs never mix.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import SparkSession

OUTPUT_DIR_SETTING = "spark.clickscope.outputDir"


def output_root(spark: SparkSession, data_dir: str) -> str:
    root = spark.conf.get(OUTPUT_DIR_SETTING, None) or spark.conf.get("spark.sql.warehouse.dir")
    name = os.path.basename(os.path.normpath(data_dir)) or "data"
    tag = hashlib.sha1(os.path.abspath(data_dir).encode()).hexdigest()[:8]
    return os.path.join(root, "clickscope", f"{name}-{tag}")


def report_dir(spark: SparkSession, data_dir: str) -> str:
    return os.path.join(output_root(spark, data_dir), "reports")


def table_dir(spark: SparkSession, data_dir: str, table: str) -> str:
    return os.path.join(output_root(spark, data_dir), "tables", table)
