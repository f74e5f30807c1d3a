"""Distinct visitors of any date range from one stored sketch per day.

A sketch has a fixed largest size, whatever the number of users, and the sketches
of several days merge into that of their union.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: A sketch has 2**15 cells of a byte; its standard error is about 0.6%.
SKETCH_BITS = 15
SUMMARIES = "visitors binary, date date"


def store_daily_visitors(actions: DataFrame, path: str) -> None:
    """Store one sketch of the visitors of each date in ``actions``; other dates keep theirs."""
    daily = actions.groupBy("date").agg(F.hll_sketch_agg("user_id", SKETCH_BITS).alias("visitors"))
    writer = daily.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("date").parquet(path)


def read_daily_visitors(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SUMMARIES).parquet(path)


def ranges_ending_each_day(summaries: DataFrame, days: tuple[int, ...] = (1, 7, 28)) -> DataFrame:
    """The ranges of so many days that end on each stored date."""
    lengths = ", ".join(str(int(d)) for d in days)
    return summaries.selectExpr("date AS end_date", f"explode(array({lengths})) AS _days").selectExpr(
        "date_sub(end_date, _days - 1) AS start_date", "end_date"
    )


def visitors_in_ranges(summaries: DataFrame, ranges: DataFrame) -> DataFrame:
    """(start_date, end_date, visitors) for each distinct inclusive range, from the stored sketches alone."""
    ranges = ranges.select("start_date", "end_date").distinct()
    # Days of a range meet their sketches by date; a range without any is 0.
    days = ranges.where("start_date <= end_date").selectExpr("*", "explode(sequence(start_date, end_date)) AS date")
    merged = days.join(summaries, "date").groupBy("start_date", "end_date").agg(
        F.hll_sketch_estimate(F.hll_union_agg("visitors")).alias("visitors")
    )
    return ranges.join(merged, ["start_date", "end_date"], "left").selectExpr(
        "start_date", "end_date", "coalesce(visitors, 0L) AS visitors"
    )
