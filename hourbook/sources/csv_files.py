"""Readers for the CSV files learners keep: the activity log and the schedule.

Both are read with a declared schema (no inference pass over the data) and
the header row skipped.  The log file's header is `日付,科目,実績時間,目標時間`
(day, subject, actual hours, target hours) and may start with a byte-order
mark; the schedule's is `apply_start_dt,weekday_time,holiday_time`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ACTIVITY_LOG_SCHEMA = "date_text string, category string, actual double, target double"
SCHEDULE_SCHEMA = "apply_start_dt string, weekday_time double, holiday_time double"


def read_activity_log(spark: SparkSession, path: str, mode: str = "FAILFAST") -> DataFrame:
    """Activity log CSV as `date_text, category, actual, target`; bad rows fail the read by default."""
    return (
        spark.read.schema(ACTIVITY_LOG_SCHEMA)
        .option("header", True)
        .option("encoding", "UTF-8")
        .option("mode", mode)
        .csv(path)
    )


def read_schedule(spark: SparkSession, path: str, mode: str = "FAILFAST") -> DataFrame:
    """Schedule CSV as `apply_start_dt, weekday_time, holiday_time` (dates parsed later)."""
    return spark.read.schema(SCHEDULE_SCHEMA).option("header", True).option("mode", mode).csv(path)
