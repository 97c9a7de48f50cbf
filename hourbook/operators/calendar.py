"""Day spines and day attributes.

A fiscal year has at most 366 days, so the day dimension (weekday, weekend,
holiday) is built once per year and joined to per-learner days by broadcast:
its size is bounded by the calendar, not by the data.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourbook.functions.dates import is_weekend, iso_weekday, weekday_name

# Label that replaces a holiday's name on Saturdays and Sundays ("weekend").
WEEKEND_LABEL = "週末"


def date_spine(df: DataFrame, start: Column | str, end: Column | str, name: str = "date") -> DataFrame:
    """One row per day from `start` to `end` inclusive for every input row.

    Rows whose start is after their end give no days.  This is a generator,
    not a join: each input row expands in place, in parallel.
    """
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    keep = [c for c in df.columns]
    return df.where(s <= e).select(*keep, F.explode(F.sequence(s, e)).alias(name))


def days_between(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """A one-column DataFrame of days `start`..`end` (a bounded, small range)."""
    return spark.range(1).select(F.explode(F.sequence(F.lit(start), F.lit(end))).alias("date"))


def with_day_attributes(days: DataFrame, date: str = "date") -> DataFrame:
    """Add iso_weekday, weekday_name and is_weekend."""
    return days.withColumns(
        {
            "iso_weekday": iso_weekday(date),
            "weekday_name": weekday_name(date),
            "is_weekend": is_weekend(date),
        }
    )


def mark_holidays(days: DataFrame, holidays: DataFrame, weekend_label: str = WEEKEND_LABEL) -> DataFrame:
    """Add is_holiday and holiday_name to days that carry `is_weekend`.

    `holidays` must hold one row per date (`date, holiday_name`) and be
    restricted to the days at hand, so its size is bounded by the range.
    is_holiday is true on weekends and named holidays and never null; on a
    weekend the weekend label replaces the holiday name.
    """
    joined = days.join(F.broadcast(holidays.select("date", F.col("holiday_name").alias("_name"))), "date", "left")
    return joined.withColumns(
        {
            "is_holiday": F.col("is_weekend") | F.col("_name").isNotNull(),
            "holiday_name": F.when(F.col("is_weekend"), F.lit(weekend_label)).otherwise(F.col("_name")),
        }
    ).drop("_name")


def day_dimension(
    spark: SparkSession,
    start: dt.date,
    end: dt.date,
    holidays: DataFrame,
    weekend_label: str = WEEKEND_LABEL,
) -> DataFrame:
    """Every day `start`..`end` with weekday attributes and holiday marks."""
    days = with_day_attributes(days_between(spark, start, end))
    in_range = holidays.where(F.col("date").between(F.lit(start), F.lit(end)))
    return mark_holidays(days, in_range, weekend_label)
