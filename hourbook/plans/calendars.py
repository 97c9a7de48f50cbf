"""Fiscal-year target calendars built from effective-dated schedules.

The calendar of fiscal year Y holds one row per entity and day from 1 April Y
to 31 March Y+1 with the weekday name, whether the day is off (weekend or
public holiday), the holiday label and the target hours in force.

Plan shape: the schedule (small next to the log) is resolved and turned into
validity intervals with one shuffle by entity; each interval expands into its
days in place; the day dimension of the year (at most 366 rows, with holiday
marks) is broadcast.  No join of days against change points is needed.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourbook.functions.dates import (
    fiscal_year_bounds,
    fiscal_year_end,
    fiscal_year_of,
    fiscal_year_start,
    week_label,
    week_number,
)
from hourbook.operators.asof import anchored_change_points, day_target, schedule_anchor, schedule_days
from hourbook.operators.calendar import date_spine, day_dimension, with_day_attributes
from hourbook.sources.holidays import holidays_for_fiscal_year
from hourbook.sources.schedule import quarantined_change_points, resolve_change_points, valid_change_points
from hourbook.sources.study_log import valid_days

CALENDAR_YEAR = 2024
LEARNER = ("learner_id",)
CALENDAR_COLUMNS = ["date", "weekday_name", "is_holiday", "holiday_name", "hours"]


def calendar_days(
    spark: SparkSession,
    schedule: DataFrame,
    feeds: DataFrame,
    year: int = CALENDAR_YEAR,
    keys: Sequence[str] = LEARNER,
) -> DataFrame:
    """Every entity's calendar with working columns kept.

    Columns: keys, date, segment_start, weekday_time, holiday_time,
    iso_weekday, weekday_name, is_weekend, is_holiday, holiday_name, hours.
    With `keys=()` the schedule is one entity's (a single schedule file); its
    change points are then ordered in one window, which is bounded by the
    number of distinct effective dates.
    """
    start, end = fiscal_year_bounds(year)
    resolved = resolve_change_points(schedule, keys)
    days = schedule_days(resolved, start, end, keys)
    dim = day_dimension(spark, start, end, holidays_for_fiscal_year(feeds, year))
    return days.join(F.broadcast(dim), "date").withColumn("hours", day_target())


def target_calendar(
    spark: SparkSession,
    schedule: DataFrame,
    feeds: DataFrame,
    year: int = CALENDAR_YEAR,
    keys: Sequence[str] = LEARNER,
    strict: bool = False,
) -> DataFrame:
    """The published calendar: keys, date, weekday_name, is_holiday, holiday_name, hours.

    Days before an entity's first change point have null hours.  With
    `strict=True` an entity whose schedule starts after the first day of the
    year is an error instead (checked with one small job on the schedule).
    """
    if strict:
        start, _ = fiscal_year_bounds(year)
        anchors = schedule_anchor(valid_change_points(schedule, keys).select(*keys, "apply_start_dt"), start, keys)
        late = anchors.where(F.col("anchor_date").isNull()).limit(1).collect()
        if late:
            raise ValueError(f"schedule starts after {start} for {late[0].asDict()}")
    return calendar_days(spark, schedule, feeds, year, keys).select(*keys, *CALENDAR_COLUMNS)


def learner_calendar(
    spark: SparkSession, schedule: DataFrame, feeds: DataFrame, learner_id: int, year: int = CALENDAR_YEAR
) -> DataFrame:
    """One learner's calendar; the learner filter reaches the Parquet scan."""
    one = schedule.where(F.col("learner_id") == F.lit(learner_id))
    return target_calendar(spark, one, feeds, year).select(*CALENDAR_COLUMNS)


def write_target_calendar(
    spark: SparkSession,
    schedule: DataFrame,
    feeds: DataFrame,
    calendar_path: str,
    quarantine_path: str,
    year: int = CALENDAR_YEAR,
) -> None:
    """Write every learner's calendar, partitioned by date, and quarantine bad schedule rows.

    Partitioning by date keeps the number of partitions fixed (one per day)
    however many learners there are, and lets day-range readers prune.
    """
    quarantined_change_points(schedule).write.parquet(quarantine_path)
    calendar = target_calendar(spark, schedule, feeds, year).hint("rebalance", "date")
    calendar.write.partitionBy("date").parquet(calendar_path)


def calendar_text(calendar: DataFrame) -> DataFrame:
    """The calendar as the text fields of its CSV: ISO dates, true/false, one-decimal hours."""
    return calendar.select(
        F.date_format("date", "yyyy-MM-dd").alias("date"),
        F.col("weekday_name"),
        F.when(F.col("is_holiday"), "true").otherwise("false").alias("is_holiday"),
        F.coalesce(F.col("holiday_name"), F.lit("")).alias("holiday_name"),
        F.when(F.col("hours").isNotNull(), F.format_string("%.1f", F.col("hours"))).otherwise("").alias("hours"),
    )


def write_calendar_csv(calendar: DataFrame, path: str) -> None:
    """Write one headered UTF-8 CSV file in the new folder `path`.

    Meant for one learner's calendar (at most 366 rows), so a single output
    file is cheap.
    """
    (
        calendar_text(calendar)
        .coalesce(1)
        .sortWithinPartitions("date")
        .write
        .option("header", True)
        .option("encoding", "UTF-8")
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def calendar_year_totals(
    spark: SparkSession, schedule: DataFrame, feeds: DataFrame, year: int = CALENDAR_YEAR
) -> DataFrame:
    """Per learner: days, weekend and holiday days, days without hours, total hours."""
    cal = calendar_days(spark, schedule, feeds, year)

    def count_if(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")

    return cal.groupBy("learner_id").agg(
        F.count(F.lit(1)).alias("days"),
        count_if(F.col("is_weekend")).alias("weekend_days"),
        count_if(F.col("is_holiday")).alias("holiday_days"),
        count_if(F.col("hours").isNull()).alias("null_hour_days"),
        F.coalesce(F.sum("hours"), F.lit(0.0)).alias("hours"),
    )


def schedule_segment_totals(
    spark: SparkSession, schedule: DataFrame, feeds: DataFrame, year: int = CALENDAR_YEAR
) -> DataFrame:
    """Per learner and change point in force: days, weekend and holiday days, hours."""
    cal = calendar_days(spark, schedule, feeds, year)

    def count_if(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")

    return cal.groupBy("learner_id", "segment_start").agg(
        F.count(F.lit(1)).alias("days"),
        count_if(F.col("is_weekend")).alias("weekend_days"),
        count_if(F.col("is_holiday")).alias("holiday_days"),
        F.coalesce(F.sum("hours"), F.lit(0.0)).alias("hours"),
    )


def holiday_marks(spark: SparkSession, feeds: DataFrame, year: int = CALENDAR_YEAR) -> DataFrame:
    """Every day of the fiscal year marked working day, weekend or named holiday."""
    start, end = fiscal_year_bounds(year)
    dim = day_dimension(spark, start, end, holidays_for_fiscal_year(feeds, year))
    return dim.select("date", "is_weekend", "is_holiday", "holiday_name")


def learner_date_spine(schedule: DataFrame, year: int = CALENDAR_YEAR) -> DataFrame:
    """Per learner, every day from the schedule start through the fiscal year's end.

    The start is the anchor (latest valid date on or before 1 April) or the
    first valid date; this is the warm-up spine before trimming to the year.
    """
    start, end = fiscal_year_bounds(year)
    anchors = schedule_anchor(valid_change_points(schedule).select("learner_id", "apply_start_dt"), start)
    starts = anchors.select("learner_id", F.coalesce("anchor_date", "first_date").alias("start"))
    return date_spine(starts, F.col("start"), F.lit(end)).select("learner_id", "date")


def schedule_anchors(schedule: DataFrame, year: int = CALENDAR_YEAR) -> DataFrame:
    start, _ = fiscal_year_bounds(year)
    return schedule_anchor(valid_change_points(schedule).select("learner_id", "apply_start_dt"), start)


def schedule_forward_fill(schedule: DataFrame, year: int = CALENDAR_YEAR) -> DataFrame:
    """Change points from each learner's start on, blanks filled from the previous one."""
    start, _ = fiscal_year_bounds(year)
    cps = anchored_change_points(resolve_change_points(schedule), start)
    return cps.select("learner_id", "apply_start_dt", "weekday_time", "holiday_time")


def schedule_as_of(schedule: DataFrame, year: int = CALENDAR_YEAR) -> DataFrame:
    """Per learner and day of the fiscal year, the weekday and holiday hours in force."""
    start, end = fiscal_year_bounds(year)
    days = schedule_days(resolve_change_points(schedule), start, end)
    return days.select("learner_id", "date", "weekday_time", "holiday_time")


def change_point_fiscal_years(schedule: DataFrame) -> DataFrame:
    """Each distinct valid change point with its fiscal year and the year's bounds."""
    cps = valid_change_points(schedule).select("learner_id", F.col("apply_start_dt").alias("date")).distinct()
    fy = fiscal_year_of("date")
    return cps.select(
        "learner_id",
        "date",
        fy.alias("fiscal_year"),
        fiscal_year_start(fy).alias("fy_start"),
        fiscal_year_end(fy).alias("fy_end"),
    )


def change_points_on_days(schedule: DataFrame, year: int = CALENDAR_YEAR) -> DataFrame:
    """Schedule rows attached to the fiscal-year days they take effect on, repeats kept.

    Days without a row carry nulls.  Each learner's set of effective dates
    inside the year (at most 366, however many rows repeat them) is gathered
    in one aggregation; only the days missing from it are generated, and the
    rows themselves pass through unchanged, so no day-by-row join is needed.
    """
    start, end = fiscal_year_bounds(year)
    valid = valid_change_points(schedule)
    in_year = F.col("apply_start_dt").between(F.lit(start), F.lit(end))
    taken = valid.groupBy("learner_id").agg(
        F.collect_set(F.when(in_year, F.col("apply_start_dt"))).alias("taken")
    )
    free_days = F.filter(F.sequence(F.lit(start), F.lit(end)), lambda d: ~F.array_contains(F.col("taken"), d))
    empty = taken.select(
        "learner_id",
        F.explode(free_days).alias("date"),
        F.lit(None).cast("double").alias("weekday_time"),
        F.lit(None).cast("double").alias("holiday_time"),
        F.lit(None).cast("timestamp_ntz").alias("recorded_at"),
    )
    rows = valid.where(in_year).select(
        "learner_id", F.col("apply_start_dt").alias("date"), "weekday_time", "holiday_time", "recorded_at"
    )
    return empty.unionByName(rows)


def fiscal_years_of_log(log: DataFrame) -> DataFrame:
    """Distinct fiscal years holding at least one valid log day (a tiny table)."""
    return valid_days(log).select(fiscal_year_of("date").alias("fy")).distinct()


def day_attributes(log: DataFrame) -> DataFrame:
    """Every day of each fiscal year with a valid log day: fiscal year and weekday attributes."""
    years = fiscal_years_of_log(log)
    days = date_spine(years, fiscal_year_start("fy"), fiscal_year_end("fy"))
    return with_day_attributes(days.select("date", F.col("fy").alias("fiscal_year"))).select(
        "date", "fiscal_year", "iso_weekday", "weekday_name", "is_weekend"
    )


def week_label_days(log: DataFrame) -> DataFrame:
    """Every day of each calendar year with a valid log day, with its week number and label."""
    years = valid_days(log).select(F.year("date").alias("y")).distinct()
    days = date_spine(years, F.make_date("y", F.lit(1), F.lit(1)), F.make_date("y", F.lit(12), F.lit(31)))
    return days.select(
        "date",
        F.col("y").cast("int").alias("week_year"),
        week_number("date").alias("week_no"),
        week_label("date").alias("week"),
    )


def learners_without_schedule(log: DataFrame, schedule: DataFrame, on: dt.date | None = None) -> DataFrame:
    """Learners who log hours but have no valid schedule ('none') or none in force on `on`.

    `on` defaults to the first day of the report fiscal year.
    """
    on = on or fiscal_year_bounds(CALENDAR_YEAR)[0]
    log_rows = (
        log.select("learner_id", "batch_id", "line_no")
        .distinct()
        .groupBy("learner_id")
        .agg(F.count(F.lit(1)).alias("log_rows"))
    )
    anchors = schedule_anchor(valid_change_points(schedule).select("learner_id", "apply_start_dt"), on)
    j = log_rows.join(anchors, "learner_id", "left")
    problem = F.when(F.col("first_date").isNull(), "none").when(F.col("anchor_date").isNull(), "late_start")
    return j.select(
        "learner_id", problem.alias("problem"), F.col("first_date").alias("first_change"), "log_rows"
    ).where(F.col("problem").isNotNull())
