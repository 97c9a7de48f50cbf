"""Effective-dated schedules: anchors, forward fill, intervals and as-of days.

A schedule is a step function per learner: each change point holds from its
date until the learner's next one.  For a fiscal year the calendar starts at
the anchor, the latest change point on or before the first day (or the
learner's first change point when none is that early).  Blank hours are
filled from the previous change point, each column on its own, starting at
the anchor, so a blank in the anchor row stays blank.

The as-of lookup is done without joining days to change points: each change
point becomes a validity interval, and the interval is expanded into its
days.  Work is linear in the output, and the only ordered window is over a
learner's change points, which are at most one per day.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourbook.session import spread

DATE = "apply_start_dt"
VALUES = ("weekday_time", "holiday_time")


def schedule_anchor(change_points: DataFrame, on: dt.date, keys: Sequence[str] = ("learner_id",)) -> DataFrame:
    """Per entity: anchor_date (latest date on or before `on`, else null) and first_date."""
    d = F.col(DATE)
    return change_points.groupBy(*keys).agg(
        F.max(F.when(d <= F.lit(on), d)).alias("anchor_date"),
        F.min(d).alias("first_date"),
    )


def forward_fill(
    df: DataFrame,
    columns: Sequence[str],
    order_by: str,
    keys: Sequence[str] = ("learner_id",),
) -> DataFrame:
    """Replace nulls with the last non-null value before them, column by column.

    Leading nulls stay null.  The window is partitioned by the entity keys,
    so it never runs on a single partition when keys are given.
    """
    w = Window.partitionBy(*keys).orderBy(order_by).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumns({c: F.last(c, ignorenulls=True).over(w) for c in columns})


def with_intervals(df: DataFrame, keys: Sequence[str] = ("learner_id",)) -> DataFrame:
    """Add valid_to: the day before the entity's next change point (null for the last)."""
    w = Window.partitionBy(*keys).orderBy(DATE)
    return df.withColumn("valid_to", F.date_sub(F.lead(DATE).over(w), 1))


def schedule_intervals(resolved: DataFrame, keys: Sequence[str] = ("learner_id",)) -> DataFrame:
    """Whole-history validity intervals with hours filled forward over all change points."""
    filled = forward_fill(resolved.select(*keys, DATE, *VALUES), VALUES, DATE, keys)
    return with_intervals(filled, keys).select(
        *keys, F.col(DATE).alias("valid_from"), "valid_to", *VALUES
    )


def anchored_change_points(
    resolved: DataFrame, on: dt.date, keys: Sequence[str] = ("learner_id",)
) -> DataFrame:
    """Change points from each entity's start on, filled forward, with valid_to and start.

    start = anchor (latest date on or before `on`) or, failing that, the
    entity's first change point.  Earlier change points are dropped before the
    fill, so they never contribute values.
    """
    d = F.col(DATE)
    whole = Window.partitionBy(*keys)
    starts = resolved.withColumn(
        "start",
        F.coalesce(F.max(F.when(d <= F.lit(on), d)).over(whole), F.min(d).over(whole)),
    ).where(d >= F.col("start"))
    filled = forward_fill(starts, VALUES, DATE, keys)
    return with_intervals(filled, keys)


def schedule_days(
    resolved: DataFrame,
    first_day: dt.date,
    last_day: dt.date,
    keys: Sequence[str] = ("learner_id",),
) -> DataFrame:
    """The hours in force on every day `first_day`..`last_day` for every entity.

    Columns: keys, date, segment_start (the change point owning the day, null
    before the first one), weekday_time, holiday_time.  Every entity with at
    least one change point gets every day of the range.
    """
    # Few change points become many days, which must not all arise in one task.
    cps = anchored_change_points(spread(resolved, *keys) if keys else resolved, first_day, keys)
    lo, hi = F.lit(first_day), F.lit(last_day)
    segment = F.struct(
        F.col(DATE).alias("segment_start"),
        F.greatest(F.col(DATE), lo).alias("from_day"),
        F.least(F.coalesce(F.col("valid_to"), hi), hi).alias("to_day"),
        *[F.col(v).alias(v) for v in VALUES],
    )
    # Days before an entity's start belong to no change point and have no hours;
    # the start row carries that lead-in span as well as its own.
    lead_in = F.struct(
        F.lit(None).cast("date").alias("segment_start"),
        lo.alias("from_day"),
        F.least(F.date_sub(F.col("start"), 1), hi).alias("to_day"),
        *[F.lit(None).cast("double").alias(v) for v in VALUES],
    )
    is_start = (F.col(DATE) == F.col("start")) & (F.col("start") > lo)
    spans = F.when(is_start, F.array(segment, lead_in)).otherwise(F.array(segment))
    return (
        cps.select(*keys, F.inline(spans))
        .where(F.col("from_day") <= F.col("to_day"))
        .select(*keys, F.explode(F.sequence("from_day", "to_day")).alias("date"), "segment_start", *VALUES)
    )


def day_target(is_holiday: str = "is_holiday") -> F.Column:
    """The day's target hours: holiday_time on days off, weekday_time otherwise."""
    return F.when(F.col(is_holiday), F.col("holiday_time")).otherwise(F.col("weekday_time"))
