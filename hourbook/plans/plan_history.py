"""Every value that a target calendar ever planned, with the time in which it was the known one.

Two time axes meet here: the days that are planned for, and the moments at which
schedule rows were entered and holidays fetched.  For each moment at which a
learner's schedule changed, the rows known by then form a schedule of their own,
keyed by learner and moment; the ordinary calendar steps then run over all of
these at once.  The windows run over one learner and date, so a learner with many
corrections spreads over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hourbook.functions.dates import fiscal_year_bounds, is_weekend
from hourbook.operators.asof import DATE, VALUES, schedule_days
from hourbook.operators.calendar import days_between
from hourbook.plans.calendars import CALENDAR_YEAR
from hourbook.sources.holidays import holiday_listings
from hourbook.sources.schedule import valid_change_points

KNOWN = ("learner_id", "known_from", "known_to")


def schedules_as_known(schedule: DataFrame) -> DataFrame:
    """The resolved schedule at each moment at which a learner's rows changed.

    One row per learner, moment and effective date known by then.  known_to is the
    next such moment, null for the last one.
    """
    entered = valid_change_points(schedule).groupBy("learner_id", DATE, F.col("recorded_at").alias("known_from")).agg(
        F.max(F.struct(*VALUES)).alias("entered")
    )
    moments = entered.select("learner_id", "known_from").distinct()
    following = F.lead("known_from").over(Window.partitionBy("learner_id").orderBy("known_from"))
    moments = moments.withColumn("known_to", following)
    # A learner has at most one effective date per day of the calendar, so this stays in proportion to the moments.
    grid = entered.select("learner_id", DATE).distinct().join(moments, "learner_id")
    so_far = Window.partitionBy("learner_id", DATE).orderBy("known_from")
    known = F.last("entered", ignorenulls=True).over(so_far)
    rows = grid.join(entered, ["learner_id", DATE, "known_from"], "left").withColumn("known", known)
    return rows.where(F.col("known").isNotNull()).select(*KNOWN, DATE, *[F.col(f"known.{v}").alias(v) for v in VALUES])


def holidays_as_known(spark: SparkSession, feeds: DataFrame, year: int) -> DataFrame:
    """Every day of the year with the moment at which it was first known as a holiday (at most 366 rows)."""
    first_day, last_day = fiscal_year_bounds(year)
    listed = holiday_listings(feeds, [year, year + 1]).groupBy("date").agg(F.min("fetched_at").alias("listed_at"))
    return days_between(spark, first_day, last_day).join(listed, "date", "left")


def plan_history(spark: SparkSession, schedule: DataFrame, feeds: DataFrame, year: int = CALENDAR_YEAR) -> DataFrame:
    """Per learner and day: each longest stretch of time with the same known hours.

    A learner's history starts when the first usable schedule row is entered.
    Hours are null where the schedule known by then had none for the day.
    """
    days = schedule_days(schedules_as_known(schedule), *fiscal_year_bounds(year), KNOWN)
    days = days.join(F.broadcast(holidays_as_known(spark, feeds, year)), "date")

    def since(moment: str, value: str) -> F.Column:
        return F.struct(F.col(moment).alias("known_from"), F.col(value).alias("hours"))

    listed, until = F.col("listed_at"), F.col("known_to")
    values = (
        F.when(is_weekend("date") | (listed <= F.col("known_from")), F.array(since("known_from", "holiday_time")))
        .when(
            (listed < until) | (listed.isNotNull() & until.isNull()),
            F.array(since("known_from", "weekday_time"), since("listed_at", "holiday_time")),
        )
        .otherwise(F.array(since("known_from", "weekday_time")))
    )
    in_order = Window.partitionBy("learner_id", "date").orderBy("known_from")
    before = F.lag(F.struct("hours")).over(in_order)
    stretches = days.select("learner_id", "date", F.inline(values)).withColumn("before", before)
    stretches = stretches.where(F.col("before").isNull() | ~F.col("hours").eqNullSafe(F.col("before.hours")))
    return stretches.select("learner_id", "date", "known_from", F.lead("known_from").over(in_order).alias("known_to"), "hours")
