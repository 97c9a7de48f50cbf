"""What later schedule entries and holiday fetches change in the target calendars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hourbook.functions.dates import fiscal_year_bounds
from hourbook.operators.asof import DATE, VALUES
from hourbook.plans.calendars import CALENDAR_YEAR, calendar_days
from hourbook.sources.schedule import resolve_change_points


def calendar_revisions(
    spark: SparkSession, schedule: DataFrame, feeds: DataFrame, year: int = CALENDAR_YEAR
) -> DataFrame:
    """Days whose holiday name or target hours differ from what was known when the year began.

    The old calendar uses only schedule rows recorded and holidays fetched
    before the first day.  Days of learners without an old calendar are
    `added`, with null old values.
    """
    first_day, _ = fiscal_year_bounds(year)
    began = F.lit(first_day.isoformat()).cast("timestamp_ntz")
    old = calendar_days(
        spark, schedule.where(F.col("recorded_at") < began), feeds.where(F.col("fetched_at") < began), year
    ).select(
        "learner_id",
        "date",
        F.lit(True).alias("known"),
        F.col("holiday_name").alias("old_holiday_name"),
        F.col("hours").alias("old_hours"),
    )
    new = calendar_days(spark, schedule, feeds, year).select(
        "learner_id", "date", F.col("holiday_name").alias("new_holiday_name"), F.col("hours").alias("new_hours")
    )
    both = new.join(old, ["learner_id", "date"], "left").withColumn("added", F.col("known").isNull())
    same = F.col("old_holiday_name").eqNullSafe(F.col("new_holiday_name")) & F.col("old_hours").eqNullSafe(
        F.col("new_hours")
    )
    return both.where(F.col("added") | ~same).select(
        "learner_id", "date", "added", "old_holiday_name", "new_holiday_name", "old_hours", "new_hours"
    )


def schedule_change_impact(
    spark: SparkSession, schedule: DataFrame, feeds: DataFrame, year: int = CALENDAR_YEAR
) -> DataFrame:
    """Per learner and change point: the year's planned hours with and without it.

    Each column of hours is looked at on its own.  A change point's hours reach
    to the next one that sets that column; without it, the hours before it
    reach as far.  So no calendar has to be built per left-out change point:
    the days in force are counted once, and the windows run over a learner's
    change points.
    """
    first_day, _ = fiscal_year_bounds(year)
    off = F.col("is_holiday").cast("int")
    in_force = (
        calendar_days(spark, schedule, feeds, year)
        .where(F.col("segment_start").isNotNull())
        .groupBy("learner_id", F.col("segment_start").alias(DATE))
        .agg(F.sum(1 - off).alias("weekday_time_days"), F.sum(off).alias("holiday_time_days"))
    )
    date = F.col(DATE)
    learner = Window.partitionBy("learner_id")
    in_order = learner.orderBy(DATE)
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = in_order.rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.max(F.when(date <= F.lit(first_day), date)).over(learner), F.min(date).over(learner))
    points = (
        resolve_change_points(schedule)
        .select("learner_id", DATE, *VALUES)
        .join(in_force, ["learner_id", DATE], "left")
        .withColumn("start", start)
    )
    is_start = date == F.col("start")
    zero = F.lit(0.0)
    for value in VALUES:
        # Change points before the start set nothing, but the last of them starts the year if the start is left out.
        points = points.withColumn("own", F.when(date >= F.col("start"), F.col(value))).withColumns(
            {
                "before": F.when(is_start, F.lag(value).over(in_order)).otherwise(
                    F.last("own", ignorenulls=True).over(earlier)
                ),
                "filled": F.last("own", ignorenulls=True).over(so_far),
                "reach": F.count("own").over(so_far),
            }
        )
        days = F.coalesce(F.col(f"{value}_days"), F.lit(0))
        reached = F.sum(days).over(Window.partitionBy("learner_id", "reach"))
        change = (F.coalesce("own", zero) - F.coalesce("before", zero)) * reached
        points = points.withColumns(
            {
                f"{value}_hours": F.sum(F.coalesce("filled", zero) * days).over(learner),
                f"{value}_impact": F.when(is_start | F.col("own").isNotNull(), change).otherwise(zero),
            }
        )
    hours = sum((F.col(f"{v}_hours") for v in VALUES), zero)
    impact = sum((F.col(f"{v}_impact") for v in VALUES), zero)
    return points.select(
        "learner_id", DATE, hours.alias("hours_with"), (hours - impact).alias("hours_without"), impact.alias("impact")
    )
