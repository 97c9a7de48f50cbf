"""Alerts on learners from whom nothing came through several planned days.

The log is read as a stream and reduced to the days on which each learner was
heard from.  Every micro-batch adds its new days to a table, and then sends the
alerts that have become due by the latest day seen.  A learner who sends nothing
gets an alert all the same, because due alerts follow from the plan.  When nobody
sends anything, `send_due_alerts` can be called by the clock.

Both tables are only appended to.  A micro-batch repeated after a stop adds days that
are there already, which changes nothing, and sends only the alerts not yet sent.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hourbook.functions.dates import fiscal_year_bounds
from hourbook.plans.calendars import CALENDAR_YEAR, calendar_days
from hourbook.sources.tables import appended_rows
from hourbook.streaming.weekly_detail import ROCKSDB_PROVIDER, read_log_stream

PLANNED_DAYS = 5
ALERT_SCHEMA = "learner_id bigint, silent_since date, alert_date date"
HEARD_SCHEMA = "learner_id bigint, date date"


def silences(calendar: DataFrame, heard: DataFrame, least: int = PLANNED_DAYS) -> DataFrame:
    """Runs of calendar days on which nothing came from a learner, with at least `least` planned ones.

    alert_date is the last of the first `least` planned days, heard_again the day
    after the run, null if it lasts to the calendar's end.  The windows run over a
    learner's days of one year.
    """
    days = calendar.select("learner_id", "date", F.coalesce(F.col("hours") > 0, F.lit(False)).alias("planned"))
    # Each learner's days of hearing go to the calendar as one row, so that its many days are not shuffled.
    heard = heard.groupBy("learner_id").agg(F.collect_set("date").alias("heard_on"))
    days = days.join(heard.hint("shuffle_hash"), "learner_id", "left")
    days = days.select("learner_id", "date", "planned", F.when(F.array_contains("heard_on", F.col("date")), True).alias("heard"))
    learner = Window.partitionBy("learner_id")
    so_far = learner.orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    days = days.select("*", F.count("heard").over(so_far).alias("run"), F.max("date").over(learner).alias("end"))
    runs = days.where(F.col("heard").isNull()).groupBy("learner_id", "run", "end").agg(
        F.min("date").alias("silent_since"),
        F.max("date").alias("last"),
        F.sort_array(F.collect_list(F.when(F.col("planned"), F.col("date")))).alias("missed"),
    )
    return runs.where(F.size("missed") >= least).select(
        "learner_id",
        "silent_since",
        F.col("missed")[least - 1].alias("alert_date"),
        F.when(F.col("last") < F.col("end"), F.date_add("last", 1)).alias("heard_again"),
    )


def _table(spark: SparkSession, state: str, name: str, schema: str) -> DataFrame:
    return appended_rows(spark, os.path.join(state, name), schema)


def send_due_alerts(calendar: DataFrame, state: str, today: dt.date) -> None:
    """Add the alerts whose last planned day is before `today` and that were not sent before."""
    spark = calendar.sparkSession
    sent = _table(spark, state, "alerts", ALERT_SCHEMA)
    due = silences(calendar, _table(spark, state, "heard", HEARD_SCHEMA)).where(F.col("alert_date") < F.lit(today))
    new = due.join(sent, ["learner_id", "silent_since"], "left_anti").select("learner_id", "silent_since", "alert_date")
    new.write.mode("append").parquet(os.path.join(state, "alerts"))


def start_missed_day_alerts(log_stream: DataFrame, calendar: DataFrame, state: str, checkpoint: str) -> StreamingQuery:
    """Process all rows available, then stop; a later start goes on from the checkpoint."""
    spark = log_stream.sparkSession
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    # The state holds each learner's days, however many rows arrive on one.
    days = log_stream.select("learner_id", F.to_date("uploaded_at").alias("date")).dropDuplicates()

    def alert(batch: DataFrame, epoch: int) -> None:
        batch.write.mode("append").parquet(os.path.join(state, "heard"))
        today = _table(spark, state, "heard", HEARD_SCHEMA).agg(F.max("date")).first()[0]
        if today:
            send_due_alerts(calendar, state, today)

    writer = days.writeStream.option("checkpointLocation", checkpoint).foreachBatch(alert)
    return writer.trigger(availableNow=True).start()


def sent_alerts(calendar: DataFrame, state: str) -> DataFrame:
    """Every silence that was alerted, with the day on which the learner was heard from again."""
    spark = calendar.sparkSession
    sent = _table(spark, state, "alerts", ALERT_SCHEMA)
    return silences(calendar, _table(spark, state, "heard", HEARD_SCHEMA)).join(sent, ["learner_id", "silent_since"], "left_semi")


def run_missed_day_alerts(
    spark: SparkSession, source: str, schedule: DataFrame, feeds: DataFrame, state: str, year: int = CALENDAR_YEAR
) -> DataFrame:
    """Read everything at `source`, close the year and return its alerts."""
    calendar = calendar_days(spark, schedule, feeds, year).select("learner_id", "date", "hours")
    start_missed_day_alerts(read_log_stream(spark, source), calendar, state, os.path.join(state, "checkpoint")).awaitTermination()
    after = fiscal_year_bounds(year)[1] + dt.timedelta(days=1)
    send_due_alerts(calendar, state, after)
    return sent_alerts(calendar, state)
