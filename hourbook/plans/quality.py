"""Data-quality reports over the log and its deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourbook.functions.dates import week_label
from hourbook.functions.text import trim_blank
from hourbook.sources.study_log import ROW_KEY, distinct_rows, log_entries, valid_days, with_log_date

# Issues in the order they are checked; a row gets the first that applies.
LOG_ISSUES = [
    "null_date",
    "bad_date",
    "null_category",
    "unknown_category",
    "null_hours",
    "negative_hours",
    "zero_target",
    "ok",
]


def log_quality_report(log: DataFrame, subjects: DataFrame) -> DataFrame:
    """Rows and learners per first issue, over rows counted once per (batch_id, line_no)."""
    rows = with_log_date(distinct_rows(log, ["learner_id", "date_text", "category", "actual", "target"]))
    known = subjects.select("category", F.lit(True).alias("known"))
    rows = rows.join(known, "category", "left")
    a, t = F.col("actual"), F.col("target")
    issue = (
        F.when(F.col("date_text").isNull(), "null_date")
        .when(F.col("date").isNull(), "bad_date")
        .when(F.col("category").isNull(), "null_category")
        .when(F.col("known").isNull(), "unknown_category")
        .when(a.isNull() | t.isNull(), "null_hours")
        .when((a < 0) | (t < 0), "negative_hours")
        .when(t == 0, "zero_target")
        .otherwise("ok")
    )
    return (
        rows.withColumn("issue", issue)
        .groupBy("issue")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("learner_id").alias("learners"))
    )


def unknown_categories(log: DataFrame, subjects: DataFrame) -> DataFrame:
    """Subject texts that match no subject, with the subject they match once trimmed."""
    counts = (
        distinct_rows(log, ["category"])
        .where(F.col("category").isNotNull())
        .groupBy("category")
        .agg(F.count(F.lit(1)).alias("entries"))
    )
    names = subjects.select("category")
    unknown = counts.join(names, "category", "left_anti")
    trimmed = unknown.withColumn("_trimmed", trim_blank("category"))
    match = names.select(F.col("category").alias("_trimmed"), F.col("category").alias("trimmed_match"))
    return trimmed.join(match, "_trimmed", "left").select("category", "entries", "trimmed_match")


def late_entries(log: DataFrame) -> DataFrame:
    """Per week: entries, entries uploaded after the week ended, their hours, the longest delay.

    Weeks run Monday to Sunday; an entry is late when its batch arrived at or
    after midnight starting the following Monday.
    """
    e = log_entries(log, ["learner_id", "date", "category", "actual", "uploaded_at"])
    next_monday = F.date_add(F.col("date"), 7 - F.weekday("date"))
    late = F.col("uploaded_at") >= next_monday.cast("timestamp_ntz")
    delay = F.datediff(F.to_date("uploaded_at"), F.col("date"))
    return (
        e.withColumns({"week": week_label("date"), "late": late})
        .groupBy("week")
        .agg(
            F.count(F.lit(1)).alias("entries"),
            F.sum(F.when(F.col("late"), 1).otherwise(0)).cast("bigint").alias("late_entries"),
            F.coalesce(F.sum(F.when(F.col("late"), F.coalesce("actual", F.lit(0.0)))), F.lit(0.0)).alias(
                "late_actual"
            ),
            F.max(F.when(F.col("late"), delay)).cast("int").alias("max_delay_days"),
        )
    )


def duplicate_deliveries(log: DataFrame) -> DataFrame:
    """Batches in which some line was delivered more than once.

    Copies are counted per (batch_id, line_no) with a map-side combine, so a
    batch redelivered many times costs no more than one row per task.
    """
    per_line = log.groupBy(*ROW_KEY).agg(
        F.count(F.lit(1)).alias("n"), F.max("learner_id").alias("learner_id")
    )
    return (
        per_line.groupBy("batch_id")
        .agg(
            F.max("learner_id").alias("learner_id"),
            F.count(F.lit(1)).alias("lines"),
            F.max("n").alias("copies"),
        )
        .where(F.col("copies") > 1)
    )


def logged_categories(log: DataFrame) -> DataFrame:
    """Every subject text as stored (null is one value), with entries and learners."""
    return (
        distinct_rows(log, ["learner_id", "category"])
        .groupBy("category")
        .agg(F.count(F.lit(1)).alias("entries"), F.count_distinct("learner_id").alias("learners"))
    )


def learner_activity_span(log: DataFrame) -> DataFrame:
    """Per learner: first and last valid study day, report caption and active days."""
    from hourbook.functions.dates import period_caption

    days = valid_days(log, ["learner_id"])
    span = days.groupBy("learner_id").agg(
        F.min("date").alias("first_day"),
        F.max("date").alias("last_day"),
        F.count(F.lit(1)).alias("days_active"),
    )
    return span.select(
        "learner_id", "first_day", "last_day", period_caption("first_day", "last_day").alias("caption"), "days_active"
    )


def log_dates(log: DataFrame) -> DataFrame:
    """Each distinct typed date text with its parsed day and week label."""
    texts = log.select("date_text").where(F.col("date_text").isNotNull()).distinct()
    dated = with_log_date(texts)
    return dated.select(
        "date_text", "date", F.when(F.col("date").isNotNull(), week_label("date")).alias("week")
    )


def upload_log_reconciliation(log: DataFrame, uploads: DataFrame) -> DataFrame:
    """Per learner and day found in either source: hours from uploaded files against the log.

    Both sides are summed per learner and day first (partial aggregation),
    so the full outer join only meets one row per learner and day from each.
    upload_lines and upload_actual count every valid line of every upload;
    log_entries and log_actual count usable log entries once per
    `(batch_id, line_no)`.  difference = upload_actual - log_actual, with a
    missing side counted as 0.
    """
    from hourbook.sources.uploads import upload_entries

    up = upload_entries(uploads).groupBy("learner_id", "date").agg(
        F.count(F.lit(1)).alias("upload_lines"), F.coalesce(F.sum("actual"), F.lit(0.0)).alias("upload_actual")
    )
    lg = log_entries(log, ["learner_id", "date", "actual"]).groupBy("learner_id", "date").agg(
        F.count(F.lit(1)).alias("log_entries"), F.coalesce(F.sum("actual"), F.lit(0.0)).alias("log_actual")
    )
    j = up.join(lg, ["learner_id", "date"], "full")
    zero = F.lit(0.0)
    return j.select(
        "learner_id",
        "date",
        F.coalesce("upload_lines", F.lit(0)).cast("bigint").alias("upload_lines"),
        F.coalesce("upload_actual", zero).alias("upload_actual"),
        F.coalesce("log_entries", F.lit(0)).cast("bigint").alias("log_entries"),
        F.coalesce("log_actual", zero).alias("log_actual"),
        (F.coalesce("upload_actual", zero) - F.coalesce("log_actual", zero)).alias("difference"),
    )
