"""Plan shape: built-in expressions only, filters and column pruning reach the scan."""

import os
import re

import pytest
from pyspark.sql import functions as F

from hourbook import session
from hourbook.plans import calendars, jobs, reports
from hourbook.sources.study_log import clean_entries
from hourbook.sources.tables import SCHEMAS, read_table
from hourbook.streaming import missed_days
from tests.small_tables import at, write


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    ["weekly_detail", "study_report", "target_calendar_by_learner", "ingest_log_uploads", "daily_plan_gap", "weekly_pivot"],
)
def test_no_python_udf_in_plans(spark, data_dir, name):
    text = plan(getattr(jobs, f"{name}_job")(spark, os.path.join(data_dir, "sf0.001")))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_log_scan_prunes_the_note_column(spark, data_dir):
    text = plan(jobs.weekly_detail_job(spark, os.path.join(data_dir, "sf0.001")))
    assert "ReadSchema" in text and "note" not in text.split("ReadSchema")[1].split("\n")[0]


def test_single_learner_filter_reaches_the_scan(spark, data_dir):
    text = plan(jobs.target_calendar_single_job(spark, os.path.join(data_dir, "sf0.001")))
    assert "PushedFilters: [IsNotNull(learner_id), EqualTo(learner_id,7000001)]" in text


def test_schedule_windows_partition_by_learner(spark, data_dir):
    text = plan(jobs.target_calendar_by_learner_job(spark, os.path.join(data_dir, "sf0.001")))
    assert "SinglePartition" not in text


def formatted(df):
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_report_period_reaches_the_scan_before_any_shuffle(spark, data_dir):
    log = read_table(spark, os.path.join(data_dir, "sf0.001"), "study_log")
    text = formatted(reports.study_summaries(log))
    pushed = [line for line in text.split("\n") if line.startswith("PushedFilters")][0]
    assert "GreaterThanOrEqual(date_text,2024/04/01)" in pushed and "LessThan(date_text,2024/04/08)" in pushed


def test_days_are_parsed_after_rows_are_combined(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    for job in (jobs.day_attributes_job, jobs.week_label_days_job):
        plan = job(spark, root)._jdf.queryExecution().optimizedPlan().toString()
        first, below = plan[: plan.rindex("Aggregate")], plan[plan.rindex("Aggregate") :]
        assert "RLIKE" in first and "RLIKE" not in below


def calendar(spark):
    changes = [(learner, "2024-03-01", 2.0, 1.0, at(1, 3)) for learner in range(20)]
    schedule = spark.createDataFrame(changes, SCHEMAS["schedule_changes"])
    return calendars.calendar_days(spark, schedule, spark.createDataFrame([], SCHEMAS["holiday_feeds"]))


def test_calendar_days_arise_in_many_tasks(spark):
    assert calendar(spark).select(F.spark_partition_id()).distinct().count() > 1


def test_silences_do_not_shuffle_calendar_days(spark):
    heard = spark.createDataFrame([], missed_days.HEARD_SCHEMA)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan(missed_days.silences(calendar(spark), heard))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "Exchange" not in text[: text.index("Generate")]


def test_log_rows_are_not_held_before_the_shuffle(spark, scratch):
    text = plan(clean_entries(read_table(spark, write(spark, scratch), "study_log")))
    assert "HashAggregate" in text and "HashAggregate" not in text[text.rindex("Exchange") :]


def test_monthly_grains_share_one_detail(spark, scratch):
    assert "Expand" not in plan(jobs.monthly_study_reports_job(spark, write(spark, scratch)))


@pytest.mark.parametrize("name", ["late_entries", "logging_sittings", "weekly_detail_all", "weekly_total_all"])
def test_reports_do_not_hold_log_rows_before_the_shuffle(spark, scratch, name):
    text = plan(getattr(jobs, f"{name}_job")(spark, write(spark, scratch)))
    assert "HashAggregate" in text and "HashAggregate" not in text[text.rindex("Exchange") :]


@pytest.mark.parametrize("name", ["late_entries", "logging_sittings", "weekly_detail_all", "weekly_total_all"])
def test_larger_logs_are_held_by_more_tasks(spark, scratch, monkeypatch, name):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 1)
    root, before = write(spark, scratch), spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        text = plan(getattr(jobs, f"{name}_job")(spark, root))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert re.search(r"hashpartitioning\(batch_id#\d+L, line_no#\d+, 8\)", text)


def test_sittings_of_larger_logs_are_sorted_by_more_tasks(spark, scratch, monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 1)
    root, before = write(spark, scratch), spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        text = plan(jobs.logging_sittings_job(spark, root))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert re.findall(r"Exchange hashpartitioning\(.*?(\d+)\)", text) == ["8", "8", "8"]
