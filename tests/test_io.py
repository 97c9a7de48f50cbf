"""File round trips in fresh folders (entries and schedules are made up)."""

import datetime as dt
import glob
import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from hourbook.plans import calendars
from hourbook.sources.csv_files import read_activity_log, read_schedule
from hourbook.sources.study_log import ingest_study_log
from tests.test_calendar import feeds, schedule

LOG = (
    "learner_id bigint, batch_id bigint, line_no int, date_text string, category string, actual double, "
    "target double, note string, logged_at timestamp_ntz, uploaded_at timestamp_ntz"
)
T0 = dt.datetime(2024, 4, 8, 9, 0)


def test_activity_log_csv_with_bom(spark, scratch):
    path = os.path.join(scratch, "study.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("﻿日付,科目,実績時間,目標時間\n2024/04/01 (月),国語,2,1\n2024/04/01 (月),数学,1,1.5\n")
    rows = [tuple(r) for r in read_activity_log(spark, path).collect()]
    assert rows == [("2024/04/01 (月)", "国語", 2.0, 1.0), ("2024/04/01 (月)", "数学", 1.0, 1.5)]


def test_schedule_csv(spark, scratch):
    path = os.path.join(scratch, "training_schedule.csv")
    with open(path, "w") as fh:
        fh.write("apply_start_dt,weekday_time,holiday_time\n2023-04-01,1,2\n2024-09-01,3,\n")
    rows = [tuple(r) for r in read_schedule(spark, path).collect()]
    assert rows == [("2023-04-01", 1.0, 2.0), ("2024-09-01", 3.0, None)]


def test_calendar_csv_round_trip(spark, scratch):
    sched = schedule(spark, [(7, "2024-05-01", 1.0, 2.5)])
    cal = calendars.learner_calendar(spark, sched, feeds(spark, []), 7)
    out = os.path.join(scratch, "calendar")
    calendars.write_calendar_csv(cal, out)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        calendars.write_calendar_csv(cal, out)
    files = glob.glob(os.path.join(out, "*.csv"))
    assert len(files) == 1
    lines = open(files[0], encoding="utf-8").read().splitlines()
    assert lines[0] == "date,weekday_name,is_holiday,holiday_name,hours"
    assert lines[1] == "2024-04-01,Monday,false,,"
    assert lines[5] == "2024-04-05,Friday,false,,"
    assert lines[6] == "2024-04-06,Saturday,true,週末,"
    assert lines[31] == "2024-05-01,Wednesday,false,,1.0"
    assert lines[34] == "2024-05-04,Saturday,true,週末,2.5"
    assert len(lines) == 366
    expected = [",".join(r) for r in calendars.calendar_text(cal).orderBy("date").collect()]
    assert lines[1:] == expected


def test_ingest_study_log_never_mixes_two_runs(spark, scratch):
    rows = [
        (1, 10, 1, "2024/04/01 (月)", "国語", 1.0, 2.0, None, T0, T0),
        (1, 10, 1, "2024/04/01 (月)", "国語", 1.0, 2.0, None, T0, T0),  # redelivered copy
        (1, 10, 2, "2024/4/1 (月)", "国語", 1.0, 2.0, None, T0, T0),
        (1, 10, 3, None, "国語", 1.0, 2.0, None, T0, T0),
        (1, 10, 4, "2024/04/02 (火)", None, 1.0, 2.0, "memo", T0, T0),
    ]
    log = spark.createDataFrame(rows, LOG)
    entries, quarantine = os.path.join(scratch, "entries"), os.path.join(scratch, "quarantine")
    ingest_study_log(log, entries, quarantine)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        ingest_study_log(log, entries, quarantine)
    assert spark.read.parquet(entries).count() == 1
    reasons = sorted((r["line_no"], r["reason"]) for r in spark.read.parquet(quarantine).collect())
    assert reasons == [(2, "bad_date"), (3, "null_date"), (4, "null_category")]
    assert spark.read.parquet(entries).where(F.col("date") == dt.date(2024, 4, 1)).count() == 1


def test_schedule_file_to_calendar_file_for_one_person(spark, scratch):
    """A single schedule file (no learner column) and landed holiday files give the calendar CSV."""
    from hourbook.sources.holidays import read_holiday_files

    sched_path = os.path.join(scratch, "training_schedule.csv")
    with open(sched_path, "w") as fh:
        fh.write("apply_start_dt,weekday_time,holiday_time\n2023-04-01,1,2\n2024-09-01,3,6\n2024-11-09,4,7\n")
    holidays = os.path.join(scratch, "holidays")
    os.makedirs(holidays)
    with open(os.path.join(holidays, "2024.json"), "w", encoding="utf-8") as fh:
        fh.write('{"year": 2024, "holidays": [{"date": "2024-05-06", "name": "振替休日"}]}')
    cal = calendars.target_calendar(spark, read_schedule(spark, sched_path), read_holiday_files(spark, holidays), keys=())
    assert cal.columns == calendars.CALENDAR_COLUMNS
    # Made-up holiday on a Monday of the first segment: 196 planned hours become 197.
    assert cal.count() == 365 and cal.agg(F.sum("hours")).first()[0] == 1159.0
    out = os.path.join(scratch, "calendar")
    calendars.write_calendar_csv(cal, out)
    lines = open(glob.glob(os.path.join(out, "*.csv"))[0], encoding="utf-8").read().splitlines()
    assert lines[36] == "2024-05-06,Monday,true,振替休日,2.0"


def test_activity_log_file_to_report_for_one_person(spark, scratch):
    """A plain log file: no delivery keys, so repeated lines add up (entries made up for the test)."""
    from hourbook.plans import reports

    path = os.path.join(scratch, "study.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("﻿日付,科目,実績時間,目標時間\n")
        fh.write("2024/04/01 (月),国語,2,1\n2024/04/01 (月),国語,2,1\n2024/04/02 (火),数学,1,1.5\n")
        fh.write("2024/04/08 (月),数学,3,1.5\n2024/03/31 (日),数学,9,1\n")
    log = read_activity_log(spark, path)
    got = {
        (r["grain"], r["week"], r["category"]): (r["actual_total"], r["target_total"], r["achievement_rate"])
        for r in reports.study_summaries(log, keys=()).collect()
    }
    assert got == {
        ("detail", "24年14週", "国語"): (4.0, 2.0, 200.0),
        ("detail", "24年14週", "数学"): (1.0, 1.5, 66.7),
        ("week", "24年14週", "合計"): (5.0, 3.5, 142.9),
        ("period", None, "国語"): (4.0, 2.0, 200.0),
        ("period", None, "数学"): (1.0, 1.5, 66.7),
    }


def test_reports_read_the_ingested_entries_table_like_the_raw_log(spark, scratch, data_dir):
    from hourbook.plans import calendars as cal_plans
    from hourbook.plans import reports
    from hourbook.sources.tables import read_table
    from tests.oracle import rows_of_spark

    raw = read_table(spark, os.path.join(data_dir, "odd"), "study_log")
    entries, quarantine = os.path.join(scratch, "entries"), os.path.join(scratch, "quarantine")
    ingest_study_log(raw, entries, quarantine)
    clean = spark.read.parquet(entries)
    for report in (reports.weekly_detail, reports.fiscal_period_total, reports.study_summaries, reports.longest_study_streak):
        assert rows_of_spark(report(clean)) == rows_of_spark(report(raw)), report.__name__
    assert rows_of_spark(cal_plans.week_label_days(clean)) == rows_of_spark(cal_plans.week_label_days(raw))
