"""Jobs that write tables: no write touches an earlier one (rows are made up)."""

import datetime as dt
import os

import pytest
from pyspark.errors import AnalysisException

from hourbook.plans import reports
from hourbook.sources.holidays import write_holidays
from hourbook.sources.schedule import write_resolved_schedule
from hourbook.sources.uploads import ingest_log_uploads
from tests.test_calendar import feeds, payload, schedule
from tests.test_io import LOG
from tests.test_uploads import HEADER, uploads

T0 = dt.datetime(2024, 4, 8, 9, 0)


def test_study_report_tables(spark, scratch):
    rows = [
        (1, 1, 1, "2024/04/01 (月)", "国語", 2.0, 1.0, None, T0, T0),
        (1, 1, 2, "2024/04/07 (日)", "国語", 1.0, 1.0, None, T0, T0),
        (1, 1, 3, "2024/04/07 (日)", "数学", 1.0, 0.0, None, T0, T0),
        (1, 1, 3, "2024/04/07 (日)", "数学", 1.0, 0.0, None, T0, T0),
        (1, 2, 1, "2024/04/08 (月)", "国語", 5.0, 1.0, None, T0, T0),
    ]
    log = spark.createDataFrame(rows, LOG)
    reports.write_study_report(log, scratch)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        reports.write_study_report(log, scratch)
    def read(name):
        return spark.read.parquet(os.path.join(scratch, name))

    detail = {(r["week"], r["category"]): (r["actual_total"], r["achievement_rate"]) for r in read("weekly_detail").collect()}
    assert detail == {("24年14週", "国語"): (3.0, 150.0), ("24年14週", "数学"): (1.0, None)}
    total = read("weekly_total").collect()
    assert [(r["week"], r["actual_total"], r["target_total"], r["category"]) for r in total] == [("24年14週", 4.0, 2.0, "合計")]
    assert read("period_total").count() == 2
    pair = sorted((r["period"], r["hours"][0], r["rates"][0]) for r in read("actual_target_rows").collect())
    assert pair == [("24年14週 実績", 3.0, 150.0), ("24年14週 目標", 2.0, 150.0)]


def test_upload_ingest_tables(spark, scratch):
    ups = uploads(spark, [HEADER + "\n2024/04/01 (月),英語,1,1.5\nbad line\n", None])
    paths = [os.path.join(scratch, p) for p in ("entries", "quarantine", "unreadable")]
    ingest_log_uploads(ups, *paths)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        ingest_log_uploads(ups, *paths)
    assert spark.read.parquet(paths[0]).count() == 1
    assert [tuple(r) for r in spark.read.parquet(paths[1]).select("line_no", "raw", "reason").collect()] == [(2, "bad line", "fields")]
    assert [r["content_state"] for r in spark.read.parquet(paths[2]).collect()] == ["null"]


def test_schedule_and_holiday_loads(spark, scratch):
    sched = schedule(spark, [(1, "2024-04-01", 1.0, 2.0), (1, "2024/04/01", 1.0, 2.0), (1, "", 1.0, 2.0)])
    write_resolved_schedule(sched, os.path.join(scratch, "schedule"), os.path.join(scratch, "schedule_bad"))
    assert spark.read.parquet(os.path.join(scratch, "schedule")).count() == 1
    bad = sorted(r["reason"] for r in spark.read.parquet(os.path.join(scratch, "schedule_bad")).collect())
    assert bad == ["bad_date", "empty_date"]
    f = feeds(spark, [(1, 2024, T0, 200, payload(2024, [("2024-05-03", "憲法の日")])), (2, 2025, T0, 503, "{}")])
    write_holidays(f, 2024, os.path.join(scratch, "holidays"), os.path.join(scratch, "rejects"))
    assert [tuple(r) for r in spark.read.parquet(os.path.join(scratch, "holidays")).collect()] == [(dt.date(2024, 5, 3), "憲法の日")]
    assert [tuple(r) for r in spark.read.parquet(os.path.join(scratch, "rejects")).collect()] == [(2, 2025, "status")]


def test_calendar_table_is_partitioned_by_date_with_a_quarantine(spark, scratch):
    from hourbook.plans.calendars import write_target_calendar

    sched = schedule(spark, [(1, "2024-01-01", 1.0, 2.0), (2, "2024-13-01", 1.0, 2.0)])
    cal, bad = os.path.join(scratch, "calendar"), os.path.join(scratch, "bad")
    write_target_calendar(spark, sched, feeds(spark, []), cal, bad)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_target_calendar(spark, sched, feeds(spark, []), cal, bad)
    assert len([d for d in os.listdir(cal) if d.startswith("date=")]) == 365
    assert spark.read.parquet(cal).count() == 365
    assert [r["learner_id"] for r in spark.read.parquet(bad).collect()] == [2]
