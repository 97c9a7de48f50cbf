"""Report shapes on log rows built here (made up for the test)."""

import datetime as dt

from hourbook.plans import reports
from tests.test_io import LOG

T0 = dt.datetime(2024, 4, 8, 9, 0)
SUBJECTS = "category string, sort_order int, label_en string, color string"


def log(spark, rows):
    return spark.createDataFrame(
        [(lid, b, n, d, c, a, t, None, T0, T0) for lid, b, n, d, c, a, t in rows], LOG
    )


def test_pivot_leaves_absent_subjects_null_and_zero_targets_without_rate(spark):
    df = reports.weekly_pivot(
        log(spark, [(1, 1, 1, "2024/04/01 (月)", "国語", 2.0, 0.0), (1, 1, 2, "2024/04/08 (月)", "数学", None, None)])
    )
    rows = {r["week"]: r.asDict() for r in df.collect()}
    assert rows["24年14週"]["actual_language"] == 2.0 and rows["24年14週"]["rate_language"] is None
    assert rows["24年14週"]["actual_math"] is None and rows["24年14週"]["target_math"] is None
    assert rows["24年15週"]["actual_math"] == 0.0 and rows["24年15週"]["rate_math"] is None


def test_unknown_subjects_come_last_in_byte_order(spark):
    subjects = spark.createDataFrame(
        [("国語", 1, "Language", "#c0504d"), ("数学", 2, "Mathematics", None)], SUBJECTS
    )
    entries = [
        (1, 1, i, "2024/05/01 (水)", c, 1.0, 1.0)
        for i, c in enumerate(["音楽", "数学", " 数学", "国語", "美術"], start=1)
    ]
    df = reports.display_ordered_totals(log(spark, entries), subjects)
    order = [r["category"] for r in df.orderBy("position").collect()]
    assert order == ["国語", "数学", " 数学", "美術", "音楽"]


def test_weekly_totals_reconcile_with_detail(spark):
    rows = [(1, 1, i, f"2024/04/0{i} (x)", ["国語", "数学", "英語"][i % 3], float(i), 1.5) for i in range(1, 9)]
    detail = reports.weekly_detail(log(spark, rows))
    total = reports.weekly_total(log(spark, rows))
    by_week = {}
    for r in detail.collect():
        by_week[r["week"]] = by_week.get(r["week"], 0.0) + r["actual_total"]
    assert {r["week"]: r["actual_total"] for r in total.collect()} == by_week
    assert {r["category"] for r in total.collect()} == {"合計"}


def test_report_period_grains(spark):
    rows = [
        (1, 1, 1, "2024/03/31 (日)", "国語", 9.0, 1.0),
        (1, 1, 2, "2024/04/01 (月)", "国語", 1.0, 2.0),
        (1, 1, 3, "2024/04/07 (日)", "国語", 1.0, 2.0),
        (1, 1, 4, "2024/04/08 (月)", "国語", 9.0, 1.0),
    ]
    got = {(r["grain"], r["week"], r["category"]): r["achievement_rate"] for r in reports.study_summaries(log(spark, rows)).collect()}
    assert got == {("detail", "24年14週", "国語"): 50.0, ("week", "24年14週", "合計"): 50.0, ("period", None, "国語"): 50.0}


def test_maps_hold_any_number_of_subject_texts(spark):
    texts = [f"s{k}" for k in range(600)] + ["Math", "math"]
    rows = [(1, 1, k, "2024/04/01 (月)", text, float(k), 1.0) for k, text in enumerate(texts)]
    (row,) = reports.weekly_category_maps(log(spark, rows)).collect()
    assert row["actual"] == {text: float(k) for k, text in enumerate(texts)}
    assert row["rate"]["math"] == 60100.0


def test_weekly_tables_of_a_report_period(spark):
    rows = [
        (1, 1, 1, "2024/03/31 (日)", "国語", 9.0, 1.0),
        (1, 1, 2, "2024/04/01 (月)", "習字", 1.0, 2.0),
        (1, 1, 3, "2024/04/08 (月)", "国語", 9.0, 1.0),
    ]
    week = (dt.date(2024, 4, 1), dt.date(2024, 4, 7))
    for report in (reports.weekly_detail, reports.weekly_total, reports.weekly_stacked_series, reports.weekly_total_series):
        assert {r["week"] for r in report(log(spark, rows), period=week).collect()} == {"24年14週"}
    assert reports.weekly_pivot(log(spark, rows), period=week).count() == 0


def test_study_report_table_has_subjects_outside_the_core(spark, scratch):
    rows = [(1, 1, 1, "2024/04/01 (月)", "習字", 1.0, 2.0), (1, 1, 2, "2024/04/01 (月)", "国語", 3.0, 2.0)]
    reports.write_study_report(log(spark, rows), scratch)
    written = spark.read.parquet(f"{scratch}/actual_target_rows").orderBy("period").collect()
    assert [(r["subjects"], r["hours"]) for r in written] == [(["国語", "習字"], [3.0, 1.0]), (["国語", "習字"], [2.0, 2.0])]


def test_results_do_not_depend_on_partitioning(spark, data_dir):
    import os

    from hourbook.plans import calendars
    from hourbook.sources.tables import read_table
    from tests.oracle import rows_of_spark

    root = os.path.join(data_dir, "odd")
    raw = read_table(spark, root, "study_log")
    sched = read_table(spark, root, "schedule_changes")
    feeds = read_table(spark, root, "holiday_feeds")
    one, many = raw.coalesce(1), raw.repartition(7)
    for report in (reports.weekly_detail, reports.study_summaries, reports.sorted_weekly_report):
        assert rows_of_spark(report(one)) == rows_of_spark(report(many)), report.__name__
    assert rows_of_spark(calendars.target_calendar(spark, sched.coalesce(1), feeds)) == rows_of_spark(
        calendars.target_calendar(spark, sched.repartition(5), feeds)
    )


def test_period_totals_equal_the_sum_of_their_weeks(spark, data_dir):
    import datetime as dt2
    import os

    from hourbook.sources.tables import read_table

    raw = read_table(spark, os.path.join(data_dir, "odd"), "study_log")
    start, end = dt2.date(2024, 4, 1), dt2.date(2024, 4, 28)  # four whole Monday-to-Sunday weeks
    period = {(r["learner_id"], r["category"]): r["actual_total"] for r in reports.period_total(raw, start, end).collect()}
    summed = {}
    for r in reports.study_summaries(raw, start, end).where("grain = 'detail'").collect():
        key = (r["learner_id"], r["category"])
        summed[key] = summed.get(key, 0.0) + r["actual_total"]
    assert period.keys() == summed.keys()
    for key, value in period.items():
        assert abs(value - summed[key]) < 1e-9
