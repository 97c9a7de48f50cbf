"""Calendar and schedule rules on rows built here (holiday names and schedules are made up)."""

import datetime as dt
import json
import random

from pyspark.sql import functions as F

from hourbook.operators.asof import schedule_days
from hourbook.plans import calendars
from hourbook.sources.holidays import feed_rejects, holidays_for_years
from hourbook.sources.schedule import resolve_change_points

SCHEDULE = "learner_id bigint, apply_start_dt string, weekday_time double, holiday_time double, recorded_at timestamp_ntz"
FEEDS = "feed_id bigint, feed_year int, fetched_at timestamp_ntz, status_code int, body string"
T0 = dt.datetime(2023, 1, 1, 9, 0)


def schedule(spark, rows):
    return spark.createDataFrame([(r[0], r[1], r[2], r[3], r[4] if len(r) > 4 else T0) for r in rows], SCHEDULE)


def feeds(spark, rows):
    return spark.createDataFrame(rows, FEEDS)


def payload(year, items):
    return json.dumps({"year": year, "holidays": [{"date": d, "name": n} for d, n in items]}, ensure_ascii=False)


def test_sample_schedule_without_holidays(spark):
    sched = schedule(spark, [(1, "2023-04-01", 1.0, 2.0), (1, "2024-09-01", 3.0, 6.0), (1, "2024-11-09", 4.0, 7.0)])
    no_feeds = feeds(spark, [])
    cal = calendars.target_calendar(spark, sched, no_feeds)
    assert cal.count() == 365
    assert cal.agg(F.sum("hours")).first()[0] == 1158.0
    seg = {
        r["segment_start"]: (r["days"], r["weekend_days"], r["hours"])
        for r in calendars.schedule_segment_totals(spark, sched, no_feeds).collect()
    }
    assert seg == {
        dt.date(2023, 4, 1): (153, 43, 196.0),
        dt.date(2024, 9, 1): (69, 19, 264.0),
        dt.date(2024, 11, 9): (143, 42, 698.0),
    }


def test_fiscal_2023_has_366_days(spark):
    sched = schedule(spark, [(1, "2023-01-01", 1.0, 2.0)])
    assert calendars.target_calendar(spark, sched, feeds(spark, []), year=2023).count() == 366


def test_blank_hours_carry_forward_but_not_from_before_the_anchor(spark):
    sched = schedule(
        spark,
        [
            (1, "2023-01-01", 9.0, 9.0),  # before the anchor: never used
            (1, "2024-03-01", 1.0, None),  # anchor with a blank holiday_time
            (1, "2024-06-01", None, 5.0),
        ],
    )
    filled = {r["apply_start_dt"]: (r["weekday_time"], r["holiday_time"]) for r in calendars.schedule_forward_fill(sched).collect()}
    assert filled == {dt.date(2024, 3, 1): (1.0, None), dt.date(2024, 6, 1): (1.0, 5.0)}


def test_latest_recorded_row_wins_and_ties_take_greatest_hours(spark):
    sched = schedule(
        spark,
        [
            (1, "2024-01-01", 1.0, 1.0, T0),
            (1, "2024-01-01", 2.0, 2.0, T0 + dt.timedelta(days=1)),
            (1, "2024-01-01", 2.0, 2.0, T0 + dt.timedelta(days=1)),  # exact repeat
            (2, "2024-01-01", None, 3.0, T0),
            (2, "2024-01-01", 1.0, None, T0),
        ],
    )
    got = {r["learner_id"]: (r["weekday_time"], r["holiday_time"], r["versions"]) for r in resolve_change_points(sched).collect()}
    assert got == {1: (2.0, 2.0, 2), 2: (1.0, None, 2)}


def test_late_start_gives_null_hours_until_the_first_change_point(spark):
    sched = schedule(spark, [(1, "2024-05-01", 1.0, 2.0)])
    cal = calendars.target_calendar(spark, sched, feeds(spark, []))
    nulls = cal.where(F.col("hours").isNull()).agg(F.min("date"), F.max("date"), F.count("*")).first()
    assert tuple(nulls) == (dt.date(2024, 4, 1), dt.date(2024, 4, 30), 30)


def test_start_after_year_end_gives_a_year_of_null_hours_and_no_spine(spark):
    sched = schedule(spark, [(1, "2025-06-01", 1.0, 2.0)])
    cal = calendars.target_calendar(spark, sched, feeds(spark, []))
    assert cal.count() == 365 and cal.where(F.col("hours").isNotNull()).count() == 0
    assert calendars.learner_date_spine(sched).count() == 0


def test_weekend_label_replaces_holiday_name_and_later_payload_wins(spark):
    f = feeds(
        spark,
        [
            (1, 2024, T0, 200, payload(2024, [("2024-04-06", "土曜の祝日"), ("2024-04-10", "古い名前")])),
            (2, 2024, T0 + dt.timedelta(days=30), 200, payload(2024, [("2024-04-10", "新しい名前"), ("2024-04-10", "最後の名前")])),
            (3, 2025, T0, 503, '{"error": "unavailable"}'),
            (4, 2025, T0, 200, '{"year": 2025, "holidays": [{"date": "2025-01-'),
            (5, 2026, T0, 200, '{"year": 2026}'),
            (6, 2022, T0, 200, None),
        ],
    )
    marks = {r["date"]: r for r in calendars.holiday_marks(spark, f).collect()}
    assert marks[dt.date(2024, 4, 6)]["is_holiday"] and marks[dt.date(2024, 4, 6)]["holiday_name"] == "週末"
    assert marks[dt.date(2024, 4, 10)]["holiday_name"] == "最後の名前"
    assert marks[dt.date(2024, 4, 9)]["is_holiday"] is False and marks[dt.date(2024, 4, 9)]["holiday_name"] is None
    reasons = {r["feed_id"]: r["reason"] for r in feed_rejects(f).collect()}
    assert reasons == {3: "status", 4: "unparseable", 5: "no_holidays", 6: "empty"}
    assert holidays_for_years(f, [2024]).count() == 2


def test_interval_expansion_equals_brute_force(spark):
    rng = random.Random(7)
    rows = []
    for learner in range(1, 9):
        for _ in range(rng.randint(1, 8)):
            day = dt.date(2023, 1, 1) + dt.timedelta(days=rng.randint(0, 900))
            wt = rng.choice([None, 1.0, 2.5, 4.0])
            ht = rng.choice([None, 3.0, 6.5])
            rows.append((learner, day.isoformat(), wt, ht, T0 + dt.timedelta(hours=rng.randint(0, 3))))
    sched = schedule(spark, rows)
    start, end = dt.date(2024, 4, 1), dt.date(2025, 3, 31)
    got = {
        (r["learner_id"], r["date"]): (r["weekday_time"], r["holiday_time"])
        for r in schedule_days(resolve_change_points(sched), start, end).collect()
    }
    # Brute force: resolve per learner and date, find the start, fill, look up each day.
    expected = {}
    for learner in {r[0] for r in rows}:
        best = {}
        for r in rows:
            if r[0] != learner:
                continue
            key = (r[4], -1e9 if r[2] is None else r[2], -1e9 if r[3] is None else r[3])
            d = dt.date.fromisoformat(r[1])
            if d not in best or key > best[d][0]:
                best[d] = (key, r[2], r[3])
        dates = sorted(best)
        early = [d for d in dates if d <= start]
        first = early[-1] if early else dates[0]
        wt = ht = None
        filled = {}
        for d in dates:
            if d < first:
                continue
            wt = best[d][1] if best[d][1] is not None else wt
            ht = best[d][2] if best[d][2] is not None else ht
            filled[d] = (wt, ht)
        day = start
        while day <= end:
            past = [d for d in filled if d <= day]
            expected[(learner, day)] = filled[max(past)] if past else (None, None)
            day += dt.timedelta(days=1)
    assert got == expected


def test_landed_holiday_files_flatten_like_fetched_payloads(spark, scratch):
    import os

    from hourbook.sources.holidays import read_holiday_files

    for year, items in [(2024, [("2024-05-03", "記念日")]), (2025, [("2025-01-01", "元日"), ("2025-01-01", "新年")])]:
        with open(os.path.join(scratch, f"{year}.json"), "w", encoding="utf-8") as fh:
            fh.write(payload(year, items))
    f = read_holiday_files(spark, scratch)
    assert sorted(r["feed_year"] for r in f.collect()) == [2024, 2025]
    got = {r["date"]: r["holiday_name"] for r in holidays_for_years(f, [2024, 2025]).collect()}
    assert got == {dt.date(2024, 5, 3): "記念日", dt.date(2025, 1, 1): "新年"}


def test_strict_calendar_refuses_a_late_schedule(spark):
    import pytest

    late = schedule(spark, [(1, "2024-01-01", 1.0, 2.0), (2, "2024-05-01", 1.0, 2.0)])
    with pytest.raises(ValueError):
        calendars.target_calendar(spark, late, feeds(spark, []), strict=True)
    on_time = schedule(spark, [(1, "2024-01-01", 1.0, 2.0)])
    assert calendars.target_calendar(spark, on_time, feeds(spark, []), strict=True).count() == 365
