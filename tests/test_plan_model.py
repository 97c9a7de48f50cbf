"""Reports on plans and the completed log, against a day-by-day model in plain Python."""

import csv
import datetime as dt
import json
import os
import re
from collections import defaultdict

import pytest

from hourbook.plans import jobs
from hourbook.sources.tables import read_table
from tests import small_tables

FIRST, LAST = dt.date(2024, 4, 1), dt.date(2025, 3, 31)
DAYS = [FIRST + dt.timedelta(n) for n in range((LAST - FIRST).days + 1)]
BEGAN = dt.datetime(2024, 4, 1)


def day(text, mark):
    if not text or not re.fullmatch(rf"\d{{4}}{mark}\d\d{mark}\d\d", text, re.ASCII):
        return None
    try:
        return dt.date(*map(int, text.split(mark)))
    except ValueError:
        return None


class Model:
    def __init__(self, spark, root):
        def rows(name):
            return read_table(spark, root, name).collect()

        self.schedule, self.feeds, self.uploads = rows("schedule_changes"), rows("holiday_feeds"), rows("log_uploads")
        self.cohorts = {r.learner_id: r.cohort for r in rows("learners")}
        entries = {}
        for r in rows("study_log"):
            date = day((r.date_text or "")[:10], "/")
            if date and r.category is not None:
                entries[r.batch_id, r.line_no] = (r.learner_id, date, r.category, r.actual, r.target)
        self.entries = entries
        self.logged = defaultdict(float)
        for learner, date, _, actual, _ in entries.values():
            self.logged[learner, date] += actual or 0

    def points(self, before=dt.datetime.max):
        """Per learner, the hours that hold from each date."""
        def rank(r):
            low = float("-inf")
            return r.recorded_at, *(low if v is None else v for v in (r.weekday_time, r.holiday_time))

        best = defaultdict(dict)
        for r in self.schedule:
            date = day(r.apply_start_dt, "-")
            if date and r.recorded_at < before:
                best[r.learner_id][date] = max(best[r.learner_id].get(date, r), r, key=rank)
        return {k: {d: (r.weekday_time, r.holiday_time) for d, r in v.items()} for k, v in best.items()}

    def holidays(self, before=dt.datetime.max):
        names = {}
        for f in sorted(self.feeds, key=lambda f: (f.feed_year, f.fetched_at)):
            if f.status_code != 200 or f.feed_year not in (2024, 2025) or f.fetched_at >= before:
                continue
            try:
                listed = json.loads(f.body or "")["holidays"]
            except (ValueError, KeyError):
                continue
            names |= {day(h["date"], "-"): h["name"] for h in listed if isinstance(h, dict)}
        return names

    @staticmethod
    def calendar(points, holidays):
        """Holiday name and hours of every day."""
        start = max((d for d in points if d <= FIRST), default=min(points, default=None))
        out = {}
        for date in DAYS:
            name = "週末" if date.weekday() >= 5 else holidays.get(date)
            known = [points[d][name is not None] for d in sorted(points) if start <= d <= date]
            out[date] = name, next((v for v in reversed(known) if v is not None), None)
        return out


@pytest.fixture(scope="module", params=["small", "sf0.001", "odd"])
def case(request, spark, data_dir, tmp_path_factory):
    if request.param == "small":
        root = small_tables.write(spark, str(tmp_path_factory.mktemp("tables")))
    else:
        root = os.path.join(data_dir, request.param)
    return root, Model(spark, root)


def found(df, keys):
    rows = {tuple(r)[:keys]: tuple(round(v, 5) if isinstance(v, float) else v for v in tuple(r)[keys:]) for r in df.collect()}
    assert len(rows) == df.count()
    return rows


def test_calendar_revisions(spark, case):
    root, model = case
    old_points, old_names, names = model.points(BEGAN), model.holidays(BEGAN), model.holidays()
    expected = {}
    for learner, points in model.points().items():
        old = model.calendar(old_points[learner], old_names) if learner in old_points else {}
        for date, (name, hours) in model.calendar(points, names).items():
            if date not in old:
                expected[learner, date] = (True, None, name, None, hours)
            elif old[date] != (name, hours):
                expected[learner, date] = (False, old[date][0], name, old[date][1], hours)
    assert found(jobs.calendar_revisions_job(spark, root), 2) == expected


def test_impact_equals_a_calendar_without_the_change_point(spark, case):
    root, model = case
    names, expected = model.holidays(), {}

    def planned(points):
        return sum(hours or 0 for _, hours in model.calendar(points, names).values())

    for learner, points in model.points().items():
        whole = planned(points)
        for date in points:
            rest = planned({d: v for d, v in points.items() if d != date})
            expected[learner, date] = tuple(round(float(v), 5) for v in (whole, rest, whole - rest))
    assert found(jobs.schedule_change_impact_job(spark, root), 2) == expected


def test_balances_and_cohorts(spark, case):
    root, model = case
    names, balances, cohorts = model.holidays(), {}, defaultdict(lambda: [set(), 0.0, 0.0])
    for learner, points in model.points().items():
        planned = actual = 0.0
        since = None
        for date, (_, hours) in model.calendar(points, names).items():
            planned, actual = planned + (hours or 0), actual + model.logged.get((learner, date), 0)
            since = (since or date) if actual - planned < -1e-6 else None
            balances[learner, date] = (*(round(v, 5) for v in (planned, actual, actual - planned)), since)
            group = cohorts[model.cohorts.get(learner), date.strftime("%y年%W週")]
            group[0].add(learner)
            group[1] += hours or 0
            group[2] += model.logged.get((learner, date), 0)
    assert found(jobs.plan_balance_by_day_job(spark, root), 2) == balances
    rows = found(jobs.cohort_plan_attainment_job(spark, root), 2)
    assert {k: (v[0], v[1], v[2], v[4]) for k, v in rows.items()} == {
        k: (len(who), round(p, 5), round(a, 5), round(a - p, 5)) for k, (who, p, a) in cohorts.items()
    }
    for _, planned, actual, rate, _ in rows.values():
        assert rate is None if planned == 0 else abs(rate - 100 * actual / planned) <= 0.0500001


def test_monthly_reports(spark, case):
    root, model = case
    sums = defaultdict(lambda: [0.0, 0.0])
    for learner, date, category, actual, target in model.entries.values():
        week, month = date.strftime("%y年%W週"), date.replace(day=1)
        for key in (("detail", week, category), ("week", week, "合計"), ("period", None, category)):
            sums[learner, month, *key][0] += actual or 0
            sums[learner, month, *key][1] += target or 0
    rows = found(jobs.monthly_study_reports_job(spark, root), 5)
    assert {k: (v[0], v[1], v[3]) for k, v in rows.items()} == {
        k: (round(a, 5), round(t, 5), round(a - t, 5)) for k, (a, t) in sums.items()
    }


def test_complete_log(spark, case):
    root, model = case
    expected = {("log", *k): v for k, v in model.entries.items()}
    delivered, latest = {v[:2] for v in model.entries.values()}, {}
    for u in sorted(model.uploads, key=lambda u: (u.uploaded_at, u.upload_id)):
        days = defaultdict(dict)
        for n, line in enumerate((u.content or "").removeprefix("﻿").split("\n")):
            fields = next(csv.reader([line.removesuffix("\r")]), [])
            if n == 0 or len(fields) != 4 or not fields[1]:
                continue
            date, hours = day(fields[0][:10], "/"), [f.strip(" ") for f in fields[2:]]
            if date and all(re.fullmatch(r"(\d+(\.\d+)?)?", h, re.ASCII) for h in hours):
                values = (float(h) if h else None for h in hours)
                days[date]["upload", u.upload_id, n] = (u.learner_id, date, fields[1], *values)
        latest |= {(u.learner_id, date): rows for date, rows in days.items()}
    for key, rows in latest.items():
        if key not in delivered:
            expected |= rows
    assert found(jobs.complete_study_log_job(spark, root), 3) == {
        k: tuple(round(v, 5) if isinstance(v, float) else v for v in row) for k, row in expected.items()
    }
