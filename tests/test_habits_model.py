"""Reports on study habits, plan history and catching up, against plain Python models."""

import datetime as dt
import itertools
import math
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from hourbook.plans import jobs
from hourbook.plans.habits import steady_runs
from hourbook.plans.upload_changes import kept_in_order
from hourbook.sources.tables import read_table
from tests.test_plan_model import DAYS, FIRST, LAST, Model, case, day, found

MINUTE = dt.timedelta(minutes=1)


def close(a, b):
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)


def test_plan_history_equals_a_calendar_at_every_moment(spark, case):
    root, model = case
    moments = {f.fetched_at for f in model.feeds} | {r.recorded_at for r in model.schedule}
    own = defaultdict(set)
    for r in model.schedule:
        own[r.learner_id].add(r.recorded_at)
    fetched = moments - {r.recorded_at for r in model.schedule}
    just_after = {m: m + dt.timedelta(microseconds=1) for m in moments}
    holidays = {m: model.holidays(just_after[m]) for m in moments}
    expected = {}
    for learner, when in own.items():
        last = {}
        for moment in sorted(when | fetched):
            points = {}
            rows = [r for r in model.schedule if r.learner_id == learner]
            part = Model.__new__(Model)
            part.schedule = rows
            points = part.points(just_after[moment]).get(learner)
            if not points:
                continue
            for date, (_, hours) in Model.calendar(points, holidays[moment]).items():
                if date not in last or last[date] != hours:
                    expected[learner, date, moment] = hours
                last[date] = hours
        if len(expected) > 60_000:
            break
    learners = {k[0] for k in expected}
    rows = jobs.plan_history_job(spark, root).where(f"learner_id in ({','.join(map(str, learners)) or 'null'})").collect()
    assert {tuple(r)[:3]: r.hours for r in rows} == expected and len(rows) == len(expected)
    following = defaultdict(list)
    for learner, date, moment in sorted(expected):
        following[learner, date].append(moment)
    for r in rows:
        later = [m for m in following[r.learner_id, r.date] if m > r.known_from]
        assert r.known_to == min(later, default=None)


def test_catch_up_fills_days_evenly(spark, case):
    root, model = case
    names, start = model.holidays(), dt.date(2025, 1, 1)
    rows = found(jobs.catch_up_plan_job(spark, root), 2)
    points = model.points()
    assert {k[0] for k in rows} == set(points) and len(rows) == 90 * len(points)
    for learner, own in points.items():
        planned = {d: max(h or 0, 0) for d, (_, h) in model.calendar(own, names).items()}
        studied = sum(h for (who, d), h in model.logged.items() if who == learner and FIRST <= d < start)
        missed = max(sum(h for d, h in planned.items() if d < start) - studied, 0)
        left = [planned[d] for d in DAYS if d >= start]
        low, high = 0.0, max(left)
        for _ in range(60):
            middle = (low + high) / 2
            low, high = (middle, high) if sum(min(p, middle) for p in left) < missed else (low, middle)
        for date in (d for d in DAYS if d >= start):
            own_planned, extra, unmet = rows[learner, date]
            assert close(own_planned, round(planned[date], 5)) and abs(extra - min(planned[date], high)) < 2e-5
            assert abs(unmet - max(missed - sum(left), 0)) < 2e-5


def entries(spark, root):
    out = {}
    for r in read_table(spark, root, "study_log").collect():
        date = day((r.date_text or "")[:10], "/")
        if date and r.category is not None:
            out[r.batch_id, r.line_no] = (r.learner_id, date, r.category, r.actual, r.target, r.logged_at)
    return out.values()


def test_sittings(spark, case):
    root, _ = case
    by_learner = defaultdict(list)
    for learner, date, _, actual, _, at in entries(spark, root):
        by_learner[learner].append((at, date, actual or 0))
    expected = {}
    for learner, rows in by_learner.items():
        sittings = []
        for row in sorted(rows):
            if not sittings or row[0] - sittings[-1][-1][0] >= 30 * MINUTE:
                sittings.append([])
            sittings[-1].append(row)
        for s in sittings:
            days = {d for _, d, _ in s}
            expected[learner, s[0][0]] = (s[-1][0], len(s), len(days), min(days), round(float(sum(h for *_, h in s)), 5))
    assert found(jobs.logging_sittings_job(spark, root), 2) == expected


def test_a_sitting_crosses_midnight_and_ends_after_half_an_hour(spark, scratch):
    # Times made up for the test: 23:50, 00:10 and 00:39:59 belong together, 01:09:59 does not.
    times = [dt.datetime(2024, 5, 1, 23, 50), dt.datetime(2024, 5, 2, 0, 10), dt.datetime(2024, 5, 2, 0, 39, 59), dt.datetime(2024, 5, 2, 1, 9, 59)]
    rows = [(1, 1, n, f"2024/05/0{1 + n % 2} (水)", "国語", 1.0, 1.0, None, at, at) for n, at in enumerate(times)]
    from hourbook.plans.habits import logging_sittings
    from hourbook.sources.tables import SCHEMAS

    found_rows = logging_sittings(spark.createDataFrame(rows, SCHEMAS["study_log"])).orderBy("started_at").collect()
    assert [(r.started_at, r.ended_at, r.entries, r.study_days) for r in found_rows] == [(times[0], times[2], 3, 2), (times[3], times[3], 1, 1)]


def best_split(hours, least):
    """The cheapest runs among all possible ones."""
    n, mean = len(hours), np.mean(hours)
    price = 2 * math.log(n) * np.mean((hours - mean) ** 2) if n > 1 else 0
    options = []
    for k in range(n // least):
        for cuts in itertools.combinations(range(least, n), k):
            ends = [0, *cuts, n]
            if all(b - a >= least for a, b in zip(ends, ends[1:])):
                cost = sum(((hours[a:b] - hours[a:b].mean()) ** 2).sum() + price for a, b in zip(ends, ends[1:]))
                options.append((cost, ends[:-1]))
    lowest = min((cost for cost, _ in options), default=0)
    return min(((len(s), s) for cost, s in options if cost <= lowest * (1 + 1e-9)), default=(1, [0]))[1]


def test_steady_runs_are_the_cheapest_ones():
    draw = np.random.default_rng(3)
    for n in [1, 5, 6, 9, 14, 18]:
        for levels in ([5.0], [1.0, 9.0], [2.0, 8.0, 3.0]):
            hours = np.repeat(levels, -(-n // len(levels)))[:n] + draw.integers(0, 3, n) * 0.5
            assert steady_runs(hours, 3) == best_split(hours, 3)
    assert steady_runs(np.full(40, 0.1 + 0.2)) == [0]
    assert steady_runs(np.repeat([1.0, 5.0], 20)) == [0, 20]


def test_level_shifts_cover_all_weeks(spark, case):
    root, _ = case
    weeks = defaultdict(lambda: defaultdict(float))
    for learner, date, _, actual, *_ in entries(spark, root):
        weeks[learner][date - dt.timedelta(days=date.weekday())] += actual or 0
    rows = defaultdict(list)
    for r in jobs.level_shifts_job(spark, root).orderBy("learner_id", "first_week").collect():
        rows[r.learner_id].append(r)
    assert rows.keys() == weeks.keys()
    for learner, own in weeks.items():
        at, before = min(own), None
        for r in rows[learner]:
            assert r.first_week == at
            count = (r.last_week - at).days // 7 + 1
            usual = sum(own.get(at + dt.timedelta(weeks=k), 0) for k in range(count)) / count
            assert close(r.usual_hours, usual) and (r.change is None if before is None else close(r.change, usual - before))
            at, before = r.last_week + dt.timedelta(weeks=1), usual
        assert at == max(own) + dt.timedelta(weeks=1)


def test_survival(spark, case):
    root, _ = case
    spans = defaultdict(list)
    for learner, date, *_ in entries(spark, root):
        if date <= LAST:
            spans[learner].append(date)
    lengths = defaultdict(list)
    for r in read_table(spark, root, "learners").collect():
        if r.learner_id in spans:
            left = r.status == "left"
            end = max(spans[r.learner_id]) if left else LAST
            lengths[r.cohort].append(((end - min(spans[r.learner_id])).days // 7, left))
    expected = {}
    for cohort, own in lengths.items():
        share = 1.0
        for week in range(max(n for n, _ in own) + 1):
            at_risk, stopped = sum(n >= week for n, _ in own), sum(n == week and left for n, left in own)
            share *= 1 - stopped / at_risk
            expected[cohort, week] = (at_risk, stopped, round(share, 5))
    assert found(jobs.learner_survival_job(spark, root), 2) == expected


def test_subject_combinations(spark, case):
    root, _ = case
    days = defaultdict(set)
    for learner, date, category, actual, *_ in entries(spark, root):
        if (actual or 0) > 0:
            days[learner, date].add(category)
    counts = Counter(s for own in days.values() for k in range(1, len(own) + 1) for s in itertools.combinations(sorted(own, key=str.encode), k))
    n = len(days)
    expected = {s: c for s, c in counts.items() if len(s) > 1 and 100 * c >= n}
    rows = {tuple(r.subjects): r for r in jobs.subject_combinations_job(spark, root).collect()}
    assert {s: r.days for s, r in rows.items()} == expected
    for s, r in rows.items():
        assert close(r.share, r.days / n) and close(r.lift, r.share / math.prod(counts[x,] / n for x in s))


def test_rates_to_date(spark, case):
    root, _ = case
    sums = defaultdict(lambda: [0.0, 0.0])
    for learner, date, _, actual, target, _ in entries(spark, root):
        if FIRST <= date <= LAST:
            own = sums[date.strftime("%Y%W"), learner]
            own[0], own[1] = own[0] + (actual or 0), own[1] + (target or 0)
    weeks, so_far, expected = defaultdict(list), [], {}
    for (week, _), (actual, target) in sums.items():
        if target:
            weeks[week].append(math.floor(actual / target * 1000 + 0.5) / 10)
    for week in sorted(weeks):
        so_far = sorted(so_far + weeks[week])
        expected[f"{week[2:4]}年{week[4:]}週"] = so_far
    rows = {r.week: r for r in jobs.rate_quantiles_to_date_job(spark, root).collect()}
    assert {w: r.rates for w, r in rows.items()} == {w: len(all_rates) for w, all_rates in expected.items()}
    for week, rates in expected.items():
        n = len(rates)
        for share, value in ((0.5, rows[week].p50), (0.9, rows[week].p90)):
            rank = math.ceil(share * n)
            low, high = (rates[min(max(round(rank + side * 0.01 * n), 1), n) - 1] for side in (-1, 1))
            assert low - 0.11 <= value <= high + 0.11


def common_in_order(a, b):
    row = [0] * (len(b) + 1)
    for x in a:
        new = [0]
        for k, y in enumerate(b):
            new.append(row[k] + 1 if x == y else max(new[k], row[k + 1]))
        row = new
    return row[-1]


def test_kept_lines_equal_the_longest_common_order():
    draw = random.Random(2)
    for _ in range(300):
        a, b = ([draw.choice("abcd") for _ in range(draw.randint(0, 12))] for _ in range(2))
        assert kept_in_order(a, b) == common_in_order(a, b)


def test_upload_changes(spark, case):
    root, model = case
    files, expected = defaultdict(list), {}
    for u in sorted(model.uploads, key=lambda u: (u.uploaded_at, u.upload_id)):
        lines = [line.removesuffix("\r") for line in (u.content or "").removeprefix("﻿").split("\n")[1:]]
        files[u.learner_id].append((u.upload_id, [line for line in lines if line]))
    for learner, own in files.items():
        for (old_id, old), (new_id, new) in zip(own, own[1:]):
            kept, common = common_in_order(old, new) if len(old) * len(new) < 10**6 else None, (Counter(old) & Counter(new)).total()
            expected[learner, new_id, old_id] = (kept, common, len(new) - common, len(old) - common)
    rows = found(jobs.upload_changes_job(spark, root), 3)
    assert rows.keys() == expected.keys()
    for key, (kept, moved, added, removed) in rows.items():
        assert (expected[key][0] in (None, kept), kept + moved, added, removed) == (True, *expected[key][1:])


def test_log_sheets_split_each_day(spark, case):
    root, model = case
    known = {r.category for r in read_table(spark, root, "subjects").collect()}
    targets = defaultdict(lambda: defaultdict(float))
    for learner, _, category, _, target, _ in entries(spark, root):
        if category in known:
            targets[learner][category] += target or 0
    sheets = defaultdict(dict)
    for r in jobs.next_year_log_sheets_job(spark, root).collect():
        sheets[r.learner_id, r.date_text][r.category] = r.target
    parts = {who: {c: t for c, t in own.items() if t > 0} for who, own in targets.items()}
    learners = {who for who in model.points() if parts.get(who)}
    assert {who for who, _ in sheets} == learners and len(sheets) == 365 * len(learners)
    for (who, text), own in sheets.items():
        date = dt.date(*map(int, text[:10].split("/")))
        assert text[10:] == f" ({'月火水木金土日'[date.weekday()]})" and own.keys() == parts[who].keys()
        whole, hours = sum(parts[who].values()), sum(own.values())
        assert all(close(own[c], hours * t / whole) for c, t in parts[who].items())


def expected_silences(model, heard):
    names, out = model.holidays(), {}
    for learner, points in model.points().items():
        run = []
        calendar = model.calendar(points, names)
        for date in [*DAYS, None]:
            if date is None or date in heard[learner]:
                planned = [d for d in run if (calendar[d][1] or 0) > 0]
                if len(planned) >= 5:
                    out[learner, run[0]] = (planned[4], date)
                run = []
            else:
                run.append(date)
    return out


def test_missed_days(spark, case):
    root, model = case
    heard = defaultdict(set)
    for r in read_table(spark, root, "study_log").collect():
        heard[r.learner_id].add(r.uploaded_at.date())
    assert found(jobs.missed_day_alerts_job(spark, root), 2) == expected_silences(model, heard)
