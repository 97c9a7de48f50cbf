"""Queries without an exact SQL statement, checked against exact brute-force results."""

import math
import os

import pytest
from pyspark.sql import functions as F

from hourbook.plans import jobs, reports
from hourbook.sources.study_log import dated_rows
from hourbook.sources.tables import read_table


@pytest.fixture(params=["sf0.01", "odd"])
def root(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


def test_active_learners_within_five_percent(spark, root):
    got = {r["week"]: (r["active_learners"], r["entries"]) for r in jobs.approx_active_learners_job(spark, root).collect()}
    rows = reports.with_week(dated_rows(read_table(spark, root, "study_log"), ["learner_id", "date"]))
    exact = {
        r["week"]: (r["n"], r["e"])
        for r in rows.groupBy("week").agg(F.count_distinct("learner_id").alias("n"), F.count("*").alias("e")).collect()
    }
    assert set(got) == set(exact)
    for week, (n, e) in exact.items():
        assert got[week][1] == e
        assert abs(got[week][0] - n) <= 0.05 * n, week


def test_rate_quantiles_rank_within_one_percent(spark, root):
    got = {r["week"]: r for r in jobs.approx_weekly_rate_quantiles_job(spark, root).collect()}
    totals = jobs.weekly_total_job(spark, root).where(F.col("achievement_rate").isNotNull())
    rates = {}
    for r in totals.select("week", "achievement_rate").collect():
        rates.setdefault(r["week"], []).append(r["achievement_rate"])
    assert set(got) == set(rates)
    for week, values in rates.items():
        values.sort()
        n = len(values)
        assert got[week]["learners"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            target = math.ceil(q * n)
            value = got[week][col]
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert ranks, (week, col)
            assert min(abs(r - target) for r in ranks) <= max(0.01 * n, 1), (week, col)
