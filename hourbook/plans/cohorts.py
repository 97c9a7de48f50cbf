"""Attainment per cohort of learners.

Entries are first summed per learner (a partial-then-final aggregation that
collapses even the busiest learner to a few rows), and only those sums are
joined to the learner dimension and re-summed per cohort.  Sums of sums are
exact for the half-hour values of the log; rates are still ratios of sums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourbook.functions.dates import fiscal_year_bounds
from hourbook.functions.metrics import total
from hourbook.operators.attainment import attainment_measures
from hourbook.plans.reports import REPORT_FISCAL_YEAR, WEEK_KEYS, label_weeks, with_week_keys
from hourbook.sources.study_log import log_entries


def _cohort_totals(per_learner: DataFrame, learners: DataFrame, by: list[str]) -> DataFrame:
    joined = per_learner.join(learners.select("learner_id", "cohort"), "learner_id", "left")
    sums = joined.groupBy("cohort", *by).agg(
        F.count(F.lit(1)).alias("learners"),
        F.sum("a").alias("actual_total"),
        F.sum("t").alias("target_total"),
    )
    return sums.select("cohort", *by, "learners", "actual_total", "target_total", *attainment_measures())


def cohort_fiscal_attainment(log: DataFrame, learners: DataFrame, year: int = REPORT_FISCAL_YEAR) -> DataFrame:
    """Per cohort and subject over the fiscal year: learners, sums, rate, variance."""
    start, end = fiscal_year_bounds(year)
    per_learner = (
        log_entries(log, period=(start, end))
        .groupBy("learner_id", "category")
        .agg(total("actual").alias("a"), total("target").alias("t"))
    )
    return _cohort_totals(per_learner, learners, ["category"])


def cohort_weekly_attainment(log: DataFrame, learners: DataFrame) -> DataFrame:
    """Per cohort and week over all subjects: learners, sums, rate, variance."""
    per_learner = (
        with_week_keys(log_entries(log))
        .groupBy("learner_id", *WEEK_KEYS)
        .agg(total("actual").alias("a"), total("target").alias("t"))
    )
    return label_weeks(_cohort_totals(per_learner, learners, WEEK_KEYS), ["cohort"])
