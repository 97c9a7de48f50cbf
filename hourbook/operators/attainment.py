"""Attainment aggregation: sums of actual and target, rate and variance per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourbook.functions.metrics import achievement_rate, over_target, total

MEASURES = ["actual_total", "target_total", "achievement_rate", "over_target"]

# Category tag of the weekly total rows ("total").
TOTAL_LABEL = "合計"


def attainment_measures(actual: str = "actual_total", target: str = "target_total") -> list[Column]:
    """Rate and variance columns computed from two summed columns."""
    return [
        achievement_rate(actual, target).alias("achievement_rate"),
        over_target(actual, target).alias("over_target"),
    ]


def attainment(
    entries: DataFrame,
    by: Sequence[str],
    actual: str = "actual",
    target: str = "target",
    extra: Sequence[Column] = (),
) -> DataFrame:
    """Group by `by`: actual_total, target_total (nulls as 0), achievement_rate, over_target.

    One shuffle on the group keys; Spark sums partially before it, so hot
    learners or weeks never move more than one partial row per task.
    """
    sums = entries.groupBy(*by).agg(
        total(actual).alias("actual_total"), total(target).alias("target_total"), *extra
    )
    extra_names = [c for c in sums.columns if c not in set(by) | {"actual_total", "target_total"}]
    return sums.select(*by, *extra_names, "actual_total", "target_total", *attainment_measures())


def tag_total(df: DataFrame, label: str = TOTAL_LABEL, column: str = "category") -> DataFrame:
    """Append a constant category column as the last column."""
    return df.withColumn(column, F.lit(label))
