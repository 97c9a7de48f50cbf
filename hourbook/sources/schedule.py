"""Schedule change points: validation, correction handling and quarantine.

A schedule row holds from its effective date until the learner's next row.
Effective dates must be exact `YYYY-MM-DD`.  The same learner and date may be
entered several times: exact repeats count once, and otherwise the row with
the latest `recorded_at` wins (ties: greatest `weekday_time`, then
`holiday_time`, nulls lowest).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourbook.functions.dates import parse_iso_date

KEY = "learner_id"
DATE = "apply_start_dt"
VALUE_COLUMNS = ["weekday_time", "holiday_time"]


def with_effective_date(schedule: DataFrame) -> DataFrame:
    """Add `date`, the parsed effective day (null when malformed)."""
    return schedule.withColumn("date", parse_iso_date(DATE))


def _with_recorded_at(schedule: DataFrame) -> DataFrame:
    # A schedule file without entry times resolves repeated dates by their hours alone.
    if "recorded_at" in schedule.columns:
        return schedule
    return schedule.withColumn("recorded_at", F.lit(None).cast("timestamp_ntz"))


def valid_change_points(schedule: DataFrame, keys: Sequence[str] = (KEY,)) -> DataFrame:
    """Rows with a well-formed effective date; `apply_start_dt` becomes a date.

    Repeated rows are kept; callers decide how to treat them.
    """
    return (
        with_effective_date(_with_recorded_at(schedule))
        .where(F.col("date").isNotNull())
        .select(*keys, F.col("date").alias(DATE), *VALUE_COLUMNS, "recorded_at")
    )


def quarantined_change_points(schedule: DataFrame) -> DataFrame:
    """Rows whose effective date is malformed, with the reason."""
    return (
        with_effective_date(schedule)
        .where(F.col("date").isNull())
        .drop("date")
        .withColumn(
            "reason",
            F.when(F.col(DATE).isNull() | (F.trim(F.col(DATE)) == ""), "empty_date").otherwise("bad_date"),
        )
    )


def resolve_change_points(schedule: DataFrame, keys: Sequence[str] = (KEY,)) -> DataFrame:
    """One row per learner and effective date: the winning row and `versions`.

    Exact repeats are dropped first (a map-side combine), then each learner
    and date keeps the maximum of (recorded_at, weekday_time, holiday_time),
    which is the winner under the tie rules because struct ordering puts nulls
    lowest.  `versions` is the number of distinct rows for that date.
    """
    valid = valid_change_points(schedule, keys).dropDuplicates()
    winner = F.max(F.struct("recorded_at", *VALUE_COLUMNS)).alias("w")
    return (
        valid.groupBy(*keys, DATE)
        .agg(winner, F.count(F.lit(1)).alias("versions"))
        .select(
            *keys,
            DATE,
            F.col("w.weekday_time").alias("weekday_time"),
            F.col("w.holiday_time").alias("holiday_time"),
            F.col("w.recorded_at").alias("recorded_at"),
            "versions",
        )
    )


def write_resolved_schedule(schedule: DataFrame, resolved_path: str, quarantine_path: str) -> None:
    """Write the resolved schedule and the quarantine of malformed rows, each as a new table."""
    resolve_change_points(schedule).write.parquet(resolved_path)
    quarantined_change_points(schedule).write.parquet(quarantine_path)
