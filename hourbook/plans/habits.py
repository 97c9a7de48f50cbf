"""How learners study and log over time: sittings, lasting changes, drop-out and subjects studied together."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourbook.functions.dates import fiscal_year_bounds
from hourbook.functions.metrics import total
from hourbook.plans.calendars import CALENDAR_YEAR
from hourbook.session import spread
from hourbook.sources.study_log import log_entries, valid_days

SITTING_GAP = "interval 30 minutes"


def _sitting_starts(rows: DataFrame, keys: list[str], start: str, end: str) -> DataFrame:
    """Number the sittings of each group: a new one starts SITTING_GAP or more after the row before."""
    order = Window.partitionBy(*keys).orderBy(start)
    apart = F.col(start) >= F.lag(end).over(order) + F.expr(SITTING_GAP)
    rows = rows.withColumn("starts", F.coalesce(apart, F.lit(True)).cast("int"))
    return rows.withColumn("sitting", F.sum("starts").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))


def logging_sittings(log: DataFrame) -> DataFrame:
    """Per learner and sitting: when it began and ended, its entries, the days they are for and their hours.

    Entries belong together as long as less than 30 minutes pass between them.
    They are grouped within each day first.  A day then has at most 48 groups, so
    joining them across midnight stays small for a learner with any number of
    entries.
    """
    entries = log_entries(log, ["learner_id", "date", "actual", "logged_at"]).withColumn("logged_on", F.to_date("logged_at"))
    # Tasks sort their rows in memory, so a larger log needs more tasks.
    count = log.count()
    entries = spread(entries, "learner_id", "logged_on", count=count)
    parts = _sitting_starts(entries, ["learner_id", "logged_on"], "logged_at", "logged_at")
    parts = parts.groupBy("learner_id", "logged_on", "sitting").agg(
        F.min("logged_at").alias("started_at"),
        F.max("logged_at").alias("ended_at"),
        F.count(F.lit(1)).alias("entries"),
        F.collect_set("date").alias("days"),
        total("actual").alias("actual_total"),
    )
    parts = spread(parts.drop("sitting"), "learner_id", count=count)
    whole = _sitting_starts(parts, ["learner_id"], "started_at", "ended_at").groupBy("learner_id", "sitting").agg(
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("entries").alias("entries"),
        F.array_distinct(F.flatten(F.collect_list("days"))).alias("days"),
        F.sum("actual_total").alias("actual_total"),
    )
    return whole.select(
        "learner_id",
        "started_at",
        "ended_at",
        "entries",
        F.size("days").cast("bigint").alias("study_days"),
        F.array_min("days").alias("oldest_day"),
        "actual_total",
    )


LEAST_WEEKS = 8
EQUAL_COSTS = 1e-9
STARTS_PER_STEP = 256


def steady_runs(hours: np.ndarray, least: int = LEAST_WEEKS) -> list[int]:
    """Where the runs of weeks begin that describe `hours` best, each by its mean.

    A split costs the squared differences from the means, plus 2 ln(n) times the
    overall variance per run.  Among equal costs, fewer runs win, then earlier starts.
    """
    n = len(hours)
    if n < 2 * least:
        return [0]
    # Sums of decimal hours carry rounding noise that must not count as a difference.
    centred = np.round(hours - np.round(hours.mean(), 9), 9)
    sums, squares = (np.append(0, np.cumsum(x)) for x in (centred, centred**2))
    price = 2 * math.log(n) * max(squares[n] - sums[n] ** 2 / n, 0) / n

    def costs(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Cost of the run between each start and end, infinite if it is too short."""
        starts, weeks = starts[:, None], ends - starts[:, None]
        spread = squares[ends] - squares[starts] - (sums[ends] - sums[starts]) ** 2 / np.maximum(weeks, 1)
        return np.where(weeks >= least, np.maximum(spread, 0) + price, np.inf)

    every = np.arange(n + 1)
    # rest[k][i]: least cost of the weeks from i on in k runs.
    rest = [np.append(np.full(n, np.inf), 0)]
    for _ in range(n // least):
        parts = np.array_split(every, len(every) // STARTS_PER_STEP + 1)
        rest.append(np.concatenate([(costs(starts, every) + rest[-1]).min(1) for starts in parts]))
    limit = min(best[0] for best in rest[1:]) * (1 + EQUAL_COSTS)
    runs = next(k for k in range(1, len(rest)) if rest[k][0] <= limit)
    starts, spent = [0], 0.0
    for k in range(runs - 1, 0, -1):
        cost = costs(np.array(starts[-1:]), every)[0]
        first = int(np.flatnonzero(spent + cost + rest[k] <= limit)[0])
        starts.append(first)
        spent += cost[first]
    return starts


RUNS = "array<struct<first:int,weeks:int,usual:double>>"


def described_runs(weeks: pd.Series) -> pd.Series:
    out = []
    for rows in weeks:
        places, values = np.array([r["week"] for r in rows]), np.array([r["hours"] for r in rows])
        hours = np.zeros(places.max() - places.min() + 1)
        hours[places - places.min()] = values
        starts = steady_runs(hours)
        out.append([(a, b - a, float(hours[a:b].mean())) for a, b in zip(starts, [*starts[1:], len(hours)])])
    return pd.Series(out)


def level_shifts(log: DataFrame) -> DataFrame:
    """Per learner and run of weeks with steady hours: first and last week, usual hours and the change.

    Weeks are named by their Monday and last from the first to the last one with
    entries; weeks without any count as 0.  A learner's weeks are one short list, so
    the runs are found list by list.
    """
    entries = log_entries(log, ["learner_id", "date", "actual"])
    week = F.floor(F.datediff(F.date_sub("date", F.weekday("date")), F.lit(dt.date(1970, 1, 5))) / 7).cast("int")
    weeks = entries.groupBy("learner_id", week.alias("week")).agg(total("actual").alias("hours"))
    lists = weeks.groupBy("learner_id").agg(F.min("week").alias("from"), F.collect_list(F.struct("week", "hours")).alias("weeks"))
    runs = lists.select("learner_id", "from", F.posexplode(F.pandas_udf(described_runs, RUNS)("weeks")).alias("number", "run"))

    def monday(place: F.Column) -> F.Column:
        return F.date_add(F.lit(dt.date(1970, 1, 5)), (F.col("from") + place) * 7)

    before = F.lag("run.usual").over(Window.partitionBy("learner_id").orderBy("number"))
    return runs.select(
        "learner_id",
        monday(F.col("run.first")).alias("first_week"),
        monday(F.col("run.first") + F.col("run.weeks") - 1).alias("last_week"),
        F.col("run.usual").alias("usual_hours"),
        (F.col("run.usual") - before).alias("change"),
    )


def learner_survival(log: DataFrame, learners: DataFrame, end: dt.date | None = None) -> DataFrame:
    """Per cohort and number of weeks since the start: learners observed that long, those who stopped then, share still active.

    Learners who left stopped on their last study day.  All others are still active
    at `end` (by default the fiscal year's last day), so they count only for the
    weeks in which they could be observed.  Learners without a cohort form a group.
    """
    end = end or fiscal_year_bounds(CALENDAR_YEAR)[1]
    days = valid_days(log.where(F.col("category").isNotNull()), ["learner_id"]).where(F.col("date") <= F.lit(end))
    spans = days.groupBy("learner_id").agg(F.min("date").alias("first"), F.max("date").alias("last"))
    left = F.col("status") == "left"
    observed = F.datediff(F.when(left, F.col("last")).otherwise(F.lit(end)), "first")
    lengths = spans.join(learners.select("learner_id", "cohort", "status"), "learner_id").groupBy(
        "cohort", F.floor(observed / 7).cast("int").alias("week")
    )
    lengths = lengths.agg(F.count(F.lit(1)).alias("n"), F.count_if(left).alias("stopped"))
    # From here on there is one row per cohort and week.
    longest = lengths.groupBy("cohort").agg(F.max("week").alias("longest"))
    weeks = longest.select(F.col("cohort").alias("group"), F.explode(F.sequence(F.lit(0), "longest")).alias("at"))
    weeks = weeks.join(lengths, F.col("group").eqNullSafe(F.col("cohort")) & (F.col("at") == F.col("week")), "left")
    cohort = Window.partitionBy("group")
    later = cohort.orderBy(F.desc("at")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    so_far = cohort.orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    zero = F.lit(0).cast("bigint")
    risk = weeks.select("group", "at", F.coalesce("stopped", zero).alias("stopped"), F.sum(F.coalesce("n", zero)).over(later).alias("at_risk"))
    return risk.select(
        F.col("group").alias("cohort"),
        F.col("at").alias("week"),
        "at_risk",
        "stopped",
        F.product(1 - F.col("stopped") / F.col("at_risk")).over(so_far).alias("survival"),
    )


def subject_combinations(log: DataFrame, least_share: float = 0.01) -> DataFrame:
    """Sets of two or more subjects that at least `least_share` of all study days contain.

    A study day is a learner and day with hours above 0.  Subjects are compared as
    typed.  lift is the share divided by what it would be if the subjects were
    chosen independently.
    """
    studied = log_entries(log.where(F.col("actual") > 0), ["learner_id", "date", "category"])
    days = studied.groupBy("learner_id", "date").agg(F.collect_set("category").alias("items")).select("items")
    days = days.persist()
    try:
        n = days.count()
        # The bound is lowered by a hair, and the exact one applied below, so that rounding can't lose a set.
        found = FPGrowth(itemsCol="items", minSupport=least_share * (1 - 1e-9)).fit(days).freqItemsets if n else None
    finally:
        days.unpersist()
    if found is None:
        return days.select(F.col("items").alias("subjects"), *[F.lit(0).cast(t).alias(c) for c, t in (("days", "bigint"), ("share", "double"), ("lift", "double"))])
    share = F.col("freq") / F.lit(n)
    sets = found.where(F.col("freq") >= F.lit(math.ceil(round(least_share * n, 6)))).select(F.sort_array("items").alias("subjects"), F.col("freq").alias("days"), share.alias("share"))
    own = sets.where(F.size("subjects") == 1).select(F.col("subjects")[0].alias("subject"), F.col("share").alias("own"))
    parts = sets.where(F.size("subjects") > 1).withColumn("subject", F.explode("subjects")).join(own, "subject")
    return parts.groupBy("subjects", "days", "share").agg((F.first("share") / F.product("own")).alias("lift"))
