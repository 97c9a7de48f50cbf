"""Attainment reports over the activity log.

Every report reads usable entries (valid day, non-null subject, one row per
`(batch_id, line_no)`), labels each day with its Monday-first week and sums
actual and target hours per group.  Rates are ratios of sums, rounded to one
decimal with halves away from zero, and null when the target sum is zero.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourbook.functions.dates import fiscal_year_bounds, week_keys, week_label_of, week_number
from hourbook.functions.metrics import achievement_rate, signed_label, total
from hourbook.operators.attainment import TOTAL_LABEL, attainment, attainment_measures, tag_total
from hourbook.operators.ordering import display_order, with_position
from hourbook.operators.reshape import (
    ACTUAL_LABEL,
    CORE_SUBJECTS,
    TARGET_LABEL,
    actual_target_rows,
    measure_rows,
    pivot_categories,
)
from hourbook.sources.study_log import Period, dated_rows, log_entries, valid_days

# The report period of the weekly chart, 2024-04-01..2024-04-07.
REPORT_START = dt.date(2024, 4, 1)
REPORT_END = dt.date(2024, 4, 7)
# The fiscal year the yearly reports cover.
REPORT_FISCAL_YEAR = 2024

LEARNER = ("learner_id",)


WEEK_KEYS = ["week_yy", "week_no"]


def with_week_keys(entries: DataFrame) -> DataFrame:
    """Add the integer week keys (`week_yy`, `week_no`) of each entry's day."""
    return entries.withColumns(week_keys("date"))


def label_weeks(df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Replace the integer week keys by the `week` label, placed after `keys`."""
    rest = [c for c in df.columns if c not in set(keys) | set(WEEK_KEYS)]
    return df.select(*keys, week_label_of("week_yy", "week_no").alias("week"), *rest)


def with_week(entries: DataFrame) -> DataFrame:
    """Add the `week` label of each entry's day (per row; prefer the keys for grouping)."""
    return label_weeks(with_week_keys(entries), [c for c in entries.columns])


def weekly_attainment(entries: DataFrame, keys: Sequence[str], after: Sequence[str] = ()) -> DataFrame:
    """Attainment per keys, week and `after` columns, labelling each week once per group."""
    sums = attainment(with_week_keys(entries), [*keys, *WEEK_KEYS, *after])
    return label_weeks(sums, keys)


def weekly_detail(log: DataFrame, keys: Sequence[str] = LEARNER, period: Period | None = None) -> DataFrame:
    """Per entity, week and subject: sums, rate and variance; over the whole log or a period (first and last day)."""
    return weekly_attainment(log_entries(log, period=period), keys, ["category"])


def weekly_total(log: DataFrame, keys: Sequence[str] = LEARNER, period: Period | None = None) -> DataFrame:
    """Per entity and week over all subjects, tagged with the category '合計'."""
    return tag_total(weekly_attainment(log_entries(log, period=period), keys))


def period_total(
    log: DataFrame, start: dt.date, end: dt.date, keys: Sequence[str] = LEARNER
) -> DataFrame:
    """Per entity and subject over the period start..end."""
    return attainment(log_entries(log, period=(start, end)), [*keys, "category"])


def fiscal_period_total(log: DataFrame, year: int = REPORT_FISCAL_YEAR, keys: Sequence[str] = LEARNER) -> DataFrame:
    start, end = fiscal_year_bounds(year)
    return period_total(log, start, end, keys)


def daily_attainment(log: DataFrame, keys: Sequence[str] = LEARNER) -> DataFrame:
    """Per entity and day: number of entries, sums, rate and variance."""
    return attainment(log_entries(log), [*keys, "date"], extra=[F.count(F.lit(1)).alias("entries")])


def study_summaries(
    log: DataFrame, start: dt.date = REPORT_START, end: dt.date = REPORT_END, keys: Sequence[str] = LEARNER
) -> DataFrame:
    """The three report grains of one period in a single pass.

    The log is read and shuffled once for all three.
    """
    return summary_grains(log_entries(log, period=(start, end)), keys)


def monthly_study_reports(log: DataFrame) -> DataFrame:
    """The three report grains of every learner and calendar month.

    A week that spans two months appears in both, each time with that month's
    days only.
    """
    entries = log_entries(log).withColumn("month", F.trunc("date", "month"))
    return summary_grains(entries, ["learner_id", "month"])


def summary_grains(entries: DataFrame, keys: Sequence[str] = LEARNER) -> DataFrame:
    """Entries summed to three grains.

    grain 'detail' per entity, week and subject; 'week' per entity and week
    with category '合計'; 'period' per entity and subject with a null week.
    The other two are summed from the detail, which all three share, so that
    entries are shuffled once and not once per grain.
    """
    k = list(keys)
    totals = [total("actual_total").alias("actual_total"), total("target_total").alias("target_total")]
    entries = with_week_keys(entries).withColumnsRenamed({"actual": "actual_total", "target": "target_total"})
    detail = entries.groupBy(*k, *WEEK_KEYS, "category").agg(*totals)
    week, no_week = week_label_of("week_yy", "week_no"), F.lit(None).cast("string")

    def grain(sums: DataFrame, name: str, week: F.Column, category: F.Column) -> DataFrame:
        labels = [F.lit(name).alias("grain"), week.alias("week"), category.alias("category")]
        return sums.select(*k, *labels, "actual_total", "target_total", *attainment_measures())

    return (
        grain(detail, "detail", week, F.col("category"))
        .unionAll(grain(detail.groupBy(*k, *WEEK_KEYS).agg(*totals), "week", week, F.lit(TOTAL_LABEL)))
        .unionAll(grain(detail.groupBy(*k, "category").agg(*totals), "period", no_week, F.col("category")))
    )


def write_study_report(
    log: DataFrame,
    out_dir: str,
    start: dt.date = REPORT_START,
    end: dt.date = REPORT_END,
    keys: Sequence[str] = LEARNER,
) -> None:
    """Write weekly detail, weekly total, period total and the actual/target table.

    The three grains are computed once and persisted to
    `<out_dir>/summaries`; the other tables are projections of it.
    Every run needs a new `out_dir`; earlier reports are never removed.
    """
    summaries_path = os.path.join(out_dir, "summaries")
    summaries = study_summaries(log, start, end, keys)
    summaries.write.partitionBy("grain").parquet(summaries_path)
    stored = log.sparkSession.read.schema(summaries.schema).parquet(summaries_path)
    k = list(keys)
    measures = ["actual_total", "target_total", "achievement_rate", "over_target"]
    stored.where("grain = 'detail'").select(*k, "week", "category", *measures).write.parquet(
        os.path.join(out_dir, "weekly_detail")
    )
    stored.where("grain = 'week'").select(*k, "week", *measures, "category").write.parquet(
        os.path.join(out_dir, "weekly_total")
    )
    stored.where("grain = 'period'").select(*k, "category", *measures).write.parquet(
        os.path.join(out_dir, "period_total")
    )
    actual_target_lists(log_entries(log, period=(start, end)), keys).write.parquet(
        os.path.join(out_dir, "actual_target_rows")
    )


def weekly_actual_target_rows(entries: DataFrame, keys: Sequence[str] = LEARNER) -> DataFrame:
    """Two rows per entity and week (actual, then target) with core-subject columns."""
    names = [n for _, n in CORE_SUBJECTS]
    pivoted = label_weeks(pivot_categories(with_week_keys(entries), CORE_SUBJECTS, [*keys, *WEEK_KEYS]), keys)
    return actual_target_rows(pivoted, names, keys)


def weekly_pivot(log: DataFrame, keys: Sequence[str] = LEARNER, period: Period | None = None) -> DataFrame:
    """Per entity and week: actual_S, target_S, rate_S for the five core subjects."""
    entries = with_week_keys(log_entries(log, period=period))
    return label_weeks(pivot_categories(entries, CORE_SUBJECTS, [*keys, *WEEK_KEYS]), keys)


def weekly_category_maps(log: DataFrame, keys: Sequence[str] = LEARNER, period: Period | None = None) -> DataFrame:
    """Per entity and week: maps from every subject text to its actual hours, target hours and rate.

    Texts count as typed, so any number of them, also alike but for case or
    blanks, stand side by side.
    """
    detail = weekly_detail(log, keys, period)

    def by_category(measure: str) -> F.Column:
        return F.map_from_entries(F.array_sort(F.collect_list(F.struct("category", measure))))

    return detail.groupBy(*keys, "week").agg(
        by_category("actual_total").alias("actual"),
        by_category("target_total").alias("target"),
        by_category("achievement_rate").alias("rate"),
    )


def actual_target_lists(entries: DataFrame, keys: Sequence[str] = LEARNER) -> DataFrame:
    """Two rows per entity and week, actual then target hours, with a list entry for each of the entity's subjects.

    `subjects` holds every text that the entity has in `entries`, in byte order;
    `hours` and `rates` run parallel to it and are null for subjects without
    entries in that week.
    """
    detail = weekly_attainment(entries, keys, ["category"])
    subjects = detail.groupBy(*keys).agg(F.array_sort(F.collect_set("category")).alias("subjects"))
    measures = F.struct("category", F.struct("actual_total", "target_total", "achievement_rate"))
    weeks = detail.groupBy(*keys, "week").agg(F.map_from_entries(F.collect_list(measures)).alias("found"))

    def listed(measure: str) -> F.Column:
        return F.transform("subjects", lambda subject: F.col("found")[subject][measure])

    bars = F.array(
        F.struct(F.lit(ACTUAL_LABEL).alias("measure"), listed("actual_total").alias("hours")),
        F.struct(F.lit(TARGET_LABEL).alias("measure"), listed("target_total").alias("hours")),
    )
    rows = weeks.join(subjects, list(keys)).select(
        *keys, "week", "subjects", listed("achievement_rate").alias("rates"), F.inline(bars)
    )
    return rows.select(*keys, F.concat_ws(" ", "week", "measure").alias("period"), "subjects", "hours", "rates")


def monthly_actual_target_table(log: DataFrame) -> DataFrame:
    """The actual/target table of every learner and calendar month, with the subjects found in that month."""
    entries = log_entries(log).withColumn("month", F.trunc("date", "month"))
    return actual_target_lists(entries, ["learner_id", "month"])


def actual_target_table(log: DataFrame, keys: Sequence[str] = LEARNER) -> DataFrame:
    """Two rows per entity and week over the whole log: actual then target hours."""
    return weekly_actual_target_rows(log_entries(log), keys)


def weekly_stacked_series(log: DataFrame, keys: Sequence[str] = LEARNER, period: Period | None = None) -> DataFrame:
    """Long form for the stacked chart: entity, week, measure, period, category, hours, rate."""
    detail = weekly_detail(log, keys, period)
    rows = measure_rows(detail, [*keys, "week", "category"])
    return rows.select(
        *keys,
        "week",
        "measure",
        F.concat_ws(" ", "week", "measure").alias("period"),
        "category",
        "hours",
        "rate",
    )


def weekly_total_series(log: DataFrame, keys: Sequence[str] = LEARNER, period: Period | None = None) -> DataFrame:
    """Long form for the weekly total chart: entity, week, measure, hours, rate."""
    return measure_rows(weekly_total(log, keys, period), [*keys, "week"])


def variance_series(totals: DataFrame, subjects: DataFrame, keys: Sequence[str] = LEARNER) -> DataFrame:
    """Actual and target bars per entity and subject with variance, label and display order.

    The signed label sits on the actual row only.
    """
    rows = measure_rows(totals, [*keys, "category"], extra=["over_target"])
    labelled = rows.select(
        *keys,
        "category",
        "measure",
        "hours",
        "over_target",
        F.when(F.col("measure") == "実績", signed_label("over_target")).alias("label"),
    )
    return labelled.join(subjects.select("category", "sort_order"), "category", "left").select(
        *keys, "category", "measure", "hours", "over_target", "label", "sort_order"
    )


def period_variance_chart(
    log: DataFrame, subjects: DataFrame, start: dt.date = REPORT_START, end: dt.date = REPORT_END,
    keys: Sequence[str] = LEARNER,
) -> DataFrame:
    return variance_series(period_total(log, start, end, keys), subjects, keys)


def fiscal_variance_series(
    log: DataFrame, subjects: DataFrame, year: int = REPORT_FISCAL_YEAR, keys: Sequence[str] = LEARNER
) -> DataFrame:
    return variance_series(fiscal_period_total(log, year, keys), subjects, keys)


def variance_labels(log: DataFrame, keys: Sequence[str] = LEARNER) -> DataFrame:
    """Signed one-decimal variance label per entity, week and subject."""
    return weekly_detail(log, keys).select(
        *keys, "week", "category", "over_target", signed_label("over_target").alias("label")
    )


def category_attributes(log: DataFrame, subjects: DataFrame, keys: Sequence[str] = LEARNER) -> DataFrame:
    """Weekly detail with each subject's display attributes; unknown subjects keep nulls."""
    dim = subjects.select("category", "sort_order", "label_en", "color")
    detail = weekly_detail(log, keys)
    return detail.join(dim, "category", "left").select(*detail.columns, "sort_order", "label_en", "color")


def display_ordered_totals(
    log: DataFrame, subjects: DataFrame, year: int = REPORT_FISCAL_YEAR, keys: Sequence[str] = LEARNER
) -> DataFrame:
    """Fiscal-year subject totals with a position in display order, unknown subjects last."""
    order = subjects.select("category", "sort_order")
    totals = fiscal_period_total(log, year, keys).join(order, "category", "left")
    ranked = with_position(totals, display_order(), keys)
    return ranked.select(
        *keys, "position", "category", "actual_total", "target_total", "achievement_rate", "over_target"
    )


def sorted_weekly_report(log: DataFrame, keys: Sequence[str] = LEARNER) -> DataFrame:
    """Weekly detail with a position: four-digit year, week number, then subject by bytes."""
    e = log_entries(log).withColumns({"week_year": F.year("date"), "week_no": week_number("date")})
    detail = attainment(e, [*keys, "week_year", "week_no", "category"]).withColumn(
        "week", week_label_of(F.col("week_year") % 100, "week_no")
    )
    ranked = with_position(detail, [F.col("week_year"), F.col("week_no"), F.col("category")], keys)
    return ranked.select(
        *keys, "position", "week", "category", "actual_total", "target_total", "achievement_rate", "over_target"
    )


def all_learner_weekly_detail(log: DataFrame) -> DataFrame:
    """Per week and subject across all learners: the single-entity report at scale."""
    return weekly_detail(log, keys=())


def all_learner_weekly_total(log: DataFrame) -> DataFrame:
    return weekly_total(log, keys=())


def all_learner_period_total(log: DataFrame, start: dt.date = REPORT_START, end: dt.date = REPORT_END) -> DataFrame:
    return period_total(log, start, end, keys=())


def weekly_rate_quantiles(log: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per week: learner-weeks with a target, and approximate p50 and p90 of their rates.

    `percentile_approx` keeps a bounded sketch per week, so a week with any
    number of learners is summarised without sorting its rates; its rank error
    is at most n / accuracy.
    """
    rates = weekly_attainment(log_entries(log), ["learner_id"]).where(F.col("achievement_rate").isNotNull())
    q = F.percentile_approx("achievement_rate", [0.5, 0.9], accuracy)
    return (
        rates.groupBy("week")
        .agg(F.count(F.lit(1)).alias("learners"), q.alias("q"))
        .select("week", "learners", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))
    )


def active_learners(log: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per week: approximate distinct learners (HyperLogLog++) and the exact entry count.

    Any subject counts, null included.
    """
    rows = with_week_keys(dated_rows(log, ["learner_id", "date"]))
    counts = rows.groupBy(*WEEK_KEYS).agg(
        F.approx_count_distinct("learner_id", rsd).alias("active_learners"),
        F.count(F.lit(1)).alias("entries"),
    )
    return label_weeks(counts)


def subject_share_by_week(log: DataFrame, keys: Sequence[str] = LEARNER) -> DataFrame:
    """Per entity, week and subject: actual hours, the week's actual hours and the subject's share.

    share = 100 x subject actual / week actual to one decimal, halves away
    from zero; null when the week has no actual hours.  The week total is a
    window over the week's subject rows, which are few (one per subject).
    """
    detail = with_week_keys(log_entries(log)).groupBy(*keys, *WEEK_KEYS, "category").agg(
        total("actual").alias("actual_total")
    )
    week = Window.partitionBy(*keys, *WEEK_KEYS)
    shares = detail.withColumn("week_actual_total", F.sum("actual_total").over(week)).withColumn(
        "share", achievement_rate("actual_total", "week_actual_total")
    )
    return label_weeks(shares, keys)


def longest_study_streak(log: DataFrame, keys: Sequence[str] = LEARNER) -> DataFrame:
    """Per entity: days with actual hours above zero and the longest run of consecutive such days.

    A day counts when its entries' actual hours sum above zero.  Runs are found
    as islands: within a run, day minus its rank is constant.  The window is
    over an entity's distinct days, so it is bounded by the calendar, not by
    the number of entries.  Ties between equally long runs go to the earliest.
    """
    days = (
        log_entries(log)
        .groupBy(*keys, "date")
        .agg(total("actual").alias("hours"))
        .where(F.col("hours") > 0)
    )
    order = Window.partitionBy(*keys).orderBy("date")
    runs = (
        days.withColumn("island", F.date_sub("date", F.row_number().over(order)))
        .groupBy(*keys, "island")
        .agg(F.min("date").alias("start"), F.max("date").alias("end"), F.count(F.lit(1)).alias("days"))
    )
    rank = F.struct(F.col("days"), F.datediff(F.lit(REPORT_START), F.col("start")))
    best = runs.groupBy(*keys).agg(
        F.sum("days").alias("study_days"),
        F.max_by(F.struct("days", "start", "end"), rank).alias("best"),
    )
    return best.select(
        *keys,
        "study_days",
        F.col("best.days").alias("longest_streak"),
        F.col("best.start").alias("streak_start"),
        F.col("best.end").alias("streak_end"),
    )
