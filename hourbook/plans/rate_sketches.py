"""Weekly distributions of learners' rates, stored so that they can be merged into any longer period."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourbook.functions.dates import fiscal_year_bounds, week_label_of
from hourbook.operators.attainment import attainment
from hourbook.plans.calendars import CALENDAR_YEAR
from hourbook.plans.reports import WEEK_KEYS, with_week_keys
from hourbook.sources.study_log import log_entries

# With this size, ranks read from a sketch are off by about 0.1% of its rates.
SKETCH_SIZE = 4096


def write_weekly_rates(log: DataFrame, path: str, year: int = CALENDAR_YEAR) -> None:
    """Write one row per week of the fiscal year: its label, first day with entries and a sketch of its rates.

    Learner-weeks without target hours have no rate.
    """
    entries = with_week_keys(log_entries(log, ["learner_id", "date", "actual", "target"], fiscal_year_bounds(year)))
    rates = attainment(entries, ["learner_id", *WEEK_KEYS], extra=[F.min("date").alias("first_day")])
    sketch = F.kll_sketch_agg_double("achievement_rate", SKETCH_SIZE).alias("rates")
    weeks = rates.where(F.col("achievement_rate").isNotNull()).groupBy(*WEEK_KEYS).agg(F.min("first_day").alias("first_day"), sketch)
    weeks.select(week_label_of("week_yy", "week_no").alias("week"), "first_day", "rates").write.parquet(path)


def rate_quantiles_to_date(weekly_rates: DataFrame) -> DataFrame:
    """Per stored week: number, median and 90th percentile of all rates up to and including it.

    A year has at most 54 weeks, so their sketches fit into one list.
    """
    so_far = Window.orderBy("first_day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    lists = weekly_rates.select("week", F.collect_list("rates").over(so_far).alias("all"))
    merged = lists.select("week", F.reduce(F.slice("all", 2, F.size("all")), F.col("all")[0], F.kll_sketch_merge_double).alias("rates"))
    return merged.select(
        "week",
        F.kll_sketch_get_n_double("rates").alias("rates"),
        F.kll_sketch_get_quantile_double("rates", F.lit(0.5)).alias("p50"),
        F.kll_sketch_get_quantile_double("rates", F.lit(0.9)).alias("p90"),
    )
