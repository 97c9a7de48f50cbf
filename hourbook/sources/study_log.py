"""Activity log validation, de-duplication and ingestion.

A log row is usable when the first ten characters of its typed date are a
valid zero-padded `yyyy/MM/dd` day and its subject is not null.  Batches are
sometimes delivered twice; copies share `(batch_id, line_no)` and are
identical, so each key counts once.

De-duplication shuffles rows by `(batch_id, line_no)`, a key that is spread
evenly no matter how many rows one learner or batch holds, and then keeps one of
the rows that are equal.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourbook.functions.dates import parse_slash_date
from hourbook.session import spread

ROW_KEY = ["batch_id", "line_no"]

# Columns of the clean entries table, in order.
ENTRY_COLUMNS = [
    "batch_id",
    "line_no",
    "learner_id",
    "date",
    "category",
    "actual",
    "target",
    "logged_at",
    "uploaded_at",
]

# Default columns carried by the summaries; everything else is pruned before
# the de-duplication shuffle (the free-text note in particular).
SUMMARY_COLUMNS = ["batch_id", "line_no", "learner_id", "date", "category", "actual", "target"]


def with_log_date(log: DataFrame) -> DataFrame:
    """Add `date`, the parsed day of `date_text` (null when it does not parse)."""
    return log.withColumn("date", parse_slash_date("date_text"))


def _delivered(log: DataFrame) -> bool:
    """Whether rows carry delivery keys; a plain log file has none and every line counts."""
    return all(k in log.columns for k in ROW_KEY)


def _raw_columns(log: DataFrame, columns: list[str], day_text: bool = True) -> list[str]:
    # date_text is read whenever rows are validated: every validity rule starts from it.
    raw = ["date_text" if c == "date" else c for c in columns] + (["date_text"] if day_text else [])
    if _delivered(log):
        raw += ROW_KEY
    # Columns a plain log file lacks (learner, delivery keys) are simply not carried.
    return [c for c in dict.fromkeys(raw) if c in log.columns]


def _output(rows: DataFrame, cols: list[str]) -> DataFrame:
    keys = ROW_KEY if all(k in rows.columns for k in ROW_KEY) else []
    return rows.select(*dict.fromkeys([c for c in cols if c in rows.columns or c == "date"] + keys))


def _copies_once(log: DataFrame, columns: list[str], day_text: bool = True) -> DataFrame:
    """One row per `(batch_id, line_no)` over the needed raw columns.

    Copies are identical, so a `distinct` over the projected columns keeps one
    of each.  It plans as a hash aggregate with no aggregate buffers, and the
    date is parsed after it, once per distinct row and in parallel over the
    shuffled partitions.  Copies are few, so combining rows before the shuffle
    would only hold nearly all of a task's input in memory.  Rows are counted
    first, so that a larger log is held by more tasks.  On a stream
    the de-duplication keeps state for the key alone, without a watermark, so
    a copy is dropped however late it arrives.  A plain log file without
    delivery keys has no copies: each of its lines is an entry, and repeated
    lines add up.
    """
    rows = log.select(*_raw_columns(log, columns, day_text))
    if not _delivered(log):
        return rows
    if rows.isStreaming:
        # A stream keeps only the key of every row seen in its state.
        return rows.dropDuplicates(ROW_KEY)
    return spread(rows, *ROW_KEY, count=rows.count()).distinct()


Period = tuple[dt.date, dt.date]


def is_clean_entries(log: DataFrame) -> bool:
    """Whether `log` is the ingested entries table (parsed `date`, no raw `date_text`).

    That table already holds one usable entry per `(batch_id, line_no)`, so
    reports read it without validating or de-duplicating again.
    """
    return "date" in log.columns and "date_text" not in log.columns


def in_days(log: DataFrame, period: Period | None) -> DataFrame:
    """Keep rows whose typed day can fall in `period` (first, last), before any parsing.

    A valid text starts with its zero-padded `yyyy/MM/dd` day, so text order is
    day order: the day lies in the period exactly when the text is at least the
    first day and below the day after the last.  The comparison is on the raw
    column, so Parquet statistics skip row groups outside the period and the
    shuffle carries only the period's rows.  Texts that pass but do not parse
    are dropped later by the strict parse.
    """
    if period is None:
        return log
    first, last = period
    after = last + dt.timedelta(days=1)
    text = F.col("date_text")
    return log.where((text >= F.lit(first.strftime("%Y/%m/%d"))) & (text < F.lit(after.strftime("%Y/%m/%d"))))


def _in_period(rows: DataFrame, period: Period | None) -> DataFrame:
    if period is None:
        return rows
    return rows.where(F.col("date").between(F.lit(period[0]), F.lit(period[1])))


def dated_rows(log: DataFrame, columns: list[str] | None = None, period: Period | None = None) -> DataFrame:
    """Rows with a valid day, any subject (null included), one per `(batch_id, line_no)`."""
    cols = list(columns or SUMMARY_COLUMNS)
    if is_clean_entries(log):
        raise ValueError("the entries table holds no rows without a subject; pass the delivered log")
    rows = with_log_date(_copies_once(in_days(log, period), cols)).where(F.col("date").isNotNull())
    return _output(_in_period(rows, period), cols)


def log_entries(log: DataFrame, columns: list[str] | None = None, period: Period | None = None) -> DataFrame:
    """Usable entries: valid day, non-null subject, one row per `(batch_id, line_no)`.

    The subject is kept exactly as typed; spaces and width matter.  With a
    `period` (first and last day, inclusive) only entries of those days are
    returned, and rows of other days are dropped before the shuffle.
    """
    cols = list(columns or SUMMARY_COLUMNS)
    if is_clean_entries(log):
        # Period filters on the date partition column prune whole folders.
        return _output(_in_period(log, period), cols)
    base = in_days(log.where(F.col("category").isNotNull()), period)
    rows = with_log_date(_copies_once(base, cols + ["category"])).where(F.col("date").isNotNull())
    return _output(_in_period(rows, period), cols)


def valid_days(log: DataFrame, columns: list[str] = ()) -> DataFrame:
    """Distinct combinations of `columns` and valid `date`, without de-duplicating rows.

    For questions about which days occur (not how often), copies do not
    matter: the first ten characters of the day text are made distinct first
    (a map-side combine that shrinks the log to its distinct days), and only
    those are parsed.
    """
    if is_clean_entries(log):
        return log.select(*columns, "date").distinct()
    head = F.substring("date_text", 1, 10)
    # As a result of the aggregate, the text can't be tested before rows are combined.
    days = log.groupBy(*columns, head.alias("head")).agg(F.max(head).alias("date_text"))
    return with_log_date(days).where(F.col("date").isNotNull()).select(*columns, "date")


def distinct_rows(log: DataFrame, columns: list[str]) -> DataFrame:
    """Any log rows, one per `(batch_id, line_no)`, with the given columns (and no others)."""
    return _copies_once(log, list(columns), day_text=False)


def log_row_problem(date_text: str = "date_text", date: str = "date", category: str = "category"):
    """Reason a log row is kept out of the summaries, or null when it is usable."""
    return (
        F.when(F.col(date_text).isNull(), "null_date")
        .when(F.col(date).isNull(), "bad_date")
        .when(F.col(category).isNull(), "null_category")
    )


def quarantined_log_rows(log: DataFrame) -> DataFrame:
    """Log rows that cannot be used, one per `(batch_id, line_no)`, with a reason."""
    return (
        with_log_date(log.distinct())
        .withColumn("reason", log_row_problem())
        .where(F.col("reason").isNotNull())
        .drop("date")
    )


def clean_entries(log: DataFrame) -> DataFrame:
    """The typed entries table: usable rows with all their delivery columns.

    Every entry-based report accepts this table in place of the delivered
    log, which saves the validation and the de-duplication shuffle on each
    report run.
    """
    return log_entries(log, ENTRY_COLUMNS).select(*ENTRY_COLUMNS)


def ingest_study_log(log: DataFrame, entries_path: str, quarantine_path: str) -> None:
    """Write the clean entries table and the quarantine of unusable rows.

    Both paths must be new.  A rerun after a stop takes other ones, so that a
    table never holds rows of two runs.  The entries are partitioned by day so that report
    periods prune files at read time.
    """
    clean_entries(log).hint("rebalance", "date").write.partitionBy("date").parquet(entries_path)
    quarantined_log_rows(log).write.parquet(quarantine_path)
