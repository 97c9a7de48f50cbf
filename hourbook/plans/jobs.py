"""Ready-to-run jobs: each takes a SparkSession and the folder holding the tables.

Tables are read from `<root>/<name>.parquet` with their declared schemas.
Each job returns a DataFrame; nothing is collected.  Jobs that publish tables
write them to a new folder under the checkpoint folder and return what they
wrote.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourbook.plans import calendars, cohorts, completion, habits, log_sheets, plan_gap, quality, rate_sketches, reports, revisions
from hourbook.plans.plan_history import plan_history
from hourbook.plans.upload_changes import upload_changes
from hourbook.session import fresh_folder
from hourbook.sources import holidays, schedule, study_log, uploads
from hourbook.sources.tables import read_table, stream_glob

# The shared kiosk account whose calendar is published as a CSV.
KIOSK_LEARNER = 7000001


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def _folders(spark: SparkSession, job: str, *tables: str) -> list[str]:
    """Paths for the tables that one run of a job writes."""
    folder = fresh_folder(spark, job)
    return [os.path.join(folder, table) for table in tables]


def _read_back(shape: DataFrame, path: str) -> DataFrame:
    """The table written at `path`, with the columns of `shape`."""
    return shape.sparkSession.read.schema(shape.schema).parquet(path).select(shape.columns)


# Log summaries -------------------------------------------------------------

def weekly_detail_job(spark: SparkSession, root: str) -> DataFrame:
    """Per learner, week and subject over the whole log: actual and target sums, rate and variance."""
    return reports.weekly_detail(_t(spark, root, "study_log"))


def weekly_total_job(spark: SparkSession, root: str) -> DataFrame:
    """Per learner and week over all subjects, with rate and variance, tagged with category '合計'."""
    return reports.weekly_total(_t(spark, root, "study_log"))


def fiscal_period_total_job(spark: SparkSession, root: str) -> DataFrame:
    """Per learner and subject over fiscal 2024 (2024-04-01..2025-03-31): sums, rate and variance."""
    return reports.fiscal_period_total(_t(spark, root, "study_log"))


def study_report_job(spark: SparkSession, root: str) -> DataFrame:
    """Weekly detail, weekly total and period total of the report week 2024-04-01..07, one row per grain."""
    log = _t(spark, root, "study_log")
    folder = fresh_folder(spark, "study_report")
    reports.write_study_report(log, folder)
    return _read_back(reports.study_summaries(log), os.path.join(folder, "summaries"))


def monthly_study_reports_job(spark: SparkSession, root: str) -> DataFrame:
    """The study report of every learner and calendar month: weekly detail, weekly totals and subject totals."""
    return reports.monthly_study_reports(_t(spark, root, "study_log"))


def daily_attainment_job(spark: SparkSession, root: str) -> DataFrame:
    """Per learner and day: entry count, sums, rate and variance across subjects."""
    return reports.daily_attainment(_t(spark, root, "study_log"))


def weekly_detail_all_job(spark: SparkSession, root: str) -> DataFrame:
    """Per week and subject across all learners together."""
    return reports.all_learner_weekly_detail(_t(spark, root, "study_log"))


def weekly_total_all_job(spark: SparkSession, root: str) -> DataFrame:
    """Per week across all learners and subjects, tagged '合計'."""
    return reports.all_learner_weekly_total(_t(spark, root, "study_log"))


def period_total_all_job(spark: SparkSession, root: str) -> DataFrame:
    """Per subject across all learners over the report week 2024-04-01..07."""
    return reports.all_learner_period_total(_t(spark, root, "study_log"))


def weekly_pivot_job(spark: SparkSession, root: str) -> DataFrame:
    """One row per learner and week with actual, target and rate columns for the five core subjects."""
    return reports.weekly_pivot(_t(spark, root, "study_log"))


def weekly_category_maps_job(spark: SparkSession, root: str) -> DataFrame:
    """One row per learner and week with maps from every subject text to actual hours, target hours and rate."""
    return reports.weekly_category_maps(_t(spark, root, "study_log"))


def monthly_actual_target_table_job(spark: SparkSession, root: str) -> DataFrame:
    """Actual and target rows per learner, month and week over all subjects found in the month."""
    return reports.monthly_actual_target_table(_t(spark, root, "study_log"))


def actual_target_rows_job(spark: SparkSession, root: str) -> DataFrame:
    """Two rows per learner and week (actual, then target hours) with each core subject's rate on both."""
    return reports.actual_target_table(_t(spark, root, "study_log"))


def weekly_stacked_series_job(spark: SparkSession, root: str) -> DataFrame:
    """Long form behind the stacked weekly chart: hours per learner, week, measure and subject."""
    return reports.weekly_stacked_series(_t(spark, root, "study_log"))


def weekly_total_series_job(spark: SparkSession, root: str) -> DataFrame:
    """Long form behind the weekly total chart: hours per learner, week and measure."""
    return reports.weekly_total_series(_t(spark, root, "study_log"))


def period_variance_chart_job(spark: SparkSession, root: str) -> DataFrame:
    """Bars of the report-week chart: actual and target per learner and subject with signed labels."""
    return reports.period_variance_chart(_t(spark, root, "study_log"), _t(spark, root, "subjects"))


def fiscal_variance_series_job(spark: SparkSession, root: str) -> DataFrame:
    """Actual and target bars per learner and subject over fiscal 2024 with signed labels."""
    return reports.fiscal_variance_series(_t(spark, root, "study_log"), _t(spark, root, "subjects"))


def variance_labels_job(spark: SparkSession, root: str) -> DataFrame:
    """Signed one-decimal variance label per learner, week and subject."""
    return reports.variance_labels(_t(spark, root, "study_log"))


def category_attributes_job(spark: SparkSession, root: str) -> DataFrame:
    """Weekly detail with each subject's sort order, English label and colour."""
    return reports.category_attributes(_t(spark, root, "study_log"), _t(spark, root, "subjects"))


def display_order_job(spark: SparkSession, root: str) -> DataFrame:
    """Fiscal-2024 subject totals per learner with a position in display order, unknown subjects last."""
    return reports.display_ordered_totals(_t(spark, root, "study_log"), _t(spark, root, "subjects"))


def sorted_weekly_report_job(spark: SparkSession, root: str) -> DataFrame:
    """Weekly detail per learner with its position in report order (year, week, subject)."""
    return reports.sorted_weekly_report(_t(spark, root, "study_log"))


def approx_weekly_rate_quantiles_job(spark: SparkSession, root: str) -> DataFrame:
    """Per week: learner-weeks with a target and approximate median and 90th percentile of their rates."""
    return reports.weekly_rate_quantiles(_t(spark, root, "study_log"))


def approx_active_learners_job(spark: SparkSession, root: str) -> DataFrame:
    """Per week: approximate distinct learners who logged anything and the exact entry count."""
    return reports.active_learners(_t(spark, root, "study_log"))


def cohort_fiscal_attainment_job(spark: SparkSession, root: str) -> DataFrame:
    """Per cohort and subject over fiscal 2024: learners, sums, rate and variance."""
    return cohorts.cohort_fiscal_attainment(_t(spark, root, "study_log"), _t(spark, root, "learners"))


def cohort_weekly_attainment_job(spark: SparkSession, root: str) -> DataFrame:
    """Per cohort and week: learners, sums, rate and variance."""
    return cohorts.cohort_weekly_attainment(_t(spark, root, "study_log"), _t(spark, root, "learners"))


def subject_share_by_week_job(spark: SparkSession, root: str) -> DataFrame:
    """Per learner, week and subject: the subject's share of the week's actual hours."""
    return reports.subject_share_by_week(_t(spark, root, "study_log"))


def longest_study_streak_job(spark: SparkSession, root: str) -> DataFrame:
    """Per learner: days with hours above zero and the longest run of consecutive such days."""
    return reports.longest_study_streak(_t(spark, root, "study_log"))


def weekly_plan_attainment_job(spark: SparkSession, root: str) -> DataFrame:
    """Per learner and week of fiscal 2024: logged hours against the calendar's plan and the entries' targets."""
    return plan_gap.weekly_plan_attainment(
        spark, _t(spark, root, "study_log"), _t(spark, root, "schedule_changes"), _t(spark, root, "holiday_feeds")
    )


def cohort_plan_attainment_job(spark: SparkSession, root: str) -> DataFrame:
    """Per cohort and week of fiscal 2024: planned learners, planned hours and logged hours."""
    return plan_gap.cohort_plan_attainment(
        spark,
        _t(spark, root, "study_log"),
        _t(spark, root, "schedule_changes"),
        _t(spark, root, "holiday_feeds"),
        _t(spark, root, "learners"),
    )


def plan_balance_by_day_job(spark: SparkSession, root: str) -> DataFrame:
    """Per learner and day of fiscal 2024: running balance of logged against planned hours."""
    return plan_gap.plan_balance_by_day(
        spark, _t(spark, root, "study_log"), _t(spark, root, "schedule_changes"), _t(spark, root, "holiday_feeds")
    )


def catch_up_plan_job(spark: SparkSession, root: str) -> DataFrame:
    """Per learner and day from 2025-01-01 to the fiscal year's end: extra hours that make up for those missed."""
    return plan_gap.catch_up_plan(spark, _t(spark, root, "study_log"), _t(spark, root, "schedule_changes"), _t(spark, root, "holiday_feeds"))


def next_year_log_sheets_job(spark: SparkSession, root: str) -> DataFrame:
    """Every learner's log sheet for fiscal 2025, also written as one headered CSV per learner."""
    parts = log_sheets.subject_parts(_t(spark, root, "study_log"), _t(spark, root, "subjects"))
    parts_path, csv_path = _folders(spark, "log_sheets", "parts", "csv")
    parts.write.parquet(parts_path)
    sheets = log_sheets.log_sheets(spark, _read_back(parts, parts_path), _t(spark, root, "schedule_changes"), _t(spark, root, "holiday_feeds"))
    log_sheets.write_log_sheets(sheets, csv_path)
    return sheets


# Study habits ----------------------------------------------------------------

def logging_sittings_job(spark: SparkSession, root: str) -> DataFrame:
    """Per learner: the sittings in which entries were made, to tell daily logging from filling in many days at once."""
    return habits.logging_sittings(_t(spark, root, "study_log"))


def level_shifts_job(spark: SparkSession, root: str) -> DataFrame:
    """Per learner: runs of weeks with steady hours, and the change from one to the next."""
    return habits.level_shifts(_t(spark, root, "study_log"))


def learner_survival_job(spark: SparkSession, root: str) -> DataFrame:
    """Per cohort: the share of learners still studying n weeks after they started."""
    return habits.learner_survival(_t(spark, root, "study_log"), _t(spark, root, "learners"))


def subject_combinations_job(spark: SparkSession, root: str) -> DataFrame:
    """Subjects that learners often study on the same day, in sets of any size."""
    return habits.subject_combinations(_t(spark, root, "study_log"))


def rate_quantiles_to_date_job(spark: SparkSession, root: str) -> DataFrame:
    """Per week of fiscal 2024: median and 90th percentile of all rates so far, from stored weekly distributions."""
    (path,) = _folders(spark, "weekly_rates", "rates")
    rate_sketches.write_weekly_rates(_t(spark, root, "study_log"), path)
    return rate_sketches.rate_quantiles_to_date(spark.read.parquet(path))


# Log ingestion and quality -------------------------------------------------

def ingest_study_log_job(spark: SparkSession, root: str) -> DataFrame:
    """The clean entries table: usable log rows, one per (batch_id, line_no), with the parsed day."""
    log = _t(spark, root, "study_log")
    entries, quarantine = _folders(spark, "study_log", "entries", "quarantine")
    study_log.ingest_study_log(log, entries, quarantine)
    return _read_back(study_log.clean_entries(log), entries)


def log_dates_job(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct typed day text with its parsed day and week label (null when it does not parse)."""
    return quality.log_dates(_t(spark, root, "study_log"))


def log_quality_report_job(spark: SparkSession, root: str) -> DataFrame:
    """Log rows and learners per first data-quality issue."""
    return quality.log_quality_report(_t(spark, root, "study_log"), _t(spark, root, "subjects"))


def unknown_categories_job(spark: SparkSession, root: str) -> DataFrame:
    """Subject texts matching no subject, with the subject they match once blanks are trimmed."""
    return quality.unknown_categories(_t(spark, root, "study_log"), _t(spark, root, "subjects"))


def late_entries_job(spark: SparkSession, root: str) -> DataFrame:
    """Per week: entries, entries that arrived after the week ended, their hours and the longest delay."""
    return quality.late_entries(_t(spark, root, "study_log"))


def duplicate_deliveries_job(spark: SparkSession, root: str) -> DataFrame:
    """Batches in which some line was delivered more than once."""
    return quality.duplicate_deliveries(_t(spark, root, "study_log"))


def logged_categories_job(spark: SparkSession, root: str) -> DataFrame:
    """Every subject text as stored, with its entries and learners."""
    return quality.logged_categories(_t(spark, root, "study_log"))


def learner_activity_span_job(spark: SparkSession, root: str) -> DataFrame:
    """Per learner: first and last valid study day, report caption and active days."""
    return quality.learner_activity_span(_t(spark, root, "study_log"))


def learners_without_schedule_job(spark: SparkSession, root: str) -> DataFrame:
    """Learners who log hours but have no usable schedule or none in force on 2024-04-01."""
    return calendars.learners_without_schedule(_t(spark, root, "study_log"), _t(spark, root, "schedule_changes"))


# Calendar days -------------------------------------------------------------

def day_attributes_job(spark: SparkSession, root: str) -> DataFrame:
    """Every day of each fiscal year with study days: fiscal year, weekday number and name, weekend flag."""
    return calendars.day_attributes(_t(spark, root, "study_log"))


def week_label_days_job(spark: SparkSession, root: str) -> DataFrame:
    """Every day of each calendar year with study days: week year, week number and week label."""
    return calendars.week_label_days(_t(spark, root, "study_log"))


# Holidays ------------------------------------------------------------------

def load_holidays_job(spark: SparkSession, root: str) -> DataFrame:
    """One holiday name per date from the usable payloads of 2024 and 2025."""
    feeds = _t(spark, root, "holiday_feeds")
    names, rejects = _folders(spark, "holidays", "holidays", "rejects")
    holidays.write_holidays(feeds, calendars.CALENDAR_YEAR, names, rejects)
    return _read_back(holidays.holidays_for_fiscal_year(feeds, calendars.CALENDAR_YEAR), names)


def holiday_dates_all_years_job(spark: SparkSession, root: str) -> DataFrame:
    """One holiday name per date over every usable payload, with how often the date is listed."""
    return holidays.holiday_names(holidays.holiday_listings(_t(spark, root, "holiday_feeds")))


def holiday_feed_rejects_job(spark: SparkSession, root: str) -> DataFrame:
    """Holiday fetches that cannot be used, with the reason."""
    return holidays.feed_rejects(_t(spark, root, "holiday_feeds"))


def holiday_marks_job(spark: SparkSession, root: str) -> DataFrame:
    """Every day of fiscal 2024 marked working day, weekend or named holiday."""
    return calendars.holiday_marks(spark, _t(spark, root, "holiday_feeds"))


# Schedules -----------------------------------------------------------------

def load_schedule_changes_job(spark: SparkSession, root: str) -> DataFrame:
    """The resolved schedule: one row per learner and effective date, with the number of versions."""
    changes = _t(spark, root, "schedule_changes")
    resolved, quarantine = _folders(spark, "schedule", "resolved", "quarantine")
    schedule.write_resolved_schedule(changes, resolved, quarantine)
    return _read_back(schedule.resolve_change_points(changes), resolved)


def schedule_conflicts_job(spark: SparkSession, root: str) -> DataFrame:
    """Learner dates with more than one distinct schedule row, with the winning row."""
    return schedule.resolve_change_points(_t(spark, root, "schedule_changes")).where(F.col("versions") >= 2).select(
        "learner_id", "apply_start_dt", "versions", "weekday_time", "holiday_time", "recorded_at"
    )


def schedule_anchor_job(spark: SparkSession, root: str) -> DataFrame:
    """Per learner: the change point in force on 2024-04-01 and the first change point."""
    return calendars.schedule_anchors(_t(spark, root, "schedule_changes"))


def schedule_forward_fill_job(spark: SparkSession, root: str) -> DataFrame:
    """Change points from each learner's anchor on, blank hours filled from the previous one."""
    return calendars.schedule_forward_fill(_t(spark, root, "schedule_changes"))


def schedule_as_of_job(spark: SparkSession, root: str) -> DataFrame:
    """Per learner and day of fiscal 2024: the weekday and holiday hours in force."""
    return calendars.schedule_as_of(_t(spark, root, "schedule_changes"))


def schedule_intervals_job(spark: SparkSession, root: str) -> DataFrame:
    """Each learner's resolved schedule as validity intervals with filled hours."""
    from hourbook.operators.asof import schedule_intervals

    return schedule_intervals(schedule.resolve_change_points(_t(spark, root, "schedule_changes")))


def learner_date_spine_job(spark: SparkSession, root: str) -> DataFrame:
    """Per learner: every day from the schedule start through 2025-03-31."""
    return calendars.learner_date_spine(_t(spark, root, "schedule_changes"))


def change_point_fiscal_years_job(spark: SparkSession, root: str) -> DataFrame:
    """Each valid change point with its fiscal year and the year's bounds."""
    return calendars.change_point_fiscal_years(_t(spark, root, "schedule_changes"))


def change_points_on_days_job(spark: SparkSession, root: str) -> DataFrame:
    """Schedule rows attached to the fiscal-2024 days they take effect on, repeats kept."""
    return calendars.change_points_on_days(_t(spark, root, "schedule_changes"))


# Target calendars ----------------------------------------------------------

def target_calendar_by_learner_job(spark: SparkSession, root: str) -> DataFrame:
    """The fiscal-2024 target calendar of every learner with a valid schedule row."""
    changes, feeds = _t(spark, root, "schedule_changes"), _t(spark, root, "holiday_feeds")
    calendar, quarantine = _folders(spark, "target_calendar", "calendar", "quarantine")
    calendars.write_target_calendar(spark, changes, feeds, calendar, quarantine)
    return _read_back(calendars.target_calendar(spark, changes, feeds), calendar)


def target_calendar_fy2023_job(spark: SparkSession, root: str) -> DataFrame:
    """The fiscal-2023 target calendar (a leap year: 366 days) of every learner."""
    return calendars.target_calendar(
        spark, _t(spark, root, "schedule_changes"), _t(spark, root, "holiday_feeds"), year=2023
    )


def target_calendar_single_job(spark: SparkSession, root: str) -> DataFrame:
    """The fiscal-2024 target calendar of the shared kiosk account, also written as a headered CSV."""
    calendar = kiosk_calendar(spark, root)
    calendars.write_calendar_csv(calendar, *_folders(spark, "kiosk_calendar", "csv"))
    return calendar


def kiosk_calendar(spark: SparkSession, root: str) -> DataFrame:
    return calendars.learner_calendar(
        spark, _t(spark, root, "schedule_changes"), _t(spark, root, "holiday_feeds"), KIOSK_LEARNER
    )


def write_calendar_csv_job(spark: SparkSession, root: str) -> DataFrame:
    """The kiosk calendar as the text fields of its headered CSV."""
    calendar = kiosk_calendar(spark, root)
    (path,) = _folders(spark, "kiosk_calendar", "csv")
    calendars.write_calendar_csv(calendar, path)
    shape = calendars.calendar_text(calendar)
    written = spark.read.schema(shape.schema).option("header", True).csv(path)
    return written.fillna("")


def calendar_year_totals_job(spark: SparkSession, root: str) -> DataFrame:
    """Per learner: fiscal-2024 calendar days, weekend and holiday days, days without hours, total hours."""
    return calendars.calendar_year_totals(spark, _t(spark, root, "schedule_changes"), _t(spark, root, "holiday_feeds"))


def schedule_segment_totals_job(spark: SparkSession, root: str) -> DataFrame:
    """Per learner and change point in force during fiscal 2024: days, days off and target hours."""
    return calendars.schedule_segment_totals(
        spark, _t(spark, root, "schedule_changes"), _t(spark, root, "holiday_feeds")
    )


def calendar_revisions_job(spark: SparkSession, root: str) -> DataFrame:
    """Days of the fiscal-2024 target calendars that changed since the year began."""
    return revisions.calendar_revisions(
        spark, _t(spark, root, "schedule_changes"), _t(spark, root, "holiday_feeds")
    )


def plan_history_job(spark: SparkSession, root: str) -> DataFrame:
    """Every value that the fiscal-2024 calendar planned for a learner's day, and from when to when it was known."""
    return plan_history(spark, _t(spark, root, "schedule_changes"), _t(spark, root, "holiday_feeds"))


def schedule_change_impact_job(spark: SparkSession, root: str) -> DataFrame:
    """Per learner and change point: planned fiscal-2024 hours with and without it."""
    return revisions.schedule_change_impact(
        spark, _t(spark, root, "schedule_changes"), _t(spark, root, "holiday_feeds")
    )


def daily_plan_gap_job(spark: SparkSession, root: str) -> DataFrame:
    """Per learner and day of fiscal 2024: planned hours, logged hours and the gap."""
    return plan_gap.daily_plan_gap(
        spark, _t(spark, root, "study_log"), _t(spark, root, "schedule_changes"), _t(spark, root, "holiday_feeds")
    )


def schedule_vs_log_weekly_job(spark: SparkSession, root: str) -> DataFrame:
    """Per learner and week of fiscal 2024: planned hours, logged hours, rate and gap."""
    return plan_gap.schedule_vs_log_weekly(
        spark, _t(spark, root, "study_log"), _t(spark, root, "schedule_changes"), _t(spark, root, "holiday_feeds")
    )


# Uploaded files ------------------------------------------------------------

def ingest_log_uploads_job(spark: SparkSession, root: str) -> DataFrame:
    """Typed entries from every valid line of the uploaded CSV files."""
    files = _t(spark, root, "log_uploads")
    entries, quarantine, unreadable = _folders(spark, "log_uploads", "entries", "quarantine", "unreadable")
    uploads.ingest_log_uploads(files, entries, quarantine, unreadable)
    return _read_back(uploads.upload_entries(files), entries)


def upload_quality_report_job(spark: SparkSession, root: str) -> DataFrame:
    """Per upload: content state, lines, valid lines and quarantined lines by reason."""
    return uploads.upload_quality(_t(spark, root, "log_uploads"))


def upload_log_reconciliation_job(spark: SparkSession, root: str) -> DataFrame:
    """Per learner and day: hours in the uploaded files against hours in the delivered log."""
    return quality.upload_log_reconciliation(_t(spark, root, "study_log"), _t(spark, root, "log_uploads"))


def complete_study_log_job(spark: SparkSession, root: str) -> DataFrame:
    """The log with the entries of uploaded files for learners' days that never reached it."""
    log, files = _t(spark, root, "study_log"), _t(spark, root, "log_uploads")
    (path,) = _folders(spark, "complete_log", "entries")
    completion.write_complete_study_log(log, files, path)
    return _read_back(completion.complete_study_log(log, files), path)


def upload_changes_job(spark: SparkSession, root: str) -> DataFrame:
    """Per uploaded file: lines kept, moved, added and removed since the learner's previous file."""
    return upload_changes(_t(spark, root, "log_uploads"))


def upload_weekly_detail_job(spark: SparkSession, root: str) -> DataFrame:
    """Weekly attainment per learner and subject computed from the uploaded files."""
    entries = uploads.upload_entries(_t(spark, root, "log_uploads"))
    return reports.weekly_attainment(entries, ["learner_id"], ["category"])


# Streams and incremental merges ---------------------------------------------

def streaming_weekly_detail_job(spark: SparkSession, root: str) -> DataFrame:
    """Read the whole log as a stream into a fresh state folder and return the result."""
    from hourbook.streaming.weekly_detail import run_weekly_detail_stream

    return run_weekly_detail_stream(spark, stream_glob(root, "study_log"), fresh_folder(spark, "weekly_stream"))


def streaming_upload_ingest_job(spark: SparkSession, root: str) -> DataFrame:
    """Parse the uploads read as a stream into a fresh state folder and return the entries."""
    from hourbook.streaming.uploads import run_upload_stream

    return run_upload_stream(spark, stream_glob(root, "log_uploads"), fresh_folder(spark, "upload_stream"))


def missed_day_alerts_job(spark: SparkSession, root: str) -> DataFrame:
    """Read the log as a stream and alert whenever nothing came from a learner through five planned days."""
    from hourbook.streaming.missed_days import run_missed_day_alerts

    state = fresh_folder(spark, "missed_days")
    return run_missed_day_alerts(spark, stream_glob(root, "study_log"), _t(spark, root, "schedule_changes"), _t(spark, root, "holiday_feeds"), state)
