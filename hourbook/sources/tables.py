"""Declared schemas and readers for the input tables.

Each table is read with its declared schema, so a changed file layout fails
loudly instead of being silently re-inferred, and Spark can prune columns and
push filters into the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    # Activity log as delivered in upload batches.
    "study_log": (
        "learner_id bigint, batch_id bigint, line_no int, date_text string, category string, "
        "actual double, target double, note string, logged_at timestamp_ntz, uploaded_at timestamp_ntz"
    ),
    # Raw CSV files as uploaded, one row per file.
    "log_uploads": (
        "upload_id bigint, learner_id bigint, file_name string, uploaded_at timestamp_ntz, content string"
    ),
    # Effective-dated schedule change points.
    "schedule_changes": (
        "learner_id bigint, apply_start_dt string, weekday_time double, holiday_time double, "
        "recorded_at timestamp_ntz"
    ),
    # Holiday payloads as fetched, one row per fetch.
    "holiday_feeds": (
        "feed_id bigint, feed_year int, fetched_at timestamp_ntz, status_code int, body string"
    ),
    # Subject dimension.
    "subjects": "category string, sort_order int, label_en string, color string",
    # Learner dimension.
    "learners": (
        "learner_id bigint, handle string, display_name string, cohort string, status string, "
        "joined_at timestamp_ntz"
    ),
}


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table `name` stored as `<root>/<name>.parquet` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def stream_glob(root: str, name: str) -> str:
    """A glob matching the table's Parquet file(s), as a file stream source needs.

    Matches `<name>.parquet` whether it is one file or a folder of part files,
    and any later files delivered as `<name>.parquet.<suffix>`.
    """
    return os.path.join(root, f"{name}.parquet*")


def appended_rows(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Rows of a Parquet table that jobs append to; the first reader creates it."""
    spark.createDataFrame([], schema).write.mode("ignore").parquet(path)
    return spark.read.schema(schema).parquet(path)
