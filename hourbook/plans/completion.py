"""The delivered log, completed from uploaded files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourbook.sources.study_log import log_entries
from hourbook.sources.uploads import upload_entries

DAY = ["learner_id", "date"]
COLUMNS = ["source", "source_id", "line_no", *DAY, "category", "actual", "target"]


def complete_study_log(log: DataFrame, uploads: DataFrame) -> DataFrame:
    """Every log entry, and the file entries of learners' days that the log lacks.

    Of several uploads that hold entries of such a day, the latest counts
    (ties: the greatest upload_id).  `source` is 'log' or 'upload', `source_id`
    the batch or the upload.
    """
    delivered = log_entries(log).select(
        F.lit("log").alias("source"), F.col("batch_id").alias("source_id"), *COLUMNS[2:]
    )
    times = uploads.select("upload_id", "uploaded_at")
    missing = upload_entries(uploads).join(log_entries(log, DAY).select(*DAY).distinct(), DAY, "left_anti")
    # One row per upload and day, so that a long file counts once in the choice.
    latest = (
        missing.select(*DAY, "upload_id")
        .distinct()
        .join(times, "upload_id")
        .groupBy(*DAY)
        .agg(F.max(F.struct("uploaded_at", "upload_id")).alias("latest"))
        .select(*DAY, F.col("latest.upload_id").alias("upload_id"))
    )
    added = missing.join(latest, [*DAY, "upload_id"], "left_semi").select(
        F.lit("upload").alias("source"), F.col("upload_id").alias("source_id"), *COLUMNS[2:]
    )
    return delivered.unionByName(added)


def write_complete_study_log(log: DataFrame, uploads: DataFrame, path: str) -> None:
    """Write the completed log as one new table."""
    complete_study_log(log, uploads).write.parquet(path)
