"""Uploaded CSV files parsed as they arrive.

The parse keeps no state, so the stream writes its lines straight to a Parquet
table.  Spark's file sink records which files belong to finished micro-batches, and
readers see only those: a restart neither loses nor repeats a line.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hourbook.sources import uploads
from hourbook.sources.tables import SCHEMAS

LINE_SCHEMA = (
    "upload_id bigint, learner_id bigint, line_no int, date date, date_text string, category string, "
    "actual double, target double, raw string, reason string"
)


def read_upload_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(SCHEMAS["log_uploads"])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def classified_lines(files: DataFrame) -> DataFrame:
    """Every line, with the reason and its raw text if it is unusable, and one row without a line for each unreadable file."""
    raw = F.when(F.col("reason").isNotNull(), F.col("raw")).alias("raw")
    lines = uploads.parsed_upload_lines(files).select(*uploads.ENTRY_COLUMNS, raw, "reason")
    unreadable = uploads.unreadable_uploads(files).select("upload_id", "learner_id", F.col("content_state").alias("reason"))
    return lines.unionByName(unreadable, allowMissingColumns=True)


def start_upload_ingest(
    upload_stream: DataFrame, table: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    writer = classified_lines(upload_stream).writeStream.format("parquet").option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(table)


def _lines(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.schema(LINE_SCHEMA).parquet(table)


def stored_entries(spark: SparkSession, table: str) -> DataFrame:
    return _lines(spark, table).where(F.col("reason").isNull()).select(*uploads.ENTRY_COLUMNS)


def stored_quarantine(spark: SparkSession, table: str) -> DataFrame:
    """Unusable lines with their reason."""
    lines = _lines(spark, table).where(F.col("reason").isNotNull() & F.col("line_no").isNotNull())
    return lines.select("upload_id", "learner_id", "line_no", "raw", "reason")


def stored_unreadable(spark: SparkSession, table: str) -> DataFrame:
    """Uploads whose content is missing or empty."""
    files = _lines(spark, table).where(F.col("line_no").isNull())
    return files.select("upload_id", "learner_id", F.col("reason").alias("content_state"))


def run_upload_stream(spark: SparkSession, source: str, state: str) -> DataFrame:
    """Parse everything available at `source`, then return the stored entries."""
    query = start_upload_ingest(
        read_upload_stream(spark, source), os.path.join(state, "table"), os.path.join(state, "checkpoint")
    )
    query.awaitTermination()
    return stored_entries(spark, os.path.join(state, "table"))
