"""Parsing of uploaded CSV log files.

Each upload row carries a whole file: an optional byte-order mark, the header
`日付,科目,実績時間,目標時間`, then one entry per line.  Files are split into
lines with `posexplode`, so the parse runs in parallel across uploads and the
per-line checks are plain Spark expressions (regular expressions and casts);
no Python runs per line.

A line is valid when it has exactly four comma-separated fields under the
usual CSV double-quote rules, field 1 starts with a zero-padded `yyyy/MM/dd`
day, field 2 is not empty, and fields 3 and 4, trimmed of ASCII spaces, are
empty or an ASCII decimal number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourbook.functions.dates import parse_slash_date

# The inside of a quoted field, with quotes doubled.  Possessive quantifiers never
# go back, so that even a very long field needs no deep recursion.
_QUOTED = r'[^"]*+(?:""[^"]*+)*+'
# One CSV field: a quoted field (with any text after the closing quote), an
# unquoted field, or an empty field.
_FIELD = '(?:"' + _QUOTED + '"[^,]*+|[^",][^,]*+|)'
# A whole line, prefixed with a comma, made only of such fields.
_LINE_PATTERN = "^(?:," + _FIELD + ")++\\z"
_FIELD_PATTERN = ",(" + _FIELD + ")"
# Hours: digits with an optional fractional part.
_DECIMAL_PATTERN = r"^[0-9]+(?:\.[0-9]+)?\z"

ENTRY_COLUMNS = [
    "upload_id",
    "learner_id",
    "line_no",
    "date",
    "date_text",
    "category",
    "actual",
    "target",
]


def content_state() -> F.Column:
    return F.when(F.col("content").isNull(), "null").when(F.col("content") == "", "empty").otherwise("ok")


def upload_lines(uploads: DataFrame) -> DataFrame:
    """Non-empty lines after the header: upload_id, learner_id, line_no, raw.

    `line_no` 1 is the first line after the header; blank lines are counted
    in the numbering but not returned.
    """
    body = F.regexp_replace(F.col("content"), "^﻿", "")
    return (
        uploads.where(F.col("content").isNotNull() & (F.col("content") != ""))
        .select("upload_id", "learner_id", F.posexplode(F.split(body, "\n", -1)).alias("line_no", "raw"))
        .where(F.col("line_no") > 0)
        .withColumn("raw", F.regexp_replace("raw", "\r\\z", ""))
        .where(F.col("raw") != "")
        .withColumn("line_no", F.col("line_no").cast("int"))
    )


def _unquote(field: F.Column) -> F.Column:
    inner = F.regexp_replace(F.regexp_extract(field, f'^"({_QUOTED})"', 1), '""', '"')
    rest = F.regexp_extract(field, f'(?s)^"{_QUOTED}"(.*)', 1)
    return F.when(field.startswith('"'), F.concat(inner, rest)).otherwise(field)


def _hours_text(field: F.Column) -> F.Column:
    return F.regexp_replace(field, r"^ +| +\z", "")


def _hours_ok(field: F.Column) -> F.Column:
    h = _hours_text(field)
    return (h == "") | h.rlike(_DECIMAL_PATTERN)


def _hours_value(field: F.Column) -> F.Column:
    h = _hours_text(field)
    return F.when(h.rlike(_DECIMAL_PATTERN), h.cast("double"))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Split lines into fields and classify them.

    Adds `fields` (unquoted field texts), the typed columns of an entry and
    `reason`: 'fields', 'date', 'category' or 'hours' for the first failed
    check, null for a valid line.
    """
    prefixed = F.concat(F.lit(","), F.col("raw"))
    fields = F.when(
        prefixed.rlike(_LINE_PATTERN),
        F.transform(F.regexp_extract_all(prefixed, F.lit(_FIELD_PATTERN), 1), _unquote),
    )
    f = F.col("fields")
    four = F.coalesce(F.size(f) == 4, F.lit(False))
    parsed = lines.withColumn("fields", fields).select(
        *lines.columns,
        "fields",
        F.when(four, f[0]).alias("date_text"),
        F.when(four, parse_slash_date(f[0])).alias("date"),
        F.when(four, f[1]).alias("category"),
        F.when(four, _hours_value(f[2])).alias("actual"),
        F.when(four, _hours_value(f[3])).alias("target"),
        F.when(~four, "fields")
        .when(parse_slash_date(f[0]).isNull(), "date")
        .when(f[1] == "", "category")
        .when(~(_hours_ok(f[2]) & _hours_ok(f[3])), "hours")
        .alias("reason"),
    )
    return parsed


def parsed_upload_lines(uploads: DataFrame) -> DataFrame:
    """Every non-empty line of every upload, parsed and classified."""
    return parse_lines(upload_lines(uploads))


def upload_entries(uploads: DataFrame) -> DataFrame:
    """Typed entries from the valid lines, keyed by (upload_id, line_no)."""
    return parsed_upload_lines(uploads).where(F.col("reason").isNull()).select(*ENTRY_COLUMNS)


def quarantined_upload_lines(uploads: DataFrame) -> DataFrame:
    """Invalid non-empty lines with upload_id, line_no, raw text and reason."""
    return (
        parsed_upload_lines(uploads)
        .where(F.col("reason").isNotNull())
        .select("upload_id", "learner_id", "line_no", "raw", "reason")
    )


def unreadable_uploads(uploads: DataFrame) -> DataFrame:
    """Uploads whose content is null or empty."""
    return uploads.where(content_state() != "ok").select(
        "upload_id", "learner_id", "file_name", "uploaded_at", content_state().alias("content_state")
    )


def ingest_log_uploads(uploads: DataFrame, entries_path: str, quarantine_path: str, unreadable_path: str) -> None:
    """Write typed entries, quarantined lines and unreadable uploads (each as a new table)."""
    parsed = parsed_upload_lines(uploads)
    parsed.where(F.col("reason").isNull()).select(*ENTRY_COLUMNS).write.parquet(entries_path)
    parsed.where(F.col("reason").isNotNull()).select(
        "upload_id", "learner_id", "line_no", "raw", "reason"
    ).write.parquet(quarantine_path)
    unreadable_uploads(uploads).write.parquet(unreadable_path)


def upload_quality(uploads: DataFrame) -> DataFrame:
    """Per upload: content state, lines, valid lines and quarantined lines by reason."""
    parsed = parsed_upload_lines(uploads)
    reason = F.col("reason")

    def count_if(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")

    per_upload = parsed.groupBy("upload_id").agg(
        F.count(F.lit(1)).alias("lines"),
        count_if(reason.isNull()).alias("valid"),
        count_if(reason == "fields").alias("bad_fields"),
        count_if(reason == "date").alias("bad_date"),
        count_if(reason == "category").alias("bad_category"),
        count_if(reason == "hours").alias("bad_hours"),
    )
    counts = ["lines", "valid", "bad_fields", "bad_date", "bad_category", "bad_hours"]
    return uploads.select("upload_id", content_state().alias("content_state")).join(
        per_upload, "upload_id", "left"
    ).select(
        "upload_id",
        "content_state",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts],
    )
