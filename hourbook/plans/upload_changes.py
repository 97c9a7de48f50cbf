"""How each uploaded log file differs from the one that its learner sent before."""

from __future__ import annotations

from collections import Counter

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def file_lines(content: str = "content") -> Column:
    """The lines after the header that are not empty; null content has none."""
    lines = F.split(F.regexp_replace(F.coalesce(content, F.lit("")), "^﻿", ""), "\n", -1)
    lines = F.transform(F.slice(lines, 2, F.size(lines)), lambda line: F.regexp_replace(line, "\r\\z", ""))
    return F.filter(lines, lambda line: line != "")


def kept_in_order(old: list[str], new: list[str]) -> int:
    """The greatest number of lines that both lists hold in the same order.

    Each bit of `row` stands for a line of `old`, so one addition compares a new
    line with all of them.
    """
    start = 0
    while start < min(len(old), len(new)) and old[start] == new[start]:
        start += 1
    old, new = old[start:], new[start:]
    places: dict[str, int] = {}
    for i, line in enumerate(old):
        places[line] = places.get(line, 0) | 1 << i
    whole = (1 << len(old)) - 1
    row = whole
    for line in new:
        same = row & places.get(line, 0)
        row = (row + same | row - same) & whole
    return start + len(old) - row.bit_count()


def compared(old: pd.Series, new: pd.Series) -> pd.DataFrame:
    pairs = [(list(a), list(b)) for a, b in zip(old, new)]
    return pd.DataFrame({"kept": [kept_in_order(a, b) for a, b in pairs], "common": [(Counter(a) & Counter(b)).total() for a, b in pairs]})


def upload_changes(uploads: DataFrame) -> DataFrame:
    """Per file with a previous one of the same learner: lines kept, moved, added and removed.

    Files follow each other by arrival.  Only ids are put in order; the contents are
    then joined by file, so a learner with many files does not fill one task.
    """
    order = Window.partitionBy("learner_id").orderBy("uploaded_at", "upload_id")
    pairs = uploads.select("learner_id", "upload_id", F.lag("upload_id").over(order).alias("previous_upload_id"))
    lines = uploads.select("upload_id", file_lines().alias("lines"))
    before = lines.select(F.col("upload_id").alias("previous_upload_id"), F.col("lines").alias("old"))
    both = pairs.where("previous_upload_id is not null").join(lines, "upload_id").join(before, "previous_upload_id")
    counted = both.withColumn("same", F.pandas_udf(compared, "kept bigint, common bigint")("old", "lines"))
    return counted.select(
        "learner_id",
        "upload_id",
        "previous_upload_id",
        "same.kept",
        (F.col("same.common") - F.col("same.kept")).alias("moved"),
        (F.size("lines") - F.col("same.common")).alias("added"),
        (F.size("old") - F.col("same.common")).alias("removed"),
    )
