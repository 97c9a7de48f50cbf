"""Holiday payloads: validity checks and flattening into one name per date.

Each fetch holds a JSON body `{"year": Y, "holidays": [{"date", "name"}]}`.
A fetch is usable when its status is 200 and its body is a JSON object with a
`holidays` list.  When several payloads name the same date, the payload with
the greatest (feed_year, fetched_at) wins, and within it the last listing.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourbook.functions.dates import parse_iso_date

# List elements stay text at first, so that one bad element costs only itself.
PAYLOAD_SCHEMA = "year int, holidays array<string>"
HOLIDAY_SCHEMA = "date string, name string"


def feed_problem() -> F.Column:
    """Why a fetch cannot be used, or null when it can."""
    body = F.col("body")
    parsed = F.from_json(body, PAYLOAD_SCHEMA)
    return (
        F.when(F.col("status_code") != 200, "status")
        .when(body.isNull() | (body == ""), "empty")
        .when(F.json_object_keys(body).isNull(), "unparseable")
        .when(parsed["holidays"].isNull(), "no_holidays")
    )


def classify_feeds(feeds: DataFrame) -> DataFrame:
    """All fetches with a `reason` column (null for usable ones)."""
    return feeds.withColumn("reason", feed_problem())


def feed_rejects(feeds: DataFrame) -> DataFrame:
    """Unusable fetches with the first reason that applies."""
    return (
        classify_feeds(feeds)
        .where(F.col("reason").isNotNull())
        .select("feed_id", "feed_year", "reason")
    )


def holiday_listings(feeds: DataFrame, years: Iterable[int] | None = None) -> DataFrame:
    """One row per list element of every usable payload.

    Columns: feed_year, fetched_at, pos (position in the list), date, holiday_name.
    """
    usable = classify_feeds(feeds).where(F.col("reason").isNull())
    if years is not None:
        usable = usable.where(F.col("feed_year").isin(list(years)))
    return (
        usable.select(
            "feed_year",
            "fetched_at",
            F.posexplode(F.from_json("body", PAYLOAD_SCHEMA)["holidays"]).alias("pos", "element"),
        )
        .withColumn("h", F.from_json("element", HOLIDAY_SCHEMA))
        .select(
            "feed_year",
            "fetched_at",
            "pos",
            parse_iso_date(F.col("h.date")).alias("date"),
            F.col("h.name").alias("holiday_name"),
        )
        .where(F.col("date").isNotNull())
    )


def holiday_names(listings: DataFrame) -> DataFrame:
    """One row per date: the winning name and how many listings name the date."""
    return listings.groupBy("date").agg(
        F.max_by("holiday_name", F.struct("feed_year", "fetched_at", "pos")).alias("holiday_name"),
        F.count(F.lit(1)).alias("listed"),
    )


def holidays_for_years(feeds: DataFrame, years: Iterable[int] | None = None) -> DataFrame:
    """`date, holiday_name` from the usable payloads of the given calendar years."""
    return holiday_names(holiday_listings(feeds, years)).select("date", "holiday_name")


def holidays_for_fiscal_year(feeds: DataFrame, year: int) -> DataFrame:
    """Holidays from the payloads of calendar years Y and Y+1, as a fiscal year needs."""
    return holidays_for_years(feeds, [year, year + 1])


def write_holidays(feeds: DataFrame, year: int, holidays_path: str, rejects_path: str) -> None:
    """Write one name per date for fiscal year `year` and the list of unusable fetches, each as a new table."""
    holidays_for_fiscal_year(feeds, year).write.parquet(holidays_path)
    feed_rejects(feeds).write.parquet(rejects_path)


def read_holiday_files(spark: SparkSession, path: str) -> DataFrame:
    """Landed payload files (one JSON document per file) in the shape of the fetch table.

    Each file becomes one fetch: feed_id is a hash of the file path,
    feed_year the payload's `year`, fetched_at the file's modification time,
    and status_code 200 (a file only lands after a good fetch).
    """
    files = spark.read.format("binaryFile").load(path)
    body = F.decode(F.col("content"), "UTF-8")
    return files.select(
        F.xxhash64("path").alias("feed_id"),
        F.get_json_object(body, "$.year").cast("int").alias("feed_year"),
        F.col("modificationTime").cast("timestamp_ntz").alias("fetched_at"),
        F.lit(200).alias("status_code"),
        body.alias("body"),
    )
