"""Column expressions on values built here; the log rows are made up for the test."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from hourbook.functions import (
    achievement_rate,
    fiscal_year_bounds,
    fiscal_year_of,
    is_weekend,
    iso_weekday,
    parse_iso_date,
    parse_slash_date,
    period_caption,
    signed_label,
    trim_blank,
    week_label,
    week_number,
    weekday_name,
)
from hourbook.functions.dates import parse_period_day


def one(spark, expr, value, schema):
    return spark.createDataFrame([(value,)], schema).select(expr).first()[0]


@pytest.mark.parametrize(
    "day,label",
    [
        (dt.date(2023, 1, 1), "23年00週"),
        (dt.date(2024, 12, 31), "24年53週"),
        (dt.date(2025, 1, 1), "25年00週"),
        (dt.date(2025, 1, 6), "25年01週"),
        (dt.date(2024, 4, 1), "24年14週"),
        (dt.date(2000, 1, 3), "00年01週"),
    ],
)
def test_week_label_is_monday_first_and_split_at_new_year(spark, day, label):
    assert one(spark, week_label("d"), day, "d date") == label


def test_week_number_equals_python_strftime_over_many_years(spark):
    days = spark.range(0, 365 * 12).select(F.date_add(F.lit(dt.date(1995, 1, 1)), F.col("id").cast("int")).alias("d"))
    got = {r["d"]: r["w"] for r in days.select("d", week_number("d").alias("w")).collect()}
    for d, w in got.items():
        assert w == int(d.strftime("%W")), d


@pytest.mark.parametrize(
    "text,day",
    [
        ("2024/04/01 (月)", dt.date(2024, 4, 1)),
        ("2024/04/01 (火)", dt.date(2024, 4, 1)),  # wrong weekday suffix is ignored
        ("2024/04/01", dt.date(2024, 4, 1)),
        ("2024/02/29 (木)", dt.date(2024, 2, 29)),
        ("2023/02/29 (水)", None),
        ("2024/02/30 (金)", None),
        ("2024/4/1 (月)", None),
        ("24/04/01 (月)", None),
        ("2024-04-01", None),
        ("", None),
        (None, None),
        ("２０２４/04/01", None),
    ],
)
def test_parse_slash_date_is_strict(spark, text, day):
    assert one(spark, parse_slash_date("t"), text, "t string") == day


@pytest.mark.parametrize(
    "text,day",
    [
        ("2024-09-01", dt.date(2024, 9, 1)),
        ("2024/09/01", None),
        ("2024-9-1", None),
        ("2023-02-30", None),
        (" 2024-09-01", None),
        ("", None),
    ],
)
def test_parse_iso_date_is_strict(spark, text, day):
    assert one(spark, parse_iso_date("t"), text, "t string") == day


def test_weekday_attributes(spark):
    row = (
        spark.createDataFrame([(dt.date(2024, 4, 6),)], "d date")
        .select(iso_weekday("d"), weekday_name("d"), is_weekend("d"))
        .first()
    )
    assert tuple(row) == (6, "Saturday", True)


def test_fiscal_year(spark):
    assert one(spark, fiscal_year_of("d"), dt.date(2025, 3, 31), "d date") == 2024
    assert one(spark, fiscal_year_of("d"), dt.date(2025, 4, 1), "d date") == 2025
    assert fiscal_year_bounds(2023) == (dt.date(2023, 4, 1), dt.date(2024, 3, 31))


@pytest.mark.parametrize(
    "a,t,rate",
    [(1.0, 16.0, 6.3), (23.0, 80.0, 28.7), (15.0, 9.0, 166.7), (0.0, 0.0, None), (3.0, 0.0, None), (11.0, 13.5, 81.5)],
)
def test_achievement_rate_rounds_half_away_after_dividing(spark, a, t, rate):
    row = spark.createDataFrame([(a, t)], "a double, t double").select(achievement_rate("a", "t")).first()[0]
    assert row == rate


@pytest.mark.parametrize(
    "v,label",
    [(6.0, "+6.0時間"), (0.0, "0.0時間"), (-2.5, "-2.5時間"), (0.25, "+0.3時間"), (-0.04, "-0.0時間"), (None, None)],
)
def test_signed_label(spark, v, label):
    assert one(spark, signed_label("v"), v, "v double") == label


def test_period_caption(spark):
    df = spark.createDataFrame([(dt.date(2024, 4, 1), dt.date(2024, 4, 7))], "a date, b date")
    assert df.select(period_caption("a", "b")).first()[0] == "24/04/01(Mon) ~ 24/04/07(Sun)"


def test_trim_blank(spark):
    assert one(spark, trim_blank("c"), " \t数学　 ", "c string") == "数学"


def test_period_bounds_parse_strictly():
    assert parse_period_day("2024/04/01") == dt.date(2024, 4, 1)
    with pytest.raises(ValueError):
        parse_period_day("2024/02/30")


def _python_slash_date(text):
    """The parsing rule written out in plain Python: first ten characters, zero-padded, real day."""
    import re

    if text is None:
        return None
    head = text[:10]
    if not re.fullmatch(r"[0-9]{4}/[0-9]{2}/[0-9]{2}", head):
        return None
    try:
        return dt.date(int(head[:4]), int(head[5:7]), int(head[8:10]))
    except ValueError:
        return None


def test_parse_slash_date_agrees_with_the_rule_on_random_texts(spark):
    import random

    rng = random.Random(11)
    pieces = ["2024", "2023", "0000", "1999", "/", "-", "0", "1", "2", "3", "9", "02", "29", "30", "31", "13",
              " (月)", "(火)", " ", "２", "\t", "", "12/31"]
    texts = ["".join(rng.choice(pieces) for _ in range(rng.randint(1, 8))) for _ in range(3000)]
    texts += [f"{y:04d}/{m:02d}/{d:02d} (x)" for y, m, d in [(2023, 2, 29), (2024, 2, 29), (2100, 2, 29), (2000, 2, 29)]]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select("t", parse_slash_date("t").alias("d"))
    for row in df.collect():
        assert row["d"] == _python_slash_date(row["t"]), row["t"]


def test_year_zero_is_not_a_calendar_day(spark):
    rows = spark.createDataFrame([("0000/01/01 (x)", "0000-01-01")], "a string, b string")
    assert tuple(rows.select(parse_slash_date("a"), parse_iso_date("b")).first()) == (None, None)


def test_a_line_break_after_a_date_makes_it_invalid(spark):
    assert one(spark, parse_iso_date("c"), "2024-09-01\n", "c string") is None
    assert one(spark, parse_iso_date("c"), "2024-09-01", "c string") == dt.date(2024, 9, 1)
