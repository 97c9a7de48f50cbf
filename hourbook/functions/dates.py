"""Date expressions.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation; none of them is a Python UDF.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# A log day is typed as `2024/04/01 (月)`: only the first ten characters count,
# and they must be a zero-padded year/month/day.
SLASH_DATE_PATTERN = r"^(?!0000)[0-9]{4}/[0-9]{2}/[0-9]{2}\z"
# Schedule effective dates are ISO `YYYY-MM-DD`, nothing before or after.
ISO_DATE_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# First month of the fiscal year (April).
FISCAL_START_MONTH = 4


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_slash_date(text: Column | str) -> Column:
    """Day of a typed log date, or null.

    The first ten characters must be `yyyy/MM/dd` with a real calendar day;
    anything after them (the weekday in brackets, right or wrong) is ignored.
    """
    head = F.substring(_col(text), 1, 10)
    # The pattern fixes the shape (years 0001-9999); the cast rejects impossible days (30 February).
    return F.when(head.rlike(SLASH_DATE_PATTERN), F.translate(head, "/", "-").try_cast("date"))


def parse_iso_date(text: Column | str) -> Column:
    """Day of an exact `YYYY-MM-DD` text, or null for anything else."""
    t = _col(text)
    return F.when(t.rlike(ISO_DATE_PATTERN), t.try_cast("date"))


def week_number(day: Column | str) -> Column:
    """Monday-first week of the calendar year, 0..53.

    Days before the year's first Monday are week 0, so a week is split at New
    Year (2024-12-31 is week 53 of 2024, 2025-01-01 week 0 of 2025).  This is
    not the ISO week that `weekofyear` returns.
    """
    d = _col(day)
    return F.floor((F.dayofyear(d) + 6 - F.weekday(d)) / 7).cast("int")


def week_label(day: Column | str) -> Column:
    """Report week label: two-digit year, '年', two-digit week, '週' (`24年14週`)."""
    d = _col(day)
    return week_label_of(F.year(d) % 100, week_number(d))


def week_label_of(year2: Column | str, week_no: Column | str) -> Column:
    """The week label from a two-digit year and a week number.

    Reports group by these two integers and format the label once per group
    rather than once per log row.
    """
    return F.concat(
        F.lpad(_col(year2).cast("string"), 2, "0"), F.lit("年"), F.lpad(_col(week_no).cast("string"), 2, "0"), F.lit("週")
    )


def week_keys(day: Column | str) -> dict[str, Column]:
    """Integer grouping keys of the report week: `week_yy` (year mod 100) and `week_no`."""
    d = _col(day)
    return {"week_yy": (F.year(d) % 100).cast("int"), "week_no": week_number(d)}


def iso_weekday(day: Column | str) -> Column:
    """Monday = 1 .. Sunday = 7."""
    return (F.weekday(_col(day)) + 1).cast("int")


def weekday_name(day: Column | str) -> Column:
    """Full English weekday name, `Monday` .. `Sunday`."""
    return F.date_format(_col(day), "EEEE")


def is_weekend(day: Column | str) -> Column:
    """True on Saturday and Sunday."""
    return F.weekday(_col(day)) >= 5


def fiscal_year_of(day: Column | str, start_month: int = FISCAL_START_MONTH) -> Column:
    """Fiscal year Y whose first day (1 `start_month` Y) is on or before the day."""
    d = _col(day)
    return (F.year(d) - F.when(F.month(d) < start_month, 1).otherwise(0)).cast("int")


def fiscal_year_start(year: Column | str, start_month: int = FISCAL_START_MONTH) -> Column:
    return F.make_date(_col(year), F.lit(start_month), F.lit(1))


def fiscal_year_end(year: Column | str, start_month: int = FISCAL_START_MONTH) -> Column:
    return F.date_sub(F.make_date(_col(year) + 1, F.lit(start_month), F.lit(1)), 1)


def fiscal_year_bounds(year: int, start_month: int = FISCAL_START_MONTH) -> tuple[dt.date, dt.date]:
    """First and last day of fiscal year `year` as Python dates."""
    start = dt.date(year, start_month, 1)
    end = dt.date(year + 1, start_month, 1) - dt.timedelta(days=1)
    return start, end


def day_caption(day: Column | str) -> Column:
    """`24/04/01(Mon)`: two-digit year/month/day and the short English weekday."""
    return F.date_format(_col(day), "yy/MM/dd(EEE)")


def period_caption(first: Column | str, last: Column | str) -> Column:
    """`24/04/01(Mon) ~ 24/04/07(Sun)`, the caption shown on reports."""
    return F.concat_ws(" ~ ", day_caption(first), day_caption(last))


def parse_period_day(text: str) -> dt.date:
    """Parse a report period bound given as `YYYY/MM/DD`; raises on bad input."""
    return dt.datetime.strptime(text, "%Y/%m/%d").date()
