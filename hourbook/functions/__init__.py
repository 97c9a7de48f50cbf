"""Column-level expressions: date parsing, week labels, rates and labels."""

from hourbook.functions.dates import (
    day_caption,
    fiscal_year_bounds,
    fiscal_year_of,
    is_weekend,
    iso_weekday,
    parse_iso_date,
    parse_slash_date,
    period_caption,
    week_label,
    week_number,
    weekday_name,
)
from hourbook.functions.metrics import achievement_rate, over_target, signed_label, total
from hourbook.functions.text import trim_blank

__all__ = [
    "achievement_rate",
    "day_caption",
    "fiscal_year_bounds",
    "fiscal_year_of",
    "is_weekend",
    "iso_weekday",
    "over_target",
    "parse_iso_date",
    "parse_slash_date",
    "period_caption",
    "signed_label",
    "total",
    "trim_blank",
    "week_label",
    "week_number",
    "weekday_name",
]
