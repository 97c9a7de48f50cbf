"""Attainment measures.

Rates are always the ratio of sums, never an average of rates.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unit appended to variance labels ("hours").
HOURS_UNIT = "時間"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def total(c: Column | str) -> Column:
    """Sum with nulls counted as 0; a group of nulls sums to 0, not null."""
    return F.coalesce(F.sum(_col(c)), F.lit(0.0))


def achievement_rate(actual: Column | str, target: Column | str) -> Column:
    """actual / target x 100 to one decimal, halves away from zero.

    The division comes first, so 23 of 80 gives 28.7 (the double quotient is
    just below 0.2875).  A zero target gives null instead of infinity.
    """
    return F.round(F.try_divide(_col(actual), _col(target)) * 100, 1)


def over_target(actual: Column | str, target: Column | str) -> Column:
    """Signed difference actual - target, not rounded."""
    return _col(actual) - _col(target)


def signed_label(value: Column | str, unit: str = HOURS_UNIT) -> Column:
    """`+6.0時間`, `0.0時間`, `-2.5時間`.

    The sign comes from the unrounded value, so -0.04 is `-0.0時間`; the
    magnitude is rounded half away from zero (0.25 gives `+0.3時間`).
    """
    v = _col(value)
    sign = F.when(v > 0, "+").when(v < 0, "-").otherwise("")
    text = F.concat(sign, F.format_string("%.1f", F.round(F.abs(v), 1)), F.lit(unit))
    return F.when(v.isNotNull(), text)
