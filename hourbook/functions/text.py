"""Text clean-up expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Blanks typed around subject names: ASCII space, tab and the ideographic space.
_EDGE_BLANKS = "^[ \t　]+|[ \t　]+$"


def trim_blank(c: Column | str) -> Column:
    """Remove leading and trailing spaces, tabs and U+3000."""
    col = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(col, _EDGE_BLANKS, "")
