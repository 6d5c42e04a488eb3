"""Text normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from inscribe.functions._col import as_col


def trim_text(c: "Column | str") -> Column:
    """Strip outer spaces (only U+0020; tabs and line breaks stay)."""
    return F.trim(as_col(c))


def title_text(c: "Column | str") -> Column:
    """Trim, lower-case, then upper-case the first letter of each space-separated word."""
    return F.initcap(F.trim(as_col(c)))


def upper_text(c: "Column | str") -> Column:
    """Trim and upper-case."""
    return F.upper(F.trim(as_col(c)))
