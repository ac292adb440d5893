"""String helpers for species names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_apostrophes(col: Column | str) -> Column:
    """Remove every ASCII apostrophe."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, "'", "")


def word_count(col: Column | str) -> Column:
    """Number of runs of non-space characters."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_count(c, F.lit(r"\S+"))


def has_text(col: Column | str) -> Column:
    """True when the string holds at least one non-space character."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNotNull() & c.rlike(r"\S")
