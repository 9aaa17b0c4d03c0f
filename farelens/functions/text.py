"""Text cleaning expressions used before export."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_newlines(c) -> Column:
    """Delete every line feed, leaving nothing in its place."""
    c = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(c, "\n", "")


def ascii_replace(c) -> Column:
    """Replace each code point above U+007F by one question mark."""
    c = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(c, "[^\\x{0000}-\\x{007F}]", "?")
