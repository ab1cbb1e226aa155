"""Text helpers built on Spark's Java-regex functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_group(col: Column, pattern: str) -> Column:
    """Group 1 of the first match of ``pattern`` anywhere in ``col``.

    Null when the pattern does not match or ``col`` is null; an empty group
    gives ``""``.  ``regexp_extract`` alone cannot tell "no match" from an empty
    group, so the match test guards it.  Both calls stop at the first match,
    unlike ``regexp_extract_all``, which would scan a 60 KB hex dump to the end.
    """
    return F.when(col.rlike(pattern), F.regexp_extract(col, pattern, 1))


def strip_trailing_ws(col: Column) -> Column:
    """Remove trailing white space (spaces, tabs, CR, LF), not just spaces."""
    return F.regexp_replace(col, r"\s+$", "")


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing white space."""
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def split_lines(col: Column) -> Column:
    """Split text into lines on LF or CRLF (the CR of a CRLF is dropped)."""
    return F.split(col, r"\r?\n")
