"""Endpoint strings of the form ``a.b.c.d.port``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def part_count(endpoint: Column) -> Column:
    """Number of dot-separated parts (empty parts count)."""
    return F.size(F.split(endpoint, r"\."))


def host_of(endpoint: Column) -> Column:
    """First four dot-separated parts when there are at least four, else null."""
    return F.when(part_count(endpoint) >= 4, F.substring_index(endpoint, ".", 4))


def port_of(endpoint: Column) -> Column:
    """Fifth dot-separated part as text, null when there is none."""
    return F.get(F.split(endpoint, r"\."), 4)
