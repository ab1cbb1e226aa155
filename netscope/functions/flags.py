"""TCP flag groups used by the traffic dashboard."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Flag strings that collapse into a group; every other value (null included)
# passes through unchanged.  Matching is exact and case-sensitive.
FLAG_GROUPS = {
    ".": "A",
    "S": "S",
    "S.": "S",
    "R": "R",
    "R.": "R",
    "P.": "P",
    "F.": "F",
}


def flag_group(flags: Column) -> Column:
    expr = None
    for raw, group in FLAG_GROUPS.items():
        expr = (F.when(flags == raw, F.lit(group)) if expr is None
                else expr.when(flags == raw, F.lit(group)))
    return expr.otherwise(flags)
