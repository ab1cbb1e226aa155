"""Column expressions shared by the operators (all JVM-side built-ins)."""

from netscope.functions.text import first_group, strip_trailing_ws, strip_ws, split_lines
from netscope.functions.endpoints import host_of, port_of, part_count
from netscope.functions.flags import FLAG_GROUPS, flag_group
from netscope.functions.times import (
    as_timestamp,
    seconds_between,
    time_of_day_on_date,
    floor_to,
)

__all__ = [
    "first_group",
    "strip_trailing_ws",
    "strip_ws",
    "split_lines",
    "host_of",
    "port_of",
    "part_count",
    "FLAG_GROUPS",
    "flag_group",
    "as_timestamp",
    "seconds_between",
    "time_of_day_on_date",
    "floor_to",
]
