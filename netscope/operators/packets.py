"""Terse capture lines -> packet records, and filters over packets.

The feed (``line_id, sensor, capture_date, received_at, value``) may hold
redelivered copies: rows with the same ``line_id`` are identical.  Every
packet-level operator therefore works on one row per ``line_id``.  Parsing is
pure projection (one codegen stage, no Python), and the dedupe shuffle moves
only the extracted fields, never the raw line, unless the raw line is asked for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from netscope.functions.endpoints import host_of, port_of
from netscope.functions.flags import flag_group
from netscope.functions.text import first_group, strip_trailing_ws
from netscope.functions.times import as_timestamp, seconds_between, time_of_day_on_date
from netscope.operators.rules import PACKET_FIELDS, PACKET_RULES, errors_column, extract_fields

LINE_COLUMNS = ("line_id", "sensor", "capture_date", "received_at", "value")


def one_per_line(df: DataFrame) -> DataFrame:
    """Keep one row per ``line_id``.

    Rows sharing a line_id are exact copies, so deduplicating the projected
    columns as a whole keeps exactly one row per line_id.  Unlike
    ``dropDuplicates(["line_id"])``, whose ``first()`` over strings forces a
    sort-based aggregate, a plain distinct is a hash aggregate that also
    drops local copies before the shuffle.  Project only the columns a job
    needs before calling it: what is not projected is never parsed.
    """
    return df.distinct()


def dedupe_lines(lines: DataFrame) -> DataFrame:
    """The feed without redelivered copies: one row per distinct line_id."""
    return one_per_line(
        lines.select("line_id", "sensor", "capture_date",
                     as_timestamp(F.col("received_at")).alias("received_at"), "value"))


def parse_lines(lines: DataFrame, rules=PACKET_RULES, keep=("line_id", "sensor", "capture_date")) -> DataFrame:
    """Apply ``rules`` to every feed row (copies kept)."""
    return extract_fields(lines, rules, "value", keep=list(keep))


def parse_packets(lines: DataFrame, rules=PACKET_RULES, fields=None) -> DataFrame:
    """One row per line_id with the packet fields as text (all five, or ``fields``)."""
    if fields is not None:
        rules = tuple(r for r in rules if r.name in fields)
    return one_per_line(parse_lines(lines, rules))


def type_packets(parsed: DataFrame, keep_capture_date: bool = False) -> DataFrame:
    """Retype parsed packets: ``ts`` from capture_date + time, ``length`` as bigint.

    Fields missing from ``parsed`` (parsed with a subset of rules) are left out.
    """
    present = set(parsed.columns)
    cols = ["line_id", "sensor"]
    if keep_capture_date:
        cols.append("capture_date")
    if "time" in present:
        cols.append(time_of_day_on_date(F.col("capture_date"), F.col("time")).alias("ts"))
    cols += [c for c in ("source", "destination", "flags") if c in present]
    if "length" in present:
        cols.append(F.col("length").try_cast("long").alias("length"))
    return parsed.select(*cols)


def typed_packets(lines: DataFrame, fields=None) -> DataFrame:
    """Deduplicated, typed packets: line_id, sensor, ts, source, destination, flags, length.

    ``fields`` restricts parsing to the packet fields a job needs (``time``
    gives ``ts``); the others are never extracted.
    """
    return type_packets(parse_packets(lines, fields=fields))


def packets_of_hosts(packets: DataFrame) -> DataFrame:
    """Each packet once for every different ``host`` among its two endpoints; without one it has no row."""
    hosts = F.array_distinct(F.array_compact(F.array(host_of(F.col("source")), host_of(F.col("destination")))))
    return packets.withColumn("host", F.explode(hosts))


def with_flag_group(packets: DataFrame) -> DataFrame:
    return packets.withColumn("flag_group", flag_group(F.col("flags")))


def flag_groups(lines: DataFrame) -> DataFrame:
    """line_id, flags and its flag group for every packet."""
    return parse_packets(lines).select("line_id", "flags", flag_group(F.col("flags")).alias("flag_group"))


def extraction_errors(lines: DataFrame) -> DataFrame:
    """Per packet: the raw line and the rules that failed on it."""
    parsed = one_per_line(parse_lines(lines, keep=("line_id", "value")))
    return parsed.select("line_id", "value", errors_column(PACKET_FIELDS).alias("errors"))


def extract_as_array(lines: DataFrame) -> DataFrame:
    """The five packet fields of each line as one array, nulls in place."""
    return parse_packets(lines).select(
        "line_id", F.array(*[F.col(n) for n in PACKET_FIELDS]).alias("fields"))


def unparsed_lines(lines: DataFrame) -> DataFrame:
    """Lines from which no packet field could be extracted."""
    parsed = one_per_line(parse_lines(lines, keep=("line_id", "sensor", "capture_date", "value")))
    no_field = None
    for n in PACKET_FIELDS:
        no_field = F.col(n).isNull() if no_field is None else no_field & F.col(n).isNull()
    return parsed.where(no_field).select("line_id", "sensor", "capture_date", "value")


def line_lengths(lines: DataFrame) -> DataFrame:
    """line_id and typed length of every feed row, copies included."""
    length_rule = PACKET_RULES[4]
    return lines.select("line_id", first_group(F.col("value"), length_rule.pattern).try_cast("long").alias("length"))


def with_destination(packets: DataFrame) -> DataFrame:
    return packets.where(F.col("destination").isNotNull())


def _own_traffic(packets: DataFrame, sensors: DataFrame) -> DataFrame:
    """Packets joined to their sensor's management address, with an ``own`` flag.

    ``own`` is null when the sensor has no management address.
    """
    mgmt = sensors.select("sensor", "mgmt_ip", F.col("ssh_port").cast("string").alias("ssh_port"))
    joined = packets.join(mgmt, "sensor", "left")

    def side(e):
        return (F.substring_index(F.col(e), ".", 4) == F.col("mgmt_ip")) & (port_of(F.col(e)) == F.col("ssh_port"))

    own = F.when(F.col("mgmt_ip").isNotNull(),
                 F.coalesce(side("source"), F.lit(False)) | F.coalesce(side("destination"), F.lit(False)))
    return joined.withColumn("own", own)


def filter_traffic(packets: DataFrame, sensors: DataFrame) -> DataFrame:
    """Drop each sensor's own management SSH traffic (by host and port, either side)."""
    cols = packets.columns
    return _own_traffic(packets, sensors).where(~F.coalesce(F.col("own"), F.lit(False))).select(*cols)


def own_traffic_share(packets: DataFrame, sensors: DataFrame) -> DataFrame:
    """Per sensor: packets, own management packets and their share."""
    per = (_own_traffic(packets, sensors)
           .groupBy("sensor")
           .agg(F.count(F.lit(1)).alias("packets"),
                F.sum(F.col("own").cast("long")).alias("own_n")))
    out = sensors.select("sensor", "mgmt_ip").join(per, "sensor", "left")
    packets_n = F.coalesce(F.col("packets"), F.lit(0)).cast("long")
    own = F.when(F.col("mgmt_ip").isNotNull(), F.coalesce(F.col("own_n"), F.lit(0)).cast("long"))
    return out.select(
        "sensor",
        packets_n.alias("packets"),
        own.alias("own"),
        F.when((packets_n > 0) & F.col("mgmt_ip").isNotNull(), own / packets_n).alias("share"),
    )


def first_packets(packets: DataFrame, n: int = 1000) -> DataFrame:
    """The first ``n`` packets by (ts, line_id), numbered from 1.

    ``orderBy().limit()`` plans as a distributed top-k (each task keeps ``n``
    rows), so only ``n`` rows per task ever reach the final merge.
    """
    top = packets.where(F.col("ts").isNotNull()).orderBy("ts", "line_id").limit(n)
    w = Window.orderBy("ts", "line_id")
    return top.select(F.row_number().over(w).alias("rn"), *packets.columns)


def packet_lags(lines: DataFrame) -> DataFrame:
    """Deduplicated lines with packet time and arrival lag in seconds."""
    ts = time_of_day_on_date(F.col("capture_date"), first_group(F.col("value"), PACKET_RULES[0].pattern))
    timed = lines.select("line_id", "sensor", as_timestamp(F.col("received_at")).alias("received_at"), ts.alias("ts"))
    return (one_per_line(timed.where(F.col("ts").isNotNull()))
            .withColumn("lag", seconds_between(F.col("ts"), F.col("received_at"))))


def late_lines(lines: DataFrame, delay_seconds: float = 300.0) -> DataFrame:
    """Lines that arrived more than ``delay_seconds`` after their packet time."""
    return (packet_lags(lines)
            .where(F.col("lag") > F.lit(float(delay_seconds)))
            .select("line_id", "sensor", "ts", "received_at", F.col("lag").alias("lag_seconds")))


def error_profile(lines: DataFrame) -> DataFrame:
    """Per sensor and capture date, lines per combination of failed rules."""
    parsed = parse_packets(lines)
    failed = F.concat_ws(",", *[F.when(F.col(n).isNull(), F.lit(n)) for n in PACKET_FIELDS])
    return (parsed.groupBy("sensor", "capture_date", failed.alias("failed"))
            .agg(F.count(F.lit(1)).alias("lines")))


def cross_sensor_duplicates(lines: DataFrame) -> DataFrame:
    """Identical line text on the same capture date seen by several sensors.

    Two passes keep the raw text out of the dedupe shuffle: first find the
    (capture_date, 64-bit text hash) groups seen by two or more sensors, moving
    only ids, sensors and hashes; then keep the lines of those candidate groups
    (a few percent) and group them on the exact text, so a hash collision can
    never merge different lines.
    """
    time_rule = PACKET_RULES[0]
    usable = (lines.where(F.col("value").isNotNull())
              .where(first_group(F.col("value"), time_rule.pattern).isNotNull())
              .withColumn("h", F.xxhash64("value")))
    keyed = one_per_line(usable.select("line_id", "sensor", "capture_date", "h"))
    candidates = (keyed.groupBy("capture_date", "h")
                  .agg(F.count_distinct("sensor").alias("n"))
                  .where(F.col("n") >= 2)
                  .select("capture_date", "h"))
    rows = one_per_line(
        usable.join(candidates, ["capture_date", "h"], "left_semi")
        .select("line_id", "sensor", "capture_date",
                as_timestamp(F.col("received_at")).alias("received_at"), "value"))
    return (rows.groupBy("capture_date", "value")
            .agg(F.count_distinct("sensor").alias("sensors"),
                 F.count(F.lit(1)).alias("copies"),
                 F.min_by("sensor", F.struct("received_at", "line_id")).alias("first_sensor"))
            .where(F.col("sensors") >= 2))


def dns_lines(lines: DataFrame) -> DataFrame:
    """Deduplicated DNS lines (an endpoint arrow and a trailing ``(n)``), trimmed at the end."""
    trimmed = strip_trailing_ws(F.col("value"))
    return (dedupe_lines(lines)
            .where(F.col("value").contains(" > ") & trimmed.rlike(r"\(\d+\)$"))
            .select("line_id", "sensor", trimmed.alias("value")))


def rule_fields(df: DataFrame, rules, text_col: str, keep) -> DataFrame:
    """Apply a loaded rule set to ``text_col`` keeping ``keep`` columns."""
    return extract_fields(df, rules, text_col, keep=list(keep))


def endpoint_hosts(packets: DataFrame) -> DataFrame:
    """Packets with the host (first four parts) of both endpoints."""
    return packets.withColumn("src_host", host_of(F.col("source"))).withColumn(
        "dst_host", host_of(F.col("destination")))
