"""Flow-meter records -> typed flows -> a dense bytes-per-second series.

Flow records arrive as text in every field.  Typing is pure projection; the
throughput series spreads each flow's bytes in equal shares over the whole
seconds it touches (one exploded row per flow-second, so work is the sum of
flow lengths), sums the shares per second with a map-side partial
aggregation, and aligns the sums to a gap-free spine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from netscope.functions.text import strip_ws
from netscope.operators.ordered import sessions, with_next
from netscope.operators.series import fill_series
from netscope.operators.util import reliable_checkpoint

# Value of flow_id on header rows repeated by concatenated files.
HEADER_FLOW_ID = " Flow ID"

# Day-first start formats, tried in order (the second has no seconds).
TIMESTAMP_FORMATS = ("dd/MM/yyyy HH:mm:ss", "d/M/yyyy H:mm")

DEFAULT_RANGE = ("2024-03-05 00:00:00", "2024-03-06 00:00:00")

# Normalized source titles that differ from our column names.
COLUMN_ALIASES = {
    "source_ip": "src_ip",
    "source_port": "src_port",
    "destination_ip": "dst_ip",
    "destination_port": "dst_port",
    "total_length_of_fwd_packets": "total_length_fwd_packets",
    "total_length_of_bwd_packets": "total_length_bwd_packets",
}

FLOW_COLUMNS = (
    "flow_id", "src_ip", "src_port", "dst_ip", "dst_port", "protocol", "timestamp",
    "flow_duration", "total_fwd_packets", "total_backward_packets",
    "total_length_fwd_packets", "total_length_bwd_packets", "flow_bytes_per_s",
    "flow_packets_per_s", "label",
)
INTEGER_COLUMNS = (
    "src_port", "dst_port", "protocol", "total_fwd_packets", "total_backward_packets",
    "total_length_fwd_packets", "total_length_bwd_packets",
)
RATE_COLUMNS = ("flow_bytes_per_s", "flow_packets_per_s")

_DECIMAL = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
_SPECIAL = ("Infinity", "+Infinity", "-Infinity", "NaN")


def normalize_name(raw: str) -> str:
    """Strip, spaces to '_', '/s' to '_per_s', lower-case (in that order)."""
    return raw.strip().replace(" ", "_").replace("/s", "_per_s").lower()


def normalize_name_col(raw: Column) -> Column:
    """Spark twin of :func:`normalize_name` (strips all white space at the ends)."""
    return F.lower(F.replace(F.replace(strip_ws(raw), F.lit(" "), F.lit("_")), F.lit("/s"), F.lit("_per_s")))


def column_name(raw: str) -> str:
    """Our column name for a raw flow-file title."""
    n = normalize_name(raw)
    return COLUMN_ALIASES.get(n, n)


def normalize_columns(flow_records: DataFrame) -> DataFrame:
    """Raw titles of the flow files, from their repeated header rows, with clean names."""
    raw_cols = [c for c in flow_records.columns if c != "source_file"]
    headers = (flow_records.where(F.col("flow_id") == HEADER_FLOW_ID)
               .select(F.array(*[F.col(c) for c in raw_cols]).alias("titles")).distinct())
    return headers.select(F.posexplode("titles").alias("pos", "raw_name")).select(
        (F.col("pos") + 1).cast("int").alias("position"), "raw_name",
        normalize_name_col(F.col("raw_name")).alias("name"))


def parse_long(col: Column) -> Column:
    """Trimmed integer text as bigint, else null."""
    return strip_ws(col).try_cast("long")


def parse_double(col: Column) -> Column:
    """Trimmed decimal or exponent text, Infinity or NaN as double, else null."""
    t = strip_ws(col)
    return F.when(t.rlike(_DECIMAL) | t.isin(*_SPECIAL), t.try_cast("double"))


def parse_start(col: Column) -> Column:
    """Day-first start time (UTC), null for any other text."""
    t = strip_ws(col)
    return F.coalesce(*[F.try_to_timestamp(t, F.lit(f)) for f in TIMESTAMP_FORMATS])


def typed_flows(flow_records: DataFrame) -> DataFrame:
    """Four typed columns for every record, header rows and duplicates included."""
    return flow_records.select(
        "flow_id",
        parse_start(F.col("timestamp")).alias("timestamp"),
        parse_long(F.col("flow_duration")).alias("flow_duration"),
        parse_double(F.col("flow_bytes_per_s")).alias("flow_bytes_per_s"),
    )


def type_flow_records(raw: DataFrame) -> DataFrame:
    """Type every column of text flow records and drop repeated header rows."""
    out = []
    for c in FLOW_COLUMNS:
        if c in INTEGER_COLUMNS or c == "flow_duration":
            out.append(parse_long(F.col(c)).alias(c))
        elif c in RATE_COLUMNS:
            out.append(parse_double(F.col(c)).alias(c))
        elif c == "timestamp":
            out.append(parse_start(F.col(c)).alias(c))
        elif c == "label":
            out.append(F.upper(strip_ws(F.col(c))).alias(c))
        else:
            out.append(F.col(c))
    out.append(F.col("source_file"))
    return raw.where(~F.col("flow_id").eqNullSafe(HEADER_FLOW_ID)).select(*out)


def _ts(value: str) -> Column:
    return F.lit(value).cast("timestamp")


def flows_in_range(flows: DataFrame, lo: str = DEFAULT_RANGE[0], hi: str = DEFAULT_RANGE[1]) -> DataFrame:
    """Flows starting in ``[lo, hi)``; a null start is not kept."""
    return flows.where((F.col("timestamp") >= _ts(lo)) & (F.col("timestamp") < _ts(hi)))


def drop_missing_rate(flows: DataFrame) -> DataFrame:
    """Drop flows whose rate is null or NaN; infinite and negative rates stay."""
    return flows.where(F.col("flow_bytes_per_s").isNotNull() & ~F.isnan(F.col("flow_bytes_per_s")))


def _end(start: Column, millis: Column) -> Column:
    """The end of a flow; null when its duration leads beyond the years that a timestamp can hold."""
    micros = F.try_add(F.unix_micros(start), F.try_multiply(millis.cast("long"), F.lit(1000).cast("long")))
    return F.when(micros.between(-62135596800000000, 253402300799999999), F.timestamp_micros(micros))


def flow_intervals(flows: DataFrame, lo: str = DEFAULT_RANGE[0], hi: str = DEFAULT_RANGE[1]) -> DataFrame:
    """Usable flows with their end time and duration in seconds."""
    kept = drop_missing_rate(flows_in_range(flows, lo, hi)).where(F.col("flow_duration").isNotNull())
    return kept.withColumn("_end", _end(F.col("timestamp"), F.col("flow_duration"))).where(F.col("_end").isNotNull()).select(
        "flow_id", "timestamp", F.col("_end").alias("end_timestamp"),
        (F.col("flow_duration") / F.lit(1000.0)).alias("delta"),
        "flow_bytes_per_s",
    )


def _second_bounds(intervals: DataFrame):
    s0 = F.date_trunc("second", F.col("timestamp"))
    s1 = F.date_trunc("second", F.col("end_timestamp"))
    n = F.unix_seconds(s1) - F.unix_seconds(s0) + 1
    return s0, s1, n


def _each_second(d: DataFrame, first: str, last: str) -> DataFrame:
    """Repeat every row for each ``second`` from ``first`` to ``last``: by day, then by second, so no array spans more than a day."""
    days = d.withColumn("_day", F.explode(F.sequence(F.date_trunc("day", first), F.date_trunc("day", last), F.expr("INTERVAL 1 DAY"))))
    end = F.least(F.col(last), F.col("_day") + F.expr("INTERVAL 86399 SECONDS"))
    return days.withColumn("second", F.explode(F.sequence(F.greatest(first, "_day"), end, F.expr("INTERVAL 1 SECOND")))).drop("_day")


def _with_share(intervals: DataFrame) -> DataFrame:
    """Flows with their first and last second and the bytes that each second gets; backward ones have no share."""
    s0, s1, n = _second_bounds(intervals)
    d = intervals.select("*", s0.alias("_s0"), s1.alias("_s1"), n.alias("_n"))
    share = F.nanvl(F.col("flow_bytes_per_s") * F.col("delta") / F.col("_n"), F.lit(0.0))
    return d.withColumn("share", F.when(F.col("_n") >= 1, share))


def spread_flows(intervals: DataFrame) -> DataFrame:
    """One row per second a flow touches, each with an equal share of its bytes."""
    d = _with_share(intervals).where(F.col("_n") >= 1)
    return _each_second(d, "_s0", "_s1").select("flow_id", F.col("timestamp").alias("start"), "second", "share")


def bytes_per_second(shares: DataFrame) -> DataFrame:
    """Sum of shares per second (sparse: only seconds that received a share)."""
    return shares.groupBy("second").agg(F.sum("share").alias("flow_bytes"))


def flow_bytes_per_second(flows: DataFrame, lo: str = DEFAULT_RANGE[0], hi: str = DEFAULT_RANGE[1]) -> DataFrame:
    """Dense throughput series from the first start second to the last end second.

    Flows that end before they start carry no bytes but count for the range.
    """
    d = _with_share(flow_intervals(flows, lo, hi))
    # A backward flow gives one row without a share, so that the table of sums also holds the range.
    d = d.withColumn("_until", F.greatest("_s0", "_s1"))
    sums = reliable_checkpoint(_each_second(d, "_s0", "_until").groupBy("second").agg(
        F.sum("share").alias("flow_bytes"), F.min("_s0").alias("lo"), F.max("_s1").alias("hi")))
    return fill_series(sums.select("second", "flow_bytes"), "flow_bytes", 0.0, sums.agg(F.min("lo").alias("lo"), F.max("hi").alias("hi")))


def timestamp_gaps(flows: DataFrame, bucket: str = "day") -> DataFrame:
    """Gap from each distinct start time to the next later one."""
    ts = flows.where(F.col("timestamp").isNotNull()).select("timestamp").distinct()
    d = with_next(ts, [], "timestamp", "_next", bucket=bucket)
    return d.select("timestamp", ((F.unix_micros("_next") - F.unix_micros("timestamp")) / F.lit(1e6)).alias("gap_seconds"))


def reject_reason(lo: str = DEFAULT_RANGE[0], hi: str = DEFAULT_RANGE[1]) -> Column:
    """Why the throughput job cannot use a raw flow record (null if it can)."""
    ts = parse_start(F.col("timestamp"))
    dur = parse_long(F.col("flow_duration"))
    rate = parse_double(F.col("flow_bytes_per_s"))
    in_range = (ts >= _ts(lo)) & (ts < _ts(hi))
    end = _end(ts, dur)
    backward = F.date_trunc("second", end) < F.date_trunc("second", ts)
    return (F.when(ts.isNull(), F.lit("bad timestamp"))
            .when(~in_range, F.lit(None))
            .when(dur.isNull() | end.isNull(), F.lit("bad duration"))
            .when(rate.isNull() | F.isnan(rate), F.lit("missing rate"))
            .when(backward, F.lit("backward")))


def flow_rejects(flow_records: DataFrame, lo: str = DEFAULT_RANGE[0], hi: str = DEFAULT_RANGE[1]) -> DataFrame:
    """Raw flow records the throughput job cannot use, each with its reason."""
    return (flow_records.select("flow_id", "timestamp", "flow_duration", "flow_bytes_per_s", "source_file",
                                reject_reason(lo, hi).alias("reason"))
            .where(F.col("reason").isNotNull()))


def flow_duplicates(flow_records: DataFrame) -> DataFrame:
    """Records occurring more than once with every field equal (nulls equal)."""
    data = flow_records.where(~F.col("flow_id").eqNullSafe(HEADER_FLOW_ID))
    return (data.groupBy(*data.columns).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2)
            .select("flow_id", "timestamp", "source_file", "copies"))


def _flow_bytes() -> Column:
    return F.col("total_length_fwd_packets") + F.col("total_length_bwd_packets")


def flow_label_hourly(flows: DataFrame) -> DataFrame:
    """Flows, bytes and distinct sources per hour and traffic label."""
    return (flows.where(F.col("timestamp").isNotNull() & F.col("label").isNotNull())
            .groupBy(F.date_trunc("hour", F.col("timestamp")).alias("hour"), "label")
            .agg(F.count(F.lit(1)).alias("flows"),
                 F.coalesce(F.sum(_flow_bytes()), F.lit(0)).cast("long").alias("bytes"),
                 F.count_distinct("src_ip").alias("sources")))


def busiest_flow_destinations(flows: DataFrame, k: int = 20, lo: str = DEFAULT_RANGE[0],
                              hi: str = DEFAULT_RANGE[1]) -> DataFrame:
    """Top ``k`` destination services by flow bytes in ``[lo, hi)``."""
    d = (flows_in_range(flows, lo, hi)
         .where(F.col("dst_ip").isNotNull() & F.col("dst_port").isNotNull()
                & F.col("total_length_fwd_packets").isNotNull() & F.col("total_length_bwd_packets").isNotNull())
         .groupBy("dst_ip", "dst_port")
         .agg(F.count(F.lit(1)).alias("flows"), F.sum(_flow_bytes()).alias("bytes")))
    order = [F.desc("bytes"), F.col("dst_ip"), F.col("dst_port")]
    top = d.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"),
                      "dst_ip", "dst_port", "flows", "bytes")


def flows_from_packets(packets: DataFrame, idle_seconds: float = 120.0) -> DataFrame:
    """Flow records of typed packets: what two endpoints exchange until they pause for over ``idle_seconds``.

    Packets count for one flow in both directions; the first one tells which is
    forward.  Packets without a time, or whose endpoints are not an IPv4 address
    with a port, are passed over.
    """
    parts = lambda endpoint: F.size(F.split(endpoint, "[.]"))
    usable = packets.where(F.col("ts").isNotNull() & (parts("source") == 5) & (parts("destination") == 5)).select(
        "sensor", "line_id", "ts", "source", "destination", F.coalesce("length", F.lit(0)).alias("length"),
        F.least("source", "destination").alias("one"), F.greatest("source", "destination").alias("other"))
    from_one = F.col("source") == F.col("one")
    found = sessions(usable, ["sensor", "one", "other"], "ts", "line_id", idle_seconds).groupBy("sensor", "one", "other", "session_start").agg(
        F.min_by(F.struct("source", "destination"), F.struct("ts", "line_id")).alias("first"), F.max("ts").alias("end"),
        F.count(F.lit(1)).alias("packets"), F.sum("length").alias("bytes"),
        F.count(F.when(from_one, 1)).alias("one_packets"), F.sum(F.when(from_one, F.col("length")).otherwise(0)).alias("one_bytes"))
    forward = lambda total, of_one: F.when(F.col("first.source") == F.col("one"), F.col(of_one)).otherwise(F.col(total) - F.col(of_one))
    duration = F.floor((F.unix_micros("end") - F.unix_micros("session_start")) / 1000).cast("long")
    return found.select(
        "sensor", "first.source", "first.destination", F.col("session_start").alias("timestamp"), duration.alias("flow_duration"),
        forward("packets", "one_packets").alias("total_fwd_packets"),
        (F.col("packets") - forward("packets", "one_packets")).alias("total_backward_packets"),
        forward("bytes", "one_bytes").alias("total_length_fwd_packets"),
        (F.col("bytes") - forward("bytes", "one_bytes")).alias("total_length_bwd_packets"),
        F.try_divide(F.col("bytes") * 1000.0, duration).alias("flow_bytes_per_s"))


def as_flow_records(flows: DataFrame) -> DataFrame:
    """Flows of captured packets in the text columns of flow files, one file per sensor and day.

    Start times are written to the second, as flow files have them.
    """
    address, port = lambda c: F.substring_index(c, ".", 4), lambda c: F.substring_index(c, ".", -1)
    rate = F.when(F.col("flow_duration") > 0, (F.col("total_fwd_packets") + F.col("total_backward_packets")) * 1000.0 / F.col("flow_duration"))
    fields = {
        "flow_id": F.concat_ws("-", address("source"), address("destination"), port("source"), port("destination")),
        "src_ip": address("source"), "src_port": port("source"), "dst_ip": address("destination"), "dst_port": port("destination"),
        "timestamp": F.date_format("timestamp", TIMESTAMP_FORMATS[0]), "flow_packets_per_s": rate,
        "source_file": F.concat("sensor", F.date_format("timestamp", "'-'yyyy-MM-dd'.csv'")),
    }
    return flows.select(*(fields.get(c, F.col(c) if c in flows.columns else F.lit(None)).cast("string").alias(c)
                          for c in (*FLOW_COLUMNS, "source_file")))
