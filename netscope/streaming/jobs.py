"""Streaming transformations over live capture lines, flows and telemetry.

Stateless parsing reuses the batch operators unchanged.  Stateful jobs keep
event-time state keyed by what they count: dedupe state on ``line_id``
and aggregates keyed by time bucket, without a watermark unless one is asked for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netscope.functions.flags import flag_group
from netscope.functions.text import first_group
from netscope.functions.times import as_timestamp, time_of_day_on_date
from netscope.operators import flows, telemetry, verbose
from netscope.operators.packets import parse_lines, type_packets
from netscope.operators.rules import PACKET_FIELDS, PACKET_RULES, errors_column

PACKET_COLUMNS = ("line_id", "sensor", "capture_date") + PACKET_FIELDS


def packet_stream(lines: DataFrame) -> DataFrame:
    """Every incoming line parsed (copies kept): line_id, sensor, capture_date and the five fields."""
    return parse_lines(lines).select(*PACKET_COLUMNS)


def packet_records(lines: DataFrame) -> DataFrame:
    """Parsed lines with the ``errors`` list, as the live JSON job writes them."""
    return packet_stream(lines).select(*PACKET_COLUMNS, errors_column(PACKET_FIELDS).alias("errors"))


def typed_packet_stream(lines: DataFrame) -> DataFrame:
    """Parsed and typed lines (copies kept), with capture_date for partitioning."""
    return type_packets(parse_lines(lines), keep_capture_date=True).select(
        "line_id", "sensor", "capture_date", "ts", "source", "destination", "flags", "length")


def dedupe_line_stream(lines: DataFrame, lateness: str | None = None) -> DataFrame:
    """Each message once, keyed on ``line_id``.

    Without ``lateness`` the key state is kept forever (exact whatever the
    delay between copies; use the RocksDB state store).  With ``lateness``
    the state is bounded by a watermark on ``received_at``.
    """
    d = lines.select("line_id", "sensor", "capture_date", as_timestamp(F.col("received_at")).alias("received_at"), "value")
    if lateness is None:
        return d.dropDuplicates(["line_id"])
    return d.withWatermark("received_at", lateness).dropDuplicatesWithinWatermark(["line_id"])


def _packet_time(lines: DataFrame) -> DataFrame:
    ts = time_of_day_on_date(F.col("capture_date"), first_group(F.col("value"), PACKET_RULES[0].pattern))
    return lines.select("line_id", ts.alias("ts"), "value")


def _once(packets: DataFrame, lateness: str | None) -> DataFrame:
    """One row per ``line_id``, however late.

    With ``lateness``, keys are forgotten and packets dropped once the newest
    packet time is so far ahead, which a single future-dated packet can cause.
    """
    if lateness is None:
        return packets.dropDuplicates(["line_id"])
    return packets.withWatermark("ts", lateness).dropDuplicatesWithinWatermark(["line_id"])


def bytes_by_second_flag_stream(lines: DataFrame, lateness: str | None = None) -> DataFrame:
    """Bytes per second and flag group on the live feed, by packet time (update mode)."""
    d = _packet_time(lines).select(
        "line_id", "ts",
        flag_group(first_group(F.col("value"), PACKET_RULES[3].pattern)).alias("flag_group"),
        first_group(F.col("value"), PACKET_RULES[4].pattern).try_cast("long").alias("length"))
    d = _once(d.where(F.col("ts").isNotNull()), lateness)
    return (d.groupBy(F.window("ts", "1 second"), "flag_group").agg(F.sum("length").alias("bytes"))
            .select(F.col("window.start").alias("second"), "flag_group", "bytes"))


def packets_by_source_minute_stream(lines: DataFrame, lateness: str | None = None) -> DataFrame:
    """Distinct packets per source endpoint and one-minute window (update mode)."""
    d = _packet_time(lines).select("line_id", "ts", first_group(F.col("value"), PACKET_RULES[1].pattern).alias("source"))
    d = _once(d.where(F.col("ts").isNotNull() & F.col("source").isNotNull()), lateness)
    return (d.groupBy(F.window("ts", "1 minute"), "source").agg(F.count(F.lit(1)).alias("packets"))
            .select(F.col("window.start").alias("minute"), "source", "packets"))


def flow_bytes_per_second_stream(flow_records: DataFrame, lo: str = flows.DEFAULT_RANGE[0],
                                 hi: str = flows.DEFAULT_RANGE[1]) -> DataFrame:
    """Running per-second sums of flow shares (update mode; keys bounded by the range)."""
    shares = flows.spread_flows(flows.flow_intervals(flows.typed_flows(flow_records), lo, hi))
    return flows.bytes_per_second(shares)


def cpu_usage_stream(snapshots: DataFrame) -> DataFrame:
    """Per-minute CPU averages on the live snapshot stream, late snapshots included (update mode)."""
    busy = telemetry.cpu_busy(telemetry.cpu_records(snapshots).where(F.col("reason").isNull()))
    return (busy.groupBy("instance", F.window("collected_at", "1 minute"))
            .agg(F.count(F.lit(1)).alias("samples"), F.avg("busy").alias("avg_busy"), F.max("busy").alias("max_busy"))
            .select("instance", F.col("window.start").alias("minute"), "samples", "avg_busy", "max_busy"))


def split_cpu_batch(batch: DataFrame) -> dict[str, DataFrame]:
    """Parsed snapshot records and rejected snapshots (with the reason) of one batch."""
    records = telemetry.cpu_records(batch)
    return {
        "records": records.where(F.col("reason").isNull()).select(*telemetry.CPU_COLUMNS),
        "rejects": records.where(F.col("reason").isNotNull()).select("snapshot_id", "instance", "reason"),
    }


def heartbeat_message_stream(messages: DataFrame, topic_pattern: str = r".*-heartbeat$") -> DataFrame:
    """Kafka heartbeat messages -> instance, kafka_offset, UTC beat time."""
    d = messages.where(F.col("topic").rlike(topic_pattern)).select(
        "topic", F.col("offset").alias("kafka_offset"), F.col("value").cast("string").alias("value"))
    return telemetry.parse_heartbeats(d)


def capture_file_stream(files: DataFrame, id_pattern: str = r"(\d+)\D*$") -> DataFrame:
    """Whole capture files as they land (``value``, ``path``) -> parsed verbose packets."""
    d = files.select(F.regexp_extract(F.col("path"), id_pattern, 1).try_cast("long").alias("file_id"),
                     F.col("value").alias("content"))
    return verbose.verbose_capture_parse(d)
