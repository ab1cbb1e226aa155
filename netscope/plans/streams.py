"""Streaming jobs over the tables of a data folder, run to completion.

Each function treats a table as a file stream, runs the streaming job with
its checkpoint under the session's checkpoint folder until the available
input is drained, and returns what the job's sink holds.  The live packet
jobs run on their 1 s processing-time trigger; the others drain with an
available-now trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from netscope.operators import telemetry
from netscope.operators.util import scratch_path
from netscope.plans.stores import PACKET_STORE_COLUMNS, packet_store, store_packets
from netscope.sources.packets_json import ERRORS_TYPE
from netscope.sources.tables import table_stream
from netscope.streaming import alerts, jobs
from netscope.streaming.sinks import BatchFolders, Changelog, drain_once, drain_report, file_sink, read_batch_folders, run

PACKET_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()), T.StructField("sensor", T.StringType()),
    T.StructField("capture_date", T.DateType()), T.StructField("time", T.StringType()),
    T.StructField("source", T.StringType()), T.StructField("destination", T.StringType()),
    T.StructField("flags", T.StringType()), T.StructField("length", T.StringType()),
])
RECORD_SCHEMA = T.StructType(PACKET_SCHEMA.fields + [T.StructField("errors", ERRORS_TYPE)])
CPU_SCHEMA = T.StructType([
    T.StructField("snapshot_id", T.LongType()), T.StructField("instance", T.StringType()),
    T.StructField("date", T.StringType()), T.StructField("time", T.StringType()),
    T.StructField("ampm", T.StringType()), T.StructField("metrics", T.MapType(T.StringType(), T.StringType())),
])


def _paths(spark, name):
    base = scratch_path(spark, name)
    return f"{base}/out", f"{base}/checkpoint"


def _lines(spark, folder):
    return table_stream(spark, folder, "packet_lines")


def stream_packets(spark: SparkSession, folder: str) -> DataFrame:
    """Stateless parse of the live feed in 1 s micro-batches into a checkpointed Parquet sink."""
    out, ck = _paths(spark, "stream_packets")
    run(file_sink(jobs.packet_stream(_lines(spark, folder)), out, ck))
    return spark.read.parquet(out)


def run_stream(spark: SparkSession, folder: str, mode="drain") -> DataFrame:
    """The packet stream run until drained (``"drain"``) or for ``mode`` seconds."""
    out, ck = _paths(spark, "run_stream")
    run(file_sink(jobs.packet_stream(_lines(spark, folder)), out, ck), mode=mode)
    return spark.read.schema(PACKET_SCHEMA).parquet(out)


def stream_fan_out(spark: SparkSession, folder: str) -> DataFrame:
    """Each batch parsed once, previewed on the console and written to its batch folder."""
    out, ck = _paths(spark, "stream_fan_out")
    sink = BatchFolders(out, preview_rows=10)
    run(jobs.packet_stream(_lines(spark, folder)).writeStream.foreachBatch(sink).option("checkpointLocation", ck))
    return read_batch_folders(spark, out, PACKET_SCHEMA)


def packet_stream_to_json(spark: SparkSession, folder: str) -> DataFrame:
    """Live packet job: parse with errors, preview, append JSON Lines with nulls kept."""
    out, ck = _paths(spark, "packet_stream_to_json")
    sink = BatchFolders(out, fmt="json", preview_rows=10)
    run(jobs.packet_records(_lines(spark, folder)).writeStream.foreachBatch(sink).option("checkpointLocation", ck))
    return read_batch_folders(spark, out, RECORD_SCHEMA, fmt="json")


def write_store(spark: SparkSession, folder: str) -> DataFrame:
    """Typed micro-batches appended to the packet store, each once."""
    out, ck = _paths(spark, "write_store")
    store_packets(_lines(spark, folder), out, ck)
    return packet_store(spark, out).read().select(*PACKET_STORE_COLUMNS)


def stream_dedupe_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Each message of the live feed once, with state keyed on line_id."""
    out, ck = _paths(spark, "stream_dedupe_lines")
    drain_once(file_sink(jobs.dedupe_line_stream(_lines(spark, folder)), out, ck))
    return spark.read.parquet(out)


def _changelog(spark, name, df, keys):
    out, ck = _paths(spark, name)
    log = Changelog(out)
    drain_report(df, log, ck)
    return log.read(spark, keys)


# Each live report: its stream, the table it reads and the keys of its rows.
LIVE_REPORTS = {
    "stream_bytes_by_second_flag": (jobs.bytes_by_second_flag_stream, "packet_lines", ["second", "flag_group"]),
    "stream_packets_by_source_minute": (jobs.packets_by_source_minute_stream, "packet_lines", ["minute", "source"]),
    "stream_flow_bytes_per_second": (jobs.flow_bytes_per_second_stream, "flow_records", ["second"]),
    "stream_cpu_usage": (jobs.cpu_usage_stream, "cpu_snapshots", ["instance", "minute"]),
}


def _live_report(spark, folder, name):
    report, table, keys = LIVE_REPORTS[name]
    return _changelog(spark, name, report(table_stream(spark, folder, table)), keys)


def stream_bytes_by_second_flag(spark: SparkSession, folder: str) -> DataFrame:
    return _live_report(spark, folder, "stream_bytes_by_second_flag")


def stream_packets_by_source_minute(spark: SparkSession, folder: str) -> DataFrame:
    return _live_report(spark, folder, "stream_packets_by_source_minute")


def stream_flow_bytes_per_second(spark: SparkSession, folder: str) -> DataFrame:
    return _live_report(spark, folder, "stream_flow_bytes_per_second")


def stream_cpu_usage(spark: SparkSession, folder: str) -> DataFrame:
    return _live_report(spark, folder, "stream_cpu_usage")


def cpu_snapshot_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshots parsed as they stream in: records as JSON, unusable ones to a reject folder."""
    out, ck = _paths(spark, "cpu_snapshot_stream")
    sink = BatchFolders(out, fmt="json", transform=jobs.split_cpu_batch)
    drain_once(table_stream(spark, folder, "cpu_snapshots").writeStream.foreachBatch(sink).option("checkpointLocation", ck))
    return read_batch_folders(spark, f"{out}/records", CPU_SCHEMA, fmt="json")


def stream_sensor_liveness(spark: SparkSession, folder: str, threshold_seconds: float = 60.0) -> DataFrame:
    """Heartbeats ingested from the stream into a beat store, silences reported in time order.

    Beats arrive out of order (some hours late), so gaps are computed over the
    stored beats ordered by beat time, never by arrival.
    """
    out, ck = _paths(spark, "stream_sensor_liveness")
    beats = telemetry.parse_heartbeats(table_stream(spark, folder, "heartbeats"))
    drain_once(file_sink(beats, out, ck))
    return telemetry.heartbeat_gaps(spark.read.parquet(out), threshold_seconds)


def sensor_gap_alerts_stream(spark: SparkSession, folder: str, threshold_seconds: float = alerts.THRESHOLD_SECONDS) -> DataFrame:
    """Alerts for silent sensors after all heartbeats have streamed in: closed silences and those that last."""
    beats = telemetry.parse_heartbeats(table_stream(spark, folder, "heartbeats"))
    runs = _changelog(spark, "sensor_gap_alerts", alerts.presence_stream(beats, threshold_seconds), ["instance", "first_beat"])
    return alerts.silence_alerts(runs, threshold_seconds)
