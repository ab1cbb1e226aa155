"""Every registered streaming job, drained over a table, equals its batch counterpart."""

import os

import pytest
from pyspark.sql import functions as F

from netscope.operators import flows, packets, reports, telemetry
from netscope.operators.rules import PACKET_FIELDS, errors_column
from netscope.plans import batch, streams
from netscope.sources.tables import read_table
from tests.compare import rows_of_spark
from tests.conftest import data_root


@pytest.fixture(scope="module")
def folder():
    return os.path.join(data_root(), "sf0.001")


def same(got, want):
    assert rows_of_spark(got.select(*want.columns)) == rows_of_spark(want)


def test_stateless_packet_streams(spark, folder):
    lines = read_table(spark, folder, "packet_lines")
    parsed = packets.parse_lines(lines)
    for job in (streams.stream_packets, streams.run_stream, streams.stream_fan_out):
        same(job(spark, folder), parsed)
    records = parsed.select(*parsed.columns, errors_column(PACKET_FIELDS).alias("errors"))
    same(streams.packet_stream_to_json(spark, folder), records)
    same(streams.write_store(spark, folder),
         packets.type_packets(parsed, keep_capture_date=True))


def test_stateful_packet_streams(spark, folder):
    lines = read_table(spark, folder, "packet_lines")
    same(streams.stream_dedupe_lines(spark, folder), packets.dedupe_lines(lines))
    typed = packets.typed_packets(lines)
    same(streams.stream_bytes_by_second_flag(spark, folder),
         reports.bytes_by_second_flag(typed).where(F.col("second").isNotNull()))
    want = (typed.where(F.col("ts").isNotNull() & F.col("source").isNotNull())
            .groupBy(F.date_trunc("minute", "ts").alias("minute"), "source").agg(F.count(F.lit(1)).alias("packets")))
    same(streams.stream_packets_by_source_minute(spark, folder), want)


def test_flow_and_telemetry_streams(spark, folder):
    recs = read_table(spark, folder, "flow_records")
    sparse = flows.bytes_per_second(flows.spread_flows(flows.flow_intervals(flows.typed_flows(recs))))
    same(streams.stream_flow_bytes_per_second(spark, folder), sparse)
    snaps = read_table(spark, folder, "cpu_snapshots")
    same(streams.cpu_snapshot_stream(spark, folder), telemetry.parse_cpu_snapshots(snaps))
    same(streams.stream_cpu_usage(spark, folder),
         telemetry.cpu_usage_per_minute(telemetry.cpu_records(snaps).where(F.col("reason").isNull())))
    same(streams.stream_sensor_liveness(spark, folder), batch.heartbeat_gaps(spark, folder))
