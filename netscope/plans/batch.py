"""Batch jobs over the tables of a data folder.

Each function takes ``(spark, folder)``, reads the tables it needs from
``<folder>/<table>.parquet`` and returns the job's result as a DataFrame.
Defaults follow the capture week of the sensor fleet; pass other arguments
to the operators directly for other ranges or parameters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from netscope.operators import approx, attacks, attacks_on_packets, flows, graph, lag, packets, reports, rules, series, telemetry, verbose, web
from netscope.operators.ordered import sessions
from netscope.operators.rules import PACKET_FIELDS, errors_column
from netscope.operators.util import reliable_checkpoint, scratch_path
from netscope.plans import stores
from netscope.sources import sinks
from netscope.sources.flows_csv import read_flow_text, write_flow_csv
from netscope.sources.packets_json import ERRORS_TYPE, read_json_lines, write_json_lines
from netscope.sources.tables import read_table
from netscope.sources.text import lines_to_messages, publish


def _lines(spark, folder):
    return read_table(spark, folder, "packet_lines")


def _typed(spark, folder, fields=None):
    return packets.typed_packets(_lines(spark, folder), fields)


def _parsed(spark, folder, fields=None):
    return packets.parse_packets(_lines(spark, folder), fields=fields)


# --- packet parsing ---------------------------------------------------------

def parse_packets(spark: SparkSession, folder: str) -> DataFrame:
    """Five packet fields of every distinct capture line."""
    return _parsed(spark, folder)


def typed_packets(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed packets with packet time and length typed."""
    return _typed(spark, folder)


def dedupe_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The capture feed without redelivered copies."""
    return packets.dedupe_lines(_lines(spark, folder))


def extract_fields(spark: SparkSession, folder: str, rule_set: str = "terse") -> DataFrame:
    """A named rule set from the rule table applied to every distinct line."""
    loaded = rules.load_rule_set(read_table(spark, folder, "rule_sets"), rule_set)
    return packets.one_per_line(packets.parse_lines(_lines(spark, folder), loaded, keep=("line_id",)))


def validate_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Every rule that cannot be loaded, with the reason."""
    return rules.validate_rules(read_table(spark, folder, "rule_sets"))


def extraction_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct line with the packet rules that failed on it."""
    return packets.extraction_errors(_lines(spark, folder))


def extract_as_array(spark: SparkSession, folder: str) -> DataFrame:
    """The five packet fields of each line as one array."""
    return packets.extract_as_array(_lines(spark, folder))


def flag_group(spark: SparkSession, folder: str) -> DataFrame:
    """TCP flags and their dashboard group for every packet."""
    return packets.flag_groups(_lines(spark, folder))


def with_destination(spark: SparkSession, folder: str) -> DataFrame:
    """Typed packets whose destination was extracted."""
    return packets.with_destination(_typed(spark, folder))


def filter_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Typed packets without each sensor's own management SSH traffic."""
    return packets.filter_traffic(_typed(spark, folder), read_table(spark, folder, "sensors"))


def own_traffic_share(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor, the share of packets that are its own management traffic."""
    return packets.own_traffic_share(_typed(spark, folder), read_table(spark, folder, "sensors"))


def first_packets(spark: SparkSession, folder: str, n: int = 1000) -> DataFrame:
    """The first n packets by packet time, numbered."""
    return packets.first_packets(_typed(spark, folder), n)


def late_lines(spark: SparkSession, folder: str, delay_seconds: float = 300.0) -> DataFrame:
    """Lines that arrived more than a delay after their packet time."""
    return packets.late_lines(_lines(spark, folder), delay_seconds)


def error_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Lines per sensor, capture date and combination of failed rules."""
    return packets.error_profile(_lines(spark, folder))


def cross_sensor_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Identical lines recorded by several sensors on the same date."""
    return packets.cross_sensor_duplicates(_lines(spark, folder))


def dns_rule_fields(spark: SparkSession, folder: str) -> DataFrame:
    """The DNS rule set applied to DNS query and reply lines."""
    loaded = rules.load_rule_set(read_table(spark, folder, "rule_sets"), "dns")
    return packets.rule_fields(packets.dns_lines(_lines(spark, folder)), loaded, "value", ("line_id", "sensor"))


def unparsed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine unparseable lines as a Parquet table and return the stored rows."""
    out = scratch_path(spark, "unparsed_lines")
    sinks.write_quarantine(packets.unparsed_lines(_lines(spark, folder)), out)
    return spark.read.parquet(out)


def record_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the feed and distinct packets."""
    return reports.record_counts(_lines(spark, folder))


def length_per_document(spark: SparkSession, folder: str) -> DataFrame:
    """Every feed row with the largest length among its copies."""
    return reports.length_per_document(packets.line_lengths(_lines(spark, folder)))


# --- reports ----------------------------------------------------------------

def packets_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """Packets per source endpoint."""
    return reports.packets_by_source(_parsed(spark, folder, ["source"]))


def packets_by_destination(spark: SparkSession, folder: str) -> DataFrame:
    """Packets per destination endpoint."""
    return reports.packets_by_destination(_parsed(spark, folder, ["destination"]))


def packets_by_pair(spark: SparkSession, folder: str) -> DataFrame:
    """Packets per directed destination and source."""
    return reports.packets_by_pair(_parsed(spark, folder, ["source", "destination"]))


def bytes_by_second_flag(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes per second and TCP flag group."""
    return reports.bytes_by_second_flag(_typed(spark, folder, ["time", "flags", "length"]))


def cross_filter(spark: SparkSession, folder: str, sources=(), destinations=("203.0.113.10.443",)) -> DataFrame:
    """Bytes per second and flag group for selected sources and destinations."""
    return reports.cross_filter(_typed(spark, folder), sources, destinations)


def top_endpoints(spark: SparkSession, folder: str, side: str = "destination", k: int = 20) -> DataFrame:
    """The busiest endpoints on one side, ranked."""
    parsed = _parsed(spark, folder, [side])
    counts = reports.packets_by_source(parsed) if side == "source" else reports.packets_by_destination(parsed)
    return reports.top_endpoints(counts, side, k)


def ranked_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Sources ranked by packets within each destination."""
    return reports.ranked_pairs(reports.packets_by_pair(_parsed(spark, folder, ["source", "destination"])))


def dashboard_sheets(spark: SparkSession, folder: str) -> DataFrame:
    """The four dashboard sheets from one aggregation."""
    return reports.dashboard_sheets(_typed(spark, folder))


def bytes_by_host(spark: SparkSession, folder: str) -> DataFrame:
    """Packets and bytes sent and received per IPv4 host."""
    return reports.bytes_by_host(_typed(spark, folder, ["source", "destination", "length"]))


def packets_by_service_port(spark: SparkSession, folder: str) -> DataFrame:
    """Packets, bytes and distinct sources per destination port."""
    return reports.packets_by_service_port(_typed(spark, folder, ["source", "destination", "length"]))


def flag_mix_by_destination(spark: SparkSession, folder: str) -> DataFrame:
    """Packets per flag group within each destination, with shares."""
    return reports.flag_mix_by_destination(_typed(spark, folder, ["destination", "flags"]))


def pair_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Packets, bytes and first and last time per directed endpoint pair."""
    return reports.pair_bytes(_typed(spark, folder, ["time", "source", "destination", "length"]))


def packets_per_minute_by_sensor(spark: SparkSession, folder: str) -> DataFrame:
    """Packets and bytes per sensor and minute."""
    return reports.packets_per_minute_by_sensor(_typed(spark, folder, ["time", "length"]))


def fill_seconds(spark: SparkSession, folder: str) -> DataFrame:
    """Packets per second on a gap-free series."""
    return series.fill_seconds(_typed(spark, folder, ["time"]))


def pair_sessions(spark: SparkSession, folder: str, gap_seconds: float = 30.0) -> DataFrame:
    """Sessions of each directed endpoint pair split by silences longer than the gap."""
    p = (_typed(spark, folder, ["time", "source", "destination", "length"])
         .where(F.col("ts").isNotNull() & F.col("source").isNotNull() & F.col("destination").isNotNull()))
    # Minute buckets keep each window partition small even for the busiest
    # pair; the per-bucket summary stays bounded by the minutes per pair.
    labelled = sessions(p, ["source", "destination"], "ts", "line_id", gap_seconds, bucket="minute")
    return (labelled.groupBy("source", "destination", "session_start")
            .agg(F.max("ts").alias("session_end"), F.count(F.lit(1)).alias("packets"),
                 F.coalesce(F.sum("length"), F.lit(0)).cast("long").alias("bytes"))
            .select("source", "destination", "session_start", "session_end", "packets", "bytes"))


def host_components(spark: SparkSession, folder: str) -> DataFrame:
    """Connected components of the host communication graph."""
    return graph.host_components(_typed(spark, folder, ["source", "destination"]))


def ingest_lag_by_sensor_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Packets, late packets and exact median and maximum lag per sensor and hour."""
    return lag.ingest_lag_by_sensor_hour(_lines(spark, folder))


def approx_lag_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch estimates of lag percentiles per sensor."""
    return lag.approx_lag_quantiles(_lines(spark, folder))


def approx_distinct_sources_per_minute(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct sources per minute of packet time."""
    return approx.approx_distinct_sources_per_minute(_typed(spark, folder, ["time", "source"]))


def approx_top_destinations(spark: SparkSession, folder: str) -> DataFrame:
    """Destinations carrying at least one percent of packets."""
    return approx.approx_top_destinations(_parsed(spark, folder, ["destination"]))


def approx_length_quantiles_by_flag(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch quartiles and 99th percentile of length per flag group."""
    return approx.approx_length_quantiles_by_flag(_typed(spark, folder, ["flags", "length"]))


# --- flows ------------------------------------------------------------------

def _flow_records(spark, folder):
    return read_table(spark, folder, "flow_records")


def normalize_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Raw flow-file column titles and their clean names."""
    return flows.normalize_columns(_flow_records(spark, folder))


def typed_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Flow start, duration and byte rate typed from text."""
    return flows.typed_flows(_flow_records(spark, folder))


def flows_in_range(spark: SparkSession, folder: str) -> DataFrame:
    """Typed flows starting in the analysis range."""
    return flows.flows_in_range(flows.typed_flows(_flow_records(spark, folder)))


def drop_missing_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Typed flows with a usable byte rate."""
    return flows.drop_missing_rate(flows.typed_flows(_flow_records(spark, folder)))


def flow_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Usable flows with end time and duration in seconds."""
    return flows.flow_intervals(flows.typed_flows(_flow_records(spark, folder)))


def spread_flows(spark: SparkSession, folder: str) -> DataFrame:
    """One row per second each flow touches, with its share of bytes."""
    return flows.spread_flows(flows.flow_intervals(flows.typed_flows(_flow_records(spark, folder))))


def flow_bytes_per_second(spark: SparkSession, folder: str) -> DataFrame:
    """Dense per-second flow throughput."""
    return flows.flow_bytes_per_second(flows.typed_flows(_flow_records(spark, folder)))


def timestamp_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Gap from each distinct flow start to the next."""
    return flows.timestamp_gaps(flows.typed_flows(_flow_records(spark, folder)))


def flow_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine unusable flow records as a Parquet table and return the stored rows."""
    out = scratch_path(spark, "flow_rejects")
    sinks.write_quarantine(flows.flow_rejects(_flow_records(spark, folder)), out)
    return spark.read.parquet(out)


def flow_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Flow records occurring more than once."""
    return flows.flow_duplicates(_flow_records(spark, folder))


def flow_label_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Flows, bytes and distinct sources per hour and label."""
    return flows.flow_label_hourly(flows.type_flow_records(_flow_records(spark, folder)))


def busiest_flow_destinations(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """Destination services ranked by flow bytes."""
    return flows.busiest_flow_destinations(flows.type_flow_records(_flow_records(spark, folder)), k)


def write_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Write the throughput series as headed CSV and return it read back."""
    out = scratch_path(spark, "flow_series_csv")
    sinks.write_series_csv(flow_bytes_per_second(spark, folder), out)
    return sinks.read_series_csv(spark, out)


# --- telemetry --------------------------------------------------------------

def _beats(spark, folder):
    return telemetry.parse_heartbeats(read_table(spark, folder, "heartbeats"))


def _cpu(spark, folder):
    return telemetry.cpu_records(read_table(spark, folder, "cpu_snapshots")).where(F.col("reason").isNull())


def parse_cpu_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """mpstat snapshots as CPU records."""
    return telemetry.parse_cpu_snapshots(read_table(spark, folder, "cpu_snapshots"))


def cpu_usage_per_minute(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and maximum busy CPU per sensor and minute."""
    return telemetry.cpu_usage_per_minute(_cpu(spark, folder))


def parse_heartbeats(spark: SparkSession, folder: str) -> DataFrame:
    """Heartbeat messages as sensor and UTC beat time."""
    return _beats(spark, folder)


def heartbeat_gaps(spark: SparkSession, folder: str, threshold_seconds: float = 60.0) -> DataFrame:
    """Silences between consecutive heartbeats longer than the threshold."""
    return telemetry.heartbeat_gaps(_beats(spark, folder), threshold_seconds)


def sensor_liveness(spark: SparkSession, folder: str) -> DataFrame:
    """Each sensor's last heartbeat and whether it is silent."""
    return telemetry.sensor_liveness(_beats(spark, folder), read_table(spark, folder, "sensors"))


def sensor_health_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Beats, CPU samples, busy CPU and packets per sensor and hour."""
    return telemetry.sensor_health_hourly(_beats(spark, folder), _cpu(spark, folder), _typed(spark, folder, ["time"]),
                                          read_table(spark, folder, "sensors"))


def publish_heartbeats(spark: SparkSession, folder: str, fmt: str = "parquet", **options) -> DataFrame:
    """Publish a heartbeat message for every beat, by default to files instead of a broker."""
    messages = reliable_checkpoint(telemetry.heartbeat_messages(_beats(spark, folder)))
    publish(messages, fmt, **(options or {"path": scratch_path(spark, "heartbeat_messages")}))
    return messages


# --- verbose capture files --------------------------------------------------

def _files(spark, folder):
    return read_table(spark, folder, "capture_files")


def reassemble_packets(spark: SparkSession, folder: str) -> DataFrame:
    """Verbose capture files folded into one record per packet."""
    return verbose.reassemble_packets(_files(spark, folder))


def verbose_capture_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Verbose packets with time, endpoints, flags, protocol and IP length."""
    return verbose.verbose_capture_parse(_files(spark, folder))


def http_exchange_log(spark: SparkSession, folder: str) -> DataFrame:
    """Web requests in the verbose captures with the status of their responses."""
    return web.http_exchange_log(_files(spark, folder))


def extract_protocol(spark: SparkSession, folder: str) -> DataFrame:
    """Protocol number of every verbose header line."""
    return verbose.extract_protocol(_files(spark, folder))


def with_packet_id(spark: SparkSession, folder: str) -> DataFrame:
    """Verbose packet records with a stable identifier."""
    return verbose.with_packet_id(verbose.reassemble_packets(_files(spark, folder)))


def capture_file_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Packets, incomplete packets, orphan lines, time span and IP bytes per file."""
    return verbose.capture_file_summary(_files(spark, folder))


def capture_packets_by_file_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Packets and IP bytes of the verbose captures per sensor and hour."""
    return verbose.capture_packets_by_file_hour(read_table(spark, folder, "capture_files"))


def verbose_rule_fields(spark: SparkSession, folder: str) -> DataFrame:
    """The verbose rule set applied to each packet record."""
    loaded = rules.load_rule_set(read_table(spark, folder, "rule_sets"), "verbose")
    return verbose.verbose_rule_fields(_files(spark, folder), loaded)


# --- round trips and message topics ------------------------------------------

def write_packets_json(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed packets with errors written as JSON Lines (nulls kept) and read back."""
    records = packets.one_per_line(packets.parse_lines(_lines(spark, folder), keep=("line_id",)))
    records = records.select("line_id", *PACKET_FIELDS, errors_column(PACKET_FIELDS).alias("errors"))
    out = scratch_path(spark, "packets_json")
    write_json_lines(records, out, mode="errorifexists")
    schema = T.StructType([T.StructField("line_id", T.LongType())]
                          + [T.StructField(n, T.StringType()) for n in PACKET_FIELDS]
                          + [T.StructField("errors", ERRORS_TYPE)])
    return read_json_lines(spark, out, schema)


def relay_lines_to_topic(spark: SparkSession, folder: str, topic: str = "packets", fmt: str = "parquet", **options) -> DataFrame:
    """Publish one message per distinct line with text, by default to files instead of a broker."""
    messages = reliable_checkpoint(lines_to_messages(_lines(spark, folder), topic))
    publish(messages, fmt, **(options or {"path": scratch_path(spark, "line_messages")}))
    return messages


# --- file-based jobs ----------------------------------------------------------

def flow_throughput_job(spark: SparkSession, csv_path: str, series_path: str, rejects_path: str,
                        lo: str = flows.DEFAULT_RANGE[0], hi: str = flows.DEFAULT_RANGE[1]):
    """Offline flow job: headed flow CSVs -> dense per-second CSV and a reject table.

    Every field is read as text and column titles are normalized; flows are
    typed, spread over the seconds they touch and summed; unusable records
    go to ``rejects_path`` with their reason.  Returns both outputs read back.
    """
    text = read_flow_text(spark, csv_path)
    series_df = flows.flow_bytes_per_second(flows.typed_flows(text), lo, hi)
    sinks.write_series_csv(series_df, series_path)
    sinks.write_quarantine(flows.flow_rejects(text, lo, hi), rejects_path)
    return sinks.read_series_csv(spark, series_path), spark.read.parquet(rejects_path)


def upsert_packets(spark: SparkSession, batch_lines: DataFrame, store_path: str) -> int:
    """Merge one delivery of capture lines into the packet store on line_id."""
    typed = packets.type_packets(packets.parse_lines(batch_lines), keep_capture_date=True)
    return stores.packet_store(spark, store_path).merge(typed, "line_id")


def host_lookup_store(spark: SparkSession, folder: str) -> DataFrame:
    """The capture feed stored for lookups by host and day, read back."""
    store = stores.host_store(spark, scratch_path(spark, "host_store"))
    stores.add_host_packets(store, packets.one_per_line(
        packets.type_packets(packets.parse_lines(_lines(spark, folder)), keep_capture_date=True)))
    return store.read().select(*stores.HOST_STORE_COLUMNS)


# --- packets and load, packets as flows -------------------------------------

def packet_delay_by_cpu_load(spark: SparkSession, folder: str) -> DataFrame:
    """Arrival lag and reported packet drops per sensor and level of CPU load."""
    return lag.packet_delay_by_cpu_load(_lines(spark, folder), read_table(spark, folder, "cpu_snapshots"))


def write_packet_flows(found: DataFrame, path: str) -> None:
    """Flows of captured packets as headed CSV files that the throughput job reads."""
    write_flow_csv(flows.as_flow_records(found), path)


def flows_from_packets(spark: SparkSession, folder: str) -> DataFrame:
    """Flow records built from the captured packets, also written as flow files."""
    found = reliable_checkpoint(flows.flows_from_packets(_typed(spark, folder)))
    write_packet_flows(found, scratch_path(spark, "packet_flows"))
    return found


def score_flow_attacks(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each flow of the last days is an attack, learned from the labels of earlier ones."""
    return attacks.score_flow_attacks(flows.type_flow_records(read_table(spark, folder, "flow_records")))


def scanning_hosts(spark: SparkSession, folder: str) -> DataFrame:
    """Per host the most different services it tried to open within any hour."""
    return attacks_on_packets.scanning_hosts(_typed(spark, folder, ("time", "source", "destination", "flags")))


def label_attack_packets(spark: SparkSession, folder: str) -> DataFrame:
    """Every packet between two hosts with the labelled attacks that it belongs to."""
    return attacks_on_packets.label_attack_packets(
        _typed(spark, folder, ("time", "source", "destination")), flows.type_flow_records(read_table(spark, folder, "flow_records")))
