"""Stored results that live jobs add to, and the jobs that keep them in order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netscope.operators import flows, packets
from netscope.operators.rules import PACKET_FIELDS, InvalidRuleSet, load_rule_set
from netscope.sources.flows_csv import flow_text_stream
from netscope.sources.sinks import SeriesStore
from netscope.sources.snapshots import ORDER, SnapshotTable, compact
from netscope.streaming import jobs
from netscope.streaming.sinks import Changelog, drain_once

PACKET_STORE_SCHEMA = ("line_id long, sensor string, capture_date date, ts timestamp, source string, destination string, "
                       "flags string, length long")
PACKET_STORE_COLUMNS = [field.split()[0] for field in PACKET_STORE_SCHEMA.split(", ")]
HOST_STORE_SCHEMA = ("host string, capture_date date, ts timestamp, line_id long, sensor string, source string, "
                     "destination string, flags string, length long")
HOST_STORE_COLUMNS = [field.split()[0] for field in HOST_STORE_SCHEMA.split(", ")]


def packet_store(spark: SparkSession, path: str) -> SnapshotTable:
    """The table of typed packets at ``path``, in folders by capture date."""
    return SnapshotTable(spark, path, "capture_date", PACKET_STORE_SCHEMA)


def host_store(spark: SparkSession, path: str) -> SnapshotTable:
    """The table of packets by host at ``path``, in folders by capture date and sorted by host."""
    return SnapshotTable(spark, path, "capture_date", HOST_STORE_SCHEMA, sort_by=("host", "line_id"))


def add_host_packets(store: SnapshotTable, stored: DataFrame) -> int:
    """Add typed packets under each of their hosts and return how many rows are new; known ones are passed over."""
    return store.merge(packets.packets_of_hosts(stored).select(*HOST_STORE_COLUMNS), ["host", "line_id"])


def host_packets(store: SnapshotTable, host: str, capture_date: str) -> DataFrame:
    """Everything that one host sent or received on one day."""
    return store.read([f"capture_date={capture_date}"]).where(F.col("host") == host).select(*HOST_STORE_COLUMNS)


def compact_host_store(store: SnapshotTable) -> None:
    """Sort what many batches have added into one run of files, so that lookups open few of them."""
    store.rewrite(lambda rows: rows.drop(ORDER))


def store_packets(lines: DataFrame, path: str, checkpoint: str) -> None:
    """Parse a stream of capture lines and append each micro-batch to the packet store once."""
    store = packet_store(lines.sparkSession, path)
    drain_once(jobs.typed_packet_stream(lines).writeStream.option("checkpointLocation", checkpoint)
               .foreachBatch(lambda batch, batch_id: store.append(batch, "packets", batch_id) and None))


def compact_packet_store(store: SnapshotTable, file_bytes: int = 128 << 20) -> DataFrame:
    """Rewrite the small files of each capture date into few large ones, without redelivered copies."""
    return compact(store, "line_id", file_bytes)


def reextract_dates(store: SnapshotTable, lines: DataFrame, rule_sets: DataFrame, rule_set: str = "terse",
                    dates=("2024-03-06",)) -> None:
    """Extract the packets of some capture dates anew from their raw lines; other dates keep their files.

    The rule set is checked first.  Packets whose raw line is gone stay as they are.
    """
    rules = load_rule_set(rule_sets, rule_set)
    if lacking := set(PACKET_FIELDS) - {r.name for r in rules}:
        raise InvalidRuleSet(f"rule set {rule_set!r} has no rules for {sorted(lacking)}")
    raw = lines.where(F.col("capture_date").isin([F.lit(d).cast("date") for d in dates]))
    fresh = packets.one_per_line(packets.type_packets(packets.parse_lines(raw, rules), keep_capture_date=True))
    fields = ["ts", "source", "destination", "flags", "length"]

    def extracted(old: DataFrame) -> DataFrame:
        new = fresh.select("line_id", F.struct(*fields).alias("new"))
        value = lambda c: F.when(F.col("new").isNotNull(), F.col(f"new.{c}")).otherwise(F.col(c)).alias(c)
        return old.drop(ORDER).join(new, "line_id", "left").select("line_id", "sensor", "capture_date", *map(value, fields))

    store.rewrite(extracted, [f"capture_date={d}" for d in dates])


def compact_reports(spark: SparkSession, reports: dict[str, tuple[Changelog, list[str]]]) -> DataFrame:
    """Store each row of the live ``reports`` (with their keys) once, and tell how much that saves."""
    rows = []
    for name, (log, keys) in reports.items():
        counts = lambda: (log.read(spark, keys).count(), log.stored(spark).count())
        before = counts()
        if before[0] < before[1]:
            log.fold(spark, keys)
        after = counts()
        rows.append((name, before[0], after[0], before[1], after[1]))
    return spark.createDataFrame(rows, "report string, rows_before long, rows_after long, stored_before long, stored_after long")


def merge_flow_files(spark: SparkSession, flow_text: DataFrame, store_path: str,
                     lo: str = flows.DEFAULT_RANGE[0], hi: str = flows.DEFAULT_RANGE[1]) -> int:
    """Add the per-second shares of flow files not merged yet into the series store."""

    def per_second(records):
        return flows.bytes_per_second(flows.spread_flows(flows.flow_intervals(flows.typed_flows(records), lo, hi)))

    return SeriesStore(spark, store_path).merge(flow_text, per_second)


def merge_flow_spool(spark: SparkSession, spool: str, store_path: str, checkpoint: str, files_per_trigger: int | None = None) -> None:
    """Merge the flow files that landed in ``spool`` since the last run into the series store, then stop.

    A file counts once under its name, also if it lands again or a batch is retried.
    """
    def merge(batch: DataFrame, batch_id: int) -> None:
        # Of files that landed twice before this batch, one is taken.
        landed = batch.groupBy("source_file").agg(F.min("path").alias("path"))
        merge_flow_files(spark, batch.join(landed, ["source_file", "path"], "left_semi").drop("path"), store_path)

    drain_once(flow_text_stream(spark, spool, files_per_trigger).writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint))
