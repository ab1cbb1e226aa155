"""Verbose capture files -> one record per packet.

A verbose packet is a header line (``HH:MM:SS.ffffff IP (tos .., proto TCP
(6), length N)``), a continuation line indented by four spaces with the
endpoints and TCP fields, then optional tab-indented payload lines.  Each file
is one row, so all folding is done with array functions inside that row: no
shuffle and no window, and a file never leaves the task that read it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netscope.functions.text import first_group, split_lines, strip_ws
from netscope.functions.times import as_timestamp, time_of_day_on_date
from netscope.operators.rules import PACKET_RULES, PROTOCOL_RULE, extract_fields

HEADER_START = r"^\d{2}:\d{2}:\d{2}\.\d"
CONTINUATION_INDENT = "    "
PAYLOAD_INDENT = "\t"

VERBOSE_RULES = PACKET_RULES + (PROTOCOL_RULE,)
_TIME = PACKET_RULES[0].pattern
_LENGTH = PACKET_RULES[4].pattern


def _with_packets(files: DataFrame, keep) -> DataFrame:
    """Add ``_l`` (the lines) and ``_p`` (one struct per packet) to each file row.

    The lines and header positions are computed once per file as columns; the
    per-packet lambdas only index into them, so folding a file is linear in
    its number of lines.
    """
    content = F.col("content")
    d = files.select(*keep, F.when(content.isNotNull(), split_lines(content))
                     .otherwise(F.array().cast("array<string>")).alias("_l"))
    d = d.select("*", F.filter(F.sequence(F.lit(1), F.greatest(F.size("_l"), F.lit(1))),
                               lambda i: F.coalesce(F.try_element_at("_l", i).rlike(HEADER_START), F.lit(False))
                               ).alias("_h"))
    lines, heads, n = F.col("_l"), F.col("_h"), F.size("_l")

    def packet(p, j):
        stop = F.coalesce(F.try_element_at(heads, j + 2), n + 1)
        header = F.element_at(lines, p)
        nxt = F.when(p + 1 < stop, F.element_at(lines, p + 1))
        complete = F.coalesce(nxt.startswith(CONTINUATION_INDENT), F.lit(False))
        record = F.when(complete, F.concat(header, F.lit(" "),
                                           F.substring(nxt, len(CONTINUATION_INDENT) + 1, 1 << 30))
                        ).otherwise(header)
        body = F.slice(lines, p + 1, F.greatest(stop - p - 1, F.lit(0)))
        tabbed = F.transform(F.filter(body, lambda x: x.startswith(PAYLOAD_INDENT)),
                             lambda x: F.substring(x, len(PAYLOAD_INDENT) + 1, 1 << 30))
        payload = F.when(F.size(tabbed) > 0, F.array_join(tabbed, "\n"))
        return F.struct((j + 1).alias("seq"), record.alias("record"), payload.alias("payload"),
                        complete.alias("complete"), header.alias("header"))

    first = F.coalesce(F.try_element_at(heads, F.lit(1)), n + 1)
    orphans = F.size(F.filter(F.slice(lines, 1, first - 1), lambda x: strip_ws(x) != ""))
    return d.select(*keep, "_l", F.transform(heads, packet).alias("_p"), orphans.alias("_orphans"))


def reassemble_packets(files: DataFrame) -> DataFrame:
    """One row per packet: file_id, seq, record, payload, complete."""
    d = _with_packets(files.where(F.col("content").isNotNull()), ["file_id"])
    # explode_outer: a plain explode makes the optimizer infer a size(_p) > 0
    # filter and push it below the projections, re-inlining the per-file work.
    d = d.select("file_id", F.explode_outer("_p").alias("p")).where(F.col("p").isNotNull())
    return d.select("file_id", F.col("p.seq").cast("int").alias("seq"), F.col("p.record").alias("record"),
                    F.col("p.payload").alias("payload"), F.col("p.complete").alias("complete"))


def verbose_capture_parse(files: DataFrame) -> DataFrame:
    """Reassembled packets with time, endpoints, flags, protocol and (IP) length."""
    return parsed_records(reassemble_packets(files))


def parsed_records(records: DataFrame) -> DataFrame:
    """The fields of packets given as ``file_id, seq, record``."""
    out = extract_fields(records, VERBOSE_RULES, "record", keep=["file_id", "seq"])
    return out.select("file_id", "seq", "time", "source", "destination", "flags", "protocol", "length")


def verbose_rule_fields(files: DataFrame, rules) -> DataFrame:
    """A loaded rule set applied to each reassembled packet record."""
    return extract_fields(reassemble_packets(files), rules, "record", keep=["file_id", "seq"])


def with_packet_id(packets: DataFrame) -> DataFrame:
    """Stable packet identifier ``<file_id>-<seq>``."""
    return packets.select(F.concat_ws("-", F.col("file_id").cast("string"), F.col("seq").cast("string")).alias("packet_id"),
                          "file_id", "seq", "record")


def extract_protocol(files: DataFrame) -> DataFrame:
    """Protocol number of every header line, with its line number in the file."""
    d = files.where(F.col("content").isNotNull()).select(
        "file_id", F.posexplode(split_lines(F.col("content"))).alias("pos", "line"))
    return (d.where(F.col("line").rlike(r"^\d{2}:\d{2}:\d{2}\."))
            .select("file_id", (F.col("pos") + 1).cast("int").alias("line_no"),
                    first_group(F.col("line"), PROTOCOL_RULE.pattern).alias("protocol")))


def _ip_length(header: Column) -> Column:
    return F.coalesce(first_group(header, _LENGTH).try_cast("long"), F.lit(0).cast("long"))


def capture_file_summary(files: DataFrame) -> DataFrame:
    """Per file: packets, incomplete packets, orphan lines, time span and IP bytes."""
    d = _with_packets(files, ["file_id"])
    return d.select(
        "file_id",
        F.size("_p").cast("long").alias("packets"),
        F.size(F.filter("_p", lambda p: ~p["complete"])).cast("long").alias("incomplete"),
        F.col("_orphans").cast("long").alias("orphans"),
        first_group(F.try_element_at("_p", F.lit(1))["header"], _TIME).alias("first_time"),
        first_group(F.try_element_at("_p", F.lit(-1))["header"], _TIME).alias("last_time"),
        F.aggregate("_p", F.lit(0).cast("long"), lambda acc, p: acc + _ip_length(p["header"])).alias("ip_bytes"),
    )


def capture_packets_by_file_hour(files: DataFrame) -> DataFrame:
    """Packets and IP bytes per sensor and hour, for comparison with the packet lines.

    Files shipped again under a new ``file_id`` count once.  A header has only a
    time of day; its day is the one that puts the packet nearest to the file's
    ``opened_at`` (the later one of two), so a file may run past midnight.
    """
    shipped = ["sensor", "file_name", "opened_at", "digest"]
    d = _with_packets(files.withColumn("digest", F.sha2(F.col("content").cast("binary"), 256)), shipped)
    # Only headers leave the task that read a file, not its content.
    headers = (d.select(*shipped, F.transform("_p", lambda p: F.struct(
        F.regexp_extract(p["header"], r"^[0-9:]+\.[0-9]+", 0).alias("time"), _ip_length(p["header"]).alias("bytes"))).alias("headers"))
        .groupBy(*shipped).agg(F.any_value("headers").alias("headers")))
    opened = as_timestamp(F.col("opened_at"))
    same_day = time_of_day_on_date(F.to_date(opened), F.col("header.time"))
    days = F.floor((F.unix_micros(opened + F.expr("interval 12 hours")) - F.unix_micros(same_day)) / F.lit(86_400_000_000))
    hour = F.date_trunc("hour", same_day + F.make_dt_interval(days.cast("int")))
    return (headers.select("sensor", "opened_at", F.explode("headers").alias("header"))
            .select("sensor", hour.alias("hour"), "header.bytes").where(F.col("hour").isNotNull())
            .groupBy("sensor", "hour").agg(F.count(F.lit(1)).alias("packets"), F.sum("bytes").alias("ip_bytes")))
