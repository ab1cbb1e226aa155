"""Traffic reports over typed packets.

All of them are single aggregations: partial aggregation map-side, one shuffle
on the grouping keys, so a hot endpoint costs one pre-aggregated row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from netscope.functions.endpoints import host_of, part_count, port_of
from netscope.functions.flags import flag_group
from netscope.operators.ordered import rank_within


def packets_by_source(parsed: DataFrame) -> DataFrame:
    """Packets per source endpoint; the null group counts 0."""
    return parsed.groupBy("source").agg(F.count("source").alias("packets"))


def packets_by_destination(parsed: DataFrame) -> DataFrame:
    """Packets per destination endpoint; the null group counts 0."""
    return parsed.groupBy("destination").agg(F.count("destination").alias("packets"))


def packets_by_pair(parsed: DataFrame) -> DataFrame:
    """Packets per (destination, source) among packets with a destination."""
    return (parsed.where(F.col("destination").isNotNull())
            .groupBy("destination", "source").agg(F.count(F.lit(1)).alias("packets")))


def bytes_by_second_flag(packets: DataFrame) -> DataFrame:
    """Sum of length per second and flag group; null keys kept, no empty cells added."""
    return (packets.groupBy(F.date_trunc("second", F.col("ts")).alias("second"),
                            flag_group(F.col("flags")).alias("flag_group"))
            .agg(F.sum("length").alias("bytes")))


def cross_filter(packets: DataFrame, sources=(), destinations=()) -> DataFrame:
    """bytes_by_second_flag restricted to selected sources and destinations.

    An empty selection means all; a null endpoint never matches a selection.
    """
    kept = packets
    if sources:
        kept = kept.where(F.col("source").isin(list(sources)))
    if destinations:
        kept = kept.where(F.col("destination").isin(list(destinations)))
    return bytes_by_second_flag(kept)


def record_counts(lines: DataFrame) -> DataFrame:
    """Rows of the feed (copies included) and distinct packets."""
    return lines.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("line_id").alias("packets"))


def length_per_document(lines_typed: DataFrame) -> DataFrame:
    """Every feed row with the maximum length over the rows of its line_id.

    Rows with the same line_id and length are counted before they move, so that
    a line with a huge number of copies is one row in the window.  Afterwards
    they are repeated as often as they occurred, in blocks of bounded size.
    """
    counts = lines_typed.groupBy("line_id", "length").agg(F.count(F.lit(1)).alias("n"))
    top = counts.withColumn("max_length", F.max("length").over(Window.partitionBy("line_id")))
    block = 100_000
    blocks = top.withColumn("before", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n") - 1, F.lit(block).cast("long"))))
    times = F.least(F.col("n") - F.col("before"), F.lit(block)).cast("int")
    return blocks.select("line_id", "length", "max_length", F.explode(F.array_repeat(F.lit(True), times))).drop("col")


def top_endpoints(counts: DataFrame, endpoint_col: str, k: int = 20) -> DataFrame:
    """The ``k`` busiest endpoints, ties broken by endpoint (code point order)."""
    top = (counts.where(F.col(endpoint_col).isNotNull())
           .orderBy(F.desc("packets"), F.col(endpoint_col)).limit(k))
    w = Window.orderBy(F.desc("packets"), F.col(endpoint_col))
    return top.select(F.row_number().over(w).alias("rank"),
                      F.col(endpoint_col).alias("endpoint"), "packets")


def ranked_pairs(pairs: DataFrame) -> DataFrame:
    """Within each destination, its sources ranked by packets (busiest first)."""
    return rank_within(pairs, ["destination"],
                       [F.desc("packets"), F.col("source").asc_nulls_last()]).select(
        "destination", "source", "packets", F.col("rank").cast("int").alias("rank"))


def dashboard_sheets(packets: DataFrame) -> DataFrame:
    """The four dashboard sheets in one pass.

    One grouping-sets aggregation (one scan, one shuffle) computes packets by
    source, by destination, by (destination, source) and bytes by (second,
    flag group); ``grouping_id`` tells the sheets apart.
    """
    d = packets.select(
        "source", "destination", "length",
        F.date_format(F.date_trunc("second", F.col("ts")), "yyyy-MM-dd HH:mm:ss").alias("sec"),
        flag_group(F.col("flags")).alias("flag_group"))
    g = d.groupingSets(
        [["source"], ["destination"], ["destination", "source"], ["sec", "flag_group"]],
        "source", "destination", "sec", "flag_group",
    ).agg(
        F.grouping_id().alias("gid"),
        F.count("source").alias("n_source"),
        F.count("destination").alias("n_destination"),
        F.count(F.lit(1)).alias("n_rows"),
        F.sum("length").alias("bytes"),
    )
    # grouping_id bits follow (source, destination, sec, flag_group); 1 = not grouped.
    sheet = (F.when(F.col("gid") == 0b0111, "source")
             .when(F.col("gid") == 0b1011, "destination")
             .when(F.col("gid") == 0b0011, "pair")
             .when(F.col("gid") == 0b1100, "length"))
    out = g.select(
        sheet.alias("sheet"),
        F.when(F.col("gid") == 0b0111, F.col("source"))
         .when(F.col("gid") == 0b1011, F.col("destination"))
         .when(F.col("gid") == 0b0011, F.col("destination"))
         .otherwise(F.col("sec")).alias("k1"),
        F.when(F.col("gid") == 0b0011, F.col("source"))
         .when(F.col("gid") == 0b1100, F.col("flag_group")).alias("k2"),
        F.when(F.col("gid") == 0b0111, F.col("n_source"))
         .when(F.col("gid") == 0b1011, F.col("n_destination"))
         .when(F.col("gid") == 0b0011, F.col("n_rows"))
         .otherwise(F.col("bytes")).alias("value"),
        F.col("destination").alias("_dst"), "gid",
    )
    return out.where((F.col("gid") != 0b0011) | F.col("_dst").isNotNull()).drop("_dst", "gid")


def bytes_by_host(packets: DataFrame) -> DataFrame:
    """Packets and bytes sent and received per IPv4 host (ports stripped)."""
    sides = packets.select(
        F.explode(F.array(
            F.struct(host_of(F.col("source")).alias("host"), F.lit(True).alias("sent"), F.col("length").alias("length")),
            F.struct(host_of(F.col("destination")).alias("host"), F.lit(False).alias("sent"), F.col("length").alias("length")),
        )).alias("s")).select("s.*").where(F.col("host").isNotNull())
    return sides.groupBy("host").agg(
        F.count(F.when(F.col("sent"), 1)).alias("packets_sent"),
        F.count(F.when(~F.col("sent"), 1)).alias("packets_received"),
        F.coalesce(F.sum(F.when(F.col("sent"), F.col("length"))), F.lit(0)).cast("long").alias("bytes_sent"),
        F.coalesce(F.sum(F.when(~F.col("sent"), F.col("length"))), F.lit(0)).cast("long").alias("bytes_received"),
    )


def packets_by_service_port(packets: DataFrame) -> DataFrame:
    """Packets, bytes and distinct sources per destination port."""
    d = packets.where(part_count(F.col("destination")) == 5).withColumn("port", port_of(F.col("destination")))
    return d.groupBy("port").agg(
        F.count(F.lit(1)).alias("packets"),
        F.sum("length").alias("bytes"),
        F.count_distinct("source").alias("sources"),
    )


def flag_mix_by_destination(packets: DataFrame) -> DataFrame:
    """Per destination, packets per flag group and the group's share."""
    counts = (packets.withColumn("flag_group", flag_group(F.col("flags")))
              .where(F.col("destination").isNotNull() & F.col("flag_group").isNotNull())
              .groupBy("destination", "flag_group").agg(F.count(F.lit(1)).alias("packets")))
    # After aggregation a destination has one row per flag group, so this
    # window's partitions are tiny even for the busiest destination.
    w = Window.partitionBy("destination")
    return counts.withColumn("share", F.col("packets") / F.sum("packets").over(w))


def pair_bytes(packets: DataFrame) -> DataFrame:
    """Packets, bytes and first and last time per directed endpoint pair."""
    return (packets.where(F.col("source").isNotNull() & F.col("destination").isNotNull())
            .groupBy("source", "destination")
            .agg(F.count(F.lit(1)).alias("packets"),
                 F.coalesce(F.sum("length"), F.lit(0)).cast("long").alias("bytes"),
                 F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")))


def packets_per_minute_by_sensor(packets: DataFrame) -> DataFrame:
    """Packets and bytes per sensor per minute of packet time."""
    return (packets.where(F.col("ts").isNotNull())
            .groupBy("sensor", F.date_trunc("minute", F.col("ts")).alias("minute"))
            .agg(F.count(F.lit(1)).alias("packets"),
                 F.coalesce(F.sum("length"), F.lit(0)).cast("long").alias("bytes")))
