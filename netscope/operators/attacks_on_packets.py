"""Attacks as captured packets show them: hosts that scan, and packets of labelled attacks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netscope.functions.endpoints import host_of
from netscope.operators.attacks import BENIGN
from netscope.operators.ordered import running_totals, with_latest, with_next
from netscope.operators.util import reliable_checkpoint

HOUR_MICROS = 3_600_000_000


def scanning_hosts(packets: DataFrame, span_seconds: int = 3600) -> DataFrame:
    """Per host the most different services it tried to open within ``span_seconds``, from whichever attempt on.

    Returns ``host, services, window_start, attempts``.  Windows are not counted
    out one by one: the last attempt on a service within a window stands for the
    service, and it does so for one range of window starts.  Adding one where the
    range begins and taking it away where it ends gives the count of every
    window as a running total, whatever the number of attempts.
    """
    parts = lambda endpoint: F.size(F.split(endpoint, "[.]"))
    attempts = reliable_checkpoint(packets.where(
        F.col("ts").isNotNull() & (F.col("flags") == "S") & (parts("source") == 5) & (parts("destination") == 5)).select(
        F.substring_index("source", ".", 4).alias("host"), "destination", "ts"))
    span, at = span_seconds * 1_000_000, F.unix_micros("ts")
    following = with_next(attempts.distinct(), ["host", "destination"], "ts", "next")
    last_start = F.least(at, F.unix_micros("next") - span)  # the last window in which no later attempt stands for the service
    change = lambda when, services, tries, start: F.struct(
        when.alias("at"), services.cast("long").alias("services"), tries.cast("long").alias("attempts"), F.lit(start).alias("start"))
    none, one = F.lit(0), F.lit(1)
    of_services = following.select("host", F.explode(F.array(
        change(at - span + 1, one, none, False), change(last_start + 1, -one, none, False))).alias("c"))
    of_attempts = attempts.groupBy("host", "ts").agg(F.count(F.lit(1)).alias("n")).select("host", F.explode(F.array(
        change(at - span + 1, none, F.col("n"), False), change(at, none, none, True), change(at + 1, none, -F.col("n"), False))).alias("c"))
    changes = of_services.union(of_attempts).select("host", "c.*").groupBy("host", "at").agg(
        F.sum("services").alias("services"), F.sum("attempts").alias("attempts"), F.max("start").alias("start"))
    best = running_totals(changes, ["host"], "at", ["services", "attempts"], HOUR_MICROS).where("start").groupBy("host").agg(
        F.max(F.struct("services", (-F.col("at")).alias("early"), "attempts")).alias("best"))
    return best.select("host", "best.services", F.timestamp_micros(-F.col("best.early")).alias("window_start"), "best.attempts")


def label_attack_packets(packets: DataFrame, flows: DataFrame, slack_seconds: int = 60) -> DataFrame:
    """``line_id, ts, source, destination, attacks`` of every packet between two hosts.

    ``attacks`` lists the labels of the attacks that the two hosts had at that
    time, in either direction.  An attack lasts as long as its flow and
    ``slack_seconds`` more.  How many attacks of a kind two hosts have at a time
    is a running total, and each packet looks up the latest one; so repeated or
    overlapping flow records do not multiply packets.
    """
    pair = lambda a, b: [F.least(a, b).alias("one"), F.greatest(a, b).alias("other")]
    met = reliable_checkpoint(packets.withColumns({"_from": host_of(F.col("source")), "_to": host_of(F.col("destination"))}).where(
        F.col("ts").isNotNull() & F.col("_from").isNotNull() & F.col("_to").isNotNull()).select(
        "line_id", "ts", "source", "destination", *pair("_from", "_to")))
    start = F.unix_micros("timestamp")
    lasting = F.greatest(F.coalesce("flow_duration", F.lit(0)), F.lit(0)) * 1000 + slack_seconds * 1_000_000
    kinds = ["one", "other", "label"]
    changes = flows.where(F.col("timestamp").isNotNull() & F.col("src_ip").isNotNull() & F.col("dst_ip").isNotNull()
                          & (F.length("label") > 0) & (F.col("label") != BENIGN)).select(
        *pair("src_ip", "dst_ip"), "label", F.explode(F.array(
            F.struct(start.alias("at"), F.lit(1).alias("running")), F.struct((start + lasting).alias("at"), F.lit(-1).alias("running")))).alias("c"))
    running = reliable_checkpoint(running_totals(
        changes.select(*kinds, "c.*").groupBy(*kinds, "at").agg(F.sum("running").alias("running")), kinds, "at", ["running"], 24 * HOUR_MICROS))
    states = running.select(*kinds, F.timestamp_micros("at").alias("ts"), "running", F.lit(0).alias("tie"))
    asked = met.join(running.select(*kinds).distinct(), ["one", "other"]).select("line_id", *kinds, "ts")
    found = with_latest(asked, states, kinds, "ts", "running", "tie").where("running > 0").groupBy("line_id").agg(
        F.array_sort(F.collect_set("label")).alias("attacks"))
    return met.join(found, "line_id", "left").select(
        "line_id", "ts", "source", "destination", F.coalesce("attacks", F.array().cast("array<string>")).alias("attacks"))
