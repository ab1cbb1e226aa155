"""Recognise attacks among flows by what they look like, not by their labels."""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netscope.operators.flows import INTEGER_COLUMNS, RATE_COLUMNS

BENIGN = "BENIGN"
MEASURES = ("flow_duration", *INTEGER_COLUMNS, *RATE_COLUMNS)


def _number(name: str) -> Column:
    """A field as a number that trees can split on: missing ones lie below and infinite ones above all others."""
    value = F.col(name).cast("double")
    return F.when(value.isNull() | F.isnan(value), -1e300).otherwise(F.greatest(F.least(value, F.lit(1e300)), F.lit(-1e299)))


def _measured(flows: DataFrame) -> DataFrame:
    """Numbers that describe a flow: its fields, the size of its packets and the balance of its directions."""
    fwd, bwd = F.col("total_fwd_packets"), F.col("total_backward_packets")
    more = {
        "fwd_packet_size": F.try_divide("total_length_fwd_packets", fwd), "bwd_packet_size": F.try_divide("total_length_bwd_packets", bwd),
        "bwd_share": F.try_divide(bwd, fwd + bwd),
        "bwd_bytes_share": F.try_divide("total_length_bwd_packets", F.col("total_length_fwd_packets") + F.col("total_length_bwd_packets")),
    }
    names = [*MEASURES, *more, "service_flows"]
    d = flows.withColumns(more)
    d = d.withColumns({f"_{n}": _number(n) for n in names})
    return VectorAssembler(inputCols=[f"_{n}" for n in names], outputCol="features").transform(d)


def _with_service_flows(flows: DataFrame) -> DataFrame:
    """Add how many flows the same service got within the hour, as floods show in numbers only."""
    service = ["dst_ip", "dst_port", "hour"]
    timed = flows.withColumn("hour", F.date_trunc("hour", "timestamp"))
    return timed.join(timed.groupBy(*service).agg(F.count(F.lit(1)).alias("service_flows")), service, "left")


def score_flow_attacks(flows: DataFrame, split: str = "2024-03-09 00:00:00", trees: int = 40, depth: int = 8, seed: int = 1) -> DataFrame:
    """``flow_id, timestamp, label, score`` of the flows that start at or after ``split``.

    ``score`` (0 to 1) is higher the likelier a flow is an attack.  A random
    forest learns it from the labels of earlier flows, on all of them at once;
    both classes count the same, however rare attacks are.  Where the earlier
    flows are all of one kind, every score is the share of attacks among them.
    """
    known = _with_service_flows(flows.where(F.col("timestamp").isNotNull() & (F.length("label") > 0)))
    cut = F.lit(split).cast("timestamp")
    learned = known.where(F.col("timestamp") < cut).withColumn("attack", (F.col("label") != BENIGN).cast("double"))
    later = known.where(F.col("timestamp") >= cut)
    n, attacks = learned.agg(F.count("attack"), F.coalesce(F.sum("attack"), F.lit(0.0))).first()
    if attacks in (0, n):
        return later.select("flow_id", "timestamp", "label", F.lit(attacks / n if n else 0.0).alias("score"))
    weight = F.when(F.col("attack") == 1, n / attacks).otherwise(n / (n - attacks))
    forest = RandomForestClassifier(labelCol="attack", weightCol="weight", numTrees=trees, maxDepth=depth, seed=seed)
    model = forest.fit(_measured(learned).withColumn("weight", weight).select("features", "attack", "weight"))
    scored = model.transform(_measured(later))
    return scored.select("flow_id", "timestamp", "label", vector_to_array("probability")[1].alias("score"))
