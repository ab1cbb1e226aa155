"""Sketch-based traffic estimates that stay cheap at any scale."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netscope.functions.flags import flag_group
from netscope.operators.quantiles import approx_quantiles
from netscope.operators.util import reliable_checkpoint


def approx_distinct_sources_per_minute(packets: DataFrame, rsd: float | None = None) -> DataFrame:
    """Distinct sources per minute of packet time.

    By default the count is exact: (minute, source) pairs are deduplicated
    map-side and counted per minute, which is cheap when minutes hold modest
    numbers of sources and never misses.  A HyperLogLog++ sketch (``rsd`` its
    relative standard deviation) bounds memory for very high per-minute
    cardinalities, but on small sets a single register collision can turn 3
    sources into 2, so it is opt-in.
    """
    d = (packets.where(F.col("ts").isNotNull() & F.col("source").isNotNull())
         .select(F.date_trunc("minute", F.col("ts")).alias("minute"), "source"))
    if rsd is not None:
        return d.groupBy("minute").agg(F.approx_count_distinct("source", rsd).cast("double").alias("sources"))
    return d.distinct().groupBy("minute").agg(F.count(F.lit(1)).cast("double").alias("sources"))


def approx_top_destinations(parsed: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Destinations carrying at least ``min_share`` of all packets.

    Counts come from a map-side combined aggregation (one row per task and
    destination crosses the network), so they are exact; the total is their
    sum, a single row joined to every candidate.
    """
    counts = reliable_checkpoint(parsed.groupBy("destination").agg(F.count(F.lit(1)).alias("packets")))
    total = counts.agg(F.sum("packets").alias("_total")).withColumn("_one", F.lit(1))
    joined = counts.withColumn("_one", F.lit(1)).join(F.broadcast(total), "_one")
    return (joined.where(F.col("destination").isNotNull()
                         & (F.col("packets") >= F.lit(min_share) * F.col("_total")))
            .select("destination", F.col("packets").cast("double").alias("packets"),
                    (F.col("packets") / F.col("_total")).alias("share")))


def approx_length_quantiles_by_flag(packets: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per flag group: exact count and max, sketch quartiles and 99th percentile of length."""
    d = (packets.withColumn("flag_group", flag_group(F.col("flags")))
         .where(F.col("length").isNotNull() & F.col("flag_group").isNotNull()))
    return approx_quantiles(d, ["flag_group"], "length", [0.25, 0.5, 0.75, 0.99], ["q25", "q50", "q75", "q99"], accuracy,
                            F.max("length").alias("max_length"))
