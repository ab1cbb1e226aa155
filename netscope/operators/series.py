"""Gap-free one-second series."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netscope.operators.util import reliable_checkpoint


def second_spine(bounds: DataFrame, lo: str = "lo", hi: str = "hi") -> DataFrame:
    """Every second from ``lo`` to ``hi`` inclusive, for a one-row ``bounds``.

    The spine is built by day and then by second: the single bounds row fans
    out to one row per day, which is redistributed before each day fans out to
    its seconds, so no single task generates the whole span.
    """
    days = bounds.where(F.col(lo) <= F.col(hi)).select(
        F.col(lo).alias("_lo"), F.col(hi).alias("_hi"),
        F.explode(F.sequence(F.date_trunc("day", F.col(lo)), F.date_trunc("day", F.col(hi)),
                             F.expr("INTERVAL 1 DAY"))).alias("_day"))
    days = days.repartition("_day")
    start = F.greatest(F.col("_lo"), F.col("_day"))
    end = F.least(F.col("_hi"), F.col("_day") + F.expr("INTERVAL 86399 SECONDS"))
    return days.select(F.explode(F.sequence(start, end, F.expr("INTERVAL 1 SECOND"))).alias("second"))


def fill_series(values: DataFrame, value_col: str, zero, bounds: DataFrame | None = None) -> DataFrame:
    """Align ``(second, value_col)`` to a dense spine, ``zero`` where absent.

    ``bounds`` (one row ``lo, hi``) defaults to the first and last second of
    ``values``.
    """
    if bounds is None:
        values = reliable_checkpoint(values)  # read twice, and at most one row per second
        bounds = values.agg(F.min("second").alias("lo"), F.max("second").alias("hi"))
    spine = second_spine(bounds)
    return (spine.join(values, "second", "left")
            .select("second", F.coalesce(F.col(value_col), F.lit(zero)).alias(value_col)))


def fill_seconds(packets: DataFrame) -> DataFrame:
    """Packets per second from the first to the last packet, zero where none fell."""
    counts = (packets.where(F.col("ts").isNotNull())
              .groupBy(F.date_trunc("second", F.col("ts")).alias("second"))
              .agg(F.count(F.lit(1)).alias("packets")))
    return fill_series(counts, "packets", 0).select("second", F.col("packets").cast("long"))
