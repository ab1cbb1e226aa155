"""Order-dependent operators that stay safe when one key holds most rows.

A window partitioned by a hot key sends all of that key's rows to one task.
These helpers split every key further by a time bucket (or, for ranks, by a
sampled range partitioning), do the windowed work inside the small pieces,
and repair the piece boundaries from a per-piece summary table whose size is
bounded by the number of pieces, not by the number of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from netscope.operators.util import reliable_checkpoint


def _bucketed(df: DataFrame, order_col: str, bucket: str) -> DataFrame:
    return df.withColumn("_b", F.date_trunc(bucket, F.col(order_col)))


def with_next(df: DataFrame, keys, order_col: str, out: str, bucket: str = "day") -> DataFrame:
    """Add ``out`` = the next larger ``order_col`` value within ``keys``.

    ``order_col`` values must be distinct within a key (take ``distinct()``
    first).  The last value of each key gets null.
    """
    keys = list(keys)
    d = _bucketed(reliable_checkpoint(df), order_col, bucket)  # read twice
    w = Window.partitionBy(*keys, "_b").orderBy(order_col)
    firsts = d.groupBy(*keys, "_b").agg(F.min(order_col).alias("_first"))
    d = d.withColumn("_nx", F.lead(order_col).over(w))
    wb = Window.partitionBy(*keys).orderBy("_b") if keys else Window.orderBy("_b")
    firsts = firsts.select(*keys, "_b", F.lead("_first").over(wb).alias("_next_first"))
    d = d.join(firsts, [*keys, "_b"], "left")
    return d.withColumn(out, F.coalesce(F.col("_nx"), F.col("_next_first"))).drop("_b", "_nx", "_next_first")


def sessions(df: DataFrame, keys, ts_col: str, tie_col: str, gap_seconds: float,
             bucket: str = "hour") -> DataFrame:
    """Label each row with ``session_start`` for gap-separated sessions per key.

    Rows are ordered by ``(ts_col, tie_col)`` within ``keys``; a row starts a
    new session when it follows the previous row by more than ``gap_seconds``.

    One window pass inside each (key, bucket) finds the starts it can see; a
    per-bucket summary (first and last time, last inner start) decides whether
    each bucket's first row starts a session and which start carries over
    from earlier buckets; one join brings that back.  The windowed rows feed
    both the summary and the join, so their shuffle is shared.
    """
    keys = list(keys)
    gap_us = F.lit(int(round(gap_seconds * 1_000_000)))

    def gap(later, earlier):
        return F.unix_micros(later) - F.unix_micros(earlier)

    d = _bucketed(df, ts_col, bucket)
    w = Window.partitionBy(*keys, "_b").orderBy(ts_col, tie_col)
    d = d.withColumn("_prev", F.lag(ts_col).over(w))
    d = d.withColumn("_inner", F.when(F.col("_prev").isNotNull() & (gap(F.col(ts_col), F.col("_prev")) > gap_us),
                                      F.col(ts_col)))
    d = d.withColumn("_open", F.last("_inner", ignorenulls=True).over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    summary = d.groupBy(*keys, "_b").agg(F.min(ts_col).alias("_first"), F.max(ts_col).alias("_last"),
                                         F.max("_inner").alias("_last_inner"))
    wb = Window.partitionBy(*keys).orderBy("_b")
    prev_last = F.lag("_last").over(wb)
    summary = summary.withColumn(
        "_first_start", F.when(prev_last.isNull() | (gap(F.col("_first"), prev_last) > gap_us), F.col("_first")))
    summary = summary.withColumn("_bucket_start", F.coalesce(F.col("_last_inner"), F.col("_first_start")))
    summary = summary.select(*keys, "_b", "_first_start", F.last("_bucket_start", ignorenulls=True).over(
        wb.rowsBetween(Window.unboundedPreceding, -1)).alias("_carried"))
    d = d.join(summary, [*keys, "_b"], "left")
    return (d.withColumn("session_start", F.coalesce(F.col("_open"), F.col("_first_start"), F.col("_carried")))
            .drop("_b", "_prev", "_inner", "_open", "_first_start", "_carried"))


def with_latest(events: DataFrame, states: DataFrame, keys, at: str, value: str, tie_col: str,
                bucket: str = "hour") -> DataFrame:
    """As-of join: add ``value`` of the latest state of the same ``keys`` that is not after the event.

    ``events`` and ``states`` both have ``keys`` and the time ``at``; of states
    at the same time the one with the largest ``tie_col`` counts.  Events before
    the first state get null, as do events without a key or time.  States must
    have a value.

    Events and states are merged in one sorted pass inside each (key, bucket);
    the last state of earlier buckets comes from a per-bucket summary, so a key
    that holds most events is spread over its buckets.
    """
    keys = list(keys)
    d = events.select("*", F.lit(1).alias("_event")).unionByName(
        states.where(F.col(at).isNotNull()).select(*keys, at, value, F.col(tie_col).alias("_tie"), F.lit(0).alias("_event")),
        allowMissingColumns=True)
    d = _bucketed(d, at, bucket)
    w = Window.partitionBy(*keys, "_b").orderBy(at, "_event", "_tie")
    d = d.withColumn("_seen", F.last(value, ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    last_state = F.max_by(value, F.when(F.col("_event") == 0, F.struct(at, "_tie")))
    wb = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    summary = d.groupBy(*keys, "_b").agg(last_state.alias("_last")).select(
        *keys, "_b", F.last("_last", ignorenulls=True).over(wb).alias("_carried"))
    return (d.where(F.col("_event") == 1).drop(value).join(summary, [*keys, "_b"], "left")
            .select(*events.columns, F.coalesce("_seen", "_carried").alias(value)))


def running_totals(df: DataFrame, keys, at: str, values, width: int) -> DataFrame:
    """Replace each of ``values`` by its sum over all rows of the same ``keys`` up to the row's ``at``.

    ``at`` is a whole number that occurs once per key.  Sums are taken inside
    pieces of ``width`` and carried on from piece to piece.
    """
    keys, values = list(keys), list(values)
    d = reliable_checkpoint(df.withColumn("_b", F.floor(F.col(at) / width)))  # read twice
    upto = Window.partitionBy(*keys, "_b").orderBy(at).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    pieces = d.groupBy(*keys, "_b").agg(*(F.sum(v).alias(f"_{v}") for v in values)).select(
        *keys, "_b", *(F.coalesce(F.sum(f"_{v}").over(before), F.lit(0)).alias(f"_{v}") for v in values))
    return (d.withColumns({v: F.sum(v).over(upto) for v in values}).join(pieces, [*keys, "_b"])
            .withColumns({v: F.col(v) + F.col(f"_{v}") for v in values}).select(*df.columns))


def rank_within(df: DataFrame, group_cols, order_cols, out: str = "rank") -> DataFrame:
    """Row number (bigint, from 1) within ``group_cols`` in the order ``order_cols``.

    A global sort range-partitions the rows by (group, order) from a sample,
    so a hot group is spread over many tasks.  The sorted result is
    checkpointed to freeze its partitioning; each row's global position is its
    index in its partition plus the sizes of the earlier partitions (a table
    with one row per partition), and its rank is that position minus the first
    position of its group (an aggregate, combined map-side).
    """
    group_cols = list(group_cols)
    s = df.orderBy(*[F.col(c) if isinstance(c, str) else c for c in group_cols], *order_cols)
    s = s.withColumn("_pid", F.spark_partition_id()).withColumn("_mid", F.monotonically_increasing_id())
    s = reliable_checkpoint(s)
    sizes = s.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    wo = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_pid", F.coalesce(F.sum("_n").over(wo), F.lit(0)).alias("_off"))
    s = s.join(F.broadcast(offsets), "_pid")  # one row per partition of the sort
    s = s.withColumn("_pos", F.col("_off") + F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33))
    firsts = s.groupBy(*group_cols).agg(F.min("_pos").alias("_first"))
    joined = s.join(firsts.withColumnsRenamed({c: f"_g_{c}" for c in group_cols}),
                    [F.col(c).eqNullSafe(F.col(f"_g_{c}")) for c in group_cols])
    return (joined.withColumn(out, F.col("_pos") - F.col("_first") + 1)
            .drop("_pid", "_mid", "_off", "_pos", "_first", *[f"_g_{c}" for c in group_cols]))
