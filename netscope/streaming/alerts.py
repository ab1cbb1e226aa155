"""Alerts for silent sensors, kept right while heartbeats stream in, however late.

What is remembered of a sensor are its stretches of presence: runs of beats
that follow each other closely enough.  A beat extends a run, joins two or
starts a new one, so the memory grows with the number of silences, not of beats.
Each batch writes the runs it changed; the alerts are the silences between runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

THRESHOLD_SECONDS = 60.0


def presence_stream(beats: DataFrame, threshold_seconds: float = THRESHOLD_SECONDS) -> DataFrame:
    """``instance, first_beat, last_beat`` of the runs that each batch of ``beats`` changes (update mode).

    A run whose ``last_beat`` is null no longer exists: an earlier one has taken it in.
    """
    longest = int(threshold_seconds * 1_000_000)

    def update(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        firsts, lasts = map(np.array, state.get) if state.exists else (np.zeros(0, dtype=np.int64),) * 2
        before = dict(zip(firsts.tolist(), lasts.tolist()))
        for frame in frames:
            times = frame["micros"].unique()
            firsts, lasts = np.concatenate([firsts, times]), np.concatenate([lasts, times])
            order = np.argsort(firsts, kind="stable")
            firsts, lasts = firsts[order], np.maximum.accumulate(lasts[order])
            opens = np.flatnonzero(np.concatenate([[True], firsts[1:] - lasts[:-1] > longest]))
            firsts, lasts = firsts[opens], lasts[np.concatenate([opens[1:] - 1, [-1]])]
        after = dict(zip(firsts.tolist(), lasts.tolist()))
        state.update((firsts.tolist(), lasts.tolist()))
        changed = [(first, last) for first, last in after.items() if before.get(first) != last]
        changed += [(first, None) for first in before.keys() - after.keys()]
        yield pd.DataFrame({"instance": key[0], "first": pd.Series([c[0] for c in changed], dtype="int64"),
                            "last": pd.Series([c[1] for c in changed], dtype="Int64")})

    runs = (beats.where(F.col("instance").isNotNull() & F.col("ts").isNotNull())
            .select("instance", F.unix_micros("ts").alias("micros")).groupBy("instance")
            .applyInPandasWithState(update, "instance string, first long, last long", "firsts array<long>, lasts array<long>",
                                    "update", GroupStateTimeout.NoTimeout))
    return runs.select("instance", F.timestamp_micros("first").alias("first_beat"), F.timestamp_micros("last").alias("last_beat"))


def silence_alerts(runs: DataFrame, threshold_seconds: float = THRESHOLD_SECONDS) -> DataFrame:
    """``instance, gap_start, gap_end`` of every silence; one that lasts has no end yet.

    A sensor is silent now if its latest beat lies more than the threshold
    before the latest beat of all sensors.
    """
    present = runs.where(F.col("last_beat").isNotNull())
    following = F.lead("first_beat").over(Window.partitionBy("instance").orderBy("first_beat"))
    gaps = present.select("instance", F.col("last_beat").alias("gap_start"), following.alias("gap_end"))
    now = present.agg(F.max("last_beat")).scalar()
    silent = F.unix_micros(now) - F.unix_micros("gap_start") > F.lit(int(threshold_seconds * 1_000_000))
    return gaps.where(F.col("gap_end").isNotNull() | silent)
