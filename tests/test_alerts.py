"""Alerts for silent sensors against brute force, whatever the order of the beats (made up for the tests)."""

import random
from datetime import datetime, timedelta

from netscope.streaming.alerts import presence_stream, silence_alerts
from netscope.streaming.sinks import Changelog, drain_once

SCHEMA = "instance string, kafka_offset long, ts timestamp"
T0 = datetime(2024, 3, 5)


def brute_force(beats):
    found, latest = set(), max(ts for _, _, ts in beats)
    for sensor in {s for s, _, _ in beats}:
        times = sorted({ts for s, _, ts in beats if s == sensor})
        found |= {(sensor, a, b) for a, b in zip(times, times[1:]) if b - a > timedelta(seconds=60)}
        if latest - times[-1] > timedelta(seconds=60):
            found.add((sensor, times[-1], None))
    return found


def test_alerts_follow_late_beats_across_restarts(spark, tmp_dir):
    rnd = random.Random(7)
    beats = [(s, i, T0 + timedelta(seconds=20 * rnd.randrange(300))) for i in range(160) for s in ("s1", "s2")]
    beats += [("gone", 1, T0), ("s1", 900, T0 + timedelta(hours=3))]
    rnd.shuffle(beats)
    log, arrived = Changelog(f"{tmp_dir}/runs"), []
    for start in range(0, len(beats), 60):
        arrived += beats[start:start + 60]
        spark.createDataFrame(beats[start:start + 60], SCHEMA).repartition(3).write.mode("append").parquet(f"{tmp_dir}/in")
        stream = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 2).parquet(f"{tmp_dir}/in")
        drain_once(presence_stream(stream).writeStream.outputMode("update").foreachBatch(log).option("checkpointLocation", f"{tmp_dir}/ck"))
        # The alerts are right after every part, also while a silence lasts.
        got = silence_alerts(log.read(spark, ["instance", "first_beat"])).collect()
        assert len(got) == len(set(got)) and {tuple(r) for r in got} == brute_force(arrived)
