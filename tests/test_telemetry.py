"""mpstat snapshots and heartbeat messages (made-up sensors)."""

import datetime as dt

from netscope.operators import telemetry

SNAP_12H = ("Linux 5.0.0 (sensor-1)  01/01/2024  _x86_64_  (1 CPU)\n\n"
            "10:00:02 AM  CPU  %usr %idle\n10:00:02 AM  all  1.50 98.50\n")
SNAP_24H = ("Linux 6.1 (sensor-2) \t2024-01-01 \t_x86_64_\t(4 CPU)\n\n"
            "21:39:38  CPU    %user   %idle\n21:39:38  all    1,00   97,25\nAverage: all 1 2\n")
BAD = "Linux 6.1 (sensor-3)\n\n10:00 CPU %idle\n10:00 all\n"


def test_parse_cpu_snapshots(spark):
    df = spark.createDataFrame([(1, "s1", dt.datetime(2024, 1, 1, 10, 0, 2), SNAP_12H),
                                (2, "s2", dt.datetime(2024, 1, 1, 21, 39, 38), SNAP_24H),
                                (3, "s3", dt.datetime(2024, 1, 1), BAD),
                                (4, "s4", dt.datetime(2024, 1, 1), "mpstat: cannot open /proc/stat\n")],
                               "snapshot_id long, instance string, collected_at timestamp, output string")
    got = {r.snapshot_id: r for r in telemetry.parse_cpu_snapshots(df).collect()}
    assert set(got) == {1, 2}
    assert (got[1].date, got[1].time, got[1].ampm) == ("01/01/2024", "10:00:02", "AM")
    assert got[1].metrics == {"CPU": "all", "usr": "1.50", "idle": "98.50"}
    assert (got[2].date, got[2].ampm, got[2].metrics["idle"]) == (None, None, "97,25")
    usage = {r.instance: r for r in telemetry.cpu_usage_per_minute(
        telemetry.cpu_records(df).where("reason is null")).collect()}
    assert abs(usage["s2"].avg_busy - 2.75) < 1e-9 and usage["s1"].samples == 1


def test_parse_heartbeats_zones(spark):
    rows = [("sensor-1-heartbeat", 0, "Mon Jan  1 10:00:04 UTC 2024: beep"),
            ("sensor-1-heartbeat", 1, "Tue Mar  5 09:15:04 CET 2024: beep\n"),
            ("sensor-2-heartbeat", 0, "Sun Mar 10 10:33:54 EDT 2024: beep"),
            ("sensor-2-heartbeat", 1, "Mon Mar  4 11:56:00 EST 2024: beep"),
            ("sensor-2-heartbeat", 2, "beep"), ("sensor-2-heartbeat", 3, "Mon Mar  4 11:56:00 EST 2024: BEEP"),
            ("sensor-2-heartbeat", 4, ""), ("sensor-2-heartbeat", 5, None)]
    df = spark.createDataFrame(rows, "topic string, kafka_offset long, value string")
    got = {(r.instance, r.kafka_offset): r.ts for r in telemetry.parse_heartbeats(df).collect()}
    assert got == {("sensor-1", 0): dt.datetime(2024, 1, 1, 10, 0, 4),
                   ("sensor-1", 1): dt.datetime(2024, 3, 5, 8, 15, 4),
                   ("sensor-2", 0): dt.datetime(2024, 3, 10, 14, 33, 54),
                   ("sensor-2", 1): dt.datetime(2024, 3, 4, 16, 56, 0)}
    msgs = {r.kafka_offset: r.value for r in telemetry.heartbeat_messages(telemetry.parse_heartbeats(df)).collect()
            if r.topic == "sensor-1-heartbeat"}
    assert msgs[1] == "Tue Mar  5 08:15:04 UTC 2024: beep"
    again = telemetry.parse_heartbeats(telemetry.heartbeat_messages(telemetry.parse_heartbeats(df)))
    assert sorted(r.ts for r in again.collect()) == sorted(got.values())


def test_gaps_and_liveness(spark):
    t0 = dt.datetime(2024, 3, 10, 23, 57)
    beats = spark.createDataFrame([("s1", 0, t0), ("s1", 1, t0), ("s1", 2, t0 + dt.timedelta(seconds=30)),
                                   ("s1", 3, t0 + dt.timedelta(seconds=150))],
                                  "instance string, kafka_offset long, ts timestamp")
    gaps = [(r.gap_start, r.gap_seconds) for r in telemetry.heartbeat_gaps(beats).collect()]
    assert gaps == [(t0 + dt.timedelta(seconds=30), 120.0)]
    sensors = spark.createDataFrame([("s1",), ("s2",)], "sensor string")
    live = {r.sensor: r for r in telemetry.sensor_liveness(beats, sensors).collect()}
    assert (live["s1"].beats, live["s1"].silent) == (3, False)
    assert live["s2"].silent and live["s2"].beats == 0
