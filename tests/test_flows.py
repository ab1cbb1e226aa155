"""Flow typing, spreading and the dense throughput series on hand-worked flows (made up for the tests)."""

import datetime as dt
import math

from pyspark.sql import functions as F

from netscope.operators import flows

HEADER = [" Flow ID", " Timestamp", " Flow Duration", "Flow Bytes/s", "x.csv"]
ROWS = [
    ("a", "05/03/2024 09:00:00", "2000", "300"),
    ("b", "05/03/2024 09:00:01", "500", "100"),
    ("c", "05/03/2024 09:00:05", "1500", "40"),
    ("d", "05/03/2024 09:00:02", "0", "Infinity"),
    ("e", "05/03/2024 09:00:03", "-1", "10"),
    ("f", "05/03/2024 09:00:04", "1000", "NaN"),
    ("g", "06/03/2024 00:00:00", "1000", "10"),
    ("h", "5/3/2024 9:00", " 7 ", " n/a "),
    ("i", "2024-03-05T09:00:00", "1000", "1"),
    ("j", "05/03/2024 09:00:06", "", "1e2"),
]


def records(spark):
    rows = [(r[0], r[1], r[2], r[3], "x.csv") for r in ROWS] + [tuple(HEADER)]
    return spark.createDataFrame(rows, "flow_id string, timestamp string, flow_duration string, "
                                       "flow_bytes_per_s string, source_file string")


def test_typed_flows(spark):
    got = {r.flow_id: r for r in flows.typed_flows(records(spark)).collect()}
    assert got["a"].timestamp == dt.datetime(2024, 3, 5, 9, 0, 0)
    assert got["h"].timestamp == dt.datetime(2024, 3, 5, 9, 0) and got["h"].flow_duration == 7
    assert got["h"].flow_bytes_per_s is None
    assert got["i"].timestamp is None and got[" Flow ID"].timestamp is None
    assert math.isinf(got["d"].flow_bytes_per_s) and math.isnan(got["f"].flow_bytes_per_s)
    assert got["j"].flow_duration is None and got["j"].flow_bytes_per_s == 100.0


def test_series_hand_worked(spark):
    series = flows.flow_bytes_per_second(flows.typed_flows(records(spark)),
                                         "2024-03-05 09:00:00", "2024-03-05 09:30:00")
    got = [(r.second, r.flow_bytes) for r in series.orderBy("second").collect()]
    assert [v for _, v in got] == [200.0, 250.0, 200.0, 0.0, 0.0, 30.0, 30.0]
    assert got[0][0] == dt.datetime(2024, 3, 5, 9, 0, 0)
    assert sum(v for _, v in got) == 710.0


def test_spread_conserves_bytes(spark):
    intervals = flows.flow_intervals(flows.typed_flows(records(spark)), "2024-03-05 09:00:00", "2024-03-05 09:30:00")
    shares = flows.spread_flows(intervals)
    per_flow = {r.flow_id: r.s for r in shares.groupBy("flow_id").sum("share").withColumnRenamed("sum(share)", "s").collect()}
    assert per_flow == {"a": 600.0, "b": 50.0, "c": 60.0, "d": 0.0}


def test_rejects_reasons(spark):
    got = {r.flow_id: r.reason for r in flows.flow_rejects(records(spark), "2024-03-05 09:00:00",
                                                            "2024-03-05 09:30:00").collect()}
    assert got == {"e": "backward", "f": "missing rate", "h": "missing rate", "i": "bad timestamp",
                   "j": "bad duration", " Flow ID": "bad timestamp"}


def test_normalize_names(spark):
    assert flows.normalize_name(" Flow Bytes/s") == "flow_bytes_per_s"
    assert flows.normalize_name("Total Length of Fwd Packets") == "total_length_of_fwd_packets"
    assert flows.column_name(" Source IP") == "src_ip"


def test_timestamp_gaps(spark):
    got = [(r.timestamp, r.gap_seconds) for r in flows.timestamp_gaps(flows.typed_flows(records(spark)))
           .orderBy("timestamp").collect()]
    assert got[0] == (dt.datetime(2024, 3, 5, 9, 0, 0), 1.0)
    assert got[-1][1] is None and len(got) == 8


def test_range_of_backward_flows_and_oversized_durations(spark):
    # Made-up flows: one of a second, one that ends before it starts, one longer than any timestamp can hold.
    rows = [("a", "2024-03-05 10:00:05", 1000, 10.0), ("b", "2024-03-05 10:00:03", -2000, 5.0), ("c", "2024-03-05 10:00:00", 2**62, 5.0)]
    typed = spark.createDataFrame(rows, "flow_id string, t string, flow_duration long, flow_bytes_per_s double").selectExpr(
        "flow_id", "timestamp(t) timestamp", "flow_duration", "flow_bytes_per_s")
    series = flows.flow_bytes_per_second(typed, "2024-03-05", "2024-03-06").orderBy("second").collect()
    assert [(r.second.second, r.flow_bytes) for r in series] == [(3, 0.0), (4, 0.0), (5, 5.0), (6, 5.0)]


def test_long_and_backward_flows(spark):
    rows = [("long", dt.datetime(2024, 3, 5, 22), 3 * 86_400_000 - 1000, 2.0), ("back", dt.datetime(2024, 3, 5, 23), -7_200_000, 1.0)]
    typed = spark.createDataFrame(rows, "flow_id string, timestamp timestamp, flow_duration long, flow_bytes_per_s double")
    series = flows.flow_bytes_per_second(typed).agg(F.count("second"), F.min("second"), F.sum("flow_bytes"), F.max("flow_bytes")).first()
    n = 3 * 86_400
    assert series[:2] == (n, dt.datetime(2024, 3, 5, 22)) and abs(series[2] - 2.0 * (n - 1)) < 1e-3 and series[3] == 2.0 * (n - 1) / n
    only = flows.flow_bytes_per_second(typed.where("flow_id = 'back'"))
    assert only.count() == 0
