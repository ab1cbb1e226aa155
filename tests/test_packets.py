"""Packet line parsing on hand-worked lines (documentation addresses only)."""

import datetime as dt

from pyspark.sql import functions as F

from netscope.functions.endpoints import host_of, port_of
from netscope.operators import packets, reports

T = "10:00:00.000001"
TCP = f"{T} IP 192.0.2.1.40000 > 198.51.100.1.80: Flags [P.], win 512, length 140"
LINES = [
    (1, TCP),
    (2, f"{T} IP 192.0.2.1.40000 > 198.51.100.1.53: 7+ A? host.test. (27)"),
    (3, f"{T} IP 192.0.2.1 > 198.51.100.1: ICMP echo request, id 1, seq 1, length 64"),
    (4, f"{T} ARP, Request who-has 198.51.100.1 tell 192.0.2.1, length 28"),
    (5, f"{T} IP6 2001:db8::1.40000 > 2001:db8::2.443: Flags [S], length 0"),
    (6, TCP[: TCP.index("length") + 7]),
    (7, ""),
    (8, None),
    (1, TCP),  # a redelivered copy of line 1
]


def feed(spark, rows=LINES):
    return spark.createDataFrame(
        [(i, "sensor-a", dt.date(2024, 3, 5), dt.datetime(2024, 3, 5, 10, 0, 1), v) for i, v in rows],
        "line_id long, sensor string, capture_date date, received_at timestamp, value string")


def by_id(df):
    return {r["line_id"]: r for r in df.collect()}


def test_parse_packets_hand_worked(spark):
    got = by_id(packets.parse_packets(feed(spark)))
    assert len(got) == 8
    assert (got[1].time, got[1].source, got[1].destination, got[1].flags, got[1].length) == (
        T, "192.0.2.1.40000", "198.51.100.1.80", "P.", "140")
    assert (got[2].flags, got[2].length) == (None, None)
    assert (got[3].source, got[3].destination, got[3].flags, got[3].length) == ("192.0.2.1", "198.51.100.1", None, "64")
    assert (got[4].source, got[4].destination, got[4].length) == (None, None, "28")
    assert (got[5].source, got[5].destination, got[5].flags) == (None, "2001", "S")
    assert got[6].length == ""
    for i in (7, 8):
        assert all(getattr(got[i], f) is None for f in ("time", "source", "destination", "flags", "length"))


def test_extraction_errors_name_exactly_the_null_fields(spark):
    got = by_id(packets.extraction_errors(feed(spark)))
    assert got[1].errors == []
    assert [list(m.keys())[0] for m in got[2].errors] == ["flags", "length"]
    assert [list(m.keys())[0] for m in got[4].errors] == ["source", "destination", "flags"]
    assert got[6].errors == []
    assert [list(m.keys())[0] for m in got[7].errors] == ["time", "source", "destination", "flags", "length"]
    assert all(list(m.values()) == ["no match"] for r in got.values() for m in r.errors)
    parsed = by_id(packets.parse_packets(feed(spark)))
    for i, r in got.items():
        nulls = [f for f in ("time", "source", "destination", "flags", "length") if getattr(parsed[i], f) is None]
        assert [list(m.keys())[0] for m in r.errors] == nulls


def test_typed_packets_time_and_length(spark):
    got = by_id(packets.typed_packets(feed(spark)))
    assert got[1].ts == dt.datetime(2024, 3, 5, 10, 0, 0, 1)
    assert got[1].length == 140
    assert got[6].length is None
    assert got[7].ts is None


def test_time_of_day_edge_cases(spark):
    rows = [(1, "23:59:59.1234567 IP x"), (2, "24:00:00.000001 IP x"), (3, "12:60:00.5 IP x"), (4, "2024-03-05 08:00:01.5 IP x")]
    got = by_id(packets.typed_packets(feed(spark, rows)))
    assert got[1].ts == dt.datetime(2024, 3, 5, 23, 59, 59, 123456)
    assert got[2].ts is None and got[3].ts is None
    assert got[4].ts == dt.datetime(2024, 3, 5, 8, 0, 1, 500000)


def test_flag_groups(spark):
    flags = [".", "S", "S.", "R", "R.", "P.", "F.", "FP.", "SEW", None]
    df = spark.createDataFrame([(i, f) for i, f in enumerate(flags)], "line_id long, flags string")
    got = [r.g for r in df.orderBy("line_id").select(reports.flag_group(F.col("flags")).alias("g")).collect()]
    assert got == ["A", "S", "S", "R", "R", "P", "F", "FP.", "SEW", None]


def test_hosts_and_ports(spark):
    df = spark.createDataFrame([("10.0.0.1.22",), ("10.0.0.1",), ("2001",), (None,)], "e string")
    got = [(r.h, r.p) for r in df.select(host_of(F.col("e")).alias("h"), port_of(F.col("e")).alias("p")).collect()]
    assert got == [("10.0.0.1", "22"), ("10.0.0.1", None), (None, None), (None, None)]


def test_report_null_groups(spark):
    parsed = packets.parse_packets(feed(spark))
    src = {r.source: r.packets for r in reports.packets_by_source(parsed).collect()}
    assert src[None] == 0 and src["192.0.2.1.40000"] == 3
    pairs = {(r.destination, r.source): r.packets for r in reports.packets_by_pair(parsed).collect()}
    assert pairs[("2001", None)] == 1
    assert reports.record_counts(feed(spark)).first().asDict() == {"rows": 9, "packets": 8}


def test_filter_traffic_drops_own_ssh(spark):
    rows = [(1, f"{T} IP 10.250.0.10.2222 > 192.0.2.9.5000: Flags [P.], length 10"),
            (2, f"{T} IP 192.0.2.9.5000 > 10.250.0.10.2222: Flags [.], length 0"),
            (3, f"{T} IP 10.250.0.10.22 > 192.0.2.9.5000: Flags [.], length 0"),
            (4, "")]
    sensors = spark.createDataFrame([("sensor-a", "10.250.0.10", 2222)], "sensor string, mgmt_ip string, ssh_port int")
    typed = packets.typed_packets(feed(spark, rows))
    assert sorted(r.line_id for r in packets.filter_traffic(typed, sensors).collect()) == [3, 4]
    share = packets.own_traffic_share(typed, sensors).first()
    assert (share.packets, share.own) == (4, 2) and share.share == 0.5
