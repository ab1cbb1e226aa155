"""Traffic reports on a handful of made-up packets, with results worked out by hand."""

import datetime as dt

import pytest

from netscope.operators import approx, packets, reports

A, B, C, HOST = "192.0.2.1.40000", "198.51.100.1.80", "198.51.100.1.443", "192.0.2.1"


def at(minute, second, micros=0):
    return dt.datetime(2024, 3, 5, 10, minute, second, micros)


@pytest.fixture(scope="module")
def typed(spark):
    return spark.createDataFrame([
        (1, "a", at(0, 0, 100), A, B, "S", 0),
        (2, "a", at(0, 0, 900), B, A, "S.", 10),
        (3, "a", at(0, 1), A, B, "P.", 140),
        (4, "b", at(1, 0), A, C, ".", 52),
        (5, "b", None, A, B, ".", None),
        (6, "b", at(1, 30), HOST, None, None, 64),
    ], "line_id long, sensor string, ts timestamp, source string, destination string, flags string, length long")


def rows(df):
    return {tuple(r) for r in df.collect()}


def test_bytes_by_second_and_flag(typed):
    assert rows(reports.bytes_by_second_flag(typed)) == {
        (at(0, 0), "S", 10), (at(0, 1), "P", 140), (at(1, 0), "A", 52), (None, "A", None), (at(1, 30), None, 64)}
    assert rows(reports.cross_filter(typed, [A], [B])) == {(at(0, 0), "S", 0), (at(0, 1), "P", 140), (None, "A", None)}
    assert rows(reports.cross_filter(typed)) == rows(reports.bytes_by_second_flag(typed))


def test_dashboard_sheets(typed):
    assert rows(reports.dashboard_sheets(typed)) == {
        ("source", A, None, 4), ("source", B, None, 1), ("source", HOST, None, 1),
        ("destination", B, None, 3), ("destination", A, None, 1), ("destination", C, None, 1), ("destination", None, None, 0),
        ("pair", B, A, 3), ("pair", A, B, 1), ("pair", C, A, 1),
        ("length", "2024-03-05 10:00:00", "S", 10), ("length", "2024-03-05 10:00:01", "P", 140),
        ("length", "2024-03-05 10:01:00", "A", 52), ("length", None, "A", None), ("length", "2024-03-05 10:01:30", None, 64)}


def test_hosts_ports_and_pairs(typed):
    assert rows(reports.bytes_by_host(typed)) == {(HOST, 5, 1, 256, 10), ("198.51.100.1", 1, 4, 10, 192)}
    assert rows(reports.packets_by_service_port(typed)) == {("80", 3, 140, 1), ("40000", 1, 10, 1), ("443", 1, 52, 1)}
    assert rows(reports.pair_bytes(typed)) == {
        (A, B, 3, 140, at(0, 0, 100), at(0, 1)), (B, A, 1, 10, at(0, 0, 900), at(0, 0, 900)), (A, C, 1, 52, at(1, 0), at(1, 0))}
    assert rows(reports.flag_mix_by_destination(typed)) == {
        (B, "S", 1, 1 / 3), (B, "P", 1, 1 / 3), (B, "A", 1, 1 / 3), (A, "S", 1, 1.0), (C, "A", 1, 1.0)}
    assert rows(reports.packets_per_minute_by_sensor(typed)) == {("a", at(0, 0), 3, 150), ("b", at(1, 0), 2, 116)}


def test_rankings_break_ties_by_name(typed):
    assert rows(reports.top_endpoints(reports.packets_by_source(typed), "source", 2)) == {(1, A, 4), (2, HOST, 1)}
    more = typed.unionByName(typed.where("line_id = 2").selectExpr("line_id", "sensor", "ts", f"'{HOST}' source", "destination", "flags", "length"))
    assert rows(reports.ranked_pairs(reports.packets_by_pair(more))) == {(B, A, 3, 1), (A, HOST, 1, 1), (A, B, 1, 2), (C, A, 1, 1)}
    assert [(r.rn, r.line_id) for r in packets.first_packets(typed, 2).collect()] == [(1, 1), (2, 2)]


def test_estimates(typed):
    assert rows(approx.approx_distinct_sources_per_minute(typed)) == {(at(0, 0), 2.0), (at(1, 0), 2.0)}
    assert rows(approx.approx_top_destinations(typed, 0.3)) == {(B, 3.0, 0.5)}
