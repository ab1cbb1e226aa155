"""Verbose capture files folded into packets (made-up documentation addresses)."""

import datetime as dt

from netscope.operators import verbose
from netscope.operators.rules import Rule

HEADER = "10:00:00.000001 IP (tos 0x0, ttl 64, id 7, offset 0, flags [DF], proto TCP (6), length 60)"
CONT = "    192.0.2.1.40000 > 198.51.100.1.80: Flags [S], cksum 0x1 (correct), length 0"
HEADER2 = "10:00:01.000002 IP (tos 0x0, ttl 63, id 8, offset 0, flags [none], proto UDP (17), length 61)"
FILES = [
    (1, "\n".join([HEADER, CONT, "\tGET / HTTP/1.1", "\tHost: a.test", "\t", "", HEADER2]) + "\n"),
    (2, "\r\n".join(["\tpayload of an earlier file", CONT, "", HEADER, CONT]) + "\r\n"),
    (3, ""),
    (4, None),
]


def files(spark):
    return spark.createDataFrame(FILES, "file_id long, content string")


def test_reassemble(spark):
    got = {(r.file_id, r.seq): r for r in verbose.reassemble_packets(files(spark)).collect()}
    assert set(got) == {(1, 1), (1, 2), (2, 1)}
    p = got[(1, 1)]
    assert p.record == HEADER + " " + CONT[4:]
    assert p.payload == "GET / HTTP/1.1\nHost: a.test\n"
    assert p.complete
    assert got[(1, 2)].complete is False and got[(1, 2)].payload is None
    assert got[(2, 1)].record == HEADER + " " + CONT[4:]


def test_first_length_is_the_ip_length(spark):
    got = {(r.file_id, r.seq): r for r in verbose.verbose_capture_parse(files(spark)).collect()}
    r = got[(1, 1)]
    assert (r.time, r.source, r.destination, r.flags, r.protocol, r.length) == (
        "10:00:00.000001", "192.0.2.1.40000", "198.51.100.1.80", "S", "6", "60")
    assert got[(1, 2)].protocol == "17" and got[(1, 2)].source is None


def test_summary_counts_every_file(spark):
    got = {r.file_id: r for r in verbose.capture_file_summary(files(spark)).collect()}
    assert (got[1].packets, got[1].incomplete, got[1].orphans, got[1].ip_bytes) == (2, 1, 0, 121)
    assert (got[1].first_time, got[1].last_time) == ("10:00:00.000001", "10:00:01.000002")
    assert (got[2].packets, got[2].orphans) == (1, 2)
    assert (got[3].packets, got[3].first_time, got[3].ip_bytes) == (0, None, 0)
    assert (got[4].packets, got[4].orphans) == (0, 0)


def test_protocol_lines_and_ids(spark):
    prot = {(r.file_id, r.line_no): r.protocol for r in verbose.extract_protocol(files(spark)).collect()}
    assert prot == {(1, 1): "6", (1, 7): "17", (2, 4): "6"}
    ids = [r.packet_id for r in verbose.with_packet_id(verbose.reassemble_packets(files(spark))).collect()]
    assert sorted(ids) == ["1-1", "1-2", "2-1"]


def test_rule_set_on_records(spark):
    rules = (Rule("ttl", r"ttl (\d+)"), Rule("start", r"^(\d{2}:\d{2})"))
    got = {(r.file_id, r.seq): (r.ttl, r.start) for r in verbose.verbose_rule_fields(files(spark), rules).collect()}
    assert got[(1, 2)] == ("63", "10:00")


def test_hours_of_files_that_run_past_midnight(spark):
    late, early = HEADER.replace("10:00:00", "23:59:59"), HEADER2.replace("10:00:01", "00:00:01")
    opened = dt.datetime(2024, 3, 5, 23, 50)
    rows = [(1, "a", "f", opened, f"{late}\n{CONT}\n{early}"), (2, "a", "f", opened, f"{late}\n{CONT}\n{early}"),
            (3, "a", "g", dt.datetime(2024, 3, 6, 0, 5), late), (4, "a", "g", opened, None),
            (5, "b", "h", dt.datetime(2024, 3, 5, 22), HEADER.replace("10:00:00.000001", "10:00:00.0")),
            (6, "b", "h", opened, HEADER.replace("10:00:00", "25:00:00"))]
    df = spark.createDataFrame(rows, "file_id long, sensor string, file_name string, opened_at timestamp_ntz, content string")
    got = {(r.sensor, r.hour.strftime("%d %H")): (r.packets, r.ip_bytes) for r in verbose.capture_packets_by_file_hour(df).collect()}
    assert got == {("a", "05 23"): (2, 120), ("a", "06 00"): (1, 61), ("b", "06 10"): (1, 60)}
