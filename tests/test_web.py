"""Requests and responses in verbose captures; all packets are made up for the tests."""

import random

from netscope.operators.web import http_exchange_log

HEADER = "10:00:00.000001 IP (tos 0x0, ttl 64, id 7, offset 0, flags [DF], proto TCP (6), length 60)"
A, B, C = "192.0.2.1.40000", "192.0.2.2.40000", "198.51.100.1.80"


def packet(source, destination, *payload):
    way = [f"    {source} > {destination}: Flags [P.], length 9"] if source else []
    return "\n".join([HEADER, *way, *("\t" + line for line in payload)])


def log(spark, *files):
    rows = [(i, "\n".join(packets)) for i, packets in enumerate(files)]
    return sorted(map(tuple, http_exchange_log(spark.createDataFrame(rows, "file_id long, content string")).collect()), key=str)


def test_requests_with_their_answers(spark):
    got = log(spark, [
        packet(C, A, "HTTP/1.1 500 too early"),
        packet(A, C, "GET /a HTTP/1.1", "Accept: x", "hOST:  a.test ", "", "Host: body"),
        packet(B, C, "POST /b HTTP/1.0", "", "Host: body"),
        packet(A, C, "GET /with space HTTP/1.1"),
        packet(C, B, "HTTP/1.1 404"),
        packet(C, A, "HTTP/1.1 2000"),
        packet(C, A, "HTTP/1.1 200 OK"),
        packet(None, None, "GET /c HTTP/1.1"),
        packet(None, None, "HTTP/1.1 204 No Content"),
    ], [packet(A, C, "plain text"), packet(A, C)])
    assert got == sorted([
        (0, None, 1, A, C, None, None, None, 500),
        (0, 2, 7, A, C, "GET", "/a", "a.test", 200),
        (0, 3, 5, B, C, "POST", "/b", None, 404),
        (0, 8, None, None, None, "GET", "/c", None, None),
        (0, None, 9, None, None, None, None, None, 204),
    ], key=str)


def test_matching_equals_a_queue(spark):
    rnd, files, want = random.Random(3), [], []
    for file_id in range(30):
        packets, waiting = [], {A: [], B: []}
        for seq in range(1, 40):
            client = rnd.choice((A, B))
            if rnd.random() < 0.5:
                packets.append(packet(client, C, "GET / HTTP/1.1"))
                waiting[client].append(seq)
            else:
                packets.append(packet(C, client, "HTTP/1.1 200 OK"))
                want.append((file_id, waiting[client].pop(0) if waiting[client] else None, seq))
        want += [(file_id, seq, None) for left in waiting.values() for seq in left]
        files.append(packets)
    assert sorted((r[:3] for r in log(spark, *files)), key=str) == sorted(want, key=str)
