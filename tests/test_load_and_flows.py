"""Packets next to CPU load, and packets as flows, on rows made up for the tests."""

import random
from datetime import date, datetime, timedelta

from netscope.operators import flows
from netscope.operators.ordered import with_latest
from netscope.plans import batch
from netscope.sources.flows_csv import read_flow_text

T0 = datetime(2024, 3, 5, 23, 30)


def test_latest_state_equals_brute_force(spark):
    rnd = random.Random(2)
    at = lambda: T0 + timedelta(minutes=10 * rnd.randrange(40))  # many ties, and hours without a state
    states = [(k, at(), float(i), i) for i in range(25) for k in "ab"] + [("a", None, 99.0, 99)]
    events = [(i, rnd.choice("abc"), at()) for i in range(400)] + [(900, "a", T0 - timedelta(days=3)), (901, "a", None), (902, None, T0)]
    got = with_latest(spark.createDataFrame(events, "n int, k string, at timestamp"),
                      spark.createDataFrame(states, "k string, at timestamp, v double, tie int"), ["k"], "at", "v", "tie")
    want = {}
    for n, k, t in events:
        seen = [(s, tie, v) for key, s, v, tie in states if key == k and s and t and s <= t]
        want[n] = max(seen)[2] if seen else None
    assert {r.n: r.v for r in got.collect()} == want and got.columns == ["n", "k", "at", "v"]


def snapshot(number, minute, idle):
    text = f"Linux 5 (x) \t03/05/2024 \t_x86_64_\t(4 CPU)\n\n10:00:00 CPU %usr %idle\n10:00:00 all 1.0 {idle}"
    return number, "s1", datetime(2024, 3, 5, 10, minute), text


def test_packets_become_flows_that_can_be_read(spark, tmp_dir):
    at = lambda s: datetime(2024, 3, 5, 10) + timedelta(seconds=s)
    client, server = "10.0.0.9.50000", "10.0.0.1.80"
    rows = [(1, "s1", at(0), client, server, 10), (2, "s1", at(0), server, client, 100), (3, "s1", at(120), client, server, None),
            (4, "s1", at(240.5), server, client, 7), (5, "s2", at(1), client, server, 5), (6, "s1", at(2), "10.0.0.9", server, 1),
            (7, "s1", None, client, server, 1), (8, "s1", at(3), server, server, 4)]
    packets = spark.createDataFrame(rows, "line_id long, sensor string, ts timestamp, source string, destination string, length long")
    found = flows.flows_from_packets(packets)
    assert sorted(tuple(r) for r in found.collect()) == sorted([
        ("s1", client, server, at(0), 120000, 2, 1, 10, 100, 110 * 1000 / 120000), ("s1", server, client, at(240.5), 0, 1, 0, 7, 0, None),
        ("s2", client, server, at(1), 0, 1, 0, 5, 0, None), ("s1", server, server, at(3), 0, 1, 0, 4, 0, None)], key=lambda r: r[:4])
    batch.write_packet_flows(found, f"{tmp_dir}/flows")
    series = flows.flow_bytes_per_second(flows.typed_flows(read_flow_text(spark, f"{tmp_dir}/flows"))).collect()
    assert len(series) == 121 and abs(sum(r.flow_bytes for r in series) - 110) < 1e-6
