"""Scans and packets of attacks against brute force, on packets made up for the tests."""

import random
from datetime import datetime, timedelta

from netscope.operators.attacks_on_packets import label_attack_packets, scanning_hosts
from netscope.operators.ordered import running_totals

T0 = datetime(2024, 3, 5)
PACKET = "line_id long, sensor string, ts timestamp, source string, destination string, flags string"


def made_up_packets(n, seed):
    rnd = random.Random(seed)
    time = lambda: T0 + timedelta(minutes=5 * rnd.randrange(100), seconds=rnd.choice([0, 0, 1]))
    rows = [(i, "s1", time(), f"10.0.0.{rnd.randrange(3)}.{rnd.randrange(9)}", f"10.0.1.{rnd.randrange(4)}.{rnd.randrange(5)}",
             rnd.choice(["S", "S", "S."])) for i in range(n)]
    return rows + [(900, "s1", None, "10.0.0.1.5", "10.0.1.1.5", "S"), (901, "s1", T0, "10.0.0.1", "10.0.1.1.5", "S"), (902, "s1", T0, None, None, None)]


def test_running_totals(spark):
    rows = [(k, 7 * i, i % 5 - 2) for i in range(60) for k in "ab"]
    got = running_totals(spark.createDataFrame(rows, "k string, at long, v long"), ["k"], "at", ["v"], width=50).collect()
    assert {(r.k, r.at): r.v for r in got} == {(k, t): sum(v for j, u, v in rows if j == k and u <= t) for k, t, _ in rows}


def test_scans_equal_brute_force(spark):
    rows = made_up_packets(400, 4)
    tries = [(s.rsplit(".", 1)[0], d, t) for _, _, t, s, d, f in rows if f == "S" and t and s.count(".") == 4]
    want = {}
    for host, _, start in tries:
        inside = [d for h, d, t in tries if h == host and start <= t < start + timedelta(hours=1)]
        best = (len(set(inside)), -start.timestamp(), start, len(inside))
        want[host] = max(want.get(host, best), best)
    got = {r.host: (r.services, r.window_start, r.attempts) for r in scanning_hosts(spark.createDataFrame(rows, PACKET)).collect()}
    assert got == {host: (n, start, tried) for host, (n, _, start, tried) in want.items()} and len(got) == 3


def test_attacked_packets_equal_brute_force(spark):
    rnd = random.Random(8)
    rows = made_up_packets(300, 5)
    flows = [(T0 + timedelta(minutes=5 * rnd.randrange(100)), f"10.0.{i % 2}.{rnd.randrange(3)}", f"10.0.{1 - i % 2}.{rnd.randrange(3)}",
              rnd.choice([None, -1, 0, 240_000, 7_200_000]), rnd.choice(["SCAN", "FLOOD", "BENIGN", "", None])) for i in range(60)]
    flows += flows[:20] + [(None, "10.0.0.1", "10.0.1.1", 1, "SCAN"), (T0, None, "10.0.1.1", 1, "SCAN")]
    host = lambda e: ".".join(e.split(".")[:4])
    want = {}
    for line, _, ts, source, destination, _ in rows:
        if ts and source:
            want[line] = sorted({label for start, a, b, ms, label in flows if start and a and label and label != "BENIGN"
                                 and {a, b} == {host(source), host(destination)}
                                 and start <= ts < start + timedelta(milliseconds=max(ms or 0, 0), seconds=60)})
    table = spark.createDataFrame(flows, "timestamp timestamp, src_ip string, dst_ip string, flow_duration long, label string")
    got = {r.line_id: r.attacks for r in label_attack_packets(spark.createDataFrame(rows, PACKET), table).collect()}
    assert got == want and sum(map(bool, want.values())) > 10
