"""Skew-safe order operators against brute-force results on made-up rows."""

import datetime as dt
import random

import numpy as np
from pyspark.sql import functions as F

from netscope.operators.graph import connected_components
from netscope.operators.ordered import rank_within, sessions, with_next

BASE = dt.datetime(2024, 3, 5)


def _events(n=3000, seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        key = "hot" if rnd.random() < 0.5 else f"k{rnd.randint(1, 20)}"
        ts = BASE + dt.timedelta(seconds=rnd.randint(0, 3 * 86400), microseconds=rnd.randint(0, 999999))
        rows.append((key, ts, i))
    return rows


def test_sessions_match_brute_force(spark):
    rows = _events()
    df = spark.createDataFrame(rows, "k string, ts timestamp, id long")
    got = {(r.k, r.id): r.session_start for r in sessions(df, ["k"], "ts", "id", 1800.0, bucket="hour").collect()}
    want = {}
    for key in {r[0] for r in rows}:
        start = prev = None
        for _, ts, i in sorted((r for r in rows if r[0] == key), key=lambda r: (r[1], r[2])):
            if prev is None or (ts - prev).total_seconds() > 1800:
                start = ts
            want[(key, i)] = start
            prev = ts
    assert got == want


def test_with_next_matches_brute_force(spark):
    rows = _events()
    df = spark.createDataFrame(rows, "k string, ts timestamp, id long").select("k", "ts").distinct()
    got = {(r.k, r.ts): r.nxt for r in with_next(df, ["k"], "ts", "nxt").collect()}
    for key in {r[0] for r in rows}:
        ts = sorted({r[1] for r in rows if r[0] == key})
        for a, b in zip(ts, ts[1:] + [None]):
            assert got[(key, a)] == b


def test_rank_within_matches_brute_force(spark):
    rnd = random.Random(3)
    rows = [("hot" if rnd.random() < 0.6 else f"d{rnd.randint(1, 9)}", f"s{i}", rnd.randint(1, 5)) for i in range(2000)]
    rows.append(("d1", None, 5))
    df = spark.createDataFrame(rows, "d string, s string, n long").repartition(7)
    got = {(r.d, r.s): r.rank for r in rank_within(df, ["d"], [F.desc("n"), F.col("s").asc_nulls_last()]).collect()}
    for d in {r[0] for r in rows}:
        ordered = sorted((r for r in rows if r[0] == d), key=lambda r: (-r[2], r[1] is None, r[1] or ""))
        for pos, r in enumerate(ordered, 1):
            assert got[(d, r[1])] == pos


def test_connected_components_match_union_find(spark):
    rnd = random.Random(5)
    vertices = [f"h{i:03d}" for i in range(200)]
    edges = [(rnd.choice(vertices), rnd.choice(vertices)) for _ in range(150)]
    edges += [(f"c{i}", f"c{i + 1}") for i in range(30)]  # a long chain
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    all_v = sorted({v for e in edges for v in e})
    members = {}
    for v in all_v:
        members.setdefault(find(v), []).append(v)
    want = {v: min(members[find(v)]) for v in all_v}
    e = spark.createDataFrame(edges, "a string, b string")
    v = e.select(F.col("a").alias("v")).unionByName(e.select(F.col("b").alias("v")))
    got = {r.vertex: r.component for r in connected_components(e, v).collect()}
    assert got == want
