"""Jobs on stored packets and reports, on rows made up for the tests."""

import random
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from netscope.operators import flows
from netscope.operators.attacks import score_flow_attacks
from netscope.operators.rules import InvalidRuleSet
from netscope.plans import batch, stores
from netscope.sources.sinks import SeriesStore
from netscope.streaming.sinks import Changelog

RULES = [("terse", 1, "time", r"(\d{2}:\d{2}:\d{2}\.\d+)"), ("terse", 2, "source", r"IP6? (\S+) >"), ("terse", 3, "destination", r"> (\S+?):\s"),
         ("terse", 4, "flags", r"Flags \[([^\]]*)\]"), ("terse", 5, "length", r"length (\d+)"), ("bad", 1, "time", "no group")]


def test_only_chosen_dates_are_extracted_anew(spark, tmp_dir):
    value = "10:00:00.5 IP6 2001:db8::1.5 > 2001:db8::2.443: Flags [S], length 9"
    lines = spark.createDataFrame([(i, "s1", date(2024, 3, 5 + i // 2), datetime(2024, 3, 9), value) for i in range(4)],
                                  "line_id long, sensor string, capture_date date, received_at timestamp, value string")
    rules = spark.createDataFrame(RULES, "rule_set string, position int, name string, pattern string")
    batch.upsert_packets(spark, lines, tmp_dir + "/p")
    store = stores.packet_store(spark, tmp_dir + "/p")
    before = store.latest()[1]["folders"]
    with pytest.raises(InvalidRuleSet):
        stores.reextract_dates(store, lines, rules, "bad")
    assert store.latest()[1]["folders"] == before
    for _ in range(2):  # a second run changes nothing, nor does a date without packets or a line that is gone
        stores.reextract_dates(store, lines.where("line_id <> 3"), rules, dates=("2024-03-06", "2023-01-01"))
        got = {r.line_id: (r.ts, r.source, r.destination, r.length) for r in store.read().collect()}
        at = lambda day: datetime(2024, 3, day, 10, 0, 0, 500000)
        assert got == {0: (at(5), None, "2001", 9), 1: (at(5), None, "2001", 9),
                       2: (at(6), "2001:db8::1.5", "2001:db8::2.443", 9), 3: (at(6), None, "2001", 9)}
    assert store.latest()[1]["folders"]["capture_date=2024-03-05"] == before["capture_date=2024-03-05"]


def test_folded_reports_read_the_same(spark, tmp_dir):
    log, keys = Changelog(tmp_dir + "/r"), ["k"]
    part = lambda n, rows: log(spark.createDataFrame(rows, "k string, v int"), n)
    part(0, [("a", 1), ("b", 1), (None, 5)])
    part(1, [("a", 2)])
    part(1, [("a", 99)])  # a retried batch
    rows = lambda: {r.k: r.v for r in log.read(spark, keys).collect()}
    assert rows() == {"a": 2, "b": 1, None: 5}
    first, second = (stores.compact_reports(spark, {"x": (log, keys)}).first() for _ in range(2))
    assert tuple(first) == ("x", 3, 3, 4, 3) and tuple(second) == ("x", 3, 3, 3, 3) and rows() == {"a": 2, "b": 1, None: 5}
    part(2, [("b", 7), ("c", 1)])
    assert rows() == {"a": 2, "b": 7, "c": 1, None: 5}


def test_flow_files_count_once_as_they_land(spark, tmp_dir):
    record = {"flow_id": "f", "timestamp": "05/03/2024 10:00:00", "flow_duration": "0", "flow_bytes_per_s": "0"}

    def land(name, folder, rate):
        row = {**record, "flow_duration": "999", "flow_bytes_per_s": str(rate)}
        rows = spark.range(1).select(*(F.lit(row.get(c)).cast("string").alias(c) for c in flows.FLOW_COLUMNS), F.lit(name).alias("source_file"))
        batch.write_flow_csv(rows, f"{tmp_dir}/spool/{folder}")

    def run():
        stores.merge_flow_spool(spark, tmp_dir + "/spool", tmp_dir + "/series", tmp_dir + "/ck")
        return [round(r.flow_bytes, 3) for r in SeriesStore(spark, tmp_dir + "/series").read().collect()]

    land("a b.csv", "1", 1000)
    land("a b.csv", "2", 1000)  # landed twice before the first run
    assert run() == [999.0]
    land("a b.csv", "3", 1000)
    land("c.csv", "4", 500)
    assert run() == [1498.5] == run()


def test_attacks_score_higher_whatever_their_labels(spark):
    rnd = random.Random(3)
    rows = []
    for i in range(1200):
        scan = i % 10 == 0
        rows.append((f"f{i}", datetime(2024, 3, 7) + timedelta(minutes=4 * i), "PORT_SCAN" if scan else "BENIGN",
                     rnd.randrange(5) if scan else rnd.choice([None, 300, 5000]), rnd.randrange(1000, 9999) if scan else 443,
                     float("inf") if i % 7 == 0 else 5.0))
    table = spark.createDataFrame(rows, "flow_id string, timestamp timestamp, label string, flow_duration long, dst_port long, flow_bytes_per_s double")
    for c in flows.FLOW_COLUMNS:
        if c not in table.columns:
            table = table.withColumn(c, F.lit(None).cast("double" if c in flows.RATE_COLUMNS else "long"))
    got = {r.flow_id: r for r in score_flow_attacks(table).collect()}
    later = {r[0] for r in rows if r[1] >= datetime(2024, 3, 9)}
    assert got.keys() == later and all(0 <= r.score <= 1 for r in got.values())
    assert min(r.score for r in got.values() if r.label != "BENIGN") > max(r.score for r in got.values() if r.label == "BENIGN")
    hidden = table.withColumn("label", F.when(F.col("timestamp") >= "2024-03-09", "OTHER").otherwise(F.col("label")))
    assert {r.flow_id: r.score for r in score_flow_attacks(hidden).collect()} == {k: r.score for k, r in got.items()}
    assert {r.score for r in score_flow_attacks(table.where("label = 'BENIGN'")).collect()} == {0.0}
