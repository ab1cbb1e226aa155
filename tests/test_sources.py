"""Readers and writers: exact round trips through files, on rows made up for the tests."""

import datetime as dt
import math

from pyspark.sql import functions as F

from netscope.operators import packets
from netscope.operators.rules import PACKET_FIELDS, errors_column
from netscope.sources import flows_csv, packets_json, sinks, text
from netscope.plans import batch, stores
from tests.compare import rows_of_spark
from tests.test_packets import feed


def _records(spark):
    parsed = packets.parse_packets(feed(spark))
    return parsed.select("line_id", *PACKET_FIELDS, errors_column(PACKET_FIELDS).alias("errors"))


def test_json_lines_round_trip(spark, tmp_dir):
    rec = _records(spark).unionByName(spark.createDataFrame(
        [(99, "é ü 漢", "", None, None, None, [])],
        "line_id long, time string, source string, destination string, flags string, length string, "
        "errors array<map<string,string>>"))
    packets_json.write_json_lines(rec, f"{tmp_dir}/j")
    raw = spark.read.text(f"{tmp_dir}/j").first().value
    assert "null" in raw
    back = packets_json.read_json_lines(spark, f"{tmp_dir}/j", rec.schema)
    assert rows_of_spark(back) == rows_of_spark(rec)


def test_unclosed_and_closed_arrays(spark, tmp_dir):
    rec = _records(spark).drop("line_id")
    packets_json.packets_as_unclosed_array(rec).write.option("lineSep", "\n").text(f"{tmp_dir}/open")
    lines = [r.value for r in spark.read.text(f"{tmp_dir}/open").collect()]
    assert "[" in lines and not any(v.strip().endswith("]") for v in lines)
    got = packets_json.read_packets_json(spark, f"{tmp_dir}/open")
    assert rows_of_spark(got) == rows_of_spark(rec.drop("errors"))
    objs = [r.value for r in rec.select(F.to_json(F.struct(*rec.columns), {"ignoreNullFields": "false"}).alias("value")).collect()]
    closed = "[\n" + ",\n".join(objs) + "\n]\n"
    with open(f"{tmp_dir}/closed.json", "w") as fh:
        fh.write(closed)
    assert rows_of_spark(packets_json.read_packets_json(spark, f"{tmp_dir}/closed.json")) == rows_of_spark(rec.drop("errors"))


def test_series_csv_round_trip(spark, tmp_dir):
    s = spark.createDataFrame([(dt.datetime(2024, 3, 5, 0, 0, i), v) for i, v in
                               enumerate([0.0, 1.0 / 3, 123456789.123, 1e300, float("inf"), 2.5e-9])],
                              "second timestamp, flow_bytes double")
    sinks.write_series_csv(s, f"{tmp_dir}/c")
    header = spark.read.text(f"{tmp_dir}/c").first().value
    assert header == "second,flow_bytes"
    back = sorted((r.second, r.flow_bytes) for r in sinks.read_series_csv(spark, f"{tmp_dir}/c").collect())
    want = sorted((r.second, r.flow_bytes) for r in s.collect())
    assert back == want and math.isinf(back[4][1])


def test_flow_csv_keeps_padding_and_drops_headers(spark, tmp_dir):
    cols = ["flow_id", "src_ip", "src_port", "dst_ip", "dst_port", "protocol", "timestamp", "flow_duration",
            "total_fwd_packets", "total_backward_packets", "total_length_fwd_packets", "total_length_bwd_packets",
            "flow_bytes_per_s", "flow_packets_per_s", "label"]
    titles = [" Flow ID", " Source IP", " Source Port", " Destination IP", " Destination Port", " Protocol",
              " Timestamp", " Flow Duration", " Total Fwd Packets", " Total Backward Packets",
              "Total Length of Fwd Packets", " Total Length of Bwd Packets", "Flow Bytes/s", " Flow Packets/s", " Label"]
    rows = [("f1", "192.0.2.1", "40000", "198.51.100.1", " 443 ", "6", "05/03/2024 10:00:00", "1500", "3", "2",
             "100", "50", " 12.5 ", "3.3", " benign "),
            tuple(titles)]
    df = spark.createDataFrame([r + ("flows-a.csv",) for r in rows], ", ".join(f"{c} string" for c in cols + ["source_file"]))
    flows_csv.write_flow_csv(df, f"{tmp_dir}/csv", dict(zip(cols, titles)))
    got = flows_csv.read_flows(spark, f"{tmp_dir}/csv").collect()
    assert len(got) == 1
    r = got[0]
    assert (r.dst_port, r.flow_bytes_per_s, r.label, r.source_file) == (443, 12.5, "BENIGN", "flows-a.csv")
    assert r.timestamp == dt.datetime(2024, 3, 5, 10, 0)


def test_text_lines_keep_carriage_returns(spark, tmp_dir):
    with open(f"{tmp_dir}/dump.txt", "w", newline="") as fh:
        fh.write("a\r\n\nb c  \n")
    assert [r.value for r in text.text_lines(spark, f"{tmp_dir}/dump.txt").collect()] == ["a\r", "", "b c  "]


def test_message_decoding(spark):
    msgs = spark.createDataFrame([(bytearray(b"s1"), bytearray("x é".encode()), 5, dt.datetime(2024, 3, 5)),
                                  (None, None, 6, dt.datetime(2024, 3, 5))],
                                 "key binary, value binary, offset long, timestamp timestamp")
    got = [(r.key, r.value, r.offset) for r in text.decode_messages(msgs).orderBy("offset").collect()]
    assert got == [("s1", "x é", 5), (None, None, 6)]


def test_packet_store_merge_is_idempotent(spark, tmp_dir):
    lines = feed(spark)
    store = f"{tmp_dir}/store"
    assert batch.upsert_packets(spark, lines, store) == 8
    assert batch.upsert_packets(spark, lines, store) == 0
    assert batch.upsert_packets(spark, lines.where("line_id < 4"), store) == 0
    assert stores.packet_store(spark, store).read().count() == 8


def test_series_store_applies_each_file_once(spark, tmp_dir):
    from tests.test_flows import records

    recs = records(spark).withColumn("source_file", F.when(F.col("flow_id") < "c", "f1").otherwise("f2"))
    store = f"{tmp_dir}/series"
    args = ("2024-03-05 09:00:00", "2024-03-05 09:30:00")
    assert stores.merge_flow_files(spark, recs.where("source_file = 'f2'"), store, *args) == 1
    assert stores.merge_flow_files(spark, recs, store, *args) == 1
    assert stores.merge_flow_files(spark, recs, store, *args) == 0
    got = {r.second.second: r.flow_bytes for r in sinks.SeriesStore(spark, store).read().collect()}
    assert got == {0: 200.0, 1: 250.0, 2: 200.0, 5: 30.0, 6: 30.0}
