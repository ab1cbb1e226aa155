"""Streams equal their batch twins; restarts and retries neither lose nor repeat rows."""

import datetime as dt
import os

from pyspark.sql import functions as F

from netscope.operators import packets, reports
from netscope.streaming import jobs, restart
from netscope.streaming.sinks import BatchFolders, Changelog, drain_report, file_sink, read_batch_folders, run
from tests.compare import rows_of_spark

SCHEMA = "line_id long, sensor string, capture_date date, received_at timestamp, value string"


def made_up_feed():
    """Capture lines invented for the test: three arrival days, copies, a late line, junk."""
    rows = []
    for i in range(300):
        day = dt.date(2024, 3, 4 + i // 100)
        ts = f"{(i * 7) % 24:02d}:{i % 60:02d}:{(i * 13) % 60:02d}.{i:06d}"
        flags = [".", "P.", "S", "F.", "FP."][i % 5]
        value = f"{ts} IP 192.0.2.{i % 9}.4{i % 3}000 > 198.51.100.{i % 4}.443: Flags [{flags}], length {i % 50}"
        if i % 37 == 0:
            value = "" if i % 2 else None
        arrival = dt.datetime(day.year, day.month, day.day, 23, 0) + dt.timedelta(seconds=i)
        rows.append((i, f"s{i % 3}", day, arrival, value))
    rows.append((5, "s2", dt.date(2024, 3, 4), dt.datetime(2024, 3, 4, 23, 0, 5), rows[5][4]))  # copy
    rows.append((1000, "s1", dt.date(2024, 3, 4), dt.datetime(2024, 3, 6, 12, 0),
                 "01:00:00.5 IP 192.0.2.1.1 > 198.51.100.1.443: Flags [P.], length 7"))  # two days late
    return rows


def spool(spark, path, rows):
    """Write rows as one Parquet write per arrival day, so files land in arrival order."""
    df = spark.createDataFrame(rows, SCHEMA)
    for d in sorted({r[3].date() for r in rows}):
        df.where(F.to_date("received_at") == F.lit(d)).coalesce(1).write.mode("append").parquet(path)


def test_restart_equals_one_run(spark, tmp_dir):
    rows = made_up_feed()
    first = [r for r in rows if r[3].date() <= dt.date(2024, 3, 5)]
    rest = [r for r in rows if r[3].date() > dt.date(2024, 3, 5)]
    spool(spark, f"{tmp_dir}/spool", first)
    restart.drain_packet_spool(spark, f"{tmp_dir}/spool", spark.createDataFrame([], SCHEMA).schema,
                               f"{tmp_dir}/out", f"{tmp_dir}/ck", files_per_trigger=1)
    spool(spark, f"{tmp_dir}/spool", rest)
    restart.drain_packet_spool(spark, f"{tmp_dir}/spool", spark.createDataFrame([], SCHEMA).schema,
                               f"{tmp_dir}/out", f"{tmp_dir}/ck", files_per_trigger=1)
    got = spark.read.parquet(f"{tmp_dir}/out")
    want = jobs.packet_stream(spark.createDataFrame(rows, SCHEMA))
    assert got.count() == len(rows)
    assert rows_of_spark(got.select(*want.columns)) == rows_of_spark(want)


def _stream(spark, path):
    return spark.readStream.schema(spark.createDataFrame([], SCHEMA).schema).option("maxFilesPerTrigger", 1).parquet(path)


def test_stateful_streams_equal_batch(spark, tmp_dir):
    rows = made_up_feed()
    spool(spark, f"{tmp_dir}/spool", rows)
    batch = spark.createDataFrame(rows, SCHEMA)

    run(file_sink(jobs.dedupe_line_stream(_stream(spark, f"{tmp_dir}/spool")), f"{tmp_dir}/d", f"{tmp_dir}/dck"))
    assert rows_of_spark(spark.read.parquet(f"{tmp_dir}/d")) == rows_of_spark(packets.dedupe_lines(batch))

    log = Changelog(f"{tmp_dir}/b")
    run(jobs.bytes_by_second_flag_stream(_stream(spark, f"{tmp_dir}/spool")).writeStream.outputMode("update")
        .foreachBatch(log).option("checkpointLocation", f"{tmp_dir}/bck"))
    want = reports.bytes_by_second_flag(packets.typed_packets(batch)).where(F.col("second").isNotNull())
    got = log.read(spark, ["second", "flag_group"])
    assert rows_of_spark(got.select(*want.columns)) == rows_of_spark(want)


def test_batch_folders_skip_empty_and_replace_retries(spark, tmp_dir):
    sink = BatchFolders(f"{tmp_dir}/fan", preview_rows=2)
    df = jobs.packet_stream(spark.createDataFrame(made_up_feed()[:20], SCHEMA))
    sink(df, 0)
    sink(df, 0)  # a retried batch overwrites its own folder
    sink(df.limit(0), 1)
    assert not os.path.exists(f"{tmp_dir}/fan/batch_id=1")
    assert read_batch_folders(spark, f"{tmp_dir}/fan").count() == 20


def test_timed_run_stops_cleanly(spark, tmp_dir):
    spool(spark, f"{tmp_dir}/spool", made_up_feed())
    q = run(file_sink(jobs.packet_stream(_stream(spark, f"{tmp_dir}/spool")), f"{tmp_dir}/o", f"{tmp_dir}/ock"), mode=3)
    assert not q.isActive
    n = spark.read.parquet(f"{tmp_dir}/o").count()
    assert 0 < n <= len(made_up_feed())


def test_an_empty_feed_gives_an_empty_result(spark, tmp_dir):
    lines = "line_id long, sensor string, capture_date date, received_at timestamp, value string"
    spark.createDataFrame([], lines).write.parquet(f"{tmp_dir}/packet_lines.parquet")
    from netscope.plans import streams
    assert streams.stream_fan_out(spark, tmp_dir).count() == 0
    assert streams.packet_stream_to_json(spark, tmp_dir).count() == 0


def test_late_and_future_dated_packets_are_counted(spark, tmp_dir):
    import datetime as dt
    from netscope.plans import streams
    # Made-up packets: one dated years ahead arrives first, one eleven days late last.
    for i, day in enumerate([dt.date(2031, 1, 1), dt.date(2024, 3, 20), dt.date(2024, 3, 9)]):
        row = (i, "s", day, dt.datetime(2024, 3, 20), "10:00:00.000001 IP 10.0.0.1.5 > 10.0.0.2.80: Flags [S], length 7")
        spark.createDataFrame([row], "line_id long, sensor string, capture_date date, received_at timestamp, value string").coalesce(1).write.mode(
            "append").parquet(f"{tmp_dir}/packet_lines.parquet")
    got = streams.stream_bytes_by_second_flag(spark, tmp_dir).collect()
    assert sorted((r.second.date(), r.bytes) for r in got) == [(dt.date(2024, 3, 9), 7), (dt.date(2024, 3, 20), 7), (dt.date(2031, 1, 1), 7)]


def test_many_small_capture_files_share_a_batch(spark, tmp_dir):
    os.mkdir(f"{tmp_dir}/in")
    for i in range(12):
        with open(f"{tmp_dir}/in/cap-{i}.txt", "w") as f:
            f.write("10:00:00.000001 IP (tos 0x0, ttl 64, id 7, offset 0, flags [DF], proto TCP (6), length 60)\n")
    restart.drain_capture_spool(spark, f"{tmp_dir}/in", f"{tmp_dir}/out", f"{tmp_dir}/checkpoint", id_pattern=r"cap-(\d+)")
    assert sorted(r.file_id for r in spark.read.parquet(f"{tmp_dir}/out").collect()) == [*range(12)]
    assert [n for n in os.listdir(f"{tmp_dir}/checkpoint/commits") if n.isdigit()] == ["0"]


def test_reports_keep_their_state_on_disk_and_the_session_as_it_was(spark, tmp_dir):
    spark.range(9).write.parquet(f"{tmp_dir}/in")
    log, store = Changelog(f"{tmp_dir}/log"), "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(store)
    report = spark.readStream.schema("id long").parquet(f"{tmp_dir}/in").groupBy((F.col("id") % 2).alias("k")).count()
    query = drain_report(report, log, f"{tmp_dir}/checkpoint")
    assert query.lastProgress["stateOperators"][0]["customMetrics"].keys() >= {"rocksdbPutCount"}
    assert sorted(map(tuple, log.read(spark, ["k"]).collect())) == [(0, 5), (1, 4)]
    assert spark.conf.get(store) == before
