"""Verbose captures that arrive line by line; the files are made up for the test."""

import random

from netscope.operators.verbose import verbose_capture_parse
from netscope.streaming.sinks import drain_once, file_sink
from netscope.streaming.verbose_lines import drain_verbose_lines, verbose_packet_stream

HEADER = "10:00:00.00000{} IP (tos 0x0, ttl 64, id 7, offset 0, flags [DF], proto TCP (6), length 60)"
WAY = "    192.0.2.1.40000 > 198.51.100.1.80: Flags [P.], length 9"
SCHEMA = "file_id long, line_no int, text string"


def test_any_batches_and_restarts_give_the_packets_of_whole_files(spark, tmp_dir):
    rnd = random.Random(5)
    parts = [WAY, "\tpayload", "", "    indented again"]
    files = {i: [rnd.choice(parts + [HEADER.format(rnd.randrange(9))] * 3) for _ in range(rnd.randrange(30))] for i in range(8)}
    want = sorted(map(tuple, verbose_capture_parse(spark.createDataFrame(
        [(i, "\n".join(lines)) for i, lines in files.items()], "file_id long, content string")).collect()))
    left, seen = {i: [*enumerate(lines), (len(lines), None)] for i, lines in files.items()}, []
    while any(left.values()):
        batch = []
        for i, lines in left.items():
            n = rnd.randrange(12)
            batch += [(i, *line) for line in lines[:n]]
            left[i] = lines[n:]
        rnd.shuffle(batch)
        spark.createDataFrame(batch, SCHEMA).write.mode("append").parquet(tmp_dir + "/in")
        stream = verbose_packet_stream(spark.readStream.schema(SCHEMA).parquet(tmp_dir + "/in"))
        drain_once(file_sink(stream, tmp_dir + "/out", tmp_dir + "/checkpoint"))
        seen.append(spark.read.parquet(tmp_dir + "/out").count())
    assert sorted(map(tuple, spark.read.parquet(tmp_dir + "/out").collect())) == want
    assert 0 < seen[0] < seen[-1]


def test_the_state_of_many_files_has_few_partitions(spark, tmp_dir):
    lines = [(i, n, text) for i in range(300) for n, text in enumerate([HEADER.format(1), WAY, None])]
    spark.createDataFrame(lines, SCHEMA).write.parquet(tmp_dir + "/in")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    query = drain_verbose_lines(spark.readStream.schema(SCHEMA).parquet(tmp_dir + "/in"), tmp_dir + "/out", tmp_dir + "/checkpoint")
    state = query.lastProgress["stateOperators"][0]
    assert state["numShufflePartitions"] == spark.sparkContext.defaultParallelism
    assert state["numRowsTotal"] == 0  # every file has ended
    assert spark.read.parquet(tmp_dir + "/out").count() == 300
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
