"""Verbose capture output parsed while it arrives line by line.

A packet is complete when the next one of its file begins or the file ends.
Until then its header and continuation line are kept as state, which therefore
holds one packet at most for each open file, whatever the length of the file.

Files are folded many at a time: a call and a state of its own for each file
would take far longer than its lines do.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from netscope.operators.verbose import CONTINUATION_INDENT, HEADER_START, parsed_records
from netscope.streaming.sinks import drain_once, file_sink, settings

END, HEADER, CONTINUATION = 0, 1, 2
OPEN_PACKETS = "open array<struct<file_id: string, seq: int, header_no: long, header: string, rest: string>>"


def _fold(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    files = {file_id: tuple(packet) for file_id, *packet in state.get[0]} if state.exists else {}
    found = []
    lines = pd.concat(frames).sort_values("line_no")
    for file_id, line_no, kind, text in zip(lines["file_id"], lines["line_no"], lines["kind"], lines["text"]):
        seq, header_no, header, rest = files.get(file_id, (0, 0, None, None))
        if kind == CONTINUATION:
            if header is not None and line_no == header_no + 1:
                files[file_id] = seq, header_no, header, text
            continue
        if header is not None:
            found.append((file_id, seq, header, rest))
        if kind == END:
            files.pop(file_id, None)
        else:
            files[file_id] = seq + 1, line_no, text, None
    if files:
        state.update(([(file_id, *packet) for file_id, packet in files.items()],))
    else:
        state.remove()
    if found:
        yield pd.DataFrame(found, columns=["file_id", "seq", "header", "rest"])


def verbose_packet_stream(lines: DataFrame, shares: int = 128) -> DataFrame:
    """Parsed packets of a stream of verbose capture lines, each given out once it is complete.

    ``lines`` has ``file_id``, ``line_no`` and ``text``, each line once and those
    of one file in order; null text says that the file has ended.  Files may be
    mixed and cut into batches in any way.  Lines before a file's first header
    belong to no packet.  Payload lines are dropped before the shuffle.

    The files are dealt into ``shares``, each with one state.  A checkpoint goes
    on only with the number it was begun with.
    """
    text = F.col("text")
    kind = (F.when(text.isNull(), END).when(text.rlike(HEADER_START), HEADER)
            .when(text.startswith(CONTINUATION_INDENT), CONTINUATION))
    told = lines.select(F.pmod(F.xxhash64("file_id"), F.lit(shares)).alias("share"), F.col("file_id").cast("string").alias("file_id"),
                        F.col("line_no").cast("long").alias("line_no"), kind.alias("kind"), "text").where("kind is not null")
    packets = told.groupBy("share").applyInPandasWithState(
        _fold, "file_id string, seq int, header string, rest string", OPEN_PACKETS, "append", GroupStateTimeout.NoTimeout)
    record = F.concat_ws(" ", "header", F.substring("rest", len(CONTINUATION_INDENT) + 1, 1 << 30))
    return parsed_records(packets.select(F.col("file_id").cast("long").alias("file_id"), "seq", record.alias("record")))


def drain_verbose_lines(lines: DataFrame, path: str, checkpoint: str) -> StreamingQuery:
    """Append the packets that the lines arrived so far complete to the Parquet files in ``path``.

    The state is small, but each of its partitions writes files of its own in
    every batch, so a new checkpoint gets no more partitions than there are cores.
    """
    spark = lines.sparkSession
    with settings(spark, {"spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)}):
        return drain_once(file_sink(verbose_packet_stream(lines), path, checkpoint))
