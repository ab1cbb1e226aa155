"""Resumable packet stream over a spool folder of capture files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from netscope.sources.text import whole_text_stream
from netscope.streaming import jobs
from netscope.streaming.sinks import drain_once, file_sink


def drain_packet_spool(spark: SparkSession, spool: str, schema, out: str, checkpoint: str,
                       files_per_trigger: int = 2) -> None:
    """Parse every spool file not processed yet, then stop.

    Progress lives in ``checkpoint``: run it again after more files land and
    it continues where it stopped, writing each line exactly once.
    """
    lines = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger).parquet(spool)
    drain_once(file_sink(jobs.packet_stream(lines), out, checkpoint))


def drain_capture_spool(spark: SparkSession, spool: str, out: str, checkpoint: str,
                        files_per_trigger: int | None = None, id_pattern: str = r"(\d+)\D*$") -> None:
    """Parse every capture file that landed in ``spool`` since the last run, then stop.

    Capture files are small and many, so a micro-batch takes 1 GB of them unless
    a number of files is given.
    """
    files = whole_text_stream(spark, spool, files_per_trigger, None if files_per_trigger else 1 << 30)
    drain_once(file_sink(jobs.capture_file_stream(files, id_pattern), out, checkpoint))


def read_output(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(out)
