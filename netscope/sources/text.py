"""Line-oriented capture text: files, sockets and message topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line of the text files under ``path`` (LF-terminated).

    The line separator is fixed to LF so a carriage return inside or at the
    end of a line stays part of it.
    """
    return spark.read.option("lineSep", "\n").text(path)


def whole_text_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                      max_bytes_per_trigger: int | None = None) -> DataFrame:
    """One row per new file: ``value`` = its whole text, ``path`` = where it lies.

    A micro-batch can be limited by the number of its files or by their size, not by both.
    """
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    # wholetext must be passed to text() itself: its default would override an option.
    return reader.text(path, wholetext=True).select("value", F.col("_metadata.file_path").alias("path"))


def live_lines(spark: SparkSession, fmt: str = "socket", **options) -> DataFrame:
    """Newline-delimited capture text as a stream of ``value`` rows.

    By default it comes from a TCP socket (options ``host`` and ``port``).
    Spark's socket source keeps no offsets, so a restarted query cannot recover
    what it missed; with the format ``text`` and a ``path``, files that a relay
    leaves there can be read again.
    """
    reader = spark.readStream.format(fmt).options(**options)
    return (reader.option("lineSep", "\n") if fmt == "text" else reader).load().select("value")


def kafka_stream(spark: SparkSession, servers: str, topic: str | None = None, pattern: str | None = None,
                 starting_offsets: str = "earliest") -> DataFrame:
    """A Kafka topic (or every topic matching ``pattern``) as a stream of raw messages."""
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
              .option("startingOffsets", starting_offsets))
    if pattern is not None:
        reader = reader.option("subscribePattern", pattern)
    else:
        reader = reader.option("subscribe", topic)
    return reader.load()


def decode_messages(messages: DataFrame) -> DataFrame:
    """Kafka-shaped rows -> ``key, value`` as UTF-8 text, with offset and timestamp."""
    return messages.select(F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"),
                           F.col("offset").cast("long").alias("offset"), F.col("timestamp").cast("timestamp").alias("timestamp"))


def lines_to_messages(lines: DataFrame, topic: str = "packets") -> DataFrame:
    """One message per distinct capture line: key = sensor, value = the line text."""
    # Copies of a line_id are identical, so a distinct keeps one message per line.
    d = lines.where(F.col("value").isNotNull()).select("line_id", "sensor", "value").distinct()
    return d.select(F.lit(topic).alias("topic"), F.col("sensor").alias("key"), "value", "line_id")


def message_columns(messages: DataFrame) -> DataFrame:
    """What a message consists of for a broker: ``topic, key, value`` as far as present, as text."""
    return messages.select(*(F.col(c).cast("string").alias(c) for c in ("topic", "key", "value") if c in messages.columns))


def publish(messages: DataFrame, fmt: str = "kafka", **options) -> None:
    """Send messages to their topics (``kafka`` with ``kafka.bootstrap.servers``), or append them to files of another format."""
    message_columns(messages).write.format(fmt).mode("append").options(**options).save()
