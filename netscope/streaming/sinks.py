"""Streaming sinks and run helpers.

Every sink is exactly-once under retries: the file sink commits through its
own metadata log, and ``foreachBatch`` writers overwrite a folder named by the
batch id, so a retried batch replaces its own output instead of adding to it.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from netscope.sources.snapshots import ORDER, SnapshotTable
from netscope.sources.text import message_columns


def file_sink(df: DataFrame, path: str, checkpoint: str, fmt: str = "parquet",
              partition_by=None, output_mode: str = "append") -> DataStreamWriter:
    """A checkpointed file sink (exactly-once through the sink's metadata log)."""
    w = (df.writeStream.format(fmt).outputMode(output_mode).option("path", path)
         .option("checkpointLocation", checkpoint))
    if fmt == "json":
        w = w.option("ignoreNullFields", "false")
    if partition_by:
        w = w.partitionBy(*partition_by)
    return w


def run(writer: DataStreamWriter, mode="drain", processing_time: str = "1 second") -> StreamingQuery:
    """Run a stream until the available input is drained, or for ``mode`` seconds.

    ``"drain"`` processes everything available in ``processing_time``-sized
    micro-batches and stops once caught up; a number runs for that many seconds
    and then stops between batches (committed batches stay, a batch cut short
    is not committed and reruns on restart).
    """
    q = writer.trigger(processingTime=processing_time).start()
    try:
        if mode == "drain":
            q.processAllAvailable()
        else:
            q.awaitTermination(float(mode))
    finally:
        q.stop()
    if q.exception() is not None:
        raise q.exception()
    return q


def drain_once(writer: DataStreamWriter) -> StreamingQuery:
    """Process all available input (split by the source's per-trigger limits) and stop."""
    q = writer.trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return q


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Session settings for the streams started inside; the former ones come back afterwards."""
    before = {k: spark.conf.get(k, None) for k in values}
    try:
        for k, v in values.items():
            spark.conf.set(k, v)
        yield
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


STATE_STORE = "spark.sql.streaming.stateStore"
STATE_ON_DISK = {
    f"{STATE_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{STATE_STORE}.rocksdb.boundedMemoryUsage": "true",
    f"{STATE_STORE}.rocksdb.trackTotalNumberOfRows": "false",
}


def drain_report(report: DataFrame, log: Changelog, checkpoint: str) -> StreamingQuery:
    """Bring a live report up to date: its changed rows go to ``log``.

    Reports remember every packet and every row for good, so their state is
    kept on disk (RocksDB), where it may outgrow the executors' memory.  A
    checkpoint made with another state store goes on with that one.
    """
    with settings(report.sparkSession, STATE_ON_DISK):
        return drain_once(report.writeStream.outputMode("update").foreachBatch(log).option("checkpointLocation", checkpoint))


class BatchFolders:
    """``foreachBatch`` writer: each non-empty batch goes to ``<path>/batch_id=<id>``.

    The batch is persisted so the emptiness test, the console preview and the
    write evaluate the parse once; the write overwrites the batch's own folder,
    so a retried batch never duplicates rows.
    """

    def __init__(self, path: str, fmt: str = "parquet", preview_rows: int = 0, transform=None):
        self.path = path.rstrip("/")
        self.fmt = fmt
        self.preview_rows = preview_rows
        self.transform = transform

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            if batch.isEmpty():
                return
            if self.preview_rows:
                batch.show(self.preview_rows, truncate=False)
            out = self.transform(batch) if self.transform else {"": batch}
            for sub, df in out.items():
                target = f"{self.path}/{sub + '/' if sub else ''}batch_id={batch_id}"
                w = df.write.mode("overwrite")
                if self.fmt == "json":
                    w.option("ignoreNullFields", "false").json(target)
                else:
                    w.format(self.fmt).save(target)
        finally:
            batch.unpersist()


def read_batch_folders(spark: SparkSession, path: str, schema=None, fmt: str = "parquet") -> DataFrame:
    """All rows written by :class:`BatchFolders` (without the batch id).

    With a ``schema``, a stream that has written nothing yet reads as no rows.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    try:
        df = reader.format(fmt).load(path)
    except AnalysisException as e:
        if schema is None or e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
    return df.drop("batch_id") if "batch_id" in df.columns else df


class Changelog:
    """Sink for update-mode aggregates: each batch's changed rows, read back as the latest per key.

    :meth:`fold` shrinks what many batches have left to one stored row per key;
    readers and later batches are not affected.
    """

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        SnapshotTable(batch.sparkSession, self.path).append(batch, "changes", batch_id)

    def stored(self, spark: SparkSession) -> DataFrame:
        """Every stored change, those that later ones replace included."""
        return SnapshotTable(spark, self.path).read()

    def read(self, spark: SparkSession, keys) -> DataFrame:
        return self._latest(self.stored(spark), keys)

    def fold(self, spark: SparkSession, keys) -> None:
        """Keep only the latest row of every key."""
        SnapshotTable(spark, self.path).rewrite(lambda changes: self._latest(changes, keys))

    @staticmethod
    def _latest(changes: DataFrame, keys) -> DataFrame:
        values = [c for c in changes.columns if c not in keys and c != ORDER]
        latest = changes.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(ORDER)).alias("_v"))
        return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def console_preview(df: DataFrame, rows: int = 10, checkpoint: str | None = None) -> DataStreamWriter:
    """Print the first ``rows`` records of every micro-batch on the console."""
    w = df.writeStream.format("console").option("numRows", rows).option("truncate", "false")
    if checkpoint:
        w = w.option("checkpointLocation", checkpoint)
    return w


def message_sink(messages: DataFrame, checkpoint: str, fmt: str = "kafka", **options) -> DataStreamWriter:
    """Publish a stream of messages as :func:`netscope.sources.text.publish` does a table."""
    return message_columns(messages).writeStream.format(fmt).options(**options).option("checkpointLocation", checkpoint)
