"""Batch sinks: quarantine tables, the throughput CSV and the merged flow series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SERIES_SCHEMA = T.StructType([T.StructField("second", T.TimestampType()), T.StructField("flow_bytes", T.DoubleType())])
SECOND_FORMAT = "yyyy-MM-dd HH:mm:ss"


def write_quarantine(df: DataFrame, path: str) -> None:
    """Write rejected rows as a Parquet table for inspection."""
    df.write.mode("errorifexists").parquet(path)


def write_series_csv(series: DataFrame, path: str) -> None:
    """The per-second series as headed CSV (``second,flow_bytes``).

    Doubles are written in their shortest round-trip form, so they read back
    to the same value; Infinity and NaN are written as words.
    """
    (series.select("second", "flow_bytes").write.mode("errorifexists")
     .option("header", "true").option("timestampFormat", SECOND_FORMAT).csv(path))


def read_series_csv(spark: SparkSession, path: str) -> DataFrame:
    return (spark.read.option("header", "true").option("timestampFormat", SECOND_FORMAT)
            .schema(SERIES_SCHEMA).csv(path))


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


class SeriesStore:
    """A per-second sum table merged from flow files, each file applied once.

    Layout under ``path``: ``data/version=N`` holds the whole table as of
    version N and ``log/version=N`` lists the files merged into it.  A merge
    writes the next version before its log entry, so a failed merge leaves
    the previous version current and can simply be rerun.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _log(self) -> DataFrame | None:
        p = f"{self.path}/log"
        return self.spark.read.parquet(p) if _exists(self.spark, p) else None

    def version(self) -> int:
        log = self._log()
        if log is None:
            return 0
        v = log.agg(F.max("version")).first()[0]
        return int(v or 0)

    def read(self) -> DataFrame:
        v = self.version()
        if v == 0:
            return self.spark.createDataFrame([], "second timestamp, flow_bytes double")
        return self.spark.read.parquet(f"{self.path}/data/version={v}")

    def merge(self, flows: DataFrame, per_second) -> int:
        """Merge the flow files of ``flows`` not merged yet; returns how many were merged.

        ``per_second`` maps raw flow records to ``(second, flow_bytes)`` sums.
        """
        files = flows.select("source_file").distinct()
        log = self._log()
        if log is not None:
            files = files.join(log.select("source_file"), "source_file", "left_anti")
        files = files.cache()
        try:
            n = files.count()
            if n == 0:
                return 0
            sums = per_second(flows.join(files, "source_file", "left_semi"))
            merged = (self.read().withColumnRenamed("flow_bytes", "_old")
                      .join(sums, "second", "full_outer")
                      .select("second", (F.coalesce("_old", F.lit(0.0)) + F.coalesce("flow_bytes", F.lit(0.0)))
                              .alias("flow_bytes")))
            v = self.version() + 1
            merged.write.mode("overwrite").parquet(f"{self.path}/data/version={v}")
            files.write.mode("overwrite").parquet(f"{self.path}/log/version={v}")
            return n
        finally:
            files.unpersist()
