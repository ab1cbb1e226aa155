"""The input tables of a data folder, read by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def require_utc(spark: SparkSession) -> None:
    """Raise an error unless the session's time zone is UTC, as zone-less times of the tables are."""
    zone = spark.conf.get("spark.sql.session.timeZone")
    if zone.upper() not in ("UTC", "ETC/UTC", "GMT", "Z", "+00:00", "UTC+0", "ETC/GMT", "UCT", "ETC/UCT", "ZULU", "ETC/ZULU", "GMT0", "UNIVERSAL"):
        raise ValueError(f"set spark.sql.session.timeZone to UTC; it is {zone}")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """``<folder>/<name>.parquet``."""
    require_utc(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def table_stream(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A table's Parquet file(s) as a streaming source with the table's own schema."""
    require_utc(spark)
    path = f"{folder.rstrip('/')}/{name}.parquet"
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # A glob path lets the file source watch a single file as well as a folder.
    return reader.parquet(f"{folder.rstrip('/')}/{name}.parque[t]")
