"""Headed flow-meter CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netscope.operators.flows import FLOW_COLUMNS, column_name, type_flow_records

# Flow files keep their padding: values are read and written untrimmed.
_CSV_TEXT = {"header": "true", "inferSchema": "false", "ignoreLeadingWhiteSpace": "false",
             "ignoreTrailingWhiteSpace": "false", "quote": '"', "escape": '"'}


def read_flow_text(spark: SparkSession, path: str) -> DataFrame:
    """Flow CSV files with every field as text and normalized column names.

    ``source_file`` is the file a row came from: a ``source_file=`` folder
    when the files are laid out that way, else the file's own name.
    """
    raw = spark.read.options(**_CSV_TEXT).csv(path)
    names = {c: column_name(c) for c in raw.columns if c != "source_file"}
    df = raw.withColumnsRenamed(names)
    if "source_file" not in raw.columns:
        df = df.withColumn("source_file", F.col("_metadata.file_name"))
    return df


def flow_text_stream(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    """Flow CSV files as they land under ``path``, every field as text, with their name and full path.

    Columns are taken by position, in the order of ``FLOW_COLUMNS``.
    ``source_file`` is named as by :func:`read_flow_text`.
    """
    reader = spark.readStream.schema(", ".join(f"{c} string" for c in FLOW_COLUMNS)).options(**_CSV_TEXT)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    folder = F.regexp_extract("_metadata.file_path", "/source_file=([^/]+)/", 1)
    return reader.option("recursiveFileLookup", "true").csv(path).select(
        "*", F.when(folder != "", F.url_decode(folder)).otherwise(F.col("_metadata.file_name")).alias("source_file"),
        F.col("_metadata.file_path").alias("path"))


def read_flows(spark: SparkSession, path: str) -> DataFrame:
    """Typed flow records from headed CSV files; repeated header rows dropped."""
    return type_flow_records(read_flow_text(spark, path))


def write_flow_csv(df: DataFrame, path: str, header_titles: dict[str, str] | None = None) -> None:
    """Write text flow records as CSV files, one folder per ``source_file``."""
    out = df
    if header_titles:
        out = out.withColumnsRenamed(header_titles)
    (out.repartition("source_file").write.mode("error").options(**_CSV_TEXT)
     .partitionBy("source_file").csv(path))
