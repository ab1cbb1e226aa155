"""Parsed packets as JSON: JSON Lines, and the legacy unclosed array layout."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ERRORS_TYPE = T.ArrayType(T.MapType(T.StringType(), T.StringType()))
PACKET_JSON_SCHEMA = T.StructType([
    T.StructField("time", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("destination", T.StringType()),
    T.StructField("flags", T.StringType()),
    T.StructField("length", T.StringType()),
    T.StructField("errors", ERRORS_TYPE),
])


def write_json_lines(df: DataFrame, path: str, mode: str = "append") -> None:
    """JSON Lines with null fields written as ``null`` rather than omitted."""
    df.write.mode(mode).option("ignoreNullFields", "false").json(path)


def read_json_lines(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).json(path)


def read_packets_json(spark: SparkSession, path: str) -> DataFrame:
    """Packets saved as a JSON array closed or not.

    The array may be unclosed (``[`` then one ``object,`` per line), which a
    JSON parser rejects as a whole; read line by line instead, drop the
    brackets and the trailing comma, and parse each line's objects.  ``errors``
    is not loaded.
    """
    lines = spark.read.option("lineSep", "\n").text(path)
    # A line with several objects is an array once its own bracket and comma are gone.
    objects = F.concat(F.lit("["), F.regexp_replace(F.col("value"), r"^\s*\[?\s*,?|,?\s*\]?\s*,?\s*$", ""), F.lit("]"))
    schema = T.StructType([f for f in PACKET_JSON_SCHEMA.fields if f.name != "errors"])
    return (lines.where(F.contains("value", F.lit("{")))
            .select(F.explode(F.from_json(objects, T.ArrayType(schema))).alias("p")).select("p.*"))


def packets_as_unclosed_array(df: DataFrame) -> DataFrame:
    """Text rows of the legacy layout: ``[`` first, then one ``object,`` per row.

    Each partition becomes one file opening with ``[``; the array is never
    closed, as the capture job wrote it.
    """
    import pandas as pd

    body = df.select(F.concat(F.to_json(F.struct(*[F.col(c) for c in PACKET_JSON_SCHEMA.names]),
                                        {"ignoreNullFields": "false"}), F.lit(",")).alias("value"))

    def with_bracket(batches):
        yield pd.DataFrame({"value": ["["]})
        yield from batches

    return body.mapInPandas(with_bracket, "value string")
