"""Web traffic in verbose captures: requests and the responses that answer them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from netscope.functions.text import strip_ws
from netscope.operators.rules import PACKET_RULES, extract_fields
from netscope.operators.verbose import reassemble_packets

REQUEST = r"^([A-Z]+) ([^ ]+) HTTP/[0-9]\.[0-9]\z"
RESPONSE = r"^HTTP/[0-9]\.[0-9] ([0-9]{3})(?: [\s\S]*)?\z"
HOST_HEADER = "host:"


def http_messages(files: DataFrame) -> DataFrame:
    """The packets whose payload starts a request or a response.

    Columns: ``file_id, seq, request`` (boolean), ``client, server`` (endpoints),
    ``method, target, host`` of requests and ``status`` of responses.
    """
    packets = extract_fields(reassemble_packets(files).where(F.col("payload").isNotNull()), PACKET_RULES[1:3], "record",
                             keep=["file_id", "seq", "payload"])
    first = F.substring_index("payload", "\n", 1)
    found = packets.select("*", first.alias("first"), first.rlike(REQUEST).alias("request")).where(
        F.col("request") | F.col("first").rlike(RESPONSE))
    request, lines = F.col("request"), F.split("payload", "\n")
    blank = F.array_position(F.transform(lines, strip_ws), "")
    headers = F.when(blank > 0, F.slice(lines, 1, F.greatest(blank - 1, F.lit(0)).cast("int"))).otherwise(lines)
    host = F.try_element_at(F.filter(headers, lambda line: F.lower(line).startswith(HOST_HEADER)), F.lit(1))
    return found.select(
        "file_id", "seq", "request",
        F.when(request, F.col("source")).otherwise(F.col("destination")).alias("client"),
        F.when(request, F.col("destination")).otherwise(F.col("source")).alias("server"),
        F.when(request, F.regexp_extract("first", REQUEST, 1)).alias("method"),
        F.when(request, F.regexp_extract("first", REQUEST, 2)).alias("target"),
        F.when(request, strip_ws(F.substring(host, len(HOST_HEADER) + 1, 1 << 30))).alias("host"),
        F.when(~request, F.regexp_extract("first", RESPONSE, 1)).cast("int").alias("status"))


def http_exchange_log(files: DataFrame) -> DataFrame:
    """One row per request with the response that answers it, and one per response that answers none.

    Between two endpoints, a response answers the earliest request that waits for
    one.  So the nth response that finds a request waiting belongs to the nth
    request, and running totals tell which responses find none: those at which
    there have been more surplus responses than ever before.  Messages without
    an endpoint match nothing.
    """
    unknown = F.when(F.col("client").isNull() | F.col("server").isNull(), F.col("seq"))
    pair = ["file_id", "client", "server", "unknown"]
    ordered = Window.partitionBy(*pair).orderBy("seq")
    request, one = F.col("request"), F.lit(1)
    waiting = F.sum(F.when(request, one).otherwise(-one)).over(ordered.rowsBetween(Window.unboundedPreceding, 0))
    counted = http_messages(files).withColumn("unknown", unknown).select(
        "*", waiting.alias("waiting"), F.count(F.when(request, one)).over(ordered.rowsBetween(Window.unboundedPreceding, 0)).alias("requests"))
    lowest = F.least(F.lit(0), F.min("waiting").over(ordered.rowsBetween(Window.unboundedPreceding, -1)))
    # requests - waiting is the number of responses so far, -lowest that of the lone ones among them.
    exchange = (F.when(request, F.col("requests")).when(F.col("waiting") < F.col("lowest"), -F.col("seq"))
                .otherwise(F.col("requests") - F.col("waiting") + F.col("lowest")))
    asked = F.max(F.when(request, F.struct("seq", "method", "target", "host"))).alias("asked")
    answer = F.max(F.when(~request, F.struct("seq", "status"))).alias("answer")
    return (counted.withColumn("lowest", lowest).withColumn("exchange", exchange)
            .groupBy(*pair, "exchange").agg(asked, answer)
            .select("file_id", F.col("asked.seq").alias("request_seq"), F.col("answer.seq").alias("response_seq"), "client", "server",
                    "asked.method", "asked.target", "asked.host", "answer.status"))
