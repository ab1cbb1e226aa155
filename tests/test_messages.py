"""Messages and live lines through the connectors' own code, with files in place of a broker and a socket."""

from netscope.operators.telemetry import parse_heartbeats
from netscope.plans import batch
from netscope.sources import text
from netscope.streaming.sinks import console_preview, drain_once, message_sink
from tests.compare import rows_of_spark
from tests.conftest import data_root

MESSAGE = "topic string, key string, value string"


def test_published_messages_arrive(spark, tmp_dir):
    folder = f"{data_root()}/sf0.001"
    sent = batch.relay_lines_to_topic(spark, folder, path=f"{tmp_dir}/lines")
    assert rows_of_spark(spark.read.parquet(f"{tmp_dir}/lines")) == rows_of_spark(sent.select("topic", "key", "value"))
    batch.publish_heartbeats(spark, folder, "json", path=f"{tmp_dir}/beats")
    beats = spark.read.schema(f"{MESSAGE}, kafka_offset long").json(f"{tmp_dir}/beats")
    assert rows_of_spark(parse_heartbeats(beats).select("instance", "ts")) == rows_of_spark(
        batch.parse_heartbeats(spark, folder).select("instance", "ts"))


def test_live_lines_are_relayed(spark, tmp_dir):
    spark.createDataFrame([("made up line",), ("another\r",), ("",)], "value string").coalesce(1).write.option("lineSep", "\n").text(f"{tmp_dir}/in")
    live = lambda: text.live_lines(spark, "text", path=f"{tmp_dir}/in")
    messages = live().selectExpr("'packets' topic", "value")
    drain_once(message_sink(messages, f"{tmp_dir}/ck", "parquet", path=f"{tmp_dir}/out"))
    assert rows_of_spark(spark.read.parquet(f"{tmp_dir}/out")) == [((8, "packets"), (8, v)) for v in ("", "another\r", "made up line")]
    assert drain_once(console_preview(live(), rows=2, checkpoint=f"{tmp_dir}/preview")).recentProgress[0]["numInputRows"] == 3
