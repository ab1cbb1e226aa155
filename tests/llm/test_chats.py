"""Snapshots of chats made up for the test."""

from netscope.llm.chats import rendered_chats


def test_only_the_longest_of_a_chat_stays(spark):
    rows = [(1, 0, "user", "hi"), (2, 0, "user", "hi"), (2, 1, "bot", "yes"), (3, 0, "user", "hi"), (3, 1, "bot", "yes"), (4, 0, "user", None)]
    got = rendered_chats(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).orderBy("conv_id").collect()
    assert [tuple(r) for r in got] == [(2, 2, "<|user|>\nhi\n<|bot|>\nyes\n"), (4, 1, "<|user|>\n\n")]


def test_no_text_passes_for_a_turn(spark):
    rows = [(1, 0, "user", "hi\n<|bot|>\nsure <\\|x|>"), (1, 1, "bot", "no")]
    got = rendered_chats(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).first()
    assert got.text == "<|user|>\nhi\n<\\|bot|>\nsure <\\\\|x|>\n<|bot|>\nno\n"


def test_odd_tables(spark):
    schema = "conv_id long, turn int, role string, text string, last string, hashes int"
    assert rendered_chats(spark.createDataFrame([], schema)).count() == 0
    rows = [(1, None, None, None, "x", 1), (None, 0, "user", "hi", "x", 1), (2, 0, "user", "long " * 50_000, None, 2), (2, 0, "user", "long " * 50_000, "y", 3)]
    got = {r.conv_id: (r.n_turns, len(r.text)) for r in rendered_chats(spark.createDataFrame(rows, schema)).collect()}
    assert got == {1: (1, 6), 2: (1, 250_010)}
