"""Fingerprints of texts made up for the test."""

import hashlib

import pytest

from netscope.llm import text_trees
from tests.llm.test_corpus import SCHEMA, sample


def test_pieces_cover_a_text():
    for text in [r[1] or "" for r in sample()] + ["\n\n\nA b.\n \nC?! d\n", "x\n\n"]:
        sections = text_trees.SECTION.findall(text)
        assert "".join(sections) == text
        for section in sections:
            paragraphs = text_trees.PARAGRAPH.findall(section)
            assert "".join(paragraphs) == section
            assert all("".join(text_trees.PIECE.findall(p)) == p for p in paragraphs)


def test_likeness():
    one, other = (text_trees.fingerprint(t) for t in ("A first. A second.\nA third!", "A first. A second.\nAnother!"))
    assert text_trees.likeness(one, one) == 1.0 and text_trees.likeness(one, other) == pytest.approx(2 / 3)
    assert text_trees.likeness(one, text_trees.fingerprint("")) == 0.0


@pytest.mark.parametrize("parts", [1, 7, 500])
def test_every_text_meets_the_next(spark, monkeypatch, parts):
    rows = sample() + [(3, "a second text of document 3", None, None, None, None)]
    spark.conf.set("spark.sql.shuffle.partitions", parts)
    try:
        got = text_trees.edit_trial(spark.createDataFrame([*rows, (None, "no id", None, None, None, None)], SCHEMA).repartition(3)).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", 8)
    order = sorted((i, t or "") for i, t, *_ in rows)
    want = []
    for k, (i, text) in enumerate(order):
        half, after = len(text) // 2, order[(k + 1) % len(order)][1]
        edited = text[:len(text) - half] + after[:half]
        prints = [text_trees.fingerprint(t) for t in (text, edited, after)]
        want.append((i, len(text), hashlib.sha256(edited.encode()).hexdigest(), *prints[:2],
                     text_trees.likeness(prints[0], prints[1]), text_trees.likeness(prints[0], prints[2])))
    assert sorted(map(tuple, got)) == sorted(want)


def test_edits_are_found(spark):
    schema = "doc_id long, text string, section string"
    old = [(1, "Title\n\nOne.\nTwo.\nThree.\n\nEnd", ""), (2, "same", ""), (3, None, "")]
    new = [(1, "Title\n\nOne.\nChanged.\nThree.\n\nEnd", ""), (2, "same", ""), (3, "now some", ""), (4, "new", "")]
    trees = [text_trees.text_trees(spark.createDataFrame(rows, schema)) for rows in (old, new)]
    assert sorted(map(tuple, text_trees.edited_paragraphs(*trees).collect())) == [(1, 1, 1), (3, 0, 0)]


def test_no_documents(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert text_trees.edit_trial(nothing).count() == text_trees.text_trees(nothing).count() == 0
