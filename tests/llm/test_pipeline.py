"""What becomes of documents without an id, on texts made up for the test."""

import random

import corpus_pipeline


def test_documents_without_an_id_reach_the_end(spark):
    rnd = random.Random(3)
    words = {k: [f"{k}{rnd.randrange(10**6)}" for _ in range(60)] for k in ("en", "de")}
    text = lambda k: " ".join(rnd.choices(words[k], k=40))
    rows = [(i if i < 90 else None, text(("en", "de")[i % 2]), ("en", "de")[i % 2], "s") for i in range(100)]
    rows += [rows[95], (7, rows[95][1], "de", "s")]  # a copy without an id, and one with an id, which stays instead
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, "")
        assert docs.where("doc_id is null").count() in (11, 9)
    assert docs.columns == ["doc_id", "n_tokens", "ids"] and docs.where("doc_id is null and n_tokens > 0").count() == 9
