"""Differences of word use between sources, against SQL over the same rows."""

import random
from pathlib import Path

import duckdb
import pytest

from netscope.llm import source_divergence
from tests.compare import rows_of_duckdb, rows_of_spark
from tests.llm.test_corpus import SCHEMA, sample

SQL = (Path(source_divergence.__file__).parent / "sql" / "source_divergence.sql").read_text()


def made_up_documents():
    """Documents made up for the test: rare and frequent words that share beginnings, some of them very long."""
    rnd = random.Random(5)
    stems = ["ab", "abcdef", "abcdefg", "über", "overlong" * 4, "overlong" * 4 + "x", "q" * 500]
    words = [s + e for s in stems for e in ("", "s", "ation")] + ["Rare%s" % chr(97 + i) * 3 for i in range(20)]
    rows = [(i, " ".join(rnd.choices(words, k=30)), rnd.choice(["en", "fr", None]), rnd.choice(["a", "b", "c", None]), None, "x")
            for i in range(300)]
    lonely = [(900, "12 34", "en", "numbers", None, ""), (901, "only one", "xx", "s", None, ""), (None, "abcdef no id", "en", "a", None, "")]
    return sample() + rows + rows[:3] + lonely


@pytest.mark.parametrize("rows", [1 << 18, 2])
def test_report_equals_sql(spark, monkeypatch, rows):
    # With two rows of bits nearly every prefix survives, which must not change the result.
    monkeypatch.setattr(source_divergence, "WORDS", rows)
    monkeypatch.setattr(source_divergence, "CHUNK", 7)
    documents = spark.createDataFrame(made_up_documents(), SCHEMA).repartition(5)
    con = duckdb.connect()
    con.register("documents", documents.select("text", "lang", "source").toPandas().astype(object).where(lambda d: d.notna(), None))
    want = rows_of_duckdb(con, SQL)
    assert rows_of_spark(source_divergence.divergence_report(documents)) == want and len(want) > 100


def test_long_terms_are_kept_whole(spark):
    documents = spark.createDataFrame([(i, "en", "s", "q" * 500 + (" rare" if i else "")) for i in range(4)], "doc_id long, lang string, source string, text string")
    got = source_divergence.frequent_terms(documents, least=4).collect()
    assert [tuple(r) for r in got] == [("en", "s", "q" * 500, 4)]


def test_no_documents(spark):
    assert source_divergence.divergence_report(spark.createDataFrame([], SCHEMA)).count() == 0
