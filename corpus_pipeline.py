"""Prepare a corpus for training: clean it, mix its sources and encode it.

Each stage takes the documents that the one before it kept, and all but the
last return documents with the same columns.  Between stages the documents are
written as Parquet and read again, so that a stage can be repeated on its own
and no stage carries the plan of those before it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from netscope.llm import bpe, exact_dedup, language_id, mixing, near_dedup
from netscope.operators.util import scratch_path
from netscope.sources.tables import read_table


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told."""
    return language_id.in_known_language(docs, language_id.train(*language_id.training_rows(docs)))


def distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of those with the same text."""
    return exact_dedup.without_copies(docs)


def distinct_contents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of those with nearly the same text."""
    return near_dedup.without_near_duplicates(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take from each source what its weight asks for; what is taken twice comes as two rows."""
    return mixing.mixed_documents(docs, mixing.plan_mix(docs, mixing.weights_in_turn))


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The byte-pair ids of every document, with the vocabulary in the folder ``TOKENIZER_DIR``."""
    return bpe.encode_documents(docs, bpe.load_coder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")))


STAGES = [
    ("known languages", known_languages),
    ("distinct texts", distinct_texts),
    ("distinct contents", distinct_contents),
    ("mixed sources", mixed_sources),
    ("encoded", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a data folder."""
    docs = read_table(spark, sf_dir, "documents")
    for i, (_, stage) in enumerate(STAGES):
        path = scratch_path(spark, f"corpus-{i}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
