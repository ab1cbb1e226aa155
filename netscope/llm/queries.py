"""The corpus operators as ready jobs over the tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netscope.llm import bpe, exact_dedup, language_id, mixing, near_dedup
from netscope.llm.chats import rendered_chats
from netscope.llm.nearest import nearest_vectors
from netscope.llm.personal_data import BASE_KINDS, find_personal_data, span_text
from netscope.llm.resampling import resampled
from netscope.llm.source_divergence import divergence_report
from netscope.llm.suffix_dedup import without_repeated_passages
from netscope.llm.text_trees import edit_trial
from netscope.llm.token_files import read_tokens, word_encoder, write_tokens
from netscope.operators.util import scratch_path
from netscope.sources.tables import read_table


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents repeat the text of another one, and which copy stays."""
    return exact_dedup.duplicate_groups(read_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document.

    A quarter of the documents, chosen by a checksum of their id, is held out
    of training, so that accuracy can be measured on it.
    """
    documents = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = language_id.train(*language_id.training_rows(documents.where(~held_out)))
    return language_id.predict_languages(documents, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """The personal data in every document: counts per kind and all spans."""
    found = find_personal_data(read_table(spark, folder, "documents"))
    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, BASE_KINDS), F.sha2(span_text(base), 256).alias("base_sha256"),
                        span_text(F.col("spans")).alias("spans"))


def byte_pair_round_trip(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Every document's byte-pair ids, and the text that they decode to, as digests.

    ``tokenizers`` is the folder of vocabulary files, by default the one in the
    environment variable ``TOKENIZER_DIR``.
    """
    coder = bpe.load_coder(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encoded = bpe.encode_documents(read_table(spark, folder, "documents"), coder)
    return bpe.decode_documents(encoded, coder).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))


def token_files(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """The corpus written as token files and read back: each document's place and a checksum of its ids."""
    with open(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        definition = f.read()
    path = scratch_path(spark, "token-files")
    write_tokens(read_table(spark, folder, "documents"), path, word_encoder(definition), vocabulary=49408, end_id=1)
    return read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """What a mix of one and a half times the corpus takes from every document.

    The sources weigh 3, 1 and 2 in turn, in the order of their names.
    """
    mix = mixing.plan_mix(read_table(spark, folder, "documents"), mixing.weights_in_turn)
    taken = mix.pieces.groupBy("doc_id", "content").agg(F.sum("n_words").alias("taken"))
    return mix.documents.join(taken, ["doc_id", "content"], "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty nearest embeddings of every twentieth one."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 percent of their shingles, directly or over others."""
    return near_dedup.near_duplicate_groups(read_table(spark, folder, "documents"), percent=85)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the passages of documents before it."""
    return without_repeated_passages(read_table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def chat_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The logged conversations as texts, without snapshots of unfinished ones."""
    return rendered_chats(read_table(spark, folder, "conversations"))


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How the sources of each language differ in their words, from each other and from the language."""
    return divergence_report(read_table(spark, folder, "documents"))


def benchmark_like(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's weight by its likeness to the benchmark texts, and the rank of those drawn."""
    return resampled(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def text_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document before and after an edit, and how alike they are."""
    return edit_trial(read_table(spark, folder, "documents"))
