"""Draw the documents that are most like a target text collection.

Words, pairs and triples of words are counted in buckets, once over the whole
corpus and once over the target.  A bucket's gain is how much more common it is
in the target; a document weighs the sum of its gains.  Noise that depends only
on the document's id (a Gumbel variable) is added to the weight, and the highest
scores are drawn: this samples without replacement in proportion to the weights'
exponentials, and every run draws the same documents.

Rows without ``doc_id`` are left out, a null text has no words, repeated rows
count as often as they occur, and further columns are ignored.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netscope.llm.text import as_bytes, whole_texts
from netscope.operators.ordered import rank_within
from netscope.operators.util import reliable_checkpoint, scratch_path

BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"  # what separates words, once A-Z are lowered
BUCKETS = 10_000
LONGEST_RUN = 3
PIECE = re.compile(rb".{1,1000}[^ ]*", re.DOTALL)  # whole words, as the splitter is slow on long texts
SLAB = 1000  # pieces whose words are held at once


@cache
def _splitter():
    from tokenizers import Regex, pre_tokenizers

    return pre_tokenizers.Split(Regex(BETWEEN), "removed")


def feature_buckets(text: str) -> Iterator[np.ndarray]:
    """The buckets of all runs of one to three words, in parts of bounded size.

    A run's words are joined by one space; its bucket comes from the checksum of
    its bytes.
    """
    spaced = b" " + re.sub(BETWEEN.encode(), b" ", text.encode().lower())  # bytes.lower changes A-Z only
    pieces = (m.group() for m in PIECE.finditer(spaced))
    words: list[bytes] = []  # each with the space before it
    while True:
        known = len(words)
        for _, piece in zip(range(SLAB), pieces):
            # One character per byte makes the offsets those of bytes.
            offsets = [span for _, span in _splitter().pre_tokenize_str(piece.decode("latin-1"))]
            words += [b" " + piece[start:end] for start, end in offsets]
        if len(words) == known:
            return
        sums = [crc32(word[1:]) for word in words]
        found = [sums[known:]]
        for more in range(1, LONGEST_RUN):
            sums = list(map(crc32, words[more:], sums))  # carries each run's checksum on over its next word
            found.append(sums[max(known - more, 0):])
        yield np.concatenate([np.array(part, dtype=np.int64) for part in found]) % BUCKETS
        words = words[1 - LONGEST_RUN:]


def with_buckets(texts: DataFrame) -> DataFrame:
    """``doc_id, buckets`` for every ``text``: the buckets of its features as 16-bit numbers."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [b"".join(part.astype("<u2").tobytes() for part in feature_buckets(text.as_py() or "")) for text in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found, pa.binary())], names=["doc_id", "buckets"])

    return texts.select("doc_id", "text").mapInArrow(run, "doc_id long, buckets binary")


def bucket_counts(bucketed: DataFrame) -> np.ndarray:
    """How many features each bucket has in all texts; a task sends one row per bucket at most."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, dtype=np.int64)
        for batch in batches:
            total += np.bincount(as_bytes(batch["buckets"])[0].view("<u2"), minlength=BUCKETS)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["bucket", "n"])

    counts = np.zeros(BUCKETS, dtype=np.int64)
    for bucket, n in bucketed.select("buckets").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm by which each bucket is more common in the target, smoothed by one."""
    s_all, t_all = int(corpus.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    return np.array([math.floor(1000 * math.log((t + 1) * s_all / ((s + 1) * t_all)))
                     for s, t in zip(corpus.tolist(), target.tolist())], dtype=np.int64)


def resampled(documents: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, seed: str = "42") -> DataFrame:
    """``doc_id, n_features, weight, score, rank`` of every document; only the drawn ones have a rank.

    ``percent`` of the documents with ``least_words`` words are drawn, those of
    the highest score first, ties to the smaller id.
    """
    # Finding the features takes most of the time, so they are stored between the count and the weighing.
    spark = documents.sparkSession
    path = scratch_path(spark, "features")
    with_buckets(whole_texts(documents)).write.parquet(path)
    features = spark.read.schema("doc_id long, buckets binary").parquet(path)
    gains = bucket_gains(bucket_counts(features), bucket_counts(with_buckets(target.select(F.lit(0).cast("long").alias("doc_id"), "text"))))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buckets, ends = as_bytes(batch["buckets"])
            before = np.concatenate([[0], np.cumsum(gains[buckets.view("<u2")])])[ends // 2]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(np.diff(ends) // 2), pa.array(np.diff(before))],
                                             names=["doc_id", "n_features", "weight"])

    number = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")).cast("binary"), 256), 1, 8), 16, 10)
    noise = F.floor(-1000 * F.log(-F.log((number.cast("long") + 0.5) / F.lit(4294967296.0))))
    # n words have n runs of one, n - 1 of two and n - 2 of three.
    least_features = sum(max(least_words - k, 0) for k in range(LONGEST_RUN))
    scores = reliable_checkpoint(
        features.mapInArrow(weigh, "doc_id long, n_features long, weight long")
        .withColumns({"score": F.col("weight") + noise, "long_enough": F.col("n_features") >= least_features}))
    drawn = percent * scores.where("long_enough").count() // 100
    places = rank_within(scores, ["long_enough"], [F.desc("score"), "doc_id"], "place")
    return places.select("doc_id", "n_features", "weight", "score", F.when(F.col("long_enough") & (F.col("place") <= drawn), F.col("place")).alias("rank"))
