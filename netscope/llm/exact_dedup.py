"""Exact removal of repeated documents by composable polynomial fingerprints.

A text is read as a polynomial in a fixed base, modulo two primes.  Its chunks
are hashed side by side in one matrix product and combined by shifting each
chunk's hash by the length before it, so a text of any length takes the memory
of a few chunks.  Texts with equal fingerprints are then compared with their
group's first text chunk by chunk, which makes the result exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netscope.llm.text import as_bytes, slabs, whole_texts
from netscope.operators.util import reliable_checkpoint

PRIMES = (2147483647, 2147483629)
BASES = (911382323, 972663749)
CHUNK = 1024  # 8 + 31 + 10 bits: a chunk's sum is exact in a float64
COMPARED = 1 << 16
MEMBERS_PER_PART = 1000
# Runs of white space other than a single space.
RUNS = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"


def _powers(base: int, prime: int, n: int) -> np.ndarray:
    out = np.ones(n, dtype=np.uint64)
    filled = 1
    while filled < n:
        more = min(filled, n - filled)
        out[filled:filled + more] = out[:more] * np.uint64(pow(base, filled, prime)) % np.uint64(prime)
        filled += more
    return out


def combine(left: int, left_length: int, right: int, which: int = 0) -> int:
    """The fingerprint of two texts put together, from those of the parts."""
    return (left + pow(BASES[which], left_length, PRIMES[which]) * right) % PRIMES[which]


def fingerprints(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One 62-bit fingerprint for each text of a column's bytes."""
    out = np.zeros(len(offsets) - 1, dtype=np.int64)
    weights = np.stack([_powers(b, p, CHUNK) for b, p in zip(BASES, PRIMES)], axis=1).astype(np.float64)
    for lo, hi in slabs(offsets, 1 << 22):
        counts = np.maximum(1, -(-np.diff(offsets[lo:hi + 1]) // CHUNK))
        first = np.concatenate([[0], np.cumsum(counts)])
        chunks = np.zeros(int(first[-1]) * CHUNK, dtype=np.uint8)
        for i in range(lo, hi):
            at = first[i - lo] * CHUNK
            chunks[at:at + offsets[i + 1] - offsets[i]] = data[offsets[i]:offsets[i + 1]]
        chunks = chunks.reshape(-1, CHUNK)
        hashes = np.concatenate([chunks[k:k + 4096].astype(np.float64) @ weights for k in range(0, len(chunks), 4096)])
        nth = np.arange(first[-1]) - np.repeat(first[:-1], counts)
        whole = []
        for which, (base, prime) in enumerate(zip(BASES, PRIMES)):
            shift = _powers(pow(base, CHUNK, prime), prime, int(counts.max()))
            part = hashes[:, which].astype(np.uint64) % np.uint64(prime) * shift[nth] % np.uint64(prime)
            whole.append(np.add.reduceat(part, first[:-1]) % np.uint64(prime))
        out[lo:hi] = (whole[0] << np.uint64(31) | whole[1]).astype(np.int64)
    return out


def _print_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = as_bytes(batch["text"])
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], batch["text_sha256"], pa.array(np.diff(offsets)), pa.array(fingerprints(data, offsets))],
            names=["doc_id", "text_sha256", "n_bytes", "fingerprint"])


def same_text(a: memoryview, b: memoryview) -> bool:
    """Compare two texts chunk by chunk, up to the first difference."""
    return len(a) == len(b) and all(a[i:i + COMPARED] == b[i:i + COMPARED] for i in range(0, len(a), COMPARED))


def _compare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come in runs of one group part, its leader first; only the leader's text is held."""
    run, leader = None, None
    for batch in batches:
        parts, is_leader = list(zip(batch["keep_id"].to_pylist(), batch["part"].to_pylist())), batch["leads"].to_pylist()
        texts, same = batch["text"], []
        for i, part in enumerate(parts):
            text = memoryview(texts[i].as_buffer()).cast("B")
            if part != run:
                run, leader = part, memoryview(bytes(text))
            same.append(is_leader[i] or same_text(leader, text))
        keep = pa.array([not x for x in is_leader])
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], batch["text_sha256"], batch["keep_id"], pa.array(same, pa.bool_())],
            names=["doc_id", "text_sha256", "keep_id", "same"]).filter(keep)


def _evenly_spaced(text: Column) -> Column:
    return F.regexp_replace(text, RUNS, " ")


def _digest(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def duplicate_groups(documents: DataFrame, fingerprint: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Which documents say the same, white space aside, and which one stays.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256`` for every
    document: texts are equal when they are identical after each run of white
    space became one space, and the smallest ``doc_id`` of equal texts stays.
    Empty and null texts are equal to each other.  A repeated row counts as one
    more member of its group, and all rows of the smallest id are kept.

    Only texts whose fingerprint occurs more than once are moved and compared.
    Large groups are compared in parts, each with its own copy of the first text.
    ``fingerprint`` may replace the step that adds the column ``fingerprint``.
    """
    texts = whole_texts(documents).select("doc_id", _evenly_spaced(F.col("text")).alias("text"))
    hashed = texts.withColumn("text_sha256", _digest(F.col("text")))
    open_rows = reliable_checkpoint(hashed.mapInArrow(
        _print_batches, "doc_id long, text_sha256 string, n_bytes long, fingerprint long"))
    if fingerprint:
        open_rows = fingerprint(open_rows)
    settled = []
    while True:
        groups = reliable_checkpoint(open_rows.groupBy("n_bytes", "fingerprint").agg(
            F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("n")).where("n > 1"))
        compared = reliable_checkpoint(_compared(hashed, open_rows.join(groups, ["n_bytes", "fingerprint"])))
        differing = compared.where("not same")
        if differing.isEmpty():
            settled.append(_settle(open_rows, groups))
            return reduce(DataFrame.unionByName, settled)
        # Different texts met under one fingerprint: they form groups of their own in another pass.
        left = differing.groupBy("keep_id").agg(F.count(F.lit(1)).alias("gone"))
        groups = groups.join(left, "keep_id", "left").withColumn("n", F.col("n") - F.coalesce("gone", F.lit(0)))
        keys = differing.select("doc_id", "text_sha256").distinct()
        settled.append(_settle(open_rows.join(keys, ["doc_id", "text_sha256"], "left_anti"), groups))
        open_rows = reliable_checkpoint(open_rows.join(keys, ["doc_id", "text_sha256"], "left_semi"))


def _compared(hashed: DataFrame, members: DataFrame) -> DataFrame:
    """Every later text of each group, and whether it equals the group's first."""
    members = members.select("doc_id", "text_sha256", "keep_id", "n").distinct()
    parts = F.ceil(F.col("n") / MEMBERS_PER_PART).cast("int")
    follows = members.where("doc_id > keep_id").select(
        "doc_id", "text_sha256", "keep_id", F.pmod(F.hash("doc_id"), parts).alias("part"), F.lit(False).alias("leads"))
    leads = (members.where("doc_id = keep_id")
             .groupBy("doc_id", "keep_id", "n").agg(F.min("text_sha256").alias("text_sha256"))
             .select("doc_id", "text_sha256", "keep_id", F.explode(F.sequence(F.lit(0), parts - 1)).alias("part"),
                     F.lit(True).alias("leads")))
    return (hashed.join(leads.unionByName(follows), ["doc_id", "text_sha256"])
            .select("doc_id", "text_sha256", "keep_id", "part", "leads", F.col("text").cast("binary").alias("text"))
            .repartition("keep_id", "part").sortWithinPartitions("keep_id", "part", F.desc("leads"), "doc_id")
            .mapInArrow(_compare_batches, "doc_id long, text_sha256 string, keep_id long, same boolean"))


def _settle(rows: DataFrame, groups: DataFrame) -> DataFrame:
    keep = F.coalesce("keep_id", "doc_id")
    return rows.join(groups, ["n_bytes", "fingerprint"], "left").select(
        "doc_id", keep.alias("keep_id"), F.coalesce("n", F.lit(1)).cast("long").alias("group_size"),
        (F.col("doc_id") == keep).alias("kept"), "text_sha256")


def without_copies(documents: DataFrame) -> DataFrame:
    """The documents that stay, with all their columns; of rows that share an id and a text, one.

    Different texts under one id are documents of their own.  A row without id
    stays when no row with an id has its text; of several such rows, one.
    """
    kept = duplicate_groups(documents).where("kept").select("doc_id", F.col("text_sha256").alias("_digest"))
    hashed = documents.withColumn("_digest", _digest(_evenly_spaced(F.coalesce("text", F.lit("")))))
    named = hashed.join(kept, ["doc_id", "_digest"], "left_semi").dropDuplicates(["doc_id", "_digest"])
    unnamed = hashed.where("doc_id is null").dropDuplicates(["_digest"]).join(kept, "_digest", "left_anti")
    return named.unionByName(unnamed).drop("_digest")
