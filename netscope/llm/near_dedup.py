"""Near-duplicate documents by HyperMinHash sketches.

A document is its set of five-word shingles, hashed to 64 bits.  The leading
bits of a hash choose one of 128 buckets; each bucket keeps its smallest hash
as 16 bits: the number of leading zeros and the first bits after them.  Bands of
such registers bring likely partners together.  Before two full sets are
compared, the share of equal registers, corrected for chance collisions,
rules out most pairs that are not alike.

Documents with equal sets count as one from the start, so copies cost nothing
later on.  Candidates form clusters; a cluster is compared in blocks of bounded
size, and only links that join two groups are kept, never all pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netscope.llm.text import IS_SPACE, as_bytes, binary_column, slabs, whole_texts
from netscope.operators.graph import connected_components
from netscope.operators.util import reliable_checkpoint

WORDS = 5
BUCKET_BITS = 7
BUCKETS = 1 << BUCKET_BITS
MANTISSA_BITS = 10
BAND = 5
BANDS = BUCKETS // BAND
BLOCK = 256
# Five standard deviations of the estimate from 128 registers.
MARGIN = 0.17

_ODD = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers."""
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word, and the number of words before each text."""
    inside = ~IS_SPACE[data]
    begins, ends = inside.copy(), inside.copy()
    edges = offsets[1:-1][offsets[1:-1] < len(data)]
    begins[1:] &= ~inside[:-1]
    begins[edges] = inside[edges]
    ends[:-1] &= ~inside[1:]
    ends[edges[edges > 0] - 1] = inside[edges[edges > 0] - 1]
    first, last = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    hashes = np.empty(len(first), dtype=np.uint64)
    upper = np.arange(256, dtype=np.uint64) + 1
    upper[65:91] += 32
    for lo, hi in slabs(np.append(first, len(data)), 1 << 19):
        a, b = first[lo], last[hi - 1]
        sums = np.concatenate([[np.uint64(0)], np.cumsum(upper[data[a:b]] * _powers(_ODD, b - a), dtype=np.uint64)])
        value = (sums[last[lo:hi] - a] - sums[first[lo:hi] - a]) * _powers(_INVERSE, b - a)[first[lo:hi] - a]
        hashes[lo:hi] = _mixed(value + (last[lo:hi] - first[lo:hi]).astype(np.uint64))
    return hashes, np.searchsorted(first, offsets)


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct shingle hashes of all texts one after another, and where each text's start and end.

    ASCII letters count as lower case.  A text of fewer than five words has one
    shingle with all of them, one without words has none.
    """
    words, before = _words(data, offsets)
    counts = np.diff(before)
    factors = _mixed(np.arange(1, WORDS + 1, dtype=np.uint64)) | np.uint64(1)
    rolled = np.zeros(max(0, len(words) - WORDS + 1), dtype=np.uint64)
    for i, factor in enumerate(factors):
        rolled += words[i:i + len(rolled)] * factor
    rolled = _mixed(rolled)
    out, sizes = [], np.zeros(len(counts), dtype=np.int64)
    for i, (at, n) in enumerate(zip(before.tolist(), counts.tolist())):
        if n >= WORDS:
            own = np.sort(rolled[at:at + n - WORDS + 1])
            own = own[np.concatenate([[True], own[1:] != own[:-1]])]
        elif n:
            own = _mixed((words[at:at + n] * factors[:n]).sum(keepdims=True) + np.uint64(n))
        else:
            continue
        out.append(own)
        sizes[i] = len(own)
    return (np.concatenate(out) if out else np.zeros(0, dtype=np.uint64)), np.concatenate([[0], np.cumsum(sizes)])


def _registers(least: np.ndarray) -> np.ndarray:
    """Smallest hashes as 16 bits: the number of leading zeros and the first bits after the leading one."""
    least = least | np.uint64(1)
    zeros = (64 - np.frexp(least.astype(np.float64))[1]).clip(0, 62).astype(np.uint64)
    mantissa = (least << zeros << np.uint64(1)) >> np.uint64(64 - MANTISSA_BITS)
    return (zeros << np.uint64(MANTISSA_BITS) | mantissa).astype(np.uint16)


def sketches(hashes: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One row of 128 registers for each set, from its sorted hashes.

    A bucket without hashes keeps the smallest of all the set's hashes after
    mixing them anew, so that small sets have full sketches too, and any register
    of two sets is equal with the probability of their similarity.  Sets without
    shingles get zeros.
    """
    sizes = np.diff(ends)
    cell = np.repeat(np.arange(len(sizes)), sizes) * BUCKETS + (hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)
    least = np.flatnonzero(np.concatenate([[True], cell[1:] != cell[:-1]])) if len(cell) else np.zeros(0, dtype=np.int64)
    registers = np.zeros(len(sizes) * BUCKETS, dtype=np.uint16)
    registers[cell[least]] = _registers(hashes[least] << np.uint64(BUCKET_BITS))
    empty = np.repeat(sizes > 0, BUCKETS)
    empty[cell[least]] = False
    empty = np.flatnonzero(empty)
    work = np.concatenate([[0], np.cumsum(sizes[empty // BUCKETS])])
    for lo, hi in slabs(work, 1 << 18):
        own, n = empty[lo:hi], np.diff(work[lo:hi + 1])
        at = np.arange(work[hi] - work[lo]) + np.repeat(ends[own // BUCKETS] - (work[lo:hi] - work[lo]), n)
        seeds = _mixed((own % BUCKETS + 1).astype(np.uint64))
        registers[own] = _registers(np.minimum.reduceat(_mixed(hashes[at] ^ np.repeat(seeds, n)), work[lo:hi] - work[lo]))
    return registers.reshape(-1, BUCKETS)


def band_keys(registers: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of five registers."""
    keys = np.repeat(np.arange(1, BANDS + 1, dtype=np.uint64)[None, :], len(registers), axis=0)
    for i in range(BAND):
        keys = _mixed(keys * _ODD + registers[:, i:i + BANDS * BAND:BAND].astype(np.uint64))
    return keys


def estimate(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The likely similarity of sketches: the share of equal registers less what chance makes equal."""
    chance = 2.0 ** -MANTISSA_BITS / 3  # equal zeros with probability 1/3, then equal bits
    return ((a == b).mean(axis=-1) - chance) / (1 - chance)


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = as_bytes(batch["text"])
        for lo, hi in slabs(offsets, 1 << 21):
            hashes, ends = shingle_sets(data[offsets[lo]:offsets[hi]], offsets[lo:hi + 1] - offsets[lo])
            sizes = np.diff(ends)
            keys = band_keys(sketches(hashes, ends))
            owner = np.flatnonzero(sizes)
            sums = np.zeros((hi - lo, 2), dtype=np.uint64)
            if len(owner):
                sums[owner, 0] = np.add.reduceat(hashes, ends[:-1][owner])
                sums[owner, 1] = np.add.reduceat(_mixed(hashes ^ _ODD), ends[:-1][owner])
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"].slice(lo, hi - lo), pa.array(sizes), binary_column(sums.view(np.uint8).reshape(-1), np.arange(hi - lo + 1) * 16),
                pa.ListArray.from_arrays(pa.array(np.arange(hi - lo + 1, dtype=np.int32) * BANDS), pa.array(keys.view(np.int64).reshape(-1)))],
                names=["doc_id", "n_shingles", "set_key", "bands"])


class _Groups:
    """Which members are known to belong together."""

    def __init__(self, n: int) -> None:
        self.parent = list(range(n))

    def root(self, i: int) -> int:
        while self.parent[i] != i:
            self.parent[i] = self.parent[self.parent[i]]
            i = self.parent[i]
        return i

    def join(self, i: int, j: int) -> bool:
        i, j = self.root(i), self.root(j)
        self.parent[max(i, j)] = min(i, j)
        return i != j


def linked_pairs(sets: list[np.ndarray], side: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links between sets that are alike, as few as join all that belong together.

    Sets are compared across the two sides; with one side, all with each other.
    """
    sizes = np.array([len(s) for s in sets])
    registers = sketches(np.concatenate(sets), np.concatenate([[0], np.cumsum(sizes)]))
    groups, links, two = _Groups(len(sets)), [], side.any()
    order = np.argsort(sizes, kind="stable")
    for k, i in enumerate(order):
        others = order[k + 1:]
        others = others[100 * sizes[i] >= percent * sizes[others]]  # the union has at least the larger size
        if two:
            others = others[side[others] != side[i]]
        if not len(others):
            continue
        likely = estimate(registers[others], registers[i])
        others, likely = others[likely >= percent / 100 - MARGIN], likely[likely >= percent / 100 - MARGIN]
        for j in others[np.argsort(-likely, kind="stable")]:
            if groups.root(int(i)) == groups.root(int(j)):
                continue
            a, b = sets[i], sets[j]
            at = np.searchsorted(b, a)
            common = int((b[np.minimum(at, len(b) - 1)] == a).sum())
            if 100 * common >= percent * (len(a) + len(b) - common):
                groups.join(int(i), int(j))
                links.append((int(i), int(j)))
    return links


def _comparer(percent: int) -> Callable[[pa.Table], pa.Table]:
    def compare(table: pa.Table) -> pa.Table:
        ids, side = table["doc_id"].to_numpy(), table["side"].to_numpy()
        hashes, ends = shingle_sets(*as_bytes(table["text"].combine_chunks()))
        links = linked_pairs([hashes[a:b] for a, b in zip(ends, ends[1:])], side, percent)
        return pa.table({"a": pa.array([ids[i] for i, _ in links], pa.int64()), "b": pa.array([ids[j] for _, j in links], pa.int64())})

    return compare


def near_duplicate_groups(documents: DataFrame, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every document.

    Documents are linked when the intersection of their shingle sets has at least
    ``percent`` of the size of the union.  ``component_id`` is the smallest id
    that links lead to, and that document is the one kept.  Texts without words
    are linked with nothing.  Repeated rows of an id are all kept or all dropped.
    """
    texts = whole_texts(documents)
    described = reliable_checkpoint(texts.mapInArrow(
        _describe, "doc_id long, n_shingles long, set_key binary, bands array<long>"))
    # Equal sets are one class, named by its smallest document.
    classes = reliable_checkpoint(described.where("n_shingles > 0").groupBy("set_key", "n_shingles").agg(
        F.min(F.struct("doc_id", "bands")).alias("m")).select("set_key", "n_shingles", "m.*"))
    banded = classes.select("doc_id", F.explode("bands").alias("band"))
    met = reliable_checkpoint(banded.groupBy("band").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1"))
    likely = banded.join(met, "band").where(F.col("doc_id") != F.col("first")).select(
        F.col("first").alias("a"), F.col("doc_id").alias("b")).distinct()
    clusters = reliable_checkpoint(_grouped(likely))
    sizes = clusters.groupBy("group").agg(F.count(F.lit(1)).alias("n"))
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    # A member meets the members of every block: once as the first side and once as the second, or both within its own.
    pairs = clusters.join(reliable_checkpoint(sizes), "group").withColumn("blocks", blocks).withColumn("own", own).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "doc_id", "group", F.least("own", "other").alias("one"), F.greatest("own", "other").alias("two"),
        (F.col("own") > F.col("other")).cast("int").alias("side"))
    links = reliable_checkpoint(
        texts.dropDuplicates(["doc_id"]).join(pairs, "doc_id").groupBy("group", "one", "two")
        .applyInArrow(_comparer(percent), "a long, b long"))
    groups = _grouped(links).withColumnRenamed("group", "component_id")
    named = reliable_checkpoint(classes.select("set_key", "n_shingles", "doc_id").join(groups, "doc_id", "left").select(
        "set_key", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))
    component = F.coalesce("component_id", "doc_id")
    return described.select("doc_id", "set_key", "n_shingles").join(named, ["set_key", "n_shingles"], "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept"))


def _grouped(links: DataFrame) -> DataFrame:
    """``doc_id, group`` for every end of a link; a group is named by its smallest document."""
    ends = links.select(F.col("a").alias("v")).unionByName(links.select(F.col("b").alias("v")))
    return connected_components(links, ends).select(F.col("vertex").alias("doc_id"), F.col("component").alias("group"))


def without_near_duplicates(documents: DataFrame, percent: int = 80) -> DataFrame:
    """One document of each group of near duplicates, with all its columns.

    Rows without ``doc_id`` cannot be named in a group, and stay.
    """
    dropped = near_duplicate_groups(documents, percent).where("not kept").select("doc_id")
    return documents.join(dropped, "doc_id", "left_anti")
