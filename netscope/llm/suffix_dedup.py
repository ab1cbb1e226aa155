"""Removal of passages that repeat across documents, exact to the byte, by suffix arrays.

A full suffix array of a corpus would hold a number for every byte.  Most bytes
don't repeat, so the work is narrowed first without losing any match: of every
``LENGTH`` consecutive bytes, the short string with the smallest hash is an
anchor, and two equal passages have equal anchors.  All passages that hold an
anchor lie within its surroundings.  Where a smaller document has the same
surroundings, told by a 64-bit fingerprint, they go as a whole.  What is left to
judge are the first surroundings of each kind, at anchors that have several:
there the edges of shared passages lie.

Shards of these, trimmed to what they share, are sorted by induced sorting:
suffixes are classified, the leftmost-smaller substrings sorted (recursively
where names repeat), and all other suffixes induced from them in linear time.
Common prefixes, computed in the order of the text, then tell which passages repeat.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netscope.llm.text import as_bytes, binary_column, laid_out, slabs, whole_texts
from netscope.operators.util import scratch_path

LENGTH = 50
ANCHOR = 20
BUCKET_BYTES = 1 << 24
JUDGED_ROWS = 1 << 13  # surroundings that are judged at a time, unless one anchor has more
BEFORE = LENGTH - ANCHOR
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def suffix_array(text: np.ndarray) -> np.ndarray:
    """The starts of all suffixes of a text in their order, by induced sorting."""
    numbers = np.append(np.asarray(text, dtype=np.int64) + 1, 0)
    return np.array(_induced_sort(numbers)[1:], dtype=np.int64)


def _induced_sort(text: np.ndarray) -> list[int]:
    """The suffix array of a text that ends with its only 0."""
    n = len(text)
    # A suffix is smaller than the next one if its first sign is, or the same and the next one is smaller.
    change = np.flatnonzero(text[:-1] != text[1:])
    smaller = np.zeros(n, dtype=bool)
    smaller[change] = text[change] < text[change + 1]
    smaller[n - 1] = True
    runs = np.diff(np.concatenate([[-1], change]))
    smaller[:n - 1] = np.repeat(smaller[change], runs)
    starts = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    signs, is_smaller = text.tolist(), smaller.tolist()
    ends = np.cumsum(np.bincount(text))
    heads, tails = np.concatenate([[0], ends[:-1]]).tolist(), ends.tolist()

    def induce(leftmost: list[int]) -> list[int]:
        order = [-1] * n
        free = tails.copy()
        for i in reversed(leftmost):
            free[signs[i]] -= 1
            order[free[signs[i]]] = i
        free = heads.copy()
        for i in order:  # grows while it is read
            if i > 0 and not is_smaller[i - 1]:
                sign = signs[i - 1]
                order[free[sign]] = i - 1
                free[sign] += 1
        free = tails.copy()
        for at in range(n - 1, -1, -1):
            i = order[at]
            if i > 0 and is_smaller[i - 1]:
                sign = signs[i - 1]
                free[sign] -= 1
                order[free[sign]] = i - 1
        return order

    if len(starts) < 2:
        return induce(starts.tolist())
    order = np.array(induce(starts.tolist()), dtype=np.int64)
    leftmost = np.zeros(n, dtype=bool)
    leftmost[starts] = True
    order = order[leftmost[order]]
    lengths = np.zeros(n, dtype=np.int64)
    lengths[starts] = np.diff(np.append(starts, n - 1)) + 1
    fresh = np.ones(len(order), dtype=bool)
    same = np.flatnonzero(lengths[order[1:]] == lengths[order[:-1]]) + 1
    depth = 0
    while len(same):  # names differ where the substrings do
        done = lengths[order[same]] <= depth
        fresh[same[done]] = False
        same = same[~done]
        same = same[text[order[same] + depth] == text[order[same - 1] + depth]]
        depth += 1
    names = np.empty(n, dtype=np.int64)
    names[order] = np.cumsum(fresh) - 1
    if fresh.all():
        return induce(order.tolist())
    return induce(starts[np.array(_induced_sort(names[starts]))].tolist())


def common_prefixes(text: np.ndarray, order: np.ndarray, most: int = LENGTH) -> np.ndarray:
    """How much each suffix shares with the one before it in ``order``, up to ``most``; in the order of the text."""
    before = np.full(len(text), -1, dtype=np.int64)
    before[order[1:]] = order[:-1]
    shared = np.zeros(len(text), dtype=np.int64)
    at = np.flatnonzero(before >= 0)
    for depth in range(most):
        at = at[(np.maximum(at, before[at]) + depth) < len(text)]
        at = at[text[at + depth] == text[before[at] + depth]]
        shared[at] += 1
    return shared


def anchors(text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of one text's anchors and of their surroundings, and their places.

    Every passage of ``LENGTH`` bytes holds an anchor at least.
    """
    if len(text) < LENGTH:
        return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
    sums = np.concatenate([[np.uint64(0)], np.cumsum((text + np.uint64(1)) * _powers(_BASE, len(text)), dtype=np.uint64)])
    back = _powers(_INVERSE, len(text))
    grams = _mixed((sums[ANCHOR:] - sums[:-ANCHOR]) * back[:len(text) - ANCHOR + 1])
    # The leading bits, then the place: of equal hashes in a passage the first one counts.
    keys = grams >> np.uint64(28) << np.uint64(28) | np.arange(len(grams), dtype=np.uint64)
    width = LENGTH - ANCHOR + 1
    least, span = keys, 1
    while span < width:
        step = min(span, width - span)
        least = np.minimum(least[:-step], least[step:])
        span += step
    at = (least[np.concatenate([[True], least[1:] != least[:-1]])] & np.uint64((1 << 28) - 1)).astype(np.int64)
    start, end = np.maximum(at - BEFORE, 0), np.minimum(at + LENGTH, len(text))
    around = _mixed((sums[end] - sums[start]) * back[start] + ((at - start) * LENGTH).astype(np.uint64))
    return grams[at], around, at


def _mixed(hashes: np.ndarray) -> np.ndarray:
    return (hashes ^ hashes >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)


_TABLES: dict[int, np.ndarray] = {}


def _powers(base: np.uint64, n: int) -> np.ndarray:
    table = _TABLES.get(int(base))
    if table is None or len(table) < n:
        table = np.full(max(n, 1 << 17), base, dtype=np.uint64)
        table[0] = 1
        table = _TABLES[int(base)] = np.multiply.accumulate(table)
    return table[:n]


def _find_anchors(buckets: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Anchors by bucket, packed: one row for each bucket and slab of texts."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = as_bytes(batch["text"])
            doc_ids = batch["doc_id"].to_numpy()
            for lo, hi in slabs(offsets, BUCKET_BYTES):
                found = [anchors(data[a:b]) for a, b in zip(offsets[lo:hi], offsets[lo + 1:hi + 1])]
                hashes, around, places = (np.concatenate(x) for x in zip(*found))
                ids = np.repeat(doc_ids[lo:hi], [len(at) for _, _, at in found])
                sizes = np.repeat(np.diff(offsets[lo:hi + 1]), [len(at) for _, _, at in found])
                bucket = (hashes % np.uint64(buckets)).astype(np.int64)
                order = np.argsort(bucket, kind="stable")
                ends = np.concatenate([[0], np.cumsum(np.bincount(bucket, minlength=buckets))])
                part = lambda values: binary_column(values[order].view(np.uint8), ends * values.itemsize)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(buckets, dtype=np.int32)), part((hashes >> np.uint64(32)).astype(np.uint32)), part(around),
                     part(ids), part(places.astype(np.int32)), part(np.minimum(sizes - places, LENGTH).astype(np.uint8))],
                    names=["bucket", "hashes", "around", "ids", "places", "rest"]).filter(pa.array(np.diff(ends) > 0))

    return find


def _repeated_anchors(table: pa.Table) -> pa.Table:
    """What the anchors of one bucket tell: ``size`` bytes from ``start`` go, or are to be judged if ``anchor`` is set."""
    read = lambda name, kind: np.frombuffer(as_bytes(table[name].combine_chunks())[0].tobytes(), dtype=kind)
    hashes, around, ids = read("hashes", np.uint32), read("around", np.uint64), read("ids", np.int64)
    order = np.lexsort((around, hashes))
    hashes, around, ids = hashes[order], around[order], ids[order]
    places, rest = read("places", np.int32)[order], read("rest", np.uint8)[order]
    new_anchor = np.concatenate([[True], hashes[1:] != hashes[:-1]])
    new_kind = new_anchor | np.concatenate([[True], around[1:] != around[:-1]])
    spread = lambda values, starts: np.repeat(values, np.diff(np.append(starts, len(ids))))
    of_anchor, of_kind = np.flatnonzero(new_anchor), np.flatnonzero(new_kind)
    gone = ids > spread(np.minimum.reduceat(ids, of_kind), of_kind)
    judged = ~gone & spread((np.add.reduceat(new_kind.astype(np.int64), of_anchor) > 1)
                            & (np.minimum.reduceat(ids, of_anchor) != np.maximum.reduceat(ids, of_anchor)), of_anchor)
    keep = np.flatnonzero(gone | judged)
    keep = keep[np.lexsort((places[keep], ids[keep]))]
    start = np.maximum(places[keep] - BEFORE, 0)
    anchor = table["bucket"][0].as_py() + (hashes[keep].astype(np.int64) << 31)
    return pa.table({"doc_id": ids[keep], "start": start, "size": places[keep] + rest[keep] - start,
                     "place": places[keep] - start, "anchor": pa.array(anchor, mask=gone[keep])})


def _surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the surroundings that are to be judged."""
    for batch in batches:
        data, offsets = as_bytes(batch["text"])
        lists = batch["asked"]
        row = np.repeat(np.arange(len(batch)), np.diff(lists.offsets.to_numpy()))
        asked = lists.flatten()
        start, size = (asked.field(name).to_numpy().astype(np.int64) for name in ("start", "size"))
        for lo in range(0, len(row), 1 << 14):
            part = slice(lo, lo + (1 << 14))
            ends = np.concatenate([[0], np.cumsum(size[part])])
            at = np.repeat(offsets[row[part]] + start[part] - ends[:-1], size[part]) + np.arange(ends[-1])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(pa.array(row[part])), *(asked.field(name)[part] for name in ("anchor", "start", "place")),
                 binary_column(data[at], ends)], names=["doc_id", "anchor", "start", "place", "around"])


def _shared_with_others(anchor: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """How many leading signs each row has in common with another row of its anchor."""
    words = np.ascontiguousarray(np.pad(signs, ((0, 0), (0, -signs.shape[1] % 8)))).view(">u8")
    order = np.lexsort((*words.T[::-1], anchor))
    same = np.logical_and.accumulate(signs[order[1:]] == signs[order[:-1]], axis=1).sum(axis=1) * (anchor[order[1:]] == anchor[order[:-1]])
    shared = np.zeros(len(anchor), dtype=np.int64)
    shared[order] = np.maximum(np.append(same, 0), np.append(0, same))
    return shared


def trimmed(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Where the part of each row's surroundings starts and ends that another row may share."""
    data, offsets = as_bytes(table["around"].combine_chunks())
    place, anchor, sizes = table["place"].to_numpy(), table["anchor"].to_numpy(), np.diff(offsets)
    data = np.concatenate([np.zeros(BEFORE, dtype=np.uint8), data, np.zeros(LENGTH, dtype=np.uint8)])
    at = (offsets[:-1] + place + BEFORE)[:, None]  # signs of a neighbour only make a part longer than it need be
    before = np.minimum(_shared_with_others(anchor, data[at - 1 - np.arange(BEFORE)]), place)
    after = np.minimum(_shared_with_others(anchor, data[at + ANCHOR + np.arange(BEFORE)]), sizes - place - ANCHOR)
    return place - before, place + ANCHOR + after


def first_documents(texts: list[bytes], owners: np.ndarray, length: int = LENGTH) -> list[list[int]]:
    """For each place in each text where ``length`` bytes follow, the smallest owner of a text with the same bytes."""
    sizes = np.array([len(t) for t in texts])
    joined = np.zeros(int(sizes.sum()) + len(texts), dtype=np.int64)
    begins = np.concatenate([[0], np.cumsum(sizes + 1)])
    inside = np.ones(len(joined), dtype=bool)
    inside[begins[1:] - 1] = False  # a 0 ends each text
    joined[inside] = np.frombuffer(b"".join(texts), dtype=np.uint8).astype(np.int64) + 1
    order = suffix_array(joined)
    shared = common_prefixes(joined, order, length)[order]
    owner = np.repeat(owners, sizes + 1)[order]
    left = (np.repeat(begins[1:] - 1, sizes + 1) - np.arange(len(joined)))[order]
    runs = np.flatnonzero(np.concatenate([[True], (shared[1:] < length)]))
    first = np.empty(len(joined), dtype=np.int64)
    first[order] = np.repeat(np.minimum.reduceat(np.where(left >= length, owner, np.iinfo(np.int64).max), runs),
                             np.diff(np.append(runs, len(order))))
    return [first[b:b + n - length + 1].tolist() for b, n in zip(begins, sizes)]


def _judged(table: pa.Table) -> pa.Table:
    """The passages of one shard that a smaller document has too.

    Equal passages have equal anchors, so a few anchors are judged at a time.
    """
    table = table.take(pa.array(np.argsort(table["anchor"].to_numpy(), kind="stable")))
    anchor = table["anchor"].to_numpy()
    starts = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1], [True]]))
    return pa.concat_tables(_judged_anchors(table.slice(starts[lo], starts[hi] - starts[lo])) for lo, hi in slabs(starts, JUDGED_ROWS))


def _judged_anchors(table: pa.Table) -> pa.Table:
    begin, end = trimmed(table)
    rows = np.flatnonzero(end - begin >= LENGTH)
    around, ids, starts = table["around"], table["doc_id"].to_numpy(), table["start"].to_numpy()
    texts = [a[b:e] for a, b, e in zip(around.take(pa.array(rows)).to_pylist(), begin[rows].tolist(), end[rows].tolist())]
    owners: dict[bytes, int] = {}
    for text, owner in zip(texts, ids[rows].tolist()):
        owners[text] = min(owner, owners.get(text, owner))
    firsts = dict(zip(owners, first_documents(list(owners), np.array(list(owners.values()))))) if owners else {}
    found = [(ids[:0], starts[:0], starts[:0])]
    for lo in range(0, len(rows), JUDGED_ROWS):
        own = rows[lo:lo + JUDGED_ROWS]
        first, ends = laid_out([firsts[text] for text in texts[lo:lo + JUDGED_ROWS]])
        row = np.repeat(own, np.diff(ends))
        gone = first < ids[row]
        # Passages that start at one sign after the other go as one part.
        joined = gone[1:] & gone[:-1] & (row[1:] == row[:-1])
        head, tail = np.flatnonzero(gone & ~np.append(False, joined)), np.flatnonzero(gone & ~np.append(joined, False))
        start = starts[row[head]] + begin[row[head]] + head - np.repeat(ends[:-1], np.diff(ends))[head]
        found.append((ids[row[head]], start.astype(np.int32), (tail - head + LENGTH).astype(np.int32)))
    return pa.table(dict(zip(("doc_id", "start", "size"), map(np.concatenate, zip(*found)))))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The texts without the parts named in ``gone``."""
    for batch in batches:
        data, offsets = as_bytes(batch["text"])
        out, removed, spans, ends = [], [], [], [0]
        for i, parts in enumerate(batch["gone"]):
            text = data[offsets[i]:offsets[i + 1]]
            gone = np.zeros(len(text) + 1, dtype=np.int64)
            if parts.is_valid:
                start = parts.values.field("start").to_numpy()
                np.add.at(gone, start, 1)
                np.add.at(gone, start + parts.values.field("size").to_numpy(), -1)
            gone = np.cumsum(gone)[:-1] > 0
            out.append(text[~gone])
            removed.append(int(gone.sum()))
            spans.append(int((gone & ~np.concatenate([[False], gone[:-1]])[:len(gone)]).sum()))
            ends.append(ends[-1] + len(out[-1]))
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(np.diff(offsets)), pa.array(removed, pa.int64()), pa.array(spans, pa.int64()),
             binary_column(np.concatenate([np.zeros(0, dtype=np.uint8), *out]), np.array(ends))],
            names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def without_repeated_passages(documents: DataFrame) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept`` for every document.

    A byte goes when 50 bytes around it also stand in a document with a smaller
    ``doc_id``; ``kept`` holds the other bytes of the UTF-8 text.  Passages are
    judged on the texts as given and never cross documents.  Texts under 50
    bytes, empty and null ones stay as they are.  Rows that repeat a ``doc_id``
    are treated alike, as parts of one document.
    """
    spark = documents.sparkSession
    texts = whole_texts(documents)
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(1, -(-total // BUCKET_BYTES))
    path = scratch_path(spark, "anchors")
    (texts.mapInArrow(_find_anchors(buckets), "bucket int, hashes binary, around binary, ids binary, places binary, rest binary")
     .groupBy("bucket").applyInArrow(_repeated_anchors, "doc_id long, start int, size int, place int, anchor long")
     .write.option("compression", "zstd").parquet(path))
    found = spark.read.schema("doc_id long, start int, size int, place int, anchor long").parquet(path)
    asked = found.where("anchor is not null").groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "start", "size", "place")).alias("asked"))
    judged = (texts.join(asked, "doc_id").select("doc_id", "text", "asked")
              .mapInArrow(_surroundings, "doc_id long, anchor long, start int, place int, around binary")
              .groupBy(F.pmod("anchor", F.lit(8 * buckets)).alias("shard")).applyInArrow(_judged, "doc_id long, start int, size int"))
    gone = (found.where("anchor is null").select("doc_id", "start", "size").union(judged)
            .groupBy("doc_id").agg(F.collect_list(F.struct("start", "size")).alias("gone")))
    return texts.join(gone, "doc_id", "left").select("doc_id", "text", "gone").mapInArrow(
        _cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
