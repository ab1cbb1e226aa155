"""Fingerprints that tell whether two texts are equal, how alike they are, and where they differ.

A text is cut into sections (at blank lines), these into paragraphs (at line
ends) and these into short pieces (at ends of sentences, or after 24
characters).  Every piece is hashed, and every paragraph, section and text gets
the hash of the hashes below it: a Merkle tree.  Equal texts have equal roots;
where roots differ, only branches with different hashes hold edits.

A fingerprint is the root's hash and the tree as text: ``/`` before each
section, ``.`` before each paragraph, and six hexadecimal digits for each piece.

A null text counts as an empty one, which has one empty piece.  Rows without
``doc_id`` are left out, and further columns are ignored.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b, sha256

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netscope.llm.text import whole_texts

SECTION = re.compile(r".+?(?:\n\s*\n|\Z)", re.DOTALL)
PARAGRAPH = re.compile(r"[^\n]*\n|[^\n]+")
PIECE = re.compile(r"[^.!?\n]{1,24}[.!?\s]*|[.!?\s]+")
DIGITS = 6


def _hash(data: bytes) -> bytes:
    return blake2b(data, digest_size=16).digest()


def fingerprint(text: str) -> str:
    """The root hash of a text's tree, then the tree."""
    tops, tree = [], []
    for section in SECTION.findall(text) or [""]:
        middle = []
        tree.append("/")
        for paragraph in PARAGRAPH.findall(section) or [""]:
            leaves = [_hash(piece.encode()) for piece in PIECE.findall(paragraph) or [""]]
            middle.append(_hash(b"".join(leaves)))
            tree += [".", *(leaf[:DIGITS // 2].hex() for leaf in leaves)]
        tops.append(_hash(b"".join(middle)))
    return _hash(b"".join(tops)).hex() + "".join(tree)


def _pieces(print_: str) -> Counter:
    tree = re.sub("[/.]", "", print_[print_.index("/"):])
    return Counter(tree[i:i + DIGITS] for i in range(0, len(tree), DIGITS))


def likeness(a: str, b: str) -> float:
    """The share of pieces that two fingerprints have in common: 1 for equal texts, 0 where nothing is shared."""
    if a.partition("/")[0] == b.partition("/")[0]:
        return 1.0
    ours, theirs = _pieces(a), _pieces(b)
    return 2 * (ours & theirs).total() / (ours.total() + theirs.total())


def text_trees(documents: DataFrame) -> DataFrame:
    """``doc_id, n_chars, fingerprint`` of every whole text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(text.as_py()) for text in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["n_chars"], pa.array(prints, pa.string())],
                                             names=["doc_id", "n_chars", "fingerprint"])

    texts = whole_texts(documents).select("doc_id", F.length("text").cast("long").alias("n_chars"), "text")
    return texts.mapInArrow(run, "doc_id long, n_chars long, fingerprint string")


def edited_paragraphs(before: DataFrame, after: DataFrame) -> DataFrame:
    """``doc_id, section, paragraph`` of what ``after`` has and ``before`` lacks, both counted from 0.

    Takes two results of :func:`text_trees`.  Documents with equal roots are
    passed over, then equal sections, so only branches with edits are compared
    by paragraph.  Where paragraphs were only removed, there is no row.
    """
    root, tree = F.substring_index("fingerprint", "/", 1), F.expr("substring(fingerprint, instr(fingerprint, '/') + 1)")
    old = before.select("doc_id", root.alias("old_root"), tree.alias("old_tree"))
    changed = (after.select("doc_id", root.alias("root"), tree.alias("tree")).join(old, "doc_id").where("root <> old_root"))
    sections = lambda column: F.posexplode(F.split(column, "/")).alias("section", "branch")
    kept = changed.select("doc_id", sections("old_tree")).select("doc_id", "branch").distinct()
    new = changed.select("doc_id", sections("tree")).join(kept, ["doc_id", "branch"], "left_anti")
    paragraphs = lambda column: F.posexplode(F.split(F.expr(f"substring({column}, 2)"), "[.]")).alias("paragraph", "leaves")
    known = kept.select("doc_id", paragraphs("branch")).select("doc_id", "leaves").distinct()
    return new.select("doc_id", "section", paragraphs("branch")).join(known, ["doc_id", "leaves"], "left_anti").select("doc_id", "section", "paragraph")


def with_next_text(documents: DataFrame, parts: int | None = None) -> DataFrame:
    """Deal documents so that each is followed by the next one in the order of ``doc_id``; the first follows the last.

    Returns ``part, doc_id, text, borrowed``, sorted within partitions.  Every
    part ends with a ``borrowed`` copy of the document that comes after it, so
    texts move once and no task needs another's rows.  Rows that share a
    ``doc_id`` follow each other in the order of their texts.
    """
    spark = documents.sparkSession
    texts = whole_texts(documents)
    parts = parts or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = texts.approxQuantile("doc_id", [i / parts for i in range(1, parts)], 0.25 / parts) if parts > 1 else []
    bounds = np.unique(np.array(cuts, dtype=np.int64))

    @F.pandas_udf("int")
    def part_of(ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, ids, side="right"))

    part = part_of("doc_id")
    # One id per part; each part's first document is also the last of the part before.
    firsts = [(r.part, r.first) for r in texts.groupBy(part.alias("part")).agg(F.min("doc_id").alias("first")).orderBy("part").collect()]
    lenders = [(before, first) for (before, _), (_, first) in zip(firsts[-1:] + firsts[:-1], firsts)]
    borrowed = (texts.where(F.col("doc_id").isin([first for _, first in lenders])).groupBy("doc_id").agg(F.min("text").alias("text"))
                .join(F.broadcast(spark.createDataFrame(lenders, "part int, doc_id long")), "doc_id"))
    both = texts.select(part.alias("part"), "doc_id", "text", F.lit(False).alias("borrowed")).union(
        borrowed.select("part", "doc_id", "text", F.lit(True)))
    return both.repartition(parts, "part").sortWithinPartitions("part", "borrowed", "doc_id", "text")


def edit_trial(documents: DataFrame) -> DataFrame:
    """Fingerprints of every text, of an edited one, and how like both and the next document they are.

    The edit replaces the last half of a text by as many characters from the
    start of the next document.
    """
    columns = ("doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next")
    kinds = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None  # a document that waits for the next one
        for batch in batches:
            rows = []
            for doc, text, borrowed in zip(*(batch[c] for c in ("doc_id", "text", "borrowed"))):
                text = text.as_py()
                own = fingerprint(text)
                if last:
                    doc_id, before, print_ = last
                    half = len(before) // 2
                    edited = before[:len(before) - half] + text[:half]
                    new = fingerprint(edited)
                    rows.append((doc_id, len(before), sha256(edited.encode()).hexdigest(), print_, new,
                                 likeness(print_, new), likeness(print_, own)))
                last = None if borrowed.as_py() else (doc.as_py(), text, own)
            yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows) if rows else [[]] * len(kinds), kinds)],
                                             names=list(columns))

    return with_next_text(documents).mapInArrow(
        run, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double")
