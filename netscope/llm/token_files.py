"""Corpora as files of token ids, ready for a training job to read in order.

Ids are numbered by how often they occur, the most frequent first, so that most
of them fit one byte.  A document is stored as control bytes, which hold the
lengths of four numbers each, and data bytes with the numbers themselves.  A
table of the 256 control bytes gives the lengths back, so many documents are
decoded at once by a few numpy operations.

The files are Parquet: a ``tokens`` table in the order of ``doc_id`` and a small
``ids`` table with the id of each number.  Spark writes and commits them, so
that a lost executor leaves no half-written file, and any store that Spark
reaches can hold them.
"""

from __future__ import annotations

import gc
import json
import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from netscope.llm.text import as_bytes, binary_column, gather_lists, laid_out, slabs, whole_texts
from netscope.operators.util import scratch_path

SLAB = 1 << 26
PACKED = "doc_id long, n_tokens long, control binary, data binary"
# The byte lengths of the four numbers that each control byte stands for.
LENGTHS = np.array([[(c >> 2 * i & 3) + 1 for i in range(4)] for c in range(256)], dtype=np.uint8)

# From a column of texts to all their ids, and where each text's ids start and end.
Encoder = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


def pack(numbers: np.ndarray, ends: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """Columns of control and data bytes for lists of 32-bit numbers that lie between successive ``ends``.

    Each list is filled up with zeros to a multiple of four.
    """
    sizes = np.diff(ends)
    starts = np.concatenate([[0], np.cumsum(-(-sizes // 4) * 4)])
    filled = np.zeros(starts[-1], dtype="<u4")
    filled[np.repeat(starts[:-1] - ends[:-1], sizes) + np.arange(ends[-1])] = numbers
    extra = (filled > 0xFF).astype(np.uint8) + (filled > 0xFFFF) + (filled > 0xFFFFFF)
    four = extra.reshape(-1, 4)
    control = four[:, 0] | four[:, 1] << 2 | four[:, 2] << 4 | four[:, 3] << 6
    data = filled.view(np.uint8).reshape(-1, 4)[np.arange(4, dtype=np.uint8) <= extra[:, None]]
    data_ends = np.concatenate([[0], np.cumsum(four.sum(axis=1, dtype=np.int64) + 4)])[starts // 4]
    return binary_column(control, starts // 4), binary_column(data, data_ends)


def unpack(control: pa.Array, data: pa.Array, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of all lists one after another, and where each list starts and ends."""
    codes, starts = as_bytes(control)
    lengths = LENGTHS[codes].reshape(-1)
    out = np.zeros((len(lengths), 4), dtype=np.uint8)
    out[np.arange(4, dtype=np.uint8) < lengths[:, None]] = as_bytes(data)[0]
    ends = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
    return out.view("<u4").reshape(-1)[np.repeat(4 * starts[:-1] - ends[:-1], sizes) + np.arange(ends[-1])], ends


@lru_cache(maxsize=2)
def _tokenizers(definition: str) -> tuple:
    """The tokenizer; the same without its clean-up, for words that need none; and which ids end a word."""
    from tokenizers import Tokenizer, pre_tokenizers

    plain = json.loads(definition) | {"normalizer": None, "pre_tokenizer": None, "added_tokens": []}
    bare = Tokenizer.from_str(json.dumps(plain))
    bare.pre_tokenizer = pre_tokenizers.Sequence(
        [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
    suffix = plain["model"]["end_of_word_suffix"]
    ends_word = np.zeros(max(plain["model"]["vocab"].values()) + 1, dtype=bool)
    ends_word[[i for token, i in plain["model"]["vocab"].items() if token.endswith(suffix)]] = True
    return Tokenizer.from_str(definition), bare, ends_word


def word_encoder(definition: str) -> Encoder:
    """An encoder for tokenizers that mark word ends, drop white space and lower the case.

    As such a tokenizer never joins signs across white space, every distinct
    word of a column is encoded once.  ``definition`` is the text of a
    vocabulary file in the ``tokenizers`` JSON format.
    """
    def encode_words(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        full, bare, ends_word = _tokenizers(definition)
        # Lower-case Latin letters are one word and need no clean-up: many go through the library as one text.
        simple = pc.match_substring_regex(words, "^[a-z\u00df-\u00f6\u00f8-\u00ff]+$").to_numpy(zero_copy_only=False)
        letters = words.filter(pa.array(simple)).to_pylist()
        texts = [" ".join(letters[i:i + 200]) for i in range(0, len(letters), 200)]
        easy = laid_out([e.ids for e in bare.encode_batch_fast(texts, add_special_tokens=False)])[0]
        easy_ends = np.concatenate([[0], np.flatnonzero(ends_word[easy]) + 1])
        rest = words.filter(pa.array(~simple)).to_pylist()
        hard, hard_ends = laid_out([e.ids for e in full.encode_batch_fast(rest, add_special_tokens=False)])
        at = np.empty(len(words), dtype=np.int64)
        at[simple], at[~simple] = np.arange(len(letters)), len(letters) + np.arange(len(rest))
        return gather_lists(np.concatenate([easy, hard]), np.concatenate([easy_ends, len(easy) + hard_ends[1:]]), at)

    def encode(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        special = [t.content for t in _tokenizers(definition)[0].get_added_tokens_decoder().values()]
        words = pc.split_pattern(texts, " ")
        distinct = words.flatten().dictionary_encode()
        # Words that differ by case or by signs at the end share the rest.  Marks that combine with letters
        # and the names of special tokens depend on case, so words with them stay as they are.
        depends = pc.match_substring_regex(distinct.dictionary, "[\\p{M}\u0130]|(?i:" + "|".join(map(regex.escape, special or ["\0"])) + ")")
        cut = pc.replace_substring_regex(distinct.dictionary, r"([\p{L}\p{N}])([!-/:-@\[-`{-~]+)(\n|$)", r"\1 \2 ")
        parts = pc.split_pattern(pc.if_else(depends, distinct.dictionary, pc.utf8_lower(cut)), " ")
        single = parts.flatten().dictionary_encode()
        ids, ends = gather_lists(*encode_words(single.dictionary), single.indices.to_numpy())
        ids, ends = gather_lists(ids, ends[parts.offsets.to_numpy()], distinct.indices.to_numpy())
        return ids.astype(np.uint32), ends[words.offsets.to_numpy()]

    return encode


def _numbering(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids by falling count (ties to the smaller id), and the place of each id among them."""
    ids = np.argsort(-counts, kind="stable")
    places = np.empty(len(ids), dtype="<u4")
    places[ids] = np.arange(len(ids))
    return ids.astype("<u4"), places


def _first_numbering(documents: DataFrame, encode: Encoder, end_id: int, vocabulary: int) -> tuple[np.ndarray, np.ndarray]:
    """A numbering from a thousand texts at most, which only keeps the unsorted tokens small."""
    few = documents.where("length(text) < 20000").select(F.col("text").cast("string")).limit(1000).collect()
    counts = np.bincount(encode(pa.array([r.text for r in few], pa.string()))[0], minlength=vocabulary)
    counts[end_id] += len(few)
    return _numbering(counts)


def _tokenized(documents: DataFrame, encode: Encoder, end_id: int, places: np.ndarray) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gc.disable()  # millions of small lists without cycles
        for batch in batches:
            for lo, hi in slabs(as_bytes(batch["text"])[1], SLAB):
                ids, ends = encode(batch["text"].slice(lo, hi - lo))
                closed = np.full(len(ids) + hi - lo, end_id, dtype="<u4")
                closed[np.arange(len(ids)) + np.repeat(np.arange(hi - lo), np.diff(ends))] = ids
                ends = ends + np.arange(hi - lo + 1)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(lo, hi - lo), pa.array(np.diff(ends)), *pack(places[closed], ends)],
                    names=["doc_id", "n_tokens", "control", "data"])

    return whole_texts(documents).mapInArrow(run, PACKED)


def _counted(tokens: DataFrame, vocabulary: int) -> np.ndarray:
    """How often each number occurs in all documents; each task sends one row per number at most."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(vocabulary, dtype=np.int64)
        for batch in batches:
            total += np.bincount(unpack(batch["control"], batch["data"], batch["n_tokens"].to_numpy())[0], minlength=vocabulary)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["number", "n"])

    counts = np.zeros(vocabulary, dtype=np.int64)
    for number, n in tokens.mapInArrow(run, "number long, n long").groupBy("number").agg(F.sum("n")).collect():
        counts[number] = n
    return counts


def write_tokens(documents: DataFrame, path: str, encode: Encoder, vocabulary: int, end_id: int) -> None:
    """Encode every whole text and write the ids to ``path`` in ascending order of ``doc_id``.

    ``end_id`` is put after each document, so empty and null texts have this one
    id.  ``vocabulary`` is the number of ids that ``encode`` may return.  Rows
    that repeat a ``doc_id`` are written side by side.
    """
    spark = documents.sparkSession
    first_ids, places = _first_numbering(documents, encode, end_id, vocabulary)
    unsorted = scratch_path(spark, "tokens")
    _tokenized(documents, encode, end_id, places).write.option("compression", "zstd").parquet(unsorted)
    tokens = spark.read.schema(PACKED).parquet(unsorted)
    order, final = _numbering(_counted(tokens, vocabulary))

    def renumber(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, first = TaskContext.get().partitionId(), 0
        for batch in batches:
            numbers, ends = unpack(batch["control"], batch["data"], sizes := batch["n_tokens"].to_numpy())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["n_tokens"], *pack(final[numbers], ends), pa.array(np.full(len(batch), shard, dtype=np.int32)),
                 pa.array(first + ends[:-1])], names=["doc_id", "n_tokens", "control", "data", "shard", "first"])
            first += int(sizes.sum())

    (tokens.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "n_tokens", "data")
     .mapInArrow(renumber, f"{PACKED}, shard int, first long").write.option("compression", "zstd").parquet(f"{path}/tokens"))
    ids = [(i, int(x)) for i, x in enumerate(first_ids[order])]
    spark.createDataFrame(ids, "number int, id int").coalesce(1).write.parquet(f"{path}/ids")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids`` of every document in the files under ``path``.

    ``start`` counts the ids of all documents before it.  ``ids`` holds
    little-endian unsigned 32-bit integers, the end id included.
    """
    rows = spark.read.parquet(f"{path}/ids").orderBy("number").collect()  # one row per id of the vocabulary
    ids = np.array([r.id for r in rows], dtype="<u4")
    tokens = spark.read.schema(f"{PACKED}, shard int, first long").parquet(f"{path}/tokens")
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = (tokens.groupBy("shard").agg(F.sum("n_tokens").alias("n"))  # one row per written partition
              .select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before")))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers, ends = unpack(batch["control"], batch["data"], batch["n_tokens"].to_numpy())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["start"], batch["n_tokens"], binary_column(ids[numbers].view(np.uint8), ends * 4)],
                names=["doc_id", "start", "n_tokens", "ids"])

    return (tokens.join(F.broadcast(shards), "shard")
            .select("doc_id", (F.col("first") + F.col("before")).alias("start"), "n_tokens", "control", "data")
            .mapInArrow(decode, "doc_id long, start long, n_tokens long, ids binary"))
