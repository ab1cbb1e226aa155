"""Mixing sources to target weights, in fixed-length blocks of words.

The words of each source, document after document, are cut into blocks of one
length.  The mix is a row of output shards with a fixed number of slots; how
many slots of a shard go to each source is drawn at random, without missing the
sources' targets over all shards.  The slots of a source are numbered through
all shards, and a pseudorandom permutation of its block numbers maps them to
blocks, pass after pass.  Joining slots and blocks by number gives the mix.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from netscope.llm.text import SPACE, whole_texts
from netscope.operators.util import reliable_checkpoint

WORD = r"[^\x20\x09-\x0D]+"
BLOCK_WORDS = 256
SHARD_SLOTS = 1 << 16
MOST_PASSES = 2
CHUNK_DOCUMENTS = 10_000
GROUP_SHARDS = 1 << 12
TASK_SHARDS = 16
MOST_DRAWN = 1_000_000_000  # numpy draws exactly from fewer than so many
SWAP_ROUNDS = 32


def share_targets(sizes: dict[str | None, int], weights: dict[str | None, float], total: float,
                  most: float = MOST_PASSES) -> dict[str | None, float]:
    """Split ``total`` by weight; no source gets more than ``most`` times its size, others share the excess."""
    targets, free = {}, {s: w for s, w in weights.items() if sizes[s] > 0}
    left = total
    while free:
        unit = left / sum(free.values())
        full = [s for s, w in free.items() if w * unit > most * sizes[s]]
        if not full:
            targets |= {s: w * unit for s, w in free.items()}
            break
        for s in full:
            targets[s] = float(most * sizes[s])
            left -= targets[s]
            del free[s]
    return {s: targets.get(s, 0.0) for s in sizes}


def weights_in_turn(sources: list[str | None]) -> list[float]:
    """The weights 3, 1 and 2 again and again."""
    return [(3.0, 1.0, 2.0)[i % 3] for i in range(len(sources))]


@dataclass(frozen=True)
class Mix:
    """The plan of a mix.

    ``documents`` has ``doc_id, content`` (a hash of text and source), ``source,
    size`` (words) and, from the plan, the source's ``source_size`` and
    ``target``.  ``pieces`` has a row for each part of a document in each slot
    that takes it: ``shard, slot, pass, doc_id, content, first_word, n_words``.
    """

    documents: DataFrame
    pieces: DataFrame


def _draw(left: np.ndarray, slots: int, rng: np.random.Generator) -> np.ndarray:
    """How many of ``slots`` go to each source when its slots ``left`` are drawn at random without putting back."""
    total = int(left.sum())
    if total < MOST_DRAWN:
        return rng.multivariate_hypergeometric(left, slots, method="marginals")
    drawn = np.zeros_like(left)
    for i, own in enumerate(left.tolist()):  # so many that normal deviates of the same mean and spread serve
        mean = slots * own / total if total else 0
        spread = (mean * (1 - own / total) * (total - slots) / (total - 1)) ** 0.5 if total > 1 else 0
        drawn[i] = min(max(round(rng.normal(mean, spread)), slots - (total - own), 0), own, slots)
        slots, total = slots - int(drawn[i]), total - own
    return drawn


def _parts(quotas: np.ndarray, slots: int, rng: np.random.Generator) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Deal the sources' quotas to parts of ``slots``: what each part gets, and what those before it got."""
    left = quotas
    while (total := int(left.sum())) > 0:
        drawn = _draw(left, min(slots, total), rng)
        yield drawn, quotas - left
        left = left - drawn


def shard_draws(spark: SparkSession, quotas: np.ndarray, slots: int, seed: int) -> DataFrame:
    """Slots per shard and source: multinomial draws given that each source's slots add up to its quota.

    Groups of ``GROUP_SHARDS`` shards are drawn first, then the shards of each
    group in a task of its own.  Columns: ``shard, number`` (of the source),
    ``n, earlier`` (slots of the source in shards before) and ``first_slot``.
    """
    group_slots = min(GROUP_SHARDS * slots, MOST_DRAWN // 2) // slots * slots
    groups = [(i, drawn.tolist(), earlier.tolist()) for i, (drawn, earlier) in
              enumerate(_parts(quotas, group_slots, np.random.default_rng(seed)))]

    def draw(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for group, own, before in frame.itertuples(index=False):
                for i, (drawn, earlier) in enumerate(_parts(np.array(own), slots, np.random.default_rng([seed, group]))):
                    number = np.flatnonzero(drawn)
                    yield pd.DataFrame({"shard": group * (group_slots // slots) + i, "number": number, "n": drawn[number],
                                        "earlier": (earlier + before)[number], "first_slot": (np.cumsum(drawn) - drawn)[number]})

    shards = -(-int(quotas.sum()) // slots)
    return (spark.createDataFrame(groups, "group long, own array<long>, before array<long>")
            .mapInPandas(draw, "shard long, number int, n long, earlier long, first_slot long")
            .repartition(max(1, -(-shards // TASK_SHARDS)), "shard"))


def permuted(index: np.ndarray, n: int, *key: int) -> np.ndarray:
    """Where a pseudorandom permutation of the numbers under ``n``, one for each ``key``, puts those in ``index``.

    Each round pairs the numbers that add up to a random sum (modulo ``n``) and
    swaps a pair or not, as a hash of its larger number says.
    """
    rng = np.random.default_rng(key)
    for total, salt in zip(rng.integers(n, size=SWAP_ROUNDS), rng.integers(1 << 63, size=SWAP_ROUNDS, dtype=np.uint64)):
        partner = total - index
        partner[partner < 0] += n
        mixed = (np.maximum(index, partner).astype(np.uint64) ^ salt) * np.uint64(0x9E3779B97F4A7C15)
        mixed = (mixed ^ mixed >> np.uint64(32)) * np.uint64(0xBF58476D1CE4E5B9)
        index = np.where(mixed >> np.uint64(63) == 0, index, partner)
    return index


def slot_blocks(draws: DataFrame, blocks: np.ndarray, seed: int) -> DataFrame:
    """The block that each slot takes: ``shard, slot, pass, number, block``, with ``blocks`` per source."""
    def fill(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for shard, number, n, earlier, first_slot in frame.itertuples(index=False):
                turn, at = np.divmod(np.arange(earlier, earlier + n), blocks[number])
                for t in range(int(turn[0]), int(turn[-1]) + 1):
                    own = np.flatnonzero(turn == t)
                    yield pd.DataFrame({"shard": shard, "slot": first_slot + own, "pass": t, "number": number,
                                        "block": permuted(at[own], int(blocks[number]), seed, number, t)})

    return draws.mapInPandas(fill, "shard long, slot long, pass int, number int, block long")


def _content() -> Column:
    return F.xxhash64(F.coalesce("text", F.lit("")), "source").alias("content")


def plan_mix(documents: DataFrame, weights: Callable[[list[str | None]], list[float]], share: float = 1.5,
             block_words: int = BLOCK_WORDS, shard_slots: int = SHARD_SLOTS, seed: int = 7) -> Mix:
    """Choose what a mix takes from each document.

    ``weights`` gives the weights for the sources, which it gets in the order of
    their code points, null last.  The mix holds ``share`` times all words.  No
    source, block or document is taken more than twice.  Sources are held on the
    driver, one row each.  Documents without words take no part.  Different texts
    that share a ``doc_id`` are documents of their own; of rows that repeat id,
    source and text, the mix takes the same parts.  The same documents and seed
    give the same mix.
    """
    spark = documents.sparkSession
    sized = reliable_checkpoint(whole_texts(documents, "source").select(
        "doc_id", _content(), "source", F.regexp_count("text", F.lit(WORD)).cast("long").alias("size")))
    rows = (sized.groupBy("doc_id", "content", "source", "size").agg(F.count(F.lit(1)).alias("copies")).groupBy("source")
            .agg(F.sum(F.col("size") * F.col("copies")).alias("size"), F.sum("size").alias("once"), F.count(F.lit(1)).alias("n")).collect())
    rows.sort(key=lambda r: (r.source is None, r.source or ""))
    sizes = {r.source: r["size"] for r in rows}
    targets = share_targets(sizes, dict(zip(sizes, weights(list(sizes)))), share * sum(sizes.values()))
    blocks = np.array([-(-r.once // block_words) for r in rows], dtype=np.int64)
    quotas = np.array([min(MOST_PASSES * b, round(targets[s] / sizes[s] * b)) if b else 0 for s, b in zip(sizes, blocks)], dtype=np.int64)
    named = spark.createDataFrame([(i, s, sizes[s], targets[s]) for i, s in enumerate(sizes)],
                                  "number int, _source string, source_size long, target double")
    known = sized.join(named, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")

    # Where each document starts among its source's words: first within chunks, then over the chunks.
    chunks = max(1, sum(r.n for r in rows) // CHUNK_DOCUMENTS)
    chunked = known.select("doc_id", "content", "number", "size").distinct().select("*", F.pmod(F.xxhash64("doc_id"), F.lit(chunks)).alias("chunk"))
    before = lambda *by: Window.partitionBy("number", *by[:-2]).orderBy(*by[-2:]).rowsBetween(Window.unboundedPreceding, -1)
    totals = chunked.groupBy("number", "chunk").agg(F.sum("size").alias("words")).select(
        "number", "chunk", F.coalesce(F.sum("words").over(before("chunk", "words")), F.lit(0)).alias("chunk_start"))
    placed = chunked.withColumn("start", F.coalesce(F.sum("size").over(before("chunk", "doc_id", "content")), F.lit(0))).join(
        totals, ["number", "chunk"]).select("doc_id", "content", "number", "size", (F.col("start") + F.col("chunk_start")).alias("start")).where("size > 0")
    end = F.col("start") + F.col("size")
    first = F.greatest("start", F.col("block") * block_words)
    parts = placed.withColumn("block", F.explode(F.sequence(
        F.floor(F.col("start") / block_words), F.floor((end - 1) / block_words)))).select(
        "number", "block", "doc_id", "content", (first - F.col("start")).alias("first_word"),
        (F.least(end, (F.col("block") + 1) * block_words) - first).alias("n_words"))

    slots = slot_blocks(shard_draws(spark, quotas, shard_slots, seed), blocks, seed)
    # Spark takes the slots for few, as they come from few rows, and would broadcast them without the hint.
    pieces = slots.hint("merge").join(parts, ["number", "block"]).select("shard", "slot", "pass", "doc_id", "content", "first_word", "n_words")
    return Mix(known.drop("number"), pieces)


def mixed_documents(documents: DataFrame, mix: Mix) -> DataFrame:
    """The words that a mix takes, as documents with all their columns.

    There is one row for each document and pass over its source, with the parts
    that the pass takes in their old order and with their white space.  The
    column ``n_chars``, if there is one, follows the new text.  Rows without
    ``doc_id`` have no part in the plan and come once, as they are.
    """
    taken = mix.pieces.groupBy("doc_id", F.col("content").alias("_content"), "pass").agg(F.array_sort(F.collect_list(F.struct("first_word", "n_words"))).alias("_parts"))
    words = F.regexp_extract_all("text", F.lit(f"{SPACE}*{WORD}"), F.lit(0))
    text = F.array_join(F.flatten(F.transform("_parts", lambda p: F.slice("_words", (p["first_word"] + 1).cast("int"), p["n_words"].cast("int")))), "")
    out = documents.withColumn("_content", _content()).join(taken.drop("pass"), ["doc_id", "_content"]).withColumn("_words", words).withColumn("text", text)
    if "n_chars" in documents.columns:
        out = out.withColumn("n_chars", F.length("text").cast(documents.schema["n_chars"].dataType))
    return out.select(*documents.columns).unionByName(documents.where(F.col("doc_id").isNull()))
