"""How the sources of each language differ in the words they use.

A language keeps the terms that enough of its documents have.  Most distinct
terms are rare, so they are not counted one by one: the first pass counts the
documents of each short prefix (by its bytes), and each further pass only
extends prefixes that enough documents share.  A term is complete once it is
shorter than the prefixes of a pass, and its exact counts are then known.

Which prefixes survived is passed on as a table of bits whose size is fixed.  A
prefix may slip through because another one has the same bit; it is then
counted, and falls, in the next pass.

Null texts, languages and sources count as empty ones, repeated rows count as
often as they occur, and further columns are ignored.  A group without terms is
reported all the same; of an empty table nothing is.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from netscope.operators.util import reliable_checkpoint

LETTER = rb"[^\x00-\x40\x5B-\x60\x7B-\x7F]"  # A-Z, a-z and all signs beyond ASCII
FIRST_WIDTH, GROWTH = 6, 4  # bytes of the prefixes in the first pass, and how much longer each pass makes them
WORDS = 1 << 18  # rows of the table of surviving prefixes at most, with 64 bits each
CHUNK = 256  # kept terms whose shares are compared in one piece


def _prefix_counts(documents: DataFrame, shortest: int, width: int) -> DataFrame:
    """In how many documents of each group a prefix occurs, and how often.

    Terms under ``shortest`` bytes are passed over.  Of others the first
    ``width`` bytes count, so a shorter ``prefix`` is a complete term.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prefixes = re.compile(b"(?<!%s)(%s{%d,%d})%s*" % (LETTER, LETTER, shortest, width, LETTER))
        for batch in batches:
            docs, uses = defaultdict(Counter), defaultdict(Counter)
            for lang, source, text in zip(*(batch[c].to_pylist() for c in ("lang", "source", "text"))):
                found = prefixes.findall(text.encode().lower())  # bytes.lower changes A-Z only
                uses[lang, source].update(found)
                docs[lang, source].update(set(found))
            for (lang, source), of_group in docs.items():
                of_uses, n = uses[lang, source], len(of_group)
                yield pa.RecordBatch.from_arrays(
                    [pa.repeat(pa.scalar(lang, pa.string()), n), pa.repeat(pa.scalar(source, pa.string()), n),
                     pa.array(of_group.keys(), pa.binary()), pa.array(of_group.values(), pa.int64()),
                     pa.array(map(of_uses.__getitem__, of_group), pa.int64())], names=["lang", "source", "prefix", "docs", "uses"])

    return documents.mapInArrow(run, "lang string, source string, prefix binary, docs long, uses long")


def _place(prefix: Column) -> tuple[Column, Column]:
    """The row and the bit that stand for a language's prefix."""
    sign = F.xxhash64("lang", prefix)
    return F.pmod(sign, F.lit(WORDS)), F.pmod(F.shiftrightunsigned(sign, 32), F.lit(64)).cast("int")


def frequent_terms(documents: DataFrame, least: int = 30) -> DataFrame:
    """``lang, source, term, uses`` of the terms that ``least`` documents of their language have.

    There is a row for every source that uses the term.
    """
    texts = documents.select(*(F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    shortest, width, found = 1, FIRST_WIDTH, []
    alive = None
    while True:
        counts = _prefix_counts(texts, shortest, width)
        if alive is not None:
            row, bit = _place(F.substring("prefix", 1, shortest))
            # At most WORDS rows are broadcast, however many prefixes there are.
            counts = (counts.withColumns({"row": row, "bit": bit}).join(F.broadcast(alive), "row")
                      .where("getbit(bits, bit) = 1"))
        counts = counts.groupBy("lang", "source", "prefix").agg(F.sum("docs").alias("docs"), F.sum("uses").alias("uses"))
        in_language = F.sum("docs").over(Window.partitionBy("lang", "prefix"))
        counts = reliable_checkpoint(counts.withColumn("in_language", in_language).where(F.col("in_language") >= least))
        found.append(counts.where(F.length("prefix") < width))
        open_prefixes = counts.where(F.length("prefix") == width)
        if open_prefixes.isEmpty():
            break
        row, bit = _place(F.col("prefix"))
        alive = (open_prefixes.select(row.alias("row"), bit.alias("bit")).groupBy("row")
                 .agg(F.expr("bit_or(shiftleft(1L, bit))").alias("bits")))
        shortest, width = width, width * GROWTH
    terms = found[0]
    for more in found[1:]:
        terms = terms.union(more)
    return terms.select("lang", "source", F.col("prefix").cast("string").alias("term"), "uses")


def _share(uses: Column) -> Column:
    """A term's smoothed share of all ``total`` uses in billionths, as an exact whole number from 1."""
    return F.lit(1) + F.call_function("div", F.lit(1_000_000_000) * (uses.cast("decimal(20,0)") + 5),
                                      F.nullif(F.col("total") + 5 * F.col("kept"), F.lit(0)).cast("decimal(20,0)"))


def _distances(shares: DataFrame, groups: DataFrame) -> DataFrame:
    """``lang, source, item, value``: the summed differences of shares between any two sources of a language.

    The terms of a language are dealt into chunks; each gives one number per
    pair of sources, so no task holds all terms.
    """
    chunks = F.ceil(F.col("kept") / CHUNK)
    dealt = shares.withColumn("chunk", F.pmod(F.xxhash64("term"), chunks))
    defaults = groups.withColumn("chunk", F.explode(F.sequence(F.lit(0).cast("long"), F.greatest(chunks, F.lit(1)) - 1)))

    def compare(used: pa.Table, default: pa.Table) -> pa.Table:
        sources = np.array(default["source"].to_pylist(), dtype=object)
        order = np.argsort(sources)
        sources = sources[order]
        terms = used["term"].combine_chunks().dictionary_encode()
        table = np.repeat(default["unused_share"].fill_null(0).to_numpy()[order][:, None], len(terms.dictionary), axis=1)
        table[np.searchsorted(sources, used["source"].to_pylist()), terms.indices.to_numpy()] = used["share"].to_numpy()
        n = len(sources)
        values = np.concatenate([np.abs(table - one).sum(axis=1) for one in table])
        other = np.repeat(np.arange(n), n) != np.tile(np.arange(n), n)
        return pa.table({"lang": pa.array([default["lang"][0].as_py()] * int(other.sum()), pa.string()),
                         "source": pa.array(np.repeat(sources, n)[other], pa.string()),
                         "item": pa.array(np.tile(sources, n)[other], pa.string()), "value": values[other]})

    return (dealt.select("lang", "chunk", "source", "term", "share").groupBy("lang", "chunk")
            .cogroup(defaults.select("lang", "chunk", "source", "unused_share").groupBy("lang", "chunk"))
            .applyInArrow(compare, "lang string, source string, item string, value long")
            .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))


def divergence_report(documents: DataFrame, least: int = 30, top: int = 50) -> DataFrame:
    """``lang, source, part, item, value, rank``: what sets each source of a language apart.

    Part ``pair`` ranks the other sources by how much their use of the kept
    terms differs.  Part ``term`` ranks the ``top`` terms that the source uses
    more than its language does.  Values are billionths.  Ties go to the item
    that comes first by its bytes.
    """
    terms = frequent_terms(documents, least)
    groups = documents.select(*(F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source"))).distinct()
    whole = reliable_checkpoint(terms.groupBy("lang", "term").agg(F.sum("uses").alias("uses")))
    languages = whole.groupBy("lang").agg(F.count("term").alias("kept"), F.sum("uses").alias("total"))
    totals = terms.groupBy("lang", "source").agg(F.sum("uses").alias("total"))
    groups = (groups.join(totals, ["lang", "source"], "left").join(languages.select("lang", "kept"), "lang", "left")
              .fillna(0, ["total", "kept"]))
    groups = reliable_checkpoint(groups.withColumn("unused_share", _share(F.lit(0))))
    shares = terms.join(groups, ["lang", "source"]).withColumn("share", _share(F.col("uses")))

    ranked = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = _distances(shares, groups).withColumn("rank", F.row_number().over(ranked))
    in_language = whole.join(languages, "lang").select("lang", "term", _share(F.col("uses")).alias("usual"))
    own = (shares.join(in_language, ["lang", "term"]).where("share > usual")
           .select("lang", "source", F.col("term").alias("item"), (F.col("share") - F.col("usual")).alias("value"))
           .withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= top))
    columns = lambda part: ("lang", "source", F.lit(part).alias("part"), "item", "value", "rank")
    return pairs.select(*columns("pair")).union(own.select(*columns("term")))
