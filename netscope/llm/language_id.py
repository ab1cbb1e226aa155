"""Language identification with averaged hashed subword embeddings.

A text is the mean of the embeddings of its character trigrams (over bytes,
hashed into a fixed number of rows), followed by a linear softmax.  Both are
trained together by stochastic gradient descent.  Since everything after the
lookup is linear, a model of few languages collapses into one row of class
scores per hashed trigram, so predicting a text is a mean over one small table.
With many languages the mean is taken over the narrower embeddings.

The class scores are calibrated on held-back training rows: a temperature
makes the probability of the predicted language match its accuracy, and the
thresholds for rejection are set so that few texts of known languages fall under
them.  Short texts score lower, so there is a threshold for each length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from netscope.llm.text import as_bytes, slabs, whole_texts

ROWS = 1 << 13
WIDTH = 16
PARTS = 8
LEAST_PARTS = 100
LEAST_ROWS = 20
MOST_CHARACTERS = 80_000_000
UNKNOWN = "und"


@dataclass(frozen=True)
class LanguageModel:
    """``embedding`` has a row per hashed trigram; a text's mean row times ``weights`` scores each language.

    ``thresholds`` are the least scores to accept for texts of 1, 2, 4, 8 and
    more bytes; the last one also holds for all longer texts.
    """

    languages: tuple[str, ...]
    embedding: np.ndarray
    weights: np.ndarray
    temperature: float
    thresholds: tuple[float, ...]


def _lowered(data: np.ndarray) -> np.ndarray:
    """ASCII letters in lower case, every other ASCII sign as a space."""
    table = np.arange(256, dtype=np.uint8)
    table[:128] = 32
    table[97:123] = np.arange(97, 123)
    table[65:91] = np.arange(97, 123)
    return table[data]


def _hashed(data: np.ndarray) -> np.ndarray:
    """The table row of the trigram that starts at each byte but the last two."""
    d = _lowered(data).astype(np.uint32)
    code = d[:-2] << np.uint32(16) | d[1:-1] << np.uint32(8) | d[2:]
    return (code * np.uint32(2654435761) >> np.uint32(19)).astype(np.intp)


def features(data: bytes) -> np.ndarray:
    """The share of each table row among the trigrams of one text."""
    counts = np.bincount(_hashed(np.frombuffer(data, dtype=np.uint8)), minlength=ROWS)
    return (counts / max(1, counts.sum())).astype(np.float32)


def _sparse(shares: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The table rows that a text has, and their shares."""
    at = np.flatnonzero(shares)
    return at.astype(np.uint16), shares[at]


def _dense(texts: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    out = np.zeros((len(texts), ROWS), dtype=np.float32)
    for row, (at, share) in zip(out, texts):
        row[at] = share
    return out


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def train(texts: list[bytes], labels: list[str], epochs: int = 30, rate: float = 40.0, batch: int = 32,
          rejected_share: float = 0.001, seed: int = 1) -> LanguageModel:
    """Fit a model to labelled texts; the same rows in the same order give the same model.

    Every fifth row of each language is held back to calibrate the scores.
    ``rejected_share`` is the share of their parts of one length that the
    threshold for this length may reject.
    """
    if not texts:
        return LanguageModel((), np.zeros((ROWS, 0), dtype=np.float32), np.zeros((0, 0), dtype=np.float32), 1.0, (0.0,))
    languages = tuple(sorted(set(labels)))
    number = {language: i for i, language in enumerate(languages)}
    y = np.array([number[label] for label in labels])
    x = [_sparse(features(t)) for t in texts]
    rng = np.random.default_rng(seed)
    held = np.zeros(len(y), dtype=bool)
    for language in range(len(languages)):
        held[np.flatnonzero(y == language)[4::5]] = True
    own = np.flatnonzero(~held)
    embedding = rng.normal(0, 0.1, (ROWS, WIDTH)).astype(np.float32)
    weights = rng.normal(0, 0.1, (WIDTH, len(languages))).astype(np.float32)
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        rng.shuffle(own)
        for rows in np.array_split(own, max(1, len(own) // batch)):
            shares = _dense([x[row] for row in rows])
            mean = shares @ embedding
            error = _softmax(mean @ weights)
            error[np.arange(len(rows)), y[rows]] -= 1
            error /= len(rows)
            slope = shares.T @ (error @ weights.T)
            weights -= min(step, 1.0) * (mean.T @ error)
            embedding -= step * slope
    if len(languages) <= WIDTH:
        embedding, weights = embedding @ weights, np.eye(len(languages), dtype=np.float32)
    check = np.flatnonzero(held) if held.any() else own
    raw = np.stack([share @ embedding[at] for at, share in (x[row] for row in check)]) @ weights
    # A hundredth of each label is spread over all languages, which keeps the scores of odd texts low.
    target = np.full((len(check), len(languages)), 0.01 / len(languages))
    target[np.arange(len(check)), y[check]] += 0.99
    loss = lambda t: -(target * np.log(_softmax(raw / t) + 1e-12)).sum(axis=1).mean()
    temperature = float(min(np.geomspace(0.05, 20, 60), key=loss))
    model = LanguageModel(languages, embedding.astype(np.float32), weights.astype(np.float32), temperature, (0.0,))
    return replace(model, thresholds=_thresholds([texts[row] for row in check], model, rejected_share))


def _thresholds(texts: list[bytes], model: LanguageModel, rejected_share: float) -> tuple[float, ...]:
    """The least score to accept for each length, from parts of texts in known languages.

    Lengths of which there are too few parts to tell take the threshold of the
    length before; the shortest ones accept everything then.
    """
    found = [0.0]
    while True:
        size = 1 << len(found)
        parts = [t[at:at + size].decode(errors="ignore") for t in texts
                 for at in range(0, len(t) - size + 1, max(size, len(t) // PARTS))]
        best, score = _predicted(pa.array(parts, pa.string()), model)
        score = score[best < len(model.languages)]
        if len(score) < LEAST_PARTS:
            return tuple(found)
        found.append(0.9 * float(np.quantile(score, rejected_share)))


def training_rows(documents: DataFrame, rows: int = 4000) -> tuple[list[bytes], list[str]]:
    """A reproducible sample of labelled texts, the same number of each language.

    It has ``rows`` texts at most, or ``LEAST_ROWS`` of each language where that
    is more, so that every language is learned.  Of a long text the first 20,000
    characters are taken, or fewer where there are many languages: the sample
    holds ``MOST_CHARACTERS`` at most, which bounds what reaches the driver.
    Rows without text or ``lang`` are passed over.
    """
    usable = documents.where("text is not null and lang is not null and text != ''")
    counts = usable.groupBy("lang").count().collect()
    if not counts:
        return [], []
    each = max(LEAST_ROWS, rows // len(counts))
    characters = max(1, min(20000, MOST_CHARACTERS // (each * len(counts))))
    drawn = F.pmod(F.xxhash64("doc_id", "text", F.lit("sample")), F.lit(1 << 30))
    # First about twice the rows wanted, by hash, so that only these are ranked.
    limits = documents.sparkSession.createDataFrame(
        [(lang, int((1 << 30) * min(1.0, (2 * each + 50) / n))) for lang, n in counts], "lang string, most long")
    nth = F.row_number().over(Window.partitionBy("lang").orderBy("drawn", "doc_id", "text"))
    chosen = (usable.select("doc_id", "text", "lang", drawn.alias("drawn")).join(F.broadcast(limits), "lang").where("drawn <= most")
              .select("doc_id", F.substring("text", 1, characters).alias("text"), "lang", "drawn")
              .withColumn("nth", nth).where(F.col("nth") <= each).orderBy("nth", "lang").select("text", "lang").collect())
    return [r.text.encode() for r in chosen], [r.lang for r in chosen]


def _trigram_means(data: np.ndarray, offsets: np.ndarray, table: np.ndarray) -> np.ndarray:
    """The mean table row over the trigrams of each text (zeros for texts under three bytes)."""
    out = np.zeros((len(offsets) - 1, table.shape[1]))
    for lo, hi in slabs(offsets, 1 << 22):
        own = offsets[lo:hi + 1] - offsets[lo]
        rows = _hashed(data[offsets[lo]:offsets[hi]])
        long = np.flatnonzero(np.diff(own) > 2)
        if not len(long):
            continue
        # Every second range is the end of a text, where a trigram would reach into the next one.
        ranges = np.stack([own[long], own[long + 1] - 2], axis=1).ravel()
        for c in range(table.shape[1]):
            sums = np.add.reduceat(table[rows, c], ranges[:-1], dtype=np.float64)[::2]
            out[lo + long, c] = sums / (ranges[1::2] - ranges[::2])
    return out


def _predicted(texts: pa.Array, model: LanguageModel) -> tuple[np.ndarray, np.ndarray]:
    """For each text the number of its language (the number of languages: none), and the score."""
    best, score = np.full(len(texts), len(model.languages)), np.zeros(len(texts))
    if model.languages and len(texts):
        known = pc.match_substring_regex(texts, r"\p{L}").to_numpy(zero_copy_only=False)
        p = _softmax(_trigram_means(*as_bytes(texts), model.embedding) @ model.weights / model.temperature)
        best, score = np.where(known, p.argmax(axis=1), best), np.where(known, p.max(axis=1), score)
    return best, score


def predict_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, lang_pred, score`` for every document, from its whole text alone.

    Texts that are null or hold no letter get ``und`` and a score of 0, and so
    does everything when the model has learned no language.
    """
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = pa.array([*model.languages, UNKNOWN])
        for batch in batches:
            best, score = _predicted(batch["text"], model)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], names.take(pa.array(best)), pa.array(score)], names=["doc_id", "lang_pred", "score"])

    return whole_texts(documents).mapInArrow(predict, "doc_id long, lang_pred string, score double")


def in_known_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """The documents, with all their columns, whose language the model recognises.

    Rejected are texts that are null or hold no letter, and scores under the
    model's calibrated threshold for texts of their length.  A model without languages rejects nothing.
    """
    if not model.languages:
        return documents

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pc.fill_null(batch["text"], "")
            best, score = _predicted(texts, model)
            # The exponent of a length is the number of its binary digits.
            digits = np.frexp(np.maximum(1, np.diff(as_bytes(texts)[1])))[1]
            least = np.array(model.thresholds)[np.minimum(digits, len(model.thresholds)) - 1]
            yield batch.filter(pa.array((best < len(model.languages)) & (score >= least)))

    return documents.mapInArrow(keep, documents.schema)
