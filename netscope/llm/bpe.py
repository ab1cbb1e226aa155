"""Byte-pair encoding of whole corpora by prefix-sharing trie traversal.

A batch's texts are cut into words as the tokenizer does, and every distinct
word is encoded once.  The sorted distinct words, walked in order, are a trie
in depth-first order: what a word shares with the one before it stays on the
path, and only the rest is computed.  Each node of the path keeps the last
token of the encoding of its prefix.  That is enough, because the tokens of a
prefix are its last token after those of the prefix before that token, and a
token may follow another exactly when the two encode to themselves side by side.
"""

from __future__ import annotations

import gc
import json
from collections.abc import Iterator
from functools import cached_property, lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netscope.llm.text import as_bytes, binary_column, gather_lists, laid_out, slabs

WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# White space on both sides of a cut changes how it is grouped, so such texts are cut by WORD alone.
_ANY = r"[\s\x0B\x1C-\x1F\x{85}\p{Z}]"
SPACE_RUN = f"{_ANY} | {_ANY}"
REMEMBERED = 1 << 19
SLAB = 8 << 20


def _byte_signs() -> dict[str, int]:
    """The sign that stands for each byte in a byte-level vocabulary file.

    Printable Latin-1 signs stand for themselves, the other bytes for the signs from U+0100 on.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class BytePairCoder:
    """Encodes and decodes with a byte-level vocabulary in the ``tokenizers`` JSON format."""

    def __init__(self, definition: str) -> None:
        self.definition = definition

    def __reduce__(self):
        return coder_of, (self.definition,)

    @cached_property
    def _model(self) -> dict:
        return json.loads(self.definition)

    @cached_property
    def special(self) -> dict[str, int]:
        return {t["content"]: t["id"] for t in self._model["added_tokens"]}

    @cached_property
    def vocabulary(self) -> dict[bytes, int]:
        signs = _byte_signs()
        return {bytes(signs[c] for c in token): i for token, i in self._model["model"]["vocab"].items() if token not in self.special}

    @cached_property
    def merges(self) -> dict[tuple[int, int], tuple[int, int]]:
        """What two neighbouring tokens become, and how early."""
        ids = self._model["model"]["vocab"]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in self._model["model"]["merges"]]
        return {(ids[a], ids[b]): (rank, ids[a + b]) for rank, (a, b) in enumerate(pairs)}

    @cached_property
    def token_bytes(self) -> pa.Array:
        """The bytes of each id; ids outside the vocabulary have none."""
        known = {i: b for b, i in self.vocabulary.items()} | {i: t.encode() for t, i in self.special.items()}
        return pa.array([known.get(i, b"") for i in range(max(known) + 1)], pa.binary())

    @cached_property
    def _longest(self) -> int:
        return max(map(len, self.vocabulary))

    def merged(self, word: bytes) -> list[int]:
        """The encoding of a short word by merging neighbours, earliest merge first."""
        ids = [self.vocabulary[word[i:i + 1]] for i in range(len(word))]
        while len(ids) > 1:
            best = min((self.merges.get(pair, (1 << 30, 0))[0] for pair in zip(ids, ids[1:])))
            if best == 1 << 30:
                break
            out, i = [], 0
            while i < len(ids):
                found = self.merges.get((ids[i], ids[i + 1])) if i + 1 < len(ids) else None
                if found and found[0] == best:
                    out.append(found[1])
                    i += 2
                else:
                    out.append(ids[i])
                    i += 1
            ids = out
        return ids

    def encode_words(self, words: list[bytes]) -> list[list[int]]:
        """The encodings of distinct words, which must be sorted."""
        find, fits, fit, longest = self.vocabulary.get, self._fits, self._fit, self._longest
        # For each prefix of the word at hand, by its length less 1: its last token and where that starts.
        last: list[int] = []
        first: list[int] = []
        before, out = b"", []
        for word in words:
            shared = 0
            for a, b in zip(before, word):
                if a != b:
                    break
                shared += 1
            del last[shared:], first[shared:]
            before = word
            for end in range(shared + 1, len(word) + 1):
                # Most often the token before grows by one byte, or a new token starts.
                likely = first[-1] if first else 0
                for start in chain((likely,), range(end - 1, max(-1, end - longest - 1), -1)):
                    token = find(word[start:end])
                    if token is not None:
                        left = last[start - 1] if start else -1
                        pair = left << 32 | token
                        ok = fits.get(pair)
                        if ok is None:
                            ok = fits[pair] = fit(left, token)
                        if ok:
                            last.append(token)
                            first.append(start)
                            break
            ids, end = [], len(word)
            while end:
                ids.append(last[end - 1])
                end = first[end - 1]
            ids.reverse()
            out.append(ids)
        if len(fits) > REMEMBERED:
            fits.clear()
        return out

    @cached_property
    def _fits(self) -> dict[int, bool]:
        return {}

    def _fit(self, left: int, right: int) -> bool:
        """Whether a token (none: -1) and the next one encode to themselves side by side."""
        tokens = self.token_bytes
        if left < 0:
            return self.merged(tokens[right].as_py()) == [right]
        return self.merged(tokens[left].as_py() + tokens[right].as_py()) == [left, right]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of a column's texts one after another, and where each text's ids start and end."""
        chunks, chunk_ends = self._chunks(texts)
        distinct = chunks.dictionary_encode()
        cut = list(map(WORD.findall, distinct.dictionary.to_pylist()))
        for name in self.special:
            for i in np.flatnonzero(pc.match_substring(distinct.dictionary, name)):
                cut[i] = self._cut_special(distinct.dictionary[i].as_py())
        # A special token's text is never a plain word, as it is cut out first.
        words = sorted(set(chain.from_iterable(cut)).difference(self.special)) + list(self.special)
        plain = len(words) - len(self.special)
        tokens = laid_out(self.encode_words([w.encode() for w in words[:plain]]) + [[i] for i in self.special.values()])
        numbers = dict(zip(words, range(len(words))))
        codes, word_ends = laid_out(cut, numbers.__getitem__)
        del cut, words, numbers
        flat, ends = gather_lists(tokens[0].astype(np.uint32), tokens[1], codes)
        ids, ends = gather_lists(flat, ends[word_ends], distinct.indices.to_numpy())
        return ids, ends[chunk_ends]

    def _chunks(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Texts cut before single spaces, which never divides a word; the others stay whole."""
        odd = pc.match_substring_regex(texts, SPACE_RUN)
        for name in self.special:
            if regex.search(r"\s", name):
                odd = pc.or_(odd, pc.match_substring(texts, name))
        odd = odd.to_numpy(zero_copy_only=False)
        parts = pc.split_pattern(pc.if_else(pa.array(odd), "", texts), " ")
        ends = parts.offsets.to_numpy().astype(np.int64)
        values = parts.flatten()
        first = np.zeros(len(values), dtype=bool)
        first[ends[:-1]] = True
        values = pc.if_else(pa.array(first), values, pc.binary_join_element_wise(" ", values, ""))
        if odd.any():
            whole = np.full(len(values), -1)
            whole[ends[:-1][odd]] = np.flatnonzero(odd)
            values = pc.coalesce(texts.take(pa.array(whole, mask=whole < 0)), values)
        return values, ends

    def _cut_special(self, chunk: str) -> list[str]:
        """The words of a chunk with special tokens spelled out in it, which count as words."""
        names = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")")
        return [w for part in names.split(chunk) for w in ([part] if part in self.special else WORD.findall(part))]

    def decode(self, ids: np.ndarray, ends: np.ndarray) -> list[str]:
        """The texts that the ids between successive ``ends`` stand for; bytes that are no UTF-8 become U+FFFD."""
        data, at = as_bytes(self.token_bytes.take(pa.array(ids)))
        data, at = data.tobytes(), at[ends].tolist()
        return [data[a:b].decode("utf-8", "replace") for a, b in zip(at, at[1:])]


@lru_cache(maxsize=2)
def coder_of(definition: str) -> BytePairCoder:
    """The coder of a vocabulary file's text, built once per process."""
    return BytePairCoder(definition)


def load_coder(path: str) -> BytePairCoder:
    """The coder of a vocabulary file that the driver can read; tasks get its text."""
    with open(path, encoding="utf-8") as f:
        return coder_of(f.read())


def encode_documents(documents: DataFrame, coder: BytePairCoder) -> DataFrame:
    """``doc_id, n_tokens, ids`` for every document, from its whole text.

    ``ids`` holds little-endian unsigned 32-bit integers.  Empty and null texts
    have none, and rows without ``doc_id`` are encoded like others.  Special
    tokens spelled out in a text get their own id.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offsets = as_bytes(batch["text"])[1]
            for lo, hi in slabs(offsets, SLAB):
                gc.disable()  # millions of small lists without cycles, which the collector would scan again and again
                ids, ends = coder.encode(batch["text"].slice(lo, hi - lo))
                gc.enable()
                pa.default_memory_pool().release_unused()
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(lo, hi - lo), pa.array(np.diff(ends)), binary_column(ids.view(np.uint8), ends * 4)],
                    names=["doc_id", "n_tokens", "ids"])

    texts = documents.select("doc_id", F.coalesce(F.col("text"), F.lit("")).alias("text"))
    return texts.mapInArrow(encode, "doc_id long, n_tokens long, ids binary")


def decode_documents(encoded: DataFrame, coder: BytePairCoder) -> DataFrame:
    """``doc_id, n_tokens, ids, text`` from the rows of :func:`encode_documents`."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = as_bytes(batch["ids"])
            texts = coder.decode(np.ascontiguousarray(data).view(np.uint32), offsets // 4)
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in ("doc_id", "n_tokens", "ids")), pa.array(texts, pa.string())],
                                             names=["doc_id", "n_tokens", "ids", "text"])

    return encoded.select("doc_id", "n_tokens", "ids").mapInArrow(
        decode, "doc_id long, n_tokens long, ids binary, text string")
