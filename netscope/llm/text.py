"""What the text operators share: reading documents and looking at texts as bytes.

Every operator takes documents with the columns ``doc_id`` and ``text`` and
ignores further columns unless it says otherwise.  A null text counts as an
empty one; a row without ``doc_id`` cannot be named in a result and is left out.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The white space that separates words, as a Java and a byte-wise class.
SPACE = r"[\x20\x09-\x0D]"
IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True


def whole_texts(documents: DataFrame, *more: str) -> DataFrame:
    """``doc_id, text`` (and the columns ``more``) of every document with an id."""
    return documents.where(F.col("doc_id").isNotNull()).select(
        "doc_id", F.coalesce(F.col("text"), F.lit("")).alias("text"), *more)


def as_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string or binary column, and where each value starts and ends."""
    width = np.int64 if pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type) else np.int32
    _, ends, data = column.buffers()
    offsets = np.frombuffer(ends, dtype=width)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def slabs(offsets: np.ndarray, size: int) -> list[tuple[int, int]]:
    """Ranges of values that hold about ``size`` bytes each (one value at least)."""
    cuts = [0]
    while cuts[-1] < len(offsets) - 1:
        at = int(np.searchsorted(offsets, offsets[cuts[-1]] + size, side="right")) - 1
        cuts.append(min(max(at, cuts[-1] + 1), len(offsets) - 1))
    return list(zip(cuts, cuts[1:]))


def binary_column(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """A binary column from its bytes and offsets."""
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [
        None, pa.py_buffer(np.ascontiguousarray(offsets, dtype=np.int32)), pa.py_buffer(np.ascontiguousarray(data))])


def laid_out(lists: list[list], number: Callable[..., int] = int) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of all items one after another, and where each list starts and ends."""
    ends = np.concatenate([[0], np.cumsum(np.fromiter(map(len, lists), dtype=np.int64, count=len(lists)))])
    return np.fromiter(map(number, chain.from_iterable(lists)), dtype=np.int64, count=int(ends[-1])), ends


def gather_lists(flat: np.ndarray, ends: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The lists numbered by ``codes`` one after another, and where each starts and ends."""
    sizes = np.diff(ends)[codes]
    total = np.concatenate([[0], np.cumsum(sizes)])
    kind = np.int32 if max(total[-1], len(flat)) < 1 << 31 else np.int64
    at = np.repeat((ends[:-1][codes] - total[:-1]).astype(kind), sizes)
    at += np.arange(total[-1], dtype=kind)
    return flat[at], total
