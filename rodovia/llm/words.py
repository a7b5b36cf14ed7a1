"""Words of whole texts as numpy arrays, read straight from Arrow buffers.

The operators that look at every word of a corpus share these helpers. A text is never cut: long
texts are scanned in steps of bounded size, and a word that crosses a step stays one word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

STEP = 1 << 19  # bytes handled by one numpy call

_random = np.random.default_rng(20240601)
#: A random 64-bit value per byte; the second table reads A-Z as a-z.
BYTE_VALUES = _random.integers(1, 2**63, 256, dtype=np.uint64)
LOWER_VALUES = BYTE_VALUES.copy()
LOWER_VALUES[65:91] = BYTE_VALUES[97:123]
#: Bytes that belong to words: all but 0x09-0x0D and 0x20.
IN_WORD = np.ones(256, bool)
IN_WORD[[9, 10, 11, 12, 13, 32]] = False
FACTOR = np.uint64(0x9E3779B97F4A7C15)


class Words(NamedTuple):
    """Words of a column of texts: byte positions in ``data``, 64-bit hashes, and for each row the
    range ``bounds[row]:bounds[row + 1]`` of its words."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the row offsets into them; nulls are empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64 if wide else np.int32, len(texts) + 1, texts.offset * (8 if wide else 4))
    at = at.astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[at[0]:at[-1]], at - at[0]


def slices(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that the texts of each piece stay near ``max_bytes``; a longer text stands alone."""
    for batch in batches:
        texts = batch.column(batch.schema.get_field_index(column))
        _, at = text_buffers(texts)
        row = 0
        while row < batch.num_rows:
            end = max(row + 1, int(np.searchsorted(at, at[row] + max_bytes, "right")) - 1)
            yield batch.slice(row, min(end, batch.num_rows) - row)
            row = end


def hash_runs(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, values: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each run of bytes ``data[start:end]`` (runs are not empty)."""
    out = np.empty(len(starts), np.uint64)
    if not len(starts):
        return out
    lengths = ends - starts
    powers = np.full(int(lengths.max()), np.uint64(0xD1342543DE82EF95))
    powers[0] = 1
    np.multiply.accumulate(powers, out=powers)
    before = np.concatenate(([0], np.cumsum(lengths)))
    i = 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(before, before[i] + STEP, "right")) - 1)
        size, first = lengths[i:j], before[i:j] - before[i]
        inside = np.arange(before[j] - before[i]) - np.repeat(first, size)
        byte = data[np.repeat(starts[i:j], size) + inside]
        out[i:j] = np.add.reduceat(values[byte] * powers[inside], first)
        i = j
    return mix(out + lengths.astype(np.uint64) * FACTOR)


def words_of(texts: pa.Array, lower: bool = False) -> Words:
    """All words of a string column; ``lower`` makes A-Z and a-z hash alike."""
    data, at = text_buffers(texts)
    starts, ends = [], []
    cut = np.zeros(len(data) + 1, bool)
    cut[at] = True
    for a in range(0, len(data) + 1, STEP):
        b = min(a + STEP, len(data) + 1)
        inside = np.zeros(b - a + 1, bool)  # inside[k]: whether byte a - 1 + k belongs to a word
        lo, hi = max(a - 1, 0), min(b, len(data))
        inside[lo - (a - 1):hi - (a - 1)] = IN_WORD[data[lo:hi]]
        starts.append(a + np.flatnonzero(inside[1:] & (~inside[:-1] | cut[a:b])))
        ends.append(a + np.flatnonzero(inside[:-1] & (~inside[1:] | cut[a:b])))
    first, last = np.concatenate(starts), np.concatenate(ends)
    hashes = hash_runs(data, first, last, LOWER_VALUES if lower else BYTE_VALUES)
    return Words(data, first, last, hashes, np.searchsorted(first, at))


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` consecutive values: entry i covers i to i + size - 1."""
    n = max(0, len(hashes) - size + 1)
    out = np.zeros(n, np.uint64)
    for k in range(size):
        out = out * np.uint64(0xD1342543DE82EF95) + hashes[k:k + n]
    return mix(out)


def row_of(bounds: np.ndarray) -> np.ndarray:
    """For each word the row it belongs to."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
