"""Tokenise whole texts by their distinct pieces.

Word vocabularies split a text before they look up tokens: at white space, and between letters,
digits and punctuation. There, what a piece becomes doesn't depend on its neighbours, so each distinct
piece is encoded once and the texts are put together from the results. Words with characters for which
the split is less plain (apostrophes, marks, scripts beyond Latin-1) are encoded whole. Sentencepiece
models don't split like this; they need whole texts.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd

from rodovia.llm.words import BYTE_VALUES, LOWER_VALUES, Words, hash_runs

LETTER, DIGIT, MARK, OTHER = 1, 2, 3, 4
#: Kind of each byte. 0xC3 leads the Latin-1 letters; apostrophe and "<" can join or open special pieces.
KINDS = np.full(256, OTHER, np.uint8)
KINDS[33:127] = MARK
KINDS[48:58] = DIGIT
KINDS[65:91] = KINDS[97:123] = KINDS[128:192] = KINDS[0xC3] = LETTER
KINDS[[39, 60]] = OTHER
#: Second bytes of the signs for times and divide, which aren't letters.
SIGNS = (0x97, 0xB7)
MOST_KEPT = 1_500_000  # pieces remembered between calls


def split_pieces(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and hashes of all pieces, and for each row the range of its pieces. A-Z and
    a-z hash alike, for vocabularies in lower case."""
    data, starts, ends = words.data, words.starts, words.ends
    if not len(starts):
        return starts, ends, words.hashes, words.bounds
    kind = KINDS[data]
    sign = np.flatnonzero((data[1:] == SIGNS[0]) | (data[1:] == SIGNS[1])) + 1
    kind[sign[data[sign - 1] == 0xC3]] = OTHER
    odd_at = np.flatnonzero(kind == OTHER)
    odd = np.searchsorted(odd_at, ends) > np.searchsorted(odd_at, starts)
    inner = np.flatnonzero((kind[1:] != kind[:-1]) | (kind[1:] == DIGIT)) + 1
    word = np.searchsorted(starts, inner, "right") - 1
    inside = (word >= 0) & (inner > starts[word]) & (inner < ends[word]) & ~odd[word]
    inner, word = inner[inside], word[inside]
    first = np.sort(np.concatenate((starts, inner)))
    last = np.sort(np.concatenate((ends, inner)))
    hashes = hash_runs(data, first, last, LOWER_VALUES)
    whole = np.flatnonzero(np.isin(first, starts[odd])) if odd.any() else np.zeros(0, np.int64)
    hashes[whole] = ~hash_runs(data, first[whole], last[whole], BYTE_VALUES)
    edge = np.append(starts, len(data) + 1)[words.bounds]
    return first, last, hashes, np.searchsorted(first, edge)


def spread(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The ranges ``values[start:start + size]``, one after the other."""
    before = np.cumsum(sizes) - sizes
    return values[np.repeat(starts - before, sizes) + np.arange(int(sizes.sum()))]


class Pieces:
    """Token ids of pieces by their hash. ``encode`` turns a list of strings into lists of ids."""

    def __init__(self, encode: Callable[[list[str]], list[list[int]]]):
        self.encode = encode
        self.known = pd.Index(np.zeros(0, np.uint64))
        self.ids, self.starts, self.sizes = np.zeros(0, np.uint32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def look_up(self, data: np.ndarray, first: np.ndarray, last: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """For each piece its entry in ``starts`` and ``sizes``."""
        code, distinct = pd.factorize(hashes)
        if len(self.known) > MOST_KEPT:  # the first to come include the frequent ones; forget the rest
            self.known, self.starts, self.sizes = self.known[:MOST_KEPT], self.starts[:MOST_KEPT], self.sizes[:MOST_KEPT]
            self.ids = self.ids[:int(self.starts[-1] + self.sizes[-1])]
        at = self.known.get_indexer(distinct)
        new = np.flatnonzero(at < 0)
        if len(new):
            where = np.empty(len(distinct), np.int64)
            where[code[::-1]] = np.arange(len(code))[::-1]
            raw = data.tobytes()
            found = self.encode([raw[a:b].decode() for a, b in zip(first[where[new]], last[where[new]])])
            sizes = np.fromiter(map(len, found), np.int64, len(found))
            ids = np.fromiter((i for x in found for i in x), np.uint32, int(sizes.sum()))
            at[new] = len(self.known) + np.arange(len(new))
            self.known = self.known.append(pd.Index(distinct[new]))
            self.starts = np.concatenate((self.starts, len(self.ids) + np.cumsum(sizes) - sizes))
            self.sizes = np.concatenate((self.sizes, sizes))
            self.ids = np.concatenate((self.ids, ids))
        return at[code]


_shared: dict[str, Pieces] = {}


def shared_pieces(name: str, make: Callable[[], Callable[[list[str]], list[list[int]]]]) -> Pieces:
    """The pieces that this worker process has encoded under ``name``; later tasks go on with them."""
    if name not in _shared:
        _shared[name] = Pieces(make())
    return _shared[name]
