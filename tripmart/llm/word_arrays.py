"""Hashes of the words of many texts at once, computed on the bytes of an Arrow column.

Words are maximal runs of bytes other than space and 0x09-0x0D; A-Z count as a-z. A word's
hash is a polynomial over random byte values, taken from one running sum over the buffer,
so no Python string is made for a word.
"""

from __future__ import annotations

from array import array

import numpy as np
import pyarrow as pa

_STEP = 0x9E3779B97F4A7C15
_BACK = pow(_STEP, -1, 1 << 64)
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: Letters are 1 and signs and digits 2; apostrophes and non-ASCII bytes are neither.
_KIND = np.array([0 if b > 126 or b <= 32 or b == 39 else 1 if chr(b).isalpha() else 2 for b in range(256)], np.uint8)
_EXACT = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_FOLDED = _EXACT.copy()
_FOLDED[ord("A") : ord("Z") + 1] = _FOLDED[ord("a") : ord("z") + 1]
_PIECE = 1 << 21
_powers: tuple[np.ndarray, np.ndarray] | None = None


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all bits depend on all others."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def _power(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers
    if _powers is None or len(_powers[0]) < n:
        size = max(n, _PIECE)
        _powers = tuple(
            np.concatenate([np.ones(1, np.uint64), np.cumprod(np.full(size, base, np.uint64))])
            for base in (_STEP, _BACK)
        )
    return _powers


def stretches(first: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The places ``first, first + 1, ...`` of stretches of these sizes, one after the other."""
    ends = np.cumsum(sizes)
    return np.repeat(first - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column's texts, one after the other, and the texts' bounds."""
    column = column.fill_null("").cast(pa.large_string())
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def sign_edges(data: np.ndarray) -> np.ndarray:
    """Whether an ASCII letter meets an ASCII sign or digit before each byte but the first."""
    kind = _KIND[data]
    return (kind[1:] ^ kind[:-1]) == 3


def words(
    data: np.ndarray, bounds: np.ndarray, split_signs: bool = False, folded: bool = True
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first byte and end of every word, and each text's bounds in these arrays.

    With ``split_signs``, a word also ends between an ASCII letter and an ASCII sign or digit.
    Unless ``folded``, the hashes tell A-Z from a-z.
    """
    inside = ~_SPACE[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    if split_signs:
        first[1:] |= sign_edges(data)
    cuts = bounds[(bounds > 0) & (bounds < len(data))]
    first[cuts] = inside[cuts]
    last = inside.copy()
    last[:-1] &= ~inside[1:] | first[1:]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return span_hashes(data, starts, ends, folded), starts, ends, np.searchsorted(starts, bounds)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, folded: bool = True) -> np.ndarray:
    """Hashes of ascending, disjoint spans of ``data``; if ``folded``, A-Z count as a-z."""
    value = _FOLDED if folded else _EXACT
    hashes = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):  # pieces of whole spans bound the memory for very long texts
        base = starts[at]
        to = max(int(np.searchsorted(ends, base + _PIECE, "right")), at + 1)
        n = int(ends[to - 1] - base)
        up, back = _power(n)
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(value[data[base : base + n]] * up[:n])])
        s, e = starts[at:to] - base, ends[at:to] - base
        hashes[at:to] = mix((total[e] - total[s]) * back[s])
        at = to
    return hashes


class SpanIds:
    """Token ids of spans of text, kept by hash for the spans that come again.

    ``encode`` gives a span's ids when it is first seen; past ``most`` spans, or four times as
    many ids, the store starts anew, which bounds its memory.
    """

    def __init__(self, encode, most: int = 3_000_000):
        self.encode, self.most = encode, most
        self._empty()

    def _empty(self) -> None:
        self.hashes, self.at = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.ids, self.ends = array("I"), array("q", [0])

    def _add(self, data, starts, ends) -> None:
        for start, end in zip(starts.tolist(), ends.tolist(), strict=True):
            self.ids.extend(self.encode(data[start:end].tobytes()))
            self.ends.append(len(self.ids))

    def look_up(self, hashes, data, starts, ends) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all spans, one after the other, and the number of each span's ids."""
        if len(self.hashes) > self.most or len(self.ids) > 4 * self.most:
            self._empty()
        distinct, example, back = np.unique(hashes, return_index=True, return_inverse=True)
        place = np.searchsorted(self.hashes, distinct)
        known = np.zeros(len(distinct), bool)
        if len(self.hashes):
            known = self.hashes[np.minimum(place, len(self.hashes) - 1)] == distinct
        at = np.empty(len(distinct), np.int64)
        at[known] = self.at[place[known]]
        fresh = np.flatnonzero(~known)
        at[fresh] = np.arange(len(fresh)) + len(self.ends) - 1
        self._add(data, starts[example[fresh]], ends[example[fresh]])
        self.hashes = np.insert(self.hashes, place[fresh], distinct[fresh])
        self.at = np.insert(self.at, place[fresh], at[fresh])
        bounds = np.asarray(self.ends)
        first, sizes = bounds[at], bounds[at + 1] - bounds[at]
        sizes, first = sizes[back], first[back]
        return np.asarray(self.ids)[stretches(first, sizes)], sizes


def shingles(hashes: np.ndarray, width: int) -> np.ndarray:
    """Distinct hashes, ascending, of the runs of ``width`` words of one text.

    A text with fewer words has one shingle, all its words; one without words has none.
    """
    n = len(hashes)
    if n == 0:
        return hashes
    take = min(width, n)
    out = np.full(n - take + 1, take, np.uint64)
    for i in range(take):
        out = out * np.uint64(_STEP) + hashes[i : n - take + 1 + i]
    return np.unique(mix(out))
