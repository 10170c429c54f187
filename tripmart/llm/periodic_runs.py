"""Passages that repeat the same words over and over, by internal pattern matching.

A run is a longest stretch of words with smallest period q: words q apart are the same. Every
run of at least four periods and six words holds a block of B words, B a power of two and at
least q, that starts at a multiple of B/2. Its next occurrence lies exactly q words further.
So each block asks for the nearest later occurrence of itself:

- Suffixes of a text's words are sorted by doubling: after each step, those that share their
  first B words lie together, which gives a block's range in the suffix array.
- A wavelet tree over the suffix array answers the range successor query, the smallest
  position in that range behind the block.
- Within the neighbouring window of B words, a block's occurrences form a progression, whose
  first difference is the candidate period. It is then extended to both sides.

Only suffixes whose first four words occur again in their text take part.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.tables import text_slices
from tripmart.llm.word_arrays import mix, text_bytes, words

#: The shortest run, in words and in periods. The smallest block relies on both.
LEAST_WORDS = 6
LEAST_PERIODS = 4
FIRST_BLOCK = 4
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


class WaveletTree:
    """Range successor queries on an array of numbers below ``1 << bits``, many at once."""

    def __init__(self, values: np.ndarray, bits: int):
        self.levels = []
        for bit in reversed(range(bits)):
            low = (values >> bit) & 1 == 0
            self.levels.append((bit, np.concatenate([[0], np.cumsum(low)])))
            values = np.concatenate([values[low], values[~low]])

    def _descend(self, zeros, high, lo, hi):
        a, b = zeros[lo], zeros[hi]
        return np.where(high, zeros[-1] + lo - a, a), np.where(high, zeros[-1] + hi - b, b)

    def successor(self, lo: np.ndarray, hi: np.ndarray, above: np.ndarray) -> np.ndarray:
        """The smallest value greater than ``above`` in each range [lo, hi), or -1."""
        least, rank, a, b = above + 1, np.zeros_like(lo), lo, hi
        for bit, zeros in self.levels:
            high = (least >> bit) & 1 == 1
            rank += np.where(high, zeros[b] - zeros[a], 0)
            a, b = self._descend(zeros, high, a, b)
        found = rank < hi - lo
        value, a, b = np.zeros_like(lo), lo, np.where(found, hi, lo)
        for bit, zeros in self.levels:
            smaller = zeros[b] - zeros[a]
            high = rank >= smaller
            rank = rank - np.where(high, smaller, 0)
            value |= high.astype(np.int64) << bit
            a, b = self._descend(zeros, high, a, b)
        return np.where(found, value, -1)


def _repeated_suffixes(hashes: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions whose first four words occur again in their text, those with equal words
    together, and the bounds of each one's group.
    """
    text = np.repeat(np.arange(len(cuts) - 1), np.diff(cuts))
    names = text[: 1 - FIRST_BLOCK].astype(np.uint64)
    for i in range(FIRST_BLOCK):
        names = mix(names * _FACTOR + hashes[i : len(hashes) - FIRST_BLOCK + 1 + i])
    inside = np.flatnonzero(text[: 1 - FIRST_BLOCK] == text[FIRST_BLOCK - 1 :])
    order = inside[np.argsort(names[inside], kind="stable")]
    edges = np.flatnonzero(np.diff(names[order], prepend=names[order[:1]] + np.uint64(1)))
    sizes = np.diff(edges, append=len(order))
    several = sizes > 1
    sizes_kept = sizes[several]
    ends = np.cumsum(sizes_kept)
    return order[np.repeat(several, sizes)], np.repeat(ends - sizes_kept, sizes_kept), np.repeat(ends, sizes_kept)


def _candidates(hashes: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Block starts with the distance to their next occurrence, by distance and start."""
    suffixes, lo, hi = _repeated_suffixes(hashes, cuts)
    n, m = len(hashes), len(suffixes)
    # Suffixes that share no more words rank apart from all others.
    rank = np.arange(m, m + n)
    rank[suffixes] = lo
    open_, block, asked = np.arange(m), FIRST_BLOCK, []
    while len(open_):
        at = suffixes[open_]
        ask = open_[at % (block // 2) == 0]
        asked.append((suffixes[ask], lo[ask], hi[ask], np.full(len(ask), block)))
        follow = at + block
        then = np.where(follow < n, rank[np.minimum(follow, n - 1)], m + follow)
        group = lo[open_]
        order = np.lexsort((then, group))
        then = then[order]
        suffixes[open_] = at[order]
        new = np.ones(len(open_), bool)
        new[1:] = (group[1:] != group[:-1]) | (then[1:] != then[:-1])
        edges = np.flatnonzero(new)
        sizes = np.diff(edges, append=len(open_))
        lo[open_] = np.repeat(open_[edges], sizes)
        hi[open_] = lo[open_] + np.repeat(sizes, sizes)
        rank[suffixes[open_]] = lo[open_]
        open_ = open_[np.repeat(sizes > 1, sizes)]
        block *= 2
    if not asked:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    start, lo, hi, size = (np.concatenate(part) for part in zip(*asked))
    period = WaveletTree(suffixes, int(n).bit_length()).successor(lo, hi, start) - start
    # Smaller periods were found with smaller blocks.
    near = (period > np.where(size == FIRST_BLOCK, 0, size // 2)) & (period <= size)
    start, period = start[near], period[near]
    order = np.lexsort((start, period))
    return start[order], period[order]


def _equal(a: np.ndarray, b: np.ndarray) -> int:
    """Number of equal values at the front of two arrays; looks only a bit further."""
    done, width, most = 0, 32, min(len(a), len(b))
    while done < most:
        differs = a[done : done + width][: most - done] != b[done : done + width][: most - done]
        if differs.any():
            return done + int(differs.argmax())
        done, width = done + width, width * 2
    return most


def find_runs(hashes: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """Rows (start, length, period) of the runs in texts of hashed words, by start and period.

    ``cuts`` are the texts' bounds in ``hashes``; starts count over all texts.
    """
    runs = []
    if len(hashes) >= LEAST_WORDS:
        last, until = 0, 0
        for start, period in zip(*(part.tolist() for part in _candidates(hashes, cuts))):
            if period == last and start < until:
                continue
            text = int(np.searchsorted(cuts, start, "right"))
            low, high = int(cuts[text - 1]), int(cuts[text])
            right = _equal(hashes[start : high - period], hashes[start + period : high])
            left = _equal(hashes[low:start][::-1], hashes[low + period : start + period][::-1])
            last, until = period, start + right
            length = left + right + period
            if length >= max(LEAST_WORDS, LEAST_PERIODS * period):
                runs.append((start - left, length, period))
    return np.array(sorted(runs), np.int64).reshape(-1, 3)


def _collapsed(data, bounds, starts, ends, cuts, kept) -> pa.Array:
    """Each text's kept words, with one space between them."""
    number = np.flatnonzero(kept)
    text = np.searchsorted(cuts, number, "right")
    spaced = number[:-1][text[1:] == text[:-1]]
    edge = np.zeros(len(data) + 1, np.int8)
    edge[starts[number]] += 1
    # A word's first separator byte stays as its space.
    until = ends.copy()
    until[spaced] += 1
    np.subtract.at(edge, until[number], 1)
    stays = np.cumsum(edge[:-1], dtype=np.int8) > 0
    written = data.copy()
    written[ends[spaced]] = 0x20
    places = np.concatenate([[0], np.cumsum(stays)])[bounds].astype(np.int32)
    return pa.StringArray.from_buffers(len(bounds) - 1, pa.py_buffer(places), pa.py_buffer(written[stays]))


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        data, bounds = text_bytes(batch.column("text"))
        hashes, starts, ends, cuts = words(data, bounds, folded=False)
        runs = find_runs(hashes, cuts)
        drop = np.zeros(len(hashes) + 1, np.int64)
        np.add.at(drop, runs[:, 0] + runs[:, 2], 1)
        np.subtract.at(drop, runs[:, 0] + runs[:, 1], 1)
        kept = np.cumsum(drop[:-1]) == 0
        text = np.searchsorted(cuts, runs[:, 0], "right") - 1
        fields = [runs[:, 0] - cuts[text], runs[:, 1], runs[:, 2]]
        found = pa.StructArray.from_arrays([pa.array(f) for f in fields], ["start", "length", "period"])
        offsets = np.searchsorted(text, np.arange(batch.num_rows + 1)).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                pa.ListArray.from_arrays(pa.array(offsets), found),
                _collapsed(data, bounds, starts, ends, cuts, kept),
            ],
            ["doc_id", "runs", "collapsed"],
        )


def periodic_runs(documents: DataFrame) -> DataFrame:
    """The runs of each text of ``documents(doc_id, text)``, and the text without repeats.

    Words are stretches of anything but space and 0x09-0x0D and are compared exactly.
    ``runs`` lists start (word number), length and smallest period, both in words, of every
    run of at least six words and four periods, by start and period. ``collapsed`` holds the
    words that no run has after its first period, with one space between them. Null, empty
    and blank texts have no runs and an empty ``collapsed``. Each row is judged alone, so
    repeated rows give equal rows; other columns are ignored, whatever their names; an empty
    table gives no rows.
    """
    chosen = documents.select("doc_id", "text")
    id_type = chosen.schema["doc_id"].dataType.simpleString()
    runs = "array<struct<start: long, length: long, period: long>>"
    return chosen.mapInArrow(_runs, f"doc_id {id_type}, runs {runs}, collapsed string")


def run_report(found: DataFrame) -> DataFrame:
    """One row per document of ``periodic_runs``: number of runs, the longest one (ties: first
    start, then smallest period), its length in thousandths of its period, and digests.
    """
    longest = F.array_max(
        F.transform("runs", lambda r: F.struct(r.length.alias("length"), (-r.start).alias("s"), (-r.period).alias("p")))
    )
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    return found.withColumn("longest", longest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.s")).alias("start"),
        F.col("longest.length").alias("length"),
        (-F.col("longest.p")).alias("period"),
        F.expr("1000 * longest.length div -longest.p").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
