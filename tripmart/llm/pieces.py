"""Encode texts with a SentencePiece merge vocabulary, dropping merges at random but repeatably.

An agenda holds the merges that are possible in a span of text, best score first. Whether a
merge is skipped when its turn comes is decided by a hash of the document's id, the span's place
in the text and the turn. So a word is segmented anew wherever it stands, while a rerun
gives the same ids. Any segmentation decodes to the text.

Short spans, nearly all of them, take their turns together in arrays (``Together``); long ones
have an agenda each (``Pieces.segment``). Both give the same ids.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator, Sequence
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm.tables import table, text_slices
from tripmart.llm.word_arrays import SpanIds, mix, sign_edges, span_hashes, stretches, text_bytes

DROPOUT = 0.1
SPACE = "▁"
#: Short spans that take their turns together.
SPANS_AT_ONCE = 10_000
#: Bytes of the longest span that counts as short.
SHORT = 48


class Pieces:
    """A vocabulary's pieces with their scores, and the agenda that merges by them."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        special = [model.is_control(i) or model.is_unknown(i) or model.is_unused(i) for i in range(size)]
        self.bytes = {int(model.id_to_piece(i)[1:-1], 16): i for i in range(size) if model.is_byte(i)}
        self.ids = {model.id_to_piece(i): i for i in range(size) if not special[i] and not model.is_byte(i)}
        self.scores = {p: -model.get_score(i) for p, i in self.ids.items()}
        # Without pieces that mix letters and signs, words and signs can be segmented apart.
        joined = np.frombuffer("\n".join(self.ids).encode(), np.uint8)
        self.apart = not sign_edges(joined).any()
        self.plain = [b""] * size
        for piece, i in self.ids.items():
            self.plain[i] = piece.replace(SPACE, " ").encode()
        for byte, i in self.bytes.items():
            self.plain[i] = bytes([byte])

    def segment(self, text: str, skips: bytes = b"") -> tuple[int, list[int]]:
        """Number of turns that a span of text takes, and its ids; ``skips`` has a 1 for each turn to skip."""
        # A literal space mark is no space: it goes out as bytes, like all unknown characters.
        parts = ["\0" if c == SPACE else SPACE if c == " " else c for c in text]
        n, scores = len(parts), self.scores
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        agenda = [
            (scores[p], i, i + 1, p) for i in range(n - 1) if (p := parts[i] + parts[i + 1]) in scores
        ]
        heapify(agenda)
        turns, skipped = iter(skips), 0
        while agenda:
            _, left, right, piece = heappop(agenda)
            if not parts[left] or not parts[right] or after[left] != right or parts[left] + parts[right] != piece:
                continue
            if next(turns, 0):
                skipped += 1
                continue
            parts[left], parts[right], follow = piece, "", after[right]
            after[left] = follow
            if follow < n:
                before[follow] = left
                if (p := piece + parts[follow]) in scores:
                    heappush(agenda, (scores[p], left, follow, p))
            if (lead := before[left]) >= 0 and (p := parts[lead] + piece) in scores:
                heappush(agenda, (scores[p], lead, left, p))
        ids = []
        for i, part in enumerate(parts):
            if part in self.ids:
                ids.append(self.ids[part])
            elif part:
                ids.extend(self.bytes[b] for b in text[i].encode())
        return parts.count("") + skipped, ids


class Together:
    """Segments many spans at once, with the result of ``Pieces.segment``.

    Each row of an array holds the parts of one short span. In every turn, each row makes or skips its
    best merge. A part is a number: its piece's id, or a number past all ids for a letter that is no piece.
    """

    def __init__(self, pieces: Pieces):
        self.pieces, self.varied, self.size = pieces, Varied(pieces), len(pieces.plain)
        letters = sorted({c for piece in pieces.ids for c in piece} - set(pieces.ids))
        parts = pieces.ids | {c: self.size + 1 + i for i, c in enumerate(letters)}
        self.letters = np.full(0x110000, self.size, np.int32)
        for part, number in parts.items():
            if len(part) == 1:
                self.letters[ord(part)] = number
        self.letters[[ord(" "), ord(SPACE)]] = self.letters[[ord(SPACE), 0]]
        self.bytes = np.zeros(256, np.int32)
        self.bytes[list(pieces.bytes)] = list(pieces.bytes.values())
        merges = sorted(
            (parts[piece[:i]] << 32 | parts[piece[i:]], number)
            for piece, number in pieces.ids.items()
            for i in range(1, len(piece))
            if piece[:i] in parts and piece[i:] in parts
        )
        self.pairs, self.merged = np.array([*merges, (1 << 62, 0)], np.int64).T.copy()
        # Equal scores share a rank; the last rank means that there is no merge.
        scores = np.full(self.size, np.inf)
        scores[list(pieces.ids.values())] = [pieces.scores[p] for p in pieces.ids]
        ranks = np.unique(scores, return_inverse=True)[1]
        self.none = self.size
        self.ranks = ranks[self.merged].astype(np.int32)

    def _merge(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ranks and ids of what the parts would become together."""
        pair = left.astype(np.int64) << 32 | right
        at = np.searchsorted(self.pairs, pair)
        return np.where(self.pairs[at] == pair, self.ranks[at], self.none), self.merged[at]

    def segment(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, keys: np.ndarray | None = None, dropout: float = 0.0
    ) -> tuple[np.ndarray, np.ndarray]:
        """All ids and the number of each span's ids.

        With ``keys``, merges are skipped at random. Without, a span's ids follow the number of its turns.
        """
        order = np.argsort(ends - starts, kind="stable")
        short = np.searchsorted(ends[order] - starts[order], SHORT, "right")
        sizes, ids = np.zeros(len(starts), np.int64), [np.zeros(0, np.uint32)]
        for at in range(0, short, SPANS_AT_ONCE):
            some = order[at : min(at + SPANS_AT_ONCE, short)]
            found, sizes[some] = self._segment(data, starts[some], ends[some], None if keys is None else keys[some], dropout)
            ids.append(found.astype(np.uint32))
        for i in order[short:].tolist():
            span = data[starts[i] : ends[i]].tobytes()
            if keys is None:
                turns, found = self.pieces.segment(span.decode())
                found = [turns, *found]
            else:
                # A span of n characters has n - 1 merges at first, and each merge adds two at most.
                skips, _ = _skips(keys[i : i + 1], np.array([3 * len(span)]), dropout)
                found = self.varied.ids(span, skips.tobytes())
            sizes[i] = len(found)
            ids.append(np.array(found, np.uint32))
        first = np.empty_like(sizes)
        first[order] = np.cumsum(sizes[order]) - sizes[order]
        return np.concatenate(ids)[stretches(first, sizes)], sizes

    def _segment(self, data, starts, ends, keys, dropout):
        text = data[stretches(starts, ends - starts)]
        head = np.flatnonzero((text & 0xC0) != 0x80)
        widths = np.diff(np.append(head, len(text)))
        bounds = np.searchsorted(head, np.concatenate([[0], np.cumsum(ends - starts)]))
        n = np.diff(bounds)
        # The first and last columns hold no letters, so every part has neighbours.
        row, column = np.repeat(np.arange(len(n)), n), stretches(np.ones_like(n), n)
        parts = np.full((len(n), n.max() + 2), self.size, np.int32)
        parts[row, column] = self.letters[np.frombuffer(text.tobytes().decode().encode("utf-32-le"), np.uint32)]
        ranks, merged = np.full(parts.shape, self.none, np.int32), np.zeros(parts.shape, np.int32)
        ranks[:, :-1], merged[:, :-1] = self._merge(parts[:, :-1], parts[:, 1:])
        after = np.tile(np.arange(1, parts.shape[1] + 1, dtype=np.int16), (len(n), 1))
        before = after - 2
        turns, turn, rows = np.zeros(len(n), np.int64), 0, np.arange(len(n))
        while True:
            best = ranks[rows].argmin(axis=1)
            going = ranks[rows, best] < self.none
            rows, left = rows[going], best[going]
            if not len(rows):
                break
            turns[rows] += 1
            ranks[rows, left] = self.none
            r = rows
            if keys is not None:
                made = ~_skipped(keys[rows] + np.uint64(turn), dropout)
                r, left = rows[made], left[made]
            turn += 1
            right = after[r, left]
            follow, lead = after[r, right], before[r, left]
            parts[r, left], parts[r, right], ranks[r, right] = merged[r, left], -1, self.none
            after[r, left], before[r, follow] = follow, left
            ranks[r, left], merged[r, left] = self._merge(parts[r, left], parts[r, follow])
            ranks[r, lead], merged[r, lead] = self._merge(parts[r, lead], parts[r, left])
        part = parts[row, column]
        count = np.where(part < 0, 0, np.where(part < self.size, 1, widths))
        ids = np.repeat(part, count)
        unknown = ids >= self.size
        ids[unknown] = self.bytes[text[stretches(head, count)[unknown]]]
        first = np.concatenate([[0], np.cumsum(count)])[bounds]
        if keys is None:
            return np.insert(ids, first[:-1], turns), np.diff(first) + 1
        return ids, np.diff(first)


class Varied:
    """Segmentations of single spans with skipped merges, kept for those that come again.

    A result depends on the span and on the skipped turns among those that it takes, so the
    same ids are found as by segmenting anew. Each is kept as two short byte strings, which
    take a fraction of the memory of lists.
    """

    def __init__(self, pieces: Pieces, most: int = 100_000, longest: int = 96):
        self.pieces, self.most, self.longest, self.known = pieces, most, longest, {}

    def ids(self, span: bytes, skips: bytes) -> Sequence[int]:
        if len(span) > self.longest:
            return self.pieces.segment(span.decode(), skips)[1]
        key = span + b"\xff"  # no part of any text
        at = skips.find(1)
        while at >= 0:
            follow = skips.find(1, at + 1)
            found = self.known.get(key + skips[: at + 1])
            if found:
                turns, *ids = memoryview(found).cast("I")
                if follow < 0 or turns <= follow:
                    return ids
            at = follow
        turns, ids = self.pieces.segment(span.decode(), skips)
        if len(self.known) >= self.most:
            self.known.clear()
        self.known[key + skips[: skips.rfind(1, 0, turns) + 1]] = array("I", [turns, *ids]).tobytes()
        return ids


def _spans(data: np.ndarray, bounds: np.ndarray, apart: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Spans of spaces with what follows them, which no piece reaches across, and texts' bounds."""
    first = data == 0x20
    first[1:] &= data[:-1] != 0x20
    if apart:
        first[1:] |= sign_edges(data)
    first[bounds[:-1][bounds[:-1] < len(data)]] = True
    starts = np.flatnonzero(first)
    return starts, np.append(starts[1:], len(data))[: len(starts)], np.searchsorted(starts, bounds)


_loaded: dict = {}


def _load(path: str) -> Pieces:
    return _loaded.get(path) or _loaded.setdefault(path, Pieces(path))


class PlainIds(SpanIds):
    """What spans are without dropout: their number of merges, then their ids."""

    def _add(self, data, starts, ends) -> None:
        ids, sizes = self.encode(data, starts, ends)
        self.ids.frombytes(ids.tobytes())
        self.ends.frombytes((self.ends[-1] + np.cumsum(sizes)).tobytes())


def _skipped(draws: np.ndarray, dropout: float) -> np.ndarray:
    return mix(draws) >> np.uint64(32) < np.uint64(dropout * (1 << 32))


def _skips(keys: np.ndarray, turns: np.ndarray, dropout: float) -> tuple[np.ndarray, np.ndarray]:
    """Whether each of the first ``turns`` merges of every span is skipped, and the spans' bounds."""
    bounds = np.concatenate([[0], np.cumsum(turns)])
    turn = np.arange(bounds[-1]) - np.repeat(bounds[:-1], turns)
    return _skipped(np.repeat(keys, turns) + turn.astype(np.uint64), dropout), bounds


def _varied(
    together: Together, found: np.ndarray, sizes: np.ndarray, data: np.ndarray,
    starts: np.ndarray, ends: np.ndarray, keys: np.ndarray, dropout: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all spans and their numbers, from ``found``: each span's number of merges and plain ids.

    A span is segmented anew only if one of its plain merges is skipped.
    """
    first = np.cumsum(sizes) - sizes
    merges, first, sizes = found[first].astype(np.int64), first + 1, sizes - 1
    skips, at = _skips(keys, merges, dropout)
    anew = np.flatnonzero(np.diff(np.concatenate([[0], np.cumsum(skips)])[at]))
    ids, counts = together.segment(data, starts[anew], ends[anew], keys[anew], dropout)
    first[anew], sizes[anew] = len(found) + np.cumsum(counts) - counts, counts
    return np.concatenate([found, ids])[stretches(first, sizes)], sizes


def _encode(path: str, seed: int, dropout: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, name = _load(path), (path, "spans")
        if name not in _loaded:
            together = Together(pieces)
            _loaded[name] = together, PlainIds(together.segment)
        together, store = _loaded[name]
        for batch in text_slices(batches):
            ids = batch.column("doc_id").cast(pa.int64()).fill_null(-1).to_numpy()
            text = batch.column("text").fill_null("")
            marked = pa.compute.if_else(pa.compute.equal(text, ""), "", pa.compute.binary_join_element_wise(" ", text, ""))
            data, bounds = text_bytes(marked)
            starts, ends, cuts = _spans(data, bounds, pieces.apart)
            found, sizes = store.look_up(span_hashes(data, starts, ends, folded=False), data, starts, ends)
            documents = mix(ids.astype(np.uint64) ^ mix(np.array([seed], np.uint64)))
            place = starts - np.repeat(bounds[:-1], np.diff(cuts))
            keys = mix(np.repeat(documents, np.diff(cuts)) + place.astype(np.uint64))
            found, sizes = _varied(together, found, sizes, data, starts, ends, keys, dropout)
            offsets = np.concatenate([[0], np.cumsum(sizes)])[cuts].astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.ListArray.from_arrays(pa.array(offsets), pa.array(found.astype(np.int32)))],
                [*batch.schema.names, "ids"],
            )

    return run


def _decode(path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plain = _load(path).plain
        sizes = np.array([len(p) for p in plain], np.int64)
        starts, joined = np.cumsum(sizes) - sizes, np.frombuffer(b"".join(plain), np.uint8)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                lists = part.column("ids")
                ids = lists.flatten().to_numpy(zero_copy_only=False)
                counts = pa.compute.fill_null(pa.compute.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
                ends = np.cumsum(sizes[ids])
                take = np.repeat(starts[ids] - ends + sizes[ids], sizes[ids]) + np.arange(ends[-1] if len(ends) else 0)
                data, cuts = joined[take], np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum(counts)])]
                texts = [data[a + 1 : b].tobytes().decode("utf-8", "replace") for a, b in zip(cuts, cuts[1:], strict=False)]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], [*part.schema.names, "decoded"])

    return run


def encode_texts(documents: DataFrame, model_file: str, dropout: float = DROPOUT, seed: int = 0) -> DataFrame:
    """``documents(doc_id, text)`` with the array ``ids`` of piece ids.

    With ``dropout`` 0 the ids are the vocabulary's own segmentation. A null or empty text has no
    ids. Repeated rows get the same ids. Other columns are dropped.
    """
    return documents.select("doc_id", "text").mapInArrow(
        _encode(model_file, seed, dropout), "doc_id long, text string, ids array<int>"
    )


def decode_ids(encoded: DataFrame, model_file: str) -> DataFrame:
    """``encoded(..., ids)`` with the text that the ids stand for as ``decoded``."""
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.mapInArrow(_decode(model_file), f"{fields}, decoded string")


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Varied piece ids of every document, and whether they decode to its text."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    decoded = decode_ids(encode_texts(table(spark, data_dir, "documents"), path), path)
    return decoded.select(
        "doc_id", "ids", F.size("ids").alias("n_ids"), (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("lossless")
    )
