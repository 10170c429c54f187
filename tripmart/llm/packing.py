"""Pack token sequences for training so that neighbours in a sequence are similar texts.

Each document's tokens are hashed to a vector of a few dimensions. A Hilbert curve through
that space gives every document a key; documents are range-sorted by it, and sequences are
filled along the curve. Documents are cut where a sequence is full, so no sequence but the
last ones of a partition is short, and those are cut at powers of two, which need no
padding either.
"""

from __future__ import annotations

import os
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm.tables import Scratch, table, text_slices
from tripmart.llm.word_arrays import SpanIds, text_bytes, words

SEQUENCE_TOKENS = 2048
END_TOKEN = 1
DIMENSIONS = 3
CURVE_BITS = 12

#: The vocabulary's own split pattern.
_PRETOKENS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")


class WordTokens:
    """Token ids of texts, word by word; signs next to a word are looked up on their own.

    The vocabulary drops white space, never merges across it and folds case, so a text's
    ids are those of its words. Splitting happens here; merging is the tokenizer's.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        rest = [b for b in range(256) if b not in plain]
        self.letters = {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(rest)}
        self.words = SpanIds(self._word)

    def _word(self, word: bytes) -> list[int]:
        if word.isalpha():
            pieces = [word.lower()]
        elif max(text := word.decode()) >= "\u0250":
            # Beyond Latin letters, Python's tables and the tokenizer's may differ.
            return self.tokenizer.encode(text, add_special_tokens=False).ids
        else:
            text = unicodedata.normalize("NFC", text).lower()
            pieces = [p.encode() for p in _PRETOKENS.findall(text)]
        return [t.id for p in pieces for t in self.model.tokenize(p.decode("latin-1").translate(self.letters))]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after the other, and the number of ids of each text."""
        special = pa.compute.match_substring(texts, "<|").fill_null(False)
        rest = pa.compute.if_else(special, "", texts)
        data, bounds = text_bytes(rest)
        hashes, starts, ends, cuts = words(data, bounds, split_signs=True)
        ids, sizes = self.words.look_up(hashes, data, starts, ends)
        sizes = np.diff(np.concatenate([[0], np.cumsum(sizes)])[cuts])
        if pa.compute.any(special).as_py():  # a special token's own text is that token
            parts = np.split(ids, np.cumsum(sizes)[:-1])
            for i in np.flatnonzero(special.to_numpy(False)):
                parts[i] = np.array(self.tokenizer.encode(texts[i].as_py(), add_special_tokens=False).ids, np.uint32)
            ids, sizes = np.concatenate(parts), np.array([len(p) for p in parts])
        return ids, sizes


_encoders: dict[str, WordTokens] = {}


def hilbert_key(points: np.ndarray, bits: int) -> np.ndarray:
    """Position along the Hilbert curve of integer points (rows) with ``bits`` per axis."""
    axes = [points[:, i].astype(np.int64) for i in range(points.shape[1])]
    for b in range(bits - 1, 0, -1):  # undo the turns of every level, from the coarsest
        low = (1 << b) - 1
        for i in range(len(axes)):
            turned = (axes[i] >> b) & 1 == 1
            swap = np.where(turned, 0, (axes[0] ^ axes[i]) & low)
            axes[0] = np.where(turned, axes[0] ^ low, axes[0] ^ swap)
            axes[i] = axes[i] ^ swap if i else axes[0]
    for i in range(1, len(axes)):
        axes[i] = axes[i] ^ axes[i - 1]
    flip = np.zeros(len(points), np.int64)
    for b in range(bits - 1, 0, -1):
        flip ^= np.where((axes[-1] >> b) & 1 == 1, (1 << b) - 1, 0)
    key = np.zeros(len(points), np.int64)
    for b in range(bits - 1, -1, -1):
        for axis in axes:
            key = (key << 1) | (((axis ^ flip) >> b) & 1)
    return key


def _tokenize(path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoders.get(path) or _encoders.setdefault(path, WordTokens(path))
        signs = np.random.default_rng(11).choice(np.array([-1, 1], np.int32), (1 << 16, DIMENSIONS))
        for batch in text_slices(batches):
            ids, sizes = encoder.encode(batch.column("text"))
            ends = np.cumsum(sizes)
            running = np.zeros((len(ids) + 1, DIMENSIONS), np.int32)
            np.cumsum(signs[ids & 0xFFFF], axis=0, out=running[1:])
            sums = running[ends] - running[ends - sizes]
            mean = sums / np.maximum(sizes, 1)[:, None]
            side = 1 << CURVE_BITS
            points = np.clip((mean + 0.5) * side, 0, side - 1)
            whole = np.insert(ids, ends, END_TOKEN).astype("<u4")
            offsets = np.concatenate([[0], np.cumsum(sizes + 1)]) * 4
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(hilbert_key(points.astype(np.int64), CURVE_BITS)),
                    pa.Array.from_buffers(
                        pa.binary(), len(sizes), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(whole)]
                    ),
                ],
                ["doc_id", "curve", "ids"],
            )

    return run


def _pack(sequence_tokens: int):
    def rows(held: list, first: int) -> tuple[list, int]:
        """Pieces of the documents in ``held``, which fill sequences from ``first`` on."""
        out, left = [], sum((e - s) for _, _, s, e in held)
        room = sequence_tokens if left >= sequence_tokens else 1 << max(left.bit_length() - 1, 0)
        offset = 0
        for doc, ids, start, end in held:
            while start < end:
                n = min(end - start, room - offset)
                out.append((doc, start, n, ids[4 * start : 4 * (start + n)], len(ids) // 4, first, offset))
                start, offset, left = start + n, offset + n, left - n
                if offset == room:
                    first, offset = first + 1, 0
                    room = sequence_tokens if left >= sequence_tokens else 1 << max(left.bit_length() - 1, 0)
        return out, first

    def batch_of(out: list) -> pa.RecordBatch:
        columns = list(zip(*out, strict=True)) or [[]] * 7
        kinds = [pa.int64()] * 3 + [pa.binary()] + [pa.int64()] * 3
        names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = TaskContext.get().partitionId() << 40
        held, size = [], 0
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                for doc, ids in zip(part.column("doc_id").to_pylist(), part.column("ids").to_pylist(), strict=True):
                    held.append((doc, ids, 0, len(ids) // 4))
                    size += len(ids) // 4
                # Whole sequences go out; the open end waits for the next documents.
                keep, rest = size % sequence_tokens, []
                while keep:
                    doc, ids, start, end = held.pop()
                    cut = max(start, end - keep)
                    rest.append((doc, ids, cut, end))
                    keep -= end - cut
                    if cut > start:
                        held.append((doc, ids, start, cut))
                out, sequence = rows(held, sequence)
                held, size = rest[::-1], size % sequence_tokens
                yield batch_of(out)
        yield batch_of(rows(held, sequence)[0])

    return run


def pack_documents(
    documents: DataFrame, tokenizer_file: str, sequence_tokens: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Cut the tokens of ``documents(doc_id, text)`` into sequences of at most
    ``sequence_tokens``, a power of two.

    One row per piece: ``doc_id``, ``start`` (the document's tokens before the piece),
    ``length``, ``ids`` (32-bit little-endian), ``doc_tokens``, ``sequence_id`` and
    ``offset`` in the sequence. A document ends with token 1; one whose text is null or
    empty has that token alone. Repeated rows are packed as often as they occur. Each
    sequence is full or as long as a smaller power of two, so nothing needs padding.
    Other columns are ignored. An empty table gives no rows.
    """
    scratch = Scratch(documents.sparkSession, "packing")
    tokens = scratch.save(
        documents.select("doc_id", "text").mapInArrow(
            _tokenize(tokenizer_file), "doc_id long, curve long, ids binary"
        ),
        "tokens",
    )
    ordered = tokens.repartitionByRange("curve", "doc_id").sortWithinPartitions("curve", "doc_id")
    return ordered.mapInArrow(
        _pack(sequence_tokens),
        "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long",
    )


def packed_pieces(documents: DataFrame) -> DataFrame:
    """The pieces with a checksum in place of their ids; see ``pack_documents``."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(documents, path).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences along a curve of similar texts."""
    return packed_pieces(table(spark, data_dir, "documents"))
