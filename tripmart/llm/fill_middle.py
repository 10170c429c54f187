"""Rearrange documents for fill-in-the-middle training, by a piece table.

A document is a list of descriptors, each a span of an immutable buffer: the text or the
sentinels. Cutting splits the text's descriptor, an arrangement permutes the pieces and puts
sentinels before them, and the inverse permutation restores the text. Bytes are copied only
when a result is written; digests read the descriptors' bytes one after the other.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm.tables import add_columns, table, text_slices
from tripmart.llm.word_arrays import text_bytes

Descriptor = tuple[memoryview, int, int]

#: Sentinels before the prefix, the middle and the suffix.
SENTINELS = memoryview(b"<P><M><S>")
#: Order of prefix (0), middle (1) and suffix (2) in each form.
ORDERS = {"psm": (0, 2, 1), "spm": (2, 0, 1)}
_BLOCK = 1 << 16


def sentinel(piece: int) -> Descriptor:
    return SENTINELS, 3 * piece, 3 * piece + 3


def spans(pieces: Iterable[Descriptor]) -> Iterator[memoryview]:
    return (buffer[start:end] for buffer, start, end in pieces)


def cut(piece: Descriptor, places: Iterable[int]) -> list[Descriptor]:
    """Split a descriptor at ascending byte places of its buffer."""
    buffer, start, end = piece
    edges = [start, *places, end]
    return [(buffer, a, b) for a, b in zip(edges, edges[1:])]


def arrange(pieces: list[Descriptor], form: str) -> list[Descriptor]:
    """Prefix, middle and suffix in the order of ``form``, each after its sentinel."""
    return [part for i in ORDERS[form] for part in (sentinel(i), pieces[i])]


def restore(output: bytes, form: str) -> list[Descriptor]:
    """Descriptors over ``output`` that give the text it was made of."""
    view = memoryview(output)
    if form not in ORDERS:
        return [(view, 0, len(output))]
    marks, at = [], 0
    for i in ORDERS[form]:
        at = output.index(bytes(*spans([sentinel(i)])), at)
        marks.append(at)
        at += 3
    pieces = [(view, a + 3, b) for a, b in zip(marks, [*marks[1:], len(output)])]
    return [pieces[ORDERS[form].index(i)] for i in range(3)]


class CodePoints:
    """Byte places of the code points of one UTF-8 text; counts by block bound the work."""

    def __init__(self, data: np.ndarray):
        self.first = (data & 0xC0) != 0x80
        blocks = np.arange(0, len(data), _BLOCK)
        counts = np.add.reduceat(self.first, blocks, dtype=np.int64) if len(data) else []
        self.before = np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])
        self.count = int(self.before[-1])

    def place(self, number: int) -> int:
        """First byte of the code point ``number``, or the text's end."""
        if number >= self.count:
            return len(self.first)
        block = int(np.searchsorted(self.before, number, "right")) - 1
        inside = np.flatnonzero(self.first[block * _BLOCK : (block + 1) * _BLOCK])
        return block * _BLOCK + int(inside[number - self.before[block]])


ARRANGED = (
    "n long, form string, prefix_chars long, middle_chars long, output string, output_sha256 string"
)


def _arranged(seed: int, cut_percent: int, suffix_first_percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            data, bounds = text_bytes(batch.column("text"))
            taken = pa.compute.match_substring_regex(batch.column("text").fill_null(""), "<[PMS]>").to_pylist()
            rows = []
            for i, doc_id in enumerate(batch.column("doc_id").to_pylist()):
                text = data[bounds[i] : bounds[i + 1]]
                points = CodePoints(text)
                n, whole = points.count, (memoryview(text), 0, len(text))
                draws = struct.unpack(">4I", hashlib.sha256(f"{seed}:{doc_id}".encode()).digest()[:16])
                if n == 0 or taken[i] or draws[2] % 100 >= cut_percent:
                    form, sizes, pieces = "plain", (None, None), [whole]
                else:
                    low, high = sorted(d % (n + 1) for d in draws[:2])
                    form = "spm" if draws[3] % 100 < suffix_first_percent else "psm"
                    sizes = low, high - low
                    pieces = arrange(cut(whole, (points.place(low), points.place(high))), form)
                digest = hashlib.sha256()
                for span in spans(pieces):
                    digest.update(span)
                rows.append((n, form, *sizes, b"".join(spans(pieces)), digest.hexdigest()))
            types = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary(), pa.string()]
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), types, strict=True)]
            columns[4] = columns[4].view(pa.string())
            names = [part.split()[0] for part in ARRANGED.split(", ")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", *names])

    return run


def fill_in_middle(
    documents: DataFrame, seed: int = 1, cut_percent: int = 90, suffix_first_percent: int = 20
) -> DataFrame:
    """Cut each text of ``documents(doc_id, text)`` in three and put its middle last.

    The cuts fall between code points and follow from ``seed`` and the doc_id alone, so a
    repeated run gives the same result; rows that repeat an id and text give equal rows.
    ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` for about ``suffix_first_percent``,
    or ``plain``: the text unchanged, for about 100 - ``cut_percent`` and for texts that are
    null, empty or hold a sentinel. ``n``, ``prefix_chars`` and ``middle_chars`` count code
    points (null if plain). ``output`` is the result and ``output_sha256`` its digest. Other
    columns are ignored, whatever their names; an empty table gives no rows.
    """
    chosen = documents.select("doc_id", "text")
    id_type = chosen.schema["doc_id"].dataType.simpleString()
    return chosen.mapInArrow(_arranged(seed, cut_percent, suffix_first_percent), f"doc_id {id_type}, {ARRANGED}")


def _restored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, "output"):
        outputs = batch.column("output").view(pa.binary()).to_pylist()
        forms = batch.column("form").to_pylist()
        texts = [None if o is None else b"".join(spans(restore(o, f))) for o, f in zip(outputs, forms, strict=True)]
        text = pa.array(texts, pa.binary()).view(pa.string())
        yield pa.RecordBatch.from_arrays([*batch.columns, text], [*batch.schema.names, "text"])


def restore_texts(arranged: DataFrame) -> DataFrame:
    """Add to ``arranged(form, output)`` the ``text`` that each output was made of.

    A null output gives null. All other columns stay, but an earlier ``text`` is replaced.
    """
    return add_columns(arranged, _restored, "text string")


def document_middles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document rearranged to fill in its middle: form, sizes and the digests of the
    output and of the text restored from it.
    """
    made = restore_texts(fill_in_middle(table(spark, data_dir, "documents")))
    return made.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256",
        F.sha2("text", 256).alias("restored_sha256"),
    )
