"""Find personal data by anchors: an automaton marks where an item may be, and a parser
per kind expands the mark to the item's bounds and validates it.

One pass of an Aho-Corasick automaton finds at-signs, digits, plus signs, URL schemes and
words that announce an account. Only the surroundings of these anchors are parsed.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tripmart.llm.secrets import span_report
from tripmart.llm.tables import table, text_slices

BASE_KINDS = ["email", "ip", "card", "phone"]
#: Kinds in the order in which spans with the same start are listed.
KINDS = [*BASE_KINDS, "login_url", "account"]
#: Words before an account or document number, in lower case.
CUES = ["iban", "account no", "account number", "passport no", "ssn"]
ANCHORS = {"@": "at", "+": "plus", "://": "scheme"} | {str(d): "digit" for d in range(10)} | {c: "cue" for c in CUES}

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_LOGIN = re.compile(r"://[^\s/?#@]+@[A-Za-z0-9.-]+")
#: Groups of letters and digits that hold a digit each.
_ACCOUNT = re.compile(r"[\s:.#]{0,3}([A-Za-z]{0,34}[0-9][A-Za-z0-9]*(?:[\x20-][A-Za-z]{0,34}[0-9][A-Za-z0-9]*)*)")
_DIGITS = re.compile(r"[0-9]+")
_OTHER = re.compile(r"[^0-9]")

Span = tuple[int, int, bool]  # start, end, valid


def luhn(digits: str) -> bool:
    """The check-digit rule of payment cards."""
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def _email(text: str, at: int, free: int) -> Span | None:
    start = at
    while start > free and text[start - 1] in _LOCAL:
        start -= 1
    found = _DOMAIN.match(text, at + 1) if start < at else None
    return found and (start, found.end(), True)


def _ip(text: str, at: int, free: int) -> Span | None:
    found = _IP.match(text, at)
    if not found:  # nor can a match start at a later digit of the same number
        return at, _DIGITS.match(text, at).end(), False
    return (at, found.end(), all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in found[0].split(".")))


def _card(text: str, at: int, free: int) -> Span | None:
    found = _CARD.match(text, at)
    if not found:
        return None
    digits = _OTHER.sub("", found[0])
    return at, found.end(), 14 <= len(digits) <= 19 and luhn(digits)


def _phone(text: str, at: int, free: int) -> Span | None:
    found = _PHONE.match(text, at)
    return found and (at, found.end(), 10 <= len(_OTHER.sub("", found[0])) <= 15)


def _login(text: str, at: int, free: int) -> Span | None:
    found, start = _LOGIN.match(text, at), at
    while start > free and text[start - 1].isascii() and text[start - 1].isalpha():
        start -= 1
    return found and (start, found.end(), ":" in found[0][3:])


def _account(text: str, at: int, free: int) -> Span | None:
    """The number after a cue that ends before ``at``: 8 to 34 letters and digits."""
    found = _ACCOUNT.match(text, at)
    return found and (*found.span(1), 8 <= sum(c not in " -" for c in found[1]) <= 34)


PARSERS: dict[str, list[tuple[int, Callable]]] = {
    "at": [(0, _email)],
    "digit": [(1, _ip), (2, _card)],
    "plus": [(3, _phone)],
    "scheme": [(4, _login)],
    "cue": [(5, _account)],
}


def _automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for word, kind in ANCHORS.items():
        automaton.add_word(word, (len(word) if kind != "cue" else 0, PARSERS[kind]))
    automaton.make_automaton()
    return automaton


def personal_spans(text: str, automaton: ahocorasick.Automaton) -> list[tuple[int, int, int]]:
    """Sorted ``(start, order of the kind, end)``; matches of a kind never overlap."""
    free, found = [0] * len(KINDS), []
    # A dotted capital I is the only character that lower-casing makes longer, which would shift positions.
    for last, (back, parsers) in automaton.iter(text.replace("İ", "ı").lower()):
        at = last + 1 - back
        for kind, parse in parsers:
            # What a kind has matched, valid or not, is not looked at again.
            if at >= free[kind] and (span := parse(text, at, free[kind])):
                start, free[kind], valid = span
                if valid:
                    found.append((start, kind, free[kind]))
    return sorted(found)


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    automaton = _automaton()
    for batch in text_slices(batches):
        found = [personal_spans(t or "", automaton) for t in batch.column("text").to_pylist()]
        start, kind, end = np.array([s for spans in found for s in spans], np.int32).reshape(-1, 3).T
        spans = pa.StructArray.from_arrays(
            [pa.array(start), pa.array(kind), pa.array(end), pa.array([KINDS[k] for k in kind.tolist()], pa.string())],
            ["start", "order", "end", "kind"],
        )
        offsets = np.concatenate([[0], np.cumsum([len(s) for s in found])]).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.ListArray.from_arrays(pa.array(offsets), spans)], ["doc_id", "spans"]
        )


def find_personal_data(documents: DataFrame) -> DataFrame:
    """Spans of personal data in ``documents(doc_id, text)``: rows ``(doc_id, spans)``.

    ``spans`` is an array of ``(start, order, end, kind)`` by start and then the order of
    ``KINDS``, in code points, ``end`` exclusive. Matches of a kind are leftmost and don't
    overlap; a match that fails its check is dropped without trying a shorter one. A null or
    empty text has no spans; repeated rows are reported as often as they occur. Other
    columns are ignored, and an empty table gives no rows.
    """
    return documents.select("doc_id", "text").mapInArrow(
        _find, "doc_id long, spans array<struct<start:int,order:int,end:int,kind:string>>"
    )


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document, with counts per kind and a digest."""
    return span_report(find_personal_data(table(spark, data_dir, "documents")), BASE_KINDS)
