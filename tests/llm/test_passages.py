"""Operators on passages and lines against brute-force versions. All texts are made up."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict
from random import Random

import numpy as np
import pytest

from tripmart.llm import shared_lines
from tripmart.llm.fill_middle import fill_in_middle, restore_texts
from tripmart.llm.periodic_runs import WaveletTree, periodic_runs, run_report
from tripmart.llm.shared_lines import LineIndex

SCHEMA = "doc_id long, text string, form string, runs string, key string, n long, by int"


def frame(spark, texts):
    """Documents with columns whose names clash with those that operators add."""
    rows = texts.items() if isinstance(texts, dict) else enumerate(texts)
    return spark.createDataFrame([(i, t, "x", "y", "z", 1, 2) for i, t in rows], SCHEMA)


# ---------------------------------------------------------------- fill in the middle


def plain_middle(doc_id, text):
    text = text or ""
    digest = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    a, b, c, d = (int(digest[i : i + 8], 16) for i in (0, 8, 16, 24))
    n = len(text)
    if not text or re.search("<[PSM]>", text) or c % 100 >= 90:
        return n, "plain", None, None, text
    low, high = sorted((a % (n + 1), b % (n + 1)))
    prefix, middle, suffix = "<P>" + text[:low], "<M>" + text[low:high], "<S>" + text[high:]
    form = "spm" if d % 100 < 20 else "psm"
    return n, form, low, high - low, (suffix + prefix if form == "spm" else prefix + suffix) + middle


def test_middles_equal_plain_cuts_and_restore(spark):
    rng = Random(3)
    texts = [None, "", "a", "has <S> inside", "<P", "ends <", "é日😀" * 60_000, "x" * 70_000]
    texts += ["".join(rng.choices("ab <>PSMé日😀\n", k=rng.randint(1, 40))) for _ in range(300)]
    rows = restore_texts(fill_in_middle(frame(spark, texts))).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == plain_middle(r.doc_id, texts[r.doc_id])
        assert r.output_sha256 == hashlib.sha256(r.output.encode()).hexdigest()
        assert r.text == (texts[r.doc_id] or "")
    assert {r.form for r in rows} == {"plain", "psm", "spm"}
    assert restore_texts(fill_in_middle(frame(spark, texts).limit(0))).count() == 0


# ---------------------------------------------------------------- periodic runs


def plain_runs(words):
    """Every longest stretch by trying all periods."""
    n, found = len(words), {}
    for q in range(1, n // 4 + 1):
        i = 0
        while i < n - q:
            j = i
            while j < n - q and words[j] == words[j + q]:
                j += 1
            length = j - i + q
            if j > i and length >= max(6, 4 * q):
                # A stretch with a smaller period has been found with that one.
                found.setdefault((i, length), q)
            i = j + 1
    return sorted((i, length, q) for (i, length), q in found.items())


def periodic_texts():
    rng = Random(5)
    texts = [None, "", " \n ", "a", "a a a a a a", "a a a a a", "Ha ha Ha ha Ha ha Ha ha x", "é " * 40, "b a " * 3000]
    for _ in range(400):
        words = []
        while len(words) < rng.randint(5, 150):
            part = rng.choices("abc", k=rng.randint(1, 9))
            words += part * rng.choice([1, 1, 2, 4, 5, 9])
        spaces = rng.choice([" ", "\n", " \t "])
        texts.append(rng.choice(["", spaces]) + spaces.join(words) + rng.choice(["", spaces]))
    return texts


def test_runs_equal_all_periods(spark):
    texts = periodic_texts()
    rows = periodic_runs(frame(spark, texts)).collect()
    assert len(rows) == len(texts)
    for r in rows:
        words = (texts[r.doc_id] or "").split()
        runs = plain_runs(words)
        assert [tuple(x) for x in r.runs] == runs
        gone = {i for start, length, q in runs for i in range(start + q, start + length)}
        assert r.collapsed == " ".join(w for i, w in enumerate(words) if i not in gone)
    assert periodic_runs(frame(spark, texts).limit(0)).count() == 0


def test_report_picks_the_longest_run(spark):
    texts = ["x a a a a a a y b b b b b b", "none here", "c d c d c d c d c"]
    rows = {r.doc_id: r for r in run_report(periodic_runs(frame(spark, texts))).collect()}
    assert rows[0][1:6] == (2, 1, 6, 1, 6000)
    assert rows[1][1:6] == (0, None, None, None, None)
    assert rows[2][1:6] == (1, 0, 9, 2, 4500)
    assert rows[0].runs_sha256 == hashlib.sha256(b"1,6,1\n8,6,1\n").hexdigest()
    assert rows[1].runs_sha256 == hashlib.sha256(b"").hexdigest()
    assert rows[2].collapsed_sha256 == hashlib.sha256(b"c d").hexdigest()


def test_range_successor_equals_search():
    rng = np.random.default_rng(1)
    values = rng.permutation(500)
    lo, above = rng.integers(0, 500, 2000), rng.integers(0, 499, 2000)
    hi = np.minimum(lo + rng.integers(0, 90, 2000), 500)
    got = WaveletTree(values, 9).successor(lo, hi, above)
    for a, b, x, y in zip(lo, hi, above, got, strict=True):
        assert y == min((v for v in values[a:b] if v > x), default=-1)


# ---------------------------------------------------------------- shared lines


def plain_lines(texts, indexed):
    def key(line):
        return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\v\f\r"))

    holders = defaultdict(set)
    for i in indexed:
        for line in (texts[i] or "").split("\n"):
            holders[key(line)].add(i)
    out = {}
    for i, text in texts.items():
        lines = (text or "").split("\n")
        stays = i not in indexed  # documents outside the index stay whole
        kept = [x for x in lines if stays or len(key(x)) < 20 or len(holders[key(x)]) < 3 or max(holders[key(x)]) == i]
        out[i] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    return out


@pytest.fixture(scope="module")
def line_texts():
    rng = Random(9)
    lines = [f"shared line number {i} of all é" for i in range(60)] + ["short", "", "é" * 19, "É" * 20, "x" * 20]
    texts = {i: "\n".join(rng.choice(["", "  "]) + rng.choice(lines) for _ in range(rng.randint(1, 9))) for i in range(80)}
    return texts | {80: None, 81: "", 82: "\n\n", 83: ("SHARED line number 1 OF all é\t\r\n" * 3), 84: "y" * 90_000}


def dropped(index, documents):
    return {r.doc_id: (r.n_lines, r.n_dropped, r.text) for r in index.without_shared_lines(documents).collect()}


def test_lines_follow_added_and_removed_documents(spark, line_texts, scratch_dir):
    documents, odd = frame(spark, line_texts), "doc_id % 2 = 1"
    LineIndex(spark, scratch_dir).add(documents.where("doc_id % 2 = 0"))
    index = LineIndex(spark, scratch_dir)  # opened again
    assert dropped(index, documents) == plain_lines(line_texts, range(0, 85, 2))
    index.add(documents.where(odd))
    assert dropped(index, documents) == plain_lines(line_texts, range(85))
    index.remove(documents.where(odd))
    assert dropped(index, documents) == plain_lines(line_texts, range(0, 85, 2))


def test_full_filters_are_built_anew(spark, line_texts, scratch_dir):
    index = LineIndex(spark, scratch_dir, buckets=4)
    index.add(frame(spark, {i: t for i, t in line_texts.items() if i < 20}))
    index.add(frame(spark, {i: t for i, t in line_texts.items() if i >= 20}))
    assert dropped(index, frame(spark, line_texts)) == plain_lines(line_texts, range(85))


def test_empty_table_of_lines(spark, scratch_dir):
    index, empty = LineIndex(spark, scratch_dir), frame(spark, [])
    index.add(empty)
    assert dropped(index, empty) == {}


def test_filter_forgets_only_what_is_taken_out():
    keys = np.random.default_rng(2).integers(0, 1 << 63, (3000, 2), dtype=np.uint64)
    held = shared_lines.CuckooFilter(shared_lines.empty_slots(1024))
    where = list(zip(*(p.tolist() for p in shared_lines.places(keys, 1, 1024)[1:])))
    assert all(held.add(*w) for w in where)
    for w in where[:1000]:
        held.remove(*w)
    slots = np.frombuffer(held.to_bytes(), np.uint16).reshape(1, 1024, shared_lines.SLOTS)
    found = shared_lines.may_hold(slots, keys)
    assert found[1000:].all() and found[:1000].mean() < 0.01
