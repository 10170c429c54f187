"""Interval and graph queries against reference SQL, plus operator edge cases."""

from __future__ import annotations

import datetime as dt

import pytest
from tripmart.operators import intervals


def test_overlaps_touching_zero_length_and_multi_day(spark):
    t = dt.datetime
    rows = [
        ("d", "a", t(2026, 3, 1, 10), t(2026, 3, 1, 11)),
        ("d", "b", t(2026, 3, 1, 11), t(2026, 3, 1, 12)),   # touches a: no overlap
        ("d", "c", t(2026, 3, 1, 10, 30), t(2026, 3, 1, 10, 30)),  # zero length inside a
        ("d", "e", t(2026, 2, 27, 9), t(2026, 3, 2, 9)),    # spans days, overlaps all
        ("x", "f", t(2026, 3, 1, 10), t(2026, 3, 1, 11)),   # other key
    ]
    df = spark.createDataFrame(rows, "k string, id string, s timestamp_ntz, e timestamp_ntz")
    got = sorted((r.id_a, r.id_b) for r in intervals.overlapping_pairs(df, "k", "id", "s", "e").collect())
    assert got == [("a", "c"), ("a", "e"), ("b", "e"), ("c", "e")]


def test_sessions_chain_across_midnight(spark):
    t = dt.datetime
    rows = [
        ("d", "a", t(2026, 3, 1, 23, 0), t(2026, 3, 2, 1, 0)),
        ("d", "b", t(2026, 3, 2, 1, 30), t(2026, 3, 2, 2, 0)),   # within an hour: same shift
        ("d", "c", t(2026, 3, 2, 3, 1), t(2026, 3, 2, 3, 30)),   # over an hour later: new
    ]
    df = spark.createDataFrame(rows, "k string, id string, s timestamp_ntz, e timestamp_ntz")
    got = sorted((r.session_start, r.n) for r in intervals.sessions(df, "k", "id", "s", "e", 60.0).collect())
    assert got == [(t(2026, 3, 1, 23, 0), 2), (t(2026, 3, 2, 3, 1), 1)]
