"""Searches and URL rules against brute-force versions, on small made-up tables."""

from __future__ import annotations

import re
import tracemalloc

import numpy as np
from pyspark.sql import functions as F

from tripmart.llm import binary_search, vector_search
from tripmart.llm.binary_search import nearest_codes
from tripmart.llm.tables import Scratch
from tripmart.llm.url_rules import RULES, judge_urls, listed, noisy_urls
from tripmart.llm.vector_search import COPIES, COPY_RATIO, _distances, _lift, fit_lists, fit_ratio, nearest_vectors


def test_nearest_codes_are_exact(spark):
    rng = np.random.default_rng(3)
    codes = [int(c) for c in rng.integers(-(1 << 63), (1 << 63) - 1, 300)]
    codes += [codes[0]] * 40 + [codes[1] ^ (1 << int(b)) for b in rng.integers(0, 62, 60)]
    table = spark.createDataFrame([*enumerate(codes), (None, 5), (900, None)], "vec_id long, code long")
    got = {}
    for r in nearest_codes(table, table.where("vec_id % 50 = 0 and code is not null"), 10).collect():
        got.setdefault(r.query_id, []).append((r["rank"], r.distance, r.vec_id))
    for q in range(0, len(codes), 50):
        near = sorted(((codes[q] ^ c) & ((1 << 64) - 1)).bit_count() * 1000 + i for i, c in enumerate(codes) if i != q)
        assert sorted(got[q]) == [(n + 1, x // 1000, x % 1000) for n, x in enumerate(near[:10])]


def test_nearest_codes_with_the_segments_of_huge_tables(spark, monkeypatch):
    assert binary_search.segment_count(60_000_000) == 2
    monkeypatch.setattr(binary_search, "segment_count", lambda codes: 2)
    rng = np.random.default_rng(5)
    codes = [int(c) for c in rng.integers(-(1 << 63), (1 << 63) - 1, 50)]
    # The nearest code differs in two bits of each half, so it is found at the third radius.
    codes += [c ^ (0b11 << 30 | 0b101 << 40) for c in codes]
    table = spark.createDataFrame(list(enumerate(codes)), "vec_id long, code long")
    got = nearest_codes(table, table.where("vec_id < 50"), 1).collect()
    assert sorted((r.query_id, r.vec_id, r.distance) for r in got) == [(i, i + 50, 4) for i in range(50)]


def test_search_keeps_only_the_nearest_codes_found_so_far(spark, monkeypatch):
    kept, save = [], Scratch.save

    def counted(self, frame, name):
        saved = save(self, frame, name)
        if name.startswith("hits"):
            kept.append(saved.count())
        return saved

    monkeypatch.setattr(Scratch, "save", counted)
    codes = [int(c) for c in np.random.default_rng(6).integers(-(1 << 63), (1 << 63) - 1, 2000)]
    table = spark.createDataFrame(list(enumerate(codes)), "vec_id long, code long")
    assert nearest_codes(table, table.where("vec_id < 10"), 3).count() == 30
    assert 10 <= max(kept) <= 10 * 4


def test_nearest_vectors_recall(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(1500, 16)).astype(np.float32) * rng.uniform(0.5, 2, (1500, 1)).astype(np.float32)
    x[200:500] = x[0]
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    rows += [(5000, None), (5020, [0.0] * 16), (5040, [float("nan")] * 16), (5060, [None] * 16), (5080, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>").withColumn("query", F.lit("x"))
    got = {}
    for r in nearest_vectors(table, F.col("vec_id") % 20 == 0, 20).collect():
        got.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    y, found = x.astype(np.float64), 0
    assert set(got) == set(range(0, 1500, 20))
    for q, answers in got.items():
        score = y @ y[q]
        order = [i for i in np.lexsort((np.arange(1500), -score.round(9))) if i != q][:20]
        assert [a[0] for a in sorted(answers)] == list(range(1, 21))
        assert all(abs(score[i] - s) < 1e-9 for _, i, s in answers)
        found += len(set(order) & {i for _, i, _ in answers})
    assert found >= 0.9 * 20 * len(got)


def test_queries_pass_on_few_vectors_however_many_lists_they_read(spark, monkeypatch):
    passed_on, score = spark.sparkContext.accumulator(0), vector_search._score

    def counted(k):
        run = score(k)

        def count(stored, queries):
            found = run(stored, queries)
            passed_on.add(len(found))
            return found

        return count

    monkeypatch.setattr(vector_search, "_score", counted)
    monkeypatch.setattr(vector_search, "LIST_VECTORS", 25)
    x = np.random.default_rng(7).normal(size=(3200, 16)).astype(np.float32)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<float>")
    got = nearest_vectors(table, F.col("vec_id") % 20 == 0, 5).collect()
    assert len(got) == 160 * 5
    nearest = np.argsort(-(x[::20] @ x.T), axis=1)
    found = {(r.query_id, r.vec_id) for r in got}
    wanted = {(20 * q, int(v)) for q, row in enumerate(nearest) for v in [v for v in row if v != 20 * q][:5]}
    assert len(found & wanted) >= 0.9 * len(wanted)
    assert len(got) <= passed_on.value <= 160 * 6 * 8


def test_queries_read_few_lists_and_find_most():
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(400, 24))
    x = centres[rng.integers(0, 400, 12_000)] + 0.4 * rng.normal(size=(12_000, 24))
    largest = np.linalg.norm(x, axis=1).max()
    lists = fit_lists(_lift(x[:6000], largest, True), 64)
    ratio = fit_ratio(lists, x[6000:9000], largest, 5)
    asked, stored = x[9000:9200], lists.within(_lift(x, largest, True), COPY_RATIO, COPIES)
    read = lists.within(_lift(asked, largest, False), ratio)
    distance = _distances(_lift(asked, largest, False), lists.centroids)
    exact = [np.flatnonzero(d <= d.min() * ratio) for d in distance]
    assert sum(len(set(a) & set(b)) for a, b in zip(read, exact)) >= 0.98 * sum(map(len, exact))
    nearest = np.argsort(-(asked @ x.T), axis=1)[:, :20]
    assert np.mean([bool(set(stored[v]) & set(lists_)) for row, lists_ in zip(nearest, read) for v in row]) >= 0.9
    assert np.mean([len(r) for r in read]) < 0.5 * 64


def test_fitting_how_far_queries_look_takes_little_memory():
    x = np.random.default_rng(9).normal(size=(14_000, 64)).astype(np.float32)
    largest = float(np.linalg.norm(x, axis=1).max())
    lists = fit_lists(_lift(x[:4000], largest, True), 256)
    tracemalloc.start()
    try:
        assert fit_ratio(lists, x[4000:], largest, 5) > 1
        assert tracemalloc.get_traced_memory()[1] < 150e6
    finally:
        tracemalloc.stop()


def test_equal_products_go_to_the_smaller_id(spark):
    rng = np.random.default_rng(6)
    x = np.array([[n >> b & 1 for b in range(9)] for n in rng.permutation(np.arange(1, 301))], np.float32)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<float>")
    got = {}
    for r in nearest_vectors(table, F.col("vec_id") % 10 == 0, 5).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    for q in range(0, 300, 10):
        assert got[q] == [i for i in np.lexsort((np.arange(300), -(x @ x[q]))) if i != q][:5]


def test_urls_get_the_longest_rule(spark):
    urls = [
        None, "", "no scheme.org/", "http://Example.ORG/en/12?x=1", "https://a.example.org/es/#t", "x://org",
        "https://example.com/de/1", "https://example.com/fr/1", "https://notorg/", "http://b.net/1/", "http://www.b.net:80/1",
        "http://b.net/2", "http://a://b/c", "http://b.net/1/",
    ]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    listed = spark.createDataFrame([("b.net/1",), (None,)], "url string")
    rows = judge_urls(pages, RULES, listed).collect()
    assert len(rows) == len(urls)
    for r in rows:
        rest = (urls[r.page_id] or "").partition("://")[2]
        host = re.match("[^/?#]*", rest)[0]
        path = re.match("[^?#]*", rest[len(host) :])[0]
        host = host.lower()
        fits = [(len(h + p), h + p, v) for h, p, v in RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
        assert (r.host, r.path, r.rule) == (host, path, max(fits)[1] if fits else None)
        assert r.verdict == (max(fits)[2] if fits else "block" if r.page_id in (9, 10, 13) else "allow")
    assert judge_urls(pages.limit(0), RULES, listed).count() == 0


def test_noisy_titles_are_read_as_html(spark):
    # Made-up titles; the first five have three noisy words each, the others fewer.
    titles = [
        "a$$$ b*** c!!!", "a&amp;&amp;&amp; b&amp;&amp;&amp; c&amp;&amp;&amp;", "a&amp;&amp;&amp; b### c&amp;&amp;&am",
        "a&#38;&#x26;&AMP; b&excl;!&#033;&#32;c%&percnt;&#37", "&&& &&& &&&amp",
        "a&amp;&amp; b&amp;&amp; c&amp;&amp;", "a&amp;&amp;&amp;b c$$$ d$$$", "&amp;#38;&amp;#38;&amp;#38; $$$ $$$", "a&lt;&lt;&lt; b$$$ c$$$", None,
    ]
    rows = [(f"http://b.net/{i}", t and f"<head><title>{t}</title></head>") for i, t in enumerate(titles)]
    found = noisy_urls(spark.createDataFrame(rows, "url string, html string")).collect()
    assert sorted(r.url for r in found) == [f"b.net/{i}" for i in range(5)]


def test_large_tables_of_urls_are_not_broadcast(spark, tmp_path):
    # One repeated key makes a tiny file, as compressed URLs do.
    spark.range(50_000).selectExpr("'a' key").write.parquet(f"{tmp_path}/probes")
    entries = spark.range(200_000).selectExpr("cast(id as string) key")
    plan = listed(spark.read.parquet(f"{tmp_path}/probes"), entries)._jdf.queryExecution().executedPlan().toString()
    assert re.findall(r"HashJoin \[block#\d+L\], \[block#\d+L\], Inner, (\w+)", plan) == ["BuildRight"]
