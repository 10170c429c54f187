"""Reporting queries: equal to reference SQL where exact, within bounds where estimated."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from compare import assert_same
from tripmart.functions.routes import first_country, stops_from_json
from tripmart.plans import analytics
from tripmart.plans.analytics_sql import analytics_sql
from tripmart.plans.curated import curated_trips

EXACT = sorted(analytics_sql())


@pytest.mark.parametrize("name", EXACT)
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, name):
    assert_same(getattr(analytics, name)(spark, odd_dir), odd_dir, analytics_sql()[name],
                ordered=name == "daily_drop_offs")


def _completed_by_country(spark, data_dir):
    t = curated_trips(spark, data_dir).where(F.col("reason") == "drop_off")
    return t.withColumn("country", first_country(stops_from_json("stops")))


def test_stratified_sample_counts_and_membership(spark, odd_dir):
    sample = analytics.stratified_trip_sample(spark, odd_dir, per_country=25, seed=7)
    rows = sample.collect()
    ids = [r.id for r in rows]
    assert len(ids) == len(set(ids))
    done = {r.id: r.country for r in _completed_by_country(spark, odd_dir).collect()}
    sizes = {}
    for c in done.values():
        sizes[c] = sizes.get(c, 0) + 1
    got = {}
    for r in rows:
        assert r.id in done and done[r.id] == r.country
        got[r.country] = got.get(r.country, 0) + 1
    assert got == {c: min(25, n) for c, n in sizes.items()}


def test_approx_distinct_users_within_five_percent(spark, odd_dir):
    est = {r.day: r.users for r in analytics.approx_distinct_users_daily(spark, odd_dir).collect()}
    t = curated_trips(spark, odd_dir).where((F.col("reason") == "drop_off") & F.col("user").isNotNull())
    exact = {r.day: r.n for r in t.groupBy(F.to_date("updated_at").alias("day"))
             .agg(F.countDistinct("user").alias("n")).collect()}
    assert set(est) == set(exact)
    for d, n in exact.items():
        assert abs(est[d] - n) <= 0.05 * n


def test_approx_quantiles_rank_error(spark, odd_dir):
    got = {r.country: r for r in analytics.approx_price_quantiles(spark, odd_dir).collect()}
    prices = {}
    for r in _completed_by_country(spark, odd_dir).where(F.col("price").isNotNull()).collect():
        prices.setdefault(r.country, []).append(r.price)
    assert set(got) == set(prices)
    for c, ps in prices.items():
        ps.sort()
        n = len(ps)
        assert got[c].trips == n
        for q, v in ((0.5, got[c].p50), (0.9, got[c].p90), (0.99, got[c].p99)):
            target = math.ceil(q * n)
            positions = [i + 1 for i, p in enumerate(ps) if p == v]
            assert positions and min(abs(p - target) for p in positions) <= max(1, 0.01 * n)


def test_heavy_hitters_bounds(spark, odd_dir):
    t = curated_trips(spark, odd_dir).where((F.col("reason") == "drop_off") & F.col("user").isNotNull())
    exact = {r.user: r.n for r in t.groupBy("user").agg(F.count("*").alias("n")).collect()}
    total = sum(exact.values())
    got = {r.user: r.trips for r in analytics.approx_heavy_hitter_users(spark, odd_dir).collect()}
    for u, n in exact.items():
        if n > 0.01 * total:
            assert u in got
        if n <= 0.009 * total:
            assert u not in got
    for u, est in got.items():
        assert exact[u] - 0.001 * total <= est <= exact[u]
