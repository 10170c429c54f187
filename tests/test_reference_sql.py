"""Every query that has reference SQL returns the same rows as DuckDB does."""

from __future__ import annotations

import pytest

from compare import assert_same
from tripmart.plans import curated, stats
from tripmart.plans.reference_sql import reference_sql

QUERIES = {
    "user_stats": stats.user_stats,
    "user_stats_joined": stats.user_stats_joined,
    "activity_anchor": stats.activity_anchor,
    "completed_trips": stats.completed_trips,
    "recent_trips": stats.recent_trips,
    "drop_offs_7d": stats.drop_offs_7d,
    "drop_offs_15d": stats.drop_offs_15d,
    "drop_offs_30d": stats.drop_offs_30d,
    "last_drop_off": stats.last_drop_off,
    "user_driver_trips": stats.user_driver_trips,
    "frequent_driver": stats.frequent_driver,
    "avg_trip_price": stats.avg_trip_price,
    "typed_trips": curated.typed_trips,
    "keyed_rows": curated.keyed_rows,
    "newest_versions": curated.newest_versions,
    "normalize_trips": curated.normalize_trips,
    "normalize_cars": curated.normalize_cars,
    "normalize_drivers": curated.normalize_drivers,
    "normalize_users": curated.normalize_users,
    "latest_trips": curated.latest_trips,
    "latest_cars": curated.latest_cars,
    "latest_drivers": curated.latest_drivers,
    "latest_users": curated.latest_users,
    "contract_violations": curated.contract_violations,
}

ORDERED = {"user_stats", "last_drop_off"}


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, name):
    sql = reference_sql()[name]
    assert_same(QUERIES[name](spark, odd_dir), odd_dir, sql, ordered=name in ORDERED)


@pytest.mark.parametrize("name", ["user_stats", "typed_trips", "latest_cars"])
def test_matches_reference_sql_small(spark, small_dir, name):
    sql = reference_sql()[name]
    assert_same(QUERIES[name](spark, small_dir), small_dir, sql, ordered=name in ORDERED)


def test_every_sql_has_a_query():
    assert set(reference_sql()) <= set(QUERIES)
