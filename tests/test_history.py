"""History, as-of and route queries against reference SQL and brute force."""

from __future__ import annotations

import json
import math
import re

import pytest
from pyspark.sql import functions as F

from compare import assert_same
from tripmart.functions.routes import EXACT_STOPS_TYPE, grid_cell
from tripmart.plans import routes
from tripmart.plans.curated import curated_trips
from tripmart.plans.history_sql import TRIP_ROUTE_METRICS_COUNTS_SQL


def test_route_counts_match_reference_sql(spark, odd_dir):
    df = routes.trip_route_metrics(spark, odd_dir).select("id", "n_stops", "countries")
    assert_same(df, odd_dir, TRIP_ROUTE_METRICS_COUNTS_SQL)


def test_cells_are_exact(spark):
    written = ["0.28999999999999992", "0.29", "-0.29", "-1.0E-7", "0.3", "-0.28999999999999992"]
    rows = spark.createDataFrame([(f'[{{"loc": [{w}, 1]}}]',) for w in written], "stops string")
    loc = F.from_json("stops", EXACT_STOPS_TYPE)[0]["loc"]
    got = rows.select(grid_cell(loc[0], 2).alias("hundredth"), grid_cell(loc[0], 1).alias("tenth")).collect()
    assert [tuple(r) for r in got] == [(28, 2), (29, 2), (-29, -3), (-1, -1), (30, 3), (-29, -3)]


def _haversine(a, b):
    r = 6371.0088
    p1, p2 = math.radians(a[0]), math.radians(b[0])
    dp, dl = p2 - p1, math.radians(b[1]) - math.radians(a[1])
    h = math.sin(dp / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
    return 2 * r * math.asin(math.sqrt(min(h, 1.0)))


def _valid(loc):
    return (loc is not None and len(loc) == 2 and None not in loc
            and -90 <= loc[0] <= 90 and -180 <= loc[1] <= 180 and not (loc[0] == 0 and loc[1] == 0))


def test_route_length_matches_brute_force(spark, odd_dir):
    got = {r.id: r.distance_km for r in routes.trip_route_metrics(spark, odd_dir).collect()}
    for r in curated_trips(spark, odd_dir).where("stops is not null").select("id", "stops").collect():
        pts = [s["loc"] for s in json.loads(r.stops) if s is not None and _valid(s.get("loc"))]
        want = sum(_haversine(a, b) for a, b in zip(pts, pts[1:])) if len(pts) >= 2 else 0.0
        assert math.isclose(got[r.id], want, rel_tol=1e-9, abs_tol=1e-9)
