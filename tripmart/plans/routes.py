"""Route queries: facts read from the stored JSON route text of curated trips.

All parsing and geometry run as JVM expressions (``from_json`` and higher-order array
functions) inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.entities import STOP
from tripmart.functions.routes import (
    EXACT_STOPS_TYPE,
    grid_cell,
    lat_of,
    lon_of,
    route_countries,
    route_length_km,
    stop_count,
    stops_from_json,
    valid_loc,
)
from tripmart.functions.times import minutes_between
from tripmart.operators import metrics
from tripmart.plans.curated import curated_trips


def trip_route_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per curated trip with a route: stops, distinct countries and great-circle length."""
    trips = curated_trips(spark, data_dir).where(F.col("stops").isNotNull())
    route = stops_from_json("stops")
    return trips.select(
        "id",
        stop_count(route).cast("int").alias("n_stops"),
        F.size(route_countries(route)).cast("int").alias("countries"),
        route_length_km(route).alias("distance_km"),
    )


def cross_border_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated trips whose route visits two or more countries (case-insensitive)."""
    trips = curated_trips(spark, data_dir).where(F.col("stops").isNotNull())
    out = trips.select("id", "user", route_countries(stops_from_json("stops")).alias("countries"))
    return out.where(F.size("countries") >= 2)


def stop_hotspots(spark: SparkSession, data_dir: str, top: int = 100) -> DataFrame:
    """The ``top`` grid cells of about 1 km (1/100 degree) holding the most stops of
    completed trips. Cells are computed on exact decimals, so a coordinate written as
    ``0.29`` falls in cell 29, never 28.

    The ranking keeps only ``top`` cells per task before the final merge, so no task
    ever sees all cells.
    """
    done = metrics.completed(curated_trips(spark, data_dir)).where(F.col("stops").isNotNull())
    stops = done.select(F.explode(F.from_json("stops", EXACT_STOPS_TYPE)).alias("s"))
    loc = F.col("s.loc")
    valid = stops.where(F.col("s").isNotNull() & valid_loc(loc))
    cells = valid.select(
        grid_cell(lat_of(loc), 2).alias("cell_lat"),
        grid_cell(lon_of(loc), 2).alias("cell_lon"),
    ).groupBy("cell_lat", "cell_lon").agg(F.count(F.lit(1)).alias("stops"))
    best = cells.orderBy(F.col("stops").desc(), "cell_lat", "cell_lon").limit(top)
    w = Window.orderBy(F.col("stops").desc(), "cell_lat", "cell_lon")
    return best.select(
        F.row_number().over(w).cast("int").alias("rank"), "cell_lat", "cell_lon", "stops"
    )


def service_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well riders are served, by area of the pick-up (1/10 degree) and UTC hour of the request.

    Counts requests and completed trips, and gives the exact median and 90th percentile of the
    minutes until the ride began, which show where and when drivers are short. Requests without a
    valid first stop or request time are kept under NULL. Waits are whole seconds, so the
    counts per value that each task merges stay small even for the busiest area.
    """
    first = F.try_element_at(F.from_json("stops", EXACT_STOPS_TYPE), F.lit(1)).getField("loc")
    requests = curated_trips(spark, data_dir).select("reason", "created_at", "start_at", first.alias("loc"))
    valid, waited = valid_loc(F.col("loc")), F.col("start_at") >= F.col("created_at")
    served = requests.select(
        F.when(valid, grid_cell(lat_of(F.col("loc")), 1)).alias("cell_lat"),
        F.when(valid, grid_cell(lon_of(F.col("loc")), 1)).alias("cell_lon"),
        F.hour("created_at").alias("hour"),
        (F.col("reason") == "drop_off").alias("completed"),
        F.when(waited, minutes_between("created_at", "start_at")).alias("wait"),
    )
    return served.groupBy("cell_lat", "cell_lon", "hour").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if("completed").alias("completed"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY wait)").alias("wait_p50"),
        F.expr("percentile_disc(0.9) WITHIN GROUP (ORDER BY wait)").alias("wait_p90"),
    )


def stops_json_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pick-up and final stop of each curated trip, read from its JSON route text."""
    trips = curated_trips(spark, data_dir)
    route = F.from_json("stops", T.ArrayType(STOP))
    with_route = trips.select("id", route.alias("r")).where(
        F.col("r").isNotNull() & (F.size("r") > 0)
    )
    first = F.try_element_at(F.col("r"), F.lit(1))
    last = F.try_element_at(F.col("r"), F.lit(-1))
    return with_route.select(
        "id",
        first.getField("country").alias("first_country"),
        lat_of(first.getField("loc")).alias("first_lat"),
        lon_of(first.getField("loc")).alias("first_lon"),
        last.getField("country").alias("last_country"),
        lat_of(last.getField("loc")).alias("last_lat"),
        lon_of(last.getField("loc")).alias("last_lon"),
    )
