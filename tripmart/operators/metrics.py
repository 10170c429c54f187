"""Per-user trip metrics over curated trips.

The metrics are defined over *completed* trips (reason exactly ``drop_off``) and
trailing periods ending at the *anchor*: the newest ``updated_at`` over all curated
trips, whatever their reason or user.

``user_stats`` computes every metric in two aggregation levels with no keyed join: a
partially aggregated ``groupBy(user, driver)`` (map-side combine shrinks a hot user to
one row per driver per task), then ``groupBy(user)`` over those pair rows. The anchor is
a scalar subquery, evaluated once and inlined as a literal.
``user_stats_joined`` builds the same table from the single metrics with left joins on
``user``, as a cross-check of the fused plan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.entities import COMPLETED
from tripmart.functions.money import exact_mean
from tripmart.functions.times import days_before

PERIODS = (30, 15, 7)

STATS_COLUMNS = [
    "user", "count_30_days", "count_15_days", "count_7_days", "last_dop_off",
    "frequent_driver", "trips_frequent_driver", "avg_price_trip",
]


def is_completed() -> Column:
    """Completed means reason is exactly ``drop_off``; case and spaces matter."""
    return F.col("reason") == F.lit(COMPLETED)


def completed(trips: DataFrame) -> DataFrame:
    """Curated trips that ended in a drop-off."""
    return trips.where(is_completed())


def completed_by_user(trips: DataFrame) -> DataFrame:
    """Completed trips with a user; per-user metrics leave NULL users out."""
    return trips.where(is_completed() & F.col("user").isNotNull())


def activity_anchor(trips: DataFrame) -> Column:
    """The anchor as a scalar subquery column: greatest ``updated_at`` of all trips."""
    return trips.select(F.max("updated_at")).scalar()


def within_days(anchor: Column, days: int) -> Column:
    """``updated_at`` strictly after ``anchor`` minus ``days`` days (time of day kept)."""
    return F.col("updated_at") > days_before(anchor, days)


def recent_trips(trips: DataFrame, days: int = 30, anchor: Column | None = None) -> DataFrame:
    """Trips of any reason updated within the trailing ``days`` before the anchor."""
    a = activity_anchor(trips) if anchor is None else anchor
    return trips.where(within_days(a, days))


def drop_offs_within(trips: DataFrame, days: int, anchor: Column | None = None) -> DataFrame:
    """``(user, count_<days>_days)`` for users with a completed trip in the period."""
    a = activity_anchor(trips) if anchor is None else anchor
    return (
        completed_by_user(trips)
        .where(within_days(a, days))
        .groupBy("user")
        .agg(F.count(F.lit(1)).alias(f"count_{days}_days"))
    )


def last_drop_off(trips: DataFrame) -> DataFrame:
    """``(user, last_dop_off)``: each user's latest completed trip, all time."""
    return completed_by_user(trips).groupBy("user").agg(
        F.max("updated_at").alias("last_dop_off")
    )


def user_driver_trips(trips: DataFrame) -> DataFrame:
    """``(count, driver, user)``: completed trips per pair; a NULL driver is a group."""
    return (
        completed_by_user(trips)
        .groupBy("user", "driver")
        .agg(F.count(F.lit(1)).alias("count"))
        .select("count", "driver", "user")
    )


def favourite_pick(count: Column, driver: Column) -> Column:
    """Order key for the favourite driver: most trips, then smallest id, NULL last."""
    return F.struct((-count).alias("neg_count"), driver.isNull().alias("is_null"), driver.alias("d"))


def frequent_driver(pairs: DataFrame) -> DataFrame:
    """``(trips_frequent_driver, user, frequent_driver)`` from pair counts.

    A NULL driver counts as one value and wins only when strictly most frequent.
    """
    return pairs.groupBy("user").agg(
        F.max("count").alias("trips_frequent_driver"),
        F.min_by("driver", favourite_pick(F.col("count"), F.col("driver"))).alias(
            "frequent_driver"
        ),
    ).select("trips_frequent_driver", "user", "frequent_driver")


def avg_trip_price(trips: DataFrame) -> DataFrame:
    """``(user, avg_price_trip)``: exact mean fare of completed trips, as money."""
    return completed_by_user(trips).groupBy("user").agg(
        exact_mean(F.sum("price"), F.count("price")).alias("avg_price_trip")
    )


def order_by_activity(stats: DataFrame) -> DataFrame:
    """Most active first: 30-, 15- and 7-day counts descending, then user ascending."""
    return stats.orderBy(
        F.col("count_30_days").desc(),
        F.col("count_15_days").desc(),
        F.col("count_7_days").desc(),
        F.col("user").asc(),
    )


def narrow_stats(stats: DataFrame) -> DataFrame:
    """Stored types of the stats table: counts ``int``, mean ``decimal(10,2)``."""
    return stats.select(
        "user",
        *[F.col(f"count_{d}_days").cast("int").alias(f"count_{d}_days") for d in PERIODS],
        F.col("last_dop_off"),
        F.col("frequent_driver"),
        F.col("trips_frequent_driver").cast("int").alias("trips_frequent_driver"),
        F.col("avg_price_trip").cast("decimal(10,2)").alias("avg_price_trip"),
    )


def user_stats(
    trips: DataFrame,
    periods: Sequence[int] = PERIODS,
    anchor: Column | None = None,
) -> DataFrame:
    """The per-user statistics table, unordered, in stored types."""
    a = activity_anchor(trips) if anchor is None else anchor
    done = completed_by_user(trips).withColumn("_anchor", a)
    pairs = done.groupBy("user", "driver").agg(
        F.count(F.lit(1)).alias("n"),
        *[F.count_if(within_days(F.col("_anchor"), d)).alias(f"c{d}") for d in periods],
        F.max("updated_at").alias("last"),
        F.sum("price").alias("price_sum"),
        F.count("price").alias("price_n"),
    )
    per_user = pairs.groupBy("user").agg(
        *[F.sum(f"c{d}").alias(f"count_{d}_days") for d in periods],
        F.max("last").alias("last_dop_off"),
        F.min_by("driver", favourite_pick(F.col("n"), F.col("driver"))).alias("frequent_driver"),
        F.max("n").alias("trips_frequent_driver"),
        exact_mean(F.sum("price_sum"), F.sum("price_n")).alias("avg_price_trip"),
    )
    return narrow_stats(per_user)


def user_stats_joined(trips: DataFrame) -> DataFrame:
    """The statistics assembled from single metrics by left joins on ``user``."""
    a = activity_anchor(trips)
    base = last_drop_off(trips)
    out = base
    for d in PERIODS:
        out = out.join(drop_offs_within(trips, d, a), "user", "left")
    out = out.join(frequent_driver(user_driver_trips(trips)), "user", "left")
    out = out.join(avg_trip_price(trips), "user", "left")
    out = out.select(
        "user",
        *[F.coalesce(F.col(f"count_{d}_days"), F.lit(0)).alias(f"count_{d}_days") for d in PERIODS],
        "last_dop_off", "frequent_driver", "trips_frequent_driver", "avg_price_trip",
    )
    return narrow_stats(out)
