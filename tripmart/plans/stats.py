"""Per-user statistics queries over curated trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.operators import metrics
from tripmart.plans.curated import curated_trips, curated_trips_once


def user_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: completed trips in the last 30/15/7 days, last drop-off, favourite
    driver and mean fare; most active users first.
    """
    return metrics.order_by_activity(metrics.user_stats(curated_trips_once(spark, data_dir)))


def user_stats_joined(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same statistics assembled from the single metrics by left joins on user."""
    return metrics.user_stats_joined(curated_trips_once(spark, data_dir))


def activity_anchor(spark: SparkSession, data_dir: str) -> DataFrame:
    """The instant every trailing period ends at: newest update of any curated trip."""
    return curated_trips(spark, data_dir).agg(F.max("updated_at").alias("anchor"))


def completed_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated trips whose newest version ended in a drop-off."""
    return metrics.completed(curated_trips(spark, data_dir)).select(
        "id", "user", "driver", "price", "updated_at"
    )


def recent_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated trips of any reason updated in the 30 days before the anchor."""
    return metrics.recent_trips(curated_trips_once(spark, data_dir), 30).select(
        "id", "user", "reason", "updated_at"
    )


def drop_offs_7d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed trips per user in the 7 days before the anchor."""
    return metrics.drop_offs_within(curated_trips_once(spark, data_dir), 7)


def drop_offs_15d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed trips per user in the 15 days before the anchor."""
    return metrics.drop_offs_within(curated_trips_once(spark, data_dir), 15)


def drop_offs_30d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed trips per user in the 30 days before the anchor."""
    return metrics.drop_offs_within(curated_trips_once(spark, data_dir), 30)


def last_drop_off(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's latest completed trip, newest first."""
    return metrics.last_drop_off(curated_trips(spark, data_dir)).orderBy(
        F.col("last_dop_off").desc(), F.col("user").asc()
    )


def user_driver_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed trips per (user, driver) pair, all time."""
    return metrics.user_driver_trips(curated_trips(spark, data_dir))


def frequent_driver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's most frequent driver and the number of trips they shared."""
    return metrics.frequent_driver(metrics.user_driver_trips(curated_trips(spark, data_dir)))


def avg_trip_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's exact mean fare over completed trips, as money."""
    return metrics.avg_trip_price(curated_trips(spark, data_dir))
