"""Driver activity over time: overlapping trips, concurrency peaks and shifts.

A completed trip's interval runs from ``start_at`` to ``updated_at`` and is used only
when both are set and the start is not after the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.operators import intervals, metrics
from tripmart.plans.curated import curated_trips


def _timed_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    done = metrics.completed(curated_trips(spark, data_dir))
    return done.where(
        F.col("start_at").isNotNull()
        & F.col("updated_at").isNotNull()
        & (F.col("start_at") <= F.col("updated_at"))
    )


def driver_overlapping_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of one driver's completed trips whose intervals overlap (touching ends do
    not), a data quality and fraud signal.
    """
    trips = _timed_trips(spark, data_dir).where(F.col("driver").isNotNull())
    return intervals.overlapping_pairs(trips, "driver", "id", "start_at", "updated_at")


def concurrent_trips_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: the most completed trips in progress at once and when that first
    happened; trips over midnight count on both days.
    """
    return intervals.concurrency_peaks(_timed_trips(spark, data_dir), "start_at", "updated_at")


def driver_shifts(spark: SparkSession, data_dir: str, break_minutes: float = 60.0) -> DataFrame:
    """Each driver's working shifts: runs of completed trips separated by breaks of more
    than ``break_minutes`` after the latest end so far.
    """
    trips = _timed_trips(spark, data_dir).where(F.col("driver").isNotNull())
    s = intervals.sessions(trips, "driver", "id", "start_at", "updated_at", break_minutes)
    return s.select(
        "driver",
        F.col("session_start").alias("shift_start"),
        F.col("session_end").alias("shift_end"),
        F.col("n").alias("trips"),
        "busy_minutes",
    )
