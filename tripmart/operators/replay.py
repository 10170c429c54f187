"""Load-by-load replay of keyed upserts, stated set-based.

Under replace upserts, the row an id holds after load ``L`` is its passing winner of
the latest load ``b <= L``: each winner is *current* over the loads from ``b`` up to
(not including) ``next_b``, the next load that delivers a passing winner for the id.
Questions about every intermediate state, such as the newest time held after each
load, become range queries over those intervals.

``range_max`` answers "greatest value current at each of these points" with a
segment tree over load positions: each interval is cut into at most ``2 * LEVELS``
aligned segments, the maxima are aggregated per segment (a few thousand rows at most),
and each point reads the ``LEVELS`` segments that contain it. Work is linear in the
rows; no row is ever paired with every load.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEVELS = 24  # positions up to 2**24 loads


def _segments(lo: Column, hi: Column) -> Column:
    """Aligned segments ``struct(level, index)`` covering positions ``[lo, hi)``."""
    init = F.struct(lo.cast("long").alias("lo"), F.array().cast("array<struct<level:int,idx:long>>").alias("segs"))

    def step(acc: Column, _x: Column) -> Column:
        cur = acc.getField("lo")
        width = hi.cast("long") - cur
        low_bit = F.when(cur == 0, F.lit(1 << (LEVELS - 1))).otherwise(cur.bitwiseAND(-cur))
        fit = F.floor(F.log2(width.cast("double"))).cast("int")
        level = F.least(F.floor(F.log2(low_bit.cast("double"))).cast("int"), fit)
        size = F.pow(F.lit(2.0), level).cast("long")
        seg = F.struct(level.alias("level"), F.floor(cur / size).cast("long").alias("idx"))
        return F.when(
            width > 0,
            F.struct((cur + size).alias("lo"), F.array_append(acc.getField("segs"), seg).alias("segs")),
        ).otherwise(acc)

    return F.aggregate(F.sequence(F.lit(1), F.lit(2 * LEVELS)), init, step).getField("segs")


def range_max(intervals: DataFrame, points: DataFrame) -> DataFrame:
    """Greatest ``value`` of the intervals containing each point.

    ``intervals(lo, hi, value)`` cover positions ``lo <= p < hi``; ``points(p)`` are
    positions. Returns ``points(p, best)`` (``best`` NULL where nothing is current).
    """
    segmax = (
        intervals.where(F.col("lo") < F.col("hi"))
        .select(F.explode(_segments(F.col("lo"), F.col("hi"))).alias("s"), "value")
        .groupBy(F.col("s.level").alias("level"), F.col("s.idx").alias("idx"))
        .agg(F.max("value").alias("best"))
    )
    probes = points.select(
        "p", F.explode(F.sequence(F.lit(0), F.lit(LEVELS - 1))).alias("level")
    ).withColumn("idx", F.floor(F.col("p") / F.pow(F.lit(2.0), F.col("level"))).cast("long"))
    return (
        probes.join(segmax, ["level", "idx"], "left")
        .groupBy("p")
        .agg(F.max("best").alias("best"))
    )
