"""Ordered per-key computations that stay balanced when one key is very hot.

A window partitioned by a key alone puts all of a hot key's rows into one task. These
operators split each key into *buckets* (by default its UTC days): the heavy work runs
in windows partitioned by ``(key, bucket)``, and only one summary row per bucket is
combined per key. The number of buckets per key is bounded by the time span, not by
the data volume, so the per-key step stays small. Results are exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _order_cols(order: Sequence[str]) -> list[Column]:
    return [F.col(c).asc() for c in order]


def running_total(
    rows: DataFrame,
    key: str,
    order: Sequence[str],
    value: str,
    bucket: Column,
    out: str = "running_total",
) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the key's rows up to and including this
    one, in ``order``. ``bucket`` must be non-decreasing along ``order`` within a key
    (a day of the first order column, for example).
    """
    b = rows.withColumn("_bucket", bucket)
    within = Window.partitionBy(key, "_bucket").orderBy(*_order_cols(order)).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    local = b.withColumn("_local", F.sum(value).over(within))
    totals = b.groupBy(key, "_bucket").agg(F.sum(value).alias("_bucket_total"))
    before = Window.partitionBy(key).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = totals.select(
        key, "_bucket", F.sum("_bucket_total").over(before).alias("_offset")
    )
    return (
        local.join(offsets, [key, "_bucket"], "inner")
        .withColumn(out, F.col("_local") + F.coalesce(F.col("_offset"), F.lit(0)))
        .drop("_bucket", "_local", "_offset")
    )


def gap_summary(
    rows: DataFrame,
    key: str,
    time_col: str,
    tiebreak: Sequence[str],
    bucket: Column,
    gap: "callable",
) -> DataFrame:
    """Per key: ``n`` rows, ``first``/``last`` time and ``max_gap`` between consecutive
    rows ordered by ``time_col`` then ``tiebreak``. ``gap(a, b)`` measures the step
    from time ``a`` to the next time ``b``. ``bucket`` must be non-decreasing in time.
    """
    b = rows.withColumn("_bucket", bucket)
    within = Window.partitionBy(key, "_bucket").orderBy(
        F.col(time_col).asc(), *_order_cols(tiebreak)
    )
    steps = b.withColumn("_prev", F.lag(time_col).over(within)).withColumn(
        "_gap", gap(F.col("_prev"), F.col(time_col))
    )
    per_bucket = steps.groupBy(key, "_bucket").agg(
        F.count(F.lit(1)).alias("_n"),
        F.min(time_col).alias("_first"),
        F.max(time_col).alias("_last"),
        F.max("_gap").alias("_inner_gap"),
    )
    across = Window.partitionBy(key).orderBy("_bucket")
    joined = per_bucket.withColumn(
        "_cross_gap", gap(F.lag("_last").over(across), F.col("_first"))
    )
    return joined.groupBy(key).agg(
        F.sum("_n").alias("n"),
        F.min("_first").alias("first"),
        F.max("_last").alias("last"),
        F.greatest(F.max("_inner_gap"), F.max("_cross_gap")).alias("max_gap"),
    )
