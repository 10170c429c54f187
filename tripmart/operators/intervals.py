"""Operators over time intervals ``[start, end)``: overlapping pairs, concurrency and
sessions separated by gaps.

Every operator splits the work by a time bucket (UTC day or hour) so that one busy key
is spread over many tasks, and combines buckets through small per-bucket summaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.functions.times import minutes_between

PAIR_SCHEMA = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("id_a", T.StringType()),
        T.StructField("id_b", T.StringType()),
    ]
)


def _sweep_pairs(table):
    """Overlapping pairs in one (key, day) group, by a sweep over start times.

    Rows flagged ``home`` start on this day; the others started earlier and are still
    open. Each pair is reported in the group of its later start only, so exactly once.
    """
    import pyarrow as pa

    rows = table.select(["key", "id", "s", "e", "home"]).to_pylist()
    key = rows[0]["key"] if rows else None
    active = [(r["id"], r["s"], r["e"]) for r in rows if not r["home"]]
    home = sorted((r for r in rows if r["home"]), key=lambda r: (r["s"], r["id"]))
    out_a, out_b = [], []
    for r in home:
        bid, bs, be = r["id"], r["s"], r["e"]
        active = [a for a in active if a[2] > bs]
        for aid, as_, ae in active:
            if as_ < be and bs < ae:
                lo, hi = (aid, bid) if aid < bid else (bid, aid)
                out_a.append(lo)
                out_b.append(hi)
        active.append((bid, bs, be))
    return pa.table(
        {
            "key": pa.array([key] * len(out_a), pa.string()),
            "id_a": pa.array(out_a, pa.string()),
            "id_b": pa.array(out_b, pa.string()),
        }
    )


def overlapping_pairs(rows: DataFrame, key: str, id_col: str, start: str, end: str) -> DataFrame:
    """Pairs of rows with the same ``key`` whose intervals overlap
    (``a.start < b.end`` and ``b.start < a.end``): ``key, id_a, id_b`` with
    ``id_a < id_b``. Rows need non-NULL ``start <= end``.

    Each interval is copied to every UTC day it touches, and each ``(key, day)`` group
    is swept in start order, so the work grows with the rows and the pairs found, never
    with all pairs of a key.
    """
    iv = rows.select(
        F.col(key).alias("key"),
        F.col(id_col).alias("id"),
        F.unix_micros(F.col(start).cast("timestamp")).alias("s"),
        F.unix_micros(F.col(end).cast("timestamp")).alias("e"),
        F.to_date(start).alias("d0"),
        F.to_date(end).alias("d1"),
    )
    spread = iv.select(
        "key", "id", "s", "e", "d0", F.explode(F.sequence("d0", "d1")).alias("day")
    ).withColumn("home", F.col("day") == F.col("d0"))
    busy = _days_with_overlaps(iv)
    return (
        spread.join(busy, ["key", "day"], "left_semi")
        .select("key", "day", "id", "s", "e", "home")
        .groupBy("key", "day")
        .applyInArrow(_sweep_pairs, PAIR_SCHEMA)
        .withColumnRenamed("key", key)
    )


def _days_with_overlaps(iv: DataFrame) -> DataFrame:
    """``(key, day)`` groups holding a row that overlaps an earlier row of its key.

    A row overlaps some earlier row exactly when its start is before the greatest end
    of the rows before it (by start, then id). That running maximum is computed per
    ``(key, day of start)`` and offset by the greatest end of earlier days, so only
    the groups that can hold a pair reach the sweep.
    """
    per_day = iv.groupBy("key", F.col("d0").alias("day")).agg(F.max("e").alias("de"))
    earlier = Window.partitionBy("key").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    per_day = per_day.withColumn("prior_end", F.max("de").over(earlier)).drop("de")
    before = Window.partitionBy("key", "day").orderBy("s", "id").rowsBetween(
        Window.unboundedPreceding, -1
    )
    rows = iv.withColumnRenamed("d0", "day").join(per_day, ["key", "day"], "inner")
    run_end = F.greatest(F.max("e").over(before), F.col("prior_end"))
    flagged = rows.withColumn("_run_end", run_end)
    return flagged.where(F.col("s") < F.col("_run_end")).select("key", "day").distinct()


def concurrency_peaks(rows: DataFrame, start: str, end: str) -> DataFrame:
    """Per UTC day with something in progress: ``peak``, the most intervals in progress
    at one instant (``start <= t < end``), and ``peak_at``, the earliest such instant.

    Counts are a running sum of +1/-1 events. The running sum is computed per hour of
    events, offset by the net change of all earlier hours (one row per hour), so no
    task holds more than an hour of events.
    """
    iv = rows.select(F.col(start).alias("s"), F.col(end).alias("e"))
    events = iv.select(F.col("s").alias("t"), F.lit(1).alias("d")).unionByName(
        iv.select(F.col("e").alias("t"), F.lit(-1).alias("d"))
    )
    span = iv.agg(F.min(F.to_date("s")).alias("lo"), F.max(F.to_date("e")).alias("hi"))
    day_starts = span.select(F.explode(F.sequence("lo", "hi")).alias("day")).select(
        F.col("day").cast("timestamp_ntz").alias("t"), F.lit(0).alias("d")
    )
    net = events.unionByName(day_starts).groupBy("t").agg(F.sum("d").alias("d"))
    net = net.withColumn("h", F.date_trunc("hour", "t"))
    hours = net.groupBy("h").agg(F.sum("d").alias("hd"))
    before = Window.orderBy("h").rowsBetween(Window.unboundedPreceding, -1)
    offsets = hours.select("h", F.coalesce(F.sum("hd").over(before), F.lit(0)).alias("off"))
    within = Window.partitionBy("h").orderBy("t").rowsBetween(Window.unboundedPreceding, 0)
    counts = (
        net.withColumn("run", F.sum("d").over(within))
        .join(offsets, "h", "inner")
        .select("t", (F.col("off") + F.col("run")).alias("c"))
    )
    per_day = counts.groupBy(F.to_date("t").alias("day")).agg(
        F.max("c").alias("peak"),
        F.min_by("t", F.struct(-F.col("c"), F.col("t"))).alias("peak_at"),
    )
    return per_day.where(F.col("peak") > 0).select(
        "day", F.col("peak").cast("long").alias("peak"), "peak_at"
    )


def sessions(
    rows: DataFrame, key: str, id_col: str, start: str, end: str, gap_minutes: float
) -> DataFrame:
    """Split each key's intervals (ordered by ``start``, then ``id_col``) into sessions:
    a row opens a new session when its start is more than ``gap_minutes`` after the
    greatest end of the rows before it. Returns one row per session: ``key``,
    ``session_start``, ``session_end``, ``n`` and ``busy_minutes``.

    Work runs per ``(key, day of start)``; the greatest end before each day and the
    number of sessions opened before it come from one summary row per key and day.
    """
    gap = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(gap_minutes * 60.0))
    r = rows.select(
        F.col(key).alias("k"), F.col(id_col).alias("id"), F.col(start).alias("s"),
        F.col(end).alias("e"), F.to_date(start).alias("b"),
    )
    per_bucket = r.groupBy("k", "b").agg(F.max("e").alias("be"))
    earlier = Window.partitionBy("k").orderBy("b").rowsBetween(Window.unboundedPreceding, -1)
    per_bucket = per_bucket.withColumn("prior_end", F.max("be").over(earlier))
    w_prev = Window.partitionBy("k", "b").orderBy("s", "id").rowsBetween(
        Window.unboundedPreceding, -1
    )
    flagged = (
        r.join(per_bucket.select("k", "b", "prior_end"), ["k", "b"], "inner")
        .withColumn("run_end", F.greatest(F.max("e").over(w_prev), F.col("prior_end")))
        .withColumn(
            "opens",
            (F.col("run_end").isNull() | (F.col("s") > F.col("run_end") + gap)).cast("int"),
        )
    )
    opened = flagged.groupBy("k", "b").agg(F.sum("opens").alias("bo"))
    opened = opened.withColumn("prior_sessions", F.coalesce(F.sum("bo").over(earlier), F.lit(0)))
    w_cum = Window.partitionBy("k", "b").orderBy("s", "id").rowsBetween(
        Window.unboundedPreceding, 0
    )
    numbered = flagged.join(opened.select("k", "b", "prior_sessions"), ["k", "b"], "inner").withColumn(
        "session", F.col("prior_sessions") + F.sum("opens").over(w_cum)
    )
    return numbered.groupBy("k", "session").agg(
        F.min("s").alias("session_start"),
        F.max("e").alias("session_end"),
        F.count(F.lit(1)).alias("n"),
        F.sum(minutes_between("s", "e")).alias("busy_minutes"),
    ).withColumnRenamed("k", key).drop("session")
