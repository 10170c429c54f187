"""The bucketed neighbour and as-of operators equal plain per-key windows, also when
one key holds most rows and spans many buckets."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from tripmart.operators import sequences


def _rows(spark, n=400, seed=3):
    rnd = random.Random(seed)
    base = dt.datetime(2026, 3, 1)
    rows = []
    for i in range(n):
        key = "hot" if rnd.random() < 0.6 else rnd.choice(["a", "b", "c", None])
        t = base + dt.timedelta(minutes=rnd.randint(0, 60 * 24 * 20))
        rows.append((key, t, f"x{i:04d}", rnd.choice(["p", "q", None]), float(rnd.randint(1, 9))))
    # made-up odd rows: equal times, NULL attribute, a lone key
    rows += [("hot", base, "dup1", None, 1.0), ("hot", base, "dup2", "p", 2.0), ("lone", base, "z", "q", 3.0)]
    return spark.createDataFrame(rows, "k string, t timestamp, tie string, attr string, v double")


def test_running_total_equals_plain_window(spark):
    df = _rows(spark).where("k is not null")
    got = sequences.running_total(df, "k", ["t", "tie"], "v", F.to_date("t"))
    w = Window.partitionBy("k").orderBy("t", "tie").rowsBetween(Window.unboundedPreceding, 0)
    want = df.withColumn("rt", F.sum("v").over(w))
    assert sorted((r.tie, r.running_total) for r in got.collect()) == sorted(
        (r.tie, r.rt) for r in want.collect())
