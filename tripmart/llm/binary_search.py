"""Exact nearest binary codes by incremental multi-index hashing.

Codes are cut into segments, and an index holds the codes by segment value. A query looks up
its own segment values first, then those that differ in one bit, two bits and so on. After
all values within r bits have been looked up in each of m segments, every code within
m * (r + 1) - 1 bits has been found, by the pigeonhole principle. A query stops as soon as its
k-th nearest found code is that close, so its answer is exact, ties included.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmart.llm.tables import Scratch, table

CODE_BITS = 64
NEAREST = 10
#: Codes that share a segment value. Longer segments would need far more values looked up.
SHARED_VALUE = 64


def sign_codes(embeddings: DataFrame) -> DataFrame:
    """64-bit codes ``(vec_id, code)``: the signs of a vector's first 64 components.

    Shorter vectors are filled up with zero bits. Vectors that are null or hold a null or
    non-finite component have no code.
    """
    sound = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    bits = F.transform(
        F.slice("embedding", 1, CODE_BITS),
        lambda x, i: F.when(x > 0, F.call_function("shiftleft", F.lit(1).cast("long"), i)).otherwise(F.lit(0).cast("long")),
    )
    code = F.aggregate(bits, F.lit(0).cast("long"), lambda a, b: a.bitwiseOR(b))
    return embeddings.where(sound).select("vec_id", code.alias("code"))


def _segment(code: Column, first: int, width: int) -> Column:
    return F.shiftrightunsigned(code, first).bitwiseAND(F.lit((1 << width) - 1))


def segment_count(codes: int) -> int:
    """Into how many segments to cut codes, so that about one of ``codes`` has a given segment value."""
    return min(8, max(2, round(CODE_BITS / math.log2(max(codes, 2)))))


def nearest_codes(codes: DataFrame, queries: DataFrame, k: int = NEAREST) -> DataFrame:
    """The ``k`` codes of ``codes(vec_id, code)`` with fewest differing bits, per query.

    ``queries`` has the same columns; a row is never its own answer. Rows ``(query_id, rank,
    vec_id, distance)``, nearest first, ties to the smaller vec_id; all rows if there are fewer
    than ``k``. Equal codes are searched once: of each code only the ``k + 1`` smallest ids can
    be among the nearest. Rows with a null id or code take no part; ids should be unique.
    """
    spark = codes.sparkSession
    scratch = Scratch(spark, "binary-search")
    first_ids = Window.partitionBy("code").orderBy("vec_id")
    members = scratch.save(
        codes.where("vec_id is not null and code is not null")
        .withColumn("place", F.row_number().over(first_ids))
        .where(F.col("place") <= k + 1)
        .groupBy("code")
        .agg(F.sort_array(F.collect_list("vec_id")).alias("ids")),
        "members",
    )
    asked = scratch.save(queries.where("vec_id is not null").select("code").where("code is not null").distinct(), "asked")
    segments = segment_count(members.count() // SHARED_VALUE)
    cuts = [round(i * CODE_BITS / segments) for i in range(segments + 1)]
    parts = [(i, a, b - a) for i, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False))]

    def by_segment(frame: DataFrame) -> DataFrame:
        values = F.array(*(F.struct(F.lit(i).alias("segment"), F.lit(w).alias("width"), _segment(F.col("code"), a, w).alias("value")) for i, a, w in parts))
        return frame.select("*", F.inline(values))

    facts = members.select("code", F.col("ids")[0].alias("first_id"), F.size("ids").alias("rows"))
    index = scratch.save(by_segment(facts).drop("width").withColumnRenamed("code", "found"), "index")
    apart = F.col("code").bitwiseXOR(F.col("found"))
    # The bits in which looked-up values differ, by the width of a segment, and the first bit above them.
    masks = spark.createDataFrame([(w, 0, 0) for w in sorted({w for *_, w in parts})], "width int, mask long, above int")
    # ``reach`` is the distance within which a query has found enough rows so far.
    tasks = 4 * spark.sparkContext.defaultParallelism
    left, hits, radius = asked.withColumn("reach", F.lit(CODE_BITS)), None, 0
    while True:
        # A few codes have very many values to look up, so they are spread over all tasks.
        probes = by_segment(left.repartition(tasks, "code")).join(F.broadcast(masks), "width").select(
            "code", "reach", "segment", F.col("value").bitwiseXOR(F.col("mask")).alias("value")
        )
        # A code is taken once: in the first of the segments that differ least.
        once = reduce(Column.__and__, (
            (F.col("segment") == i) | (F.bit_count(_segment(apart, a, w)) >= radius + F.when(F.col("segment") > i, 1).otherwise(0))
            for i, a, w in parts
        ))
        fresh = (
            probes.join(index, ["segment", "value"]).where((F.bit_count(apart) <= F.col("reach")) & once)
            .select("code", "found", F.bit_count(apart).alias("distance"), "first_id", "rows")
        )
        # Each code has a row, so no more than k + 1 codes can hold the nearest rows.
        near = Window.partitionBy("code").orderBy("distance", "first_id")
        hits = fresh if hits is None else hits.unionByName(fresh)
        hits = scratch.save(
            hits.withColumn("place", F.row_number().over(near)).where(F.col("place") <= k + 1).drop("place"), f"hits{radius}"
        )
        proven = segments * (radius + 1) - 1
        reach = (
            hits.withColumn("rows", F.sum("rows").over(near)).where(F.col("rows") > k)
            .groupBy("code").agg(F.min("distance").alias("reach"))
        )
        left = scratch.save(
            left.select("code").join(reach, "code", "left")
            .select("code", F.coalesce("reach", F.lit(CODE_BITS)).alias("reach")).where(F.col("reach") > proven),
            f"left{radius}",
        )
        scratch.drop(f"hits{radius - 1}", f"left{radius - 1}")
        radius += 1
        if radius > max(w for *_, w in parts) or left.isEmpty():
            break
        # Setting one higher bit makes each mask of ``radius`` bits exactly once.
        bit = F.explode(F.sequence("above", F.col("width") - 1)).alias("bit")
        masks = masks.where("above < width").select("width", "mask", bit).select(
            "width",
            F.col("mask").bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), F.col("bit"))).alias("mask"),
            (F.col("bit") + 1).alias("above"),
        )

    pairs = (
        queries.select(F.col("vec_id").alias("query_id"), "code")
        .join(hits.select("code", "found", "distance"), "code")
        .join(members.withColumnRenamed("code", "found"), "found")
        .select("query_id", "distance", F.explode("ids").alias("vec_id"))
        .where("query_id != vec_id")
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("distance", "vec_id"))
    return pairs.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "distance")


def embedding_codes_nearest(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every hundredth embedding, the ten others whose signs differ least."""
    codes = Scratch(spark, "codes").save(sign_codes(table(spark, data_dir, "embeddings")), "codes")
    return nearest_codes(codes, codes.where("vec_id % 100 = 0"))
