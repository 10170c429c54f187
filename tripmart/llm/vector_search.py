"""Approximate nearest neighbours with balanced posting lists.

Centroids are fitted on a bounded sample by splitting it again and again in halves of equal
size, so no list gets much more than its share. Vectors near the border of several lists
are stored in each of them. Lists are found by walking a neighbour graph of the centroids that
every task holds in memory. A query reads the lists whose centroids are not much farther away
than its nearest one: its walk widens until it has passed that distance. How much farther is
measured on vectors that the centroids weren't fitted on.

Neighbouring lists form a shard, where a query scores all lists that it reads there and passes
on the nearest of them only. Shards and the queries that read them are cut into blocks of
bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmart.llm.tables import Scratch, table

NEAREST = 20
#: Bound of the sample that centroids are fitted on.
SAMPLE_VECTORS = 20_000
LIST_VECTORS = 400
MOST_LISTS = 2048
GRAPH_LINKS = 12
#: A vector is copied to lists at most this much farther away than its nearest, up to COPIES.
COPY_RATIO = 1.05
COPIES = 3
#: Share of the nearest vectors that the lists read by a query should hold.
WANTED = 0.97
#: Bound of the further sample that shows how far queries must look for that.
TRIAL_VECTORS = 10_000
TRIAL_QUERIES = 500
#: Centroids that a walk keeps at first.
FIRST_BEAM = 12
#: Vectors that walk the graph, or are compared with a list, at once.
WALKERS = 512
#: Vectors of a list that queries are compared with at once.
BLOCK_ROWS = 4096
#: Fewest shards, and the stored vectors or queries that one task holds of a shard.
SHARDS = 8
SHARD_ROWS = 32_768


@dataclass(frozen=True)
class Lists:
    centroids: np.ndarray
    links: np.ndarray

    def walk(self, vectors: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Nearest centroids of each vector and their distances, nearest first.

        Best-first search along the graph from a few entry points, for all vectors at once.
        """
        n = len(self.centroids)
        beam = min(beam, n)
        entry = np.linspace(0, n - 1, min(n, max(beam, 16))).astype(np.int64)
        seen = np.zeros((len(vectors), n), bool)
        seen[:, entry] = True
        distance = np.full((len(vectors), n), np.inf, np.float32)
        distance[:, entry] = _distances(vectors, self.centroids[entry])
        rows, opened = np.arange(len(vectors))[:, None], np.zeros_like(seen)
        while True:
            best = np.argpartition(distance, beam - 1, axis=1)[:, :beam]
            fresh = ~opened[rows, best]
            if not fresh.any():
                order = np.argsort(distance[rows, best], axis=1)
                best = best[rows, order]
                return best, distance[rows, best]
            opened[rows, best] = True
            row, at = np.nonzero(fresh)
            row, node = np.repeat(row, self.links.shape[1]), self.links[best[row, at]].ravel()
            unseen = ~seen[row, node]
            row, node = np.divmod(np.unique(row[unseen] * n + node[unseen]), n)
            seen[row, node] = True
            distance[row, node] = np.linalg.norm(vectors[row] - self.centroids[node], axis=1)

    def within(self, vectors: np.ndarray, ratio: float, most: int | None = None) -> list[np.ndarray]:
        """Centroids of each vector at most ``ratio`` times as far away as its nearest one.

        Nearest first, and only the first ``most`` if given.
        """
        found = [None] * len(vectors)
        for at in range(0, len(vectors), WALKERS):
            rows, beam = np.arange(at, min(at + WALKERS, len(vectors))), FIRST_BEAM
            while len(rows):
                near, distance = self.walk(vectors[rows], beam)
                chosen = distance <= distance[:, :1] * ratio + 1e-6
                done = ~chosen[:, -1] | (beam >= (most or len(self.centroids)))
                for i in np.flatnonzero(done):
                    found[rows[i]] = near[i, chosen[i]][:most]
                rows, beam = rows[~done], 2 * beam
        return found


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    square = (a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * a @ b.T
    return np.sqrt(np.maximum(square, 0))


def fit_lists(sample: np.ndarray, lists: int) -> Lists:
    """Centroids of about ``lists`` equal parts of the sample, and their neighbour graph.

    Parts split from the same one have consecutive numbers.
    """
    rng, parts = np.random.default_rng(5), [np.arange(len(sample))]
    while len(parts) < lists and max(map(len, parts)) > 1:
        halves = []
        for part in parts:
            x = sample[part]
            pair = x[rng.choice(len(x), 2, replace=False)] if len(x) > 1 else x[[0, 0]]
            for _ in range(8):
                side = np.argsort((x - pair.mean(0)) @ (pair[1] - pair[0]), kind="stable")
                low, high = np.array_split(side, 2)
                pair = np.stack([x[low].mean(0), x[high].mean(0)]) if len(high) else pair
            halves += [part[low], part[high]] if len(high) else [part]
        parts = halves
    centroids = np.stack([sample[p].mean(0) for p in parts]).astype(np.float32)
    near = np.argsort(_distances(centroids, centroids), axis=1, kind="stable")
    # The next number closes a ring, so every centroid can be reached from every other.
    ring = (np.arange(len(parts)) + 1) % len(parts)
    return Lists(centroids, np.column_stack([near[:, 1 : GRAPH_LINKS + 1], ring]))


def fit_ratio(lists: Lists, trial: np.ndarray, largest: float, near: int) -> float:
    """How much farther away than its nearest list a query must look to find ``WANTED`` of its
    ``near`` nearest vectors, measured on the vectors of ``trial``."""
    near = min(near, len(trial) - 1)
    if near < 1 or len(lists.centroids) == 1:
        return 1.0
    asked = trial[:TRIAL_QUERIES]
    away_from = -(asked.astype(np.float64) @ trial.T)
    np.fill_diagonal(away_from, np.inf)
    wanted = np.stack([np.argpartition(row, near - 1)[:near] for row in away_from])
    away = _distances(_lift(asked, largest, False), lists.centroids)
    away /= np.maximum(away.min(1), 1e-6)[:, None]
    stored = lists.within(_lift(trial, largest, True), COPY_RATIO, COPIES)
    needed = [away[q, stored[v]].min() for q, row in enumerate(wanted) for v in row]
    return float(np.quantile(needed, WANTED))


def sound_vectors(embeddings: DataFrame) -> DataFrame:
    """Rows ``(vec_id, embedding)`` that can be compared.

    Leaves out vectors that are null, zero, hold a null or non-finite component, or differ in
    length from most of the table.
    """
    sound = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    some = F.exists("embedding", lambda x: x != 0)
    rows = embeddings.where(F.col("vec_id").isNotNull() & sound & some).select("vec_id", "embedding")
    usual = rows.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("embedding") == (usual.n if usual else 0))


def _matrix(column: pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _route(lists: Lists, largest: float, ratio: float, copies: int | None = None):
    """Add the lists that store a vector (``copies`` given) or that a query reads."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, WALKERS):
                part = batch.slice(at, WALKERS)
                x = _lift(_matrix(part.column("embedding")), largest, copies is not None)
                near = lists.within(x, ratio, copies)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(near, pa.list_(pa.int64()))],
                    [*part.schema.names, "lists"],
                )

    return run


def _lift(vectors: np.ndarray, largest: float, stored: bool) -> np.ndarray:
    """One more component, with which the nearest vector is that of the largest product."""
    x = vectors.astype(np.float64) / largest
    square = (x * x).sum(1)
    if stored:
        more = np.sqrt(np.maximum(1 - square, 0))
    else:
        x, more = x / np.sqrt(square)[:, None], np.zeros(len(x))
    return np.column_stack([x, more]).astype(np.float32)


def _nearest(q: np.ndarray, x: np.ndarray, first_ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows of ``q``, their ``k`` nearest rows of ``x`` and the products of both."""
    take = min(k, len(x))
    # Products of a matrix are rounded differently by place, so equal ones may differ by this much.
    slack = 4 * x.shape[1] * np.finfo(np.float64).eps * np.linalg.norm(x, axis=1).max() * np.linalg.norm(q, axis=1)
    score = q @ x.T
    last = np.partition(score, len(x) - take, axis=1)[:, len(x) - take]
    row, col = np.nonzero(score >= (last - slack)[:, None])
    # Summed along one axis in a fixed order, a pair scores the same in every block.
    exact = np.concatenate([
        np.einsum("ij,ij->i", q[row[i : i + BLOCK_ROWS]], x[col[i : i + BLOCK_ROWS]])
        for i in range(0, len(row), BLOCK_ROWS)
    ])
    best = _first(row, exact, first_ids[col], take)
    return row[best], col[best], exact[best]


def _first(row: np.ndarray, score: np.ndarray, first_ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` largest scores of each row, ties to the smaller id."""
    order = np.lexsort((first_ids, -score, row))
    ordered = row[order]
    return order[np.arange(len(row)) - np.searchsorted(ordered, ordered) < k]


def _by_list(column: pa.ChunkedArray) -> dict[int, np.ndarray]:
    """The rows that name each list."""
    column = column.combine_chunks()
    row, number = column.value_parent_indices().to_numpy(), column.flatten().to_numpy()
    order = np.argsort(number, kind="stable")
    numbers, starts = np.unique(number[order], return_index=True)
    return dict(zip(numbers.tolist(), np.split(row[order], starts[1:])))


def _score(k: int):
    """The ``k`` nearest vectors of each query in the lists of a shard that it reads."""

    def run(stored: pa.Table, queries: pa.Table) -> pa.Table:
        found = []
        if stored.num_rows and queries.num_rows:
            x, first_ids = _matrix(stored.column("embedding")), stored.column("first_id").to_numpy()
            members = _by_list(stored.column("lists"))
            for at in range(0, queries.num_rows, WALKERS):
                some = queries.slice(at, WALKERS)
                q, hits = _matrix(some.column("embedding")).astype(np.float64), []
                for number, readers in _by_list(some.column("lists")).items():
                    listed = members.get(number, ())
                    for i in range(0, len(listed), BLOCK_ROWS):
                        part = listed[i : i + BLOCK_ROWS]
                        row, col, score = _nearest(q[readers], x[part].astype(np.float64), first_ids[part], k)
                        hits.append((readers[row], part[col], score))
                if hits:
                    row, col, score = (np.concatenate(h) for h in zip(*hits, strict=True))
                    # A vector may be in several of the lists.
                    once = np.unique(row * len(x) + col, return_index=True)[1]
                    best = once[_first(row[once], score[once], first_ids[col[once]], k)]
                    found.append((some.column("vector").to_numpy()[row[best]], col[best], score[best]))
        if not found:
            return pa.table({"query": pa.array([], "int64"), "vector": pa.array([], "int64"),
                             "first_id": pa.array([], "int64"), "score": pa.array([], "float64")})
        query, col, score = (np.concatenate(f) for f in zip(*found, strict=True))
        return pa.table({"query": query, "vector": stored.column("vector").to_numpy()[col], "first_id": first_ids[col], "score": score})

    return run


def nearest_vectors(embeddings: DataFrame, is_query: Column, k: int = NEAREST) -> DataFrame:
    """The ``k`` rows of ``embeddings(vec_id, embedding)`` with the largest inner product with
    each row that ``is_query`` selects: ``(query_id, rank, vec_id, score)``.

    A row is not its own answer. Ties go to the smaller vec_id; if fewer rows were found, all are
    returned. Vectors left out by ``sound_vectors`` take no part, and other columns are
    ignored. Equal vectors are stored once, with the ``k + 1`` smallest ids, as no others of
    them can be among the nearest.
    """
    scratch = Scratch(embeddings.sparkSession, "vector-search")
    rows = scratch.save(
        sound_vectors(embeddings).withColumn("asks", is_query).withColumn("vector", F.xxhash64("embedding")), "rows"
    )
    place = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    members = rows.select("vector", "vec_id").withColumn("place", place).where(F.col("place") <= k + 1).drop("place")
    distinct = scratch.save(
        rows.groupBy("vector").agg(
            F.min("vec_id").alias("first_id"), F.first("embedding").alias("embedding"), F.max("asks").alias("asks")
        ),
        "distinct",
    )
    norm = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda a, x: a + x * x))
    n, largest = distinct.agg(F.count("*"), F.max(norm)).first()
    if not n:
        return rows.selectExpr("vec_id query_id", "0 rank", "vec_id", "0D score").limit(0)
    sample = _matrix(distinct.orderBy("vector").limit(SAMPLE_VECTORS + TRIAL_VECTORS).select("embedding").toArrow().column(0))
    sample, trial = np.split(sample, [-(-2 * len(sample) // 3)])
    lists = fit_lists(_lift(sample, largest, True), min(MOST_LISTS, max(1, n // LIST_VECTORS)))
    ratio = fit_ratio(lists, trial, largest, max(1, round(k * len(trial) / n)))

    routed = "vector long, first_id long, embedding array<float>, lists array<long>"
    distinct_rows = distinct.select("vector", F.col("first_id").cast("long"), F.col("embedding").cast("array<float>").alias("embedding"))
    shards = min(len(lists.centroids), max(SHARDS, -(-n * COPIES // SHARD_ROWS)))

    def shard_of(number: Column) -> Column:
        return F.floor(number * shards / len(lists.centroids)).cast("int")

    def dealt(frame: DataFrame) -> DataFrame:
        """One row for each shard, with the lists there."""
        each = frame.withColumn("shard", F.explode(F.array_distinct(F.transform("lists", shard_of))))
        return each.withColumn("lists", F.filter("lists", lambda number: shard_of(number) == F.col("shard")))

    stored = scratch.save(dealt(distinct_rows.mapInArrow(_route(lists, largest, COPY_RATIO, COPIES), routed)), "stored")
    asked = scratch.save(
        dealt(
            distinct_rows.join(distinct.where("asks").select("vector"), "vector", "left_semi")
            .mapInArrow(_route(lists, largest, ratio), routed)
        ),
        "asked",
    )

    def blocks(frame: DataFrame, name: str) -> DataFrame:
        return frame.groupBy("shard").agg(F.ceil(F.count("*") / SHARD_ROWS).cast("int").alias(name))

    grid = blocks(stored, "stored_blocks").join(blocks(asked, "asked_blocks"), "shard")

    def placed(frame: DataFrame, own: str, other: str) -> DataFrame:
        mine = F.pmod(F.xxhash64("vector", F.lit(own)), F.col(own)).cast("int").alias(own)
        every = F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(other)
        return frame.join(grid, "shard").select("vector", "first_id", "embedding", "lists", "shard", mine, every)

    keys = ["shard", "stored_blocks", "asked_blocks"]
    pairs = (
        placed(stored, "stored_blocks", "asked_blocks").groupBy(*keys)
        .cogroup(placed(asked, "asked_blocks", "stored_blocks").groupBy(*keys))
        .applyInArrow(_score(k + 1), "query long, vector long, first_id long, score double")
    )
    # Of vectors with equal scores, those with the smallest ids can be among the nearest.
    best = Window.partitionBy("query").orderBy(F.desc("score"), "first_id")
    top = pairs.distinct().withColumn("place", F.row_number().over(best)).where(F.col("place") <= k + 1)
    answers = top.join(members, "vector").select("query", "vec_id", "score")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return (
        rows.where("asks").select(F.col("vec_id").alias("query_id"), F.col("vector").alias("query"))
        .join(answers, "query")
        .where("query_id != vec_id")
        .withColumn("rank", rank)
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every twentieth embedding, the twenty others with the largest inner product."""
    return nearest_vectors(table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)
