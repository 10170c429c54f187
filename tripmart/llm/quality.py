"""Grade texts by ordinal regression on rated examples.

A cumulative-link model gives each text one score and compares it with ordered thresholds:
the chance of a grade above k is the logistic of the score minus threshold k. The weights
are shared by all grades. Features are hashed: which words occur, and how large a share of
the words ends in each pair of characters, which shows shouting and symbol noise.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm.tables import add_columns, table, text_slices
from tripmart.llm.word_arrays import mix, text_bytes, words

WORD_SLOTS = 1 << 18
END_SLOTS = 1 << 10
#: Bound of the rated sample that a model is fitted on.
SAMPLE_DOCUMENTS = 8000
STEPS = 300
#: Weight of the penalty that keeps words without a clear effect at zero.
SPARSITY = 4e-4
#: Texts are selected if the chance of the highest grade is at least this.
SELECT_CHANCE = 0.5


@dataclass(frozen=True)
class GradeModel:
    weights: np.ndarray
    thresholds: np.ndarray

    def above(self, score: np.ndarray) -> np.ndarray:
        """Chance of a grade above each threshold: one row per text."""
        return 1 / (1 + np.exp(np.clip(self.thresholds - score[:, None], -60, 60)))


def _features(column: pa.Array, weights: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, slot and value of all features; with ``weights``, only of those that count."""
    data, bounds = text_bytes(column)
    hashes, starts, ends, cuts = words(data, bounds)
    n = np.diff(cuts)
    text = np.repeat(np.arange(len(n)), n)
    slots = (hashes % np.uint64(WORD_SLOTS)).astype(np.int64)
    before = np.where(ends - starts > 1, data[np.maximum(ends - 2, 0)], 0).astype(np.uint64) if len(ends) else hashes
    tail = mix(before * np.uint64(256) + data[ends - 1]) if len(ends) else hashes
    tail = (tail % np.uint64(END_SLOTS)).astype(np.int64)
    shares = np.bincount(text * END_SLOTS + tail, minlength=len(n) * END_SLOTS)
    end = np.flatnonzero(shares)
    if weights is not None:
        counts = weights[slots] != 0
        text, slots = text[counts], slots[counts]
    once = np.unique(text * WORD_SLOTS + slots)
    return (
        np.concatenate([once // WORD_SLOTS, end // END_SLOTS]),
        np.concatenate([once % WORD_SLOTS, WORD_SLOTS + end % END_SLOTS]),
        np.concatenate([np.ones(len(once)), 4 * shares[end] / n[end // END_SLOTS]]),
    )


def fit_arrays(text: np.ndarray, slot: np.ndarray, value: np.ndarray, grades: np.ndarray, steps: int = STEPS) -> GradeModel:
    """Accelerated proximal gradient descent on the likelihood of the grades."""
    kinds = int(grades.max()) + 1
    seen = np.bincount(slot, minlength=WORD_SLOTS + END_SLOTS)
    common = (seen[slot] >= 5) | (slot >= WORD_SLOTS)
    text, slot, value = text[common], slot[common], value[common]
    used, slot = np.unique(slot, return_inverse=True)
    n, weights, momentum = len(grades), np.zeros(len(used)), np.zeros(len(used))
    # Features that many texts share take smaller steps.
    curve = 0.25 * np.bincount(slot, value * np.bincount(text, value, n)[text], len(used)) / n
    rate = 1 / np.maximum(curve, 1e-4)
    rank = np.array([(grades > k).mean() for k in range(kinds - 1)]).clip(1e-3, 1 - 1e-3)
    bounds = -np.log(rank / (1 - rank))
    for step in range(steps):
        score = np.bincount(text, value * momentum[slot], n)
        link = 1 / (1 + np.exp(np.clip(score[:, None] - np.concatenate([[-np.inf], bounds, [np.inf]]), -60, 60)))
        link[:, 0], link[:, -1] = 0, 1
        low, high = link[np.arange(n), grades], link[np.arange(n), grades + 1]
        slope = (1 - low - high) / n
        gradient = np.bincount(slot, value * slope[text], len(used))
        moved = momentum - rate * gradient
        moved = np.sign(moved) * np.maximum(np.abs(moved) - rate * SPARSITY, 0)
        momentum, weights = moved + step / (step + 3) * (moved - weights), moved
        chance = np.maximum(high - low, 1e-9)
        for k in range(kinds - 1):
            pull = link[:, k + 1] * (1 - link[:, k + 1]) / chance
            bounds[k] += 2 * (pull[grades == k].sum() - pull[grades == k + 1].sum()) / n
        bounds = np.maximum.accumulate(bounds)
    full = np.zeros(WORD_SLOTS + END_SLOTS, np.float32)
    full[used] = weights
    return GradeModel(full, bounds)


def _fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parts, grades, first = [], [], 0
    for batch in text_slices(batches):
        text, slot, value = _features(batch.column("text"))
        parts.append((text + first, slot, value))
        grades.append(batch.column("grade").to_numpy())
        first += batch.num_rows
    if first:
        model = fit_arrays(*(np.concatenate(p) for p in zip(*parts, strict=True)), np.concatenate(grades))
        yield pa.RecordBatch.from_arrays(
            [pa.array([model.weights.tobytes()]), pa.array([model.thresholds.tobytes()])], ["weights", "thresholds"]
        )


def fit_grades(rated: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS) -> GradeModel:
    """Fit a model to ``rated(doc_id, text, grade)``, grades being 0, 1, ... .

    At most ``sample_documents`` rows, chosen by a hash of the id, are fitted in one task;
    rows without a grade teach nothing. Without any rated row, every text gets grade 0 of 0.
    """
    sample = (
        rated.where("grade is not null")
        .select("doc_id", "text", F.col("grade").cast("int").alias("grade"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(sample_documents)
    )
    rows = sample.coalesce(1).mapInArrow(_fit, "weights binary, thresholds binary").collect()
    if not rows:
        return GradeModel(np.zeros(WORD_SLOTS + END_SLOTS, np.float32), np.zeros(0))
    return GradeModel(np.frombuffer(rows[0].weights, np.float32), np.frombuffer(rows[0].thresholds, np.float64))


def _grade(model: GradeModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            text, slot, value = _features(batch.column("text"), model.weights)
            above = model.above(np.bincount(text, value * model.weights[slot], batch.num_rows))
            top = above[:, -1] if above.shape[1] else np.ones(batch.num_rows)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(above.sum(axis=1)), pa.array(top), pa.array(top >= SELECT_CHANCE)],
                [*batch.schema.names, "expected_grade", "top_chance", "selected"],
            )

    return run


def grade_documents(documents: DataFrame, model: GradeModel) -> DataFrame:
    """Grade every ``documents(text)``: the same rows with three more columns.

    ``expected_grade`` is the mean grade, ``top_chance`` the chance of the highest one, and
    ``selected`` says that it is at least ``SELECT_CHANCE``. A null or empty text is graded
    by the thresholds alone. No other column is looked at.
    """
    return add_columns(documents, _grade(model), "expected_grade double, top_chance double, selected boolean")


def rated_documents(documents: DataFrame, labels: DataFrame, most: int = SAMPLE_DOCUMENTS) -> DataFrame:
    """Texts with a grade from ``labels(doc_id, quality, toxic)``: 0 poor, 1 sound but toxic, 2 sound.

    At most ``most`` labels count, chosen by a hash of the id. They are chosen without texts, so
    only the texts of the sample leave their place.
    """
    grade = F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1).when(F.col("toxic") == 0, 2)
    grades = labels.select("doc_id", grade.alias("grade")).where("grade is not null")
    known = grades.join(documents.select("doc_id"), "doc_id", "left_semi")
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def document_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected grade of every document, from a model of the rated ones."""
    documents = table(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_grades(rated_documents(documents, table(spark, data_dir, "labels")))
    return grade_documents(documents, model).drop("text")
