"""Drop lines that several documents share, by an index that can take documents back.

The index is exact: it logs which document holds which line, by 128-bit keys, with +1 when a
document is added and -1 when it is removed. Reference counts are sums over that log, so a
removal undoes an addition.

In front of the log stand cuckoo filters, sharded by key, of the lines that enough documents
hold. Unlike Bloom filters they can forget: each change puts in the lines that reached the
least number of documents and takes out those that fell below it. When lines are dropped, the
filters discard nearly all entries of the log before anything is shuffled; the exact counts
decide about the rest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from tripmart.llm.tables import table, text_slices
from tripmart.llm.word_arrays import mix
from tripmart.session import scratch_path

LEAST_CHARS = 20
LEAST_DOCUMENTS = 3
#: A filter's buckets, a power of two, of four two-byte slots each: 256 KB.
BUCKETS, SLOTS = 1 << 15, 4
#: Share of the slots for which a filter is planned, and moves after which it counts as full.
PLANNED_LOAD, MOST_MOVES = 0.6, 500
#: Filters up to this size, for about 20 million lines, are sent to all tasks. Beyond it the
#: exact counts do all the work.
MOST_FILTER_BYTES = 64 << 20
_BLANK = b" \t\n\v\f\r"


def line_key(line: bytes) -> bytes | None:
    """Key of a line without outer blanks and with A-Z as a-z; none if it is short."""
    line = line.strip(_BLANK).lower()
    if len(line) < 4 * LEAST_CHARS and len(line.decode(errors="replace")) < LEAST_CHARS:
        return None
    return xxh3_128_digest(line)


def places(keys: np.ndarray, shards: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Shard, mark and both buckets of each key, given as rows of two 64-bit numbers."""
    mark = (keys[:, 1] % np.uint64(65535)).astype(np.int64) + 1
    first = (keys[:, 0] % np.uint64(buckets)).astype(np.int64)
    shard = ((keys[:, 0] >> np.uint64(32)) % np.uint64(shards)).astype(np.int64)
    return shard, mark, first, first ^ _shift(mark, buckets)


def _shift(mark: np.ndarray, buckets: int) -> np.ndarray:
    return (mix(mark.astype(np.uint64)) % np.uint64(buckets)).astype(np.int64)


def empty_slots(buckets: int) -> bytes:
    return bytes(2 * buckets * SLOTS)


class CuckooFilter:
    """A set of keys, each kept as a 16-bit mark in one of two buckets."""

    def __init__(self, slots: bytes):
        self.slots = np.frombuffer(slots, np.uint16).tolist()
        self.shift = _shift(np.arange(1 << 16), len(self.slots) // SLOTS).tolist()

    def _swap(self, bucket: int, old: int, new: int) -> bool:
        for i in range(SLOTS * bucket, SLOTS * (bucket + 1)):
            if self.slots[i] == old:
                self.slots[i] = new
                return True
        return False

    def add(self, mark: int, first: int, second: int) -> bool:
        """Put a key in; False if the filter is full, which leaves it without one key."""
        if self._swap(first, 0, mark) or self._swap(second, 0, mark):
            return True
        bucket = second
        for move in range(MOST_MOVES):
            slot = SLOTS * bucket + move % SLOTS
            mark, self.slots[slot] = self.slots[slot], mark
            bucket ^= self.shift[mark]
            if self._swap(bucket, 0, mark):
                return True
        return False

    def remove(self, mark: int, first: int, second: int) -> None:
        """Take out a key that was put in."""
        if not self._swap(first, mark, 0):
            self._swap(second, mark, 0)

    def to_bytes(self) -> bytes:
        return np.array(self.slots, np.uint16).tobytes()


def may_hold(filters: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether the filters (shard, bucket, slot) may hold each key; never wrong about a no."""
    shard, mark, first, second = places(keys, *filters.shape[:2])
    mark = mark[:, None]
    return ((filters[shard, first] == mark) | (filters[shard, second] == mark)).any(axis=1)


def _numbers(keys: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(keys.to_pylist()), np.uint64).reshape(-1, 2)


def _line_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per document and distinct key of its lines."""
    for batch in text_slices(batches):
        found = [
            {key for line in (text or b"").split(b"\n") if (key := line_key(line))}
            for text in batch.column("text").view(pa.binary()).to_pylist()
        ]
        rows = np.repeat(np.arange(batch.num_rows), [len(keys) for keys in found])
        keys = pa.array([key for keys in found for key in keys], pa.binary())
        yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(rows)), keys], ["doc_id", "key"])


def _shard_of(shards: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shard = places(_numbers(batch.column("key")), shards, 1)[0]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(shard)], [*batch.schema.names, "shard"])

    return run


def _updated(changes: pa.Table, filters: pa.Table) -> pa.Table:
    """One shard's filter after its changes; null if it is full."""
    slots = filters.column("slots")[0].as_py()
    held, full = CuckooFilter(slots), False
    if changes.num_rows:
        _, *where = places(_numbers(changes.column("key")), 1, len(slots) // (2 * SLOTS))
        enters = changes.column("enters").to_numpy()
        for enter in (False, True):  # removals first: they make room
            for place in zip(*(part[enters == enter].tolist() for part in where)):
                if enter:
                    full = full or not held.add(*place)
                else:
                    held.remove(*place)
    return pa.table({"shard": filters.column("shard"), "slots": pa.array([None if full else held.to_bytes()], pa.binary())})


def _possible(filters, buckets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slots = np.frombuffer(filters.value, np.uint16).reshape(-1, buckets, SLOTS)
        for batch in batches:
            yield batch.filter(pa.array(may_hold(slots, _numbers(batch.column("key")))))

    return run


def _without_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        texts, sizes, dropped = [], [], []
        for text, keys in zip(batch.column("text").view(pa.binary()).to_pylist(), batch.column("keys").to_pylist()):
            lines = (text or b"").split(b"\n")
            gone = set(keys or ())
            kept = [line for line in lines if line_key(line) not in gone] if gone else lines
            texts.append(b"\n".join(kept))
            sizes.append(len(lines))
            dropped.append(len(lines) - len(kept))
        columns = [pa.array(texts, pa.binary()).view(pa.string()), pa.array(sizes), pa.array(dropped)]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "text", "n_lines", "n_dropped"])


class LineIndex:
    """The lines of a growing and shrinking set of documents, kept in ``folder``.

    Each change is written as a step of its own and counts once its filters are complete, so a
    run that fails changes nothing and can be repeated. One writer at a time is assumed.
    ``buckets`` sets the size of each filter of a new index and must stay the same later.
    """

    def __init__(self, spark: SparkSession, folder: str, buckets: int = BUCKETS):
        self.spark, self.folder, self.buckets = spark, folder.rstrip("/"), buckets

    def _steps(self, name: str, marker: str = "") -> list[int]:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{name}/step=*{marker}")
        found = path.getFileSystem(self.spark._jsc.hadoopConfiguration()).globStatus(path) or []
        return sorted(int(str(f.getPath()).rsplit("step=", 1)[1].split("/")[0]) for f in found)

    def _read(self, name: str, step: int) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}/step={step}")

    def _log(self) -> DataFrame | None:
        done = self._steps("filters", "/_SUCCESS")
        paths = [f"{self.folder}/log/step={step}" for step in done]
        return self.spark.read.parquet(*paths) if paths else None

    def add(self, documents: DataFrame) -> None:
        """Count the lines of ``documents(doc_id, text)``."""
        self._change(documents, 1)

    def remove(self, documents: DataFrame) -> None:
        """Take back documents that were added, given with the same texts."""
        self._change(documents, -1)

    def _change(self, documents: DataFrame, by: int) -> None:
        before = self._log()
        step = max([0, *self._steps("log")]) + 1
        chosen = documents.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
        entries = chosen.mapInArrow(_line_keys, "doc_id long, key binary").withColumn("by", F.lit(by))
        entries.write.parquet(f"{self.folder}/log/step={step}")
        entries = self._read("log", step).withColumn("was", F.lit(0))
        if before is not None:
            touched = entries.select("key").distinct()
            earlier = before.join(touched, "key", "left_semi")
            entries = entries.unionByName(earlier.withColumn("was", F.col("by")))
        holders = entries.groupBy("key", "doc_id").agg((F.sum("by") > 0).alias("now"), (F.sum("was") > 0).alias("was"))
        counts = holders.groupBy("key").agg(*((F.count_if(c) >= LEAST_DOCUMENTS).alias(c) for c in ("now", "was")))
        counts.where("now != was").select("key", F.col("now").alias("enters")).write.parquet(
            f"{self.folder}/changes/step={step}"
        )
        self._update_filters(step)

    def _update_filters(self, step: int) -> None:
        """Bring the filters up to date; if a shard is full, build them anew with more shards."""
        changes, done = self._read("changes", step), self._steps("filters", "/_SUCCESS")
        if done:
            filters = self._read("filters", done[-1])
            shards = filters.count()
        else:
            filters = self.spark.createDataFrame([], "shard long, slots binary")
            shards = int(changes.count() / (PLANNED_LOAD * SLOTS * self.buckets)) + 1
        attempt = 0
        while True:
            every = self.spark.range(shards).select(F.col("id").alias("shard"))
            slots = F.coalesce("slots", F.lit(empty_slots(self.buckets)))
            present = every.join(filters, "shard", "left").select("shard", slots.alias("slots"))
            placed = changes.select("key", "enters").mapInArrow(_shard_of(shards), "key binary, enters boolean, shard long")
            path = f"{self.folder}/trials/step={step}-{attempt}"
            placed.groupBy("shard").cogroup(present.groupBy("shard")).applyInArrow(
                _updated, "shard long, slots binary"
            ).write.parquet(path)
            filters = self.spark.read.parquet(path)
            if filters.where("slots is null").isEmpty():
                break
            attempt, shards = attempt + 1, shards * 2
            filters = filters.limit(0)
            changes = self._repeated_keys(step)
        filters.write.parquet(f"{self.folder}/filters/step={step}")

    def _repeated_keys(self, step: int) -> DataFrame:
        """All lines that belong in the filters after ``step``, from the log."""
        entries = self._read("log", step)
        if (before := self._log()) is not None:
            entries = entries.unionByName(before)
        holders = entries.groupBy("key", "doc_id").agg(F.sum("by").alias("n")).where("n > 0")
        counts = holders.groupBy("key").count().where(F.col("count") >= LEAST_DOCUMENTS)
        return counts.select("key", F.lit(True).alias("enters"))

    def _possible_entries(self) -> DataFrame:
        """Entries of the log whose lines enough documents may hold."""
        log, filters = self._log(), self._read("filters", self._steps("filters", "/_SUCCESS")[-1])
        if filters.count() * len(empty_slots(self.buckets)) > MOST_FILTER_BYTES:
            return log
        slots = b"".join(row.slots for row in filters.orderBy("shard").collect())
        return log.mapInArrow(_possible(self.spark.sparkContext.broadcast(slots), self.buckets), log.schema)

    def without_shared_lines(self, documents: DataFrame) -> DataFrame:
        """Drop the lines of ``documents(doc_id, text)`` that other documents hold too.

        A line counts without its outer blanks and with A-Z as a-z. If it has at least 20
        code points then and at least three indexed documents hold it, all its copies go but
        those in the document with the largest id. The other lines of a text stay as they
        are, joined by line breaks. ``n_lines`` counts a text's lines before and ``n_dropped``
        those that went; a null or empty text is one empty line. Rows with the same doc_id
        count as one document; those without doc_id or outside the index keep all lines. Other
        columns are ignored, whatever their names; an empty table gives no rows.
        """
        chosen = documents.select("doc_id", "text")
        holders = self._possible_entries().groupBy("key", "doc_id").agg(F.sum("by").alias("n")).where("n > 0")
        shared = (
            holders.groupBy("key")
            .agg(F.count("*").alias("documents"), F.max("doc_id").alias("keeper"))
            .where(F.col("documents") >= LEAST_DOCUMENTS)
        )
        drops = (
            holders.join(shared, "key").where("doc_id != keeper").groupBy("doc_id").agg(F.collect_list("key").alias("keys"))
        )
        id_type = chosen.schema["doc_id"].dataType.simpleString()
        return chosen.join(drops, "doc_id", "left").mapInArrow(
            _without_lines, f"doc_id {id_type}, text string, n_lines long, n_dropped long"
        )


def document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines it shares: line counts and the digest of what stays."""
    documents = table(spark, data_dir, "documents")
    index = LineIndex(spark, scratch_path(spark, "lines"))
    index.add(documents)
    kept = index.without_shared_lines(documents)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
