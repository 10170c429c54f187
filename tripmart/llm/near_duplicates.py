"""Near-duplicate documents by MinHash signatures and a multi-index Hamming join.

A document's set of word shingles is sketched by 64 MinHash values of 8 bits. Two sets of
similarity 0.8 differ in about 13 of them; pairs that differ in at most ``MAX_DIFFERENT``
are candidates. The signature is cut into 13 chunks. By the pigeonhole principle such a pair
has a chunk with at most one differing value, so indexing every chunk once for each value
left out finds all of them. Candidates are confirmed on their full shingle sets.

Signatures are kept as bit planes (one 64-bit integer holds one bit of all 64 values), which
lets the JVM count differing values with a few integer operations.

Large groups of copies never become all their pairs. Documents with the same set count as
one. A shingle that no other candidate has can't be shared, which bounds a document's
similarity to any other. Each bucket first links its members to the one that shares most, its
centre. Two members that this leaves in different components have at most as much in common
with each other as with the centre, but for shingles that the centre lacks. So only those that
can share enough of these, or need none, are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmart.llm.tables import Scratch, if_small, table, text_slices
from tripmart.llm.word_arrays import shingles, text_bytes, words
from tripmart.operators.graph import connected_components

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 80
VALUES = 64
VALUE_BITS = 8
#: At similarity 0.8 a pair differs in more values than this about once in 10,000 times.
MAX_DIFFERENT = 25
#: With one value left out per chunk, (MAX_DIFFERENT + 1) / 2 chunks cover the threshold.
CHUNKS = [list(c) for c in np.array_split(range(VALUES), (MAX_DIFFERENT + 1) // 2)]
PLANES = [f"plane{i}" for i in range(VALUE_BITS)]

_rng = np.random.default_rng(64)
_MASK = _rng.integers(0, 1 << 32, (VALUES, 1), dtype=np.uint32)
_FACTOR = _rng.integers(0, 1 << 31, (VALUES, 1), dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def signature(shingle_hashes: np.ndarray) -> np.ndarray:
    """64 MinHash values of 8 bits of a non-empty set."""
    low = (shingle_hashes >> np.uint64(32)).astype(np.uint32)
    least = np.full(VALUES, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(low), 4096):
        part = (low[at : at + 4096] ^ _MASK) * _FACTOR
        np.minimum(least, (part ^ (part >> np.uint32(15))).min(axis=1), out=least)
    return ((least * np.uint32(0x9E3779B1)) >> np.uint32(24)).astype(np.uint8)


def _sketch(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            hashes, _, _, cuts = words(*text_bytes(batch.column("text")))
            n = batch.num_rows
            sizes, keys = np.zeros(n, np.int64), np.zeros((n, 2), np.uint64)
            values = np.zeros((n, VALUES), np.uint8)
            for i in range(n):
                if cuts[i] < cuts[i + 1]:
                    found = shingles(hashes[cuts[i] : cuts[i + 1]], width)
                    sizes[i], keys[i] = len(found), (found.sum(), (found * found).sum())
                    values[i] = signature(found)
            planes = [
                np.packbits((values >> b) & 1, axis=1, bitorder="little").view(np.int64).ravel()
                for b in range(VALUE_BITS)
            ]
            columns = [sizes, *keys.view(np.int64).T.copy(), *planes]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *map(pa.array, columns)],
                ["doc_id", "n_shingles", "key1", "key2", *PLANES],
            )

    return run


def _shingle_sets(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            hashes, _, _, cuts = words(*text_bytes(batch.column("text")))
            sets = [shingles(hashes[cuts[i] : cuts[i + 1]], width).tobytes() for i in range(batch.num_rows)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sets, pa.binary())], ["doc_id", "shingles"]
            )

    return run


def _beyond(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many shingles each document shares with its bucket's centre, and its other ones."""
    for batch in batches:
        sizes, inside, beyond = [], [], []
        for own, core in zip(batch.column("own"), batch.column("core"), strict=True):
            own, core = (np.frombuffer(s.as_buffer(), np.uint64) for s in (own, core))
            held = np.isin(own, core, assume_unique=True)
            sizes.append(len(own))
            inside.append(int(held.sum()))
            beyond.append(own[~held].view(np.int64))
        kept = ["centre", "doc_id", "label", "away"]
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in kept), pa.array(sizes, pa.int64()), pa.array(inside, pa.int64()), pa.array(beyond, pa.list_(pa.int64()))],
            [*kept, "n", "inside", "beyond"],
        )


def _codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per document and shingle, with 32 bits of its hash."""
    for batch in batches:
        for at in range(0, batch.num_rows, 1000):
            part = batch.slice(at, 1000)
            found = [np.frombuffer(s.as_buffer(), np.uint64) >> np.uint64(32) for s in part.column("shingles")]
            docs = np.repeat(part.column("doc_id").to_numpy(), [len(f) for f in found])
            codes = np.concatenate(found).astype(np.uint32).view(np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(codes), pa.array(docs)], ["code", "doc_id"])


def _confirm(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for x, y in zip(batch.column("set_a"), batch.column("set_b"), strict=True):
                x, y = (np.frombuffer(s.as_buffer(), np.uint64) for s in (x, y))
                both = np.concatenate([x, y])
                both.sort(kind="stable")
                shared = int((both[1:] == both[:-1]).sum())
                linked.append(100 * shared >= percent * (len(both) - shared))
            kept = pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], ["a", "b"])
            yield kept.filter(pa.array(linked, pa.bool_()))

    return run


def _different(a: str, b: str) -> Column:
    """Number of MinHash values in which two signatures differ."""
    return F.bit_count(reduce(Column.bitwiseOR, (F.col(f"{a}.{p}").bitwiseXOR(F.col(f"{b}.{p}")) for p in PLANES)))


def _buckets(signatures: DataFrame) -> DataFrame:
    """One row per signature and way to leave out one value of one chunk."""
    keys = []
    for number, chunk in enumerate(CHUNKS):
        for left_out in chunk:
            mask = sum(1 << i for i in chunk if i != left_out)
            mask -= (mask >> 63) << 64
            keys.append(F.xxhash64(F.lit(number * VALUES + left_out), *(F.col(p).bitwiseAND(F.lit(mask)) for p in PLANES)))
    return signatures.select("doc_id", F.explode(F.array(*keys)).alias("bucket"))


def _enough(shared: Column, percent: int) -> Column:
    """Whether a document with ``n`` shingles that shares so many can be similar to any of its group.

    No partner is smaller than the group's ``smallest`` or than a similar set can be.
    """
    least = F.greatest(F.col("smallest"), F.ceil(F.col("n") * percent / 100))
    return 100 * shared >= percent * (F.col("n") + least - shared)


def _meeting_points(parted: DataFrame, percent: int) -> DataFrame:
    """The shingles ``code`` at which documents ``x`` of one centre are compared with each other.

    Each document's shingles that the centre lacks are put in order, those that most others hold
    last. Two documents share at most as many as either has ``left`` from their first common one
    on, that one included. So a document is left out where too few are left.
    """
    facts = ["doc_id", "label", "away", "n", "inside"]
    held = parted.select("centre", "smallest", *facts, F.explode("beyond").alias("code"))
    spread = (
        held.groupBy("centre", "code")
        .agg(F.count("*").alias("holders"), F.min("label").alias("low"), F.max("label").alias("high"))
        .where("low < high").select("centre", "code", "holders")
    )
    common_last = Window.partitionBy("centre", "doc_id").orderBy(F.desc("holders"), F.desc("code"))
    return (
        held.join(spread, ["centre", "code"])
        .withColumn("left", F.row_number().over(common_last))
        .where(_enough(F.col("inside") + F.col("left"), percent))
        .select("centre", "code", F.struct(*facts, "left").alias("x"))
    )


def near_duplicates(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS, similar_percent: int = SIMILAR_PERCENT
) -> DataFrame:
    """Group ``documents(doc_id, text)`` by similar texts: one row per row of the table.

    Words are runs of anything but space and 0x09-0x0D, with A-Z as a-z. A document's set
    holds its distinct runs of ``shingle_words`` words, or all its words as one if there are
    fewer. Documents are linked if the shared part is at least ``similar_percent`` of the
    union. ``n_shingles`` is the set's size, ``component_id`` the smallest doc_id reachable by
    links, and ``kept`` marks that document. Texts that are null, empty or blank have an
    empty set and are linked with nothing. Other columns are ignored; an empty table gives
    no rows. Ids are expected to be unique; rows that repeat an id share its component.
    """
    spark = documents.sparkSession
    scratch = Scratch(spark, "near-duplicates")
    documents = documents.select("doc_id", "text")
    columns = ", ".join(f"{c} long" for c in ["doc_id", "n_shingles", "key1", "key2", *PLANES])
    sketches = scratch.save(documents.mapInArrow(_sketch(shingle_words), columns), "sketches")

    full = sketches.where("n_shingles > 0")
    same = ["n_shingles", "key1", "key2"]
    classes = scratch.save(
        full.groupBy(*same).agg(F.min("doc_id").alias("doc_id"), *(F.first(p).alias(p) for p in PLANES)), "classes"
    )
    buckets = _buckets(classes)
    several = buckets.groupBy("bucket").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high")
    shared = scratch.save(buckets.join(several.select("bucket"), "bucket", "left_semi"), "buckets")

    candidates = scratch.save(shared.select("doc_id").distinct(), "candidates")
    sets = scratch.save(
        documents.join(if_small(candidates), "doc_id", "left_semi").mapInArrow(
            _shingle_sets(shingle_words), "doc_id long, shingles binary"
        ),
        "sets",
    )
    # Two shingles with the same 32 bits only make a document seem to share more.
    own = (
        sets.mapInArrow(_codes, "code int, doc_id long")
        .groupBy("code")
        .agg(F.min("doc_id").alias("doc_id"), F.max("doc_id").alias("other"))
        .where("doc_id = other")
        .groupBy("doc_id")
        .agg(F.count("*").alias("own"))
    )
    facts = scratch.save(
        classes.join(candidates, "doc_id", "left_semi")
        .join(own, "doc_id", "left")
        .select("doc_id", F.struct("n_shingles", (F.col("n_shingles") - F.coalesce("own", F.lit(0))).alias("common"), *PLANES).alias("s")),
        "facts",
    )

    def may_link(a: str, b: str) -> Column:
        """Whether sizes and common shingles allow two documents to be similar enough."""
        most = F.least(f"{a}.common", f"{b}.common")
        return 100 * most >= similar_percent * (F.col(f"{a}.n_shingles") + F.col(f"{b}.n_shingles") - most)

    def links(pairs: DataFrame, name: str) -> DataFrame:
        """Confirm candidate pairs (a, b), of which the signatures pass first."""
        near = (
            pairs.join(facts.select(F.col("doc_id").alias("a"), F.col("s").alias("sa")), "a")
            .join(facts.select(F.col("doc_id").alias("b"), F.col("s").alias("sb")), "b")
            .where(may_link("sa", "sb") & (_different("sa", "sb") <= MAX_DIFFERENT))
            .select("a", "b")
        )
        return scratch.save(
            near.join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("set_a")), "a")
            .join(sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("set_b")), "b")
            .mapInArrow(_confirm(similar_percent), "a long, b long"),
            name,
        )

    member = shared.select("bucket", "doc_id").join(
        facts.select("doc_id", F.col("s.n_shingles").alias("n"), F.col("s.common").alias("common")), "doc_id"
    )
    centres = member.groupBy("bucket").agg(
        F.max(F.struct((F.col("common") / F.col("n")).alias("share"), (-F.col("doc_id")).alias("id"))).alias("centre"),
        F.min("n").alias("smallest"),
    )
    member = scratch.save(
        member.join(centres, "bucket").where(_enough(F.col("common"), similar_percent)).select("bucket", "doc_id", "n", "common", (-F.col("centre.id")).alias("centre")),
        "members",
    )
    stars = member.where("doc_id != centre").select(
        F.least("doc_id", "centre").alias("a"), F.greatest("doc_id", "centre").alias("b")
    )
    first = links(stars.distinct(), "star-links")
    label = connected_components(first)
    labelled = scratch.save(
        member.join(label.select(F.col("node").alias("doc_id"), "label"), "doc_id", "left")
        .withColumn("label", F.coalesce("label", "doc_id")),
        "labelled",
    )
    split = labelled.groupBy("bucket").agg(F.min("label").alias("x"), F.max("label").alias("y")).where("x < y")
    home = label.select(F.col("node").alias("centre"), F.col("label").alias("home"))
    open_ = (
        labelled.join(split.select("bucket"), "bucket", "left_semi")
        .where("doc_id != centre").select("centre", "doc_id", "label").distinct()
        .join(home, "centre", "left").withColumn("away", F.col("label") != F.coalesce("home", "centre")).drop("home")
    )
    parted = scratch.save(
        open_.join(sets.select("doc_id", F.col("shingles").alias("own")), "doc_id")
        .join(sets.select(F.col("doc_id").alias("centre"), F.col("shingles").alias("core")), "centre")
        .mapInArrow(_beyond, "centre long, doc_id long, label long, away boolean, n long, inside long, beyond array<long>"),
        "parted",
    )

    def similar(x: str, y: str, shared: Column) -> Column:
        """Whether two documents can be similar with ``shared`` shingles that their centre lacks."""
        most = F.least(f"{x}.inside", f"{y}.inside") + shared
        return 100 * most >= similar_percent * (F.col(f"{x}.n") + F.col(f"{y}.n") - most)

    parted = parted.join(parted.groupBy("centre").agg(F.min("n").alias("smallest")), "centre")

    # Of two documents in different components, one at least isn't in the centre's.
    facts_of = F.struct("doc_id", "label", "away", "n", "inside")
    apart = (F.col("x.label") != F.col("y.label")) & (~F.col("y.away") | (F.col("x.doc_id") < F.col("y.doc_id")))
    alone = parted.where(F.col("away") & _enough(F.col("inside"), similar_percent)).select("centre", facts_of.alias("x"))
    needless = alone.join(parted.select("centre", facts_of.alias("y")), "centre").where(apart & similar("x", "y", F.lit(0)))

    codes = scratch.save(_meeting_points(parted, similar_percent), "codes")
    sharing = (
        codes.where("x.away").join(codes.withColumnRenamed("x", "y"), ["centre", "code"])
        .where(apart & similar("x", "y", F.least("x.left", "y.left")))
    )
    ends = [F.least("x.doc_id", "y.doc_id").alias("a"), F.greatest("x.doc_id", "y.doc_id").alias("b")]
    rest = needless.select(*ends).union(sharing.select(*ends))
    second = links(rest.distinct(), "cross-links")
    component = connected_components(first.union(second))

    answer = (
        sketches.select("doc_id", *same)
        .join(classes.select(*same, F.col("doc_id").alias("class")), same, "left")
        .join(component.select(F.col("node").alias("class"), "label"), "class", "left")
        .withColumn("component_id", F.coalesce("label", "class", "doc_id"))
        .select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))
    )
    answer = scratch.save(answer, "answer")
    scratch.drop(
        "sketches", "classes", "buckets", "candidates", "sets", "facts", "members", "labelled", "parted",
        "codes", "star-links", "cross-links",
    )
    return answer


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents by runs of four words."""
    return near_duplicates(table(spark, data_dir, "documents"), shingle_words=4)
