"""Version rows of an entity and the newest version per key.

A *version row* is a feed row in the warehouse's stored form: the key renamed to
``id``, nested values as JSON text, instants kept as timestamps (formatted to text only
when the raw layer is written). ``batch_id`` and any other bookkeeping columns ride
along unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.entities import ENTITIES, Entity
from tripmart.functions.times import utc_text

RANK = "_version_rank"


def _entity(e: Entity | str) -> Entity:
    return ENTITIES[e] if isinstance(e, str) else e


def version_rows(feed: DataFrame, entity: Entity | str) -> DataFrame:
    """Feed rows in stored form; columns not in the schema (``batch_id``...) stay last."""
    e = _entity(entity)
    cols: list[Column] = []
    for src, dst in zip(e.input_columns, e.columns):
        c = F.col(src)
        if src in e.json_columns:
            c = F.to_json(c)
        cols.append(c.alias(dst))
    extra = [c for c in feed.columns if c not in e.input_columns]
    return feed.select(*cols, *extra)


def times_as_text(rows: DataFrame, entity: Entity | str) -> DataFrame:
    """Replace the instants of version rows by their second-precision UTC text."""
    e = _entity(entity)
    return rows.select(
        *[utc_text(c).alias(c) if c in e.time_columns else F.col(c) for c in rows.columns]
    )


def normalized(feed: DataFrame, entity: Entity | str) -> DataFrame:
    """The raw layer's text form of a feed: one row per input row, copies kept."""
    return times_as_text(version_rows(feed, entity), entity)


def version_order(entity: Entity | str) -> list[Column]:
    """Newest first: the version instant to the microsecond, then the remaining stored
    columns in table order, greater first, NULLs last (text by code point, lists by
    their JSON text). Exact copies tie and are interchangeable.
    """
    e = _entity(entity)
    rest = [c for c in e.columns if c not in ("id", e.version_column)]
    return [F.col(e.version_column).desc()] + [F.col(c).desc_nulls_last() for c in rest]


def keyed(rows: DataFrame, entity: Entity | str) -> DataFrame:
    """Rows that can be curated: a key and a version instant are both present."""
    e = _entity(entity)
    return rows.where(F.col("id").isNotNull() & F.col(e.version_column).isNotNull())


def newest_per_key(
    rows: DataFrame, entity: Entity | str, partition: tuple[str, ...] = ("id",)
) -> DataFrame:
    """One row per ``partition`` key: its newest version by ``version_order``.

    ``row_number() == 1`` lets Spark run a partial top-1 per key before the shuffle, so
    even a key holding a large share of the rows sends at most one row per map task.
    """
    w = Window.partitionBy(*partition).orderBy(*version_order(entity))
    return (
        keyed(rows, entity)
        .withColumn(RANK, F.row_number().over(w))
        .where(F.col(RANK) == 1)
        .drop(RANK)
    )


def newest_versions_tied(feed: DataFrame, entity: Entity | str) -> DataFrame:
    """Every keyed row whose second-truncated version instant is the newest of its id.

    Ties (exact copies included) all pass; a NULL version never qualifies. The newest
    instant per id comes from a partially aggregated ``groupBy`` joined back on
    ``(id, instant)``, so a hot id is split by adaptive skew-join handling instead of
    being buffered whole in one window task.
    """
    e = _entity(entity)
    key, ver = e.key_source, e.version_column
    rows = feed.where(F.col(key).isNotNull()).withColumn(
        ver, F.date_trunc("second", F.col(ver))
    )
    newest = rows.groupBy(key).agg(F.max(ver).alias(ver)).where(F.col(ver).isNotNull())
    return rows.join(newest, on=[key, ver], how="inner").select(*rows.columns)
