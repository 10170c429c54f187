"""Queries over the feeds: scans, raw text form, newest versions and curated rows.

Each query takes ``(spark, data_dir)`` where ``data_dir`` holds the feed tables as
Parquet, and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.entities import CARS, DRIVERS, ENTITIES, TRIPS, USERS, Entity
from tripmart.operators import curate, versions
from tripmart.session import ensure_checkpoint_dir
from tripmart.sources import json_lines
from tripmart.sources.feeds import read_feed, read_feed_lines

# ---------------------------------------------------------------- building blocks


def latest_rows(spark: SparkSession, data_dir: str, entity: Entity) -> DataFrame:
    """Newest version per id over all loads, instants still as timestamps."""
    rows = versions.version_rows(read_feed(spark, data_dir, entity), entity)
    return versions.newest_per_key(rows, entity)


def curated_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated trips over all loads: newest version per id that passes the contracts,
    typed (price ``decimal(10,2)``, UTC wall-clock times). The basis of every metric.
    """
    return curate.typed_trips(latest_rows(spark, data_dir, TRIPS)).select(
        *curate.TYPED_TRIP_COLUMNS
    )


def curated_trips_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated trips computed once and written to the shared checkpoint folder.

    For plans that read the curated trips twice, such as every trailing-period metric
    (once for the anchor, once for the counts): the newest-version shuffle then runs
    once instead of twice, and the second read is a scan of the written rows.
    """
    ensure_checkpoint_dir(spark)
    return curated_trips(spark, data_dir).checkpoint(eager=True)


def latest_text(spark: SparkSession, data_dir: str, entity: Entity) -> DataFrame:
    """Newest version per id in the raw layer's text form, without ``batch_id``."""
    rows = latest_rows(spark, data_dir, entity)
    return versions.times_as_text(rows, entity).select(*entity.columns)


# ---------------------------------------------------------------- scans


def scan(spark: SparkSession, data_dir: str, entity: Entity) -> DataFrame:
    return json_lines.scan_entity(read_feed_lines(spark, data_dir), entity)


def scan_cars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cars lines of the raw JSON files, read leniently with the fixed car schema."""
    return scan(spark, data_dir, CARS)


def scan_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drivers lines of the raw JSON files, read leniently with the fixed schema."""
    return scan(spark, data_dir, DRIVERS)


def scan_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users lines of the raw JSON files, read leniently with the fixed schema."""
    return scan(spark, data_dir, USERS)


def scan_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips lines of the raw JSON files, read leniently with the fixed schema."""
    return scan(spark, data_dir, TRIPS)


def scan_malformed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines a lenient read damages: broken lines and values that do not fit the schema."""
    return json_lines.malformed_fields(read_feed_lines(spark, data_dir))


def feed_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """New, missing and retyped fields of the raw JSON files, before they are ingested."""
    return json_lines.field_types(read_feed_lines(spark, data_dir))


# ---------------------------------------------------------------- raw text form


def normalize(spark: SparkSession, data_dir: str, entity: Entity) -> DataFrame:
    return versions.normalized(read_feed(spark, data_dir, entity), entity)


def normalize_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip versions in raw text form: UTC second text times, the route as JSON."""
    return normalize(spark, data_dir, TRIPS)


def normalize_cars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Car versions in raw text form: key renamed to id, products as JSON."""
    return normalize(spark, data_dir, CARS)


def normalize_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Driver versions in raw text form."""
    return normalize(spark, data_dir, DRIVERS)


def normalize_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """User profile versions in raw text form."""
    return normalize(spark, data_dir, USERS)


# ---------------------------------------------------------------- curated path


def keyed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip versions that carry an id; copies, NULL versions and bad values stay."""
    return read_feed(spark, data_dir, TRIPS).where(F.col("id").isNotNull())


def newest_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip versions whose second-truncated update time is the newest of their id."""
    rows = versions.newest_versions_tied(read_feed(spark, data_dir, TRIPS), TRIPS)
    return rows.select("id", "updated_at", "batch_id")


def latest_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current row per trip id in raw text form."""
    return latest_text(spark, data_dir, TRIPS)


def latest_cars(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current row per car id in raw text form."""
    return latest_text(spark, data_dir, CARS)


def latest_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current row per driver id in raw text form."""
    return latest_text(spark, data_dir, DRIVERS)


def latest_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current row per user id in raw text form."""
    return latest_text(spark, data_dir, USERS)


def typed_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated trips: newest valid version per id with typed price and times."""
    return curated_trips(spark, data_dir)


def contract_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values in the newest versions that the curated column contracts refuse."""
    out = None
    for e in ENTITIES.values():
        v = curate.contract_violations(latest_text(spark, data_dir, e), e)
        out = v if out is None else out.unionByName(v)
    return out
