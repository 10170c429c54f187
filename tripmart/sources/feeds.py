"""Read the parsed feed tables and the load calendar.

A feed row is one version of an entity, tagged with the ``batch_id`` of the load that
delivered it. Tables are Parquet, one per name, under a data folder given by the caller.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripmart.entities import ENTITIES, Entity
from tripmart.session import use_utc


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table; filters and projections on the result reach the scan."""
    use_utc(spark)
    return spark.read.parquet(table_path(data_dir, name))


def read_feed(spark: SparkSession, data_dir: str, entity: Entity | str) -> DataFrame:
    """The parsed feed of an entity: its schema columns plus ``batch_id``."""
    e = ENTITIES[entity] if isinstance(entity, str) else entity
    return read_table(spark, data_dir, e.feed_table).select(*e.input_columns, "batch_id")


def read_load_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per load: ``batch_id``, ``received_at``, ``window_start``, ``window_end``."""
    return read_table(spark, data_dir, "load_batches")


def read_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw JSON-lines text of loads not yet parsed: ``line_id, batch_id, file_name, line``."""
    return read_table(spark, data_dir, "feed_lines")
