"""Reading tables and keeping intermediate ones in the session's shared folder."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripmart.session import scratch_path, use_utc

#: Text bytes that one step inside a task handles at once, unless a single text is longer.
SLICE_BYTES = 2 << 20
#: Rows of ids, about 16 MB, up to which ``if_small`` broadcasts.
SMALL_ROWS = 1_000_000


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return use_utc(spark).read.parquet(f"{data_dir}/{name}.parquet")


def if_small(ids: DataFrame) -> DataFrame:
    """Mark a saved table of ids for broadcast if its row count is small; else leave it be.

    Joined with whole texts, this spares their shuffle.
    """
    return F.broadcast(ids) if ids.count() <= SMALL_ROWS else ids


def set_apart(frame: DataFrame, *used: str) -> tuple[DataFrame, list[Column]]:
    """``frame`` with all columns but ``used`` renamed, so that added ones can't clash with them.

    The second result selects the columns of ``frame`` again, under their own names.
    """
    names = [c if c in used else f"own_column_{i}" for i, c in enumerate(frame.columns)]
    return frame.toDF(*names), [F.col(n).alias(c) for n, c in zip(names, frame.columns, strict=True)]


class Scratch:
    """Parquet tables of one run under the shared checkpoint folder.

    A saved table cuts the lineage and survives lost executors. ``drop`` removes a table
    that this object wrote; what is never dropped goes with the checkpoint folder.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark, self.root, self.made = spark, scratch_path(spark, purpose), set()

    def save(self, frame: DataFrame, name: str) -> DataFrame:
        path = f"{self.root}/{name}"
        frame.write.option("compression", "zstd").parquet(path)
        self.made.add(name)
        return self.spark.read.schema(frame.schema).parquet(path)

    def drop(self, *names: str) -> None:
        for name in names:
            if name in self.made:
                path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
                path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
                self.made.discard(name)


def text_slices(
    batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches by rows so that each holds about ``limit`` bytes of text, or one row."""
    for batch in batches:
        sizes = pa.compute.fill_null(pa.compute.binary_length(batch.column(column)), 0).to_numpy(False)
        start, held = 0, 0
        for i, size in enumerate(sizes.tolist()):
            if held and held + size > limit:
                yield batch.slice(start, i - start)
                start, held = i, 0
            held += size
        if start < batch.num_rows:
            yield batch.slice(start)


def add_columns(frame: DataFrame, run: Callable, added: str) -> DataFrame:
    """``frame`` with the columns ``added`` (as DDL) that ``run`` appends to its Arrow batches.

    Columns of the same names are replaced.
    """
    fields = StructType.fromDDL(added).fields
    kept = frame.drop(*(f.name for f in fields))
    return kept.mapInArrow(run, StructType([*kept.schema.fields, *fields]))
