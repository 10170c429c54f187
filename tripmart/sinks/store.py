"""A Parquet warehouse store: tables of loads and keyed tables under one root.

Layout under ``root`` (any Hadoop file system path the cluster shares):

- ``raw/<entity>``: every delivered row in raw text form, one folder per load.
- ``history/<entity>``: each load's newest version per id, with the contracts it breaks. The
  curated table is read from it, see ``tripmart.jobs.curated``, so that a load writes its own
  rows only.
- ``stats``: a keyed table kept as numbered versions ``v000001, v000002, ...``. A write
  produces a complete new version and only then creates its marker file in ``_commits``;
  readers take the newest committed version.

A write that fails leaves every table as it was. One writer per table at a time is assumed.

The store deletes only folders that the same process wrote. It never deletes files of earlier
processes; ``LoadTable.delete_unread`` names those that are no longer read.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tripmart.session import use_utc
from tripmart.sinks.loads import LoadTable

COMMITS = "_commits"

#: Folders that this process wrote, under any store. Only these may be deleted.
_WRITTEN: set[str] = set()


class Store:
    """Tables of one warehouse under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = use_utc(spark)
        self.root = root.rstrip("/")
        self._entries: dict[str, list[dict]] = {}

    # ------------------------------------------------------------ paths and files

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), p

    def exists(self, path: str) -> bool:
        fs, p = self._fs(path)
        return bool(fs.exists(p))

    def has_data(self, path: str) -> bool:
        """True when ``path`` holds at least one Parquet data file."""
        fs, p = self._fs(path)
        if not fs.exists(p):
            return False
        files = fs.listFiles(p, True)
        while files.hasNext():
            name = files.next().getPath().getName()
            if name.endswith(".parquet") and not name.startswith(("_", ".")):
                return True
        return False

    def written(self, path: str) -> None:
        """Note a folder that this process is about to write."""
        _WRITTEN.add(path)

    def remove_written(self, path: str) -> bool:
        """Delete a folder if this process wrote it or the folder around it."""
        if not any(path == own or path.startswith(f"{own}/") for own in _WRITTEN):
            return not self.exists(path)
        fs, p = self._fs(path)
        fs.delete(p, True)
        return True

    # ------------------------------------------------------------ versioned tables

    def markers(self, path: str, prefix: str) -> list[str]:
        """Names of the marker files directly under ``path`` starting with ``prefix``."""
        fs, p = self._fs(path)
        if not fs.exists(p):
            return []
        return [
            st.getPath().getName()
            for st in fs.listStatus(p)
            if st.getPath().getName().startswith(prefix)
        ]

    def _touch(self, path: str) -> None:
        """Create an empty marker file (a single, atomic file creation)."""
        fs, p = self._fs(path)
        fs.create(p, False).close()

    def _committed(self, name: str) -> int | None:
        versions = [int(m[1:]) for m in self.markers(self.path(name, COMMITS), "v")]
        return max(versions) if versions else None

    def has_table(self, name: str) -> bool:
        return self._committed(name) is not None

    def read(self, name: str) -> DataFrame:
        """The newest committed version of a keyed table."""
        v = self._committed(name)
        if v is None:
            raise FileNotFoundError(f"table {name} does not exist under {self.root}")
        return self.spark.read.parquet(self.path(name, f"v{v:06d}"))

    def write_version(self, name: str, rows: DataFrame) -> int:
        """Write ``rows`` as the next version of ``name`` and commit it."""
        v = 1 + max([0, *(int(m[1:]) for m in self.markers(self.path(name), "v"))])
        self.written(self.path(name, f"v{v:06d}"))
        rows.write.mode("errorifexists").parquet(self.path(name, f"v{v:06d}"))
        self._touch(self.path(name, COMMITS, f"v{v:06d}"))
        return v

    def create_if_absent(self, name: str, schema: T.StructType) -> None:
        """Create an empty keyed table with ``schema`` unless it exists."""
        if not self.has_table(name):
            self.write_version(name, self.spark.createDataFrame([], schema))

    def upsert(self, name: str, incoming: DataFrame, key: str | list[str]) -> int:
        """Replace whole rows of ``incoming`` keys and insert new keys; keep the rest.

        Set-based: the stored rows whose key is not incoming, plus the incoming rows,
        become the next version. Upserting the same rows twice gives the same table.
        """
        keys = [key] if isinstance(key, str) else list(key)
        current = self.read(name)
        kept = current.join(incoming.select(*keys), keys, "left_anti")
        return self.write_version(name, kept.unionByName(incoming.select(*current.columns)))

    def replace(self, name: str, rows: DataFrame) -> int:
        """Make ``rows`` the whole content of ``name`` (a new version)."""
        return self.write_version(name, rows)

    def keep_newest(self, name: str) -> list[str]:
        """Delete older versions of a keyed table that this process wrote; returns the others."""
        paths = [self.path(name, m) for m in self.markers(self.path(name), "v") if int(m[1:]) < self._committed(name)]
        return [path for path in paths if not self.remove_written(path)]

    # ------------------------------------------------------------ tables of loads

    def write_loads(self, name: str, rows: DataFrame) -> None:
        """Write whole loads, told apart by ``batch_id``; loads present are replaced."""
        LoadTable(self, name).write(rows)

    def read_loads(self, name: str, schema: T.StructType | str | None = None) -> DataFrame:
        """The current rows of a table of loads."""
        return LoadTable(self, name).read(schema)

    def add_entry(self, folder: str, entry: dict) -> None:
        """Add a numbered entry to a log; it appears whole or not at all."""
        number = len(self.entries(folder))
        fs, path = self._fs(f"{folder}/entry-{number:09d}")
        _, draft = self._fs(f"{folder}/_draft-{uuid.uuid4().hex}")
        out = fs.create(draft, False)
        try:
            out.write(bytearray(json.dumps(entry).encode()))
        finally:
            out.close()
        if not fs.rename(draft, path):
            raise RuntimeError(f"another writer has added {path}")

    def entries(self, folder: str) -> list[dict]:
        """The entries of a log in order. Entries never change, so each is read once."""
        to_text = self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString
        known = self._entries.setdefault(folder, [])
        while self.exists(path := f"{folder}/entry-{len(known):09d}"):
            fs, p = self._fs(path)
            stream = fs.open(p)
            try:
                known.append(json.loads(to_text(stream, "UTF-8")))
            finally:
                stream.close()
        return list(known)

    # ------------------------------------------------------------ stream epochs

    def write_epoch(self, name: str, rows: DataFrame, epoch: int) -> None:
        """Write a streaming micro-batch's rows under its epoch; a replay rewrites it."""
        rows.write.mode("overwrite").parquet(self.path(name, f"epoch={int(epoch)}"))

    def set_mark(self, folder: str, epoch: int, value: str) -> None:
        """Record a one-line value for ``epoch`` (rewritten if the epoch is replayed)."""
        fs, p = self._fs(f"{folder}/epoch={int(epoch):012d}")
        out = fs.create(p, True)
        try:
            out.writeUTF(value)
        finally:
            out.close()

    def read_mark(self, folder: str, epoch: int) -> str:
        fs, p = self._fs(f"{folder}/epoch={int(epoch):012d}")
        stream = fs.open(p)
        try:
            return stream.readUTF()
        finally:
            stream.close()

    def latest_mark(self, folder: str, before_epoch: int) -> str | None:
        """The value recorded by the latest epoch before ``before_epoch``, if any."""
        epochs = [
            int(m.split("=", 1)[1]) for m in self.markers(folder, "epoch=")
            if int(m.split("=", 1)[1]) < before_epoch
        ]
        return self.read_mark(folder, max(epochs)) if epochs else None

    def read_epochs(self, name: str, schema: str) -> DataFrame:
        p = self.path(name)
        if not self.has_data(p):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.option("basePath", p).parquet(p)
