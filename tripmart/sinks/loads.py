"""Tables of many loads that grow by whole writes and are never rewritten in place.

Each write is a *run* with a folder of its own, ``<table>/run=<n>``, and counts once an entry
in ``<table>/_log`` says so. The entry names the loads it holds and the source files they came
from. Readers take the loads whose rows are current:

- a load written again replaces its earlier rows, if it holds one of the same files or
  names none;
- a load written from other files adds to them;
- a retired load is hidden, but can be restored until it is removed.

A write that fails leaves the table as it was. One writer per table at a time is assumed. The
log holds one short entry per run, load and file, never rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: A write of more loads than this is sorted by load first.
MANY_LOADS = 50

#: Tasks put their files in place themselves. A run counts only once it is logged, so the
#: second move of all files at its end isn't needed.
IN_PLACE = {"mapreduce.fileoutputcommitter.algorithm.version": "2"}

KEPT, RETIRED, REPLACED, REMOVED = "kept", "retired", "replaced", "removed"


@dataclass
class Part:
    """The rows of one load that one run wrote."""

    run: int
    load: int
    files: frozenset[str]
    stored: bool
    state: str = KEPT


class LoadTable:
    """One table of loads in a store. With ``folders``, each load has a folder of its own, so
    it can be deleted alone; without, small loads share files.
    """

    def __init__(self, store, name: str, folders: bool = True):
        self.store, self.folders = store, folders
        self.path = store.path(name)

    # ------------------------------------------------------------ log

    def parts(self) -> list[Part]:
        """All loads of all runs, in writing order, with their present state."""
        parts: list[Part] = []
        for entry in self.store.entries(f"{self.path}/_log"):
            if "state" in entry:
                chosen = {tuple(p) for p in entry["parts"]}
                for part in parts:
                    if (part.run, part.load) in chosen:
                        part.state = entry["state"]
                continue
            loads = {int(load): frozenset(files) for load, files in entry["loads"].items()}
            for part in parts:
                if part.load in loads and part.state in (KEPT, RETIRED):
                    files = loads[part.load]
                    if not files or not part.files or files & part.files:
                        part.state = REPLACED
            stored = set(entry["stored"])
            parts += [Part(entry["run"], load, files, load in stored) for load, files in loads.items()]
        return parts

    def files(self) -> dict[int, set[str]]:
        """The source files whose rows were written, by load, whatever became of the rows."""
        found: dict[int, set[str]] = {}
        for part in self.parts():
            found.setdefault(part.load, set()).update(part.files)
        return found

    def mark(self, state: str, parts: Iterable[Part]) -> None:
        """Retire parts, keep them again or declare them removed."""
        if chosen := [[p.run, p.load] for p in parts]:
            self.store.add_entry(f"{self.path}/_log", {"state": state, "parts": chosen})

    # ------------------------------------------------------------ rows

    def write(
        self, rows: DataFrame, loads: Mapping[int, Iterable[str]] | None = None, by_load: bool = False
    ) -> None:
        """Write ``rows`` as a new run.

        ``loads`` gives the source files of each load written, also of those without rows. By
        default the loads are those found in the rows, each of them whole. Rows that were read
        from such a table lie ``by_load`` already and needn't be moved.
        """
        run = len(self.store.entries(f"{self.path}/_log"))
        while self.store.exists(path := f"{self.path}/run={run}"):  # left by a write that failed
            run += 1
        self.store.written(path)
        if self.folders:
            if not by_load and (loads is None or len(loads) > MANY_LOADS):
                # Tasks then hold few loads each, and a large load still spreads over several.
                tasks = int(self.store.spark.conf.get("spark.sql.shuffle.partitions"))
                rows = rows.repartitionByRange(tasks, "batch_id", F.xxhash64(*rows.columns))
            rows.write.options(**IN_PLACE).partitionBy("batch_id").parquet(path)
            stored = sorted(int(m.split("=")[1]) for m in self.store.markers(path, "batch_id="))
        else:
            rows.write.options(**IN_PLACE).parquet(path)
            stored = sorted(loads)
        named = {load: sorted(files) for load, files in loads.items()} if loads is not None else dict.fromkeys(stored, [])
        self.store.add_entry(f"{self.path}/_log", {"run": run, "loads": named, "stored": stored})

    def read(
        self, schema: T.StructType | str | None = None, states: Iterable[str] = (KEPT,), loads: Iterable[int] | None = None
    ) -> DataFrame:
        """The current rows with their ``batch_id``, of ``loads`` if given.

        ``schema`` is that of the result if nothing is stored; without it, that is an error.
        """
        states, only = set(states), None if loads is None else set(loads)
        runs: dict[int, tuple[list[Part], list[Part]]] = {}
        for part in self.parts():
            wanted = part.state in states and (only is None or part.load in only)
            if part.stored:
                runs.setdefault(part.run, ([], []))[not wanted].append(part)
        paths, hidden = [], []
        for run, (current, others) in runs.items():
            if current and others and self.folders:
                paths += [f"{self.path}/run={run}/batch_id={p.load}" for p in current]
            elif current:
                paths.append(f"{self.path}/run={run}")
                if others:
                    hidden.append((F.col("run") == run) & F.col("batch_id").isin([p.load for p in others]))
        if not paths:
            if schema is None:
                raise FileNotFoundError(f"no rows under {self.path}")
            return self.store.spark.createDataFrame([], schema)
        rows = self.store.spark.read.option("basePath", self.path).parquet(*paths)
        if hidden:
            rows = rows.where(~reduce(lambda a, b: a | b, hidden))
        columns = [c for c in rows.columns if c not in ("run", "batch_id")]
        return rows.select(*columns, F.col("batch_id").cast("long").alias("batch_id"))

    def delete_unread(self) -> list[str]:
        """Delete the files of replaced and removed loads, as far as this process wrote them.

        Returns the folders that hold such loads but come from earlier processes. They are no
        longer read; deleting them is left to whoever runs the warehouse.
        """
        runs: dict[int, list[Part]] = {}
        for part in self.parts():
            if part.stored:
                runs.setdefault(part.run, []).append(part)
        paths = []
        for run, parts in runs.items():
            gone = [p for p in parts if p.state in (REPLACED, REMOVED)]
            if len(gone) == len(parts):
                paths.append(f"{self.path}/run={run}")
            elif self.folders:
                paths += [f"{self.path}/run={run}/batch_id={p.load}" for p in gone]
        return [path for path in paths if not self.store.remove_written(path)]
