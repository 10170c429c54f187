"""The warehouse's two jobs and the maintenance tasks around them.

``ingest`` (job 1) takes the files that a source has and the store has not: every row goes to
the raw layer, then each load's newest version per id to the history, with the contracts it
breaks. The curated tables are read from the history: per id, the passing row of the latest
load. So a load costs its own size, and late loads and late files fall into their place
whenever they arrive. ``refresh_stats`` (job 2) recomputes the per-user statistics from the
curated trips and upserts them. Both run alone and repeatedly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmart.entities import ENTITIES, LOAD_ORDER, TRIPS, Entity
from tripmart.operators import curate, metrics, versions
from tripmart.session import ensure_checkpoint_dir, use_utc
from tripmart.sinks.jdbc import JdbcTarget
from tripmart.sinks.loads import KEPT, REMOVED, RETIRED, LoadTable
from tripmart.sinks.store import Store
from tripmart.sources import json_lines
from tripmart.sources.feeds import read_feed, read_feed_lines, table_path

#: Source files by load.
Files = Mapping[int, Iterable[str]]


def _stacked(parts: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


class LoadInterrupted(RuntimeError):
    """Raised when a run is stopped on purpose between the raw and curated writes."""


class FeedSource:
    """Loads as delivered: parsed feed tables and not-yet-parsed JSON-lines files."""

    def __init__(self, spark: SparkSession, data_dir: str, parsed: bool = True, lines: bool = True):
        self.spark = use_utc(spark)
        self.data_dir = data_dir
        self.parsed = parsed
        self.lines = lines and _exists(spark, table_path(data_dir, "feed_lines"))
        self._frames: dict[str, list[DataFrame]] = {}
        self._loads: dict[str, list[set[int]]] = {}

    def _parts(self, e: Entity) -> list[DataFrame]:
        if e.name not in self._frames:
            parts = [read_feed(self.spark, self.data_dir, e)] if self.parsed else []
            if self.lines:
                scanned = json_lines.scan_entity(read_feed_lines(self.spark, self.data_dir), e)
                parts.append(scanned.select(*e.input_columns, "batch_id"))
            self._frames[e.name] = parts
        return self._frames[e.name]

    def _part_loads(self, e: Entity) -> list[set[int]]:
        """Ids of the loads in each part (few ids, whatever the rows)."""
        if e.name not in self._loads:
            self._loads[e.name] = [
                {r.batch_id for r in part.select("batch_id").distinct().collect()} for part in self._parts(e)
            ]
        return self._loads[e.name]

    def loads(self, entity: str) -> list[int]:
        """Ids of the loads that hold rows of ``entity``, in order."""
        return sorted(set().union(*self._part_loads(ENTITIES[entity])))

    def files(self, entity: str) -> dict[int, set[str]]:
        """The files that hold rows of ``entity``, by load. Here a load is one delivery."""
        return {load: {"feed"} for load in self.loads(entity)}

    def read(self, entity: Entity, files: Files) -> DataFrame:
        """The rows of some files."""
        return self.rows(entity, list(files))

    def rows(self, entity: Entity | str, loads: Sequence[int] | None = None) -> DataFrame:
        """Schema columns plus ``batch_id`` of the entity's rows in ``loads``."""
        e = ENTITIES[entity] if isinstance(entity, str) else entity
        parts = self._parts(e)
        if loads is None:
            return _stacked(parts)
        held = [part for part, found in zip(parts, self._part_loads(e)) if found & set(loads)]
        return _stacked(held or parts).where(F.col("batch_id").isin(list(loads)))


class JsonFileSource(FeedSource):
    """Loads as JSON-lines files, ``<folder>/<entity>/<load>/<file>``.

    A load's folder is named by its hour, such as ``20260628T06``; its digits are the load
    id. An entity without a folder has no loads.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder, parsed=False, lines=False)

    def files(self, entity: str) -> dict[int, set[str]]:
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.data_dir}/{entity}/*/*")
        fs = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        found: dict[int, set[str]] = {}
        for status in fs.globStatus(path) or []:
            load, name = str(status.getPath()).split("/")[-2:]
            if not name.startswith(("_", ".")):
                found.setdefault(int("".join(filter(str.isdigit, load))), set()).add(f"{load}/{name}")
        return found

    def loads(self, entity: str) -> list[int]:
        return sorted(self.files(entity))

    def read(self, entity: Entity, files: Files) -> DataFrame:
        paths = [f"{self.data_dir}/{entity.name}/{name}" for names in files.values() for name in sorted(names)]
        if not paths:
            return self.spark.createDataFrame([], entity.schema).withColumn("batch_id", F.lit(None).cast("long"))
        load = F.regexp_replace(F.element_at(F.split("_metadata.file_path", "/"), -2), r"\D", "")
        lines = self.spark.read.text(paths).select("value", load.cast("long").alias("batch_id"))
        return json_lines.parse_lines(lines, entity, "value").select(*entity.input_columns, "batch_id")

    def rows(self, entity: Entity | str, loads: Sequence[int] | None = None) -> DataFrame:
        e = ENTITIES[entity] if isinstance(entity, str) else entity
        return self.read(e, {b: names for b, names in self.files(e.name).items() if loads is None or b in loads})


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p))


def curated_form(winners: DataFrame, entity: Entity) -> DataFrame:
    """Winners in the curated table's form: typed trips, text for the other entities."""
    if entity.name == TRIPS.name:
        return curate.typed_trips(winners).select(*curate.TYPED_TRIP_COLUMNS, "batch_id")
    return versions.times_as_text(winners, entity).select(*entity.columns, "batch_id")


def raw_table(store: Store, entity: str) -> LoadTable:
    """Every delivered row in text form."""
    return LoadTable(store, f"raw/{entity}")


def history_table(store: Store, entity: str) -> LoadTable:
    """Each load's newest version per id, with the contracts it breaks."""
    return LoadTable(store, f"history/{entity}", folders=False)


def _history(store: Store, e: Entity, loads: Iterable[int] | None = None) -> DataFrame:
    empty = store.spark.createDataFrame([], e.schema).withColumn("batch_id", F.lit(0).cast("long"))
    schema = versions.version_rows(empty, e).withColumn("broken", curate.broken_contracts(e)).schema
    return history_table(store, e.name).read(schema, loads=loads)


def curated(store: Store, entity: str, newer_wins: bool = False) -> DataFrame:
    """The curated table: one row per id, replaced whole by each load that holds the id.

    The latest load counts, whatever the order of arrival. With ``newer_wins`` a load only
    replaces rows that aren't newer, by the second.
    """
    e = ENTITIES[entity]
    first = [F.date_trunc("second", e.version_column).desc()] if newer_wins else []
    last = Window.partitionBy("id").orderBy(*first, F.col("batch_id").desc())
    passing = _history(store, e).where(F.size("broken") == 0).drop("broken")
    rows = passing.withColumn("_r", F.row_number().over(last)).where("_r = 1").drop("_r")
    return curated_form(rows, e).drop("batch_id")


def quarantined(store: Store, entity: str) -> DataFrame:
    """Rows that the curated table refuses, with the contracts they break."""
    return _history(store, ENTITIES[entity]).where(F.size("broken") > 0)


def stack_entities(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Curated tables of several entities under each other, with ``entity`` in front.

    Columns that an entity lacks are NULL; times are UTC wall-clock values.
    """
    columns = dict.fromkeys(c for e in ENTITIES.values() for c in e.columns if c not in TRIPS.time_columns)
    times = [F.col(c).cast("timestamp_ntz").alias(c) for c in TRIPS.time_columns]
    rows = reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True),
        (table.withColumn("entity", F.lit(name)) for name, table in tables.items()),
    )
    return rows.select("entity", *columns, *times)


def _each(ents: list[Entity], work: Callable[[Entity], DataFrame | None]) -> list:
    """Run ``work`` for every entity concurrently; Spark schedules the jobs side by side.

    Results come back in entity order; the first failure is raised.
    """
    with ThreadPoolExecutor(max_workers=len(ents)) as pool:
        return list(pool.map(work, ents))


def _curate(store: Store, source: FeedSource, e: Entity, files: Files, one_load: bool) -> None:
    """Add the newest versions in ``files`` to the history.

    A load that has some already is judged again as a whole: the newest version of all its
    files is the newest of each file's newest.
    """
    table = history_table(store, e.name)
    earlier = table.files()
    rows = versions.version_rows(source.read(e, files), e)
    if again := [load for load in files if load in earlier]:
        rows = rows.unionByName(_history(store, e, again).drop("broken"))
    winners = versions.newest_per_key(rows, e, partition=("id",) if one_load else ("batch_id", "id"))
    table.write(
        winners.withColumn("broken", curate.broken_contracts(e)),
        {load: {*names, *earlier.get(load, ())} for load, names in files.items()},
    )


def ingest(
    spark: SparkSession,
    source: FeedSource,
    store: Store,
    entities: Iterable[str] = LOAD_ORDER,
    max_loads: int | None = None,
    stop_at: int | None = None,
    announced: DataFrame | None = None,
    one_load: bool = False,
) -> list[int]:
    """Job 1: load what ``source`` has and ``store`` has not, file by file.

    Returns the loads it looked at; ``load_report`` tells what became of them. ``max_loads``
    takes the first loads only. ``stop_at`` interrupts the run between the raw append and the curated write of that
    load (for restart drills); the next run takes it again and replaces its raw rows.

    With ``announced(entity, batch_id, expected_rows)``, a load stays in raw only until as
    many rows have arrived as were announced; each run looks at the held loads again.
    ``one_load`` treats the whole run as one load, for a backlog whose order doesn't matter.
    """
    ents = [ENTITIES[name] for name in entities]
    waiting = {}
    for e in ents:
        done = history_table(store, e.name).files()
        new = {load: set(names) - done.get(load, set()) for load, names in source.files(e.name).items()}
        waiting[e.name] = {load: names for load, names in new.items() if names}
    pending = sorted(set().union(*waiting.values()))[:max_loads]
    taken = {name: {b: f for b, f in files.items() if b in set(pending)} for name, files in waiting.items()}

    def land(e: Entity) -> None:
        table, files = raw_table(store, e.name), taken[e.name]
        if announced is not None:  # held loads lie in raw already
            held = table.files()
            files = {load: names for load, names in files.items() if names - held.get(load, set())}
        if files:
            table.write(versions.normalized(source.read(e, files), e), files)

    _each(ents, land)
    ready = {name: {b for b in files if stop_at not in pending or b < stop_at} for name, files in taken.items()}
    if announced is not None:
        status = completeness(store, announced, [e.name for e in ents]).where("status = 'complete'")
        complete = {(r.entity, r.batch_id) for r in status.where(F.col("batch_id").isin(pending)).collect()}
        ready = {name: {b for b in loads if (name, b) in complete} for name, loads in ready.items()}

    def work(e: Entity) -> None:
        if files := {load: taken[e.name][load] for load in ready[e.name]}:
            _curate(store, source, e, files, one_load)

    _each(ents, work)
    if stop_at in pending:
        raise LoadInterrupted(f"stopped after the raw append of load {stop_at}")
    return pending


def raw_counts(store: Store, entities: Iterable[str] = LOAD_ORDER, states: Sequence[str] = (KEPT,)) -> DataFrame:
    """Rows in the raw layer: ``entity, batch_id, raw_rows``."""
    return _stacked(
        raw_table(store, name).read("batch_id long", states)
        .groupBy("batch_id").agg(F.count(F.lit(1)).alias("raw_rows"))
        .select(F.lit(name).alias("entity"), "batch_id", "raw_rows")
        for name in entities
    )


def completeness(store: Store, announced: DataFrame, entities: Iterable[str] = LOAD_ORDER) -> DataFrame:
    """Compare the rows received with those announced: ``entity, batch_id, expected_rows,
    received_rows, status``.

    Announcements of one load add up; a missing one or a NULL count proves nothing.
    """
    known = F.count("expected_rows") == F.count(F.lit(1))
    expected = announced.groupBy("entity", "batch_id").agg(F.when(known, F.sum("expected_rows")).alias("expected_rows"))
    received = raw_counts(store, entities).withColumnRenamed("raw_rows", "received_rows")
    wanted, got = F.col("expected_rows"), F.col("received_rows")
    status = (
        F.when(wanted.isNull(), "unproven").when(got < wanted, "short").when(got > wanted, "excess").otherwise("complete")
    )
    return (
        expected.where(F.col("entity").isin(list(entities)))
        .join(received, ["entity", "batch_id"], "full")
        .withColumn("received_rows", F.coalesce("received_rows", F.lit(0)))
        .withColumn("status", status)
    )


def load_report(store: Store) -> DataFrame:
    """Per entity and load: rows in raw, ids curated and ids refused."""
    judged = _stacked(
        _history(store, ENTITIES[name]).groupBy("batch_id").agg(
            F.count_if(F.size("broken") == 0).alias("upserted"), F.count_if(F.size("broken") > 0).alias("quarantined")
        ).select(F.lit(name).alias("entity"), "*")
        for name in LOAD_ORDER
    )
    return raw_counts(store).join(judged, ["entity", "batch_id"], "left").fillna(0, ["upserted", "quarantined"])


def compact(store: Store, entity: str) -> None:
    """Join the history's many small writes into one; the curated table stays the same."""
    table = history_table(store, entity)
    table.write(_history(store, ENTITIES[entity]), table.files())
    table.delete_unread()


def refresh_stats(spark: SparkSession, store: Store, overwrite: bool = False) -> DataFrame:
    """Job 2: recompute per-user statistics from the stored curated trips and save them.

    By default the stats table is upserted by user, so users absent from the new result
    keep their stored row; ``overwrite`` replaces the whole table instead.
    """
    use_utc(spark)
    ensure_checkpoint_dir(spark)
    # Read twice: for the anchor and for the statistics. Routes and the like needn't be moved.
    trips = curated(store, TRIPS.name).select("user", "driver", "price", "reason", "updated_at")
    stats = metrics.user_stats(trips.checkpoint())
    store.create_if_absent("stats", stats.schema)
    if overwrite:
        store.replace("stats", stats)
    else:
        store.upsert("stats", stats, "user")
    store.keep_newest("stats")
    return store.read("stats")


def ingest_into_database(
    source: FeedSource, target: JdbcTarget, entities: Iterable[str] = LOAD_ORDER,
    loads: Sequence[int] | None = None, one_load: bool = False,
) -> None:
    """Job 1 into a relational database: tables ``RAW_<ENTITY>`` and ``CURATED_<ENTITY>``.

    The given loads (all of the source by default) are one run. Its raw rows are written first
    and replace those of the same loads. Then the curated tables of all entities change in one
    transaction, so a run that fails leaves them as they were and can be repeated. Each load's
    newest versions count and the last load wins; with ``one_load``, the run's newest do.
    """
    curated_rows = []
    for e in (ENTITIES[name] for name in entities):
        rows = versions.version_rows(source.rows(e, loads), e)
        target.merge([(versions.times_as_text(rows, e), f"RAW_{e.name.upper()}", "batch_id")])
        winners = versions.newest_per_key(rows, e, partition=("id",) if one_load else ("batch_id", "id"))
        passing = curated_form(winners.where(curate.passes_contracts(e)), e)
        last = Window.partitionBy("id").orderBy(F.col("batch_id").desc())
        newest = passing.withColumn("_r", F.row_number().over(last)).where("_r = 1").drop("_r", "batch_id")
        curated_rows.append((newest, f"CURATED_{e.name.upper()}", "id"))
    target.merge(curated_rows)


def refresh_stats_in_database(target: JdbcTarget) -> DataFrame:
    """Job 2 in a relational database: per-user statistics of its curated trips, upserted by user."""
    use_utc(target.spark)
    ensure_checkpoint_dir(target.spark)
    trips = target.read("CURATED_TRIPS", timestamp_ntz=True, spread_by="updated_at")
    stats = metrics.user_stats(trips.checkpoint())
    target.merge([(stats, "USER_STATS", "user")])
    return target.read("USER_STATS", timestamp_ntz=True).select(*stats.columns)


def raw_append(spark: SparkSession, source: FeedSource, store: Store, entity: str = "trips",
               loads: Sequence[int] | None = None) -> DataFrame:
    """Append (or, for loads already present, replace) loads in the raw layer."""
    e = ENTITIES[entity]
    table = raw_table(store, entity)
    table.write(versions.normalized(source.rows(e, loads), e))
    return table.read()


def raw_append_all(spark: SparkSession, source: FeedSource, store: Store) -> None:
    """``raw_append`` of every entity."""
    _each(list(ENTITIES.values()), lambda e: raw_append(spark, source, store, e.name))


def vacuum_raw(store: Store, calendar: DataFrame, keep_days: int = 30, grace_days: int = 7,
               entities: Sequence[str] = LOAD_ORDER) -> list[str]:
    """Retire and remove old raw loads by when they were received, whatever their rows' age.

    Days count back from the newest load present. Loads older than ``keep_days`` are retired:
    hidden, but ``restore_raw`` brings them back until the next vacuum. After ``grace_days``
    more they are removed for good. Loads that ``calendar(batch_id, received_at)`` doesn't
    know stay. Returns folders of earlier processes that are no longer read and left to delete.
    """
    present = {
        name: [p for p in raw_table(store, name).parts() if p.stored and p.state in (KEPT, RETIRED)] for name in entities
    }
    loads = sorted({p.load for parts in present.values() for p in parts})
    dated = calendar.where(F.col("batch_id").isin(loads))
    age = F.timestamp_diff("SECOND", F.col("received_at"), dated.select(F.max("received_at")).scalar())
    seconds = {r.batch_id: r.age for r in dated.select("batch_id", age.alias("age")).collect()}
    day, left = 86400, []
    for name, parts in present.items():
        table, old = raw_table(store, name), lambda p, days: seconds.get(p.load, 0) > days * day
        table.mark(RETIRED, [p for p in parts if p.state == KEPT and old(p, keep_days)])
        table.mark(REMOVED, [p for p in parts if old(p, keep_days + grace_days)])
        left += table.delete_unread()
    return left


def restore_raw(store: Store, entity: str, loads: Iterable[int]) -> None:
    """Show retired raw loads again."""
    table, wanted = raw_table(store, entity), set(loads)
    table.mark(KEPT, [p for p in table.parts() if p.state == RETIRED and p.load in wanted])


def erase_user(store: Store, user_id: str) -> list[str]:
    """Remove one user from every layer: their rows of users, their trips and their statistics.

    Raw loads that hold the user are written anew without them, as is the history. Other rows
    stay as they are, retired loads stay retired. Returns folders of earlier processes that
    still hold the user: they are no longer read, but this library doesn't delete them.
    """
    left = []
    for name, column in (("users", "id"), ("trips", "user")):
        theirs, e = F.col(column) == user_id, ENTITIES[name]
        others, table = F.col(column).isNull() | ~theirs, raw_table(store, name)
        files = table.files()
        for state in (KEPT, RETIRED):
            rows = table.read(f"{column} string, batch_id long", [state])
            touched = {r.batch_id: files[r.batch_id] for r in rows.where(theirs).select("batch_id").distinct().collect()}
            if touched:
                before = len(table.parts())
                table.write(rows.where(others & F.col("batch_id").isin(list(touched))), touched, by_load=True)
                if state == RETIRED:
                    table.mark(RETIRED, table.parts()[before:])
        left += table.delete_unread()
        if (history := history_table(store, name)).parts():
            history.write(_history(store, e).where(others), history.files())
            left += history.delete_unread()
    if store.has_table("stats"):
        stats = store.read("stats")
        store.replace("stats", stats.where(F.col("user").isNull() | (F.col("user") != user_id)))
        left += store.keep_newest("stats")
    return left
