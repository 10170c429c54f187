"""Queries that run the warehouse jobs against a store and read the result back.

Each query builds a fresh store in its own folder under the cluster's shared
checkpoint folder (``spark.checkpoint.dir``), runs the jobs on the feeds in
``data_dir`` and returns the stored table, read back lazily.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import suppress
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmart import jobs
from tripmart.entities import LOAD_ORDER, TRIPS
from tripmart.operators import curate, metrics, replay, versions
from tripmart.session import scratch_path, use_utc
from tripmart.sinks.jdbc import JdbcTarget, quote
from tripmart.sinks.store import Store
from tripmart.sources.feeds import read_feed, read_load_batches, read_table


def _store(spark: SparkSession, purpose: str) -> Store:
    use_utc(spark)
    return Store(spark, scratch_path(spark, purpose))


def raw_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trip version appended to the raw history, one partition per load; a rerun
    of a load replaces its partition. Read back after all loads.
    """
    store = _store(spark, "raw-append")
    source = jobs.FeedSource(spark, data_dir, lines=False)
    jobs.raw_append(spark, source, store, "trips")
    return store.read_loads("raw/trips").select(*TRIPS.columns, "batch_id")


def curated_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The curated trips table after upserting every trip load in order, the last
    load's passing winner replacing the whole stored row.
    """
    store = _store(spark, "curated-upsert")
    jobs.ingest(spark, jobs.FeedSource(spark, data_dir, lines=False), store, entities=["trips"])
    return jobs.curated(store, "trips")


def ingest_newer_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated trips under newer-wins upserts: an older late version never overwrites."""
    store = _store(spark, "newer-wins")
    jobs.ingest(spark, jobs.FeedSource(spark, data_dir, lines=False), store, entities=["trips"])
    return jobs.curated(store, "trips", newer_wins=True)


def curated_change_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per load, which ids the curated trips upsert inserts, updates or leaves unchanged.

    Under replace upserts the stored row before a load is the id's passing winner of
    the latest earlier load, so each (load, id) is compared with its predecessor in a
    window over the id's passing winners (at most one row per load).
    """
    rows = versions.version_rows(read_feed(spark, data_dir, TRIPS), TRIPS)
    winners = versions.newest_per_key(rows, TRIPS, partition=("batch_id", "id"))
    typed = jobs.curated_form(winners.where(curate.passes_contracts(TRIPS)), TRIPS)
    cols = curate.TYPED_TRIP_COLUMNS
    w = Window.partitionBy("id").orderBy("batch_id")
    prev = typed.withColumn("_prev", F.lag(F.struct(*cols)).over(w))
    same = F.lit(True)
    for c in cols:
        same = same & F.col("_prev").getField(c).eqNullSafe(F.col(c))
    change = F.when(F.col("_prev").isNull(), "insert").when(same, "unchanged").otherwise("update")
    return prev.select("batch_id", "id", change.alias("change"))


def revenue_adjustments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger of how each load changes past days' trips and revenue.

    A load withdraws the row that it replaces, with the day and price it had, and adds its own.
    The changes of a day add up to its final figures.
    """
    rows = versions.version_rows(read_feed(spark, data_dir, TRIPS), TRIPS)
    winners = versions.newest_per_key(rows, TRIPS, partition=("batch_id", "id"))
    typed = jobs.curated_form(winners.where(curate.passes_contracts(TRIPS)), TRIPS)
    counts = metrics.is_completed() & F.col("price").isNotNull() & F.col("created_at").isNotNull()
    money = F.col("price").cast("decimal(20,2)")
    new = typed.select(
        "id", "batch_id", F.when(counts, F.struct(F.to_date("created_at").alias("day"), money.alias("price"))).alias("new")
    )
    both = new.withColumn("old", F.lag("new").over(Window.partitionBy("id").orderBy("batch_id")))
    entries = F.array(
        F.struct("new.day", F.lit(1).alias("trips"), F.col("new.price").alias("revenue")),
        F.struct("old.day", F.lit(-1).alias("trips"), (-F.col("old.price")).alias("revenue")),
    )
    return (
        both.select("batch_id", F.inline(entries)).where("day is not null")
        .groupBy("batch_id", "day")
        .agg(F.sum("trips").alias("trips_change"), F.sum("revenue").cast("decimal(20,2)").alias("revenue_change"))
        .where("trips_change != 0 or revenue_change != 0")
    )


def stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job 2 on the curated trips left by the trip upserts: the stats table read back."""
    store = _store(spark, "stats-job")
    jobs.ingest(spark, jobs.FeedSource(spark, data_dir, lines=False), store, entities=["trips"])
    return jobs.refresh_stats(spark, store)


def ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job 1 over every load (parsed feeds, then raw JSON lines): per entity and load,
    rows appended to raw, ids upserted into curated and ids refused to quarantine.
    """
    store = _store(spark, "ingest")
    jobs.ingest(spark, jobs.FeedSource(spark, data_dir), store)
    return jobs.load_report(store)


def ingest_restart(spark: SparkSession, data_dir: str, every: int = 10) -> DataFrame:
    """Restart drill: the job is stopped after the raw append and before the curated
    write of every load whose id is a multiple of ``every`` and restarted from the
    first incomplete load. Returns each load's raw row count at the end, which equals
    its delivered rows (never twice them).
    """
    store = _store(spark, "restart")
    source = jobs.FeedSource(spark, data_dir)
    loads = sorted(set().union(*(source.loads(e) for e in LOAD_ORDER)))
    start = 0
    for stop in [b for b in loads if b % every == 0]:
        # Goes on from the load where the last run stopped, straight to the next stop.
        chunk = len([b for b in loads if start <= b <= stop])
        with suppress(jobs.LoadInterrupted):
            jobs.ingest(spark, source, store, max_loads=chunk, stop_at=stop)
        start = stop
    jobs.ingest(spark, source, store)
    return jobs.raw_counts(store)


def raw_partition_retention(spark: SparkSession, data_dir: str, days: int = 30) -> DataFrame:
    """Raw trip loads kept by a retention of ``days`` before the newest load present,
    with their row counts; older loads are removed whole.
    """
    store = _store(spark, "retention")
    jobs.raw_append(spark, jobs.FeedSource(spark, data_dir, lines=False), store, "trips")
    jobs.vacuum_raw(store, read_load_batches(spark, data_dir), days, grace_days=0, entities=["trips"])
    return jobs.raw_counts(store, ["trips"]).drop("entity")


def user_stats_as_of(spark: SparkSession, data_dir: str, load: int = 300) -> DataFrame:
    """The per-user statistics as the warehouse knew them after load ``load``."""
    feed = read_feed(spark, data_dir, TRIPS).where(F.col("batch_id") <= load)
    latest = versions.newest_per_key(versions.version_rows(feed, TRIPS), TRIPS)
    trips = curate.typed_trips(latest).select(*curate.TYPED_TRIP_COLUMNS)
    return metrics.user_stats(trips)


def busiest_user(spark: SparkSession, data_dir: str) -> str | None:
    """The user id with the most trip rows (ties: smallest id); one value."""
    top = (
        read_feed(spark, data_dir, TRIPS)
        .where(F.col("user").isNotNull())
        .groupBy("user")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("n").desc(), F.col("user").asc())
        .limit(1)
        .collect()
    )
    return top[0]["user"] if top else None


def user_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase the busiest user from every layer and return the curated trips afterwards.

    All loads are taken as one, so the curated trips hold each id's newest version.
    """
    store = _store(spark, "erasure")
    source = jobs.FeedSource(spark, data_dir, lines=False)
    jobs.ingest(spark, source, store, entities=["users", "trips"], one_load=True)
    jobs.refresh_stats(spark, store)
    victim = busiest_user(spark, data_dir)
    if victim is not None:
        jobs.erase_user(store, victim)
    return jobs.curated(store, "trips")


# Embedded, in-memory Derby ships with Spark; it lives inside the Spark JVM, so it
# stands in for a relational database in single-machine runs. Production runs pass
# their own URL and connection options to ``JdbcTarget``.
EMBEDDED_DRIVER = "org.apache.derby.jdbc.EmbeddedDriver"


def embedded_target(spark: SparkSession) -> JdbcTarget:
    url = f"jdbc:derby:memory:tripmart{uuid.uuid4().hex};create=true"
    # This database can't compare its large text columns, so filters stay in Spark.
    return JdbcTarget(spark, url, {"driver": EMBEDDED_DRIVER, "pushDownPredicate": "false"})


def jdbc_append(spark: SparkSession, data_dir: str, target: JdbcTarget | None = None) -> DataFrame:
    """Every trip load in raw text form appended to a relational table over JDBC, from
    all partitions in parallel; the table is created if absent. Read back over JDBC.
    """
    use_utc(spark)
    target = target or embedded_target(spark)
    rows = versions.normalized(read_feed(spark, data_dir, TRIPS), TRIPS)
    target.append(rows, "RAW_TRIPS")
    return target.read("RAW_TRIPS", spread_by="batch_id").select(*TRIPS.columns, "batch_id")


_CURATED_TRIPS_DDL = ", ".join(
    [
        f"{quote('id')} VARCHAR(50) NOT NULL PRIMARY KEY",
        *[f"{quote(c)} CLOB" for c in ("car", "driver", "user")],
        f"{quote('price')} DECIMAL(10,2)",
        *[f"{quote(c)} CLOB" for c in ("reason", "stops")],
        *[f"{quote(c)} TIMESTAMP" for c in ("created_at", "start_at", "updated_at")],
    ]
)


def jdbc_upsert(spark: SparkSession, data_dir: str, target: JdbcTarget | None = None) -> DataFrame:
    """The curated trips table kept in a relational database: the trip loads' passing
    winners are staged in a database table and merged by id, one transaction per load.
    Read back over JDBC with UTC wall-clock times.
    """
    use_utc(spark)
    target = target or embedded_target(spark)
    target.create_if_absent("CURATED_TRIPS", _CURATED_TRIPS_DDL)
    rows = versions.version_rows(read_feed(spark, data_dir, TRIPS), TRIPS)
    winners = versions.newest_per_key(rows, TRIPS, partition=("batch_id", "id"))
    typed = jobs.curated_form(winners.where(curate.passes_contracts(TRIPS)), TRIPS)
    target.upsert_loads(typed, "CURATED_TRIPS", "id", column_types="id VARCHAR(50)")
    stored = target.read("CURATED_TRIPS", timestamp_ntz=True, spread_by="updated_at")
    return stored.select(*curate.TYPED_TRIP_COLUMNS)


def jdbc_user_stats(spark: SparkSession, data_dir: str, target: JdbcTarget | None = None) -> DataFrame:
    """Both jobs in a relational database: every load of all entities into its raw and curated
    tables, then the per-user statistics of its curated trips, read back over JDBC.
    """
    target = target or embedded_target(spark)
    jobs.ingest_into_database(jobs.FeedSource(spark, data_dir, lines=False), target)
    return jobs.refresh_stats_in_database(target)


def _database_runs(spark: SparkSession, data_dir: str, target: JdbcTarget, entities) -> Iterator[None]:
    """The backlog of parsed loads as one run, then each load of raw lines as a run of its own."""
    backlog, lines = (jobs.FeedSource(spark, data_dir, parsed=p, lines=not p) for p in (True, False))
    jobs.ingest_into_database(backlog, target, entities, one_load=True)
    yield
    for load in sorted(set().union(*(lines.loads(e) for e in entities))):
        jobs.ingest_into_database(lines, target, entities, [load])
        yield


def jdbc_ingest_job(spark: SparkSession, data_dir: str, target: JdbcTarget | None = None) -> DataFrame:
    """Job 1 into a relational database, first the backlog, then load by load: the curated
    tables of all entities read back and stacked.
    """
    target = target or embedded_target(spark)
    for _ in _database_runs(spark, data_dir, target, LOAD_ORDER):
        pass
    return jobs.stack_entities({e: target.read(f"CURATED_{e.upper()}", timestamp_ntz=True) for e in LOAD_ORDER})


def jdbc_stats_job(spark: SparkSession, data_dir: str, target: JdbcTarget | None = None) -> DataFrame:
    """Job 2 in a relational database, after each run of job 1: users who drop out of the
    statistics keep their last stored row.
    """
    target = target or embedded_target(spark)
    for _ in _database_runs(spark, data_dir, target, ["trips"]):
        stats = jobs.refresh_stats_in_database(target)
    return stats


def ingest_complete_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job 1 that curates a load only if as many rows arrived as the source announced: per
    entity and load, rows announced and received, what they prove, and the ids curated.
    """
    store, announced = _store(spark, "complete-loads"), read_table(spark, data_dir, "load_manifest")
    jobs.ingest(spark, jobs.FeedSource(spark, data_dir), store, announced=announced)
    curated = jobs.load_report(store).select("entity", "batch_id", "upserted")
    return (
        jobs.completeness(store, announced).join(curated, ["entity", "batch_id"], "left")
        .fillna(0, ["upserted"])
        .select("entity", "batch_id", "expected_rows", "received_rows", "status", "upserted")
    )


def raw_vacuum(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the raw layer stores after a vacuum: loads older than 30 days are retired, those
    older than 37 are gone.
    """
    store = _store(spark, "raw-vacuum")
    jobs.raw_append_all(spark, jobs.FeedSource(spark, data_dir, lines=False), store)
    jobs.vacuum_raw(store, read_load_batches(spark, data_dir))
    kept, retired = (
        jobs.raw_counts(store, states=[state]).select("entity", "batch_id", F.lit(state).alias("state"), "raw_rows")
        for state in ("kept", "retired")
    )
    return kept.unionByName(retired)


def stats_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stats table after refreshing it by keyed upsert after every trip load.

    Stated set-based instead of replaying every refresh: a user in the final result
    holds the final statistics; a user who dropped out (all their completed trips
    revised away) holds the statistics of the last state that still included them,
    computed with that state's anchor. States are load positions; each load winner is
    current from its load to the next load that replaces it, and the anchor of a state
    is a range maximum over those intervals (``replay.range_max``).
    """
    use_utc(spark)
    feed = read_feed(spark, data_dir, TRIPS)
    rows = versions.version_rows(feed, TRIPS)
    winners = versions.newest_per_key(rows, TRIPS, partition=("batch_id", "id"))
    typed = jobs.curated_form(winners.where(curate.passes_contracts(TRIPS)), TRIPS)
    # One row per load of the feed (a few thousand at most): its replay position.
    loads = feed.select("batch_id").distinct().withColumn(
        "pos", F.row_number().over(Window.orderBy("batch_id")) - 1
    )
    last = loads.select(F.max("pos") + 1).scalar()
    per_id = Window.partitionBy("id").orderBy("pos")
    current = (
        typed.join(F.broadcast(loads), "batch_id")
        .withColumn("next_pos", F.coalesce(F.lead("pos").over(per_id), last))
    )
    final = current.where(F.col("next_pos") == last).select(*curate.TYPED_TRIP_COLUMNS)
    final_stats = metrics.user_stats(final)

    seen = (
        metrics.completed_by_user(current)
        .groupBy("user")
        .agg(F.max("next_pos").alias("gone_at"))
    )
    dropped = seen.where(F.col("gone_at") < last).select(
        "user", (F.col("gone_at") - 1).alias("p")
    )
    anchors = replay.range_max(
        current.select(F.col("pos").alias("lo"), F.col("next_pos").alias("hi"),
                       F.col("updated_at").alias("value")),
        dropped.select("p").distinct(),
    )
    their_trips = (
        current.join(dropped, "user")
        .where((F.col("pos") <= F.col("p")) & (F.col("p") < F.col("next_pos")))
        .join(anchors, "p")
    )
    dropped_stats = metrics.user_stats(their_trips, anchor=F.col("best"))
    store = _store(spark, "stats-upsert")
    result = final_stats.unionByName(dropped_stats)
    store.create_if_absent("stats", result.schema)
    store.upsert("stats", result, "user")
    return store.read("stats")


def quarantine_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refused ids per load, entity and broken contract after ingesting every load:
    the operational view of the curated contracts (which feed sends what bad values).
    """
    store = _store(spark, "quarantine-report")
    jobs.ingest(spark, jobs.FeedSource(spark, data_dir), store)
    parts = [
        jobs.quarantined(store, name).select("batch_id", F.explode("broken").alias("b"))
        .groupBy("batch_id", F.col("b.column_name").alias("column_name"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(name).alias("entity"), "batch_id", "column_name", "rows")
        for name in LOAD_ORDER
    ]
    return reduce(DataFrame.unionByName, parts)
