"""Store-backed jobs: results against reference SQL and the store's guarantees."""

from __future__ import annotations

import json
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from compare import assert_same
from tripmart import jobs
from tripmart.entities import ENTITIES
from tripmart.plans import warehouse
from tripmart.plans.warehouse_sql import LOAD_COMPLETENESS_SQL, warehouse_sql
from tripmart.session import scratch_path
from tripmart.sinks import loads
from tripmart.sinks.store import Store

FAST = ["curated_upsert", "ingest_newer_wins", "curated_change_set", "stats_job",
        "user_stats_as_of", "raw_append", "jdbc_append", "jdbc_upsert",
        "raw_partition_retention", "user_erasure", "stats_upsert", "revenue_adjustments", "raw_vacuum"]


@pytest.mark.parametrize("name", FAST)
def test_matches_reference_sql(spark, small_dir, name):
    assert_same(getattr(warehouse, name)(spark, small_dir), small_dir, warehouse_sql()[name])


def _rows(store, name):
    return sorted(tuple(r) for r in store.read(name).collect())


def test_failed_write_leaves_table_unchanged(spark, scratch_dir):
    store = Store(spark, scratch_dir)
    good = spark.createDataFrame([("a", 1), ("b", 2)], "id string, v int")
    store.create_if_absent("t", good.schema)
    store.upsert("t", good, "id")
    before = _rows(store, "t")
    # made-up failing input: assert_true raises while the new version is written
    bad = spark.createDataFrame([("a", 0)], "id string, v int").select(
        "id", F.expr("assert_true(v > 0)").cast("int").alias("v"))
    with pytest.raises(Exception):
        store.upsert("t", bad, "id")
    assert _rows(store, "t") == before


def test_upserting_twice_equals_once(spark, scratch_dir):
    store = Store(spark, scratch_dir)
    base = spark.createDataFrame([("a", 1), ("b", 2)], "id string, v int")
    store.create_if_absent("t", base.schema)
    store.upsert("t", base, "id")
    incoming = spark.createDataFrame([("b", 3), ("c", 4)], "id string, v int")
    store.upsert("t", incoming, "id")
    once = _rows(store, "t")
    store.upsert("t", incoming, "id")
    assert _rows(store, "t") == once == [("a", 1), ("b", 3), ("c", 4)]


def test_rerun_replaces_only_its_load(spark, scratch_dir):
    store = Store(spark, scratch_dir)
    first = spark.createDataFrame([("x", 1), ("y", 1), ("z", 2)], "id string, batch_id long")
    store.write_loads("raw/t", first)
    again = spark.createDataFrame([("w", 1)], "id string, batch_id long")
    store.write_loads("raw/t", again)
    got = sorted((r.id, r.batch_id) for r in store.read_loads("raw/t").collect())
    assert got == [("w", 1), ("z", 2)]


def _curated(store, name):
    return sorted(map(str, jobs.curated(store, name).collect()))


def test_restart_keeps_each_load_once(spark, small_dir, scratch_dir):
    """After a stop and a restart, all tables equal those of a run without a stop."""
    source = jobs.FeedSource(spark, small_dir, parsed=False)
    stopped, whole = Store(spark, f"{scratch_dir}/stopped"), Store(spark, f"{scratch_dir}/whole")
    loads = jobs.ingest(spark, source, whole)
    with pytest.raises(jobs.LoadInterrupted):
        jobs.ingest(spark, source, stopped, stop_at=loads[2])
    assert set(jobs.history_table(stopped, "trips").files()) == set(loads[:2])
    assert jobs.ingest(spark, source, stopped) == loads[2:]
    assert sorted(jobs.raw_counts(stopped).collect()) == sorted(jobs.raw_counts(whole).collect())
    for name in ENTITIES:
        assert _curated(stopped, name) == _curated(whole, name)


def test_ingest_report_adds_up(spark, small_dir):
    report = warehouse.ingest_job(spark, small_dir)
    rows = {(r.entity, r.batch_id): r for r in report.collect()}
    source = jobs.FeedSource(spark, small_dir)
    for e in ("cars", "drivers", "users", "trips"):
        feed = source.rows(e)
        key = "_id" if e == "cars" else "id"
        counts = {r.batch_id: r["count"] for r in feed.groupBy("batch_id").count().collect()}
        ids = {r.batch_id: r.n for r in feed.where(f"{key} is not null and updated_at is not null")
               .groupBy("batch_id").agg(F.countDistinct(key).alias("n")).collect()}
        for b, n in counts.items():
            r = rows[(e, b)]
            assert r.raw_rows == n
            assert r.upserted + r.quarantined == ids.get(b, 0)


def test_quarantine_report_counts_broken_contracts(spark, small_dir):
    from tripmart.entities import ENTITIES
    from tripmart.operators import curate, versions

    got = {r.entity: r.n for r in warehouse.quarantine_report(spark, small_dir)
           .groupBy("entity").agg(F.sum("rows").alias("n")).collect()}
    source = jobs.FeedSource(spark, small_dir)
    for name, e in ENTITIES.items():
        rows = versions.version_rows(source.rows(e), e)
        winners = versions.newest_per_key(rows, e, partition=("batch_id", "id"))
        expected = curate.contract_violations(versions.times_as_text(winners, e), e).count()
        assert got.get(name, 0) == expected


def test_no_load_is_lost(spark, scratch_dir):
    """Made-up loads: one entity first, then all, and a load that arrives after later ones."""
    def source(loads):
        found = jobs.FeedSource(spark, scratch_dir, lines=False)
        found._parts = lambda e: [_made_up_rows(spark, e, loads)]
        return found

    store = Store(spark, scratch_dir + "/store")
    jobs.ingest(spark, source([1, 3]), store, entities=["users"])
    jobs.ingest(spark, source([1, 3]), store, entities=["users", "drivers"])
    jobs.ingest(spark, source([1, 2, 3]), store, entities=["users", "drivers"])
    for name in ("users", "drivers"):
        assert sorted(r.id for r in jobs.curated(store, name).collect()) == ["k1", "k2", "k3"]
        raw = store.read_loads(f"raw/{name}")
        assert sorted(r.batch_id for r in raw.collect()) == [1, 2, 3]
        assert dict(raw.dtypes)["batch_id"] == "bigint"


def _made_up_rows(spark, e, loads):
    rows = spark.createDataFrame([(b, f"k{b}") for b in loads], "batch_id long, id string")
    for f in e.schema:
        if f.name != "id":
            value = F.lit("2026-05-01 10:00:00") if f.dataType.typeName() == "timestamp" else F.lit(None)
            rows = rows.withColumn(f.name, value.cast(f.dataType))
    return rows


def _stored_text(folder):
    """All Parquet rows under a folder, read or not."""
    files = [os.path.join(at, f) for at, _, names in os.walk(folder) for f in names if f.endswith(".parquet")]
    return " ".join(str(pq.read_table(f, partitioning=None).to_pylist()) for f in files)


def test_vacuum_hides_restores_and_removes_loads(spark, scratch_dir):
    """Made-up loads received 0, 33 and 40 days before the newest, and one the calendar doesn't know."""
    store = Store(spark, scratch_dir)
    rows = spark.createDataFrame([(f"row-{b}", b) for b in (1, 2, 3, 9)], "id string, batch_id long")
    calendar = spark.sql(
        "SELECT * FROM VALUES (1L, timestamp'2026-05-01'), (2L, timestamp'2026-05-08'), (3L, timestamp'2026-06-10')"
        " AS t(batch_id, received_at)"
    )
    store.write_loads("raw/users", rows)
    read = lambda: sorted(r.id for r in jobs.raw_table(store, "users").read("id string, batch_id long").collect())
    for _ in range(2):
        assert jobs.vacuum_raw(Store(spark, scratch_dir), calendar) == []
        assert read() == ["row-3", "row-9"]
    assert "row-1" not in _stored_text(scratch_dir) and "row-2" in _stored_text(scratch_dir)
    jobs.restore_raw(store, "users", [1, 2])
    assert read() == ["row-2", "row-3", "row-9"]
    store.write_loads("raw/users", rows.where("batch_id = 1"))
    assert read() == ["row-1", "row-2", "row-3", "row-9"]


def test_vacuum_spares_files_of_earlier_processes(spark, scratch_dir, monkeypatch):
    rows = spark.createDataFrame([("x", 1), ("y", 2)], "id string, batch_id long")
    Store(spark, scratch_dir).write_loads("raw/users", rows)
    monkeypatch.setattr("tripmart.sinks.store._WRITTEN", set())
    table = jobs.raw_table(Store(spark, scratch_dir), "users")
    table.mark("removed", [p for p in table.parts() if p.load == 1])
    assert [p.rsplit("/", 1)[1] for p in table.delete_unread()] == ["batch_id=1"]
    assert [r.id for r in table.read().collect()] == ["y"] and "'x'" in _stored_text(scratch_dir)


def test_erasing_leaves_raw_rows_in_their_loads(spark, small_dir, scratch_dir, monkeypatch):
    monkeypatch.setattr(loads, "MANY_LOADS", 0)
    store = Store(spark, scratch_dir)
    jobs.ingest(spark, jobs.FeedSource(spark, small_dir, lines=False), store, entities=["trips"], max_loads=3)
    raw = jobs.raw_table(store, "trips")
    user = raw.read().where("user is not null").first().user
    kept = raw.read().where(F.col("user").isNull() | (F.col("user") != user)).count()
    moved = []
    monkeypatch.setattr(type(spark.range(1)), "repartitionByRange", lambda frame, *_: moved.append(1) or frame)
    jobs.erase_user(store, user)
    assert raw.read().count() == kept and not moved


def test_erased_user_leaves_the_disk(spark, small_dir, scratch_dir):
    """The store is opened again; the user had a retired load too."""
    source = jobs.FeedSource(spark, small_dir, lines=False)
    store = Store(spark, scratch_dir)
    loads = jobs.ingest(spark, source, store, entities=["users", "trips"], max_loads=15)
    jobs.refresh_stats(spark, store)
    user = jobs.curated(store, "trips").groupBy("user").count().orderBy(F.desc("count")).first().user
    raw = jobs.raw_table(store, "trips")
    raw.mark("retired", [p for p in raw.parts() if p.load == loads[0]])
    before = jobs.raw_counts(store).count()
    kept = [r for r in _curated(store, "trips") if user not in r]
    assert user in _stored_text(scratch_dir)
    assert jobs.erase_user(Store(spark, scratch_dir), user) == []
    assert user not in _stored_text(scratch_dir)
    again = Store(spark, scratch_dir)
    assert _curated(again, "trips") == kept and jobs.raw_counts(again).count() >= before - 15
    assert {p.load for p in raw.parts() if p.state == "retired"} == {loads[0]}


def test_database_holds_all_entities_and_stats(spark, small_dir):
    """Repeating the jobs changes nothing, and the statistics equal those of the Parquet store."""
    from tripmart.operators import metrics

    target = warehouse.embedded_target(spark)
    for _ in range(2):
        got = warehouse.jdbc_user_stats(spark, small_dir, target)
    want = metrics.user_stats(warehouse.curated_upsert(spark, small_dir))
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))
    for e in ("cars", "drivers", "users", "trips"):
        raw = target.read(f"RAW_{e.upper()}", spread_by="batch_id")
        assert raw.count() == jobs.FeedSource(spark, small_dir, lines=False).rows(e).count()
        ids = target.read(f"CURATED_{e.upper()}").select("id")
        assert 0 < ids.count() == ids.distinct().count()


def test_only_complete_loads_are_curated(spark, small_dir):
    got = warehouse.ingest_complete_loads(spark, small_dir).cache()
    assert_same(got.drop("upserted"), small_dir, LOAD_COMPLETENESS_SQL)
    whole = {(r.entity, r.batch_id): r.upserted for r in warehouse.ingest_job(spark, small_dir).collect()}
    for r in got.collect():
        assert r.upserted == (whole.get((r.entity, r.batch_id), 0) if r.status == "complete" else 0)


def test_database_runs_equal_the_store(spark, odd_dir):
    """The backlog as one load, then the raw lines load by load, in a database and in files."""
    store = Store(spark, scratch_path(spark, "test"))
    jobs.ingest(spark, jobs.FeedSource(spark, odd_dir, lines=False), store, one_load=True)
    jobs.ingest(spark, jobs.FeedSource(spark, odd_dir, parsed=False), store)
    want = jobs.stack_entities({name: jobs.curated(store, name) for name in ENTITIES})
    got = warehouse.jdbc_ingest_job(spark, odd_dir)
    assert got.dtypes == want.dtypes
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))


DAY = "2026-06-28 10:00:0{} UTC"


def _write_users(spark, folder, file, *users):
    """A made-up file of users: id, name and the second of the update."""
    lines = [json.dumps({"id": i, "name": n, "updated_at": DAY.format(t)}) for i, n, t in users]
    os.makedirs(os.path.dirname(f"{folder}/users/{file}"), exist_ok=True)
    with open(f"{folder}/users/{file}", "w") as out:
        out.write("\n".join([*lines, "{broken", ""]))


def test_later_files_and_late_loads_fall_into_place(spark, scratch_dir):
    files, store = f"{scratch_dir}/files", Store(spark, f"{scratch_dir}/store")

    def run():
        loads = jobs.ingest(spark, jobs.JsonFileSource(spark, files), store)
        return loads, {r.id: r.name for r in jobs.curated(store, "users").collect()}

    _write_users(spark, files, "20260628T06/a.jsonl", ("u1", "Ana", 3), ("u2", "Bo", 3), ("u4", "D", 1))
    assert run() == ([2026062806], {"u1": "Ana", "u2": "Bo", "u4": "D"})
    # A further file of a load: its newer version counts, its older one doesn't.
    _write_users(spark, files, "20260628T06/b.jsonl", ("u1", "Ana B", 4), ("u2", "old", 2), ("u4", "x" * 51, 2))
    assert run() == ([2026062806], {"u1": "Ana B", "u2": "Bo"})
    _write_users(spark, files, "20260628T18/a.jsonl", ("u1", "Ana C", 5))
    assert run() == ([2026062818], {"u1": "Ana C", "u2": "Bo"})
    # A load that comes late doesn't undo the one after it.
    _write_users(spark, files, "20260628T12/a.jsonl", ("u1", "late", 9), ("u2", "Bo B", 9), ("u3", "Cy", 9))
    assert run() == ([2026062812], {"u1": "Ana C", "u2": "Bo B", "u3": "Cy"})
    assert run()[0] == []
    counts = {r.batch_id: r.raw_rows for r in jobs.raw_counts(store, ["users"]).collect()}
    assert counts == {2026062806: 8, 2026062812: 4, 2026062818: 2}
    before = _curated(store, "users")
    jobs.compact(store, "users")
    assert _curated(store, "users") == before
    assert len(os.listdir(f"{scratch_dir}/store/history/users")) == 2  # one run and the log


def test_incomplete_loads_wait_in_raw(spark, scratch_dir):
    files, store = f"{scratch_dir}/files", Store(spark, f"{scratch_dir}/store")
    announced = spark.createDataFrame(
        [("users", 1, 2), ("users", 1, 1), ("users", 2, 2), ("users", 3, None), ("users", 5, 4)],
        "entity string, batch_id long, expected_rows long",
    )

    def run():
        jobs.ingest(spark, jobs.JsonFileSource(spark, files), store, ["users"], announced=announced)
        status = {r.batch_id: (r.received_rows, r.status) for r in jobs.completeness(store, announced, ["users"]).collect()}
        return status, sorted(r.id for r in jobs.curated(store, "users").collect())

    for load in (1, 2, 3, 4):  # each file ends in a broken line, which counts as a row
        _write_users(spark, files, f"{load}/a", (f"u{load}", "A", 1))
    status = {1: (2, "short"), 2: (2, "complete"), 3: (2, "unproven"), 4: (2, "unproven"), 5: (0, "short")}
    assert run() == (status, ["u2"])
    assert run() == (status, ["u2"])
    with open(f"{files}/users/1/b", "w") as out:
        out.write(json.dumps({"id": "u9", "updated_at": DAY.format(1)}))
    assert run() == (status | {1: (3, "complete")}, ["u1", "u2", "u9"])


def test_json_files_reach_the_database(spark, scratch_dir):
    _write_users(spark, scratch_dir, "20260628T06/a", ("u1", "Ana", 1), ("u2", "Bo", 1))
    _write_users(spark, scratch_dir, "20260628T12/a", ("u1", "Ana B", 1))
    source = jobs.JsonFileSource(spark, scratch_dir)
    assert source.loads("users") == [2026062806, 2026062812] and source.loads("cars") == []
    target = warehouse.embedded_target(spark)
    jobs.ingest_into_database(source, target)
    assert {r.id: r.name for r in target.read("CURATED_USERS").collect()} == {"u1": "Ana B", "u2": "Bo"}
    assert target.read("RAW_USERS").count() == 5
