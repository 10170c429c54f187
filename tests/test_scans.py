"""Lenient JSON-lines scans and the damage report against a brute-force reading of
each line with Python's json module."""

from __future__ import annotations

import datetime as dt
import json
import re

import duckdb
import pytest
from pyspark.sql import functions as F

from tripmart.entities import ENTITIES
from tripmart.plans import curated
from tripmart.sources import json_lines

_TS = re.compile(r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?( UTC|Z|[+-]\d{2}:\d{2})$")


def _ts(v):
    if not isinstance(v, str) or not _TS.match(v):
        return None
    text = v.replace(" UTC", "+00:00").replace("Z", "+00:00").replace(" ", "T", 1)
    return dt.datetime.fromisoformat(text).astimezone(dt.timezone.utc).replace(tzinfo=None)


def _text(v):
    if v is None or isinstance(v, (dict, list)):
        return None if v is None else json.dumps(v, separators=(",", ":"))
    return v if isinstance(v, str) else json.dumps(v)


def _lines(data_dir, prefix):
    path = f"{data_dir}/feed_lines.parquet"
    return duckdb.sql(f"SELECT line_id, batch_id, file_name, line FROM '{path}'").fetchall() \
        if prefix is None else duckdb.sql(
            f"SELECT line_id, batch_id, file_name, line FROM '{path}' "
            f"WHERE starts_with(file_name, '{prefix}')").fetchall()


def _obj(line):
    try:
        o = json.loads(line)
    except ValueError:
        return None
    return o if isinstance(o, dict) else None


@pytest.mark.parametrize("entity", ["cars", "drivers", "users", "trips"])
def test_scan_text_and_time_fields(spark, odd_dir, entity):
    e = ENTITIES[entity]
    got = {r.line_id: r for r in getattr(curated, f"scan_{entity}")(spark, odd_dir).collect()}
    lines = [x for x in _lines(odd_dir, e.file_prefix) if x[3] != ""]
    assert set(got) == {x[0] for x in lines}
    for line_id, batch_id, _, line in lines:
        row, o = got[line_id], _obj(line)
        assert row.batch_id == batch_id
        for f in e.schema.fields:
            v = None if o is None else o.get(f.name)
            if f.dataType.typeName() == "string":
                assert row[f.name] == _text(v), (line_id, f.name)
            elif f.dataType.typeName() == "timestamp":
                want = _ts(v)
                have = row[f.name]
                assert have == want, (line_id, f.name, v, have)


def test_scan_malformed_matches_brute_force(spark, odd_dir):
    got = sorted((r.line_id, r.entity, r.field, r.problem)
                 for r in curated.scan_malformed(spark, odd_dir).collect())
    want = []
    for line_id, _, file_name, line in _lines(odd_dir, None):
        if line == "":
            continue
        entity = file_name.split("/", 1)[0]
        o = _obj(line)
        if o is None:
            want.append((line_id, entity, "*", "broken"))
            continue
        for f in ENTITIES[entity].schema.fields:
            v = o.get(f.name)
            if v is None:
                continue
            kind = f.dataType.typeName()
            bad = (kind == "timestamp" and _ts(v) is None) or (kind == "array" and not isinstance(v, list))
            if bad:
                want.append((line_id, entity, f.name, "bad_value"))
    assert got == sorted(want)


def test_times_are_read_in_the_stated_forms_only(spark, tmp_path):
    """Made-up lines: other time texts are NULL in the scan and reported as damage."""
    good = ["2026-06-28 10:00:00.123 UTC", "2026-06-28 10:00:00", "2026-06-28T12:00:00+02:00", "2026-06-28T10:00:00Z"]
    bad = ["2026", "12:30", "2026-06-28", "10:00:00 Europe/Madrid", "2026-06-28 10:00:00 Europe/Madrid", "2026-13-40 10:00:00"]
    texts = [json.dumps({"id": str(i), "updated_at": t}) for i, t in enumerate([*good, *bad])] + ['{"id": "n", "updated_at": 2026}']
    lines = spark.createDataFrame([(i, 477, "users/x/1.jsonl", t) for i, t in enumerate(texts)], "line_id long, batch_id long, file_name string, line string")
    times = [r.updated_at for r in json_lines.scan_entity(lines, "users").orderBy("line_id").collect()]
    assert all(t is not None and t.hour == 10 for t in times[:4])
    assert times[4:] == [None] * 7
    found = json_lines.malformed_fields(lines).collect()
    assert sorted((r.line_id, r.field, r.problem) for r in found) == [(i, "updated_at", "bad_value") for i in range(4, 11)]
    (tmp_path / "users.jsonl").write_text("\n".join(texts))
    files = json_lines.read_json_files(spark, str(tmp_path), "users")
    assert files.where("updated_at is not null").count() == 4 and files.count() == len(texts)


def test_field_types_of_made_up_lines(spark):
    lines = [
        ("users/a", 1, '{"id": "u", "name": null, "Name": 1, "email": ["x"], "x.y": {"a": 1}}'),
        ("users/a", 2, '{"id": 5, "name": "A", "email": "e", "mobile_num": true, "x.y": 1.5e3}'),
        *[("users/a", 3, text) for text in ("", "{broken", "[1]", "null", '"text"')],
    ]
    rows = json_lines.field_types(spark.createDataFrame(lines, "file_name string, batch_id long, line string")).collect()
    got = {(r.field, r.json_type): (r.lines, r.first_batch, r.last_batch, r.status) for r in rows}
    assert {r.entity for r in rows} == {"users"}
    absent = {(f, "missing"): (2, 1, 2, "ok") for f in ("locale", "created_at", "updated_at")}
    assert got == absent | {
        ("id", "string"): (1, 1, 1, "ok"), ("id", "number"): (1, 2, 2, "retyped"),
        ("name", "null"): (1, 1, 1, "ok"), ("name", "string"): (1, 2, 2, "ok"), ("Name", "number"): (1, 1, 1, "undeclared"),
        ("email", "array"): (1, 1, 1, "retyped"), ("email", "string"): (1, 2, 2, "ok"),
        ("mobile_num", "missing"): (1, 1, 1, "ok"), ("mobile_num", "boolean"): (1, 2, 2, "retyped"),
        ("x.y", "object"): (1, 1, 1, "undeclared"), ("x.y", "number"): (1, 2, 2, "undeclared"),
    }


def test_time_with_a_line_break_is_refused(spark):
    texts = [("2026-06-28 10:00:00 UTC",), ("2026-06-28 10:00:00 UTC\n",), ("2026-06-28T10:00:00Z\r",)]
    times = spark.createDataFrame(texts, "t string").select(json_lines.read_time(F.col("t")).isNull().alias("refused"))
    assert [r.refused for r in times.collect()] == [False, True, True]
