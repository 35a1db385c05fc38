"""Schema discovery and drift tracking against a row-by-row reading of the payloads."""

from __future__ import annotations

import collections
import datetime as dt

import pyarrow.parquet as pq
import pytest

import brute_force as B
from eventlake.operators import schema
from eventlake.operators.trips import DECLARED_FIELDS


def objects(path):
    for row in pq.read_table(path).to_pylist():
        _, doc = B.decode(row["data"])
        if isinstance(doc, dict):
            yield row, doc


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_discover_schema(spark, data_root, folder):
    path = f"{data_root}/{folder}/trip_records.parquet"
    stats = collections.defaultdict(lambda: {"records": 0, "nulls": 0, "kinds": set(), "len": None, "min": None, "max": None})
    for _, doc in objects(path):
        for key, value in doc.items():
            s = stats[key]
            s["records"] += 1
            kind = B.kind(value)
            s["kinds"].add(kind)
            s["nulls"] += kind == "null"
            if kind == "string":
                s["len"] = max(s["len"] or 0, len(value))
            if kind in ("integer", "decimal"):
                s["min"] = float(value) if s["min"] is None else min(s["min"], float(value))
                s["max"] = float(value) if s["max"] is None else max(s["max"], float(value))
    got = {r.field: r for r in schema.discover_schema(spark.read.parquet(path)).collect()}
    assert set(got) == set(stats)
    for key, s in stats.items():
        r = got[key]
        assert (r.records, r.nulls, r.kinds, r.max_length) == (s["records"], s["nulls"], sorted(s["kinds"]), s["len"]), key
        assert r.min_number == pytest.approx(s["min"]) and r.max_number == pytest.approx(s["max"]), key


def test_objects_are_searched_for_long_numbers_before_they_are_taken_apart(spark):
    records = spark.createDataFrame([(b'{"a": 1}',)], "data binary")
    # The plan is printed from its last step to its first.
    plan = schema.discover_schema(records)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count(schema.LONG_NUMBER) == 1
    assert plan.index("Generate explode") < plan.index(schema.LONG_NUMBER)
    assert plan.count("schemaOfVariant(") == 1


def test_discover_schema_of_odd_payloads(spark):
    # Payloads made up for the test: repeated, without keys, not objects, not UTF-8, and none at all.
    payloads = [
        b'{"a": 12345678901234567890, "b": "x"}', b'{"a": 12345678901234567890, "b": "x"}', b'{"a": "long", "a": null, "": [1]}',
        b"{}", b"[1]", b"", b'{"a": 1', b'{"c": "\xff"}', None,
    ]
    found = schema.discover_schema(spark.createDataFrame([(payload,) for payload in payloads], "data binary")).collect()
    assert {tuple(row[:2]) + (row.nulls, *row.kinds, row.max_length, row.min_number, row.max_number) for row in found} == {
        ("a", 3, 1, "integer", "null", None, 12345678901234567890.0, 12345678901234567890.0),
        ("b", 2, 0, "string", 1, None, None),
        ("", 1, 0, "array", None, None, None),
    }


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_unexpected_fields(spark, data_root, folder):
    path = f"{data_root}/{folder}/trip_records.parquet"
    want = collections.defaultdict(lambda: [0, None])
    for row, doc in objects(path):
        hour = row["arrival_ts"].replace(tzinfo=None, minute=0, second=0, microsecond=0)
        for key, value in doc.items():
            if key in DECLARED_FIELDS:
                continue
            w = want[(hour, key)]
            w[0] += 1
            if isinstance(value, str):
                w[1] = max(w[1] or 0, len(value))
    got = {(r.hour_start, r.field): [r.records, r.max_length] for r in schema.unexpected_fields(spark.read.parquet(path)).collect()}
    assert got == dict(want)
