"""The payload rules on hand-built records and, row by row, against a brute-force reading."""

from __future__ import annotations

import datetime as dt
import re

import pyarrow.parquet as pq
import pytest

import brute_force as B
from eventlake.operators import trips as TR

# Made-up trip payloads for the tests; the coordinates and ids are invented.
VALID = (
    '{"type": "trip", "trip_id": 1, "pickup_latitude": 40.7, "pickup_longitude": -73.9, '
    '"dropoff_latitude": 40.8, "dropoff_longitude": -73.8, "trip_distance": 1.5, "passenger_count": 2, '
    '"pickup_datetime": "2025-04-01T00:13:50.041856", "dropoff_datetime": "2025-04-01 00:20:31Z", '
    '"total_amount": 12.05}'
)


def with_field(name: str, value: str | None) -> str:
    """VALID with one field replaced (None removes it)."""
    import json

    doc = json.loads(VALID)
    if value is None:
        doc.pop(name)
        return json.dumps(doc)
    text = json.dumps(doc)
    old = f'"{name}": {json.dumps(doc[name])}'
    return text.replace(old, f'"{name}": {value}')


CASES = [
    # (payload, handler decision, land outcome, counted by the SQL rule)
    (VALID, "keep", "landed", True),
    (with_field("pickup_longitude", "0"), "drop", "dropped", False),
    (with_field("pickup_latitude", "0.0"), "drop", "dropped", False),
    (with_field("dropoff_latitude", "-0.0"), "drop", "dropped", False),
    (with_field("dropoff_longitude", "null"), "keep", "landed", False),
    (with_field("dropoff_longitude", '"0"'), "keep", "error", False),
    (with_field("pickup_longitude", "false"), "drop", "dropped", False),
    (with_field("pickup_longitude", "true"), "keep", "error", False),
    (with_field("pickup_longitude", None), "error", "error", False),
    (with_field("type", '"Trip"'), "drop", "dropped", False),
    (with_field("type", '"trip "'), "drop", "dropped", False),
    (with_field("type", None), "error", "error", False),
    (with_field("trip_id", None), "error", "error", True),
    (with_field("trip_id", '"1"'), "keep", "error", False),
    (with_field("passenger_count", '"two"'), "keep", "error", False),
    (with_field("passenger_count", "2.0"), "keep", "error", False),
    (with_field("dropoff_datetime", "1743466831000"), "keep", "landed", True),
    (with_field("dropoff_datetime", '"2025-02-30 00:00:00"'), "keep", "error", False),
    (with_field("total_amount", '"12.05"'), "keep", "error", False),
    (VALID + VALID, "error", "error", False),
    (VALID + " trailing", "error", "error", False),
    ("  \n" + VALID + "\n", "keep", "landed", True),
    ("[" + VALID + "]", "error", "error", False),
    ('"trip"', "error", "error", False),
    ("red", "error", "error", False),
    ("", "error", "error", False),
    (VALID[:-30], "error", "error", False),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rules_match_brute_force(spark, data_root, folder):
    path = f"{data_root}/{folder}/trip_records.parquet"
    records = spark.read.parquet(path)
    decided = TR.handler_decision(TR.decode_trips(records))
    classified = TR.classify_for_landing(records)
    spark_rows = {
        (r.seq, r.shard, bytes(r.data)): r
        for r in decided.select("seq", "shard", "data", "decision", TR.sql_counted(decided).alias("counted")).collect()
    }
    outcomes = {(r.seq, r.shard, bytes(r.data)): (r.outcome, r.reason) for r in classified.select("seq", "shard", "data", "outcome", "reason").collect()}
    kinds = {(r.seq, r.shard): r.payload_kind for r in TR.decode_records(records).collect()}
    for row in pq.read_table(path).to_pylist():
        key = (row["seq"], row["shard"], row["data"])
        assert spark_rows[key].decision == B.handler(row["data"])[0], row["data"][:120]
        assert spark_rows[key].counted == B.sql_counted(row["data"]), row["data"][:120]
        assert outcomes[key] == B.land_outcome(row["data"]), row["data"][:120]
        assert kinds[(row["seq"], row["shard"])] == B.payload_kind(row["data"])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_landed_values_match_brute_force(spark, data_root, folder):
    path = f"{data_root}/{folder}/trip_records.parquet"
    landed = TR.classify_for_landing(spark.read.parquet(path)).where("outcome = 'landed'")
    got = sorted(
        (tuple(r[c] for c in TR.TRIP_COLUMN_NAMES) for r in landed.select(*TR.TRIP_COLUMN_NAMES).collect()), key=repr
    )
    want = []
    for row in pq.read_table(path).to_pylist():
        if B.land_outcome(row["data"])[0] == "landed":
            values = B.convert(row["data"])
            want.append(tuple(values[c] for c in TR.TRIP_COLUMN_NAMES))
    assert got == sorted(want, key=repr)


def test_kind_of_each_field_is_found_once(spark):
    """Finding a value's kind is costly, so the plan must not repeat it for every rule that needs it."""
    shown = "spark.sql.debug.maxToStringFields"
    before = spark.conf.get(shown)
    spark.conf.set(shown, "10000")
    try:
        decoded = TR.decode_trips(spark.range(1).selectExpr("cast(string(id) as binary) AS data"))
        plan = decoded._jdf.queryExecution().optimizedPlan().toString()
    finally:
        spark.conf.set(shown, before)
    assert plan.count(".schemaOfVariant(") == len(TR.DECLARED_FIELDS)


@pytest.mark.parametrize("added", [(), (TR.AddedField("store_and_fwd_flag", "string", "2026-01-01 00:00:00"),)])
def test_generated_methods_are_short_enough_to_be_compiled(spark, capsys, added):
    """Java runs methods of over 8,000 bytes without compiling them, which made decoding slow."""
    records = spark.range(1).selectExpr("id AS seq", "1 AS shard", "current_timestamp() AS arrival_ts", "cast(string(id) as binary) AS data")
    TR.classify_for_landing(records, added=added).explain("codegen")
    sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) <= 8000
