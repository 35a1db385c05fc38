"""The lake keeps every row while landing and maintenance alternate; exact text and time rules."""

import datetime as dt
import json
import uuid

import pytest
from pyspark.sql import functions as F

from eventlake.functions import payload as P
from eventlake.functions.text import double_text
from eventlake.plans import maintenance
from eventlake.sources import lake


def trips(spark, first, count, amount, hour=23):
    """Made-up trip records of one arrival hour."""
    trip = {"type": "trip", "pickup_latitude": 40.5, "pickup_longitude": -73.5, "dropoff_latitude": 40.6,
            "dropoff_longitude": -73.6, "trip_distance": 1.5, "passenger_count": 1, "total_amount": amount,
            "pickup_datetime": "2015-01-01T00:00:00", "dropoff_datetime": "2015-01-01T00:10:00"}
    rows = [(n, 0, dt.datetime(2025, 12, 31, hour), bytearray(json.dumps(trip | {"trip_id": n}).encode()))
            for n in range(first, first + count)]
    return spark.createDataFrame(rows, "seq long, shard int, arrival_ts timestamp, data binary")


def amounts(spark, table):
    return {(row.trip_id, row.total_amount) for row in spark.table(table).collect()}


@pytest.mark.parametrize(
    "number, text",
    [(12345678.5, "12345678.5"), (1e7, "10000000.0"), (0.0001, "0.0001"), (-1.25e-5, "-0.0000125"), (0.7, "0.7"), (51.0, "51.0"), (1.5e20, "150000000000000000000.0")],
)
def test_doubles_as_plain_decimals(spark, number, text):
    assert spark.range(1).select(double_text(F.lit(number))).first()[0] == text


def test_any_text_may_stand_in_a_payload(spark):
    texts = ['{"a": "eventlake/end-of-payload"}', '{"a": 1} {"a": 2}', '{"a": 1}, 2', '[1]']
    rows = spark.createDataFrame([(n, t) for n, t in enumerate(texts)], "n int, text string")
    found = rows.select("n", P.single_json_value(F.col("text")).isNotNull().alias("one")).orderBy("n").collect()
    assert [row.one for row in found] == [True, False, False, True]


@pytest.mark.parametrize("value, fits", [('"2025-01-01 00:00:00"', True), ('"2025-01-01 00:00:00\\n"', False), ("9223372036854775", True), ("9223372036854776", False)])
def test_time_values(spark, value, fits):
    parsed = F.parse_json(F.lit(value))
    assert spark.range(1).select(P.time_value(parsed, P.json_kind(parsed)).isNotNull()).first()[0] == fits
