"""Error recovery, replay of the lake as a stream, trips under way, failed trips and suspect fares."""

from __future__ import annotations

import collections
import datetime as dt
import json
import uuid

import pytest
from pyspark.sql import functions as F

from eventlake.operators import fares, schema
from eventlake.operators.trips import TRIP_COLUMN_NAMES, classify_for_landing, clean_trips, land_rows
from eventlake.plans import recovery
from eventlake.session import new_work_dir
from eventlake.sources import lake

ARRIVED = dt.datetime(2026, 1, 1, 0, 30)
TRIP = {
    "type": "trip", "trip_id": 7, "pickup_latitude": 40.5, "pickup_longitude": -73.5, "dropoff_latitude": 40.25,
    "dropoff_longitude": -73.25, "trip_distance": 2.5, "passenger_count": 1, "total_amount": 12.5,
}


def without(name, **more):
    return {**{k: v for k, v in TRIP.items() if k != name}, **more}


def counted(df, columns=None):
    return collections.Counter(tuple(r) for r in df.select(*(columns or df.columns)).collect())


def test_wrong_fares_are_suspect(spark, data_root):
    path = f"{new_work_dir(spark, 'fares-test')}/trips"
    hit = F.pmod(F.xxhash64("seq"), F.lit(100)) == 0
    wrong = F.when(F.col("seq") % 2 == 0, -F.col("total_amount")).otherwise(100 * F.col("total_amount"))
    trips = clean_trips(spark.read.parquet(f"{data_root}/sf0.01/trip_records.parquet"))
    trips.withColumn("changed", hit).withColumn("total_amount", F.when(hit, wrong).otherwise(F.col("total_amount"))).write.parquet(path)
    trips = spark.read.parquet(path)
    judged = fares.suspect_fares(trips).where("suspect is not null").withColumn("changed", hit)
    share = {r.changed: r.share for r in judged.groupBy("changed").agg(F.avg(F.col("suspect").cast("int")).alias("share")).collect()}
    assert share[True] >= 0.95 and share[False] <= 0.01
    miss = judged.where("not changed").select(F.median(F.abs(F.col("expected_amount") / F.col("total_amount") - 1))).first()[0]
    assert miss <= 0.1
    again = fares.suspect_fares(trips.repartition(7))
    assert counted(again) == counted(fares.suspect_fares(trips))


def test_suspect_fares_without_usable_trips(spark):
    columns = "seq long, trip_id long, total_amount double, trip_distance double, pickup_datetime timestamp, dropoff_datetime timestamp"
    rows = [(1, 1, None, 1.0, ARRIVED, ARRIVED), (2, 1, 1.0, float("nan"), ARRIVED, ARRIVED), (3, None, 5.0, 1.0, None, ARRIVED)]
    assert counted(fares.suspect_fares(spark.createDataFrame(rows, columns)), ["expected_amount", "suspect"]) == {(None, None): 3}
    assert fares.suspect_fares(spark.createDataFrame([], columns)).count() == 0
    same = spark.createDataFrame([(1, 1, 5.0, 1.0, ARRIVED, ARRIVED)] * 3, columns)
    assert counted(fares.suspect_fares(same), ["expected_amount", "suspect"]) == {(5.0, False): 3}
