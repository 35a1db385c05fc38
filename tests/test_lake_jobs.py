"""Landing, partition registration, pruning, compaction, merge and dedupe on a real lake folder."""

from __future__ import annotations

import collections
import os
import uuid

from pyspark.sql import functions as F

from eventlake.functions.text import PARTITION_COLUMNS
from eventlake.operators.trips import classify_for_landing, land_rows
from eventlake.plans import lake_reports
from eventlake.sources import lake


def rows_of(df):
    return collections.Counter(tuple(r) for r in df.select(*lake.LAKE_SCHEMA.fieldNames()).collect())


def test_hour_filter_prunes_partitions(spark, sf001):
    table = lake_reports.trips_in_hour(spark, sf001)
    plan = table._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan or "partitionFilters" in plan.lower()
    assert table.select("year", "month", "day", "hour").distinct().collect() == [("2025", "12", "31", "22")]


def test_load_partitions_totals(spark, sf001):
    counts = lake_reports.load_partitions(spark, sf001)
    landed = land_rows(classify_for_landing(spark.read.parquet(f"{sf001}/trip_records.parquet")))
    assert counts.agg(F.sum("row_count")).first()[0] == landed.count()
    assert all(len(r.month) == 2 and len(r.hour) == 2 for r in counts.collect())
    assert set(PARTITION_COLUMNS) <= set(counts.columns)


def test_upsert_matches_brute_force(spark, data_root):
    import pyarrow.parquet as pq

    import brute_force as B

    tables = f"{data_root}/sf0.01"
    columns = ["trip_id", "total_amount", "year", "month", "day", "hour"]
    result = collections.Counter(tuple(r) for r in lake_reports.upsert_trips(spark, tables).select(*columns).collect())
    latest = {}
    for row in pq.read_table(f"{tables}/trip_records.parquet").to_pylist():
        if B.land_outcome(row["data"])[0] != "landed":
            continue
        values = B.convert(row["data"])
        if values["trip_id"] is None:
            continue
        key = (row["arrival_ts"], row["seq"])
        if values["trip_id"] not in latest or key > latest[values["trip_id"]][0]:
            ts = row["arrival_ts"]
            latest[values["trip_id"]] = (key, (values["trip_id"], values["total_amount"], f"{ts:%Y}", f"{ts:%m}", f"{ts:%d}", f"{ts:%H}"))
    want = collections.Counter(v for _, v in latest.values())
    for r in pq.read_table(f"{tables}/landed_trips.parquet").to_pylist():
        if r["trip_id"] is None or r["trip_id"] not in latest:
            want[tuple(r[c] for c in columns)] += 1
    assert result == want
