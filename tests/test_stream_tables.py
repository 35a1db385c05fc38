"""Late records, restored streams, named stages and the whole lake against plain versions."""

import collections
import datetime as dt
import uuid

import pytest
from pyspark.errors import AnalysisException

from eventlake.operators import streams
from eventlake.operators.trips import classify_for_landing
from eventlake.plans import stages, stream_files, trip_reports


def rows_of(df):
    return collections.Counter(tuple(bytes(v) if isinstance(v, bytearray) else v for v in row) for row in df.collect())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_a_stream_is_restored_byte_for_byte(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    original = rows_of(spark.read.parquet(f"{tables}/trip_records.parquet").select("seq", "shard", "partition_key", "arrival_ts", "data"))
    assert rows_of(stream_files.restore_stream(spark, tables)) == original
    assert rows_of(stream_files.restore_stream(spark, tables, "orc", {"compression": "zlib"})) == original


def test_stages_keep_their_laws_and_answer_sql(spark, sf001):
    found = {(row.stage, row.minute_start): row.row_count for row in stages.query_stages(spark, sf001).collect()}
    trips = spark.sql("SELECT date_trunc('minute', window_start), sum(trip_count) FROM trip_statistics GROUP BY 1")
    assert {minute: n for (stage, minute), n in found.items() if stage == "cleaned_trips"} == dict(map(tuple, trips.collect()))
    assert all(n <= found["source_sql_stream_001", minute] for (_, minute), n in found.items())
    assert all(n <= 30 for (stage, _), n in found.items() if stage == "trip_statistics")
    assert rows_of(spark.table("cleaned_trips")) == rows_of(trip_reports.clean_trips(spark, sf001))
    assert rows_of(spark.table("trip_statistics")) == rows_of(trip_reports.trip_statistics(spark, sf001))
    with pytest.raises(AnalysisException):
        stages.declare_stage(spark, "wrong", "n int", spark.createDataFrame([("text",)], "n string"))
