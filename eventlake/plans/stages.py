"""The streaming SQL application as named stages: typed tables that read each other and answer SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.operators.trips import TRIP_COLUMNS, clean_trips
from eventlake.operators.windows import trip_statistics
from eventlake.session import new_work_dir
from eventlake.sources.tables import read_table

SOURCE = "seq bigint, shard int, partition_key string, arrival_ts timestamp, data binary"
CLEANED = "seq bigint, arrival_ts timestamp, " + ", ".join(f"{name} {kind}" for name, kind in TRIP_COLUMNS)
STATISTICS = "window_start timestamp, trip_count bigint, passenger_count bigint, total_amount double"

ROWS_PER_MINUTE_SQL = """
WITH passed AS (
  SELECT 'source_sql_stream_001' AS stage, arrival_ts AS time FROM source_sql_stream_001
  UNION ALL SELECT 'cleaned_trips', arrival_ts FROM cleaned_trips
  UNION ALL SELECT 'trip_statistics', window_start FROM trip_statistics)
SELECT stage, date_trunc('minute', time) AS minute_start, count(*) AS row_count FROM passed GROUP BY ALL
"""


def declare_stage(spark: SparkSession, name: str, columns: str, rows: DataFrame, store: bool = False) -> None:
    """Make `rows` readable in SQL under `name`, with exactly the declared columns and types.

    A missing column or a type that would lose values is an error. A stage that several others read can be
    stored once (in the checkpoint folder).
    """
    declared = spark.createDataFrame([], columns).schema
    typed = rows.to(declared)
    if store:
        path = f"{new_work_dir(spark, 'stage')}/{name}"
        typed.write.parquet(path)
        typed = spark.read.schema(declared).parquet(path)
    typed.createOrReplaceTempView(name)


def declare_trip_stages(spark: SparkSession, records: DataFrame) -> None:
    """The application's three stages: the records, the trips that pass the SQL rule, and their statistics."""
    declare_stage(spark, "source_sql_stream_001", SOURCE, records)
    declare_stage(spark, "cleaned_trips", CLEANED, clean_trips(spark.table("source_sql_stream_001")), store=True)
    declare_stage(spark, "trip_statistics", STATISTICS, trip_statistics(spark.table("cleaned_trips")))


def query_stages(spark: SparkSession, tables_dir: str, sql: str = ROWS_PER_MINUTE_SQL) -> DataFrame:
    """The answer to `sql` over the stages; by default, the rows that pass each stage per minute."""
    declare_trip_stages(spark, read_table(spark, tables_dir, "trip_records"))
    return spark.sql(sql)
