"""Reports and maintenance jobs over the landed trip lake (table ``landed_trips``).

Jobs that write (layout, backfill, compaction, merge) work in a fresh folder under the session's
checkpoint folder and return the resulting table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from eventlake.operators import approx, lake as ops
from eventlake.operators.delivery import delivered_lake_rows, delivery_errors
from eventlake.operators.trips import AddedField, classify_for_landing, land_rows
from eventlake.plans import maintenance
from eventlake.plans.delivery_reports import stored_outcomes
from eventlake.plans.landing import LakeLayout, import_lake, land_batch
from eventlake.plans.recovery import recover
from eventlake.session import checkpoint_root, new_work_dir
from eventlake.sources import lake
from eventlake.sources.landings import exists, mark
from eventlake.sources.tables import read_table, table_path
from eventlake.streaming.jobs import start_land_trips
from eventlake.streaming.sinks import finish
from eventlake.streaming.sources import RECORD_SCHEMA, table_stream


def _landed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "landed_trips")


def _fresh_layout(spark: SparkSession, purpose: str) -> LakeLayout:
    lake.ensure_database(spark, "eventlake")
    return LakeLayout.under(new_work_dir(spark, purpose), f"eventlake.{purpose}_{uuid.uuid4().hex[:10]}")


def _lake_table(spark: SparkSession, tables_dir: str, purpose: str) -> tuple[DataFrame, LakeLayout]:
    layout = _fresh_layout(spark, purpose)
    return import_lake(spark, _landed(spark, tables_dir), layout), layout


def retime(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed trips with drop-off times replayed at 1800x as arrival times."""
    rows = _landed(spark, tables_dir)
    return rows.select("trip_id", "dropoff_datetime", ops.retime(rows["dropoff_datetime"]).alias("arrival_ts"))


def backfill_trip_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two-second trip statistics recomputed from the lake with replayed arrival times."""
    return ops.backfill_trip_statistics(_landed(spark, tables_dir))


def trips_in_hour(
    spark: SparkSession, tables_dir: str, year: str = "2025", month: str = "12", day: str = "31", hour: str = "22"
) -> DataFrame:
    """Rows of one hour partition of the lake table, reading only that partition's files."""
    table, _ = _lake_table(spark, tables_dir, "trips_in_hour")
    return lake.hour_partition(table, year, month, day, hour)


def scan_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed trips file read by its path, exactly as stored."""
    return lake.scan_file(spark, table_path(tables_dir, "landed_trips"))


def preview(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """First rows of the landed trips by drop-off time, trip id, then the other columns."""
    return ops.preview(_landed(spark, tables_dir), n)


def fleet_peak(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most trips under way at once on each day, each trip counted once."""
    return ops.fleet_peak(ops.dedupe_by_trip(_landed(spark, tables_dir)))


def replay_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lake's trips written as a stream, in order of arrival, for the trip jobs to run over history."""
    stream = f"{new_work_dir(spark, 'replay_trips')}/trip_records.parquet"
    records = ops.replayed_records(_landed(spark, tables_dir))
    records.repartitionByRange("seq").sortWithinPartitions("seq").write.parquet(stream)
    return spark.read.schema(RECORD_SCHEMA).parquet(stream)


def recover_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the trip stream, then work off its error output: what became of each error record."""
    layout = _fresh_layout(spark, "recover_errors")
    land_batch(spark, read_table(spark, tables_dir, "trip_records"), layout, name="trip-stream")
    return recover(spark, layout, "first-recovery").select("seq", "shard", "outcome", *ops.LAKE_COLUMNS)


def hourly_trip_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hour partition: trips, passengers, fares, mean distance, rows missing a coordinate."""
    return ops.hourly_summary(_landed(spark, tables_dir))


def lake_null_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing values per hour partition and trip column."""
    return ops.null_counts(_landed(spark, tables_dir))


def approx_fare_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile fares per hour partition."""
    return approx.fare_quantiles(_landed(spark, tables_dir))


def dedupe_landed_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per trip id, preferring the latest partition, drop-off and fare."""
    return ops.dedupe_by_trip(_landed(spark, tables_dir))


def _latest_streamed_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One lake row per trip id of the trip stream.

    Callers read it several times; checkpointing (to the shared checkpoint folder) parses the stream once.
    """
    records = read_table(spark, tables_dir, "trip_records").select("seq", "shard", "arrival_ts", "data")
    classified = classify_for_landing(records, keep_data=False)
    landed = classified.where(classified["outcome"] == "landed")
    checkpoint_root(spark)
    return ops.latest_per_trip(landed.select("seq", "shard", "arrival_ts", *ops.LAKE_COLUMNS)).checkpoint(eager=True)


def upsert_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lake after merging newly landed trips from the trip stream by trip id."""
    return ops.upsert(_landed(spark, tables_dir), _latest_streamed_trips(spark, tables_dir))


def compact_lake(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per partition after rewriting the lake's files into large files per hour."""
    table, layout = _lake_table(spark, tables_dir, "compact_lake")
    maintenance.compact(spark, layout.table)
    return lake.partition_row_counts(spark.table(layout.table))


def lake_file_sizes(spark: SparkSession, tables_dir: str, target_file_bytes: int = lake.TARGET_FILE_BYTES) -> DataFrame:
    """Files per hour of the compacted lake and their stored sizes."""
    _, layout = _lake_table(spark, tables_dir, "lake_file_sizes")
    maintenance.compact(spark, layout.table, target_file_bytes)
    return maintenance.file_sizes(spark, layout.table)


def busy_pickup_areas(spark: SparkSession, tables_dir: str, most: int = 10) -> DataFrame:
    """The busiest pickup areas for each hour of the day."""
    return ops.busy_areas(_landed(spark, tables_dir), most)


def keep_lake(spark: SparkSession, tables_dir: str, layout: LakeLayout) -> DataFrame:
    """Bring a lake table up to date with everything that has arrived, and return it.

    Lands the stored trips and the trip stream, merges repeated trips, compacts the table, lands the trips of
    delivered batches and loads partitions. Each step leaves a mark in the table's storage, so running it again,
    also after a failure halfway, completes what is missing and changes nothing else.
    """
    lake.create_lake_table(spark, layout.table, layout.location)
    lake.append_once(_landed(spark, tables_dir), layout.table, "stored-trips")
    stream = table_stream(spark, tables_dir, "trip_records")
    finish(start_land_trips(spark, stream, layout, f"{layout.errors}-checkpoint", {"availableNow": True}))

    merged = f"{layout.location}/_landings/merged"
    if not exists(spark, merged):
        maintenance.merge_trips(spark, layout.table, _latest_streamed_trips(spark, tables_dir))
        maintenance.compact(spark, layout.table)
        mark(spark, merged)

    outcomes = stored_outcomes(read_table(spark, tables_dir, "record_batches"), read_table(spark, tables_dir, "put_faults"))
    lake.append_once(land_rows(delivered_lake_rows(outcomes)), layout.table, "delivered-batches")
    lake.write_errors_once(delivery_errors(outcomes), f"{layout.errors}-deliveries", "delivered-batches")
    lake.load_partitions(spark, layout.table)
    return spark.table(layout.table)


def maintain_trip_lake(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trip lake after landing by stream, merge, compaction and landing by batch."""
    return keep_lake(spark, tables_dir, _fresh_layout(spark, "maintain_trip_lake"))


# A field that trips carry from the new year on.
STORED_AND_FORWARDED = AddedField("store_and_fwd_flag", "string", "2026-01-01 00:00:00")


def evolve_trip_lake(spark: SparkSession, tables_dir: str, field: AddedField = STORED_AND_FORWARDED) -> DataFrame:
    """The trip lake after a payload field became a column between two runs of the landing stream."""
    layout = _fresh_layout(spark, "evolve_trip_lake")
    import_lake(spark, _landed(spark, tables_dir), layout)
    stream = table_stream(spark, tables_dir, "trip_records")
    changed = field.applies("arrival_ts")
    finish(start_land_trips(spark, stream.where(~changed), layout, f"{layout.errors}-before", {"availableNow": True}))
    lake.add_column(spark, layout.table, field)
    finish(start_land_trips(spark, stream.where(changed), layout, f"{layout.errors}-after", {"availableNow": True}))
    return spark.table(layout.table)


def load_partitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per partition that the lake table lists after a batch backfill of the trip stream."""
    layout = _fresh_layout(spark, "load_partitions")
    land_batch(spark, read_table(spark, tables_dir, "trip_records"), layout)
    return lake.partition_row_counts(spark.table(layout.table))


def land_trips_to_lake(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the trip stream into a fresh lake table in batch and read the landed rows back."""
    layout = _fresh_layout(spark, "land_trips")
    land_batch(spark, read_table(spark, tables_dir, "trip_records"), layout)
    return spark.table(layout.table)



# Reference SQL (DuckDB dialect, views named after the tables) for the lake reports.

REPLAYED_ARRIVAL_SQL = """
WITH o AS (SELECT epoch_us(TIMESTAMPTZ '2025-04-01 00:00:00+00') AS origin)
SELECT trip_id, dropoff_datetime,
  make_timestamp(origin + (epoch_us(dropoff_datetime) - origin
      - (((epoch_us(dropoff_datetime) - origin) % 1800) + 1800) % 1800) // 1800) AS arrival_ts
FROM landed_trips, o
"""

REPLAYED_TRIP_STATISTICS_SQL = """
WITH o AS (SELECT epoch_us(TIMESTAMPTZ '2025-04-01 00:00:00+00') AS origin),
r AS (
  SELECT origin + (epoch_us(dropoff_datetime) - origin
      - (((epoch_us(dropoff_datetime) - origin) % 1800) + 1800) % 1800) // 1800 AS arrival_us,
    passenger_count, total_amount
  FROM landed_trips, o
  WHERE dropoff_datetime IS NOT NULL
    AND pickup_latitude <> 0 AND pickup_longitude <> 0 AND dropoff_latitude <> 0 AND dropoff_longitude <> 0)
SELECT make_timestamp((arrival_us - (((arrival_us % 2000000) + 2000000) % 2000000))) AS window_start,
  count(*) AS trip_count, sum(passenger_count)::BIGINT AS passenger_count,
  sum(total_amount::DECIMAL(38,2))::DOUBLE AS total_amount
FROM r GROUP BY 1
"""

ONE_HOUR_PARTITION_SQL = """
SELECT * FROM landed_trips WHERE year = '2025' AND month = '12' AND day = '31' AND hour = '22'
"""

STORED_FILE_SQL = "SELECT * FROM landed_trips"

FIRST_TEN_BY_DROPOFF_SQL = """
SELECT (row_number() OVER (ORDER BY dropoff_datetime NULLS LAST, trip_id NULLS LAST,
    pickup_latitude NULLS LAST, pickup_longitude NULLS LAST, dropoff_latitude NULLS LAST,
    dropoff_longitude NULLS LAST, trip_distance NULLS LAST, passenger_count NULLS LAST,
    pickup_datetime NULLS LAST, total_amount NULLS LAST, year NULLS LAST, month NULLS LAST,
    day NULLS LAST, hour NULLS LAST) - 1)::INT AS position, *
FROM landed_trips
ORDER BY position LIMIT 10
"""

HOURLY_SUMMARY_SQL = """
SELECT year, month, day, hour, count(*) AS trips, sum(passenger_count)::BIGINT AS passengers,
  sum(total_amount::DECIMAL(38,2))::DOUBLE AS total_amount, avg(trip_distance) AS avg_distance,
  count(*) FILTER (WHERE pickup_latitude IS NULL OR pickup_longitude IS NULL
                   OR dropoff_latitude IS NULL OR dropoff_longitude IS NULL) AS null_coordinate_rows
FROM landed_trips GROUP BY ALL
"""

NULLS_PER_PARTITION_COLUMN_SQL = """
WITH p AS (
  SELECT year, month, day, hour, count(*) AS rows,
    count(*) FILTER (WHERE pickup_latitude IS NULL) AS pickup_latitude,
    count(*) FILTER (WHERE pickup_longitude IS NULL) AS pickup_longitude,
    count(*) FILTER (WHERE dropoff_latitude IS NULL) AS dropoff_latitude,
    count(*) FILTER (WHERE dropoff_longitude IS NULL) AS dropoff_longitude,
    count(*) FILTER (WHERE trip_id IS NULL) AS trip_id,
    count(*) FILTER (WHERE trip_distance IS NULL) AS trip_distance,
    count(*) FILTER (WHERE passenger_count IS NULL) AS passenger_count,
    count(*) FILTER (WHERE pickup_datetime IS NULL) AS pickup_datetime,
    count(*) FILTER (WHERE dropoff_datetime IS NULL) AS dropoff_datetime,
    count(*) FILTER (WHERE total_amount IS NULL) AS total_amount
  FROM landed_trips GROUP BY ALL)
SELECT year, month, day, hour, column_name, null_rows, rows FROM p
UNPIVOT (null_rows FOR column_name IN (pickup_latitude, pickup_longitude, dropoff_latitude,
  dropoff_longitude, trip_id, trip_distance, passenger_count, pickup_datetime, dropoff_datetime, total_amount))
"""

LATEST_ROW_PER_TRIP_SQL = """
SELECT trip_id, pickup_latitude, pickup_longitude, dropoff_latitude, dropoff_longitude, trip_distance,
       passenger_count, pickup_datetime, dropoff_datetime, total_amount, year, month, day, hour
FROM (
  SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY year DESC NULLS LAST, month DESC NULLS LAST,
      day DESC NULLS LAST, hour DESC NULLS LAST, dropoff_datetime DESC NULLS LAST, total_amount DESC NULLS LAST,
      pickup_latitude DESC NULLS LAST, pickup_longitude DESC NULLS LAST, dropoff_latitude DESC NULLS LAST,
      dropoff_longitude DESC NULLS LAST, trip_distance DESC NULLS LAST, passenger_count DESC NULLS LAST,
      pickup_datetime DESC NULLS LAST) AS r
  FROM landed_trips WHERE trip_id IS NOT NULL)
WHERE r = 1
"""

BUSIEST_AREAS_SQL = """
WITH trips AS (SELECT DISTINCT * FROM landed_trips),
areas AS (
  SELECT hour(pickup_datetime AT TIME ZONE 'UTC')::INT AS hour_of_day,
    floor(pickup_latitude::VARCHAR::DECIMAL(38,20) * 100)::INT AS lat_cell,
    floor(pickup_longitude::VARCHAR::DECIMAL(38,20) * 100)::INT AS lon_cell,
    count(*) AS trips, sum(total_amount::DECIMAL(38,2))::DOUBLE AS total_amount
  FROM trips
  WHERE pickup_datetime IS NOT NULL AND pickup_latitude <> 0 AND pickup_longitude <> 0
    AND abs(pickup_latitude) <= 90 AND abs(pickup_longitude) <= 180
  GROUP BY ALL)
SELECT hour_of_day, rank::INT AS rank, lat_cell, lon_cell, trips, total_amount FROM (
  SELECT *, row_number() OVER (PARTITION BY hour_of_day ORDER BY trips DESC, lat_cell, lon_cell) AS rank FROM areas)
WHERE rank <= 10
"""
