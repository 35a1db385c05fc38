"""Reports over the raw trip stream table ``trip_records``.

Each function takes (spark, tables_dir) and returns a DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.operators import approx, fares, schema, streams, trips, windows
from eventlake.operators.anomaly import shingle
from eventlake.session import new_work_dir
from eventlake.sources.tables import read_table

# Start position used by the read-from-start report.
DEFAULT_START = "2026-01-01 00:00:00"


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "trip_records")


def statistics_unordered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips, passengers and exact fares per 2-second arrival window, in no particular order."""
    cleaned = trips.clean_trips(_records(spark, tables_dir), keep=["arrival_ts"])
    return windows.trip_statistics(cleaned, "2 seconds")


def trip_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips, passengers and exact fares per 2-second arrival window, by the streaming SQL rule,
    in window order."""
    return statistics_unordered(spark, tables_dir).orderBy("window_start")


def clean_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records that pass the streaming SQL rule, as ten typed trip columns."""
    return trips.clean_trips(_records(spark, tables_dir))


def conform_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned trips cast to the declared narrow types."""
    return trips.conform(trips.clean_trips(_records(spark, tables_dir)))


def suspect_fares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips of the stream whose amount does not fit their distance and duration."""
    path = f"{new_work_dir(spark, 'suspect_fares')}/trips"
    clean_trips(spark, tables_dir).write.parquet(path)
    return fares.suspect_fares(spark.read.parquet(path))


def apply_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Object payloads parsed with the corrected declared schema, listing fields that do not fit."""
    return trips.apply_schema(_records(spark, tables_dir))


def filter_raw_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The delivery handler's decision for every record, with the original bytes."""
    return trips.filter_raw_trips(_records(spark, tables_dir))


def filter_rule_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records on which the handler's filter and the SQL filter disagree."""
    return trips.filter_rule_diff(_records(spark, tables_dir))


def decode_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kind and text length of every trip payload."""
    return trips.decode_records(_records(spark, tables_dir))


def land_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed lake rows of the records the handler keeps and that convert."""
    records = _records(spark, tables_dir).select("arrival_ts", "data")
    return trips.land_rows(trips.classify_for_landing(records, keep_data=False))


def lake_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records that cannot be landed, with error type, reason, original bytes and arrival hour."""
    records = _records(spark, tables_dir).select("seq", "shard", "arrival_ts", "data")
    return trips.error_rows(trips.classify_for_landing(records))


def error_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error records and distinct payloads per error type, reason and arrival hour."""
    records = _records(spark, tables_dir).select("seq", "shard", "arrival_ts", "data")
    errors = trips.error_rows(trips.classify_for_landing(records))
    return errors.groupBy("error_type", "reason", "year", "month", "day", "hour").agg(
        F.count(F.lit(1)).alias("records"), F.count_distinct(F.sha2("data", 256)).alias("distinct_payloads")
    )


def traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records and bytes per shard and minute."""
    return windows.traffic(_records(spark, tables_dir), "1 minute")


def shard_skew(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records, distinct keys and hottest key per shard."""
    return streams.shard_skew(_records(spark, tables_dir))


def hot_partition_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten partition keys with most records and their share."""
    return streams.hot_partition_keys(_records(spark, tables_dir), 10)


def repeated_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips that arrived in more than one stored record."""
    return streams.repeated_trips(_records(spark, tables_dir))


def reread_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored records that appear more than once."""
    return streams.reread_records(_records(spark, tables_dir))


def read_from_latest(spark: SparkSession, tables_dir: str, start: str = DEFAULT_START) -> DataFrame:
    """Records that arrived at or after the start position."""
    return streams.read_from(_records(spark, tables_dir), start).select(
        "seq", "shard", "partition_key", "arrival_ts", "data"
    )


def read_shard(spark: SparkSession, tables_dir: str, shard: int = 5, batch_size: int = 25) -> DataFrame:
    """One shard in sequence order, in batches of at most 25 records."""
    return streams.read_shard(_records(spark, tables_dir), shard, batch_size)


def late_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per shard and minute, the records stored behind later ones, to size the streams' lateness allowance."""
    return streams.late_records(read_table(spark, tables_dir, "trip_writes"))


def discover_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per top-level payload field: presence, nulls, kinds, longest text, numeric range."""
    return schema.discover_schema(_records(spark, tables_dir))


def unexpected_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fields outside the declared trip schema per arrival hour."""
    return schema.unexpected_fields(_records(spark, tables_dir))


def approx_distinct_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct trip ids per minute."""
    ids = streams.integral_trip_id(_records(spark, tables_dir), "arrival_ts")
    return approx.approx_distinct_per_window(ids, "trip_id", "1 minute").withColumnRenamed(
        "estimate", "distinct_trips"
    )


def approx_hot_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Partition keys holding at least 1% of records, found with bounded memory."""
    return approx.heavy_hitters(_records(spark, tables_dir).select("partition_key"), "partition_key", 0.01, 0.005)


def trip_statistics_shingles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each statistics row joined with the 23 rows before it into a 72-value point."""
    stats = statistics_unordered(spark, tables_dir)
    return shingle(stats, ["trip_count", "passenger_count", "total_amount"], 24).select("window_start", "shingle")



# Reference SQL (DuckDB dialect, over views named after the tables) for reports whose result SQL
# states exactly; tests compare the Spark reports with it.

TRAFFIC_PER_SHARD_MINUTE_SQL = """
SELECT make_timestamp(epoch_us(arrival_ts) // 60000000 * 60000000) AS window_start,
       shard, count(*) AS records, sum(octet_length(data))::BIGINT AS bytes
FROM trip_records
GROUP BY 1, 2
"""

SHARD_KEY_SPREAD_SQL = """
WITH stored AS (
  SELECT shard, seq, min(partition_key) AS partition_key FROM trip_records GROUP BY shard, seq
), per_key AS (
  SELECT shard, partition_key, count(*) AS n FROM stored GROUP BY shard, partition_key
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY shard ORDER BY n DESC, partition_key) AS r,
         sum(n) OVER (PARTITION BY shard) AS records, count(*) OVER (PARTITION BY shard) AS distinct_keys
  FROM per_key
)
SELECT shard, records::BIGINT AS records, distinct_keys::BIGINT AS distinct_keys, partition_key AS top_key,
       n AS top_key_records, n / records AS top_key_share
FROM ranked WHERE r = 1
"""

TOP_PARTITION_KEYS_SQL = """
WITH per_key AS (SELECT partition_key, count(*) AS records FROM trip_records GROUP BY partition_key)
SELECT (row_number() OVER (ORDER BY records DESC, partition_key))::INT AS rank, partition_key, records,
       records / (SELECT count(*) FROM trip_records) AS share
FROM per_key ORDER BY records DESC, partition_key LIMIT 10
"""

REREAD_RECORDS_SQL = """
SELECT shard, seq, count(*) AS copies, min(arrival_ts) AS arrival_ts
FROM trip_records GROUP BY shard, seq HAVING count(*) > 1
"""

RECORDS_FROM_START_SQL = """
SELECT seq, shard, partition_key, arrival_ts, data FROM trip_records
WHERE arrival_ts >= TIMESTAMPTZ '2026-01-01 00:00:00+00'
"""

SHARD_FIVE_BATCHES_SQL = """
WITH stored AS (SELECT DISTINCT seq, arrival_ts, data FROM trip_records WHERE shard = 5),
numbered AS (SELECT *, (row_number() OVER (ORDER BY seq) - 1)::BIGINT AS position FROM stored)
SELECT seq, position // 25 AS batch_no, position, arrival_ts, data FROM numbered
"""


def landing_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per arrival hour: records landed, dropped and sent to the error output, and all records.

    The three outcomes add up to the records of the hour, which is the landing job's own check.
    """
    records = _records(spark, tables_dir).select("arrival_ts", "data")
    classified = trips.classify_for_landing(records, keep_data=False)
    return classified.groupBy("year", "month", "day", "hour").agg(
        F.count_if(F.col("outcome") == "landed").alias("landed"),
        F.count_if(F.col("outcome") == "dropped").alias("dropped"),
        F.count_if(F.col("outcome") == "error").alias("errors"),
        F.count(F.lit(1)).alias("records"),
    )

LATE_RECORDS_SQL = """
WITH stored AS (SELECT stored_at, max(epoch_us(arrival_ts)) AS latest FROM trip_writes GROUP BY 1),
earlier AS (
  SELECT stored_at, max(latest) OVER (ORDER BY stored_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
  FROM stored),
lagging AS (
  SELECT shard, arrival_ts, greatest(coalesce(before - epoch_us(arrival_ts), 0), 0) AS lag
  FROM trip_writes JOIN earlier USING (stored_at))
SELECT make_timestamp(epoch_us(arrival_ts) // 60000000 * 60000000) AS window_start, shard, count(*) AS records,
  count(*) FILTER (WHERE lag > 0) AS late_records, max(lag) AS max_lag_us
FROM lagging GROUP BY ALL
"""
