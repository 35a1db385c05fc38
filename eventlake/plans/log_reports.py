"""Reports over the ticker job's log table ``log_events``."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from eventlake.operators import logs as L
from eventlake.sources.lake import ensure_database
from eventlake.sources.tables import read_table
from eventlake.streaming.sinks import append_to_log, create_log_table, delete_expired_events

# The time at which retention is applied in the retention report.
DEFAULT_AS_OF = "2026-01-05 15:00:00"


def log_retention(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF, days: int = 3) -> DataFrame:
    """The stored log after events older than three days before `as_of` are deleted from it."""
    events = read_table(spark, tables_dir, "log_events")
    ensure_database(spark, "eventlake")
    table = f"eventlake.log_{uuid.uuid4().hex[:12]}"
    create_log_table(spark, table, events)
    append_to_log(events, table, "log_events")
    delete_expired_events(spark, table, as_of, days)
    return spark.table(table).select(*L.LOG_COLUMNS)


def dedupe_log_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per logged message, dropping copies resent after sink failures."""
    return L.collapse_resent(read_table(spark, tables_dir, "log_events"))


def parse_log_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Highest logged price per log group, ticker and hour."""
    return L.max_prices_per_hour(read_table(spark, tables_dir, "log_events"))


# Reference SQL (DuckDB dialect, views named after the tables).

RETAINED_THREE_DAYS_SQL = """
SELECT * FROM log_events
WHERE timestamp_ms >= epoch_ms(TIMESTAMPTZ '2026-01-05 15:00:00+00') - 3 * 86400000
"""

FIRST_COPY_PER_MESSAGE_SQL = """
SELECT event_id, log_group, log_stream, message, timestamp_ms, ingested_at FROM (
  SELECT *, row_number() OVER (PARTITION BY log_group, log_stream, message, timestamp_ms
                               ORDER BY ingested_at, event_id) AS r
  FROM log_events) WHERE r = 1
"""

HOURLY_MAX_LOGGED_PRICE_SQL = """
WITH used AS (
  SELECT log_group, timestamp_ms,
         regexp_extract(message, '^([^:]+):  max - (-?[0-9]+(?:\\.[0-9]+)?)\\n\\z', 1) AS ticker,
         regexp_extract(message, '^([^:]+):  max - (-?[0-9]+(?:\\.[0-9]+)?)\\n\\z', 2) AS price
  FROM log_events)
SELECT log_group, ticker, make_timestamp(timestamp_ms // 3600000 * 3600000000) AS hour_start,
       count(*) AS messages, max(price::DOUBLE) AS max_price
FROM used WHERE ticker <> '' GROUP BY 1, 2, 3
"""
