"""The ticker job's log: retention, collapsing resent messages, and reading prices back."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LOG_COLUMNS = ["event_id", "log_group", "log_stream", "message", "timestamp_ms", "ingested_at"]

# A maximum-price message: ticker (no colon), ":  max - ", a decimal number, one final newline.
MAX_MESSAGE_PATTERN = r"^([^:]+):  max - (-?[0-9]+(?:\.[0-9]+)?)\n\z"

DAY_MS = 24 * 60 * 60 * 1000


def retention_start(as_of: str, days: int = 3) -> str:
    """The UTC time `days` before `as_of`, as text; both begin with the date."""
    return str(dt.datetime.fromisoformat(as_of) - dt.timedelta(days=days))


def retained(log: DataFrame, as_of: str, days: int = 3) -> DataFrame:
    """Log events no older than `days` before `as_of` (newer events are kept too)."""
    cutoff = F.unix_millis(F.lit(as_of).cast("timestamp")) - F.lit(days * DAY_MS)
    return log.where(F.col("timestamp_ms") >= cutoff)


def collapse_resent(log: DataFrame) -> DataFrame:
    """One row per message (group, stream, text, time): the earliest stored copy, then smallest id.

    A min over a struct, so a message resent many times is pre-reduced in each task.
    """
    keys = ["log_group", "log_stream", "message", "timestamp_ms"]
    first = F.min(F.struct("ingested_at", "event_id"))
    return log.groupBy(*keys).agg(first.alias("_first")).select(
        F.col("_first.event_id").alias("event_id"), *keys, F.col("_first.ingested_at").alias("ingested_at")
    ).select(*LOG_COLUMNS)


def max_prices_per_hour(log: DataFrame) -> DataFrame:
    """Each ticker's highest logged price per log group and UTC hour, from maximum-price messages."""
    parsed = log.select(
        "log_group",
        "timestamp_ms",
        F.regexp_extract("message", MAX_MESSAGE_PATTERN, 1).alias("ticker"),
        F.regexp_extract("message", MAX_MESSAGE_PATTERN, 2).alias("price_text"),
    ).where(F.col("ticker") != "")
    return parsed.groupBy(
        "log_group", "ticker", F.date_trunc("hour", F.timestamp_millis("timestamp_ms")).alias("hour_start")
    ).agg(F.count(F.lit(1)).alias("messages"), F.max(F.col("price_text").cast("double")).alias("max_price"))
