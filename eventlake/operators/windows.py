"""Time-window aggregations over arrival time: trip statistics, traffic, and per-key windows.

Windows are half-open, aligned to the epoch and absent when empty. Every function takes a
`time_col` (default ``arrival_ts``) and works on batch and streaming DataFrames alike; on a stream,
call ``withWatermark`` on the time column first so that windows close.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake.functions.text import count_text, double_text

# Fares carry at most two decimals; summing them as decimals keeps totals exact and independent of
# partition order.
FARE_DECIMAL = "decimal(38,2)"


def exact_fare_sum(amount: Column) -> Column:
    """Exact sum of two-decimal amounts, returned as a double; null when there is none."""
    return F.sum(amount.cast(FARE_DECIMAL)).cast("double")


def trip_statistics(
    trips: DataFrame,
    every: str = "2 seconds",
    time_col: str = "arrival_ts",
    counted: Column | None = None,
) -> DataFrame:
    """Trips, passengers and fares per tumbling window.

    `trips` holds typed trip columns. When `counted` is given, rows where it is false are carried
    through the aggregation but not counted, and windows without a counted row are left out; this
    lets a stream move its watermark on every record, not only on counted ones.
    """
    flag = F.lit(True) if counted is None else counted
    grouped = trips.groupBy(F.window(F.col(time_col), every).alias("w")).agg(
        F.count_if(flag).alias("trip_count"),
        F.sum(F.when(flag, F.col("passenger_count"))).cast("bigint").alias("passenger_count"),
        exact_fare_sum(F.when(flag, F.col("total_amount"))).alias("total_amount"),
    )
    return grouped.where(F.col("trip_count") > 0).select(
        F.col("w.start").alias("window_start"), "trip_count", "passenger_count", "total_amount"
    )


def traffic(records: DataFrame, every: str = "1 minute", time_col: str = "arrival_ts") -> DataFrame:
    """Records and payload bytes per shard and tumbling window, as a stream's traffic chart."""
    return (
        records.groupBy(F.window(F.col(time_col), every).alias("w"), "shard")
        .agg(F.count(F.lit(1)).alias("records"), F.sum(F.octet_length("data")).cast("bigint").alias("bytes"))
        .select(F.col("w.start").alias("window_start"), "shard", "records", "bytes")
    )


def windowed_count(
    rows: DataFrame,
    key: str = "ticker",
    size: str = "5 seconds",
    time_col: str = "arrival_ts",
    counted: Column | None = None,
) -> DataFrame:
    """Rows per key and tumbling window, with the count formatted as "<key>,<count>.0".

    With `counted`, other rows pass through the aggregation uncounted (moving a stream's watermark)
    and windows without a counted row are left out.
    """
    flag = F.lit(True) if counted is None else counted
    return (
        rows.groupBy(F.window(F.col(time_col), size).alias("w"), key)
        .agg(F.count_if(flag).alias("record_count"))
        .where(F.col("record_count") > 0)
        .select(
            F.col("w.start").alias("window_start"),
            key,
            "record_count",
            F.concat(F.col(key), F.lit(","), count_text(F.col("record_count"))).alias("line"),
        )
    )


def windowed_extremes(
    rows: DataFrame,
    key: str = "ticker",
    value: str = "price",
    size: str = "10 seconds",
    slide: str = "5 seconds",
    time_col: str = "arrival_ts",
    which: tuple[str, ...] = ("min", "max"),
    counted: Column | None = None,
) -> DataFrame:
    """Lowest and/or highest value per key and sliding window (each row falls in size/slide windows).

    With `counted`, other rows pass through uncounted and windows without a counted row are left out.
    """
    flag = F.lit(True) if counted is None else counted
    aggs = [F.count_if(flag).alias("_used")]
    names = []
    for name in ("min", "max"):
        if name in which:
            agg = F.min if name == "min" else F.max
            aggs.append(agg(F.when(flag, F.col(value))).alias(f"{name}_{value}"))
            names.append(f"{name}_{value}")
    return (
        rows.groupBy(F.window(F.col(time_col), size, slide).alias("w"), key)
        .agg(*aggs)
        .where(F.col("_used") > 0)
        .select(F.col("w.start").alias("window_start"), key, *names)
    )


def line_of(key: Column, label: str, value: Column, newline: bool = True) -> Column:
    """An output line: key, label, the value in shortest decimal form, and optionally a newline."""
    parts = [key, F.lit(label), double_text(value)]
    if newline:
        parts.append(F.lit("\n"))
    return F.concat(*parts)
