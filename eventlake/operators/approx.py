"""Approximate statistics with bounded memory: distinct counts, quantiles and heavy hitters."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.functions.text import PARTITION_COLUMNS


def approx_distinct_per_window(
    rows: DataFrame, value: str, every: str = "1 minute", time_col: str = "arrival_ts", rsd: float = 0.01
) -> DataFrame:
    """HyperLogLog++ estimate of distinct `value` per tumbling window (relative std. error `rsd`)."""
    return rows.groupBy(F.window(F.col(time_col), every).alias("w")).agg(
        F.approx_count_distinct(value, rsd).alias("estimate")
    ).select(F.col("w.start").alias("window_start"), "estimate")


def approx_quantiles(
    rows: DataFrame,
    value: str,
    keys: list[str],
    levels: tuple[float, ...] = (0.5, 0.9, 0.99),
    accuracy: int = 10_000,
) -> DataFrame:
    """Per group, values at the given quantile levels, each within 1/`accuracy` of its rank."""
    quantiles = F.percentile_approx(value, list(levels), accuracy)
    names = ["p" + format(level * 100, "g").replace(".", "_") for level in levels]
    return (
        rows.where(F.col(value).isNotNull())
        .groupBy(*keys)
        .agg(quantiles.alias("_q"))
        .select(*keys, *[F.col("_q")[i].alias(name) for i, name in enumerate(names)])
    )


def fare_quantiles(trips: DataFrame) -> DataFrame:
    """Median, 90th and 99th percentile fares per hour partition."""
    return approx_quantiles(trips, "total_amount", PARTITION_COLUMNS)


def _misra_gries(counts: dict, new: pd.Series, capacity: int) -> dict:
    """Merge exact counts of a batch into a Misra-Gries summary of at most `capacity` counters."""
    merged = dict(counts)
    for key, n in new.items():
        merged[key] = merged.get(key, 0) + int(n)
    if len(merged) <= capacity:
        return merged
    ordered = sorted(merged.values(), reverse=True)
    cut = ordered[capacity]
    return {key: n - cut for key, n in merged.items() if n > cut}


def heavy_hitters(rows: DataFrame, key: str, support: float = 0.01, error: float = 0.005) -> DataFrame:
    """Keys holding at least `support` of all rows, with estimated counts, in bounded memory.

    Each task keeps a Misra-Gries summary of ``ceil(2/error)`` counters over its rows, so a task's
    estimate of a key is low by at most ``error/2`` of the task's rows. Summaries are summed per key
    across tasks (a distributed aggregation over at most that many rows per task), which keeps the
    total under-count below ``error/2`` of all rows. Keys whose estimate reaches
    ``support - error/2`` of all rows are reported: every key at or above `support` is found, and no
    key below ``support - error`` can reach the threshold.
    """
    capacity = int(-(-2 // error))
    schema = f"{key} string, _n long"

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters: dict = {}
        for batch in batches:
            counters = _misra_gries(counters, batch[key].value_counts(dropna=False), capacity)
        if counters:
            yield pd.DataFrame({key: list(counters.keys()), "_n": list(counters.values())})

    total = rows.select(F.count(F.lit(1))).scalar()
    summaries = rows.select(F.col(key).cast("string").alias(key)).mapInPandas(summarise, schema)
    estimates = summaries.groupBy(key).agg(F.sum("_n").cast("bigint").alias("records_estimate"))
    threshold = (support - error / 2) * total
    return estimates.where(F.col("records_estimate") >= F.lit(threshold))
