"""Streaming jobs. Each ``start_*`` function starts its queries and returns them.

Every job reads the arrival-time envelope, keeps its progress in a checkpoint folder and can be
stopped and started again from it. Windowed jobs take a lateness allowance: a window is final once
the greatest arrival seen is that far past its end, and is then emitted once.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.operators import anomaly as A
from eventlake.operators import delivery as D
from eventlake.operators import ticks as TK
from eventlake.operators import trips as TR
from eventlake.operators import windows as W
from eventlake.operators.streams import read_from
from eventlake.plans.landing import LakeLayout, land_batch
from eventlake.sources import lake
from eventlake.sources.landings import land
from eventlake.streaming.sources import JSON_OPTIONS
from eventlake.streaming.sinks import (
    append_to_log,
    as_records,
    create_log_table,
    drop_expired_log_days,
    once_per_batch,
    start_query,
)

# Default trigger of the lake writer (flush every 180 s) and its file cap (near 128 MB of rows).
LAKE_TRIGGER = {"processingTime": "180 seconds"}
LAKE_MAX_RECORDS_PER_FILE = 500_000
# The log sink writes every 60 s, at most 10,000 messages per file.
LOG_TRIGGER = {"processingTime": "60 seconds"}
LOG_MAX_RECORDS_PER_FILE = 10_000


def _cp(checkpoint: str, name: str) -> str:
    return os.path.join(checkpoint, name)


def start_land_trips(
    spark: SparkSession, records: DataFrame, layout: LakeLayout, checkpoint: str, trigger: dict = LAKE_TRIGGER
):
    """Land a record stream in a lake table and its error output, each micro-batch once.

    Micro-batches land as batch jobs do, through the table, so a stream, backfills and maintenance share one
    table as long as they take turns. New hours can be queried at once.
    """
    lake.create_lake_table(spark, layout.table, layout.location)

    def write(batch: DataFrame, name: str) -> None:
        land_batch(batch.sparkSession, batch, layout, name=name, max_records_per_file=LAKE_MAX_RECORDS_PER_FILE)

    return start_query(
        records, f"land_trips_{os.path.basename(checkpoint)}", checkpoint, trigger,
        foreach_batch=once_per_batch(spark, checkpoint, write),
    )


def start_trip_statistics(
    spark: SparkSession, records: DataFrame, output: str, checkpoint: str, trigger: dict, lateness: str = "150 seconds"
):
    """Two-second trip statistics, each window emitted once when final, in window order per batch.

    Every record moves the watermark; only records passing the SQL rule are counted. The stored
    statistics (Parquet under `output`) feed the anomaly job.
    """
    decoded = TR.decode_trips(records.withWatermark("arrival_ts", lateness))
    trips = decoded.select("arrival_ts", TR.sql_counted(decoded).alias("_counted"), *TR.trip_columns())
    stats = W.trip_statistics(trips, "2 seconds", counted=F.col("_counted"))

    def write(batch: DataFrame, name: str) -> None:
        land(batch.orderBy("window_start"), output, name)

    return start_query(
        stats, f"trip_statistics_{os.path.basename(checkpoint)}", checkpoint, trigger,
        foreach_batch=once_per_batch(spark, checkpoint, write),
    )


def start_ticker_counts(
    spark: SparkSession, records: DataFrame, output: str, checkpoint: str, trigger: dict, lateness: str = "40 seconds"
):
    """Tick counts per ticker and 5-second window, written as lines and as key-"0" records."""
    ticks = TK.parse_ticks(records.withWatermark("arrival_ts", lateness))
    counts = TK.ticker_counts(ticks, keep_all=True)
    return start_query(as_records(counts), f"ticker_counts_{os.path.basename(checkpoint)}", checkpoint, trigger, path=output)


def start_ticker_min(
    spark: SparkSession,
    records: DataFrame,
    output: str,
    checkpoint: str,
    trigger: dict,
    lateness: str = "40 seconds",
    parallelism: int = 3,
):
    """Sliding 10-second minimum per ticker with lines, its keyed state split into `parallelism`.

    The state's partition count is fixed by the first checkpoint, so `parallelism` applies from the
    first start and is kept by the checkpoint on restarts.
    """
    ticks = TK.parse_ticks(records.withWatermark("arrival_ts", lateness))
    mins = TK.ticker_min_lines(ticks, parallelism, keep_all=True)
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(parallelism))
    try:
        return start_query(as_records(mins), f"ticker_min_{os.path.basename(checkpoint)}", checkpoint, trigger, path=output)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)


def start_ticker_min_to_files(
    spark: SparkSession, records: DataFrame, path: str, checkpoint: str, trigger: dict, lateness: str = "40 seconds"
):
    """Sliding 10-second minimum per ticker as lines of text files ("<ticker>: min - <min>")."""
    ticks = TK.parse_ticks(records.withWatermark("arrival_ts", lateness))
    lines = TK.ticker_min_file_lines(ticks, keep_all=True).select(F.col("line").alias("value"))
    return start_query(lines, f"ticker_min_to_files_{os.path.basename(checkpoint)}", checkpoint, trigger,
                       path=path, format="text")


def start_ticker_max_to_log(
    spark: SparkSession,
    records: DataFrame,
    log_table: str,
    checkpoint: str,
    trigger: dict = LOG_TRIGGER,
    lateness: str = "40 seconds",
    group: str = "ticker-max",
    stream: str = "ticker-max-stream",
    retention_days: int = 3,
):
    """Sliding 10-second maximum per ticker as stamped log messages, with three-day retention.

    Each micro-batch is written in full and once, at most 10,000 messages per file; day partitions older
    than the retention are then deleted.
    """
    ticks = TK.parse_ticks(records.withWatermark("arrival_ts", lateness))
    messages = TK.ticker_max_messages(ticks, keep_all=True).select(
        "window_start", "ticker", "max_price", F.lit(group).alias("log_group"), F.lit(stream).alias("log_stream"), "message"
    )
    create_log_table(spark, log_table, messages)

    def write(batch: DataFrame, name: str) -> None:
        append_to_log(batch.withColumn("timestamp_ms", F.unix_millis(F.current_timestamp())), log_table, name, LOG_MAX_RECORDS_PER_FILE)
        today = batch.sparkSession.range(1).select(F.current_date().cast("string")).first()[0]
        drop_expired_log_days(batch.sparkSession, log_table, today, retention_days)

    return start_query(
        messages, f"ticker_max_to_log_{os.path.basename(checkpoint)}", checkpoint, trigger,
        foreach_batch=once_per_batch(spark, checkpoint, write),
    )


def start_copy(spark: SparkSession, records: DataFrame, output: str, checkpoint: str, trigger: dict, start: str, key: str = "0"):
    """Copy records from `start` on to an output stream under a fixed key, bytes unchanged."""
    copied = read_from(records, start).select(F.lit(key).alias("partition_key"), "data")
    return start_query(copied, f"copy_{os.path.basename(checkpoint)}", checkpoint, trigger, path=output)


def start_file_copy(
    records: DataFrame, output: str, checkpoint: str, trigger: dict, fmt: str = "json", options: dict | None = JSON_OPTIONS
):
    """Write every record of a stream unchanged to files of any format Spark writes, each record once."""
    return start_query(
        records, f"file_copy_{os.path.basename(checkpoint)}", checkpoint, trigger, path=output, format=fmt, options=options or {}
    )


def start_fan_out(
    spark: SparkSession, source: str, read, consumers: list[str], output: str, checkpoint: str, trigger: dict
) -> dict:
    """One independent query per named consumer over the same stream, each with its own checkpoint.

    `read` is a function of (spark, source) returning a fresh streaming DataFrame.
    """
    queries = {}
    for name in consumers:
        seen = read(spark, source).select(F.lit(name).alias("consumer"), "shard", "seq")
        queries[name] = start_query(
            seen, name, _cp(checkpoint, name), trigger, path=os.path.join(output, f"consumer={name}")
        )
    return queries


def start_traffic(
    spark: SparkSession, records: DataFrame, output: str, checkpoint: str, trigger: dict, lateness: str = "150 seconds"
):
    """Records and bytes per shard and minute, each row emitted once when its minute is final."""
    counted = W.traffic(records.withWatermark("arrival_ts", lateness), "1 minute")
    return start_query(counted, f"traffic_{os.path.basename(checkpoint)}", checkpoint, trigger, path=output)


def start_deliver(
    spark: SparkSession,
    batches: DataFrame,
    answers: DataFrame | None,
    output: str,
    checkpoint: str,
    trigger: dict,
    client_factory,
    sleep=None,
    fail_on_failed: bool = False,
    strict: bool = False,
):
    """Run the delivery handler over arriving batches through an injected client; report once.

    `client_factory(answers_for_batch)` builds the service client on the executor and `sleep` is
    called with each backoff wait; `answers` (recorded failures) may stand in for the service. A
    batch interrupted by a stop is processed again in full at restart and written once. With
    `fail_on_failed`, a micro-batch holding a 'failed' record raises before its outcomes are written, so
    the stream stops and the batch is delivered again on restart; with `strict`, a record that can't be used
    fails its whole batch before anything of it is sent.
    """
    def write(batch: DataFrame, name: str) -> None:
        outcomes = D.deliver_with_client(batch, client_factory, sleep, answers=answers, strict=strict).persist()
        try:
            if fail_on_failed and not outcomes.where(F.col("outcome") == "failed").isEmpty():
                raise RuntimeError(f"micro-batch {name} has records that failed delivery")
            land(outcomes, output, name)
        finally:
            outcomes.unpersist()

    return start_query(
        batches, f"deliver_{os.path.basename(checkpoint)}", checkpoint, trigger,
        foreach_batch=once_per_batch(spark, checkpoint, write),
    )


def start_trip_anomalies(
    spark: SparkSession, statistics: DataFrame, output: str, checkpoint: str, trigger: dict, **forest
):
    """Score stored statistics rows as they arrive, keeping the forest in streaming state.

    Each tree group's trees and recent rows live in the state of one key, so a row is scored once
    and a restart resumes from the checkpointed forest. Each micro-batch's scores are averaged over
    trees, explained, tagged '60min', ordered within each second by falling score, and written once.
    """
    partial = A.stateful_scores(statistics, A.MEASURES, "window_start", **forest)
    trees = forest.get("trees", A.DEFAULT_TREES)

    def write(batch: DataFrame, name: str) -> None:
        scored = A.combine_partial_scores(batch, A.MEASURES, "window_start", trees)
        out = scored.withColumn("anomaly_explanation", A.explanation()).withColumn("resolution", F.lit(A.RESOLUTION))
        land(out.orderBy(F.date_trunc("second", "window_start"), F.desc("anomaly_score")).drop("attribution"), output, name)

    return start_query(
        partial, f"trip_anomalies_{os.path.basename(checkpoint)}", checkpoint, trigger,
        foreach_batch=once_per_batch(spark, checkpoint, write),
    )
