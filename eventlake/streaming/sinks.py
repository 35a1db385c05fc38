"""Sinks for streaming jobs: record streams, text lines, the log table, and once-per-batch writes."""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.operators.logs import retention_start
from eventlake.session import new_work_dir, plain_local
from eventlake.sources.lake import ensure_database, table_location
from eventlake.sources.landings import land, lasting_name


def start_query(df: DataFrame, name: str, checkpoint: str, trigger: dict, output_mode: str = "append", **sink):
    """Start a streaming query with a name, a checkpoint and a trigger.

    `sink` holds either ``foreach_batch`` (a function of (batch, batch_id)) or ``path`` and
    ``format`` (plus optional ``partition_by`` and ``options``) for a file sink.
    """
    writer = df.writeStream.queryName(name).option("checkpointLocation", checkpoint).outputMode(output_mode)
    writer = writer.trigger(**trigger)
    if "foreach_batch" in sink:
        return writer.foreachBatch(sink["foreach_batch"]).start()
    for key, value in sink.get("options", {}).items():
        writer = writer.option(key, value)
    if sink.get("partition_by"):
        writer = writer.partitionBy(*sink["partition_by"])
    return writer.format(sink.get("format", "parquet")).start(sink["path"])


def finish(query) -> None:
    """Wait until a query with an ending trigger is done; its failure is raised here."""
    query.awaitTermination()
    if query.exception():
        raise query.exception()


def once_per_batch(
    spark: SparkSession, checkpoint: str, write: Callable[[DataFrame, str], None]
) -> Callable[[DataFrame, int], None]:
    """A batch writer that gives each micro-batch a name that is unique and stays the same when it is replayed.

    `write` takes (batch, name) and lands the batch under that name, so that a replay adds nothing.
    """
    stream = lasting_name(spark, checkpoint)
    return lambda batch, batch_id: write(batch, f"{stream}-{batch_id:09d}")


def create_log_table(spark: SparkSession, table: str, messages: DataFrame) -> None:
    """Create the log table if absent: the columns of `messages`, timestamp_ms, and partitions by day.

    The catalog owns its files, so that dropping a day deletes them.
    """
    if "." in table:
        ensure_database(spark, table.split(".")[0])
    fields = [(f.name, f.dataType.simpleString()) for f in messages.schema if f.name != "timestamp_ms"]
    columns = ", ".join(f"`{name}` {kind}" for name, kind in [*fields, ("timestamp_ms", "bigint"), ("day", "string")])
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({columns}) USING parquet PARTITIONED BY (day)")


def append_to_log(messages: DataFrame, table: str, name: str, max_records_per_file: int = 0) -> bool:
    """Append messages to their days of the log, as the landing `name`; False if it had landed before."""
    spark = messages.sparkSession
    stored = [column for column in spark.table(table).columns if column != "day"]
    rows = messages.select(*stored, F.to_date(F.timestamp_millis("timestamp_ms")).cast("string").alias("day"))

    def add_days(days: list[dict]) -> dict[str, str]:
        if days:
            spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS " + " ".join(f"PARTITION (day='{row['day']}')" for row in days))
        return {}

    landed = land(rows, table_location(spark, table), name, ["day"], add_days, max_records_per_file)
    spark.catalog.refreshTable(table)
    return landed


def drop_expired_log_days(spark: SparkSession, table: str, as_of_day: str, days: int = 3) -> None:
    """Delete log days older than `days` before `as_of_day`, with their files."""
    oldest = str(dt.date.fromisoformat(as_of_day) - dt.timedelta(days=days))
    for row in spark.sql(f"SHOW PARTITIONS {table}").collect():
        day = row[0].split("=", 1)[1]
        if day < oldest:
            spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION (day='{day}')")


def delete_expired_events(spark: SparkSession, table: str, as_of: str, days: int = 3) -> None:
    """Delete log events older than `days` before `as_of` from the stored log; its oldest day is rewritten."""
    first = retention_start(as_of, days)
    drop_expired_log_days(spark, table, as_of[:10], days)
    oldest = spark.table(table).where((F.col("day") == first[:10]))
    kept = oldest.where(F.col("timestamp_ms") >= F.unix_millis(F.lit(first).cast("timestamp")))
    copy = f"{new_work_dir(spark, 'log-day')}/kept"
    kept.write.parquet(copy)
    rows = spark.read.schema(kept.schema).parquet(copy).drop("day")
    if first[:10] in {row[0].split("=", 1)[1] for row in spark.sql(f"SHOW PARTITIONS {table}").collect()}:
        rows.createOrReplaceTempView("_kept_log_events")
        spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION (day='{first[:10]}') SELECT * FROM _kept_log_events")
        spark.catalog.dropTempView("_kept_log_events")


def as_records(rows: DataFrame, key: str = "0") -> DataFrame:
    """Add what each row's line is on an output stream: its UTF-8 bytes under a fixed partition key."""
    return rows.select("*", F.lit(key).alias("partition_key"), F.encode("line", "UTF-8").alias("data"))


def write_lines(df: DataFrame, path: str, line_col: str = "line", mode: str = "append") -> None:
    """Write one text line per row; the text writer ends each line with exactly one newline."""
    df.select(F.col(line_col).alias("value")).write.mode(mode).text(path)


class LineFileWriter:
    """A row-at-a-time sink for ``writeStream.foreach``, with set-up, per-row and close hooks.

    Each task writes the rows of one epoch to one file, ``epoch=<id>/part-<partition>.txt`` under
    `folder` (a folder every executor can reach), one line per row from `column`. Rows are
    buffered per task and written on close, so a replayed epoch writes the same file again
    instead of adding to it.
    """

    def __init__(self, folder: str, column: str = "message") -> None:
        self.folder = plain_local(folder)
        self.column = column

    def open(self, partition_id: int, epoch_id: int) -> bool:
        self.path = os.path.join(self.folder, f"epoch={epoch_id}", f"part-{partition_id:05d}.txt")
        self.lines: list[str] = []
        return True

    def process(self, row) -> None:
        value = row[self.column]
        self.lines.append(value if value.endswith("\n") else value + "\n")

    def close(self, error) -> None:
        if error is not None or not self.lines:
            return
        os.makedirs(os.path.dirname(self.path), exist_ok=True)
        with open(self.path, "w", encoding="utf-8") as f:
            f.writelines(self.lines)
