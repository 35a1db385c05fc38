"""Backing up a record stream as files of another format, and restoring it from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventlake.session import new_work_dir
from eventlake.streaming.jobs import start_file_copy
from eventlake.streaming.sinks import finish
from eventlake.streaming.sources import JSON_OPTIONS, RECORD_SCHEMA, read_stream, table_stream

ALL_AVAILABLE = {"availableNow": True}


def restore_stream(
    spark: SparkSession, tables_dir: str, fmt: str = "json", options: dict[str, str] | None = JSON_OPTIONS
) -> DataFrame:
    """The trip stream written to files of format `fmt` and restored from them by two streaming jobs."""
    work = new_work_dir(spark, "restore_stream")
    records = table_stream(spark, tables_dir, "trip_records")
    finish(start_file_copy(records, f"{work}/backup", f"{work}/backing-up", ALL_AVAILABLE, fmt, options))
    backup = read_stream(spark, f"{work}/backup", fmt=fmt, options=options)
    finish(start_file_copy(backup, f"{work}/restored", f"{work}/restoring", ALL_AVAILABLE, "parquet", None))
    return spark.read.schema(RECORD_SCHEMA).parquet(f"{work}/restored")
