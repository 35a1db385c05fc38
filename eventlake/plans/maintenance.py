"""Lake maintenance that rewrites partitions: compaction, merge by trip id, and dedupe.

Rewritten partitions are written to a new folder first; each partition of the table is then pointed
at its new folder with one catalog call, so a reader sees either the old or the new files of a
partition, never a mix or nothing. Old folders are left in place for readers still using them.
"""

from __future__ import annotations

import os
import uuid
from itertools import accumulate

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlake.functions.text import PARTITION_COLUMNS
from eventlake.operators import lake as ops
from eventlake.sources import lake

ADVISORY_SIZE = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


def _emptied(spark: SparkSession, table: str, version: str, values: dict) -> str:
    """A folder under `version` that holds an empty Parquet file for the hour."""
    location = _partition_dir(version, values)
    columns = [field for field in spark.table(table).schema if field.name not in PARTITION_COLUMNS]
    spark.createDataFrame([], T.StructType(columns)).write.mode("overwrite").parquet(location)
    return location.replace("'", "\\'")


def _partition_dir(base: str, values: dict) -> str:
    return os.path.join(base, lake.hour_folder(values))


def _new_version(spark: SparkSession, table: str) -> str:
    return f"{lake.table_location(spark, table)}/_v{uuid.uuid4().hex[:12]}"


def _repoint(spark: SparkSession, table: str, version: str, partitions: list[dict]) -> None:
    """Point every listed partition to its folder under `version`, which is empty when no rows are left."""
    try:
        rows = lake.read_lake(spark, version).select(*PARTITION_COLUMNS).distinct().collect()
    except AnalysisException as error:  # nothing was written
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        rows = []
    written = {lake.hour_folder(row.asDict()) for row in rows}
    existing = {lake.hour_folder(values) for values in lake.listed_hours(spark, table)}
    for values in partitions:
        hour, spec = lake.hour_folder(values), lake.partition_spec(values)
        if hour in written:
            location = _partition_dir(version, values).replace("'", "\\'")
            if hour in existing:
                spark.sql(f"ALTER TABLE {table} PARTITION ({spec}) SET LOCATION '{location}'")
            else:
                spark.sql(f"ALTER TABLE {table} ADD PARTITION ({spec}) LOCATION '{location}'")
        elif hour in existing:
            # An hour that lost all rows stays listed, on an empty folder: its old folder must not come back.
            spark.sql(f"ALTER TABLE {table} PARTITION ({spec}) SET LOCATION '{_emptied(spark, table, version, values)}'")
    spark.catalog.refreshTable(table)


def rewrite_partitions(
    spark: SparkSession, table: str, rows: DataFrame, partitions: list[dict], target_file_bytes: int = lake.TARGET_FILE_BYTES
) -> str:
    """Replace the listed partitions of `table` with `rows` (which hold only those partitions).

    Writes `rows` under a new folder beside the table's data, clustered so that each partition gets
    one file unless it exceeds `target_file_bytes` of shuffle data, then repoints every listed
    partition to its new folder.
    """
    version = _new_version(spark, table)
    previous = spark.conf.get(ADVISORY_SIZE, None)
    spark.conf.set(ADVISORY_SIZE, str(target_file_bytes))
    try:
        lake.table_rows(rows, table).hint("rebalance", *PARTITION_COLUMNS).write.partitionBy(
            *PARTITION_COLUMNS
        ).parquet(version)
    finally:
        if previous is None:
            spark.conf.unset(ADVISORY_SIZE)
        else:
            spark.conf.set(ADVISORY_SIZE, previous)
    _repoint(spark, table, version, partitions)
    return version


def file_sizes(spark: SparkSession, table: str) -> DataFrame:
    """Per hour that holds rows: its rows, and number and stored sizes of the files that hold them."""
    source = F.col("_metadata")
    rows = spark.table(table).select(*PARTITION_COLUMNS, source["file_path"].alias("file"), source["file_size"].alias("bytes"))
    files = rows.groupBy(*PARTITION_COLUMNS, "file", "bytes").agg(F.count(F.lit(1)).alias("n"))
    return files.groupBy(*PARTITION_COLUMNS).agg(
        F.sum("n").alias("row_count"),
        F.count(F.lit(1)).alias("files"),
        F.min("bytes").alias("smallest_bytes"),
        F.max("bytes").alias("largest_bytes"),
        F.sum("bytes").alias("total_bytes"),
    )


def _rewrite_in_files(spark: SparkSession, table: str, plan: list[tuple[dict, int]]) -> None:
    """Rewrite each hour of `plan` into its number of files of about equal size.

    Every file is one task's work. A row's file follows from where the row was stored, so a task that is
    run again writes the same rows, and equal rows spread over all files of their hour.
    """
    firsts = [0, *accumulate(files for _, files in plan)]
    hours = [(*(values[k] for k in PARTITION_COLUMNS), first, files) for (values, files), first in zip(plan, firsts, strict=False)]
    schema = ", ".join(f"{name} string" for name in PARTITION_COLUMNS) + ", _first int, _files int"
    spot = F.xxhash64("_metadata.file_path", "_metadata.row_index").alias("_spot")
    columns = spark.table(table).columns
    rows = spark.table(table).select(*columns, spot)
    placed = rows.join(F.broadcast(spark.createDataFrame(hours, schema)), PARTITION_COLUMNS)
    file = (F.col("_first") + F.pmod("_spot", F.col("_files"))).cast("int")
    version = _new_version(spark, table)
    placed.repartitionById(firsts[-1], file).select(*columns).write.partitionBy(
        *PARTITION_COLUMNS
    ).parquet(version)
    _repoint(spark, table, version, [values for values, _ in plan])


def compact(
    spark: SparkSession, table: str, target_file_bytes: int = lake.TARGET_FILE_BYTES, files_per_job: int = 2000, passes: int = 4
) -> None:
    """Rewrite hours with small or oversized files into few files of at most `target_file_bytes`; rows are unchanged.

    The number of files follows from the stored sizes. As rewritten rows can take more or less room than
    before, sizes are measured again and hours that missed the target are planned anew. Hours are rewritten in
    jobs of about `files_per_job` files, each of which takes effect by itself.
    """
    for _ in range(passes):
        plan = []
        for row in file_sizes(spark, table).collect():
            fits = row.total_bytes <= target_file_bytes
            most = 1 if fits else 2 * -(-row.total_bytes // target_file_bytes)
            if row.files > most or row.largest_bytes > target_file_bytes:
                needed = 1 if fits else -(-10 * row.total_bytes // (9 * target_file_bytes))
                plan.append((row.asDict(), needed))
        if not plan:
            return
        job: list[tuple[dict, int]] = []
        for hour in plan:
            job.append(hour)
            if sum(files for _, files in job) >= files_per_job or hour is plan[-1]:
                _rewrite_in_files(spark, table, job)
                job = []


def merge_trips(spark: SparkSession, table: str, new_rows: DataFrame) -> str:
    """Merge `new_rows` (one per trip id) into `table`, rewriting only the partitions it touches.

    Touched partitions are those of the new rows and those holding a replaced trip id. Safe to
    rerun with the same input: the second run rewrites the same partitions with the same rows.
    """
    current = spark.table(table)
    new_ids = new_rows.select("trip_id").distinct()
    replaced_parts = current.join(new_ids, "trip_id", "left_semi").select(*PARTITION_COLUMNS)
    touched = replaced_parts.union(new_rows.select(*PARTITION_COLUMNS)).distinct()
    touched_list = [r.asDict() for r in touched.collect()]
    in_touched = current.join(F.broadcast(touched), PARTITION_COLUMNS, "left_semi")
    merged = ops.upsert(in_touched, new_rows)
    return rewrite_partitions(spark, table, merged, touched_list)


def dedupe_table(spark: SparkSession, table: str) -> str:
    """Keep one row per trip id across the table, rewriting only partitions that lose rows."""
    current = spark.table(table)
    kept = ops.dedupe_by_trip(current, current.columns)
    with_null_ids = current.where(F.col("trip_id").isNull())
    result = kept.unionByName(with_null_ids)
    before = current.groupBy(*PARTITION_COLUMNS).agg(F.count(F.lit(1)).alias("_before"))
    after = result.groupBy(*PARTITION_COLUMNS).agg(F.count(F.lit(1)).alias("_after"))
    changed = before.join(after, PARTITION_COLUMNS, "full").where(
        F.coalesce(F.col("_before"), F.lit(0)) != F.coalesce(F.col("_after"), F.lit(0))
    ).select(*PARTITION_COLUMNS)
    changed_list = [r.asDict() for r in changed.collect()]
    rows = result.join(F.broadcast(changed), PARTITION_COLUMNS, "left_semi")
    return rewrite_partitions(spark, table, rows, changed_list)
