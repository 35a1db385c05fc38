"""Locate and read the named Parquet tables a job works on."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from eventlake.session import configure


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


# Session setting: number of partitions that tables are dealt to after the scan. Leave it unset where
# tables have many files or row groups, as every scan then starts with a shuffle.
SCAN_PARTITIONS = "spark.eventlake.scan.partitions"

# Column types cheap to hash when dealing rows out.
_CHEAP = (T.NumericType, T.StringType, T.TimestampType, T.DateType, T.BooleanType)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table `name` stored as ``<tables_dir>/<name>.parquet``, as its files are split.

    A table in one row group is read by one task. To parse it on more, set `SCAN_PARTITIONS`.
    """
    configure(spark)
    df = spark.read.parquet(table_path(tables_dir, name))
    partitions = spark.conf.get(SCAN_PARTITIONS, None)
    keys = [f.name for f in df.schema.fields if isinstance(f.dataType, _CHEAP)]
    return df.repartition(int(partitions), *keys) if partitions and keys else df
