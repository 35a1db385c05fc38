"""Intermediate tables in the shared checkpoint folder, which survive the loss of executors."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from eventlake.session import checkpoint_root

DELETE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write `df` once as Parquet under the checkpoint folder and read it back.

    This cuts the lineage, so later steps neither repeat the work nor depend on an executor's disk,
    and a join of two stored tables can be split where one key is frequent. Shuffle files are deleted as soon
    as the table is written.
    """
    spark = df.sparkSession
    previous = spark.conf.get(DELETE_SHUFFLES, None)
    path = f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
    spark.conf.set(DELETE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        if previous is None:
            spark.conf.unset(DELETE_SHUFFLES)
        else:
            spark.conf.set(DELETE_SHUFFLES, previous)
    return spark.read.schema(df.schema).parquet(path)
