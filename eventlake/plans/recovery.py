"""Working off the lake's error output: repair what can be repaired, land it, and keep the rest as errors."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.functions.text import PARTITION_COLUMNS
from eventlake.operators.trips import TRIP_COLUMN_NAMES, AddedField, classify_for_landing, land_rows
from eventlake.plans.landing import LakeLayout
from eventlake.sources import lake
from eventlake.sources.landings import exists, mark, move_in

ERROR_SCHEMA = (
    "error_type string, reason string, seq long, shard int, arrival_ts timestamp, data binary, "
    "year string, month string, day string, hour string"
)


def reclassified(errors: DataFrame, added: Sequence[AddedField] = ()) -> DataFrame:
    """Error rows judged again after repair: their own columns, and outcome and lake columns of the repaired record.

    Lake columns are null unless the record now lands. The error's own type, reason and hour are in `error`.
    """
    error = F.struct("error_type", "reason", *PARTITION_COLUMNS).alias("error")
    rows = errors.select("seq", "shard", "arrival_ts", "data", error, *[c for c in errors.columns if c == "file"])
    judged = classify_for_landing(rows, repair=True, added=added)
    landed = F.col("outcome") == "landed"
    columns = [F.when(landed, F.col(name)).alias(name) for name in [*TRIP_COLUMN_NAMES, *[field.name for field in added], *PARTITION_COLUMNS]]
    return judged.select(*rows.columns, "outcome", *columns)


def recover(spark: SparkSession, layout: LakeLayout, name: str) -> DataFrame:
    """Land repaired error records in their own hours and take them, and those now dropped, out of the error output.

    Returns what became of each error row. The verdicts are stored first and every later step can be repeated, so
    a recovery that was cut short is completed by running it again under its `name`; one that is complete
    changes nothing. The error files it replaces are moved to the recovery's own folder, which readers of the error
    output skip. Until then, readers may see remaining errors twice, but never miss one.
    """
    added = lake.added_fields(spark, layout.table)
    own = f"{layout.errors}/_recoveries/{name}"
    if not exists(spark, f"{own}/verdicts/_SUCCESS"):
        errors = spark.read.schema(ERROR_SCHEMA).parquet(layout.errors)
        verdicts = reclassified(errors.withColumn("file", F.col("_metadata.file_path")), added)
        verdicts.write.mode("overwrite").parquet(f"{own}/verdicts")
    verdicts = spark.read.parquet(f"{own}/verdicts")
    if not exists(spark, f"{own}/_done"):
        # Only files that lose a record are replaced.
        changed = verdicts.where("outcome <> 'error'").select("file").distinct()
        remaining = verdicts.where("outcome = 'error'").join(changed, "file", "left_semi")
        lake.append_once(land_rows(verdicts, [field for field in added if field.name in verdicts.columns]), layout.table, f"recovered-{name}")
        lake.write_errors_once(
            remaining.select("error.*", "seq", "shard", "arrival_ts", "data"), layout.errors, f"remaining-{name}"
        )
        for row in changed.toLocalIterator():
            folder, _, file = "/".join(row["file"].split("/")[-6:]).rpartition("/")  # error type and hour, then the file
            move_in(spark, f"{layout.errors}/{folder}/{file}", f"{own}/replaced/{folder}")
        mark(spark, f"{own}/_done")
    return verdicts
