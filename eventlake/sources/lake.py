"""The hour-partitioned trip lake: layout, table declaration, partition registration and scans.

The lake is plain Parquet under ``year=/month=/day=/hour=`` folders with string partition values,
declared as an external table in the session catalog. Filters on the four partition columns prune
folders at planning time.
"""

from __future__ import annotations

import os
import re

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlake.functions.text import PARTITION_COLUMNS
from eventlake.operators.trips import AddedField
from eventlake.sources.landings import land

# Lake schema: ten typed trip columns, then the four string partition columns.
LAKE_SCHEMA = T.StructType(
    [
        T.StructField("pickup_latitude", T.DoubleType()),
        T.StructField("pickup_longitude", T.DoubleType()),
        T.StructField("dropoff_latitude", T.DoubleType()),
        T.StructField("dropoff_longitude", T.DoubleType()),
        T.StructField("trip_id", T.LongType()),
        T.StructField("trip_distance", T.DoubleType()),
        T.StructField("passenger_count", T.IntegerType()),
        T.StructField("pickup_datetime", T.TimestampType()),
        T.StructField("dropoff_datetime", T.TimestampType()),
        T.StructField("total_amount", T.DoubleType()),
        *[T.StructField(name, T.StringType()) for name in PARTITION_COLUMNS],
    ]
)

# Size of the files the lake aims for, and the number of rows per file assumed when sizes are
# unknown.
TARGET_FILE_BYTES = 128 * 1024 * 1024

_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def _check_name(name: str) -> str:
    for part in name.split("."):
        if not _NAME.match(part):
            raise ValueError(f"not a plain table name: {name!r}")
    return name


def ensure_database(spark: SparkSession, name: str) -> None:
    """Create database `name` if absent, stored under the session's checkpoint folder."""
    from eventlake.session import checkpoint_root

    _check_name(name)
    location = f"{checkpoint_root(spark)}/warehouse/{name}.db".replace("'", "\\'")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION '{location}'")


def create_lake_table(spark: SparkSession, table: str, location: str, schema: T.StructType = LAKE_SCHEMA) -> None:
    """Declare the database and the external partitioned Parquet table, if absent.

    Declare the table before a stream writes under `location`, so that partition values stay
    zero-padded strings.
    """
    _check_name(table)
    if "." in table:
        ensure_database(spark, table.split(".")[0])
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    partitions = ", ".join(f"`{name}`" for name in PARTITION_COLUMNS)
    location_sql = location.replace("'", "\\'")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({columns}) USING parquet "
        f"PARTITIONED BY ({partitions}) LOCATION '{location_sql}'"
    )


# Table property that holds, for an added column, the arrival time from which payloads fill it.
ADDED_SINCE = "eventlake.added.since."


def add_column(spark: SparkSession, table: str, field: AddedField) -> None:
    """Add a payload field to a lake table as a column; nothing happens if the table has it.

    Stored files stay as they are and read as null there. Landings convert the field from then on.
    """
    name = _check_name(field.name)
    if name not in spark.table(table).columns:
        # The time comes first, so that no landing finds the column without it.
        spark.sql(f"ALTER TABLE {_check_name(table)} SET TBLPROPERTIES ('{ADDED_SINCE}{name}' = '{field.since}')")
        spark.sql(f"ALTER TABLE {table} ADD COLUMNS (`{name}` {field.spark_type})")


def added_fields(spark: SparkSession, table: str) -> list[AddedField]:
    """The payload fields that were added to a lake table, by its latest declaration."""
    properties = {row["key"]: row["value"] for row in spark.sql(f"SHOW TBLPROPERTIES {_check_name(table)}").collect()}
    added = [field for field in spark.table(table).schema if field.name not in LAKE_SCHEMA.fieldNames()]
    return [AddedField(f.name, f.dataType.simpleString(), properties[ADDED_SINCE + f.name]) for f in added]


def table_rows(rows: DataFrame, table: str) -> DataFrame:
    """`rows` with the columns of a lake table, in its order; columns added to the table may be missing and are null."""
    fields = rows.sparkSession.table(_check_name(table)).schema
    known = set(rows.columns) | set(LAKE_SCHEMA.fieldNames())
    return rows.select(*[F.col(f.name) if f.name in known else F.lit(None).cast(f.dataType).alias(f.name) for f in fields])


def partition_spec(values: dict) -> str:
    """One hour's partition values as SQL, for ALTER TABLE ... PARTITION (...)."""
    return ", ".join(f"{name}='{values[name]}'" for name in PARTITION_COLUMNS)


def load_partitions(spark: SparkSession, table: str) -> None:
    """Register hour folders under the table's location that the catalog does not list yet.

    Listed hours keep the folder that the catalog names, so hours rewritten by maintenance stay so.
    """
    listed = {hour_folder(values) for values in listed_hours(spark, table)}
    try:
        found = read_lake(spark, table_location(spark, table)).select(*PARTITION_COLUMNS).distinct().collect()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        found = []
    add_hours(spark, table, [row.asDict() for row in found if hour_folder(row.asDict()) not in listed])


def table_location(spark: SparkSession, table: str, values: dict | None = None) -> str:
    """The folder of a table, or of one of its listed hours."""
    hour = f" PARTITION ({partition_spec(values)})" if values else ""
    described = spark.sql(f"DESCRIBE FORMATTED {_check_name(table)}{hour}").where("col_name = 'Location'")
    return described.first()["data_type"].rstrip("/")


def hour_folder(values: dict) -> str:
    """One hour's folder below its table: year=/month=/day=/hour=."""
    return "/".join(f"{name}={values[name]}" for name in PARTITION_COLUMNS)


def listed_hours(spark: SparkSession, table: str) -> list[dict]:
    """The hours that the catalog lists for a table."""
    rows = spark.sql(f"SHOW PARTITIONS {_check_name(table)}").collect()
    return [dict(part.split("=", 1) for part in row[0].split("/")) for row in rows]


def add_hours(spark: SparkSession, table: str, hours: list[dict]) -> None:
    """List hours at their own folders, in one step; those listed already stay as they are."""
    if hours:
        partitions = " ".join(f"PARTITION ({partition_spec(values)})" for values in hours)
        spark.sql(f"ALTER TABLE {_check_name(table)} ADD IF NOT EXISTS {partitions}")


def append_once(rows: DataFrame, table: str, name: str, max_records_per_file: int = 0) -> bool:
    """Append lake rows to a table as the landing `name`; False if it had landed before.

    Each row goes to the folder that the table now uses for its hour, so landings go on after maintenance
    has moved an hour. New hours are listed.
    """
    spark = rows.sparkSession

    def prepare(hours: list[dict]) -> dict[str, str]:
        listed = {hour_folder(values) for values in listed_hours(spark, table)}
        add_hours(spark, table, [values for values in hours if hour_folder(values) not in listed])
        return {hour_folder(values): table_location(spark, table, values) for values in hours}

    landed = land(table_rows(rows, table), table_location(spark, table), name, PARTITION_COLUMNS, prepare, max_records_per_file)
    spark.catalog.refreshTable(table)
    return landed


def write_errors_once(rows: DataFrame, location: str, name: str) -> bool:
    """Add error rows, original bytes kept, under ``error_type=/year=/month=/day=/hour=``, as the landing `name`."""
    return land(rows, location, name, ["error_type", *PARTITION_COLUMNS])


def scan_file(spark: SparkSession, path: str) -> DataFrame:
    """Read one Parquet file exactly as stored; partition strings stay plain string columns."""
    return spark.read.parquet(path)


def read_lake(spark: SparkSession, location: str) -> DataFrame:
    """Read a lake folder by path with the lake schema, so partition values stay strings."""
    return spark.read.schema(LAKE_SCHEMA).parquet(location)


def hour_partition(table: DataFrame, year: str, month: str, day: str, hour: str) -> DataFrame:
    """Rows of one hour partition; the equality filters on partition columns prune all other folders."""
    return table.where(
        (F.col("year") == F.lit(year))
        & (F.col("month") == F.lit(month))
        & (F.col("day") == F.lit(day))
        & (F.col("hour") == F.lit(hour))
    )


def partition_row_counts(table: DataFrame) -> DataFrame:
    """Rows per partition of a lake table."""
    return table.groupBy(*PARTITION_COLUMNS).agg(F.count(F.lit(1)).alias("row_count"))


def local_path(location: str) -> str | None:
    """The local file-system path of a location, or None when it is remote."""
    if location.startswith("file:"):
        return location[len("file:"):]
    if "://" in location:
        return None
    return location


def ensure_dir(location: str) -> None:
    path = local_path(location)
    if path is not None:
        os.makedirs(path, exist_ok=True)
