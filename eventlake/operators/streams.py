"""Stream health reports: key spread over shards, hot keys, resends and re-reads, shard reads.

A stored record is identified by (shard, seq); rows equal in both are consumer re-reads of the same
record. Every report aggregates with map-side partial aggregation, so a hot key or shard is
pre-counted in each task before the shuffle.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlake.functions import payload as P
from eventlake.session import checkpoint_root
from eventlake.operators.trips import parse_payloads


def stored_records(records: DataFrame, *cols: str) -> DataFrame:
    """One row per stored record (shard, seq), carrying `cols` (equal across copies)."""
    return records.groupBy("shard", "seq").agg(*[F.min(c).alias(c) for c in cols])


def shard_skew(records: DataFrame) -> DataFrame:
    """Per shard: records, distinct keys, the hottest key (ties to the smallest) and its share."""
    stored = records.select("shard", "seq", "partition_key").dropDuplicates(["shard", "seq"])
    per_key = stored.groupBy("shard", "partition_key").agg(F.count(F.lit(1)).alias("n"))
    top = F.min(F.struct((-F.col("n")).alias("neg"), F.col("partition_key").alias("key")))
    return per_key.groupBy("shard").agg(
        F.sum("n").cast("bigint").alias("records"),
        F.count(F.lit(1)).alias("distinct_keys"),
        top.alias("top"),
    ).select(
        "shard",
        "records",
        "distinct_keys",
        F.col("top.key").alias("top_key"),
        (-F.col("top.neg")).alias("top_key_records"),
        ((-F.col("top.neg")) / F.col("records")).alias("top_key_share"),
    )


def hot_partition_keys(records: DataFrame, k: int = 10) -> DataFrame:
    """The `k` partition keys with most rows (ties to the smallest key), with their share of all rows."""
    total = records.select(F.count(F.lit(1))).scalar()
    per_key = records.groupBy("partition_key").agg(F.count(F.lit(1)).alias("records"))
    top = per_key.orderBy(F.desc("records"), F.asc("partition_key")).limit(k)
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.desc("records"), F.asc("partition_key"))).cast("int")
    )
    return ranked.select("rank", "partition_key", "records", (F.col("records") / total).alias("share"))


def integral_trip_id(records: DataFrame, *keep: str) -> DataFrame:
    """Records whose payload is one JSON object with an integral ``trip_id``, with that id."""
    parsed = parse_payloads(records.select(*dict.fromkeys([*keep, "data"])))
    value = P.field(F.col("_doc"), "trip_id")
    with_id = parsed.where(F.col("_is_object")).select(
        *keep, F.when(P.json_kind(value) == "integer", P.as_long(value)).alias("trip_id")
    )
    return with_id.where(F.col("trip_id").isNotNull())


def repeated_trips(records: DataFrame) -> DataFrame:
    """Trips carried by more than one stored record, with distinct payloads and arrival spread."""
    ids = integral_trip_id(records, "shard", "seq", "arrival_ts", "data").select(
        "trip_id", "shard", "seq", "arrival_ts", F.sha2("data", 256).alias("payload_hash")
    )
    stored = ids.groupBy("trip_id", "shard", "seq").agg(
        F.min("arrival_ts").alias("arrival_ts"), F.min("payload_hash").alias("payload_hash")
    )
    return (
        stored.groupBy("trip_id")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count_distinct("payload_hash").alias("distinct_payloads"),
            F.min("arrival_ts").alias("first_arrival"),
            F.max("arrival_ts").alias("last_arrival"),
        )
        .where(F.col("records") > 1)
    )


def reread_records(records: DataFrame) -> DataFrame:
    """Stored records that occur in more than one row, with the number of copies."""
    return (
        records.groupBy("shard", "seq")
        .agg(F.count(F.lit(1)).alias("copies"), F.min("arrival_ts").alias("arrival_ts"))
        .where(F.col("copies") > 1)
    )


def ordered_positions(df: DataFrame, order: str | list[str], partitions: int | None = None) -> DataFrame:
    """Add ``position``: the 0-based rank of each row by the `order` columns, computed in parallel.

    Rows are range-partitioned on the order columns; each partition numbers its own rows, and a prefix sum
    of the per-partition counts (one small row per partition, broadcast) turns local numbers into
    global positions. No step moves all rows into one task.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    partitions = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order_cols = [order] if isinstance(order, str) else list(order)
    # Range bounds come from sampling, so the partition of a row is fixed once by checkpointing
    # (to the shared checkpoint folder) before counts and local numbers are derived from it. The
    # input is persisted first so that sampling and checkpointing do not recompute it.
    source = df.persist(StorageLevel.MEMORY_AND_DISK)
    placed = (
        source.repartitionByRange(partitions, *order_cols)
        .withColumn("_part", F.spark_partition_id())
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    ranged = placed.checkpoint(eager=True)
    placed.unpersist()
    source.unpersist()
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_part").orderBy(*order_cols)) - 1
    )
    counts = local.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    return (
        local.join(F.broadcast(offsets), "_part")
        .withColumn("position", (F.col("_offset") + F.col("_local")).cast("bigint"))
        .drop("_part", "_local", "_offset")
    )


def greatest_before(rows: DataFrame, order: str, value: str) -> DataFrame:
    """For each distinct `order`, the greatest `value` among all rows that come strictly before it, as ``before``.

    Rows equal in `order` are reduced to one first, so a value shared by many rows costs no more than others.
    Ranges of `order` then run in parallel: each takes its own running maximum, and the maximum of all earlier
    ranges, of which the driver holds one number each.
    """
    spark = rows.sparkSession
    checkpoint_root(spark)
    latest = rows.groupBy(order).agg(F.max(value).alias("_value"))
    placed = latest.repartitionByRange(order).withColumn("_part", F.spark_partition_id()).checkpoint(eager=True)
    reached = sorted(tuple(row) for row in placed.groupBy("_part").agg(F.max("_value")).collect())
    earlier, most = [], None
    for part, own_most in reached:
        earlier.append((part, most))
        most = own_most if most is None else max(most, own_most)
    kind = placed.schema["_value"].dataType.simpleString()
    starts = spark.createDataFrame(earlier, f"_part int, _earlier {kind}")
    running = Window.partitionBy("_part").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        placed.withColumn("_running", F.max("_value").over(running))
        .join(F.broadcast(starts), "_part")
        .select(order, F.greatest("_running", "_earlier").alias("before"))
    )


def running_total(rows: DataFrame, order: str, value: str) -> DataFrame:
    """Add ``total``, the sum of `value` over all rows up to each one by `order`, which no two rows share.

    Ranges of `order` are summed in parallel and start from the sum of all earlier ranges.
    """
    checkpoint_root(rows.sparkSession)
    placed = rows.repartitionByRange(order).withColumn("_part", F.spark_partition_id()).checkpoint(eager=True)
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sums = placed.groupBy("_part").agg(F.sum(value).alias("_sum"))  # one row for each range
    starts = sums.select("_part", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_start"))
    inside = F.sum(value).over(Window.partitionBy("_part").orderBy(order).rowsBetween(Window.unboundedPreceding, 0))
    totals = placed.withColumn("_inside", inside).join(F.broadcast(starts), "_part")
    return totals.withColumn("total", F.col("_start") + F.col("_inside")).drop("_part", "_inside", "_start")


def late_records(writes: DataFrame, every: str = "1 minute") -> DataFrame:
    """Per shard and window of arrival: rows, those stored behind rows that arrived later, and their greatest lag.

    `writes` has shard, arrival_ts and stored_at. A row's lag is how far the latest arrival among all rows
    stored before it, of any shard, lies after its own. The greatest lag of all is the lateness allowance with
    which a windowed stream loses no row.
    """
    micros = writes.select(
        "shard", "arrival_ts", F.unix_micros("arrival_ts").alias("arrival"), F.unix_micros("stored_at").alias("stored")
    )
    lag = F.greatest(F.coalesce(F.col("before") - F.col("arrival"), F.lit(0)), F.lit(0))
    lagging = micros.join(greatest_before(micros, "stored", "arrival"), "stored").withColumn("lag", lag)
    return lagging.groupBy(F.window("arrival_ts", every).start.alias("window_start"), "shard").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("lag") > 0).alias("late_records"),
        F.max("lag").alias("max_lag_us"),
    )


def read_shard(records: DataFrame, shard: int, batch_size: int = 25) -> DataFrame:
    """One shard's stored records in sequence order, numbered and cut into batches of `batch_size`.

    Only the chosen shard is read (the filter reaches the Parquet scan); copies of a record collapse
    to one row.
    """
    one = records.where(F.col("shard") == F.lit(shard)).select("seq", "arrival_ts", "data")
    stored = one.dropDuplicates(["seq"])
    numbered = ordered_positions(stored, "seq")
    return numbered.select(
        "seq",
        F.floor(F.col("position") / F.lit(batch_size)).cast("bigint").alias("batch_no"),
        "position",
        "arrival_ts",
        "data",
    )


def read_from(records: DataFrame, start: Column | str, time_col: str = "arrival_ts") -> DataFrame:
    """Records that arrived at or after `start`, skipping older ones even if stored later."""
    start_col = F.lit(start).cast("timestamp") if isinstance(start, str) else start
    return records.where(F.col(time_col) >= start_col)
