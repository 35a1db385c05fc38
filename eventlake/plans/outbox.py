"""Delivery that saves what the service has no room for, instead of failing whole batches.

An outbox sends records attempt by attempt. Each attempt's answers are stored before the next one starts, so a
run that fails goes on from the last stored attempt, in the same job or days later, and reports no record twice.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.functions.text import hour_partition_columns
from eventlake.operators import delivery as D
from eventlake.operators.trips import HANDLER_FIELDS, decode_trips, handler_decision
from eventlake.sources.lake import write_errors_once
from eventlake.sources.landings import exists

# Sends records (batch_id, sequence_number, data, ...) for the n-th time and adds the service's error_code.
Sender = Callable[[DataFrame, int], DataFrame]

_RECORDS = "batch_id long, position int, sequence_number string, trip_id long, data binary, invoked_at timestamp"


def kept_records(batches: DataFrame) -> DataFrame:
    """The records that the handler's rule keeps, of each batch once however often it was invoked."""
    decided = handler_decision(decode_trips(D.unpack_batches(batches.dropDuplicates(["batch_id"])), fields=HANDLER_FIELDS))
    trip_id = F.when(F.col("_k_trip_id") == "integer", F.col("_t_trip_id")).alias("trip_id")
    return decided.where(F.col("decision") == "keep").select(
        "batch_id", "position", "sequence_number", trip_id, "data", "invoked_at"
    )


def recorded_answers(faults: DataFrame) -> Sender:
    """Answers as recorded (batch_id, sequence_number, attempt, error_code) instead of a service's."""

    def send(records: DataFrame, attempt: int) -> DataFrame:
        codes = faults.where(F.col("attempt") == attempt).select("batch_id", "sequence_number", "error_code")
        return records.join(codes, ["batch_id", "sequence_number"], "left")

    return send


def through_client(client_factory) -> Sender:
    """Send each batch's records in one call of a client that `client_factory` builds on the executor.

    If answers are lost before they are stored, the records are sent again; batch and sequence number tell the
    service that they are the same.
    """

    def send(records: DataFrame, attempt: int) -> DataFrame:
        def put(batch: pd.DataFrame) -> pd.DataFrame:
            entries = list(zip(batch["sequence_number"], map(bytes, batch["data"]), strict=True))
            return batch.assign(error_code=client_factory().put_record_batch(entries, attempt))

        return records.groupBy("batch_id").applyInPandas(put, f"{_RECORDS}, error_code string")

    return send


class Outbox:
    """Records on their way to the delivery service, stored under `folder`; refused ones go to the error output."""

    def __init__(self, spark: SparkSession, folder: str, errors: str, retries: int = D.DEFAULT_RETRIES):
        self._spark, self._folder, self._errors, self._retries = spark, folder, errors, retries

    def _attempt(self, number: int) -> str:
        return f"{self._folder}/attempt={number}"

    def _answered(self, path: str) -> DataFrame:
        return self._spark.read.schema(f"{_RECORDS}, error_code string, outcome string").parquet(path)

    def send(self, sender: Sender, new_records: DataFrame) -> bool:
        """Make the next attempt: `new_records` at first, later those still throttled. False if none are left."""
        number = 0
        while exists(self._spark, f"{self._attempt(number)}/_SUCCESS"):
            number += 1
        waiting = new_records
        if number:
            last = self._answered(self._attempt(number - 1))
            refused = last.where("outcome = 'refused'").select(
                "batch_id", "position", "sequence_number", F.lit("delivery-failed").alias("error_type"), "error_code", "data",
                *hour_partition_columns(F.col("invoked_at")),
            )
            write_errors_once(refused, self._errors, f"attempt-{number - 1}")
            waiting = last.where("outcome = 'saved'").drop("outcome", "error_code")
            if waiting.isEmpty():
                return False
        code = F.col("error_code")
        outcome = F.when(code.isNull(), "delivered").when(code == D.THROTTLED, "saved").otherwise("refused")
        answered = sender(waiting, number).withColumn("outcome", outcome)
        answered.write.mode("overwrite").partitionBy("outcome").parquet(self._attempt(number))
        return True

    def outcomes(self) -> DataFrame:
        """One row per settled record: its outcome, how often it was sent, and whether it was saved for a later run."""
        sends = self._spark.read.schema(f"{_RECORDS}, error_code string, attempt int, outcome string").parquet(self._folder)
        return sends.where("outcome <> 'saved'").select(
            "batch_id", "position", "sequence_number", "trip_id", "outcome",
            (F.col("attempt") + 1).alias("attempts"), (F.col("attempt") > self._retries).alias("saved"),
        )
