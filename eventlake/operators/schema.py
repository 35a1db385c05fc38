"""Schema discovery and drift tracking over JSON payloads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake.functions import payload as P
from eventlake.operators.trips import DECLARED_FIELDS, parse_payloads


# Digits from which a parsed number may no longer tell whether it was written with a fraction.
LONG_NUMBER = "[0-9]{19}"


def _written_kind(kind: Column) -> Column:
    """`kind`, with long numbers told apart by their text: whole numbers keep all their digits there."""
    same_key = F.filter(F.map_entries("_texts"), lambda entry: entry["key"] == F.col("key"))
    text = F.try_element_at(same_key, F.lit(-1))["value"]
    by_text = F.when(text.rlike("^-?[0-9]+$"), "integer").otherwise("decimal")
    return F.when(P.is_number(kind) & text.isNotNull(), by_text).otherwise(kind)


def payload_fields(records: DataFrame, *keep: str) -> DataFrame:
    """One row per top-level key of each object payload: key, value kind, text length, number.

    A key repeated within one object counts once, with its last value.
    """
    parsed = parse_payloads(records.select(*keep, "data")).where(F.col("_is_object"))
    # The texts are found before an object is taken apart, else Spark looks for long numbers again for each key.
    texts = F.when(F.col("_text").rlike(LONG_NUMBER), F.from_json("_text", "map<string,string>"))
    objects = parsed.select(*keep, "_doc", texts.alias("_texts"))
    exploded = objects.select(*keep, "_texts", F.explode(F.try_variant_get("_doc", "$", "map<string,variant>")))
    # Each step reads the columns of the one before, so that no value's schema is worked out twice.
    schemas = exploded.select("*", F.schema_of_variant("value").alias("_schema"))
    kinds = schemas.select("*", P.kind_of_schema(F.col("_schema")).alias("_kind"))
    written = kinds.select(*keep, "key", "value", _written_kind(F.col("_kind")).alias("kind"))
    return written.select(
        *keep,
        F.col("key").alias("field"),
        "kind",
        F.when(F.col("kind") == "string", F.char_length(P.as_string(F.col("value")))).alias("text_length"),
        F.when(P.is_number(F.col("kind")), P.as_double(F.col("value"))).alias("number"),
    )


def discover_schema(records: DataFrame) -> DataFrame:
    """Per top-level field: objects holding it, nulls, kinds seen, longest text, numeric range."""
    fields = payload_fields(records)
    return fields.groupBy("field").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("kind") == "null").alias("nulls"),
        F.sort_array(F.collect_set("kind")).alias("kinds"),
        F.max("text_length").cast("int").alias("max_length"),
        F.min("number").alias("min_number"),
        F.max("number").alias("max_number"),
    )


def unexpected_fields(
    records: DataFrame, declared: list[str] | None = None, time_col: str = "arrival_ts"
) -> DataFrame:
    """Keys outside the declared schema per arrival hour, with records and longest text value."""
    declared = DECLARED_FIELDS if declared is None else declared
    fields = payload_fields(records, time_col).where(~F.col("field").isin(*declared))
    return fields.groupBy(F.date_trunc("hour", F.col(time_col)).alias("hour_start"), "field").agg(
        F.count(F.lit(1)).alias("records"), F.max("text_length").cast("int").alias("max_length")
    )
