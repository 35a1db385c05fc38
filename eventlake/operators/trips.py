"""Trip payload rules: the delivery handler's filter, the streaming SQL filter, and conversion.

Two filters decide which trip records count, and they disagree on purpose:

- The **handler rule** (used before landing) tests ``type`` and then the four coordinates in a
  fixed order. Zero or ``false`` drops a record, a JSON null or a string passes, and an absent key
  or unreadable payload is an error. Kept records must carry ``trip_id``.
- The **SQL rule** (used for statistics) keeps a record only when ``type`` is exactly "trip", the
  four coordinates are non-zero JSON numbers, and the other declared fields are absent, null or of
  their kind.

Kept records are then converted to the lake's ten typed columns; a field that is present but not of
its kind makes the record a conversion error. All of it is column expressions over one parse.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake.functions import payload as P
from eventlake.functions.text import hour_partition_columns

# The ten trip columns of the lake table, in table order, with their Spark types.
TRIP_COLUMNS = [
    ("pickup_latitude", "double"),
    ("pickup_longitude", "double"),
    ("dropoff_latitude", "double"),
    ("dropoff_longitude", "double"),
    ("trip_id", "bigint"),
    ("trip_distance", "double"),
    ("passenger_count", "int"),
    ("pickup_datetime", "timestamp"),
    ("dropoff_datetime", "timestamp"),
    ("total_amount", "double"),
]
TRIP_COLUMN_NAMES = [name for name, _ in TRIP_COLUMNS]
COORDINATES = ["pickup_latitude", "pickup_longitude", "dropoff_latitude", "dropoff_longitude"]

# The order in which the delivery handler tests the coordinates.
HANDLER_COORDINATE_ORDER = ["pickup_longitude", "pickup_latitude", "dropoff_latitude", "dropoff_longitude"]

# Declared payload fields: the ten columns plus the record type.
DECLARED_FIELDS = ["type", *TRIP_COLUMN_NAMES]

# What the delivery handler looks at.
HANDLER_FIELDS = ["type", *COORDINATES, "trip_id"]

# Fields that hold a number.
NUMBER_FIELDS = [name for name, spark_type in TRIP_COLUMNS if spark_type != "timestamp"]

# Fields decoded in one step. Java compiles no method of over 8,000 bytes, and Spark makes one method of each step.
FIELDS_PER_STEP = 3

# Longest record type the corrected stream schema accepts.
TYPE_MAX_LENGTH = 9


@dataclass(frozen=True)
class AddedField:
    """A payload field that the lake holds beside the ten trip columns, for records from `since` (UTC) on."""

    name: str
    spark_type: str
    since: str

    def applies(self, time_col: str) -> Column:
        return F.col(time_col) >= F.lit(self.since).cast("timestamp")


def _barrier(df: DataFrame) -> DataFrame:
    """Pin computed columns so later filters cannot be pushed below them and recompute the parse."""
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))


def parse_payloads(records: DataFrame, data_col: str = "data", keep_data: bool = True) -> DataFrame:
    """Add ``_text`` (UTF-8 text or null), ``_doc`` (the single JSON value) and ``_is_object``.

    With `keep_data` false the raw payload column is dropped once parsed, so later stages do not
    carry it.
    """
    with_text = records.withColumn("_text", P.payload_text(F.col(data_col)))
    with_doc = with_text.withColumn("_doc", P.single_json_value(F.col("_text")))
    if not keep_data:
        with_doc = with_doc.drop(data_col)
    is_object = F.col("_doc").isNotNull() & (P.leading_char(F.col("_text")) == "{")
    return _barrier(with_doc).withColumn("_is_object", is_object)


def _typed(name: str, spark_type: str, value: Column, kind: Column) -> Column:
    """The typed value of one declared field; null when absent, null or not of its kind."""
    if spark_type == "double":
        return F.when(P.is_number(kind), P.as_double(value))
    if spark_type == "bigint":
        return F.when(kind == "integer", P.as_long(value))
    if spark_type == "int":
        return F.when(kind == "integer", P.as_int(value))
    if spark_type == "timestamp":
        return P.time_value(value, kind)
    if spark_type in ("string", "type"):
        return F.when(kind == "string", P.as_string(value))
    raise ValueError(f"unknown field type {spark_type} for {name}")


def _is_spelling_of(name: str) -> Callable[[Column], Column]:
    return lambda key: F.translate(key, ascii_uppercase, ascii_lowercase) == name


def repaired_fields(parsed: DataFrame) -> dict[str, Column]:
    """The declared fields of parsed payloads, with misspelt keys and quoted numbers put right.

    For an absent field, the last key that differs from its name only in the case of A-Z stands in. In a
    number field, a string that is exactly a JSON number becomes that number.
    """
    keys = F.json_object_keys("_text")
    values = F.try_variant_get("_doc", "$", "map<string,variant>")
    fields = {}
    for name in DECLARED_FIELDS:
        alike = F.filter(keys, _is_spelling_of(name))
        key = F.when(F.array_contains(keys, name), name).otherwise(F.try_element_at(alike, F.lit(-1)))
        value = F.try_element_at(values, key)
        if name in NUMBER_FIELDS:
            text = F.when(F.schema_of_variant(value) == "STRING", P.as_string(value))
            number = F.when(text.rlike(P.JSON_NUMBER_PATTERN), F.try_parse_json(text))
            value = F.coalesce(number, value)
        fields[name] = value
    return fields


def decode_trips(
    records: DataFrame, data_col: str = "data", keep_data: bool = True, fields: list[str] | None = None, repair: bool = False,
    added: Sequence[AddedField] = (),
) -> DataFrame:
    """Parse trip payloads once and add, per declared field, its kind, typed value and fit flag.

    Added columns: ``_is_object``; ``_k_<field>`` (kind or null when absent); ``_t_<field>`` (typed
    value, null when absent, null or not of its kind); ``_ok_<field>``; ``_type_text`` (the type when
    it is a string); and the zero tests the handler uses, ``_z_<coordinate>``. `fields` names the fields that
    are needed, the type and coordinates among them; the others are not decoded. With `repair`, values are
    those of `repaired_fields`. Fields `added` to the lake are decoded like the declared ones.
    """
    fields = DECLARED_FIELDS if fields is None else fields
    parsed = parse_payloads(records, data_col, keep_data)
    values = repaired_fields(parsed) if repair else {name: P.field(F.col("_doc"), name) for name in fields}
    values |= {field.name: P.field(F.col("_doc"), field.name) for field in added}
    fields = [*fields, *[field.name for field in added]]
    decoded = _barrier(parsed.select("*", *[values[name].alias(f"_v_{name}") for name in fields]))
    types = {"type": "type", **dict(TRIP_COLUMNS), **{field.name: field.spark_type for field in added}}
    for first in range(0, len(fields), FIELDS_PER_STEP):
        decoded = _barrier(_decode_fields(decoded, {name: types[name] for name in fields[first : first + FIELDS_PER_STEP]}))
    return decoded.drop("_doc", "_text")


def _decode_fields(found: DataFrame, types: dict[str, str]) -> DataFrame:
    """Replace the values ``_v_<field>`` of the fields in `types` by their kinds, typed values and tests."""
    # Each step reads the columns of the one before, so that no value is worked out twice.
    schemas = found.select("*", *[F.schema_of_variant(f"_v_{name}").alias(f"_s_{name}") for name in types])
    kinds = schemas.select("*", *[P.kind_of_schema(F.col(f"_s_{name}")).alias(f"_k_{name}") for name in types])
    typed = kinds.select("*", *[
        _typed(name, spark_type, F.col(f"_v_{name}"), F.col(f"_k_{name}")).alias("_type_text" if name == "type" else f"_t_{name}")
        for name, spark_type in types.items()
    ])
    if "type" in types:
        typed = typed.withColumn("_t_type", F.when(F.char_length("_type_text") <= TYPE_MAX_LENGTH, F.col("_type_text")))
    fits = [
        (F.col(f"_k_{name}").isNull() | (F.col(f"_k_{name}") == "null") | F.col(f"_t_{name}").isNotNull()).alias(f"_ok_{name}")
        for name in types
    ]
    zeros = [
        F.coalesce(
            (F.col(f"_t_{name}") == 0.0) | ((F.col(f"_k_{name}") == "boolean") & ~P.as_boolean(F.col(f"_v_{name}"))), F.lit(False)
        ).alias(f"_z_{name}")
        for name in COORDINATES if name in types
    ]
    return typed.select("*", *fits, *zeros).drop(*[f"_v_{name}" for name in types], *[f"_s_{name}" for name in types])


def handler_decision(decoded: DataFrame) -> DataFrame:
    """Add ``decision`` ('keep', 'drop', 'error') and ``reason`` by the delivery handler's rule.

    ``reason`` is 'not_json' or 'missing_field' for errors and null otherwise.
    """

    def k(name: str) -> Column:
        return F.col(f"_k_{name}")

    decision = F.when(~F.col("_is_object"), "error").when(k("type").isNull(), "error")
    reason = F.when(~F.col("_is_object"), "not_json").when(k("type").isNull(), "missing_field")
    is_trip = F.coalesce(F.col("_type_text") == "trip", F.lit(False))
    decision = decision.when(~is_trip, "drop")
    reason = reason.when(~is_trip, F.lit(None))
    for name in HANDLER_COORDINATE_ORDER:
        decision = decision.when(k(name).isNull(), "error").when(F.col(f"_z_{name}"), "drop")
        reason = reason.when(k(name).isNull(), "missing_field").when(F.col(f"_z_{name}"), F.lit(None))
    decision = decision.when(k("trip_id").isNull(), "error").otherwise("keep")
    reason = reason.when(k("trip_id").isNull(), "missing_field")
    return _barrier(decoded.withColumn("decision", decision).withColumn("reason", reason.cast("string")))


def converts(decoded: DataFrame) -> Column:
    """True when every one of the ten trip fields is absent, null or of its kind."""
    result = F.lit(True)
    for name in TRIP_COLUMN_NAMES:
        result = result & F.col(f"_ok_{name}")
    return result


def sql_counted(decoded: DataFrame) -> Column:
    """The streaming SQL rule: exact type "trip", non-zero numeric coordinates, fields of their kind."""
    counted = F.col("_is_object") & F.coalesce(F.col("_type_text") == "trip", F.lit(False))
    for name in COORDINATES:
        counted = counted & F.coalesce(F.col(f"_t_{name}") != 0.0, F.lit(False))
    for name in TRIP_COLUMN_NAMES:
        if name not in COORDINATES:
            counted = counted & F.col(f"_ok_{name}")
    return counted


def trip_columns() -> list[Column]:
    """The ten typed trip columns under their table names."""
    return [F.col(f"_t_{name}").alias(name) for name in TRIP_COLUMN_NAMES]


def classify_for_landing(
    records: DataFrame, time_col: str = "arrival_ts", keep_data: bool = True, repair: bool = False,
    added: Sequence[AddedField] = (),
) -> DataFrame:
    """Decide for every record whether it lands, is dropped, or is an error, and why.

    Adds ``outcome`` ('landed', 'dropped', 'error'), ``error_type`` and ``reason`` (null unless an
    error), the ten typed columns, and the zero-padded UTC hour partition strings of `time_col`.
    With `keep_data` false the raw payload is not carried (enough for lake rows, not for errors). With
    `repair`, misspelt keys and quoted numbers are put right first. Fields `added` to the lake become columns too; records from
    before a field was added have null there, whatever they hold.
    """
    decided = handler_decision(decode_trips(records, keep_data=keep_data, repair=repair, added=added))
    ok = converts(decided)
    for field in added:
        ok = ok & (F.col(f"_ok_{field.name}") | ~field.applies(time_col))
    outcome = (
        F.when(F.col("decision") == "drop", "dropped")
        .when(F.col("decision") == "error", "error")
        .when(ok, "landed")
        .otherwise("error")
    )
    reason = F.when(F.col("decision") == "error", F.col("reason")).when(
        (F.col("decision") == "keep") & ~ok, F.lit("bad_value")
    )
    error_type = (
        F.when(reason.isin("not_json", "missing_field"), "processing-failed")
        .when(reason == "bad_value", "format-conversion-failed")
    )
    return decided.select(
        *[c for c in records.columns if c in decided.columns],
        outcome.alias("outcome"),
        error_type.alias("error_type"),
        reason.alias("reason"),
        *trip_columns(),
        *[F.when(field.applies(time_col), F.col(f"_t_{field.name}")).alias(field.name) for field in added],
        *hour_partition_columns(F.col(time_col)),
    )


def land_rows(classified: DataFrame, added: Sequence[AddedField] = ()) -> DataFrame:
    """Lake rows of classified records: ten trip columns, `added` ones, and the hour partition strings."""
    return classified.where(F.col("outcome") == "landed").select(
        *TRIP_COLUMN_NAMES, *[field.name for field in added], "year", "month", "day", "hour"
    )


def error_rows(classified: DataFrame) -> DataFrame:
    """Error-output rows of classified records, with the original payload bytes."""
    return classified.where(F.col("outcome") == "error").select(
        "error_type", "reason", "seq", "shard", "arrival_ts", "data", "year", "month", "day", "hour"
    )


def filter_raw_trips(records: DataFrame) -> DataFrame:
    """The handler's decision for every record, forwarding the original bytes unchanged."""
    narrow = records.select("seq", "shard", "data")
    return handler_decision(decode_trips(narrow, fields=HANDLER_FIELDS)).select("seq", "shard", "decision", "data")


def clean_trips(records: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Records that pass the SQL rule, projected to the ten typed trip columns.

    `keep` names record columns to carry in front (default ``seq`` and ``arrival_ts``).
    """
    keep = ["seq", "arrival_ts"] if keep is None else keep
    decoded = decode_trips(records.select(*keep, "data"), keep_data=False)
    return decoded.where(sql_counted(decoded)).select(*keep, *trip_columns())


def conform(trips: DataFrame) -> DataFrame:
    """Cast cleaned trips to the declared narrow types: float distance and amount, int passengers."""
    narrow = {"trip_distance": "float", "total_amount": "float", "passenger_count": "int", "trip_id": "bigint"}
    return trips.select(
        *[F.col(c).cast(narrow[c]).alias(c) if c in narrow else F.col(c) for c in trips.columns]
    )


def apply_schema(records: DataFrame) -> DataFrame:
    """Parse object payloads with the declared schema and list the fields that do not fit it."""
    decoded = decode_trips(records.select("seq", "shard", "data"), keep_data=False).where(F.col("_is_object"))
    bad = F.array_compact(
        F.array(*[F.when(~F.col(f"_ok_{name}"), F.lit(name)) for name in sorted(DECLARED_FIELDS)])
    )
    return decoded.select(
        "seq",
        "shard",
        F.col("_t_type").alias("type"),
        *trip_columns(),
        bad.alias("bad_fields"),
    )


def filter_rule_diff(records: DataFrame) -> DataFrame:
    """Records on which the handler's filter and the SQL filter disagree, with both decisions."""
    decided = handler_decision(decode_trips(records.select("seq", "shard", "data"), keep_data=False))
    counted = sql_counted(decided)
    return decided.select(
        "seq", "shard", F.col("decision").alias("handler_decision"), counted.alias("sql_counted")
    ).where(
        ((F.col("handler_decision") == "keep") & ~F.col("sql_counted"))
        | ((F.col("handler_decision") != "keep") & F.col("sql_counted"))
    )


def decode_records(records: DataFrame) -> DataFrame:
    """Classify each payload: 'empty', 'not_utf8', 'object', 'array', 'scalar' or 'not_json'."""
    parsed = parse_payloads(records.select("seq", "shard", "data"))
    first = P.leading_char(F.col("_text"))
    payload_kind = (
        F.when(F.octet_length("data") == 0, "empty")
        .when(F.col("_text").isNull(), "not_utf8")
        .when(F.col("_doc").isNull(), "not_json")
        .when(first == "{", "object")
        .when(first == "[", "array")
        .otherwise("scalar")
    )
    return parsed.select(
        "seq", "shard", payload_kind.alias("payload_kind"), F.char_length("_text").cast("int").alias("text_length")
    )
