"""Decode raw payload bytes into JSON values and typed fields, inside the JVM.

Every rule in the library starts from the same questions: is the payload UTF-8 text, does it hold
exactly one JSON value, is that value an object, and what kind of value does a key hold? The
answers are plain column expressions over Spark's variant type, so each payload is parsed once and
fields are read from the binary variant without parsing again.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's JSON reader stops after the first complete value and ignores what follows, so the text is
# parsed inside an array that ends with a mark made of the text's own hash, which no text can hold. The
# mark comes back as the second element only when the text held exactly one value.

INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")

# The kinds a JSON value can have, as reported by `json_kind`.
KINDS = ("array", "boolean", "decimal", "integer", "null", "object", "string")


def payload_text(data: Column) -> Column:
    """The payload as text when its bytes are valid UTF-8, else null."""
    text = data.cast("string")
    return F.when(F.is_valid_utf8(text), text)


def single_json_value(text: Column) -> Column:
    """The one JSON value that `text` holds, as a variant; null unless the text is exactly one value.

    White space around the value is allowed (RFC 8259). Two concatenated values, trailing words,
    truncated text and blank text give null.
    """
    mark = F.md5(text.cast("binary"))
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), mark, F.lit('"]')))
    return F.when(F.try_variant_get(wrapped, "$[1]", "string") == mark, F.variant_get(wrapped, "$[0]", "variant"))


def is_object(value: Column) -> Column:
    """True when the variant holds a JSON object; false for other values; null stays false."""
    return F.coalesce(F.schema_of_variant(value).startswith("OBJECT"), F.lit(False))


def leading_char(text: Column) -> Column:
    """First character of the text after JSON white space; for one valid JSON value it tells the
    kind: '{' object, '[' array, anything else a scalar. Cheaper than inspecting the parsed value."""
    return F.regexp_extract(text, r"^[ \t\n\r]*(.)", 1)


def field(value: Column, name: str) -> Column:
    """The variant under key `name` (exact match), or SQL null when the key is absent."""
    escaped = name.replace("\\", "\\\\").replace('"', '\\"')
    return F.variant_get(value, f'$["{escaped}"]', "variant")


def json_kind(value: Column) -> Column:
    """Kind of a JSON value: 'null', 'integer', 'decimal', 'string', 'boolean', 'array', 'object'.

    Returns SQL null for an absent value. 'integer' is a number written without fraction or
    exponent (and any number too large for 64 bits that has no fraction); other numbers are
    'decimal'.
    """
    return kind_of_schema(F.schema_of_variant(value))


def kind_of_schema(schema: Column) -> Column:
    """The kind of the JSON value that has `schema`, the text `schema_of_variant` gives.

    Spark works out an expression again for every branch that uses it, so callers with many fields put the
    schemas in columns first.
    """
    return (
        F.when(schema == "VOID", "null")
        .when(schema.isin(*INTEGER_TYPES), "integer")
        .when(
            (F.length(schema) == 13) & schema.startswith("DECIMAL(") & schema.endswith(",0)")
            & (F.substring(schema, 9, 2) >= "19"),
            "integer",
        )
        .when(schema.startswith("DECIMAL") | schema.isin("DOUBLE", "FLOAT"), "decimal")
        .when(schema == "STRING", "string")
        .when(schema == "BOOLEAN", "boolean")
        .when(schema.startswith("ARRAY"), "array")
        .when(schema.startswith("OBJECT"), "object")
    )


def is_number(kind: Column) -> Column:
    return kind.isin("integer", "decimal")


def as_double(value: Column) -> Column:
    return F.try_variant_get(value, "$", "double")


def as_long(value: Column) -> Column:
    return F.try_variant_get(value, "$", "bigint")


def as_int(value: Column) -> Column:
    return F.try_variant_get(value, "$", "int")


def as_string(value: Column) -> Column:
    return F.try_variant_get(value, "$", "string")


def as_boolean(value: Column) -> Column:
    return F.try_variant_get(value, "$", "boolean")


# Accepted time text: date, 'T' or space, time, optional 1-6 digit fraction, optional 'Z' (UTC).
TIME_TEXT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?Z?\z"

# Epoch milliseconds whose microseconds still fit in a 64-bit timestamp.
_MAX_EPOCH_MILLIS = (2**63 - 1) // 1000


def time_value(value: Column, kind: Column) -> Column:
    """A timestamp from time text (read as UTC) or from an integer of epoch milliseconds."""
    text = as_string(value)
    # Once the text has the accepted shape, Spark's own timestamp cast reads it (a trailing 'Z' is
    # UTC, no zone is the session's UTC) and gives null for impossible dates.
    from_text = F.when((kind == "string") & text.rlike(TIME_TEXT_PATTERN), text.try_cast("timestamp"))
    millis = as_long(value)
    from_millis = F.when(
        (kind == "integer") & millis.between(-_MAX_EPOCH_MILLIS, _MAX_EPOCH_MILLIS), F.timestamp_millis(millis)
    )
    return F.coalesce(from_text, from_millis)


# A number as JSON writes it.
JSON_NUMBER_PATTERN = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"


def number_text(text: Column, name: str, value: Column) -> Column:
    """The number under key `name` (letters only) as the payload `text` writes it, such as "1.50".

    A parsed value no longer tells 1.50 from 1.5, so the number is looked up in the text: the last one after that
    key with this value.
    """
    written = F.regexp_extract_all(text, F.lit(rf'"{name}"[ \t\n\r]*:[ \t\n\r]*(-?[0-9][0-9.eE+-]*)'), 1)
    same = F.filter(written, lambda number: number.try_cast("double") == as_double(value))
    return F.coalesce(F.try_element_at(same, F.lit(-1)), as_string(value))


def json_text(value: Column, kind: Column, number: Column) -> Column:
    """A value as text the way a tree-model JSON reader reports it.

    Strings as written, JSON null as "null", numbers as `number` (see `number_text`), booleans as their JSON
    text, objects and arrays as empty text.
    """
    return (
        F.when(kind == "string", as_string(value))
        .when(kind == "null", F.lit("null"))
        .when(is_number(kind), number)
        .when(kind == "boolean", F.when(as_boolean(value), "true").otherwise("false"))
        .when(kind.isin("object", "array"), F.lit(""))
    )


# A decimal number written as text, after trimming: optional sign, digits with an optional point,
# optional exponent.
DECIMAL_TEXT_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def lenient_double(value: Column, kind: Column) -> Column:
    """A value as a double the way a tree-model JSON reader converts it.

    Numbers as they are, a string holding a decimal number as that number, true as 1.0, and null,
    false, other strings, objects and arrays as 0.0.
    """
    text = F.trim(as_string(value))
    return (
        F.when(is_number(kind), as_double(value))
        .when((kind == "string") & text.rlike(DECIMAL_TEXT_PATTERN), text.try_cast("double"))
        .when((kind == "boolean") & as_boolean(value), F.lit(1.0))
        .otherwise(F.lit(0.0))
    )


def decode_base64(text: Column) -> Column:
    """Standard base64 decoding with white space ignored; null when the rest is not valid base64."""
    compact = F.regexp_replace(text, r"\s", "")
    valid = (F.length(compact) % 4 == 0) & compact.rlike(r"^[A-Za-z0-9+/]*={0,2}$")
    return F.when(valid, F.try_to_binary(compact, F.lit("base64")))
