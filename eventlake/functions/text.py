"""Text formats of output lines and partition values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def double_text(value: Column) -> Column:
    """A double in shortest round-trip decimal with at least one fraction digit ("0.7", "51.0").

    Spark writes small and large doubles with an exponent ("1.23456785E7"); their point is moved here.
    """
    text = value.cast("string")
    parts = r"^(-?)([0-9])\.([0-9]+)E(-?[0-9]+)$"
    sign, exponent = F.regexp_extract(text, parts, 1), F.regexp_extract(text, parts, 4).try_cast("int")
    digits = F.concat(F.regexp_extract(text, parts, 2), F.regexp_replace(F.regexp_extract(text, parts, 3), "^0$", ""))
    whole = F.rpad(F.substring(digits, F.lit(1), exponent + 1), exponent + 1, "0")
    fraction = F.substring(digits, exponent + 2, F.length(digits))
    large = F.concat(sign, whole, F.lit("."), F.when(fraction == "", "0").otherwise(fraction))
    small = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -exponent - 1), digits)
    return F.when(exponent.isNull(), text).when(exponent >= 0, large).otherwise(small)


def count_text(count: Column) -> Column:
    """A count written as a double with one fraction digit ("6.0")."""
    return F.concat(count.cast("string"), F.lit(".0"))


def hour_partition_columns(ts: Column) -> list[Column]:
    """Zero-padded UTC year, month, day and hour strings of a timestamp, as lake partition values."""
    return [
        F.date_format(ts, "yyyy").alias("year"),
        F.date_format(ts, "MM").alias("month"),
        F.date_format(ts, "dd").alias("day"),
        F.date_format(ts, "HH").alias("hour"),
    ]


PARTITION_COLUMNS = ["year", "month", "day", "hour"]
