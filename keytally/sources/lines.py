"""Parsing of records captured as text lines."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    length,
    lit,
    nullif,
    struct,
    substring,
    substring_index,
    when,
)

from keytally.functions.text import NULL_TEXT

# Matches the text after the key in "(key,value,ts_ms)". Timestamps are limited to 18 significant
# digits so that window arithmetic does not overflow 64 bits.
_VALUE_AND_TIME_PATTERN = r"\A(null|-?[0-9]+),(null|-?0*[0-9]{1,18})\)\z"


def parse_tuple_lines(lines: DataFrame) -> DataFrame:
    """Parse ``line`` and add the columns ``is_valid``, ``key``, ``value`` and ``ts_ms``.

    Accepts batch or streaming input. Lines are split at the last two commas, so the key may contain
    any character. The literal ``null`` is parsed as null. Malformed lines and lines whose value
    overflows 32 bits are marked invalid, with all parsed fields null.
    """
    line, tail = col("line"), col("_tail")
    value_text = substring_index(tail, ",", 1)
    is_valid_value = value_text.try_cast("int").isNotNull() | (value_text == NULL_TEXT)
    is_well_formed = (
        line.startswith("(") & (tail != line) & tail.rlike(_VALUE_AND_TIME_PATTERN)
    )

    time_text = substring_index(substring_index(tail, ",", -1), ")", 1)
    fields = struct(
        substring(line, 2, length(line) - length(tail) - len("(,")).alias("key"),
        value_text.try_cast("int").alias("value"),
        time_text.try_cast("bigint").alias("ts_ms"),
    )
    # Wrap the fields in explode() so they are parsed once, not again in each downstream filter.
    parsed_df = lines.withColumn("_tail", substring_index(line, ",", -2)).withColumn(
        "_fields", explode(array(when(is_well_formed & is_valid_value, fields)))
    )
    return parsed_df.select(
        *lines.columns,
        col("_fields").isNotNull().alias("is_valid"),
        nullif("_fields.key", lit(NULL_TEXT)).alias("key"),
        "_fields.value",
        "_fields.ts_ms",
    )
