"""Text formatting for records, totals and timestamps."""

from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    floor,
    get,
    lit,
    pmod,
    regexp_replace,
    split,
    timestamp_add,
    when,
)

from keytally.functions.clock import (
    DAY_MS,
    HOUR_MS,
    MINUTE_MS,
    SECOND_MS,
    to_local_time,
)

# Downstream consumers match these output formats exactly: the running total line, the two lines
# emitted when a timer fires, and the two variants of the invalid record message.
TOTAL_LINE_TEMPLATE = "当前currentValue : %s"
TIMER_LINE_TEMPLATE = "onTimer-->%s Watermark -->%s"
TIMER_TOTAL_LINE_TEMPLATE = "onTimer--sumState_value :%s"
BAD_DATA_SPACED_TEMPLATE = "Bad data [%s] ..."
BAD_DATA_UNSPACED_TEMPLATE = "Bad data [%s]..."

NULL_TEXT = "null"

# A lookup is faster than formatting and zero-padding a number for every row.
_TWO_DIGITS = " ".join(f"{number:02d}" for number in range(60))

_SCHEME_AND_AUTHORITY_PATTERN = r"^[A-Za-z][A-Za-z0-9+.\-]*:(//[^/]*)?"


def format_field(field: Column) -> Column:
    """Cast a field to string, rendering nulls as ``null``."""
    return coalesce(field.cast("string"), lit(NULL_TEXT))


def format_template(template: str, *fields: Column) -> Column:
    """Replace each ``%s`` in ``template`` with the corresponding field.

    The template is split once on the driver, whereas ``format_string`` would parse it per row.
    """
    prefix, *literals = template.split("%s")
    parts = [lit(prefix)]
    for field, literal in zip(fields, literals, strict=True):
        parts += [format_field(field), lit(literal)]
    return concat(*parts)


def format_tuple_line(*fields: Column) -> Column:
    """Format fields as ``(a,b,c)``, without quoting or escaping."""
    return format_template(f"({','.join(['%s'] * len(fields))})", *fields)


def format_total_line(total: Column) -> Column:
    """Format the output line for a running total."""
    return format_template(TOTAL_LINE_TEMPLATE, total)


def stamp_text(ms: Column, time_zone: str = "UTC") -> Column:
    """An instant as ``2024-10-27 12:00:00.12``: no trailing zeros, but always a fraction."""
    ms = to_local_time(ms, time_zone)
    # Unlike date_format, casting a timestamp_ntz does not depend on the session time zone.
    timestamp = timestamp_add(
        "MILLISECOND", ms, lit("1970-01-01").cast("timestamp_ntz")
    )
    is_whole_second = pmod(ms, lit(SECOND_MS)) == 0
    return concat(timestamp.cast("string"), when(is_whole_second, ".0").otherwise(""))


def time_of_day(ms: Column, time_zone: str = "UTC") -> Column:
    """Format ``ms`` as ``HH:mm:ss``."""
    ms = to_local_time(ms, time_zone)
    units_ms = pairwise((DAY_MS, HOUR_MS, MINUTE_MS, SECOND_MS))
    parts = (floor(pmod(ms, lit(parent_unit)) / unit) for parent_unit, unit in units_ms)
    digit_lookup = split(lit(_TWO_DIGITS), " ")
    return concat_ws(":", *(get(digit_lookup, part.cast("int")) for part in parts))


def format_timestamped_line(time_zone: str = "UTC") -> Column:
    """Format a record as ``(key,value,timestamp)``, using its arrival time."""
    return format_tuple_line(
        col("key"), col("value"), stamp_text(col("arrival_ms"), time_zone)
    )


def without_scheme(path: Column) -> Column:
    """Strip the leading ``scheme:`` or ``scheme://authority`` from a path."""
    return regexp_replace(path, _SCHEME_AND_AUTHORITY_PATTERN, "")
