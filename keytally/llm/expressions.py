"""Column expressions for working on arrays within a row."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    concat,
    element_at,
    lit,
    sequence,
    size,
    transform,
)

_SCAN_BLOCK = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` reuses it or loops."""
    return transform(array(value), lambda bound_value: body(bound_value))[0]


def scan(values: Column, merge: Callable[[Column, Column], Column]) -> Column:
    """Compute an integer prefix scan from 0, where element ``i`` aggregates the first ``i`` values.

    Appending to an array copies it, so values are processed in blocks to keep long arrays cheap.
    """

    def append_value(acc: Column, value: Column) -> Column:
        return concat(acc, array(merge(element_at(acc, -1), value)))

    def scan_blocks(bound_values: Column) -> Column:
        def append_block(acc: Column, start: Column) -> Column:
            block = F.slice(bound_values, start + 1, _SCAN_BLOCK)
            scanned = aggregate(block, F.slice(acc, -1, 1), append_value)
            return concat(acc, F.slice(scanned, 2, _SCAN_BLOCK))

        starts = sequence(lit(0), size(bound_values), lit(_SCAN_BLOCK))
        return aggregate(starts, array(lit(0)).cast("array<int>"), append_block)

    return let(values, scan_blocks)
