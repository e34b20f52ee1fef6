"""Per-key running aggregates that stay parallel under data skew.

A plain ``Window.partitionBy(key)`` sorts all of a key's rows in one task. This module samples the
input to find hot keys and splits each into blocks of consecutive rows. Each block is windowed
independently, starting from a prefix row that aggregates all of the key's preceding blocks. A
single pass shuffles the rows once, like a plain window. Sampling only affects load balancing: the
result is the same for any block boundaries.
"""

import json
import math
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    first,
    from_json,
    get,
    last,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from keytally.functions.records import KEY_COLS, coalesce_zero
from keytally.session import estimate_size_bytes, get_shuffle_partitions
from keytally.storage import materialize, scratch_folder

PersistFunction = Callable[[DataFrame], DataFrame]

# Approximate minimum number of rows per block.
MIN_BLOCK_ROWS_CONF = "spark.keytally.minBlockRows"
DEFAULT_MIN_BLOCK_ROWS = 100_000

# Skip sampling if the estimated input size is below this many blocks, assuming this row size.
_SMALL_BLOCK_COUNT = 10
_ROW_BYTES = 32

# Several blocks per shuffle partition balance the tasks. Beyond _MAX_BLOCKS, blocks grow instead.
_BLOCKS_PER_PARTITION = 8
_MAX_BLOCKS = 65_536
_SAMPLES_PER_BLOCK = 32

_BLOCK_COL = "_block"
_PRECEDING = "_earlier"
_KEY_HASH_COL = "_key_hash"


@dataclass(frozen=True)
class RunningAggregate:
    """A running aggregate that can be computed block by block.

    ``fold`` aggregates ordered values. ``summarise`` computes the same result for a whole block
    from unordered values and their positions. Either result is a partial aggregate that can be
    passed to ``fold`` in place of the original values.
    """

    value: Column
    fold: Callable[[Column], Column]
    summarise: Callable[[Column, Column], Column]
    includes_own_row: bool

    def over(self, window: WindowSpec) -> Column:
        """Return the running aggregate within each partition of ``window``."""
        frame_end = Window.currentRow if self.includes_own_row else -1
        return self.fold(self.value).over(
            window.rowsBetween(Window.unboundedPreceding, frame_end)
        )


def sum_so_far(amount: Column) -> RunningAggregate:
    """Return the running sum through the current row, treating nulls as 0."""
    return RunningAggregate(
        coalesce_zero(amount),
        fold=F.sum,
        summarise=lambda value, _: F.sum(value),
        includes_own_row=True,
    )


def first_so_far(value: Column) -> RunningAggregate:
    """Return the first non-null value up to and including the current row."""
    return RunningAggregate(
        value,
        fold=lambda value: first(value, ignorenulls=True),
        summarise=lambda value, position: min_by(
            value, when(value.isNotNull(), position)
        ),
        includes_own_row=True,
    )


def last_before(value: Column) -> RunningAggregate:
    """Return the last non-null value before the current row."""
    return RunningAggregate(
        value,
        fold=lambda value: last(value, ignorenulls=True),
        summarise=lambda value, position: max_by(
            value, when(value.isNotNull(), position)
        ),
        includes_own_row=False,
    )


def max_before(value: Column) -> RunningAggregate:
    """Return the maximum value before the current row."""
    return RunningAggregate(
        value,
        fold=F.max,
        summarise=lambda value, _: F.max(value),
        includes_own_row=False,
    )


def keep_in_shared_folder(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` in a scratch directory so that repeated reads do not recompute them."""
    return materialize(rows, scratch_folder(rows.sparkSession, "pass"))


def add_running_aggregates(
    rows: DataFrame,
    order_cols: Sequence[str],
    *passes: Mapping[str, RunningAggregate],
    by: Sequence[str] = KEY_COLS,
    sample_from: DataFrame | None = None,
    keep: PersistFunction = keep_in_shared_folder,
) -> DataFrame:
    """Add running aggregates over each key's rows, ordered by ``order_cols``.

    Args:
        rows: A table or a micro-batch.
        order_cols: Integer columns that order a key's rows; nulls sort first.
        passes: Aggregates by output column name. A pass may use columns added by earlier passes.
        by: The key columns.
        sample_from: A similar DataFrame to sample for hot keys, if ``rows`` is costly to compute.
        keep: Persists a pass's result when keys are split, since the next pass reads it twice.
    """
    key_hash = xxhash64(*by).alias(_KEY_HASH_COL)
    positions_df = (rows if sample_from is None else sample_from).select(
        key_hash, *order_cols
    )
    boundaries = _find_block_boundaries(positions_df, order_cols)

    if boundaries:
        is_hot_key = col(_KEY_HASH_COL).isin(
            sorted({boundary[_KEY_HASH_COL] for boundary in boundaries})
        )
        rows = _assign_block_ids(
            rows.select("*", key_hash), is_hot_key, boundaries, positions_df.schema
        )
        for pass_index, aggregates in enumerate(passes):
            rows = _aggregate_in_blocks(
                keep(rows) if pass_index else rows,
                is_hot_key,
                by,
                order_cols,
                aggregates,
            )
    else:
        rows, key_window = _repartition_and_sort(rows, by, order_cols)
        for aggregates in passes:
            rows = rows.withColumns(
                {name: agg.over(key_window) for name, agg in aggregates.items()}
            )
    return rows.drop(_KEY_HASH_COL, _BLOCK_COL)


def _repartition_and_sort(
    rows: DataFrame,
    by: Sequence[str],
    order_cols: Sequence[Column | str],
    *block_cols: str,
) -> tuple[DataFrame, WindowSpec]:
    """Repartition by key and ``block_cols``, sort, and return the rows and matching window spec.

    If the window triggered the shuffle, each row would also carry the hash and aggregate inputs.
    """
    # Keys often share a prefix, so sorting by the hash first avoids most comparisons.
    partition_cols = (_KEY_HASH_COL, *by, *block_cols)
    shuffled_df = (
        rows.drop(_KEY_HASH_COL)
        .repartition(*by, *block_cols)
        .withColumn(_KEY_HASH_COL, xxhash64(*by))
    )
    return shuffled_df.sortWithinPartitions(
        *partition_cols, *order_cols
    ), Window.partitionBy(*partition_cols).orderBy(*order_cols)


def _aggregate_in_blocks(
    rows: DataFrame,
    is_hot_key: Column,
    by: Sequence[str],
    order_cols: Sequence[str],
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Compute running aggregates per block, seeding each block with a prefix row.

    Prefix rows are shuffled together with the data rather than collected on the driver.
    """
    position = struct(*order_cols)
    block_summaries_df = (
        rows.filter(is_hot_key)
        .groupBy(*by, _BLOCK_COL)
        .agg(
            *(
                agg.summarise(agg.value, position).alias(name)
                for name, agg in aggregates.items()
            )
        )
    )
    preceding_window = (
        Window.partitionBy(*by)
        .orderBy(_BLOCK_COL)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_exprs = (
        agg.fold(col(name)).over(preceding_window).alias(name)
        for name, agg in aggregates.items()
    )
    prefix_df = block_summaries_df.select(
        *by, _BLOCK_COL, struct(*prefix_exprs).alias(_PRECEDING)
    )

    # A prefix row has null sort columns, and must also sort before data rows whose own are null.
    prefix = col(_PRECEDING)
    is_data_row = col(_PRECEDING).isNull()
    combined_df = rows.unionByName(prefix_df, allowMissingColumns=True)
    combined_df, block_window = _repartition_and_sort(
        combined_df, by, (*order_cols, is_data_row), _BLOCK_COL
    )
    output_cols = {
        name: replace(
            agg, value=when(is_data_row, agg.value).otherwise(prefix[name])
        ).over(block_window)
        for name, agg in aggregates.items()
    }
    return combined_df.withColumns(output_cols).filter(is_data_row).drop(_PRECEDING)


def _find_block_boundaries(
    positions_df: DataFrame, order_cols: Sequence[str]
) -> list[Row]:
    """Return the positions at which blocks begin, in ascending order.

    Block size scales with the data, which bounds the sample size and limits the boundaries to
    about ``_MAX_BLOCKS``. Boundaries are embedded as literals so retried tasks see the same ones.
    """
    spark = positions_df.sparkSession
    min_rows = int(spark.conf.get(MIN_BLOCK_ROWS_CONF, str(DEFAULT_MIN_BLOCK_ROWS)))
    if estimate_size_bytes(positions_df) < _SMALL_BLOCK_COUNT * min_rows * _ROW_BYTES:
        return []
    row_count = positions_df.count()
    num_partitions = get_shuffle_partitions(spark)
    max_blocks = min(_BLOCKS_PER_PARTITION * num_partitions, _MAX_BLOCKS)
    rows_per_block = max(min_rows, math.ceil(row_count / max_blocks))
    if row_count <= rows_per_block:
        return []
    samples_per_block = min(_SAMPLES_PER_BLOCK, rows_per_block)
    rank = row_number().over(Window.partitionBy(_KEY_HASH_COL).orderBy(*order_cols))
    boundaries = (
        positions_df.sample(samples_per_block / rows_per_block, seed=0)
        .withColumn("_rank", rank)
        .filter(col("_rank") % samples_per_block == 0)
        .drop("_rank")
        .collect()
    )
    # Splitting a key costs a second pass over it, so only split keys larger than an average task.
    boundary_counts = Counter(row[_KEY_HASH_COL] for row in boundaries)
    blocks_per_task = row_count / num_partitions / rows_per_block
    hot_key_boundaries = (
        row
        for row in boundaries
        if boundary_counts[row[_KEY_HASH_COL]] >= blocks_per_task
    )
    return sorted(
        hot_key_boundaries,
        key=lambda row: [(field is not None, field) for field in row],
    )


def _assign_block_ids(
    rows: DataFrame, is_hot_key: Column, boundaries: list[Row], schema: StructType
) -> DataFrame:
    """Assign each hot-key row a block ID: the number of boundaries at or before its position.

    Uses a binary search in which each step is a separate projection that compiles to plain Java.
    The same search written with ``aggregate`` is interpreted and several times slower.
    """
    position_type = schema.simpleString()
    block_id = col(_BLOCK_COL)
    position = struct(*schema.names).cast(position_type)
    rows = rows.withColumns(
        {_BLOCK_COL: when(is_hot_key, 0), "_position": when(is_hot_key, position)}
    )
    for bit in reversed(range(len(boundaries).bit_length())):
        # The higher bits of the block ID select the boundary that determines this bit.
        candidates_json = json.dumps(
            [row.asDict() for row in boundaries[2**bit - 1 :: 2 ** (bit + 1)]]
        )
        boundary = get(
            from_json(lit(candidates_json), f"array<{position_type}>"), block_id
        )
        bit_value = when(boundary <= col("_position"), 1).otherwise(0)
        rows = rows.withColumn(_BLOCK_COL, 2 * block_id + bit_value)
    # The generator acts as an optimizer barrier. Without it, the optimizer would trace the join
    # key back through every step, doubling the expression size each time.
    return rows.drop("_position").withColumn(_BLOCK_COL, explode(array(block_id)))
