"""Run user-defined record and timer handlers per key.

Handlers are arbitrary Python, so each key's records must be processed sequentially. There are two
ways to reduce the cost of a hot key. With ``combine``, Spark pre-aggregates the key's records per
millisecond, in parallel. With ``absorb``, the process receives all records up to the key's next
timer as one Arrow batch. Either way, the work is bounded by the time span, not the record count.
"""

import heapq
import math
from abc import ABC, abstractmethod
from collections.abc import Iterable, Iterator, Mapping
from itertools import groupby, islice, pairwise
from operator import itemgetter
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from keytally.functions.clock import WATERMARK_LAG_MS, MIN_TIMESTAMP_MS
from keytally.functions.records import null_safe_sum
from keytally.operators.validation import drop_heartbeats
from keytally.session import register_pickle_by_value

Fields = dict[str, Any]
Item = TypeVar("Item")

# Number of rows per batch exchanged between Spark and the handlers.
CHUNK_ROWS = 10_000

# Below this size, processing records individually is faster than processing them as a batch.
_MIN_SLICE_ROWS = 256

STATE_COL = "_state"


class KeyContext:
    """Per-key state, clock and timers exposed to the handlers.

    Attributes:
        state: The key's state as a dict of the fields in ``state_schema``. None means no state.
        clock_ms: The arrival time of the current record, or the time of the timer that is firing.
    """

    def __init__(self, key: str | None, lag_ms: int) -> None:
        self.key = key
        self.state: Fields | None = None
        self.clock_ms = MIN_TIMESTAMP_MS
        self._lag_ms = lag_ms
        self._timers: set[int] = set()
        self._timer_heap: list[int] = []

    @property
    def next_timer_ms(self) -> float:
        """The firing time of the earliest timer in this context, or infinity if there is none."""
        return self._timer_heap[0] if self._timer_heap else math.inf

    @property
    def watermark_ms(self) -> int:
        """The event time up to which records count as late."""
        return self.clock_ms - self._lag_ms

    def set_timer(self, at_ms: int) -> None:
        """Schedule ``on_timer`` to run after all records that arrive at or before ``at_ms``.

        Timers for the same time are deduplicated, and past times are clamped to the current clock.
        """
        at_ms = max(at_ms, self.clock_ms)
        if at_ms not in self._timers:
            self._timers.add(at_ms)
            heapq.heappush(self._timer_heap, at_ms)

    def set_event_timer(self, ts_ms: int) -> None:
        """Schedule ``on_timer`` to run when the watermark reaches the event time ``ts_ms``."""
        self.set_timer(ts_ms + self._lag_ms)

    def advance(self, before_ms: float) -> bool:
        """Pop the next timer and advance the clock to it, if one is due before ``before_ms``."""
        if not self._timer_heap or self._timer_heap[0] >= before_ms:
            return False
        self.clock_ms = heapq.heappop(self._timer_heap)
        self._timers.remove(self.clock_ms)
        return True


class KeyedProcess(ABC):
    """Base class for per-key handlers. Each handler returns or yields zero or more output rows.

    Attributes:
        state_schema: The schema of a key's state, as DDL.
        output_schema: The schema of an output row, as DDL.
        lag_ms: How far the watermark lags behind the clock.
    """

    state_schema: str
    output_schema: str
    lag_ms: int = WATERMARK_LAG_MS

    @abstractmethod
    def on_record(
        self, record: Mapping[str, Any], context: KeyContext
    ) -> Iterable[Fields]:
        """Handle the key's next record in arrival order."""

    def on_timer(self, context: KeyContext) -> Iterable[Fields]:
        """Handle the timer set for ``context.clock_ms``.

        The handler may set another timer, but must eventually stop doing so: when the input ends,
        timers fire until none remain.
        """
        return ()

    def absorb(self, records: pa.RecordBatch, context: KeyContext) -> bool:
        """Update the state from a batch of consecutive records with no timer firing between them.

        Return True if the batch was applied, with the same effect as calling ``on_record`` on each
        record. Return False without changing anything to fall back to per-record processing, for
        example when the records must emit output or set a timer.
        """
        return False

    def combine(self) -> Mapping[str, Column]:
        """Return named expressions to pre-aggregate, if the handlers only ever sum them.

        A key's records from the same millisecond may then reach ``on_record`` as one record with
        ``key``, ``arrival_ms``, the minimum ``seq`` and each expression's sum. Nulls count as 0.
        """
        return {}


def chunks(items: Iterable[Item], size: int = CHUNK_ROWS) -> Iterator[list[Item]]:
    """Yield ``items`` in lists of at most ``size`` elements."""
    items = iter(items)
    while chunk := list(islice(items, size)):
        yield chunk


def _slice_by_key(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Split sorted batches at key boundaries into ``(key, state and timer rows, records)``."""
    for batch in batches:
        keys = pc.dictionary_encode(batch["key"], null_encoding="encode")
        is_record = batch["seq"].is_valid().to_numpy(zero_copy_only=False)
        records = batch.drop_columns(STATE_COL).filter(is_record)
        saved_rows = (
            batch.select(["arrival_ms", STATE_COL]).filter(~is_record).to_pylist()
        )
        key_ids, boundary_ids = keys.indices.to_numpy(), np.arange(
            len(keys.dictionary) + 1
        )
        offsets = (
            np.searchsorted(key_ids[mask], boundary_ids).tolist()
            for mask in (~is_record, is_record)
        )
        for key, saved_bounds, record_bounds in zip(
            keys.dictionary.to_pylist(), *map(pairwise, offsets)
        ):
            yield key, saved_rows[slice(*saved_bounds)], records[slice(*record_bounds)]


def _handle_records(
    process: KeyedProcess, context: KeyContext, records: pa.RecordBatch
) -> Iterator[Fields]:
    while len(records):
        for record in records[:_MIN_SLICE_ROWS].to_pylist():
            while context.advance(record["arrival_ms"]):
                yield from process.on_timer(context)
            context.clock_ms = record["arrival_ms"]
            yield from process.on_record(record, context)
        records = records[_MIN_SLICE_ROWS:]
        if len(records) >= _MIN_SLICE_ROWS:
            arrival_times = records["arrival_ms"].to_numpy()
            batch_size = np.searchsorted(
                arrival_times, context.next_timer_ms, side="right"
            )
            if batch_size >= _MIN_SLICE_ROWS and process.absorb(
                records[:batch_size], context
            ):
                context.clock_ms, records = (
                    int(arrival_times[batch_size - 1]),
                    records[batch_size:],
                )


def _handle_key(
    process: KeyedProcess, key: str | None, slices: Iterable[tuple], now_ms: float
) -> Iterator[Fields]:
    context = KeyContext(key, process.lag_ms)
    had_state = False
    for _, saved_rows, records in slices:
        for row in saved_rows:
            if row["arrival_ms"] is None:
                context.state, had_state = row[STATE_COL], True
            else:
                context.set_timer(row["arrival_ms"])
        yield from (
            {"emitted": row} for row in _handle_records(process, context, records)
        )
        while saved_rows and context.advance(saved_rows[-1]["arrival_ms"] or -math.inf):
            yield from ({"emitted": row} for row in process.on_timer(context))
    while context.advance(now_ms):
        yield from ({"emitted": row} for row in process.on_timer(context))
    while context.advance(math.inf):
        yield {"key": key, "due_ms": context.clock_ms}
    if had_state or context.state is not None:
        yield {"key": key, STATE_COL: context.state}


def run_handlers(
    records: DataFrame,
    process: KeyedProcess,
    now_ms: float = math.inf,
    timers: DataFrame | None = None,
    states: DataFrame | None = None,
) -> DataFrame:
    """Process ``records`` and timers due before ``now_ms``, resuming from saved timers and states.

    Each result row holds an ``emitted`` output row, a ``key`` with the ``due_ms`` of a pending
    timer, or a ``key`` with its ``STATE_COL``. Spark sorts and spills the rows, and the handlers
    consume them one Arrow batch at a time, so a key's records do not have to fit in memory.
    """
    register_pickle_by_value()
    if amounts := process.combine():
        sum_exprs = (
            null_safe_sum(amount).alias(name) for name, amount in amounts.items()
        )
        records = records.groupBy("key", "arrival_ms").agg(
            F.min("seq").alias("seq"), *sum_exprs
        )
    state_type = f"STRUCT<{process.state_schema}>"
    timeline_df = records.withColumn(STATE_COL, lit(None).cast(state_type))
    if timers is not None:
        timer_entries_df = timers.select("key", col("due_ms").alias("arrival_ms"))
        timeline_df = timeline_df.unionByName(
            timer_entries_df, allowMissingColumns=True
        )
    if states is not None:
        timeline_df = timeline_df.unionByName(
            states.select("key", STATE_COL), allowMissingColumns=True
        )
    schema = StructType.fromDDL(
        f"emitted STRUCT<{process.output_schema}>, key STRING, due_ms BIGINT, {STATE_COL} {state_type}"
    )

    def generate_results(batches: Iterator[pa.RecordBatch]) -> Iterator[Fields]:
        for key, slices in groupby(_slice_by_key(batches), itemgetter(0)):
            yield from _handle_key(process, key, slices, now_ms)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(generate_results(batches)):
            yield pa.RecordBatch.from_pylist(chunk, schema=to_arrow_schema(schema))

    order_cols = "key", "arrival_ms", asc_nulls_last("seq")
    return (
        timeline_df.repartition("key")
        .sortWithinPartitions(*order_cols)
        .mapInArrow(process_partition, schema)
    )


def process_by_key(records: DataFrame, process: KeyedProcess) -> DataFrame:
    """Run ``process`` in batch mode, also firing any timers pending after a key's last record."""
    results_df = run_handlers(drop_heartbeats(records), process)
    return results_df.where("emitted IS NOT NULL").select("emitted.*")
