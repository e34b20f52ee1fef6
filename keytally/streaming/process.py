"""User-defined record and timer handlers for streams.

Each micro-batch is processed the same way as batch input. Spark sorts its records, due timers and
the saved state of their keys into one timeline, which is passed to the handlers in bounded chunks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from keytally.functions.clock import MAX_TIMESTAMP_MS
from keytally.functions.records import is_record
from keytally.operators.process import STATE_COL, KeyedProcess, run_handlers
from keytally.streaming.carried import StateLayout
from keytally.streaming.runner import MicroBatch


def build_state_layout(process: KeyedProcess) -> StateLayout:
    """Build the state layout for ``process``: a held row per timer and a keyed row per state."""
    schema = f"key STRING, {STATE_COL} STRUCT<{process.state_schema}>"
    return StateLayout(schema, is_void=f"{STATE_COL} IS NULL")


def process_batch(batch: MicroBatch, process: KeyedProcess) -> DataFrame:
    """Run ``process`` on a micro-batch, save its state and timers, and return the emitted rows."""
    state_store = batch.carried(build_state_layout(process))
    [now_ms] = batch.load(coalesce(F.max("arrival_ms"), lit(state_store.clock_ms)))
    records = batch.rows.filter(is_record())
    timers = state_store.held(before_ms=now_ms)
    states = state_store.keyed(
        records.select("key").union(timers.select("key")), batch.cache
    )
    results = batch.cache(run_handlers(records, process, now_ms, timers, states))

    is_emitted = col("emitted").isNotNull()
    is_timer = col("due_ms").isNotNull()
    state_updates = results.filter(~is_emitted & ~is_timer).withColumn(
        "due_ms", lit(MAX_TIMESTAMP_MS)
    )
    batch.carry(state_store, now_ms, held=results.filter(is_timer), keyed=state_updates)
    return results.filter(is_emitted).select("emitted.*")
