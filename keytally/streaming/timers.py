"""Per-key timers for streaming queries.

Each micro-batch is replayed as a timeline, as in batch mode, so a timer sees exactly the records
that arrived before it fired, regardless of batch boundaries. A pending timer is written to state
once and read back when it is due. Its key's total is stored alongside it, so the timer fires even
if the key receives no new records.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from keytally.functions.records import COPY_COL, RECEIVED_MS_COL, is_record
from keytally.operators.timers import (
    Timer,
    select_firings,
    build_deduplicated_timeline,
    play,
    select_records,
    build_timeline,
)
from keytally.operators.validation import validate_feed
from keytally.streaming.balances import (
    BALANCE_COL,
    closing_balances,
    opening_balance,
    with_balances,
)
from keytally.streaming.carried import StateLayout
from keytally.streaming.runner import MicroBatch

# ``held`` rows are pending timers. ``keyed`` rows store a key's total until its last timer fires.
TIMER_STATE_LAYOUT = StateLayout("key STRING, timer_ms BIGINT, total BIGINT")

_SENTINEL_MS = 2**63 - 1


@dataclass(frozen=True)
class TimerBatchResult:
    """The result of processing one micro-batch.

    Attributes:
        records: Accepted records, each with its key's ``total``.
        firings: Timers that fired, each with its key's ``total``.
        rejected: Records missing the timestamp needed to set the timer.
        now_ms: The arrival-time clock at the end of the batch.
        arrivals: Number of input records, including rejected ones.
    """

    records: DataFrame
    firings: DataFrame
    rejected: DataFrame
    now_ms: int
    arrivals: int


@dataclass(frozen=True)
class TimedTotals:
    """Per-key running totals where each record sets ``timer``; with ``clearing``, timers reset them.

    Totals that are never reset are stored as balances in Spark's state store. A resettable total
    exists only while its key has a pending timer, so it is stored and expired with those timers.

    Attributes:
        keeps_records: If False, only a batch's timers are cached, and its ``records`` are
            recomputed on each read.
        shares_timers: Whether most of a key's records in a batch set the same timer.
    """

    timer: Timer
    clearing: bool = False
    keeps_records: bool = True
    shares_timers: bool = False

    def stream(self, feed: DataFrame) -> DataFrame:
        """Build the streaming DataFrame, to be run in update mode."""
        if self.clearing:
            return validate_feed(feed)
        accepted = feed.filter(is_record() & self.timer.set_for().isNotNull())
        return with_balances(validate_feed(feed), closing_balances(accepted))

    def play(self, batch: MicroBatch) -> TimerBatchResult:
        """Process a micro-batch: fire due timers and save new pending timers to state.

        Timers due in the current millisecond stay pending, as more records may still arrive in it.
        """
        batch_df = batch.rows
        state_store = batch.carried(TIMER_STATE_LAYOUT)
        clock = coalesce(F.max("arrival_ms"), lit(state_store.clock_ms))
        now_ms, record_count = batch.load(clock, count("seq"))
        records = batch_df.filter(is_record())
        due_timers = state_store.held(before_ms=now_ms).drop("total")
        # There is one balance row per key that sets a timer, which avoids a scan of the records.
        active_rows = (
            records if self.clearing else batch_df.filter(col(BALANCE_COL).isNotNull())
        )
        saved_totals = state_store.keyed(
            active_rows.select("key").union(due_timers.select("key")), batch.cache
        )

        if self.shares_timers:
            timeline = build_deduplicated_timeline(records, self.timer, batch.cache)
        else:
            timeline = build_timeline(records, self.timer)
        opening_totals = batch.cache(self._openings(batch_df, saved_totals))
        # A sentinel in place of each key's last pending timer captures its end-of-batch total.
        sentinels = opening_totals.filter(col("due_ms") >= now_ms).drop("value")
        sentinels = sentinels.withColumn("timer_ms", lit(_SENTINEL_MS))
        for extra_df in (opening_totals.drop("due_ms"), due_timers, sentinels):
            entries = extra_df.withColumnRenamed("due_ms", "clock_ms")
            timeline = timeline.unionByName(entries, allowMissingColumns=True)
        replayed = play(timeline, self.clearing, now_ms, batch.cache)
        if self.keeps_records:
            timers = select_firings(batch.cache(replayed))
        else:
            timers = batch.cache(select_firings(replayed))

        is_due = col("fire_ms") < now_ms
        pending = timers.filter(~is_due).withColumnRenamed("fire_ms", "due_ms")
        new_timers = pending.filter(col("timer_ms") != _SENTINEL_MS).drop("total")
        totals = pending.groupBy("key").agg(
            *(F.max(c).alias(c) for c in ("total", "due_ms"))
        )
        batch.carry(state_store, now_ms, held=new_timers, keyed=totals)

        accepted = select_records(replayed).filter(is_record())
        rejected = records.filter(self.timer.set_for().isNull()).drop(
            BALANCE_COL, COPY_COL, RECEIVED_MS_COL
        )
        return TimerBatchResult(
            accepted, timers.filter(is_due), rejected, now_ms, record_count
        )

    def _openings(self, batch_df: DataFrame, saved_totals: DataFrame) -> DataFrame:
        """Return each key's pre-batch total as ``value``, with the due time of its last timer."""
        if self.clearing:
            return saved_totals.select("key", col("total").alias("value"), "due_ms")
        accepted_value = when(self.timer.set_for().isNotNull(), col("value"))
        opening_total = coalesce(F.max("total"), opening_balance(accepted_value))
        combined = batch_df.unionByName(saved_totals, allowMissingColumns=True)
        return combined.groupBy("key").agg(
            opening_total.alias("value"), F.max("due_ms").alias("due_ms")
        )
