"""Replay timers over stored records.

Each record sets a timer for its key. Records and timers are ordered on one *timeline* per key,
and a running sum over that timeline gives the key's total when each timer fires.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, greatest, lit, when

from keytally.functions.clock import WATERMARK_LAG_MS, is_valid_timestamp
from keytally.functions.records import RECEIVED_MS_COL, coalesce_zero
from keytally.operators.running import (
    PersistFunction,
    keep_in_shared_folder,
    last_before,
    add_running_aggregates,
    sum_so_far,
)

# Default delay between a record and its timer.
DELAY_MS = 5_000

# Records have a null timer_ms, so they sort before timers that fire in the same millisecond.
_TIMELINE_ORDER = ("clock_ms", "timer_ms", RECEIVED_MS_COL, "seq")


@dataclass(frozen=True)
class Timer:
    """A timer that fires when the watermark reaches the ``base`` column plus ``delay_ms``.

    The watermark lags the arrival clock by ``lag_ms``. If it has already reached that time, the
    timer fires on arrival. A timer based on ``arrival_ms`` with no lag is a processing-time timer.
    """

    delay_ms: int = DELAY_MS
    lag_ms: int = WATERMARK_LAG_MS
    base: str = "ts_ms"

    def set_for(self) -> Column:
        """Return the timer's timestamp, or null to reject a missing or out-of-range base time."""
        base_ms = col(self.base).cast("bigint")
        return when(is_valid_timestamp(base_ms), base_ms + self.delay_ms)

    def fires_at(self) -> Column:
        """Return the processing time at which the timer fires."""
        return greatest(self.set_for() + self.lag_ms, col("arrival_ms"))


EVENT_TIMER = Timer()
PROCESSING_TIMER = Timer(lag_ms=0, base="arrival_ms")


def is_timer() -> Column:
    """Return whether a timeline entry is a timer rather than a record."""
    return col("timer_ms").isNotNull()


def build_timeline(records: DataFrame, timer: Timer) -> DataFrame:
    """Build two entries per record that can set ``timer``: its arrival and the timer's firing.

    ``clock_ms`` is the entry's processing time. Only firings have a ``timer_ms``, and only
    arrivals have a ``value`` and ``ts_ms``.
    """
    exploded_df = records.withColumn("_firing", explode(lit([False, True])))
    return _build_timeline_entries(exploded_df, timer, col("_firing"))


def build_deduplicated_timeline(
    records: DataFrame, timer: Timer, persist_fn: PersistFunction
) -> DataFrame:
    """Like ``build_timeline``, but deduplicate each key's timers and save them with ``persist_fn``.

    Deduplicating before the sort costs an extra pass, so it only helps if most are duplicates.
    """
    timers_df = (
        _build_timeline_entries(records, timer, lit(True))
        .select("key", "clock_ms", "timer_ms")
        .distinct()
    )
    arrivals_df = _build_timeline_entries(records, timer, lit(False))
    return arrivals_df.unionByName(persist_fn(timers_df), allowMissingColumns=True)


def _build_timeline_entries(
    records: DataFrame, timer: Timer, is_firing: Column
) -> DataFrame:
    return records.filter(timer.set_for().isNotNull()).select(
        "key",
        when(is_firing, timer.fires_at())
        .otherwise(col("arrival_ms"))
        .alias("clock_ms"),
        when(is_firing, timer.set_for()).alias("timer_ms"),
        "seq",
        when(~is_firing, col("value")).alias("value"),
        when(~is_firing, col("ts_ms")).alias("ts_ms"),
        *{RECEIVED_MS_COL}.intersection(records.columns),
    )


def play(
    timeline_df: DataFrame,
    clearing: bool = False,
    now_ms: int | None = None,
    persist_fn: PersistFunction = keep_in_shared_folder,
) -> DataFrame:
    """Add the key's running ``total`` to each timeline entry and deduplicate timers.

    With ``clearing``, a timer resets the total after reading it. Timers at or after ``now_ms``
    are still pending: they report the key's current total without resetting it.
    """
    clock_ms = col("clock_ms")
    timer_ms = col("timer_ms")
    total = col("total")
    passes = [
        {
            "total": sum_so_far(col("value")),
            "_last_fire_ms": last_before(when(is_timer(), clock_ms)),
            "_last_timer_ms": last_before(timer_ms),
        }
    ]
    if clearing:
        has_fired = is_timer() if now_ms is None else is_timer() & (clock_ms < now_ms)
        passes.append({"_cleared": last_before(when(has_fired, total))})
        total = total - coalesce_zero("_cleared")

    is_duplicate = (clock_ms == col("_last_fire_ms")) & (
        timer_ms == col("_last_timer_ms")
    )
    order_cols = sorted(
        set(_TIMELINE_ORDER).intersection(timeline_df.columns),
        key=_TIMELINE_ORDER.index,
    )
    replayed_df = add_running_aggregates(
        timeline_df, order_cols, *passes, keep=persist_fn
    ).filter(~is_duplicate.eqNullSafe(True))
    return replayed_df.select(*timeline_df.columns, total.alias("total"))


def select_firings(replayed_df: DataFrame) -> DataFrame:
    """Return the timers of a replayed timeline as ``key, timer_ms, fire_ms, total``."""
    fire_ms = col("clock_ms").alias("fire_ms")
    return replayed_df.filter(is_timer()).select("key", "timer_ms", fire_ms, "total")


def select_records(replayed_df: DataFrame) -> DataFrame:
    """Return the records of a replayed timeline, each with its key's running ``total``."""
    arrival_ms = col("clock_ms").alias("arrival_ms")
    return replayed_df.filter(~is_timer()).select(
        "seq", "key", "value", "ts_ms", arrival_ms, "total"
    )


def timer_firings(
    records: DataFrame, timer: Timer = EVENT_TIMER, clearing: bool = False
) -> DataFrame:
    """Return one row per distinct firing, with the key's total over the records received by then.

    With ``clearing``, the total only includes records received since the previous firing.
    """
    return select_firings(play(build_timeline(records, timer), clearing))


def totals_since_reset(records: DataFrame, timer: Timer = EVENT_TIMER) -> DataFrame:
    """Add ``total``: the key's running sum, reset whenever one of its timers fires."""
    return select_records(play(build_timeline(records, timer), clearing=True))
