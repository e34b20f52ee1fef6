"""Arithmetic on epoch milliseconds. No result depends on the session's time zone."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    date_from_unix_date,
    from_utc_timestamp,
    lit,
    pmod,
    timestamp_micros,
    to_utc_timestamp,
    try_multiply,
    unix_millis,
    when,
)

SECOND_MS = 1_000
MINUTE_MS = 60_000
HOUR_MS = 3_600_000
DAY_MS = 86_400_000

# 9999-01-01. A heartbeat for this time ends a feed: everything that is pending falls due.
MAX_TIMESTAMP_MS = 253_370_764_800_000
# What the clock reads before anything has arrived.
MIN_TIMESTAMP_MS = -MAX_TIMESTAMP_MS

# How far the watermark trails the arrival clock unless a caller says otherwise.
WATERMARK_LAG_MS = 5_000


def floor_to_interval(ms: Column, size_ms: Column | int) -> Column:
    """The start of the span of ``size_ms`` that holds ``ms``, also before 1970."""
    return ms - pmod(ms, lit(size_ms))


def is_valid_timestamp(ms: Column) -> Column:
    """Whether a time is there and within the years that a job's clock can show; never null."""
    return coalesce(ms.between(MIN_TIMESTAMP_MS, MAX_TIMESTAMP_MS - 1), lit(False))


def clamp_timestamp(ms: Column) -> Column:
    """The nearest time that a job's clock can show, and that so fits a timestamp."""
    early = ms < MIN_TIMESTAMP_MS
    late = ms > MAX_TIMESTAMP_MS
    return when(early, MIN_TIMESTAMP_MS).when(late, MAX_TIMESTAMP_MS).otherwise(ms)


def to_local_time(ms: Column, time_zone: str | None) -> Column:
    """What a wall clock in ``time_zone`` shows at an instant; null if no timestamp is that far."""
    return _shift_time_zone(ms, time_zone, from_utc_timestamp)


def _shift_time_zone(
    ms: Column, time_zone: str | None, shift: Callable[[Column, str], Column]
) -> Column:
    if time_zone in (None, "UTC"):
        return ms
    instant = timestamp_micros(try_multiply(ms.cast("bigint"), lit(1_000)))
    return unix_millis(shift(instant, time_zone))


def utc_date(ms: Column) -> Column:
    """The UTC date of an instant; null if no date is that far off."""
    return date_from_unix_date((floor_to_interval(ms, DAY_MS) / DAY_MS).try_cast("int"))


def arrival_day() -> Column:
    """The UTC date on which a record arrived."""
    return utc_date(col("arrival_ms"))


def arrival_delay_ms() -> Column:
    """How long after its event time a record arrived; negative if its clock runs ahead."""
    return col("arrival_ms") - col("ts_ms")


def watermark_ms(lag_ms: int = WATERMARK_LAG_MS) -> Column:
    """The watermark when a record arrived. It follows the clock; no sender can move it."""
    return col("arrival_ms") - lag_ms


def is_late(lag_ms: int = WATERMARK_LAG_MS) -> Column:
    """Whether the watermark had already reached a record's event time when it arrived."""
    return col("ts_ms") <= watermark_ms(lag_ms)


@dataclass(frozen=True)
class CumulativeWindow:
    """Totals are published every ``step_ms`` and start again every ``period_ms``.

    Spans include their start and exclude their end. They are aligned to the epoch or, with a
    ``time_zone``, to local midnight, so that a day on which the clocks change has 23 or 25 hours.
    """

    step_ms: int = HOUR_MS
    period_ms: int = DAY_MS
    time_zone: str | None = None

    def __post_init__(self) -> None:
        if not 0 < self.step_ms <= self.period_ms or self.period_ms % self.step_ms:
            raise ValueError("period_ms must be a positive multiple of step_ms")
        if self.time_zone and self.period_ms != DAY_MS:
            raise ValueError("a time zone needs a period of one day")

    def period_start(self, ms: Column) -> Column:
        """The start of the period that holds ``ms``."""
        return self._from_local(floor_to_interval(self._to_local(ms), self.period_ms))

    def period_end(self, ms: Column) -> Column:
        """The end of the period that holds ``ms``."""
        return self._from_local(
            floor_to_interval(self._to_local(ms), self.period_ms) + self.period_ms
        )

    def step_end(self, ms: Column) -> Column:
        """The end of the step that holds ``ms``."""
        if not self.time_zone:
            return floor_to_interval(ms, self.step_ms) + self.step_ms
        return ms - pmod(ms - self.period_start(ms), lit(self.step_ms)) + self.step_ms

    def period_of_step(self, step_end_ms: Column) -> Column:
        """The start of a step's period. The step that ends at midnight is the old day's."""
        return self.period_start(step_end_ms - self.step_ms)

    def last_step_end(self, step_end_ms: Column) -> Column:
        """The end of the last step in a step's period."""
        return self.step_end(self.period_end(step_end_ms - self.step_ms) - 1)

    def local_date(self, ms: Column) -> Column:
        """The date of an instant in this cycle's time zone."""
        return utc_date(self._to_local(ms))

    def _to_local(self, ms: Column) -> Column:
        return to_local_time(ms, self.time_zone)

    def _from_local(self, local_ms: Column) -> Column:
        return _shift_time_zone(local_ms, self.time_zone, to_utc_timestamp)


HOURLY_CUMULATIVE_WINDOW = CumulativeWindow()
