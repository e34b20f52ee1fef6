"""Streaming jobs with timers. Pending timers survive restarts and also fire for idle keys."""

import threading
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, lit

from keytally.functions.clock import is_late
from keytally.functions.text import (
    TIMER_LINE_TEMPLATE,
    TIMER_TOTAL_LINE_TEMPLATE,
    format_template,
    stamp_text,
    time_of_day,
    format_total_line,
)
from keytally.operators.process import KeyedProcess
from keytally.operators.timers import EVENT_TIMER, Timer
from keytally.operators.validation import validate_feed
from keytally.sources.feed import to_wall_clock_feed
from keytally.streaming.process import process_batch
from keytally.streaming.runner import MicroBatch, run_stream
from keytally.streaming.settings import (
    DEFAULT_SETTINGS,
    Settings,
    cancelled,
    run_until_signalled,
)
from keytally.streaming.timers import TimerBatchResult, TimedTotals

LIVE_SETTINGS = Settings(until=cancelled)


def print_running_totals(
    feed: DataFrame,
    output: str,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    timer: Timer = EVENT_TIMER,
    time_zone: str = "UTC",
) -> None:
    """Print every record's running total, and log the key's total whenever a timer fires.

    Writes the ``totals`` table and the text outputs ``lines`` and ``timer_log``. Late records are
    flagged but still included in the totals; records without an event time go to ``rejected``.
    """
    timed_totals = TimedTotals(timer)
    line = format_total_line(col("total"))
    columns = (
        "seq",
        "key",
        "total",
        line.alias("line"),
        is_late(timer.lag_ms).alias("is_late"),
    )

    def write_batch(batch: MicroBatch) -> None:
        result = timed_totals.play(batch)
        batch.append("totals", result.records.select(*columns))
        batch.print_lines("lines", result.records, line)
        _print_timer_log(
            batch, _build_timer_log_entries(result.firings, timer, time_zone)
        )
        batch.append("rejected", result.rejected)

    run_stream(timed_totals.stream(feed), output, settings, write_batch, "update")


def log_timers(
    feed: DataFrame,
    output: str,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    timer: Timer = EVENT_TIMER,
    time_zone: str = "UTC",
) -> None:
    """Log two lines per timer firing: its time and the watermark, followed by the key's total.

    The text goes to ``timer_log``, and the ``logged`` table stores each entry with its key.
    Records that cannot set the timer go to ``rejected``.
    """
    timed_totals = TimedTotals(timer, keeps_records=False)

    def write_batch(batch: MicroBatch) -> None:
        result = timed_totals.play(batch)
        entries = _build_timer_log_entries(result.firings, timer, time_zone)
        _print_timer_log(batch, entries)
        batch.append("logged", entries)
        batch.append("rejected", result.rejected)

    run_stream(timed_totals.stream(feed), output, settings, write_batch, "update")


def append_firings(
    feed: DataFrame,
    output: str,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    timer: Timer = EVENT_TIMER,
) -> None:
    """Append a key's total to ``firings`` each time one of its timers fires.

    Records that cannot set the timer go to ``rejected``.
    """
    timed_totals = TimedTotals(timer, keeps_records=False)

    def write_batch(batch: MicroBatch) -> None:
        result = timed_totals.play(batch)
        batch.append("firings", result.firings)
        batch.append("rejected", result.rejected)

    run_stream(timed_totals.stream(feed), output, settings, write_batch, "update")


def clear_totals_on_timer(
    feed: DataFrame,
    output: str,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    timer: Timer = EVENT_TIMER,
) -> None:
    """Maintain running totals that reset to 0 whenever one of the key's timers fires.

    Writes each record's total to ``totals``, the amount cleared by each firing to ``cleared``,
    and records that cannot set the timer to ``rejected``. A key without timers has no state.
    """
    timed_totals = TimedTotals(timer, clearing=True)

    def write_batch(batch: MicroBatch) -> None:
        result = timed_totals.play(batch)
        batch.append("totals", result.records.select("seq", "key", "total"))
        batch.append("cleared", result.firings.withColumnRenamed("total", "cleared"))
        batch.append("rejected", result.rejected)

    run_stream(timed_totals.stream(feed), output, settings, write_batch, "update")


def run_on_wall_clock(
    records: DataFrame,
    output: str,
    settings: Settings = LIVE_SETTINGS,
    *,
    timer: Timer = EVENT_TIMER,
    max_idle_ms: int | None = None,
    time_zone: str = "UTC",
) -> None:
    """Maintain running totals and fire timers on wall-clock time, even when no input arrives.

    Appends one ``events`` row per record or firing, with its ``kind`` (``record`` or ``timer``), the
    key's ``total``, the processing time (``clock_ms``, formatted in ``stamped``) and the watermark
    at that time. Records that cannot set the timer go to ``rejected``. If ``max_idle_ms`` is set,
    the job stops once its clock has advanced by more than that without a record.
    """
    # All records in a micro-batch get the same arrival timestamp.
    timed_totals = TimedTotals(timer, shares_timers=timer.base == "arrival_ms")
    idle_timeout_event, last_active_ms = threading.Event(), None
    if max_idle_ms is not None:
        settings = replace(settings, until=run_until_signalled(idle_timeout_event))

    def write_batch(batch: MicroBatch) -> None:
        nonlocal last_active_ms
        result = timed_totals.play(batch)
        batch.append("events", _build_timestamped_events(result, timer, time_zone))
        if result.arrivals or last_active_ms is None:
            batch.append("rejected", result.rejected)
            last_active_ms = result.now_ms
        elif max_idle_ms is not None and result.now_ms - last_active_ms > max_idle_ms:
            idle_timeout_event.set()

    run_stream(
        timed_totals.stream(to_wall_clock_feed(records)),
        output,
        settings,
        write_batch,
        "update",
    )


def run_keyed_process(
    feed: DataFrame,
    output: str,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    process: KeyedProcess,
) -> None:
    """Run the handlers of ``process`` and append their output to ``emitted``."""

    def write_batch(batch: MicroBatch) -> None:
        batch.append("emitted", process_batch(batch, process))

    run_stream(validate_feed(feed), output, settings, write_batch)


def _build_timer_log_entries(
    firings: DataFrame, timer: Timer, time_zone: str
) -> DataFrame:
    watermark_ms = col("fire_ms") - timer.lag_ms
    times = (time_of_day(ms, time_zone) for ms in (col("timer_ms"), watermark_ms))
    return firings.select(
        "key",
        "timer_ms",
        watermark_ms.alias("watermark_ms"),
        format_template(TIMER_LINE_TEMPLATE, *times).alias("timer_line"),
        format_template(TIMER_TOTAL_LINE_TEMPLATE, col("total")).alias("total_line"),
    )


def _print_timer_log(batch: MicroBatch, entries: DataFrame) -> None:
    batch.print_lines("timer_log", entries, concat_ws("\n", "timer_line", "total_line"))


def _build_timestamped_events(
    result: TimerBatchResult, timer: Timer, time_zone: str
) -> DataFrame:
    record_events = result.records.select(
        lit("record").alias("kind"), "key", "total", "seq"
    )
    timer_events = result.firings.select(
        lit("timer").alias("kind"), "key", "total", "timer_ms"
    )
    now_ms = lit(result.now_ms).cast("bigint")
    return record_events.unionByName(
        timer_events, allowMissingColumns=True
    ).withColumns(
        {
            "clock_ms": now_ms,
            "stamped": stamp_text(now_ms, time_zone),
            "watermark_ms": now_ms - timer.lag_ms,
        }
    )
