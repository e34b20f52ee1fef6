"""Batch and streaming query plans for per-key timers."""

from pyspark.sql import DataFrame, SparkSession

from keytally.jobs import timers as jobs
from keytally.jobs.reorder import reorder_by_event_time
from keytally.operators.timers import PROCESSING_TIMER, Timer, timer_firings
from keytally.plans import sql
from keytally.plans.replay import is_before_stop, replaying
from keytally.sources.tables import TICKS
from keytally.streaming.settings import Settings

_TICKS_WITH_EVENT_TIME = "(FROM ticks WHERE ts_ms IS NOT NULL)"

_EVENT_TIMERS = f"""
    SELECT DISTINCT key, ts_ms + 5000 AS timer_ms, greatest(ts_ms + 10000, arrival_ms) AS fire_ms
    FROM {_TICKS_WITH_EVENT_TIME}
"""


def _with_totals(timers_sql: str, records_sql: str) -> str:
    """Build SQL that joins each timer to its key's running total as of ``fire_ms``."""
    return f"""
        SELECT timers.*, sums.total
        FROM ({timers_sql}) timers ASOF JOIN (
            SELECT DISTINCT key, arrival_ms,
                   sum(coalesce(value, 0)) OVER (PARTITION BY key ORDER BY arrival_ms)::BIGINT total
            FROM {records_sql}) sums
        ON timers.key IS NOT DISTINCT FROM sums.key AND timers.fire_ms >= sums.arrival_ms
    """


EVENT_FIRINGS_SQL = _with_totals(_EVENT_TIMERS, _TICKS_WITH_EVENT_TIME)


def event_timer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the key's total at each firing of timers set five seconds after event time."""
    return timer_firings(TICKS.read(spark, data_dir))


def event_timer_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return event-time timer firings from a stream restarted while timers are pending."""
    with replaying(spark, data_dir, TICKS) as replay:
        replay.deliver(is_before_stop())
        replay.run(jobs.append_firings)
        replay.deliver(~is_before_stop(), close=True)
        replay.run(jobs.append_firings)
    return replay.table("firings")


PROCESSING_FIRINGS_SQL = _with_totals(
    "SELECT DISTINCT key, arrival_ms + 5000 AS fire_ms FROM ticks", "ticks"
)


def processing_timer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each key's total five seconds after each of its arrival times."""
    return timer_firings(TICKS.read(spark, data_dir), PROCESSING_TIMER).drop("timer_ms")


def processing_timer_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-key totals from a stream that fires a timer five seconds after each arrival."""
    with replaying(spark, data_dir, TICKS) as replay:
        replay.deliver(close=True)
        replay.run(jobs.append_firings, timer=PROCESSING_TIMER)
    return replay.table("firings").drop("timer_ms")


CLEARED_AMOUNTS_SQL = f"""
    SELECT key, timer_ms, fire_ms,
           total - lag(total, 1, 0) OVER (PARTITION BY key ORDER BY fire_ms, timer_ms) AS cleared
    FROM ({EVENT_FIRINGS_SQL})
"""


def clear_on_timer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the amount cleared by each firing when timers reset their key's total."""
    firings_df = timer_firings(TICKS.read(spark, data_dir), clearing=True)
    return firings_df.withColumnRenamed("total", "cleared")


TOTALS_SINCE_RESET_SQL = f"""
    SELECT seq, records.key,
           sum(coalesce(value, 0)) OVER (
               PARTITION BY records.key, fire_ms {sql.ARRIVAL_ORDER_WINDOW})::BIGINT AS total
    FROM {_TICKS_WITH_EVENT_TIME} records ASOF LEFT JOIN ({_EVENT_TIMERS}) timers
    ON records.key IS NOT DISTINCT FROM timers.key AND arrival_ms > fire_ms
"""


def clear_on_timer_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-record running totals from a stream whose timers reset the total."""
    with replaying(spark, data_dir, TICKS) as replay:
        replay.deliver(close=True)
        replay.run(jobs.clear_totals_on_timer)
    return replay.table("totals")


PRINTED_TOTALS_SQL = f"""
    SELECT seq, key, {sql.RUNNING_SUM} AS total, '当前currentValue : ' || total AS line,
           ts_ms <= arrival_ms - 5000 AS is_late
    FROM {_TICKS_WITH_EVENT_TIME}
"""


def running_total_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals and output lines from a stream that prints running totals and logs timers.

    The text output is gzip-compressed because, at up to three lines per record, it is several
    times the size of the table.
    """
    with replaying(spark, data_dir, TICKS) as replay:
        replay.deliver(close=True)
        replay.run(jobs.print_running_totals, Settings(text_codec="gzip"))
    return replay.table("totals")


def _format_berlin_time(ms: str) -> str:
    return f"strftime(timezone('Europe/Berlin', timezone('UTC', epoch_ms({ms}))), '%H:%M:%S')"


TIMER_LOG_SQL = f"""
    SELECT key, timer_ms, fire_ms - 5000 AS watermark_ms,
           'onTimer-->' || {_format_berlin_time("timer_ms")}
               || ' Watermark -->' || {_format_berlin_time("watermark_ms")} AS timer_line,
           'onTimer--sumState_value :' || total AS total_line
    FROM ({EVENT_FIRINGS_SQL})
"""


def timer_log_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the two lines a stream logs per timer firing, with times in Europe/Berlin."""
    with replaying(spark, data_dir, TICKS) as replay:
        replay.deliver(close=True)
        replay.run(jobs.log_timers, time_zone="Europe/Berlin")
    return replay.table("logged")


RELEASED_RECORDS_SQL = f"""
    SELECT seq, key, value, ts_ms, greatest(ts_ms + 5000, arrival_ms) AS release_ms,
           row_number() OVER (PARTITION BY key ORDER BY release_ms, ts_ms, seq) AS position,
           ts_ms <= arrival_ms - 5000 AS is_late
    FROM {_TICKS_WITH_EVENT_TIME}
"""


def event_time_reorder_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reorder records by event time as the watermark advances, across a stream restart."""
    with replaying(spark, data_dir, TICKS) as replay:
        replay.deliver(is_before_stop())
        replay.run(reorder_by_event_time)
        replay.deliver(~is_before_stop(), close=True)
        replay.run(reorder_by_event_time)
    return replay.table("released")


def wall_clock_job_live(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records and timer firings from a short run on wall-clock time.

    Each record sets a timer one second after its arrival timestamp, and the watermark lags by
    another second. The job idles past that point, so the last timers fire without new input.
    """
    timer = Timer(delay_ms=1_000, lag_ms=1_000, base="arrival_ms")
    with replaying(spark, data_dir, TICKS) as replay:
        replay.deliver()
        replay.run(
            jobs.run_on_wall_clock,
            timer=timer,
            max_idle_ms=timer.delay_ms + timer.lag_ms,
        )
    return replay.table("events")
