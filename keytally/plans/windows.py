"""Batch and streaming query plans for windowed sums and periodically reset totals."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from keytally.functions.clock import DAY_MS, HOUR_MS, CumulativeWindow
from keytally.jobs import restatement
from keytally.jobs import windows as jobs
from keytally.operators import windows
from keytally.plans import sql
from keytally.plans.loads import PARSED_LINES_SQL
from keytally.plans.replay import RESTART_ONCE, inject_failures_after, replaying
from keytally.sources.tables import COUNTERS, TICK_LINES, TICKS
from keytally.storage import scratch_folder

# One zone with daylight saving time and one with a fractional-hour UTC offset.
TIME_ZONES = ("Europe/Berlin", "Asia/Kolkata")

SHORT_CYCLE = CumulativeWindow(step_ms=5_000, period_ms=20_000)


def _cumulative_sql(
    records_sql: str, step_ms: int = HOUR_MS, period_ms: int = DAY_MS
) -> str:
    """Build SQL for per-key step sums and cumulative totals within each period."""
    return f"""
        SELECT *, sum(step_sum) OVER (
            PARTITION BY key, {sql.floor_to("window_end_ms - 1", period_ms)}
            ORDER BY window_end_ms)::BIGINT AS total
        FROM (SELECT key, {sql.window_end("ts_ms", step_ms)} AS window_end_ms, {sql.VALUE_SUM} AS step_sum
              FROM {records_sql} WHERE ts_ms IS NOT NULL GROUP BY ALL)
    """


def _on_time_sql(table: str, step_ms: int = HOUR_MS) -> str:
    """Build SQL that selects records arriving before the watermark closed their window."""
    return (
        f"(FROM {table} WHERE {sql.window_end('ts_ms', step_ms)} > arrival_ms - 5000)"
    )


def _zero_filled_sql(records_sql: str) -> str:
    """Build SQL that adds a zero row per hour, from a key's first hour of each day to midnight."""
    return f"""(
        SELECT key, value, ts_ms FROM {records_sql}
        UNION ALL
        SELECT key, 0, unnest(range(min({sql.floor_to("ts_ms", HOUR_MS)}), day_end, {HOUR_MS}))
        FROM (SELECT *, {sql.window_end("ts_ms", DAY_MS)} AS day_end FROM {records_sql})
        GROUP BY key, day_end)
    """


CUMULATIVE_SQL = _cumulative_sql("ticks")


def cumulative_with_reset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly cumulative totals per key, resetting at midnight UTC."""
    return windows.cumulative_totals(TICKS.read(spark, data_dir))


ON_TIME_CUMULATIVE_SQL = _cumulative_sql(_on_time_sql("ticks"))


def midnight_reset_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-key day-to-date totals from a stream, excluding late records."""
    with replaying(spark, data_dir, TICKS) as replay:
        replay.deliver(close=True)
        replay.run(jobs.publish_period_totals)
    return replay.table("totals")


DENSE_CUMULATIVE_SQL = _cumulative_sql(_zero_filled_sql("ticks"))


def cumulative_dense(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-key day-to-date totals for every hour until midnight, including empty hours."""
    return windows.dense_cumulative_totals(TICKS.read(spark, data_dir))


ON_TIME_DENSE_CUMULATIVE_SQL = _cumulative_sql(_zero_filled_sql(_on_time_sql("ticks")))


def cumulative_dense_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals from a stream that emits each key hourly until midnight, even if it is idle."""
    with replaying(spark, data_dir, TICKS) as replay:
        replay.deliver(close=True)
        replay.run(jobs.publish_period_totals, dense=True)
    return replay.table("totals")


LOCAL_MIDNIGHT_SQL = f"""
    WITH dated AS (
        SELECT *, timezone(time_zone, timezone('UTC', epoch_ms(ts_ms)))::DATE AS local_day,
               epoch_ms(timezone(time_zone, local_day::TIMESTAMP)) AS midnight_ms
        FROM ticks, (SELECT unnest({list(TIME_ZONES)}) AS time_zone) WHERE ts_ms IS NOT NULL)
    SELECT *, sum(step_sum) OVER (
        PARTITION BY time_zone, key, local_day ORDER BY window_end_ms)::BIGINT AS total
    FROM (SELECT time_zone, key,
                 midnight_ms + {sql.window_end("ts_ms - midnight_ms", HOUR_MS)} AS window_end_ms,
                 local_day, {sql.VALUE_SUM} AS step_sum
          FROM dated GROUP BY ALL)
"""


def cumulative_local_midnight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly cumulative totals that reset at local midnight in each of ``TIME_ZONES``."""
    return windows.local_day_totals(TICKS.read(spark, data_dir), TIME_ZONES)


SHORT_CYCLE_SQL = f"""
    SELECT 'step' AS tag, key, window_end_ms, NULL::BIGINT AS seq, step_sum, total
    FROM ({_cumulative_sql(_on_time_sql("ticks", 5000), 5000, 20000)})
    UNION ALL
    SELECT 'late', key, {sql.window_end("ts_ms", 5000)} AS window_end_ms, seq, NULL, NULL
    FROM ticks WHERE window_end_ms <= arrival_ms - 5000
"""


def cumulative_short_cycle_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals emitted every 5 s and reset every 20 s, along with the late records."""
    with replaying(spark, data_dir, TICKS) as replay:
        replay.deliver(close=True)
        replay.run(jobs.publish_period_totals, cycle=SHORT_CYCLE)
    steps_df = replay.table("totals").withColumn("tag", lit("step"))
    late_df = replay.table("late").withColumn("tag", lit("late"))
    combined_df = steps_df.unionByName(late_df, allowMissingColumns=True)
    return combined_df.select("tag", "key", "window_end_ms", "seq", "step_sum", "total")


TUMBLING_SUM_SQL = f"""
    SELECT key, {sql.floor_to("ts_ms", HOUR_MS)} AS window_start_ms,
           {sql.window_end("ts_ms", HOUR_MS)} AS window_end_ms,
           count(*) AS records, {sql.VALUE_SUM} AS step_sum
    FROM ticks WHERE ts_ms IS NOT NULL GROUP BY ALL
"""


def tumbling_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-key counts and sums over one-hour event-time tumbling windows."""
    return windows.tumbling_sums(TICKS.read(spark, data_dir))


ON_TIME_TUMBLING_SUM_SQL = f"""
    SELECT key, {sql.window_end("ts_ms", 5000)} AS window_end_ms,
           count(*) AS records, {sql.VALUE_SUM} AS step_sum
    FROM {_on_time_sql("counters", 5000)} GROUP BY ALL
"""


def tumbling_sum_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the streamed counter feeds in five-second tumbling windows closed by the watermark."""
    with replaying(spark, data_dir, COUNTERS) as replay:
        replay.deliver(close=True)
        replay.run(jobs.publish_tumbling_sums)
    return replay.table("sums")


MERGED_TOTALS_SQL = f"""
    SELECT merged.*,
           CASE WHEN published.total IS NULL THEN 'inserted'
                WHEN (published.step_sum, published.total) = (merged.step_sum, merged.total)
                THEN 'kept' ELSE 'updated' END AS action,
           published.total AS published_total
    FROM ({CUMULATIVE_SQL}) merged LEFT JOIN ({ON_TIME_CUMULATIVE_SQL}) published
    ON merged.key IS NOT DISTINCT FROM published.key
       AND merged.window_end_ms = published.window_end_ms
"""


def late_records_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish hourly totals of on-time records, then restate them by merging in late records."""
    output_dir = scratch_folder(spark, "late-merge")
    restatement.publish_on_time_totals(TICKS.read(spark, data_dir), output_dir)
    return restatement.merge_late_records(spark, output_dir, output_dir)


DAILY_UPSERTS_SQL = f"""
    SELECT *, sum(added) OVER loads::BIGINT AS total,
           if(row_number() OVER loads = 1, 'inserted', 'updated') AS action
    FROM (SELECT {sql.ARRIVAL_DAY} AS load_day, key, epoch_ms(ts_ms)::DATE AS event_day,
                 {sql.VALUE_SUM} AS added
          FROM ticks WHERE ts_ms IS NOT NULL GROUP BY ALL)
    WINDOW loads AS (PARTITION BY key, event_day ORDER BY load_day)
"""


def incremental_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the upserts from incremental daily loads of totals per key and event day."""
    output_dir = scratch_folder(spark, "daily-totals")
    # The source table is complete, so there is no partial day to exclude.
    restatement.load_daily_totals(
        TICKS.read(spark, data_dir), output_dir, last_day=date.max
    )
    return restatement.read_daily_upserts(spark, output_dir)


CUMULATIVE_FROM_LINES_SQL = _cumulative_sql(
    f"(FROM ({PARSED_LINES_SQL}) WHERE value % 20 <> 0)"
)


def lines_to_hourly_totals_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly totals from a raw text stream that fails once between its two output writes."""
    with replaying(spark, data_dir, TICK_LINES, in_order=False) as replay:
        replay.deliver()
        replay.run(
            jobs.upsert_totals_from_lines, inject_failures_after(RESTART_ONCE, 3)
        )
    return jobs.get_period_totals_table(spark, replay.output).read()
