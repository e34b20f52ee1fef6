"""Feed health queries covering lateness, hot keys, state size and source restarts."""

from pyspark.sql import DataFrame, SparkSession

from keytally.functions.clock import HOUR_MS
from keytally.jobs import monitoring as jobs
from keytally.operators import lateness
from keytally.operators.counters import split_counter_attempts
from keytally.operators.windows import estimate_live_keys
from keytally.plans import sql
from keytally.plans.replay import STOP_MS, replaying
from keytally.sources.tables import COUNTERS, TICKS

CANDIDATE_STEPS_MS = (5_000, 3_600_000)
CANDIDATE_LAGS_MS = (0, 1_000, 5_000, 30_000, 300_000, 3_600_000, 86_400_000)

LATENESS_FLAGS_SQL = """
    SELECT seq, timezone('UTC', epoch_ms(ts_ms)) AS event_time, arrival_ms - 5000 AS watermark_ms,
           ts_ms <= watermark_ms AS is_late,
           ts_ms < max(ts_ms) OVER (PARTITION BY key ORDER BY arrival_ms, seq) AS is_out_of_order
    FROM ticks
"""


def watermark_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's event time and watermark, with late and out-of-order flags."""
    flagged = lateness.flag_lateness(TICKS.read(spark, data_dir))
    return flagged.select(
        "seq", "event_time", "watermark_ms", "is_late", "is_out_of_order"
    )


LAG_COSTS_SQL = f"""
    WITH judged AS (
        SELECT *, {sql.window_end("ts_ms", "step_ms")} AS window_end_ms,
               window_end_ms <= arrival_ms - lag_ms AS missed
        FROM (SELECT unnest({list(CANDIDATE_STEPS_MS)})::BIGINT AS step_ms)
        JOIN (SELECT unnest({list(CANDIDATE_LAGS_MS)})::BIGINT AS lag_ms) ON true
        LEFT JOIN ticks ON true)
    SELECT step_ms, lag_ms, count(ts_ms) AS records,
           count(*) FILTER (ts_ms <= arrival_ms - lag_ms) AS late_records,
           count(*) FILTER (missed) AS missed_records,
           coalesce(sum(value) FILTER (missed), 0)::BIGINT AS missed_value,
           count(DISTINCT (key, window_end_ms)) FILTER (missed) AS harmed_windows
    FROM judged GROUP BY ALL
"""


def lag_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute late records, lost value and incomplete windows for each candidate watermark lag."""
    return lateness.compute_lag_costs(
        TICKS.read(spark, data_dir), CANDIDATE_STEPS_MS, CANDIDATE_LAGS_MS
    )


def arrival_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily quantiles of event-to-arrival delay, for tuning the watermark lag."""
    return lateness.estimate_delay_quantiles(TICKS.read(spark, data_dir))


def learned_key_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn a watermark lag for each key from the records that arrived before ``STOP_MS``."""
    return lateness.learn_key_lags(TICKS.read(spark, data_dir), train_before_ms=STOP_MS)


def live_keys_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of keys in state each hour for a job that clears state at midnight."""
    return estimate_live_keys(TICKS.read(spark, data_dir))


FEED_HEALTH_SQL = f"""
    SELECT {sql.floor_to("arrival_ms", HOUR_MS)} AS hour_start_ms, count(*) AS records,
           count(*) FILTER {sql.is_bad(20)} AS bad_values,
           count(*) FILTER (ts_ms IS NULL) AS no_time,
           count(*) FILTER (ts_ms <= arrival_ms - 5000) AS late_records,
           count(*) FILTER (ts_ms > arrival_ms) AS early_records,
           max(arrival_ms - ts_ms) AS max_delay_ms
    FROM ticks GROUP BY 1
"""


def feed_health_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the monitoring stream and return its hourly feed health metrics."""
    with replaying(spark, data_dir, TICKS) as replay:
        replay.deliver()
        replay.run(jobs.watch_feed_health)
    return jobs.read_feed_health(spark, replay.output)


def hot_keys_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect keys with at least 1% of a day's records using a bounded-memory stream."""
    with replaying(spark, data_dir, TICKS) as replay:
        replay.deliver()
        replay.run(jobs.watch_hot_keys)
    return jobs.read_hot_keys(spark, replay.output)


COUNTER_ATTEMPTS_SQL = """
    WITH marked AS (
        SELECT *, coalesce(value <= lag(value) OVER (PARTITION BY key ORDER BY ts_ms, seq), true)
                      AS restarted
        FROM (SELECT DISTINCT * FROM counters
              WHERE key IS NOT NULL AND value IS NOT NULL AND ts_ms IS NOT NULL)),
    attempts AS (
        SELECT key, attempt, min(ts_ms) AS started_ms,
               first(value ORDER BY ts_ms, seq) AS start_value,
               last(value ORDER BY ts_ms, seq) AS end_value, count(*) AS records
        FROM (SELECT *, count(*) FILTER (restarted) OVER (PARTITION BY key ORDER BY ts_ms, seq)
                            AS attempt
              FROM marked)
        GROUP BY key, attempt)
    SELECT *, end_value::BIGINT - start_value + 1 - records AS missing_values,
           coalesce(end_value = lag(end_value) OVER (PARTITION BY key ORDER BY attempt), false)
               AS is_crash_loop
    FROM attempts
"""


def counter_restart_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each counter source into attempts at restarts; report lost records and crash loops."""
    return split_counter_attempts(COUNTERS.read(spark, data_dir))
