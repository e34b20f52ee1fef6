"""Batch and streaming query plans for per-key totals."""

from pyspark.sql import DataFrame, SparkSession

from keytally.jobs import totals as jobs
from keytally.operators.totals import keyed_totals, rolling_sums, running_totals
from keytally.plans import sql
from keytally.plans.replay import (
    RESTART_ONCE,
    STOP_MS,
    is_before_stop,
    inject_failures_after,
    replaying,
)
from keytally.sources.tables import COUNTERS, TICKS
from keytally.streaming.settings import Settings

KEYED_TOTAL_SQL = (
    f"SELECT key, count(*) AS records, {sql.VALUE_SUM} AS total FROM ticks GROUP BY 1"
)


def keyed_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the record count and sum of values for each key."""
    return keyed_totals(TICKS.read(spark, data_dir))


RUNNING_TOTAL_SQL = f"SELECT seq, key, {sql.RUNNING_SUM} AS total FROM ticks"


def running_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-key running total after each record."""
    return running_totals(TICKS.read(spark, data_dir)).select("seq", "key", "total")


_ROLLING_COLUMNS = f"""
    seq, key, {sql.RUNNING_SUM} AS value,
    first_value(ts_ms) OVER (PARTITION BY key {sql.ARRIVAL_ORDER_WINDOW}) AS ts_ms
"""
ROLLING_SUM_SQL = f"SELECT {_ROLLING_COLUMNS} FROM ticks"


def rolling_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace each record's value and event time with its key's running sum and first time."""
    return rolling_sums(TICKS.read(spark, data_dir)).select(
        "seq", "key", "value", "ts_ms"
    )


ROLLING_COUNTER_SUM_SQL = f"SELECT {_ROLLING_COLUMNS} FROM counters"


def rolling_sum_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rolling sums of the counter feeds from a checkpointed stream."""
    with replaying(spark, data_dir, COUNTERS) as replay:
        replay.deliver()
        replay.run(jobs.append_rolling_sums)
    return replay.table("sums")


RESUMED_TOTALS_SQL = f"""
    SELECT seq, key, if(arrival_ms < {STOP_MS}, 1, 2) AS run_no, {sql.RUNNING_SUM} AS total
    FROM ticks
"""


def resume_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return running totals across a stream restart, labeled with their run number."""
    with replaying(spark, data_dir, TICKS) as replay:
        for run_no, predicate in enumerate(
            (is_before_stop(), ~is_before_stop()), start=1
        ):
            replay.deliver(predicate)
            replay.run(jobs.append_running_totals, Settings(labels={"run_no": run_no}))
    return replay.table("totals").select("seq", "key", "run_no", "total")


SUM_SIDE_OUTPUT_SQL = f"""
    SELECT seq, strftime(epoch_ms(arrival_ms), '%H:%M:%S') AS clock, {sql.RUNNING_SUM} AS total
    FROM ticks
"""


def sum_side_output_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the side output of arrival times and totals from a stream with a text main output."""
    with replaying(spark, data_dir, TICKS) as replay:
        replay.deliver()
        replay.run(jobs.print_totals_with_side_output)
    return replay.table(jobs.SUM_OUTPUT)


UPSERTED_TOTALS_SQL = f"""
    SELECT key, {sql.VALUE_SUM} AS total, last(seq ORDER BY arrival_ms, seq) AS last_seq,
           max(arrival_ms) AS updated_ms
    FROM ticks GROUP BY key
"""


def keyed_total_upsert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current totals from a stream with a failure injected between upsert and commit."""
    with replaying(spark, data_dir, TICKS) as replay:
        replay.deliver()
        replay.run(jobs.upsert_totals, inject_failures_after(RESTART_ONCE, 2))
    return jobs.get_totals_table(spark, replay.output).read()


DEDUPLICATED_TOTALS_SQL = """
    WITH judged AS (
        SELECT key, value, ts_ms IS NOT NULL AND coalesce(
            arrival_ms - lag(arrival_ms) OVER (
                PARTITION BY key, value, ts_ms ORDER BY arrival_ms, seq) <= 3600000,
            false) AS resent
        FROM ticks)
    SELECT key, count(*) FILTER (NOT resent) AS kept, count(*) FILTER (resent) AS dropped,
           coalesce(sum(value) FILTER (NOT resent), 0)::BIGINT AS total
    FROM judged GROUP BY key
"""


def totals_without_resends_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-key totals from a stream that deduplicates records resent within an hour."""
    with replaying(spark, data_dir, TICKS) as replay:
        replay.deliver()
        replay.run(jobs.tally_without_resends)
    return jobs.read_dedup_stats(spark, replay.output)
