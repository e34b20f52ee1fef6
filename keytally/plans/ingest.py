"""Recovery scenarios that run an ingest job through failures or stops and return its output."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from dataclasses import replace
from functools import partial
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from keytally.functions.clock import HOUR_MS
from keytally.functions.rules import RECORD_RULE, VALUE_RULE, RequireSequenceNumber
from keytally.jobs import ingest
from keytally.operators.validation import BadRecordError, filter_invalid_records
from keytally.plans import sql
from keytally.plans.replay import (
    STOP_MS,
    is_before_stop,
    inject_failures_after,
    replaying,
)
from keytally.sinks.append import compact, is_compacted
from keytally.sources.tables import COUNTERS, TICKS
from keytally.storage import materialize, scratch_folder
from keytally.streaming.restart import NO_RESTART, Attempt, FailureRate, FixedDelay
from keytally.streaming.settings import Settings

RESTART_POLICIES = {
    "none": NO_RESTART,
    "fixed_delay": FixedDelay(restarts=3, delay_ms=2_000),
    "failure_rate": FailureRate(max_failures=2, interval_ms=HOUR_MS, delay_ms=1_000),
}

_ATTEMPT_SCHEMA = (
    "policy STRING, attempt INT, outcome STRING, wait_ms BIGINT, message STRING"
)

_LINE_COLUMNS = f"seq, key, value, concat('(', {sql.KEY_TEXT}, ',', value, ')') AS line"
_TIMESTAMPED_COLUMNS = f"seq, key, value, {sql.ARRIVAL_TIMESTAMP_TEXT} AS stamped"

BEFORE_FIRST_INVALID_SQL = f"""
    SELECT {_LINE_COLUMNS} FROM counters
    QUALIFY NOT bool_or({sql.is_bad(20)}) OVER (PARTITION BY key {sql.ARRIVAL_ORDER_WINDOW})
"""


def ingest_no_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each counter feed's records before the first invalid record terminates that feed."""
    with replaying(spark, data_dir, COUNTERS) as replay:
        replay.deliver()
        replay.run(ingest.feed_ending_ingest)
    return replay.table("records")


VALID_LINES_SQL = f"SELECT {_LINE_COLUMNS} FROM counters WHERE NOT {sql.is_bad(20)}"


def ingest_fixed_delay_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an ingest job that fails in two micro-batches and restarts after a fixed delay."""
    with replaying(spark, data_dir, COUNTERS, in_order=False) as replay:
        replay.deliver()
        replay.run(
            ingest.fixed_delay_ingest,
            inject_failures_after(ingest.FIXED_DELAY_SETTINGS, 1, 3),
        )
    return replay.table("records")


VALID_TIMESTAMPED_SQL = (
    f"SELECT {_TIMESTAMPED_COLUMNS} FROM counters WHERE NOT {sql.is_bad(10)}"
)


def ingest_failure_rate_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an ingest job that fails once, stays within its failure-rate limit and restarts."""
    with replaying(spark, data_dir, COUNTERS, in_order=False) as replay:
        replay.deliver()
        replay.run(
            ingest.failure_rate_ingest,
            inject_failures_after(ingest.FAILURE_RATE_SETTINGS, 2),
        )
    return replay.table("records")


PRINTED_LINES_SQL = f"""
    SELECT seq, {sql.is_bad(10)} AS is_bad,
           if(is_bad, concat('Bad data [', {sql.VALUE_TEXT}, ']...'),
              concat('(', {sql.KEY_TEXT}, ',', value, ',', {sql.ARRIVAL_TIMESTAMP_TEXT}, ')')) AS line
    FROM counters
"""


def ingest_default_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines printed by an ingest job that fails four times with unlimited restarts."""
    with replaying(spark, data_dir, COUNTERS, min_batches=3, in_order=False) as replay:
        replay.deliver()
        replay.run(
            ingest.printing_ingest,
            inject_failures_after(ingest.UNLIMITED_SETTINGS, 1, 3, 4, 5),
        )
    return replay.table("printed")


RELOADED_RUNS_SQL = f"""
    SELECT run_no, {_TIMESTAMPED_COLUMNS} FROM counters, (VALUES (1), (2)) runs(run_no)
    WHERE NOT {sql.is_bad(30)} AND (run_no = 2 OR arrival_ms < {STOP_MS})
"""


def ingest_run_scoped_checkpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest twice with no retained checkpoint; run 2 reloads all data and recovers a failure."""
    first_settings, second_settings = (
        replace(ingest.RUN_SCOPED_SETTINGS, labels={"run_no": n}) for n in (1, 2)
    )
    with replaying(spark, data_dir, COUNTERS, in_order=False) as replay:
        second_output = f"{replay.folder}/second-run"
        replay.deliver(is_before_stop())
        replay.run(ingest.run_scoped_ingest, inject_failures_after(first_settings))
        replay.deliver(~is_before_stop())
        replay.run(
            ingest.run_scoped_ingest,
            inject_failures_after(second_settings, 3),
            second_output,
        )
    combined = replay.table("records").union(replay.table("records", second_output))
    return combined.select("run_no", "seq", "key", "value", "stamped")


RESUMED_RUNS_SQL = f"""
    SELECT if(arrival_ms < {STOP_MS}, 1, 2) AS run_no, {_TIMESTAMPED_COLUMNS}
    FROM counters WHERE NOT {sql.is_bad(30)}
"""


def ingest_retained_checkpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest twice with a shared checkpoint and table; run 2 loads only new records."""
    with replaying(spark, data_dir, COUNTERS, in_order=False) as replay:
        settings = replace(
            ingest.FIXED_DELAY_SETTINGS, checkpoint=f"{replay.folder}/kept"
        )
        for run_no, predicate in enumerate(
            (is_before_stop(), ~is_before_stop()), start=1
        ):
            replay.deliver(predicate)
            replay.run(
                ingest.resumable_ingest, replace(settings, labels={"run_no": run_no})
            )
    return replay.table("records").select("run_no", "seq", "key", "value", "stamped")


ATTEMPTS_SQL = f"""
    WITH failure AS (
        SELECT first(concat('Bad data [', {sql.VALUE_TEXT}, '] ...') ORDER BY arrival_ms, seq)
                   AS message
        FROM counters WHERE {sql.is_bad(20)})
    SELECT policy, attempt::INT AS attempt,
           CASE WHEN message IS NULL THEN 'finished' WHEN attempt < attempts THEN 'restarted'
                ELSE 'gave_up' END AS outcome,
           if(outcome = 'restarted', delay_ms, NULL)::BIGINT AS wait_ms, message
    FROM failure,
         (VALUES ('none', 1, 0), ('fixed_delay', 4, 2000), ('failure_rate', 3, 1000))
             policies(policy, attempts, delay_ms),
         generate_series(1, if(message IS NULL, 1, attempts)) numbers(attempt)
"""


def ingest_until_give_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a strict ingest's attempts under each restart policy until retries are exhausted.

    An invalid record fails every retry. The policies run concurrently because they mostly wait.
    """
    output = scratch_folder(spark, "give-up")
    run_with_policy = partial(
        _collect_attempts, COUNTERS.stream(spark, data_dir), output
    )
    with ThreadPoolExecutor() as pool:
        rows = list(chain(*pool.map(run_with_policy, RESTART_POLICIES)))
    report = spark.createDataFrame(pa.Table.from_pylist(rows), _ATTEMPT_SCHEMA)
    return materialize(report, f"{output}/attempts")


def _collect_attempts(feed: DataFrame, output: str, policy: str) -> list[dict]:
    attempts: list[Attempt] = []
    settings = Settings(restart=RESTART_POLICIES[policy], on_attempt=attempts.append)
    with suppress(BadRecordError):
        ingest.strict_ingest(feed, f"{output}/{policy}", settings, rule=VALUE_RULE)
    return [
        {
            "policy": policy,
            "attempt": attempt.number,
            "outcome": attempt.outcome,
            "wait_ms": attempt.wait_ms,
            "message": attempt.error and str(attempt.error),
        }
        for attempt in attempts
    ]


DESTINATIONS_SQL = f"""
    SELECT seq, key, value, ts_ms,
           if({sql.is_bad(20)} OR ts_ms IS NULL, 'quarantine', 'table') AS destination
    FROM ticks
"""


def ingest_repair_and_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's destination after a strict ingest fails and resumes with a quarantine.

    Records that arrive before the first invalid one are delivered separately, so the strict ingest
    commits rows and progress to resume from.
    """
    with replaying(spark, data_dir, TICKS) as replay:
        first_invalid_ms = (
            filter_invalid_records(replay.rows, RECORD_RULE)
            .agg(F.min("arrival_ms"))
            .first()[0]
        )
        is_before_invalid = col("arrival_ms") < (first_invalid_ms or STOP_MS)
        for predicate in (is_before_invalid, ~is_before_invalid):
            replay.deliver(predicate)
            with suppress(BadRecordError):
                replay.run(ingest.strict_ingest)
        replay.run(ingest.quarantining_ingest)

    columns = ("seq", "key", "value", "ts_ms")
    valid_records = replay.table("records").select(
        *columns, lit("table").alias("destination")
    )
    if first_invalid_ms is None:
        return valid_records
    return valid_records.union(
        replay.table("quarantine").select(*columns, lit("quarantine"))
    )


# Timestamps are omitted because they come from the wall clock.
VALID_PLAIN_RECORDS_SQL = f"SELECT key, value FROM counters WHERE NOT {sql.is_bad(10)}"


def ingest_plain_records_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest plain records with Asia/Kolkata processing timestamps and one injected failure."""
    with replaying(spark, data_dir, COUNTERS, in_order=False) as replay:
        replay.deliver()
        records = replay.feed.stream().select("key", "value", "ts_ms")
        settings = inject_failures_after(ingest.FIXED_DELAY_SETTINGS, 1)
        ingest.plain_ingest(records, replay.output, settings, time_zone="Asia/Kolkata")
    return replay.table("records")


PARTLY_COMPACTED_SQL = f"SELECT *, arrival_ms < {STOP_MS} AS is_compacted FROM counters"


def compact_output_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop an ingest job, compact its small files, resume it and return its output table."""
    with replaying(spark, data_dir, COUNTERS, min_batches=4) as replay:
        replay.deliver(is_before_stop())
        replay.run(ingest.quarantining_ingest, rule=RequireSequenceNumber())
        compact(spark, f"{replay.output}/records")
        replay.deliver(~is_before_stop())
        replay.run(ingest.quarantining_ingest, rule=RequireSequenceNumber())
    records = replay.table("records")
    return records.withColumn("is_compacted", is_compacted(records))
