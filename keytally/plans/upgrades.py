"""Query plans that upgrade a streaming job while preserving its totals."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from keytally.functions.clock import DAY_MS
from keytally.functions.rules import VALUE_RULE
from keytally.jobs import totals, upgrades
from keytally.plans import sql
from keytally.plans.replay import (
    NEXT_MIDNIGHT_MS,
    STOP_MS,
    Replay,
    is_before_stop,
    replaying,
)
from keytally.sources.tables import TICKS
from keytally.streaming.settings import Settings

SUMS_AND_DIVERTED_SQL = f"""
    WITH judged AS (SELECT *, arrival_ms >= {STOP_MS} AND {sql.is_bad(20)} AS diverted FROM ticks)
    SELECT seq, 'main' AS tag, key, {sql.RUNNING_SUM} AS value,
           first_value(ts_ms) OVER (PARTITION BY key {sql.ARRIVAL_ORDER_WINDOW}) AS ts_ms
    FROM judged WHERE NOT diverted
    UNION ALL
    SELECT seq, 'side-output', key, value, ts_ms FROM judged WHERE diverted
"""


def upgrade_add_side_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume a rolling sum from its checkpoint with validation added, and return both outputs."""
    with replaying(spark, data_dir, TICKS) as replay:
        replay.deliver(is_before_stop())
        replay.run(totals.append_rolling_sums)
        replay.deliver(~is_before_stop())
        replay.run(totals.append_rolling_sums, rule=VALUE_RULE)

    main_df = replay.table("sums").withColumn("tag", lit("main"))
    side_df = replay.table(totals.SIDE_OUTPUT).withColumn(
        "tag", lit(totals.SIDE_OUTPUT)
    )
    return main_df.union(side_df).select("seq", "tag", "key", "value", "ts_ms")


COUNTING_TOTALS_SQL = f"""
    SELECT key, {sql.VALUE_SUM} AS total,
           count(*) FILTER (arrival_ms >= {STOP_MS}) AS records_since_upgrade
    FROM ticks GROUP BY key
"""


def upgrade_state_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals after a state migration that adds a schema field and a shard."""
    with replaying(spark, data_dir, TICKS) as replay:
        replay.deliver(is_before_stop())
        replay.run(totals.upsert_sums)
        replay.deliver(~is_before_stop())
        new_output = f"{replay.folder}/version-2"
        upgrades.upgrade_to_counting_totals(
            replay.feed,
            new_output,
            Settings(state_shards=replay.shards + 1),
            old_checkpoint=replay.checkpoint,
        )
    return totals.get_totals_table(spark, new_output).read()


TOTALS_WITH_ADDED_RESET_SQL = f"""
    SELECT seq, key, if(arrival_ms < {STOP_MS}, 1, 2) AS job_version,
           sum(coalesce(value, 0)) OVER (
               PARTITION BY key, greatest(arrival_ms, {STOP_MS}) // {DAY_MS}
               {sql.ARRIVAL_ORDER_WINDOW})::BIGINT AS total
    FROM ticks
"""


def upgrade_add_midnight_reset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return running totals from a job that is upgraded to reset them at midnight."""
    with replaying(spark, data_dir, TICKS) as replay:
        replay.deliver(is_before_stop())
        replay.run(totals.append_running_totals, Settings(labels={"job_version": 1}))
        replay.deliver(~is_before_stop())
        upgrades.upgrade_to_midnight_reset(
            replay.feed,
            replay.output,
            replace(_v2_settings(replay), labels={"job_version": 2}),
            old_checkpoint=replay.checkpoint,
            upgraded_ms=STOP_MS,
        )
    return replay.table("totals").select("seq", "key", "job_version", "total")


TOTALS_AFTER_BACKFILL_SQL = f"""
    SELECT seq, key,
           coalesce(sum(value) FILTER (arrival_ms < {STOP_MS}) OVER (PARTITION BY key), 0)::BIGINT
               AS opening_total,
           {sql.RUNNING_SUM} AS total
    FROM ticks QUALIFY arrival_ms >= {STOP_MS}
"""


def backfill_then_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return running totals from a stream bootstrapped with a batch backfill's totals."""
    with replaying(spark, data_dir, TICKS) as replay:
        replay.deliver(~is_before_stop())
        replay.run(
            upgrades.continue_from_history, history=replay.rows.filter(is_before_stop())
        )
    return replay.table("totals")


RESTORED_AND_WITHDRAWN_SQL = f"""
    SELECT seq, key, {sql.RUNNING_SUM} AS total,
           if(arrival_ms >= {STOP_MS} AND arrival_ms < {NEXT_MIDNIGHT_MS},
              sum(if(arrival_ms < {STOP_MS}, coalesce(value, 0), 1))
                  OVER (PARTITION BY key {sql.ARRIVAL_ORDER_WINDOW}),
              NULL)::BIGINT AS withdrawn_total
    FROM ticks
"""


def rollback_and_replay_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll back an upgrade that counts instead of summing; return restored and withdrawn totals."""
    is_before_midnight = col("arrival_ms") < NEXT_MIDNIGHT_MS
    with replaying(spark, data_dir, TICKS) as replay:
        replay.deliver(is_before_stop())
        replay.run(totals.append_running_totals)
        replay.deliver(~is_before_stop() & is_before_midnight)
        faulty_settings = _v2_settings(replay)
        upgrades.upgrade_amount(
            replay.feed,
            replay.output,
            faulty_settings,
            old_checkpoint=replay.checkpoint,
            amount="1",
        )
        replay.deliver(~is_before_midnight)
        replay.run(upgrades.roll_back, faulty_checkpoint=faulty_settings.checkpoint)
    withdrawn_df = replay.table("withdrawn").select(
        "seq", col("total").alias("withdrawn_total")
    )
    # Force a sort-merge join: this side grows with the feed, but compresses so well that Spark
    # would otherwise collect and broadcast it.
    return replay.table("totals").join(withdrawn_df.hint("merge"), "seq", "left")


def _v2_settings(replay: Replay) -> Settings:
    return Settings(checkpoint=f"{replay.folder}/version-2", state_shards=replay.shards)
