"""Reading what a stopped job left in its checkpoint. Each query first runs the job."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from keytally.checkpoints import inventory, saved
from keytally.functions.clock import arrival_day
from keytally.jobs.ingest import quarantining_ingest
from keytally.jobs.monitoring import watch_feed_health
from keytally.jobs.timers import append_firings
from keytally.jobs.totals import upsert_sums
from keytally.plans import sql
from keytally.plans.replay import NEXT_MIDNIGHT_MS, replaying
from keytally.plans.timers import EVENT_FIRINGS_SQL
from keytally.sources.tables import TICKS
from keytally.storage import materialize
from keytally.streaming.runner import CHANGELOG_CONF
from keytally.streaming.settings import Settings

# Which shard holds a key is Spark's choice, so this leaves out the column shard.
SAVED_TOTALS_SQL = f"SELECT key, {sql.VALUE_SUM} AS total FROM ticks GROUP BY key"


def saved_state_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each key's total in a stopped stream's saved state, and the shard that holds it."""
    with replaying(spark, data_dir, TICKS, in_order=False) as replay:
        replay.deliver()
        replay.run(upsert_sums)
    return saved.saved_totals(spark, replay.checkpoint)


PENDING_TIMERS_SQL = f"""
    FROM ({EVENT_FIRINGS_SQL}) WHERE fire_ms > (SELECT max(arrival_ms) FROM ticks)
"""


def saved_state_timers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The timers still pending when a stream is stopped after its last record, with the totals."""
    with replaying(spark, data_dir, TICKS) as replay:
        replay.deliver()
        replay.run(append_firings)
    return saved.pending_timers(spark, replay.checkpoint)


# How the deliveries fall into batches depends on their size, so this leaves out batch_no.
DELIVERY_PROGRESS_SQL = f"""
    SELECT {sql.ARRIVAL_DAY} AS arrival_day, count(*) AS records,
           bool_and(arrival_ms < {NEXT_MIDNIGHT_MS}) AS committed
    FROM ticks GROUP BY 1
"""


def saved_source_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which daily deliveries a stopped ingest has committed, and which landed after it stopped."""
    with replaying(spark, data_dir, TICKS) as replay:
        is_early = col("arrival_ms") < NEXT_MIDNIGHT_MS
        replay.deliver(is_early, split_by=arrival_day())
        replay.run(quarantining_ingest)
        replay.deliver(~is_early, split_by=arrival_day())
        landed = replay.feed.read().withColumn("arrival_day", arrival_day())
        progress = saved.get_delivery_progress(landed, replay.checkpoint, "arrival_day")
        return materialize(progress, f"{replay.folder}/progress")


def saved_state_operators(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stateful operators of several jobs, with the size of their saved state."""
    return inventory.list_stateful_operators(
        spark, _run_concurrent_jobs(spark, data_dir)
    )


def saved_state_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The files that each saved version of several jobs' state needs, per operator and shard."""
    return inventory.list_version_files(spark, _run_concurrent_jobs(spark, data_dir))


def _run_concurrent_jobs(spark: SparkSession, data_dir: str) -> list[str]:
    """Run three jobs side by side on one feed, and give their checkpoints.

    The first saves a whole snapshot of each version of its state, and the others only the changes.
    The last is stopped with timers pending.
    """
    jobs = {
        upsert_sums: Settings(spark_conf={CHANGELOG_CONF: "false"}),
        watch_feed_health: Settings(),
        append_firings: Settings(),
    }
    with replaying(spark, data_dir, TICKS) as replay, ThreadPoolExecutor() as pool:

        def run(job: Callable[..., None], settings: Settings) -> str:
            output = f"{replay.folder}/{job.__name__}"
            replay.run(job, settings, output)
            return settings.checkpoint_for(output)

        replay.deliver()
        return list(pool.map(run, jobs.keys(), jobs.values()))
