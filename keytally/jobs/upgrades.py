"""Jobs that bootstrap their state from the totals of an earlier job version or a batch run.

Spark can resume a checkpoint only if the state schema and partition count are unchanged. Otherwise
the new version needs its own checkpoint. The old totals are loaded once, as a second source in the
first micro-batch. The old checkpoint is never modified, so rollback remains possible.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, desc, expr, greatest, lit, when

from keytally.checkpoints.saved import (
    committed_files,
    has_uncommitted_batch,
    read_query_id,
    saved_totals,
)
from keytally.functions.clock import HOURLY_CUMULATIVE_WINDOW, CumulativeWindow
from keytally.functions.records import (
    get_arrival_order_cols,
    is_heartbeat,
    is_record,
    null_safe_sum,
)
from keytally.jobs.totals import append_running_totals, get_totals_table
from keytally.operators.running import first_so_far, add_running_aggregates, sum_so_far
from keytally.operators.totals import keyed_totals, running_totals
from keytally.operators.validation import validate_feed, drop_heartbeats
from keytally.sinks.append import move_writer
from keytally.sources.feed import FeedFolder
from keytally.storage import publish_once
from keytally.streaming.balances import (
    add_opening_balances,
    closing_balances,
    with_balances,
)
from keytally.streaming.clock import DUE_COL, with_due_time
from keytally.streaming.runner import MicroBatch, run_stream, upsert_stream
from keytally.streaming.settings import DEFAULT_SETTINGS, Settings


def continue_from_history(
    feed: DataFrame,
    output: str,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    history: DataFrame,
) -> None:
    """Aggregate ``history`` in one batch job, then stream running totals starting from the result.

    Appends each streamed record's ``total`` and its key's ``opening_total`` to ``totals``.
    """
    records = drop_heartbeats(feed).drop("ts_ms")
    checkpoint = settings.checkpoint_for(output)
    initial_totals = _read_initial_totals_stream(
        feed.sparkSession, checkpoint, lambda: keyed_totals(history)
    )
    opening_total = null_safe_sum(when(~is_record(), col("value"))).alias(
        "opening_total"
    )
    entries = records.unionByName(initial_totals, allowMissingColumns=True)

    def write_batch(batch: MicroBatch) -> None:
        rows = add_opening_balances(batch, "opening_total")
        aggregates = {
            "opening_total": first_so_far(col("opening_total")),
            "total": sum_so_far(col("value")),
        }
        totals = add_running_aggregates(
            rows, get_arrival_order_cols(rows), aggregates
        ).filter(is_record())
        batch.append("totals", totals.select("seq", "key", *aggregates))

    stream = with_balances(records, closing_balances(entries, opening_total))
    run_stream(stream, output, settings, write_batch, "update")


def upgrade_to_counting_totals(
    feed: FeedFolder,
    output: str,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    old_checkpoint: str,
) -> None:
    """Migrate a stopped job's sums and also count each key's records after the upgrade.

    Upserts ``total`` and ``records_since_upgrade`` into the totals table. ``settings.state_shards``
    may differ from the old job's.
    """
    entries = _resume_from_old_checkpoint(
        feed, old_checkpoint, settings.checkpoint_for(output)
    )
    totals = (
        entries.filter(~is_heartbeat())
        .groupBy("key")
        .agg(
            null_safe_sum().alias("total"), count("seq").alias("records_since_upgrade")
        )
    )
    upsert_stream(totals, get_totals_table(feed.spark, output), output, settings)


def upgrade_to_midnight_reset(
    feed: FeedFolder,
    output: str,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    old_checkpoint: str,
    upgraded_ms: int,
    cycle: CumulativeWindow = HOURLY_CUMULATIVE_WINDOW,
) -> None:
    """Migrate a stopped job's running totals and reset them at every subsequent midnight.

    The migrated totals apply until the first midnight after ``upgraded_ms``, in arrival time.
    All state is evicted at midnight, including that of idle keys. Appends to ``totals``, which
    may be the old job's table, so the old job must have committed every batch it started.
    """
    entries = _resume_from_old_checkpoint(
        feed, old_checkpoint, settings.checkpoint_for(output), appends=True
    )
    reset_ms = cycle.period_end(greatest("arrival_ms", lit(upgraded_ms)))
    with_reset_time = entries.drop("ts_ms").withColumns(
        {
            "arrival_ms": coalesce("arrival_ms", lit(upgraded_ms)),
            "cleared_ms": when(~is_heartbeat(), reset_ms),
        }
    )
    group_cols = ("key", "cleared_ms")
    balances = closing_balances(
        with_due_time(with_reset_time, col("cleared_ms")), by=(*group_cols, DUE_COL)
    )

    def write_batch(batch: MicroBatch) -> None:
        totals = running_totals(add_opening_balances(batch, by=group_cols), group_cols)
        batch.append("totals", totals.filter(is_record()).select("seq", "key", "total"))

    stream = with_balances(with_reset_time.filter(is_record()), balances.drop(DUE_COL))
    run_stream(stream, output, settings, write_batch, "update")


def upgrade_amount(
    feed: FeedFolder,
    output: str,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    old_checkpoint: str,
    amount: str = "value",
) -> None:
    """Migrate a stopped job's running totals and add ``amount`` for each subsequent record.

    ``amount`` is an SQL expression. Appends to ``totals``, which may be the old job's table.
    """
    entries = _resume_from_old_checkpoint(
        feed, old_checkpoint, settings.checkpoint_for(output), appends=True
    )
    increment = when(is_record(), expr(amount)).otherwise(col("value"))
    entries = (
        entries.filter(~is_heartbeat()).withColumn("value", increment).drop("ts_ms")
    )

    def write_batch(batch: MicroBatch) -> None:
        totals = running_totals(add_opening_balances(batch))
        batch.append("totals", totals.filter(is_record()).select("seq", "key", "total"))

    stream = with_balances(entries.filter(is_record()), closing_balances(entries))
    run_stream(stream, output, settings, write_batch, "update")


def roll_back(
    feed: DataFrame,
    output: str,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    faulty_checkpoint: str,
) -> None:
    """Roll back a faulty running totals upgrade and reprocess its input with the old version.

    Rows appended to ``totals`` by the query using ``faulty_checkpoint`` are moved atomically to the
    ``withdrawn`` table. The old version then resumes from its retained checkpoint, specified by
    ``settings``. The rollback is idempotent.
    """
    spark = feed.sparkSession
    faulty_query_id = read_query_id(spark, faulty_checkpoint)
    if faulty_query_id == read_query_id(spark, settings.checkpoint_for(output)):
        raise ValueError("the faulty checkpoint is the one to go back to")
    move_writer(spark, faulty_query_id, f"{output}/totals", f"{output}/withdrawn")
    append_running_totals(feed, output, settings)


def _read_initial_totals_stream(
    spark: SparkSession, checkpoint: str, compute_totals: Callable[[], DataFrame]
) -> DataFrame:
    """Return a stream that emits each key's initial total once, in the ``value`` column.

    The totals are saved in the checkpoint on the first run and never recomputed.
    """
    totals_path = f"{checkpoint}/opening"

    def write_totals(path: str) -> None:
        compute_totals().select("key", col("total").alias("value")).write.parquet(path)

    publish_once(spark, totals_path, write_totals)
    return spark.readStream.schema("key STRING, value BIGINT").parquet(totals_path)


def _resume_from_old_checkpoint(
    feed: FeedFolder, old_checkpoint: str, checkpoint: str, appends: bool = False
) -> DataFrame:
    """Return a stream of the old job's totals and the feed input it had not committed.

    Feed files are strictly ordered, so the last committed file separates processed files from
    pending ones. It is saved in the new checkpoint with the totals, so the resume position stays
    fixed even if the old job is run again.
    """
    if not isinstance(feed, FeedFolder):
        raise TypeError(
            "only a FeedFolder can tell which of its files follow the committed ones"
        )
    if checkpoint == old_checkpoint:
        raise ValueError("the new version needs a checkpoint of its own")
    if appends and has_uncommitted_batch(feed.spark, old_checkpoint):
        raise ValueError("run the old job until it has finished its last batch")
    spark = feed.spark
    marker_path = f"{checkpoint}/taken_over"

    def write_resume_marker(path: str) -> None:
        committed = committed_files(spark, old_checkpoint)
        committed.orderBy(desc("modified_ms")).limit(1).write.parquet(path)

    publish_once(spark, marker_path, write_resume_marker)
    last_committed = (
        spark.read.schema("file_path STRING, modified_ms BIGINT")
        .parquet(marker_path)
        .first()
    )
    pending = (
        feed.stream() if last_committed is None else feed.stream_after(*last_committed)
    )
    initial_totals = _read_initial_totals_stream(
        spark, checkpoint, lambda: saved_totals(spark, old_checkpoint)
    )
    return validate_feed(pending).unionByName(initial_totals, allowMissingColumns=True)
