"""Streaming query runner with exactly-once writes to multiple sinks and restart on failure."""

import logging
import threading
from collections.abc import Callable
from concurrent.futures import Executor, Future, ThreadPoolExecutor, wait
from contextlib import ExitStack, nullcontext

from pyspark import inheritable_thread_target
from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import lit

from keytally.session import SHUFFLE_PARTITIONS, scoped_conf
from keytally.sinks.append import append_once
from keytally.sinks.upsert import UpsertTable
from keytally.storage import ManagedFolders, list_child_names, temporary_folder
from keytally.streaming.carried import BatchStateStore, StateLayout
from keytally.streaming.restart import run_with_restarts
from keytally.streaming.settings import Settings

logger = logging.getLogger(__name__)

CHANGELOG_CONF = "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"

# State grows with key cardinality, so store it off-heap in RocksDB, checkpoint only the changelog,
# and disable row count tracking, which adds a read to each write. Session settings take precedence.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    CHANGELOG_CONF: "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Spark disables AQE for stateful streams, but the work inside foreachBatch is a regular batch job.
# Its caches last only seconds, so compressing them would cost more than all reads combined.
_BATCH_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
}

# A query copies the session config on startup, so serialize query starts across threads.
_QUERY_START_LOCK = threading.Lock()


class MicroBatch:
    """A micro-batch with idempotent writes: those committed by a failed attempt are skipped.

    Once the batch is loaded, outputs are written concurrently. It completes when all writes finish.
    """

    def __init__(
        self, rows: DataFrame, batch_id: int, run: "_Run", cleanup: ExitStack
    ) -> None:
        self.rows = rows
        self.batch_id = batch_id
        self.was_read = False
        self._run = run
        self._cleanup = cleanup
        self._is_loaded = self._has_empty_cache = False
        self._writes: list[Future] = []
        self._spark = rows.sparkSession
        self._query_id = self._spark.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )

    def load(self, *aggregates: Column) -> Row:
        """Eagerly cache ``rows`` so that repeated reads update state only once.

        Returns ``aggregates`` over the rows, computed in the same Spark job.
        """
        self.cache(self.rows)
        self.was_read = self._is_loaded = True
        self._has_empty_cache = False
        if aggregates:
            return self.rows.agg(*aggregates).first()
        _write_to_noop_sink(self.rows)
        return Row()

    def cache(self, rows: DataFrame) -> DataFrame:
        """Persist ``rows`` until the batch completes, for reuse across Spark jobs."""
        self._cleanup.callback(rows.unpersist)
        self._has_empty_cache = True
        return rows.persist()

    def append(self, name: str, rows: DataFrame) -> None:
        """Append ``rows`` to the Parquet table ``<output>/<name>``; the first batch creates it."""
        labels = {
            column: lit(value) for column, value in self._run.settings.labels.items()
        }
        self._append(name, rows.withColumns(labels), "parquet")

    def print_lines(self, name: str, rows: DataFrame, line: Column) -> None:
        """Append one ``line`` per row to the text output ``<output>/<name>``."""
        self._append(
            name, rows.select(line), "text", compression=self._run.settings.text_codec
        )

    def upsert(self, table: UpsertTable, rows: DataFrame) -> None:
        """Upsert ``rows`` into ``table``."""
        table.claim(self._query_id)
        self._publish(table.path, lambda: table.upsert(rows, self.batch_id))

    def carried(self, layout: StateLayout) -> BatchStateStore:
        """Return the store holding the state saved by previous batches."""
        return BatchStateStore(self._spark, self._run.checkpoint, self.batch_id, layout)

    def carry(
        self,
        state_store: BatchStateStore,
        now_ms: int,
        held: DataFrame | None = None,
        keyed: DataFrame | None = None,
    ) -> None:
        """Save state for later batches and expire entries due before ``now_ms``."""
        self._start(lambda: state_store.save(self._run.carried, now_ms, held, keyed))

    def write_with(self, write_batch: Callable[["MicroBatch"], None]) -> None:
        """Call ``write_batch`` and wait for every write it submitted, even on failure."""
        try:
            write_batch(self)
        finally:
            wait(self._writes)
        for future in self._writes:
            future.result()

    def _append(
        self, name: str, rows: DataFrame, file_format: str, **options: str
    ) -> None:
        path = f"{self._run.output}/{name}"
        writer_id = self._query_id
        self._publish(
            path,
            lambda: append_once(
                rows, path, writer_id, self.batch_id, file_format, **options
            ),
        )

    def _publish(self, path: str, write_once: Callable[[], bool]) -> None:
        def write_and_notify() -> None:
            if write_once():
                self._announce(path)

        self._start(write_and_notify)

    def _start(self, write: Callable[[], None]) -> None:
        """Run ``write``, blocking if it reads the stream or fills a cache to avoid recomputation."""
        if (
            self._is_loaded
            and not self._has_empty_cache
            and self._run.settings.writes_at_once > 1
        ):
            thread_target = inheritable_thread_target(self._spark)(write)
            self._writes.append(self._run.writers.submit(thread_target))
        else:
            write()
            self._has_empty_cache = False

    def _announce(self, path: str) -> None:
        self.was_read = True
        logger.info("wrote batch %d to %s", self.batch_id, path)
        if self._run.settings.on_write:
            self._run.settings.on_write(path, self.batch_id)


class _Run:
    """Context shared by all micro-batches and attempts of a run."""

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        checkpoint: str,
        settings: Settings,
        write_batch: Callable[[MicroBatch], None],
        writer_pool: Executor,
    ) -> None:
        self.output = output
        self.checkpoint = checkpoint
        self.settings = settings
        self.writers = writer_pool
        self.carried = ManagedFolders(spark)
        self.batch_error: Exception | None = None
        self._write = write_batch

    def process(self, rows: DataFrame, batch_id: int) -> None:
        try:
            with scoped_conf(rows.sparkSession, _BATCH_CONF), ExitStack() as cleanup:
                batch = MicroBatch(rows, batch_id, self, cleanup)
                batch.write_with(self._write)
                if not batch.was_read:
                    # Spark commits the batch's state only if all of its rows are consumed.
                    _write_to_noop_sink(rows)
        except Exception as error:
            self.batch_error = error
            raise


def run_stream(
    stream_df: DataFrame,
    output: str,
    settings: Settings,
    write_batch: Callable[[MicroBatch], None],
    output_mode: str = "append",
) -> None:
    """Pass each micro-batch of ``stream_df`` to ``write_batch`` until ``settings.until`` returns.

    On failure, the query restarts from its checkpoint if the restart policy allows it.
    Otherwise the exception is raised.
    """
    spark = stream_df.sparkSession
    if settings.keep_checkpoint:
        checkpoint_context = nullcontext(settings.checkpoint_for(output))
    elif list_child_names(spark, output):
        raise FileExistsError(
            f"a run that keeps no checkpoint would repeat the rows in {output}"
        )
    else:
        checkpoint_context = temporary_folder(spark, "checkpoint")

    with checkpoint_context as checkpoint, ThreadPoolExecutor(
        settings.writes_at_once
    ) as pool:
        run = _Run(spark, output, checkpoint, settings, write_batch, pool)
        writer = (
            stream_df.writeStream.queryName(output)
            .outputMode(output_mode)
            .option("checkpointLocation", checkpoint)
            .trigger(processingTime=f"{settings.interval_ms} milliseconds")
            .foreachBatch(run.process)
        )

        def run_attempt() -> None:
            run.batch_error = None
            with _QUERY_START_LOCK, scoped_conf(
                spark, _build_query_conf(spark, settings)
            ):
                query = writer.start()
            try:
                settings.until(query)
            except StreamingQueryException:
                if run.batch_error is None:
                    raise
                # Spark propagates only the message of a foreachBatch error, so raise the original.
                raise run.batch_error from None
            finally:
                query.stop()

        run_with_restarts(
            run_attempt,
            settings.restart,
            settings.on_attempt,
            restart_on=settings.restart_on,
        )


def append_stream(
    stream_df: DataFrame, name: str, output: str, settings: Settings
) -> None:
    """Write an append-only stream to the table ``<output>/<name>``."""
    run_stream(
        stream_df, output, settings, lambda batch: batch.append(name, batch.rows)
    )


def upsert_stream(
    stream_df: DataFrame, table: UpsertTable, output: str, settings: Settings
) -> None:
    """Write a streaming aggregation to ``table``, upserting the rows changed by each batch."""
    run_stream(
        stream_df,
        output,
        settings,
        lambda batch: batch.upsert(table, batch.rows),
        "update",
    )


def _write_to_noop_sink(rows: DataFrame) -> None:
    rows.write.format("noop").mode("append").save()


def _build_query_conf(spark: SparkSession, settings: Settings) -> dict[str, str]:
    conf = {
        key: spark.conf.get(key, default) for key, default in _STATE_DEFAULTS.items()
    }
    if settings.state_shards:
        conf[SHUFFLE_PARTITIONS] = str(settings.state_shards)
    return conf | dict(settings.spark_conf)
