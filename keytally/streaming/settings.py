"""Runtime settings shared by all streaming jobs."""

import threading
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql.streaming import StreamingQuery

from keytally.streaming.restart import NO_RESTART, Attempt, RestartPolicy, log_attempt

_POLL_SECONDS = 0.1


def caught_up(query: StreamingQuery) -> None:
    """Block until all available input has been processed."""
    query.processAllAvailable()


def cancelled(query: StreamingQuery) -> None:
    """Block until the query is stopped externally."""
    query.awaitTermination()


def run_until_signalled(
    stop_event: threading.Event,
) -> Callable[[StreamingQuery], None]:
    """Return a callback that blocks until ``stop_event`` is set or the query terminates."""

    def wait_for_stop(query: StreamingQuery) -> None:
        while not query.awaitTermination(_POLL_SECONDS):
            if stop_event.is_set():
                return

    return wait_for_stop


@dataclass(frozen=True)
class Settings:
    """Runtime configuration for a streaming job, independent of its transformation logic.

    Attributes:
        checkpoint: Checkpoint location for state and progress. Defaults to ``<output>/_checkpoint``.
        keep_checkpoint: If False, use a temporary checkpoint that survives restarts within this
            run and is deleted when it ends, so the next run starts from scratch.
        interval_ms: Micro-batch trigger interval. Each batch checkpoints state and progress.
        restart: Restart policy applied after a failure.
        restart_on: Exception type the restart policy applies to. Any other fails the job.
        until: Blocks until the job should stop: ``caught_up``, ``cancelled`` or a callback from
            ``run_until_signalled``.
        state_shards: Number of state partitions, fixed when the checkpoint is created. Defaults
            to the session's shuffle partition count.
        writes_at_once: Maximum number of concurrent writes per micro-batch.
        labels: Constant columns, such as a run number, added to every table row this run appends.
        spark_conf: Spark config overrides for this job only.
        on_write: Called on the writing thread with the output path and batch ID once the batch
            is visible to readers.
        on_attempt: Called when an attempt ends.
        text_codec: Compression codec for text outputs, such as ``gzip``. Spark decompresses them
            transparently on read.
    """

    checkpoint: str | None = None
    keep_checkpoint: bool = True
    interval_ms: int = 200
    restart: RestartPolicy = NO_RESTART
    restart_on: type[Exception] = Exception
    until: Callable[[StreamingQuery], None] = caught_up
    state_shards: int | None = None
    writes_at_once: int = 4
    labels: Mapping[str, int | str] = field(default_factory=dict)
    spark_conf: Mapping[str, str] = field(default_factory=dict)
    on_write: Callable[[str, int], None] | None = None
    on_attempt: Callable[[Attempt], None] = log_attempt
    text_codec: str = "none"

    def __post_init__(self) -> None:
        if self.checkpoint and not self.keep_checkpoint:
            raise ValueError("a checkpoint folder that you name is always kept")

    def checkpoint_for(self, output: str) -> str:
        """Return the persistent checkpoint location for a job that writes to ``output``."""
        return self.checkpoint or f"{output}/_checkpoint"


DEFAULT_SETTINGS = Settings()
