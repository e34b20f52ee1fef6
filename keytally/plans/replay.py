"""Replay a stored table through a streaming job, with optional stops and fault injection."""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from keytally.functions.clock import MAX_TIMESTAMP_MS
from keytally.session import compute_task_count
from keytally.sinks.append import read_appended
from keytally.sources.feed import LandingFolder, FeedFolder
from keytally.sources.tables import Table
from keytally.storage import scratch_folder, size_bytes, temporary_folder
from keytally.streaming.restart import FixedDelay
from keytally.streaming.settings import DEFAULT_SETTINGS, Settings

# 2024-10-27 12:00 UTC: the arrival time at which the queries stop, upgrade or cut over a job.
STOP_MS = 1_730_030_400_000
NEXT_MIDNIGHT_MS = 1_730_073_600_000

RESTART_ONCE = Settings(restart=FixedDelay(restarts=1, delay_ms=0))

_MIN_FILE_BYTES = 1 << 20
# Each task sorts about one file's records and timers, which take up many times the file's size.
_MAX_FILE_BYTES = 24 << 20
_TABLE_BYTES_PER_SHARD = 768 << 10


def is_before_stop() -> Column:
    """Return a predicate matching records that arrived before ``STOP_MS``."""
    return col("arrival_ms") < STOP_MS


@contextmanager
def replaying(
    spark: SparkSession,
    data_dir: str,
    table: Table,
    min_batches: int = 2,
    in_order: bool = True,
) -> Iterator["Replay"]:
    """Set up a replay of ``table``. The feed is deleted on exit; outputs are retained.

    Each task reads at most one file of bounded size per micro-batch, so a larger table produces
    more micro-batches rather than larger ones. Every pass over a batch runs one task per file and
    per state shard, so both counts are capped at the core count unless the table is too large.
    The table is sorted only when ``in_order`` is true.
    """
    table_bytes = size_bytes(spark, table.path(data_dir))
    num_tasks = compute_task_count(spark, table_bytes, _MAX_FILE_BYTES)
    num_batches = max(min_batches, math.ceil(table_bytes / num_tasks / _MAX_FILE_BYTES))
    files_per_batch = min(num_tasks, 1 + table_bytes // num_batches // _MIN_FILE_BYTES)
    folder_type = FeedFolder if in_order else LandingFolder
    with temporary_folder(spark, "feed") as feed_folder:
        yield Replay(
            rows=table.read(spark, data_dir),
            feed=folder_type(spark, feed_folder, files_per_batch, table.schema),
            folder=scratch_folder(spark, "replay"),
            batches=num_batches,
            shards=min(num_tasks, 2 + table_bytes // _TABLE_BYTES_PER_SHARD),
        )


@dataclass(frozen=True)
class Replay:
    """Writes ``rows`` unchanged to ``feed`` and runs jobs on it, with output under ``folder``."""

    rows: DataFrame
    feed: FeedFolder | LandingFolder
    folder: str
    batches: int
    shards: int

    @property
    def output(self) -> str:
        """The default output directory for jobs."""
        return f"{self.folder}/output"

    @property
    def checkpoint(self) -> str:
        """The checkpoint location for the default output directory."""
        return DEFAULT_SETTINGS.checkpoint_for(self.output)

    def deliver(
        self, part: Column | None = None, close: bool = False, **landing_options: Any
    ) -> None:
        """Write the table, or one of two splits selected by ``part``. ``close`` ends the feed."""
        df = self.rows if part is None else self.rows.filter(part)
        num_batches = self.batches if part is None else math.ceil(self.batches / 2)
        if close:
            landing_options["complete_before_ms"] = MAX_TIMESTAMP_MS
        self.feed.land(df, num_batches * self.feed.files_per_batch, **landing_options)

    def run(
        self,
        job: Callable[..., None],
        settings: Settings = DEFAULT_SETTINGS,
        output: str | None = None,
        **options: Any,
    ) -> None:
        """Run ``job`` until it has processed all available data in the feed."""
        settings = replace(settings, state_shards=settings.state_shards or self.shards)
        job(self.feed.stream(), output or self.output, settings, **options)

    def table(self, name: str, output: str | None = None) -> DataFrame:
        """Read an output table that the jobs have appended to."""
        return read_appended(self.feed.spark, f"{output or self.output}/{name}")


class TransientFault(RuntimeError):
    """An injected failure used to verify that a job recovers."""


def inject_failures_after(settings: Settings, *write_numbers: int) -> Settings:
    """Return settings that make a job fail immediately after the given writes (1-based).

    This is the worst case for recovery: output is visible but progress is not yet committed.
    Outputs are written sequentially, so later ones are still missing when the failure occurs.
    Any other failure is treated as real and terminates the job regardless of its restart policy.
    """
    write_count = 0

    def on_write(path: str, batch_id: int) -> None:
        nonlocal write_count
        write_count += 1
        if write_count in write_numbers:
            raise TransientFault(f"after writing batch {batch_id} to {path}")

    return replace(
        settings, on_write=on_write, restart_on=TransientFault, writes_at_once=1
    )
