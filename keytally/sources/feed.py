"""Feeds: streams of records ordered by arrival time.

A feed guarantees that no micro-batch contains a record that arrived before a record in an earlier
micro-batch. Order within a micro-batch is unspecified. Every job that reads the feed uses
``arrival_ms`` as its clock, so results do not depend on batch boundaries or replay time.

A row with only ``arrival_ms`` set is a *heartbeat*. It signals that all records before that time
have arrived, which lets windows close and timers fire while producers are idle.
"""

import math
import time
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    current_timestamp,
    lit,
    spark_partition_id,
    timestamp_millis,
    unix_millis,
)
from pyspark.sql.types import StructType

from keytally import storage
from keytally.functions.clock import MAX_TIMESTAMP_MS, MIN_TIMESTAMP_MS
from keytally.functions.records import COPY_COL, RECEIVED_MS_COL
from keytally.session import get_shuffle_partitions
from keytally.sources.tables import RECORD_SCHEMA, null_row, stream_files

_NUMBER_DIGITS = 10


class _Delivery(NamedTuple):
    """Metadata in a delivery's folder name: sequence number, max arrival time and max mtime."""

    number: int
    clock_ms: int
    modified_ms: int

    @classmethod
    def named(cls, name: str) -> "_Delivery":
        return cls(*map(int, name.split("_")))

    def name(self) -> str:
        return f"{self.number:0{_NUMBER_DIGITS}d}_{self.clock_ms}_{self.modified_ms}"


@dataclass(frozen=True)
class FeedFolder:
    """A feed stored as Parquet files, with one subfolder per delivery (an atomic append).

    Each file covers a contiguous range of arrival times, and file modification times increase in
    the same order. Spark reads the oldest files first, so the feed's ordering guarantee holds for
    any micro-batch size.

    Attributes:
        files_per_batch: Maximum files per micro-batch; None reads all available files.
        schema: Must include ``arrival_ms``. The first column breaks ties in arrival time.
    """

    spark: SparkSession
    path: str
    files_per_batch: int | None = None
    schema: str = RECORD_SCHEMA

    def stream(self) -> DataFrame:
        """Read the feed as a streaming DataFrame. Rejects folders not written by ``land``."""
        self._deliveries()
        return stream_files(self.spark, self.path, self.schema, self.files_per_batch)

    def stream_after(self, file_path: str, modified_ms: int) -> DataFrame:
        """Stream the files that follow ``file_path``, without listing earlier deliveries' files."""
        path_parts = set(file_path.split("/"))
        delivery = next((d for d in self._deliveries() if d.name() in path_parts), None)
        if delivery is None:
            raise ValueError(f"{file_path} is no file of the feed {self.path}")
        is_last_file = modified_ms == delivery.modified_ms
        pattern = _delivery_glob_from(delivery.number + is_last_file)
        remaining_df = stream_files(
            self.spark, f"{self.path}/{pattern}", self.schema, self.files_per_batch
        )
        if is_last_file:
            return remaining_df
        file_mtime = remaining_df.metadataColumn("_metadata")["file_modification_time"]
        return remaining_df.filter(file_mtime > timestamp_millis(lit(modified_ms)))

    def read(self) -> DataFrame:
        """Read all deliveries as a batch DataFrame."""
        reader = self.spark.read.schema(self.schema).option("recursiveFileLookup", True)
        return reader.parquet(self.path)

    def land(
        self,
        rows: DataFrame,
        files: int | None = None,
        complete_before_ms: int | None = None,
        split_by: Column | None = None,
    ) -> None:
        """Atomically append a delivery, which must not start before the previous one ended.

        Args:
            rows: Records to write, in any order.
            files: Number of output files. Defaults to one per shuffle partition.
            complete_before_ms: If set, end the delivery with a heartbeat at this time.
            split_by: Date expression to partition the output by. Must increase with ``arrival_ms``.
        """
        if complete_before_ms is not None:
            rows = rows.unionByName(self._heartbeat(complete_before_ms))
        range_cols = ("arrival_ms", StructType.fromDDL(self.schema).names[0], COPY_COL)
        partitioned_df = (
            rows.withColumn(COPY_COL, spark_partition_id())
            .repartitionByRange(
                files or get_shuffle_partitions(self.spark), *range_cols
            )
            .drop(COPY_COL)
        )
        if split_by is None:
            writer = partitioned_df.write
        else:
            writer = partitioned_df.withColumn("day", split_by).write.partitionBy("day")

        with storage.staging_folder(self.spark, self.path) as staging_dir:
            staged_path = f"{staging_dir}/delivery"
            writer.parquet(staged_path)
            # Reading the column back is much faster than observe(), which has no codegen support.
            written_df = self.spark.read.schema(
                rows.select("arrival_ms").schema
            ).parquet(staged_path)
            self._publish(
                staged_path,
                *written_df.agg(F.min("arrival_ms"), F.max("arrival_ms")).first(),
            )

    def heartbeat(self, clock_ms: int) -> None:
        """Write a heartbeat signaling that all records before ``clock_ms`` have arrived."""
        self.land(self._heartbeat(clock_ms), files=1)

    def close(self) -> None:
        """Write a final heartbeat so that consumers close all windows and fire all timers."""
        self.heartbeat(MAX_TIMESTAMP_MS)

    def _heartbeat(self, clock_ms: int) -> DataFrame:
        arrival_ms = lit(clock_ms).cast("bigint")
        return null_row(self.spark, self.schema).withColumn("arrival_ms", arrival_ms)

    def _deliveries(self) -> list[_Delivery]:
        try:
            return [
                _Delivery.named(name)
                for name in storage.list_child_names(self.spark, self.path)
            ]
        except (TypeError, ValueError):
            raise ValueError(
                f"{self.path} holds files that were not landed in order"
            ) from None

    def _publish(
        self, staged_path: str, first_ms: int | None, last_ms: int | None
    ) -> None:
        previous = max(self._deliveries(), default=_Delivery(0, MIN_TIMESTAMP_MS, 0))
        if first_ms is None:
            last_ms = previous.clock_ms
        elif first_ms < previous.clock_ms:
            raise ValueError(
                f"the delivery begins at {first_ms}, before {previous.clock_ms}"
            )

        after_ms = max(previous.modified_ms, time.time_ns() // 1_000_000)
        files = list(self._files_in_order(staged_path))
        modified_ms = storage.set_sequential_mtimes(self.spark, files, after_ms)
        delivery = _Delivery(previous.number + 1, last_ms, modified_ms)
        storage.rename(self.spark, staged_path, f"{self.path}/{delivery.name()}")

    def _files_in_order(self, folder: str) -> Iterator[str]:
        # Sort by name length first, because part numbers above 99999 have more digits.
        for name in sorted(storage.list_child_names(self.spark, folder), key=len):
            if name.endswith(".parquet"):
                yield f"{folder}/{name}"
            else:
                yield from self._files_in_order(f"{folder}/{name}")


def _delivery_glob_from(start_number: int) -> str:
    """Build a glob matching current and future deliveries numbered ``start_number`` or higher."""
    digits = f"{start_number:0{_NUMBER_DIGITS}d}"
    higher_prefixes = (
        f"{digits[:i]}[{int(digit) + 1}-9]"
        for i, digit in enumerate(digits)
        if digit < "9"
    )
    return f"{{{','.join([digits, *higher_prefixes])}}}*"


@dataclass(frozen=True)
class LandingFolder:
    """A landing folder of unordered Parquet files, for jobs that do not depend on arrival order."""

    spark: SparkSession
    path: str
    files_per_batch: int | None = None
    schema: str = RECORD_SCHEMA

    def stream(self) -> DataFrame:
        """Read the files as a streaming DataFrame."""
        return stream_files(self.spark, self.path, self.schema, self.files_per_batch)

    def land(self, rows: DataFrame, files: int = 1) -> None:
        """Append ``rows`` without a shuffle; ``files`` is the approximate minimum file count."""
        rows_per_file = math.ceil(rows.count() / files)
        rows.write.option("maxRecordsPerFile", rows_per_file).parquet(
            self.path, mode="append"
        )


def with_arrival_time(records: DataFrame) -> DataFrame:
    """Set a stream's ``arrival_ms`` to the current processing time.

    Spark checkpoints each micro-batch's timestamp, so a retried batch gets the same value.
    """
    return records.withColumn("arrival_ms", unix_millis(current_timestamp()))


def to_wall_clock_feed(records: DataFrame) -> DataFrame:
    """Convert a record stream to a feed, using processing time as the arrival time.

    A heartbeat every second advances the clock while the source is idle. Any existing
    ``arrival_ms`` is kept in ``RECEIVED_MS_COL`` to order records that get the same timestamp.
    """
    heartbeats = (
        records.sparkSession.readStream.format("rate").option("numPartitions", 1).load()
    )
    records = records.withColumnRenamed("arrival_ms", RECEIVED_MS_COL)
    return with_arrival_time(
        records.unionByName(heartbeats.select(), allowMissingColumns=True)
    )
