"""State persisted across micro-batches as Parquet tables in the checkpoint folder.

Spark's state store is only accessible within the streaming query, one key at a time. This store
supports operations on a whole micro-batch, which can spread a hot key across tasks. Each row
expires when the job's clock passes its ``due_ms``. A row is either *held* (buffered and returned
when due) or *keyed* (available for lookup until it expires).

Each batch writes only its new rows and an index of the active tables. Active tables are compacted
sixteen at a time to keep the index small.
"""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, max_by

from keytally.functions.clock import MIN_TIMESTAMP_MS
from keytally.functions.records import KEY_COLS
from keytally.operators.joins import join_on_keys
from keytally.sources.tables import empty_table
from keytally.storage import ManagedFolders, read_text, write_text

_MERGED_AT_ONCE = 16

# ID of the batch that wrote a keyed row; null for held rows.
_WRITTEN_BY_COL = "_written_by"


@dataclass(frozen=True)
class StateLayout:
    """The schema of a job's state rows, excluding ``due_ms``.

    Keyed rows are upserted on the ``by`` columns and must not expire before the rows they replace.
    A row matching the SQL predicate ``is_void`` is a tombstone that only deletes earlier versions.
    """

    schema: str
    by: Sequence[str] = KEY_COLS
    is_void: str = "false"


class _StateTable(NamedTuple):
    batch_id: int
    merges: int
    first_due_ms: int
    last_due_ms: int


def get_state_folder(checkpoint: str) -> str:
    """Return the state folder, which contains ``index/<batch>`` and ``rows/<batch>``."""
    return f"{checkpoint}/carried"


class BatchStateStore:
    """The state rows in a checkpoint as of the start of batch ``batch_id``.

    Attributes:
        clock_ms: The job's clock at the end of the previous batch.
    """

    def __init__(
        self, spark: SparkSession, checkpoint: str, batch_id: int, layout: StateLayout
    ) -> None:
        self._spark = spark
        self._batch_id = batch_id
        self._layout = layout
        self._folder = get_state_folder(checkpoint)
        self.clock_ms, self._tables = MIN_TIMESTAMP_MS, []
        if batch_id > 0:
            index = json.loads(read_text(spark, self._index_path(batch_id - 1)))
            self.clock_ms = index["clock_ms"]
            self._tables = [_StateTable(**table) for table in index["tables"]]

    def held(self, before_ms: int | None = None) -> DataFrame:
        """Return the held rows, optionally only those due before ``before_ms``."""
        tables = [
            t for t in self._tables if before_ms is None or t.first_due_ms < before_ms
        ]
        rows = (
            self._read(tables)
            .filter(col(_WRITTEN_BY_COL).isNull())
            .drop(_WRITTEN_BY_COL)
        )
        return rows if before_ms is None else rows.filter(col("due_ms") < before_ms)

    def keyed(
        self,
        lookup_keys: DataFrame | None = None,
        cache: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Return the latest keyed row for each key, optionally limited to ``lookup_keys``.

        Passing ``cache`` gives Spark the size of the key set, so it can broadcast a small one
        instead of shuffling the state rows.
        """
        rows = self._read(self._tables).filter(col(_WRITTEN_BY_COL).isNotNull())
        if lookup_keys is not None and self._tables:
            distinct_keys = lookup_keys.select(*self._layout.by).distinct()
            if cache:
                cache(distinct_keys).count()
            rows = join_on_keys(rows, distinct_keys, self._layout.by, "left_semi")
        return (
            self._newest(rows).filter(~expr(self._layout.is_void)).drop(_WRITTEN_BY_COL)
        )

    def save(
        self,
        managed_folders: ManagedFolders,
        now_ms: int,
        held: DataFrame | None,
        keyed: DataFrame | None,
    ) -> None:
        """Save this batch's rows and advance the clock; only ``managed_folders`` are cleaned up."""
        active, to_compact, level = (
            [t for t in self._tables if t.last_due_ms >= now_ms],
            [],
            0,
        )
        while (
            len(same_level := [t for t in active if t.merges == level])
            >= _MERGED_AT_ONCE - 1
        ):
            active, to_compact, level = (
                [t for t in active if t not in same_level],
                to_compact + same_level,
                level + 1,
            )

        if to_compact or held is not None or keyed is not None:
            rows = self._combined(to_compact, held, keyed, is_everything=not active)
            folder = self._rows_path(self._batch_id)
            managed_folders.publish(
                folder, lambda path: _write(rows.filter(col("due_ms") >= now_ms), path)
            )
            due_range = json.loads(read_text(self._spark, f"{folder}/_span"))
            if due_range["last_due_ms"] is not None:
                active.append(_StateTable(self._batch_id, level, **due_range))
        index = json.dumps(
            {"clock_ms": now_ms, "tables": [table._asdict() for table in active]}
        )
        managed_folders.publish(
            self._index_path(self._batch_id),
            lambda p: write_text(self._spark, p, index),
        )

        # Retain the previous index and its tables: this batch may be retried until Spark commits it.
        index_paths = map(self._index_path, (self._batch_id - 1, self._batch_id))
        managed_folders.keep_only(
            [
                *index_paths,
                *(self._rows_path(t.batch_id) for t in self._tables + active),
            ]
        )

    def _combined(
        self,
        to_compact: Sequence[_StateTable],
        held: DataFrame | None,
        keyed: DataFrame | None,
        is_everything: bool,
    ) -> DataFrame:
        """Merge new rows with ``to_compact``. Tombstones are only dropped in a full compaction."""
        rows = existing_df = self._read(to_compact)
        if held is not None:
            rows = _union(rows, held)
        if keyed is not None:
            rows = _union(rows, keyed.withColumn(_WRITTEN_BY_COL, lit(self._batch_id)))
        rows = rows.to(existing_df.schema)
        is_held = col(_WRITTEN_BY_COL).isNull()
        if not to_compact:
            return rows
        latest_df = self._newest(rows.filter(~is_held))
        if is_everything:
            latest_df = latest_df.filter(~expr(self._layout.is_void))
        return _union(rows.filter(is_held), latest_df)

    def _index_path(self, batch_id: int) -> str:
        return f"{self._folder}/index/{batch_id}"

    def _rows_path(self, batch_id: int) -> str:
        return f"{self._folder}/rows/{batch_id}"

    def _read(self, tables: Sequence[_StateTable]) -> DataFrame:
        schema = f"{self._layout.schema}, due_ms BIGINT, {_WRITTEN_BY_COL} BIGINT"
        if not tables:
            return empty_table(self._spark, schema)
        folders = (self._rows_path(table.batch_id) for table in tables)
        rows = self._spark.read.schema(schema).parquet(*folders)
        return rows.filter(col("due_ms") >= self.clock_ms)

    def _newest(self, keyed: DataFrame) -> DataFrame:
        key_cols = self._layout.by
        latest_aggs = (
            max_by(name, _WRITTEN_BY_COL).alias(name)
            for name in keyed.drop(*key_cols).columns
        )
        return keyed.groupBy(*key_cols).agg(*latest_aggs)


def _union(left: DataFrame, right: DataFrame) -> DataFrame:
    return left.unionByName(right, allowMissingColumns=True)


def _write(rows: DataFrame, folder: str) -> None:
    """Write a state table sorted for data skipping, and record its min and max ``due_ms``."""
    observation = Observation()
    bounds = F.min("due_ms").alias("first_due_ms"), F.max("due_ms").alias("last_due_ms")
    rows.sortWithinPartitions(_WRITTEN_BY_COL, "due_ms").observe(
        observation, *bounds
    ).write.parquet(folder)
    write_text(rows.sparkSession, f"{folder}/_span", json.dumps(observation.get))
