"""Shared test helpers."""

import os
from collections.abc import Iterable, Mapping
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from keytally.sources.feed import FeedFolder
from keytally.sources.tables import RECORD_SCHEMA, Table
from keytally.streaming.carried import get_state_folder
from keytally.streaming.settings import Settings

# Low-overhead settings for running jobs on small test inputs.
FAST_SETTINGS = Settings(interval_ms=0, state_shards=2)

# Records for a single key. Values are powers of two, so each total identifies its source records.
# The first two share a timer, and the fifth arrives when its timer is already due.
TIMER_RECORDS = [
    (1, "k", 1, 1_000, 1_000),
    (2, "k", 2, 1_000, 2_000),
    (3, "k", 4, 9_000, 9_000),
    (4, "k", 8, 12_000, 12_000),
    (5, "k", 16, 3_000, 20_000),
    (6, "k", 32, 21_000, 21_000),
]
# Expected firings in order, as (timer_ms, fire_ms, total, total when the timer clears state).
TIMER_FIRINGS = [
    (6_000, 11_000, 7, 7),
    (14_000, 19_000, 15, 8),
    (8_000, 20_000, 31, 16),
    (17_000, 22_000, 63, 32),
    (26_000, 31_000, 63, 0),
]


def get_shared_data_dir(scale: str) -> str:
    """Return the directory of the standard test tables for a scale factor such as ``sf0.001``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def to_arrow_table(rows: Iterable[tuple], schema: str) -> pa.Table:
    """Convert tuples to an Arrow table with the given DDL schema."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def create_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str = RECORD_SCHEMA
) -> DataFrame:
    """Create a DataFrame from tuples, by default ``(seq, key, value, ts_ms, arrival_ms)``."""
    return spark.createDataFrame(to_arrow_table(rows, schema), schema)


def write_tables(data_dir: Path, tables: Mapping[Table, Iterable[tuple]]) -> str:
    """Write each table's rows as Parquet under ``data_dir`` and return the directory path."""
    for table, rows in tables.items():
        pq.write_table(to_arrow_table(rows, table.schema), table.path(str(data_dir)))
    return str(data_dir)


def sorted_rows(rows: DataFrame | Iterable[tuple], *columns: str) -> list[tuple]:
    """Return rows as plain tuples in ascending order, nulls first."""
    if isinstance(rows, DataFrame):
        rows = (rows.select(*columns) if columns else rows).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(field is not None, field) for field in row]
    )


def open_tables(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for every table in ``data_dir``."""
    conn = duckdb.connect()
    conn.execute("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        conn.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{path}')")
    return conn


def assert_same_rows(
    result_df: DataFrame, conn: duckdb.DuckDBPyConnection, sql: str
) -> None:
    """Assert that ``result_df`` matches the schema and rows of ``sql``, including duplicates."""
    actual, expected = result_df.toArrow(), conn.sql(sql).to_arrow_table()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types, (
        actual.schema,
        expected.schema,
    )
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)

    sort_keys = [(name, "ascending") for name in actual.schema.names]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name, actual_col, expected_col in zip(
        actual.schema.names, actual.columns, expected.columns
    ):
        if pa.types.is_floating(actual_col.type):
            assert actual_col.to_pylist() == pytest.approx(
                expected_col.to_pylist(), rel=1e-9, abs=1e-3
            ), name
        elif not actual_col.equals(expected_col):
            row_pairs = zip(actual.to_pylist(), expected.to_pylist())
            mismatch = next(
                pair for pair in row_pairs if pair[0][name] != pair[1][name]
            )
            pytest.fail(f"got {mismatch[0]}, expected {mismatch[1]}")


def land(feed: FeedFolder, *batches: Iterable[tuple]) -> None:
    """Write each batch of records to the feed as one file, so it is read as one micro-batch."""
    for rows in batches:
        feed.land(create_df(feed.spark, rows, feed.schema), files=1)


def read_table_rows(output: str, name: str, *columns: str) -> list[tuple]:
    """Read a Parquet output table without Spark and return its sorted rows."""
    rows = pq.read_table(f"{output}/{name}", columns=list(columns)).to_pylist()
    return sorted_rows(row.values() for row in rows)


def read_text_lines(output: str, name: str) -> list[str]:
    """Return the sorted lines from all part files of a text output."""
    files = Path(output, name).rglob("part-*")
    return sorted(
        line for file in files for line in file.read_text("utf-8").splitlines()
    )


def snapshot_folder(folder: str) -> dict[Path, bytes]:
    """Return the contents of every file under ``folder``, keyed by path, for change detection."""
    return {
        path: path.read_bytes() for path in Path(folder).rglob("*") if path.is_file()
    }


def count_state_rows(spark: SparkSession, checkpoint: str, operator_id: int = 0) -> int:
    """Count a stateful operator's state store rows in a checkpoint."""
    return spark.read.load(checkpoint, "statestore", operatorId=operator_id).count()


def count_carried_rows_by_batch(checkpoint: str) -> dict[int, int]:
    """Count the carried-over state rows written by each batch whose table is still retained."""
    batch_dirs = Path(get_state_folder(checkpoint), "rows").glob("[0-9]*")
    return {
        int(batch_dir.name): pq.read_table(batch_dir).num_rows
        for batch_dir in batch_dirs
    }


def simulate_executor_loss(spark: SparkSession) -> None:
    """Drop all shuffle output and cached blocks to simulate the loss of every executor."""
    env = spark._jsc.sc().env()
    env.mapOutputTracker().removeOutputsOnExecutor(env.executorId())
    for rdd_id in list(spark._jsc.getPersistentRDDs()):
        env.blockManager().master().removeRdd(rdd_id, True)
