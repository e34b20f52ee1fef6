"""Standard tables and their explicit schemas. Schemas are never inferred from the files."""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import assert_true, col, lit
from pyspark.sql.types import ArrayType, DataType, StructField, StructType

RECORD_SCHEMA = "seq BIGINT, key STRING, value INT, ts_ms BIGINT, arrival_ms BIGINT"

PLAIN_RECORD_SCHEMA = "key STRING, value INT, ts_ms BIGINT"

LINE_SCHEMA = "line_id BIGINT, line STRING, arrival_ms BIGINT"

JOB_RUN_SCHEMA = """
    run_id BIGINT, job_name STRING, started_ms BIGINT, ended_ms BIGINT,
    keep_checkpoints BOOLEAN, checkpoint_dir STRING, restored_from BIGINT"""

RUN_STOP_SCHEMA = """
    stop_id BIGINT, run_id BIGINT, stopped_ms BIGINT, reason STRING, error STRING,
    restarted_ms BIGINT"""

STORED_FILE_SCHEMA = "file_path STRING, size_bytes BIGINT, modified_ms BIGINT"

_FILE_TYPE = "STRUCT<file_name: STRING, file_path: STRING, size_bytes: BIGINT>"
_STATE_HANDLE_TYPE = f"""STRUCT<
    kind: STRING, first_group: INT, last_group: INT, state_dir: STRING, own_bytes: BIGINT,
    shared_files: ARRAY<{_FILE_TYPE}>>"""
_SUBTASK_TYPE = f"""STRUCT<
    subtask_index: INT, keyed_state: ARRAY<{_STATE_HANDLE_TYPE}>, operator_files: ARRAY<{_FILE_TYPE}>>"""
_OPERATOR_TYPE = f"""STRUCT<
    operator_id: STRING, parallelism: INT, max_parallelism: INT, subtasks: ARRAY<{_SUBTASK_TYPE}>>"""
CHECKPOINT_SCHEMA = f"""
    checkpoint_id BIGINT, run_id BIGINT, completed_ms BIGINT, operators ARRAY<{_OPERATOR_TYPE}>"""


def as_records(rows: DataFrame, **columns: Column | str) -> DataFrame:
    """Conform a batch or streaming DataFrame to ``RECORD_SCHEMA`` using the ``columns`` mapping.

    For example ``as_records(events, key="user_id", ts_ms=F.unix_millis("ts"))``. A null ``seq`` or
    ``arrival_ms`` fails the job, since both are needed to order rows by arrival.
    """
    column_exprs = {
        name: col(c) if isinstance(c, str) else c for name, c in columns.items()
    }
    cast_cols = (
        col(field.name).cast(field.dataType)
        for field in StructType.fromDDL(RECORD_SCHEMA)
    )
    records = rows.withColumns(column_exprs).select(*cast_cols)
    has_sort_keys = col("seq").isNotNull() & col("arrival_ms").isNotNull()
    return records.filter(
        assert_true(has_sort_keys, "seq and arrival_ms must not be null").isNull()
    )


def stream_files(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files at or under ``path``, oldest file first."""
    # By default Spark ignores files over a week older than the newest, which would skip backfills.
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, maxFileAge="365000d"
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def null_row(spark: SparkSession, schema: str) -> DataFrame:
    """Return a single-row DataFrame with every field of ``schema`` set to null."""
    row = lit(None).cast(f"STRUCT<{schema}>").alias("row")
    return spark.range(1, numPartitions=1).select(row).select("row.*")


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame. Unlike ``createDataFrame([])``, this needs no Python worker."""
    return null_row(spark, schema).limit(0)


def _drop_fields(data_type: DataType, names: Collection[str]) -> DataType:
    if isinstance(data_type, ArrayType):
        return ArrayType(_drop_fields(data_type.elementType, names))
    if isinstance(data_type, StructType):
        retained_fields = (field for field in data_type if field.name not in names)
        return StructType(
            [
                StructField(f.name, _drop_fields(f.dataType, names))
                for f in retained_fields
            ]
        )
    return data_type


@dataclass(frozen=True)
class Table:
    """A Parquet file or folder named ``<name>.parquet`` in a data folder."""

    name: str
    schema: str

    def path(self, data_dir: str) -> str:
        """Return the table's path under ``data_dir``."""
        return f"{data_dir}/{self.name}.parquet"

    def read(
        self, spark: SparkSession, data_dir: str, skip: Collection[str] = ()
    ) -> DataFrame:
        """Read the table, pruning the fields named in ``skip`` at any nesting depth.

        Spark prunes unused columns automatically, but not fields inside nested arrays.
        """
        schema = (
            _drop_fields(StructType.fromDDL(self.schema), skip) if skip else self.schema
        )
        return spark.read.schema(schema).parquet(self.path(data_dir))

    def stream(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table as a stream, with no ordering guarantee."""
        return stream_files(spark, self.path(data_dir), self.schema)


TICKS = Table("ticks", RECORD_SCHEMA)
COUNTERS = Table("counters", RECORD_SCHEMA)
TICK_LINES = Table("tick_lines", LINE_SCHEMA)
JOB_RUNS = Table("job_runs", JOB_RUN_SCHEMA)
RUN_STOPS = Table("run_stops", RUN_STOP_SCHEMA)
CHECKPOINT_META = Table("checkpoint_meta", CHECKPOINT_SCHEMA)
STORED_FILES = Table("stored_files", STORED_FILE_SCHEMA)
