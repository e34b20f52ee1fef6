"""Inventory of state files and stateful operators across Spark checkpoint directories."""

import io
import zipfile
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    desc,
    explode,
    from_json,
    get_json_object,
    lit,
    map_from_arrays,
    pandas_udf,
    regexp_extract,
    regexp_replace,
    sequence,
    substring_index,
    trim,
    try_element_at,
    when,
)

from keytally.functions.records import null_safe_sum
from keytally.session import register_pickle_by_value

# Spark's operator ids start at 0, so -1 cannot collide with them.
CARRYOVER_OPERATOR_ID = -1

# Spark's layout: <checkpoint>/state/<operator>/<shard>[/<store>][/SSTs]/<file>. Each version is a
# snapshot or a delta from the previous version, in files prefixed with the version number.
_STATE_FILE_PATTERN = (
    r"^(.*)/state/(\d+)/(\d+)/(?:(?!SSTs/)([^/]+)/)?(?:SSTs/)?([^/]+)$"
)
_OPERATOR_METADATA_PATTERN = r"^(.*)/state/(\d+)/_metadata/"
_COMMIT_FILE_PATTERN = r"^(.*)/commits/(\d+)$"
_CARRYOVER_FILE_PATTERN = r"^(.*)/carried/(?:index|rows)/(\d+)(?:/[^/]+)?$"
_CARRYOVER_INDEX_SCHEMA = "tables ARRAY<STRUCT<batch_id: BIGINT>>"
_FILE_KIND_BY_EXTENSION = {
    "zip": "snapshot",
    "snapshot": "snapshot",
    "changelog": "changes",
    "delta": "changes",
    "sst": "sst",
}
_SNAPSHOT_METADATA_SCHEMA = "sstFiles ARRAY<STRUCT<localFileName: STRING, dfsSstFileName: STRING, sizeBytes: BIGINT>>"

_OPERATOR_KEY_COLS = ("checkpoint", "operator_id")
_STORE_KEY_COLS = (*_OPERATOR_KEY_COLS, "shard", "store")
_FILE_COLS = ("kind", "file_name", "file_path", "size_bytes")


def _list_checkpoint_files(
    spark: SparkSession, checkpoint_dirs: Sequence[str]
) -> DataFrame:
    """List state, carryover and commit files. Files are opened only if ``content`` is selected."""
    path_globs = [
        f"{checkpoint_dir}/{{state,carried,commits}}"
        for checkpoint_dir in checkpoint_dirs
    ]
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(path_globs)
    )


def _match_files(listing: DataFrame, pattern: str, id_col: str) -> DataFrame:
    """Filter paths by ``pattern`` and extract its groups into ``checkpoint`` and ``id_col``."""
    extracted_cols = {
        "checkpoint": regexp_extract("path", pattern, 1),
        id_col: regexp_extract("path", pattern, 2).try_cast("bigint"),
    }
    return listing.where(col("path").rlike(pattern)).withColumns(extracted_cols)


def _filter_committed_versions(files: DataFrame, listing: DataFrame) -> DataFrame:
    """Drop versions from uncommitted batches. Batch ``n`` writes version ``n + 1``."""
    commits = _match_files(listing, _COMMIT_FILE_PATTERN, "batch_id").groupBy(
        "checkpoint"
    )
    latest_commits = commits.agg((F.max("batch_id") + 1).alias("committed_version"))
    return files.join(latest_commits, "checkpoint").where(
        "version <= committed_version"
    )


def _get_carryover_files(listing: DataFrame) -> DataFrame:
    """Return all carryover files, with the state file columns and a ``batch_id``."""
    is_index = col("path").rlike(r"/carried/index/\d+$")
    return _match_files(listing, _CARRYOVER_FILE_PATTERN, "batch_id").select(
        "checkpoint",
        lit(CARRYOVER_OPERATOR_ID).cast("bigint").alias("operator_id"),
        lit(0).alias("shard"),
        lit("carried").alias("store"),
        "batch_id",
        when(is_index, "index").otherwise("rows").alias("kind"),
        substring_index("path", "/", -1).alias("file_name"),
        col("path").alias("file_path"),
        col("length").alias("size_bytes"),
        "content",
    )


def _get_carryover_version_files(listing: DataFrame) -> DataFrame:
    """Return the index and the data files it references for each committed ``version``."""
    files = _get_carryover_files(listing)
    indexes = files.where("kind = 'index'").withColumn("version", col("batch_id") + 1)
    batch_ids = from_json(col("content").cast("string"), _CARRYOVER_INDEX_SCHEMA)[
        "tables"
    ]["batch_id"]
    table_refs = indexes.select(
        "checkpoint", "version", explode(batch_ids).alias("batch_id")
    )
    data_files = files.where("kind = 'rows'").join(
        table_refs, ["checkpoint", "batch_id"]
    )
    columns = (*_STORE_KEY_COLS, "version", *_FILE_COLS)
    return _filter_committed_versions(
        indexes.select(*columns).union(data_files.select(*columns)), listing
    )


def _get_state_files(listing: DataFrame) -> DataFrame:
    """Return all Spark state store files, with their paths parsed into columns."""
    files = listing.where(col("path").rlike(_STATE_FILE_PATTERN))
    checkpoint, operator_id, shard, store, file_name = (
        regexp_extract("path", _STATE_FILE_PATTERN, group) for group in range(1, 6)
    )
    kind_by_extension = map_from_arrays(
        lit(list(_FILE_KIND_BY_EXTENSION)), lit(list(_FILE_KIND_BY_EXTENSION.values()))
    )
    kind = try_element_at(kind_by_extension, substring_index(file_name, ".", -1))
    version = when(kind != "sst", regexp_extract(file_name, r"^\d+", 0))
    return files.where(kind.isNotNull()).select(
        checkpoint.alias("checkpoint"),
        operator_id.try_cast("bigint").alias("operator_id"),
        shard.try_cast("int").alias("shard"),
        when(store == "", "default").otherwise(store).alias("store"),
        version.try_cast("bigint").alias("version"),
        kind.alias("kind"),
        file_name.alias("file_name"),
        col("path").alias("file_path"),
        col("length").alias("size_bytes"),
        "content",
    )


def list_version_files(
    spark: SparkSession, checkpoint_dirs: Sequence[str]
) -> DataFrame:
    """List the files required to restore each committed ``version`` of each shard.

    These are the latest snapshot at or before that version, the SST files it references, and the
    subsequent deltas. Carryover rows, such as pending timers, are reported as an extra operator.
    """
    listing = _list_checkpoint_files(spark, checkpoint_dirs)
    version_ranges = _get_file_version_ranges(_get_state_files(listing), listing)
    version = explode(sequence("version", "needed_through")).alias("version")
    carryover_files = _get_carryover_version_files(listing).drop("committed_version")
    return version_ranges.select(*_STORE_KEY_COLS, version, *_FILE_COLS).unionByName(
        carryover_files
    )


def list_stateful_operators(
    spark: SparkSession, checkpoint_dirs: Sequence[str]
) -> DataFrame:
    """Return one row per stateful operator in each job, with its state size.

    ``state_bytes`` is the amount read to restore the latest committed version, and
    ``largest_shard_bytes`` is the largest shard's share of it. ``stored_bytes`` also includes all
    other versions still in storage. Carryover rows are reported as an extra single-shard operator.
    """
    listing = _list_checkpoint_files(spark, checkpoint_dirs)
    state_files = _get_state_files(listing)
    latest_files = _get_file_version_ranges(state_files, listing).where(
        "needed_through = newest_version"
    )
    carryover_files = _get_carryover_version_files(listing).where(
        "version = committed_version"
    )
    restore_sizes = latest_files.select(
        *_STORE_KEY_COLS, "newest_version", "size_bytes"
    ).union(carryover_files.select(*_STORE_KEY_COLS, "version", "size_bytes"))
    stored_size_cols = (*_STORE_KEY_COLS, col("size_bytes").alias("stored_bytes"))
    stored_sizes = state_files.select(*stored_size_cols).union(
        _get_carryover_files(listing).select(*stored_size_cols)
    )
    sizes = restore_sizes.unionByName(stored_sizes, allowMissingColumns=True)
    shard_sizes = sizes.groupBy(*_OPERATOR_KEY_COLS, "shard").agg(
        F.max("newest_version").alias("version"),
        null_safe_sum("size_bytes").alias("state_bytes"),
        null_safe_sum("stored_bytes").alias("stored_bytes"),
    )
    with_names = shard_sizes.join(
        _read_operator_names(listing), list(_OPERATOR_KEY_COLS), "left"
    )
    is_carryover = col("operator_id") == CARRYOVER_OPERATOR_ID
    operator_name = when(is_carryover, "carriedRows").otherwise(col("operator_name"))
    return with_names.groupBy(
        *_OPERATOR_KEY_COLS, operator_name.alias("operator_name")
    ).agg(
        count("*").alias("shards"),
        F.max("version").alias("version"),
        F.sum("state_bytes").alias("state_bytes"),
        F.max("state_bytes").alias("largest_shard_bytes"),
        F.sum("stored_bytes").alias("stored_bytes"),
    )


def _get_file_version_ranges(state_files: DataFrame, listing: DataFrame) -> DataFrame:
    """Return each file with the range of versions requiring it, ``version`` to ``needed_through``.

    Window partitions are bounded because a state store retains a fixed number of recent versions.
    """
    is_snapshot = col("kind") == "snapshot"
    versioned_files = state_files.where(col("version").isNotNull()).select(
        *_STORE_KEY_COLS, "version", *_FILE_COLS
    )
    files = _filter_committed_versions(
        versioned_files.unionByName(
            _get_snapshot_sst_files(state_files.where(is_snapshot))
        ),
        listing,
    )

    store_window = Window.partitionBy(*_STORE_KEY_COLS)
    # In descending version order, a file is superseded by the nearest preceding snapshot. Within a
    # version, SST files sort before the snapshot, which depends on them, and deltas sort after it.
    kind_order = when(col("kind") == "sst", 0).when(is_snapshot, 1).otherwise(2)
    preceding_window = store_window.orderBy(desc("version"), kind_order).rowsBetween(
        Window.unboundedPreceding, -1
    )
    superseded_at = F.min(when(is_snapshot, col("version"))).over(preceding_window)
    return (
        files.withColumn("newest_version", F.max("version").over(store_window))
        .withColumn("needed_through", coalesce(superseded_at - 1, "newest_version"))
        .where(col("version") <= col("needed_through"))
    )


def _get_snapshot_sst_files(snapshots: DataFrame) -> DataFrame:
    """Return the SST files referenced by RocksDB snapshots, unzipping on the executors."""
    sst_files = from_json(
        _extract_snapshot_metadata(col("content")), _SNAPSHOT_METADATA_SCHEMA
    )["sstFiles"]
    sst_dir = regexp_replace("file_path", r"[^/]+$", "SSTs/")
    archives = snapshots.where(col("file_name").endswith(".zip"))
    return archives.withColumn("sst", explode(sst_files)).select(
        *_STORE_KEY_COLS,
        "version",
        lit("sst").alias("kind"),
        col("sst.localFileName").alias("file_name"),
        concat(sst_dir, "sst.dfsSstFileName").alias("file_path"),
        col("sst.sizeBytes").alias("size_bytes"),
    )


def _extract_snapshot_metadata(archive: Column) -> Column:
    """Extract the JSON from a snapshot archive's ``metadata`` entry, skipping the version line."""
    register_pickle_by_value()

    def read_metadata(content: bytes) -> str:
        with zipfile.ZipFile(io.BytesIO(content)) as zip_file:
            return zip_file.read("metadata").decode().partition("\n")[2]

    @pandas_udf("string")
    def read_metadata_udf(contents: pd.Series) -> pd.Series:
        return contents.map(read_metadata)

    return read_metadata_udf(archive)


def _read_operator_names(listing: DataFrame) -> DataFrame:
    """Read each operator's name from its metadata JSON, skipping the version line."""
    metadata_json = substring_index(
        trim(col("content").cast("string"), lit("\n")), "\n", -1
    )
    operator_name = get_json_object(metadata_json, "$.operatorInfo.operatorName").alias(
        "operator_name"
    )
    return (
        _match_files(listing, _OPERATOR_METADATA_PATTERN, "operator_id")
        .select(*_OPERATOR_KEY_COLS, operator_name)
        .distinct()
    )
