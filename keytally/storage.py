"""Utilities for the cluster's shared file system.

Existing data is never overwritten. Output is written to a hidden staging path and renamed into
place, so readers never see partial output. Only folders created by this module during the current
run are ever deleted.
"""

import os
import tempfile
import uuid
from collections.abc import Callable, Collection, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing, contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from keytally.session import is_local

SHARED_FOLDER_CONF = "spark.checkpoint.dir"

_MAX_CONCURRENT_CALLS = 32


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``; PySpark wraps neither."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _delete_folder(spark: SparkSession, managed_folder: str) -> None:
    fs, hadoop_path = _get_fs_and_path(spark, managed_folder)
    fs.delete(hadoop_path, True)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as it appears in Spark's file listings: absolute and with its scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of a folder's contents."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted non-hidden names in ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    # Concatenate the paths in the JVM to avoid several Py4J round trips per entry.
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        fs.listStatus(hadoop_path)
    )
    listing = spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\0")
    names = (path.rpartition("/")[2] for path in listing.split("\0") if path)
    return sorted(name for name in names if not name.startswith(("_", ".")))


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create ``folder`` and its parents if they do not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as input_stream:
        return input_stream.readAllBytes().decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file, failing if it already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as output_stream:
        output_stream.write(text.encode())


def set_sequential_mtimes(
    spark: SparkSession, files: Sequence[str], after_ms: int
) -> int:
    """Assign ``files`` consecutive modification times after ``after_ms`` and return the last."""
    if not files:
        return after_ms
    fs, last_path = _get_fs_and_path(spark, files[-1])
    path_class = spark._jvm.org.apache.hadoop.fs.Path

    def set_mtime(index: int) -> None:
        fs.setTimes(path_class(files[index]), after_ms + 1 + index, -1)

    with ThreadPoolExecutor(
        min(_MAX_CONCURRENT_CALLS, 1 + len(files) // _MAX_CONCURRENT_CALLS)
    ) as pool:
        list(pool.map(set_mtime, range(len(files))))
    if fs.getFileStatus(last_path).getModificationTime() != after_ms + len(files):
        raise OSError(
            f"the file system of {files[-1]} does not keep modification times"
        )
    return after_ms + len(files)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename ``source`` to ``target``, which must not already exist."""
    fs, target_path = _get_fs_and_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    if not fs.rename(_get_fs_and_path(spark, source)[1], target_path):
        raise OSError(f"could not rename {source} to {target}")


@contextmanager
def staging_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a unique hidden path under ``parent`` and delete anything left there on exit."""
    folder = f"{parent}/_staging-{uuid.uuid4().hex}"
    try:
        yield folder
    finally:
        _delete_folder(spark, folder)


def publish_once(
    spark: SparkSession, folder: str, write_fn: Callable[[str], None]
) -> bool:
    """Publish ``folder`` atomically by calling ``write_fn`` on a staging path and renaming it.

    Returns False, without calling ``write_fn``, if the folder already exists.
    """
    if exists(spark, folder):
        return False
    with staging_folder(spark, folder.rpartition("/")[0]) as staging_dir:
        write_fn(staging_dir)
        rename(spark, staging_dir, folder)
    return True


def scratch_folder(spark: SparkSession, label: str) -> str:
    """A new path for working data, in the shared folder named by ``spark.checkpoint.dir``."""
    root = (
        spark.conf.get(SHARED_FOLDER_CONF, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root is None:
        if not is_local(spark):
            raise ValueError(
                f"set {SHARED_FOLDER_CONF} to a folder that all executors can reach"
            )
        root = os.path.join(tempfile.gettempdir(), "keytally")
    return f"{root.rstrip('/')}/{label}-{uuid.uuid4().hex}"


@contextmanager
def temporary_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a scratch folder that is deleted on exit."""
    folder = scratch_folder(spark, label)
    try:
        yield folder
    finally:
        _delete_folder(spark, folder)


def materialize(df: DataFrame, folder: str) -> DataFrame:
    """Truncate lineage by writing ``df`` to Parquet and reading it back; survives executor loss."""
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


class ManagedFolders:
    """Publishes and tracks folders, limiting cleanup to those this instance published."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._published: list[str] = []

    def publish(self, folder: str, write_fn: Callable[[str], None]) -> None:
        """Publish a folder. A pre-existing folder is never overwritten or tracked for cleanup."""
        if publish_once(self._spark, folder, write_fn):
            self._published.append(folder)

    def keep_only(self, retained_folders: Collection[str]) -> None:
        """Delete the published folders that are not in ``retained_folders``."""
        for folder in [
            folder for folder in self._published if folder not in retained_folders
        ]:
            _delete_folder(self._spark, folder)
            self._published.remove(folder)


class RollingFolders(ManagedFolders):
    """Publishes a series of folders and retains only the latest ``keep`` that it published."""

    def __init__(self, spark: SparkSession, keep: int) -> None:
        super().__init__(spark)
        self._keep = keep

    def publish(self, folder: str, write_fn: Callable[[str], None]) -> None:
        super().publish(folder, write_fn)
        self.keep_only(self._published[-self._keep :])
