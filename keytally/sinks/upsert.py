"""An upsert table with one row per key, stored as plain Parquet."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import max_by, struct

from keytally.sinks.append import publish_rows
from keytally.storage import RollingFolders, list_child_names, make_folder

_VERSION = "version"
_COMPACTION_INTERVAL = 50


class UpsertTable:
    """A merge-on-read table that stores each upsert as a versioned set of changed rows.

    Reads return the latest row per key. An upsert writes only the changed rows, is atomic, and is
    a no-op if its version already exists. A snapshot every ``compact_every`` versions limits how
    many versions readers must merge.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        compact_every: int = _COMPACTION_INTERVAL,
    ) -> None:
        self.path = path
        self._spark = spark
        self._keys = tuple(keys)
        self._compact_every = compact_every
        # Retain the previous snapshot for readers that are still scanning it.
        self._snapshots = RollingFolders(spark, keep=2)

    def versions(self) -> list[int]:
        """Return the committed versions in ascending order."""
        return self._versions_in("changes")

    def claim(self, writer: str) -> None:
        """Reserve the table for one streaming query, whose batch IDs serve as table versions.

        A second query would restart at batch 0, so its upserts would be mistaken for retries.
        """
        owners = list_child_names(self._spark, f"{self.path}/writer")
        if not owners:
            make_folder(self._spark, f"{self.path}/writer/{writer}")
        elif owners != [writer]:
            raise ValueError(f"{self.path} was written from another checkpoint")

    def upsert(self, df: DataFrame, version: int) -> bool:
        """Upsert ``df``, which must be unique by key. Return False if ``version`` exists."""
        written = publish_rows(df, self._folder("changes", version))
        if (version + 1) % self._compact_every == 0:
            last_version = self._versions_in("changes", version)[-1]
            snapshot_df = self.read(as_of=last_version)
            self._snapshots.publish(
                self._folder("snapshots", last_version), snapshot_df.write.parquet
            )
        return written

    def read(
        self,
        as_of: int | None = None,
        only: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Read the table at its latest version, or as of version ``as_of``.

        ``only`` filters rows by key before versions are merged, to avoid merging unneeded keys.
        """
        snapshot_versions = self._versions_in("snapshots", as_of)[-1:]
        change_versions = self._versions_in("changes", as_of)
        if not change_versions:
            raise FileNotFoundError(f"nothing has been written to {self.path}")
        newer_versions = [
            v
            for v in change_versions
            if not snapshot_versions or v > snapshot_versions[0]
        ]
        if not newer_versions:
            return only(self._read("snapshots", snapshot_versions).drop(_VERSION))

        df = self._read("changes", newer_versions)
        if snapshot_versions:
            df = df.unionByName(self._read("snapshots", snapshot_versions))
        elif len(newer_versions) == 1:
            return only(df.drop(_VERSION))
        columns = df.drop(_VERSION).columns
        values = struct(*(name for name in columns if name not in self._keys))
        latest_df = (
            only(df).groupBy(*self._keys).agg(max_by(values, _VERSION).alias("newest"))
        )
        return latest_df.select(*self._keys, "newest.*").select(*columns)

    def change_log(self) -> DataFrame:
        """Return the full history of upserted rows, each with its ``version``."""
        return self._spark.read.parquet(f"{self.path}/changes")

    def _folder(self, subdir: str, version: int) -> str:
        return f"{self.path}/{subdir}/{_VERSION}={version}"

    def _versions_in(self, subdir: str, as_of: int | None = None) -> list[int]:
        names = list_child_names(self._spark, f"{self.path}/{subdir}")
        versions = (int(name.partition("=")[2]) for name in names)
        return sorted(
            version for version in versions if as_of is None or version <= as_of
        )

    def _read(self, subdir: str, versions: Sequence[int]) -> DataFrame:
        folders = (self._folder(subdir, version) for version in versions)
        return self._spark.read.option("basePath", f"{self.path}/{subdir}").parquet(
            *folders
        )
