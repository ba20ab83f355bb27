"""A versioned Parquet table that supports overwrites and upserts with snapshot isolation for readers.

Each write goes to a new version directory and is committed once Spark writes its ``_SUCCESS`` marker. A *snapshot*
holds the full table as plain Parquet, a *changes* directory holds the rows written or deleted by one upsert, and a
*digest* holds the compacted changes since the previous digest. Update cost therefore scales with the changed rows
rather than the table size, and an interrupted write leaves the table unchanged. Concurrent writers are not supported.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit

from sigwin.operators.ordering import top_n_per_group
from sigwin.operators.wide import FAMILIES, family_columns
from sigwin.runtime import broadcast_if_small
from sigwin.sinks.files import HadoopFileSystem

_VERSION_DIR_PATTERN = re.compile(
    r"v(?P<version>\d{9})-(?P<kind>snapshot|changes|digest)"
)
_KEY_FILE = "_key.json"


@dataclass(frozen=True)
class VersionedTable:
    """A merge-on-read table stored at ``path``. Upserts require a non-null ``key``, which is persisted for readers.

    Changes are compacted every ``max_changes`` upserts to limit the number of directories that a read must merge.
    """

    spark: SparkSession
    path: str
    key: Sequence[str] = ()
    max_changes: int = 32

    def current_folders(self) -> list[str]:
        """Return the directories of the current table version, snapshot first. All others are safe to expire."""
        active_dirs, seen_digest = [], False
        for match in reversed(self._folders()):
            is_snapshot = match["kind"] == "snapshot"
            path = f"{self.path}/{match.string}"
            if not (seen_digest and match["kind"] == "changes") and HadoopFileSystem(
                self.spark
            ).exists(f"{path}/_SUCCESS"):
                active_dirs.insert(0, path)
                seen_digest |= match["kind"] == "digest"
                if is_snapshot:
                    break
        return active_dirs

    def exists(self) -> bool:
        """Return whether the table has at least one committed write."""
        return bool(self.current_folders())

    def read(self) -> DataFrame:
        """Read the current table version. Later writes do not affect the returned DataFrame."""
        active_dirs = self.current_folders()
        if not active_dirs:
            raise FileNotFoundError(f"There is no table at {self.path}.")
        snapshot = self.spark.read.parquet(active_dirs[0])
        if len(active_dirs) == 1:
            return snapshot
        key_cols = self._stored_key()
        changes = self.spark.read.parquet(*active_dirs[1:])
        upserted = (
            self._latest(changes).filter(~col("_deleted")).drop("_version", "_deleted")
        )
        unchanged = snapshot.join(
            broadcast_if_small(changes.select(key_cols)), key_cols, "left_anti"
        )
        return upserted.unionByName(unchanged, allowMissingColumns=True)

    def replace(self, rows: DataFrame) -> str:
        """Replace the table's contents with ``rows`` and return the path of the new snapshot."""
        return self._write(rows, "snapshot")

    def upsert(self, rows: DataFrame, deleted_keys: DataFrame | None = None) -> None:
        """Atomically upsert ``rows`` and delete ``deleted_keys``. Keys must be unique across both inputs."""
        active_dirs = self.current_folders()
        if not active_dirs:
            self.replace(rows)
            return
        if len(active_dirs) == 1:
            HadoopFileSystem(self.spark).write_json(
                f"{self.path}/{_KEY_FILE}", list(self.key)
            )
        changes = rows.withColumn("_deleted", lit(False))
        if deleted_keys is not None:
            tombstones = deleted_keys.select(*self.key, lit(True).alias("_deleted"))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        self._write(
            changes.withColumn("_version", lit(self._next_version())), "changes"
        )
        if (
            sum(path.endswith("-changes") for path in active_dirs) + 1
            >= self.max_changes
        ):
            self._compact()

    def _compact(self) -> None:
        """Compact recent changes into a digest, or rewrite the snapshot once total changes reach half its row count.

        Counting rows reads every file's footer, so it is done only when the number of digests has doubled.
        """
        (snapshot_dir, *delta_dirs), read_parquet = (
            self.current_folders(),
            self.spark.read.parquet,
        )
        change_dirs = [path for path in delta_dirs if path.endswith("-changes")]
        digests_doubled = (len(delta_dirs) - len(change_dirs) + 1).bit_count() == 1
        if (
            digests_doubled
            and 2 * read_parquet(*delta_dirs).count()
            >= read_parquet(snapshot_dir).count()
        ):
            self.replace(self.read().orderBy(*self.key))
        else:
            self._write(self._latest(read_parquet(*change_dirs)), "digest")

    def _stored_key(self) -> list[str]:
        return list(self.key) or HadoopFileSystem(self.spark).read_json(
            f"{self.path}/{_KEY_FILE}"
        )

    def _latest(self, changes: DataFrame) -> DataFrame:
        return top_n_per_group(
            changes, self._stored_key(), [desc("_version")], 1, rank="_rank"
        ).drop("_rank")

    def _folders(self) -> list[re.Match]:
        return list(
            filter(
                None,
                map(
                    _VERSION_DIR_PATTERN.fullmatch,
                    HadoopFileSystem(self.spark).names(self.path),
                ),
            )
        )

    def _next_version(self) -> int:
        return max((int(match["version"]) for match in self._folders()), default=0) + 1

    def _write(self, rows: DataFrame, kind: str) -> str:
        version_dir = f"{self.path}/v{self._next_version():09d}-{kind}"
        writer = rows.write
        if family_columns(rows, *FAMILIES):
            # Embedding values do not repeat; dictionary encoding hundreds of such columns would triple the write time.
            string_opts = {
                f"parquet.enable.dictionary#{name}": True
                for name, dtype in rows.dtypes
                if dtype == "string"
            }
            writer = writer.option("parquet.enable.dictionary", False).options(
                **string_opts
            )
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True).parquet(
            version_dir
        )
        return version_dir
