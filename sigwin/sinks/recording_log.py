"""An append-only Parquet log, partitioned by subject and file so that an update reads only the affected partitions.

Writing one file per recording would create too many small files at scale. Large updates are therefore hashed into a
fixed number of shared partitions, each sorted by subject and file.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import array, col, concat, concat_ws, lit, pmod, xxhash64

from sigwin.schemas import FILE_KEY

# An update that affects more recordings than this is large enough to justify a full scan.
MAX_NAMED_RECORDINGS = 10_000

# An update with more recordings than this is hashed into this many partitions. Existing logs depend on this value.
SHARED_FOLDERS = 64


def _partition_keys() -> dict[str, Column]:
    """Hash the key columns so that directory names are valid on any file system. Collisions are harmless."""
    return {f"{name}_key": xxhash64(name) for name in FILE_KEY}


def _shared_partition_keys() -> dict[str, Column]:
    return dict(
        zip(
            _partition_keys(),
            (lit(0), pmod(xxhash64(*FILE_KEY), lit(SHARED_FOLDERS))),
            strict=True,
        )
    )


def _partition_path(keys: dict[str, Column]) -> Column:
    return concat_ws("/", *(concat(lit(f"{name}="), key) for name, key in keys.items()))


@dataclass(frozen=True)
class AffectedRecordings:
    """The recordings affected by an update, with their partition paths. ``named`` is None if there are too many."""

    named: list[Row] | None

    @classmethod
    def of(cls, rows: DataFrame) -> Self:
        """Collect the distinct recordings in ``rows``."""
        paths = array(
            _partition_path(_partition_keys()),
            _partition_path(_shared_partition_keys()),
        ).alias("folders")
        recordings = (
            rows.select(*FILE_KEY)
            .distinct()
            .select("*", paths)
            .take(MAX_NAMED_RECORDINGS + 1)
        )
        return cls(recordings if len(recordings) <= MAX_NAMED_RECORDINGS else None)

    def narrow(self, df: DataFrame) -> DataFrame:
        """Filter to a superset of these recordings' rows, letting Spark prune partitions, files and row groups."""
        for name in FILE_KEY if self.named is not None else ():
            df = df.filter(col(name).isin(sorted({row[name] for row in self.named})))
        return df


@dataclass(frozen=True)
class RecordingLog:
    """An append-only log stored at ``path``. Concurrent writers are not supported."""

    spark: SparkSession
    path: str

    def append(self, rows: DataFrame) -> None:
        """Append ``rows`` as at most ``SHARED_FOLDERS`` files, one per recording if that is within the limit."""
        is_small = rows.select(*FILE_KEY).distinct().count() <= SHARED_FOLDERS
        keys = _partition_keys() if is_small else _shared_partition_keys()
        cores = self.spark.sparkContext.defaultParallelism
        partitioned = (
            rows.withColumns(keys)
            .repartition(cores, *keys)
            .sortWithinPartitions(*keys, *FILE_KEY)
        )
        partitioned.write.mode("append").partitionBy(*keys).parquet(self.path)

    def read(self, recordings: AffectedRecordings, like: DataFrame) -> DataFrame:
        """Read a superset of the rows of ``recordings`` with the schema of ``like``, listing only their partitions."""
        if recordings.named == []:
            return like.limit(0)
        partition_paths = sorted(
            {path for row in recordings.named or () for path in row.folders}
        )
        partition_glob = (
            "{" + ",".join(partition_paths) + "}" if partition_paths else ""
        )
        reader = self.spark.read.schema(like.schema).option("recursiveFileLookup", True)
        try:
            return recordings.narrow(reader.parquet(f"{self.path}/{partition_glob}"))
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return like.limit(0)
