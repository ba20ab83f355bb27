"""Read input tables: plain Parquet, or the versioned tables that the jobs write."""

from pyspark.sql import DataFrame, SparkSession

from sigwin.runtime import spread
from sigwin.schemas import TABLE_SCHEMAS
from sigwin.sinks.files import HadoopFileSystem
from sigwin.sinks.versioned import VersionedTable

# Repartition keys for tables that store a whole trial per row, where even a few megabytes are CPU-intensive to process.
_HEAVY_TABLE_KEYS = {
    "trials": ("trial_id",),
    "scene_files": ("file_path",),
    "face_lines": ("file_path", "line_no"),
}


def read_path(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet file or directory, or a versioned table such as embeddings. Raise if ``path`` does not exist."""
    if not HadoopFileSystem(spark).exists(path):
        raise FileNotFoundError(f"There is no table at {path}.")
    versioned_table = VersionedTable(spark, path)
    return (
        versioned_table.read() if versioned_table.exists() else spark.read.parquet(path)
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the job output table ``<name>`` if it exists, otherwise ``<name>.parquet`` with its declared schema."""
    if HadoopFileSystem(spark).exists(f"{data_dir}/{name}"):
        return read_path(spark, f"{data_dir}/{name}")
    reader = (
        spark.read.schema(TABLE_SCHEMAS[name]) if name in TABLE_SCHEMAS else spark.read
    )
    return reader.parquet(f"{data_dir}/{name}.parquet")


def read_signals(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table for signal processing, repartitioning CPU-intensive tables with too few files to use all cores."""
    df = read_table(spark, data_dir, name)
    return spread(df, *_HEAVY_TABLE_KEYS[name]) if name in _HEAVY_TABLE_KEYS else df
