"""Spark session setup and execution helpers shared by all jobs."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Any
from urllib.parse import urlparse

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SEED = 123

MAX_BROADCAST_ROWS = 500_000

# Keep batches below Spark's 64 MB default: a Python worker holds the input batch, its results and copies of both.
SIGNAL_BATCH_BYTES = 4 << 20
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Clean up this session's unreferenced checkpoints so that long-running jobs do not fill the shared directory.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Gaze signals compress about 20x, so even a small file is worth splitting across several tasks.
    "spark.sql.files.openCostInBytes": "256k",
    # One row can hold a whole trial; the default of 4096 rows per batch could take gigabytes.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    # Tasks keep a percentile sketch per dimension or subject; by default, aggregation turns sort-based at 128 keys.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "1024",
    # Stores have only a few corpus partitions, so concurrent writers avoid sorting the signals before a write.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
    # Streaming aggregations keep one state row per window indefinitely, so store state on disk instead of the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Iterative and streaming jobs cycle through more generated classes than the default cache of 100 holds.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # Capturing the Python call site of a column expression takes longer than building the expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. If ``master`` is omitted, ``spark-submit`` sets it."""
    builder = SparkSession.builder.appName("sigwin").config(
        map={**SESSION_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to ``SIGNAL_BATCH_BYTES``, unless the session already has an explicit limit."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, SIGNAL_BATCH_BYTES)


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named in ``spark.checkpoint.dir``.

    Only a session that runs on a single machine may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        shared_dir = tempfile.mkdtemp(prefix="sigwin-")
    if (
        checkpoint_dir is None
        or urlparse(shared_dir).path.strip("./") not in checkpoint_dir
    ):
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to the shared directory so that it survives executor loss."""
    get_shared_dir(frame.sparkSession)
    return frame.checkpoint()


def materialize_as_parquet(frame: DataFrame, prefix: str) -> DataFrame:
    """Like :func:`materialize`, but write Parquet to get column pruning and accurate size statistics.

    Use this for iterative self-joins. A checkpoint retains its plan's size estimate, and each self-join squares that
    estimate until big-integer arithmetic dominates query planning.
    """
    path = new_scratch_path(frame.sparkSession, prefix)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def spread(df: DataFrame, *partition_cols: str) -> DataFrame:
    """Repartition a compute-heavy input across all cores if it has few partitions. Large tables are not shuffled."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if 2 * df.rdd.getNumPartitions() > parallelism:
        return df
    return df.repartition(parallelism, *partition_cols)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Hint a broadcast join if ``df`` has at most ``MAX_BROADCAST_ROWS`` rows, otherwise a sort-merge join.

    Intended for a narrow, materialized join side that grows with the data. Spark's size estimates treat an array as a
    single value, so it could broadcast the wrong side. In the sort-merge join, AQE splits skewed partitions.
    """
    return broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df.hint("merge")


def collect_bounded(frame: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect ``frame``, raising ``ValueError`` if it exceeds ``max_rows`` to avoid exhausting driver memory."""
    rows = frame.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"Expected at most {max_rows} {description}.")
    return rows


def arrow_schema(schema: str) -> pa.Schema:
    """Convert a Spark DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame of settings or model parameters via Arrow, so that reading it starts no Python worker."""
    pa_schema = arrow_schema(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(pa_schema.names, row)) for row in rows], pa_schema
        ),
        schema,
    )


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Any], max_workers: int | None = None
) -> list[Any]:
    """Run independent Spark actions concurrently in the caller's job group and return their results in order."""
    with ThreadPoolExecutor(max_workers or len(actions) or 1) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
