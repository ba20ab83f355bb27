"""Discover and read the recordings under a root directory.

Spark's Parquet source cannot do this alone: it skips hidden file names, and fails when ``window_id`` is an integer in
one file and a double in another. Instead, executor tasks list the subject directories and read the Parquet footers.
Spark then scans files that share a schema together (see :mod:`sigwin.sources.recording_scan`). Files that Spark cannot
read fall back to PyArrow, one row group at a time.
"""

from collections.abc import Iterator
from datetime import UTC, datetime
from functools import reduce
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.fs
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, isnotnull, isnull

from sigwin.functions.arrow import signal_udf
from sigwin.runtime import arrow_schema, materialize
from sigwin.schemas import FILE_KEY, TABLE_SCHEMAS
from sigwin.sinks.files import HadoopFileSystem
from sigwin.sources.recording_scan import FILE_COLUMNS, scan_files, resolve_scan_schema
from sigwin.sources.recordings import RECORDING_FOLDER, RECORDING_SUFFIX

# The driver holds the file paths and a query plan for each scan. Files beyond either limit fall back to PyArrow.
MAX_SCANNED_FILES = 1_000_000
MAX_SCAN_SCHEMAS = 32


def open_filesystem(
    spark: SparkSession, root: str
) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve ``root`` as Spark would, and return the matching PyArrow filesystem and the path within it."""
    scheme, _, location = HadoopFileSystem(spark).qualified(root).partition(":")
    if scheme == "file":
        return pyarrow.fs.LocalFileSystem(), location
    return pyarrow.fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(location, safe='/:@')}"
    )


def _task_count(spark: SparkSession) -> int:
    """Return the number of tasks for a file listing. By default Spark would use the listing's size, not the files'."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def _modified_at(file_info: pyarrow.fs.FileInfo) -> datetime:
    return (
        (file_info.mtime or datetime.fromtimestamp(0, UTC))
        .astimezone(UTC)
        .replace(tzinfo=None)
    )


def _read_footer_schema(
    filesystem: pyarrow.fs.FileSystem, path: str
) -> list[tuple[str, str]] | None:
    """Return the file's column names and types, or None if it is not valid Parquet. I/O errors still fail the task."""
    with filesystem.open_input_file(path) as stream:
        try:
            return [
                (field.name, str(field.type).partition("[")[0])
                for field in pq.read_schema(stream)
            ]
        except pa.ArrowInvalid:
            return None


def list_tree(spark: SparkSession, root: str) -> DataFrame:
    """List every subject directory and its recordings, using the ``recording_files`` schema."""
    filesystem, base = open_filesystem(spark, root)
    if filesystem.get_file_info(base).type != pyarrow.fs.FileType.Directory:
        raise FileNotFoundError(f"The recordings' root {root} is not a folder.")
    listing_schema = arrow_schema(TABLE_SCHEMAS["recording_files"])

    def list_subject_dirs(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = filesystem.get_file_info(pyarrow.fs.FileSelector(base))
        names = [
            entry.base_name
            for entry in entries
            if entry.type == pyarrow.fs.FileType.Directory
        ]
        yield pa.record_batch({"subject": pa.array(names, pa.string())})

    def list_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for subject in (
            name for batch in batches for name in batch["subject"].to_pylist()
        ):
            recording_dir, paths = f"{subject}/{RECORDING_FOLDER}", [f"{subject}/"]
            if (
                filesystem.get_file_info(f"{base}/{recording_dir}").type
                == pyarrow.fs.FileType.Directory
            ):
                entries = filesystem.get_file_info(
                    pyarrow.fs.FileSelector(f"{base}/{recording_dir}")
                )
                paths += [
                    f"{recording_dir}/{entry.base_name}"
                    for entry in entries
                    if entry.is_file
                ]
            yield pa.record_batch({"file_path": paths})

    def describe_file(file_path: str) -> dict:
        file_info = filesystem.get_file_info(f"{base}/{file_path}")
        footer = (
            _read_footer_schema(filesystem, file_info.path)
            if file_path.endswith(RECORDING_SUFFIX)
            else None
        )
        return dict(
            zip(
                listing_schema.names,
                (file_path, file_info.size or 0, _modified_at(file_info), footer),
            )
        )

    def describe_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                [describe_file(p) for p in batch["file_path"].to_pylist()],
                listing_schema,
            )

    n_tasks = _task_count(spark)
    dirs = (
        spark.range(1, numPartitions=1)
        .mapInArrow(list_subject_dirs, "subject string")
        .repartition(n_tasks, "subject")
    )
    files = dirs.mapInArrow(list_paths, "file_path string").repartition(
        n_tasks, "file_path"
    )
    return materialize(
        files.mapInArrow(describe_files, TABLE_SCHEMAS["recording_files"])
    )


def read_samples(root: str, files: DataFrame) -> DataFrame:
    """Read the non-rejected ``files`` into a DataFrame with the ``gaze_samples`` schema.

    Only required and label columns are read. Missing label columns are null, ``row_no`` is the row index within the
    file and ``received_at`` is the file's modification time.
    """
    spark = files.sparkSession
    file_schemas = _with_scan_schemas(
        root, files.where(isnull("refusal")).select(*FILE_KEY, "file_path")
    )
    schema_counts = (
        file_schemas.where(isnotnull("scan_schema")).groupBy("scan_schema").count()
    )
    paths_by_schema = {}
    remaining_capacity = MAX_SCANNED_FILES
    for schema, n_files in schema_counts.orderBy(desc("count"), "scan_schema").take(
        MAX_SCAN_SCHEMAS
    ):
        if n_files <= remaining_capacity:
            paths_by_schema[schema], remaining_capacity = (
                [],
                remaining_capacity - n_files,
            )
    use_spark_scan = col("scan_schema").isin(list(paths_by_schema)).eqNullSafe(True)
    for schema, file_path in (
        file_schemas.where(use_spark_scan).select("scan_schema", "file_path").collect()
    ):
        paths_by_schema[schema].append(file_path)
    sample_dfs = [
        scan_files(spark, root, paths, schema)
        for schema, paths in paths_by_schema.items()
    ]
    if not (sample_dfs and file_schemas.where(~use_spark_scan).isEmpty()):
        sample_dfs.append(
            _read_with_arrow(
                root, file_schemas.where(~use_spark_scan).drop("scan_schema")
            )
        )
    return reduce(DataFrame.union, sample_dfs)


def _with_scan_schemas(root: str, files: DataFrame) -> DataFrame:
    spark = files.sparkSession
    filesystem, base = open_filesystem(spark, root)
    supports_non_ascii = HadoopFileSystem(spark).takes_any_name(root)

    def read_scan_schema(file_path: str) -> str | None:
        if not (supports_non_ascii or file_path.isascii()):
            return None
        return resolve_scan_schema(
            file_path, pq.read_schema(f"{base}/{file_path}", filesystem=filesystem)
        )

    repartitioned = files.repartition(
        spark.sparkContext.defaultParallelism, "file_path"
    )
    return materialize(
        repartitioned.withColumn(
            "scan_schema", signal_udf(read_scan_schema, pa.string())("file_path")
        )
    )


def _read_with_arrow(root: str, files: DataFrame) -> DataFrame:
    filesystem, base = open_filesystem(files.sparkSession, root)
    sample_schema = arrow_schema(TABLE_SCHEMAS["gaze_samples"])

    def plan_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in (row for batch in batches for row in batch.to_pylist()):
            metadata = pq.read_metadata(
                f"{base}/{file['file_path']}", filesystem=filesystem
            )
            sizes = [
                metadata.row_group(group).num_rows
                for group in range(metadata.num_row_groups)
            ]
            offsets = np.cumsum([0, *sizes]).tolist()
            if splits := [
                {**file, "row_group": i, "first_row": offsets[i]}
                for i, size in enumerate(sizes)
                if size
            ]:
                yield pa.RecordBatch.from_pylist(splits)

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split in (row for batch in batches for row in batch.to_pylist()):
            path = f"{base}/{split['file_path']}"
            row_no = split["first_row"]
            constants = {
                **split,
                "received_at": _modified_at(filesystem.get_file_info(path)),
            }
            with pq.ParquetFile(path, filesystem=filesystem) as file:
                projection = [
                    name for name in file.schema_arrow.names if name in FILE_COLUMNS
                ]
                for rows in file.iter_batches(
                    row_groups=[split["row_group"]],
                    columns=projection,
                    use_threads=False,
                ):
                    columns = {FILE_COLUMNS[name]: rows[name] for name in projection}
                    columns["row_no"] = pa.array(np.arange(row_no, row_no + len(rows)))
                    row_no += len(rows)
                    yield _conform_to_schema(columns, constants, sample_schema)

    n_tasks = _task_count(files.sparkSession)
    repartitioned = files.repartition(n_tasks, "file_path")
    split_schema = "subject string, source_file string, file_path string, row_group bigint, first_row bigint"
    splits = repartitioned.mapInArrow(plan_splits, split_schema).repartition(
        n_tasks, "file_path", "row_group"
    )
    return splits.mapInArrow(read_splits, TABLE_SCHEMAS["gaze_samples"])


def _conform_to_schema(
    columns: dict[str, pa.Array], constants: dict, schema: pa.Schema
) -> pa.RecordBatch:
    """Cast a file's columns to the sample table's types, filling missing columns with constants or nulls."""

    def build_column(field: pa.Field) -> pa.Array:
        if field.name not in columns:
            return pa.repeat(
                pa.scalar(constants.get(field.name), field.type), len(columns["row_no"])
            )
        values = columns[field.name]
        if pa.types.is_floating(values.type) and not pa.types.is_floating(field.type):
            # Writers without nullable integers store integer labels as floats, with NaN for missing values.
            values = pa.array(values.to_numpy(zero_copy_only=False), from_pandas=True)
        return values.cast(field.type, safe=pa.types.is_integer(field.type))

    return pa.record_batch([build_column(field) for field in schema], schema=schema)
