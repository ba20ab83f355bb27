"""Read recordings with Spark's native Parquet source to get column pruning and file skipping.

A scan requires a single type per column, so files are grouped by *scan schema*: the stored types of their required
and label columns. A missing column is read as null and does not require a separate group.
"""

import math
import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnan, raise_error, rint, when

from sigwin.functions.scalars import format_plain_number
from sigwin.schemas import SAMPLE_TYPES
from sigwin.sources.recordings import LABEL_COLUMNS, REQUIRED_COLUMNS

FILE_COLUMNS = REQUIRED_COLUMNS | LABEL_COLUMNS

_INTEGER_TYPES = {
    "int8": "tinyint",
    "int16": "smallint",
    "int32": "int",
    "int64": "bigint",
}
_NUMERIC_TYPES = _INTEGER_TYPES | {"float": "float", "double": "double"}

# For each target type in the sample table: the Arrow types that can be cast to it, mapped to their Spark type names.
_READABLE_TYPES = {
    **dict.fromkeys(("int", "bigint", "double"), _NUMERIC_TYPES),
    "string": _NUMERIC_TYPES | dict.fromkeys(("string", "large_string"), "string"),
    "timestamp_ntz": dict.fromkeys(("timestamp[ms]", "timestamp[us]"), "timestamp_ntz"),
}

# Spark ignores names that start with a dot or an underscore, and Hadoop paths cannot contain the other characters.
_UNSUPPORTED_PATH_PATTERN = re.compile(r"(^|/)[._]|[:\\\x00-\x1f]")

# Spark assumes each path is a directory that needs its own listing task. These are single files, so batch them.
_FILES_PER_LISTING = 1000
_LISTING_TASKS_SETTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def resolve_scan_schema(file_path: str, schema: pa.Schema) -> str | None:
    """Return a file's scan schema as a DDL string, or None if Spark cannot read the file correctly.

    This happens for unsupported paths, unsupported types such as nanosecond timestamps, and column names that Spark's
    case-insensitive resolution would match incorrectly.
    """
    if _UNSUPPORTED_PATH_PATTERN.search(file_path):
        return None
    fields = []
    for name, target_col in FILE_COLUMNS.items():
        dtype, matches = SAMPLE_TYPES[target_col], [
            field for field in schema if field.name.lower() == name.lower()
        ]
        if matches:
            dtype = [field.name for field in matches] == [name] and _READABLE_TYPES[
                dtype
            ].get(str(matches[0].type))
        if not dtype:
            return None
        fields.append(f"`{name}` {dtype}")
    return ", ".join(fields)


def _path_segment(position_from_end: int) -> Column:
    """Extract and percent-decode one segment of the file URI, preserving literal plus signs."""
    segment = f"substring_index(substring_index(_metadata.file_path, '/', -{position_from_end}), '/', 1)"
    return expr(
        f"if(contains({segment}, '%'), url_decode(replace({segment}, '+', '%2B')), {segment})"
    )


def _cast_column(name: str, source_type: str, target_type: str) -> Column:
    """Cast to ``target_type``. Tools without nullable integers store such labels as floats, with NaN for null."""
    value = col(f"`{name}`")
    if source_type not in ("float", "double") or target_type == "double":
        return value.cast(target_type)
    if target_type == "string":
        return when(~isnan(value), format_plain_number(name))
    validated = when(
        value != rint(value), raise_error(f"The label {name} holds a fraction.")
    ).otherwise(value)
    return when(~isnan(value), validated.cast(target_type))


@contextmanager
def _bulk_file_listing(spark: SparkSession, n_files: int) -> Iterator[None]:
    """Temporarily batch many files per listing task, unless listing parallelism is explicitly configured."""
    if spark.conf.get(_LISTING_TASKS_SETTING, None) is not None:
        yield
        return
    n_tasks = max(
        math.ceil(n_files / _FILES_PER_LISTING), spark.sparkContext.defaultParallelism
    )
    spark.conf.set(_LISTING_TASKS_SETTING, n_tasks)
    try:
        yield
    finally:
        spark.conf.unset(_LISTING_TASKS_SETTING)


def scan_files(
    spark: SparkSession, root: str, file_paths: Sequence[str], schema: str
) -> DataFrame:
    """Read files that share a scan schema into the ``gaze_samples`` schema.

    Subject, source file and arrival time come from file metadata, so filters on them skip files without opening them.
    """
    escaped_paths = [
        re.sub(r"[][{}*?]", r"\\\g<0>", f"{root}/{file_path}")
        for file_path in file_paths
    ]
    with _bulk_file_listing(spark, len(escaped_paths)):
        df = (
            spark.read.schema(schema)
            .option("recursiveFileLookup", True)
            .parquet(*escaped_paths)
        )
    modified_micros = "unix_micros(_metadata.file_modification_time)"
    columns = {
        "subject": _path_segment(3),
        "source_file": _path_segment(1),
        "row_no": col("_metadata.row_index"),
        "received_at": expr(
            f"timestampadd(MICROSECOND, {modified_micros}, TIMESTAMP_NTZ '1970-01-01')"
        ),
        **{
            FILE_COLUMNS[name]: _cast_column(
                name, dtype, SAMPLE_TYPES[FILE_COLUMNS[name]]
            )
            for name, dtype in df.dtypes
        },
    }
    return df.select(*(columns[name].alias(name) for name in SAMPLE_TYPES))
