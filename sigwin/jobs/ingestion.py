"""Ingest a directory tree of recordings into the two input tables used by all window jobs."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, isnull, max_by, min_by

from sigwin.functions.scalars import finite_or_null
from sigwin.schemas import FILE_KEY
from sigwin.sinks.reports import read_report, write_reports
from sigwin.sources.recording_tree import list_tree, read_samples
from sigwin.sources.recordings import list_recordings, refused_files, require_readable

# Target input size per task. Opening a file is costed the same as reading a small file.
_BYTES_PER_TASK = 16 << 20
_FILE_OPEN_COST_BYTES = 64 << 10


def _estimate_num_partitions(listing: DataFrame) -> int:
    """Estimate the partition count from the total input size and a small per-file open cost.

    Spark's default open cost is several megabytes, which would create a task and an output file per few recordings.
    """
    (total_cost_bytes,) = listing.agg(
        F.sum(col("size_bytes") + _FILE_OPEN_COST_BYTES)
    ).first()
    return max(
        math.ceil((total_cost_bytes or 0) / _BYTES_PER_TASK),
        listing.sparkSession.sparkContext.defaultParallelism,
    )


def ingest_tree(
    spark: SparkSession, root: str, output_dir: str, strict: bool = False
) -> DataFrame:
    """Write ``gaze_samples``, ``recording_files`` and ``refused_files``, and return statistics for each file read.

    With ``strict``, the job fails if a recording is unreadable or lacks a required column.
    """
    listing = list_tree(spark, root)
    files = list_recordings(listing)
    if strict:
        require_readable(files)
    samples = read_samples(root, files).coalesce(_estimate_num_partitions(listing))
    write_reports(
        output_dir,
        gaze_samples=samples,
        recording_files=listing,
        refused_files=refused_files(files),
    )
    file_stats = (
        read_report(spark, output_dir, "gaze_samples")
        .groupBy(*FILE_KEY)
        .agg(
            count("*").alias("n_rows"),
            count_distinct(finite_or_null("window_id")).alias("n_windows"),
            count("prompt_id").alias("n_prompted"),
            finite_or_null(min_by("time_stamp", "row_no")).alias("first_t"),
            finite_or_null(max_by("time_stamp", "row_no")).alias("last_t"),
        )
    )
    readable_files = files.filter(isnull("refusal")).select(*FILE_KEY)
    return readable_files.join(file_stats, list(FILE_KEY), "left").fillna(
        0, ["n_rows", "n_windows", "n_prompted"]
    )
