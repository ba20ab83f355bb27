"""Identify subjects and recordings in a file listing, and validate the recordings.

A recording is a file at ``<subject>/tracker/<name>.parquet``. Paths and column names must match exactly.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_intersect,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    get,
    isnotnull,
    isnull,
    lit,
    size,
    sort_array,
    split,
    substring_index,
    when,
)

from sigwin.operators.ordering import top_n_per_group
from sigwin.schemas import FILE_KEY

RECORDING_FOLDER = "tracker"
RECORDING_SUFFIX = ".parquet"

# Mappings from tracker column names to sample table column names.
REQUIRED_COLUMNS = {
    "GazePointX": "gaze_point_x",
    "GazePointY": "gaze_point_y",
    "TimeStamp": "time_stamp",
    "window_id": "window_id",
}
LABEL_COLUMNS = {
    "sleep_feedback": "sleep_feedback",
    "prompt_id": "prompt_id",
    "prompt_time": "prompt_time",
    **{str(number): f"q{number}" for number in range(1, 10)},
}


class RecordingError(ValueError):
    """Raised in strict mode when a requested file or subject is unusable."""


def parse_subjects(text: str | None) -> tuple[str, ...]:
    """Parse a comma-separated list into trimmed, deduplicated and sorted subject names."""
    return tuple(sorted(set(filter(None, map(str.strip, (text or "").split(","))))))


def list_subjects(listing: DataFrame) -> DataFrame:
    """Return every top-level directory in the listing, including those without recordings."""
    nested_paths = listing.filter(col("file_path").contains("/"))
    return nested_paths.select(
        substring_index("file_path", "/", 1).alias("subject")
    ).distinct()


def list_recordings(listing: DataFrame) -> DataFrame:
    """Return one row per recording with its missing and label columns. ``refusal`` is null for valid files."""
    path_parts = split("file_path", "/")
    column_names = col("footer.column_name")
    is_recording = (size(path_parts) == 3) & (get(path_parts, 1) == RECORDING_FOLDER)
    missing = array_except(lit(list(REQUIRED_COLUMNS)), column_names)
    return (
        listing.filter(col("file_path").endswith(RECORDING_SUFFIX) & is_recording)
        .select(
            get(path_parts, 0).alias("subject"),
            get(path_parts, 2).alias("source_file"),
            "file_path",
            "size_bytes",
            missing.alias("missing_columns"),
            array_intersect(lit(list(LABEL_COLUMNS)), column_names).alias(
                "label_columns"
            ),
            when(isnull("footer"), "unreadable")
            .when(size(missing) > 0, "missing_columns")
            .alias("refusal"),
        )
        .distinct()
    )


def check_recordings(listing: DataFrame, samples: DataFrame) -> DataFrame:
    """Return :func:`list_recordings` with ``n_rows`` and a ``status``: the rejection reason, ``empty`` or ``ok``."""
    row_counts = samples.groupBy(*FILE_KEY).agg(count("*").alias("n_rows"))
    files = (
        list_recordings(listing)
        .join(row_counts, list(FILE_KEY), "left")
        .fillna({"n_rows": 0})
    )
    return files.withColumn(
        "status", coalesce("refusal", when(col("n_rows") == 0, "empty").otherwise("ok"))
    )


def refused_files(files: DataFrame) -> DataFrame:
    """Return the rejected files from :func:`list_recordings`, with their rejection reasons."""
    return files.filter(isnotnull("refusal")).select(
        "file_path", "refusal", "missing_columns"
    )


def require_readable(files: DataFrame) -> None:
    """Raise :class:`RecordingError` for the first rejected file from :func:`list_recordings`, in path order."""
    rejected = refused_files(files).orderBy("file_path").first()
    if rejected:
        reason = (
            f"lacks {', '.join(rejected.missing_columns)}"
            if rejected.missing_columns
            else "is not readable"
        )
        raise RecordingError(f"The recording {rejected.file_path} {reason}.")


def limit_files_per_subject(files: DataFrame, max_files: int) -> DataFrame:
    """Return each subject's first ``max_files`` files by name; 0 means no limit."""
    return (
        top_n_per_group(files, ["subject"], ["source_file"], max_files).drop("rank")
        if max_files
        else files
    )


def select_largest_files(listing: DataFrame, samples: DataFrame) -> DataFrame:
    """Return each subject's largest valid, non-empty recording, breaking ties by ascending file name."""
    valid_files = check_recordings(listing, samples).filter(col("status") == "ok")
    return top_n_per_group(
        valid_files, ["subject"], [desc("size_bytes"), "source_file"], 1
    ).drop("rank")


def select_subjects(
    listing: DataFrame,
    subjects: Sequence[str],
    max_files: int = 0,
    strict: bool = False,
) -> DataFrame:
    """Return the status and first ``max_files`` files of each requested subject (all subjects if none are given).

    The status is ``selected``, ``no_files`` or ``not_found``. With ``strict``, the latter two raise an error.
    """
    subjects_df = list_subjects(listing).withColumn("found", lit(True))
    files = list_recordings(listing)
    if subjects:
        requested = listing.sparkSession.range(1).select(
            explode(lit(sorted(set(subjects)))).alias("subject")
        )
        subjects_df = requested.join(subjects_df, "subject", "left")
        files = files.filter(col("subject").isin(*subjects))

    file_counts = files.groupBy("subject").agg(count("*").alias("n_files"))
    names = (
        limit_files_per_subject(files, max_files)
        .groupBy("subject")
        .agg(collect_list("source_file").alias("names"))
    )
    status = (
        when(isnull("found"), "not_found")
        .when(isnull("n_files"), "no_files")
        .otherwise("selected")
    )
    selection = (
        subjects_df.join(file_counts, "subject", "left")
        .join(names, "subject", "left")
        .select(
            "subject",
            status.alias("status"),
            coalesce("n_files", lit(0)).alias("n_files"),
            coalesce(sort_array("names"), array()).alias("source_files"),
        )
    )
    if strict:
        unavailable = (
            selection.filter(col("status") != "selected")
            .select("subject", "status")
            .orderBy("subject")
        )
        if errors := [
            f"{row.subject} ({row.status})"
            for row in unavailable.take(max(len(subjects), 100))
        ]:
            suffix = (
                f" and {n_omitted} more"
                if (n_omitted := unavailable.count() - len(errors))
                else ""
            )
            raise RecordingError(
                f"Subjects that cannot be served: {', '.join(errors)}{suffix}."
            )
    return selection
