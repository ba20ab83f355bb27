"""Queries for each pipeline stage from raw gaze samples to window embeddings, plus data quality reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull

from sigwin.operators import gap_fill, quality, quality_reports, resampling
from sigwin.operators.encoding import encode_windows
from sigwin.schemas import FILE_KEY, LABEL_TYPES
from sigwin.sources.recordings import check_recordings
from sigwin.sources.tables import read_table
from sigwin.sources.weights import load_encoders

SWEEP_PERCENTS = (0, 10, 30, 50, 70, 90)
SWEEP_FRAME_COUNTS = (0, 1, 32, 64, 128)


def _read_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "gaze_samples")


def recording_file_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each recording and return its status, missing required columns, label columns and row count."""
    validated = check_recordings(
        read_table(spark, data_dir, "recording_files"), _read_samples(spark, data_dir)
    )
    return validated.select(
        *FILE_KEY, "status", "missing_columns", "label_columns", "n_rows"
    )


def window_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each window's total and valid sample counts, and its drop reason if any."""
    return quality.assess_windows(
        _read_samples(spark, data_dir).filter(quality.is_in_window())
    ).drop("first_row_no")


def window_labels(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Return each accepted window with one value per label and any label conflicts; raise on conflicts if ``strict``."""
    windows = quality.assess_labelled_windows(
        _read_samples(spark, data_dir).filter(quality.is_in_window())
    )
    accepted = windows.filter(isnull("drop_reason"))
    if strict:
        quality.require_constant_labels(accepted)
    return accepted.select("window_uid", *LABEL_TYPES, "conflicts")


def window_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all samples of the accepted windows, with missing coordinates interpolated."""
    return gap_fill.fill_window_gaps(_read_samples(spark, data_dir))


def window_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each accepted window's positions onto a three-second grid at 500 Hz."""
    return resampling.resample_windows(_read_samples(spark, data_dir))


def window_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each accepted window's velocities on the resampling grid, in pixels per millisecond."""
    return resampling.compute_window_velocities(_read_samples(spark, data_dir))


def encode_window_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each accepted window's embeddings using the stored position and velocity encoders."""
    encoders = load_encoders(
        read_table(spark, data_dir, "model_weights"), pos="pos", vel="vel"
    )
    settings = quality.WindowSettings()
    knots = resampling.build_window_knots(_read_samples(spark, data_dir), settings)
    return encode_windows(knots, encoders, settings).select(
        "window_uid", "z_pos", "z_vel"
    )


def window_clock_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each window's timestamp anomalies and whether its timestamps are usable for resampling."""
    return resampling.audit_clocks(_read_samples(spark, data_dir))


def gaze_gap_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of missing gaze samples, such as blinks, and report how much of each would be interpolated."""
    return gap_fill.find_gaps(_read_samples(spark, data_dir))


def quality_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the windows accepted under each of 30 combinations of the two quality thresholds."""
    return quality_reports.sweep_thresholds(
        _read_samples(spark, data_dir), SWEEP_PERCENTS, SWEEP_FRAME_COUNTS
    )


def subject_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize how much of each subject's gaze data passes the default quality checks.

    Omits ``nan_after_interpolation`` because every window that passes the default thresholds can be interpolated.
    """
    return quality_reports.summarize_subject_quality(
        _read_samples(spark, data_dir)
    ).drop("nan_after_interpolation")


def approx_velocity_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate velocity percentiles per subject to detect noisy eye trackers."""
    return quality_reports.velocity_percentiles(
        _read_samples(spark, data_dir), {"p50": 0.5, "p90": 0.9, "p995": 0.995}
    )


def approx_subject_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts of subjects, files, windows and questionnaires, per day and overall."""
    return quality_reports.estimate_daily_coverage(_read_samples(spark, data_dir))
