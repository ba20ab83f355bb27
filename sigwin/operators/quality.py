"""Validate samples, check window quality before embedding, and resolve window labels.

A window is the set of samples with the same subject, file and finite ``window_id``. All aggregates here support
partial aggregation before the shuffle, so they scale to windows of any size.
"""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    expr,
    max_by,
    min_by,
    size,
    when,
)

from sigwin.functions.scalars import finite_or_null, is_finite, format_plain_number
from sigwin.schemas import FILE_KEY, LABEL_TYPES, WINDOW_KEY

# Coordinate value that the eye tracker writes during tracking loss.
LOST_COORDINATE_SENTINEL = -1.0

DROP_REASONS = ("low_valid_fraction", "too_few_valid_frames", "nan_after_interpolation")


class LabelConflictError(ValueError):
    """Raised when a label that should be constant has multiple values within one window."""


@dataclass(frozen=True)
class WindowSettings:
    """Settings for window quality checks and resampling.

    Windows with more than ``max_task_samples`` samples are split across tasks, which does not affect the results.
    """

    target_hz: int = 500
    window_seconds: float = 3.0
    max_invalid_frames: int = 60
    min_valid_fraction: float = 0.3
    min_valid_frames: int = 32
    max_task_samples: int = 25_000

    def __post_init__(self) -> None:
        if self.target_hz <= 0 or self.target_len <= 0:
            raise ValueError(
                "The rate and the window length must give at least one grid point."
            )

    @property
    def target_len(self) -> int:
        """The number of grid points in a resampled window."""
        return round(self.target_hz * self.window_seconds)

    @property
    def step_ms(self) -> float:
        """The interval between consecutive grid points, in milliseconds."""
        return self.window_seconds * 1000 / self.target_len

    @property
    def max_interpolated(self) -> int:
        """The maximum number of linearly interpolated samples per gap; the rest are forward-filled."""
        return max(self.max_invalid_frames - 1, 0)


def is_in_window() -> Column:
    """Return whether a row belongs to a window."""
    return is_finite("window_id")


def is_valid_sample() -> Column:
    """Return whether both coordinates are finite and neither is the tracking-loss sentinel. Never null."""
    x_valid, y_valid = (
        f"abs({name}) < double('inf') AND {name} != {LOST_COORDINATE_SENTINEL}"
        for name in ("gaze_point_x", "gaze_point_y")
    )
    return expr(f"({x_valid} AND {y_valid}) IS TRUE")


def window_uid() -> Column:
    """Build the unique window identifier, ``subject|file|id``."""
    return concat_ws("|", *FILE_KEY, format_plain_number("window_id")).alias(
        "window_uid"
    )


def first_drop_reason(
    is_low_fraction: Column, min_valid_frames: Column | int
) -> Column:
    """Return the first matching drop reason, or null if the window is kept. Requires a ``valid_count`` column."""
    low_fraction_reason, few_frames_reason, nan_reason = DROP_REASONS
    valid_count = col("valid_count")
    return (
        when(is_low_fraction, low_fraction_reason)
        .when(valid_count < min_valid_frames, few_frames_reason)
        .when(valid_count == 0, nan_reason)
    )


def drop_reason(settings: WindowSettings) -> Column:
    """Return a window's drop reason based on ``orig_len`` and ``valid_count``, or null if it is kept."""
    is_low_fraction = col("valid_count") / col("orig_len") < settings.min_valid_fraction
    return first_drop_reason(is_low_fraction, settings.min_valid_frames)


def _aggregate_window_counts(samples: DataFrame, *extra_keys: str) -> DataFrame:
    return samples.groupBy(
        *FILE_KEY, finite_or_null("window_id").alias("window_id"), *extra_keys
    ).agg(
        count("*").alias("orig_len"),
        count_if(is_valid_sample()).alias("valid_count"),
        F.min("row_no").alias("first_row_no"),
        F.max("row_no").alias("last_row_no"),
        min_by("time_stamp", "row_no").alias("start_t"),
        max_by("time_stamp", "row_no").alias("end_t"),
    )


def _apply_quality_thresholds(
    window_counts: DataFrame, settings: WindowSettings, *extra_columns: Column
) -> DataFrame:
    return window_counts.select(
        window_uid(),
        *WINDOW_KEY,
        format_plain_number("window_id").alias("window_id_str"),
        "orig_len",
        "valid_count",
        (col("valid_count") / col("orig_len")).alias("valid_fraction"),
        finite_or_null("start_t").alias("start_t"),
        finite_or_null("end_t").alias("end_t"),
        drop_reason(settings).alias("drop_reason"),
        "first_row_no",
        *extra_columns,
    )


def assess_windows(
    samples: DataFrame, settings: WindowSettings = WindowSettings()
) -> DataFrame:
    """Return one row per window with its sample counts, first and last timestamps and ``drop_reason``.

    Samples outside any window are counted in an extra row per file, with a null ``window_id``.
    Supports streaming DataFrames.
    """
    return _apply_quality_thresholds(_aggregate_window_counts(samples), settings)


def label_min_max_aggregates(names: Collection[str]) -> list[Column]:
    """Build min and max aggregates for each label, ignoring null and NaN."""
    value_exprs = {
        name: f"nanvl({name}, NULL)" if LABEL_TYPES[name] == "double" else name
        for name in names
    }
    return [
        expr(f"{agg}({value}) AS {agg}_{name}")
        for name, value in value_exprs.items()
        for agg in ("min", "max")
    ]


def resolve_labels(names: Collection[str]) -> list[Column]:
    """Resolve each label to its unique value or null, using the output of :func:`label_min_max_aggregates`.

    Labels with multiple values are listed in ``conflicts``.
    """
    labels = [
        expr(f"if(min_{name} = max_{name}, min_{name}, NULL) AS {name}")
        for name in names
    ]
    conflicts_sql = ", ".join(
        f"if(min_{name} != max_{name}, '{name}', NULL)" for name in names
    )
    return [*labels, expr(f"array_compact(array({conflicts_sql})) AS conflicts")]


def assess_labelled_windows(
    samples: DataFrame, settings: WindowSettings = WindowSettings()
) -> DataFrame:
    """Assess windows like :func:`assess_windows`, adding the unique value of each label.

    Null and NaN are ignored. A label with multiple values is set to null and listed in ``conflicts``. Samples are
    pre-aggregated by label combination because that uses a fixed-width aggregation buffer and avoids the sort that
    ``min`` on a string column requires.
    """
    window_counts = (
        _aggregate_window_counts(samples, *LABEL_TYPES)
        .groupBy(*WINDOW_KEY)
        .agg(
            F.sum("orig_len").alias("orig_len"),
            F.sum("valid_count").alias("valid_count"),
            F.min("first_row_no").alias("first_row_no"),
            min_by("start_t", "first_row_no").alias("start_t"),
            max_by("end_t", "last_row_no").alias("end_t"),
            *label_min_max_aggregates(LABEL_TYPES),
        )
    )
    return _apply_quality_thresholds(
        window_counts, settings, *resolve_labels(LABEL_TYPES)
    )


def require_constant_labels(windows: DataFrame) -> None:
    """Raise :class:`LabelConflictError` for the first window, by ``window_uid``, with conflicting labels."""
    conflict = (
        windows.filter(size("conflicts") > 0)
        .select("window_uid", "conflicts")
        .orderBy("window_uid")
        .first()
    )
    if conflict:
        raise LabelConflictError(
            f"Window {conflict.window_uid} has several values of {', '.join(conflict.conflicts)}."
        )
