"""Resample windows of any sampling rate and length onto a fixed grid, and compute their velocities.

Spark aggregates each window's samples into one row of interpolation *knots*, applies the quality checks and validates
the timestamps. The grid is about eight times denser than the samples, so it is expanded last, inside the task.
"""

import math
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_if,
    expr,
    first,
    floor,
    greatest,
    inline,
    isnull,
    least,
    lit,
    min_by,
    struct,
    when,
)

from sigwin.functions.arrow import SIGNAL_TYPE, expanding_signal_udf
from sigwin.functions.interpolation import fill_gaps, compute_speed, zero_pad_numpy
from sigwin.operators.gap_fill import fill_kept_windows
from sigwin.operators.ordering import (
    OrderedGroups,
    first_in_group,
    last_before,
    group_aggregate,
)
from sigwin.operators.quality import WindowSettings, drop_reason
from sigwin.operators.window_order import map_windows

KNOT_COLUMNS = ("row_no", "stamp", "x", "y")


def _choose_axis(
    has_missing_timestamp: Column, first_timestamp: Column, max_timestamp: Column
) -> Column:
    """Return ``time`` if no timestamp is missing and at least one is later than the first, otherwise ``index``."""
    return when(
        ~has_missing_timestamp & (max_timestamp > first_timestamp), "time"
    ).otherwise("index")


def _axis_aggregate() -> Column:
    return _choose_axis(
        F.max(isnull("stamp")), min_by("stamp", "row_no"), F.max("stamp")
    ).alias("axis")


def build_window_knots(
    samples: DataFrame, settings: WindowSettings, sizes: DataFrame | None = None
) -> DataFrame:
    """Return one bounded-size row per kept window, with its ``axis`` and the inputs to :func:`resample_positions`.

    See :func:`map_windows` for ``sizes``.
    """

    def pack_windows(windows: OrderedGroups) -> DataFrame:
        packed = (
            _pack_oversized_windows(windows, settings)
            if windows.split
            else _pack_regular_windows(windows.rows, settings)
        )
        return packed.select("window_uid", "subject", "axis", *KNOT_COLUMNS)

    return map_windows(samples, settings, pack_windows, sizes, packs=True)


def _pack_regular_windows(samples: DataFrame, settings: WindowSettings) -> DataFrame:
    """Collect all samples of each regular window into arrays. Partial aggregation keeps the shuffled row count low."""
    packed = samples.groupBy("window_uid").agg(
        first("subject").alias("subject"),
        count("*").alias("orig_len"),
        count_if("valid").alias("valid_count"),
        _axis_aggregate(),
        *(collect_list(name).alias(name) for name in ("row_no", "stamp")),
        *(
            collect_list(when(col("valid"), col(name)).otherwise(math.nan)).alias(name)
            for name in ("x", "y")
        ),
    )
    return packed.filter(drop_reason(settings).isNull()).withColumn(
        "stamp", expr("if(axis = 'time', stamp, NULL)")
    )


def _pack_oversized_windows(
    windows: OrderedGroups, settings: WindowSettings
) -> DataFrame:
    """Build the knots of oversized windows, filling gaps and computing axis offsets across multiple tasks.

    Only the first and last samples in each grid interval are kept, because interpolation does not use the others.
    """
    filled = fill_kept_windows(
        windows.with_columns(bad_stamp=isnull("stamp")),
        settings,
        any_bad_stamp=group_aggregate(F.max, "bad_stamp"),
        first_stamp=first_in_group("stamp"),
        max_stamp=group_aggregate(F.max, "stamp"),
    )
    last_index = settings.target_len - 1
    step_ms = settings.step_ms
    time_offset = col("stamp") - col("first_stamp")
    index_offset = (
        col("sample_no") * last_index / greatest(col("orig_len") - 1, lit(1)) * step_ms
    )
    aligned = filled.withColumn(
        "axis", _choose_axis(*map(col, ("any_bad_stamp", "first_stamp", "max_stamp")))
    )
    aligned = aligned.withColumn(
        "stamp", when(col("axis") == "time", time_offset).otherwise(index_offset)
    )

    interval = floor(least(greatest(col("stamp") / step_ms, lit(-1)), lit(last_index)))
    endpoints = [
        min_by(struct(*KNOT_COLUMNS), struct(sign * col("stamp"), "row_no"))
        for sign in (1, -1)
    ]
    keys = ["window_uid", "subject", "axis"]
    knots = (
        aligned.groupBy(*keys, interval)
        .agg(array(*endpoints).alias("ends"))
        .select(*keys, inline("ends"))
    )
    return knots.groupBy(keys).agg(
        *(collect_list(name).alias(name) for name in KNOT_COLUMNS)
    )


def resample_positions(
    row_no: np.ndarray,
    timestamps: np.ndarray | None,
    x: np.ndarray,
    y: np.ndarray,
    settings: WindowSettings,
) -> list[np.ndarray]:
    """Interpolate one window's positions onto the grid.

    The inputs are aligned arrays in any order, with NaN for invalid coordinates. The grid starts at the first sample.
    For duplicate timestamps, the first sample in file order is used. Without timestamps, the samples are spaced evenly
    over the whole grid.
    """
    file_order = np.argsort(row_no)
    grid_indices = np.arange(settings.target_len)
    if timestamps is None:
        grid, times, unique_indices = (
            grid_indices * (len(row_no) - 1) / max(grid_indices[-1], 1),
            np.arange(len(row_no)),
            slice(None),
        )
    else:
        grid = grid_indices * settings.step_ms
        times, unique_indices = np.unique(
            timestamps[file_order] - timestamps[file_order[0]], return_index=True
        )
    filled = (
        fill_gaps(values[file_order], settings.max_interpolated) for values in (x, y)
    )
    return [np.interp(grid, times, values[unique_indices]) for values in filled]


def compute_grid_velocities(
    positions: list[np.ndarray], rate_hz: int
) -> list[np.ndarray]:
    """Compute velocities between grid points in pixels per millisecond, appending a zero to preserve the length."""
    return [
        zero_pad_numpy(compute_speed(values, rate_hz), len(values))
        for values in positions
    ]


def _with_signal(
    samples: DataFrame,
    settings: WindowSettings,
    signal_fn: Callable[..., list[np.ndarray]],
) -> DataFrame:
    return build_window_knots(samples, settings).withColumn(
        "signal", expanding_signal_udf(signal_fn, SIGNAL_TYPE)(*KNOT_COLUMNS)
    )


def resample_windows(
    samples: DataFrame, settings: WindowSettings = WindowSettings()
) -> DataFrame:
    """Return one row per kept window with resampled positions ``x`` and ``y``, forward-filled after the last sample."""

    def compute_positions(*knots: np.ndarray) -> list[np.ndarray]:
        return resample_positions(*knots, settings)

    resampled = _with_signal(samples, settings, compute_positions)
    return resampled.selectExpr(
        "window_uid", "axis", "signal[0] AS x", "signal[1] AS y"
    )


def compute_window_velocities(
    samples: DataFrame, settings: WindowSettings = WindowSettings()
) -> DataFrame:
    """Return one row per kept window with its velocities ``vx`` and ``vy`` on the grid."""

    def compute_velocities(*knots: np.ndarray) -> list[np.ndarray]:
        return compute_grid_velocities(
            resample_positions(*knots, settings), settings.target_hz
        )

    return _with_signal(samples, settings, compute_velocities).selectExpr(
        "window_uid", "signal[0] AS vx", "signal[1] AS vy"
    )


def audit_clocks(
    samples: DataFrame, settings: WindowSettings = WindowSettings()
) -> DataFrame:
    """Count missing, duplicate and out-of-order timestamps per window, and report the axis resampling would use."""

    def audit_timestamps(windows: OrderedGroups) -> DataFrame:
        in_file_order = windows.scan(stamp_above=last_before("stamp"))
        in_time_order = in_file_order.reordered("stamp", "row_no").scan(
            earlier_stamp=last_before("stamp")
        )
        timestamp = col("stamp")
        step = timestamp - col("earlier_stamp")
        return in_time_order.rows.groupBy("window_uid").agg(
            count("*").alias("n_samples"),
            count_if(timestamp.isNull()).alias("n_bad_stamps"),
            count_if(step == 0).alias("n_repeated"),
            count_if(timestamp < col("stamp_above")).alias("n_backward"),
            F.max(when(step > 0, step)).alias("largest_step"),
            _axis_aggregate(),
        )

    return map_windows(samples, settings, audit_timestamps)
