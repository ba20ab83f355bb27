"""Detect and fill gaps in a window where gaze tracking was lost."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnull, least, lit, struct, when

from sigwin.operators.ordering import (
    OrderedGroups,
    WindowScan,
    first_after,
    last_before,
    group_aggregate,
    sum_before,
)
from sigwin.operators.quality import WindowSettings, drop_reason
from sigwin.operators.window_order import map_windows


def _interpolate_axis(axis: str, limit: int) -> Column:
    """Keep valid values and linearly interpolate the rest. If only one valid neighbour exists, use its value."""
    return expr(f"""
        if(valid, {axis}, coalesce(
            before.{axis} + (after.{axis} - before.{axis})
                * least(sample_no - before.sample_no, {limit}) / (after.sample_no - before.sample_no),
            before.{axis},
            after.{axis}))
    """)


def fill_kept_windows(
    windows: OrderedGroups, settings: WindowSettings, **extra_scans: WindowScan
) -> DataFrame:
    """Return the samples of windows that pass the quality checks, with ``sample_no`` added and ``x`` and ``y`` filled.

    ``extra_scans`` are computed in the same pass over the window.
    """
    numbered = windows.with_columns(
        one=lit(1), valid_one=col("valid").cast("int")
    ).scan(
        sample_no=sum_before("one"),
        orig_len=group_aggregate(F.sum, "one"),
        valid_count=group_aggregate(F.sum, "valid_one"),
        **extra_scans,
    )
    with_anchors = numbered.with_columns(
        anchor=when(col("valid"), struct("sample_no", "x", "y"))
    )
    neighbours_df = with_anchors.scan(
        before=last_before("anchor"), after=first_after("anchor")
    ).rows
    accepted_df = neighbours_df.filter(drop_reason(settings).isNull())
    return accepted_df.withColumns(
        {
            axis: _interpolate_axis(axis, settings.max_interpolated)
            for axis in ("x", "y")
        }
    )


def fill_window_gaps(
    samples: DataFrame, settings: WindowSettings = WindowSettings()
) -> DataFrame:
    """Return one row per sample of each window that passes the quality checks, with invalid coordinates imputed.

    Gaps are linearly interpolated by sample index, not by time, for at most ``settings.max_interpolated`` samples and
    then forward-filled. Leading and trailing gaps take the nearest valid value.
    """

    def fill_gaps(windows: OrderedGroups) -> DataFrame:
        was_invalid = (~col("valid")).alias("was_invalid")
        return fill_kept_windows(windows, settings).select(
            "window_uid", "row_no", "sample_no", was_invalid, "x", "y"
        )

    return map_windows(samples, settings, fill_gaps)


def find_gaps(
    samples: DataFrame, settings: WindowSettings = WindowSettings()
) -> DataFrame:
    """Return one row per run of invalid samples in any window, with its location and the number to be interpolated."""

    def find_invalid_runs(windows: OrderedGroups) -> DataFrame:
        marked = windows.with_columns(valid_row=when(col("valid"), col("row_no")))
        neighbours_df = marked.scan(
            before=last_before("valid_row"), after=first_after("valid_row")
        ).rows
        return (
            neighbours_df.filter(~col("valid"))
            .groupBy("window_uid", "before", "after")
            .agg(
                F.min("row_no").alias("first_row_no"),
                F.max("row_no").alias("last_row_no"),
                count("*").alias("n_samples"),
            )
        )

    at_start = isnull("before")
    at_end = isnull("after")
    kind = (
        when(at_start & at_end, "whole")
        .when(at_start, "leading")
        .when(at_end, "trailing")
        .otherwise("inner")
    )
    n_interpolated = when(at_start | at_end, 0).otherwise(
        least("n_samples", lit(settings.max_interpolated))
    )
    gaps_df = map_windows(samples, settings, find_invalid_runs)
    return gaps_df.withColumns({"kind": kind, "n_interpolated": n_interpolated}).drop(
        "before", "after"
    )
