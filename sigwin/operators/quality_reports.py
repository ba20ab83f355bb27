"""Recording quality reports for tuning thresholds and detecting faulty trackers before running costly inference."""

from collections.abc import Sequence
from itertools import product

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    day,
    explode_outer,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    hour,
    lit,
    make_timestamp_ntz,
    month,
    posexplode,
    when,
    xxhash64,
    year,
)

from sigwin.functions.arrow import SIGNAL_TYPE, expanding_signal_udf
from sigwin.functions.interpolation import compute_speed
from sigwin.operators.percentiles import approximate_percentiles, exact_percentiles
from sigwin.operators.quality import (
    DROP_REASONS,
    WindowSettings,
    assess_windows,
    first_drop_reason,
    is_in_window,
    is_valid_sample,
)
from sigwin.operators.resampling import (
    KNOT_COLUMNS,
    resample_positions,
    build_window_knots,
)
from sigwin.runtime import materialize
from sigwin.schemas import FILE_KEY

# HyperLogLog sketches use 2^15 registers, giving a standard error of 0.6%.
_SKETCH_BITS = 15


def sweep_thresholds(
    samples: DataFrame, percents: Sequence[int], frame_counts: Sequence[int]
) -> DataFrame:
    """Count the windows that would be kept, or dropped for each reason, under every pair of thresholds."""
    pairs_sql = ", ".join(
        f"struct({percent:d} AS min_valid_percent, {frames:d} AS min_valid_frames)"
        for percent, frames in product(percents, frame_counts)
    )
    threshold_pairs = expr(f"inline(array({pairs_sql}))")
    histogram = (
        assess_windows(samples)
        .filter(is_in_window())
        .groupBy("orig_len", "valid_count")
        .count()
    )
    # A zero-count placeholder row keeps every threshold pair in the result, even for empty input.
    placeholder = samples.sparkSession.range(1).selectExpr(
        "0 AS orig_len", "0 AS valid_count", "0 AS count"
    )

    is_low_fraction = 100 * col("valid_count") < col("min_valid_percent") * col(
        "orig_len"
    )
    outcome = coalesce(
        first_drop_reason(is_low_fraction, col("min_valid_frames")), lit("kept")
    )
    totals = [
        F.sum(col("count") * (outcome == name).cast("int")).alias(name)
        for name in ("kept", *DROP_REASONS)
    ]
    with_thresholds = histogram.unionByName(placeholder).select("*", threshold_pairs)
    return with_thresholds.groupBy("min_valid_percent", "min_valid_frames").agg(*totals)


def summarize_subject_quality(
    samples: DataFrame, settings: WindowSettings = WindowSettings()
) -> DataFrame:
    """Return per-subject counts of files, samples and windows by outcome, with the exact median ``valid_fraction``."""
    windows = materialize(
        assess_windows(samples, settings).select(
            *FILE_KEY, "window_id", "orig_len", "valid_fraction", "drop_reason"
        )
    )
    is_window = is_in_window()
    reason = col("drop_reason")
    counts = windows.groupBy("subject").agg(
        count_distinct("source_file").alias("n_files"),
        F.sum("orig_len").alias("n_samples"),
        F.sum(when(is_window, 0).otherwise(col("orig_len"))).alias(
            "rows_without_window"
        ),
        count_if(is_window).alias("n_windows"),
        count_if(is_window & reason.isNull()).alias("n_kept"),
        *(count_if(is_window & (reason == name)).alias(name) for name in DROP_REASONS),
    )
    medians = exact_percentiles(
        windows.filter(is_window),
        ["subject"],
        "valid_fraction",
        {"median_valid_fraction": 0.5},
    )
    return counts.join(medians, "subject", "left")


def velocity_percentiles(
    samples: DataFrame,
    percentiles: dict[str, float],
    settings: WindowSettings = WindowSettings(),
) -> DataFrame:
    """Compute approximate percentiles of the resampled velocities in kept windows, per subject and channel."""

    def compute_velocities(*knots: np.ndarray) -> list[np.ndarray]:
        return [
            compute_speed(positions, settings.target_hz)
            for positions in resample_positions(*knots, settings)
        ]

    velocities = expanding_signal_udf(compute_velocities, SIGNAL_TYPE)(*KNOT_COLUMNS)
    channels = build_window_knots(samples, settings).select(
        "subject", posexplode(velocities).alias("channel", "values")
    )
    values = channels.select(
        "subject", "channel", explode_outer("values").alias("value")
    )
    summary = approximate_percentiles(
        values, ["subject", "channel"], "value", percentiles
    )
    return summary.withColumn("channel", lit(["vx", "vy"])[col("channel")])


def estimate_daily_coverage(samples: DataFrame) -> DataFrame:
    """Estimate distinct subjects, files, windows and questionnaires per arrival date, plus an ``all`` total row.

    The total is computed by merging the daily sketches, so the table is scanned only once.
    """
    sketch_inputs = {
        "n_subjects": xxhash64("subject"),
        "n_files": xxhash64(*FILE_KEY),
        "n_windows": when(is_in_window(), xxhash64(*FILE_KEY, "window_id")),
        "n_prompts": col("prompt_id"),
    }
    daily_sketches = samples.groupBy(col("received_at").cast("date").alias("day")).agg(
        count("*").alias("n_samples"),
        *(
            hll_sketch_agg(value, _SKETCH_BITS).alias(name)
            for name, value in sketch_inputs.items()
        ),
    )
    totals = [
        coalesce(F.sum("n_samples"), lit(0)).alias("n_samples"),
        *(
            hll_sketch_estimate(hll_union_agg(name, True)).alias(name)
            for name in sketch_inputs
        ),
    ]
    daily_counts = daily_sketches.groupBy(
        col("day").cast("string").alias("period")
    ).agg(*totals)
    return daily_counts.unionByName(
        daily_sketches.agg(lit("all").alias("period"), *totals)
    )


def summarize_tracking_loss(samples: DataFrame) -> DataFrame:
    """Count samples that are invalid or outside any window, per subject and arrival hour. Supports streaming."""
    # Build the timestamp from its fields, because date_trunc would convert it through the session time zone.
    fields = [extract("received_at") for extract in (year, month, day, hour)]
    hour_start = make_timestamp_ntz(*fields, lit(0), lit(0)).alias("hour_start")
    return samples.groupBy("subject", hour_start).agg(
        count("*").alias("n_samples"),
        count_if(~is_valid_sample()).alias("n_invalid"),
        count_if(~is_in_window()).alias("n_without_window"),
        (count_if(is_valid_sample()) / count("*")).alias("valid_fraction"),
    )
