"""Clean trials from all corpora and normalize them to a common scale, sampling rate and length.

Each trial is one row with ``x`` and ``y`` array columns, so no shuffle is needed. Spark joins the corpus metadata,
trims and validates the trials, and computes their output lengths. Gap filling and spline fitting require NumPy; the
surrounding element-wise steps run in the same UDF so that each signal is serialized to Python only once.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    concat,
    expr,
    isnotnull,
    isnull,
    least,
    lit,
    raise_error,
    struct,
    transform,
    when,
    zip_with,
)

from sigwin.functions.arrays import (
    any_finite,
    count_where,
    take_every_nth,
    let,
    nullify_non_finite,
)
from sigwin.functions.arrow import AXIS_TYPE, SIGNAL_TYPE, signal_udf
from sigwin.functions.interpolation import (
    MIN_SPLINE_SAMPLES,
    fill_gaps,
    compute_speed,
    spline_upsample,
    zero_pad_numpy,
)
from sigwin.functions.scalars import ceil_div, finite_or_null, is_finite
from sigwin.operators.screening import REJECT_REASON, first_reject_reason
from sigwin.runtime import broadcast_if_small

# Default screen size in pixels for corpora without one, and the target scale in pixels per degree of visual angle.
STANDARD_SCREEN = (1280, 1024)
STANDARD_PX_PER_DVA = 35

# A corpus whose sampling rate is within this many Hz of the target rate is not resampled.
RATE_TOLERANCE = 10

# Maps each signal type to the column names of its two channels.
SIGNAL_CHANNELS = {"pos": ("x", "y"), "vel": ("vx", "vy")}

_AXES = ("x", "y")


@dataclass(frozen=True)
class TrialSettings:
    """Target ``rate`` in Hz, and the ``viewing_seconds`` to trim and pad trials to (None keeps the full length)."""

    rate: int = 500
    viewing_seconds: float | None = 2.0

    def __post_init__(self) -> None:
        if self.rate <= 0 or (
            self.viewing_seconds is not None and self.viewing_seconds <= 0
        ):
            raise ValueError("The rate and the viewing time must be positive.")

    @property
    def length(self) -> int | None:
        """The number of time steps in a padded signal, or None for full-length trials."""
        return (
            None
            if self.viewing_seconds is None
            else int(self.rate * self.viewing_seconds)
        )


def validate_signal_types(signals: Sequence[str]) -> None:
    """Raise ValueError if ``signals`` is empty or contains anything other than ``pos`` and ``vel``."""
    if not signals or set(signals) - set(SIGNAL_CHANNELS):
        raise ValueError(
            f"Unknown signal type in {list(signals)}; choose from {', '.join(SIGNAL_CHANNELS)}."
        )


def _stride(rate: int) -> Column:
    return expr(f"int(if(hz > {rate + RATE_TOLERANCE}, hz DIV {rate}, 1))")


def _spline_factor(rate: int) -> Column:
    """Return the integer upsampling factor, or null if the corpus needs no upsampling."""
    return expr(f"int(if(hz < {rate - RATE_TOLERANCE}, {rate} DIV hz, NULL))")


def _join_corpus_metadata(
    trials: DataFrame, corpora: DataFrame, how: str = "inner"
) -> DataFrame:
    metadata = corpora.select("corpus", "hz", "screen_w", "screen_h", "px_per_dva")
    return trials.join(broadcast_if_small(metadata), "corpus", how)


def _null_if_rejected(column: str) -> Column:
    return when(isnull(REJECT_REASON), col(column))


def _prepared_signal(signal: str, settings: TrialSettings) -> Column:
    rate = settings.rate
    length = settings.length
    is_velocity = signal == "vel"

    def prepare_signal(x, y, width, height, scale, stride, factor) -> list[np.ndarray]:
        channels = []
        for values, upper_bound in ((x, width), (y, height)):
            clipped = np.where(
                np.isfinite(values),
                values.clip(0, None if is_velocity else upper_bound),
                np.nan,
            )
            values = (fill_gaps(clipped) * scale)[::stride]
            if factor:
                values = spline_upsample(values, factor)
            if is_velocity:
                values = compute_speed(values, rate)
            channels.append(zero_pad_numpy(values, length or len(values)))
        return channels

    return signal_udf(prepare_signal, SIGNAL_TYPE)(
        *map(_null_if_rejected, _AXES),
        *(
            coalesce(name, lit(pixels))
            for name, pixels in zip(("screen_w", "screen_h"), STANDARD_SCREEN)
        ),
        coalesce(STANDARD_PX_PER_DVA / col("px_per_dva"), lit(1.0)),
        "stride",
        "factor",
    )


def prepare_trials(
    trials: DataFrame, corpora: DataFrame, settings: TrialSettings = TrialSettings()
) -> DataFrame:
    """Flag invalid trials and replace ``x`` and ``y`` with the two-channel signals ``pos`` and ``vel``.

    Each axis is processed in this order: trim, set blinks (negative values) to 0, clip to the screen (positions
    only), fill gaps, scale to the standard pixels per degree, and resample. ``n_samples`` is the number of position
    samples before padding; the velocity signal has one fewer.

    Both signals come from the same row and share a reject reason, so they always cover the same trials and need no
    join. Spark computes only the signals selected downstream. Supports streaming DataFrames.
    """
    with_metadata = _join_corpus_metadata(trials, corpora, "left").withColumns(
        {
            "uneven": F.size("x") != F.size("y"),
            "stride": _stride(settings.rate),
            "factor": _spline_factor(settings.rate),
        }
    )
    if settings.viewing_seconds is not None:
        max_samples = coalesce(
            (col("hz") * settings.viewing_seconds).cast("int"), lit(0)
        )
        with_metadata = with_metadata.withColumns(
            {axis: F.slice(axis, 1, max_samples) for axis in _AXES}
        )

    size = F.size("x")
    with_length = with_metadata.withColumn(
        "n_samples",
        coalesce((size - 1) * col("factor") + 1, ceil_div(size, col("stride"))),
    )
    reject_reason = first_reject_reason(
        unknown_corpus=isnull("hz"),
        unequal_lengths=col("uneven"),
        no_finite_values=~(any_finite("x") & any_finite("y")),
        too_short_for_spline=isnotnull("factor") & (size < MIN_SPLINE_SAMPLES),
        too_long=col("n_samples") > lit(settings.length),
    )
    if REJECT_REASON in trials.columns:
        reject_reason = coalesce(REJECT_REASON, reject_reason)
    return with_length.withColumn(REJECT_REASON, reject_reason).select(
        *(name for name in trials.columns if name not in (*_AXES, REJECT_REASON)),
        _null_if_rejected("n_samples").alias("n_samples"),
        *(
            _prepared_signal(signal, settings).alias(signal)
            for signal in SIGNAL_CHANNELS
        ),
        REJECT_REASON,
    )


def signal_length(signal: str) -> Column:
    """Return the length of a prepared signal before padding."""
    return col("n_samples") - 1 if signal == "vel" else col("n_samples")


def split_channels(signal: str) -> list[Column]:
    """Split a prepared signal into its two named channel columns."""
    return [
        col(signal)[index].alias(name)
        for index, name in enumerate(SIGNAL_CHANNELS[signal])
    ]


def stack_signals(signals: Sequence[str]) -> Column:
    """Concatenate the channels of prepared signals. When combining several, a null signal fails the job."""
    validate_signal_types(signals)
    if len(signals) == 1:
        return col(signals[0])
    return coalesce(
        concat(*signals),
        raise_error(f"A trial lacks one of the signals {', '.join(signals)}."),
    )


def normalize_to_screen(positions: Column) -> Column:
    """Convert prepared positions to one ``(x, y)`` struct per time step, as fractions of the standard screen size."""
    width, height = STANDARD_SCREEN
    return zip_with(
        positions[0],
        positions[1],
        lambda x, y: struct((x / width).alias("x"), (y / height).alias("y")),
    )


def fill_trial_gaps(trials: DataFrame) -> DataFrame:
    """Flag invalid trials and linearly interpolate gaps of any length. ``n_filled`` counts the imputed values."""
    validated = trials.select(
        "*", first_reject_reason(no_finite_values=~(any_finite("x") & any_finite("y")))
    )
    filled_axes = {
        axis: signal_udf(fill_gaps, AXIS_TYPE)(_null_if_rejected(axis))
        for axis in _AXES
    }
    return validated.withColumn(
        "n_filled", count_lost_values().cast("bigint")
    ).withColumns(filled_axes)


def count_lost_values() -> Column:
    """Count the non-finite elements of ``x`` and ``y``."""
    return count_where(concat(*_AXES), lambda value: ~is_finite(value))


def downsample_trials(trials: DataFrame, corpora: DataFrame, rate: int) -> DataFrame:
    """Select trials sampled at or above ``rate`` (within tolerance) and keep every ``stride``-th sample."""
    high_rate_trials = (
        _join_corpus_metadata(trials, corpora)
        .filter(_spline_factor(rate).isNull())
        .withColumn("stride", _stride(rate))
    )
    return high_rate_trials.withColumns(
        {
            axis: nullify_non_finite(take_every_nth(axis, col("stride")))
            for axis in _AXES
        }
    )


def upsample_trials(trials: DataFrame, corpora: DataFrame, rate: int) -> DataFrame:
    """Select trials sampled below ``rate``, flag invalid ones, fill gaps, and upsample by an integer ``factor``."""
    low_rate_trials = (
        _join_corpus_metadata(trials, corpora)
        .withColumn("factor", _spline_factor(rate))
        .filter(isnotnull("factor"))
    )
    validated = low_rate_trials.select(
        "*",
        first_reject_reason(
            no_finite_values=~(any_finite("x") & any_finite("y")),
            too_short_for_spline=least(F.size("x"), F.size("y")) < MIN_SPLINE_SAMPLES,
        ),
    )

    def fill_and_upsample(values: np.ndarray, factor: int) -> np.ndarray:
        return spline_upsample(fill_gaps(values), factor)

    upsample_udf = signal_udf(fill_and_upsample, AXIS_TYPE)
    return validated.withColumns(
        {axis: upsample_udf(_null_if_rejected(axis), "factor") for axis in _AXES}
    )


def shift_to_origin(trials: DataFrame) -> DataFrame:
    """Shift each axis so that its minimum on-screen value, ``shift_x`` or ``shift_y``, is 0. Blinks stay negative."""

    def min_on_screen(axis: str) -> Column:
        return array_min(F.filter(axis, lambda value: (value >= 0) & is_finite(value)))

    def shift_axis(axis: str, shift: Column) -> Column:
        return transform(
            axis,
            lambda value: finite_or_null(value)
            - when(value >= 0, shift).otherwise(0.0),
        )

    with_shifts = trials.withColumns(
        {f"shift_{axis}": min_on_screen(axis) for axis in _AXES}
    )
    return with_shifts.withColumns(
        {
            axis: let(col(f"shift_{axis}"), lambda shift: shift_axis(axis, shift))
            for axis in _AXES
        }
    )
