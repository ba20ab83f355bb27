"""Batch inference: apply encoders to window, trial and slice signals on the executors that compute them."""

from collections.abc import Callable, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, concat, count, raise_error, when

from sigwin.functions.arrow import EMBEDDING_TYPE, signal_udf
from sigwin.learning.network import Autoencoder, Encoder
from sigwin.operators.pca import Scatter, project, scatter_of
from sigwin.operators.quality import WindowSettings
from sigwin.operators.resampling import (
    KNOT_COLUMNS,
    resample_positions,
    compute_grid_velocities,
)
from sigwin.operators.slicing import SliceSettings, slice_trials
from sigwin.operators.trial_cleaning import (
    SIGNAL_CHANNELS,
    TrialSettings,
    signal_length,
    stack_signals,
)

# Any picklable function that maps a signal's channels to a fixed-size vector can be used instead of a saved encoder.
SignalEncoder = Callable[[Sequence[np.ndarray]], np.ndarray]


def encode(encoder: SignalEncoder, signal: Column | str) -> Column:
    """Compute the embedding of a signal column (an array of channels)."""

    def encode_signal(channels: Sequence[np.ndarray]) -> np.ndarray:
        return np.asarray(encoder(channels), np.float32)

    return signal_udf(encode_signal, EMBEDDING_TYPE)(signal)


def reconstruct_signal(autoencoder: Autoencoder, signal: Column | str) -> Column:
    """Reconstruct the channels of a signal column with the autoencoder."""
    return signal_udf(autoencoder.reconstruct, pa.list_(EMBEDDING_TYPE))(signal)


def reconstruction_loss(autoencoder: Autoencoder, signal: Column | str) -> Column:
    """Compute the autoencoder's squared error on a signal column, summed over channels and time."""
    return signal_udf(autoencoder.loss, pa.float64())(signal)


def encode_windows(
    knots_df: DataFrame, encoders: Mapping[str, SignalEncoder], settings: WindowSettings
) -> DataFrame:
    """Replace each window's knot columns with ``z_pos`` and ``z_vel``, from the ``pos`` and ``vel`` encoders.

    Resampling, velocity and both encoders run in a single UDF, so dense signals are in memory for one window at a time.
    """

    def encode_window(*knots: np.ndarray) -> list[np.ndarray]:
        positions = resample_positions(*knots, settings)
        vectors = encoders["pos"](positions), encoders["vel"](
            compute_grid_velocities(positions, settings.target_hz)
        )
        return [np.asarray(vector, np.float32) for vector in vectors]

    vectors = signal_udf(encode_window, pa.list_(EMBEDDING_TYPE))(*KNOT_COLUMNS)
    encoded_df = knots_df.withColumn("vectors", vectors).drop(*KNOT_COLUMNS)
    return encoded_df.withColumns(
        {"z_pos": col("vectors")[0], "z_vel": col("vectors")[1]}
    ).drop("vectors")


def encode_trials(
    prepared_df: DataFrame,
    encoders: Mapping[str, SignalEncoder],
    settings: TrialSettings = TrialSettings(),
) -> DataFrame:
    """Apply each encoder to the signal column of the same name and concatenate the results, in order, into ``z``.

    Unpadded single-sample trials have no velocity, so they are dropped when a ``vel`` encoder is given.
    """
    if settings.length is None and "vel" in encoders:
        prepared_df = prepared_df.filter(signal_length("vel") > 0)
    embedding = concat(
        *(encode(encoder, signal) for signal, encoder in encoders.items())
    )
    return prepared_df.withColumn(
        "z", coalesce(embedding, raise_error("A trial lacks one of its signals."))
    )


def encode_sliced_trials(
    trials_df: DataFrame, encoders: Mapping[str, SignalEncoder], slicing: str, rate: int
) -> DataFrame:
    """Replace each trial's signals with its mean-pooled slice embedding ``z`` and its slice count ``n_slices``.

    With multiple encoders, the means are concatenated in mapping order and ``n_slices`` comes from the first signal.
    """
    trial_cols = [
        name
        for name in trials_df.columns
        if name not in ("n_samples", *SIGNAL_CHANNELS)
    ]

    def mean_pool_slices(signal: str) -> DataFrame:
        settings = SliceSettings(signal, slicing, rate)
        embedding = array_to_vector(encode(encoders[signal], array(*settings.channels)))
        encoded_df = slice_trials(trials_df, settings).select(
            *trial_cols, embedding.alias("z")
        )
        mean = vector_to_array(Summarizer.mean(col("z")), "float32")
        return encoded_df.groupBy(trial_cols).agg(
            count("*").alias("n_slices"), mean.alias(signal)
        )

    first_signal, *other_signals = encoders
    joined_df = mean_pool_slices(first_signal)
    for signal in other_signals:
        joined_df = joined_df.join(
            mean_pool_slices(signal).select("trial_id", signal).hint("merge"),
            "trial_id",
        )
    return joined_df.select(*trial_cols, "n_slices", concat(*encoders).alias("z"))


def compute_signal_scatter(
    prepared_df: DataFrame, signals: Sequence[str], settings: TrialSettings
) -> Scatter:
    """Compute the scatter matrix of padded trials, flattening all channels of ``signals`` into one vector per trial."""
    if settings.length is None:
        raise ValueError(
            "Principal components need signals of one length; set a viewing time."
        )
    stacked_df = prepared_df.select(stack_signals(signals).alias("values"))
    return scatter_of(stacked_df, "values", 2 * len(signals) * settings.length)


def add_pca_features(
    df: DataFrame, signals: Sequence[str], settings: TrialSettings, n_components: int
) -> DataFrame:
    """Fit PCA on all prepared trials and add ``z``, their projection onto the first ``n_components`` components."""
    scatter = compute_signal_scatter(df, signals, settings)
    return df.withColumn("z", project(scatter, stack_signals(signals), n_components))


def feature_groups(encoders: Mapping[str, Encoder]) -> dict[str, range]:
    """Map each encoder and level to its dimensions in the concatenated embedding, e.g. ``{"vel-2": range(0, 64)}``."""
    groups, start = {}, 0
    for signal, encoder in encoders.items():
        sizes = encoder.level_sizes
        for level, size in zip(range(len(sizes), 0, -1), sizes):
            groups[f"{signal}-{level}" if len(sizes) > 1 else signal] = range(
                start, start + size
            )
            start += size
    return groups


def feature_group_name(dim: Column, groups: Mapping[str, range]) -> Column:
    """Return the name of the feature group that contains dimension ``dim``."""
    return coalesce(
        *(when(dim < dims.stop, name) for name, dims in groups.items())
    ).alias("feature_group")
