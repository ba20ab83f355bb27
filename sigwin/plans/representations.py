"""Queries that compute trial embeddings using the stored encoders or PCA."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, avg, col

from sigwin.learning.network import Architecture, Autoencoder, Encoder
from sigwin.operators import encoding, pca
from sigwin.operators.screening import filter_accepted
from sigwin.operators.slicing import SLICE_KEY
from sigwin.operators.trial_cleaning import TrialSettings
from sigwin.operators.vector_stats import compute_latent_statistics
from sigwin.plans.trials import (
    VELOCITY_SLICES,
    load_screened_trials,
    load_sliceable_trials,
    trial_slices,
)
from sigwin.runtime import materialize
from sigwin.sources.tables import read_table
from sigwin.sources.weights import load_encoders, load_tensors

TRIAL_COLUMNS = ("trial_id", "corpus", "subj", "stim", "task")

PCA_FEATURES = 16
PCA_LOSS_COMPONENTS = (0, 2, 4, 8, 16, 32, 64, 128)


def load_trial_encoders(spark: SparkSession, data_dir: str) -> dict[str, Encoder]:
    """Load the stored encoders in the order their outputs are concatenated: velocity, then position."""
    return load_encoders(
        read_table(spark, data_dir, "model_weights"), vel="vel", pos="pos"
    )


def load_encoded_trials(
    spark: SparkSession, data_dir: str, encoders: Mapping[str, encoding.SignalEncoder]
) -> DataFrame:
    """Load the accepted trials and encode the first two seconds of each as the embedding ``z``."""
    return encoding.encode_trials(
        filter_accepted(load_screened_trials(spark, data_dir)), encoders
    ).select(*TRIAL_COLUMNS, "z")


def whole_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each accepted trial with ``n_samples`` and its full-length embedding ``z`` from the stored encoders."""
    settings = TrialSettings(viewing_seconds=None)
    prepared = filter_accepted(load_screened_trials(spark, data_dir, settings))
    encoded = encoding.encode_trials(
        prepared, load_trial_encoders(spark, data_dir), settings
    )
    return encoded.select(*TRIAL_COLUMNS, "n_samples", "z")


def pooled_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sliced trial with ``n_slices`` and ``z``, the mean of its velocity slice embeddings."""
    encoders = load_encoders(read_table(spark, data_dir, "model_weights"), vel="vel")
    trials = load_sliceable_trials(spark, data_dir, VELOCITY_SLICES)
    return encoding.encode_sliced_trials(
        trials, encoders, VELOCITY_SLICES.slicing, VELOCITY_SLICES.rate
    )


def pca_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each accepted trial with ``z``, its position signal projected onto the top principal components."""
    prepared = filter_accepted(load_screened_trials(spark, data_dir))
    return encoding.add_pca_features(
        prepared, ["pos"], TrialSettings(), PCA_FEATURES
    ).select(*TRIAL_COLUMNS, "z")


def trial_representations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one embedding per trial using the stored velocity and position encoders."""
    return load_encoded_trials(spark, data_dir, load_trial_encoders(spark, data_dir))


def full_length_representations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one embedding per trial over its full viewing time, without padding."""
    return whole_trials(spark, data_dir).select("trial_id", "corpus", "n_samples", "z")


def slice_pooled_representations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one embedding per trial by mean pooling over its overlapping velocity slices."""
    return pooled_trials(spark, data_dir).select("trial_id", "corpus", "n_slices", "z")


def causal_multiscale_representations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one embedding per trial using the causal encoder, whose multiscale head combines two scales."""
    weights = read_table(spark, data_dir, "model_weights")
    encoders = load_encoders(
        weights, Architecture(heads="multiscale", causal=True), vel="multi"
    )
    return load_encoded_trials(spark, data_dir, encoders).select(
        "trial_id", "corpus", "z"
    )


def latent_dimension_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and standard deviation of each trial embedding dimension to detect dead or dominant ones."""
    encoders = load_trial_encoders(spark, data_dir)
    return compute_latent_statistics(
        load_encoded_trials(spark, data_dir, encoders)
    ).select(
        "dim",
        encoding.feature_group_name(col("dim"), encoding.feature_groups(encoders)),
        col("n").alias("n_trials"),
        *("z_mean", "z_std", "mean_of_means", "mean_of_stds"),
    )


def slice_reconstruction_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the stored velocity autoencoder's squared reconstruction error per slice, plus the overall mean."""
    autoencoder = Autoencoder(
        *load_tensors(read_table(spark, data_dir, "model_weights"), "vel")
    )
    loss = encoding.reconstruction_loss(autoencoder, array(*VELOCITY_SLICES.channels))
    losses = materialize(
        trial_slices(spark, data_dir).select(*SLICE_KEY, "corpus", loss.alias("loss"))
    )
    return losses.withColumn("mean_loss", losses.agg(avg("loss")).scalar())


def signal_pca_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract PCA features from each trial's position signal as an alternative to using an encoder."""
    return pca_trials(spark, data_dir).selectExpr("trial_id", "corpus", "z AS features")


def signal_pca_reconstruction_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the reconstruction error of the position signals by number of principal components."""
    scatter = encoding.compute_signal_scatter(
        filter_accepted(load_screened_trials(spark, data_dir)), ["pos"], TrialSettings()
    )
    return pca.reconstruction_losses(
        spark, scatter, PCA_LOSS_COMPONENTS
    ).withColumnRenamed("n", "n_trials")
