from functools import cache

import numpy as np
import pytest

from sigwin.plans import representations
from tests import brute_force
from tests.comparing import assert_same_rows, collect_by_key, collect_rows

TOLERANCE = 1e-4


@cache
def model(data_dir, name):
    return brute_force.load_model_weights(data_dir, name)


def concatenated_embedding(data_dir, trial):
    return np.concatenate(
        [
            brute_force.encode(model(data_dir, signal), trial[signal])
            for signal in ("vel", "pos")
        ]
    )


def velocity_slices(data_dir):
    high_rate_corpora = {
        row["corpus"]
        for row in brute_force.read(data_dir, "corpora")
        if row["hz_band"] >= 500
    }
    for trial in brute_force.prepared_trials(data_dir, seconds=None):
        if trial["corpus"] in high_rate_corpora:
            slices = brute_force.slice_signal(trial["vel"], 1000, 200)
            yield trial, {
                start: brute_force.pad_signal(signal, 1000)
                for start, signal in slices.items()
            }


def select_fields(trial, *names, **extra_fields):
    return {name: trial[name] for name in names} | extra_fields


def test_trial_representations_and_dimension_stats(spark, data_dir):
    expected = [
        select_fields(
            trial,
            "trial_id",
            "corpus",
            "subj",
            "stim",
            "task",
            z=concatenated_embedding(data_dir, trial),
        )
        for trial in brute_force.prepared_trials(data_dir)
    ]
    assert_same_rows(
        representations.trial_representations(spark, data_dir), expected, TOLERANCE
    )

    z = np.array([row["z"] for row in expected])
    overall_stats = {"mean_of_means": z.mean(), "mean_of_stds": z.std(axis=0).mean()}
    feature_groups = np.repeat(["vel-2", "vel-1", "pos-2", "pos-1"], 64)
    expected_stats = [
        {
            "dim": dim,
            "feature_group": feature_groups[dim],
            "n_trials": len(z),
            "z_mean": values.mean(),
            "z_std": values.std(),
        }
        | overall_stats
        for dim, values in enumerate(z.T)
    ]
    assert_same_rows(
        representations.latent_dimension_stats(spark, data_dir),
        expected_stats,
        TOLERANCE,
    )


def test_trials_are_encoded_at_full_length(spark, data_dir):
    expected = [
        select_fields(
            trial,
            "trial_id",
            "corpus",
            "n_samples",
            z=concatenated_embedding(data_dir, trial),
        )
        for trial in brute_force.prepared_trials(data_dir, seconds=None)
        if trial["n_samples"] > 1
    ]
    assert_same_rows(
        representations.full_length_representations(spark, data_dir),
        expected,
        TOLERANCE,
    )


def test_causal_multiscale_representations(spark, data_dir):
    expected = [
        select_fields(
            trial,
            "trial_id",
            "corpus",
            z=brute_force.encode(
                model(data_dir, "multi"), trial["vel"], "multiscale", True
            ),
        )
        for trial in brute_force.prepared_trials(data_dir)
    ]
    assert_same_rows(
        representations.causal_multiscale_representations(spark, data_dir),
        expected,
        TOLERANCE,
    )


def test_pooled_vectors_are_the_mean_over_slices(spark, data_dir):
    expected = []
    for trial, slices in velocity_slices(data_dir):
        vectors = [
            brute_force.encode(model(data_dir, "vel"), signal)
            for signal in slices.values()
        ]
        expected.append(
            select_fields(
                trial,
                "trial_id",
                "corpus",
                n_slices=len(slices),
                z=np.mean(vectors, axis=0),
            )
        )
    assert_same_rows(
        representations.slice_pooled_representations(spark, data_dir),
        expected,
        TOLERANCE,
    )


def test_reconstruction_losses(spark, data_dir):
    expected = [
        {
            "trial_id": trial["trial_id"],
            "slice_start": start,
            "corpus": trial["corpus"],
            "loss": brute_force.reconstruction_loss(model(data_dir, "vel"), signal),
        }
        for trial, slices in velocity_slices(data_dir)
        for start, signal in slices.items()
    ]
    overall_stats = {"mean_loss": np.mean([row["loss"] for row in expected])}
    assert_same_rows(
        representations.slice_reconstruction_loss(spark, data_dir),
        [row | overall_stats for row in expected],
        TOLERANCE,
    )


@pytest.fixture(scope="module")
def signal_svd(data_dir):
    signals = np.array(
        [trial["pos"].ravel() for trial in brute_force.prepared_trials(data_dir)]
    )
    return np.linalg.svd(signals - signals.mean(axis=0), full_matrices=False)


def test_pca_features_match_truncated_svd(spark, data_dir, signal_svd):
    actual = collect_by_key(
        representations.signal_pca_features(spark, data_dir), "trial_id"
    )
    features = np.array(
        [
            actual.pop(trial["trial_id"])["features"]
            for trial in brute_force.prepared_trials(data_dir)
        ]
    )
    expected = (signal_svd.U * signal_svd.S)[:, :16]
    np.testing.assert_allclose(
        features * np.sign((features * expected).sum(axis=0)), expected, atol=1e-5
    )
    assert not actual


def test_pca_loss_equals_variance_of_discarded_components(spark, data_dir, signal_svd):
    n = len(signal_svd.U)
    expected = [
        {
            "n_components": n_components,
            "n_trials": n,
            "mean_loss": np.square(signal_svd.S[n_components:]).sum() / n,
        }
        for n_components in (0, 2, 4, 8, 16, 32, 64, 128)
    ]
    assert_same_rows(
        collect_rows(representations.signal_pca_reconstruction_loss(spark, data_dir)),
        expected,
        1e-5,
    )
