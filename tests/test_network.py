import tracemalloc

import numpy as np
import pytest
from pyspark import cloudpickle

from sigwin.learning.network import Architecture, Autoencoder, Encoder
from sigwin.operators.encoding import feature_groups
from sigwin.sources.tables import read_table
from sigwin.sources.weights import (
    MissingWeightsError,
    load_encoders,
    load_tensors,
    to_weights_dataframe,
)
from tests import brute_force
from tests.comparing import is_close


def random_velocities(steps, seed=0):
    return np.random.default_rng(seed).exponential(0.5, (2, steps)).astype(np.float32)


@pytest.fixture
def model(tiny_dir):
    """Load the autoencoder weights and negate some batch norm scales, since training can make them negative."""
    tensors = brute_force.load_model_weights(tiny_dir, "vel")
    for name in ("enc2.bn1.weight", "dec3.bn2.weight", "head1.bn.weight"):
        tensors[name][::3] *= -1
    return tensors


@pytest.mark.parametrize("steps", [1, 3, 64, 129, 2500, 3072, 7700])
def test_matches_reference_for_signals_shorter_and_longer_than_dilations(model, steps):
    signal = random_velocities(steps)
    assert is_close(Encoder(model)(signal), brute_force.encode(model, signal), 1e-4)
    assert Autoencoder(model).loss(signal) == pytest.approx(
        brute_force.reconstruction_loss(model, signal), rel=1e-4
    )


@pytest.mark.parametrize(
    ("name", "heads", "causal"),
    [("multi", "multiscale", True), ("vel", "single", False)],
)
def test_encoder_variants_match_reference(tiny_dir, name, heads, causal):
    tensors = brute_force.load_model_weights(tiny_dir, name)
    signal = random_velocities(4000)
    encoder = Encoder(tensors, Architecture(heads, causal))
    assert is_close(
        encoder(signal), brute_force.encode(tensors, signal, heads, causal), 1e-4
    )
    assert feature_groups({"vel": encoder}) == {"vel": range(len(encoder(signal)))}


def test_embedding_is_unaffected_by_previous_calls_or_pickling(model):
    encoder = Encoder(model)
    signal = random_velocities(200)
    expected = encoder(signal)
    for other_signal in (random_velocities(200, seed=1) * 1e6, random_velocities(90)):
        encoder(other_signal)
        assert np.array_equal(encoder(signal), expected)
    assert np.array_equal(
        cloudpickle.loads(cloudpickle.dumps(encoder))(signal), expected
    )


def test_encoder_reuses_buffers_across_signal_lengths(model):
    encoder = Encoder(model)
    signals = [
        random_velocities(steps) for steps in (3000, 1001, 1008, 17, 9000, 995, 2200)
    ]
    expected = [Encoder(model)(signal) for signal in signals]
    for signal in signals:
        encoder(np.full((2, signal.shape[1] + 1), np.nan))
        encoder(signal)
    tracemalloc.start()
    try:
        actual = [encoder(signal) for signal in signals]
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert np.array_equal(actual, expected) and peak_bytes < 300_000


def test_encoder_rejects_wrong_channel_count(model):
    with pytest.raises(ValueError):
        Encoder(model)(np.ones((1, 50)))


def test_every_gradient_matches_finite_differences(model):
    signal = random_velocities(150)
    input_signal = random_velocities(150, seed=1)
    rng = np.random.default_rng(2)
    autoencoder = Autoencoder(model)
    autoencoder.backpropagate(signal, input_signal)
    gradients = autoencoder.gradients()
    assert set(gradients) == {
        name for name in model if not name.endswith((".mean", ".var"))
    }
    for name, gradient in gradients.items():
        perturbation = rng.normal(0, 1e-7, gradient.shape)
        loss_plus, loss_minus = (
            brute_force.reconstruction_loss(
                model | {name: model[name] + step}, signal, input_signal
            )
            for step in (perturbation, -perturbation)
        )
        assert abs(
            (gradient * perturbation).sum() - (loss_plus - loss_minus) / 2
        ) <= 1e-10 * np.linalg.norm(gradient), name


def test_weights_round_trip_through_dataframe(spark, model):
    (loaded,) = load_tensors(to_weights_dataframe(spark, {"copy": model}), "copy")
    assert loaded.keys() == model.keys()
    assert all(np.array_equal(loaded[name], values) for name, values in model.items())


def test_missing_weights_error_names_model_or_tensor(spark, tiny_dir):
    weights_df = read_table(spark, tiny_dir, "model_weights")
    with pytest.raises(MissingWeightsError, match="no model acc"):
        load_encoders(weights_df, vel="acc")
    with pytest.raises(
        MissingWeightsError, match="'pos' lacks the tensor enc3.bn2.var"
    ):
        load_encoders(weights_df.filter("tensor != 'pos.enc3.bn2.var'"), pos="pos")
