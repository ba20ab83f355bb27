"""Hand-crafted features of raw signals, for supervised baselines that use no pretrained encoder."""

from collections.abc import Sequence

import numpy as np

# Quantiles of the signal values, followed by the lags (in samples) and quantiles of the lagged differences.
LEVEL_QUANTILES = (0.05, 0.25, 0.5, 0.75, 0.95)
CHANGE_LAGS = (1, 4, 16, 64)
CHANGE_QUANTILES = (0.25, 0.5, 0.75, 0.9, 0.97)

_MIN_CHANGE = 0.1


def _compute_channel_quantiles(
    channels: np.ndarray, quantiles: Sequence[float]
) -> np.ndarray:
    indices = (np.array(quantiles) * (channels.shape[1] - 1)).astype(int)
    return np.sort(channels, axis=1)[:, indices].ravel()


def describe_signal(channels: Sequence[np.ndarray]) -> np.ndarray:
    """Compute per-channel value quantiles and lagged-difference statistics, ignoring trailing zero padding.

    Short lags capture tremor and tracker noise; long lags capture saccade amplitude and rate. The differences span
    several orders of magnitude, so they are log-transformed.
    """
    signal = np.asarray(channels, np.float32)
    signal = signal[:, : np.flatnonzero(signal.any(axis=0)).max(initial=0) + 1]
    features = [_compute_channel_quantiles(signal, LEVEL_QUANTILES)]
    for lag in CHANGE_LAGS:
        diffs = (
            signal[:, lag:] - signal[:, :-lag]
            if lag < signal.shape[1]
            else np.zeros_like(signal)
        )
        log_magnitudes = np.log(np.abs(diffs) + _MIN_CHANGE)
        features += [
            _compute_channel_quantiles(log_magnitudes, CHANGE_QUANTILES),
            log_magnitudes.mean(axis=1),
        ]
    return np.concatenate(features)
