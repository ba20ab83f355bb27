"""NumPy interpolation along a single signal axis, which Spark's built-in array functions do not support."""

import numpy as np

MIN_SPLINE_SAMPLES = 4


def fill_gaps(values: np.ndarray, limit: int | None = None) -> np.ndarray:
    """Fill non-finite values by linear interpolation. Leading and trailing gaps take the nearest finite value.

    If ``limit`` is set, only that many samples of each gap are interpolated and the rest are forward-filled.
    """
    is_valid = np.isfinite(values)
    if is_valid.all():
        return values
    valid_idx = np.flatnonzero(is_valid)
    gap_idx = np.flatnonzero(~is_valid)
    interp_idx = (
        gap_idx
        if limit is None
        else np.minimum(gap_idx, valid_idx[valid_idx.searchsorted(gap_idx) - 1] + limit)
    )
    filled = values.copy()
    filled[gap_idx] = np.interp(interp_idx, valid_idx, values[valid_idx])
    return filled


def spline_upsample(values: np.ndarray, factor: int) -> np.ndarray:
    """Upsample by ``factor`` with a not-a-knot cubic spline. Requires at least four evenly spaced values."""
    second_derivatives = _solve_second_derivatives(values)
    right_weights = np.arange(factor) / factor
    left_weights = 1 - right_weights
    segments = (
        values[:-1, None]
        + np.outer(np.diff(values), right_weights)
        + np.outer(second_derivatives[:-1], (left_weights**3 - left_weights) / 6)
        + np.outer(second_derivatives[1:], (right_weights**3 - right_weights) / 6)
    )
    return np.append(segments.ravel(), values[-1])


def _solve_second_derivatives(values: np.ndarray) -> np.ndarray:
    """Solve m[i-1] + 4 m[i] + m[i+1] = 6 * (second difference at i) for the spline's second derivatives m.

    The not-a-knot boundary conditions fix m at the second and second-to-last samples. The remaining system is
    tridiagonal Toeplitz, so an FFT of its odd extension solves it without looping over the samples.
    """
    interior = np.diff(values, 2)
    n_unknowns = len(interior) - 2
    if n_unknowns:
        rhs = 6 * interior[1:-1]
        rhs[0] -= interior[0]
        rhs[-1] -= interior[-1]
        spectrum = np.fft.rfft(np.concatenate([[0], rhs, [0], -rhs[::-1]]))
        eigenvalues = 4 + 2 * np.cos(np.linspace(0, np.pi, n_unknowns + 2))
        interior[1:-1] = np.fft.irfft(spectrum / eigenvalues)[1 : n_unknowns + 1]
    return np.concatenate(
        [[2 * interior[0] - interior[1]], interior, [2 * interior[-1] - interior[-2]]]
    )


def compute_speed(positions: np.ndarray, rate: int) -> np.ndarray:
    """Compute absolute displacement per millisecond from positions sampled at ``rate`` Hz. Returns one fewer value."""
    return np.abs(np.diff(positions)) / (1000 / rate)


def zero_pad_numpy(values: np.ndarray, length: int) -> np.ndarray:
    """Right-pad the array with zeros to ``length``."""
    return np.concatenate([values, np.zeros(length - len(values))])
