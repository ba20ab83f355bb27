"""Naive NumPy reference implementations of logic that SQL cannot express. They share no code with the library."""

from functools import cache

import numpy as np
import pyarrow.parquet as pq


@cache
def read(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def load_model_weights(data_dir: str, model: str) -> dict[str, np.ndarray]:
    return {
        row["tensor"].partition(".")[2]: np.reshape(row["cells"], row["shape"])
        for row in read(data_dir, "model_weights")
        if row["tensor"].startswith(f"{model}.")
    }


def interpolate_missing(values: list) -> np.ndarray:
    values = np.array(values, float)
    finite_idx = np.flatnonzero(np.isfinite(values))
    return np.interp(range(len(values)), finite_idx, values[finite_idx])


def spline_resample(values: np.ndarray, factor: int) -> np.ndarray:
    """Upsample with a not-a-knot cubic spline in Hermite form, solving for the slopes by Gaussian elimination."""
    n, dy = len(values), np.diff(values)
    lower = np.r_[0, np.ones(n - 2), 2]
    diagonal = np.r_[1, np.full(n - 2, 4.0), 1]
    upper = np.r_[2, np.ones(n - 2), 0]
    slopes = np.r_[
        (5 * dy[0] + dy[1]) / 2, 3 * (dy[1:] + dy[:-1]), (dy[-2] + 5 * dy[-1]) / 2
    ]
    for i in range(1, n):
        diagonal[i] -= lower[i] / diagonal[i - 1] * upper[i - 1]
        slopes[i] -= lower[i] / diagonal[i - 1] * slopes[i - 1]
    slopes[-1] /= diagonal[-1]
    for i in reversed(range(n - 1)):
        slopes[i] = (slopes[i] - upper[i] * slopes[i + 1]) / diagonal[i]
    x_new = np.arange((n - 1) * factor + 1) / factor
    i = np.minimum(x_new.astype(int), n - 2)
    u = x_new - i
    return (
        values[i]
        + dy[i] * u * u * (3 - 2 * u)
        + slopes[i] * u * (1 - u) ** 2
        - slopes[i + 1] * u * u * (1 - u)
    )


def positions(
    trial: dict, corpus: dict | None, rate: int, seconds: int | None, clip_upper: bool
) -> np.ndarray | None:
    if corpus is None or len(trial["x"]) != len(trial["y"]):
        return None
    hz, axes = corpus["hz"], []
    for raw, max_px in (
        (trial["x"], corpus.get("screen_w") or 1280),
        (trial["y"], corpus.get("screen_h") or 1024),
    ):
        values = np.array(raw[: seconds and seconds * hz], float)
        finite = np.isfinite(values)
        if not finite.any() or (rate - hz > 10 and len(values) < 4):
            return None
        values[finite & (values < 0)] = 0
        if clip_upper:
            values[finite & (values > max_px)] = max_px
        values = interpolate_missing(values) * 35 / (corpus.get("px_per_dva") or 35)
        if hz - rate > 10:
            values = values[:: hz // rate]
        axes.append(spline_resample(values, rate // hz) if rate - hz > 10 else values)
    return None if seconds and len(axes[0]) > seconds * rate else np.array(axes)


def pad_signal(signal: np.ndarray, length: int | None) -> np.ndarray:
    return np.pad(signal, ((0, 0), (0, length - signal.shape[1]))) if length else signal


def prepare(
    trials: list[dict], corpora: list[dict], rate: int = 500, seconds: int | None = 2
) -> list[dict]:
    """Return the valid trials with ``n_samples``, ``pos`` and ``vel`` added."""
    by_name = {corpus["corpus"]: corpus for corpus in corpora}
    prepared = []
    for trial in trials:
        clipped, unclipped = (
            positions(trial, by_name.get(trial["corpus"]), rate, seconds, clip)
            for clip in (True, False)
        )
        if clipped is not None:
            length = seconds and seconds * rate
            pos = pad_signal(clipped, length)
            vel = pad_signal(abs(np.diff(unclipped)) * rate / 1000, length)
            prepared.append(
                {**trial, "n_samples": clipped.shape[1], "pos": pos, "vel": vel}
            )
    return prepared


@cache
def prepared_trials(
    data_dir: str, rate: int = 500, seconds: int | None = 2
) -> list[dict]:
    return prepare(read(data_dir, "trials"), read(data_dir, "corpora"), rate, seconds)


def slice_signal(signal: np.ndarray, length: int, stride: int) -> dict[int, np.ndarray]:
    segments = {
        start: signal[:, start : start + length]
        for start in range(0, signal.shape[1] + 1, stride)
    }
    return {
        start: segment
        for start, segment in segments.items()
        if start == 0 or 2 * segment.shape[1] >= length
    }


def _conv(
    model: dict, name: str, signal: np.ndarray, dilation: int, center: int
) -> np.ndarray:
    padded = np.pad(signal, ((0, 0), (128, 128)))
    weight = model[f"{name}.weight"]
    taps = [
        np.roll(padded, (center - k) * dilation, axis=1)[:, 128:-128]
        for k in range(weight.shape[2])
    ]
    return model[f"{name}.bias"][:, None] + sum(
        weight[:, :, k] @ tap for k, tap in enumerate(taps)
    )


def _relu_norm(model: dict, name: str, values: np.ndarray) -> np.ndarray:
    values = np.maximum(values, 0)
    if f"{name}.mean" not in model:
        return values
    mean, var, weight, bias = (
        model[f"{name}.{kind}"] for kind in ("mean", "var", "weight", "bias")
    )
    return ((values.T - mean) / np.sqrt(var + 1e-5) * weight + bias).T


def _block_outputs(
    model: dict, prefix: str, signal: np.ndarray, causal: bool, conditioning: dict
) -> list[np.ndarray]:
    outputs = [signal]
    for block_no, dilations in enumerate([(1, 1), (2, 4), (8, 16), (32, 64)], start=1):
        name, signal = f"{prefix}{block_no}", outputs[-1]
        hidden = _conv(
            model, f"{name}.conv1", signal, dilations[0], 1 + causal
        ) + conditioning.get(name, 0)
        hidden = _conv(
            model,
            f"{name}.conv2",
            _relu_norm(model, f"{name}.bn1", hidden),
            dilations[1],
            1 + causal,
        )
        outputs.append(
            _relu_norm(
                model,
                f"{name}.bn2",
                hidden + _conv(model, f"{name}.skip", signal, 1, 0),
            )
        )
    return outputs


def encode(
    model: dict, signal: np.ndarray, heads: str = "hierarchical", causal: bool = False
) -> np.ndarray:
    pooled = [
        output.mean(axis=1)
        for output in _block_outputs(model, "enc", np.array(signal), causal, {})
    ]

    def apply_head(name: str, values: np.ndarray) -> np.ndarray:
        return _relu_norm(
            model,
            f"{name}.bn",
            model[f"{name}.linear.weight"] @ values + model[f"{name}.linear.bias"],
        )

    if heads == "hierarchical":
        return np.r_[apply_head("head2", pooled[4]), apply_head("head1", pooled[2])]
    return apply_head(
        "head1", np.r_[pooled[2], pooled[4]] if heads == "multiscale" else pooled[4]
    )


def compute_logits(model: dict, signal: np.ndarray) -> np.ndarray:
    pooled = _block_outputs(model, "enc", np.array(signal), False, {})[-1].mean(axis=1)
    return model["out.linear.weight"] @ pooled + model["out.linear.bias"]


def reconstruct(
    model: dict, signal: np.ndarray, decoder_input: np.ndarray | None = None
) -> np.ndarray:
    latents = dict(zip(("dec1", "dec3"), np.split(encode(model, signal), 2)))
    conditioning = {
        name: (model[f"{name}.proj.weight"] @ z + model[f"{name}.proj.bias"])[:, None]
        for name, z in latents.items()
    }
    return _block_outputs(
        model,
        "dec",
        signal if decoder_input is None else decoder_input,
        True,
        conditioning,
    )[-1]


def reconstruction_loss(
    model: dict, signal: np.ndarray, decoder_input: np.ndarray | None = None
) -> float:
    return float(np.square(reconstruct(model, signal, decoder_input) - signal).sum())


def batch_norm_statistics(model: dict, signals: list[np.ndarray]) -> dict[str, tuple]:
    """Return the count, mean and sample variance of each batch norm layer's input, with all signals in one batch."""
    model, stats = dict(model), {}

    def normalize(name: str, batch: list[np.ndarray]) -> list[np.ndarray]:
        if f"{name}.mean" in model:
            values = np.maximum(np.column_stack(batch), 0)
            model[f"{name}.mean"], model[f"{name}.var"] = values.mean(
                axis=1
            ), values.var(axis=1)
            stats[name] = (
                values.shape[1],
                values.mean(axis=1),
                values.var(axis=1, ddof=1),
            )
        return [_relu_norm(model, name, values) for values in batch]

    def apply_linear(name: str, batch: list[np.ndarray]) -> list[np.ndarray]:
        return [
            model[f"{name}.weight"] @ values + model[f"{name}.bias"] for values in batch
        ]

    conditioning = {}
    for prefix, center in (("enc", 1), ("dec", 2)):
        batch = signals
        for block_no, (dilation1, dilation2) in enumerate(
            [(1, 1), (2, 4), (8, 16), (32, 64)], start=1
        ):
            name = f"{prefix}{block_no}"
            biases = conditioning.get(name, np.zeros((len(batch), 1)))
            hidden = [
                _conv(model, f"{name}.conv1", x, dilation1, center) + b[:, None]
                for x, b in zip(batch, biases)
            ]
            hidden = [
                _conv(model, f"{name}.conv2", x, dilation2, center)
                for x in normalize(f"{name}.bn1", hidden)
            ]
            batch = normalize(
                f"{name}.bn2",
                [
                    h + _conv(model, f"{name}.skip", x, 1, 0)
                    for h, x in zip(hidden, batch)
                ],
            )
            if name in ("enc2", "enc4"):
                head, decoder_block = (
                    ("head1", "dec3") if name == "enc2" else ("head2", "dec1")
                )
                latents = normalize(
                    f"{head}.bn",
                    apply_linear(f"{head}.linear", [x.mean(axis=1) for x in batch]),
                )
                conditioning[decoder_block] = apply_linear(
                    f"{decoder_block}.proj", latents
                )
    return stats


def silhouette_scores(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    _, cluster_ids, sizes = np.unique(labels, return_inverse=True, return_counts=True)
    scores = []
    for point, cluster in zip(points, cluster_ids):
        distance_sums = np.bincount(cluster_ids, np.hypot(*(points - point).T))
        a = distance_sums[cluster] / max(sizes[cluster] - 1, 1)
        b = np.delete(distance_sums / sizes, cluster).min()
        scores.append(
            (b - a) / max(a, b) if sizes[cluster] > 1 and max(a, b) > 0 else 0
        )
    return np.array(scores)


def fit_svm(features: np.ndarray, signs: np.ndarray, costs: np.ndarray) -> np.ndarray:
    """Solve for the exact linear SVM weights and intercept with a primal-dual interior-point method."""
    basis = np.linalg.qr(features.T).Q
    design = np.column_stack([features @ basis, np.ones(len(signs))]) * signs[:, None]
    penalty = np.r_[np.ones(basis.shape[1]), 1e-12]
    weights = np.zeros(len(penalty))
    alpha = costs / 2
    beta = costs / 2
    surplus = np.ones(len(signs))
    slack = np.full(len(signs), 2.0)
    while (duality_gap := alpha @ surplus + beta @ slack) > 1e-7 * (
        penalty @ weights**2 / 2 + costs @ slack
    ):
        mu = 0.075 * duality_gap / len(signs)
        scaling = 1 / (slack / beta + surplus / alpha)
        residual = 1 - design @ weights - mu / beta + mu / alpha
        hessian = np.diag(penalty) + design.T * scaling @ design
        weight_step = np.linalg.solve(
            hessian, design.T @ (alpha + scaling * residual) - penalty * weights
        )
        alpha_step = scaling * (residual - design @ weight_step)
        variables = np.array([alpha, beta, surplus, slack])
        new_slacks = (mu - surplus * alpha_step) / alpha, (
            mu + slack * alpha_step
        ) / beta
        steps = (
            np.array([alpha + alpha_step, beta - alpha_step, *new_slacks]) - variables
        )
        step_size = 0.99 / max((-steps / variables).max(), 0.99)
        weights, (alpha, beta, surplus, slack) = (
            weights + step_size * weight_step,
            variables + step_size * steps,
        )
    return np.r_[basis @ weights[:-1], weights[-1]]


def svm_objective(
    features: np.ndarray, signs: np.ndarray, costs: np.ndarray, weights: np.ndarray
) -> float:
    return weights[:-1] @ weights[:-1] / 2 + costs @ np.maximum(
        1 - signs * (features @ weights[:-1] + weights[-1]), 0
    )


def standardize(values: np.ndarray, reference: np.ndarray) -> np.ndarray:
    return (values - reference.mean(axis=0)) / np.where(
        np.ptp(reference, axis=0) > 0, reference.std(axis=0), 1
    )


def fit_one_vs_rest(features: np.ndarray, labels: np.ndarray, c: float) -> np.ndarray:
    """Fit an exact, class-balanced one-vs-rest SVM and return the weights and intercept for each class."""
    features, (classes, class_idx, counts) = standardize(features, features), np.unique(
        labels, False, True, True
    )
    costs = c * len(labels) / (len(classes) * counts[class_idx])
    return np.array(
        [
            fit_svm(features, np.where(labels == label, 1.0, -1.0), costs)
            for label in classes
        ]
    )


def pairwise_coefficients(
    features: np.ndarray, labels: np.ndarray, c: float
) -> np.ndarray:
    """Return the mean coefficients of exact, class-balanced one-vs-one SVMs.

    The first label of each sorted pair is the positive class, except in the binary case, where the second is.
    """
    features, (classes, class_idx, counts) = standardize(features, features), np.unique(
        labels, False, True, True
    )
    costs = c * len(labels) / (len(classes) * counts[class_idx])
    weights = []
    for pos_class, neg_class in zip(*np.triu_indices(len(classes), 1)):
        mask = np.isin(class_idx, [pos_class, neg_class])
        weights.append(
            fit_svm(
                features[mask],
                np.where(class_idx[mask] == pos_class, 1.0, -1.0),
                costs[mask],
            )[:-1]
        )
    return np.mean(weights, axis=0) if len(classes) > 2 else -weights[0]


def fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, c: float
) -> np.ndarray:
    """Fit a class-balanced multinomial model with damped Newton steps and return each class's weights and intercept."""
    features, (classes, class_idx, counts) = standardize(features, features), np.unique(
        labels, False, True, True
    )
    basis = np.linalg.qr(features.T).Q
    costs = c * len(labels) / (len(classes) * counts[class_idx])
    design = np.column_stack([features @ basis, np.ones(len(labels))])
    targets = np.eye(len(classes))[class_idx]
    penalty = np.tile(np.r_[np.ones(basis.shape[1]), 1e-9], (len(classes), 1))
    weights, step = np.zeros_like(penalty), np.inf
    while np.abs(step).max() > 1e-4:
        logits = design @ weights.T
        probs = np.exp(logits - np.logaddexp.reduce(logits, axis=1, keepdims=True))
        gradient = penalty * weights + (costs[:, None] * (probs - targets)).T @ design
        logit_hessians = (
            costs[:, None, None]
            * probs[:, :, None]
            * (np.eye(len(classes)) - probs[:, None, :])
        )
        hessian = np.einsum(
            "nab,ni,nj->aibj", logit_hessians, design, design, optimize=True
        ).reshape(weights.size, -1)
        step = np.linalg.solve(
            hessian + np.diag(penalty.ravel()), gradient.ravel()
        ).reshape(weights.shape)
        weights -= step / max(np.abs(design @ step.T).max() / 3, 1)
    return np.column_stack([weights[:, :-1] @ basis.T, weights[:, -1]])


def _tree_votes(
    x_train, weights, x_test, depth: int, gains: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Fit a decision tree and return its class probabilities for ``x_test``, updating ``gains`` in place.

    ``weights`` has one column per class. Every split threshold of the sampled features is evaluated.
    """
    total = weights.sum(axis=0)
    votes = np.tile(total / total.sum(), (len(x_test), 1))
    if not depth or np.count_nonzero(total) == 1:
        return votes
    dims = rng.permutation(len(gains))[: int(len(gains) ** 0.5)]
    values = np.sort(x_train[:, dims], axis=0)
    left = weights[x_train[:, dims].argsort(axis=0)].cumsum(axis=0)[:-1]
    purities = [
        np.vecdot(node, node) / node.sum(axis=-1)
        for node in (left, total - left, total)
    ]
    split_gains = (purities[0] + purities[1] - purities[2]) * (
        np.diff(values, axis=0) > 0
    )
    split_idx, column = np.unravel_index(split_gains.argmax(), split_gains.shape)
    if split_gains.max() > 1e-12:
        gains[dims[column]] += split_gains.max()
        for compare in (np.less_equal, np.greater):
            train, test = (
                compare(x[:, dims[column]], values[split_idx:, column][:2].mean())
                for x in (x_train, x_test)
            )
            votes[test] = _tree_votes(
                x_train[train], weights[train], x_test[test], depth - 1, gains, rng
            )
    return votes


def fit_predict_random_forest(
    x_train: np.ndarray,
    y_train: np.ndarray,
    x_test: np.ndarray,
    depth: int,
    n_trees: int = 100,
) -> tuple:
    """Fit class-balanced Gini trees on bootstrap samples and return the predictions and feature importances."""
    rng, (classes, class_idx, counts) = np.random.default_rng(0), np.unique(
        y_train, False, True, True
    )
    weights = (np.eye(len(classes)) / counts)[class_idx]
    votes = 0
    gains = np.zeros((n_trees, x_train.shape[1]))
    for tree_gains, bootstrap_idx in zip(
        gains, rng.integers(len(y_train), size=(n_trees, len(y_train)))
    ):
        votes += _tree_votes(
            x_train[bootstrap_idx],
            weights[bootstrap_idx],
            x_test,
            depth,
            tree_gains,
            rng,
        )
    gains = gains[gains.any(axis=1)]
    return classes[votes.argmax(axis=1)], (
        gains / gains.sum(axis=1, keepdims=True)
    ).mean(axis=0)


def classify(
    x_train: np.ndarray, y_train: np.ndarray, x_test: np.ndarray, c: float
) -> np.ndarray:
    weights = fit_one_vs_rest(x_train, y_train, c)
    return np.unique(y_train)[
        (standardize(x_test, x_train) @ weights[:, :-1].T + weights[:, -1]).argmax(
            axis=1
        )
    ]


def assign_folds(labels: np.ndarray, n_folds: int) -> np.ndarray:
    fold_ids = np.zeros(len(labels), int)
    for label in set(labels):
        class_size = (labels == label).sum()
        fold_ids[labels == label] = np.arange(class_size) * n_folds // class_size
    return fold_ids


def fold_accuracies(
    features: np.ndarray, labels: np.ndarray, n_folds: int, c: float
) -> list[float]:
    test_masks = [assign_folds(labels, n_folds) == fold for fold in range(n_folds)]
    return [
        (
            classify(features[~mask], labels[~mask], features[mask], c) == labels[mask]
        ).mean()
        for mask in test_masks
    ]
