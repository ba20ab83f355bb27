"""Score text quality with a positive-unlabelled (PU) classifier, which needs no negative examples.

Trusted documents are the positives, and the whole corpus is unlabelled: a mixture of high- and low-quality text.

1. A first model separates trusted from unlabelled text. Only positives score above a high enough threshold, so the
   ratio of the unlabelled and trusted fractions above it estimates the *class prior*, the fraction of positives in the
   corpus (Garg et al., 2021).
2. Given the prior, the loss on the unobserved negatives is the loss on the corpus minus the loss on its positives. The
   classifier minimises this unbiased risk estimate, with the difference clamped at zero (Kiryo et al., 2017).

The model uses surface features rather than vocabulary, so it applies to any language with space-delimited words.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    floor,
    lit,
    size,
    stddev_pop,
    struct,
    tanh,
)

from sigwin.functions.arrow import from_matrix, to_matrix
from sigwin.llm.batches import map_texts
from sigwin.llm.descent import run_adagrad, hash_sample, sigmoid
from sigwin.llm.documents import prepare_join_side
from sigwin.llm.words import RollingHash, TokenizedTexts
from sigwin.runtime import materialize

_LETTER, _CAPITAL, _DIGIT, _SPACE, _LINE_BREAK, _PUNCTUATION, _SYMBOL = range(7)
_PRIOR_BINS = 1000
_PRIOR_RISK = 0.1
_L2_PENALTY = 1e-4


def _classify_byte(character: bytes) -> int:
    if character.isspace():
        return _LINE_BREAK if character == b"\n" else _SPACE
    if character.isalnum():
        return (
            _CAPITAL
            if character.isupper()
            else _DIGIT if character.isdigit() else _LETTER
        )
    return (
        _PUNCTUATION
        if character in b".,;:'\"()-"
        else _SYMBOL if character.isascii() else _LETTER
    )


_BYTE_CLASSES = bytes(_classify_byte(bytes([value])) for value in range(256))


def _count_duplicate_hashes(
    hashes: np.ndarray, text_ids: np.ndarray, n_texts: int
) -> np.ndarray:
    """Count the duplicate hashes within each text, excluding first occurrences."""
    keys = np.sort(text_ids.astype(np.int64) << 40 | (hashes >> 24).view(np.int64))
    return np.bincount(keys[1:][keys[1:] == keys[:-1]] >> 40, minlength=n_texts)


def extract_surface_features(words: TokenizedTexts) -> np.ndarray:
    """Return one row per text: log word count, log mean word length, and square roots of ten byte and word ratios."""
    classes = np.frombuffer(words.data.translate(_BYTE_CLASSES), np.uint8)
    class_counts = np.array(
        [
            np.bincount(part[:-1], minlength=7)
            for part in np.split(classes, words.text_offsets)[1:-1]
        ]
    )
    hashes = words.hashes()
    text_ids = words.text_numbers()
    n_texts = len(words.counts)
    bigram_starts = words.window_starts(2)
    trigram_starts = words.window_starts(3)
    word_counts = [
        class_counts[:, _LINE_BREAK],
        words.sum_by_text(words.ends - words.starts <= 3),
        words.sum_by_text(classes[words.starts] == _CAPITAL),
        np.bincount(
            text_ids[bigram_starts[hashes[bigram_starts] == hashes[bigram_starts + 1]]],
            minlength=n_texts,
        ),
        _count_duplicate_hashes(hashes, text_ids, n_texts),
        _count_duplicate_hashes(
            RollingHash(hashes).windows(3)[trigram_starts],
            text_ids[trigram_starts],
            n_texts,
        ),
    ]
    n_bytes = np.maximum(class_counts.sum(axis=1), 1)
    n_words = np.maximum(words.counts, 1)
    byte_ratios = (
        class_counts[:, [_CAPITAL, _DIGIT, _PUNCTUATION, _SYMBOL]] / n_bytes[:, None]
    )
    word_ratios = np.minimum(np.column_stack(word_counts) / n_words[:, None], 1)
    return np.column_stack(
        [
            np.log(n_words),
            np.log(n_bytes / n_words),
            np.sqrt(byte_ratios),
            np.sqrt(word_ratios),
        ]
    )


@dataclass(frozen=True)
class QualityModel:
    """A linear model over :func:`extract_surface_features`. An untrained model has no ``weights`` and predicts 0.5."""

    weights: np.ndarray | None
    intercept: float
    prior: float

    def score(self, text: Column | str) -> Column:
        """Return a score from 0 to 1, where 0.5 or more means high quality. Null texts and texts with no words score 0."""

        def score_batch(texts: pa.Array) -> pa.Array:
            words = TokenizedTexts(texts)
            margins = (
                0
                if self.weights is None
                else (extract_surface_features(words) * self.weights).sum(axis=1)
            )
            return pa.array(
                np.where(words.counts > 0, sigmoid(margins + self.intercept), 0.0)
            )

        return map_texts(score_batch, text, pa.float64())


def _fit_balanced_logistic(positives: np.ndarray, unlabelled: np.ndarray) -> np.ndarray:
    """Fit a class-balanced logistic regression on the two samples, with stronger regularisation for fewer positives."""
    l2_penalty = _L2_PENALTY + 5 / len(positives)

    def gradient(weights: np.ndarray) -> np.ndarray:
        positive_term = sigmoid(-(positives @ weights)) @ positives / len(positives)
        return (
            sigmoid(unlabelled @ weights) @ unlabelled / len(unlabelled)
            - positive_term
            + l2_penalty * weights
        )

    return run_adagrad(gradient, np.zeros(positives.shape[1]), 200, 0.3)


def minimise_non_negative_risk(
    positives: np.ndarray, unlabelled: np.ndarray, prior: float
) -> np.ndarray:
    """Return weights that minimise ``prior * P+ + max(0, U- - prior * P-)``. The last column is the bias term (all ones).

    ``P+``, ``P-`` and ``U-`` are the mean sigmoid losses of a sample when labelled positive (+) or negative (-).
    """

    def loss_and_gradient(
        sample: np.ndarray, weights: np.ndarray
    ) -> tuple[float, np.ndarray]:
        scores = sigmoid(sample @ weights)
        return scores.mean(), (scores * (1 - scores)) @ sample / len(sample)

    def gradient(weights: np.ndarray) -> np.ndarray:
        positive_loss, positive_grad = loss_and_gradient(positives, weights)
        unlabelled_loss, unlabelled_grad = loss_and_gradient(unlabelled, weights)
        grad = _L2_PENALTY * np.append(weights[:-1], 0) - prior * positive_grad
        if unlabelled_loss > prior * positive_loss:
            grad += unlabelled_grad - prior * positive_grad
        return grad

    return run_adagrad(gradient, np.zeros(positives.shape[1]), 400, 1.0)


def estimate_prior(scored: DataFrame) -> float:
    """Estimate the class prior from histograms of ``score`` (0 to 1) over all rows and over the ``trusted`` rows.

    Selects the threshold at which the ratio of the two tail fractions has the lowest upper confidence bound. Minimising
    over many thresholds biases the ratio downwards, which would discard good documents, so one standard error is added.
    """
    score_bin = floor((1 - col("score")) * _PRIOR_BINS)
    counts = np.zeros((2, _PRIOR_BINS + 1))
    for bin_index, *bin_counts in (
        scored.groupBy(score_bin).agg(count("*"), count_if("trusted")).collect()
    ):
        counts[:, bin_index] = bin_counts
    totals = counts.sum(axis=1)
    all_above, trusted_above = np.cumsum(counts, axis=1) / totals[:, None]
    error_bound = np.sqrt(math.log(4 / _PRIOR_RISK) / (2 * totals)).sum()
    best_bin = np.argmax(trusted_above / (all_above + error_bound))
    ratio = min(all_above[best_bin] / trusted_above[best_bin], 1)
    return float(min(ratio + math.sqrt(ratio * (1 - ratio) / totals[1]), 1))


def fit_quality_model(
    docs: DataFrame, trusted: DataFrame, max_examples: int = 50_000
) -> QualityModel:
    """Fit a quality model on ``docs``, using the documents whose ``doc_id`` is in ``trusted`` as positives.

    Weights are fitted on hash-based samples of at most ``max_examples`` trusted and ``max_examples`` unlabelled texts.
    Feature scaling and the class prior are computed from all rows. Null texts are treated as empty, duplicate rows each
    count, and a null id is never trusted. Returns an untrained model if no text is trusted, e.g. for an empty table.
    """
    features = map_texts(
        lambda texts: from_matrix(extract_surface_features(TokenizedTexts(texts))),
        "text",
        pa.list_(pa.float64()),
    )
    trusted_ids = prepare_join_side(
        trusted.select("doc_id").distinct().withColumn("trusted", lit(True)), 24
    )
    examples = materialize(
        docs.select("doc_id", features.alias("features"))
        .join(trusted_ids, "doc_id", "left")
        .fillna(False, "trusted")
    )
    n_rows, n_trusted, n_features = examples.agg(
        count("*"), count_if("trusted"), F.max(size("features"))
    ).first()
    if not n_trusted:
        return QualityModel(None, 0.0, 1.0)
    feature_cols = [col("features")[i] for i in range(n_features)]
    mean, std = np.reshape(
        examples.agg(*map(avg, feature_cols), *map(stddev_pop, feature_cols)).first(),
        (2, -1),
    ).round(9)
    # Floor the standard deviation so that near-constant features are not scaled up to match informative ones.
    std = np.maximum(std, 0.1)

    def sample_features(population: DataFrame, population_size: int) -> np.ndarray:
        sampled = hash_sample(
            population,
            struct("doc_id", "features"),
            population_size,
            2 * max_examples + 50,
            max_examples,
        )
        scaled = (
            to_matrix(sampled.select("features").toArrow()["features"]) - mean
        ) / std
        return np.column_stack([scaled, np.ones(len(scaled))])

    def unscale_weights(weights: np.ndarray) -> tuple[np.ndarray, float]:
        return weights[:-1] / std, float(weights[-1] - weights[:-1] @ (mean / std))

    positives = sample_features(examples.filter("trusted"), n_trusted)
    unlabelled = sample_features(examples, n_rows)
    weights, intercept = unscale_weights(_fit_balanced_logistic(positives, unlabelled))
    margin = (
        sum(feature * weight for feature, weight in zip(feature_cols, weights.tolist()))
        + intercept
    )
    prior = estimate_prior(
        examples.select("trusted", (0.5 + 0.5 * tanh(margin / 2)).alias("score"))
    )
    return QualityModel(
        *unscale_weights(minimise_non_negative_risk(positives, unlabelled, prior)),
        prior,
    )


def with_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add or replace the ``score`` column. Each score depends only on the row's full text.

    Null and empty texts score 0, long texts are not truncated, and an empty table returns no rows.
    """
    return docs.withColumn("score", model.score("text"))
