"""Detect personal data (PII) without labelled examples, using weak supervision (Ratner et al., 2016).

1. Regexes generate candidate spans, and regex, gazetteer and context labelers vote on each.
2. Spark counts the vote patterns across the corpus. Expectation-maximisation uses the agreement between labelers to
   estimate each labeler's reliability, and from that the probability that a candidate is personal data.
3. A logistic span classifier is trained on these soft labels, using the votes, span shape and context words as
   features. Each example is also trained on with its votes masked, so the model can score spans where all abstain.
"""

import re
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, inline, struct, xxhash64

from sigwin.functions.arrow import to_matrix
from sigwin.llm.batches import map_texts
from sigwin.llm.descent import run_adagrad, hash_sample, sigmoid
from sigwin.llm.pii_candidates import PREFILTERS, Candidate, find_candidates
from sigwin.llm.pii_labelers import LABELERS, Labeler, words_of
from sigwin.runtime import collect_bounded, materialize

MAX_VOTE_PATTERNS = 3**12

# Weight of a labeler's prior reliability (``trust``), in votes.
_PRIOR_PSEUDO_COUNT = 50
_FEATURE_BUCKETS = 1 << 16
_ABSTAIN_WEIGHT = 0.25
_L2_PENALTY = 2.0

_VOTED_CANDIDATES_TYPE = pa.list_(
    pa.struct(
        {
            "start": pa.int32(),
            "votes": pa.list_(pa.int8()),
            "features": pa.list_(pa.int32()),
        }
    )
)
_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "base": pa.bool_(),
            "probability": pa.float64(),
        }
    )
)


def _iter_candidates_by_text(texts: pa.Array) -> Iterator[list[Candidate]]:
    """Yield each text's candidates. Prefilters run in Arrow first, so Python only scans texts that may have a match."""
    prefilter_matches = zip(
        *(
            pc.match_substring_regex(texts, prefilter).to_pylist()
            for prefilter in PREFILTERS
        )
    )
    for i, flags in enumerate(prefilter_matches):
        yield (
            find_candidates(texts[i].as_py(), list(compress(PREFILTERS, flags)))
            if any(flags)
            else []
        )


def _collect_votes(candidate: Candidate, labelers: Sequence[Labeler]) -> list[int]:
    return [
        0 if (vote := labeler.vote(candidate)) is None else 1 if vote else -1
        for labeler in labelers
    ]


def _extract_features(candidate: Candidate) -> list[int]:
    """Hash the span's shape, first and last word, and context words into feature buckets, namespaced by kind."""
    shape = re.sub(r"[0-9]", "9", re.sub(r"[^\W\d_]+", "a", candidate.value))
    span_words, words_before, words_after = map(
        words_of, (candidate.value, candidate.before, candidate.after)
    )
    features = (
        shape,
        span_words[:1],
        span_words[-1:],
        words_before[-1:],
        words_before[-2:-1],
        words_after[:1],
    )
    return [
        zlib.crc32(f"{candidate.kind} {feature}".encode()) % _FEATURE_BUCKETS
        for feature in enumerate(features)
    ]


def _logit(reliabilities: np.ndarray) -> np.ndarray:
    return np.log(reliabilities / (1 - reliabilities))


def estimate_reliabilities(
    patterns: np.ndarray, counts: np.ndarray, priors: np.ndarray
) -> np.ndarray:
    """Estimate each labeler's accuracy when it votes, by expectation-maximisation over counted patterns of -1, 0 and 1.

    Labelers are assumed to make independent errors and to be no worse than chance. Single-vote patterns carry no
    information about reliability, so they are dropped; this only speeds up convergence.
    """
    has_multiple_votes = np.count_nonzero(patterns, axis=1) > 1
    patterns = patterns[has_multiple_votes]
    counts = counts[has_multiple_votes]
    reliabilities = priors
    previous = np.zeros_like(priors)
    while np.abs(reliabilities - previous).max() > 1e-7:
        posteriors = sigmoid(patterns @ _logit(reliabilities))
        expected_correct = (counts * posteriors) @ (patterns > 0) + (
            counts * (1 - posteriors)
        ) @ (patterns < 0)
        estimate = (expected_correct + _PRIOR_PSEUDO_COUNT * priors) / (
            counts @ (patterns != 0) + _PRIOR_PSEUDO_COUNT
        )
        previous = reliabilities
        reliabilities = np.clip(estimate, 0.5, 0.99)
    return reliabilities


def _fit_classifier(
    votes: np.ndarray, features: np.ndarray, log_odds: np.ndarray
) -> np.ndarray:
    """Return the feature bucket weights followed by the vote weights, the latter regularised towards ``log_odds``."""
    targets = sigmoid(votes @ log_odds)
    prior_weights = np.concatenate([np.zeros(_FEATURE_BUCKETS), log_odds])

    def gradient(weights: np.ndarray) -> np.ndarray:
        feature_logits = weights[features].sum(axis=1)
        errors = sigmoid(feature_logits + votes @ weights[_FEATURE_BUCKETS:]) - targets
        feature_errors = np.repeat(
            errors + _ABSTAIN_WEIGHT * (sigmoid(feature_logits) - targets),
            features.shape[1],
        )
        loss_gradient = np.concatenate(
            [
                np.bincount(features.ravel(), feature_errors, _FEATURE_BUCKETS),
                errors @ votes,
            ]
        )
        return loss_gradient + _L2_PENALTY * (weights - prior_weights)

    return run_adagrad(gradient, prior_weights, 150, 0.5)


@dataclass(frozen=True)
class PersonalDataModel:
    """A fitted model: the labelers, their estimated ``reliabilities``, and the span classifier's ``weights``."""

    labelers: Sequence[Labeler]
    reliabilities: np.ndarray
    weights: np.ndarray

    def _probability(self, candidate: Candidate) -> float:
        vote_logit = self.weights[_FEATURE_BUCKETS:] @ _collect_votes(
            candidate, self.labelers
        )
        return float(
            sigmoid(self.weights[_extract_features(candidate)].sum() + vote_logit)
        )

    def _accepted(self, candidates: list[Candidate], threshold: float) -> list[tuple]:
        """Return base spans and others that meet ``threshold``. If the latter overlap, keep the likelier, then earlier."""
        spans: list[tuple[Candidate, float]] = []
        for candidate in candidates:
            probability = self._probability(candidate)
            if not candidate.base and probability < threshold:
                continue
            if candidate.base or not spans or spans[-1][0].end <= candidate.start:
                spans.append((candidate, probability))
            elif probability > spans[-1][1]:
                spans[-1] = (candidate, probability)
        return [
            (span.kind, span.start, span.end, span.base, probability)
            for span, probability in spans
        ]

    def spans(self, text: Column | str, threshold: float = 0.6) -> Column:
        """Return spans (``kind``, ``start``, ``end``, ``base``, ``probability``), sorted by start and then kind."""

        def find_spans(texts: pa.Array) -> pa.Array:
            return pa.array(
                [
                    self._accepted(candidates, threshold)
                    for candidates in _iter_candidates_by_text(texts)
                ],
                _SPANS_TYPE,
            )

        return map_texts(find_spans, text, _SPANS_TYPE)

    def redacted(self, text: Column | str, threshold: float = 0.6) -> Column:
        """Replace each span, or each run of overlapping spans, with ``[KIND]``. Null text becomes an empty string."""

        def redact(texts: pa.Array) -> pa.Array:
            results = []
            for original, candidates in zip(
                texts.to_pylist(), _iter_candidates_by_text(texts)
            ):
                parts, cursor = [], 0
                for kind, start, end, *_ in self._accepted(candidates, threshold):
                    if start >= cursor:
                        parts += [original[cursor:start], f"[{kind.upper()}]"]
                    cursor = max(cursor, end)
                results.append("".join([*parts, original[cursor:]]))
            return pa.array(results, pa.string())

        return map_texts(redact, text, pa.string())


def fit_personal_data_model(
    docs: DataFrame, labelers: Sequence[Labeler] = LABELERS, max_examples: int = 50_000
) -> PersonalDataModel:
    """Fit a model on the unlabelled texts in ``docs``. The scan emits votes and hashed features, never personal data.

    Reliabilities are estimated from all candidates. The classifier is fitted on a hash-based sample of at most
    ``max_examples``, stratified equally by vote pattern. With no candidates, labelers keep their prior reliability.
    """

    def label_candidates(texts: pa.Array) -> pa.Array:
        rows = (
            [
                (c.start, _collect_votes(c, labelers), _extract_features(c))
                for c in candidates
            ]
            for candidates in _iter_candidates_by_text(texts)
        )
        return pa.array(rows, _VOTED_CANDIDATES_TYPE)

    votes_df = materialize(
        docs.select(
            xxhash64("doc_id").alias("document"),
            inline(map_texts(label_candidates, "text", _VOTED_CANDIDATES_TYPE)),
        )
    )
    pattern_counts_df = votes_df.groupBy("votes").count()
    pattern_counts = collect_bounded(
        pattern_counts_df, MAX_VOTE_PATTERNS, "patterns of votes"
    )
    priors = np.array([labeler.trust for labeler in labelers])
    if not pattern_counts:
        return PersonalDataModel(
            labelers,
            priors,
            np.concatenate([np.zeros(_FEATURE_BUCKETS), _logit(priors)]),
        )
    reliabilities = estimate_reliabilities(
        *map(np.array, zip(*sorted(pattern_counts))), priors
    )

    votes_with_counts_df = votes_df.join(broadcast(pattern_counts_df), "votes")
    sample_key = struct("document", "start", "features")
    sample = hash_sample(
        votes_with_counts_df,
        sample_key,
        col("count"),
        max_examples / len(pattern_counts) + 20,
        max_examples,
    ).toArrow()
    weights = _fit_classifier(
        to_matrix(sample["votes"]), to_matrix(sample["features"]), _logit(reliabilities)
    )
    return PersonalDataModel(labelers, reliabilities, weights)


def with_personal_data(docs: DataFrame, model: PersonalDataModel) -> DataFrame:
    """Add or replace the ``personal_data`` column, which holds each text's detected spans as code point offsets.

    Base spans are always included: e-mail addresses, IPv4 addresses, card numbers that pass the Luhn check, and
    international phone numbers. If other spans overlap and are equally likely, the earlier one is kept. Null and empty
    texts have no spans, and very long texts are scanned without truncation, in linear time. The result depends only on
    the text, so ids and duplicate rows need no special handling. Empty input returns no rows.
    """
    return docs.withColumn("personal_data", model.spans("text"))
