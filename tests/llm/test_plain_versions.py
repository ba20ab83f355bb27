"""Check the statistics used by the model-based operators against naive row-by-row reference implementations."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import arrays_zip

from sigwin.llm.language_id import fit_language_model, with_languages
from sigwin.llm.personal_data import _fit_classifier, estimate_reliabilities
from sigwin.llm.quality import estimate_prior, minimise_non_negative_risk
from sigwin.llm.secret_scan import with_secrets
from sigwin.runtime import create_small_dataframe
from tests.llm.corpus import make_documents_df, collect_sorted, generate_text


def non_negative_risk(weights, positives, unlabeled, prior):
    def mean_sigmoid_loss(sample, label):
        return sum(1 / (1 + math.exp(label * (row @ weights))) for row in sample) / len(
            sample
        )

    negative_class_risk = max(
        0, mean_sigmoid_loss(unlabeled, -1) - prior * mean_sigmoid_loss(positives, -1)
    )
    return (
        prior * mean_sigmoid_loss(positives, 1)
        + negative_class_risk
        + 1e-4 * weights[0] ** 2 / 2
    )


@pytest.mark.parametrize("prior", [0.6, 0.8])
def test_fitted_risk_is_no_worse_than_grid_search(prior):
    rng = np.random.default_rng(0)
    feature_values = rng.normal(1, 0.6, 40), np.append(
        rng.normal(1, 0.6, 36), rng.normal(-1.5, 0.6, 24)
    )
    samples = [
        np.column_stack([values, np.ones(len(values))]) for values in feature_values
    ]
    grid = [
        (slope, intercept)
        for slope in np.arange(-4, 16, 0.5)
        for intercept in np.arange(-6, 16, 0.5)
    ]
    min_grid_risk = min(
        non_negative_risk(np.array(weights), *samples, prior) for weights in grid
    )
    assert (
        non_negative_risk(minimise_non_negative_risk(*samples, prior), *samples, prior)
        < min_grid_risk + 0.005
    )


def test_histogram_prior_matches_exhaustive_threshold_search(spark):
    rng = random.Random(0)
    rows = [
        ((rng.randrange(400, 1000) + 0.5) / 1000, rng.random() < 0.3)
        for _ in range(700)
    ]
    rows += [((rng.randrange(500) + 0.5) / 1000, False) for _ in range(300)]
    samples = [score for score, _ in rows], [
        score for score, trusted in rows if trusted
    ]
    confidence_margin = sum(
        math.sqrt(math.log(40) / (2 * len(sample))) for sample in samples
    )
    pass_rates = [
        [np.mean(np.array(sample) >= threshold) for sample in samples]
        for threshold in set(samples[1])
    ]
    overall_rate, trusted_rate = min(
        pass_rates, key=lambda rates: (rates[0] + confidence_margin) / rates[1]
    )
    ratio = overall_rate / trusted_rate
    prior = estimate_prior(
        create_small_dataframe(spark, rows, "score double, trusted boolean")
    )
    assert prior == pytest.approx(
        ratio + math.sqrt(ratio * (1 - ratio) / len(samples[1]))
    )
    assert ratio == pytest.approx(0.7, abs=0.05)


def test_reliabilities_from_aggregated_votes_match_per_candidate_em():
    rng = np.random.default_rng(0)
    priors = np.array([0.8, 0.7, 0.7, 0.6])
    is_correct = rng.random((400, 4)) < [0.95, 0.8, 0.7, 0.6]
    has_vote = rng.random((400, 4)) < 0.7
    votes = rng.choice([-1, 1], (400, 1)) * np.where(is_correct, 1, -1) * has_vote
    expected = priors.tolist()
    for _ in range(200):
        correct_counts, vote_counts = (50 * priors).tolist(), [50] * 4
        for row in votes.tolist():
            observed_votes = [
                (labeler, vote) for labeler, vote in enumerate(row) if vote
            ]
            likelihoods = {
                label: math.prod(
                    expected[labeler] if vote == label else 1 - expected[labeler]
                    for labeler, vote in observed_votes
                )
                for label in (-1, 1)
            }
            for labeler, vote in observed_votes:
                correct_counts[labeler] += likelihoods[vote] / sum(likelihoods.values())
                vote_counts[labeler] += 1
        expected = [
            min(max(correct / total, 0.5), 0.99)
            for correct, total in zip(correct_counts, vote_counts)
        ]
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    assert estimate_reliabilities(patterns, counts, priors) == pytest.approx(
        expected, abs=1e-5
    )


def test_span_classifier_matches_ridge_logistic_regression_with_newton_solver():
    rng = np.random.default_rng(0)
    log_odds = np.array([2.5, 1.5, 0.8])
    true_labels = rng.choice([-1, 1], (300, 1))
    votes = (
        true_labels
        * np.where(rng.random((300, 3)) < 0.85, 1, -1)
        * (rng.random((300, 3)) < 0.7)
    )
    features = np.column_stack(
        [
            rng.integers(4, size=300) + 2 * (true_labels[:, 0] > 0),
            rng.integers(6, 10, 300),
        ]
    )
    one_hot = np.eye(10)[features].sum(axis=1)
    # Each candidate appears twice: with its votes (sample weight 1) and with its votes masked (sample weight 0.25).
    design_matrix = np.block([[one_hot, votes], [one_hot, 0 * votes]])
    sample_weights = np.repeat([1, 0.25], 300)
    targets = np.tile(1 / (1 + np.exp(-votes @ log_odds)), 2)
    expected = prior_mean = np.r_[np.zeros(10), log_odds]
    for _ in range(25):
        probs = 1 / (1 + np.exp(-design_matrix @ expected))
        hessian = design_matrix.T * sample_weights * probs * (
            1 - probs
        ) @ design_matrix + 2 * np.eye(13)
        expected = expected - np.linalg.solve(
            hessian,
            sample_weights * (probs - targets) @ design_matrix
            + 2 * (expected - prior_mean),
        )
    fitted = _fit_classifier(votes, features, log_odds)
    assert (
        np.r_[fitted[:10], fitted[-3:]] == pytest.approx(expected, abs=0.01)
        and not fitted[10:-3].any()
    )


def char_ngrams(word):
    padded = f" {word} "
    return [
        ngram
        for i in range(len(word))
        for ngram in (word[i], padded[i : i + 2], padded[i : i + 3])
    ]


def test_word_posterior_matches_naive_bayes_over_same_script_languages(spark):
    syllables = {"aa": "ab ba ca", "bb": "ab bc cb ba", "ru": "по ст на"}
    words_by_lang = {
        lang: generate_text(300, 1, parts).lower().replace(".", "").split()
        for lang, parts in syllables.items()
    }
    counts = {
        lang: Counter(ngram for word in words for ngram in char_ngrams(word))
        for lang, words in words_by_lang.items()
    }

    def predict_language(word):
        scores = {
            lang: sum(
                math.log(
                    0.99 * counts[lang][ngram] / counts[lang].total() + 0.01 / 2**16
                )
                for ngram in char_ngrams(word)
            )
            for lang in (("aa", "bb") if word.isascii() else ("ru",))
        }
        best_lang = max(scores, key=scores.get)
        normalizer = sum(
            math.exp(max((score - scores[best_lang]) / 3, -8))
            for score in scores.values()
        )
        return best_lang, pytest.approx(1 / normalizer, abs=1e-4)

    train_df = create_small_dataframe(
        spark,
        [(lang, " ".join(words)) for lang, words in words_by_lang.items()],
        "lang string, text string",
    )
    sample_words = [word for words in words_by_lang.values() for word in words[:30]]
    predictions_df = with_languages(
        make_documents_df(spark, enumerate(sample_words)), fit_language_model(train_df)
    )
    assert collect_sorted(predictions_df, "lang_pred", "score") == list(
        map(predict_language, sample_words)
    )


def test_language_ties_are_broken_alphabetically(spark):
    model = fit_language_model(
        create_small_dataframe(
            spark,
            [("bb", generate_text(90)), ("aa", generate_text(90))],
            "lang string, text string",
        )
    )
    predictions_df = with_languages(
        make_documents_df(spark, [(1, generate_text(20))]), model
    )
    assert collect_sorted(predictions_df, "lang_pred", "score") == [
        ("aa", pytest.approx(0.5))
    ]


def test_secret_repository_and_owner_counts_match_exact_distinct_counts(spark):
    rng = random.Random(0)
    # These credentials are synthetic test data.
    keys = [f"{rng.getrandbits(128):032x}" for _ in range(25)]
    keys_per_doc = [
        rng.choices(keys, [1 / rank**2 for rank in range(1, 26)], k=rng.randint(0, 4))
        for _ in range(200)
    ]
    rows = [
        (
            doc_id,
            " ".join(doc_keys),
            rng.choice([*"ab", None]),
            rng.choice([*"xyz", None]),
        )
        for doc_id, doc_keys in enumerate(keys_per_doc)
    ]
    owner_repos_by_key = defaultdict(set)
    for (*_, repository, owner), doc_keys in zip(rows, keys_per_doc):
        for key in doc_keys:
            owner_repos_by_key[key].add((owner, repository))
    docs = create_small_dataframe(
        spark, rows, "doc_id long, text string, repo string, account string"
    )
    counts_col = arrays_zip("secrets.n_repositories", "secrets.n_owners")
    actual = collect_sorted(
        with_secrets(docs, "repo", "account").withColumn("counted", counts_col),
        "counted",
    )
    assert actual == [
        [
            (len(owner_repos_by_key[key]), len(dict(owner_repos_by_key[key])))
            for key in doc_keys
        ]
        for doc_keys in keys_per_doc
    ]
