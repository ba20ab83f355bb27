from dataclasses import dataclass

import numpy as np
import pytest

from sigwin.jobs import evaluation
from sigwin.operators.screening import filter_accepted
from sigwin.operators.tasks import TASKS, Task, get_tasks
from sigwin.operators.trial_cleaning import prepare_trials
from sigwin.plans import classification, classification_sql, representations
from sigwin.runtime import materialize
from sigwin.sinks.reports import read_report
from tests import brute_force
from tests.building import (
    make_wide_embeddings_df,
    make_corpus,
    make_input_df,
    make_trial,
    write_tables,
)
from tests.comparing import (
    assert_same_rows,
    collect_by_key,
    collect_rows,
    run_duckdb_query,
)
from tests.labelled import make_blobs, examples, task_data


def assert_accuracy_matches_exact_fits(score, features, labels):
    assert (score["n_trials"], score["n_classes"]) == (len(labels), len(set(labels)))
    if (np.unique(labels, return_counts=True)[1] >= score["n_folds"]).sum() < 2:
        assert (score["status"], score["best_c"], score["accuracy"]) == (
            "skipped",
            None,
            None,
        )
        return
    exact_accuracies = [
        np.mean(brute_force.fold_accuracies(features, labels, score["n_folds"], c))
        for c in (0.1, 1, 10)
    ]
    assert score["accuracy"] == pytest.approx(max(exact_accuracies), abs=0.05), score[
        "task_name"
    ]
    assert score["accuracy"] == pytest.approx(np.mean(score["fold_accuracies"]))


def test_evaluation_supports_custom_tasks_and_classifiers(spark):
    @dataclass
    class MajorityClassifier:
        counts: np.ndarray | None = None
        settings = (0.0,)

        def fit(self, training, profiles):
            return {
                task: MajorityClassifier(profile.class_counts)
                for task, profile in profiles.items()
            }

        def predict(self, features, split):
            return np.full((len(features), 1), self.counts[split].argmax())

    trials_df = spark.range(12).selectExpr(
        "id AS trial_id", "'own' AS corpus", "'v' AS subj", "array(double(id)) AS z"
    )
    task = Task("late", ("own",), label="trial_id >= 8", n_folds=2)
    result = evaluation.evaluate_trials(
        trials_df, None, [task, TASKS["sex"]], MajorityClassifier()
    )
    custom_score, score_without_demographics = result.scores().collect()
    assert custom_score.accuracy == pytest.approx(2 / 3)
    assert score_without_demographics.status == "skipped"


@pytest.mark.parametrize(
    "name",
    [
        "labels",
        "class_weights",
        "stratified_folds",
        "one_hot_targets",
        "chance_baseline",
    ],
)
def test_task_queries_match_sql_for_edge_case_subjects(spark, tmp_path, name):
    subjects = [
        ("faces", "test-a"),
        ("faces", "pretest"),
        ("scenes", "é"),
        ("scenes", "Z"),
        ("pictures", "p"),
        ("pilot", "x"),
    ]
    subjects += [("sessions", subj) for subj in "aaaaaaabbbcd"]
    participants = [
        (1, "a", 20, 1),
        (5, "a", None, 0),
        (2, "b", 22, 9),
        (3, "c", 17, 1),
        (4, None, 20, 1),
        (6, "d ", 20, 1),
    ]
    input_dir = write_tables(
        tmp_path,
        trials=[
            make_trial(trial_id, corpus, subj=subj)
            for trial_id, (corpus, subj) in enumerate(subjects)
        ],
        participants=[
            dict(zip(("entry_no", "subj", "age", "sex"), entry))
            for entry in participants
        ],
    )
    expected = run_duckdb_query(
        getattr(classification_sql, f"TASK_{name.upper()}"), input_dir
    )
    assert_same_rows(
        getattr(classification, f"task_{name}")(spark, input_dir), expected
    )


def test_reports_subjects_with_missing_demographics(spark, tmp_path, out):
    participants = [
        {"entry_no": 1, "subj": "a", "sex": 1},
        {"entry_no": 2, "subj": "b", "sex": 9},
    ]
    trials = [
        make_trial(trial_id, "sessions", subj=subj)
        for trial_id, subj in enumerate("abcc")
    ]
    classification.task_labels(
        spark, write_tables(tmp_path, trials=trials, participants=participants), out
    )
    assert sorted(read_report(spark, out, "register_gaps").collect()) == [
        ("b", "no_valid_sex_code", 1),
        ("c", "not_registered", 2),
    ]


@pytest.mark.parametrize(
    ("query", "represent"),
    [
        (
            classification.evaluate_representations,
            representations.trial_representations,
        ),
        (classification.evaluate_pca_baseline, representations.pca_trials),
        (classification.evaluate_sliced_representations, representations.pooled_trials),
        (
            classification.evaluate_full_length_representations,
            representations.whole_trials,
        ),
    ],
)
def test_evaluation_accuracy_matches_exact_fits(spark, data_dir, query, represent):
    vectors = collect_by_key(represent(spark, data_dir), "trial_id")
    scores = collect_by_key(query(spark, data_dir), "task_name")
    assert len(scores) == 6
    for task, score in scores.items():
        assert_accuracy_matches_exact_fits(score, *task_data(data_dir, vectors, task))


def test_evaluates_each_corpus_at_its_own_sampling_rate(spark, data_dir):
    model = brute_force.load_model_weights(data_dir, "vel")
    for task, score in collect_by_key(
        classification.evaluate_velocity_by_corpus(spark, data_dir), "task_name"
    ).items():
        corpus_trials = [
            row
            for row in brute_force.prepared_trials(data_dir, score["rate"])
            if row["corpus"] == score["corpus"]
        ]
        vectors = {
            row["trial_id"]: {"z": brute_force.encode(model, row["vel"])}
            for row in corpus_trials
        }
        assert_accuracy_matches_exact_fits(score, *task_data(data_dir, vectors, task))


def test_evaluation_reports_match_standalone_queries_and_exact_fits(
    spark, data_dir, out
):
    scores = collect_by_key(
        classification.evaluate_representations(spark, data_dir, out), "task_name"
    )
    top_features = collect_rows(classification.task_top_features(spark, data_dir))
    assert len(top_features) == 51 * sum(
        score["status"] == "scored" for score in scores.values()
    )
    assert_same_rows(read_report(spark, out, "top_features"), top_features)
    assert_same_rows(
        read_report(spark, out, "feature_groups"),
        classification.feature_group_importance(spark, data_dir),
    )
    assert {
        row.n_failed for row in read_report(spark, out, "convergence").collect()
    } == {0}
    vectors = collect_by_key(
        representations.trial_representations(spark, data_dir), "trial_id"
    )
    for task in {row["task_name"] for row in top_features}:
        expected = brute_force.pairwise_coefficients(
            *task_data(data_dir, vectors, task), scores[task]["best_c"]
        )
        actual = {
            row["dim"]: row["coefficient"]
            for row in top_features
            if row["task_name"] == task
        }
        assert len(actual.keys() & set(expected.argsort()[-51:])) >= 48, task
        assert list(actual.values()) == pytest.approx(
            expected[list(actual)], abs=np.abs(expected).max() / 20
        ), task
    trial_counts_df = (
        read_report(spark, out, "class_counts").groupBy("task_name").sum("n")
    )
    assert dict(trial_counts_df.collect()) == {
        task: score["n_trials"] for task, score in scores.items()
    }


def test_holdout_identification_matches_exact_refit(spark, data_dir):
    rows = (
        classification.holdout_identification(spark, data_dir)
        .orderBy("trial_id")
        .collect()
    )
    vectors = collect_by_key(
        representations.trial_representations(spark, data_dir), "trial_id"
    )
    test_features, labels = task_data(data_dir, vectors, "identity_faces", "test")
    expected = brute_force.classify(
        *task_data(data_dir, vectors, "identity_faces"), test_features, rows[0].best_c
    )
    assert [row.label for row in rows] == labels.tolist()
    assert np.mean(expected == [row.predicted for row in rows]) >= 0.9
    assert {row.test_accuracy for row in rows} == {
        np.mean([row.predicted == row.label for row in rows])
    }


def load_complete_rows(data_dir):
    rows = sorted(
        brute_force.read(data_dir, "archived_vectors"), key=lambda row: row["vector_id"]
    )
    z = np.array(
        [
            [value for name, value in row.items() if name.startswith("z_")]
            for row in rows
        ],
        float,
    )
    return [
        row | {"z": vector} for row, vector in zip(rows, z) if np.isfinite(vector).all()
    ]


def test_sleep_classifier_matches_exact_fits(spark, data_dir):
    rows = [
        row
        for row in load_complete_rows(data_dir)
        if np.isfinite(row["sleep_feedback"] or np.nan)
    ]
    actual = (
        classification.window_sleep_classifier(spark, data_dir)
        .orderBy("vector_id")
        .collect()
    )
    assert [(row.vector_id, row.label) for row in actual] == [
        (row["vector_id"], row["sleep_feedback"]) for row in rows
    ]
    if rows:
        features, labels = (
            np.array([row[name] for row in rows]) for name in ("z", "sleep_feedback")
        )
        accuracies = dict(sorted((row.fold, row.fold_accuracy) for row in actual))
        assert list(accuracies.values()) == pytest.approx(
            brute_force.fold_accuracies(features, labels, 5, 0.1), abs=0.03
        )


def assert_objective_near_optimal(model, features, subjects):
    signs = np.where(subjects == model.subject, 1.0, -1.0)
    svm_args = (
        brute_force.standardize(features, features),
        signs,
        0.1 * len(signs) / (len(signs) + signs * signs.sum()),
    )
    assert (model.n_rows, model.n_positive) == (
        len(signs),
        np.unique(subjects, return_counts=True)[1].max(),
    )
    assert model.objective == pytest.approx(
        brute_force.svm_objective(*svm_args, np.r_[model.coefficients, model.intercept])
    )
    assert model.objective <= 1.04 * brute_force.svm_objective(
        *svm_args, brute_force.fit_svm(*svm_args)
    )


def test_verification_model_objective_is_near_optimal(spark, data_dir):
    rows = load_complete_rows(data_dir)
    model = classification.subject_verification_model(spark, data_dir).first()
    assert bool(model) == bool(rows)
    if rows:
        assert_objective_near_optimal(
            model, *(np.array([row[name] for row in rows]) for name in ("z", "subject"))
        )


@pytest.mark.parametrize("spread", [0.3, 2], ids=["separable", "overlapping"])
def test_distributed_fit_is_near_global_optimum(spark, spread):
    features, subjects = make_blobs([3000, 2000, 1000], spread, dims=12)
    model = evaluation.verify_top_subject(
        make_wide_embeddings_df(spark, features, subject=subjects).repartition(
            4, "subject"
        )
    ).first()
    assert_objective_near_optimal(model, features, subjects)
    assert (
        evaluation.verify_top_subject(make_wide_embeddings_df(spark, features)).count()
        == 0
    )


def test_supervised_baselines_learn_from_signals_without_label_leakage(spark, out):
    def make_prepared_df(holdout_subjects):
        rng = np.random.default_rng(0)
        trial_specs = [("calm", 1), ("shaky", 4)] * 12 + list(
            zip(holdout_subjects, (1, 4))
        )
        rows = [
            make_trial(trial_id, "faces", 500 + rng.normal(0, std, 300), subj=subj)
            for trial_id, (subj, std) in enumerate(trial_specs)
        ]
        return filter_accepted(
            prepare_trials(
                make_input_df(spark, "trials", rows),
                make_input_df(spark, "corpora", [make_corpus("faces", 500)]),
            )
        )

    task = TASKS["identity_faces"]
    signal_types = ["pos", "vel"]
    for subjects, accuracy in (
        (["test-calm", "test-shaky"], 1),
        (["test-shaky", "test-new"], 0),
    ):
        rows = sorted(
            evaluation.run_supervised_holdout(
                make_prepared_df(subjects), None, task, signal_types
            ).collect()
        )
        assert [(row.predicted, row.test_accuracy) for row in rows] == [
            ("calm", accuracy),
            ("shaky", accuracy),
        ]
    assert (
        evaluation.run_supervised_cross_validation(
            make_prepared_df([]), None, task, signal_types, out
        )
        .first()
        .mean_accuracy
        == 1
    )
    assert read_report(spark, out, "folds").collect() == [
        (fold, 18, 6, 1) for fold in range(4)
    ]
    with pytest.raises(ValueError, match="Unknown signal type"):
        evaluation.run_supervised_holdout(make_prepared_df([]), None, task, ["acc"])
    with pytest.raises(ValueError, match="Unknown task mood"):
        get_tasks("mood")


def test_supervised_baselines_beat_majority_class_baseline(spark, data_dir):
    cv_pdf = classification.train_supervised_classifier(spark, data_dir).toPandas()
    fold_counts = cv_pdf.groupby(["label", "fold"]).size().unstack(fill_value=0)
    assert (fold_counts.max(axis=1) - fold_counts.min(axis=1)).max() <= 1
    assert (
        cv_pdf.mean_accuracy[0] > cv_pdf.label.value_counts(normalize=True).max() + 0.1
    )
    holdout_pdf = classification.supervised_holdout_identification(
        spark, data_dir
    ).toPandas()
    assert (
        holdout_pdf.test_accuracy[0]
        > holdout_pdf.label.value_counts(normalize=True).max()
    )
