"""Queries for the classification tasks: labels, cross-validation folds, and evaluation of each representation."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from sigwin.jobs import comparison, evaluation
from sigwin.jobs.evaluation import STANDARD_TASKS, evaluate_trials
from sigwin.jobs.supervised_network import cross_validate_network
from sigwin.learning.classifiers import ALL, CLASSIFIERS, find_classifiers
from sigwin.learning.cross_validation import Evaluation, with_accuracy
from sigwin.learning.fold_training import NetworkSettings
from sigwin.learning.layout import LayoutSettings, neighbor_layout
from sigwin.operators import tasks
from sigwin.operators.encoding import encode_trials, feature_groups
from sigwin.operators.neighbors import neighbor_graph
from sigwin.operators.screening import filter_accepted
from sigwin.operators.tasks import TASKS, get_tasks, get_fold_counts, label_trials
from sigwin.operators.trial_cleaning import TrialSettings
from sigwin.operators.vector_stats import standardize
from sigwin.plans import representations
from sigwin.plans.trials import load_screened_trials
from sigwin.runtime import materialize, new_scratch_path, create_small_dataframe
from sigwin.sinks.reports import write_reports
from sigwin.sources.tables import read_table
from sigwin.sources.weights import load_encoders

# Single-corpus evaluations as (task, corpus, nominal sampling rate).
SINGLE_CORPUS_RUNS = (
    ("identity_scenes", "scenes", 500),
    ("stimulus_type", "scenes", 500),
    ("identity_pictures", "pictures", 250),
)

_ALL_TASKS = list(TASKS.values())
_BOTH_SIGNALS = ("pos", "vel")


def _read_participants(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "participants")


def _load_labelled_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    return label_trials(
        read_table(spark, data_dir, "trials"),
        _read_participants(spark, data_dir),
        _ALL_TASKS,
    )


def _refit_classifier(
    spark: SparkSession, data_dir: str, name: str = "svm_linear"
) -> tuple[Evaluation, dict[str, range]]:
    encoders = representations.load_trial_encoders(spark, data_dir)
    encoded_trials = representations.load_encoded_trials(spark, data_dir, encoders)
    eval_result = evaluate_trials(
        encoded_trials,
        _read_participants(spark, data_dir),
        classifier=CLASSIFIERS[name],
        refit=True,
    )
    return eval_result, feature_groups(encoders)


def task_labels(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each task's labelled trials, and write a report of subjects with missing demographics."""
    missing_demographics = tasks.register_gaps(
        read_table(spark, data_dir, "trials"), _read_participants(spark, data_dir)
    )
    write_reports(
        output_dir or new_scratch_path(spark, "task-labels"),
        register_gaps=missing_demographics,
    )
    return _load_labelled_trials(spark, data_dir)


def task_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute class sizes and balanced class weights for each task."""
    return tasks.class_weights(_load_labelled_trials(spark, data_dir))


def task_stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each task's training trials to stratified cross-validation folds."""
    return tasks.stratified_folds(
        tasks.filter_training_rows(_load_labelled_trials(spark, data_dir)),
        get_fold_counts(_ALL_TASKS),
        "trial_id",
    )


def task_one_hot_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode each task's labels as training targets."""
    return tasks.one_hot_targets(_load_labelled_trials(spark, data_dir))


def task_chance_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each task's chance-level accuracy from its label frequencies."""
    return tasks.chance_baseline(
        _load_labelled_trials(spark, data_dir), get_fold_counts(_ALL_TASKS)
    )


def evaluate_representations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the cross-validated accuracy of the embeddings on the standard tasks, and write all reports."""
    return evaluation.report_evaluation(
        *_refit_classifier(spark, data_dir),
        output_dir or new_scratch_path(spark, "evaluation")
    )


def task_top_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dimensions with the highest mean weight across each task's one-vs-one SVMs, at the best C."""
    eval_result, feature_groups = _refit_classifier(spark, data_dir)
    return eval_result.top_features(feature_groups)


def feature_group_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the importance of each encoder and encoder level for each task."""
    eval_result, feature_groups = _refit_classifier(spark, data_dir)
    return eval_result.group_importance(feature_groups)


def compare_task_classifiers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    names: Sequence[str] = (ALL,),
) -> DataFrame:
    """Compare the named classifiers on each standard task by their best cross-validated grid search accuracy."""
    classifiers = find_classifiers(*names)
    encoded_trials = representations.trial_representations(spark, data_dir)
    evaluations = comparison.compare_classifiers(
        encoded_trials, _read_participants(spark, data_dir), classifiers
    )
    return comparison.report_comparison(
        evaluations, output_dir or new_scratch_path(spark, "comparison")
    )


def forest_feature_importance(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute impurity-based feature importances for each task's random forest, at the best ``max_depth``."""
    output_dir = output_dir or new_scratch_path(spark, "forest-importance")
    return evaluation.report_importances(
        *_refit_classifier(spark, data_dir, "forest"), output_dir
    ).selectExpr(
        "task_name",
        "dim",
        "feature_group",
        "int(c) AS max_depth",
        "importance",
        "place",
        "is_top",
        "group_n_top",
    )


def holdout_identification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the subject of each held-out face trial with a classifier tuned and fitted on the training trials."""
    encoded_trials = representations.trial_representations(spark, data_dir)
    eval_result = evaluate_trials(
        encoded_trials, None, get_tasks("identity_faces"), refit=True
    )
    return with_accuracy(eval_result.held_out_predictions(), "task_name").selectExpr(
        "example_id AS trial_id",
        "label",
        "predicted",
        "c AS best_c",
        "accuracy AS test_accuracy",
    )


def evaluate_pca_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate principal components of the raw positions as an accuracy baseline for the encoders."""
    return evaluate_trials(
        representations.pca_trials(spark, data_dir), _read_participants(spark, data_dir)
    ).scores()


def evaluate_sliced_representations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the accuracy of velocity embeddings pooled over slices of full-length trials."""
    return evaluate_trials(
        representations.pooled_trials(spark, data_dir),
        _read_participants(spark, data_dir),
    ).scores()


def evaluate_full_length_representations(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Evaluate embeddings of full-length trials to measure the accuracy lost by trimming to two seconds."""
    return evaluate_trials(
        representations.whole_trials(spark, data_dir),
        _read_participants(spark, data_dir),
    ).scores()


def evaluate_velocity_by_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the accuracy of the velocity encoder alone on individual corpora, each at its nominal sampling rate."""
    encoders = load_encoders(read_table(spark, data_dir, "model_weights"), vel="vel")

    def encode_corpus(corpus: str, rate: int) -> DataFrame:
        valid_trials = filter_accepted(
            load_screened_trials(spark, data_dir, TrialSettings(rate))
        ).filter(col("corpus") == corpus)
        return encode_trials(valid_trials, encoders).select(
            *representations.TRIAL_COLUMNS, "z"
        )

    rates = {corpus: rate for _, corpus, rate in SINGLE_CORPUS_RUNS}
    encoded_trials = reduce(
        DataFrame.unionByName, map(encode_corpus, rates, rates.values())
    )
    scores = evaluate_trials(
        encoded_trials, None, get_tasks(*(task for task, *_ in SINGLE_CORPUS_RUNS))
    ).scores()
    return create_small_dataframe(
        spark, SINGLE_CORPUS_RUNS, "task_name string, corpus string, rate int"
    ).join(scores, "task_name")


def _load_task_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    encoded_trials = representations.trial_representations(spark, data_dir)
    return label_trials(
        encoded_trials, _read_participants(spark, data_dir), STANDARD_TASKS, "z"
    )


def representation_neighbor_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each training trial's 91 nearest neighbors and their t-SNE affinities, per standard task."""
    scaled = standardize(
        materialize(tasks.filter_training_rows(_load_task_vectors(spark, data_dir))),
        ["task_name"],
    )
    return neighbor_graph(
        scaled.withColumn("z", col("z_scaled")), "task_name", "trial_id"
    )


def representation_neighbor_layout(
    spark: SparkSession, data_dir: str, settings: LayoutSettings = LayoutSettings()
) -> DataFrame:
    """Return each standard task's trials with their labels and per-task t-SNE coordinates, for plotting."""
    return neighbor_layout(
        _load_task_vectors(spark, data_dir), "task_name", "trial_id", settings
    )


def task_map_top_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each task's t-SNE projection of training and held-out trials, filtered to the ten most frequent labels."""
    return evaluation.project_top_labels(_load_task_vectors(spark, data_dir), 10)


def train_supervised_classifier(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train on raw signals and return out-of-fold predictions of each scene trial's stimulus type."""
    output_dir = output_dir or new_scratch_path(spark, "supervised")
    valid_trials = filter_accepted(load_screened_trials(spark, data_dir))
    return evaluation.run_supervised_cross_validation(
        valid_trials, None, TASKS["stimulus_type"], _BOTH_SIGNALS, output_dir
    )


def train_supervised_network(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: NetworkSettings = NetworkSettings(),
) -> DataFrame:
    """Cross-validate a CNN that predicts stimulus type from raw signals, and report the best model per fold."""
    output_dir = output_dir or new_scratch_path(spark, "supervised-network")
    valid_trials = filter_accepted(load_screened_trials(spark, data_dir))
    return cross_validate_network(
        valid_trials, None, TASKS["stimulus_type"], _BOTH_SIGNALS, output_dir, settings
    )


def supervised_holdout_identification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the subject of each held-out face trial with a model fitted on the training trials' raw signals."""
    valid_trials = filter_accepted(load_screened_trials(spark, data_dir))
    return evaluation.run_supervised_holdout(
        valid_trials, None, TASKS["identity_faces"], _BOTH_SIGNALS
    )


def window_sleep_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-fold predictions of each archived window's sleep feedback from its embedding."""
    return evaluation.classify_windows(
        read_table(spark, data_dir, "archived_vectors"), "sleep_feedback"
    )


def subject_verification_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a one-vs-rest linear classifier on all archived vectors for the subject with the most data."""
    return evaluation.verify_top_subject(
        read_table(spark, data_dir, "archived_vectors")
    )
