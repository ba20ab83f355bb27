"""Evaluate representations and raw signals by classifier performance on downstream tasks."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import replace

import numpy as np
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import broadcast, col, concat_ws, count, count_if, desc, lit

from sigwin.functions.scalars import is_finite
from sigwin.learning.class_blocks import StoredSvmModel
from sigwin.learning.classifiers import multinomial_logistic
from sigwin.learning.cross_validation import (
    Classifier,
    Evaluation,
    accuracy_by,
    cross_validate,
    fit_once,
    with_accuracy,
)
from sigwin.learning.descriptors import describe_signal
from sigwin.learning.estimators import SparkClassifier
from sigwin.learning.full_svm import FullLinearSvm, Problem
from sigwin.learning.layout import LayoutSettings, neighbor_layout
from sigwin.learning.profiles import HELD_OUT, profile_tasks
from sigwin.learning.svm import LinearSvm, SvmModel
from sigwin.operators.encoding import encode
from sigwin.operators.labels import most_frequent
from sigwin.operators.tasks import Task, get_tasks, get_fold_counts, label_trials
from sigwin.operators.trial_cleaning import stack_signals
from sigwin.operators.vector_stats import select_complete_vectors
from sigwin.runtime import SEED, materialize, create_small_dataframe
from sigwin.sinks.reports import write_reports

log = logging.getLogger(__name__)

# Tasks used to evaluate a representation that covers all corpora.
STANDARD_TASKS = get_tasks(
    "identity_all",
    "identity_faces",
    "identity_pictures",
    "stimulus_type",
    "age_group",
    "sex",
)

# Classifiers for jobs that do not tune the regularisation parameter C.
FIXED_SVM = LinearSvm(settings=(0.1,))
FIXED_LOGISTIC = SparkClassifier(multinomial_logistic, settings=(1.0,))


def _build_trial_examples(
    trial_vectors: DataFrame, participants: DataFrame | None, tasks: Sequence[Task]
) -> DataFrame:
    labelled = label_trials(trial_vectors, participants, tasks, "z")
    return labelled.withColumnsRenamed({"trial_id": "example_id", "z": "features"})


def evaluate_trials(
    trial_vectors: DataFrame,
    participants: DataFrame | None,
    tasks: Sequence[Task] = STANDARD_TASKS,
    classifier: Classifier = LinearSvm(),
    refit: bool = False,
) -> Evaluation:
    """Cross-validate ``classifier`` on the trial vectors ``z`` for all ``tasks`` together.

    A task is skipped if its labels cannot be derived from the input tables or it has too few trials.
    """

    def disable_if_unresolvable(task: Task) -> Task:
        try:
            _build_trial_examples(trial_vectors, participants, [task])
        except AnalysisException as error:
            log.warning("Skipping task %s: %s", task.name, error.getMessage())
            return replace(task, label="NULL", is_test="false")
        return task

    try:
        examples = _build_trial_examples(trial_vectors, participants, tasks)
    except AnalysisException:
        examples = _build_trial_examples(
            trial_vectors,
            participants,
            [disable_if_unresolvable(task) for task in tasks],
        )
    return cross_validate(examples, get_fold_counts(tasks), classifier, refit)


def report_evaluation(
    evaluation: Evaluation, feature_groups: Mapping[str, range], output_dir: str
) -> DataFrame:
    """Write all reports for a refitted evaluation and return its scores.

    The reports are ``scores``, ``class_counts``, ``held_out_accuracy``, ``top_features``, ``feature_groups`` and, for
    SVM fits, ``convergence``.
    """
    scores = evaluation.scores()
    class_counts = [
        (task, label, size)
        for task, profile in evaluation.profiles.items()
        for label, size in zip(profile.labels, profile.class_sizes)
    ]
    fit_counts = [
        (task, model.converged.size, (~model.converged).sum())
        for task, model in evaluation.models.items()
        if isinstance(model, SvmModel | StoredSvmModel)
    ]
    write_reports(
        output_dir,
        convergence=create_small_dataframe(
            scores.sparkSession,
            fit_counts,
            "task_name string, n_fits int, n_failed int",
        ).coalesce(1),
        scores=scores,
        class_counts=create_small_dataframe(
            scores.sparkSession,
            class_counts,
            "task_name string, label string, n bigint",
        ).coalesce(1),
        held_out_accuracy=accuracy_by(
            evaluation.held_out_predictions(), "task_name", "c"
        ),
        top_features=evaluation.top_features(feature_groups),
        feature_groups=evaluation.group_importance(feature_groups),
    )
    return scores


def report_tsne_projection(
    examples: DataFrame, output_dir: str, settings: LayoutSettings
) -> None:
    """Write the ``layout`` report: the evaluation examples with their t-SNE coordinates, computed per task."""
    vectors = examples.withColumnRenamed("features", "z")
    write_reports(
        output_dir, layout=neighbor_layout(vectors, "task_name", "example_id", settings)
    )


def report_importances(
    evaluation: Evaluation, feature_groups: Mapping[str, range], output_dir: str
) -> DataFrame:
    """Return each feature's rank in a refitted evaluation, with its group's top-feature count as ``group_n_top``.

    Also writes the ``feature_groups`` report, with the top features' count and mean, minimum and maximum importance
    per task and group.
    """
    group_importance = evaluation.group_importance(feature_groups)
    column_names = [
        name.replace("coefficient", "importance") for name in group_importance.columns
    ]
    write_reports(output_dir, feature_groups=group_importance.toDF(*column_names))
    n_top = (
        count_if("is_top")
        .over(Window.partitionBy("task_name", "feature_group"))
        .cast("int")
    )
    ranked = evaluation.ranked_features(feature_groups).withColumnRenamed(
        "coefficient", "importance"
    )
    return ranked.withColumn("group_n_top", n_top)


def project_top_labels(
    labelled: DataFrame, n_labels: int, settings: LayoutSettings = LayoutSettings()
) -> DataFrame:
    """Project the vectors ``z`` to 2D per task and split, keeping trials with the ``n_labels`` most frequent labels.

    Labels are limited so that their colours stay distinguishable in a plot. Each projection is fitted on all
    ``n_trials`` trials and requires at least two.
    """
    group_cols = ["task_name", "split"]
    materialized = materialize(labelled)
    trial_counts = (
        materialized.groupBy(group_cols)
        .agg(count("*").alias("n_trials"))
        .filter("n_trials > 1")
    )
    vectors = materialized.join(broadcast(trial_counts), group_cols).withColumn(
        "map_name", concat_ws("/", *group_cols)
    )
    top_label_trials = most_frequent(
        neighbor_layout(vectors, "map_name", "trial_id", settings),
        "label",
        n_labels,
        *group_cols,
    )
    return top_label_trials.selectExpr(
        *group_cols,
        "trial_id",
        "label",
        "label_rank",
        "label_rows AS label_trials",
        "n_trials",
        "x AS map_x",
        "y AS map_y",
    )


def _build_descriptor_examples(
    prepared_trials: DataFrame,
    participants: DataFrame | None,
    task: Task,
    signals: Sequence[str],
) -> DataFrame:
    return _build_trial_examples(
        prepared_trials.withColumn(
            "z", encode(describe_signal, stack_signals(signals))
        ),
        participants,
        [task],
    )


def run_supervised_cross_validation(
    prepared_trials: DataFrame,
    participants: DataFrame | None,
    task: Task,
    signals: Sequence[str],
    output_dir: str,
) -> DataFrame:
    """Cross-validate a supervised baseline on prepared signals with shuffled folds; return one prediction per trial.

    The model is a multinomial logistic regression on signal descriptors, fitted on all rows of the other folds.
    The ``folds`` report lists each fold's training size, validation size and accuracy.
    """
    examples = _build_descriptor_examples(prepared_trials, participants, task, signals)
    evaluation = cross_validate(
        examples, get_fold_counts([task]), FIXED_LOGISTIC, seed=SEED
    )
    predictions = with_accuracy(evaluation.fold_predictions(), "fold")
    fold_metrics = predictions.select("fold", "n", "accuracy").distinct().collect()
    n_total = sum(fold.n for fold in fold_metrics)
    report = create_small_dataframe(
        prepared_trials.sparkSession,
        [
            (fold, n_total - n, n, accuracy)
            for fold, n, accuracy in sorted(fold_metrics)
        ],
        "fold int, n_train bigint, n_val bigint, accuracy double",
    )
    write_reports(output_dir, folds=report.coalesce(1))
    mean_accuracy = sum(sorted(fold.accuracy for fold in fold_metrics)) / max(
        len(fold_metrics), 1
    )
    return predictions.select(
        col("example_id").alias("trial_id"),
        "label",
        "fold",
        "predicted",
        col("accuracy").alias("fold_accuracy"),
        lit(mean_accuracy).alias("mean_accuracy"),
    )


def run_supervised_holdout(
    prepared_trials: DataFrame,
    participants: DataFrame | None,
    task: Task,
    signals: Sequence[str],
) -> DataFrame:
    """Fit a supervised baseline on the training trials' prepared signals; return one prediction per held-out trial."""
    evaluation = fit_once(
        materialize(
            _build_descriptor_examples(prepared_trials, participants, task, signals)
        ),
        task.name,
        FIXED_LOGISTIC,
    )
    predictions = with_accuracy(evaluation.held_out_predictions(), "task_name")
    return predictions.selectExpr(
        "example_id AS trial_id", "label", "predicted", "accuracy AS test_accuracy"
    )


def _build_window_examples(
    vectors: DataFrame, task_name: str, label: Column
) -> DataFrame:
    return vectors.select(
        lit(task_name).alias("task_name"),
        col("vector_id").alias("example_id"),
        label.alias("label"),
        lit("train").alias("split"),
        col("z").alias("features"),
    )


def classify_windows(
    embeddings: DataFrame,
    label_col: str,
    n_folds: int = 5,
    classifier: Classifier = FIXED_SVM,
) -> DataFrame:
    """Predict a numeric label from stored embeddings by cross-validation, treating each distinct value as a class."""
    vectors = select_complete_vectors(
        embeddings.filter(is_finite(label_col)), "vector_id", label_col
    )
    examples = _build_window_examples(vectors, label_col, col(label_col))
    predictions = with_accuracy(
        cross_validate(examples, {label_col: n_folds}, classifier).fold_predictions(),
        "c",
        "fold",
    )
    return predictions.selectExpr(
        "example_id AS vector_id",
        "label",
        "fold",
        "predicted",
        "accuracy AS fold_accuracy",
    )


def verify_top_subject(
    embeddings: DataFrame, svm: FullLinearSvm = FullLinearSvm(FIXED_SVM.settings)
) -> DataFrame:
    """Fit a one-vs-rest classifier for the subject with the most complete vectors.

    The result is empty if there are fewer than two subjects. ``coefficients`` apply to standardised vectors, and
    ``objective`` is the value of the training objective over all rows.
    """
    schema = "subject string, n_rows bigint, n_positive bigint, coefficients array<double>, intercept double"
    vectors = materialize(select_complete_vectors(embeddings, "vector_id", "subject"))
    result_rows = []
    top_subjects = (
        vectors.groupBy("subject").count().orderBy(desc("count"), "subject").take(2)
    )
    if len(top_subjects) == 2:
        (subject, n_positive), task_name = top_subjects[0], "verification"
        examples = _build_window_examples(
            vectors, task_name, col("subject") == subject
        ).withColumn("fold", lit(0))
        profile = profile_tasks(examples, {task_name: [HELD_OUT]})[task_name]
        problem = Problem(
            split=0, positive=1, c=svm.settings[0], weights=np.zeros(profile.dims + 1)
        )
        svm.minimise(examples, task_name, profile, [problem])
        result_rows.append(
            (
                subject,
                profile.class_sizes.sum(),
                n_positive,
                problem.weights[:-1],
                problem.weights[-1],
                problem.objective,
            )
        )
    return create_small_dataframe(
        embeddings.sparkSession, result_rows, f"{schema}, objective double"
    )
