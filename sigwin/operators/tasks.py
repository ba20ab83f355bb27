"""Classification tasks for evaluating representations: trial selection, labels, folds and baselines."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    map_from_arrays,
    struct,
    when,
    xxhash64,
)

from sigwin.operators.ordering import with_position
from sigwin.runtime import broadcast_if_small
from sigwin.sources.corpora import is_held_out, viewer_id


@dataclass(frozen=True)
class Task:
    """A classification task that predicts ``label`` for the trials in ``corpora``.

    ``label`` and ``is_test`` are SQL expressions over the trial columns, ``viewer``, ``held_out``, and the participant
    columns ``entry_no``, ``age`` and ``sex``. Trials with a null label are excluded from the task.
    """

    name: str
    corpora: tuple[str, ...]
    label: str
    n_folds: int = 5
    is_test: str = "false"


TASKS = {
    task.name: task
    for task in (
        Task(
            "identity_all", ("faces", "sessions", "scenes"), "if(held_out, NULL, subj)"
        ),
        Task("identity_faces", ("faces",), "viewer", n_folds=4, is_test="held_out"),
        Task("identity_sessions", ("sessions",), "subj"),
        Task("identity_scenes", ("scenes",), "subj"),
        Task("identity_pictures", ("pictures",), "subj"),
        Task("stimulus_type", ("scenes",), "substring_index(task, '_', 1)"),
        Task(
            "age_group",
            ("sessions",),
            "if(entry_no IS NULL, NULL, if(age BETWEEN 18 AND 22, '18-22', '23-35'))",
        ),
        Task(
            "sex", ("sessions",), "CASE sex WHEN 1 THEN 'male' WHEN 0 THEN 'female' END"
        ),
    )
}


def get_tasks(*names: str) -> list[Task]:
    """Look up built-in tasks by name."""
    if unknown := [name for name in names if name not in TASKS]:
        raise ValueError(
            f"Unknown task {', '.join(unknown)}; choose from {', '.join(TASKS)}."
        )
    return [TASKS[name] for name in names]


def get_fold_counts(tasks: Sequence[Task]) -> dict[str, int]:
    """Return the number of folds, keyed by task name."""
    return {task.name: task.n_folds for task in tasks}


def _join_latest_participants(trials: DataFrame, participants: DataFrame) -> DataFrame:
    """Left join each trial to the latest participant record for its subject."""
    latest = participants.groupBy("subj").agg(
        F.max(struct("entry_no", "age", "sex")).alias("entry")
    )
    return trials.join(
        broadcast_if_small(latest.select("subj", "entry.*")), "subj", "left"
    )


def label_trials(
    trials: DataFrame,
    participants: DataFrame | None,
    tasks: Sequence[Task],
    *extra_columns: str,
) -> DataFrame:
    """Return one row per task and eligible trial with its ``label`` and ``split``, scanning the trials only once.

    ``participants`` may be None if no task uses the participant columns.
    """
    task_trials = trials.filter(
        col("corpus").isin(
            sorted({corpus for task in tasks for corpus in task.corpora})
        )
    )
    task_trials = task_trials.withColumns(
        {"viewer": viewer_id(), "held_out": is_held_out()}
    )
    if participants is not None:
        task_trials = _join_latest_participants(task_trials, participants)
    task_structs = [
        struct(
            lit(task.name).alias("task_name"),
            when(
                col("corpus").isin(*task.corpora), expr(f"string({task.label})")
            ).alias("label"),
            expr(f"if({task.is_test}, 'test', 'train')").alias("split"),
        )
        for task in tasks
    ]
    labelled = task_trials.select(
        "trial_id", *extra_columns, inline(array(*task_structs))
    ).filter(isnotnull("label"))
    return labelled.select("task_name", "trial_id", "label", "split", *extra_columns)


def register_gaps(trials: DataFrame, participants: DataFrame) -> DataFrame:
    """Return the subjects excluded from the age or sex task, with the reason and their trial count."""
    task = TASKS["sex"]
    subjects = (
        trials.filter(col("corpus").isin(*task.corpora))
        .groupBy("subj")
        .agg(count("*").alias("n_trials"))
    )
    unlabelled = _join_latest_participants(subjects, participants).filter(
        isnull(expr(task.label))
    )
    reason = when(isnull("entry_no"), "not_registered").otherwise("no_valid_sex_code")
    return unlabelled.select("subj", reason.alias("problem"), "n_trials")


def filter_training_rows(labelled: DataFrame) -> DataFrame:
    """Return the rows in the training split, without the ``split`` column."""
    return labelled.filter(col("split") == "train").drop("split")


def class_weights(labelled: DataFrame) -> DataFrame:
    """Compute the trial count and balanced class weight for each task and training label."""
    class_counts = (
        filter_training_rows(labelled)
        .groupBy("task_name", "label")
        .agg(count("*").alias("class_trials"))
    )
    totals = class_counts.groupBy("task_name").agg(
        F.sum("class_trials").alias("task_trials"), count("*").alias("n_classes")
    )
    return class_counts.join(broadcast(totals), "task_name").withColumn(
        "weight", col("task_trials") / (col("n_classes") * col("class_trials"))
    )


def _n_folds(fold_counts: Mapping[str, int]) -> Column:
    return map_from_arrays(lit(list(fold_counts)), lit(list(fold_counts.values())))[
        col("task_name")
    ]


def stratified_folds(
    training: DataFrame,
    fold_counts: Mapping[str, int],
    key: str,
    seed: int | None = None,
) -> DataFrame:
    """Add a ``fold`` column by splitting each class into consecutive blocks whose sizes differ by at most one.

    Rows are ordered by their unique ``key``, or pseudo-randomly if a ``seed`` is given.
    """
    with_sort_key = training.withColumn(
        "_order", lit(0) if seed is None else xxhash64(lit(seed), key)
    )
    numbered = with_position(
        with_sort_key, ["task_name", "label"], ["_order", key]
    ).withColumn("k", _n_folds(fold_counts))
    return numbered.select(
        *training.columns, expr("int(position * k DIV group_size) AS fold")
    )


def one_hot_targets(labelled: DataFrame) -> DataFrame:
    """Add a one-hot ``target`` over the task's training labels, sorted ascending (descending for binary tasks)."""
    classes = with_position(
        filter_training_rows(labelled).select("task_name", "label").distinct(),
        ["task_name"],
        ["label"],
    )
    class_indices = classes.selectExpr(
        "task_name", "label", "int(if(group_size = 2, 1 - position, position)) AS place"
    )
    vector_sizes = classes.groupBy("task_name").agg(
        count("*").cast("int").alias("n_classes")
    )
    one_hot_sql = """coalesce(
        concat(array_repeat(0, place), array(1), array_repeat(0, n_classes - place - 1)),
        array_repeat(0, coalesce(n_classes, 0)))"""
    indexed = labelled.join(class_indices, ["task_name", "label"], "left").join(
        broadcast(vector_sizes), "task_name", "left"
    )
    return indexed.select(*labelled.columns, expr(one_hot_sql).alias("target"))


def chance_baseline(labelled: DataFrame, fold_counts: Mapping[str, int]) -> DataFrame:
    """Compute each task's cross-validated accuracy for the majority-class and frequency-weighted random baselines.

    The fold sizes of :func:`stratified_folds` can be derived from the class counts, so no row numbering is needed.
    """
    class_counts = (
        filter_training_rows(labelled)
        .groupBy("task_name", "label")
        .agg(count("*").alias("n"))
    )
    class_fold_sizes = (
        class_counts.withColumn("k", _n_folds(fold_counts))
        .withColumn("fold", expr("explode(sequence(0, k - 1))"))
        .withColumn(
            "inside", expr("((fold + 1) * n + k - 1) DIV k - (fold * n + k - 1) DIV k")
        )
    )
    is_valid_fold = "sum(inside) > 0 AND sum(n - inside) > 0"
    scores = class_fold_sizes.groupBy("task_name", "fold").agg(
        F.sum("inside").alias("n_trials"),
        expr(
            f"if({is_valid_fold}, min_by(inside, struct(inside - n, label)) / sum(inside), NULL) AS majority"
        ),
        expr(
            f"if({is_valid_fold}, sum(double(inside) * (n - inside)) / sum(inside) / sum(n - inside), NULL) AS random"
        ),
    )
    return scores.groupBy("task_name").agg(
        F.sum("n_trials").alias("n_trials"),
        count("majority").cast("int").alias("n_folds_used"),
        avg("majority").alias("majority_accuracy"),
        avg("random").alias("random_accuracy"),
    )
