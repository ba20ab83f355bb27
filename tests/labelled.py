"""Labelled vectors for classifier tests, either synthetic or loaded from the test dataset."""

import numpy as np

from sigwin.plans import classification_sql
from sigwin.runtime import create_small_dataframe
from tests.comparing import run_duckdb_query


def make_blobs(class_sizes, noise_std, dims=6, seed=0):
    """Generate classes of the given sizes, with one constant feature and correlated ones on very different scales."""
    rng = np.random.default_rng(seed)
    labels = rng.permutation(np.repeat(range(len(class_sizes)), class_sizes))
    features = rng.normal(size=(len(class_sizes), dims))[labels] + rng.normal(
        0, noise_std, (len(labels), dims)
    )
    features = features @ rng.normal(size=(dims, dims)) * np.logspace(-2, 3, dims) + 50
    features[:, 0] = 0.1
    return features, np.array([f"class {label}" for label in labels])


def examples(spark, **tasks):
    rows = [
        (task_name, example_id, label, "train", vector)
        for task_name, (features, labels) in tasks.items()
        for example_id, (vector, label) in enumerate(zip(features, labels))
    ]
    return create_small_dataframe(
        spark,
        rows,
        "task_name string, example_id bigint, label string, split string, features array<double>",
    )


def task_data(data_dir, vectors, task, split="train"):
    labels = run_duckdb_query(
        f"{classification_sql.TASK_LABELS} ORDER BY trial_id", data_dir
    )
    rows = [
        row
        for row in labels
        if (row["task_name"], row["split"]) == (task, split)
        and row["trial_id"] in vectors
    ]
    return np.array([vectors[row["trial_id"]]["z"] for row in rows]), np.array(
        [row["label"] for row in rows]
    )
