import numpy as np
import pytest

from sigwin.jobs import evaluation
from sigwin.plans import classification, classification_sql, representations
from sigwin.runtime import materialize, create_small_dataframe
from tests import brute_force
from tests.comparing import (
    assert_same_rows,
    collect_by_key,
    collect_rows,
    run_duckdb_query,
)

POINTS_SCHEMA = "map string, id bigint, x double, y double"


def make_vectors_df(spark, **groups):
    rows = [
        (name, index, vector)
        for name, matrix in groups.items()
        for index, vector in enumerate(matrix)
    ]
    return create_small_dataframe(
        spark, rows, "name string, number bigint, z array<double>"
    )


def pairwise_distances(points):
    distances = np.array([np.linalg.norm(points - point, axis=1) for point in points])
    np.fill_diagonal(distances, np.inf)
    return distances


def perplexity(weights):
    return np.exp(-np.sum(weights * np.log(weights + 1e-300)))


def test_neighbor_graph_matches_exact_knn(spark, data_dir):
    vectors = collect_by_key(
        representations.trial_representations(spark, data_dir), "trial_id"
    )
    graph_pdf = classification.representation_neighbor_graph(spark, data_dir).toPandas()
    assert graph_pdf.task_name.nunique() == 6
    for _, edges in graph_pdf.sort_values(["trial_id", "neighbor_rank"]).groupby(
        "task_name"
    ):
        z = np.array([vectors[trial_id]["z"] for trial_id in edges.trial_id.unique()])
        k = min(91, len(z) - 1)
        expected_distances = np.sort(pairwise_distances(brute_force.standardize(z, z)))[
            :, :k
        ]
        np.testing.assert_allclose(
            edges.distance, expected_distances.ravel(), atol=1e-6
        )
        assert edges.groupby("trial_id").affinity.agg(
            perplexity
        ).tolist() == pytest.approx([min(k, 30)] * len(z), 1e-3)


def kl_divergence(joint_probs, coords):
    kernel = 1 / (1 + np.square(pairwise_distances(coords)))
    return np.sum(
        joint_probs[joint_probs > 0]
        * np.log(joint_probs[joint_probs > 0] * kernel.sum() / kernel[joint_probs > 0])
    )


def exact_tsne(joint_probs):
    """Run standard exact t-SNE: random initialization, 1000 steps, 12x early exaggeration for the first 250."""
    coords = np.random.default_rng(0).normal(0, 1e-4, (len(joint_probs), 2))
    updates = np.zeros_like(coords)
    gains = np.ones_like(coords)
    for step in range(1000):
        kernel = 1 / (1 + np.square(coords[:, None] - coords).sum(axis=2)) - np.eye(
            len(joint_probs)
        )
        pair_weights = (
            (12 if step < 250 else 1) * joint_probs - kernel / kernel.sum()
        ) * kernel
        gradients = 4 * (
            pair_weights.sum(axis=1, keepdims=True) * coords - pair_weights @ coords
        )
        gains = np.where(updates * gradients < 0, gains + 0.2, gains * 0.8).clip(0.01)
        updates = (0.5 if step < 250 else 0.8) * updates - 500 * gains * gradients
        coords += updates
    return coords


def test_projects_all_trials_before_filtering_to_top_labels(spark):
    labels = {("a", "train"): "bbaaBcccd", ("a", "test"): "dd", ("lone", "train"): "x"}
    rows = [
        (*key, label) for key, group_labels in labels.items() for label in group_labels
    ]
    rows = [
        (*row, trial_id, [trial_id % 3, trial_id**0.5])
        for trial_id, row in enumerate(rows)
    ]
    labelled_df = create_small_dataframe(
        spark,
        rows,
        "task_name string, split string, label string, trial_id long, z array<double>",
    )
    top_pdf, full_pdf = (
        evaluation.project_top_labels(labelled_df.repartition(n), n).toPandas()
        for n in (2, 5)
    )
    label_counts = top_pdf[
        ["split", "label", "label_rank", "label_trials", "n_trials"]
    ].value_counts()
    assert dict(label_counts) == {
        ("train", "c", 1, 3, 9): 3,
        ("train", "a", 2, 2, 9): 2,
        ("test", "d", 1, 2, 2): 2,
    }
    assert len(full_pdf) == 11 and len(top_pdf.merge(full_pdf)) == len(top_pdf)


def test_top_label_projection_selects_same_trials_as_sql(spark, data_dir):
    trial_ids = (
        representations.trial_representations(spark, data_dir)
        .select("trial_id")
        .toPandas()
        .trial_id.tolist()
    )
    reference_sql = f"""
        WITH counted AS (
            SELECT task_name, split, trial_id, label,
                count(*) OVER (PARTITION BY task_name, split, label) AS label_trials,
                count(*) OVER (PARTITION BY task_name, split) AS n_trials
            FROM ({classification_sql.TASK_LABELS})
            WHERE trial_id IN {trial_ids} AND task_name NOT IN ('identity_sessions', 'identity_scenes')
        )
        SELECT task_name, split, trial_id, label,
            dense_rank() OVER (PARTITION BY task_name, split ORDER BY label_trials DESC, label) AS label_rank,
            label_trials, n_trials
        FROM counted WHERE n_trials > 1 QUALIFY label_rank <= 10
    """
    rows = collect_rows(classification.task_map_top_labels(spark, data_dir))
    assert np.isfinite([(row.pop("map_x"), row.pop("map_y")) for row in rows]).all()
    assert_same_rows(rows, run_duckdb_query(reference_sql, data_dir))
