import numpy as np
import pandas as pd
import pytest

from sigwin.jobs import inspection
from sigwin.operators import probing, silhouette, vector_stats
from sigwin.operators.silhouette import compute_silhouette_scores
from sigwin.plans import vectors
from sigwin.runtime import create_small_dataframe
from sigwin.sinks.reports import read_report
from tests import brute_force
from tests.building import INF, NAN, make_wide_embeddings_df
from tests.comparing import assert_same_rows, collect_by_key, is_close, collect_rows


@pytest.fixture(scope="module")
def stored(data_dir):
    return pd.read_parquet(f"{data_dir}/archived_vectors.parquet")


@pytest.fixture(scope="module")
def plane(stored):
    complete_pdf = stored[np.isfinite(stored.filter(regex="^z_")).all(axis=1)]
    if len(complete_pdf) < 3:
        pytest.skip("these tables have no complete vectors")
    z = complete_pdf.filter(regex="^z_").to_numpy()
    axes = np.linalg.svd(z - z.mean(axis=0), full_matrices=False).Vh[:2]
    pc1, pc2 = (
        (z - z.mean(axis=0)) @ axis * np.sign(axis[np.abs(axis).argmax()])
        for axis in axes
    )
    return complete_pdf.assign(pc1=pc1, pc2=pc2)


@pytest.fixture(scope="module")
def inliers(plane):
    p25, p75 = np.quantile(plane[["pc1", "pc2"]], [0.25, 0.75], axis=0)
    inlier_pdf = plane[
        (np.abs(plane[["pc1", "pc2"]] - (p25 + p75) / 2) <= 2 * (p75 - p25)).all(axis=1)
    ]
    slope, intercept = np.polyfit(inlier_pdf.pc1, inlier_pdf.pc2, 1)
    return inlier_pdf.assign(
        slope=slope,
        intercept=intercept,
        pc2_resid=inlier_pdf.pc2 - slope * inlier_pdf.pc1 - intercept,
    )


def assert_matches(actual_df, expected_pdf):
    assert_same_rows(actual_df, expected_pdf[actual_df.columns].to_dict("records"))


def test_pca_projection_and_explained_variance(spark, data_dir, plane):
    assert_matches(vectors.vector_pca_projection(spark, data_dir), plane)
    variances = np.linalg.eigvalsh(np.cov(plane.filter(regex="^z_").T))[::-1]
    explained_pct = 100 * variances / variances.sum()
    expected = {
        "component": range(1, 257),
        "eigenvalue": variances,
        "explained_pct": explained_pct,
        "cumulative_pct": explained_pct.cumsum(),
    }
    assert_matches(
        vectors.vector_explained_variance(spark, data_dir), pd.DataFrame(expected)
    )


def test_inlier_residuals_and_summary_stats(spark, data_dir, inliers, out):
    assert_matches(vectors.vector_inlier_residuals(spark, data_dir, out), inliers)
    for name, row in collect_by_key(
        read_report(spark, out, "inlier_summary"), "measure"
    ).items():
        actual = [
            row[stat]
            for stat in (
                "n",
                "mean_value",
                "std_value",
                "min_value",
                "p25",
                "p50",
                "p75",
                "max_value",
            )
        ]
        assert is_close(actual, inliers[name].describe().to_numpy(), 1e-9)


def test_scatter_data_for_most_frequent_subjects(spark, data_dir, inliers):
    counts = inliers.groupby("subject").size()
    ranks = counts.rank(method="first", ascending=False).astype(int)
    ranked_pdf = inliers.assign(
        subject_rank=inliers.subject.map(ranks),
        subject_rows=inliers.subject.map(counts),
    )
    assert_matches(
        vectors.top_subject_scatter(spark, data_dir),
        ranked_pdf[ranked_pdf.subject_rank <= 10],
    )


def test_scatter_data_for_prompt_time(spark, data_dir, inliers):
    timestamped_pdf = inliers.dropna(subset="prompt_time")
    epoch_seconds = (timestamped_pdf.prompt_time - pd.Timestamp(0)).dt.total_seconds()
    assert_matches(
        vectors.prompt_time_scatter(spark, data_dir),
        timestamped_pdf.assign(prompt_seconds=epoch_seconds),
    )


def test_timed_points_ignores_session_time_zone_and_requires_100_points(spark):
    time_expr = "array(TIMESTAMP_NTZ '1969-12-31 23:59:58.75', TIMESTAMP_NTZ '2025-03-09 02:30:00', NULL)[id % 3]"
    input_dfs = [
        spark.range(count).selectExpr(f"{time_expr} AS prompt_time")
        for count in (149, 148)
    ]
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        at_min_df, below_min_df = map(probing.timed_points, input_dfs)
        assert {row.prompt_seconds for row in at_min_df.collect()} == {
            -1.25,
            1_741_487_400,
        } and below_min_df.isEmpty()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_subject_silhouette_scores(spark, data_dir, inliers):
    scored_pdf = inliers.assign(
        score=brute_force.silhouette_scores(
            inliers[["pc1", "pc2"]].to_numpy(), inliers.subject
        )
    )
    expected_pdf = scored_pdf.groupby("subject", as_index=False).score.agg(
        n_points="size", silhouette="mean"
    )
    assert_same_rows(
        vectors.subject_silhouette(spark, data_dir),
        expected_pdf.to_dict("records"),
        tolerance=0.005,
    )


def main_groups(values):
    labels = values.map(
        lambda value: value if isinstance(value, str) else f"{value:.15g}"
    )
    counts = labels.groupby(labels).size().sort_values(ascending=False, kind="stable")
    return labels.where(
        labels.isin(
            (counts[counts >= 15] if counts.max() >= 15 else counts).index[:12]
        ),
        "Other",
    )


def test_scatter_data_for_all_categorical_labels(spark, data_dir, inliers):
    label_cols = [
        "subject",
        "sleep_feedback",
        "prompt_id",
        *(f"q{number}" for number in range(1, 10)),
    ]
    label_pdfs = [
        inliers.assign(
            column_name=name, group_label=main_groups(inliers[name].dropna())
        )
        for name in label_cols
    ]
    assert_matches(
        vectors.label_scatter_points(spark, data_dir),
        pd.concat(label_pdfs).dropna(subset="group_label"),
    )


def probe_column(inliers, label_col):
    labeled_pdf = inliers[inliers[label_col].notna()]
    measures = list(probing.MEASURES)
    label_type = "insufficient"
    n_groups = None
    effect_sizes = [None] * 3
    silhouette_score = None
    if len(labeled_pdf) >= 100 and label_col == "prompt_time":
        label_type = "continuous"
        effect_sizes = (
            labeled_pdf[measures]
            .rank()
            .corrwith(labeled_pdf[label_col].rank())
            .tolist()
        )
    elif len(labeled_pdf) >= 100:
        labels = main_groups(labeled_pdf[label_col])
        label_type = "categorical"
        n_groups = len(set(labels) - {"Other"})
        effect_sizes = (
            labeled_pdf[measures].groupby(labels).transform("mean").var()
            / labeled_pdf[measures].var()
        ).tolist()
        if labels.nunique() > 1 and labels.value_counts().min() >= 15:
            silhouette_score = brute_force.silhouette_scores(
                labeled_pdf[["pc1", "pc2"]].to_numpy(), labels
            ).mean()
    signal_score = None if label_type == "insufficient" else max(map(abs, effect_sizes))
    coverage = [
        len(labeled_pdf),
        round(100 * len(labeled_pdf) / len(inliers), 2),
        labeled_pdf[label_col].nunique(),
    ]
    return [
        *coverage,
        label_type,
        n_groups,
        *effect_sizes,
        signal_score,
    ], silhouette_score


def test_probe_scores_every_label(spark, data_dir, inliers, out):
    rows = collect_rows(vectors.probe_embedding_labels(spark, data_dir, out))
    sort_keys = [
        (row["label_type"], 1 if row["signal_score"] is None else -row["signal_score"])
        for row in rows
    ]
    assert len(rows) == 13 and sort_keys == sorted(sort_keys)
    for label_col, *actual, actual_silhouette in (row.values() for row in rows):
        expected, expected_silhouette = probe_column(inliers, label_col)
        assert is_close(actual, expected, 1e-9) and is_close(
            actual_silhouette, expected_silhouette, 0.005
        ), label_col
    assert read_report(spark, out, "principal_plane").first().n_inliers == len(inliers)


def test_iqr_fences_use_approximate_quartiles_with_exact_outlier_counts(
    spark, data_dir, stored
):
    fences_by_dim = collect_by_key(
        vectors.approx_dimension_fences(spark, data_dir), "dim"
    )
    for dim, values in enumerate(stored.filter(regex="^z_").to_numpy().T):
        row = fences_by_dim[dim]
        values = values[np.isfinite(values)]
        for name, quantile in (("p25", 0.25), ("p50", 0.5), ("p75", 0.75)):
            assert (values < row[name]).sum() <= (quantile + 0.002) * len(values) + 1
            assert (values <= row[name]).sum() >= (quantile - 0.002) * len(values) - 1
        assert row["upper_fence"] == row["p75"] + 1.5 * (row["p75"] - row["p25"])
        is_outlier = (values < row["lower_fence"]) | (values > row["upper_fence"])
        assert (row["n"], row["n_outside"]) == (len(values), is_outlier.sum())


def test_small_sample_is_subset_of_large_sample(spark, data_dir, stored):
    sample_pdf = vectors.vector_seeded_sample(
        spark, data_dir, large=40, small=15
    ).toPandas()
    assert (sample_pdf.vector_id.nunique(), sample_pdf.in_small_sample.sum()) == (
        40,
        15,
    )
    assert len(sample_pdf.merge(stored)) == 40
    assert vectors.vector_seeded_sample(spark, data_dir).count() == min(
        len(stored), 50_000
    )


def test_inspection_reports_columns_preview_and_subject_counts(spark, out):
    embeddings_df = make_wide_embeddings_df(
        spark,
        np.array([[3.0, 4], [0, 0], [1, INF], [NAN, 1]]),
        subject=["b", "a", "b", "b"],
    )
    health = inspection.inspect_table(embeddings_df, out).first()
    assert (
        health.n_incomplete,
        health.cell_mean,
        health.norm_mean,
        health.norm_max,
    ) == (2, 1.75, 2.5, 5)
    assert read_report(spark, out, "rows_per_subject").collect() == [("b", 3), ("a", 1)]
    assert [
        row[0] for row in read_report(spark, out, "metadata_columns").collect()
    ] == ["vector_id", "subject"]
    assert read_report(spark, out, "preview").count() == 3


def test_probe_reports_insufficient_data_without_complete_vectors(spark, out):
    summary_df = inspection.probe_table(
        make_wide_embeddings_df(spark, np.full((5, 2), NAN)), out
    )
    assert summary_df.collect() == [
        ("subject", 0, None, 0, "insufficient", *[None] * 6)
    ]


def test_constant_dimensions_standardize_to_zero_with_null_effect_size_and_correlation(
    spark,
):
    embeddings_df = make_wide_embeddings_df(
        spark,
        np.column_stack([[0.1] * 6, [1.0, 1, 2, 2, 5, 9]]),
        time=[1, 1, 2, 3, 4, None],
    ).repartition(3)
    complete_df = vector_stats.select_complete_vectors(embeddings_df, "time")
    assert {
        row.z_scaled[0] for row in vector_stats.standardize(complete_df).collect()
    } == {0}
    moments_df = vector_stats.compute_group_moments(
        complete_df.selectExpr("'c' AS column_name", "z[1] AS group_label", "z")
    )
    assert {
        row.dim: row.eta_squared
        for row in vector_stats.eta_squared(moments_df).collect()
    } == {0: None, 1: 1}
    rho = np.corrcoef([1.5, 1.5, 3.5, 3.5, 5], [1.5, 1.5, 3, 4, 5])[0, 1]
    assert sorted(
        vector_stats.compute_spearman_correlations(complete_df, "time").collect()
    ) == [(0, 5, None), (1, 5, pytest.approx(rho))]


@pytest.mark.parametrize(
    "values",
    [np.linspace(0.1, 0.7, 61), np.full(3, 2.0)],
    ids=["on_the_edges", "all_equal"],
)
def test_histograms_match_numpy(spark, values):
    norms_df = create_small_dataframe(
        spark, [(value,) for value in [*values, NAN]], "norm double"
    )
    bins = (
        vector_stats.compute_histogram(norms_df, ["norm"], 60)
        .orderBy("bin_no")
        .collect()
    )
    counts, edges = np.histogram(values, 60)
    assert ([row.n for row in bins], [row.lower_edge for row in bins]) == (
        counts.tolist(),
        edges[:-1].tolist(),
    )


def test_silhouette_prunes_candidate_groups_for_high_cardinality_labels(
    spark, monkeypatch
):
    normal = np.random.default_rng(0).normal
    labels = np.arange(3000) % 300
    coords = normal(0, 6, (300, 2))[labels] + normal(0, 0.5, (3000, 2))
    rows = [("subject", f"{label:03d}", x, y) for label, (x, y) in zip(labels, coords)]
    points_df = create_small_dataframe(
        spark, rows, "column_name string, group_label string, x double, y double"
    )
    candidate_dfs = []
    original_measure = silhouette._measure
    monkeypatch.setattr(
        silhouette,
        "_measure",
        lambda df, cells: candidate_dfs.append(df) or original_measure(df, cells),
    )
    actual = [
        row.silhouette
        for row in compute_silhouette_scores(points_df).orderBy("group_label").collect()
    ]
    assert actual == pytest.approx(
        brute_force.silhouette_scores(coords, labels).reshape(10, 300).mean(axis=0),
        abs=0.005,
    )
    assert candidate_dfs[-1].selectExpr("sum(size(sites))").first()[0] <= 33 * 3000


@pytest.mark.parametrize("candidates", [32, 2.1], ids=["all_groups", "narrowed"])
def test_silhouette_scores_match_brute_force_for_edge_case_clusters(spark, candidates):
    normal = np.random.default_rng(1).normal
    cases = {
        "overlapping": [
            normal(0, 1, (3000, 2)),
            normal(0.5, 2, (500, 2)),
            normal(9, 1, (1, 2)),
        ],
        "far_outlier": [
            np.r_[normal(0, 0.001, (800, 2)), [[3, 3]]],
            normal(0.002, 0.001, (300, 2)),
        ],
        "nested": [
            np.r_[normal(-5, 0.1, (400, 2)), normal(5, 0.1, (400, 2))],
            normal(5, 0.02, (200, 2)),
        ],
        "coincident": [np.full((7, 2), 0.1), np.full((3, 2), 0.1)],
    }
    rows = [
        (name, str(idx), x, y)
        for name, groups in cases.items()
        for idx, group in enumerate(groups)
        for x, y in group
    ]
    points_df = create_small_dataframe(
        spark,
        [*rows, ("alone", "0", 1, 1)],
        "column_name string, group_label string, x double, y double",
    )
    actual = collect_by_key(
        compute_silhouette_scores(points_df, candidates_per_cell=candidates),
        "column_name",
        "group_label",
    )
    assert actual["alone", "0"]["silhouette"] is None
    for name, groups in cases.items():
        labels = np.repeat(range(len(groups)), [len(group) for group in groups])
        expected = brute_force.silhouette_scores(np.concatenate(groups), labels)
        for idx, group in enumerate(groups):
            assert actual[name, str(idx)]["n_points"] == len(group)
            assert actual[name, str(idx)]["silhouette"] == pytest.approx(
                expected[labels == idx].mean(), abs=0.01
            ), name


def test_silhouette_salted_join_matches_broadcast_join(spark, monkeypatch):
    coords = (
        np.random.default_rng(0).normal(size=(600, 2)) + np.arange(600)[:, None] % 12
    )
    rows = [("own", str(idx % 12), x, y) for idx, (x, y) in enumerate(coords.tolist())]
    points_df = create_small_dataframe(
        spark, rows, "column_name string, group_label string, x double, y double"
    )
    broadcast_rows = sorted(compute_silhouette_scores(points_df).collect())
    joined_dfs = []
    original_join = silhouette._beside_targets
    monkeypatch.setattr(silhouette, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(silhouette, "SITES_PER_LANE", 100)
    monkeypatch.setattr(
        silhouette,
        "_beside_targets",
        lambda *args: joined_dfs.append(original_join(*args)) or joined_dfs[-1],
    )
    salted_rows = sorted(compute_silhouette_scores(points_df).collect())
    assert [row.silhouette for row in salted_rows] == pytest.approx(
        [row.silhouette for row in broadcast_rows], abs=1e-12
    )
    salt_counts = (
        joined_dfs[-1]
        .select("target", "lane")
        .distinct()
        .groupBy("target")
        .count()
        .collect()
    )
    assert len(salt_counts) == 12 and min(count for _, count in salt_counts) > 2
