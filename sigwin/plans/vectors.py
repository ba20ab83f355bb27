"""Queries that profile and probe the stored window embeddings in ``archived_vectors``."""

from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit

from sigwin.jobs import inspection
from sigwin.operators import labels, pca, percentiles, vector_stats
from sigwin.operators.probing import (
    find_inliers,
    assign_label_groups,
    principal_plane,
    timed_points,
)
from sigwin.operators.sampling import seeded_sample
from sigwin.operators.silhouette import compute_silhouette_scores
from sigwin.operators.vector_stats import (
    WINDOW_FAMILIES,
    select_complete_vectors,
    count_vector_dims,
)
from sigwin.runtime import new_scratch_path, create_small_dataframe
from sigwin.sinks.reports import write_reports
from sigwin.sources.tables import read_table

HISTOGRAM_BINS = 60
EXPLAINING_LABELS = ("subject", "sleep_feedback", "prompt_id")


def _read_archived_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "archived_vectors")


def _compute_scatter(spark: SparkSession, data_dir: str) -> pca.Scatter:
    vectors = _read_archived_vectors(spark, data_dir)
    return pca.scatter_of(
        select_complete_vectors(vectors), "z", count_vector_dims(vectors)
    )


def inspect_embeddings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile the embedding table: shape, missing values, and summary statistics of its elements and norms."""
    return inspection.inspect_table(
        _read_archived_vectors(spark, data_dir),
        output_dir or new_scratch_path(spark, "inspection"),
    )


def probe_embedding_labels(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Measure the association between each label column and the first two principal components."""
    return inspection.probe_table(
        _read_archived_vectors(spark, data_dir),
        output_dir or new_scratch_path(spark, "probe"),
    )


def vector_quality_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the valid fraction and length of the embedded windows, with exact percentiles."""
    quantiles = {"p10": 0.1, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p90": 0.9}
    summary = percentiles.describe(
        _read_archived_vectors(spark, data_dir),
        ["valid_fraction", "orig_len"],
        quantiles,
    )
    return summary.select(
        "measure", "n", "mean_value", "std_value", "min_value", *quantiles, "max_value"
    )


def vector_norm_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the position and velocity embedding norms, including the 99.5th percentile as a plot limit."""
    norms = vector_stats.compute_family_norms(_read_archived_vectors(spark, data_dir))
    return percentiles.describe(
        norms, WINDOW_FAMILIES, {"norm_p995": 0.995}
    ).selectExpr(
        "measure AS family",
        "n",
        "mean_value AS norm_mean",
        "population_std AS norm_std",
        "min_value AS norm_min",
        "max_value AS norm_max",
        "norm_p995",
    )


def vector_norm_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of the position and velocity embedding norms, each with 60 equal-width bins."""
    norms = vector_stats.compute_family_norms(_read_archived_vectors(spark, data_dir))
    return vector_stats.compute_histogram(
        norms, WINDOW_FAMILIES, HISTOGRAM_BINS
    ).withColumnRenamed("measure", "family")


def vector_seeded_sample(
    spark: SparkSession, data_dir: str, large: int = 50_000, small: int = 5_000
) -> DataFrame:
    """Draw a reproducible random sample for expensive analyses and flag a smaller subset for plotting."""
    metadata = _read_archived_vectors(spark, data_dir).select(
        "vector_id", "window_uid", "subject"
    )
    sampled = seeded_sample(metadata, "vector_id", large)
    return sampled.select(
        *metadata.columns, (col("draw_no") < small).alias("in_small_sample")
    )


def standardize_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the complete vectors to zero mean and unit variance per dimension."""
    return vector_stats.standardize(
        select_complete_vectors(_read_archived_vectors(spark, data_dir), "vector_id")
    ).drop("z")


def vector_covariance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the covariance of each pair of dimensions to assess redundancy."""
    return pca.covariance_table(spark, _compute_scatter(spark, data_dir))


def vector_explained_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the explained variance of each principal component to assess effective dimensionality."""
    return pca.explained_variance(spark, _compute_scatter(spark, data_dir))


def vector_pca_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each complete vector onto the first two principal components."""
    return principal_plane(
        _read_archived_vectors(spark, data_dir), "vector_id", "subject"
    ).points


def vector_inlier_residuals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the inliers of the 2D PCA projection with their regression residuals, and write a summary report."""
    inliers = find_inliers(vector_pca_projection(spark, data_dir))
    write_reports(
        output_dir or new_scratch_path(spark, "inliers"),
        inlier_summary=inspection.describe_inliers(inliers),
    )
    coefficients = [
        lit(getattr(inliers, name)).cast("double").alias(name)
        for name in ("slope", "intercept")
    ]
    return inliers.points.select("vector_id", "pc1", "pc2", *coefficients, "pc2_resid")


def top_subject_scatter(
    spark: SparkSession, data_dir: str, n_subjects: int = 10
) -> DataFrame:
    """Return scatter plot data for the inliers of the most frequent subjects."""
    points = labels.most_frequent(
        find_inliers(vector_pca_projection(spark, data_dir)).points,
        "subject",
        n_subjects,
    )
    return points.select(
        "vector_id", "subject", "subject_rank", "subject_rows", "pc1", "pc2"
    )


def label_scatter_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inliers with their group for each categorical label, for one scatter plot per label."""
    vectors = _read_archived_vectors(spark, data_dir)
    columns = labels.categorical_columns(vectors)
    inliers = find_inliers(
        principal_plane(vectors, "vector_id", *columns).points
    ).points
    return assign_label_groups(
        inliers, labels.value_counts(inliers, columns), "vector_id", "pc1", "pc2"
    )


def prompt_time_scatter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inliers with their questionnaire time, for a scatter plot coloured by time."""
    time_col = labels.CONTINUOUS_LABEL
    inliers = find_inliers(
        principal_plane(
            _read_archived_vectors(spark, data_dir), "vector_id", time_col
        ).points
    ).points
    return timed_points(inliers.select("vector_id", "pc1", "pc2", time_col))


def subject_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each subject's silhouette score over the inliers of the 2D PCA projection."""
    inliers = find_inliers(vector_pca_projection(spark, data_dir)).points
    points = inliers.selectExpr(
        "'subject' AS column_name", "subject AS group_label", "pc1 AS x", "pc2 AS y"
    )
    return compute_silhouette_scores(points).selectExpr(
        "group_label AS subject", "n_points", "silhouette"
    )


def label_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the non-null coverage and distinct count of each label column."""
    vectors = _read_archived_vectors(spark, data_dir)
    columns = labels.label_columns(vectors)
    return labels.coverage(labels.value_counts(vectors, columns), columns)


def label_top_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows in up to 12 frequent groups per categorical label, merging the remaining groups into ``Other``."""
    vectors = _read_archived_vectors(spark, data_dir)
    counts = labels.value_counts(vectors, labels.categorical_columns(vectors))
    merged = labels.merge_rare_groups(counts, labels.main_groups(counts))
    return merged.groupBy(labels.GROUP_KEY).agg(F.sum("n").alias("n"))


def dimension_eta_squared(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute eta squared (variance explained) per dimension for subject, sleep feedback and questionnaire."""
    vectors = _read_archived_vectors(spark, data_dir)
    label_values = labels.label_values(
        select_complete_vectors(vectors, *EXPLAINING_LABELS), EXPLAINING_LABELS, "z"
    )
    effect_sizes = vector_stats.eta_squared(
        vector_stats.compute_group_moments(
            label_values.filter(isnotnull("group_label"))
        )
    )
    label_dim_pairs = create_small_dataframe(
        spark,
        product(EXPLAINING_LABELS, range(count_vector_dims(vectors))),
        "column_name string, dim int",
    )
    return label_dim_pairs.join(effect_sizes, label_dim_pairs.columns, "left").fillna(
        0, ["n", "n_groups"]
    )


def dimension_time_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each dimension's Spearman correlation with questionnaire time to detect drift over a study."""
    vectors = _read_archived_vectors(spark, data_dir)
    time_col = labels.CONTINUOUS_LABEL
    correlations = vector_stats.compute_spearman_correlations(
        select_complete_vectors(vectors, time_col), time_col
    )
    return vector_stats.fill_missing_dims(correlations, count_vector_dims(vectors), "n")


def approx_dimension_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles, outlier bounds and outlier counts for each dimension."""
    vectors = _read_archived_vectors(spark, data_dir)
    return vector_stats.compute_dimension_outlier_bounds(
        vector_stats.select_vectors(vectors), count_vector_dims(vectors)
    )
