"""Measure how strongly labels are associated with the first two principal components of the embeddings."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    desc_nulls_last,
    expr,
    greatest,
    isnotnull,
    lit,
    max_by,
    min_by,
    nanvl,
    regr_intercept,
    regr_slope,
    when,
)

from sigwin.operators import labels
from sigwin.operators.pca import Scatter, project, scatter_of
from sigwin.operators.percentiles import exact_percentiles, iqr_bounds
from sigwin.operators.silhouette import compute_silhouette_scores
from sigwin.operators.vector_stats import (
    select_complete_vectors,
    eta_squared,
    compute_group_moments,
    compute_spearman_correlations,
    count_vector_dims,
)
from sigwin.runtime import run_concurrently, materialize

MEASURES = ("pc1", "pc2", "pc2_resid")
EFFECTS = ("effect_pc1", "effect_pc2", "effect_resid")

# Minimum number of vectors for a 2D projection, and of non-null values for scoring a label.
MIN_PLANE_ROWS = 3
MIN_LABEL_VALUES = 100


@dataclass(frozen=True)
class PcaProjection:
    """Complete vectors projected to ``points`` with ``pc1`` and ``pc2``, and the scatter used to fit the PCA."""

    points: DataFrame
    scatter: Scatter

    def explained_shares(self) -> list[float | None]:
        """Return the explained variance ratio of each of the two components."""
        spectrum = np.append(self.scatter.spectrum(), 0)
        return [
            float(value / spectrum.sum()) if spectrum.any() else None
            for value in spectrum[:2]
        ]


@dataclass(frozen=True)
class Inliers:
    """Inlier points, their count and the regression of pc2 on pc1. ``points`` holds the residual in ``pc2_resid``."""

    points: DataFrame
    count: int
    slope: float | None
    intercept: float | None


def principal_plane(embeddings: DataFrame, *columns: str) -> PcaProjection:
    """Project the complete vectors of a wide embedding table, centred but not scaled, keeping ``columns``."""
    vectors = select_complete_vectors(embeddings, *columns)
    scatter = scatter_of(vectors, "z", count_vector_dims(embeddings))
    projected = vectors.filter(lit(scatter.count >= MIN_PLANE_ROWS)).withColumn(
        "pc", project(scatter, "z", 2)
    )
    return PcaProjection(
        projected.selectExpr(*columns, "pc[0] AS pc1", "pc[1] AS pc2"), scatter
    )


def find_inliers(points: DataFrame) -> Inliers:
    """Keep the points within the IQR bounds of both components, and regress pc2 on pc1 by least squares."""
    points = materialize(points)
    values = points.unpivot([], ["pc1", "pc2"], "component", "value")
    quartiles = exact_percentiles(
        values, ["component"], "value", {"q1": 0.25, "q3": 0.75}
    )
    for component, lower, upper in quartiles.select(
        "component", *iqr_bounds(col("q1"), col("q3"))
    ).collect():
        points = points.filter(col(component).between(lower, upper))

    has_variance = F.min("pc1") < F.max("pc1")
    regression_aggs = [
        when(has_variance, agg_fn("pc2", "pc1"))
        for agg_fn in (regr_slope, regr_intercept)
    ]
    count, slope, intercept = points.agg(F.count("*"), *regression_aggs).first()
    residual = col("pc2") - (lit(slope) * col("pc1") + lit(intercept))
    return Inliers(points.withColumn("pc2_resid", residual), count, slope, intercept)


def _continuous_effects(inliers: DataFrame) -> DataFrame:
    dtype = dict(inliers.dtypes).get(labels.CONTINUOUS_LABEL)
    value = col(labels.CONTINUOUS_LABEL) if dtype else lit(None)
    if dtype not in ("timestamp", "timestamp_ntz", "date"):
        value = nanvl(value.try_cast("double"), lit(None))
    correlations = compute_spearman_correlations(
        inliers.select(value.alias("time"), _measure_values().alias("z")), "time"
    )
    return correlations.select(
        lit(labels.CONTINUOUS_LABEL).alias("column_name"),
        "dim",
        col("rho").alias("effect"),
    )


def _measure_values() -> Column:
    """Return the measures as an array, filling nulls with zero so that an undefined residual shows no effect."""
    return array(*(coalesce(name, lit(0.0)) for name in MEASURES))


def _compute_group_separation(grouped: DataFrame, moments: DataFrame) -> DataFrame:
    pc_moments = moments.filter(col("dim") < 2).groupBy(
        *labels.GROUP_KEY, col("n").alias("n_points")
    )
    centroids = pc_moments.agg(
        min_by("z_mean", "dim").alias("centre_x"),
        max_by("z_mean", "dim").alias("centre_y"),
        expr("sum(z_std * z_std) AS variance"),
    )
    # Each label has only its main groups plus the "other" group, so candidate pruning is unnecessary.
    scores = compute_silhouette_scores(
        grouped.selectExpr(*labels.GROUP_KEY, "pc1 AS x", "pc2 AS y"),
        centroids,
        float("inf"),
    )
    mean_silhouette = F.sum(col("n_points") * col("silhouette")) / F.sum("n_points")
    return scores.groupBy("column_name").agg(
        count_if(col("group_label") != labels.OTHER_GROUP)
        .cast("int")
        .alias("n_groups_used"),
        when(F.min("n_points") >= labels.MIN_GROUP_ROWS, mean_silhouette).alias(
            "silhouette_2d"
        ),
    )


def assign_label_groups(
    inliers: DataFrame, counts: DataFrame, *columns: str
) -> DataFrame:
    """Return one row per point and non-null categorical label, with ``columns`` and the assigned label group."""
    values = labels.label_values(inliers, labels.categorical_columns(inliers), *columns)
    return labels.merge_rare_groups(values, materialize(labels.main_groups(counts)))


def timed_points(inliers: DataFrame) -> DataFrame:
    """Return the points that have a questionnaire time, adding it as epoch seconds in ``prompt_seconds``.

    The result is empty if there are too few points to score.
    """
    timestamped = inliers.filter(isnotnull(labels.CONTINUOUS_LABEL))
    seconds = (
        expr(f"{labels.CONTINUOUS_LABEL} - TIMESTAMP_NTZ '1970-01-01'")
        .cast("decimal(20, 6)")
        .cast("double")
    )
    return timestamped.filter(lit(timestamped.count() >= MIN_LABEL_VALUES)).withColumn(
        "prompt_seconds", seconds
    )


def probe_labels(inliers: DataFrame) -> DataFrame:
    """Return each label column's coverage and effect size on pc1, pc2 and the residual, strongest first.

    The effect size is eta squared over the main groups for a categorical label, and the Spearman correlation for the
    questionnaire time. ``signal_score`` is the largest absolute value of the three effects.
    """
    columns = labels.label_columns(inliers)

    def compute_categorical_stats() -> tuple[DataFrame, DataFrame, DataFrame]:
        counts = materialize(labels.value_counts(inliers, columns))
        grouped = assign_label_groups(inliers, counts, *MEASURES)
        # There are only three rows per main group, so coalesce to one partition to aggregate without a shuffle.
        moments = compute_group_moments(
            grouped.withColumn("z", _measure_values())
        ).coalesce(1)
        effects = eta_squared(moments).selectExpr(
            "column_name", "dim", "eta_squared AS effect"
        )
        return counts, effects, _compute_group_separation(grouped, moments)

    (counts, categorical_effects, separation), continuous_effects = run_concurrently(
        inliers.sparkSession,
        compute_categorical_stats,
        lambda: _continuous_effects(inliers),
    )
    effects = (
        categorical_effects.unionByName(continuous_effects)
        .groupBy("column_name")
        .agg(
            *(
                F.max(when(col("dim") == dim, col("effect"))).alias(name)
                for dim, name in enumerate(EFFECTS)
            )
        )
    )

    has_enough_values = col("non_null") >= MIN_LABEL_VALUES
    label_type = when(
        col("column_name") == labels.CONTINUOUS_LABEL, "continuous"
    ).otherwise("categorical")
    coverage = labels.coverage(counts, columns)
    return (
        coverage.join(effects, "column_name", "left")
        .join(separation, "column_name", "left")
        .withColumn("signal_score", greatest(*map(F.abs, EFFECTS)))
        .select(
            *coverage.columns,
            when(has_enough_values, label_type)
            .otherwise("insufficient")
            .alias("label_type"),
            *(
                when(has_enough_values, col(name)).alias(name)
                for name in ("n_groups_used", *EFFECTS, "signal_score", "silhouette_2d")
            ),
        )
        .repartition(1)
        .sortWithinPartitions(
            "label_type", desc_nulls_last("signal_score"), "column_name"
        )
    )
