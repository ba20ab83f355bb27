"""Inspect a stored embedding table: run health checks and probe its vectors for label information."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, desc

from sigwin.operators.labels import label_columns
from sigwin.operators.percentiles import QUARTILES, describe
from sigwin.operators.probing import (
    MEASURES,
    Inliers,
    find_inliers,
    principal_plane,
    probe_labels,
)
from sigwin.operators.vector_stats import build_health_report
from sigwin.operators.wide import metadata_columns
from sigwin.runtime import materialize, create_small_dataframe
from sigwin.sinks.reports import read_report, write_reports

PREVIEW_ROWS = 3


def inspect_table(embeddings: DataFrame, output_dir: str) -> DataFrame:
    """Write the ``health``, ``metadata_columns``, ``preview`` and ``rows_per_subject`` reports; return ``health``."""
    spark = embeddings.sparkSession
    column_types = dict(embeddings.dtypes)
    metadata_fields = [
        (name, column_types[name]) for name in metadata_columns(embeddings)
    ]
    subject_counts = embeddings.groupBy("subject").agg(count("*").alias("n_rows"))
    write_reports(
        output_dir,
        health=build_health_report(embeddings),
        metadata_columns=create_small_dataframe(
            spark, metadata_fields, "column_name string, column_type string"
        ).coalesce(1),
        preview=embeddings.limit(PREVIEW_ROWS),
        rows_per_subject=subject_counts.orderBy(desc("n_rows"), "subject"),
    )
    return read_report(spark, output_dir, "health")


def describe_inliers(inliers: Inliers) -> DataFrame:
    """Return the count, mean, sample standard deviation, quartiles, min and max of pc1, pc2 and the residual."""
    return describe(inliers.points, MEASURES, QUARTILES).drop("population_std")


def probe_table(embeddings: DataFrame, output_dir: str) -> DataFrame:
    """Write the ``probe_summary`` (one row per label column) and ``principal_plane`` reports; return the summary."""
    projection = principal_plane(embeddings, *label_columns(embeddings))
    inliers = find_inliers(projection.points)
    projection_stats = create_small_dataframe(
        embeddings.sparkSession,
        [
            (
                *projection.explained_shares(),
                projection.scatter.count,
                inliers.count,
                inliers.slope,
                inliers.intercept,
            )
        ],
        "explained_pc1 double, explained_pc2 double, n_vectors bigint, n_inliers bigint, "
        "slope double, intercept double",
    )
    summary = materialize(probe_labels(inliers.points))
    write_reports(output_dir, probe_summary=summary, principal_plane=projection_stats)
    return summary
