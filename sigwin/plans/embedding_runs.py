"""Queries that build, refresh, merge and export embedding tables, and return the written output."""

from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from sigwin.functions.arrays import nullify_non_finite
from sigwin.jobs import archive, window_embeddings
from sigwin.jobs.window_embeddings import (
    RunOptions,
    get_embedding_table,
    plan_run,
    with_vector_arrays,
)
from sigwin.learning.network import Encoder
from sigwin.operators.quality import WindowSettings
from sigwin.operators.vector_stats import WINDOW_FAMILIES
from sigwin.operators.wide import as_array
from sigwin.runtime import materialize, new_scratch_path, create_small_dataframe
from sigwin.schemas import to_ddl
from sigwin.sources.recordings import select_largest_files
from sigwin.sources.tables import read_table
from sigwin.sources.weights import load_encoders

# A smoke run takes the first windows of one file per subject, keeps all that have a valid sample, and ignores labels.
SMOKE_OPTIONS = RunOptions(
    window=WindowSettings(min_valid_fraction=0, min_valid_frames=1),
    max_windows_per_file=32,
    include_z_concat=True,
    quarantine_conflicts=False,
)
SMOKE_DIMS = 128


def _read_recording_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "gaze_samples"), read_table(
        spark, data_dir, "recording_files"
    )


def _load_default_encoders(spark: SparkSession, data_dir: str) -> dict[str, Encoder]:
    return load_encoders(
        read_table(spark, data_dir, "model_weights"), **RunOptions().models
    )


def _run_embedding_build(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> dict[str, Any]:
    """Build the embeddings and return the run summary. Output written to a scratch directory is never refreshed."""
    encoders = _load_default_encoders(spark, data_dir)
    plan = plan_run(*_read_recording_tables(spark, data_dir))
    target_dir = output_dir or new_scratch_path(spark, "window-embeddings")
    return window_embeddings.build_embeddings(
        plan, encoders, target_dir, refreshable=output_dir is not None
    )


def build_window_embeddings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Embed the valid windows of all usable recordings, and write the wide table and run summary."""
    embeddings = spark.read.parquet(
        _run_embedding_build(spark, data_dir, output_dir)["outputs"][
            "embeddings_parquet"
        ]
    )
    return with_vector_arrays(embeddings, *WINDOW_FAMILIES)


def window_run_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the embedding table and return the counters from its run summary."""
    counters = _run_embedding_build(spark, data_dir, output_dir)["counters"]
    drop_counts = counters.pop("drop_reasons")
    counters |= {
        reason: drop_counts.get(reason, 0)
        for reason in ("low_valid_fraction", "too_few_valid_frames")
    }
    return create_small_dataframe(
        spark, [counters.values()], to_ddl(dict.fromkeys(counters, "bigint"))
    )


def smoke_run_embeddings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Smoke test the full embedding job on the first windows of each subject's largest file, and verify the output."""
    output_dir = output_dir or new_scratch_path(spark, "smoke-run")
    encoders, (samples, listing) = _load_default_encoders(
        spark, data_dir
    ), _read_recording_tables(spark, data_dir)
    largest_files = materialize(
        listing.join(select_largest_files(listing, samples), "file_path", "left_semi")
    )
    plan = plan_run(samples, largest_files, SMOKE_OPTIONS)
    summary = window_embeddings.build_embeddings(plan, encoders, output_dir)
    embeddings = get_embedding_table(spark, output_dir).read()
    window_embeddings.verify_run(embeddings, summary, SMOKE_DIMS)
    ranks = plan.windows.select("window_uid", "window_rank")
    ranked = with_vector_arrays(embeddings, "z_concat").join(
        ranks.hint("merge"), "window_uid"
    )
    return ranked.select(
        "window_uid",
        "subject",
        "source_file",
        "window_rank",
        "orig_len",
        "valid_count",
        "z_concat",
    )


def refresh_window_embeddings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    since: datetime = datetime(2025, 3, 17),
) -> DataFrame:
    """Incrementally refresh the table with samples received at or after ``since``, and return each window's action.

    If the table does not exist, it is first built from the earlier samples.
    """
    output_dir = output_dir or new_scratch_path(spark, "window-embeddings")
    encoders, (samples, listing) = _load_default_encoders(
        spark, data_dir
    ), _read_recording_tables(spark, data_dir)
    is_new = col("received_at") >= lit(since.isoformat()).cast("timestamp_ntz")
    table = get_embedding_table(spark, output_dir)
    if not table.exists():
        window_embeddings.build_embeddings(
            plan_run(samples.filter(~is_new), listing), encoders, output_dir
        )
    previous_version = table.read()
    window_embeddings.refresh_embeddings(
        samples, samples.filter(is_new), listing, encoders, output_dir
    )
    diff = window_embeddings.compare_versions(
        previous_version, with_vector_arrays(table.read(), *WINDOW_FAMILIES)
    )
    return diff.select(
        "window_uid", "action", "orig_len", "valid_count", *WINDOW_FAMILIES
    )


def merge_vector_runs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert archived runs into a table with one row per window, in two batches: all earlier runs, then the latest."""
    output_dir = output_dir or new_scratch_path(spark, "merged-vectors")
    runs = read_table(spark, data_dir, "archived_vectors")
    latest_run_at = runs.agg(F.max("run_at").cast("string")).first()[0]
    is_latest = col("run_at") == lit(latest_run_at).cast("timestamp_ntz")
    for batch in (runs.filter(~is_latest), runs.filter(is_latest)):
        archive.merge_runs(batch, output_dir)
    merged = get_embedding_table(spark, output_dir).read()
    vector_columns = [
        nullify_non_finite(as_array(merged, family)).alias(family)
        for family in WINDOW_FAMILIES
    ]
    return merged.select(
        "window_uid", "vector_id", "run_at", "subject", *vector_columns
    )


def export_concat_vectors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the archived table with position and velocity vectors concatenated, and return those vectors."""
    output_dir = output_dir or new_scratch_path(spark, "exported-vectors")
    exported = spark.read.parquet(
        archive.export_concat(
            read_table(spark, data_dir, "archived_vectors"), output_dir
        )
    )
    return exported.select(
        "vector_id", "window_uid", as_array(exported, "z_concat").alias("z_concat")
    )


def questionnaire_feature_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a feature table with one pooled vector per subject and questionnaire, and the answers as model targets."""
    output_dir = output_dir or new_scratch_path(spark, "questionnaire-features")
    return archive.pool_by_questionnaire(
        read_table(spark, data_dir, "archived_vectors"), output_dir
    )
