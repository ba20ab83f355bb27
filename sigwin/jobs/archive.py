"""Maintain stored embedding tables: merge the outputs of multiple runs and export them for downstream models."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    isnotnull,
    isnull,
    max_by,
    struct,
)

from sigwin.functions.arrays import nullify_non_finite
from sigwin.jobs.window_embeddings import get_embedding_table
from sigwin.operators.ordering import top_n_per_group
from sigwin.operators.quality import resolve_labels, label_min_max_aggregates
from sigwin.operators.vector_stats import WINDOW_FAMILIES, count_vector_dims
from sigwin.operators.wide import as_array, family_columns, to_wide
from sigwin.schemas import LABEL_TYPES
from sigwin.sinks.reports import read_report, write_reports


def _get_latest_per_window(runs_df: DataFrame) -> DataFrame:
    return top_n_per_group(
        runs_df, ["window_uid"], [desc("run_at"), desc("vector_id")], 1, rank="_rank"
    ).drop("_rank")


def merge_runs(runs_df: DataFrame, output_dir: str) -> None:
    """Upsert rows from any number of runs into the ``embeddings`` table, keeping one row per window.

    The row with the latest ``run_at`` is kept, with ties broken by the highest ``vector_id``. Only new windows and rows
    newer than the stored version are written, so the merge is idempotent and independent of run order.
    """
    table = get_embedding_table(runs_df.sparkSession, output_dir)
    updates_df = _get_latest_per_window(runs_df)
    if table.exists():
        row_version = struct("run_at", "vector_id")
        existing_df = table.read().select("window_uid", row_version.alias("_stored"))
        joined_df = updates_df.join(existing_df.hint("merge"), "window_uid", "left")
        updates_df = joined_df.filter(
            isnull("_stored") | (row_version > col("_stored"))
        ).to(runs_df.schema)
    table.upsert(updates_df)


def export_concat(wide_df: DataFrame, output_dir: str) -> str:
    """Write the table sorted by window with both vectors concatenated as ``z_concat``, and return its Parquet path."""
    # Including the row id in the sort key lets the range partitioner split a heavily duplicated window, avoiding skew.
    sort_columns = [
        name for name in ("window_uid", "vector_id") if name in wide_df.columns
    ]
    sorted_df = wide_df.drop(*family_columns(wide_df, "z_concat")).orderBy(sort_columns)
    concat_df = sorted_df.withColumn(
        "z_concat", nullify_non_finite(as_array(wide_df, *WINDOW_FAMILIES))
    )
    return get_embedding_table(wide_df.sparkSession, output_dir).replace(
        to_wide(concat_df, {"z_concat": count_vector_dims(wide_df)})
    )


def pool_by_questionnaire(runs_df: DataFrame, output_dir: str) -> DataFrame:
    """Write and return the ``features`` table: the answers and mean vector ``z`` per subject and questionnaire.

    Windows are deduplicated as in :func:`merge_runs`, and means ignore non-finite values. Answers that differ across
    windows are set to null and listed in ``conflicts``. The ``left_out`` report counts superseded rows and windows
    without a questionnaire.
    """
    answer_columns = [name for name in LABEL_TYPES if name != "prompt_id"]
    vector_columns = family_columns(runs_df, *WINDOW_FAMILIES)
    means_sql = ", ".join(
        f"avg(if(abs({name}) < double('inf'), {name}, NULL))" for name in vector_columns
    )
    pooled_df = (
        _get_latest_per_window(runs_df)
        .filter(isnotnull("prompt_id"))
        .groupBy("subject", "prompt_id")
        .agg(
            count("*").alias("n_windows"),
            *label_min_max_aggregates(answer_columns),
            expr(f"array({means_sql}) AS z"),
        )
    )
    latest_prompt_is_null = max_by(
        isnull("prompt_id"), struct("run_at", "vector_id")
    ).alias("unasked")
    window_stats_df = runs_df.groupBy("window_uid").agg(
        count("*").alias("n_rows"), latest_prompt_is_null
    )
    write_reports(
        output_dir,
        features=pooled_df.select(
            "subject", "prompt_id", "n_windows", *resolve_labels(answer_columns), "z"
        ),
        left_out=window_stats_df.selectExpr(
            "nvl(sum(n_rows - 1), 0) AS n_superseded",
            "count_if(unasked) AS n_without_prompt",
        ),
    )
    return read_report(runs_df.sparkSession, output_dir, "features")
