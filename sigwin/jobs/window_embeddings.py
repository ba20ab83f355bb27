"""Main job: compute one position and one velocity embedding per valid window of raw gaze samples.

The output directory contains the versioned tables ``embeddings``, ``quarantine`` (windows with conflicting labels) and
``refused_files``, plus ``run_summary.json``. A rerun overwrites all four.

A refreshable run also logs each window's outcome, by recording, in the ``verdicts`` log. An incremental refresh looks
up only the windows with new samples in that log and applies the delta to the counters, without reading the embeddings.
"""

import json
import logging
import posixpath
import uuid
from collections import Counter
from collections.abc import Mapping
from dataclasses import asdict, dataclass, field, replace
from datetime import UTC, datetime
from typing import Any

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
    size,
    struct,
    substring_index,
    when,
)

from sigwin.functions.arrays import all_finite
from sigwin.functions.scalars import finite_or_null
from sigwin.operators.encoding import SignalEncoder, encode_windows
from sigwin.operators.ordering import top_n_per_group
from sigwin.operators.quality import (
    DROP_REASONS,
    WindowSettings,
    assess_labelled_windows,
    is_in_window,
    require_constant_labels,
)
from sigwin.operators.resampling import build_window_knots
from sigwin.operators.wide import as_array, family_columns, metadata_columns, to_wide
from sigwin.runtime import (
    MAX_BROADCAST_ROWS,
    broadcast_if_small,
    run_concurrently,
    materialize,
)
from sigwin.schemas import FILE_KEY, LABEL_TYPES, WINDOW_KEY
from sigwin.sinks.files import HadoopFileSystem
from sigwin.sinks.recording_log import RecordingLog, AffectedRecordings
from sigwin.sinks.reports import write_reports
from sigwin.sinks.versioned import VersionedTable
from sigwin.sources.recordings import (
    limit_files_per_subject,
    list_subjects,
    list_recordings,
    refused_files,
    require_readable,
    select_subjects,
)

log = logging.getLogger(__name__)

WINDOW_COLUMNS = (
    "window_uid",
    *WINDOW_KEY,
    "window_id_str",
    "orig_len",
    "valid_count",
    "valid_fraction",
    "start_t",
    "end_t",
)
SETTING_TYPES = {
    "target_hz": "bigint",
    "window_seconds": "double",
    "target_len": "bigint",
}

SUMMARY_FILE = "run_summary.json"
VERDICT_COLUMNS = (*FILE_KEY, "window_uid", "orig_len", "outcome")

# A refresh materializes the samples of up to this many windows. Above that, a second scan is cheaper than the copy.
MAX_COPIED_WINDOWS = 5_000


@dataclass(frozen=True)
class RunOptions:
    """Input scope and output options for a run. A limit of 0 means unlimited; empty ``subjects`` means all subjects.

    ``models`` holds the encoder names recorded in the summary. With ``strict``, the run fails on a rejected file, a
    requested subject without recordings or a label conflict; otherwise these are reported and skipped.
    """

    window: WindowSettings = WindowSettings()
    models: Mapping[str, str] = field(
        default_factory=lambda: {"pos": "pos", "vel": "vel"}
    )
    subjects: tuple[str, ...] = ()
    max_files_per_subject: int = 0
    max_windows_per_file: int = 0
    include_z_concat: bool = False
    quarantine_conflicts: bool = True
    strict: bool = False


@dataclass(frozen=True)
class RunPlan:
    """The input in scope for a run, with one materialized row per window.

    A window's ``outcome`` is null if its file is not part of the run. Additional rows with the outcome ``no_window``
    count each file's samples outside any window. When ``samples`` contains extra windows and should be read
    unfiltered, ``sizes`` also has a row for each of those windows.
    """

    options: RunOptions
    listing: DataFrame
    files: DataFrame
    samples: DataFrame
    windows: DataFrame
    sizes: DataFrame | None = None

    def with_outcome(self, outcome: str) -> DataFrame:
        """Return the windows with the given outcome: ``kept``, ``quarantined`` or a drop reason."""
        return self.windows.filter(col("outcome") == outcome)

    def quarantined(self) -> DataFrame:
        """Return the windows that pass the quality checks but are quarantined, with their conflicting labels."""
        return self.with_outcome("quarantined").select("window_uid", "conflicts")

    def verdicts(self) -> DataFrame:
        """Return the outcome of each window in the run and the sample count it is based on."""
        return self.windows.filter(isnotnull("outcome")).select(*VERDICT_COLUMNS)


def get_embedding_table(spark: SparkSession, output_dir: str) -> VersionedTable:
    """Return the wide embedding table in a job's output directory."""
    return VersionedTable(spark, f"{output_dir}/embeddings", ["window_uid"])


def _filter_listing(listing: DataFrame, options: RunOptions) -> DataFrame:
    subject = substring_index("file_path", "/", 1)
    return (
        listing.filter(subject.isin(*options.subjects)) if options.subjects else listing
    )


def select_files_in_scope(listing: DataFrame, options: RunOptions) -> DataFrame:
    """Return the recordings in scope for a run, including rejected ones."""
    return limit_files_per_subject(
        list_recordings(_filter_listing(listing, options)),
        options.max_files_per_subject,
    )


def plan_run(
    samples: DataFrame, listing: DataFrame, options: RunOptions = RunOptions()
) -> RunPlan:
    """Validate the files and assess every window before any expensive processing."""
    if options.strict and options.subjects:
        select_subjects(listing, options.subjects, strict=True)
    if options.subjects:
        samples = samples.filter(col("subject").isin(*options.subjects))
    files = select_files_in_scope(listing, options)
    if options.strict:
        require_readable(files)

    # Join files to windows rather than to samples, which involves a few hundred times fewer rows.
    file_status = files.select(*FILE_KEY, isnull("refusal").alias("readable"))
    windows = assess_labelled_windows(samples, options.window).join(
        file_status, list(FILE_KEY), "left"
    )
    windows = windows.withColumn("is_window", is_in_window())
    if options.max_windows_per_file:
        group_cols = [*FILE_KEY, "is_window"]
        windows = top_n_per_group(
            windows,
            group_cols,
            ["first_row_no"],
            options.max_windows_per_file,
            rank="window_rank",
        )
    outcome_if_valid = when(
        (size("conflicts") > 0) & options.quarantine_conflicts, "quarantined"
    ).otherwise("kept")
    outcome = when(
        col("readable"),
        coalesce(when(~col("is_window"), "no_window"), "drop_reason", outcome_if_valid),
    )

    plan = RunPlan(
        options,
        listing,
        files,
        samples,
        materialize(windows.withColumn("outcome", outcome)),
    )
    if options.strict:
        require_constant_labels(plan.quarantined())
    return plan


def _materialize_window_samples(samples: DataFrame, windows: DataFrame) -> DataFrame:
    """Materialize the samples of the given windows so that the full table is scanned only once.

    The join is the last operation in its stage, so adaptive query execution can split a skewed window's partition.
    """
    window_keys = broadcast_if_small(materialize(windows.select(*WINDOW_KEY)))
    return materialize(
        samples.drop("received_at").join(window_keys, list(WINDOW_KEY), "left_semi")
    )


def _embed_windows(
    plan: RunPlan, target_windows: DataFrame, encoders: Mapping[str, SignalEncoder]
) -> DataFrame:
    window_settings = plan.options.window
    window_sizes = plan.windows if plan.sizes is None else plan.sizes
    knots = build_window_knots(plan.samples, window_settings, window_sizes).drop(
        "subject", "axis"
    )
    # Use a shuffle hash join to keep the knots partitioned. A broadcast would run all encoding in the other side's few tasks.
    knots_with_metadata = knots.join(
        target_windows.select(*WINDOW_COLUMNS, *LABEL_TYPES).hint("shuffle_hash"),
        "window_uid",
    )
    setting_cols = [
        lit(getattr(window_settings, name)).cast(dtype).alias(name)
        for name, dtype in SETTING_TYPES.items()
    ]
    encoded = encode_windows(knots_with_metadata, encoders, window_settings)
    return encoded.select(
        *WINDOW_COLUMNS, *setting_cols, *LABEL_TYPES, "z_pos", "z_vel"
    )


def _to_wide_table(
    embeddings: DataFrame, encoders: Mapping[str, SignalEncoder], options: RunOptions
) -> DataFrame:
    dummy_signal = np.zeros((2, options.window.target_len))
    embedding_dims = {
        f"z_{signal}": len(encoders[signal](dummy_signal)) for signal in ("pos", "vel")
    }
    if options.include_z_concat:
        embeddings = embeddings.withColumn("z_concat", concat("z_pos", "z_vel"))
        embedding_dims["z_concat"] = sum(embedding_dims.values())
    return to_wide(embeddings, embedding_dims)


def with_vector_arrays(wide_df: DataFrame, *families: str) -> DataFrame:
    """Replace a wide table's vector columns with one float array per family, and add missing label columns as nulls."""
    missing_labels = {
        name: lit(None).cast(dtype)
        for name, dtype in LABEL_TYPES.items()
        if name not in wide_df.columns
    }
    array_cols = [
        as_array(wide_df, family, element="float").alias(family) for family in families
    ]
    return wide_df.select(
        *metadata_columns(wide_df),
        *(null_col.alias(name) for name, null_col in missing_labels.items()),
        *array_cols,
    )


def _count_outcomes(windows: DataFrame) -> Counter[str]:
    """Count windows by outcome. For ``no_window``, count samples instead."""
    by_outcome = windows.filter(isnotnull("outcome")).groupBy("outcome")
    return Counter(
        dict(
            by_outcome.agg(
                expr("sum(if(outcome = 'no_window', orig_len, 1))")
            ).collect()
        )
    )


def _outcomes_to_counters(outcome_counts: Counter[str]) -> dict[str, Any]:
    drop_reasons = {
        reason: outcome_counts[reason]
        for reason in DROP_REASONS
        if outcome_counts[reason]
    }
    return {
        "rows_without_window": outcome_counts["no_window"],
        "total_candidates": outcome_counts.total() - outcome_counts["no_window"],
        "total_kept": outcome_counts["kept"],
        "total_dropped": sum(drop_reasons.values()),
        "total_quarantined": outcome_counts["quarantined"],
        "drop_reasons": drop_reasons,
    }


def _counters_to_outcomes(counters: Mapping[str, Any]) -> Counter[str]:
    """Convert summary counters back to outcome counts; the inverse of :func:`_outcomes_to_counters`."""
    counter_names = {
        "no_window": "rows_without_window",
        "kept": "total_kept",
        "quarantined": "total_quarantined",
    }
    return Counter(
        {outcome: counters[name] for outcome, name in counter_names.items()}
        | counters["drop_reasons"]
    )


def _write_file_audit(plan: RunPlan, output_dir: str) -> dict[str, int]:
    n_subjects, (n_files, n_rejected), _ = run_concurrently(
        plan.files.sparkSession,
        list_subjects(_filter_listing(plan.listing, plan.options)).count,
        plan.files.agg(count("*"), count("refusal")).first,
        lambda: write_reports(output_dir, refused_files=refused_files(plan.files)),
    )
    return {
        "subjects_processed": n_subjects,
        "files_processed": n_files - n_rejected,
        "files_refused": n_rejected,
    }


def _serialize_options(options: RunOptions) -> dict[str, Any]:
    settings = json.loads(json.dumps(asdict(options)))
    return {"models": settings.pop("models"), "settings": settings}


def _write_summary(
    plan: RunPlan,
    output_dir: str,
    counters: Mapping[str, Any],
    rows_written: int,
    verdicts: RecordingLog | None,
) -> dict[str, Any]:
    """Write the run summary and return it as stored.

    ``embeddings_parquet`` is the table's single plain Parquet directory, or null once the table has incremental changes.
    """
    spark = plan.windows.sparkSession
    path = f"{output_dir}/{SUMMARY_FILE}"
    folders = get_embedding_table(spark, output_dir).current_folders()
    summary = {
        "generated_at_utc": datetime.now(UTC).isoformat(),
        **_serialize_options(plan.options),
        "outputs": {
            **{
                name: f"{output_dir}/{name}"
                for name in ("embeddings", "quarantine", "refused_files")
            },
            "verdicts": verdicts and verdicts.path,
            "summary": path,
            "embeddings_version": posixpath.basename(folders[-1]),
            "embeddings_parquet": folders[0] if len(folders) == 1 else None,
            "rows_written": rows_written,
        },
        "counters": counters,
    }
    HadoopFileSystem(spark).write_json(path, summary)
    log.info("Window counters: %s", counters)
    return read_summary(spark, output_dir)


def _write_run_audit(
    plan: RunPlan, output_dir: str, refreshable: bool
) -> dict[str, Any]:
    """Write the audit tables, a new verdict log and the summary for a plan that covers every window."""
    spark = plan.windows.sparkSession
    verdicts = (
        RecordingLog(spark, f"{output_dir}/verdicts/{uuid.uuid4().hex}")
        if refreshable
        else None
    )
    file_counters, outcome_counts, rows_written, *_ = run_concurrently(
        spark,
        lambda: _write_file_audit(plan, output_dir),
        lambda: _count_outcomes(plan.windows),
        lambda: get_embedding_table(spark, output_dir).read().count(),
        lambda: write_reports(output_dir, quarantine=plan.quarantined()),
        lambda: verdicts and verdicts.append(plan.verdicts()),
    )
    return _write_summary(
        plan,
        output_dir,
        file_counters | _outcomes_to_counters(outcome_counts),
        rows_written,
        verdicts,
    )


def read_summary(spark: SparkSession, output_dir: str) -> dict[str, Any] | None:
    """Return the summary of the last run in ``output_dir``, or None if there is none."""
    return HadoopFileSystem(spark).read_json(f"{output_dir}/{SUMMARY_FILE}")


def build_embeddings(
    plan: RunPlan,
    encoders: Mapping[str, SignalEncoder],
    output_dir: str,
    refreshable: bool = True,
) -> dict[str, Any]:
    """Embed the plan's kept windows, write them ordered by ``window_uid``, and return the run summary.

    Disabling ``refreshable`` avoids writing one small file per recording, but the first refresh must then assess all
    samples.
    """
    options = plan.options
    kept_windows = plan.with_outcome("kept")
    if options.max_files_per_subject or options.max_windows_per_file:
        plan = replace(
            plan,
            samples=_materialize_window_samples(
                plan.samples.drop(*LABEL_TYPES), kept_windows
            ),
        )
    # A global sort samples its input first, so without this checkpoint every window would be encoded twice.
    embeddings = materialize(_embed_windows(plan, kept_windows, encoders))
    if embeddings.isEmpty():
        wide_df = embeddings.select(*WINDOW_COLUMNS, *SETTING_TYPES)
    else:
        wide_df = _to_wide_table(embeddings.orderBy("window_uid"), encoders, options)
    get_embedding_table(wide_df.sparkSession, output_dir).replace(wide_df)
    return _write_run_audit(
        plan, output_dir, refreshable and not options.max_windows_per_file
    )


def _require_no_window_limit(options: RunOptions) -> None:
    if options.max_windows_per_file:
        raise ValueError(
            "A table that holds only each file's first windows cannot be refreshed."
        )


def _update_quarantine(plan: RunPlan, output_dir: str) -> None:
    """Upsert quarantined windows into the quarantine table and delete dropped ones.

    New samples never resolve a label conflict, so a window leaves quarantine only by failing the quality checks.
    """
    dropped_windows = plan.windows.filter(
        isnotnull("outcome") & isnotnull("drop_reason")
    )
    VersionedTable(
        dropped_windows.sparkSession, f"{output_dir}/quarantine", ["window_uid"]
    ).upsert(plan.quarantined(), dropped_windows)


def _commit_windows(
    plan: RunPlan, encoders: Mapping[str, SignalEncoder], output_dir: str
) -> None:
    """Embed and upsert the plan's kept windows and delete its other windows in one atomic commit."""
    embeddings = _to_wide_table(
        _embed_windows(plan, plan.with_outcome("kept"), encoders),
        encoders,
        plan.options,
    )
    table = get_embedding_table(embeddings.sparkSession, output_dir)
    table.upsert(embeddings, deleted_keys=plan.windows.filter(col("outcome") != "kept"))


def upsert_windows(
    samples: DataFrame,
    listing: DataFrame,
    encoders: Mapping[str, SignalEncoder],
    output_dir: str,
    options: RunOptions,
) -> None:
    """Upsert windows into the embedding and quarantine tables without scanning either table.

    ``samples`` must contain all samples of those windows.
    """
    _require_no_window_limit(options)
    plan = plan_run(samples, listing, options)
    _update_quarantine(plan, output_dir)
    _commit_windows(plan, encoders, output_dir)


def _commit_changed_windows(
    plan: RunPlan, encoders: Mapping[str, SignalEncoder], output_dir: str
) -> None:
    """Run :func:`_commit_windows` for a plan whose samples also include windows outside the plan."""
    if plan.sizes is None:
        plan = replace(
            plan,
            samples=_materialize_window_samples(
                plan.samples.drop(*LABEL_TYPES), plan.with_outcome("kept")
            ),
        )
    _commit_windows(plan, encoders, output_dir)


def _reconcile_table(
    plan: RunPlan, encoders: Mapping[str, SignalEncoder], output_dir: str
) -> dict[str, Any]:
    """Compare every window with the stored table, embed those that differ, and start a new verdict log."""
    table = get_embedding_table(plan.windows.sparkSession, output_dir)
    changed_windows = plan.windows.filter(isnotnull("outcome"))
    if table.exists():
        stored_lengths = table.read().selectExpr("window_uid", "orig_len AS stored_len")
        is_up_to_date = when(col("outcome") == "kept", col("orig_len")).eqNullSafe(
            col("stored_len")
        )
        changed_windows = materialize(
            changed_windows.join(
                stored_lengths.hint("merge"), "window_uid", "left"
            ).filter(~is_up_to_date)
        )
    if not (table.exists() and changed_windows.isEmpty()):
        _commit_changed_windows(
            replace(plan, windows=changed_windows), encoders, output_dir
        )
    return _write_run_audit(plan, output_dir, refreshable=True)


def _read_summary_if_current(
    spark: SparkSession, output_dir: str, options: RunOptions
) -> dict[str, Any] | None:
    """Return the stored summary if it has a verdict log and matches the latest table version and ``options``."""
    summary = read_summary(spark, output_dir)
    folders = get_embedding_table(spark, output_dir).current_folders()
    if not (summary and folders and summary["outputs"].get("verdicts")):
        return None
    is_latest = summary["outputs"]["embeddings_version"] == posixpath.basename(
        folders[-1]
    )
    return (
        summary
        if is_latest and summary == summary | _serialize_options(options)
        else None
    )


def _plan_affected_windows(
    samples: DataFrame, new_samples: DataFrame, listing: DataFrame, options: RunOptions
) -> tuple[RunPlan, AffectedRecordings]:
    """Return the plan for the windows that received new samples, and the recordings they belong to.

    A file's samples outside any window are treated as one window. If there are too many window keys to broadcast,
    the filter is applied after the samples are aggregated and packed, because joining on the raw samples would
    shuffle and sort all of them.
    """
    join_key = [*FILE_KEY, "slot"]
    window_slot = coalesce(finite_or_null("window_id"), lit(np.inf))
    affected_windows = materialize(
        new_samples.withColumn("slot", window_slot).select(join_key).distinct()
    )
    affected_recordings = AffectedRecordings.of(affected_windows)
    n_affected = affected_windows.count()
    affected_keys = broadcast_if_small(affected_windows)
    candidate_samples = affected_recordings.narrow(samples).drop("received_at")

    def filter_affected(df: DataFrame) -> DataFrame:
        return (
            df.withColumn("slot", window_slot)
            .join(affected_keys, join_key, "semi")
            .drop("slot")
        )

    if n_affected <= MAX_COPIED_WINDOWS:
        return (
            plan_run(materialize(filter_affected(candidate_samples)), listing, options),
            affected_recordings,
        )
    plan = plan_run(
        (
            filter_affected(candidate_samples)
            if n_affected <= MAX_BROADCAST_ROWS
            else candidate_samples
        ),
        listing,
        options,
    )
    return (
        replace(plan, windows=filter_affected(plan.windows), sizes=plan.windows),
        affected_recordings,
    )


def refresh_embeddings(
    samples: DataFrame,
    new_samples: DataFrame,
    listing: DataFrame,
    encoders: Mapping[str, SignalEncoder],
    output_dir: str,
    options: RunOptions = RunOptions(),
) -> dict[str, Any]:
    """Re-embed the windows affected by ``new_samples`` from all their ``samples``, and return the new summary.

    Only these windows get new verdicts, and only their recordings' previous verdicts are read. Samples are append-only,
    so a verdict based on the window's current sample count is up to date and the refresh is idempotent.

    Table changes are committed atomically and before any other state is updated, so after a failure the summary is
    either still correct or detectably stale. If it is stale, or the verdict log is missing or was written with
    different options, the refresh assesses all samples and reconciles them with the table.
    """
    _require_no_window_limit(options)
    spark = samples.sparkSession
    if not (summary := _read_summary_if_current(spark, output_dir, options)):
        return _reconcile_table(
            plan_run(samples, listing, options), encoders, output_dir
        )

    plan, affected_recordings = _plan_affected_windows(
        samples, new_samples, listing, options
    )
    verdicts = RecordingLog(
        spark,
        f"{output_dir}/verdicts/{posixpath.basename(summary['outputs']['verdicts'])}",
    )
    latest_verdict = F.max(struct("orig_len", "outcome")).alias("earlier")
    previous_verdicts = (
        verdicts.read(affected_recordings, like=plan.verdicts())
        .groupBy("window_uid")
        .agg(latest_verdict)
    )
    windows_with_previous = plan.windows.filter(isnotnull("outcome")).join(
        previous_verdicts.hint("merge"), "window_uid", "left"
    )
    plan = replace(
        plan,
        windows=materialize(
            windows_with_previous.filter("orig_len > coalesce(earlier.orig_len, 0)")
        ),
    )
    file_counters, new_counts, superseded_counts = run_concurrently(
        spark,
        lambda: _write_file_audit(plan, output_dir),
        lambda: _count_outcomes(plan.windows),
        lambda: _count_outcomes(plan.windows.select("earlier.*")),
    )
    if new_counts:
        _commit_changed_windows(plan, encoders, output_dir)
        run_concurrently(
            spark,
            lambda: _update_quarantine(plan, output_dir),
            lambda: verdicts.append(plan.verdicts()),
        )
    counters = file_counters | _outcomes_to_counters(
        _counters_to_outcomes(summary["counters"]) + new_counts - superseded_counts
    )
    rows_written = (
        summary["outputs"]["rows_written"]
        + new_counts["kept"]
        - superseded_counts["kept"]
    )
    return _write_summary(plan, output_dir, counters, rows_written, verdicts)


def compare_versions(before: DataFrame, after: DataFrame) -> DataFrame:
    """Diff two table versions, returning each window with its ``after`` columns and the change type in ``action``."""
    joined = before.select("window_uid", col("orig_len").alias("earlier_len")).join(
        after, "window_uid", "full"
    )
    action = (
        when(isnull("earlier_len"), "inserted")
        .when(isnull("orig_len"), "deleted")
        .when(col("orig_len") != col("earlier_len"), "updated")
        .otherwise("unchanged")
    )
    return joined.withColumn("action", action).drop("earlier_len")


def verify_run(wide_df: DataFrame, summary: Mapping[str, Any], dims: int) -> None:
    """Raise unless the table has one row per kept window, each with two complete vectors of ``dims`` values."""
    n_rows, n_complete = wide_df.agg(
        count("*"), count_if(all_finite(as_array(wide_df, "z_pos", "z_vel")))
    ).first()
    actual_dims = [
        len(family_columns(wide_df, family)) for family in ("z_pos", "z_vel")
    ]
    if n_rows != summary["counters"]["total_kept"]:
        raise RuntimeError(
            f"The table has {n_rows} rows, but {summary['counters']['total_kept']} windows were kept."
        )
    if n_rows and actual_dims != [dims, dims]:
        raise RuntimeError(
            f"Expected {dims} position and velocity columns each, found {actual_dims}."
        )
    if n_complete != n_rows:
        raise RuntimeError(f"{n_rows - n_complete} embeddings have missing values.")
