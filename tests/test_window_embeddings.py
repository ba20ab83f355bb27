import json
import os
from dataclasses import replace
from datetime import datetime
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.errors import PythonException

from sigwin.jobs import archive
from sigwin.jobs import window_embeddings as job
from sigwin.operators.quality import LabelConflictError, WindowSettings
from sigwin.plans import embedding_runs, windows, windows_sql
from sigwin.schemas import FILE_KEY, LABEL_TYPES
from sigwin.sinks import recording_log
from sigwin.sinks.reports import read_report
from sigwin.sources.recordings import RecordingError
from tests import building
from tests.building import (
    INF,
    NAN,
    make_listing_row,
    make_input_df,
    unreadable,
    random_walk,
    window,
)
from tests.comparing import (
    assert_same_rows,
    collect_by_key,
    collect_rows,
    run_duckdb_query,
)

OPTIONS = job.RunOptions(window=WindowSettings(target_hz=10, min_valid_frames=3))
MEAN_ENCODERS = dict.fromkeys(
    ("pos", "vel"), lambda channels: np.mean(channels, axis=1)
)

INITIAL_SAMPLES = [
    *window(10, random_walk(5)),
    *window(2, random_walk(5, 1), first_row=10, q1=1),
    *window(3, random_walk(2, 2), first_row=20),
    *window(4, random_walk(5, 3), first_row=30),
    *window(None, [1, 2], first_row=40),
    *window(1, random_walk(5), source_file="refused.parquet"),
    *window(1, random_walk(5), source_file="unlisted.parquet"),
]
LATE_SAMPLES = [
    *window(10, [900], first_row=50),
    *window(2, [1], first_row=51, q1=2),
    *window(3, [5], first_row=52),
]


@pytest.fixture
def listing(spark):
    rows = [
        make_listing_row("s/tracker/a.parquet"),
        make_listing_row("s/tracker/refused.parquet", ["window_id"]),
        make_listing_row("t/notes.txt", None),
    ]
    return make_input_df(spark, "recording_files", rows)


def run_embedding_job(spark, rows, listing, output_dir, options=OPTIONS):
    return job.build_embeddings(
        job.plan_run(make_input_df(spark, "gaze_samples", rows), listing, options),
        MEAN_ENCODERS,
        output_dir,
    )


def test_run_reports_all_counters_and_rerun_overwrites_output(spark, listing, out):
    summary = run_embedding_job(
        spark,
        INITIAL_SAMPLES + LATE_SAMPLES,
        listing,
        out,
        replace(OPTIONS, include_z_concat=True),
    )
    assert summary["counters"] == {
        "subjects_processed": 2,
        "files_processed": 1,
        "files_refused": 1,
        "rows_without_window": 2,
        "total_candidates": 4,
        "total_kept": 3,
        "total_dropped": 0,
        "total_quarantined": 1,
        "drop_reasons": {},
    }
    output_table = pq.read_table(summary["outputs"]["embeddings_parquet"])
    assert output_table["window_id_str"].to_pylist() == ["10", "3", "4"]
    assert output_table.column_names[25:] == [
        f"z_{kind}_00{dim}"
        for kind, n_dims in (("pos", 2), ("vel", 2), ("concat", 4))
        for dim in range(n_dims)
    ]
    assert read_report(spark, out, "quarantine").collect() == [
        ("s|a.parquet|2", ["q1"])
    ]
    assert (
        read_report(spark, out, "refused_files").first().file_path
        == "s/tracker/refused.parquet"
    )
    with pytest.raises(RuntimeError, match="Expected 128"):
        job.verify_run(job.get_embedding_table(spark, out).read(), summary, dims=128)

    run_embedding_job(spark, window(1, [-1, -1]), listing, out)
    empty_df = job.get_embedding_table(spark, out).read()
    assert (empty_df.count(), len(empty_df.columns)) == (0, 13)
    saved_summary = json.loads(Path(out, "run_summary.json").read_text())
    assert (
        saved_summary["outputs"]["rows_written"],
        saved_summary["counters"]["drop_reasons"],
    ) == (0, {"low_valid_fraction": 1})


def test_strict_mode_fails_fast(spark, listing):
    samples_df = make_input_df(spark, "gaze_samples", INITIAL_SAMPLES + LATE_SAMPLES)
    strict_options = replace(OPTIONS, strict=True)
    with pytest.raises(RecordingError, match="refused.parquet lacks GazePointX"):
        job.plan_run(samples_df, listing, strict_options)
    with pytest.raises(RecordingError, match="nobody"):
        job.plan_run(samples_df, listing, replace(strict_options, subjects=("nobody",)))
    with pytest.raises(LabelConflictError):
        job.plan_run(
            samples_df, listing, replace(strict_options, max_files_per_subject=1)
        )


def test_window_limit_uses_row_order_and_counts_dropped_windows(spark, listing, out):
    run_embedding_job(
        spark,
        INITIAL_SAMPLES,
        listing,
        out,
        replace(OPTIONS, max_windows_per_file=3, subjects=("s",)),
    )
    assert {
        row.window_id for row in job.get_embedding_table(spark, out).read().collect()
    } == {10, 2}


def test_incremental_refresh_matches_full_build_and_recovers_from_failure(
    spark, listing, out
):
    run_embedding_job(spark, INITIAL_SAMPLES, listing, out)
    table = job.get_embedding_table(spark, out)
    all_samples_df = make_input_df(
        spark, "gaze_samples", INITIAL_SAMPLES + LATE_SAMPLES
    )
    late_df = make_input_df(spark, "gaze_samples", LATE_SAMPLES)
    before_df = table.read()

    def failing_encoder(channels):
        return [1 / int(not np.any(channels))] * 2

    with pytest.raises(PythonException):
        job.refresh_embeddings(
            all_samples_df,
            late_df,
            listing,
            {"pos": failing_encoder, "vel": failing_encoder},
            out,
            OPTIONS,
        )
    assert_same_rows(table.read(), before_df)

    job.refresh_embeddings(
        all_samples_df, late_df, listing, MEAN_ENCODERS, out, OPTIONS
    )
    actions = {
        row.window_uid.split("|")[2]: row.action
        for row in job.compare_versions(before_df, table.read()).collect()
    }
    assert actions == {
        "10": "updated",
        "2": "deleted",
        "3": "inserted",
        "4": "unchanged",
    }
    assert spark.read.parquet(table.current_folders()[-1]).count() == 3
    assert read_report(spark, out, "quarantine").collect() == [
        ("s|a.parquet|2", ["q1"])
    ]

    folders = table.current_folders()
    job.refresh_embeddings(
        all_samples_df, late_df, listing, MEAN_ENCODERS, out, OPTIONS
    )
    assert table.current_folders() == folders
    summary = job.read_summary(spark, out)
    assert (
        summary["counters"]
        == run_embedding_job(
            spark, INITIAL_SAMPLES + LATE_SAMPLES, listing, f"{out}-full"
        )["counters"]
    )
    assert (
        summary["counters"]["total_kept"]
        == summary["outputs"]["rows_written"]
        == table.read().count()
    )
    assert summary["outputs"]["embeddings_parquet"] is None
    assert_same_rows(table.read(), job.get_embedding_table(spark, f"{out}-full").read())


@pytest.mark.parametrize("n_others", [2, 20])
def test_single_window_refresh_reads_two_files_regardless_of_history_size(
    spark, tmp_path, out, n_others
):
    files = [
        ("s", "a.parquet"),
        *(("st"[idx % 2], f"{idx}.parquet") for idx in range(n_others)),
    ]
    listing = make_input_df(
        spark,
        "recording_files",
        [make_listing_row(f"{subject}/tracker/{name}") for subject, name in files],
    )
    history = [
        row
        for subject, name in files
        for row in window(1, random_walk(5), subject=subject, source_file=name)
    ]
    make_input_df(spark, "gaze_samples", history).coalesce(1).write.partitionBy(
        *FILE_KEY
    ).parquet(f"{tmp_path}/samples")
    verdicts_df = spark.read.parquet(
        run_embedding_job(spark, history, listing, out)["outputs"]["verdicts"]
    )
    (verdicts_path,) = (
        verdicts_df.filter("source_file = 'a.parquet'")
        .select("_metadata.file_path")
        .first()
    )
    all_paths = {path for path in tmp_path.rglob("*.parquet") if path.is_file()}
    required_paths = {
        path
        for path in all_paths
        if verdicts_path.endswith(str(path)) or "source_file=a.parquet" in path.parts
    }
    assert len(required_paths) == 2 and len(all_paths) > 2 * n_others

    late_df = make_input_df(spark, "gaze_samples", window(1, [-1] * 20, first_row=5))
    with unreadable(all_paths - required_paths):
        all_samples_df = (
            spark.read.schema(late_df.schema)
            .parquet(f"{tmp_path}/samples")
            .unionByName(late_df)
        )
        summary = job.refresh_embeddings(
            all_samples_df, late_df, listing, MEAN_ENCODERS, out, OPTIONS
        )
    assert summary["counters"]["drop_reasons"] == {"low_valid_fraction": 1}
    assert (
        summary["outputs"]["rows_written"]
        == job.get_embedding_table(spark, out).read().count()
        == n_others
    )


def test_counters_stay_consistent_after_post_commit_failure_and_later_refreshes(
    spark, listing, out, monkeypatch
):
    received_rows = list(INITIAL_SAMPLES)

    def refresh(new_rows):
        received_rows.extend(row for row in new_rows if row not in received_rows)
        sample_dfs = (
            make_input_df(spark, "gaze_samples", rows)
            for rows in (received_rows, new_rows)
        )
        return job.refresh_embeddings(*sample_dfs, listing, MEAN_ENCODERS, out, OPTIONS)

    run_embedding_job(spark, INITIAL_SAMPLES, listing, out)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(job, "_write_summary", lambda *_: 1 / 0)
        refresh(LATE_SAMPLES)
    verdicts_path = refresh(LATE_SAMPLES)["outputs"]["verdicts"]
    listing = listing.union(
        make_input_df(
            spark, "recording_files", [make_listing_row("u/tracker/new.parquet")]
        )
    )
    refresh(window(1, random_walk(5), subject="u", source_file="new.parquet"))
    monkeypatch.setattr(recording_log, "MAX_NAMED_RECORDINGS", 0)
    summary = refresh(
        [*window(2, [-1] * 30, first_row=60), *window(INF, [1], first_row=90)]
    )
    assert (
        summary["outputs"]["verdicts"] == verdicts_path
        and read_report(spark, out, "quarantine").isEmpty()
    )
    assert (
        summary["counters"]
        == run_embedding_job(spark, received_rows, listing, f"{out}-full")["counters"]
    )
    assert_same_rows(
        *(
            job.get_embedding_table(spark, folder).read()
            for folder in (out, f"{out}-full")
        )
    )


def test_worker_crash_during_write_does_not_lose_or_duplicate_rows(spark, listing, out):
    def crash_on_first_attempt(channels):
        if TaskContext.get() and TaskContext.get().attemptNumber() == 0:
            os._exit(1)
        return np.mean(channels, axis=1)

    samples_df = make_input_df(spark, "gaze_samples", INITIAL_SAMPLES)
    for name, encoders in (
        ("calm", MEAN_ENCODERS),
        ("troubled", dict.fromkeys(MEAN_ENCODERS, crash_on_first_attempt)),
    ):
        job.refresh_embeddings(
            samples_df, samples_df, listing, encoders, f"{out}/{name}", OPTIONS
        )
    assert_same_rows(
        *(
            job.get_embedding_table(spark, f"{out}/{name}").read()
            for name in ("troubled", "calm")
        )
    )


def test_empty_table_can_be_refreshed(spark, listing, out):
    run_embedding_job(spark, [], listing, out)
    samples_df = make_input_df(spark, "gaze_samples", INITIAL_SAMPLES)
    job.refresh_embeddings(samples_df, samples_df, listing, MEAN_ENCODERS, out, OPTIONS)
    assert (
        job.get_embedding_table(spark, out).read().filter("z_pos_001 > 0").count() == 3
    )


def test_merge_runs_is_order_independent_and_idempotent(spark, out):
    runs_df = building.make_wide_embeddings_df(
        spark,
        np.arange(10.0).reshape(5, 2),
        window_uid=["a", "a", "a", "b", "c"],
        run_at=[datetime(2024, 1, day) for day in (2, 2, 1, 1, 2)],
    )
    newer_df = runs_df.filter("day(run_at) = 2")
    older_df = runs_df.filter("day(run_at) = 1")
    for name, merge_order in (
        ("forward", [older_df, newer_df]),
        ("backward", [newer_df, older_df, newer_df]),
    ):
        for run_df in merge_order:
            archive.merge_runs(run_df, f"{out}/{name}")
        assert_same_rows(
            job.get_embedding_table(spark, f"{out}/{name}").read(),
            runs_df.filter("vector_id IN (1, 3, 4)"),
        )


def test_pool_by_questionnaire_uses_only_latest_row_per_window(spark, out):
    labels = {name: pa.nulls(5, pa.int32()) for name in LABEL_TYPES} | {
        "q9": ["x", "a", "A", "a", "a"]
    }
    labels |= {"prompt_id": [1, 1, 1, 1, None], "sleep_feedback": [9, 2, NAN, 9, 9]}
    embeddings = np.array([[9, 9], [1, NAN], [2, INF], [9, 9], [9, 9]])
    runs_df = building.make_wide_embeddings_df(
        spark,
        embeddings,
        window_uid=list("aabcc"),
        run_at=[datetime(2024, 1, 1)] * 5,
        **labels,
    )
    for _ in range(2):
        (row,) = archive.pool_by_questionnaire(runs_df, out).collect()
    assert (row.n_windows, row.sleep_feedback, row.q9, row.conflicts, row.z) == (
        2,
        2,
        None,
        ["q9"],
        [1.5, None],
    )
    assert read_report(spark, out, "left_out").collect() == [(2, 1)]


@pytest.fixture(scope="module")
def built(spark, data_dir):
    return collect_by_key(
        embedding_runs.build_window_embeddings(spark, data_dir), "window_uid"
    )


def test_full_build_joins_quality_metrics_labels_and_vectors(spark, data_dir, built):
    metadata_sql = f"""
        SELECT gate.* EXCLUDE (drop_reason), 500 AS target_hz, 3::DOUBLE AS window_seconds, 1500 AS target_len,
            labels.* EXCLUDE (window_uid, conflicts)
        FROM ({windows_sql.WINDOW_QUALITY_GATE}) gate JOIN ({windows_sql.WINDOW_LABELS}) labels USING (window_uid)
        JOIN ({windows_sql.RECORDING_FILE_CHECK}) USING (subject, source_file)
        WHERE status = 'ok' AND len(conflicts) = 0
    """
    vectors = collect_by_key(
        windows.encode_window_signals(spark, data_dir), "window_uid"
    )
    assert_same_rows(
        built.values(),
        [
            row | vectors[row["window_uid"]]
            for row in run_duckdb_query(metadata_sql, data_dir)
        ],
    )


def test_refresh_window_embeddings_matches_full_build(spark, data_dir, built):
    refreshed_rows = collect_rows(
        embedding_runs.refresh_window_embeddings(spark, data_dir)
    )
    late_windows_sql = f"SELECT DISTINCT window_uid FROM ({windows_sql.WINDOW_SAMPLES}) WHERE received_at >= '2025-03-17'"
    affected_uids = {
        row["window_uid"] for row in run_duckdb_query(late_windows_sql, data_dir)
    }
    assert {
        row["window_uid"] for row in refreshed_rows if row["action"] != "deleted"
    } == built.keys()
    for row in refreshed_rows:
        assert (row.pop("action") == "unchanged") == (
            row["window_uid"] not in affected_uids
        )
        full_build_row = built.get(row.pop("window_uid"), {})
        assert row == {name: full_build_row.get(name) for name in row}


def test_smoke_run_selects_first_windows_of_largest_file_per_subject(
    spark, data_dir, built
):
    expected_sql = f"""
        WITH largest AS (
            SELECT subject, first(source_file ORDER BY size_bytes DESC, source_file) AS source_file
            FROM ({windows_sql.RECORDING_FILE_CHECK})
            JOIN recording_files ON file_path = subject || '/tracker/' || source_file
            WHERE status = 'ok' GROUP BY subject
        )
        SELECT window_uid, subject, source_file,
            row_number() OVER (PARTITION BY subject ORDER BY min(row_no)) AS window_rank,
            count(*) AS orig_len, count(*) FILTER (is_valid) AS valid_count
        FROM ({windows_sql.WINDOW_SAMPLES}) JOIN largest USING (subject, source_file)
        GROUP BY window_uid, subject, source_file QUALIFY window_rank <= 32 AND valid_count > 0
    """
    rows = collect_rows(embedding_runs.smoke_run_embeddings(spark, data_dir))
    vectors = {row["window_uid"]: row.pop("z_concat") for row in rows}
    assert_same_rows(rows, run_duckdb_query(expected_sql, data_dir))
    assert all(
        vectors[uid] == built[uid]["z_pos"] + built[uid]["z_vel"]
        for uid in vectors.keys() & built.keys()
    )
