from dataclasses import replace

import pytest

from sigwin.jobs import window_embeddings as job
from tests.building import make_listing_row, make_input_df, window
from tests.comparing import assert_same_rows
from tests.test_window_embeddings import (
    INITIAL_SAMPLES,
    LATE_SAMPLES,
    MEAN_ENCODERS,
    OPTIONS,
    run_embedding_job,
)


@pytest.mark.parametrize(
    "max_broadcast_rows", [100, 0], ids=["samples_picked", "windows_picked"]
)
def test_large_refresh_matches_full_build_without_materializing_samples(
    spark, out, monkeypatch, max_broadcast_rows
):
    listing_df = make_input_df(
        spark, "recording_files", [make_listing_row("s/tracker/a.parquet")]
    )
    late_samples = LATE_SAMPLES + window(None, [3], first_row=60)
    options = replace(OPTIONS, include_z_concat=True)
    run_embedding_job(spark, INITIAL_SAMPLES, listing_df, out, options)
    full_summary = run_embedding_job(
        spark, INITIAL_SAMPLES + late_samples, listing_df, f"{out}-full", options
    )
    original_materialize = job.materialize
    table = job.get_embedding_table(spark, out)

    def checked_materialize(df):
        assert "gaze_point_x" not in df.columns
        return original_materialize(df)

    monkeypatch.setattr(job, "materialize", checked_materialize)
    monkeypatch.setattr(job, "MAX_COPIED_WINDOWS", 0)
    monkeypatch.setattr(job, "MAX_BROADCAST_ROWS", max_broadcast_rows)
    sample_dfs = [
        make_input_df(spark, "gaze_samples", rows)
        for rows in (INITIAL_SAMPLES + late_samples, late_samples)
    ]
    assert (
        job.refresh_embeddings(*sample_dfs, listing_df, MEAN_ENCODERS, out, options)[
            "counters"
        ]
        == full_summary["counters"]
    )
    assert_same_rows(table.read(), job.get_embedding_table(spark, f"{out}-full").read())
    changed_uids = {
        row.window_uid
        for row in spark.read.parquet(table.current_folders()[-1]).collect()
    }
    assert [
        window_id
        for window_id in (2, 3, 4, 10)
        if f"s|a.parquet|{window_id}" in changed_uids
    ] == [2, 3, 10]
