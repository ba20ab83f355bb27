from dataclasses import replace
from datetime import datetime

import numpy as np
import pytest

from sigwin.operators import (
    gap_fill,
    quality,
    quality_reports,
    resampling,
    window_order,
)
from sigwin.operators.quality import LabelConflictError, WindowSettings
from sigwin.plans import windows, windows_sql
from tests import brute_force
from tests.building import INF, NAN, make_input_df, random_walk, window, write_tables
from tests.comparing import (
    assert_same_rows,
    collect_by_key,
    collect_rows,
    run_duckdb_query,
)

LENIENT_SETTINGS = WindowSettings(min_valid_frames=2)


def samples(spark, *row_lists):
    return make_input_df(spark, "gaze_samples", sum(row_lists, []))


def edge_case_samples():
    """Build interleaved windows with long gaps and unordered, duplicate or non-finite timestamps."""
    rng = np.random.default_rng(5)
    timestamps_by_window = {
        0.0: np.arange(400) * 8.0,
        1.0: rng.integers(-500, 4000, 400).astype(float),
        2.5: rng.integers(0, 200, 400) / 10,
        3.0: np.full(400, 7.0),
        4.0: np.r_[np.arange(399.0), NAN],
        5.0: -np.arange(400.0),
        6.0: np.r_[INF, np.arange(399.0)],
        NAN: np.arange(400.0),
    }
    rows = []
    for i, (window_id, timestamps) in enumerate(timestamps_by_window.items()):
        x, y = np.array(random_walk(400, i)), np.array(random_walk(400, 9))
        x[: 20 * i], y[150:280], x[395:], y[rng.integers(0, 400, 9)] = -1, NAN, INF, -1
        rows += [
            {**row, "row_no": 10 * row["row_no"] + i}
            for row in window(window_id, x.tolist(), y.tolist(), timestamps.tolist())
        ]
    return [
        *rows,
        *window(7, [-1] * 90, first_row=5000),
        *window(8, random_walk(40), subject="t"),
        *window(9, [3], subject="u"),
    ]


def test_sample_is_invalid_if_either_coordinate_is_invalid(spark):
    df = samples(
        spark,
        window(1, [100, -1, 120, NAN, None, INF, -2], [200, 230, -1, 240, 1, 1, -1.5]),
    )
    assert [row[0] for row in df.select(quality.is_valid_sample()).collect()] == [
        True,
        *[False] * 5,
        True,
    ]


def test_drop_reasons_apply_in_order(spark):
    df = samples(
        spark,
        window(1, [100, -1, 102, 103, 104]),
        window(2, [-1, -1, -1, 100], first_row=10),
        window(3, [100], first_row=20),
        window(4, [1, 1, 1] + [-1] * 7, first_row=30),
        window(5, [-1], first_row=40),
    )
    reasons = {
        row.window_id: row.drop_reason
        for row in quality.assess_windows(df, LENIENT_SETTINGS).collect()
    }
    assert reasons == {
        1: None,
        2: "low_valid_fraction",
        3: "too_few_valid_frames",
        4: None,
        5: "low_valid_fraction",
    }
    zero_threshold_df = quality.assess_windows(
        df, WindowSettings(min_valid_fraction=0, min_valid_frames=0)
    )
    assert (
        collect_by_key(zero_threshold_df, "window_id")[5]["drop_reason"]
        == "nan_after_interpolation"
    )


def test_long_gaps_are_interpolated_then_forward_filled(spark):
    df = samples(
        spark,
        window(1, [100, NAN, 120], [200, NAN, 240]),
        window(2, [-1, 0, -1, -1, -1, -1, 50, 7, -1], first_row=9),
    )
    filled = (
        gap_fill.fill_window_gaps(df, replace(LENIENT_SETTINGS, max_invalid_frames=3))
        .orderBy("row_no")
        .collect()
    )
    assert (filled[1].x, filled[1].y) == (110, 220)
    assert [row.x for row in filled[3:]] == [0, 0, 10, 20, 20, 20, 50, 7, 7]


def test_resampling_interpolates_by_timestamp_and_pads_with_last_value(spark):
    df = samples(
        spark,
        window(1, [0, 1, 2], [10, 11, 12], t=[0, 500, 1000]),
        window(2, [4], first_row=9),
    )
    actual = collect_by_key(
        resampling.resample_windows(df, WindowSettings(min_valid_frames=1)), "axis"
    )
    np.testing.assert_allclose(
        actual["time"]["y"], np.minimum(10 + np.arange(1500) / 250, 12)
    )
    assert actual["index"]["x"] == [4] * 1500


def test_velocity_is_pixels_per_millisecond_with_trailing_zero(spark):
    df = samples(spark, window(1, [0, 2, 4], [10, 12, 18], t=[0, 2, 4]))
    actual = resampling.compute_window_velocities(
        df, replace(LENIENT_SETTINGS, window_seconds=0.006)
    ).first()
    assert (actual.vx, actual.vy) == ([1, 1, 0], [1, 3, 0])


def test_labels_ignore_missing_values_and_report_conflicts(spark, tmp_path):
    rows = [
        *window(1, random_walk(20), sleep_feedback=NAN, prompt_id=4, q1=1, q9="fine"),
        *window(1, random_walk(20), first_row=20, sleep_feedback=2.5, q1=2, q9="fine "),
    ]
    input_dir = write_tables(tmp_path, gaze_samples=rows)
    actual = windows.window_labels(spark, input_dir).first()
    assert (actual.sleep_feedback, actual.prompt_id, actual.q1, actual.conflicts) == (
        2.5,
        4,
        None,
        ["q1", "q9"],
    )
    with pytest.raises(
        LabelConflictError, match=r"s\|a.parquet\|1 has several values of q1"
    ):
        windows.window_labels(spark, input_dir, strict=True)


@pytest.mark.parametrize("rows", [edge_case_samples(), []], ids=["awkward", "empty"])
@pytest.mark.parametrize(
    "name",
    [
        "window_quality_gate",
        "window_gap_fill",
        "window_resample",
        "window_clock_audit",
        "gaze_gap_runs",
        "quality_threshold_sweep",
        "subject_quality_report",
    ],
)
def test_edge_cases_match_sql_reference(spark, tmp_path, name, rows):
    input_dir = write_tables(tmp_path, gaze_samples=rows)
    assert_same_rows(
        getattr(windows, name)(spark, input_dir),
        run_duckdb_query(getattr(windows_sql, name.upper()), input_dir),
    )


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize(
    "step",
    [
        gap_fill.fill_window_gaps,
        gap_fill.find_gaps,
        resampling.resample_windows,
        resampling.audit_clocks,
    ],
)
def test_oversized_windows_are_split_without_changing_the_result(spark, step):
    df = samples(spark, edge_case_samples())
    settings = WindowSettings(target_hz=20)
    assert_same_rows(
        step(df, replace(settings, max_task_samples=50)), step(df, settings)
    )


@pytest.mark.usefixtures("many_partitions")
def test_too_many_oversized_windows_to_broadcast(spark, monkeypatch):
    monkeypatch.setattr(window_order, "MAX_BROADCAST_WINDOWS", 2)
    df = samples(spark, edge_case_samples())
    split_df = resampling.resample_windows(df, WindowSettings(max_task_samples=50))
    assert_same_rows(split_df, resampling.resample_windows(df))


def test_encoding_plan_has_single_shuffle(spark, tiny_dir, capsys):
    windows.encode_window_signals(spark, tiny_dir).explain()
    plan = capsys.readouterr().out
    assert (plan.count("Exchange"), plan.count("ArrowEvalPython")) == (1, 1)
    assert "IsNotNull(window_id)" in plan and "q9" not in plan


def test_hourly_buckets_are_independent_of_session_time_zone(spark):
    df = samples(spark, window(None, [1, -1], received_at=datetime(2025, 3, 9, 2, 30)))
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        (hourly_row,) = collect_rows(quality_reports.summarize_tracking_loss(df))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert list(hourly_row.values()) == ["s", datetime(2025, 3, 9, 2), 2, 1, 2, 0.5]


def test_window_embeddings_match_reference_forward_pass(spark, data_dir):
    models = {
        signal: brute_force.load_model_weights(data_dir, signal)
        for signal in ("pos", "vel")
    }
    expected = []
    for row in run_duckdb_query(windows_sql.WINDOW_RESAMPLE, data_dir):
        pos = np.array([row["x"], row["y"]])
        signals = {
            "pos": pos,
            "vel": brute_force.pad_signal(np.abs(np.diff(pos)) / 2, 1500),
        }
        embeddings = {
            f"z_{name}": brute_force.encode(models[name], signal)
            for name, signal in signals.items()
        }
        expected.append({"window_uid": row["window_uid"], **embeddings})
    assert_same_rows(
        windows.encode_window_signals(spark, data_dir), expected, tolerance=1e-4
    )


def test_velocity_percentiles_are_within_their_rank_error(spark, data_dir):
    velocities_by_key = {}
    for row in run_duckdb_query(windows_sql.WINDOW_VELOCITY, data_dir):
        for channel in ("vx", "vy"):
            velocities_by_key.setdefault(
                (row["window_uid"].split("|")[0], channel), []
            ).extend(row[channel][:-1])
    actual = collect_by_key(
        windows.approx_velocity_percentiles(spark, data_dir), "subject", "channel"
    )
    assert actual.keys() == velocities_by_key.keys()
    for key, row in actual.items():
        velocities = np.array(velocities_by_key[key])
        assert (row["n"], row["max_value"]) == (
            len(velocities),
            pytest.approx(velocities.max()),
        )
        for name, quantile in (("p50", 0.5), ("p90", 0.9), ("p995", 0.995)):
            assert (velocities < row[name] - 1e-9).mean() <= quantile + 0.002
            assert (velocities <= row[name] + 1e-9).mean() >= quantile - 0.002


def test_coverage_estimates_are_close_to_exact_counts(spark, data_dir):
    exact_counts_sql = """
        SELECT coalesce(day, 'all') AS period, count(*) AS n_samples, count(DISTINCT subject)::DOUBLE AS n_subjects,
            count(DISTINCT (subject, source_file))::DOUBLE AS n_files,
            (count(DISTINCT (subject, source_file, window_id)) FILTER (isfinite(window_id)))::DOUBLE AS n_windows,
            count(DISTINCT prompt_id)::DOUBLE AS n_prompts
        FROM (SELECT *, received_at::DATE::VARCHAR AS day FROM gaze_samples) GROUP BY ROLLUP (day)
    """
    assert_same_rows(
        windows.approx_subject_coverage(spark, data_dir),
        run_duckdb_query(exact_counts_sql, data_dir),
        tolerance=0.03,
    )
