import numpy as np
import pytest

from sigwin.operators.screening import filter_accepted, select_rejected
from sigwin.operators.trial_cleaning import prepare_trials
from sigwin.plans import trials, trials_sql
from sigwin.sinks.reports import read_report
from sigwin.sources.corpora import (
    CorpusRequest,
    choose_corpora,
    plan_requests,
    read_catalogue,
)
from tests import brute_force
from tests.building import (
    INF,
    NAN,
    make_corpus,
    make_input_df,
    make_trial,
    random_walk,
    write_tables,
)
from tests.comparing import assert_same_rows, collect_rows, run_duckdb_query

CORPORA = [
    make_corpus(
        "fast", 1000, screen_w=600, screen_h=520, px_per_dva=70.0, aliases=["quick"]
    ),
    make_corpus("slow", 240, hz_band=250),
    make_corpus("between", 750),
]
EDGE_CASE_TRIALS = [
    make_trial(1, "fast", [NAN, -5, 700, None, -INF, 550, 3, INF], [1] * 8),
    make_trial(2, "fast", [7]),
    make_trial(3, "slow", random_walk(700)),
    make_trial(4, "nowhere", [1, 2]),
    make_trial(5, "fast", [1, 2], [1]),
    make_trial(6, "fast", [None] * 2000 + [1]),
    make_trial(7, "slow", [1, 2, 3]),
    make_trial(8, "between", random_walk(1200)),
    make_trial(9, "fast", []),
]


def columns(rows, *names, **derived):
    return [
        {
            **{name: row[name] for name in names},
            **{name: func(row) for name, func in derived.items()},
        }
        for row in rows
    ]


def test_rejects_invalid_trials_and_prepares_valid_ones(spark):
    screened_df = prepare_trials(
        make_input_df(spark, "trials", EDGE_CASE_TRIALS),
        make_input_df(spark, "corpora", CORPORA),
    )
    assert dict(select_rejected(screened_df, ["trial_id"]).collect()) == {
        4: "unknown_corpus",
        5: "unequal_lengths",
        6: "no_finite_values",
        7: "too_short_for_spline",
        8: "too_long",
        9: "no_finite_values",
    }
    names = "trial_id", "n_samples", "pos", "vel"
    assert_same_rows(
        filter_accepted(screened_df).select(*names),
        columns(brute_force.prepare(EDGE_CASE_TRIALS, CORPORA), *names),
    )


@pytest.mark.parametrize(
    "name",
    [
        "corpus_profile",
        "trial_gap_fill",
        "trial_downsample",
        "trial_pull_to_zero",
        "velocity_slice_store",
    ],
)
def test_query_matches_sql_for_edge_case_trials(spark, tmp_path, name):
    input_dir = write_tables(tmp_path, trials=EDGE_CASE_TRIALS, corpora=CORPORA)
    assert_same_rows(
        getattr(trials, name)(spark, input_dir),
        run_duckdb_query(getattr(trials_sql, name.upper()), input_dir),
    )


def test_prepares_positions_and_quarantines_rejected_trials(spark, data_dir, out):
    expected = brute_force.prepared_trials(data_dir)
    axes = {"x": lambda row: row["pos"][0], "y": lambda row: row["pos"][1]}
    actual_df = trials.prepare_position_trials(spark, data_dir, out)
    assert_same_rows(
        actual_df, columns(expected, "trial_id", "corpus", "n_samples", **axes)
    )
    assert read_report(spark, out, "quarantine").count() == len(
        brute_force.read(data_dir, "trials")
    ) - len(expected)


def test_prepared_velocities(spark, data_dir):
    derived = {
        "n_values": lambda row: row["n_samples"] - 1,
        "vx": lambda row: row["vel"][0],
        "vy": lambda row: row["vel"][1],
    }
    expected = columns(
        brute_force.prepared_trials(data_dir), "trial_id", "corpus", **derived
    )
    assert_same_rows(trials.prepare_velocity_trials(spark, data_dir), expected)


def test_four_channel_input_concatenates_position_and_velocity(spark, data_dir):
    prepared = brute_force.prepared_trials(data_dir)
    expected = columns(
        prepared,
        "trial_id",
        "corpus",
        "subj",
        signal=lambda row: np.r_[row["pos"], row["vel"]],
    )
    assert_same_rows(trials.trial_four_channel_input(spark, data_dir), expected)


def test_points_are_normalized_by_standard_screen_size(spark, data_dir):
    actual_df = trials.trial_screen_normalize(spark, data_dir).select(
        "trial_id", "n_samples", "points.x", "points.y"
    )
    axes = {
        "x": lambda row: row["pos"][0] / 1280,
        "y": lambda row: row["pos"][1] / 1024,
    }
    assert_same_rows(
        actual_df,
        columns(brute_force.prepared_trials(data_dir), "trial_id", "n_samples", **axes),
    )


def test_upsampling_matches_reference_spline_interpolation(spark, data_dir):
    low_rate_trials_sql = f"""
        SELECT trial_id, corpus, 1000 // hz AS factor, filled.x, filled.y
        FROM ({trials_sql.TRIAL_GAP_FILL}) filled JOIN trials USING (trial_id) JOIN corpora USING (corpus)
        WHERE hz < 990 AND least(len(filled.x), len(filled.y)) >= 4
    """
    expected = [
        row
        | {
            axis: brute_force.spline_resample(np.array(row[axis]), row["factor"])
            for axis in "xy"
        }
        for row in run_duckdb_query(low_rate_trials_sql, data_dir)
    ]
    assert_same_rows(trials.trial_spline_upsample(spark, data_dir), expected)


def test_validation_split_covers_stored_slices_without_computing_signals(
    spark, data_dir, capsys
):
    expected_sql = f"""
        SELECT trial_id, slice_start, corpus,
            corpus || '|' || (row_number() OVER (PARTITION BY corpus ORDER BY trial_id, slice_start) - 1) AS sample_id
        FROM ({trials_sql.VELOCITY_SLICE_STORE})
    """
    assert_same_rows(
        trials.validation_split(spark, data_dir).drop("split"),
        run_duckdb_query(expected_sql, data_dir),
    )
    trials.trial_slices(spark, data_dir).select("trial_id", "slice_start").explain()
    assert "Python" not in capsys.readouterr().out


def test_selects_corpora_by_alias_or_sampling_rate(spark):
    corpora_df = make_input_df(spark, "corpora", CORPORA)
    catalogue = read_catalogue(corpora_df)
    assert choose_corpora(catalogue, CorpusRequest(" SLOW,,Quick ,fast")) == [
        "slow",
        "fast",
    ]
    assert choose_corpora(catalogue, CorpusRequest(rate=250, extra="fast")) == [
        "fast",
        "between",
        "slow",
    ]
    with pytest.raises(
        ValueError,
        match="Unknown corpus 'other'. Valid corpora are: between, fast, slow",
    ):
        choose_corpora(catalogue, CorpusRequest("fast, other"))
    plan_df = plan_requests(
        make_input_df(spark, "trials", EDGE_CASE_TRIALS[:2]),
        corpora_df,
        [CorpusRequest(rate=1000, extra="slow")],
    )
    assert sorted(tuple(row.values()) for row in collect_rows(plan_df)) == [
        (1, "fast", 1, 2),
        (1, "slow", 2, 0),
    ]
