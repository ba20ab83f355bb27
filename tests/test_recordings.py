import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from sigwin.jobs.ingestion import ingest_tree
from sigwin.sinks.reports import read_report
from sigwin.sources import recording_tree, recordings
from sigwin.sources.recordings import RecordingError
from sigwin.sources.tables import read_table
from tests.building import (
    NAN,
    FILE_MODIFIED_AT,
    TRACKER_COLUMNS,
    make_listing_row,
    make_input_df,
    window,
)
from tests.comparing import assert_same_rows
from tests.comparing import collect_by_key


@pytest.fixture
def listing(spark):
    recording_paths = [
        "a/tracker/rec_2.parquet",
        "a/tracker/rec_10.parquet",
        "a/tracker/rec_10.parquet",
        "a/tracker/.h.parquet",
    ]
    unmatched_paths = [
        "a/tracker/old/x.parquet",
        "a/Tracker/x.parquet",
        "a/tracker/X.PARQUET",
        "b/notes.txt",
        "c.parquet",
    ]
    rows = [make_listing_row(path) for path in recording_paths + unmatched_paths]
    rows += [
        make_listing_row("d/tracker/cut.parquet", None),
        make_listing_row(
            "d/tracker/case.parquet", ["9", "timestamp", "window_id", "1"]
        ),
    ]
    return make_input_df(spark, "recording_files", rows)


def test_assigns_one_status_per_recording(spark, listing):
    samples_df = make_input_df(
        spark,
        "gaze_samples",
        window(1, [1, 2], subject="a", source_file="rec_10.parquet"),
    )
    results = collect_by_key(
        recordings.check_recordings(listing, samples_df), "source_file"
    )
    assert {name: (row["status"], row["n_rows"]) for name, row in results.items()} == {
        "rec_10.parquet": ("ok", 2),
        "rec_2.parquet": ("empty", 0),
        ".h.parquet": ("empty", 0),
        "cut.parquet": ("unreadable", 0),
        "case.parquet": ("missing_columns", 0),
    }
    assert results["case.parquet"]["missing_columns"] == [
        "GazePointX",
        "GazePointY",
        "TimeStamp",
    ]
    assert results["case.parquet"]["label_columns"] == ["1", "9"]
    assert results["cut.parquet"]["label_columns"] is None


def test_selects_first_files_for_each_requested_subject(listing):
    selection_df = recordings.select_subjects(
        listing, recordings.parse_subjects(" a,,b ,a,A"), max_files=2
    )
    assert sorted(selection_df.collect()) == [
        ("A", "not_found", 0, []),
        ("a", "selected", 3, [".h.parquet", "rec_10.parquet"]),
        ("b", "no_files", 0, []),
    ]


def test_empty_subject_filter_selects_all_subjects(listing):
    selection_df = recordings.select_subjects(listing, recordings.parse_subjects(" , "))
    assert {row.subject: len(row.source_files) for row in selection_df.collect()} == {
        "a": 3,
        "b": 0,
        "d": 2,
    }


def test_strict_selection_error_lists_subjects_without_recordings(listing):
    with pytest.raises(RecordingError, match=r"b \(no_files\), z \(not_found\)"):
        recordings.select_subjects(listing, ["a", "b", "z"], strict=True)


@pytest.fixture
def tree(tmp_path):
    def write_parquet(path, window_ids, row_group_size=None, **extra_columns):
        row_indices = pa.array(range(len(window_ids)), pa.int64())
        (tmp_path / "tree" / path).parent.mkdir(parents=True, exist_ok=True)
        columns = (
            dict(
                zip(
                    TRACKER_COLUMNS, (window_ids, row_indices, row_indices, row_indices)
                )
            )
            | extra_columns
        )
        pq.write_table(
            pa.table(columns), tmp_path / "tree" / path, row_group_size=row_group_size
        )

    write_parquet(
        "é 1%2+/tracker/ints [1].parquet",
        pa.array([1, 1, None, 2, 2], pa.int32()),
        2,
        prompt_id=[7.0, NAN, 7, 7, 7],
    )
    write_parquet(
        "b/tracker/.hidden.parquet",
        pa.array([0.5, NAN]),
        **{"9": ["fine", ""], "Pupil": [1, 2]},
    )
    write_parquet("b/tracker/empty.parquet", pa.array([], pa.int64()))
    write_parquet("b/tracker/old/deeper.parquet", pa.array([1]))
    pq.write_table(
        pa.table({"window_id": [1]}), tmp_path / "tree/b/tracker/narrow.parquet"
    )
    # Intentionally corrupt test file: plain text with a .parquet extension.
    (tmp_path / "tree/b/tracker/broken.parquet").write_text("cut off")
    (tmp_path / "tree/withdrawn").mkdir()
    return str(tmp_path / "tree")


def test_ingests_files_with_different_schemas_into_one_table(spark, tree, out):
    assert sorted(ingest_tree(spark, tree, out).collect()) == [
        ("b", ".hidden.parquet", 2, 1, 0, 0, 1),
        ("b", "empty.parquet", 0, 0, 0, None, None),
        ("é 1%2+", "ints [1].parquet", 5, 2, 4, 0, 4),
    ]
    samples = (
        read_table(spark, out, "gaze_samples").orderBy("subject", "row_no").collect()
    )
    assert (
        [row.row_no for row in samples]
        == [row.time_stamp for row in samples]
        == [0, 1, 0, 1, 2, 3, 4]
    )
    assert [row.q9 for row in samples[:3]] == ["fine", "", None]
    rejected_files = {
        row.file_path: row.refusal
        for row in read_report(spark, out, "refused_files").collect()
    }
    assert rejected_files == {
        "b/tracker/broken.parquet": "unreadable",
        "b/tracker/narrow.parquet": "missing_columns",
    }
    assert (
        recordings.list_subjects(read_table(spark, out, "recording_files")).count() == 3
    )


def test_ingestion_raises_on_strict_mode_violation_or_missing_root(spark, tree, out):
    with pytest.raises(RecordingError, match="broken.parquet is not readable"):
        ingest_tree(spark, tree, out, strict=True)
    with pytest.raises(FileNotFoundError):
        ingest_tree(spark, f"{tree}/nowhere", out)


def read_tree_samples(spark, root):
    return recording_tree.read_samples(
        root, recordings.list_recordings(recording_tree.list_tree(spark, root))
    )


def write_recording(root, path, **columns):
    (root / path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.table(dict.fromkeys(TRACKER_COLUMNS, [1.0, 2.0]) | columns), root / path
    )
    os.utime(root / path, (1_700_000_000, 1_700_000_000))


def test_native_scans_prune_columns_and_skip_files(spark, tmp_path, capsys):
    write_recording(tmp_path, "a=1 %2B+/tracker/{x,y} [1]*.parquet", window_id=[3, 4])
    for name, window_ids in (("integers", [1, 2]), ("doubles", [0.5, 1])):
        write_recording(
            tmp_path,
            f"b/tracker/{name}.parquet",
            window_id=window_ids,
            prompt_id=[7, 7],
        )
    samples_df = read_tree_samples(spark, str(tmp_path))
    samples_df.select("gaze_point_x").explain("formatted")
    plan = capsys.readouterr().out
    assert (
        plan.count(
            "ReadSchema: struct<GazePointX:double,_tmp_metadata_row_index:bigint>"
        )
        == 2
    )
    assert "Arrow" not in plan
    for path in tmp_path.glob("b/tracker/*"):
        path.write_text("Deliberately corrupted for the test: reading this file fails.")
    filtered_df = samples_df.filter("subject = 'a=1 %2B+'").select(
        "source_file", "row_no", "window_id"
    )
    assert filtered_df.collect() == [
        ("{x,y} [1]*.parquet", 0, 3),
        ("{x,y} [1]*.parquet", 1, 4),
    ]


def test_spark_and_pyarrow_read_the_same_rows(spark, tmp_path, monkeypatch):
    timestamps = pa.array([FILE_MODIFIED_AT, None])
    spark_files = {
        "floats": {
            "prompt_id": [7, NAN],
            "1": pa.array([None, 2], pa.float32()),
            "9": [3, NAN],
        },
        "narrow": {
            "window_id": pa.array([1, None], pa.int16()),
            "9": [1, 2],
            "sleep_feedback": [1, 2],
        },
        "times": {"prompt_time": timestamps.cast(pa.timestamp("ms")), "9": ["", None]},
    }
    pyarrow_files = {
        "nanos": {"prompt_time": timestamps.cast(pa.timestamp("ns"))},
        "miscased": {"Prompt_ID": [1, 2]},
    }
    for name, columns in (
        spark_files | pyarrow_files | {"_hidden": {}, "12:30": {}}
    ).items():
        write_recording(tmp_path, f"s/tracker/{name}.parquet", **columns)
    mixed_reader_df = read_tree_samples(spark, str(tmp_path))
    assert sorted(Path(path).stem for path in mixed_reader_df.inputFiles()) == list(
        spark_files
    )
    monkeypatch.setattr(recording_tree, "MAX_SCANNED_FILES", 0)
    assert_same_rows(mixed_reader_df, read_tree_samples(spark, str(tmp_path)))
    assert mixed_reader_df.count() == 14
