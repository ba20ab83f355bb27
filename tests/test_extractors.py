"""Extractor tests using synthetic raw files, several of which are intentionally malformed."""

from sigwin.operators.screening import filter_accepted, select_rejected
from sigwin.sources import extractors
from tests.building import INF, NAN, make_corpus, make_input_df


def test_extract_scenes_resolves_columns_from_each_file_header(spark):
    header = "RYpix,Time,LXpix,RXpix,LYpix"
    files = {
        "v/v_1_FreeViewing_Puzzle_csv1.csv": f"{header}\r\n4,0, 1 ,3,2\r\n\r\n.,2,NaN,1,1\r\n1,4,5,7",
        "v/v_2_FreeViewing_Blank_b.csv": header,
        "v/v_3_Fixation_Blank_b.csv": header,
        "v/.v_4_FreeViewing_Blank_b.csv": header,
        "v/v_5_FreeViewing_Blank_b_copy.csv": header,
        "v_6_FreeViewing_Blank_b.csv": header,
        "v/v_7_FreeViewing_Blank_b.csv": "LXpix,LYpix\n1,2",
        "v/v_8_FreeViewing_Blank_b.csv": "",
    }
    rows = [{"file_path": path, "csv_text": text} for path, text in files.items()]
    screened_df = extractors.extract_scenes(make_input_df(spark, "scene_files", rows))
    assert [row[1:] for row in sorted(filter_accepted(screened_df).collect())] == [
        ("v", "PUZZLE/bmp1.bmp", "Puzzle_search", [2, None, 6], [3, None, None]),
        ("v", "BLANK/b.bmp", "Blank_free-viewing", [], []),
    ]
    reasons = {
        path.split("_")[1]: reason
        for path, reason in select_rejected(screened_df, ["file_path"]).collect()
    }
    assert reasons == {
        "5": "bad_file_name",
        "6": "bad_file_name",
        "7": "missing_eye_columns",
        "8": "missing_eye_columns",
    }


def test_extract_faces_deinterleaves_coordinates_and_subtracts_minimum(spark):
    lines = [
        "u1,true, -3,10,1, 12,0\r",
        " ",
        "u2,false",
        "u3,false,1",
        "u4,true,1,lost",
        "u5,true,1,2,",
        "u6,true,1,1e999",
    ]
    rows = [
        {"file_path": path, "line_no": line_no, "line_text": text}
        for path in ("b/test.csv", "b/notes.csv")
        for line_no, text in enumerate(lines)
    ]
    screened_df = extractors.extract_faces(make_input_df(spark, "face_lines", rows))
    assert filter_accepted(screened_df).collect() == [
        ("b/test.csv", 0, "test-u1", "", "face", [0, 4, 3], [0, 2])
    ]
    reasons = dict(select_rejected(screened_df, ["line_no"]).collect())
    assert reasons == dict.fromkeys((2, 3), "too_few_values") | dict.fromkeys(
        (4, 5, 6), "not_a_number"
    )


def test_extract_pictures_keeps_only_full_resolution_natural_images(spark):
    samples = [None, {"x": -4.0, "y": INF}, *[{"x": 1.0, "y": 2.0}] * 800]
    skipped_paths = [
        "__v/a_512.mat",
        "v/.a_512.mat",
        "v/colornoise_512.mat",
        "v/a_64.mat",
        "v/A_512.MAT",
        "a_512.mat",
    ]
    rows = [
        {"file_path": path, "eye_data": samples}
        for path in ("v/a_512.mat.bak", *skipped_paths)
    ]
    screened_df = extractors.extract_pictures(
        make_input_df(spark, "picture_files", [*rows, {"file_path": "v/b_512.mat"}])
    )
    (trial,) = filter_accepted(screened_df).collect()
    assert (trial.stim, trial.x[:3], trial.y[:3], len(trial.x)) == (
        "a_512.jpeg.bak",
        [None, -4, 1],
        [None, None, 2],
        720,
    )
    assert select_rejected(screened_df, ["file_path"]).collect() == [
        ("v/b_512.mat", "no_data")
    ]


def test_extract_sessions_looks_up_stimulus_by_phase_and_scan_index(spark):
    scan = {"scan_x": [1.0, NAN], "scan_y": []}
    phases = [
        {"scans": [None, scan, scan]},
        {"scans": [scan, {"scan_x": [1.0]}]},
        {"scans": [scan]},
    ]
    files = [
        {"file_name": "a", "experiments": phases},
        {"file_name": "_b", "experiments": phases},
        {"file_name": "c"},
    ]
    files.append({"file_name": "d", "experiments": [None, {"scans": None}]})
    corpora_df = make_input_df(
        spark,
        "corpora",
        [make_corpus("sessions", 1000, stimuli=[["p", "q"], ["r", "s"], ["t"]])],
    )
    screened_df = extractors.extract_sessions(
        make_input_df(spark, "session_files", files), corpora_df
    )
    assert sorted(filter_accepted(screened_df).collect()) == [
        ("a", 0, 1, None, "q.jpg", "free-viewing", [1, None], []),
        ("a", 1, 0, None, "r.jpg", "search", [1, None], []),
    ]
    assert sorted(select_rejected(screened_df, ["phase", "scan_no"]).collect()) == [
        (0, 0, "no_signal"),
        (0, 2, "no_stimulus_name"),
        (1, 1, "no_signal"),
    ]
