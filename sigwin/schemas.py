"""The data model: keys, labels, and the schemas of the input tables."""

FILE_KEY = ("subject", "source_file")
WINDOW_KEY = (*FILE_KEY, "window_id")

# The questionnaire labels, which should be constant within a window.
LABEL_TYPES = {
    "sleep_feedback": "double",
    "prompt_id": "bigint",
    "prompt_time": "timestamp_ntz",
    **{f"q{number}": "int" for number in range(1, 9)},
    "q9": "string",
}

SAMPLE_TYPES = {
    "subject": "string",
    "source_file": "string",
    "row_no": "bigint",
    "window_id": "double",
    "time_stamp": "double",
    "gaze_point_x": "double",
    "gaze_point_y": "double",
    **LABEL_TYPES,
    "received_at": "timestamp_ntz",
}

# The output schema common to all corpus readers.
TRIAL_TYPES = {
    "subj": "string",
    "stim": "string",
    "task": "string",
    "x": "array<double>",
    "y": "array<double>",
}


def to_ddl(column_types: dict[str, str]) -> str:
    """Build a DDL schema string from column names and types."""
    return ", ".join(f"{name} {dtype}" for name, dtype in column_types.items())


TABLE_SCHEMAS = {
    "gaze_samples": to_ddl(SAMPLE_TYPES),
    "recording_files": (
        "file_path string, size_bytes bigint, modified_at timestamp_ntz, "
        "footer array<struct<column_name: string, column_type: string>>"
    ),
    "trials": f"trial_id bigint, corpus string, {to_ddl(TRIAL_TYPES)}",
    "scene_files": "file_path string, csv_text string",
    "face_lines": "file_path string, line_no bigint, line_text string",
    "picture_files": "file_path string, eye_data array<struct<x: double, y: double>>",
    "session_files": (
        "file_name string, subj string, "
        "experiments array<struct<scans: array<struct<scan_x: array<double>, scan_y: array<double>>>>>"
    ),
    "corpora": (
        "corpus string, hz int, hz_band int, screen_w int, screen_h int, px_per_dva double, "
        "aliases array<string>, stimuli array<array<string>>"
    ),
    "participants": "entry_no bigint, subj string, age int, sex int",
    "model_weights": "tensor string, shape array<int>, cells array<float>",
}
