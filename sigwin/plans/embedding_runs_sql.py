"""DuckDB reference SQL for the :mod:`sigwin.plans.embedding_runs` queries that do not require an encoder."""

from sigwin.plans.vectors_sql import ARCHIVE_ARRAYS
from sigwin.plans.windows_sql import (
    RECORDING_FILE_CHECK,
    WINDOW_LABELS,
    WINDOW_QUALITY_GATE,
)
from sigwin.schemas import LABEL_TYPES

WINDOW_RUN_SUMMARY = f"""
WITH checked AS MATERIALIZED ({RECORDING_FILE_CHECK}), usable AS (SELECT * FROM checked WHERE status = 'ok')
SELECT
    (SELECT count(DISTINCT split_part(file_path, '/', 1)) FROM recording_files WHERE contains(file_path, '/'))
        AS subjects_processed,
    (SELECT count(*) FROM checked WHERE status IN ('ok', 'empty')) AS files_processed,
    (SELECT count(*) FROM checked WHERE status NOT IN ('ok', 'empty')) AS files_refused,
    (SELECT count(*) FROM gaze_samples JOIN usable USING (subject, source_file) WHERE isfinite(window_id) IS NOT TRUE)
        AS rows_without_window,
    count(*) AS total_candidates,
    count(*) FILTER (len(conflicts) = 0) AS total_kept,
    count(drop_reason) AS total_dropped,
    count(*) FILTER (len(conflicts) > 0) AS total_quarantined,
    count(*) FILTER (drop_reason = 'low_valid_fraction') AS low_valid_fraction,
    count(*) FILTER (drop_reason = 'too_few_valid_frames') AS too_few_valid_frames
FROM ({WINDOW_QUALITY_GATE}) JOIN usable USING (subject, source_file) LEFT JOIN ({WINDOW_LABELS}) USING (window_uid)
"""

MERGE_VECTOR_RUNS = f"""
SELECT window_uid, vector_id, run_at, subject, z_pos, z_vel
FROM ({ARCHIVE_ARRAYS})
QUALIFY row_number() OVER (PARTITION BY window_uid ORDER BY run_at DESC, vector_id DESC) = 1
"""

EXPORT_CONCAT_VECTORS = (
    f"SELECT vector_id, window_uid, z AS z_concat FROM ({ARCHIVE_ARRAYS})"
)

_ANSWERS = [name for name in LABEL_TYPES if name != "prompt_id"]
_AGREED = ", ".join(
    f"if(count(DISTINCT w.{name}) = 1, max(w.{name}), NULL) AS {name}"
    for name in _ANSWERS
)
_CONFLICTS = ", ".join(
    f"if(count(DISTINCT w.{name}) > 1, '{name}', NULL)" for name in _ANSWERS
)

QUESTIONNAIRE_FEATURE_TABLE = f"""
SELECT subject, prompt_id, count(*) AS n_windows, {_AGREED}, [c FOR c IN [{_CONFLICTS}] IF c IS NOT NULL] AS conflicts,
    [{", ".join(f"avg(w.z[{index}])" for index in range(1, 257))}] AS z
FROM (
    SELECT * REPLACE (if(isnan(sleep_feedback), NULL, sleep_feedback) AS sleep_feedback) FROM ({ARCHIVE_ARRAYS})
    QUALIFY row_number() OVER (PARTITION BY window_uid ORDER BY run_at DESC, vector_id DESC) = 1
) w
WHERE prompt_id IS NOT NULL
GROUP BY subject, prompt_id
"""
