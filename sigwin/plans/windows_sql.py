"""DuckDB SQL equivalents of :mod:`sigwin.plans.windows`, run against views named after the input tables."""

from sigwin.schemas import LABEL_TYPES

IS_VALID_SAMPLE = """coalesce(
    isfinite(gaze_point_x) AND isfinite(gaze_point_y) AND gaze_point_x <> -1 AND gaze_point_y <> -1, false)"""

WINDOW_SAMPLES = f"""
SELECT *,
    CASE WHEN window_id = floor(window_id) THEN window_id::HUGEINT::VARCHAR ELSE window_id::VARCHAR END
        AS window_id_str,
    subject || '|' || source_file || '|' || window_id_str AS window_uid,
    {IS_VALID_SAMPLE} AS is_valid,
    row_number() OVER (PARTITION BY subject, source_file, window_id ORDER BY row_no) - 1 AS sample_no,
    CASE WHEN isfinite(time_stamp) THEN time_stamp END AS stamp
FROM gaze_samples
WHERE isfinite(window_id)
"""

RECORDING_FILE_CHECK = """
WITH listed AS (
    SELECT DISTINCT split_part(file_path, '/', 1) AS subject, split_part(file_path, '/', 3) AS source_file,
        [entry.column_name FOR entry IN footer] AS named
    FROM recording_files
    WHERE regexp_full_match(file_path, '[^/]*/tracker/[^/]*\\.parquet')
), counted AS (
    SELECT subject, source_file,
        CASE WHEN named IS NOT NULL THEN
            [c FOR c IN ['GazePointX', 'GazePointY', 'TimeStamp', 'window_id'] IF NOT list_contains(named, c)]
        END AS missing_columns,
        CASE WHEN named IS NOT NULL THEN
            [c FOR c IN ['sleep_feedback', 'prompt_id', 'prompt_time', '1', '2', '3', '4', '5', '6', '7', '8', '9']
                IF list_contains(named, c)]
        END AS label_columns,
        coalesce(n, 0) AS n_rows
    FROM listed
    LEFT JOIN (SELECT subject, source_file, count(*) AS n FROM gaze_samples GROUP BY ALL) USING (subject, source_file)
)
SELECT subject, source_file,
    CASE WHEN missing_columns IS NULL THEN 'unreadable' WHEN len(missing_columns) > 0 THEN 'missing_columns'
        WHEN n_rows = 0 THEN 'empty' ELSE 'ok' END AS status,
    missing_columns, label_columns, n_rows
FROM counted
"""

WINDOW_QUALITY_GATE = f"""
SELECT window_uid, subject, source_file, window_id, window_id_str,
    count(*) AS orig_len,
    count(*) FILTER (is_valid) AS valid_count,
    valid_count / orig_len AS valid_fraction,
    first(stamp ORDER BY row_no) AS start_t,
    last(stamp ORDER BY row_no) AS end_t,
    CASE WHEN valid_fraction < 0.3::DOUBLE THEN 'low_valid_fraction'
        WHEN valid_count < 32 THEN 'too_few_valid_frames' END AS drop_reason
FROM ({WINDOW_SAMPLES})
GROUP BY window_uid, subject, source_file, window_id, window_id_str
"""

_KEPT_SAMPLES = f"""
SELECT * FROM ({WINDOW_SAMPLES})
WHERE window_uid IN (SELECT window_uid FROM ({WINDOW_QUALITY_GATE}) WHERE drop_reason IS NULL)
"""

_SINGLE_LABELS = ", ".join(
    f"if(count(DISTINCT s.{name}) = 1, max(s.{name}), NULL) AS {name}"
    for name in LABEL_TYPES
)
_CONFLICTS = ", ".join(
    f"if(count(DISTINCT s.{name}) > 1, '{name}', NULL)" for name in LABEL_TYPES
)

WINDOW_LABELS = f"""
SELECT window_uid, {_SINGLE_LABELS}, [c FOR c IN [{_CONFLICTS}] IF c IS NOT NULL] AS conflicts
FROM (SELECT * REPLACE (if(isnan(sleep_feedback), NULL, sleep_feedback) AS sleep_feedback) FROM ({_KEPT_SAMPLES})) s
GROUP BY window_uid
"""

_FILLED_AXIS = """
    CASE WHEN s.is_valid THEN s.{v} WHEN a.{v} IS NULL THEN b.{v} WHEN b.{v} IS NULL THEN a.{v}
        ELSE a.{v} + (b.{v} - a.{v}) * least(s.sample_no - a.sample_no, 59) / (b.sample_no - a.sample_no) END"""

_FILLED_SAMPLES = f"""
WITH kept AS MATERIALIZED ({_KEPT_SAMPLES}), good AS (SELECT * FROM kept WHERE is_valid)
SELECT s.window_uid, s.row_no, s.sample_no, NOT s.is_valid AS was_invalid, s.stamp,
    {_FILLED_AXIS.format(v="gaze_point_x")} AS x, {_FILLED_AXIS.format(v="gaze_point_y")} AS y
FROM kept s
ASOF LEFT JOIN good a ON s.window_uid = a.window_uid AND s.row_no >= a.row_no
ASOF LEFT JOIN good b ON s.window_uid = b.window_uid AND s.row_no <= b.row_no
"""

WINDOW_GAP_FILL = f"SELECT * EXCLUDE (stamp) FROM ({_FILLED_SAMPLES})"

WINDOW_RESAMPLE = f"""
WITH filled AS MATERIALIZED ({_FILLED_SAMPLES}), clocks AS (
    SELECT window_uid, count(*) AS n, first(stamp ORDER BY row_no) AS origin,
        if(count(stamp) = n AND max(stamp) > origin, 'time', 'index') AS axis
    FROM filled GROUP BY window_uid
), knots AS MATERIALIZED (
    SELECT window_uid, if(axis = 'time', stamp - origin, sample_no) AS t,
        arg_min(x, row_no) AS x, arg_min(y, row_no) AS y
    FROM filled JOIN clocks USING (window_uid) GROUP BY window_uid, t
), grid AS (
    SELECT window_uid, axis, k, if(axis = 'time', 2 * k, k * (n - 1) / 1499) AS t
    FROM (SELECT *, unnest(range(1500)) AS k FROM clocks)
)
SELECT g.window_uid, g.axis,
    list(a.x + coalesce((b.x - a.x) * (g.t - a.t) / (b.t - a.t), 0) ORDER BY k) AS x,
    list(a.y + coalesce((b.y - a.y) * (g.t - a.t) / (b.t - a.t), 0) ORDER BY k) AS y
FROM grid g
ASOF JOIN knots a ON g.window_uid = a.window_uid AND g.t >= a.t
ASOF LEFT JOIN knots b ON g.window_uid = b.window_uid AND g.t < b.t
GROUP BY g.window_uid, g.axis
"""

WINDOW_VELOCITY = f"""
SELECT window_uid,
    [coalesce(abs(pair[2] - pair[1]) / 2, 0) FOR pair IN list_zip(x, x[2:])] AS vx,
    [coalesce(abs(pair[2] - pair[1]) / 2, 0) FOR pair IN list_zip(y, y[2:])] AS vy
FROM ({WINDOW_RESAMPLE})
"""

WINDOW_CLOCK_AUDIT = f"""
SELECT window_uid, count(*) AS n_samples, count(*) - count(stamp) AS n_bad_stamps,
    count(stamp) - count(DISTINCT stamp) AS n_repeated,
    count(*) FILTER (stamp < previous) AS n_backward,
    nullif(max(stamp - next_lower), 0) AS largest_step,
    if(n_bad_stamps = 0 AND max(stamp) > first(stamp ORDER BY row_no), 'time', 'index') AS axis
FROM (
    SELECT *,
        lag(stamp) OVER (PARTITION BY window_uid, stamp IS NULL ORDER BY row_no) AS previous,
        lag(stamp) OVER (PARTITION BY window_uid ORDER BY stamp) AS next_lower
    FROM ({WINDOW_SAMPLES})
)
GROUP BY window_uid
"""

GAZE_GAP_RUNS = f"""
SELECT window_uid, min(row_no) AS first_row_no, max(row_no) AS last_row_no, count(*) AS n_samples,
    CASE WHEN n_samples = n THEN 'whole' WHEN min(sample_no) = 0 THEN 'leading'
        WHEN max(sample_no) = n - 1 THEN 'trailing' ELSE 'inner' END AS kind,
    if(kind = 'inner', least(n_samples, 59), 0) AS n_interpolated
FROM (
    SELECT *, count(*) OVER (PARTITION BY window_uid) AS n,
        sample_no - row_number() OVER (PARTITION BY window_uid, is_valid ORDER BY row_no) AS island
    FROM ({WINDOW_SAMPLES})
)
WHERE NOT is_valid
GROUP BY window_uid, n, island
"""

QUALITY_THRESHOLD_SWEEP = f"""
WITH pairs AS (
    SELECT *, unnest([0, 1, 32, 64, 128]) AS min_valid_frames
    FROM (SELECT unnest([0, 10, 30, 50, 70, 90]) AS min_valid_percent)
), outcomes AS (
    SELECT pairs.*,
        CASE WHEN 100 * valid_count < min_valid_percent * orig_len THEN 'fraction'
            WHEN valid_count < min_valid_frames THEN 'frames' WHEN valid_count = 0 THEN 'nothing'
            WHEN valid_count > 0 THEN 'kept' END AS outcome
    FROM pairs LEFT JOIN ({WINDOW_QUALITY_GATE}) ON true
)
SELECT min_valid_percent, min_valid_frames, count(*) FILTER (outcome = 'kept') AS kept,
    count(*) FILTER (outcome = 'fraction') AS low_valid_fraction,
    count(*) FILTER (outcome = 'frames') AS too_few_valid_frames,
    count(*) FILTER (outcome = 'nothing') AS nan_after_interpolation
FROM outcomes GROUP BY ALL
"""

SUBJECT_QUALITY_REPORT = f"""
SELECT subject, n_files, n_samples, rows_without_window, count(window_uid) AS n_windows,
    count(window_uid) - count(drop_reason) AS n_kept,
    count(*) FILTER (drop_reason = 'low_valid_fraction') AS low_valid_fraction,
    count(*) FILTER (drop_reason = 'too_few_valid_frames') AS too_few_valid_frames,
    median(valid_fraction) AS median_valid_fraction
FROM (
    SELECT subject, count(DISTINCT source_file) AS n_files, count(*) AS n_samples,
        count(*) FILTER (isfinite(window_id) IS NOT TRUE) AS rows_without_window
    FROM gaze_samples GROUP BY subject
)
LEFT JOIN ({WINDOW_QUALITY_GATE}) USING (subject)
GROUP BY ALL
"""
