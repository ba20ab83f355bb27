"""DuckDB SQL equivalents of the queries in :mod:`sigwin.plans.trials` that do not need spline interpolation."""


def _finite_or_null_sql(values: str) -> str:
    return f"[if(isfinite(v), v, NULL) FOR v IN {values}]"


def _parse_number_sql(text: str) -> str:
    return f"try_cast(trim({text}, ' ' || chr(9) || chr(13)) AS DOUBLE)"


def _average_eyes_sql(left: str, right: str) -> str:
    left_sql, right_sql = (
        _parse_number_sql(f"cells[list_position(heading, '{column}')]")
        for column in (left, right)
    )
    return _finite_or_null_sql(f"[({left_sql} + {right_sql}) / 2 FOR cells IN body]")


EXTRACT_SCENE_TRIALS = f"""
WITH parsed AS (
    SELECT file_path, string_split(split_part(file_path, '/', 2), '_') AS fields,
        regexp_split_to_array(csv_text, '\\r?\\n') AS text_lines, string_split(text_lines[1], ',') AS heading,
        [string_split(entry, ',') FOR entry IN text_lines[2:] IF regexp_matches(entry, '\\S')] AS body
    FROM scene_files WHERE len(string_split(file_path, '/')) = 2
)
SELECT file_path, split_part(file_path, '/', 1) AS subj,
    upper(fields[4]) || '/' || replace(fields[5], 'csv', 'bmp') AS stim,
    fields[4] || if(fields[4] IN ('Blank', 'Natural'), '_free-viewing', '_search') AS task,
    {_average_eyes_sql("LXpix", "RXpix")} AS x, {_average_eyes_sql("LYpix", "RYpix")} AS y
FROM parsed
WHERE len(fields) = 5 AND NOT starts_with(fields[1], '.') AND fields[3] <> 'Fixation'
    AND list_has_all(heading, ['LXpix', 'RXpix', 'LYpix', 'RYpix'])
"""

EXTRACT_FACE_TRIALS = f"""
WITH parsed AS (
    SELECT file_path, line_no, split_part(file_path, '/', -1) AS file_name, split_part(line_text, ',', 1) AS viewer,
        {_finite_or_null_sql(f"[{_parse_number_sql('field')} FOR field IN string_split(line_text, chr(44))[3:]]")} AS numbers
    FROM face_lines WHERE file_name IN ('train.csv', 'test.csv')
), cells AS (
    SELECT * EXCLUDE (numbers), unnest(numbers) AS v, unnest(range(len(numbers))) AS i
    FROM parsed WHERE len(numbers) >= 2 AND list_count(numbers) = len(numbers)
)
SELECT file_path, line_no, if(file_name = 'test.csv', 'test-', '') || viewer AS subj, '' AS stim, 'face' AS task,
    list(shifted ORDER BY i) FILTER (i % 2 = 0) AS x, list(shifted ORDER BY i) FILTER (i % 2 = 1) AS y
FROM (SELECT *, v - min(v) OVER (PARTITION BY file_path, line_no, i % 2) AS shifted FROM cells)
GROUP BY ALL
"""

EXTRACT_PICTURE_TRIALS = f"""
SELECT file_path, subj, replace(file_name, '.mat', '.jpeg') AS stim, 'free-viewing' AS task,
    {_finite_or_null_sql("[eye.x FOR eye IN eye_data[:720]]")} AS x, {_finite_or_null_sql("[eye.y FOR eye IN eye_data[:720]]")} AS y
FROM (SELECT *, split_part(file_path, '/', 1) AS subj, split_part(file_path, '/', 2) AS file_name FROM picture_files)
WHERE len(string_split(file_path, '/')) = 2 AND NOT regexp_matches(subj, '^(__|\\.)')
    AND NOT starts_with(file_name, '.') AND contains(file_name, '512.mat') AND NOT contains(file_name, 'colornoise')
    AND eye_data IS NOT NULL
"""

EXTRACT_SESSION_TRIALS = f"""
WITH phases AS (
    SELECT file_name, subj, unnest([0, 1]) AS phase, unnest([experiments[1].scans, experiments[2].scans]) AS scans
    FROM session_files WHERE file_name[1] NOT IN ('_', '.')
), shown AS (
    SELECT file_name, phase, unnest(range(len(scans)))::INT AS scan_no, subj, unnest(scans) AS viewing,
        (SELECT stimuli FROM corpora WHERE corpus = 'sessions') AS stimuli
    FROM phases
)
SELECT file_name, phase, scan_no, subj, stimuli[phase + 1][scan_no + 1] || '.jpg' AS stim,
    if(phase = 0, 'free-viewing', 'search') AS task,
    {_finite_or_null_sql("viewing.scan_x")} AS x, {_finite_or_null_sql("viewing.scan_y")} AS y
FROM shown WHERE stim IS NOT NULL AND viewing.scan_x IS NOT NULL AND viewing.scan_y IS NOT NULL
"""

_NUMBERED_TRIALS = " UNION ALL ".join(
    f"""SELECT '{corpus}' AS corpus, row_number() OVER (ORDER BY {sort_key}) - 1 AS trial_num, subj, stim, task, x, y
    FROM ({trials})"""
    for corpus, sort_key, trials in (
        ("scenes", "file_path", EXTRACT_SCENE_TRIALS),
        ("faces", "file_path, line_no", EXTRACT_FACE_TRIALS),
        ("pictures", "file_path", EXTRACT_PICTURE_TRIALS),
        ("sessions", "file_name, phase, scan_no", EXTRACT_SESSION_TRIALS),
    )
)

BUILD_TRIAL_CACHE = (
    f"SELECT corpus || '|' || trial_num AS sample_id, * FROM ({_NUMBERED_TRIALS})"
)

CORPUS_PROFILE = """
SELECT corpus, task, count(*) AS n_trials, count(*) FILTER (contains(subj, 'test')) AS n_held_out,
    count(DISTINCT replace(subj, 'test-', '')) AS n_subjects, min(len(x))::INT AS min_len, max(len(x))::INT AS max_len,
    sum(len(x)) / any_value(hz) AS total_seconds, count(*) FILTER (len(x) <> len(y)) AS n_uneven,
    sum(len([v FOR v IN x || y IF isfinite(v) IS NOT TRUE]))::BIGINT AS n_lost,
    sum(len([v FOR v IN x || y IF isfinite(v) AND v < 0]))::BIGINT AS n_negative
FROM trials LEFT JOIN corpora USING (corpus)
GROUP BY corpus, task
"""


def _fill_gaps_sql(trials: str) -> str:
    """Build SQL that explodes ``trials`` into one row per sample and axis, interpolating missing values.

    Missing values in the input ``x`` and ``y`` arrays must be null.
    """
    return f"""
    WITH cells AS (
        SELECT trial_id, axis, unnest(range(len(cells))) AS i, unnest(cells) AS raw
        FROM (
            SELECT trial_id, unnest(['x', 'y']) AS axis, unnest([x, y]) AS cells
            FROM ({trials}) WHERE list_count(x) > 0 AND list_count(y) > 0
        )
    ), bracketed AS (
        SELECT *, lag(raw IGNORE NULLS) OVER along AS a, lead(raw IGNORE NULLS) OVER along AS b,
            lag(if(raw IS NULL, NULL, i) IGNORE NULLS) OVER along AS at_a,
            lead(if(raw IS NULL, NULL, i) IGNORE NULLS) OVER along AS at_b
        FROM cells WINDOW along AS (PARTITION BY trial_id, axis ORDER BY i)
    )
    SELECT trial_id, axis, i, raw IS NULL AS was_lost,
        coalesce(raw, a + (b - a) * (i - at_a) / (at_b - at_a), a, b) AS v
    FROM bracketed
    """


_FINITE_TRIALS = f"SELECT * REPLACE ({_finite_or_null_sql('x')} AS x, {_finite_or_null_sql('y')} AS y) FROM trials"

TRIAL_GAP_FILL = f"""
SELECT trial_id, count(*) FILTER (was_lost) AS n_filled,
    list(v ORDER BY i) FILTER (axis = 'x') AS x, list(v ORDER BY i) FILTER (axis = 'y') AS y
FROM ({_fill_gaps_sql(_FINITE_TRIALS)}) GROUP BY trial_id
"""

TRIAL_DOWNSAMPLE = f"""
SELECT trial_id, corpus, stride,
    list_select(x, range(1, len(x) + 1, stride)) AS x, list_select(y, range(1, len(y) + 1, stride)) AS y
FROM ({_FINITE_TRIALS})
JOIN (SELECT corpus, if(hz > 260, hz // 250, 1) AS stride FROM corpora WHERE hz >= 240) USING (corpus)
"""

TRIAL_PULL_TO_ZERO = f"""
SELECT trial_id, shift_x, shift_y,
    [if(v >= 0, v - shift_x, v) FOR v IN x] AS x, [if(v >= 0, v - shift_y, v) FOR v IN y] AS y
FROM (
    SELECT *, list_min([v FOR v IN x IF v >= 0]) AS shift_x, list_min([v FOR v IN y IF v >= 0]) AS shift_y
    FROM ({_FINITE_TRIALS})
)
"""


def _slices_sql(rate: int, step: int, velocity: bool) -> str:
    """Build SQL for two-second slices of the corpora that meet ``rate``, assuming none needs upsampling."""
    length, prefix = 2 * rate, "v" if velocity else ""
    width, height = (
        ("NULL", "NULL")
        if velocity
        else ("coalesce(screen_w, 1280)", "coalesce(screen_h, 1024)")
    )
    clamped_sql = f"""
        SELECT trial_id,
            [CASE WHEN v < 0 THEN 0 WHEN v > {width} THEN {width} ELSE v END FOR v IN x] AS x,
            [CASE WHEN v < 0 THEN 0 WHEN v > {height} THEN {height} ELSE v END FOR v IN y] AS y
        FROM ({_FINITE_TRIALS}) JOIN corpora USING (corpus) WHERE hz_band >= {rate} AND len(x) = len(y)
    """
    value_sql = (
        f"abs(lead(p) OVER (PARTITION BY trial_id, axis ORDER BY i) - p) / (1000 / {rate})"
        if velocity
        else "p"
    )
    return f"""
    WITH positions AS (
        SELECT trial_id, corpus, subj, stim, task, axis, i, v * coalesce(35 / px_per_dva, 1) AS p
        FROM ({_fill_gaps_sql(clamped_sql)}) JOIN trials USING (trial_id) JOIN corpora USING (corpus)
        WHERE i % if(hz > {rate} + 10, hz // {rate}, 1) = 0
    ), signals AS (
        SELECT trial_id, corpus, subj, stim, task,
            coalesce(list(v ORDER BY i) FILTER (axis = 'x' AND v IS NOT NULL), []) AS xs,
            coalesce(list(v ORDER BY i) FILTER (axis = 'y' AND v IS NOT NULL), []) AS ys
        FROM (SELECT *, {value_sql} AS v FROM positions) GROUP BY ALL
    )
    SELECT trial_id, slice_start, corpus, subj, stim, task, least(len(xs) - slice_start, {length})::INT AS n_values,
        list_resize(xs[slice_start + 1:slice_start + {length}], {length}, 0) AS {prefix}x,
        list_resize(ys[slice_start + 1:slice_start + {length}], {length}, 0) AS {prefix}y
    FROM (SELECT *, unnest(range(0, len(xs) + 1, {step}))::INT AS slice_start FROM signals)
    WHERE slice_start = 0 OR n_values >= {rate}
    """


VELOCITY_SLICE_STORE = _slices_sql(rate=500, step=200, velocity=True)

POSITION_SLICE_STORE = _slices_sql(rate=250, step=500, velocity=False)
