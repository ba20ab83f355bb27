"""DuckDB SQL equivalents of the queries in :mod:`sigwin.plans.vectors` that can be expressed in SQL."""

from sigwin.schemas import LABEL_TYPES

_FINITE_CELLS = "[if(isfinite(v), v, NULL) FOR v IN list_value(*COLUMNS('^{family}_'))]"

ARCHIVE_ARRAYS = f"""
SELECT *, z_pos || z_vel AS z, list_count(z_pos || z_vel) = 256 AS complete
FROM (
    SELECT COLUMNS('^[^z].*'), {_FINITE_CELLS.format(family="z_pos")} AS z_pos,
        {_FINITE_CELLS.format(family="z_vel")} AS z_vel
    FROM archived_vectors
)
"""

_COMPLETE_CELLS = f"""
SELECT vector_id, subject, sleep_feedback, prompt_id, prompt_time, unnest(range(256))::INT AS dim, unnest(z) AS cell
FROM ({ARCHIVE_ARRAYS}) WHERE complete
"""

_NORMS = f"""
SELECT family, if(list_count(cells) = 128, sqrt(list_sum([v * v FOR v IN cells])), NULL) AS norm
FROM (SELECT unnest(['z_pos', 'z_vel']) AS family, unnest([z_pos, z_vel]) AS cells FROM ({ARCHIVE_ARRAYS}))
"""

INSPECT_EMBEDDINGS = f"""
SELECT n_rows, n_columns, n_subjects, pos_dims, vel_dims, concat_dims, n_incomplete, n_incomplete > 0 AS any_missing,
    cells.*, norms.*
FROM (
    SELECT count(*) AS n_rows, count(DISTINCT subject) AS n_subjects, count(*) FILTER (NOT complete) AS n_incomplete
    FROM ({ARCHIVE_ARRAYS})
) POSITIONAL JOIN (
    SELECT count(*)::INT AS n_columns, count(*) FILTER (starts_with(column_name, 'z_pos_'))::INT AS pos_dims,
        count(*) FILTER (starts_with(column_name, 'z_vel_'))::INT AS vel_dims,
        count(*) FILTER (starts_with(column_name, 'z_concat_'))::INT AS concat_dims
    FROM (DESCRIBE archived_vectors)
) POSITIONAL JOIN (
    SELECT avg(cell) AS cell_mean, stddev_pop(cell) AS cell_std FROM ({_COMPLETE_CELLS})
) cells POSITIONAL JOIN (
    SELECT avg(norm) AS norm_mean, stddev_pop(norm) AS norm_std, min(norm) AS norm_min, max(norm) AS norm_max
    FROM (SELECT sqrt(sum(cell * cell)) AS norm FROM ({_COMPLETE_CELLS}) GROUP BY vector_id)
) norms
"""

VECTOR_QUALITY_DESCRIBE = " UNION ALL ".join(f"""
    SELECT '{measure}' AS measure, count(*) AS n, avg(v) AS mean_value, stddev_samp(v) AS std_value,
        min(v) AS min_value, quantile_cont(v, 0.1) AS p10, quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50,
        quantile_cont(v, 0.75) AS p75, quantile_cont(v, 0.9) AS p90, max(v) AS max_value
    FROM (SELECT {measure}::DOUBLE AS v FROM archived_vectors) WHERE isfinite(v)
    """ for measure in ("valid_fraction", "orig_len"))

VECTOR_NORM_STATS = f"""
SELECT family, count(norm) AS n, avg(norm) AS norm_mean, stddev_pop(norm) AS norm_std, min(norm) AS norm_min,
    max(norm) AS norm_max, quantile_cont(norm, 0.995) AS norm_p995
FROM (SELECT unnest(['z_pos', 'z_vel']) AS family) LEFT JOIN ({_NORMS}) USING (family)
GROUP BY family
"""

VECTOR_NORM_HISTOGRAM = f"""
WITH norms AS (SELECT * FROM ({_NORMS}) WHERE norm IS NOT NULL), ranges AS (
    SELECT family, min(norm) - if(min(norm) = max(norm), 0.5, 0) AS low,
        max(norm) + if(min(norm) = max(norm), 0.5, 0) AS high, unnest(range(60))::INT AS bin_no
    FROM norms GROUP BY family
), bins AS (
    SELECT family, bin_no, low + bin_no * ((high - low) / 60) AS lower_edge,
        low + (bin_no + 1) * ((high - low) / 60) AS upper_edge
    FROM ranges
)
SELECT bins.*, count(norm) AS n
FROM bins LEFT JOIN norms ON bins.family = norms.family AND norm >= lower_edge AND (norm < upper_edge OR bin_no = 59)
GROUP BY ALL
"""

STANDARDIZE_VECTORS = f"""
SELECT vector_id, list(scaled ORDER BY dim) AS z_scaled
FROM (
    SELECT vector_id, dim,
        if(min(cell) OVER d = max(cell) OVER d, 0, (cell - avg(cell) OVER d) / stddev_pop(cell) OVER d) AS scaled
    FROM ({_COMPLETE_CELLS}) WINDOW d AS (PARTITION BY dim)
)
GROUP BY vector_id
"""

VECTOR_COVARIANCE = f"""
WITH dims AS MATERIALIZED (
    SELECT dim, count(*) AS n, list(deviation ORDER BY vector_id) AS deviations
    FROM (SELECT *, cell - avg(cell) OVER (PARTITION BY dim) AS deviation FROM ({_COMPLETE_CELLS}))
    GROUP BY dim HAVING n > 1
)
SELECT a.dim AS dim_a, b.dim AS dim_b, a.n, list_dot_product(a.deviations, b.deviations) / (a.n - 1) AS covariance
FROM dims a JOIN dims b ON a.dim <= b.dim
"""

_LABEL_TEXTS = {name: f"{name}::VARCHAR" for name in ("subject", *LABEL_TYPES)} | {
    "sleep_feedback": "if(isnan(sleep_feedback), NULL, regexp_replace(sleep_feedback::VARCHAR, '\\.0$', ''))"
}

LABEL_COVERAGE = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, count({label_sql}) AS non_null,
        round_even(10000 * non_null / nullif(count(*), 0), 0) / 100 AS coverage_pct, count(DISTINCT {label_sql}) AS n_unique
    FROM archived_vectors
    """ for name, label_sql in _LABEL_TEXTS.items())

_CATEGORY_COUNTS = " UNION ALL ".join(
    f"SELECT '{name}' AS column_name, {label_sql} AS category, count(*) AS n FROM archived_vectors GROUP BY category"
    for name, label_sql in _LABEL_TEXTS.items()
    if name != "prompt_time"
)

LABEL_TOP_GROUPS = f"""
SELECT column_name, if(place <= 12 AND (n >= 15 OR largest < 15), category, 'Other') AS group_label, sum(n)::BIGINT AS n
FROM (
    SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY n DESC, category) AS place,
        max(n) OVER (PARTITION BY column_name) AS largest
    FROM ({_CATEGORY_COUNTS}) WHERE category IS NOT NULL
)
GROUP BY column_name, group_label
"""

DIMENSION_ETA_SQUARED = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, dim, count(cell) AS n, count(DISTINCT {name}) AS n_groups,
        if(n >= 3 AND min(cell) < max(cell), sum((group_mean - overall) ^ 2) / sum((cell - overall) ^ 2), NULL)
            AS eta_squared
    FROM (SELECT unnest(range(256))::INT AS dim) LEFT JOIN (
        SELECT *, avg(cell) OVER (PARTITION BY dim) AS overall, avg(cell) OVER (PARTITION BY dim, {name}) AS group_mean
        FROM ({_COMPLETE_CELLS}) WHERE {_LABEL_TEXTS[name]} IS NOT NULL
    ) USING (dim)
    GROUP BY dim
    """ for name in ("subject", "sleep_feedback", "prompt_id"))

DIMENSION_TIME_CORRELATION = f"""
SELECT dim, count(own) AS n,
    if(n >= 3 AND min(own) < max(own) AND min(other) < max(other), corr(own, other), NULL) AS rho
FROM (SELECT unnest(range(256))::INT AS dim) LEFT JOIN (
    SELECT dim,
        rank() OVER (PARTITION BY dim ORDER BY cell) + count(*) OVER (PARTITION BY dim, cell) / 2 AS own,
        rank() OVER (PARTITION BY dim ORDER BY prompt_time) + count(*) OVER (PARTITION BY dim, prompt_time) / 2 AS other
    FROM ({_COMPLETE_CELLS}) WHERE prompt_time IS NOT NULL
) USING (dim)
GROUP BY dim
"""
