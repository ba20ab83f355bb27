"""Descriptive statistics of embeddings: per table, per vector and per dimension.

A *complete* vector is one whose values are all finite.
"""

from collections.abc import Sequence
from functools import reduce
from operator import and_

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    broadcast,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    posexplode_outer,
    sort_array,
    sqrt,
    stddev_pop,
    struct,
    transform,
    var_pop,
    when,
)

from sigwin.functions.arrays import all_finite, array_literal, euclidean_norm, let
from sigwin.functions.scalars import finite_or_null, is_finite
from sigwin.operators.percentiles import (
    QUARTILES,
    approximate_percentiles,
    iqr_bounds,
    rank_distinct_values,
)
from sigwin.operators.wide import FAMILIES, as_array, family_columns
from sigwin.runtime import broadcast_if_small, collect_bounded, materialize

# The column families that make up a stored window's vector, in order.
WINDOW_FAMILIES = ("z_pos", "z_vel")

MAX_SCALED_GROUPS = 64


def select_vectors(table: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` from a wide embedding table, plus its position and velocity values as one array ``z``."""
    return table.select(*columns, as_array(table, *WINDOW_FAMILIES).alias("z"))


def select_complete_vectors(table: DataFrame, *columns: str) -> DataFrame:
    """Return the rows of :func:`select_vectors` whose vectors contain only finite values."""
    return select_vectors(table, *columns).filter(all_finite("z"))


def count_vector_dims(table: DataFrame) -> int:
    """Return the length of the ``z`` array produced by :func:`select_vectors`."""
    return len(family_columns(table, *WINDOW_FAMILIES))


def fill_missing_dims(stats: DataFrame, n_dims: int, *count_columns: str) -> DataFrame:
    """Add a row for each dimension missing from ``stats``, with ``count_columns`` set to 0 and other columns null."""
    all_dims = stats.sparkSession.range(n_dims, numPartitions=1).select(
        col("id").cast("int").alias("dim")
    )
    return all_dims.join(stats, "dim", "left").fillna(0, list(count_columns))


def build_health_report(table: DataFrame) -> DataFrame:
    """Summarize a wide embedding table in one row: shape, incomplete row count, and statistics of complete vectors."""
    n_dims = max(len(family_columns(table, *FAMILIES)), 1)
    vectors = table.select("subject", as_array(table, *FAMILIES).alias("z"))
    masked_vectors = vectors.withColumn("z", when(all_finite("z"), col("z")))
    moments = let(
        aggregate("z", lit(0.0), lambda acc, v: acc + v) / n_dims,
        lambda mean: array(
            mean, aggregate("z", lit(0.0), lambda acc, v: acc + (v - mean) * (v - mean))
        ),
    )
    mean = col("moments")[0]
    sum_sq_deviations = col("moments")[1]
    norm = sqrt(sum_sq_deviations + n_dims * mean * mean)
    return masked_vectors.select("subject", moments.alias("moments")).agg(
        count("*").alias("n_rows"),
        lit(len(table.columns)).alias("n_columns"),
        count_distinct("subject").alias("n_subjects"),
        *(
            lit(len(family_columns(table, name))).alias(
                f"{name.removeprefix('z_')}_dims"
            )
            for name in FAMILIES
        ),
        count_if(mean.isNull()).alias("n_incomplete"),
        (count_if(mean.isNull()) > 0).alias("any_missing"),
        avg(mean).alias("cell_mean"),
        sqrt(avg(sum_sq_deviations) / n_dims + var_pop(mean)).alias("cell_std"),
        avg(norm).alias("norm_mean"),
        stddev_pop(norm).alias("norm_std"),
        F.min(norm).alias("norm_min"),
        F.max(norm).alias("norm_max"),
    )


def compute_family_norms(table: DataFrame) -> DataFrame:
    """Compute the Euclidean norm of each row's ``z_pos`` and ``z_vel``. Incomplete vectors have a non-finite norm.

    The result is materialized because it is about 1% of the table's size and callers read it more than once.
    """
    return materialize(
        table.select(
            *(
                euclidean_norm(as_array(table, name)).alias(name)
                for name in WINDOW_FAMILIES
            )
        )
    )


def compute_histogram(df: DataFrame, measures: Sequence[str], bins: int) -> DataFrame:
    """Count each measure's finite values in ``bins`` equal-width bins from min to max. The last bin is closed."""
    values = df.unpivot([], list(measures), "measure", "value").filter(
        is_finite("value")
    )
    padding_sql = "if(min(value) = max(value), 0.5D, 0D)"
    ranges = values.groupBy("measure").agg(
        expr(f"min(value) - {padding_sql} AS low"),
        expr(f"max(value) + {padding_sql} AS high"),
    )

    def edge_sql(index: str) -> str:
        return f"if({index} = {bins}, high, low + ({index}) * ((high - low) / {bins}))"

    # Floating-point division can be off by one bin for a boundary value, so check the estimate against the bin edges.
    estimated_bins = values.join(broadcast(ranges), "measure").withColumn(
        "guess",
        expr(f"least(int(try_divide(value - low, high - low) * {bins}), {bins - 1})"),
    )
    bin_no = expr(
        f"least(guess - int(value < {edge_sql('guess')}) + int(value >= {edge_sql('guess + 1')}), {bins - 1})"
    )
    counts = estimated_bins.groupBy("measure", bin_no.alias("bin_no")).agg(
        count("*").alias("n")
    )
    edges = ranges.selectExpr(
        "*", f"explode(sequence(0, {bins - 1})) AS bin_no"
    ).selectExpr(
        "measure",
        "bin_no",
        f"{edge_sql('bin_no')} AS lower_edge",
        f"{edge_sql('bin_no + 1')} AS upper_edge",
    )
    return edges.join(counts, ["measure", "bin_no"], "left").fillna({"n": 0})


def _cells(vectors: DataFrame, *columns: str) -> DataFrame:
    """Explode ``z`` into one row per element, with ``dim`` and ``value`` columns. Non-finite values become null."""
    # For a plain posexplode Catalyst adds a filter on the array's size, which would run an encoder a second time.
    exploded = vectors.select(
        *columns, posexplode_outer("z").alias("dim", "value")
    ).filter(isnotnull("dim"))
    return exploded.withColumn("value", finite_or_null(col("value").cast("double")))


def compute_dimension_moments(vectors: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute count, mean and population stddev of finite ``z`` values per group and dimension. Supports streaming."""
    is_constant = F.min("value") == F.max("value")
    return (
        _cells(vectors, *by)
        .groupBy(*by, "dim")
        .agg(
            count("value").alias("n"),
            count_if(isnull("value")).alias("n_missing"),
            when(is_constant, F.min("value")).otherwise(avg("value")).alias("z_mean"),
            when(is_constant, 0.0).otherwise(stddev_pop("value")).alias("z_std"),
        )
    )


def standardize(vectors: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add ``z_scaled`` to complete vectors: mean 0 and population stddev 1 per dimension, or 0 if it is constant.

    If ``by`` is given, each group is scaled independently, up to a limit of ``MAX_SCALED_GROUPS`` groups.
    """
    scaling_params = array("dim", "z_mean", expr("if(z_std > 0, z_std, 1)"))
    params_by_group = (
        compute_dimension_moments(vectors, by)
        .groupBy(*by)
        .agg(sort_array(collect_list(scaling_params)))
    )
    scaled = lit(None).cast("array<double>")
    for *group_key, dim_params in collect_bounded(
        params_by_group, MAX_SCALED_GROUPS, "groups to standardise"
    ):
        _, mean, scale = map(array_literal, np.reshape(dim_params, (-1, 3)).T)
        in_group = reduce(
            and_, (col(name) == value for name, value in zip(by, group_key)), lit(True)
        )
        scaled = when(
            in_group, transform("z", lambda v, dim: (v - mean[dim]) / scale[dim])
        ).otherwise(scaled)
    return vectors.withColumn("z_scaled", scaled)


def compute_latent_statistics(vectors: DataFrame) -> DataFrame:
    """Run :func:`compute_dimension_moments` on all vectors and add the average mean and stddev to every row."""
    summary = compute_dimension_moments(vectors).agg(
        collect_list(struct("dim", "n", "z_mean", "z_std")).alias("dims"),
        avg("z_mean").alias("mean_of_means"),
        avg("z_std").alias("mean_of_stds"),
    )
    return summary.select(inline("dims"), "mean_of_means", "mean_of_stds")


def compute_dimension_outlier_bounds(vectors: DataFrame, n_dims: int) -> DataFrame:
    """Compute approximate quartiles, IQR bounds and the exact outlier count of each dimension's finite values."""
    quartiles = approximate_percentiles(_cells(vectors), ["dim"], "value", QUARTILES)
    lower, upper = iqr_bounds(col("p25"), col("p75"))
    # Quantile sketches depend on row batching; materialize so the counts are consistent with the reported bounds.
    bounds = materialize(
        quartiles.drop("max_value").withColumns(
            {"lower_fence": lower, "upper_fence": upper}
        )
    )
    outliers = (
        _cells(vectors)
        .join(broadcast(bounds), "dim")
        .filter("value < lower_fence OR value > upper_fence")
    )
    with_counts = bounds.join(
        outliers.groupBy("dim").agg(count("*").alias("n_outside")), "dim", "left"
    )
    return fill_missing_dims(with_counts, n_dims, "n", "n_outside")


def compute_group_moments(labelled_vectors: DataFrame) -> DataFrame:
    """Run :func:`compute_dimension_moments` per ``column_name`` and ``group_label``, and materialize the result."""
    return materialize(
        compute_dimension_moments(labelled_vectors, ["column_name", "group_label"])
    )


def eta_squared(group_moments: DataFrame) -> DataFrame:
    """Compute the between-group share of variance per column and dimension from :func:`compute_group_moments`.

    The result is null for fewer than three rows or a constant dimension.
    """
    keys = ["column_name", "dim"]
    grand_means = group_moments.groupBy(keys).agg(
        expr("sum(n * z_mean) / sum(n) AS overall")
    )
    ss_between = "sum(n * pow(z_mean - overall, 2))"
    ss_within = "sum(n * z_std * z_std)"
    is_defined = "sum(n) >= 3 AND (max(z_std) > 0 OR min(z_mean) < max(z_mean))"
    return (
        group_moments.join(broadcast(grand_means), keys)
        .groupBy(keys)
        .agg(
            F.sum("n").alias("n"),
            count("*").alias("n_groups"),
            expr(
                f"if({is_defined}, try_divide({ss_between}, {ss_between} + {ss_within}), NULL) AS eta_squared"
            ),
        )
    )


def compute_spearman_correlations(vectors: DataFrame, target_column: str) -> DataFrame:
    """Compute the exact Spearman ``rho`` between ``target_column`` and each dimension of the complete vectors ``z``.

    Ties get their average rank. Ranks are computed on distinct values, along with the sums the correlation needs,
    which avoids a join back to the exploded rows. ``rho`` is null for fewer than three rows or a constant variable.
    """
    with_target = vectors.filter(isnotnull(target_column))
    centred_rank = expr("position + (ties - group_size) / 2")
    target_ranks = rank_distinct_values(with_target, [], target_column).select(
        target_column, centred_rank.alias("other")
    )
    exploded = _cells(
        with_target.join(broadcast_if_small(materialize(target_ranks)), target_column),
        "other",
    )
    rank_sums = F.sum("other").alias("other"), expr(
        "sum(other * other) AS other_squares"
    )
    ranked = rank_distinct_values(exploded, ["dim"], "value", *rank_sums).withColumn(
        "own", centred_rank
    )
    rho_sql = "try_divide(sum(own * other), sqrt(sum(ties * own * own)) * sqrt(sum(other_squares)))"
    return ranked.groupBy("dim").agg(
        F.sum("ties").alias("n"), expr(f"if(sum(ties) >= 3, {rho_sql}, NULL) AS rho")
    )
