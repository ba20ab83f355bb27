"""Exact percentiles and ranks that, unlike Spark's ``percentile``, avoid holding a group's values in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    expr,
    lit,
    percentile_approx,
    stddev_pop,
    stddev_samp,
)

from sigwin.functions.scalars import is_finite
from sigwin.operators.ordering import with_position

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}

# Outliers lie more than this many interquartile ranges outside the quartiles.
IQR_MULTIPLIER = 1.5


def rank_distinct_values(
    df: DataFrame, by: Sequence[str], column: str, *aggregates: Column
) -> DataFrame:
    """Return one ranked row per group and distinct value, with any additional ``aggregates``.

    ``ties`` counts the rows with that value, ``position`` the group's rows with smaller values, and ``group_size`` all
    its rows. Duplicates are aggregated before sorting, so a very frequent value does not cause skew.
    """
    counts_df = df.groupBy(*by, column).agg(count("*").alias("ties"), *aggregates)
    return with_position(counts_df, by, [column], weight="ties")


def _percentile(column: str, level: float) -> Column:
    rank = f"{level!r}D * (group_size - 1)"
    lower, upper = (
        f"max(if(position <= {round_fn}({rank}), `{column}`, NULL))"
        for round_fn in ("floor", "ceil")
    )
    return expr(f"{lower} + ({upper} - {lower}) * max({rank} - floor({rank}))")


def exact_percentiles(
    df: DataFrame, by: Sequence[str], column: str, levels: dict[str, float]
) -> DataFrame:
    """Compute linearly interpolated percentiles of each group's finite values, one column per entry in ``levels``."""
    ranked_df = rank_distinct_values(df.filter(is_finite(column)), by, column)
    return ranked_df.groupBy(*by).agg(
        *(_percentile(column, level).alias(name) for name, level in levels.items())
    )


def describe(
    df: DataFrame, measures: Sequence[str], levels: dict[str, float]
) -> DataFrame:
    """Return the count, moments, min, max and percentiles of finite values, one row per numeric column in ``measures``.

    ``std_value`` is the sample standard deviation and ``population_std`` is the population standard deviation.
    """
    doubles_df = df.select(*(col(name).cast("double").alias(name) for name in measures))
    values_df = doubles_df.unpivot([], list(measures), "measure", "value").filter(
        is_finite("value")
    )
    moments_df = values_df.groupBy("measure").agg(
        count("*").alias("n"),
        avg("value").alias("mean_value"),
        stddev_samp("value").alias("std_value"),
        stddev_pop("value").alias("population_std"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )
    stats_df = moments_df.join(
        exact_percentiles(values_df, ["measure"], "value", levels), "measure"
    )
    all_measures_df = df.sparkSession.range(1).select(
        explode(lit(list(measures))).alias("measure")
    )
    return all_measures_df.join(stats_df, "measure", "left").fillna({"n": 0})


def iqr_bounds(lower_quartile: Column, upper_quartile: Column) -> tuple[Column, Column]:
    """Return the lower and upper outlier bounds (Tukey's fences)."""
    margin = IQR_MULTIPLIER * (upper_quartile - lower_quartile)
    return lower_quartile - margin, upper_quartile + margin


def approximate_percentiles(
    df: DataFrame, by: Sequence[str], column: str, levels: dict[str, float]
) -> DataFrame:
    """Estimate each group's percentiles at ``levels`` (relative rank error 0.0005), with exact ``n``, ``max_value``."""
    estimates = percentile_approx(column, list(levels.values()), 2000).alias(
        "estimates"
    )
    summary_df = df.groupBy(*by).agg(
        count(column).alias("n"), F.max(column).alias("max_value"), estimates
    )
    return summary_df.withColumns(
        {name: col("estimates")[i] for i, name in enumerate(levels)}
    ).drop("estimates")
