"""Check that the ordering operators for large groups match plain window functions."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from sigwin.operators import ordering
from sigwin.operators.ordering import OrderedGroups, with_position
from sigwin.operators.percentiles import describe, exact_percentiles
from sigwin.runtime import create_small_dataframe
from tests.building import INF, NAN
from tests.comparing import assert_same_rows, collect_by_key

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture
def skewed(spark):
    """Return a DataFrame with 90% of its rows in one group and a run of nulls spanning several range partitions."""
    return spark.range(2000).selectExpr(
        "id",
        "if(id % 10 = 0, id % 7, -1) AS key",
        "if(id % 3 = 1 OR id BETWEEN 300 AND 1400, NULL, id) AS value",
    )


def test_range_partitioned_scans_match_whole_group_scans(skewed):
    scans = {
        "total": ordering.sum_before("id"),
        "before": ordering.last_before("value"),
        "after": ordering.first_after("value"),
        "first": ordering.first_in_group("value"),
        "largest": ordering.group_aggregate(F.max, "value"),
    }
    expected_df = OrderedGroups(skewed, ["key"], ["id"]).scan(**scans).rows
    partitioned_df = OrderedGroups.in_ranges(skewed, ["key"], ["id"]).scan(**scans).rows
    assert_same_rows(partitioned_df.select(expected_df.columns), expected_df)
    assert (
        max(row["count"] for row in partitioned_df.groupBy("_range").count().collect())
        < 500
    )


def test_positions_have_no_gaps(skewed):
    rows = (
        with_position(skewed, ["key"], ["id"])
        .filter("key = -1")
        .orderBy("id")
        .collect()
    )
    assert [row.position for row in rows] == list(range(1800))
    assert {row.group_size for row in rows} == {1800}


def test_percentiles_are_exact_with_ties_nulls_and_non_finite_values(spark):
    values_by_key = {
        "tied": [5.0] * 400 + np.random.default_rng(0).normal(5, 2, 300).tolist(),
        "one": [3.0],
        "two": [1.0, 2.0],
    }
    rows = [
        (key, value)
        for key, finite_values in values_by_key.items()
        for value in [*finite_values, None, NAN, INF]
    ]
    quantiles = {"low": 0.0, "p10": 0.1, "median": 0.5, "p995": 0.995, "high": 1.0}
    actual = collect_by_key(
        exact_percentiles(
            create_small_dataframe(spark, rows, "key string, value double"),
            ["key"],
            "value",
            quantiles,
        ),
        "key",
    )
    for key, finite_values in values_by_key.items():
        assert [actual[key][name] for name in quantiles] == pytest.approx(
            np.quantile(finite_values, list(quantiles.values()))
        )


def test_describe_includes_columns_without_valid_values(spark):
    stats = collect_by_key(
        describe(
            create_small_dataframe(spark, [(1, NAN)], "a int, b double"),
            ["a", "b"],
            {"p50": 0.5},
        ),
        "measure",
    )
    assert (stats["a"]["n"], stats["a"]["p50"], stats["a"]["std_value"]) == (1, 1, None)
    assert (stats["b"]["n"], stats["b"]["p50"], stats["b"]["mean_value"]) == (
        0,
        None,
        None,
    )
