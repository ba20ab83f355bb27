import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col

from sigwin.functions import arrays, interpolation, scalars
from sigwin.functions.arrow import to_values
from sigwin.runtime import create_small_dataframe
from tests import brute_force
from tests.building import INF, NAN


def apply_column_function(spark, function, values, data_type):
    df = create_small_dataframe(
        spark, [(value,) for value in values], f"value {data_type}"
    )
    return [row[0] for row in df.select(function(col("value"))).collect()]


def test_formats_numbers_without_exponent_or_trailing_zero(spark):
    cases = {
        7.0: "7",
        7.5: "7.5",
        -0.0: "0",
        20000001.0: "20000001",
        20000001.5: "20000001.5",
        -0.00025: "-0.00025",
    }
    cases |= {1e20: "100000000000000000000", 0.1: "0.1", None: None}
    assert apply_column_function(
        spark, lambda _: scalars.format_plain_number("value"), cases, "double"
    ) == list(cases.values())


def test_parses_only_decimal_numbers(spark):
    cases = {" -1.5\r": -1.5, "+.5": 0.5, "3.": 3.0, "2e3": 2000.0}
    cases |= dict.fromkeys(["", ".", "NaN", "Infinity", "1f", "0x10p0", "1 2", None])
    assert apply_column_function(spark, scalars.parse_decimal, cases, "string") == list(
        cases.values()
    )


def test_finite_checks_never_return_null(spark):
    assert apply_column_function(
        spark, scalars.is_finite, [1.0, None, NAN, INF, -INF], "double"
    ) == [True, False, False, False, False]
    vectors = [[1.0, 2.0], [1.0, None], [NAN, 1.0], [-INF], [None], [], None]
    assert apply_column_function(
        spark, arrays.all_finite, vectors, "array<double>"
    ) == [True, False, False, False, False, True, False]
    assert apply_column_function(
        spark, arrays.any_finite, vectors, "array<double>"
    ) == [True, True, True, False, False, False, False]


def test_zero_pad_raises_instead_of_truncating(spark):
    def pad(values):
        return arrays.zero_pad(values, 2)

    assert apply_column_function(
        spark, pad, [[], [1.0], [1.0, 2.0]], "array<double>"
    ) == [[0, 0], [1, 0], [1, 2]]
    with pytest.raises(SparkRuntimeException, match="longer than its padded length"):
        apply_column_function(spark, pad, [[1.0, 2.0, 3.0]], "array<double>")


def test_to_values_handles_sliced_arrow_arrays():
    column = pa.array([[[9.0]], [[1.0, None], [2.0]], None, []]).slice(1)
    first_row, null_row, empty_row = to_values(column)
    np.testing.assert_equal(first_row, [[1.0, NAN], [2.0]])
    assert null_row is None and empty_row == []


def test_fill_gaps_interpolates_linearly_and_repeats_edge_values():
    filled = interpolation.fill_gaps(np.array([NAN, -2, INF, NAN, 4, NAN]))
    assert filled.tolist() == [-2, -2, 0, 2, 4, 4]


@pytest.mark.parametrize("length", [4, 5, 6, 37, 1000])
def test_spline_reproduces_cubics_and_matches_reference(length):
    cubic = np.polynomial.Polynomial([3, -2, 0.5, 0.01])
    upsampled_cubic = interpolation.spline_upsample(cubic(np.arange(length)), 4)
    np.testing.assert_allclose(
        upsampled_cubic, cubic(np.arange(4 * length - 3) / 4), rtol=1e-9
    )

    noise = np.random.default_rng(length).normal(0, 100, length)
    upsampled_noise = interpolation.spline_upsample(noise, 3)
    np.testing.assert_allclose(
        upsampled_noise, brute_force.spline_resample(noise, 3), atol=1e-9
    )
    assert upsampled_noise[::3].tolist() == noise.tolist()
