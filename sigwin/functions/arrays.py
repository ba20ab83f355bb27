"""Column expressions for numeric arrays, all evaluated in the JVM."""

import math
from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_repeat,
    arrays_overlap,
    coalesce,
    concat,
    exists,
    expr,
    lit,
    raise_error,
    size,
    sqrt,
    transform,
    when,
)

from sigwin.functions.scalars import finite_or_null


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Catalyst otherwise inlines a column into the lambda that references it and re-evaluates it for every array element.
    """
    return transform(array(value), lambda x: body(x))[0]


def array_literal(values: Iterable[float]) -> Column:
    """Build an array literal from finite numbers, avoiding the per-element JVM call that ``F.lit`` makes."""
    return expr(
        f"CAST(array({', '.join(f'{float(value)!r}D' for value in values)}) AS array<double>)"
    )


def nullify_non_finite(values: Column | str) -> Column:
    """Replace NaN and infinite elements with null."""
    return transform(values, lambda value: finite_or_null(value))


def any_finite(values: Column | str) -> Column:
    """Return whether any element is finite. The result is never null."""
    return coalesce(exists(values, lambda value: F.abs(value) < math.inf), lit(False))


def all_finite(values: Column | str) -> Column:
    """Return whether all elements are finite. The result is never null."""
    overlap_or_null = arrays_overlap(values, lit([math.nan, math.inf, -math.inf]))
    return overlap_or_null.eqNullSafe(False)


def count_where(values: Column | str, predicate: Callable[[Column], Column]) -> Column:
    """Count the elements that satisfy ``predicate``."""
    return size(F.filter(values, lambda value: predicate(value)))


def take_every_nth(
    values: Column | str, stride: Column | int, start: int = 0
) -> Column:
    """Select the elements at indices ``start``, ``start + stride`` and so on. Requires ``start < stride``."""
    return F.filter(values, lambda _, index: index % stride == start)


def zero_pad(values: Column, length: int) -> Column:
    """Right-pad the array with zeros to ``length``. A longer array raises an error instead of being truncated."""
    pad_length = length - size(values)
    overflow_check = when(
        pad_length < 0,
        raise_error(f"A signal is longer than its padded length {length}."),
    )
    return concat(values, array_repeat(lit(0.0), overflow_check.otherwise(pad_length)))


def subtract_minimum(values: Column) -> Column:
    """Shift the array so that its minimum is zero."""
    return let(
        values,
        lambda arr: let(
            array_min(arr), lambda minimum: transform(arr, lambda x: x - minimum)
        ),
    )


def euclidean_norm(values: Column | str) -> Column:
    """Compute the L2 norm of a vector."""
    return sqrt(aggregate(values, lit(0.0), lambda acc, x: acc + x * x))
