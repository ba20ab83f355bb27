"""Shared helpers for validating input rows.

A validation step keeps every row and adds a ``reject_reason`` column, which is null for accepted rows.
The caller decides how to handle rejected rows, so nothing is dropped silently.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    inline,
    isnotnull,
    isnull,
    struct,
    when,
)

REJECT_REASON = "reject_reason"


def first_reject_reason(**conditions: Column) -> Column:
    """Return a ``reject_reason`` column with the name of the first matching condition, or null if none match."""
    return coalesce(
        *(when(condition, reason) for reason, condition in conditions.items())
    ).alias(REJECT_REASON)


def with_columns_no_pushdown(df: DataFrame, *columns: Column) -> DataFrame:
    """Add expensive named columns so that a downstream filter does not re-evaluate them.

    Catalyst pushes predicates through a projection by duplicating its expressions, but not through a generator.
    """
    return df.select("*", inline(array(struct(*columns))))


def add_pushdown_barrier(df: DataFrame) -> DataFrame:
    """Return the same rows with predicate pushdown blocked on all columns. See :func:`with_columns_no_pushdown`."""
    return df.select(inline(array(struct("*"))))


def filter_accepted(validated: DataFrame) -> DataFrame:
    """Return the rows that passed validation, without the ``reject_reason`` column."""
    return validated.filter(isnull(REJECT_REASON)).drop(REJECT_REASON)


def select_rejected(validated: DataFrame, key_columns: list[str]) -> DataFrame:
    """Return the key columns and ``reject_reason`` of the rows that failed validation."""
    return validated.filter(isnotnull(REJECT_REASON)).select(
        *key_columns, REJECT_REASON
    )
