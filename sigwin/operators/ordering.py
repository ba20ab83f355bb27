"""Window functions over groups that may be too large for one task.

``Window.partitionBy(group)`` sorts a whole group in one task. :meth:`OrderedGroups.in_ranges` instead range-partitions
the rows into similarly sized ranges, evaluates the window function within each range, and combines the result with
summaries of the group's other ranges. Only one summary row per range and group is ever shuffled to a single task.
"""

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    first,
    isnotnull,
    lit,
    max_by,
    min_by,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from sigwin.runtime import materialize

_RANGE_COLUMN = "_range"


class WindowScan(NamedTuple):
    """A window function that can be evaluated per range partition.

    ``over`` applies the function, both to the rows within a range and to the summaries of a group's ranges.
    ``summary`` aggregates a range, given the column and the sort key. ``combine`` merges the within-range and
    cross-range results.
    """

    column: str
    over: Callable[[str, WindowSpec], Column]
    summary: Callable[[str, Column], Column]
    combine: Callable[[Column, Column], Column]


def sum_before(column: str) -> WindowScan:
    """Build a scan for the exclusive prefix sum of ``column`` within each group (0 for the first row)."""
    return WindowScan(
        column,
        lambda name, spec: F.sum(name).over(
            spec.rowsBetween(Window.unboundedPreceding, 0)
        )
        - col(name),
        lambda name, _: F.sum(name),
        operator.add,
    )


def last_before(column: str) -> WindowScan:
    """Build a scan for the last non-null value of ``column`` in the group's preceding rows."""
    return WindowScan(
        column,
        lambda name, spec: expr(f"lag(`{name}`) IGNORE NULLS").over(spec),
        lambda name, sort_key: max_by(name, when(isnotnull(name), sort_key)),
        coalesce,
    )


def first_after(column: str) -> WindowScan:
    """Build a scan for the first non-null value of ``column`` in the group's following rows."""
    return WindowScan(
        column,
        lambda name, spec: expr(f"lead(`{name}`) IGNORE NULLS").over(spec),
        lambda name, sort_key: min_by(name, when(isnotnull(name), sort_key)),
        coalesce,
    )


def first_in_group(column: str) -> WindowScan:
    """Build a scan for the value of ``column`` in the group's first row, even if it is null."""
    return group_aggregate(first, column)._replace(summary=min_by)


def group_aggregate(agg_fn: Callable[[str], Column], column: str) -> WindowScan:
    """Build a whole-group aggregate scan. ``agg_fn`` must be able to merge its own results, like ``sum`` or ``max``."""
    return WindowScan(
        column,
        lambda name, spec: agg_fn(name).over(
            spec.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        ),
        lambda name, _: agg_fn(name),
        lambda _, across_ranges: across_ranges,
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by the non-null columns ``by`` and sorted by ``order``, which must be unique within a group.

    When constructed directly, each group is sorted in one task, which is fastest for groups known to be small.
    """

    rows: DataFrame
    by: Sequence[str]
    order: Sequence[str]
    n_ranges: int = 0

    @property
    def split(self) -> bool:
        """Whether the rows are range-partitioned, which supports groups of any size."""
        return self.n_ranges > 0

    @classmethod
    def in_ranges(cls, df: DataFrame, by: Sequence[str], order: Sequence[str]) -> Self:
        """Range-partition groups of any size. Bounds are sampled, so materialize to keep them stable across reads."""
        ranged_df = materialize(
            df.repartitionByRange(*by, *order).withColumn(
                _RANGE_COLUMN, spark_partition_id()
            )
        )
        return cls(ranged_df, by, order, max(ranged_df.rdd.getNumPartitions(), 1))

    def reordered(self, *order: str) -> Self:
        """Return the same groups with a different sort order."""
        return (
            self.in_ranges(self.rows, self.by, order)
            if self.split
            else replace(self, order=order)
        )

    def with_columns(self, **columns: Column) -> Self:
        """Add columns computed from row-level expressions."""
        return replace(self, rows=self.rows.withColumns(columns))

    def scan(self, **scans: WindowScan) -> Self:
        """Add one column per window function."""
        keys = [*self.by, _RANGE_COLUMN] if self.split else list(self.by)
        local_spec = Window.partitionBy(*keys).orderBy(*self.order)
        local_cols = {
            name: scan.over(scan.column, local_spec) for name, scan in scans.items()
        }
        if self.n_ranges <= 1:
            return self.with_columns(**local_cols)

        sort_key = struct(*self.order)
        summary_spec = Window.partitionBy(*self.by).orderBy(_RANGE_COLUMN)
        carry_df = (
            self.rows.groupBy(*keys)
            .agg(
                *(
                    scan.summary(scan.column, sort_key).alias(name)
                    for name, scan in scans.items()
                )
            )
            .select(
                *keys,
                *(
                    scan.over(name, summary_spec).alias(f"_carried_{name}")
                    for name, scan in scans.items()
                ),
            )
        )
        merged_cols = {
            name: scan.combine(local_cols[name], col(f"_carried_{name}"))
            for name, scan in scans.items()
        }
        result_df = self.rows.join(carry_df.hint("shuffle_hash"), keys).withColumns(
            merged_cols
        )
        return replace(
            self, rows=result_df.drop(*(f"_carried_{name}" for name in scans))
        )


def with_position(
    df: DataFrame, by: Sequence[str], order: Sequence[str], weight: str | None = None
) -> DataFrame:
    """Number the rows within groups of any size.

    Adds a consecutive, zero-based ``position`` and ``group_size``. With ``weight``, each row counts that many times.
    """
    groups = OrderedGroups.in_ranges(df, by, order).with_columns(
        _weight=col(weight) if weight else lit(1)
    )
    numbered = groups.scan(
        position=sum_before("_weight"), group_size=group_aggregate(F.sum, "_weight")
    )
    return numbered.rows.drop(_RANGE_COLUMN, "_weight")


def top_n_per_group(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    rank: str = "rank",
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a one-based ``rank`` column.

    Spark applies the limit within each partition before the shuffle (for ``n`` up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``, 1000 by default), so a skewed group shuffles only those rows.
    """
    ranked_df = df.withColumn(
        rank, row_number().over(Window.partitionBy(*by).orderBy(*order))
    )
    return ranked_df.filter(col(rank) <= n)
