"""Sum per-partition arrays, such as partial gradients, element-wise using Spark aggregations."""

import math
from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

# Maximum number of arrays per key that are summed in a single task.
FAN_IN = 32

_SUM_IN_ORDER = """aggregate(
    sort_array(collect_list(struct(part, sums))).sums,
    CAST(array() AS array<double>),
    (total, more) -> if(size(total) = 0, more, zip_with(total, more, (a, b) -> a + b)))"""


def sum_over_partitions(
    rows: DataFrame,
    n_partitions: int,
    partition_fn: Callable[[Iterator[pa.RecordBatch]], Mapping[int, np.ndarray]],
) -> DataFrame:
    """Apply ``partition_fn`` to each partition and sum the resulting arrays by key, returning ``key`` and ``sums``.

    ``rows`` must have at most ``n_partitions`` partitions. The arrays are tree-aggregated in partition order, so the
    result is bitwise reproducible regardless of task completion order or retries.
    """

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for key, sums in partition_fn(batch for batch in batches if len(batch)).items():
            yield pa.record_batch(
                {
                    "key": [key],
                    "part": [TaskContext.get().partitionId()],
                    "sums": [sums],
                }
            )

    partials_df = rows.mapInArrow(
        compute_partial_sums, "key bigint, part bigint, sums array<double>"
    )
    while (n_partitions := math.ceil(n_partitions / FAN_IN)) > 1:
        merged_df = partials_df.groupBy("key", expr(f"part DIV {FAN_IN}")).agg(
            expr(_SUM_IN_ORDER)
        )
        partials_df = merged_df.toDF(*partials_df.columns)
    return partials_df.groupBy("key").agg(expr(_SUM_IN_ORDER).alias("sums"))
