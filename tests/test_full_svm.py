import numpy as np
import pytest
from sigwin.operators import array_sums
from tests.labelled import examples


def test_tree_aggregation_sums_arrays_in_partition_order(
    spark, monkeypatch, many_partitions
):
    monkeypatch.setattr(array_sums, "FAN_IN", 3)
    values = [1e17, 1.0, -1e17, 1e17, -1e17, 2.0, 4.0]

    def compute_partial_sums(batches):
        row_ids = [row_id for batch in batches for row_id in batch["id"].to_pylist()]
        return {
            key: np.array([values[row_id], 1])
            for row_id in row_ids
            for key in {0, row_id // 6}
        }

    sums_df = array_sums.sum_over_partitions(
        spark.range(8, numPartitions=8).filter("id < 7"), 8, compute_partial_sums
    )
    assert dict(sums_df.collect()) == {0: [6, 7], 1: [4, 1]}
