from pyspark.sql.functions import spark_partition_id

from sigwin.operators import resampling, window_order
from tests.building import make_input_df, random_walk, window


def test_sort_partition_count_scales_with_sample_count(spark, monkeypatch):
    rows = [
        row
        for window_id in range(200)
        for row in window(window_id, random_walk(5), first_row=5 * window_id)
    ]
    samples_df = make_input_df(spark, "gaze_samples", rows)
    expected = sorted(resampling.audit_clocks(samples_df).collect())
    monkeypatch.setattr(window_order, "SAMPLES_PER_SORT", 100)
    audit_df = resampling.audit_clocks(samples_df)
    samples_per_partition = (
        audit_df.withColumn("task", spark_partition_id())
        .toPandas()
        .groupby("task")
        .n_samples.sum()
    )
    assert len(samples_per_partition) == 10 and samples_per_partition.max() < 200
    assert sorted(audit_df.collect()) == expected
