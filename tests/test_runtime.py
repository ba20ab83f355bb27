from types import SimpleNamespace

import pytest

from sigwin.runtime import (
    collect_bounded,
    materialize,
    new_scratch_path,
    get_shared_dir,
    spread,
)


def test_checkpoints_and_scratch_paths_use_shared_dir(spark):
    shared_dir = spark.conf.get("spark.checkpoint.dir")
    assert materialize(spark.range(3)).count() == 3
    assert shared_dir in spark.sparkContext.getCheckpointDir()
    assert new_scratch_path(spark, "run").startswith(shared_dir)
    assert new_scratch_path(spark, "run") != new_scratch_path(spark, "run")


def test_get_shared_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_spread_repartitions_only_below_default_parallelism(spark):
    parallelism = spark.sparkContext.defaultParallelism
    partitioned_df = spark.range(100, numPartitions=parallelism)
    assert spread(partitioned_df, "id") is partitioned_df
    assert (
        spread(spark.range(100, numPartitions=1), "id").rdd.getNumPartitions()
        == parallelism
    )


def test_collect_bounded_enforces_row_limit(spark):
    assert len(collect_bounded(spark.range(3), 3, "rows")) == 3
    with pytest.raises(ValueError, match="at most 2 rows"):
        collect_bounded(spark.range(3), 2, "rows")
