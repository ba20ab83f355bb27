import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from sigwin.functions.arrow import signal_udf

MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


@pytest.fixture
def unbounded(spark):
    spark.conf.unset(MAX_BATCH_BYTES_KEY)
    yield spark
    spark.conf.unset(MAX_BATCH_BYTES_KEY)


def test_signal_udf_limits_arrow_batch_size_for_large_partition(unbounded):
    def get_batch_bytes(signal):
        while isinstance(signal.base, np.ndarray):
            signal = signal.base
        return signal.nbytes

    signals_df = unbounded.range(2000, numPartitions=1).selectExpr(
        "array_repeat(double(id), 2000) AS x"
    )
    batch_sizes_df = signals_df.select(
        signal_udf(get_batch_bytes, pa.int64())("x").alias("held")
    )
    row_count, max_batch_bytes = batch_sizes_df.agg(
        count("held"), F.max("held")
    ).first()
    assert row_count == 2000 and 1 << 20 < max_batch_bytes < 5 << 20


def test_signal_udf_preserves_configured_batch_size_limit(unbounded):
    unbounded.conf.set(MAX_BATCH_BYTES_KEY, "1000000")
    signal_udf(len, pa.int64())
    assert unbounded.conf.get(MAX_BATCH_BYTES_KEY) == "1000000"
