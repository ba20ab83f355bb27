"""Streaming aggregates over samples and embeddings, upserted into the table ``<output_dir>/current``.

The monitors run the batch operators as stateful aggregations. Uploads can arrive weeks late and must still be counted,
so there is no watermark and the state holds one small row per key. The recommended session settings use the RocksDB
state store.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from sigwin.operators.quality import WindowSettings, assess_windows, is_in_window
from sigwin.operators.quality_reports import summarize_tracking_loss
from sigwin.operators.vector_stats import compute_dimension_moments, select_vectors
from sigwin.sinks.versioned import VersionedTable
from sigwin.streaming.uploads import start


class Monitor(NamedTuple):
    """A started streaming query and its output table."""

    query: StreamingQuery
    table: VersionedTable


def _start_upsert_stream(
    agg_df: DataFrame, key_cols: Sequence[str], output_dir: str, interval: str | None
) -> Monitor:
    """Upsert the rows updated by each micro-batch. They hold totals, not increments, so replays are idempotent."""
    table = VersionedTable(agg_df.sparkSession, f"{output_dir}/current", key_cols)
    writer = agg_df.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, _: table.upsert(batch_df)
    )
    return Monitor(start(writer, output_dir, interval), table)


def monitor_window_quality(
    samples: DataFrame,
    output_dir: str,
    settings: WindowSettings = WindowSettings(),
    interval: str | None = None,
) -> Monitor:
    """Track each window's sample counts and quality status. Late samples can make a window either pass or fail."""
    window_quality = assess_windows(samples.filter(is_in_window()), settings)
    metrics = window_quality.select(
        "window_uid", "orig_len", "valid_count", "start_t", "end_t", "drop_reason"
    )
    return _start_upsert_stream(metrics, ["window_uid"], output_dir, interval)


def monitor_tracking_loss(
    samples: DataFrame, output_dir: str, interval: str | None = None
) -> Monitor:
    """Track the fraction of lost samples per subject and hour."""
    return _start_upsert_stream(
        summarize_tracking_loss(samples),
        ["subject", "hour_start"],
        output_dir,
        interval,
    )


def monitor_vector_moments(
    embeddings: DataFrame, output_dir: str, interval: str | None = None
) -> Monitor:
    """Track the mean, standard deviation and missing values per run and dimension, to detect drift and broken runs."""
    moments = compute_dimension_moments(
        select_vectors(embeddings, "run_at"), ["run_at"]
    )
    return _start_upsert_stream(moments, ["run_at", "dim"], output_dir, interval)
