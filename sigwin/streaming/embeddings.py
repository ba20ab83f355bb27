"""Embed windows as their samples arrive, and update the stored vectors for late-arriving samples.

A window can receive new samples at any time and is then re-embedded from all of its samples. Samples are therefore
stored in files, not in Spark's state store, where state would grow without bound and a very large window would be a
single state value.

Each micro-batch reads only the index of the affected recordings, and only the earlier files that share a window with
it. It skips change detection against the embeddings table because all of its windows have changed.
"""

import uuid
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from sigwin.jobs.window_embeddings import (
    RunOptions,
    get_embedding_table,
    upsert_windows,
)
from sigwin.operators.encoding import SignalEncoder
from sigwin.operators.quality import is_in_window
from sigwin.runtime import broadcast_if_small, materialize
from sigwin.schemas import WINDOW_KEY
from sigwin.sinks.recording_log import RecordingLog, AffectedRecordings
from sigwin.streaming.monitors import Monitor
from sigwin.streaming.uploads import start

# A micro-batch that needs more files than this skips file pruning and scans the whole sample log.
MAX_NAMED_FILES = 100_000


@dataclass(frozen=True)
class SampleLog:
    """An append-only log. ``rows`` stores the samples; ``index`` maps windows to data files, per recording.

    Each run of a micro-batch is written under a new ``attempt`` ID and is indexed only once its rows are fully
    written. Only one attempt per batch is read, so replaying a batch does not duplicate samples.
    """

    spark: SparkSession
    path: str

    def append(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Append a micro-batch and return all samples received so far for the affected windows."""
        attempt_id = uuid.uuid4().hex
        index = RecordingLog(self.spark, f"{self.path}/index")
        new_samples = batch_df.filter(is_in_window()).withColumn(
            "attempt", lit(attempt_id)
        )
        new_samples.write.parquet(f"{self.path}/rows/{attempt_id}")

        def read_samples(*names: str) -> DataFrame:
            return self.spark.read.schema(new_samples.schema).parquet(
                *(f"{self.path}/rows/{name}" for name in names)
            )

        file_expr = "concat(attempt, '/', _metadata.file_name) AS file"
        new_entries = read_samples(attempt_id).selectExpr(
            *WINDOW_KEY, f"{batch_id:d}L AS batch_id", "attempt", file_expr
        )
        new_entries = materialize(new_entries.distinct())
        index.append(new_entries)

        entries = index.read(
            AffectedRecordings.of(new_entries), like=new_entries
        ).filter(col("batch_id") <= batch_id)
        entries = entries.join(
            broadcast_if_small(new_entries), list(WINDOW_KEY), "semi"
        )
        selected_attempt = F.max("attempt").over(
            Window.partitionBy(*WINDOW_KEY, "batch_id")
        )
        deduplicated = materialize(
            entries.withColumn("chosen", selected_attempt).filter("attempt = chosen")
        )
        files = [
            row.file
            for row in deduplicated.select("file").distinct().take(MAX_NAMED_FILES + 1)
        ] or [attempt_id]
        samples = (
            read_samples(*files) if len(files) <= MAX_NAMED_FILES else read_samples("*")
        )
        return samples.join(
            broadcast_if_small(deduplicated), [*WINDOW_KEY, "attempt"], "semi"
        ).select(batch_df.columns)


def start_embedding_stream(
    samples: DataFrame,
    listing: DataFrame,
    encoders: Mapping[str, SignalEncoder],
    output_dir: str,
    options: RunOptions = RunOptions(),
    interval: str | None = None,
) -> Monitor:
    """Start a query that keeps the ``embeddings`` table equal to a full rebuild over all samples received so far."""
    spark = samples.sparkSession
    sample_log = SampleLog(spark, f"{output_dir}/samples")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        window_samples = materialize(
            sample_log.append(batch_df.drop("received_at"), batch_id)
        )
        upsert_windows(window_samples, listing, encoders, output_dir, options)

    query = start(samples.writeStream.foreachBatch(process_batch), output_dir, interval)
    return Monitor(query, get_embedding_table(spark, output_dir))
