"""Read an upload directory as a stream, and start streaming queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType


def read_uploads(
    spark: SparkSession,
    path: str,
    schema: str | StructType,
    files_per_batch: int = 1000,
) -> DataFrame:
    """Stream the Parquet files in ``path`` with an explicit schema; each file is read exactly once."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


def start(
    writer: DataStreamWriter, output_dir: str, interval: str | None
) -> StreamingQuery:
    """Start a streaming query, resuming from the checkpoint in ``output_dir`` if one exists.

    With a trigger ``interval`` such as ``"1 minute"``, the query runs until stopped. Otherwise it processes all
    available data and terminates.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.option("checkpointLocation", f"{output_dir}/checkpoint")
        .trigger(**trigger)
        .start()
    )
