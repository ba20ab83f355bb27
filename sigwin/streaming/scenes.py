"""Clean and slice binocular trial files as they arrive.

Files are processed independently, so the query is stateless. Slices and rejected files are written to two partitions
of one Parquet file sink, so each file is parsed once and the sink's metadata log commits both outcomes exactly once.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, when
from pyspark.sql.streaming import StreamingQuery

from sigwin.operators.screening import REJECT_REASON, add_pushdown_barrier
from sigwin.operators.slicing import SliceSettings, slice_trials
from sigwin.operators.trial_cleaning import prepare_trials
from sigwin.schemas import to_ddl
from sigwin.sources.extractors import extract_scenes
from sigwin.streaming.uploads import start

POSITION_SLICES = SliceSettings(signal="pos", slicing="disjoint", rate=500)


def start_scene_slice_stream(
    files: DataFrame,
    corpora: DataFrame,
    output_dir: str,
    settings: SliceSettings = POSITION_SLICES,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that appends each new file's slices, or its rejection reason, to ``<output_dir>/slices``."""
    trials = add_pushdown_barrier(
        extract_scenes(files).withColumn("corpus", lit("scenes")).drop("stim")
    )
    slices = slice_trials(
        prepare_trials(trials, corpora, settings.whole_trials), settings
    ).drop("corpus")
    outcome = when(isnull(REJECT_REASON), "accepted").otherwise("quarantined")
    writer = (
        slices.withColumn("outcome", outcome)
        .writeStream.format("parquet")
        .partitionBy("outcome")
    )
    return start(writer.option("path", f"{output_dir}/slices"), output_dir, interval)


def _read(
    spark: SparkSession, output_dir: str, outcome: str, schema_ddl: str
) -> DataFrame:
    df = spark.read.schema(f"{schema_ddl}, outcome string").parquet(
        f"{output_dir}/slices"
    )
    return df.filter(col("outcome") == outcome).drop("outcome")


def read_scene_slices(
    spark: SparkSession, output_dir: str, settings: SliceSettings = POSITION_SLICES
) -> DataFrame:
    """Read the slices committed so far."""
    channels_ddl = to_ddl(dict.fromkeys(settings.channels, "array<double>"))
    schema_ddl = f"file_path string, slice_start int, subj string, task string, n_values int, {channels_ddl}"
    return _read(spark, output_dir, "accepted", schema_ddl)


def read_scene_quarantine(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the path and rejection reason of each file that was rejected or contains an invalid trial."""
    return _read(
        spark, output_dir, "quarantined", f"file_path string, {REJECT_REASON} string"
    )
