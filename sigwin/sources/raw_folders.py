"""Read the two text corpora from their source directories into the raw tables used by the extractors."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    replace,
    substring_index,
    url_decode,
)

from sigwin.operators.ordering import with_position


def _relative_file_path() -> Column:
    """Decode the last two segments of the file path. Spark reports it as a URI, where ``+`` is not a space."""
    encoded = substring_index("_metadata.file_path", "/", -2)
    return url_decode(replace(encoded, lit("+"), lit("%2B"))).alias("file_path")


def read_scene_folder(spark: SparkSession, root: str) -> DataFrame:
    """Read ``<root>/<viewer>/*.csv`` into the ``scene_files`` schema. Each file holds one trial."""
    files = spark.read.text(f"{root}/*", wholetext=True, pathGlobFilter="*.csv")
    return files.select(_relative_file_path(), col("value").alias("csv_text"))


def read_face_folder(spark: SparkSession, root: str) -> DataFrame:
    """Read the lines of ``<root>/<batch>/*.csv`` into the ``face_lines`` schema. Large files are read in splits."""
    lines = spark.read.text(f"{root}/*", lineSep="\n", pathGlobFilter="*.csv").select(
        _relative_file_path(),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("order_in_block"),
        col("value").alias("line_text"),
    )
    numbered = with_position(lines, ["file_path"], ["block", "order_in_block"])
    return numbered.select("file_path", col("position").alias("line_no"), "line_text")
