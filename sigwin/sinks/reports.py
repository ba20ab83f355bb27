"""Side outputs of a job: reports and a quarantine table for rejected rows."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from sigwin.operators.screening import filter_accepted, select_rejected
from sigwin.runtime import run_concurrently
from sigwin.sinks.versioned import VersionedTable


def write_reports(output_dir: str, **reports: DataFrame) -> None:
    """Write each DataFrame to the table ``<output_dir>/<name>``, replacing its previous contents."""
    spark = next(iter(reports.values())).sparkSession
    writes = [
        partial(VersionedTable(spark, f"{output_dir}/{name}").replace, df)
        for name, df in reports.items()
    ]
    run_concurrently(spark, *writes)


def read_report(spark: SparkSession, output_dir: str, name: str) -> DataFrame:
    """Read the latest version of the table ``<output_dir>/<name>``."""
    return VersionedTable(spark, f"{output_dir}/{name}").read()


def quarantine(validated: DataFrame, key_cols: list[str], output_dir: str) -> DataFrame:
    """Write each rejected row's key and reject reason to the ``quarantine`` table and return the accepted rows."""
    write_reports(output_dir, quarantine=select_rejected(validated, key_cols))
    return filter_accepted(validated)
