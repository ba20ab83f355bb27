"""Builders for small synthetic test tables."""

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from sigwin.runtime import arrow_schema
from sigwin.schemas import TABLE_SCHEMAS

NAN, INF = float("nan"), float("inf")
FILE_MODIFIED_AT = datetime(2025, 3, 9, 12)
TRACKER_COLUMNS = ("window_id", "TimeStamp", "GazePointX", "GazePointY")


def make_arrow_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), arrow_schema(TABLE_SCHEMAS[table_name]))


def make_input_df(
    spark: SparkSession, table_name: str, rows: Iterable[dict]
) -> DataFrame:
    """Create a DataFrame with the schema of the given input table. Omitted columns are null."""
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), TABLE_SCHEMAS[table_name]
    )


def write_tables(data_dir: Path, **tables: Iterable[dict]) -> str:
    data_dir.mkdir(parents=True, exist_ok=True)
    for table_name, rows in tables.items():
        pq.write_table(
            make_arrow_table(table_name, rows), data_dir / f"{table_name}.parquet"
        )
    return str(data_dir)


@contextmanager
def unreadable(paths: Iterable[Path]) -> Iterator[None]:
    """Temporarily corrupt the given files so that reading them fails."""
    original_contents = {path: path.read_bytes() for path in paths}
    for path in original_contents:
        path.write_text("Deliberately corrupted for the test.")
    yield
    for path, content in original_contents.items():
        path.write_bytes(content)


def window(
    window_id: float | None,
    x: Sequence,
    y: Sequence = (),
    t: Sequence = (),
    first_row: int = 0,
    **columns,
) -> list[dict]:
    """Build the sample rows for one window. By default, y equals x and timestamps are 16 ms apart."""
    timestamps = t or [16.0 * (first_row + index) for index in range(len(x))]
    base_row = {
        "subject": "s",
        "source_file": "a.parquet",
        "window_id": window_id,
        "received_at": FILE_MODIFIED_AT,
        **columns,
    }
    return [
        {
            **base_row,
            "row_no": row_no,
            "time_stamp": timestamp,
            "gaze_point_x": gaze_x,
            "gaze_point_y": gaze_y,
        }
        for row_no, (gaze_x, gaze_y, timestamp) in enumerate(
            zip(x, y or x, timestamps, strict=True), start=first_row
        )
    ]


def random_walk(length: int, seed: int = 0) -> list[float]:
    return (
        (500 + np.random.default_rng(seed).normal(0, 9, length).cumsum())
        .round(1)
        .tolist()
    )


def make_listing_row(
    path: str, columns: Sequence[str] | None = TRACKER_COLUMNS, size_bytes: int = 1
) -> dict:
    footer = columns and [
        {"column_name": name, "column_type": "double"} for name in columns
    ]
    return {
        "file_path": path,
        "size_bytes": size_bytes,
        "modified_at": FILE_MODIFIED_AT,
        "footer": footer,
    }


def make_corpus(name: str, hz: int, **columns) -> dict:
    return {"corpus": name, "hz": hz, "hz_band": hz, "aliases": [name], **columns}


def make_trial(
    trial_id: int,
    corpus_name: str,
    x: Sequence = (),
    y: Sequence | None = None,
    **columns,
) -> dict:
    coords = {"x": list(x), "y": list(x if y is None else y)}
    return {
        "trial_id": trial_id,
        "corpus": corpus_name,
        "subj": "v",
        "stim": "",
        "task": "search",
        **coords,
        **columns,
    }


def make_wide_embeddings_df(
    spark: SparkSession, vectors: np.ndarray, **columns: Sequence
) -> DataFrame:
    """Create a wide embeddings DataFrame. The first half of each vector is position, the second velocity."""
    half = vectors.shape[1] // 2
    dim_cols = {
        f"z_{'vel' if dim >= half else 'pos'}_{dim % half:03d}": vectors[:, dim]
        for dim in range(2 * half)
    }
    metadata = {
        "vector_id": np.arange(len(vectors)),
        "subject": pa.array(["s"] * len(vectors), pa.string()),
        **columns,
    }
    return spark.createDataFrame(pa.table(metadata | dim_cols))
