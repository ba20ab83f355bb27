"""Builders for small synthetic test corpora."""

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from sigwin.runtime import create_small_dataframe
from tests import brute_force

# Output and intermediate column names of the operators, used to test for name collisions.
CLASHING_NAMES = (
    "document score fingerprint lang_pred token_ids decoded secrets personal_data leaks item_id removed_chunks "
    "chunk count hash shard start trusted features votes owner row licenses n_words group phrase salt bucket"
).split()


def generate_text(
    n_words: int,
    seed: int = 0,
    syllables: str = "an er th on re he in ed nd ha at en es or st",
) -> str:
    """Generate sentences of pseudo-words built from random syllables."""
    rng = random.Random(seed)
    syllable_list = syllables.split()
    words = [
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    return " ".join(
        " ".join(words[start : start + 9]).capitalize() + "."
        for start in range(0, n_words, 9)
    )


def lines(n_lines: int, seed: int) -> list[str]:
    return [generate_text(6, 1000 * seed + i) for i in range(n_lines)]


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text)`` rows.

    The other standard columns are null, and an extra column is added for each name in ``CLASHING_NAMES``.
    """
    null_cols = {
        "lang": expr("string(NULL)"),
        "source": expr("string(NULL)"),
        "n_chars": expr("bigint(NULL)"),
    }
    extra_cols = {name: lit("extra") for name in CLASHING_NAMES}
    return create_small_dataframe(spark, rows, "doc_id long, text string").withColumns(
        null_cols | extra_cols
    )


def write_documents(
    spark: SparkSession, data_dir: Path, rows: Iterable[tuple[int | None, str | None]]
) -> str:
    """Write the output of :func:`make_documents_df` as the ``documents`` table and return the data directory."""
    pq.write_table(
        make_documents_df(spark, rows).toArrow(), data_dir / "documents.parquet"
    )
    return str(data_dir)


def edge_case_rows(text: str) -> list[tuple[int | None, str | None]]:
    """Return null, empty and blank text rows, plus ``text`` duplicated, with a null ID and after a very long text."""
    return [
        (901, None),
        (902, ""),
        (903, " \n\t"),
        (904, text),
        (904, text),
        (None, text),
        (905, f"{LONG_TEXT}\n{text}"),
    ]


def read_documents(data_dir: str) -> list[dict]:
    """Read the rows of the ``documents`` table, sorted by ``doc_id``."""
    return sorted(
        brute_force.read(data_dir, "documents"), key=lambda row: row["doc_id"]
    )


def collect_sorted(df: DataFrame, *columns: str) -> list:
    """Collect one column as values, or several as tuples, sorted by ``doc_id`` with nulls last."""
    rows = sorted(
        df.select("doc_id", *columns).collect(),
        key=lambda row: (row[0] is None, row[0] or 0),
    )
    return [row[1] if len(columns) == 1 else row[1:] for row in rows]


LONG_TEXT = generate_text(60_000, seed=99)
