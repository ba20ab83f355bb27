"""Build document keys and join narrow results back to documents, avoiding a shuffle of the text where possible."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lit, posexplode_outer, when

from sigwin.runtime import materialize

MAX_BROADCAST_BYTES = 16 << 20


def document_key() -> Column:
    """Return the composite key that identifies and sorts documents: ``doc_id`` (nulls last), then a hash of the text.

    Rows that match on both are the same document. Different texts with the same id, or a null id, remain distinct.
    """
    return expr(
        "named_struct('unnumbered', doc_id IS NULL, 'number', coalesce(bigint(doc_id), 0), 'digest', xxhash64(text))"
    )


def extract_doc_id(key: Column) -> Column:
    """Extract the ``doc_id`` from a :func:`document_key`."""
    return when(~key["unnumbered"], key["number"])


def explode_with_document_key(
    docs: DataFrame, findings: Column, **extra_columns: Column
) -> DataFrame:
    """Explode the ``findings`` array into rows of ``document``, the ``extra_columns``, ``place`` and ``found``.

    The key is computed before the explode. In a single ``select``, Spark would copy and rehash the full text for every
    element, which takes time quadratic in the text length.
    """
    columns = {"document": document_key(), **extra_columns, "findings": findings}
    keyed = docs.select(*(column.alias(name) for name, column in columns.items()))
    # With a non-outer explode, Spark infers a filter on the array size and recomputes the array to evaluate it.
    exploded = keyed.select(
        "document", *extra_columns, posexplode_outer("findings").alias("place", "found")
    )
    return exploded.filter(col("place").isNotNull())


def prepare_join_side(df: DataFrame, row_bytes: Column | int = 64) -> DataFrame:
    """Materialize a join side that scales with the corpus, and broadcast it if its estimated size is within the limit.

    Otherwise hint a sort-merge join. Both sides are then reshuffled, which lets AQE split skewed partitions.
    """
    materialized = materialize(df)
    total_bytes = materialized.agg(F.sum(lit(row_bytes).cast("long"))).first()[0] or 0
    return (
        broadcast(materialized)
        if total_bytes <= MAX_BROADCAST_BYTES
        else materialized.hint("merge")
    )


def _make_unique_column_name(name: str, df: DataFrame) -> str:
    """Pad ``name`` with underscores so it is longer than, and cannot collide with, any column name in ``df``."""
    return name + "_" * max(map(len, df.columns))


def join_by_document_key(
    docs: DataFrame, findings: DataFrame, row_bytes: Column | int = 64
) -> DataFrame:
    """Left join ``findings``, which must have at most one row per ``document`` key, onto ``docs``.

    The join key is computed before the join, so the text is only shuffled if it is used downstream.
    """
    temp_names = {
        name: _make_unique_column_name(name, docs) for name in findings.columns
    }
    key = temp_names.pop("document")
    right_df = prepare_join_side(findings, row_bytes).withColumnsRenamed(
        {"document": key, **temp_names}
    )
    joined = docs.withColumn(key, document_key()).join(right_df, key, "left")
    return joined.withColumns(
        {name: col(temp_name) for name, temp_name in temp_names.items()}
    ).drop(key, *temp_names.values())


def filter_by_document_key(docs: DataFrame, findings: DataFrame, how: str) -> DataFrame:
    """Filter ``docs`` with a ``semi`` or ``anti`` join against the ``document`` keys in ``findings``."""
    key = _make_unique_column_name("document", docs)
    right_df = prepare_join_side(findings.select(col("document").alias(key)))
    return docs.withColumn(key, document_key()).join(right_df, key, how).drop(key)
