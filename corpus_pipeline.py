"""Prepare raw documents for training: quality filtering, line and near-duplicate removal, decontamination, tokenization.

Each stage is checkpointed as Parquet in the shared directory, so losing an executor recomputes at most part of one
stage. Stages use the ``documents`` columns and drop any others, and return no rows for empty input.
No stage truncates long texts.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, size, when

from sigwin.llm.batches import configure_arrow_batch_size
from sigwin.llm.bpe import Tokenizer, read_ranks, tokenize
from sigwin.llm.decontamination import with_leaks
from sigwin.llm.line_dedup import remove_repeated_chunks
from sigwin.llm.queries import fit_quality_model_from_labels
from sigwin.llm.simhash import drop_near_duplicates
from sigwin.runtime import build_session, new_scratch_path
from sigwin.sources.tables import read_table

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def _select_document_columns(docs: DataFrame) -> DataFrame:
    configure_arrow_batch_size(docs.sparkSession)
    return docs.select(DOCUMENT_COLUMNS)


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents the quality classifier rejects, including null and empty texts. Duplicate rows get the same result.

    If ``labels`` marks no document as trusted, every text with at least one word is kept.
    """
    model = fit_quality_model_from_labels(docs, read_table(spark, sf_dir, "labels"))
    return _select_document_columns(docs).filter(model.score("text") >= 0.5)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove multi-line chunks that already appear earlier in the corpus, and drop documents left blank as a result.

    ``n_chars`` is recomputed for modified texts. All other rows, including null, empty and duplicate ones, are unchanged.
    """
    is_modified = col("n_lines_removed") > 0
    cleaned_df = remove_repeated_chunks(_select_document_columns(docs)).filter(
        ~is_modified | col("text").rlike(r"\S")
    )
    n_chars = when(is_modified, length("text")).otherwise(col("n_chars"))
    return cleaned_df.withColumn("n_chars", n_chars).select(DOCUMENT_COLUMNS)


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash cluster, keeping the smallest id (nulls last). Texts with no words form one cluster."""
    return drop_near_duplicates(
        _select_document_columns(docs), shingle_words=3, max_distance=2
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows whose text contains at least half of a ``benchmark`` item. Null and empty texts are kept."""
    flagged_df = with_leaks(
        _select_document_columns(docs), read_table(spark, sf_dir, "benchmark")
    )
    return flagged_df.filter(size("leaks") == 0).select(DOCUMENT_COLUMNS)


def encode_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, ranks_path: str | None = None
) -> DataFrame:
    """Return each row's ``token_ids`` and whether they decode back to its text. Null text is treated as empty."""
    tokens_df = tokenize(
        _select_document_columns(docs), Tokenizer(spark, read_ranks(ranks_path))
    )
    round_trips = col("decoded") == coalesce("text", lit(""))
    return tokens_df.select(
        "doc_id",
        "lang",
        "source",
        "n_tokens",
        "token_ids",
        round_trips.alias("round_trips"),
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("byte_level_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing each result to a new ``output_dir`` subdirectory named after the stage."""
    base_dir = output_dir or new_scratch_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{base_dir}/{name}")
        docs = spark.read.parquet(f"{base_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "--input",
        required=True,
        help="folder with the tables documents, labels and benchmark",
    )
    parser.add_argument(
        "--output", required=True, help="new folder for the results of the stages"
    )
    arguments = parser.parse_args()
    tokenized = run(build_session(), arguments.input, arguments.output)
    tokenized.selectExpr("count(*) AS documents", "sum(n_tokens) AS tokens").show()
