"""Corpus queries over a directory of tables: ``documents``, ``labels``, ``benchmark`` and ``embeddings``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_size,
    coalesce,
    col,
    concat_ws,
    crc32,
    format_string,
    get,
    lit,
    sha2,
    size,
    sort_array,
    transform,
    zeroifnull,
)

from sigwin.functions.arrays import count_where
from sigwin.llm import secret_scan
from sigwin.llm.bpe import Tokenizer, read_ranks, tokenize
from sigwin.llm.collocations import select_top_collocations, find_collocations
from sigwin.llm.decontamination import with_leaks
from sigwin.llm.hard_negatives import mine_hard_negatives
from sigwin.llm.language_id import fit_language_model, with_languages
from sigwin.llm.license_scan import with_licenses
from sigwin.llm.license_templates import BASE
from sigwin.llm.line_dedup import remove_repeated_chunks
from sigwin.llm.personal_data import fit_personal_data_model, with_personal_data
from sigwin.llm.pii_candidates import BASE_KINDS
from sigwin.llm.quality import QualityModel, fit_quality_model, with_quality
from sigwin.llm.simhash import find_near_duplicate_groups
from sigwin.llm.substring_dedup import remove_repeated_passages
from sigwin.llm.top_k import top_k_inner_products
from sigwin.llm.vectors import quantize_embedding
from sigwin.runtime import spread
from sigwin.sources.tables import read_table


def _read_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spread(read_table(spark, sf_dir, "documents"), "doc_id")


def _is_in_fold(n_folds: int, fold: int) -> Column:
    """Check whether a document hashes to ``fold`` out of ``n_folds``. Documents with a null id are in no fold."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def _format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated list of ``kind:start:end``."""
    return array_join(
        transform(spans, lambda span: concat_ws(":", span.kind, span.start, span.end)),
        ",",
    )


def _count(spans: Column, field: str, value: str) -> Column:
    return count_where(spans, lambda span: span[field] == value).cast("long")


def _build_span_report_columns(
    spans: Column, base_kinds: Sequence[str]
) -> list[Column]:
    """Build columns for the base span counts by kind, a digest of the base spans, and all spans as a string."""
    base_spans = F.filter(spans, lambda span: span.base)
    counts = [
        _count(base_spans, "kind", kind).alias(f"n_{kind}") for kind in base_kinds
    ]
    return [
        *counts,
        sha2(_format_spans(base_spans), 256).alias("base_sha256"),
        _format_spans(spans).alias("spans"),
    ]


def personal_data_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the PII in each document, using a model trained on the same corpus."""
    docs = _read_documents(spark, sf_dir)
    annotated = with_personal_data(docs, fit_personal_data_model(docs))
    return annotated.select(
        "doc_id", *_build_span_report_columns(col("personal_data"), BASE_KINDS)
    )


def line_deduplicated_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove multi-line chunks that occur earlier in the corpus, returning each text with its removal counts."""
    cleaned = remove_repeated_chunks(read_table(spark, sf_dir, "documents"))
    n_chunks = size("removed_chunks").cast("long")
    return cleaned.select(
        "doc_id",
        "text",
        n_chunks.alias("n_chunks_removed"),
        "n_lines_removed",
        "n_lines_in_chunks",
    )


def language_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language and language spans. A quarter of the documents are held out for evaluation."""
    docs = _read_documents(spark, sf_dir).withColumn("held_out", _is_in_fold(4, 2))
    predicted = with_languages(docs, fit_language_model(docs.filter("NOT held_out")))
    spans = transform("lang_spans", lambda span: span.withField("kind", span.lang))
    return predicted.select(
        "doc_id", "held_out", "lang_pred", "score", _format_spans(spans).alias("spans")
    )


def token_digests(
    spark: SparkSession, sf_dir: str, ranks_path: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    tokens = tokenize(
        _read_documents(spark, sf_dir), Tokenizer(spark, read_ranks(ranks_path))
    )
    return tokens.select(
        "doc_id",
        "n_tokens",
        sha2(array_join(col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def fit_quality_model_from_labels(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit a model with the documents labelled quality 1 as positives. A third of ``docs`` is held out for evaluation."""
    return fit_quality_model(
        docs.filter(~_is_in_fold(3, 1)), labels.filter("quality = 1")
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality score and predicted label."""
    docs = _read_documents(spark, sf_dir)
    scored = with_quality(
        docs, fit_quality_model_from_labels(docs, read_table(spark, sf_dir, "labels"))
    )
    predicted = (col("score") >= 0.5).cast("int")
    return scored.select(
        "doc_id",
        _is_in_fold(3, 1).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def best_matching_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the top five other embeddings by inner product for every 50th id, with values quantized to 1/256."""
    vectors = read_table(spark, sf_dir, "embeddings").select(
        "vec_id", quantize_embedding("embedding", 256).alias("vector")
    )
    return top_k_inner_products(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag documents that contain at least half of a benchmark item, with the top item's id, coverage and tile count."""
    annotated = with_leaks(
        _read_documents(spark, sf_dir), read_table(spark, sf_dir, "benchmark")
    )
    top_leak = get("leaks", 0)
    return annotated.select(
        "doc_id",
        top_leak.isNotNull().alias("contaminated"),
        top_leak["item_id"].alias("item_id"),
        zeroifnull(top_leak["coverage"]).alias("coverage"),
        zeroifnull(array_size(top_leak["tiles"])).alias("n_tiles"),
    )


def secret_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's secrets, with counts of live and example verdicts. ``source`` is used as the owner."""
    annotated = secret_scan.with_secrets(
        read_table(spark, sf_dir, "documents"), repository="doc_id", owner="source"
    )
    secrets = col("secrets")
    return annotated.select(
        "doc_id",
        *_build_span_report_columns(
            secrets, [rule.kind for rule in secret_scan.RULES if rule.base]
        ),
        _count(secrets, "verdict", secret_scan.LIVE).alias("n_live"),
        _count(secrets, "verdict", secret_scan.EXAMPLE).alias("n_example"),
    )


def repeated_passage_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's words in 13-word passages duplicated from earlier documents, and hash the remaining text."""
    cleaned = remove_repeated_passages(
        read_table(spark, sf_dir, "documents"), min_words=13
    )
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2("text", 256).alias("kept_sha256"),
        size("repeats").alias("n_repeats"),
    )


def near_duplicate_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash over three-word shingles and the smallest id in its connected component.

    Two documents are connected if their fingerprints are within a Hamming distance of 2.
    """
    groups = find_near_duplicate_groups(
        _read_documents(spark, sf_dir), shingle_words=3, max_distance=2
    )
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def hard_negative_triples(embeddings: DataFrame) -> DataFrame:
    """Mine five positives with ten hard negatives each for every 100th id, from labelled embeddings quantized to 1/256."""
    vectors = embeddings.select(
        "vec_id", "label", quantize_embedding("embedding", 256).alias("vector")
    )
    return mine_hard_negatives(vectors.filter("vec_id % 100 = 0"), vectors)


def license_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report where each document mentions one of the three most common licence families, and all matching labels.

    ``score`` is the document's highest coverage of any licence name or notice.
    """
    licenses = col("licenses")
    base_findings = F.filter(licenses, lambda finding: finding.kind == BASE)

    def format_labels(findings: Column) -> Column:
        return array_join(sort_array(array_distinct(findings["label"])), ",")

    return with_licenses(_read_documents(spark, sf_dir)).select(
        "doc_id",
        "n_words",
        size(base_findings).cast("long").alias("n_base"),
        array_min(base_findings["first_word"]).alias("first_word"),
        array_max(base_findings["first_word"]).alias("last_word"),
        format_labels(base_findings).alias("base_labels"),
        format_labels(licenses).alias("labels"),
        zeroifnull(array_max(licenses["coverage"])).alias("score"),
        _format_spans(
            transform(
                licenses, lambda finding: finding.withField("kind", finding.label)
            )
        ).alias("spans"),
    )


def top_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 2000 collocations per language, among phrases of two to five words occurring at least 100 times.

    ``a`` is the phrase count, ``l`` and ``r`` are the counts of its left and right parts at the lowest-scoring split,
    and ``n`` is the language's total word count.
    """
    scored = find_collocations(
        _read_documents(spark, sf_dir), coalesce("lang", lit("und"))
    )
    return select_top_collocations(scored, 2000).selectExpr(
        "group AS lang",
        "bigint(rank) AS rank",
        "phrase",
        "count AS a",
        "left_count AS l",
        "right_count AS r",
        "n_words AS n",
        "score",
    )
