"""Exact top-k inner product search using distributed selection on score histograms.

Queries are partitioned into blocks and candidates into shards, and each block-shard pair runs as a bounded-size task.
The full score matrix is never stored or shuffled. Each pass builds score histograms, Spark sums them, and the bin
containing a query's k-th score becomes its search range for the next pass. Once a bin is a single value, a final pass
keeps the candidates that score at or above it.

Search ranges are stored as columns of the query DataFrame, so one pass refines all of them and no vectors are collected
to the driver.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    desc,
    expr,
    lit,
    monotonically_increasing_id,
    shiftleft,
    shiftright,
    size,
    sqrt,
    xxhash64,
)

from sigwin.llm.vectors import to_int64, pad_vectors, select_valid_vectors
from sigwin.operators.ordering import top_n_per_group
from sigwin.runtime import materialize_as_parquet, create_small_dataframe

_MAX_SCORES_PER_BATCH = 1 << 20
_RESULT_SCHEMA = "query_id long, rank int, vec_id long, score long"


def _longest(matrix: np.ndarray) -> float:
    return float(np.linalg.norm(matrix, axis=1).max())


def _inner_products(
    queries: np.ndarray, candidates: np.ndarray, score_bound: float
) -> np.ndarray:
    """Compute inner products using the fastest dtype that is exact for values up to ``score_bound``."""
    if score_bound < 2**52:
        return (queries.astype(float) @ candidates.T.astype(float)).astype(np.int64)
    if score_bound < 2**62:
        return queries @ candidates.T
    return queries.astype(object) @ candidates.T.astype(object)


def _iter_score_batches(
    block: pa.Table, shard: pa.Table
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield batches of query indices, candidate ids and scores for the pairs at or above the query's lower bound."""
    if not len(block):
        return
    queries = pad_vectors(
        block["vector"].combine_chunks(),
        max(pc.max(pc.list_value_length(block["vector"])).as_py(), 1),
    )
    query_ids = block["vec_id"].to_numpy()
    lower_bounds = block["low"].to_numpy()
    max_query_norm = _longest(queries)
    for batch in (
        shard.to_batches(max(_MAX_SCORES_PER_BATCH // max(queries.shape), 1))
        if len(shard)
        else ()
    ):
        candidate_ids = batch["vec_id"].to_numpy()
        vectors = pad_vectors(batch["vector"], queries.shape[1])
        scores = _inner_products(queries, vectors, max_query_norm * _longest(vectors))
        scores[is_self_match := query_ids[:, None] == candidate_ids] = 0
        scores = to_int64(scores)
        query_idx, candidate_idx = np.nonzero(
            is_eligible := (scores >= lower_bounds[:, None]) & ~is_self_match
        )
        yield query_idx, candidate_ids[candidate_idx], scores[is_eligible]


def _build_score_histograms(
    block: pa.Table, shard: pa.Table, shift: int, n_bins: int
) -> pa.Table:
    """Count a shard's scores by query and bin.

    Bins below the shard's local k-th score are omitted because they cannot contain the global k-th score.
    """
    query_ids, lower_bounds, remaining_k = (
        block[name].to_numpy() for name in ("vec_id", "low", "missing")
    )
    counts = np.zeros((len(block), n_bins + 1), np.int64)
    for query_idx, _, scores in _iter_score_batches(block, shard):
        bins = np.minimum(
            (scores - lower_bounds[query_idx]).view(np.uint64) >> shift, n_bins
        ).view(np.int64)
        np.add.at(counts.ravel(), query_idx * (n_bins + 1) + bins, 1)
    counts = counts[:, :-1]
    counts_above = counts.sum(axis=1, keepdims=True) - np.cumsum(counts, axis=1)
    query_idx, bins = np.nonzero((counts > 0) & (counts_above < remaining_k[:, None]))
    return pa.table(
        {
            "vec_id": query_ids[query_idx],
            "missing": remaining_k[query_idx],
            "bin": bins,
            "n": counts[query_idx, bins],
        }
    )


def _select_shard_top_k(block: pa.Table, shard: pa.Table, k: int) -> pa.Table:
    """Return up to ``k`` of a shard's candidates per query at or above the k-th score, breaking ties by smallest id."""
    top_k = [np.empty(0, np.int64)] * 3
    for batch in _iter_score_batches(block, shard):
        query_idx, candidate_ids, scores = map(np.concatenate, zip(top_k, batch))
        order = np.lexsort((candidate_ids, ~scores, query_idx))
        order = order[
            np.arange(len(order)) - np.searchsorted(query_idx[order], query_idx[order])
            < k
        ]
        top_k = [query_idx[order], candidate_ids[order], scores[order]]
    return pa.table(
        {
            "query_id": block["vec_id"].to_numpy()[top_k[0]],
            "vec_id": top_k[1],
            "score": top_k[2],
        }
    )


def _narrow_score_ranges(
    queries_df: DataFrame, histograms_df: DataFrame, shift: int
) -> DataFrame:
    """Raise each query's ``low`` to the bin of its k-th score and subtract the count above it from ``missing``."""
    bin_counts_df = histograms_df.groupBy("vec_id", "missing", "bin").agg(
        F.sum("n").alias("n")
    )
    count_above = F.sum("n").over(
        Window.partitionBy("vec_id").orderBy(desc("bin"))
    ) - col("n")
    top_bins_df = bin_counts_df.withColumn("above", count_above).filter(
        "above < missing"
    )
    kth_bin_df = top_bins_df.groupBy("vec_id").agg(
        F.min("bin").alias("bin"), F.max("above").alias("above")
    )
    updated_cols = {
        "low": shiftleft(shiftright("low", shift) + col("bin"), shift),
        "missing": expr("missing - above"),
    }
    return (
        queries_df.join(kth_bin_df.hint("merge"), "vec_id")
        .withColumns(updated_cols)
        .drop("bin", "above")
    )


def _compute_vector_stats(vectors_df: DataFrame) -> tuple[int, int, float]:
    """Return the vector count, maximum dimension and maximum L2 norm."""
    squared_norm = aggregate("vector", lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    return vectors_df.agg(
        count("*"), F.max(size("vector")), sqrt(F.max(squared_norm))
    ).first()


def top_k_inner_products(
    queries_df: DataFrame,
    candidates_df: DataFrame,
    k: int,
    bin_bits: int = 9,
    block_bytes: int = 16 << 20,
) -> DataFrame:
    """Return up to ``k`` top candidates per query as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Both inputs need a ``vec_id`` and an integer ``vector``; other columns are ignored. Ties go to the smaller id, and
    candidates with the query's own id are excluded. Rows with a null id, vector or component are dropped. Duplicate
    candidates are counted separately; queries are deduplicated by id, keeping the smallest vector. Shorter vectors are
    zero-padded. Scores are exact, and overflowing a long raises an error. If either input is empty, so is the result.

    Each pass resolves ``bin_bits`` bits of the k-th scores. A query block's vectors and histograms use about
    ``block_bytes``, as does a candidate shard, regardless of how many rows are duplicates.
    """
    if k < 1 or bin_bits < 1:
        raise ValueError("k and bin_bits must be positive.")
    spark = candidates_df.sparkSession
    salted_candidates_df = select_valid_vectors(candidates_df).withColumn(
        "draw", xxhash64(monotonically_increasing_id())
    )
    unique_queries_df = (
        select_valid_vectors(queries_df)
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
    )
    candidates_df = materialize_as_parquet(salted_candidates_df, "candidates")
    queries_df = materialize_as_parquet(
        unique_queries_df.withColumn("draw", xxhash64("vec_id")), "queries"
    )
    n_candidates, candidate_dim, max_candidate_norm = _compute_vector_stats(
        candidates_df
    )
    n_queries, query_dim, max_query_norm = _compute_vector_stats(queries_df)
    if not n_candidates or not n_queries:
        return create_small_dataframe(spark, [], _RESULT_SCHEMA)

    n_blocks = math.ceil(8 * n_queries * (query_dim + (1 << bin_bits)) / block_bytes)
    n_shards = max(
        8 * n_candidates * (candidate_dim + 2) / block_bytes,
        2 * spark.sparkContext.defaultParallelism / n_blocks,
    )
    partition_counts = {"block": n_blocks, "shard": math.ceil(n_shards)}

    def partition_and_replicate(
        df: DataFrame, partition_col: str, replica_col: str
    ) -> GroupedData:
        key_exprs = (
            f"pmod(draw, {partition_counts[partition_col]}) AS {partition_col}",
            f"explode(sequence(0L, {partition_counts[replica_col] - 1}L)) AS {replica_col}",
        )
        return df.selectExpr("*", *key_exprs).drop("draw").groupBy("block", "shard")

    def scan_candidates(
        query_ranges_df: DataFrame,
        scan_fn: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        cogrouped = partition_and_replicate(query_ranges_df, "block", "shard").cogroup(
            partition_and_replicate(candidates_df, "shard", "block")
        )
        return cogrouped.applyInArrow(
            lambda block, shard: scan_fn(block, shard), schema
        )

    range_bits = min(
        (int(max_query_norm * max_candidate_norm * 1.001) + 1).bit_length() + 1, 64
    )
    queries_df = queries_df.selectExpr(
        "*", f"{-(1 << range_bits - 1)}L AS low", f"{k}L AS missing"
    )
    while range_bits:
        shift = max(range_bits - bin_bits, 0)
        histogram_fn = partial(
            _build_score_histograms, shift=shift, n_bins=1 << range_bits - shift
        )
        histograms_df = scan_candidates(
            queries_df, histogram_fn, "vec_id long, missing long, bin long, n long"
        )
        queries_df = materialize_as_parquet(
            _narrow_score_ranges(queries_df, histograms_df, shift), "queries"
        )
        range_bits = shift

    shard_top_k_df = scan_candidates(
        queries_df,
        partial(_select_shard_top_k, k=k),
        "query_id long, vec_id long, score long",
    )
    ranked_df = top_n_per_group(
        shard_top_k_df, ["query_id"], [desc("score"), "vec_id"], k
    )
    return ranked_df.select("query_id", "rank", "vec_id", "score")
