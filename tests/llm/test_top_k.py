import numpy as np
import pytest
from pyspark.errors import PythonException

from sigwin.llm import queries, queries_sql
from sigwin.llm.top_k import top_k_inner_products
from sigwin.llm.vectors import quantize_embedding
from sigwin.runtime import create_small_dataframe
from tests import brute_force
from tests.building import INF, NAN
from tests.comparing import assert_same_rows, run_duckdb_query


def make_vectors_df(spark, rows):
    return create_small_dataframe(
        spark, rows, "vec_id long, vector array<long>"
    ).selectExpr("*", "1 AS score", "2 AS rank")


def brute_force_top_k(query_rows, candidate_rows, k):
    results = []
    for query_id, query in query_rows:
        scores = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidate_rows
            if vec_id != query_id
        ]
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        ]
    return sorted(results)


@pytest.mark.parametrize(
    ("largest", "bin_bits", "block_bytes"), [(2, 2, 400), (2**29, 16, 2**30)]
)
def test_top_k_matches_brute_force_with_ties_and_duplicates(
    spark, largest, bin_bits, block_bytes
):
    vectors = np.random.default_rng(0).integers(-largest, largest + 1, (90, 3))
    vectors[::3] = vectors[0]
    rows = [
        *enumerate(vectors.tolist()),
        (0, vectors[0].tolist()),
        (90, [0, 0, 0]),
        (91, [1]),
        (92, []),
    ]
    query_rows = rows[:5] + rows[-3:]
    invalid_rows = [(None, [9, 9, 9]), (93, None), (94, [9, None, 9])]
    inputs = make_vectors_df(
        spark, query_rows + query_rows[:1] + invalid_rows
    ), make_vectors_df(spark, rows + invalid_rows).repartition(3)
    assert sorted(
        top_k_inner_products(*inputs, 7, bin_bits, block_bytes).collect()
    ) == brute_force_top_k(query_rows, rows, 7)


def test_returns_all_candidates_when_fewer_than_k_with_exact_int64_scores(spark):
    rows = [(1, [2**40]), (2, [2**22]), (3, [-1]), (4, [2**23 - 1]), (5, [-(2**23)])]
    result_df = top_k_inner_products(
        make_vectors_df(spark, rows[:1]), make_vectors_df(spark, rows), 5, bin_bits=16
    )
    assert sorted(result_df.collect()) == brute_force_top_k(rows[:1], rows, 5)
    best_match_df = top_k_inner_products(
        make_vectors_df(spark, rows[:1]), make_vectors_df(spark, rows), 1, bin_bits=16
    )
    assert best_match_df.collect() == [(1, 1, 4, 2**63 - 2**40)]
    with pytest.raises(PythonException, match="does not fit a long"):
        top_k_inner_products(
            make_vectors_df(spark, rows[:1]), make_vectors_df(spark, [(6, [2**23])]), 1
        )


def test_int64_min_score_ranks_last(spark):
    rows = [
        (1, [2**40]),
        *((vec_id, [-(2**23)]) for vec_id in range(2, 60)),
        (60, [-1]),
    ]
    result_df = top_k_inner_products(
        make_vectors_df(spark, rows[:1]), make_vectors_df(spark, rows), 2, bin_bits=16
    )
    assert sorted(result_df.collect()) == [(1, 1, 60, -(2**40)), (1, 2, 2, -(2**63))]


def test_job_count_does_not_scale_with_query_block_count(spark):
    rows = list(enumerate(np.random.default_rng(1).integers(-3, 4, (40, 2)).tolist()))
    tracker = spark.sparkContext.statusTracker()
    job_counts = []
    for block_bytes in (1 << 20, 1 << 13):
        spark.sparkContext.setLocalProperty(
            "spark.jobGroup.id", job_group := f"blocks of {block_bytes} bytes"
        )
        actual = top_k_inner_products(
            make_vectors_df(spark, rows),
            make_vectors_df(spark, rows),
            3,
            block_bytes=block_bytes,
        ).collect()
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        assert sorted(actual) == brute_force_top_k(rows, rows, 3)
        job_counts.append(len(tracker.getJobIdsForGroup(job_group)))
    assert 0 < job_counts[1] < 1.2 * job_counts[0]


def test_returns_no_rows_without_queries_or_eligible_candidates(spark):
    single_row_df = make_vectors_df(spark, [(1, [1])])
    empty_df = make_vectors_df(spark, [])
    for inputs in (
        (single_row_df, single_row_df),
        (single_row_df, empty_df),
        (empty_df, single_row_df),
    ):
        assert top_k_inner_products(*inputs, 5).collect() == []


def test_only_finite_vectors_are_quantized(spark):
    embeddings_df = create_small_dataframe(
        spark,
        zip([[0.5, -0.001], [1, NAN], [-INF], [None], None]),
        "embedding array<float>",
    )
    assert [
        row[0]
        for row in embeddings_df.select(quantize_embedding("embedding", 256)).collect()
    ] == [[128, -1], *[None] * 4]


def test_vector_search_query_matches_brute_force(spark, data_dir):
    embeddings = [
        (row["vec_id"], np.array(row["embedding"], float))
        for row in brute_force.read(data_dir, "embeddings")
    ]
    rows = [
        (vec_id, np.floor(256 * vector).astype(int).tolist())
        for vec_id, vector in embeddings
        if np.isfinite(vector).all()
    ]
    query_rows = [row for row in rows if row[0] % 50 == 0]
    assert sorted(
        queries.best_matching_vectors(spark, data_dir).collect()
    ) == brute_force_top_k(query_rows, rows, 5)


def test_vector_search_query_matches_duckdb(spark, data_dir):
    expected = run_duckdb_query(queries_sql.BEST_MATCHING_VECTORS, data_dir)
    assert_same_rows(queries.best_matching_vectors(spark, data_dir), expected)
