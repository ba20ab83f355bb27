import numpy as np
import pytest
from pyspark.errors import PythonException

from sigwin.llm import queries
from sigwin.llm.hard_negatives import MiningRule, mine_hard_negatives
from sigwin.llm.kronecker import PackedVectors, compute_score_bound
from sigwin.runtime import create_small_dataframe
from tests.building import INF, NAN


def make_vectors_df(spark, rows):
    df = create_small_dataframe(
        spark, rows, "vec_id long, label int, vector array<long>"
    )
    return df.selectExpr(
        "*",
        *(
            f"'extra' AS {name}"
            for name in ("rank", "shard", "draw", "block", "positives")
        ),
    )


def brute_force_triplets(anchors, rows, rule):
    triplets = []
    for anchor_id, anchor_label, anchor in anchors:
        scored = [
            (sum(a * b for a, b in zip(anchor, vector)), vec_id, label)
            for vec_id, label, vector in rows
        ]
        ranked = sorted(
            (row for row in scored if row[1] != anchor_id),
            key=lambda row: (-row[0], row[1]),
        )
        positives = [row for row in ranked if row[2] == anchor_label][
            : rule.n_positives
        ]
        for pos_rank, (pos_score, pos_id, _) in enumerate(positives, 1):
            in_band = [
                row
                for row in ranked
                if rule.min_percent * pos_score
                <= 100 * row[0]
                <= rule.max_percent * pos_score
            ]
            negatives = [row for row in in_band if row[2] != anchor_label][
                : rule.n_negatives
            ]
            for neg_rank, (neg_score, neg_id, _) in enumerate(negatives, 1):
                triplets.append(
                    (
                        anchor_id,
                        pos_id,
                        neg_rank,
                        neg_id,
                        pos_score,
                        neg_score,
                        pos_rank,
                    )
                )
    return sorted(triplets)


@pytest.mark.parametrize(
    ("largest", "fields"),
    [(0, 32), (1, 12), (100, 3), (2**20, 1), (2**30 - 1, 1), (2**63, 16)],
)
def test_packed_dot_products_are_exact_at_bit_field_limits(largest, fields):
    vectors = np.random.default_rng(0).integers(-largest, max(largest, 1), (23, 8))
    vectors[0], vectors[1], vectors[2] = -largest, min(largest, 2**63 - 1), 0
    packed = PackedVectors(vectors, compute_score_bound(vectors[:5], vectors))
    assert packed.fields == fields
    assert (
        packed.scores(vectors[:5]).tolist()
        == (vectors[:5].astype(object) @ vectors.T.astype(object)).tolist()
    )


@pytest.mark.parametrize(
    ("largest", "side_values"),
    [(3, 240), (2**30, 1 << 20)],
    ids=["ties_in_many_cells", "huge"],
)
def test_mining_matches_brute_force_with_label_skew_ties_and_edge_cases(
    spark, many_partitions, largest, side_values
):
    rng = np.random.default_rng(1)
    rule = MiningRule(3, 4)
    vectors = rng.integers(-largest, largest + 1, (120, 4))
    vectors[::3] = vectors[0]
    labels = rng.choice(5, 120, p=[0.6, 0.1, 0.1, 0.1, 0.1]).tolist()
    rows = list(zip(range(120), labels, vectors.tolist()))
    rows += [
        rows[3],
        rows[7],
        (120, 1, [1]),
        (121, 1, []),
        (122, 0, [0] * 4),
        (123, 99, [1] * 4),
    ]
    anchors = rows[:30] + rows[-4:]
    invalid_rows = [
        (None, 0, [9] * 4),
        (124, None, [9] * 4),
        (125, 0, None),
        (126, 0, [9, None, 9, 9]),
    ]
    inputs = make_vectors_df(
        spark, anchors + anchors[:2] + invalid_rows
    ), make_vectors_df(spark, rows + invalid_rows)
    expected = brute_force_triplets(anchors, rows, rule)
    assert len(expected) > 300
    assert sorted(mine_hard_negatives(*inputs, rule, side_values).collect()) == expected


def test_score_band_is_inclusive_and_empty_for_scores_below_zero(spark):
    rows = [
        (1, 0, [1]),
        (2, 0, [10]),
        (3, 0, [-10]),
        *((10 + value, 1, [value]) for value in (-5, 2, 3, 9, 10)),
    ]
    triplets_df = mine_hard_negatives(
        make_vectors_df(spark, rows[:1]), make_vectors_df(spark, rows)
    )
    assert sorted(triplets_df.collect()) == [
        (1, 2, 1, 19, 10, 9, 1),
        (1, 2, 2, 13, 10, 3, 1),
    ]


def test_int64_overflow_raises_only_for_returned_scores(spark):
    rows = [
        (1, 0, [2**40]),
        (2, 0, [2**23 - 1]),
        (3, 1, [2**22]),
        (4, 1, [2**62]),
        (5, 0, [-(2**62)]),
    ]
    anchor_df = make_vectors_df(spark, rows[:1])
    assert mine_hard_negatives(anchor_df, make_vectors_df(spark, rows)).collect() == [
        (1, 2, 1, 3, 2**63 - 2**40, 2**62, 1)
    ]
    with pytest.raises(PythonException, match="does not fit a long"):
        mine_hard_negatives(anchor_df, make_vectors_df(spark, [(6, 0, [2**23])]))


def test_empty_or_single_vector_input_returns_no_rows(spark):
    single_df = make_vectors_df(spark, [(1, 0, [1])])
    empty_df = make_vectors_df(spark, [])
    for inputs in ((single_df, single_df), (single_df, empty_df), (empty_df, empty_df)):
        assert mine_hard_negatives(*inputs).collect() == []


def test_excludes_null_and_non_finite_embeddings(spark):
    rows = [
        (0, 1, [1.0]),
        (1, 1, [1.0]),
        (2, 2, [0.5]),
        (3, 1, [INF]),
        (4, 2, [NAN]),
        (5, 2, [None]),
        (100, 1, None),
    ]
    embeddings_df = create_small_dataframe(
        spark, rows, "vec_id long, label int, embedding array<float>"
    )
    assert queries.hard_negative_triples(embeddings_df).collect() == [
        (0, 1, 1, 2, 65536, 32768, 1)
    ]
