"""Mine hard negatives for contrastive training: rows of another label that score somewhat below an anchor's positive.

Anchors are hash-partitioned into blocks and candidates into shards, and each block-shard pair is scored in a task of
bounded size. The task packs the shard once (see :mod:`sigwin.llm.kronecker`) and emits only each anchor's top-k rows.
The positive search pairs blocks and shards within each label; the negative search uses their full cross product.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    desc,
    expr,
    isnotnull,
    lit,
    monotonically_increasing_id,
    octet_length,
    size,
    struct,
    xxhash64,
)

from sigwin.llm.documents import prepare_join_side
from sigwin.llm.kronecker import PackedVectors, compute_score_bound
from sigwin.llm.vectors import to_int64, pad_vectors, select_valid_vectors
from sigwin.operators.ordering import top_n_per_group
from sigwin.runtime import materialize

_MAX_SCORES_PER_BATCH = 1 << 19

_POSITIVE_COLUMNS = ("anchor_id", "positive_id", "positive_score")
_NEGATIVE_COLUMNS = (
    "anchor_id",
    "positive_rank",
    "positive_id",
    "positive_score",
    "negative_id",
    "negative_score",
)


@dataclass(frozen=True)
class MiningRule:
    """Mining parameters: up to ``n_positives`` positives per anchor and ``n_negatives`` negatives per positive.

    A negative must score between ``min_percent`` and ``max_percent`` of the positive's score. Lower-scoring rows give
    little training signal, and higher-scoring rows are often mislabelled.
    """

    n_positives: int = 5
    n_negatives: int = 10
    min_percent: int = 30
    max_percent: int = 90

    def __post_init__(self) -> None:
        if (
            min(self.n_positives, self.n_negatives) < 1
            or self.min_percent >= self.max_percent
        ):
            raise ValueError(
                "n_positives and n_negatives must be positive, and min_percent below max_percent."
            )

    def band(self, positive_score: int) -> tuple[int, int]:
        """Return the inclusive lower and upper bounds on a negative's score."""
        return (
            -(-self.min_percent * positive_score // 100),
            self.max_percent * positive_score // 100,
        )


def _iter_anchor_scores(block: pa.Table, shard: pa.Table) -> Iterator[np.ndarray]:
    """Yield the scores of each anchor in the block against all rows in the shard."""
    dim = max(pc.max(pc.list_value_length(block["vector"])).as_py(), 1)
    anchors, vectors = (
        pad_vectors(table["vector"].combine_chunks(), dim) for table in (block, shard)
    )
    packed = PackedVectors(vectors, compute_score_bound(anchors, vectors))
    batch_size = max(_MAX_SCORES_PER_BATCH // len(shard), 1)
    for start in range(0, len(anchors), batch_size):
        yield from packed.scores(anchors[start : start + batch_size])


def _select_top_k(
    ids: np.ndarray, scores: np.ndarray, eligible: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids and scores of the top ``k`` eligible rows. ``ids`` must be sorted so the smaller id wins ties."""
    indices = np.flatnonzero(eligible)
    if len(indices) > k:
        eligible_scores = scores[indices]
        indices = indices[eligible_scores >= np.partition(eligible_scores, -k)[-k]]
    indices = indices[np.argsort(-scores[indices], kind="stable")[:k]]
    return ids[indices], to_int64(scores[indices])


def _find_positives(
    block: pa.Table, shard: pa.Table, rule: MiningRule
) -> Iterator[tuple]:
    """Yield each anchor's top positives. Scores below zero are skipped: they have an empty band and would rank last."""
    ids = shard["vec_id"].to_numpy()
    for anchor_id, scores in zip(
        block["vec_id"].to_pylist(), _iter_anchor_scores(block, shard)
    ):
        yield anchor_id, *_select_top_k(
            ids, scores, (ids != anchor_id) & (scores >= 0), rule.n_positives
        )


def _find_negatives(
    block: pa.Table, shard: pa.Table, rule: MiningRule
) -> Iterator[tuple]:
    ids = shard["vec_id"].to_numpy()
    labels = pc.unique(block["label"])
    anchor_labels, candidate_labels = (
        pc.index_in(table["label"], labels).fill_null(-1).to_numpy()
        for table in (block, shard)
    )
    anchors = zip(
        block["vec_id"].to_pylist(),
        anchor_labels,
        block["positives"],
        _iter_anchor_scores(block, shard),
    )
    for anchor_id, label, positives, scores in anchors:
        is_negative = (candidate_labels != label) & (ids != anchor_id)
        for positive in positives.as_py():
            low, high = rule.band(positive["positive_score"])
            in_band = is_negative & (scores >= low) & (scores <= high)
            yield anchor_id, *positive.values(), *_select_top_k(
                ids, scores, in_band, rule.n_negatives
            )


def _search_shards(
    anchors: DataFrame,
    candidates: DataFrame,
    join_keys: list[str],
    rows_per_side: int,
    search_fn: Callable[[pa.Table, pa.Table], Iterator[tuple]],
    columns: tuple[str, ...],
) -> DataFrame:
    """Apply ``search_fn`` to every pair of anchor block and candidate shard that matches on ``join_keys``."""

    def count_partitions(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy(join_keys).agg(
            expr(f"greatest(ceil(count(*) / {rows_per_side}), 1) AS {name}")
        )

    counts = count_partitions(anchors, "n_blocks"), count_partitions(
        candidates, "n_shards"
    )
    if join_keys:
        grid_sizes = prepare_join_side(
            counts[0].join(counts[1], join_keys), 48 + octet_length(concat(*join_keys))
        )
        anchors, candidates = (
            df.join(grid_sizes, join_keys) for df in (anchors, candidates)
        )
    else:
        grid_sizes = {
            count_df.columns[0]: lit(count_df.first()[0]).cast("long")
            for count_df in counts
        }
        anchors, candidates = (
            df.withColumns(grid_sizes) for df in (anchors, candidates)
        )

    def partition_and_replicate(
        df: DataFrame, partition_col: str, replica_col: str
    ) -> GroupedData:
        exprs = (
            f"pmod(draw, n_{partition_col}s) AS {partition_col}",
            f"explode(sequence(0, n_{replica_col}s - 1)) AS {replica_col}",
        )
        return (
            df.selectExpr("*", *exprs)
            .drop("draw", "n_blocks", "n_shards")
            .groupBy(*join_keys, "block", "shard")
        )

    def search_cogroup(block: pa.Table, shard: pa.Table) -> pa.Table:
        results = (
            search_fn(block, shard.sort_by("vec_id"))
            if len(block) and len(shard)
            else ()
        )
        values = np.hstack(
            [
                np.empty((len(columns), 0), np.int64),
                *(np.broadcast_arrays(*rows) for rows in results),
            ]
        )
        return pa.table(dict(zip(columns, values)))

    cogrouped = partition_and_replicate(anchors, "block", "shard").cogroup(
        partition_and_replicate(candidates, "shard", "block")
    )
    return cogrouped.applyInArrow(
        search_cogroup, ", ".join(f"{name} long" for name in columns)
    )


def mine_hard_negatives(
    anchors: DataFrame,
    candidates: DataFrame,
    rule: MiningRule = MiningRule(),
    side_values: int = 1 << 20,
) -> DataFrame:
    """Return training triplets with columns ``anchor_id``, ``positive_id``, ``rank`` (1-based per anchor-positive
    pair), ``negative_id``, ``positive_score``, ``negative_score`` and ``positive_rank``.

    Both inputs need ``vec_id``, ``label`` and an integer ``vector``; other columns are ignored. The score is the exact
    inner product with the anchor, with shorter vectors zero-padded. Rows are ranked by descending score, then by id.
    Positives are the top candidates with the anchor's label; negatives are the top candidates with other labels in the
    ``rule``'s score band. A positive with no negatives produces no rows. Candidates with the anchor's id are excluded.

    Rows with a null id, label, vector or component are dropped. Duplicate candidates are kept. Anchors are deduplicated
    by id, keeping the first label (as a string) and vector in sort order. If either input is empty, the result is
    empty. An output score that overflows a long raises an error instead of being rounded.

    Each task holds about ``side_values`` vector components per side (anchors and candidates), regardless of label skew.
    """
    label = col("label").cast("string")
    candidates, anchors = (
        select_valid_vectors(df, label).filter(isnotnull("label"))
        for df in (candidates, anchors)
    )
    candidates = materialize(
        candidates.withColumn("draw", xxhash64(monotonically_increasing_id()))
    )
    deduplicated = anchors.groupBy("vec_id").agg(
        F.min(struct("label", "vector")).alias("first")
    )
    anchors = materialize(
        deduplicated.select("vec_id", "first.*", xxhash64("vec_id").alias("draw"))
    )
    max_dim = candidates.unionByName(anchors).agg(F.max(size("vector"))).first()[0]
    # An anchor's results also use memory, so budget at least n_positives * n_negatives values per row.
    rows_per_side = max(
        side_values // max(max_dim or 0, rule.n_positives * rule.n_negatives), 1
    )

    matches = _search_shards(
        anchors,
        candidates,
        ["label"],
        rows_per_side,
        partial(_find_positives, rule=rule),
        _POSITIVE_COLUMNS,
    )
    order = [desc("positive_score"), "positive_id"]
    positives = top_n_per_group(
        matches, ["anchor_id"], order, rule.n_positives, rank="positive_rank"
    )
    positives_agg = collect_list(
        struct("positive_rank", "positive_id", "positive_score")
    ).alias("positives")
    anchors_with_positives = materialize(
        anchors.join(
            positives.groupBy(col("anchor_id").alias("vec_id")).agg(positives_agg),
            "vec_id",
        )
    )

    matches = _search_shards(
        anchors_with_positives,
        candidates,
        [],
        rows_per_side,
        partial(_find_negatives, rule=rule),
        _NEGATIVE_COLUMNS,
    )
    order = [desc("negative_score"), "negative_id"]
    return top_n_per_group(
        matches, ["anchor_id", "positive_rank"], order, rule.n_negatives
    ).select(
        "anchor_id",
        "positive_id",
        "rank",
        "negative_id",
        "positive_score",
        "negative_score",
        "positive_rank",
    )
