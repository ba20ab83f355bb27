"""Rank collocations: phrases whose words co-occur far more often than expected by chance, such as names and idioms."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    desc,
    expr,
    lit,
    octet_length,
    pmod,
    size,
    split,
    struct,
    xxhash64,
)

from sigwin.llm.documents import prepare_join_side
from sigwin.llm.phrase_counts import SamplingPlan, frequent_phrases
from sigwin.operators.ordering import top_n_per_group
from sigwin.runtime import materialize

_KEY = ["group", "phrase"]


@dataclass(frozen=True)
class CollocationRule:
    """Selection and scoring settings. Candidates have 2 to ``max_words`` words and occur at least ``min_count`` times.

    A candidate is dropped if a longer candidate containing it has at least ``absorbed_percent`` percent of its count.
    A score equal to ``scale`` means that the parts co-occur as often as expected by chance.
    """

    min_count: int = 100
    max_words: int = 5
    absorbed_percent: int = 100
    scale: int = 1000


def _prepare_count_lookup(counts: DataFrame) -> DataFrame:
    return prepare_join_side(counts, 48 + octet_length("group") + octet_length("part"))


def _drop_subsumed_phrases(candidates: DataFrame, min_percent: int) -> DataFrame:
    """Drop phrases contained in a longer candidate that has at least ``min_percent`` percent of their count.

    Extending a phrase never increases its count, so only candidates that are one word longer need to be checked.
    """
    subphrase_expr = "explode(array(substring_index(phrase, ' ', n_cuts), substring_index(phrase, ' ', -n_cuts)))"
    subphrases = candidates.filter("n_cuts > 1").selectExpr(
        "group", f"{subphrase_expr} AS phrase", "count"
    )
    extension_counts = subphrases.groupBy(_KEY).agg(F.max("count").alias("longer"))
    joined = candidates.join(extension_counts.hint("merge"), _KEY, "left")
    return joined.filter(
        f"longer IS NULL OR 100 * longer < {min_percent:d} * count"
    ).drop("longer")


def _score_weakest_splits(
    candidates: DataFrame, phrase_counts: DataFrame, scale: int
) -> DataFrame:
    """Score every two-way split of each candidate and keep the lowest-scoring one.

    Both parts of a frequent phrase are also frequent, so ``phrase_counts`` contains them. Decimals keep products exact.
    """
    splits = candidates.withColumn("cut", expr("explode(sequence(1, n_cuts))"))
    part_counts = _prepare_count_lookup(
        phrase_counts.selectExpr("group", "phrase AS part", "count AS part_count")
    )
    totals = _prepare_count_lookup(
        phrase_counts.filter("phrase = ''").selectExpr(
            "group", "phrase AS part", "count AS n_words"
        )
    )
    for count_col, n_words_expr in (
        ("left_count", "cut"),
        ("right_count", "cut - n_cuts - 1"),
    ):
        splits = splits.withColumn(
            "part", expr(f"substring_index(phrase, ' ', {n_words_expr})")
        )
        splits = (
            splits.join(part_counts, ["group", "part"])
            .withColumnRenamed("part_count", count_col)
            .drop("part")
        )
    observed = f"{scale:d} * count::decimal(19) * n_words"
    expected = "left_count::decimal(19) * right_count"
    scored = splits.join(totals, "group").withColumn(
        "score", expr(f"({observed}) DIV ({expected})")
    )
    weakest_split = F.min(struct("score", "cut", "left_count", "right_count")).alias(
        "weakest"
    )
    return (
        scored.groupBy(*_KEY, "count", "n_words")
        .agg(weakest_split)
        .select(*_KEY, "count", "n_words", "weakest.*")
    )


def find_collocations(
    docs: DataFrame,
    group: Column,
    rule: CollocationRule = CollocationRule(),
    plan: SamplingPlan = SamplingPlan(),
) -> DataFrame:
    """Return the collocations in each ``group``, with ``phrase``, ``count``, ``score`` and the group's ``n_words``.

    Each split of a phrase scores ``floor(scale * count * n_words / (left_count * right_count))``. The phrase takes the
    minimum score, and ``cut`` is the number of words before the first split with that score. Nulls, empty and very long
    texts, duplicate rows, extra columns and empty input are handled as in
    :func:`sigwin.llm.phrase_counts.frequent_phrases`.
    """
    phrase_counts = frequent_phrases(docs, group, rule.min_count, rule.max_words, plan)
    candidates = phrase_counts.withColumn(
        "n_cuts", size(split("phrase", " ")) - 1
    ).filter("n_cuts > 0")
    return _score_weakest_splits(
        _drop_subsumed_phrases(candidates, rule.absorbed_percent),
        phrase_counts,
        rule.scale,
    )


def select_top_collocations(scored: DataFrame, count: int) -> DataFrame:
    """Return each group's top ``count`` collocations and their ``rank``, by descending score and count, then phrase.

    To handle skew, a first pass takes the top rows per salt, so no task sorts more than about
    ``sqrt(count * total_rows)`` rows of a group.
    """
    materialized = materialize(scored)
    order = [desc("score"), desc("count"), "phrase"]
    salt = pmod(xxhash64("phrase"), lit(math.isqrt(materialized.count() // count) + 1))
    top_per_salt = top_n_per_group(
        materialized.withColumn("salt", salt), ["group", "salt"], order, count
    )
    return top_n_per_group(top_per_salt.drop("salt", "rank"), ["group"], order, count)
