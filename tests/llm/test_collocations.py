import logging
import random
import re
import string
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from sigwin.llm import collocations as scoring
from sigwin.llm import phrase_counts, queries, queries_sql
from sigwin.llm.collocations import (
    CollocationRule,
    select_top_collocations,
    find_collocations,
)
from sigwin.llm.phrase_counts import SamplingPlan, frequent_phrases
from sigwin.runtime import create_small_dataframe
from tests.comparing import assert_same_rows, run_duckdb_query
from tests.llm.corpus import make_documents_df, edge_case_rows, write_documents

LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_repetitive_texts(n_texts):
    """Generate ``(doc_id, text)`` rows from a small vocabulary so that n-grams of every length are frequent."""
    rng = random.Random(0)
    terms = ["a", "B", "c", "É", "é", "new York city hall park", "ad hoc", "x y"]
    separators = [" "] * 12 + ["\t ", ". ", ",", "\n", "\x0b", "?!"]
    texts = (
        "".join(term + rng.choice(separators) for term in rng.choices(terms, k=40))
        for _ in range(n_texts)
    )
    return list(enumerate(texts))


def parity(doc_id):
    return "" if doc_id is None else str(doc_id % 2)


def count_ngrams(rows, max_words=5):
    counts = Counter()
    for doc_id, text in rows:
        for segment in re.split(
            r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER_CASE)
        ):
            words = re.findall(r"[^\x20\x09]+", segment)
            for start in range(len(words)):
                ends = range(start, min(start + max_words, len(words)) + 1)
                counts.update(
                    (parity(doc_id), " ".join(words[start:end])) for end in ends
                )
    return counts


def brute_force_collocations(rows, rule):
    counts = count_ngrams(rows, rule.max_words)
    collocations = []
    candidates = [
        (*key, count)
        for key, count in counts.items()
        if count >= rule.min_count and " " in key[1]
    ]
    for group, phrase, count in candidates:
        frequent = [
            other
            for g, other, freq in candidates
            if g == group and 100 * freq >= rule.absorbed_percent * count
        ]
        if any(f" {phrase} " in f" {other} " for other in frequent if other != phrase):
            continue
        words = phrase.split(" ")
        n_words = counts[group, ""]
        split_scores = []
        for split in range(1, len(words)):
            n_left = counts[group, " ".join(words[:split])]
            n_right = counts[group, " ".join(words[split:])]
            split_scores.append(
                (
                    rule.scale * count * n_words // (n_left * n_right),
                    split,
                    n_left,
                    n_right,
                )
            )
        collocations.append((group, phrase, count, n_words, *min(split_scores)))
    return collocations


@pytest.mark.parametrize(
    ("plan", "n_passes"),
    [
        (SamplingPlan(fraction=1.0), 1),
        (SamplingPlan(fraction=0.3, lowering=1.5), 2),
        (SamplingPlan(fraction=1e-9, expansion=1), 5),
        (SamplingPlan(fraction=1e-9, expansion=2), 3),
        (SamplingPlan(fraction=0.5, filter_bytes=8), 1),
    ],
    ids=[
        "whole_sample",
        "unlucky_sample",
        "empty_sample",
        "two_levels_a_pass",
        "full_filter",
    ],
)
def test_counts_are_exact_for_any_sampling_plan(
    spark, caplog, monkeypatch, plan, n_passes
):
    monkeypatch.setattr(phrase_counts, "_PHRASES_PER_FLUSH", 100)
    rows = generate_repetitive_texts(60) + edge_case_rows("la " * 20)
    with caplog.at_level(logging.INFO, phrase_counts.__name__):
        counts_df = frequent_phrases(
            make_documents_df(spark, rows), col("doc_id") % 2, 8, 5, plan
        )
    assert sorted(counts_df.collect()) == sorted(
        (*key, count) for key, count in count_ngrams(rows).items() if count >= 8
    )
    assert caplog.text.count("over the corpus") == n_passes


@pytest.mark.parametrize(
    "rule",
    [CollocationRule(6), CollocationRule(10, 3, 60, scale=1)],
    ids=["usual", "many_ties"],
)
def test_scoring_subphrase_pruning_and_ranking_match_brute_force(
    spark, many_partitions, rule
):
    rows = generate_repetitive_texts(60)
    expected = brute_force_collocations(rows, rule)
    scored_df = find_collocations(
        make_documents_df(spark, rows), col("doc_id") % 2, rule
    )
    assert sorted(scored_df.collect()) == sorted(expected)
    assert "york city" not in {row[1] for row in expected}
    ranked = sorted(expected, key=lambda row: (-row[4], -row[2], row[1].encode()))
    top_k = [
        (*row, rank)
        for group in "01"
        for rank, row in enumerate([row for row in ranked if row[0] == group][:7], 1)
    ]
    assert sorted(select_top_collocations(scored_df, 7).collect()) == sorted(top_k)


def test_scores_are_exact_when_products_overflow_int64(spark, monkeypatch):
    n_words = 9 * 10**15 + 1
    n_left = 3 * 10**14 + 7
    n_right = 10**14 + 3
    count = 10**14 + 3
    rows = [
        ("", "", n_words),
        ("", "a", n_left),
        ("", "b", n_right),
        ("", "a b", count),
    ]
    counts_df = create_small_dataframe(
        spark, rows, "group string, phrase string, count long"
    )
    monkeypatch.setattr(scoring, "frequent_phrases", lambda *_: counts_df)
    assert (
        find_collocations(counts_df, lit("")).first().score
        == 1000 * count * n_words // (n_left * n_right)
        == 29_999
    )


def test_empty_input_returns_no_collocations(spark):
    assert (
        select_top_collocations(
            find_collocations(make_documents_df(spark, []), col("lang")), 5
        ).collect()
        == []
    )


def test_null_language_is_reported_as_undetermined(spark, tmp_path):
    input_dir = write_documents(spark, tmp_path, edge_case_rows("Ad hoc; " * 25))
    assert (
        "und",
        1,
        "ad hoc",
        100,
        100,
        100,
        60_200,
        602_000,
    ) in queries.top_collocations(spark, input_dir).collect()


def test_top_collocations_query_matches_reference_sql(spark, data_dir):
    expected = run_duckdb_query(queries_sql.TOP_COLLOCATIONS, data_dir)
    assert_same_rows(queries.top_collocations(spark, data_dir), expected)
