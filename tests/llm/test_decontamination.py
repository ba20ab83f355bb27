import re

import numpy as np
import pytest

from sigwin.llm import queries
from sigwin.llm.decontamination import MIN_MATCH, with_leaks
from sigwin.llm.tiling import greedy_tiles
from sigwin.runtime import create_small_dataframe
from tests import brute_force
from tests.llm.corpus import (
    make_documents_df,
    collect_sorted,
    edge_case_rows,
    generate_text,
    read_documents,
)


def brute_force_tiles(pattern, text, min_match):
    pattern, text, tiles = list(pattern), list(text), []
    while True:
        max_len, best = 0, None
        for start in range(len(pattern)):
            for pos in (
                pos for pos, token in enumerate(text) if token == pattern[start]
            ):
                matches = [
                    a == b
                    for a, b in zip(pattern[start:], text[pos : pos + len(pattern)])
                ]
                if (length := [*matches, False].index(False)) > max_len:
                    max_len, best = length, (start, pos)
        if max_len < min_match:
            return tiles
        tiles.append((*best, max_len))
        pattern[best[0] : best[0] + max_len], text[best[1] : best[1] + max_len] = [
            "<"
        ] * max_len, [">"] * max_len


@pytest.mark.parametrize("min_match", [1, 3])
def test_greedy_tiles_match_brute_force(min_match):
    rng = np.random.default_rng(min_match)
    for _ in range(100):
        pattern, text = (
            rng.integers(0, 3, rng.integers(0, 40), np.uint64) for _ in range(2)
        )
        assert greedy_tiles(pattern, text, min_match) == brute_force_tiles(
            pattern, text, min_match
        )


BENCHMARK_ITEM_WORDS = generate_text(40, seed=5).split()


@pytest.fixture
def items(spark):
    rows = [
        (7, " ".join(BENCHMARK_ITEM_WORDS)),
        (8, " ".join(BENCHMARK_ITEM_WORDS)),
        (None, generate_text(20, seed=6)),
        (1, None),
        (2, ""),
        (3, "quiz two"),
    ]
    return create_small_dataframe(spark, rows + rows[:1], "item_id long, text string")


def make_corpus_rows():
    return [
        (
            1,
            " ".join(
                [
                    generate_text(9),
                    *BENCHMARK_ITEM_WORDS[30:],
                    "aside",
                    *BENCHMARK_ITEM_WORDS[10:30],
                    generate_text(9, 1),
                    *BENCHMARK_ITEM_WORDS[:10],
                ]
            ),
        ),
        (2, " — ".join(BENCHMARK_ITEM_WORDS[:20]).upper()),
        (3, " ".join(BENCHMARK_ITEM_WORDS[:19] * 3)),
        (4, " ".join(reversed(BENCHMARK_ITEM_WORDS))),
        (5, f"Quiz two {generate_text(20, seed=6)}"),
        *edge_case_rows(" ".join(BENCHMARK_ITEM_WORDS)),
    ]


@pytest.mark.parametrize(
    "block_bytes", [10**6, 300], ids=["one_block", "several_blocks"]
)
def test_detects_reordered_passages_without_double_counting_tokens(
    spark, items, block_bytes
):
    actual = collect_sorted(
        with_leaks(
            make_documents_df(spark, make_corpus_rows()), items, block_bytes=block_bytes
        ),
        "leaks",
    )
    full_coverage = [(7, 1), (8, 1)]
    half_coverage = [(7, 0.5), (8, 0.5)]
    expected = [
        full_coverage,
        half_coverage,
        [],
        [],
        [(None, 1), (3, 1)],
        [],
        [],
        [],
        *[full_coverage] * 4,
    ]
    assert [[leak[:2] for leak in leaks] for leaks in actual] == expected
    assert actual[0][0].tiles == [(10, 20, 20), (0, 49, 10), (30, 9, 10)]


def test_detects_short_items_and_items_without_spaces(spark):
    rows = [(1, "capital of Burundi"), (2, "世界上最高的山峰是哪一座？请说明理由。")]
    texts = [
        "The Capital of Burundi is Gitega.",
        "The capital of Rwanda, north of Burundi.",
        "今天的问题：请说明理由，世界上最高的山峰是哪一座呢",
        "世界上有很多山峰。",
    ]
    benchmark_df = create_small_dataframe(spark, rows, "item_id long, text string")
    actual = collect_sorted(
        with_leaks(make_documents_df(spark, enumerate(texts)), benchmark_df), "leaks"
    )
    assert [[leak[:2] for leak in leaks] for leaks in actual] == [
        [(1, 1)],
        [],
        [(2, 1)],
        [],
    ]


def test_empty_inputs_return_no_leaks(spark, items):
    assert with_leaks(make_documents_df(spark, []), items).collect() == []
    assert collect_sorted(
        with_leaks(make_documents_df(spark, make_corpus_rows()[:1]), items.limit(0)),
        "leaks",
    ) == [[]]


def test_benchmark_leaks_query_matches_brute_force(spark, data_dir):
    def extract_tokens_and_ngrams(row):
        tokens = re.findall(r"[^\W_]+", (row["text"] or "").lower())
        return tokens, set(zip(*(tokens[offset:] for offset in range(MIN_MATCH))))

    benchmark = list(
        map(extract_tokens_and_ngrams, brute_force.read(data_dir, "benchmark"))
    )
    expected = []
    for text, ngrams in map(extract_tokens_and_ngrams, read_documents(data_dir)):
        candidates = [item for item, item_ngrams in benchmark if ngrams & item_ngrams]
        coverages = [
            sum(n for *_, n in brute_force_tiles(item, text, MIN_MATCH)) / len(item)
            for item in candidates
        ]
        expected.append(
            (True, max(coverages)) if max(coverages, default=0) >= 0.5 else (False, 0)
        )
    assert (
        collect_sorted(
            queries.benchmark_leaks(spark, data_dir), "contaminated", "coverage"
        )
        == expected
    )
    assert (True, 1) in expected
