import random
from itertools import pairwise

import pytest

from sigwin.llm import documents as keyed
from sigwin.llm import line_dedup, queries
from sigwin.llm.line_dedup import Chunker, remove_repeated_chunks, find_repeated_chunks
from tests.llm.corpus import (
    make_documents_df,
    collect_sorted,
    lines,
    edge_case_rows,
    read_documents,
)


def brute_force_line_dedup(rows):
    """Remove each previously seen span from one non-blank line through the next, without chunking or hashing."""
    first_occurrences, results = {}, []
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)):
        doc_lines, removed_indices = (text or "").encode().split(b"\n"), set()
        for start, last in pairwise(
            i for i, line in enumerate(doc_lines) if line.strip()
        ):
            if first_occurrences.setdefault(
                tuple(doc_lines[start : last + 1]), (doc_id, start)
            ) != (doc_id, start):
                removed_indices.update(range(start, last + 1))
        retained_lines = [
            line for i, line in enumerate(doc_lines) if i not in removed_indices
        ]
        results.append(
            (text and b"\n".join(retained_lines).decode(), len(removed_indices))
        )
    return results


def test_chunk_boundaries_are_shift_invariant_and_at_least_two_lines_apart():
    passage = [line.encode() for line in lines(200, seed=1)]
    boundaries = Chunker().boundaries(passage)
    assert (
        len(boundaries) > 30
        and min(stop - start for start, stop in pairwise(boundaries)) == 2
    )
    for shift in range(1, 6):
        shifted = Chunker().boundaries(
            [line.encode() for line in lines(shift, seed=2)] + passage
        )
        assert [pos - shift for pos in shifted if pos - shift > 3] == [
            pos for pos in boundaries if pos > 3
        ]


def make_corpus_rows():
    shared = lines(30, seed=1)
    return [
        (1, "\n".join(["Größe 😀", *lines(3, seed=2), *shared, *lines(3, seed=3)])),
        (2, "\n".join(["é", *lines(5, seed=4), *shared]) + "\n"),
        (3, "\n".join(shared + shared)),
        (4, "\n".join([*lines(4, seed=5), shared[7], *lines(4, seed=6)])),
        (5, "\n" * 9),
        (6, "\n" * 9),
        *edge_case_rows("\r\n".join(lines(7, seed=7))),
    ]


def test_removes_duplicate_chunks_but_keeps_isolated_duplicate_lines(spark):
    deduped_df = remove_repeated_chunks(make_documents_df(spark, make_corpus_rows()))
    actual = collect_sorted(deduped_df, "text", "n_lines_removed", "chunk", "document")
    assert [row[:2] for row in actual] == brute_force_line_dedup(make_corpus_rows())
    assert {row[2:] for row in actual} == {("extra", "extra")}
    n_removed = [row[1] for row in actual]
    assert (
        n_removed[0] == n_removed[3] == 0
        and n_removed[1] >= 15
        and n_removed[2] >= 30
        and actual[-1][0] == ""
    )


def test_fully_removes_short_duplicate_passages_regardless_of_context(spark):
    source = lines(40, seed=1)
    rows = [(0, "\n".join(source))]
    expected = [("\n".join(source), [])]
    for length in range(2, 9):
        for offset in range(20):
            before, after = lines(offset % 4, seed=2 * len(rows)), lines(
                offset % 3, seed=2 * len(rows) + 1
            )
            passage = source[offset : offset + length]
            start, size = (
                sum(len(line) + 1 for line in part) for part in (before, passage)
            )
            rows.append((len(rows), "\n".join(before + passage + after)))
            expected.append(
                ("\n".join(before + after), [(start, start + size, length)])
            )
    assert (
        collect_sorted(
            remove_repeated_chunks(make_documents_df(spark, rows)),
            "text",
            "removed_chunks",
        )
        == expected
    )


@pytest.mark.parametrize("chunker", [Chunker(), Chunker(window=1, reach=3)])
def test_result_is_independent_of_chunk_boundaries(spark, chunker):
    rng = random.Random(0)
    line_pool = [*lines(25, seed=1), "Größe 😀", "", "", " \t"]
    passages = [rng.choices(line_pool, k=rng.randint(1, 12)) for _ in range(80)]
    rows = [
        (doc_id, "\n".join(rng.choice(passages) + rng.choice(passages)[:3]))
        for doc_id in range(150)
    ]
    deduped_df = remove_repeated_chunks(make_documents_df(spark, rows), chunker)
    assert collect_sorted(
        deduped_df, "text", "n_lines_removed"
    ) == brute_force_line_dedup(rows)


def test_hash_collisions_cause_no_false_removals_with_broadcast_disabled(
    spark, monkeypatch
):
    monkeypatch.setattr(keyed, "MAX_BROADCAST_BYTES", -1)
    deduped_df = remove_repeated_chunks(
        make_documents_df(spark, make_corpus_rows()), Chunker(hash_bits=1)
    )
    assert collect_sorted(
        deduped_df, "text", "n_lines_removed"
    ) == brute_force_line_dedup(make_corpus_rows())


def test_join_fallback_gives_same_result_when_bloom_filter_is_too_small(
    spark, monkeypatch
):
    docs = make_documents_df(
        spark,
        make_corpus_rows()
        + [
            (doc_id, "\n".join(lines(900, seed=doc_id // 2))) for doc_id in (20, 21, 22)
        ],
    )
    expected = sorted(find_repeated_chunks(docs).collect())
    monkeypatch.setattr(keyed, "MAX_BROADCAST_BYTES", -1)
    monkeypatch.delattr(line_dedup, "BloomFilter")
    assert sorted(find_repeated_chunks(docs, filter_bytes=8).collect()) == expected


def test_n_lines_in_chunks_counts_only_whole_chunk_removals(spark):
    source = lines(40, seed=1)
    boundary = Chunker().boundaries([line.encode() for line in source])[3]
    cross_boundary_lines = ["own line", *source[boundary - 1 : boundary + 1]]
    texts = [
        source,
        source,
        cross_boundary_lines,
        lines(3, seed=2) + source[5:35] + lines(3, seed=3),
    ]
    rows = list(enumerate(map("\n".join, texts)))
    deduped_df = remove_repeated_chunks(make_documents_df(spark, [*rows, rows[1]]))
    *other_counts, (n_removed, n_in_chunks) = collect_sorted(
        deduped_df, "n_lines_removed", "n_lines_in_chunks"
    )
    assert (
        other_counts == [(0, 0), (40, 40), (40, 40), (2, 0)]
        and n_removed == 30
        and 20 <= n_in_chunks <= 30
    )


def test_handles_long_document_with_many_chunks(spark):
    rows = [(1, "\n".join(random.Random(0).choices(lines(20, seed=8), k=60_000)))]
    actual = collect_sorted(
        remove_repeated_chunks(make_documents_df(spark, rows)),
        "text",
        "n_lines_removed",
    )
    assert actual == brute_force_line_dedup(rows)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_chunks(make_documents_df(spark, [])).collect() == []


def test_line_dedup_query_matches_brute_force(spark, data_dir):
    rows = [(row["doc_id"], row["text"]) for row in read_documents(data_dir)]
    actual = collect_sorted(
        queries.line_deduplicated_texts(spark, data_dir),
        "text",
        "n_lines_removed",
        "n_lines_in_chunks",
    )
    assert [row[:2] for row in actual] == brute_force_line_dedup(rows)
    _, n_removed, n_in_chunks = zip(*actual)
    assert (
        all(count <= total for count, total in zip(n_in_chunks, n_removed))
        and sum(n_in_chunks) > sum(n_removed) / 2
    )
