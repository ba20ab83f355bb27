import random
from functools import reduce
from operator import xor

import numpy as np
import pytest
import xxhash

from sigwin.llm import queries
from sigwin.llm.components import connected_components
from sigwin.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    link_near_fingerprints,
)
from sigwin.runtime import create_small_dataframe
from tests.llm.corpus import (
    make_documents_df,
    collect_sorted,
    edge_case_rows,
    generate_text,
    read_documents,
)


def fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64(shingle, seed=42).intdigest() for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def pairs_within_hamming_distance(fingerprints, max_distance):
    fingerprints = np.array(fingerprints, np.uint64)
    return np.argwhere(
        np.tril(
            np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance, -1
        )
    ).tolist()


def smallest_reachable(n_nodes, edges):
    roots = list(range(n_nodes))
    for src, dst in edges:
        low, high = sorted((roots[src], roots[dst]))
        roots = [low if root == high else root for root in roots]
    return roots


@pytest.mark.parametrize(
    ("distance", "max_residents"), [(2, 512), (2, 2), (3, 4), (0, 512)]
)
def test_links_each_pair_within_hamming_distance_exactly_once(
    spark, distance, max_residents
):
    rng = random.Random(distance)
    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(3))]
    bit_flips = [
        [1 << bit for bit in rng.sample(range(64), rng.randint(0, 3))]
        for _ in range(150)
    ]
    fingerprints = list(
        {reduce(xor, bits, centre) for centre in centres for bits in bit_flips}
    )
    signed = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    rows = link_near_fingerprints(
        create_small_dataframe(spark, zip(signed), "fingerprint long"),
        distance,
        max_residents,
    ).collect()
    actual = [
        sorted((row.fingerprint, neighbour))
        for row in rows
        for neighbour in row.neighbours
    ]
    assert sorted(actual) == sorted(
        sorted((signed[a], signed[b]))
        for a, b in pairs_within_hamming_distance(fingerprints, distance)
    )


def test_merges_connected_components_across_partitions(spark):
    nodes = random.Random(0).sample(range(60), 60)
    edges = [
        *zip(nodes[:39], nodes[1:40]),
        *((nodes[59], leaf) for leaf in nodes[40:58]),
    ]
    edges_df = create_small_dataframe(
        spark, [(src, [dst]) for src, dst in edges], "node long, others array<long>"
    )
    component_by_node = dict(
        connected_components(edges_df.repartition(4), links_per_task=15).collect()
    )
    assert [
        component_by_node.get(node, node) for node in range(60)
    ] == smallest_reachable(60, edges)


def make_corpus_rows():
    return [
        (1, generate_text(3000)),
        (2, generate_text(3000) + " more"),
        (3, "Two Words"),
        (4, "TWO\nwords"),
        *edge_case_rows(generate_text(20, 1)),
    ]


def test_groups_near_duplicates_including_edge_case_rows(spark):
    actual = collect_sorted(
        find_near_duplicate_groups(make_documents_df(spark, make_corpus_rows())),
        "fingerprint",
        "component_id",
    )
    assert [component_id for _, component_id in actual] == [
        1,
        1,
        3,
        3,
        901,
        901,
        901,
        904,
        904,
        905,
        904,
    ]
    assert sorted(value % 2**64 for value, _ in actual) == sorted(
        fingerprint(text) for _, text in make_corpus_rows()
    )


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    docs = make_documents_df(spark, [*make_corpus_rows(), (None, generate_text(20, 2))])
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert collect_sorted(deduped_df, "doc_id", "fingerprint") == [
        (doc_id, "extra") for doc_id in (1, 3, 901, 904, 905, None)
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(make_documents_df(spark, [])).collect() == []


def test_near_duplicate_query_matches_brute_force(spark, data_dir):
    rows = read_documents(data_dir)
    fingerprints = [fingerprint(row["text"]) for row in rows]
    roots = smallest_reachable(
        len(rows), pairs_within_hamming_distance(fingerprints, 2)
    )
    actual = collect_sorted(
        queries.near_duplicate_components(spark, data_dir),
        "fingerprint",
        "component_id",
    )
    assert actual == [
        (f"{value:016x}", rows[root]["doc_id"])
        for value, root in zip(fingerprints, roots)
    ]
