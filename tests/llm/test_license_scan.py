import random
import re

import numpy as np
import pyarrow as pa
import pytest

from sigwin.llm import queries, queries_sql
from sigwin.llm.license_scan import LicenseScanner, with_licenses
from sigwin.llm.license_templates import BASE, NAME, NOTICES, TEMPLATES, LicenseTemplate
from sigwin.llm.suffix_automaton import SuffixAutomaton
from tests.comparing import assert_same_rows, run_duckdb_query
from tests.llm.corpus import (
    make_documents_df,
    collect_sorted,
    edge_case_rows,
    generate_text,
    read_documents,
    write_documents,
)

SCANNER = LicenseScanner()


def scan_licenses(text, scanner=SCANNER):
    return [
        match
        for match in scanner.scan(pa.array([text]))[0]["licenses"].as_py()
        if match["kind"] != BASE
    ]


def labels(text, scanner=SCANNER):
    return [match["label"] for match in scan_licenses(text, scanner)]


@pytest.mark.parametrize("seed", range(20))
def test_suffix_automaton_matches_brute_force_substring_search(seed):
    rng = random.Random(seed)
    sequences = [rng.choices(range(3), k=rng.randint(1, 9)) for _ in range(4)]
    stream = rng.choices([0, 1, 2, 3, -1], [9, 9, 9, 1, 1], k=80)
    restart = rng.randrange(80)
    automaton = SuffixAutomaton(sequences, 4)
    states, lengths = automaton.matching_statistics(
        np.array(stream), np.array([0, restart, 80])
    )

    def find_occurrences(pattern):
        ends = (
            (seq_id, end)
            for seq_id, seq in enumerate(sequences)
            for end in range(len(pattern), len(seq) + 1)
        )
        return [
            (seq_id, end)
            for seq_id, end in ends
            if sequences[seq_id][end - len(pattern) : end] == pattern
        ]

    full_matches = []
    for pos in range(len(stream)):
        suffixes = [
            stream[start : pos + 1]
            for start in range(restart if pos >= restart else 0, pos + 2)
        ]
        longest = next(filter(find_occurrences, suffixes))
        assert lengths[pos] == len(longest)
        assert not longest or sorted(
            automaton.occurrences(states[pos])
        ) == find_occurrences(longest)
        full_matches += [
            (pos, seq_id) for seq_id, seq in enumerate(sequences) if seq in suffixes
        ]
    assert sorted(automaton.whole_sequences(states, lengths)) == full_matches


def test_each_name_and_notice_matches_only_its_own_license():
    for label, text, kind in TEMPLATES:
        if kind != BASE:
            (match,) = scan_licenses(
                f"{generate_text(20)} {text} {generate_text(20, seed=1)}"
            )
            assert (match["label"], match["coverage"], match["first_word"]) == (
                label,
                1,
                20,
            )


@pytest.mark.parametrize("label", NOTICES)
def test_edited_notice_in_comment_is_chained_into_one_span(label):
    words = NOTICES[label].split()
    # The copyright holder is fictional.
    words[8:9], words[-7:-6] = "Örnek Yazılım Ltd. and its staff".split(), []
    text = "ünï 😀\n# " + "\n# ".join(
        " ".join(words[start : start + 7]) for start in range(0, len(words), 7)
    )
    (match,) = scan_licenses(text)
    assert (
        match["label"] == label
        and 0.8 < match["coverage"] < 1
        and match["template_start"] == 0
    )
    assert text[match["start"] : match["end"]] == text[8:].rstrip("./:")


def test_chaining_enforces_order_max_gap_and_min_coverage():
    words = [f"w{i}" for i in range(30)]
    scanner = LicenseScanner([LicenseTemplate("own", " ".join(words))], max_gap=5)
    first, second, third = (
        " ".join(words[start : start + 10]) for start in (0, 10, 20)
    )
    (match,) = scan_licenses(f"{first} a b c d e {third}", scanner)
    assert (match["end_word"], match["template_end"], match["coverage"]) == (
        25,
        30,
        20 / 30,
    )
    for text in (
        first,
        f"{first} a b c d e f {third}",
        f"{third} {second} {first}",
        f"{first} {first}",
    ):
        assert labels(text, scanner) == []
    assert labels(" ".join(words * 3), scanner) == ["own"] * 3
    cross_document_result = scanner.scan(pa.array([first, "", second]))
    assert cross_document_result.field("licenses").to_pylist() == [[], [], []]


def test_ties_resolve_to_first_template_and_invalid_templates_are_rejected():
    duplicates = [
        LicenseTemplate("b", "own terms", NAME),
        LicenseTemplate("a", "Own Terms", NAME),
        LicenseTemplate("b", "own terms", NAME),
    ]
    assert labels("OWN, terms", LicenseScanner(duplicates)) == ["b"]
    for templates in (
        [],
        [LicenseTemplate("empty", " ... ")],
        [LicenseTemplate("huge", "word " * 250_001)],
    ):
        with pytest.raises(ValueError, match="Every template needs a word"):
            LicenseScanner(templates)


def test_fully_scans_edge_case_rows_and_text_with_many_licenses(spark):
    rows = [
        (1, "MIT license. " * 30_000),
        *edge_case_rows("Released under the MIT License."),
    ]
    scanned_df = with_licenses(make_documents_df(spark, rows))
    assert collect_sorted(scanned_df, "n_words") == [60_000, 0, 0, 0, 5, 5, 60_005, 5]
    starts = [
        [match.first_word for match in matches]
        for matches in collect_sorted(scanned_df, "licenses")
    ]
    assert starts == [list(range(0, 60_000, 2)), [], [], [], [3], [3], [60_003], [3]]
    assert set(collect_sorted(scanned_df, "score")) == {"extra"}
    assert with_licenses(make_documents_df(spark, [])).collect() == []


def assert_report_matches_sql(spark, input_dir):
    expected = run_duckdb_query(queries_sql.LICENSE_FAMILY_MENTIONS, input_dir)
    report = queries.license_report(spark, input_dir).toArrow()
    assert_same_rows(report.select(list(expected[0])).to_pylist(), expected)
    return {row["doc_id"]: row for row in report.to_pylist()}


def test_license_families_match_within_longer_names_on_word_boundaries(spark, tmp_path):
    texts = [
        "GNU Lesser General\nPublic_LICENSE, version 3; apache-license mit license",
        "submit license, mit licenses, mit license, “MIT License”, MİT license, general public",
        NOTICES["agpl-3.0"],
    ]
    input_dir = write_documents(
        spark, tmp_path, [*enumerate(texts), *edge_case_rows("mit license")]
    )
    report = assert_report_matches_sql(spark, input_dir)
    assert [
        (report[doc_id]["labels"], report[doc_id]["score"]) for doc_id in (0, 1, 2, 901)
    ] == [
        ("apache,gpl,lgpl-3.0,mit", 1),
        ("", 0),
        ("agpl-3.0,gpl", 1),
        ("", 0),
    ]


def test_license_report_labels_exactly_the_documents_with_license_lines(
    spark, data_dir
):
    report = assert_report_matches_sql(spark, data_dir)
    license_pattern = re.compile(
        r"(MIT|Apache|General Public) License|CC BY-NC 4\.0|All rights reserved"
    )
    for row in read_documents(data_dir):
        text = row["text"] or ""
        actual_labels = report[row["doc_id"]]["labels"]
        assert bool(actual_labels) == bool(license_pattern.search(text))
        assert ("cc-by-nc-4.0" in actual_labels) == ("CC BY-NC 4.0" in text)
