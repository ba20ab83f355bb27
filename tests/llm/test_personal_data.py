"""Tests for PII detection and redaction. All names, numbers and addresses are synthetic."""

import random
import re
from hashlib import sha256
from itertools import product

import numpy as np
import pytest

from sigwin.llm import queries
from sigwin.llm.personal_data import (
    estimate_reliabilities,
    fit_personal_data_model,
    with_personal_data,
)
from tests.llm.corpus import (
    make_documents_df,
    collect_sorted,
    edge_case_rows,
    read_documents,
)


def is_card(value):
    digits = [int(char) for char in reversed(value) if char.isdigit()]
    luhn_sum = sum(sum(map(int, str(digit << i % 2))) for i, digit in enumerate(digits))
    return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0


BASE_RULES = [
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    (
        "ip",
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    ("card", r"[0-9]([\x20-]?[0-9])+", is_card),
    (
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 10 <= sum(map(str.isdigit, value)) <= 15,
    ),
]


def base_spans(text):
    spans = [
        (kind, *m.span())
        for kind, pattern, is_valid in BASE_RULES
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def detect_personal_data(spark, rows):
    docs = make_documents_df(spark, rows)
    return with_personal_data(docs, fit_personal_data_model(docs))


def test_estimates_labeler_reliabilities_without_ground_truth():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.85, 0.7, 0.55])
    true_labels = rng.choice([-1, 1], (40_000, 1))
    votes = np.where(
        rng.random((40_000, 4)) < accuracies, true_labels, -true_labels
    ) * (rng.random((40_000, 4)) < 0.7)
    estimated = estimate_reliabilities(
        *np.unique(votes, axis=0, return_counts=True), np.full(4, 0.8)
    )
    assert estimated == pytest.approx(accuracies, abs=0.02)


def test_base_spans_match_regex_reference_regardless_of_votes(spark):
    rng = random.Random(0)
    fragments = [
        *"@@..+- 😀(a19",
        "a@b.co",
        "1.2.3.4",
        "256",
        "0000",
        "4111 1111 1111 1111",
        "+44 20 7946 0958",
        "version ",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 12))) for _ in range(1500)]
    actual = collect_sorted(
        detect_personal_data(spark, enumerate(texts)), "personal_data"
    )
    assert [[span[:3] for span in spans if span.base] for spans in actual] == list(
        map(base_spans, texts)
    )


def test_model_redacts_pii_missed_by_base_rules_without_false_positives(spark):
    expected = {
        "so Dear Anna Schmidt, hello": "so Dear [NAME], hello",
        "write to jo.doe [at] example [dot] org": "write to [EMAIL]",
        "call (202) 555-0143 or a@example.com": "call [PHONE] or [EMAIL]",
        "iban DE89 3704 0044 0532 0130 00": "iban [IBAN]",
        "born 03/04/1985, lives at 12 Elm Street": "born [BIRTH_DATE], lives at [ADDRESS]",
        "ssn 219-09-9999": "ssn [SSN]",
    }
    hard_negatives = [
        "order 4111111111111112",
        "the General Public License",
        "on 03/04/1985",
        "Buy Buy Buy",
        "9.9.9.999",
    ]
    expected |= dict(zip(hard_negatives, hard_negatives))
    docs = make_documents_df(spark, enumerate(expected))
    assert (
        dict(
            docs.select(
                "text", fit_personal_data_model(docs).redacted("text")
            ).collect()
        )
        == expected
    )


def test_classifier_labels_spans_when_all_labelers_abstain(spark):
    labeled_texts = [
        f"phone hotline 555 {number:04d} today, serial lot 555 {number:04d} boxed"
        for number in range(100, 200)
    ]
    unlabeled_text = "hotline 555 0142 today, and then that other lot 555 0142 boxed"
    spans = collect_sorted(
        detect_personal_data(spark, enumerate([unlabeled_text, *labeled_texts])),
        "personal_data",
    )[0]
    assert [span[:4] for span in spans] == [("phone", 8, 16, False)]


def test_redacts_unknown_names_and_addresses_injected_into_corpus_in_four_languages(
    spark, data_dir
):
    names = [
        "Priya Raman",
        "Oliver Bennett",
        "Torben Quandt",
        "Maëlle Kerouan",
        "Ximena Olazábal",
        "Chidi Okonkwo",
    ]
    addresses_by_template = {
        "Dear {}, we ship to {} today.": ["48 Larkspur Hollow Road", "7 Quince Lane"],
        "Sehr geehrte Frau {}, Ihr Paket liegt in {} bereit.": [
            "Birkenstraße 12",
            "Leipziger Platz 3a",
        ],
        "Bonjour Monsieur {}, le colis attend au {} demain.": [
            "12 rue de la Paix",
            "5, avenue Victor Hugo",
        ],
        "Estimada Señora {}, el paquete va a {} mañana.": [
            "Calle de Alcalá 45",
            "avenida Diagonal, 211",
        ],
    }
    expected = {
        template.format(name, address): template.format("[NAME]", "[ADDRESS]")
        for template, addresses in addresses_by_template.items()
        for name, address in product(names, addresses)
    }
    texts = [row["text"] or "" for row in read_documents(data_dir)]
    docs = make_documents_df(spark, enumerate([*expected, *texts]))
    redacted = dict(
        docs.select("text", fit_personal_data_model(docs).redacted("text")).collect()
    )
    assert {text: redacted[text] for text in expected} == expected
    assert all(redacted[text] == text for text in texts if not base_spans(text))


def test_scans_edge_case_rows_and_very_long_tokens(spark):
    rows = [
        (1, "@ " + "a" * 300_000),
        (2, "7" * 300_000 + ".1.1.1"),
        *edge_case_rows("a@example.com"),
    ]
    assert list(
        map(len, collect_sorted(detect_personal_data(spark, rows), "personal_data"))
    ) == [0, 0, 0, 0, 0, 1, 1, 1, 1]
    assert detect_personal_data(spark, []).collect() == []


def test_personal_data_report_matches_reference_spans_without_false_positives(
    spark, data_dir
):
    actual = sorted(queries.personal_data_report(spark, data_dir).collect())
    for row, document in zip(actual, read_documents(data_dir), strict=True):
        spans = base_spans(document["text"] or "")
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = [sum(span[0] == kind for span in spans) for kind, *_ in BASE_RULES]
        assert row[1:] == (
            *counts,
            sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        )
