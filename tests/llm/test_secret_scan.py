"""Tests for secret scanning. All credentials are synthetic."""

import random
import re
import string
from hashlib import sha256

from pyspark.sql.functions import least, lit

from sigwin.llm import queries
from sigwin.llm.secret_scan import with_secrets
from tests.llm.corpus import (
    make_documents_df,
    collect_sorted,
    edge_case_rows,
    read_documents,
)

BASE_RULES = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 18),
    ("hex", r"[0-9a-f]+", 0, 16),
]


def base_spans(text):
    spans = [
        (kind, *m.span())
        for kind, pattern, group, min_length in BASE_RULES
        for m in re.finditer(pattern, text)
        if len(m[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def random_key(seed, length=36):
    return "".join(
        random.Random(seed).choices(string.ascii_letters + string.digits, k=length)
    )


def scan_secrets(docs):
    return collect_sorted(
        with_secrets(docs, repository="doc_id", owner="source"), "secrets"
    )


def test_base_spans_match_regex_reference_with_code_point_offsets(spark):
    rng = random.Random(0)
    fragments = [
        *"=:\"' \n😀éſ",
        "token=",
        "SECRET",
        "Api_Key :",
        "passwd",
        "AKIA",
        "0123456789",
        "abcdef12",
        "QRSTUVW",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 30))) for _ in range(1500)]
    actual = scan_secrets(make_documents_df(spark, enumerate(texts)))
    assert [
        [(s.kind, s.start, s.end) for s in spans if s.base] for spans in actual
    ] == list(map(base_spans, texts))


def test_owner_count_distinguishes_copied_examples_from_live_credentials(spark):
    example_text = f"token={random_key(1)} ghp_{random_key(2)}"
    live_text = f"token={random_key(3)} ghp_{random_key(4)}"
    texts = [*[example_text] * 3, *[live_text] * 12, "password = 'your_password_1'"]
    actual = scan_secrets(
        make_documents_df(spark, enumerate(texts)).withColumn(
            "source", least("doc_id", lit(3))
        )
    )
    summaries = [
        [(s.kind, s.verdict, s.n_repositories, s.n_owners) for s in spans]
        for spans in actual
    ]
    assert summaries[:3] == [[("assign", "example", 3, 3)]] * 3
    assert (
        summaries[3:15]
        == [[("assign", "live", 12, 1), ("service_token", "live", 12, 1)]] * 12
    )
    assert summaries[15] == [("assign", "placeholder", 1, 1)]


def test_detects_secret_types_beyond_base_rules(spark):
    texts_by_kind = {
        "chat_token": f"xoxb-{random_key(1)}",
        "maps_key": f"AIza{random_key(2, 35)}",
        "web_token": f"eyJ{random_key(3)}.eyJ{random_key(4)}.{random_key(5)}",
        "url_password": f"db://user:{random_key(6)}@example.com",
        "private_key": f"-----BEGIN PRIVATE KEY-----\n{random_key(7, 64)}\n-----END PRIVATE KEY-----",
    }
    actual = scan_secrets(make_documents_df(spark, enumerate(texts_by_kind.values())))
    assert [span.kind for spans in actual for span in spans] == list(texts_by_kind)


def test_scans_edge_case_rows(spark):
    actual = scan_secrets(
        make_documents_df(spark, edge_case_rows(f"secret: {random_key(1)}"))
    )
    assert [
        [(s.end - s.start, s.n_repositories, s.n_owners) for s in spans]
        for spans in actual
    ] == [
        *[[]] * 3,
        *[[(44, 3, 1)]] * 4,
    ]
    assert scan_secrets(make_documents_df(spark, [])) == []


def test_handles_long_document_with_many_secrets(spark):
    text = " ".join(sha256(str(i).encode()).hexdigest() for i in range(20_000))
    (spans,) = scan_secrets(make_documents_df(spark, [(1, text)]))
    assert [(span.kind, span.start, span.end) for span in spans] == base_spans(text)


def test_secret_report_matches_reference_spans(spark, data_dir):
    actual = sorted(queries.secret_report(spark, data_dir).collect())
    for row, document in zip(actual, read_documents(data_dir), strict=True):
        spans = base_spans(document["text"] or "")
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = [sum(span[0] == kind for span in spans) for kind, *_ in BASE_RULES]
        assert row[1:6] == (
            *counts,
            sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        )
