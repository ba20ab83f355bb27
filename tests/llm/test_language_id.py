import zlib
from itertools import pairwise, product

import numpy as np
import pytest

from sigwin.llm import queries
from sigwin.llm.language_id import viterbi_decode, fit_language_model, with_languages
from sigwin.runtime import create_small_dataframe
from tests.llm.corpus import (
    make_documents_df,
    collect_sorted,
    edge_case_rows,
    generate_text,
    read_documents,
)

SYLLABLES = {
    "de": "sch ung ei ch keit ü ver zu",
    "ru": "по ст на ов ен ра",
    "zh": "中 国 人 大 学 生",
}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (lang, generate_text(900, 1, syllables))
        for lang, syllables in SYLLABLES.items()
    ]
    rows += [
        ("en", generate_text(900)),
        (None, generate_text(50)),
        ("en", None),
        ("xx", "123"),
    ]
    return fit_language_model(
        create_small_dataframe(spark, rows, "lang string, text string")
    )


def test_viterbi_matches_exhaustive_search():
    lengths = np.array([3, 0, 6, 1, 6, 4])
    scores = np.random.default_rng(0).normal(0, 2, (3, lengths.sum()))
    labels = viterbi_decode(scores, lengths, penalty=1.5)
    for start, stop in pairwise(np.cumsum([0, *lengths])):

        def score_path(path):
            n_switches = sum(prev != curr for prev, curr in pairwise(path))
            return (
                sum(scores[label, step] for step, label in enumerate(path, start))
                - 1.5 * n_switches
            )

        assert tuple(labels[start:stop]) == max(
            product(range(3), repeat=stop - start), key=score_path
        )


def test_splits_mixed_language_text_into_spans_but_ignores_loanwords(spark, model):
    english = f"İ😀 {generate_text(60, 2)} "
    german = generate_text(30, 2, SYLLABLES["de"]) + " "
    russian = "Жук"
    rows = [
        (1, english + german + russian),
        (2, f"{english} schüzu {english}"),
        (3, "漢字。"),
    ]
    mixed, loanword, unseen = collect_sorted(
        with_languages(make_documents_df(spark, rows), model),
        "lang_pred",
        "score",
        "lang_spans",
    )
    english_end = len(english)
    german_end = len(english + german)
    assert mixed[0] == "en" and 0.5 < mixed[1] < 0.8
    assert mixed[2] == [
        ("en", 0, english_end),
        ("de", english_end, german_end),
        ("ru", german_end, german_end + 3),
    ]
    assert loanword == ("en", 1, [("en", 0, len(rows[1][1]))])
    assert unseen[0] == "zh"


def test_assigns_language_codes_to_edge_case_rows(spark, model):
    assert model.languages == ["de", "en", "ru", "zh"]
    rows = [(1, "12 € ́"), (2, "שלום"), *edge_case_rows(generate_text(20, 3))]
    preds = collect_sorted(
        with_languages(make_documents_df(spark, rows), model), "lang_pred", "score"
    )
    assert preds[0] == ("und", 0) and preds[1][0] in model.languages
    assert preds[2:] == [("und", 0)] * 3 + [("en", 1)] * 4


def test_model_fit_on_empty_input_predicts_undetermined(spark):
    empty_model = fit_language_model(make_documents_df(spark, []))
    assert collect_sorted(
        with_languages(make_documents_df(spark, [(1, "word")]), empty_model),
        "lang_pred",
    ) == ["und"]
    assert with_languages(make_documents_df(spark, []), empty_model).collect() == []


def test_accuracy_on_held_out_documents(spark, data_dir):
    rows = read_documents(data_dir)
    preds = collect_sorted(
        queries.language_predictions(spark, data_dir), "held_out", "lang_pred", "score"
    )
    assert [held_out for held_out, *_ in preds] == [
        zlib.crc32(b"%d" % row["doc_id"]) % 4 == 2 for row in rows
    ]
    assert all(0 <= score <= 1 for *_, score in preds)
    eval_set = [
        (row, lang)
        for row, (held_out, lang, _) in zip(rows, preds)
        if held_out and row["lang"] and row["text"]
    ]
    assert np.mean([row["lang"] == lang for row, lang in eval_set]) > 0.97
