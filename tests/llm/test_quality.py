import zlib

import numpy as np
import pytest
from pyspark.sql.functions import expr

from sigwin.llm import queries
from sigwin.llm.quality import fit_quality_model, with_quality
from sigwin.sources.tables import read_table
from tests import brute_force
from tests.llm.corpus import (
    make_documents_df,
    collect_sorted,
    edge_case_rows,
    generate_text,
)


def corrupt_text(text, variant):
    """Corrupt the text to create a synthetic low-quality example."""
    words = text.split()
    return [
        "$$$ ".join(words),
        "!! ".join(words).upper(),
        " ".join(words[:1] * len(words)),
    ][variant % 3]


@pytest.mark.parametrize("n_good", [200, 340])
def test_estimates_prior_and_detects_low_quality_without_negative_labels(spark, n_good):
    texts = [generate_text(40 + 7 * seed % 200, seed) for seed in range(400)]
    docs = make_documents_df(
        spark,
        [
            (doc_id, text if doc_id < n_good else corrupt_text(text, doc_id))
            for doc_id, text in enumerate(texts)
        ],
    )
    model = fit_quality_model(
        docs, docs.filter(f"doc_id < {n_good} AND doc_id % 2 = 0"), max_examples=300
    )
    assert model.prior == pytest.approx(n_good / 400, abs=0.05)
    accepted = np.array(collect_sorted(with_quality(docs, model), "score")) >= 0.5
    assert np.mean(accepted == (np.arange(400) < n_good)) > 0.98


def test_fits_and_scores_edge_case_rows(spark):
    docs = make_documents_df(spark, edge_case_rows(generate_text(50)))
    scores = collect_sorted(
        with_quality(docs, fit_quality_model(docs, docs.filter("length(text) > 9"))),
        "score",
    )
    assert (
        scores[:3] == [0, 0, 0]
        and scores[3] == scores[4] == scores[6]
        and min(scores[3:]) > 0.5
    )


def test_score_is_neutral_without_trusted_documents(spark):
    docs = make_documents_df(spark, [(1, "word"), (2, "")])
    empty_df = make_documents_df(spark, [])
    assert collect_sorted(
        with_quality(docs, fit_quality_model(docs, empty_df)), "score"
    ) == [0.5, 0]
    assert with_quality(empty_df, fit_quality_model(empty_df, docs)).collect() == []


def test_predicts_held_out_labels(spark, data_dir):
    predictions_by_id = {
        row.doc_id: row for row in queries.quality_scores(spark, data_dir).collect()
    }
    assert all(
        row.held_out == (zlib.crc32(b"%d" % doc_id) % 3 == 1)
        for doc_id, row in predictions_by_id.items()
    )
    for quality in (0, 1):
        class_rows = [
            predictions_by_id[row["doc_id"]]
            for row in brute_force.read(data_dir, "labels")
            if row["quality"] == quality
        ]
        assert (
            np.mean([row.predicted == quality for row in class_rows if row.held_out])
            > 0.9
        )


def test_model_is_independent_of_held_out_labels_and_partitioning(spark, tiny_dir):
    docs = read_table(spark, tiny_dir, "documents")
    labels = read_table(spark, tiny_dir, "labels")
    flipped_labels = labels.withColumn(
        "quality", expr("if(crc32(string(doc_id)) % 3 = 1, 1 - quality, quality)")
    )
    baseline_model, perturbed_model = (
        queries.fit_quality_model_from_labels(*inputs)
        for inputs in ((docs, labels), (docs.repartition(3), flipped_labels))
    )
    np.testing.assert_array_equal(baseline_model.weights, perturbed_model.weights)
