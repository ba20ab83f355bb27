import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from sigwin.runtime import materialize
from tests import brute_force
from tests.llm.corpus import (
    make_documents_df,
    collect_sorted,
    lines,
    edge_case_rows,
    generate_text,
    read_documents,
)


@pytest.fixture
def folder(tmp_path):
    pq.write_table(
        pa.table({"doc_id": [1, None], "quality": [None, 1]}),
        tmp_path / "labels.parquet",
    )
    pq.write_table(
        pa.table({"item_id": [1], "text": [generate_text(30, seed=8)]}),
        tmp_path / "benchmark.parquet",
    )
    return str(tmp_path)


def run_stages(spark, docs, data_dir):
    for _, stage in corpus_pipeline.STAGES:
        yield (docs := materialize(stage(spark, docs, data_dir)))


def test_each_stage_processes_previous_stage_output(spark, folder):
    rows = [
        (1, "\n".join(lines(30, seed=1))),
        (2, "\n".join(lines(30, seed=1))),
        (3, "\n".join(lines(9, seed=2) + lines(30, seed=1))),
        (4, generate_text(3000)),
        (5, generate_text(3000) + " more"),
        (6, f"{generate_text(50, seed=7)} {generate_text(30, seed=8)}"),
        *edge_case_rows(generate_text(40, seed=9)),
    ]
    *filtered_dfs, tokenized_df = run_stages(
        spark, make_documents_df(spark, rows), folder
    )
    assert [collect_sorted(docs, "doc_id") for docs in filtered_dfs] == [
        [1, 2, 3, 4, 5, 6, 904, 904, 905, None],
        [1, 3, 4, 5, 6, 904, 904, 905, None],
        [1, 3, 4, 6, 904, 905],
        [1, 3, 4, 904, 905],
    ]
    assert all(
        docs.columns == corpus_pipeline.DOCUMENT_COLUMNS for docs in filtered_dfs
    )
    text, n_chars = collect_sorted(filtered_dfs[-1], "text", "n_chars")[1]
    assert len(text) == n_chars < len(rows[2][1]) / 2
    assert collect_sorted(tokenized_df, "round_trips") == [True] * 5


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("quality_classifier", [904, 904, 905, None]),
        ("line_dedup", [901, 902, 903, 904, 904, 905, None]),
        ("simhash_near_dedup", [901, 904, 905]),
        ("benchmark_decontamination", [901, 902, 903]),
        ("byte_level_bpe", [901, 902, 903, 904, 904, 905, None]),
    ],
)
def test_stage_handles_edge_case_rows_and_column_name_collisions_in_isolation(
    spark, folder, name, kept
):
    result_df = dict(corpus_pipeline.STAGES)[name](
        spark,
        make_documents_df(spark, edge_case_rows(generate_text(30, seed=8))),
        folder,
    )
    assert sorted((row.doc_id for row in result_df.collect()), key=str) == kept


def test_all_stages_handle_empty_input(spark, folder):
    assert [
        docs.count() for docs in run_stages(spark, make_documents_df(spark, []), folder)
    ] == [0] * 5


def test_pipeline_drops_low_quality_and_duplicate_documents(spark, data_dir, out):
    round_trips_by_id = dict(
        corpus_pipeline.run(spark, data_dir, out)
        .select("doc_id", "round_trips")
        .collect()
    )
    texts = [
        row["text"]
        for row in read_documents(data_dir)
        if row["doc_id"] in round_trips_by_id
    ]
    assert all(round_trips_by_id.values()) and len(set(texts)) == len(texts)
    labels = brute_force.read(data_dir, "labels")
    bad_retained, good_retained = (
        [
            row["doc_id"] in round_trips_by_id
            for row in labels
            if row["quality"] == quality
        ]
        for quality in (0, 1)
    )
    assert sum(bad_retained) < 0.1 * len(bad_retained) and sum(
        good_retained
    ) > 0.8 * len(good_retained)
