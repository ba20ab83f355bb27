import json
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from sigwin.cli import main
from sigwin.sources.tables import read_path, read_table
from tests.building import TRACKER_COLUMNS, random_walk, window, write_tables

pytestmark = pytest.mark.usefixtures("spark")


def run(command):
    main(command.split())


def test_embed_export_and_inspect_end_to_end(spark, tiny_dir, tmp_path, out, capsys):
    recording = pa.table(
        dict(
            zip(
                TRACKER_COLUMNS,
                (
                    [1] * 40 + [2] * 10,
                    range(0, 800, 16),
                    random_walk(50),
                    random_walk(50),
                ),
            )
        )
    )
    for subject in "ab":
        (tmp_path / "tree" / subject / "tracker").mkdir(parents=True)
        pq.write_table(
            recording, tmp_path / "tree" / subject / "tracker" / "one.parquet"
        )
    options = f"--weights {tiny_dir}/model_weights.parquet --subjects b --target-hz 100 --min-valid-frames 5"
    run(f"embed --tree --input {tmp_path}/tree --output {out} {options}")
    summary = json.loads(capsys.readouterr().out)
    assert summary == json.loads(Path(out, "run_summary.json").read_text())
    assert (
        summary["outputs"]["rows_written"],
        summary["settings"]["window"]["target_hz"],
    ) == (2, 100)

    run(f"export --input {out}/embeddings --output {out}/export")
    run(f"inspect --input {out}/export/embeddings --output {out}/inspection")
    health = read_path(spark, f"{out}/inspection/health").first()
    assert (
        health.n_rows,
        health.n_columns,
        health.concat_dims,
        health.any_missing,
    ) == (2, 537, 256, False)


def test_extract_reads_text_corpora_from_folders(spark, tmp_path, out):
    files = {
        "scenes/é +1%/v_1_FreeViewing_Blank_a.csv": "LXpix,RXpix,LYpix,RYpix\r\n1,3,5,7\r\n",
        "faces/batch/train.csv": "\n".join(f"u{i},true,0,0,{i},1" for i in range(300)),
    }
    for path, text in files.items():
        (tmp_path / path).parent.mkdir(parents=True)
        (tmp_path / path).write_text(text)
    folder_options = f"--scene-folder {tmp_path}/scenes --face-folder {tmp_path}/faces"
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        run(
            f"extract --input {tmp_path} --output {out} --corpora scenes faces {folder_options}"
        )
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    scene, *faces = read_table(spark, out, "trials").orderBy("trial_id").collect()
    assert (scene.subj, scene.x, scene.y) == ("é +1%", [2], [6])
    assert [face.x for face in faces] == [[0, i] for i in range(300)]


def test_evaluate_scores_pooled_slices_of_single_corpus(spark, tiny_dir, out):
    options = "--corpora pics --rate 250 --slicing disjoint --tasks identity_pictures sex --layout 2"
    run(f"evaluate --input {tiny_dir} --output {out} {options}")
    scores = sorted(read_path(spark, f"{out}/scores").collect())
    assert [row.status for row in scores] == ["scored", "skipped"]
    assert read_path(spark, f"{out}/layout").count() == scores[0].n_trials


def test_evaluate_compares_multiple_classifiers(spark, tiny_dir, out):
    options = "--tasks identity_pictures --classifiers logistic forest --c-values 1 --depths 2"
    run(
        f"evaluate --input {tiny_dir} --output {out} --corpora pics --rate 250 {options}"
    )
    scores_df = read_path(spark, f"{out}/comparison").select(
        "classifier", "status", "best_param"
    )
    assert sorted(scores_df.collect()) == [
        ("forest", "scored", 2),
        ("logistic", "scored", 1),
    ]
    assert [
        read_path(spark, f"{out}/{name}/top_features").count()
        for name in ("forest", "logistic")
    ] == [51, 51]


def test_supervised_network_uses_configured_width(spark, tiny_dir, out):
    options = "--network --width 3 --batch-size 32 --learning-rate 0.01 --max-epochs 1"
    run(
        f"supervised --input {tiny_dir} --output {out} --task identity_pictures --rate 250 {options}"
    )
    assert read_path(spark, f"{out}/model_weights").filter(
        "tensor = 'net4.enc1.skip.weight'"
    ).first().shape == [3, 4, 1]


def test_supervised_baseline_accepts_single_signal_type(spark, tiny_dir, out):
    run(
        f"supervised --input {tiny_dir} --output {out} --task identity_pictures --rate 250 --signal-types vel"
    )
    assert read_path(spark, f"{out}/folds").count() == 5


def test_train_writes_reusable_weights(spark, tiny_dir, out):
    options = "--signal-type pos --slicing disjoint --rate 250 --steps 3 --batch-size 16 --renew-every 0"
    run(f"train --input {tiny_dir} --output {out} {options}")
    assert (
        read_path(spark, f"{out}/model_weights").filter("tensor LIKE 'pos.%'").count()
        == 124
    )


def test_stream_processes_available_data_and_stops(spark, tiny_dir, tmp_path, out):
    uploads_dir = write_tables(tmp_path / "uploads", gaze_samples=window(1, [1, -1]))
    run(
        f"stream tracking-loss --input {tiny_dir} --uploads {uploads_dir} --output {out}"
    )
    assert read_path(spark, f"{out}/current").first().valid_fraction == 0.5


def test_supervised_baseline_requires_fixed_length_signals():
    with pytest.raises(ValueError, match="viewing time must be positive"):
        run("supervised --input in --output out --task sex --viewing-time 0")


@pytest.mark.parametrize("options", ["--task mood", "--task sex --signal-types acc"])
def test_rejects_unknown_tasks_and_signal_types(options, capsys):
    with pytest.raises(SystemExit):
        run(f"supervised --input in --output out {options}")
    assert "invalid choice" in capsys.readouterr().err
