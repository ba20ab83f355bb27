"""The command line: ``python -m sigwin <command> --help`` tells how to run each job."""

import argparse
import json
import logging
import posixpath
from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit
from pyspark.sql.types import StructType

from sigwin.jobs import (
    archive,
    autoencoder,
    evaluation,
    ingestion,
    inspection,
    trial_stores,
    window_embeddings,
)
from sigwin.jobs.comparison import compare_classifiers, report_comparison
from sigwin.jobs.supervised_network import cross_validate_network
from sigwin.learning.classifiers import ALL, CLASSIFIERS, find_classifiers
from sigwin.learning.cross_validation import Classifier
from sigwin.learning.fold_training import NetworkSettings
from sigwin.learning.full_svm import FullLinearSvm
from sigwin.learning.initialization import LayerWidths
from sigwin.learning.layout import LayoutSettings
from sigwin.learning.network import Architecture, Encoder
from sigwin.learning.svm import LinearSvm
from sigwin.learning.training import DECODER_DROPOUT, TrainingSettings
from sigwin.operators import encoding
from sigwin.operators.quality import WindowSettings
from sigwin.operators.slicing import SLICE_STEPS, SliceSettings
from sigwin.operators.tasks import TASKS, get_tasks
from sigwin.operators.trial_cleaning import SIGNAL_CHANNELS, TrialSettings
from sigwin.plans.trials import load_screened_trials, stored_slices
from sigwin.runtime import build_session
from sigwin.schemas import TABLE_SCHEMAS
from sigwin.sinks.reports import quarantine, read_report, write_reports
from sigwin.sources.corpora import CorpusRequest
from sigwin.sources.extractors import CORPUS_READERS
from sigwin.sources.raw_folders import read_face_folder, read_scene_folder
from sigwin.sources.recording_tree import list_tree, read_samples
from sigwin.sources.recordings import parse_subjects
from sigwin.sources.tables import read_path, read_signals, read_table
from sigwin.sources.weights import load_encoders, load_tensors
from sigwin.streaming import monitors, scenes
from sigwin.streaming.embeddings import start_embedding_stream
from sigwin.streaming.uploads import read_uploads

Arguments = argparse.Namespace

MAX_DISPLAY_ROWS = 50


def _show_reports(spark: SparkSession, output_dir: str, *reports: str) -> None:
    for name in reports:
        print(f"{name}:")
        read_report(spark, output_dir, name).show(MAX_DISPLAY_ROWS, truncate=False)


def _build_encoders(
    spark: SparkSession, args: Arguments, signals: Sequence[str] = ("pos", "vel")
) -> dict[str, Encoder]:
    models = {signal: getattr(args, f"model_{signal}") for signal in signals}
    return load_encoders(
        _load_weight_tables(spark, args),
        Architecture(args.heads, args.causal),
        **models,
    )


def _load_weight_tables(spark: SparkSession, args: Arguments) -> DataFrame:
    tables = [read_path(spark, path) for path in args.weights] or [
        read_table(spark, args.input, "model_weights")
    ]
    return reduce(DataFrame.unionByName, tables)


def _build_run_options(args: Arguments) -> window_embeddings.RunOptions:
    return window_embeddings.RunOptions(
        window=WindowSettings(
            args.target_hz,
            args.window_seconds,
            args.max_invalid_frames,
            args.min_valid_fraction,
            args.min_valid_frames,
        ),
        models={"pos": args.model_pos, "vel": args.model_vel},
        subjects=parse_subjects(args.subjects),
        max_files_per_subject=args.max_files_per_subject,
        max_windows_per_file=args.max_windows_per_file,
        include_z_concat=args.include_z_concat,
        strict=args.strict,
    )


def ingest(spark: SparkSession, args: Arguments) -> None:
    """Read a folder tree of recordings into the tables gaze_samples and recording_files."""
    ingestion.ingest_tree(spark, args.input, args.output, args.strict).show(
        MAX_DISPLAY_ROWS, truncate=False
    )
    _show_reports(spark, args.output, "refused_files")


def embed(spark: SparkSession, args: Arguments) -> None:
    """Embed every good window of the recordings, or refresh the stored embeddings with samples that came later."""
    encoders = _build_encoders(spark, args)
    options = _build_run_options(args)
    if args.tree:
        listing = list_tree(spark, args.input)
        samples = read_samples(
            args.input, window_embeddings.select_files_in_scope(listing, options)
        )
    else:
        samples, listing = (
            read_table(spark, args.input, name)
            for name in ("gaze_samples", "recording_files")
        )
    if args.since:
        arrived = samples.filter(
            col("received_at") >= lit(args.since).cast("timestamp_ntz")
        )
        summary = window_embeddings.refresh_embeddings(
            samples, arrived, listing, encoders, args.output, options
        )
    else:
        plan = window_embeddings.plan_run(samples, listing, options)
        summary = window_embeddings.build_embeddings(plan, encoders, args.output)
    print(json.dumps(summary, indent=2))


def merge(spark: SparkSession, args: Arguments) -> None:
    """Upsert the rows of embedding runs into one table with a single row per window."""
    archive.merge_runs(read_path(spark, args.input), args.output)


def export(spark: SparkSession, args: Arguments) -> None:
    """Write an embedding table as ordered Parquet files with both vectors joined."""
    print(archive.export_concat(read_path(spark, args.input), args.output))


def inspect(spark: SparkSession, args: Arguments) -> None:
    """Report on the health of an embedding table, with the summary of the run that wrote it if there is one."""
    if summary := window_embeddings.read_summary(
        spark, posixpath.dirname(args.input.rstrip("/")) or "."
    ):
        print(json.dumps(summary, indent=2))
    inspection.inspect_table(read_path(spark, args.input), args.output).show(
        vertical=True
    )
    _show_reports(spark, args.output, "metadata_columns", "rows_per_subject")


def probe(spark: SparkSession, args: Arguments) -> None:
    """Score how strongly each label shows in an embedding table's principal plane."""
    inspection.probe_table(read_path(spark, args.input), args.output)
    _show_reports(spark, args.output, "principal_plane", "probe_summary")


def extract(spark: SparkSession, args: Arguments) -> None:
    """Extract the raw corpora into the table trials; corpora that were extracted before are reused."""

    def raw_table(name: str) -> DataFrame:
        if name == "scene_files" and args.scene_folder:
            return read_scene_folder(spark, args.scene_folder)
        if name == "face_lines" and args.face_folder:
            return read_face_folder(spark, args.face_folder)
        return read_signals(spark, args.input, name)

    readers = {name: CORPUS_READERS[name] for name in args.corpora}
    trials = trial_stores.cache_trials(spark, raw_table, args.output, readers)
    write_reports(
        args.output, trials=trial_stores.with_trial_ids(trials, list(CORPUS_READERS))
    )
    trials.groupBy("corpus").count().show()


def slices(spark: SparkSession, args: Arguments) -> None:
    """Cut whole trials into two-second slices and store them; corpora that are already there are reused."""
    settings = SliceSettings(args.signal_type, args.slicing, args.rate)
    stored_slices(spark, args.input, settings, args.output, args.corpora).groupBy(
        "corpus"
    ).count().show()


def _load_prepared_trials(
    spark: SparkSession, args: Arguments, settings: TrialSettings
) -> DataFrame:
    screened = load_screened_trials(
        spark,
        args.input,
        settings,
        CorpusRequest(args.corpora, args.rate, args.extra_corpus),
    )
    return quarantine(screened, ["trial_id", "corpus"], args.output)


def _resolve_classifiers(args: Arguments) -> dict[str, Classifier]:
    c_values = tuple(args.c_values)
    max_rows = args.max_training_rows
    tuned = {
        "svm_linear": (
            LinearSvm(c_values, max_rows) if max_rows else FullLinearSvm(c_values)
        ),
        "logistic": replace(CLASSIFIERS["logistic"], settings=c_values),
        "forest": replace(CLASSIFIERS["forest"], settings=tuple(args.depths)),
    }
    return find_classifiers(*args.classifiers, known={**CLASSIFIERS, **tuned})


def evaluate(spark: SparkSession, args: Arguments) -> None:
    """Score the trials' vectors, from encoders or principal components, on the classification tasks."""
    settings = TrialSettings(
        args.rate, None if args.slicing else args.viewing_time or None
    )
    prepared = _load_prepared_trials(spark, args, settings)
    if args.pca_components:
        represented = encoding.add_pca_features(
            prepared, args.signal_types, settings, args.pca_components
        )
        groups = {"pca": range(args.pca_components)}
    else:
        encoders = _build_encoders(spark, args, args.signal_types)
        groups = encoding.feature_groups(encoders)
        if args.slicing:
            represented = encoding.encode_sliced_trials(
                prepared, encoders, args.slicing, args.rate
            )
        else:
            represented = encoding.encode_trials(prepared, encoders, settings)
    participants = read_table(spark, args.input, "participants")
    tasks = get_tasks(*args.tasks)
    results = compare_classifiers(
        represented, participants, _resolve_classifiers(args), tasks
    )
    for name, result in results.items():
        folder = f"{args.output}/{name}" if len(results) > 1 else args.output
        evaluation.report_evaluation(result, groups, folder)
    if args.layout:
        evaluation.report_tsne_projection(
            result.examples, args.output, LayoutSettings(iterations=args.layout)
        )
    if len(results) > 1:
        report_comparison(results, args.output)
        _show_reports(spark, args.output, "comparison", "held_out_comparison")
    else:
        _show_reports(
            spark, args.output, "scores", "held_out_accuracy", "feature_groups"
        )


def supervised(spark: SparkSession, args: Arguments) -> None:
    """Learn a task straight from the signals, and measure it by cross-validation or on its held-out trials."""
    if args.holdout and args.network:
        raise ValueError(
            "A network needs folds to stop early, so --network does not go with --holdout."
        )
    prepared = _load_prepared_trials(
        spark, args, TrialSettings(args.rate, args.viewing_time)
    )
    problem = (
        prepared,
        read_table(spark, args.input, "participants"),
        TASKS[args.task],
        args.signal_types,
    )
    if args.holdout:
        write_reports(
            args.output, predictions=evaluation.run_supervised_holdout(*problem)
        )
        read_report(spark, args.output, "predictions").groupBy(
            "test_accuracy"
        ).count().show()
    elif args.network:
        options = (
            args.width,
            args.learning_rate,
            args.batch_size,
            args.max_epochs,
            args.patience,
            args.seed,
        )
        write_reports(
            args.output,
            networks=cross_validate_network(
                *problem, args.output, NetworkSettings(*options)
            ),
        )
        _show_reports(spark, args.output, "epochs", "network_accuracy")
    else:
        write_reports(
            args.output,
            predictions=evaluation.run_supervised_cross_validation(
                *problem, args.output
            ),
        )
        _show_reports(spark, args.output, "folds")


def train(spark: SparkSession, args: Arguments) -> None:
    """Train an autoencoder on slices, going on from the output folder's last checkpoint if there is one."""
    signal = args.signal_type
    architecture = Architecture(args.heads, args.causal)
    slicing = SliceSettings(signal, args.slicing, args.rate)
    settings = TrainingSettings(
        args.learning_rate,
        args.batch_size,
        DECODER_DROPOUT[signal],
        args.seed,
        args.renew_every,
        architecture,
    )
    if args.new_model is None:
        start = load_tensors(
            _load_weight_tables(spark, args), getattr(args, f"model_{signal}")
        )[0]
    else:
        start = LayerWidths(*args.new_model)
    options = {"steps": args.steps}
    if args.score_every:
        trials = _load_prepared_trials(spark, args, slicing.whole_trials)
        register = read_table(spark, args.input, "participants")
        options["on_checkpoint"] = autoencoder.CheckpointScorer(
            trials,
            register,
            signal,
            args.output,
            every=args.score_every,
            architecture=architecture,
        )
    training_set = stored_slices(spark, args.input, slicing, args.output, args.corpora)
    history = autoencoder.train_autoencoder(
        training_set, signal, start, args.output, args.epochs, settings, **options
    )
    history.orderBy(desc("epoch")).show(MAX_DISPLAY_ROWS)


def stream(spark: SparkSession, args: Arguments) -> None:
    """Run a job continuously on a folder that Parquet uploads arrive in."""

    def uploads(schema: str | StructType) -> DataFrame:
        return read_uploads(spark, args.uploads, schema, args.files_per_batch)

    options = _build_run_options(args)
    samples = partial(uploads, TABLE_SCHEMAS["gaze_samples"])
    match args.job:
        case "window-quality":
            query = monitors.monitor_window_quality(
                samples(), args.output, options.window, args.interval
            ).query
        case "tracking-loss":
            query = monitors.monitor_tracking_loss(
                samples(), args.output, args.interval
            ).query
        case "vector-moments":
            embeddings = uploads(
                read_table(spark, args.input, "archived_vectors").schema
            )
            query = monitors.monitor_vector_moments(
                embeddings, args.output, args.interval
            ).query
        case "embeddings":
            listing = read_table(spark, args.input, "recording_files")
            encoders = _build_encoders(spark, args)
            query = start_embedding_stream(
                samples(), listing, encoders, args.output, options, args.interval
            ).query
        case _:
            files = uploads(TABLE_SCHEMAS["scene_files"])
            corpora = read_table(spark, args.input, "corpora")
            query = scenes.start_scene_slice_stream(
                files, corpora, args.output, interval=args.interval
            )
    query.awaitTermination()


def _model_arguments(add: Callable) -> None:
    add(
        "--weights",
        nargs="+",
        default=[],
        help="weights tables (default: model_weights in the input folder)",
    )
    add("--model-pos", default="pos", help="name of the position model")
    add("--model-vel", default="vel", help="name of the velocity model")
    add(
        "--heads",
        default="hierarchical",
        choices=("hierarchical", "multiscale", "single"),
        help="the encoders' heads",
    )
    add(
        "--causal", action="store_true", help="the encoders look only backwards in time"
    )


def _window_arguments(add: Callable) -> None:
    defaults = WindowSettings()
    add(
        "--target-hz",
        type=int,
        default=defaults.target_hz,
        help="rate of the resampled windows",
    )
    add(
        "--window-seconds",
        type=float,
        default=defaults.window_seconds,
        help="length of the resampled windows",
    )
    add(
        "--max-invalid-frames",
        type=int,
        default=defaults.max_invalid_frames,
        help="longer gaps end in a flat stretch",
    )
    add(
        "--min-valid-fraction",
        type=float,
        default=defaults.min_valid_fraction,
        help="of a kept window's samples",
    )
    add(
        "--min-valid-frames",
        type=int,
        default=defaults.min_valid_frames,
        help="in a kept window",
    )
    add("--subjects", default="", help="comma-separated subjects (default: all)")
    add(
        "--max-files-per-subject",
        type=int,
        default=0,
        help="first files by name (default: all)",
    )
    add(
        "--max-windows-per-file",
        type=int,
        default=0,
        help="first windows in the file (default: all)",
    )
    add(
        "--include-z-concat", action="store_true", help="also store both vectors joined"
    )
    add(
        "--strict",
        action="store_true",
        help="stop at a refused file, an unknown subject or a label conflict",
    )


def _add_corpus_arguments(add: Callable) -> None:
    add("--rate", type=int, default=500, help="common sampling rate in Hz")
    add(
        "--corpora",
        default="",
        help="comma-separated corpora (default: all that reach the rate)",
    )


def _trial_arguments(add: Callable) -> None:
    _add_corpus_arguments(add)
    add("--extra-corpus", help="one more corpus, whatever its rate")
    add(
        "--viewing-time",
        type=float,
        default=2,
        help="seconds of each trial to use; evaluate takes 0 for all",
    )
    add(
        "--signal-types",
        nargs="+",
        default=["vel", "pos"],
        choices=list(SIGNAL_CHANNELS),
    )


def _slice_arguments(add: Callable) -> None:
    _add_corpus_arguments(add)
    add("--signal-type", default="vel", choices=list(SIGNAL_CHANNELS))
    add("--slicing", default="overlap", choices=list(SLICE_STEPS))


def build_parser() -> argparse.ArgumentParser:
    """The parser of all commands."""
    parser = argparse.ArgumentParser(
        prog="sigwin", description="Eye-tracking signal jobs on Apache Spark."
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a further Spark setting",
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(run: Callable, input_help: str, *groups: Callable) -> Callable:
        own = commands.add_parser(
            run.__name__, help=run.__doc__, description=run.__doc__
        )
        own.set_defaults(run=run)
        own.add_argument("--input", required=True, help=input_help)
        own.add_argument(
            "--output", required=True, help="folder for the job's tables and reports"
        )
        for group in groups:
            group(own.add_argument)
        return own.add_argument

    tables = "folder of input tables"
    add = command(ingest, "root of the recordings")
    add("--strict", action="store_true", help="stop at a refused file")

    add = command(
        embed,
        f"{tables}, or with --tree the root of the recordings",
        _window_arguments,
        _model_arguments,
    )
    add(
        "--tree",
        action="store_true",
        help="read the recordings themselves; needs --weights",
    )
    add(
        "--since",
        help="refresh only the windows with samples received from this time on",
    )

    for run in (merge, export, inspect, probe):
        command(run, "path of the embedding table")

    add = command(extract, tables)
    add(
        "--corpora",
        nargs="+",
        default=list(CORPUS_READERS),
        choices=list(CORPUS_READERS),
    )
    add(
        "--scene-folder",
        help="read the scenes from <viewer>/*.csv under this folder, not from their table",
    )
    add(
        "--face-folder",
        help="read the faces from <batch>/*.csv under this folder, not from their table",
    )

    command(slices, tables, _slice_arguments)

    add = command(evaluate, tables, _trial_arguments, _model_arguments)
    add(
        "--tasks",
        nargs="+",
        default=[task.name for task in evaluation.STANDARD_TASKS],
        choices=list(TASKS),
    )
    add(
        "--classifiers",
        nargs="+",
        default=["svm_linear"],
        choices=[*CLASSIFIERS, ALL],
        help="several are compared",
    )
    add(
        "--depths",
        nargs="+",
        type=int,
        default=CLASSIFIERS["forest"].settings,
        help="forest depths to choose from",
    )
    add(
        "--c-values",
        nargs="+",
        type=float,
        default=LinearSvm().settings,
        help="values of C to choose from",
    )
    add(
        "--slicing",
        choices=list(SLICE_STEPS),
        help="pool the vectors of each whole trial's slices",
    )
    add(
        "--pca-components",
        type=int,
        default=0,
        help="use this many principal components instead of encoders",
    )
    add(
        "--max-training-rows",
        type=int,
        default=LinearSvm().max_rows,
        help="per task; 0 fits the SVM on all",
    )
    add(
        "--layout",
        nargs="?",
        type=int,
        const=LayoutSettings().iterations,
        metavar="STEPS",
        help="store t-SNE maps",
    )

    add = command(supervised, tables, _trial_arguments)
    add("--task", required=True, choices=list(TASKS))
    add(
        "--holdout",
        action="store_true",
        help="score the held-out trials instead of cross-validating",
    )
    add(
        "--network",
        action="store_true",
        help="cross-validate a convolutional network, not a logistic regression",
    )
    for name, default in vars(NetworkSettings()).items():
        add(
            f"--{name.replace('_', '-')}",
            type=type(default),
            default=default,
            help="of the network",
        )

    defaults = TrainingSettings()
    add = command(train, tables, _slice_arguments, _model_arguments)
    add(
        "--new-model",
        nargs="*",
        type=int,
        metavar="WIDTH",
        help=f"start from random weights; default {LayerWidths()}",
    )
    add("--batch-size", type=int, default=defaults.batch_size)
    add("--learning-rate", type=float, default=defaults.learning_rate)
    add(
        "--epochs", type=int, help="train for whole epochs instead of a number of steps"
    )
    add(
        "--steps",
        type=int,
        default=autoencoder.FULL_TRAINING_STEPS,
        help="optimiser steps of the whole training",
    )
    add("--seed", type=int, default=defaults.seed)
    add(
        "--renew-every",
        type=int,
        default=defaults.renew_every,
        help="epochs between renewals of the normalisation",
    )
    add(
        "--score-every",
        type=int,
        default=0,
        help="score the vectors of whole trials every so many epochs",
    )
    add("--extra-corpus", help="one more corpus to score, whatever its rate")

    add = command(
        stream, "folder of the static tables", _window_arguments, _model_arguments
    )
    add(
        "job",
        choices=(
            "window-quality",
            "tracking-loss",
            "vector-moments",
            "embeddings",
            "scene-slices",
        ),
    )
    add("--uploads", required=True, help="folder that the uploads arrive in")
    add("--files-per-batch", type=int, default=1000)
    add(
        "--interval",
        help="time between batches, such as '1 minute' (default: catch up, then stop)",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, in the active session if there is one."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("sigwin").setLevel(logging.INFO)
    settings = dict(setting.split("=", 1) for setting in args.conf)
    args.run(
        SparkSession.getActiveSession() or build_session(args.master, settings), args
    )
