"""Queries that extract, clean and slice trials from the raw corpora."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from sigwin.jobs import trial_stores
from sigwin.operators import trial_cleaning
from sigwin.operators.screening import filter_accepted
from sigwin.operators.slicing import SliceSettings, index_slices, slice_trials
from sigwin.operators.trial_cleaning import (
    TrialSettings,
    split_channels,
    prepare_trials,
    signal_length,
)
from sigwin.runtime import new_scratch_path
from sigwin.sinks.reports import quarantine
from sigwin.sources.corpora import (
    CorpusRequest,
    choose_corpora,
    profile_corpora,
    read_catalogue,
    filter_trials_by_corpus,
)
from sigwin.sources.extractors import CORPUS_READERS
from sigwin.sources.tables import read_signals, read_table

VELOCITY_SLICES = SliceSettings(signal="vel", slicing="overlap", rate=500)
POSITION_SLICES = SliceSettings(signal="pos", slicing="disjoint", rate=250)


def _read_trials_and_corpora(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_signals(spark, data_dir, "trials"), read_table(
        spark, data_dir, "corpora"
    )


def load_screened_trials(
    spark: SparkSession,
    data_dir: str,
    settings: TrialSettings = TrialSettings(),
    request: CorpusRequest | None = None,
) -> DataFrame:
    """Load trials from the requested corpora (default: all), each with preprocessed signals or a rejection reason."""
    trials, corpora = _read_trials_and_corpora(spark, data_dir)
    return prepare_trials(
        filter_trials_by_corpus(trials, corpora, request) if request else trials,
        corpora,
        settings,
    )


def load_sliceable_trials(
    spark: SparkSession, data_dir: str, settings: SliceSettings
) -> DataFrame:
    """Load accepted trials, preprocessed at full length, from all corpora that meet the slice sampling rate."""
    return filter_accepted(
        load_screened_trials(
            spark, data_dir, settings.whole_trials, CorpusRequest(rate=settings.rate)
        )
    )


def trial_slices(
    spark: SparkSession, data_dir: str, settings: SliceSettings = VELOCITY_SLICES
) -> DataFrame:
    """Slice the trials from :func:`load_sliceable_trials` on the fly, without using the slice store."""
    return slice_trials(load_sliceable_trials(spark, data_dir, settings), settings)


def stored_slices(
    spark: SparkSession,
    data_dir: str,
    settings: SliceSettings,
    output_dir: str | None,
    aliases: str = "",
) -> DataFrame:
    """Return slices from the store in ``output_dir`` for the listed corpora (default: all that meet the sampling rate)."""
    trials, corpora = _read_trials_and_corpora(spark, data_dir)
    corpus_names = choose_corpora(
        read_catalogue(corpora), CorpusRequest(aliases, settings.rate)
    )
    return trial_stores.store_slices(
        trials,
        corpora,
        corpus_names,
        settings,
        output_dir or new_scratch_path(spark, "slices"),
    )


def _quarantine_rejected(
    screened: DataFrame, key: list[str], output_dir: str | None
) -> DataFrame:
    return quarantine(
        screened,
        key,
        output_dir or new_scratch_path(screened.sparkSession, "screening"),
    )


def _extract_corpus(
    spark: SparkSession, data_dir: str, corpus: str, output_dir: str | None
) -> DataFrame:
    reader = CORPUS_READERS[corpus]
    return _quarantine_rejected(
        reader.extract(partial(read_signals, spark, data_dir)),
        list(reader.origin),
        output_dir,
    )


def extract_scene_trials(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract one trial per binocular CSV file, averaging both eyes; quarantine malformed files."""
    return _extract_corpus(spark, data_dir, "scenes", output_dir)


def extract_face_trials(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract one trial per line of interleaved coordinates; quarantine malformed lines."""
    return _extract_corpus(spark, data_dir, "faces", output_dir)


def extract_picture_trials(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract one trial per recording of a full-resolution natural picture; quarantine files with no data."""
    return _extract_corpus(spark, data_dir, "pictures", output_dir)


def extract_session_trials(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract one trial per session scan, with its stimulus; quarantine scans missing a stimulus name or signal."""
    return _extract_corpus(spark, data_dir, "sessions", output_dir)


def build_trial_cache(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract and cache trials from all four raw corpora with stable IDs, reusing the cache if it exists."""
    output_dir = output_dir or new_scratch_path(spark, "trial-cache")
    return trial_stores.cache_trials(
        spark, partial(read_signals, spark, data_dir), output_dir
    )


def corpus_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize trials, subjects, lengths, recording time, blinks and missing samples per corpus and viewing task."""
    return profile_corpora(*_read_trials_and_corpora(spark, data_dir))


def trial_gap_fill(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Interpolate all missing samples in full-length trials; quarantine trials with an entirely missing axis."""
    screened = trial_cleaning.fill_trial_gaps(read_signals(spark, data_dir, "trials"))
    return _quarantine_rejected(screened, ["trial_id"], output_dir).select(
        "trial_id", "n_filled", "x", "y"
    )


def trial_downsample(spark: SparkSession, data_dir: str, rate: int = 250) -> DataFrame:
    """Downsample trials from higher-rate corpora to a common sampling rate."""
    downsampled = trial_cleaning.downsample_trials(
        *_read_trials_and_corpora(spark, data_dir), rate
    )
    return downsampled.select("trial_id", "corpus", "stride", "x", "y")


def trial_spline_upsample(
    spark: SparkSession, data_dir: str, rate: int = 1000
) -> DataFrame:
    """Upsample trials from lower-rate corpora towards a common sampling rate using cubic spline interpolation."""
    screened = trial_cleaning.upsample_trials(
        *_read_trials_and_corpora(spark, data_dir), rate
    )
    return filter_accepted(screened).select("trial_id", "corpus", "factor", "x", "y")


def trial_pull_to_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shift each trial so that its minimum on-screen coordinate is zero on each axis."""
    shifted = trial_cleaning.shift_to_origin(read_signals(spark, data_dir, "trials"))
    return shifted.select("trial_id", "shift_x", "shift_y", "x", "y")


def prepare_position_trials(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Prepare two seconds of cleaned positions at 500 Hz per trial as model input; quarantine rejected trials."""
    accepted = _quarantine_rejected(
        load_screened_trials(spark, data_dir), ["trial_id"], output_dir
    )
    return accepted.select("trial_id", "corpus", "n_samples", *split_channels("pos"))


def prepare_velocity_trials(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Prepare two seconds of velocities at 500 Hz per trial as model input; quarantine rejected trials."""
    accepted = _quarantine_rejected(
        load_screened_trials(spark, data_dir), ["trial_id"], output_dir
    )
    return accepted.select(
        "trial_id",
        "corpus",
        signal_length("vel").alias("n_values"),
        *split_channels("vel")
    )


def trial_screen_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize preprocessed positions by the standard screen size, returning one point per time step."""
    points = trial_cleaning.normalize_to_screen(col("pos")).alias("points")
    return filter_accepted(load_screened_trials(spark, data_dir)).select(
        "trial_id", "n_samples", points
    )


def trial_four_channel_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stack each trial's preprocessed positions and velocities into a four-channel signal."""
    signal = trial_cleaning.stack_signals(["pos", "vel"]).alias("signal")
    return filter_accepted(load_screened_trials(spark, data_dir)).select(
        "trial_id", "corpus", "subj", signal
    )


def velocity_slice_store(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the stored overlapping 500 Hz velocity slices used to train the autoencoder."""
    return stored_slices(spark, data_dir, VELOCITY_SLICES, output_dir)


def position_slice_store(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the stored non-overlapping 250 Hz position slices."""
    return stored_slices(spark, data_dir, POSITION_SLICES, output_dir)


def validation_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each velocity slice's ID, flagging the 50 slices per corpus held out for validation."""
    return index_slices(trial_slices(spark, data_dir))
