"""Extract trials from the four raw corpora: viewer, stimulus, viewing task and the arrays ``x`` and ``y``.

Each extractor filters out non-trial records and validates the rest (see :mod:`sigwin.operators.screening`).
Trials never span raw rows, so extraction uses column expressions and needs no shuffle.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    concat,
    get,
    isnull,
    least,
    lit,
    posexplode,
    regexp_extract,
    replace,
    size,
    split,
    substring_index,
    transform,
    upper,
    when,
)

from sigwin.functions.arrays import (
    all_finite,
    take_every_nth,
    subtract_minimum,
    nullify_non_finite,
)
from sigwin.functions.scalars import parse_decimal
from sigwin.operators.screening import (
    REJECT_REASON,
    with_columns_no_pushdown,
    first_reject_reason,
)
from sigwin.schemas import TRIAL_TYPES
from sigwin.sources.corpora import HELD_OUT_PREFIX

# scenes: the left- and right-eye columns for each axis, and the free-viewing stimulus types.
EYE_COLUMNS = {"x": ("LXpix", "RXpix"), "y": ("LYpix", "RYpix")}
FREELY_VIEWED_TYPES = ("Blank", "Natural")

# pictures: each picture was shown for three seconds at 240 Hz; the tracker kept recording afterwards.
PICTURE_SAMPLES = 720

# sessions: the viewing task of each extracted phase.
SESSION_PHASES = ("free-viewing", "search")


def extract_scenes(files: DataFrame) -> DataFrame:
    """Extract one trial per CSV file ``<viewer>/<viewer>_<number>_<condition>_<type>_<stimulus>``, averaging both eyes.

    Columns are resolved from each file's header. Skips hidden files and the fixation condition. Supports streaming.
    """
    file_name = substring_index("file_path", "/", -1)
    name_parts = split(file_name, "_")
    is_valid_name = (size(split("file_path", "/")) == 2) & (size(name_parts) == 5)
    condition, stim_type, stimulus = (get(name_parts, index) for index in (2, 3, 4))
    trial_files = files.filter(
        ~file_name.startswith(".") & ~(is_valid_name & (condition == "Fixation"))
    )

    eye_cols = [col for pair in EYE_COLUMNS.values() for col in pair]
    header = split(regexp_extract("csv_text", r"^[^\r\n]*", 0), ",")
    indexed = with_columns_no_pushdown(
        trial_files,
        *((array_position(header, col) - 1).cast("int").alias(col) for col in eye_cols),
    )
    lines = F.filter(
        split("csv_text", "\n"), lambda line, index: (index > 0) & line.rlike(r"\S")
    )
    parsed = indexed.withColumn(
        "cells", transform(lines, lambda line: split(line, ","))
    )

    def average_eyes(left: str, right: str) -> Column:
        def mean(cells: Column) -> Column:
            return (
                parse_decimal(get(cells, F.col(left)))
                + parse_decimal(get(cells, F.col(right)))
            ) / 2

        return nullify_non_finite(transform("cells", mean))

    return parsed.select(
        "file_path",
        substring_index("file_path", "/", 1).alias("subj"),
        concat(
            upper(stim_type), lit("/"), replace(stimulus, lit("csv"), lit("bmp"))
        ).alias("stim"),
        concat(
            stim_type,
            when(stim_type.isin(*FREELY_VIEWED_TYPES), "_free-viewing").otherwise(
                "_search"
            ),
        ).alias("task"),
        *(average_eyes(*pair).alias(axis) for axis, pair in EYE_COLUMNS.items()),
        first_reject_reason(
            bad_file_name=~is_valid_name, missing_eye_columns=least(*eye_cols) < 0
        ),
    )


def extract_faces(lines: DataFrame) -> DataFrame:
    """Extract one trial per line ``viewer,known,x1,y1,x2,y2,...`` of ``train.csv`` and ``test.csv``.

    Coordinates are relative to the screen centre, so each axis is shifted to a minimum of zero.
    """
    file_name = substring_index("file_path", "/", -1)
    trial_lines = lines.filter(
        file_name.isin("train.csv", "test.csv") & F.col("line_text").contains(",")
    )
    coordinates = F.filter(split("line_text", ","), lambda _, index: index >= 2)
    parsed = with_columns_no_pushdown(
        trial_lines, transform(coordinates, parse_decimal).alias("values")
    )
    subj_prefix = when(file_name == "test.csv", HELD_OUT_PREFIX).otherwise("")
    return parsed.select(
        "file_path",
        "line_no",
        concat(subj_prefix, substring_index("line_text", ",", 1)).alias("subj"),
        lit("").alias("stim"),
        lit("face").alias("task"),
        subtract_minimum(take_every_nth("values", 2)).alias("x"),
        subtract_minimum(take_every_nth("values", 2, start=1)).alias("y"),
        first_reject_reason(
            too_few_values=size("values") < 2, not_a_number=~all_finite("values")
        ),
    )


def extract_pictures(files: DataFrame) -> DataFrame:
    """Extract one trial per decoded file ``<viewer>/<stimulus>``, keeping only full-resolution natural pictures."""
    parts = split("file_path", "/")
    subj, name = get(parts, 0), get(parts, 1)
    is_hidden = subj.startswith("__") | subj.startswith(".") | name.startswith(".")
    trial_files = files.filter(
        (size(parts) == 2)
        & ~is_hidden
        & name.contains("512.mat")
        & ~name.contains("colornoise")
    )
    return trial_files.select(
        "file_path",
        subj.alias("subj"),
        replace(name, lit(".mat"), lit(".jpeg")).alias("stim"),
        lit("free-viewing").alias("task"),
        *(
            nullify_non_finite(F.slice(f"eye_data.{axis}", 1, PICTURE_SAMPLES)).alias(
                axis
            )
            for axis in ("x", "y")
        ),
        first_reject_reason(no_data=isnull("eye_data")),
    )


def extract_sessions(files: DataFrame, corpora: DataFrame) -> DataFrame:
    """Extract one trial per scan in each session's first phases, looking up the stimulus by phase and scan number."""
    visible_files = files.filter(~F.col("file_name").rlike(r"^[_.]"))
    experiments = F.slice("experiments", 1, len(SESSION_PHASES))
    phases = visible_files.select(
        "file_name", "subj", posexplode(experiments).alias("phase", "experiment")
    )
    scans = phases.select(
        "file_name",
        "subj",
        "phase",
        posexplode("experiment.scans").alias("scan_no", "scan"),
    )
    stimuli = (
        corpora.filter(F.col("corpus") == "sessions")
        .select(posexplode("stimuli").alias("phase", "names"))
        .select("phase", posexplode("names").alias("scan_no", "name"))
    )
    return scans.join(stimuli, ["phase", "scan_no"], "left").select(
        "file_name",
        "phase",
        "scan_no",
        "subj",
        concat("name", lit(".jpg")).alias("stim"),
        lit(list(SESSION_PHASES))[F.col("phase")].alias("task"),
        nullify_non_finite("scan.scan_x").alias("x"),
        nullify_non_finite("scan.scan_y").alias("y"),
        first_reject_reason(
            no_stimulus_name=isnull("name"),
            no_signal=isnull("scan.scan_x") | isnull("scan.scan_y"),
        ),
    )


class CorpusReader(NamedTuple):
    """A corpus reader. ``extract`` takes a function that loads raw tables by name, and returns validated trials.

    ``origin`` lists the columns that identify a trial and define the sort order for assigning trial IDs.
    """

    extract: Callable[[Callable[[str], DataFrame]], DataFrame]
    origin: tuple[str, ...]


CORPUS_READERS = {
    "scenes": CorpusReader(
        lambda load: extract_scenes(load("scene_files")), ("file_path",)
    ),
    "faces": CorpusReader(
        lambda load: extract_faces(load("face_lines")), ("file_path", "line_no")
    ),
    "pictures": CorpusReader(
        lambda load: extract_pictures(load("picture_files")), ("file_path",)
    ),
    "sessions": CorpusReader(
        lambda load: extract_sessions(load("session_files"), load("corpora")),
        ("file_name", "phase", "scan_no"),
    ),
}


def validate_trial_schema(corpus: str, trials: DataFrame) -> DataFrame:
    """Return ``trials`` unchanged, or raise ``ValueError`` if a required column is missing or has the wrong type."""
    actual = dict(trials.dtypes)
    expected = {**TRIAL_TYPES, REJECT_REASON: "string"}
    if mismatches := [
        f"{name} {dtype}"
        for name, dtype in expected.items()
        if actual.get(name) != dtype
    ]:
        raise ValueError(
            f"The reader of corpus '{corpus}' does not deliver {', '.join(mismatches)}."
        )
    return trials
