"""The corpus catalogue: select the corpora to load and profile their contents."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_distinct,
    count_if,
    lit,
    replace,
    size,
)

from sigwin.functions.arrays import count_where
from sigwin.functions.scalars import is_finite
from sigwin.operators.trial_cleaning import count_lost_values
from sigwin.runtime import collect_bounded, create_small_dataframe

MAX_CORPORA = 1000

# Viewer IDs of held-out trials are written with the prefix, but any ID containing HELD_OUT_WORD counts as held out.
HELD_OUT_WORD = "test"
HELD_OUT_PREFIX = "test-"


class Corpus(NamedTuple):
    """A catalogue entry: the corpus name, its nominal sampling rate and its lowercase aliases."""

    name: str
    hz_band: int
    aliases: list[str]


class CorpusRequest(NamedTuple):
    """A selection by comma-separated aliases or, if empty, by minimum sampling rate. ``extra`` is always included."""

    aliases: str = ""
    rate: int = 0
    extra: str | None = None


def is_held_out() -> Column:
    """Return whether a trial's viewer is marked as held out."""
    return col("subj").contains(HELD_OUT_WORD)


def viewer_id() -> Column:
    """Return a trial's viewer ID without the held-out prefix."""
    return replace("subj", lit(HELD_OUT_PREFIX))


def read_catalogue(corpora: DataFrame) -> list[Corpus]:
    """Collect the catalogue, sorted by descending sampling rate and then by name."""
    rows = collect_bounded(
        corpora.select("corpus", "hz_band", "aliases"), MAX_CORPORA, "corpora"
    )
    return sorted(
        (Corpus(*row) for row in rows),
        key=lambda corpus: (-corpus.hz_band, corpus.name),
    )


def choose_corpora(catalogue: list[Corpus], request: CorpusRequest) -> list[str]:
    """Resolve a request to a deduplicated list of corpus names, preserving order."""
    by_alias = {
        alias: corpus.name
        for corpus in catalogue
        for alias in (corpus.name.lower(), *corpus.aliases)
    }

    def resolve_alias(alias: str) -> str:
        if alias.strip().lower() not in by_alias:
            valid_names = ", ".join(sorted(corpus.name for corpus in catalogue))
            raise ValueError(
                f"Unknown corpus '{alias.strip()}'. Valid corpora are: {valid_names}."
            )
        return by_alias[alias.strip().lower()]

    requested = [
        resolve_alias(alias) for alias in request.aliases.split(",") if alias.strip()
    ]
    selected = requested or [
        corpus.name for corpus in catalogue if corpus.hz_band >= request.rate
    ]
    return list(
        dict.fromkeys(
            selected + ([resolve_alias(request.extra)] if request.extra else [])
        )
    )


def filter_trials_by_corpus(
    trials: DataFrame, corpora: DataFrame, request: CorpusRequest
) -> DataFrame:
    """Filter trials to the requested corpora with a predicate that can be pushed down to the scan."""
    return trials.filter(
        col("corpus").isin(choose_corpora(read_catalogue(corpora), request))
    )


def plan_requests(
    trials: DataFrame, corpora: DataFrame, requests: list[CorpusRequest]
) -> DataFrame:
    """Return one row per request (numbered from 1) and selected corpus, with its load order and trial count."""
    catalogue = read_catalogue(corpora)
    plan_rows = [
        (request_no, corpus, position)
        for request_no, request in enumerate(requests, start=1)
        for position, corpus in enumerate(choose_corpora(catalogue, request), start=1)
    ]
    plan = create_small_dataframe(
        trials.sparkSession, plan_rows, "request_no int, corpus string, place int"
    )
    trial_counts = trials.groupBy("corpus").agg(count("*").alias("n_trials"))
    return (
        plan.join(trial_counts, "corpus", "left")
        .fillna({"n_trials": 0})
        .select(*plan.columns, "n_trials")
    )


def profile_corpora(trials: DataFrame, corpora: DataFrame) -> DataFrame:
    """Summarize trials, viewers, lengths, missing samples and blinks per corpus and viewing task, before cleaning."""
    length = size("x")
    profile = trials.groupBy("corpus", "task").agg(
        count("*").alias("n_trials"),
        count_if(is_held_out()).alias("n_held_out"),
        count_distinct(viewer_id()).alias("n_subjects"),
        F.min(length).alias("min_len"),
        F.max(length).alias("max_len"),
        F.sum(length).alias("total_samples"),
        count_if(length != size("y")).alias("n_uneven"),
        F.sum(count_lost_values()).alias("n_lost"),
        F.sum(
            count_where(concat("x", "y"), lambda value: (value < 0) & is_finite(value))
        ).alias("n_negative"),
    )
    total_seconds = (col("total_samples") / col("hz")).alias("total_seconds")
    with_rate = profile.join(corpora.select("corpus", "hz"), "corpus", "left")
    return with_rate.select(
        *(
            total_seconds if name == "total_samples" else name
            for name in profile.columns
        )
    )
