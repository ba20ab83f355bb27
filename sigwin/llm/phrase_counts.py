"""Compute exact counts of all frequent phrases in a corpus, using Toivonen's sampling algorithm (1996).

Mining a sample at a lowered threshold yields *candidate* phrases. Their *negative border* is the set of non-candidates
whose subphrases are all candidates. One pass over the corpus counts both sets. A border phrase that proves frequent is
a *failure*: longer phrases containing it were not counted, so further passes expand the border until none fails.

The border is never materialised, since it contains nearly all pairs of frequent words. Instead, tasks detect it in the
text by looking up subphrases in a size-bounded Bloom filter. A false positive only causes an extra phrase to be
counted, and counts are keyed by phrase text, so the sample, filter and hashes cannot affect the result.
"""

import logging
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, explode_outer, split, xxhash64

from sigwin.llm.batches import (
    configure_arrow_batch_size,
    release_freed_memory,
    slice_by_bytes,
    sanitize_text,
)
from sigwin.llm.bloom import MAX_FILTER_BYTES, BloomFilter
from sigwin.llm.words import TokenizedTexts, splitmix64_mix
from sigwin.runtime import SEED, materialize

log = logging.getLogger(__name__)

# Phrases never span these delimiters; spaces and tabs only separate words within a phrase.
PHRASE_BREAKS = b".,;:!?\n\x0b\x0c\r"

_BREAK_BYTES = bytes(value in PHRASE_BREAKS for value in range(256))
_WORD_BYTES = bytes(value not in PHRASE_BREAKS + b" \t" for value in range(256))

_RULED_OUT = np.int8(64)
_PHRASES_PER_FLUSH = 1 << 20
_WORDS_PER_BUCKET = 2_000_000
_MAX_BUCKETS = 1 << 18


@dataclass(frozen=True)
class SamplingPlan:
    """Tuning parameters that control how work is divided between passes. None of them affects the result.

    A phrase becomes a candidate if its count in a ``fraction`` sample of the documents reaches ``lowering`` times the
    expected count of a phrase at the threshold. After failures, the next pass adds ``expansion`` border levels at once.
    Each pass's Bloom filter uses at most ``filter_bytes``; if it saturates, the pass counts every phrase it encounters.
    """

    fraction: float = 0.1
    lowering: float = 0.5
    expansion: int = 4
    filter_bytes: int = MAX_FILTER_BYTES
    seed: int = SEED


class _CountingPass(NamedTuple):
    """A pass that counts the ``proposed`` candidates (all phrases if None) plus ``reach`` levels of negative border."""

    proposed: BloomFilter | None
    reach: int = 1


class _NgramLevel(NamedTuple):
    """The n-grams of one length, by start word: hash, whether the last pass counts it, and whether it fails if frequent."""

    hashes: np.ndarray
    wanted: np.ndarray
    outermost: np.ndarray


def _words(texts: pa.Array) -> TokenizedTexts:
    return TokenizedTexts(pc.ascii_lower(texts), _WORD_BYTES)


def _iter_ngram_levels(
    words: TokenizedTexts,
    salts: pa.Array,
    passes: Sequence[_CountingPass],
    max_words: int,
) -> Iterator[_NgramLevel]:
    """Yield n-gram levels by increasing length. Earlier passes are replayed so that no phrase is counted twice.

    A phrase's *depth* is the maximum depth of its prefix and suffix, plus one if it is not a candidate. The negative
    border has depth 1. If an earlier pass found a phrase infrequent, every phrase containing it is pruned.
    """
    continues_phrase = np.ones(len(words.starts) + 1, bool)
    break_offsets = np.flatnonzero(
        np.frombuffer(words.data.translate(_BREAK_BYTES), bool)
    )
    continues_phrase[np.searchsorted(words.starts, break_offsets)] = continues_phrase[
        words.bounds
    ] = False
    word_hashes = words.hashes()
    hashes = np.repeat(salts.to_numpy(), words.counts).view(np.uint64)
    is_contiguous = np.ones(len(word_hashes), bool)
    subphrase_depths = [np.zeros(len(word_hashes), np.int8)] * len(passes)
    for length in range(1, max_words + 1):
        hashes = splitmix64_mix(hashes + word_hashes[length - 1 :])
        already_counted = np.zeros(len(hashes), bool)
        for pass_index, (candidate_filter, max_depth) in enumerate(passes):
            counted = is_contiguous & (subphrase_depths[pass_index] < max_depth)
            depths = np.where(counted, subphrase_depths[pass_index], _RULED_OUT)
            if candidate_filter and length < max_words:
                non_candidates = (indices := np.flatnonzero(counted))[
                    ~candidate_filter.passes(hashes[indices].view(np.int64))
                ]
                depths[non_candidates] = np.where(
                    already_counted[non_candidates],
                    _RULED_OUT,
                    depths[non_candidates] + 1,
                )
            newly_counted = counted & ~already_counted
            already_counted = counted | already_counted
            subphrase_depths[pass_index] = np.maximum(depths[:-1], depths[1:])
        yield _NgramLevel(
            hashes, newly_counted, (depths >= passes[-1].reach) & (length < max_words)
        )
        hashes = hashes[:-1]
        is_contiguous = is_contiguous[:-1] & continues_phrase[length:-1]


class _PhraseCombiner:
    """Map-side combiner that pre-aggregates a task's phrase counts before the shuffle.

    Phrases with the same bucket, group and count are packed into one newline-delimited row. Most phrases occur only
    once per task, so a row per phrase would take several times the size of the phrase itself.
    """

    SCHEMA = "bucket int, group string, count long, phrases string"

    def __init__(self, num_buckets: int):
        self._buckets = num_buckets
        self._groups = {}
        self._parts = []
        self.size = 0

    def add(
        self, batch: pa.RecordBatch, passes: Sequence[_CountingPass], max_words: int
    ) -> None:
        """Buffer the phrases counted by the last pass. The first pass also counts the empty phrase, once per word."""
        words = _words(batch["text"])
        group_ids = np.array(
            [
                self._groups.setdefault(group, len(self._groups))
                for group in batch["group"].to_pylist()
            ]
        )
        key_offsets = np.repeat(group_ids * self._buckets, words.counts)
        for length, level in enumerate(
            _iter_ngram_levels(words, batch["salt"], passes, max_words), start=1
        ):
            starts = np.flatnonzero(level.wanted)
            tokens = [
                words.strings(starts + offset).cast(pa.string())
                for offset in range(length)
            ]
            keys = (
                key_offsets[starts]
                + level.hashes[starts].view(np.int64) % self._buckets
            )
            self._append(
                keys, pc.binary_join_element_wise(*tokens, " "), np.ones_like(keys)
            )
        if len(passes) == 1:
            keys = group_ids * self._buckets + batch["salt"].to_numpy() % self._buckets
            self._append(keys, pa.repeat("", len(batch)), words.counts)

    def _append(self, keys: np.ndarray, phrases: pa.Array, counts: np.ndarray) -> None:
        self._parts.append(
            pa.record_batch({"key": keys, "phrase": phrases, "n": counts})
        )
        self.size += len(keys)

    def packed(self) -> list[pa.RecordBatch]:
        """Aggregate the buffered phrases and return them as packed rows for the shuffle."""
        if not self.size:
            return []
        phrase_counts = (
            pa.Table.from_batches(self._parts)
            .group_by(["key", "phrase"], False)
            .aggregate([("n", "sum")])
        )
        packed_rows = phrase_counts.group_by(["key", "n_sum"], False).aggregate(
            [("phrase", "list")]
        )
        group_ids, bucket_ids = np.divmod(packed_rows["key"].to_numpy(), self._buckets)
        columns = {
            "bucket": bucket_ids.astype(np.int32),
            "group": pa.array(list(self._groups), pa.string()).take(group_ids),
            "count": packed_rows["n_sum"],
            "phrases": pc.binary_join(packed_rows["phrase_list"], "\n"),
        }
        return pa.table(columns).to_batches()


def _count(
    texts: DataFrame,
    passes: Sequence[_CountingPass],
    max_words: int,
    min_count: int,
    num_buckets: int,
) -> DataFrame:
    """Materialise the frequent phrases counted by the last pass, each with its ``hash`` and ``fails`` flag."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        combiner = _PhraseCombiner(num_buckets)
        for batch in batches:
            for rows in slice_by_bytes(batch["text"]):
                combiner.add(batch[rows], passes, max_words)
                if combiner.size >= _PHRASES_PER_FLUSH:
                    yield from combiner.packed()
                    combiner = _PhraseCombiner(num_buckets)
        yield from combiner.packed()
        del combiner
        release_freed_memory()

    @arrow_udf("hash long, fails boolean")
    def check_border(phrases: pa.Array, salts: pa.Array) -> pa.Array:
        words = _words(phrases)
        hashes = np.zeros(len(phrases), np.uint64)
        is_failure = np.zeros(len(phrases), bool)
        for length, level in enumerate(
            _iter_ngram_levels(words, salts, passes, max_words), start=1
        ):
            indices = np.flatnonzero(words.counts == length)
            hashes[indices], is_failure[indices] = (
                level.hashes[words.bounds[indices]],
                level.outermost[words.bounds[indices]],
            )
        return pa.StructArray.from_arrays(
            [hashes.view(np.int64), is_failure], ["hash", "fails"]
        )

    # A phrase always maps to the same bucket, so once the packed rows are repartitioned the groupBy needs no shuffle.
    packed = texts.mapInArrow(count_partition, _PhraseCombiner.SCHEMA).repartitionById(
        num_buckets, "bucket"
    )
    unpacked = packed.select(
        "bucket",
        "group",
        "count",
        explode_outer(split("phrases", "\n")).alias("phrase"),
    )
    counts = unpacked.groupBy("bucket", "group", "phrase").agg(
        F.sum("count").alias("count")
    )
    frequent = counts.filter(col("count") >= min_count).withColumn(
        "judged", check_border("phrase", xxhash64("group"))
    )
    return materialize(frequent.select("group", "phrase", "count", "judged.*"))


def frequent_phrases(
    docs: DataFrame,
    group: Column,
    min_count: int,
    max_words: int,
    plan: SamplingPlan = SamplingPlan(),
) -> DataFrame:
    """Return ``group``, ``phrase`` and ``count`` for every phrase of up to ``max_words`` words that occurs at least
    ``min_count`` times in a group. The count of the empty phrase is the group's total word count.

    ASCII letters are lower-cased, words are joined by a single space, and overlapping occurrences are all counted.
    ``group`` is an expression on ``docs``, cast to string, with null treated as empty. Null and empty texts contribute
    nothing, very long texts are not truncated, and duplicate rows are each counted. No other column is read. Empty
    input returns no rows.
    """
    if (
        min(min_count, max_words) < 1
        or not 0 < plan.expansion < _RULED_OUT
        or not 0 < plan.fraction <= 1
    ):
        raise ValueError(
            "min_count, max_words, the sample's fraction and the expansion must be positive."
        )
    configure_arrow_batch_size(docs.sparkSession)
    texts = docs.select(
        sanitize_text(group.cast("string")).alias("group"),
        sanitize_text().alias("text"),
    )
    texts = texts.withColumn("salt", xxhash64("group"))
    num_buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    # Maximum-length phrases are counted whenever their subphrases are candidates, so the sample can skip that length.
    sample_min_count = math.ceil(min_count * plan.fraction * plan.lowering)
    candidates = _count(
        texts.sample(plan.fraction, plan.seed),
        [_CountingPass(None)],
        max_words - 1,
        sample_min_count,
        num_buckets,
    )
    estimated_words = (
        candidates.filter("phrase = ''").agg(F.sum("count")).first()[0] or 0
    ) / plan.fraction
    num_buckets = max(
        num_buckets, min(math.ceil(estimated_words / _WORDS_PER_BUCKET), _MAX_BUCKETS)
    )

    passes, pass_results = (), []
    while True:
        passes += (
            _CountingPass(
                BloomFilter(candidates, plan.filter_bytes),
                plan.expansion if passes else 1,
            ),
        )
        pass_results.append(_count(texts, passes, max_words, min_count, num_buckets))
        candidates = reduce(DataFrame.union, pass_results)
        num_failures = pass_results[-1].filter("fails").count()
        log.info(
            "Pass %d over the corpus found %d frequent phrases on its border.",
            len(passes),
            num_failures,
        )
        if not num_failures:
            return candidates.select("group", "phrase", "count")
