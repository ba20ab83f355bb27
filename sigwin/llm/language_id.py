"""Identify the language of each text, and of each span in mixed-language texts.

A word's Unicode scripts determine its candidate languages, which are scored with naive Bayes over hashed character
n-grams. Viterbi decoding then assigns a language to each word, with a penalty for every language switch.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from sigwin.llm.batches import (
    map_texts,
    lengths_to_offsets,
    concat_ranges,
    slice_by_bytes,
    sanitize_text,
)
from sigwin.llm.characters import build_char_class_table, to_code_points
from sigwin.llm.words import TokenizedTexts, tokenize_words, splitmix64_mix
from sigwin.runtime import collect_bounded

UNDETERMINED = "und"
MAX_LANGUAGES = 256
SWITCH_PENALTY = 12.0

# Unicode blocks of widely used scripts. All other letters map to a single fallback script.
SCRIPT_RANGES = {
    "Latin": [(0x0041, 0x02AF), (0x1E00, 0x1EFF)],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x137F)],
    "Kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
    "Han": [(0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}

# Script id 0 is used for combining marks, which are part of a word but are not letters.
_NUM_SCRIPTS = len(SCRIPT_RANGES) + 2
_BUCKET_BITS = 16
_NUM_FEATURES = (1 << _BUCKET_BITS) + _NUM_SCRIPTS
_MIN_SCRIPT_SHARE = 0.02
_SMOOTHING = 0.01
# Cap each word's evidence so a name or loanword cannot force a language switch. A change of script still does.
_MAX_WORD_EVIDENCE = 8.0
_EXCLUDED_SCORE = -1e4
_SCORE_BATCH_BYTES = 24 << 20

_SPAN_TYPE = pa.struct({"lang": pa.string(), "start": pa.int32(), "end": pa.int32()})
_PREDICTION_TYPE = pa.struct(
    {
        "lang_pred": pa.string(),
        "score": pa.float64(),
        "lang_spans": pa.list_(_SPAN_TYPE),
    }
)


def _build_script_table() -> np.ndarray:
    scripts = (is_letter := build_char_class_table({r"\p{L}": 1})).copy()
    for script_id, blocks in enumerate(SCRIPT_RANGES.values(), 2):
        for first, last in blocks:
            scripts[first : last + 1] = script_id
    return scripts * is_letter


class _WordFeatures:
    """Per-character features of the distinct ``words``: script id and unigram, bigram and trigram hash buckets."""

    def __init__(self, words: TokenizedTexts, script_table: np.ndarray):
        encoded = pc.dictionary_encode(words.strings(np.arange(len(words.starts))))
        self.entries = encoded.indices.to_numpy()
        code_points, self.offsets = to_code_points(encoded.dictionary)
        self.scripts = script_table[code_points]
        chars = code_points.astype(np.uint64)
        prev_chars = np.roll(chars, 1)
        next_chars = np.roll(chars, -1)
        prev_chars[self.offsets[:-1]] = next_chars[self.offsets[1:] - 1] = ord(" ")
        ngrams = (
            chars,
            chars | prev_chars << 21,
            chars | prev_chars << 21 | next_chars << 42,
        )
        self.buckets = [
            (splitmix64_mix(ngram) >> (64 - _BUCKET_BITS)).view(np.int64)
            for ngram in ngrams
        ]

    def sum_by_entry(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, self.offsets[:-1], axis=0)

    def cell_counts(self) -> np.ndarray:
        """Return feature counts over all word occurrences: n-gram buckets first, then scripts."""
        weights = np.repeat(np.bincount(self.entries), np.diff(self.offsets))
        feature_ids = [
            *self.buckets,
            self.scripts.astype(np.int64) + (1 << _BUCKET_BITS),
        ]
        return sum(
            np.bincount(ids, weights, _NUM_FEATURES) for ids in feature_ids
        ).astype(np.int64)


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes model with ``log_likelihoods`` by (n-gram bucket, language).

    ``is_foreign`` flags the (script, language) pairs where the language rarely or never uses the script.
    """

    languages: list[str]
    log_likelihoods: np.ndarray
    is_foreign: np.ndarray


def fit_language_model(labelled: DataFrame) -> LanguageModel:
    """Fit a model from n-gram and script counts of ``text`` per ``lang``, ignoring rows with no language or no letters.

    Counts are pre-aggregated per task, so shuffle and model size are bounded by ``MAX_LANGUAGES`` times the buckets.
    """
    labelled = labelled.filter(col("lang").isNotNull()).select(
        "lang", sanitize_text().alias("text")
    )
    languages = sorted(
        row.lang
        for row in collect_bounded(
            labelled.select("lang").distinct(), MAX_LANGUAGES, "languages"
        )
    )
    script_table = labelled.sparkSession.sparkContext.broadcast(_build_script_table())

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((len(languages), _NUM_FEATURES), np.int64)
        for batch in batches:
            for lang in pc.unique(batch["lang"]):
                texts = batch["text"].filter(pc.equal(batch["lang"], lang))
                for rows in slice_by_bytes(texts, 2 << 20):
                    features = _WordFeatures(
                        tokenize_words(texts[rows], digits=False), script_table.value
                    )
                    totals[languages.index(lang.as_py())] += features.cell_counts()
        yield pa.record_batch({"cell": np.flatnonzero(totals), "n": totals[totals > 0]})

    sparse_counts = (
        labelled.mapInArrow(count_features, "cell long, n long")
        .groupBy("cell")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    counts = np.zeros((len(languages), _NUM_FEATURES))
    counts.flat[sparse_counts["cell"].to_numpy()] = sparse_counts["n"].to_numpy()
    observed_lang_ids = np.flatnonzero(counts[:, 1 - _NUM_SCRIPTS :].any(axis=1))
    ngram_counts, script_counts = np.hsplit(
        counts[observed_lang_ids], [1 << _BUCKET_BITS]
    )
    likelihoods = (1 - _SMOOTHING) * ngram_counts / ngram_counts.sum(
        axis=1, keepdims=True
    ) + _SMOOTHING / ngram_counts.shape[1]
    is_foreign = script_counts < _MIN_SCRIPT_SHARE * script_counts[:, 1:].sum(
        axis=1, keepdims=True
    )
    is_foreign[:, 0] = False
    return LanguageModel(
        [languages[lang_id] for lang_id in observed_lang_ids],
        np.ascontiguousarray(np.log(likelihoods).T, np.float32),
        np.ascontiguousarray(is_foreign.T, np.float32),
    )


def _score_words(features: _WordFeatures, model: SimpleNamespace) -> np.ndarray:
    """Return log-likelihoods by (distinct word, language), relative to each word's best candidate language."""
    foreign_letters = features.sum_by_entry(
        model.is_foreign.take(features.scripts, axis=0)
    )
    is_candidate = foreign_letters == foreign_letters.min(axis=1, keepdims=True)
    char_scores = sum(
        model.log_likelihoods.take(buckets, axis=0) for buckets in features.buckets
    )
    scores = features.sum_by_entry(char_scores) / len(features.buckets)
    scores -= scores.max(axis=1, keepdims=True, where=is_candidate, initial=-np.inf)
    return np.where(
        is_candidate, np.maximum(scores, -_MAX_WORD_EVIDENCE), _EXCLUDED_SCORE
    )


def viterbi_decode(
    scores: np.ndarray, lengths: np.ndarray, penalty: float
) -> np.ndarray:
    """Return the Viterbi label per step. ``scores`` (labels, steps) holds concatenated sequences of ``lengths``.

    Sequences are decoded as one batch, longest first, so each step is a single operation on a contiguous block.
    Ties prefer keeping the current label, then the lowest label index.
    """
    length_ranks = np.empty(len(lengths), np.int64)
    length_ranks[np.argsort(-lengths, kind="stable")] = np.arange(len(lengths))
    step_offsets = lengths_to_offsets(
        len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    )
    packed_indices = step_offsets[
        concat_ranges(np.zeros_like(lengths), lengths)
    ] + np.repeat(length_ranks, lengths)
    path_scores = np.empty(scores.shape, scores.dtype)
    for row, label_scores in zip(path_scores, scores):
        row[packed_indices] = label_scores

    steps = list(pairwise(step_offsets.tolist()))
    prev_block = np.zeros((len(scores), len(lengths)), scores.dtype)
    for start, stop in steps:
        block = path_scores[:, start:stop]
        block += np.maximum(prev_block[:, : stop - start], -penalty)
        block -= np.maximum.reduce(block)
        prev_block = block

    labels = path_scores.argmax(axis=0)
    can_keep_label = (path_scores >= -penalty).T
    positions = np.arange(len(labels))
    for (start, _), (next_start, next_stop) in reversed(list(pairwise(steps))):
        next_labels = labels[next_start:next_stop]
        active = slice(start, start + next_stop - next_start)
        np.copyto(
            labels[active],
            next_labels,
            where=can_keep_label[positions[active], next_labels],
        )
    return labels[packed_indices]


def _predict_languages(
    texts: pa.Array, model: SimpleNamespace, penalty: float
) -> pa.Array:
    predictions = [(UNDETERMINED, 0.0, [])] * len(texts)
    words = tokenize_words(texts, digits=False)
    if not model.languages or not len(words.starts):
        return pa.array(predictions, _PREDICTION_TYPE)
    features = _WordFeatures(words, model.script_table)
    scores = np.ascontiguousarray(_score_words(features, model).T).take(
        features.entries, axis=1
    )
    labels = viterbi_decode(scores, words.counts, penalty)

    span_starts = np.union1d(
        np.flatnonzero(np.diff(labels)) + 1, words.bounds[:-1][words.counts > 0]
    )
    letter_counts = np.add.reduceat(
        features.sum_by_entry(features.scripts > 0)[features.entries], span_starts
    )
    span_scores = np.add.reduceat(
        np.maximum(scores, -2 * _MAX_WORD_EVIDENCE, out=scores), span_starts, axis=1
    ).astype(float)
    for text_idx, (low, high) in enumerate(
        pairwise(np.searchsorted(span_starts, words.bounds))
    ):
        span_labels = labels[span_starts[low:high]]
        letters_by_lang = np.bincount(span_labels, letter_counts[low:high])
        if not letters_by_lang.any():
            continue
        top_lang = letters_by_lang.argmax()
        lang_scores = span_scores[:, low:high] @ (span_labels == top_lang)
        confidence = np.exp(lang_scores[top_lang] - np.logaddexp.reduce(lang_scores))
        byte_offsets = [
            words.text_offsets[text_idx],
            *words.starts[span_starts[low + 1 : high]],
            words.text_offsets[text_idx + 1] - 1,
        ]
        char_offsets = lengths_to_offsets(
            [
                len(words.data[start:stop].decode())
                for start, stop in pairwise(byte_offsets)
            ]
        ).tolist()
        spans = [
            (model.languages[label], start, end)
            for label, (start, end) in zip(span_labels, pairwise(char_offsets))
        ]
        predictions[text_idx] = (
            model.languages[top_lang],
            confidence * (letters_by_lang[top_lang] / letters_by_lang.sum()),
            spans,
        )
    return pa.array(predictions, _PREDICTION_TYPE)


def with_languages(
    docs: DataFrame, model: LanguageModel, switch_penalty: float = SWITCH_PENALTY
) -> DataFrame:
    """Add or replace ``lang_pred``, ``score`` and ``lang_spans`` (contiguous code point ranges covering the text).

    ``lang_pred`` is the language whose spans contain the most letters, with ties broken by name. ``score`` is its share
    of the letters times its posterior probability on those spans. Null texts, texts without letters, and all texts
    under an empty model get ``und`` with score 0 and no spans. Predictions depend only on the text, so ids and
    duplicate rows need no special handling. Empty input returns no rows. Long texts are not truncated.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        SimpleNamespace(**vars(model), script_table=_build_script_table())
    )
    slice_bytes = _SCORE_BATCH_BYTES // max(len(model.languages), 6)
    prediction = map_texts(
        lambda texts: _predict_languages(texts, broadcast_model.value, switch_penalty),
        "text",
        _PREDICTION_TYPE,
        slice_bytes,
    )
    fields = {name: col("lang_pred")[name] for name in _PREDICTION_TYPE.names}
    return docs.withColumn("lang_pred", prediction).withColumns(fields)
