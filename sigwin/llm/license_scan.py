"""Detect license names and notices in texts, including notices that are truncated, rewrapped or have names filled in.

A single suffix automaton indexes the words of all templates. One pass over a text yields its matching statistics: the
longest match ending at each word. License names are detected directly from these. For notices, suffix links give each
template's portion of a long match; these matches are chained in order, and chains with enough coverage are reported.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. The scan is map-only and needs
no shuffle. Outside long matches, the cost per word is independent of the number of templates.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import cache
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from sigwin.llm.batches import map_texts
from sigwin.llm.int_table import ABSENT
from sigwin.llm.license_templates import BASE, NOTICE, TEMPLATES, LicenseTemplate
from sigwin.llm.suffix_automaton import SuffixAutomaton
from sigwin.llm.words import TokenizedTexts

# Every task holds the automaton in memory, at about 700 bytes per template word.
MAX_TEMPLATE_WORDS = 250_000

_WORD_BYTE_MASK = bytes(value > 127 or bytes([value]).isalnum() for value in range(256))
_OFFSET_FIELDS = dict.fromkeys(
    ("first_word", "end_word", "start", "end", "template_start", "template_end"),
    pa.int64(),
)
_FINDINGS_TYPE = pa.list_(
    pa.struct(
        {
            "label": pa.string(),
            "kind": pa.string(),
            **_OFFSET_FIELDS,
            "coverage": pa.float64(),
        }
    )
)
_SCAN_RESULT_TYPE = pa.struct({"n_words": pa.int64(), "licenses": _FINDINGS_TYPE})


class _MatchSpan(NamedTuple):
    """Aligned word ranges (end-exclusive) in a text and a template. ``covered`` is the number of matching words."""

    start: int
    end: int
    template: int
    template_start: int
    template_end: int
    covered: int


def _words(texts: pa.Array) -> TokenizedTexts:
    return TokenizedTexts(pc.ascii_lower(texts), _WORD_BYTE_MASK)


def _chain_matches(matches: Sequence[_MatchSpan], max_gap: int) -> list[_MatchSpan]:
    """Return the highest-coverage chain ending at each match. ``matches`` must be for one template, in text order.

    A chain advances in both the text and the template, and skips at most ``max_gap`` text words between matches.
    """
    chains = []
    for match in matches:
        best = match
        for prev_chain in reversed(chains):
            if match.start - prev_chain.end > max_gap:
                break
            gain = min(
                match.covered,
                match.end - prev_chain.end,
                match.template_end - prev_chain.template_end,
            )
            if gain > 0 and prev_chain.covered + gain > best.covered:
                best = prev_chain._replace(
                    end=match.end,
                    template_end=match.template_end,
                    covered=prev_chain.covered + gain,
                )
        chains.append(best)
    return chains


class LicenseScanner:
    """Chains matches of at least ``min_match`` words across gaps of up to ``max_gap`` words, and reports a notice when
    its coverage reaches ``min_coverage``. ``templates`` may include full license texts and are deduplicated.
    """

    def __init__(
        self,
        templates: Sequence[LicenseTemplate] = TEMPLATES,
        min_match: int = 4,
        max_gap: int = 20,
        min_coverage: float = 0.5,
    ):
        self.templates = list(dict.fromkeys(templates))
        self.min_match = min_match
        self.max_gap = max_gap
        self.min_coverage = min_coverage
        words = _words(
            pa.array([template.text for template in self.templates], pa.string())
        )
        if not (0 < words.counts.sum() <= MAX_TEMPLATE_WORDS and words.counts.all()):
            raise ValueError(
                f"Every template needs a word, and all together may have {MAX_TEMPLATE_WORDS}."
            )
        if min_match < 1 or not 0 < min_coverage <= 1:
            raise ValueError(
                "min_match must be positive, and min_coverage above 0 and at most 1."
            )
        encoded = words.strings(np.arange(words.bounds[-1])).dictionary_encode()
        sequences = [
            tokens.tolist()
            for tokens in np.split(encoded.indices.to_numpy(), words.bounds[1:-1])
        ]
        self._vocabulary = encoded.dictionary
        self._sizes = words.counts.tolist()
        self._automaton = SuffixAutomaton(sequences, len(self._vocabulary))

    def _coverage(self, span: _MatchSpan) -> float:
        return span.covered / self._sizes[span.template]

    def _spans(self, words: TokenizedTexts) -> Iterator[_MatchSpan]:
        """Yield every exact template match, and every chain that covers at least ``min_coverage`` of a notice."""
        tokens = pc.index_in(
            words.strings(np.arange(words.bounds[-1])), self._vocabulary
        ).fill_null(ABSENT)
        states, lengths = self._automaton.matching_statistics(
            tokens.to_numpy(), words.bounds
        )
        for last_word, template_idx in self._automaton.whole_sequences(states, lengths):
            size = self._sizes[template_idx]
            yield _MatchSpan(
                last_word + 1 - size, last_word + 1, template_idx, 0, size, size
            )

        last_words = np.flatnonzero(lengths >= self.min_match)
        matches = defaultdict(dict)
        text_ids = np.searchsorted(words.bounds, last_words, "right")
        cached_suffixes = cache(self._automaton.longest_suffixes)
        for text_id, end, state, length in np.column_stack(
            [text_ids, last_words + 1, states[last_words], lengths[last_words]]
        ).tolist():
            for template_idx, template_end, max_length in cached_suffixes(
                state, self.min_match
            ):
                if self.templates[template_idx].kind == NOTICE:
                    size = min(length, max_length)
                    # Key by start offsets so an extended match overwrites its own prefix.
                    match = _MatchSpan(
                        end - size,
                        end,
                        template_idx,
                        template_end - size,
                        template_end,
                        size,
                    )
                    matches[text_id, template_idx][
                        match.start, match.template_start
                    ] = match
        for template_matches in matches.values():
            chains = _chain_matches(
                sorted(template_matches.values(), key=attrgetter("end")), self.max_gap
            )
            yield from (
                chain for chain in chains if self._coverage(chain) >= self.min_coverage
            )

    def _chosen(self, words: TokenizedTexts) -> list[_MatchSpan]:
        """Keep all base phrases, then greedily select other spans, best first, if under half their words overlap."""
        occupied = np.zeros(words.bounds[-1], bool)
        selected = []
        for span in sorted(
            self._spans(words),
            key=lambda span: (-span.covered * self._coverage(span), span),
        ):
            if self.templates[span.template].kind == BASE:
                selected.append(span)
            elif (
                2 * np.count_nonzero(occupied[span.start : span.end])
                < span.end - span.start
            ):
                occupied[span.start : span.end] = True
                selected.append(span)
        return sorted(selected)

    def scan(self, texts: pa.Array) -> pa.StructArray:
        """Return a struct of ``n_words`` and ``licenses`` for each text."""
        words = _words(texts)
        findings = [[] for _ in range(len(texts))]
        continuation_bytes = np.flatnonzero(
            np.frombuffer(words.data, np.uint8) >> 6 == 0b10
        )
        for span in self._chosen(words):
            text_idx = np.searchsorted(words.bounds, span.start, "right") - 1
            byte_offsets = np.array(
                [
                    words.text_offsets[text_idx],
                    words.starts[span.start],
                    words.ends[span.end - 1],
                ]
            )
            text_start, start, end = byte_offsets - np.searchsorted(
                continuation_bytes, byte_offsets
            )
            (label, _, kind), word_offset = (
                self.templates[span.template],
                words.bounds[text_idx],
            )
            relative_offsets = (
                span.start - word_offset,
                span.end - word_offset,
                start - text_start,
                end - text_start,
            )
            findings[text_idx].append(
                (
                    label,
                    kind,
                    *relative_offsets,
                    span.template_start,
                    span.template_end,
                    self._coverage(span),
                )
            )
        return pa.StructArray.from_arrays(
            [pa.array(words.counts), pa.array(findings, _FINDINGS_TYPE)],
            fields=list(_SCAN_RESULT_TYPE),
        )


def with_licenses(docs: DataFrame, scanner: LicenseScanner | None = None) -> DataFrame:
    """Scan ``text`` and add ``n_words`` and ``licenses`` columns. The default scanner uses the built-in templates.

    Each finding has the template's ``label`` and ``kind``; zero-based, end-exclusive offsets in words (``first_word``,
    ``end_word``), code points (``start``, ``end``) and template words; and the template's ``coverage``. Findings are
    sorted by position. Ties between overlapping findings are broken by position, then by template order.

    Null and empty texts have no words and no findings. Long texts are scanned in full, in linear time. No other column
    is read, so duplicate rows and null ids need no special handling. Existing ``n_words`` and ``licenses`` columns are
    replaced. Empty input returns no rows.
    """
    scanned = docs.withColumn(
        "licenses",
        map_texts((scanner or LicenseScanner()).scan, "text", _SCAN_RESULT_TYPE),
    )
    return scanned.withColumns(
        {name: col("licenses")[name] for name in _SCAN_RESULT_TYPE.names}
    )
