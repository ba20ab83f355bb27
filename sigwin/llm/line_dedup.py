"""Deduplicate runs of lines across the corpus using content-defined chunking and an exact second pass.

A rolling hash over the last few line hashes sets the chunk boundaries, and duplicate chunks are removed in full.
Repeated passages rarely align with those boundaries, so the remainder is handled by *links*: overlapping shingles of
exactly ``min_lines`` non-blank lines. Every repeated passage is a sequence of repeated links, regardless of chunking.

The corpus-wide count shuffles only hashes. A second scan chunks the texts again and emits only the chunks and links
with a repeated hash, which are then compared byte by byte. The scan looks up repeated hashes in a Bloom filter if they
fit in one. Otherwise, a join on the hash gives each document the list of repeated hashes it contains.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    array_sort,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    explode_outer,
    get,
    left,
    length,
    lit,
    octet_length,
    size,
    struct,
    substring,
    transform,
    when,
    zeroifnull,
    zip_with,
)
from pyspark.sql.pandas.types import from_arrow_type

from sigwin.functions.arrays import let
from sigwin.llm.batches import to_utf8_bytes, map_texts, slice_by_bytes, sanitize_text
from sigwin.llm.bloom import BYTES_PER_HASH, MAX_FILTER_BYTES, BloomFilter
from sigwin.llm.documents import (
    join_by_document_key,
    prepare_join_side,
    explode_with_document_key,
)
from sigwin.runtime import materialize

_HASHES = pa.list_(pa.int64())
_SPAN = ("start", "end", "start_line", "end_line", "chunk_lines")
_CHUNKS = pa.list_(
    pa.struct({**dict.fromkeys(_SPAN, pa.int32()), "content": pa.binary()})
)
_MODULUS = (1 << 61) - 1
_BASE = 1_000_003


class Chunk(NamedTuple):
    """A run of lines. The byte range includes a trailing newline, even if the text lacks one; ``content`` does not.

    ``chunk_lines`` is the line count for a content-defined chunk, and zero for a link.
    """

    start: int
    end: int
    start_line: int
    end_line: int
    chunk_lines: int
    content: bytes


@dataclass(frozen=True)
class Chunker:
    """Splits a text where the rolling hash of the last ``window`` lines is a local minimum within ``reach`` lines.

    A split never leaves fewer than ``min_lines`` lines. The defaults give chunks of at least two lines, three on average.
    """

    window: int = 2
    reach: int = 1
    min_lines: int = 2
    hash_bits: int = 63

    def boundaries(self, lines: list[bytes]) -> list[int]:
        """Return the line index at which each chunk starts, followed by the total line count."""
        hashes = list(map(xxhash.xxh3_64_intdigest, lines))
        outgoing_weight = pow(_BASE, self.window, _MODULUS)
        deltas = (
            incoming - outgoing * outgoing_weight
            for incoming, outgoing in zip(hashes, [0] * self.window + hashes)
        )
        rolling_hashes = list(
            accumulate(
                deltas, lambda acc, delta: (acc * _BASE + delta) % _MODULUS, initial=0
            )
        )
        start = self.min_lines
        stop = len(lines) - self.min_lines + 1
        radius = max(self.reach, self.min_lines - 1)
        split_points = [
            i
            for i in range(start, stop)
            if min(
                range(max(i - radius, start), min(i + radius + 1, stop)),
                key=rolling_hashes.__getitem__,
            )
            == i
        ]
        return [0, *split_points, len(lines)]

    def pieces(self, text: bytes) -> list[tuple[Chunk, list[Chunk]]]:
        """Return each chunk (trimmed of blank lines) with its shorter inner links, plus each boundary-crossing link."""
        lines = text.split(b"\n")
        links = self.links(text)
        pieces = []
        link_index = 0
        for boundary in self.boundaries(lines)[1:] if links else ():
            inner_links = []
            while (
                link_index < len(links)
                and (link := links[link_index]).start_line < boundary
            ):
                link_index += 1
                if link.end_line <= boundary:
                    inner_links.append(link)
                else:
                    pieces.append((link, []))
            if inner_links:
                first, last = inner_links[0], inner_links[-1]
                span = (
                    first.start,
                    last.end,
                    first.start_line,
                    last.end_line,
                    last.end_line - first.start_line,
                )
                chunk = Chunk(*span, text[first.start : last.end - 1])
                pieces.append((chunk, inner_links if len(inner_links) > 1 else []))
        return pieces

    def links(self, text: bytes) -> list[Chunk]:
        """Return every shingle of ``min_lines`` non-blank lines, including any blank lines between them."""
        lines = text.split(b"\n")
        offsets = list(accumulate((len(line) + 1 for line in lines), initial=0))
        non_blank_indices = [i for i, line in enumerate(lines) if line.strip()]
        return [
            Chunk(
                offsets[first],
                offsets[last + 1],
                first,
                last + 1,
                0,
                text[offsets[first] : offsets[last + 1] - 1],
            )
            for first, last in zip(
                non_blank_indices, non_blank_indices[self.min_lines - 1 :]
            )
        ]

    def hash(self, chunk: Chunk) -> int:
        """Return the content hash used to count chunks and links."""
        return xxhash.xxh3_64_intdigest(chunk.content) >> (64 - self.hash_bits)


def _extract_byte_ranges(byte_ranges: Column) -> Column:
    """Extract each byte range from the text, after appending a newline to the text."""
    return let(
        concat(sanitize_text(), lit("\n")).cast("binary"),
        lambda data: transform(
            byte_ranges,
            lambda span: substring(data, span.start + 1, span.end - span.start),
        ),
    )


def _hash_chunks(
    pieces: list[tuple[Chunk, list[Chunk]]], chunker: Chunker
) -> list[int]:
    return [
        chunker.hash(part)
        for chunk, inner_links in pieces
        for part in (chunk, *inner_links)
    ]


def _hash_text_chunks(texts: pa.Array, chunker: Chunker) -> pa.Array:
    return pa.array(
        [_hash_chunks(chunker.pieces(text), chunker) for text in to_utf8_bytes(texts)],
        _HASHES,
    )


def _select_flagged_chunks(
    pieces: list[tuple[Chunk, list[Chunk]]], flags: Iterator[bool]
) -> list[Chunk]:
    """Return the flagged chunks and links, given one flag per hash. A flagged chunk subsumes its inner links."""
    selected = []
    for chunk, inner_links in pieces:
        is_chunk_flagged = next(flags)
        flagged_links = [link for link in inner_links if next(flags)]
        selected += [chunk] if is_chunk_flagged else flagged_links
    return selected


def _find_candidates_by_bloom_filter(
    docs: DataFrame, chunker: Chunker, bloom_filter: BloomFilter
) -> DataFrame:
    """Return each document's chunks and links whose hash may be repeated, according to the Bloom filter."""

    def select_candidates(texts: pa.Array) -> pa.Array:
        pieces_by_text = list(map(chunker.pieces, to_utf8_bytes(texts)))
        flags = iter(
            bloom_filter.passes(
                [h for pieces in pieces_by_text for h in _hash_chunks(pieces, chunker)]
            ).tolist()
        )
        return pa.array(
            [_select_flagged_chunks(pieces, flags) for pieces in pieces_by_text],
            _CHUNKS,
        )

    return explode_with_document_key(
        docs, map_texts(select_candidates, "text", _CHUNKS)
    )


def _find_candidates_by_join(
    docs: DataFrame, chunker: Chunker, hashes: Column, repeated_hashes: DataFrame
) -> DataFrame:
    """Return each document's chunks and links whose hash is in ``repeated_hashes``, which may be arbitrarily large."""

    def select_candidates(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, hash_lists in batches:
            for rows in slice_by_bytes(texts):
                pairs = zip(
                    map(chunker.pieces, to_utf8_bytes(texts[rows])),
                    map(set, hash_lists[rows].to_pylist()),
                )
                selected = [
                    _select_flagged_chunks(
                        pieces,
                        map(hash_set.__contains__, _hash_chunks(pieces, chunker)),
                    )
                    for pieces, hash_set in pairs
                ]
                yield pa.array(selected, _CHUNKS)

    doc_hashes = explode_with_document_key(docs, hashes).selectExpr(
        "document", "found AS hash"
    )
    matched_hashes = doc_hashes.join(repeated_hashes.hint("merge"), "hash", "semi")
    hashes_by_doc = matched_hashes.groupBy("document").agg(
        collect_set("hash").alias("wanted")
    )
    matched_docs = join_by_document_key(
        docs.select("doc_id", "text"), hashes_by_doc, 64 + 8 * size("wanted")
    ).where("wanted IS NOT NULL")
    return explode_with_document_key(
        matched_docs,
        arrow_udf(select_candidates, from_arrow_type(_CHUNKS))(
            sanitize_text(), "wanted"
        ),
    )


def _split_into_links(chunks: DataFrame, chunker: Chunker) -> DataFrame:
    """Explode chunks into their links, with offsets relative to the document."""
    content = col("content").cast("string")
    links = map_texts(
        lambda texts: pa.array(list(map(chunker.links, to_utf8_bytes(texts))), _CHUNKS),
        content,
        _CHUNKS,
    )
    exploded = chunks.select(
        "document", "start", "start_line", explode_outer(links).alias("link")
    )
    return exploded.selectExpr(
        "document",
        "start + link.start AS start",
        "start + link.end AS end",
        "start_line + link.start_line AS start_line",
        "start_line + link.end_line AS end_line",
        "link.chunk_lines",
        "link.content",
    )


def _split_first_and_duplicates(chunks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the first occurrence of each ``content``, and the positions of its duplicates."""
    materialized = materialize(chunks)
    position = struct("document", *_SPAN)
    first_occurrences = prepare_join_side(
        materialized.groupBy("content").agg(F.min(position).alias("first")),
        128 + length("content"),
    )
    duplicates = materialized.join(first_occurrences, "content").where(
        position != col("first")
    )
    return first_occurrences.select("first.*", "content"), duplicates.select(
        "document", *_SPAN
    )


def find_repeated_chunks(
    docs: DataFrame, chunker: Chunker = Chunker(), filter_bytes: int = MAX_FILTER_BYTES
) -> DataFrame:
    """Return the chunks and links that cover exactly the runs of lines whose bytes also occur earlier in the corpus.

    Each row has ``document``, the byte range ``start`` to ``end`` and the line range ``start_line`` to ``end_line``.
    Spans may overlap but are never nested. ``filter_bytes`` caps the Bloom filter size and does not affect the result.
    """
    hashes = map_texts(lambda texts: _hash_text_chunks(texts, chunker), "text", _HASHES)
    hash_counts = docs.select(explode(hashes).alias("hash")).groupBy("hash").count()
    repeated_hashes = materialize(hash_counts.where("count > 1").select("hash"))
    if BYTES_PER_HASH * repeated_hashes.count() <= filter_bytes:
        candidates = _find_candidates_by_bloom_filter(
            docs, chunker, BloomFilter(repeated_hashes, filter_bytes)
        )
    else:
        candidates = _find_candidates_by_join(docs, chunker, hashes, repeated_hashes)
    first_occurrences, duplicate_chunks = _split_first_and_duplicates(
        candidates.select("document", "found.*")
    )
    # A link never occurs first inside a duplicate chunk, so only first occurrences need to be split into links.
    _, duplicate_links = _split_first_and_duplicates(
        _split_into_links(first_occurrences, chunker)
    )
    return duplicate_chunks.unionByName(duplicate_links)


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans. The input must be sorted and contain no nested spans."""
    first_spans = F.filter(
        spans, lambda span, i: span.start > coalesce(get(spans, i - 1).end, lit(-1))
    )
    last_spans = F.filter(
        spans, lambda span, i: coalesce(get(spans, i + 1).start > span.end, lit(True))
    )
    return zip_with(
        first_spans,
        last_spans,
        lambda first, last: struct(
            first.start.alias("start"),
            last.end.alias("end"),
            (last.end_line - first.start_line).alias("lines"),
        ),
    )


def remove_repeated_chunks(docs: DataFrame, chunker: Chunker = Chunker()) -> DataFrame:
    """Remove repeated passages from ``text`` and add ``removed_chunks`` (maximal byte ranges) and ``n_lines_removed``.

    A passage is ``min_lines`` or more consecutive non-blank lines, plus any blank lines between them. It is removed if
    an identical passage starts earlier, either in a smaller ``doc_id`` (nulls last) or in the same text, so the first
    occurrence of a line is always kept. Rows with the same id and text count as one document and get the same result.
    A text with nothing to remove, such as a null, empty or single-line one, is unchanged; a text with every line
    removed becomes empty. Other columns pass through unless their names collide with the added ones. Very long texts
    are chunked without truncation, in linear time. Empty input returns no rows.

    Also adds ``n_lines_in_chunks``, the number of lines removed as whole chunks rather than as links.
    """
    removed = col("removed_chunks")
    spans = array_sort(collect_set(struct(*_SPAN)))
    n_lines_in_chunks = aggregate(
        spans, lit(0).cast("long"), lambda total, span: total + span.chunk_lines
    )
    agg_exprs = let(spans, _merge_spans).alias(
        "removed_chunks"
    ), n_lines_in_chunks.alias("n_lines_in_chunks")
    annotated_docs = join_by_document_key(
        docs,
        find_repeated_chunks(docs, chunker).groupBy("document").agg(*agg_exprs),
        72 + 40 * size(removed),
    )
    retained_ranges = zip_with(
        array_prepend(removed["end"], 0),
        array_append(removed["start"], octet_length(sanitize_text()) + 1),
        lambda start, end: struct(start.alias("start"), end.alias("end")),
    )
    deduplicated_text = let(
        array_join(_extract_byte_ranges(retained_ranges).cast("array<string>"), ""),
        lambda text: left(text, length(text) - 1),
    )
    removed_or_empty = coalesce(removed, array())
    return annotated_docs.withColumns(
        {
            "text": when(removed.isNull(), col("text")).otherwise(deduplicated_text),
            "removed_chunks": removed_or_empty,
            "n_lines_removed": aggregate(
                removed_or_empty,
                lit(0).cast("long"),
                lambda total, chunk: total + chunk.lines,
            ),
            "n_lines_in_chunks": zeroifnull("n_lines_in_chunks"),
        }
    )
