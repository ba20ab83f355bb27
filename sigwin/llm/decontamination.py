"""Detect documents that contain a benchmark item, even if its passages are reordered or separated by other text.

Tokens are lowercased runs of letters and digits, or single characters in scripts written without spaces.
A *seed* is an n-gram of ``min_match`` tokens shared by a document and an item, or the entire item if it is shorter.

Seeds are found with a map-side hash join against the broadcast benchmark. A benchmark too large for one broadcast is
processed in blocks. Tiles are made up of seeds, so greedy string tiling only needs to run on pairs whose seeds cover
enough of the item. This prefilter introduces no false negatives.
"""

import math
from collections.abc import Iterator
from functools import reduce
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    coalesce,
    col,
    collect_set,
    concat,
    flatten,
    lit,
    octet_length,
    pmod,
    struct,
    transform,
    xxhash64,
)

from sigwin.llm.batches import map_texts, concat_ranges, sanitize_text
from sigwin.llm.documents import join_by_document_key, explode_with_document_key
from sigwin.llm.tiling import greedy_tiles
from sigwin.llm.words import RollingHash, TokenizedTexts, tokenize_words, splitmix64_mix
from sigwin.runtime import materialize

MIN_MATCH = 4
MIN_COVERAGE = 0.5
BLOCK_BYTES = 16 << 20

# Scripts written without spaces between words.
_UNSPACED_SCRIPT_PATTERN = (
    r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}])"
)

_TILE_TYPE = pa.struct(
    {"item_start": pa.int32(), "doc_start": pa.int32(), "length": pa.int32()}
)
_LEAKS_TYPE = pa.list_(
    pa.struct(
        {"item_id": pa.int64(), "coverage": pa.float64(), "tiles": pa.list_(_TILE_TYPE)}
    )
)


def _tokens(texts: pa.Array) -> TokenizedTexts:
    return tokenize_words(
        pc.replace_substring_regex(texts, _UNSPACED_SCRIPT_PATTERN, r" \1 "),
        digits=True,
    )


def _build_seed_indexes(items: pa.Table, min_match: int) -> list[SimpleNamespace]:
    """Build one index per seed length for a block of benchmark items."""
    seed_lengths = np.minimum(_tokens(items["text"].combine_chunks()).counts, min_match)
    return [
        _build_seed_index(items.filter(seed_lengths == length), length)
        for length in set(seed_lengths.tolist()) - {0}
    ]


def _build_seed_index(items: pa.Table, min_match: int) -> SimpleNamespace:
    """Build an index of the items' tokens and sorted seed hashes, with a single-hash Bloom filter for lookups."""
    words = _tokens(items["text"].combine_chunks())
    starts = words.window_starts(min_match)
    seeds = RollingHash(words.hashes()).windows(min_match)[starts]
    order = np.argsort(seeds)
    filter_bits = max((8 * len(seeds)).bit_length(), 20)
    bloom_filter = np.zeros(1 << filter_bits, bool)
    bloom_filter[seeds >> (64 - filter_bits)] = True
    return SimpleNamespace(
        item_ids=items["item_id"].to_pylist(),
        min_match=min_match,
        tokens=words.strings(np.arange(words.bounds[-1])),
        bounds=words.bounds,
        seeds=seeds[order],
        seed_starts=starts[order],
        may_be_seed=bloom_filter,
        filter_shift=64 - filter_bits,
    )


def _find_candidate_items(
    index: SimpleNamespace, seeds: np.ndarray, min_match: int, min_coverage: float
) -> np.ndarray:
    """Return the indices of items whose combined coverage by ``seeds`` is at least ``min_coverage``."""
    lows, highs = (
        np.searchsorted(index.seeds, np.unique(seeds), side)
        for side in ("left", "right")
    )
    starts = np.sort(index.seed_starts[concat_ranges(lows, highs - lows)])
    items, group_starts = np.unique(
        np.searchsorted(index.bounds, starts, "right") - 1, return_index=True
    )
    covered_tokens = np.add.reduceat(
        np.minimum(np.diff(starts, append=len(index.tokens)), min_match), group_starts
    )
    return items[
        covered_tokens / (index.bounds[items + 1] - index.bounds[items]) >= min_coverage
    ]


def _find_tiles(
    item_tokens: pa.Array, doc_tokens: pa.Array, min_match: int
) -> list[tuple[int, int, int]]:
    """Run greedy string tiling on an item and a document.

    Tokens are encoded by their first position in the item, so hash collisions between words cannot produce a tile.
    """
    encoded = (
        pc.index_in(tokens, item_tokens).fill_null(len(item_tokens)).to_numpy()
        for tokens in (item_tokens, doc_tokens)
    )
    return greedy_tiles(
        *(splitmix64_mix(token_ids.astype(np.uint64)) for token_ids in encoded),
        min_match,
    )


def _detect_leaks(
    texts: pa.Array, indexes: list[SimpleNamespace], min_coverage: float
) -> pa.Array:
    words = _tokens(texts)
    leaks = [[] for _ in range(len(texts))]
    rolling_hash = RollingHash(words.hashes())
    for index in indexes:
        for text_idx, leak in _iter_index_leaks(
            words, rolling_hash.windows(index.min_match), index, min_coverage
        ):
            leaks[text_idx].append(leak)
    return pa.array(leaks, _LEAKS_TYPE)


def _iter_index_leaks(
    words: TokenizedTexts,
    window_hashes: np.ndarray,
    index: SimpleNamespace,
    min_coverage: float,
) -> Iterator[tuple]:
    """Yield ``(text_idx, leak)`` for each indexed item found in a text."""
    min_match = index.min_match
    hits = np.flatnonzero(index.may_be_seed[window_hashes >> index.filter_shift])
    hits = hits[
        np.searchsorted(index.seeds, window_hashes[hits])
        < np.searchsorted(index.seeds, window_hashes[hits], "right")
    ]
    lows = np.searchsorted(hits, words.bounds[:-1])
    highs = np.searchsorted(hits, words.bounds[1:] - min_match + 1)

    for text_idx in np.flatnonzero(lows < highs):
        text_hits = hits[lows[text_idx] : highs[text_idx]]
        if not len(
            candidates := _find_candidate_items(
                index, window_hashes[text_hits], min_match, min_coverage
            )
        ):
            continue
        doc_tokens, offset = words.strings(
            np.arange(text_hits[0], text_hits[-1] + min_match)
        ), int(text_hits[0] - words.bounds[text_idx])
        for item_idx in candidates:
            item_tokens = index.tokens[
                index.bounds[item_idx] : index.bounds[item_idx + 1]
            ]
            tiles = [
                (item_start, offset + doc_start, size)
                for item_start, doc_start, size in _find_tiles(
                    item_tokens, doc_tokens, min_match
                )
            ]
            coverage = sum(size for _, _, size in tiles) / len(item_tokens)
            if coverage >= min_coverage:
                yield text_idx, (index.item_ids[item_idx], coverage, tiles)


def with_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match: int = MIN_MATCH,
    min_coverage: float = MIN_COVERAGE,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add a ``leaks`` column listing the ``benchmark`` items (``item_id``, ``text``) that meet ``min_coverage``.

    Each leak has an ``item_id``, ``coverage`` and ``tiles`` in token positions. Leaks are sorted by descending
    coverage, then by id. An existing ``leaks`` column is replaced. An item shorter than ``min_match`` tokens matches
    wherever it appears in full, so exclude short answers such as "yes" from the benchmark. Items without tokens never
    match, and duplicate items count once. Null or empty texts and an empty benchmark produce no leaks. Long texts are
    not truncated. Rows with duplicate or null ids are evaluated by their text. Empty input returns no rows.

    The corpus is scanned once per ``block_bytes`` of benchmark text. A single block needs no join or materialization.
    """
    if min_match < 1 or not 0 < min_coverage <= 1:
        raise ValueError(
            "min_match must be positive, and min_coverage above 0 and at most 1."
        )
    items = benchmark.select(
        col("item_id").cast("long").alias("item_id"), sanitize_text().alias("text")
    ).distinct()
    num_blocks = math.ceil(
        (items.agg(F.sum(octet_length("text") + 16)).first()[0] or 1) / block_bytes
    )

    def broadcast_index(block: int) -> Broadcast:
        block_items = items.filter(
            pmod(xxhash64("item_id", "text"), lit(num_blocks)) == block
        ).toArrow()
        return docs.sparkSession.sparkContext.broadcast(
            _build_seed_indexes(block_items, min_match)
        )

    def search(index: Broadcast) -> Column:
        return map_texts(
            lambda texts: _detect_leaks(texts, index.value, min_coverage),
            "text",
            _LEAKS_TYPE,
        )

    def materialize_block_leaks(block: int) -> DataFrame:
        index = broadcast_index(block)
        block_leaks = materialize(explode_with_document_key(docs, search(index)))
        index.destroy()
        return block_leaks

    leaks = search(broadcast_index(0))
    if num_blocks > 1:
        remaining_leaks = reduce(
            DataFrame.union, map(materialize_block_leaks, range(1, num_blocks))
        )
        leaks_by_doc = remaining_leaks.groupBy("document").agg(
            collect_set("found").alias("leaks")
        )
        docs = join_by_document_key(
            docs, leaks_by_doc, 64 + 104 * F.size(flatten("leaks.tiles"))
        )
        leaks = concat(leaks, coalesce("leaks", array()))
    sortable_leaks = transform(
        leaks, lambda leak: struct(-leak.coverage, leak.alias("leak"))
    )
    return docs.withColumn("leaks", array_sort(sortable_leaks)["leak"])
