"""Remove passages that also occur in an earlier document, using fixed-size blocks as anchors.

When a text is split into non-overlapping blocks of ``b`` words, any ``2b - 1`` consecutive words contain a full block.
It is therefore enough to index those blocks:

1. **Probe.** Look up every rolling window of ``b`` words in the index. A block is a *hit* if it equals a window in
   another document.
2. **Extend.** Extend each hit to the minimum length, for every split of the additional words between left and right.
   Group the extensions by fingerprint to find their earliest document without comparing duplicates pairwise.
3. **Compare.** Send each excerpt marked for removal to that source document and verify it word by word. Identical
   excerpts are verified once. On a hash collision, the earliest document is resolved from the extension's text instead.
4. **Chain.** Merge overlapping or adjacent extensions that occur in an earlier document into maximal repeats.

Documents are partitioned into shards and keys into the same number of buckets, based on the measured corpus size.
Each shard deduplicates its keys before sending them, so frequent passages cannot skew a bucket. Keys are shuffled in
packed arrays, at about four bytes per probe, and in two hops for large shard counts (see :mod:`sigwin.llm.routing`).
"""

import math
import secrets
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    isnull,
    lit,
    octet_length,
    pmod,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from sigwin.llm.batches import (
    lengths_to_offsets,
    concat_ranges,
    slice_by_bytes,
    sanitize_text,
)
from sigwin.llm.routing import MAX_DIRECT_PEERS, ShuffleRoute, unpack_messages
from sigwin.llm.words import RollingHash, TokenizedTexts, covered, splitmix64_mix

# Flags in a probe's two lowest bits: the window is an indexed block; it occurs in multiple documents of its shard.
_BLOCK, _SHARED = 1, 2
_MAX_DOC_ID = np.iinfo(np.int64).max
# Content-defined chunking: one in this many fingerprints starts a new excerpt, so near duplicates share most excerpts.
_EXCERPT_WINDOWS = 128
_COMPARE_BATCH_BYTES = 4 << 20

_PROBE_SCHEMA = "key array<int>"
_EXTENSION_SCHEMA = "key array<long>, first_id array<long>"
_EXCERPT_SCHEMA = "source_id long, text string, first_id long"
_CORRECTION_SCHEMA = "receiver int, key long, words string, first_id long"
_CORRECTION_ARROW_SCHEMA = pa.schema(
    {"receiver": "int32", "key": "int64", "words": "string", "first_id": "int64"}
)
_RESULT_SCHEMA = (
    "doc_id long, text string, n_words long, n_removed long, "
    "repeats array<struct<start: long, end: long, source_id: long>>"
)


class _KeyGroups:
    """Sort-based group-by over a NumPy key array, with groups ordered by key."""

    def __init__(self, keys: np.ndarray):
        self._order = np.argsort(keys)
        sorted_keys = keys[self._order]
        self._starts = np.flatnonzero(np.diff(sorted_keys, prepend=~sorted_keys[:1]))
        self.keys = sorted_keys[self._starts]
        self.sizes = np.diff(self._starts, append=len(keys))

    def reduce(self, operation: np.ufunc, values: np.ndarray) -> np.ndarray:
        """Aggregate ``values`` with ``operation``, returning one result per group."""
        return operation.reduceat(values[self._order], self._starts)

    def spread(self, group_values: np.ndarray) -> np.ndarray:
        """Map each group's value back to its rows, in input order."""
        row_values = np.empty(len(self._order), group_values.dtype)
        row_values[self._order] = np.repeat(group_values, self.sizes)
        return row_values


class _Shard:
    """The tokenized documents of one shard, with a hash and a document id for each word."""

    def __init__(self, docs: pa.Table, hash_key: int):
        self.words = TokenizedTexts(docs["text"].combine_chunks())
        self.hashes = self.words.hashes(hash_key)
        self.ids = np.repeat(
            docs["doc_id"].fill_null(_MAX_DOC_ID).to_numpy(), self.words.counts
        )

    def fingerprints(self, starts: np.ndarray, length: int) -> np.ndarray:
        return splitmix64_mix(RollingHash(self.hashes).windows(length)[starts]).view(
            np.int64
        )

    def all_words(self) -> pa.Array:
        return self.words.strings(np.arange(len(self.ids)))

    def passages(self, starts: np.ndarray, lengths: np.ndarray | int) -> pa.Array:
        """Return the word spans given by ``starts`` and ``lengths`` as space-separated strings."""
        lengths = np.broadcast_to(lengths, len(starts))
        word_lists = pa.LargeListArray.from_arrays(
            lengths_to_offsets(lengths),
            self.words.strings(concat_ranges(starts, lengths)),
        )
        return pc.binary_join(word_lists, pa.scalar(" ", pa.large_string())).cast(
            pa.string()
        )


@dataclass(frozen=True)
class _DuplicateSearch:
    """The per-shard and per-bucket stages of the search, and the shuffle routes between them."""

    min_words: int
    buckets: int
    hash_key: int
    key_bits: int
    probes: ShuffleRoute
    extensions: ShuffleRoute

    @property
    def block_words(self) -> int:
        return (self.min_words + 1) // 2

    def _windows(self, shard: _Shard) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each rolling window's start, packed key (bucket, 30-bit key, two flag bits) and whether it is a block.

        Bucket size is bounded, so the collision rate is the same at any scale. False hits find no match when extended.
        """
        starts = shard.words.window_starts(self.block_words)
        hashes = shard.fingerprints(starts, self.block_words)
        packed_keys = (hashes >> 32) % self.buckets << 32 | hashes & 0xFFFFFFFC
        return (
            starts,
            packed_keys,
            shard.words.positions()[starts] % self.block_words == 0,
        )

    def _extensions(self, shard: _Shard) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and fingerprint of every window of ``min_words`` words."""
        starts = shard.words.window_starts(self.min_words)
        return starts, shard.fingerprints(starts, self.min_words) >> 64 - self.key_bits

    def _sources(
        self, shard: _Shard, matches: pa.Table
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each extension's start, fingerprint and earliest matching id (``_MAX_DOC_ID`` if it had no hit)."""
        starts, keys = self._extensions(shard)
        _, matched_keys, first_ids = unpack_messages(matches, "key", "first_id")
        groups = _KeyGroups(np.concatenate([keys, matched_keys]))
        candidate_ids = np.concatenate([np.full(len(starts), _MAX_DOC_ID), first_ids])
        return (
            starts,
            keys,
            groups.spread(groups.reduce(np.minimum, candidate_ids))[: len(starts)],
        )

    def probe(self, group_key: tuple, docs: pa.Table) -> pa.Table:
        shard = _Shard(docs, self.hash_key)
        starts, packed_keys, is_block = self._windows(shard)
        groups = _KeyGroups(packed_keys)
        doc_ids = shard.ids[starts]
        is_shared = groups.reduce(np.minimum, doc_ids) != groups.reduce(
            np.maximum, doc_ids
        )
        probes = (
            groups.keys
            | _BLOCK * groups.reduce(np.logical_or, is_block)
            | _SHARED * is_shared
        )
        return self.probes.send(group_key[0], probes >> 32, key=probes.astype(np.int32))

    def hit(self, group_key: tuple, probes: pa.Table) -> pa.Table:
        """Send each shard the keys of its blocks that match a window in another document."""
        senders, keys = unpack_messages(probes, "key")
        block_keys = keys & ~(_BLOCK | _SHARED)
        groups = _KeyGroups(block_keys)
        is_hit = (keys & _BLOCK > 0) & (
            (keys & _SHARED > 0) | groups.spread(groups.sizes > 1)
        )
        return self.probes.send(group_key[0], senders[is_hit], key=block_keys[is_hit])

    def extend(self, group_key: tuple, docs: pa.Table, hits: pa.Table) -> pa.Table:
        shard = _Shard(docs, self.hash_key)
        starts, packed_keys, is_block = self._windows(shard)
        buckets, keys = unpack_messages(hits, "key")
        anchors = starts[is_block][
            np.isin(
                packed_keys[is_block],
                buckets.astype(np.int64) << 32 | keys.view(np.uint32),
            )
        ]

        extra_words = self.min_words - self.block_words
        contains_anchor = covered(
            anchors, extra_words + 1, len(shard.ids) + extra_words
        )[extra_words:]
        starts, keys = self._extensions(shard)
        starts, keys = starts[is_extended := contains_anchor[starts]], keys[is_extended]
        groups = _KeyGroups(keys)
        first_ids = groups.spread(groups.reduce(np.minimum, shard.ids[starts]))
        # Preserve text order so that ids form runs, which compress well in the shuffle.
        unique_idx = np.sort(groups.reduce(np.minimum, np.arange(len(starts))))
        return self.extensions.send(
            group_key[0],
            keys[unique_idx] % self.buckets,
            key=keys[unique_idx],
            first_id=first_ids[unique_idx],
        )

    def match(self, group_key: tuple, extensions: pa.Table) -> pa.Table:
        """Send each shard the earliest document id for each of its extensions."""
        senders, keys, first_ids = unpack_messages(extensions, "key", "first_id")
        groups = _KeyGroups(keys)
        earliest_ids = groups.spread(groups.reduce(np.minimum, first_ids))
        return self.extensions.send(
            group_key[0], senders, key=keys, first_id=earliest_ids
        )

    def quote(self, docs: pa.Table, matches: pa.Table) -> pa.Table:
        """Extract an excerpt for each run of extensions whose fingerprints match the same earlier document."""
        shard = _Shard(docs, self.hash_key)
        starts, keys, source_ids = self._sources(shard, matches)
        is_repeat = source_ids < shard.ids[starts]
        starts = starts[is_repeat]
        keys = keys[is_repeat]
        source_ids = source_ids[is_repeat]
        is_contiguous = (np.diff(starts, prepend=-2) == 1) & (
            shard.words.positions()[starts] > 0
        )
        run_starts = np.flatnonzero(
            ~is_contiguous
            | (source_ids != np.roll(source_ids, 1))
            | (keys % _EXCERPT_WINDOWS == 0)
        )
        passages = shard.passages(
            starts[run_starts],
            np.diff(run_starts, append=len(starts)) + self.min_words - 1,
        )
        return pa.table(
            {
                "source_id": source_ids[run_starts],
                "text": passages,
                "first_id": shard.ids[starts[run_starts]],
            }
        )

    def compare(self, docs: pa.Table, excerpts: pa.Table) -> pa.Table:
        """Verify excerpts against their source ``doc_id`` and return each false match with its actual earliest id.

        Every document containing such an extension sends it to the same source, so the earliest can be found locally.
        """
        shard = _Shard(
            docs.filter(pc.is_in(docs["doc_id"], excerpts["doc_id"])), self.hash_key
        )
        source_starts, source_keys = self._extensions(shard)
        order = np.argsort(index_keys := source_keys ^ shard.ids[source_starts])
        source_starts = source_starts[order]
        index_keys = index_keys[order]
        vocabulary = pc.dictionary_encode(shard.all_words())
        source_tokens = vocabulary.indices.to_numpy()
        false_matches = {}

        for batch_slice in slice_by_bytes(excerpts["text"], _COMPARE_BATCH_BYTES):
            batch = _Shard(excerpts[batch_slice], self.hash_key)
            starts, keys = self._extensions(batch)
            excerpt_tokens = (
                pc.index_in(batch.all_words(), vocabulary.dictionary)
                .fill_null(-1)
                .to_numpy()
            )
            # Check each extension against the windows with the same fingerprint. The first one almost always matches.
            lookup_keys = keys ^ batch.ids[starts]
            is_found = np.zeros(len(starts), bool)
            pending = np.arange(len(starts))
            cursors = np.searchsorted(index_keys, lookup_keys)
            while len(pending):
                has_candidate = (cursors < len(index_keys)) & (
                    index_keys.take(cursors, mode="clip") == lookup_keys[pending]
                )
                pending = pending[has_candidate]
                cursors = cursors[has_candidate]
                excerpt_pos = starts[pending]
                source_pos = source_starts[cursors]
                is_match = batch.ids[excerpt_pos] == shard.ids[source_pos]
                for offset in range(self.min_words):
                    is_match &= (
                        excerpt_tokens[excerpt_pos + offset]
                        == source_tokens[source_pos + offset]
                    )
                is_found[pending[is_match]] = True
                pending = pending[~is_match]
                cursors = cursors[~is_match] + 1

            starts, keys = starts[~is_found], keys[~is_found]
            doc_ids = (
                excerpts["first_id"][batch_slice]
                .to_numpy()[batch.words.text_numbers()[starts]]
                .tolist()
            )
            for key, text, doc_id in zip(
                keys.tolist(),
                batch.passages(starts, self.min_words).to_pylist(),
                doc_ids,
            ):
                false_matches[key, text] = min(
                    doc_id, false_matches.get((key, text), doc_id)
                )
        corrections = [
            {
                "receiver": key % self.buckets,
                "key": key,
                "words": text,
                "first_id": first_id,
            }
            for (key, text), first_id in false_matches.items()
        ]
        return pa.Table.from_pylist(corrections, _CORRECTION_ARROW_SCHEMA)

    def chain(self, docs: pa.Table, matches: pa.Table) -> pa.Table:
        shard = _Shard(docs, self.hash_key)
        words = shard.words
        starts, keys, source_ids = self._sources(shard, matches)
        if len(matches) and (corrections := matches["corrections"][0].as_py()):
            first_id_by_passage = {
                correction["words"]: correction["first_id"]
                for correction in corrections
            }
            collision_idx = np.flatnonzero(
                np.isin(keys, [correction["key"] for correction in corrections])
            )
            passages = shard.passages(starts[collision_idx], self.min_words).to_pylist()
            source_ids[collision_idx] = list(
                map(first_id_by_passage.get, passages, source_ids[collision_idx])
            )
        is_repeat = source_ids < shard.ids[starts]
        starts = starts[is_repeat]
        source_ids = source_ids[is_repeat]

        text_idx = words.text_numbers()[starts]
        run_starts = np.flatnonzero(
            (np.diff(starts, prepend=0) > self.min_words)
            | (np.diff(text_idx, prepend=-1) > 0)
        )
        positions = starts - words.bounds[text_idx]
        ends = np.maximum.reduceat(positions, run_starts) + self.min_words
        repeats = pa.StructArray.from_arrays(
            [positions[run_starts], ends, np.minimum.reduceat(source_ids, run_starts)],
            ["start", "end", "source_id"],
        )
        offsets = lengths_to_offsets(
            np.bincount(text_idx[run_starts], minlength=len(docs))
        ).astype(np.int32)
        is_removed = covered(starts, self.min_words, len(shard.ids))
        return pa.table(
            {
                "doc_id": docs["doc_id"],
                "text": words.joined(~is_removed),
                "n_words": words.counts,
                "n_removed": words.sum_by_text(is_removed),
                "repeats": pa.ListArray.from_arrays(offsets, repeats),
            }
        )


def _route_corrections_to_shards(
    extensions: pa.Table, corrections: pa.Table
) -> pa.Table:
    """Route each correction to the shards that contain its fingerprint."""
    if not len(corrections):
        return corrections
    shard_keys = pa.table(unpack_messages(extensions, "key"), names=["receiver", "key"])
    return shard_keys.join(
        corrections.drop_columns("receiver"),
        "key",
        join_type="inner",
        use_threads=False,
    )


def remove_repeated_passages(
    docs_df: DataFrame,
    min_words: int = 13,
    shard_bytes: int = 6 << 20,
    key_bits: int = 64,
    max_direct_shards: int = MAX_DIRECT_PEERS,
) -> DataFrame:
    """Remove every span of ``min_words`` consecutive words that also occurs in a document with a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared without normalization, always against the original input. Each
    input row produces one row with ``doc_id``, ``text`` (the remaining words, space-separated), ``n_words``,
    ``n_removed`` and ``repeats``: the maximal removed word ranges, each with the earliest document that shares part of
    it. Other columns are ignored.

    A null text has no words. Repeats within one text, or among rows with the same id, are kept. Null ids sort last.
    Empty input returns no rows. The result is exact: matches are verified word by word before removal, so a smaller
    ``key_bits`` only adds work. Each run uses a new random hash key, so input cannot be crafted to cause collisions.

    A task needs about thirty times ``shard_bytes`` of memory, or thirty times the size of one id's texts if that is
    larger; long texts are not split. Above ``max_direct_shards``, keys are shuffled through relays, which does not
    affect the result.
    """
    if min_words < 1 or not 1 <= key_bits <= 64:
        raise ValueError("min_words must be at least 1, and key_bits from 1 to 64.")
    texts_df = docs_df.select(
        col("doc_id").cast("long").alias("doc_id"), sanitize_text().alias("text")
    )
    corpus_bytes = (
        docs_df.agg(F.sum(zeroifnull(octet_length("text")) + 16)).first()[0] or 0
    )
    n_shards = max(
        math.ceil(corpus_bytes / shard_bytes),
        4 * docs_df.sparkSession.sparkContext.defaultParallelism,
    )
    probe_route, extension_route = (
        ShuffleRoute(fields, n_shards, max_direct_shards)
        for fields in (_PROBE_SCHEMA, _EXTENSION_SCHEMA)
    )
    search = _DuplicateSearch(
        min_words,
        n_shards,
        secrets.randbits(63),
        key_bits,
        probes=probe_route,
        extensions=extension_route,
    )

    # All stages reuse this shuffle. Rows are sharded by id, or by text if the id is null, as those are never a source.
    shard_id = pmod(
        xxhash64("doc_id", when(isnull("doc_id"), col("text"))), lit(n_shards)
    ).cast("int")
    sharded_df = texts_df.withColumn("shard", shard_id).repartition("shard")

    def cogroup_with_texts(messages_df: DataFrame):
        return (
            sharded_df.toDF(*sharded_df.columns)
            .groupBy("shard")
            .cogroup(messages_df.groupBy("receiver"))
        )

    def run_bucket_stage(
        messages_df: DataFrame,
        stage_fn: Callable[[tuple, pa.Table], pa.Table],
        route: ShuffleRoute,
    ) -> DataFrame:
        return route.deliver(
            messages_df.groupBy("receiver").applyInArrow(
                lambda key, messages: stage_fn(key, messages), route.schema
            )
        )

    probes_df = sharded_df.groupBy("shard").applyInArrow(
        lambda key, docs: search.probe(key, docs), probe_route.schema
    )
    hits_df = run_bucket_stage(probe_route.deliver(probes_df), search.hit, probe_route)
    extended_hits_df = cogroup_with_texts(hits_df).applyInArrow(
        lambda key, docs, hits: search.extend(key, docs, hits), extension_route.schema
    )
    extensions_df = extension_route.deliver(extended_hits_df)
    matches_df = run_bucket_stage(
        extensions_df, search.match, extension_route
    ).repartition("receiver")

    excerpts_df = cogroup_with_texts(matches_df).applyInArrow(
        lambda docs, matches: search.quote(docs, matches), _EXCERPT_SCHEMA
    )
    distinct_excerpts_df = excerpts_df.groupBy(
        col("source_id").alias("doc_id"), "text"
    ).agg(F.min("first_id").alias("first_id"))
    grouped_by_source = cogroup_with_texts(
        distinct_excerpts_df.withColumn("receiver", shard_id)
    )
    false_matches_df = grouped_by_source.applyInArrow(
        lambda docs, excerpts: search.compare(docs, excerpts), _CORRECTION_SCHEMA
    )
    grouped_by_bucket = (
        extensions_df.toDF(*extensions_df.columns)
        .groupBy("receiver")
        .cogroup(false_matches_df.groupBy("receiver"))
    )
    corrections_agg = collect_list(struct("key", "words", "first_id")).alias(
        "corrections"
    )
    corrections_df = (
        grouped_by_bucket.applyInArrow(_route_corrections_to_shards, _CORRECTION_SCHEMA)
        .groupBy("receiver")
        .agg(corrections_agg)
    )
    verified_df = matches_df.join(corrections_df.hint("merge"), "receiver", "left")
    return cogroup_with_texts(verified_df).applyInArrow(
        lambda docs, matches: search.chain(docs, matches), _RESULT_SCHEMA
    )
