"""Byte-pair encoding (BPE) as a lazily determinised finite-state transducer.

A token sequence is the BPE encoding of its bytes if and only if no merge would cross the boundary between any two
adjacent tokens (Berglund and van der Merwe, 2023). A nondeterministic transducer can therefore encode by traversing the
vocabulary trie, guessing where each token ends, and continuing only if that token is compatible with the previous one.
Exactly one path is accepted.

A deterministic state is the set of live paths with their pending tokens. A token is emitted as soon as all paths agree
on it; the required lookahead is bounded by the vocabulary, not by the input. There are far too many states to
precompute, so each transition is built on first use. Inputs are processed in lockstep, one byte of each per step, so
that transition lookup and construction can be vectorised with NumPy.
"""

import math
from itertools import pairwise
from types import SimpleNamespace

import numpy as np

from sigwin.llm.batches import lengths_to_offsets, concat_ranges
from sigwin.llm.int_table import ABSENT, IntTable
from sigwin.llm.words import splitmix64_mix

_ROOT = 0
_START = 0
_LANE_BYTES = 48
_PARALLEL_REPAIRS = 3


def _derive_merges(ranks: dict[bytes, int]) -> dict[tuple[int, int], int]:
    """Recover the merge pair of each multi-byte token by encoding its bytes with the lower-ranked merges."""
    merges: dict[tuple[int, int], int] = {}
    for token in sorted((token for token in ranks if len(token) > 1), key=ranks.get):
        parts = [ranks[token[pos : pos + 1]] for pos in range(len(token))]
        while len(parts) > 2:
            pair_ranks = [merges.get(pair, math.inf) for pair in pairwise(parts)]
            if (min_rank := min(pair_ranks)) == math.inf:
                raise ValueError(
                    f"The token {token!r} is no merge of two earlier tokens."
                )
            pos = pair_ranks.index(min_rank)
            parts[pos : pos + 2] = [min_rank]
        merges[parts[0], parts[1]] = ranks[token]
    return merges


def compile_vocabulary(ranks: dict[bytes, int]) -> SimpleNamespace:
    """Compile a byte-level vocabulary into merge and trie arrays.

    Indexed by token: ``size`` in bytes and the ``left`` and ``right`` tokens of its merge pair. An extra sentinel token
    marks the start of the input.

    Indexed by trie node: the incoming ``edge`` (parent * 256 + byte), ``depth``, the ``token`` it represents,
    ``suffix`` (the node of its longest proper suffix) and ``live`` (the node of its longest suffix that is a proper
    prefix of some token).
    """
    if any(bytes([value]) not in ranks for value in range(256)):
        raise ValueError(
            "A byte-level vocabulary needs a token for each of the 256 bytes."
        )
    merges = _derive_merges(ranks)
    size, left, right = np.full((3, max(ranks.values()) + 2), ABSENT)
    size[list(ranks.values())] = list(map(len, ranks))
    left[list(merges.values())], right[list(merges.values())] = np.reshape(
        list(merges), (-1, 2)
    ).T

    proper_prefixes = dict.fromkeys(
        token[:length] for token in ranks for length in range(len(token))
    )
    nodes = {prefix: node_id for node_id, prefix in enumerate(proper_prefixes | ranks)}

    def find_longest_suffix(prefix: bytes, candidates: dict) -> int:
        while prefix not in candidates:
            prefix = prefix[1:]
        return nodes[prefix]

    return SimpleNamespace(
        size=size,
        left=left,
        right=right,
        edge=np.array(
            [
                nodes[prefix[:-1]] * 256 + prefix[-1] if prefix else ABSENT
                for prefix in nodes
            ]
        ),
        depth=np.array(list(map(len, nodes))),
        token=np.array([ranks.get(prefix, ABSENT) for prefix in nodes]),
        suffix=np.array([find_longest_suffix(prefix[1:], nodes) for prefix in nodes]),
        live=np.array(
            [find_longest_suffix(prefix, proper_prefixes) for prefix in nodes]
        ),
    )


def _write_to_buffer(buffer: np.ndarray, start: int, values: np.ndarray) -> np.ndarray:
    if start + len(values) > len(buffer):
        buffer = np.resize(buffer, (start + len(values)) * 3 // 2)
    buffer[start : start + len(values)] = values
    return buffer


class _StateCache:
    """Cache of the deterministic states built so far.

    A state's live paths are at its trie ``node`` and at that node's suffixes. ``delay`` is the number of bytes consumed
    but not yet emitted. For each lookback from 0 to ``delay`` bytes, the state's *trail* stores the last token of the
    input's encoding up to that position. Backtracking by these tokens' sizes recovers the pending tokens of any path.
    """

    def __init__(self, start_token: int):
        self.count, self._cells_used = 1, 1
        self.node, self.delay, self._first_cell = (
            np.zeros(1, np.int32) for _ in range(3)
        )
        self._cells = np.array([start_token], np.int32)
        self._by_hash = IntTable()

    def trail(self, states: np.ndarray, lookback: np.ndarray) -> np.ndarray:
        return self._cells[self._first_cell[states] + lookback].astype(np.int64)

    def successors(
        self,
        sources: np.ndarray,
        tokens: np.ndarray,
        nodes: np.ndarray,
        delays: np.ndarray,
    ) -> np.ndarray:
        """Return the states formed by prepending ``tokens`` to the trails of ``sources``, reusing cached states."""
        offsets = lengths_to_offsets(delays + 1)
        starts = offsets[:-1]
        lookback = concat_ranges(np.zeros_like(delays), delays + 1)
        cells = self._cells[
            np.repeat(self._first_cell[sources] - 1, delays + 1) + lookback
        ]
        cells[starts] = tokens
        new_ids = self.count + np.arange(len(sources))
        self.node = _write_to_buffer(self.node, self.count, nodes)
        self.delay = _write_to_buffer(self.delay, self.count, delays)
        self._first_cell = _write_to_buffer(
            self._first_cell, self.count, self._cells_used + starts
        )
        self._cells = _write_to_buffer(self._cells, self._cells_used, cells)
        self.count, self._cells_used = self.count + len(
            new_ids
        ), self._cells_used + len(cells)

        hashes = (
            np.add.reduceat(
                splitmix64_mix((lookback << 32 | cells).view(np.uint64)), starts
            )
            >> 1
        ).view(np.int64)
        cached_ids = self._by_hash.add(hashes, new_ids).get(hashes)
        cached_ids = np.where(self.delay[cached_ids] == delays, cached_ids, new_ids)
        is_equal = np.logical_and.reduceat(
            self.trail(np.repeat(cached_ids, delays + 1), lookback) == cells, starts
        )
        return np.where(is_equal, cached_ids, new_ids)


class Transducer:
    """BPE encoder using one table lookup per byte. Its cache is cleared between calls if it exceeds ``max_states``."""

    def __init__(self, vocabulary: SimpleNamespace, max_states: int = 400_000):
        self._vocabulary = vocabulary
        self._max_states = max_states
        merged = np.flatnonzero(vocabulary.left != ABSENT)
        self._merges = IntTable().add(
            vocabulary.left[merged] << 32 | vocabulary.right[merged], merged
        )
        self._made_at = np.where(
            vocabulary.left == ABSENT, ABSENT, np.arange(len(vocabulary.left))
        )
        self._trie = IntTable().add(
            vocabulary.edge[1:], np.arange(1, len(vocabulary.edge))
        )
        self._forget()

    def _forget(self) -> None:
        self._arcs, self._states = IntTable(), _StateCache(
            len(self._vocabulary.size) - 1
        )

    @property
    def states_built(self) -> int:
        return self._states.count

    def _fit(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Check whether each pair of adjacent tokens is compatible. Their merges are undone in reverse rank order to
        detect a cross-boundary merge that would have applied first; ties go to the leftmost merge.
        """
        is_compatible = np.ones(len(left), bool)
        pending = np.arange(len(left))
        left_limit = right_limit = np.full(len(left), len(self._made_at))
        while len(pending):
            merge_rank = self._merges.get(left << 32 | right)
            crossed = (
                (merge_rank != ABSENT)
                & (merge_rank < left_limit)
                & (merge_rank <= right_limit)
            )
            is_compatible[pending[crossed]] = False
            active = np.flatnonzero(
                ~crossed
                & (np.maximum(self._made_at[left], self._made_at[right]) != ABSENT)
            )
            pending = pending[active]
            left = left[active]
            right = right[active]
            undo_left = self._made_at[left] > self._made_at[right]
            left_limit = np.where(undo_left, left, left_limit[active])
            right_limit = np.where(undo_left, right_limit[active], right)
            left = np.where(undo_left, self._vocabulary.right[left], left)
            right = np.where(undo_left, right, self._vocabulary.left[right])
        return is_compatible

    def _advance(self, nodes: np.ndarray, byte_values: np.ndarray) -> np.ndarray:
        """Advance each trie node by one byte, following suffix links until a matching edge is found."""
        next_nodes = np.empty(len(nodes), np.int64)
        pending = np.arange(len(nodes))
        while len(pending):
            next_nodes[pending] = children = self._trie.get(
                nodes * 256 + byte_values[pending]
            )
            pending = pending[children == ABSENT]
            nodes = self._vocabulary.suffix[nodes[children == ABSENT]]
        return next_nodes

    def _ending_tokens(self, sources: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Find the token ending at each node that is compatible with its preceding token."""
        last_tokens = np.empty(len(nodes), np.int64)
        pending = np.arange(len(nodes))
        while len(pending):
            last_tokens[pending] = tokens = self._vocabulary.token[nodes]
            found = tokens != ABSENT
            multibyte = np.flatnonzero(found & (self._vocabulary.depth[nodes] > 1))
            prev_tokens = self._states.trail(
                sources[pending[multibyte]],
                self._vocabulary.depth[nodes[multibyte]] - 1,
            )
            found[multibyte] = self._fit(prev_tokens, tokens[multibyte])
            pending = pending[~found]
            nodes = self._vocabulary.suffix[nodes[~found]]
        return last_tokens

    def _delays(
        self, sources: np.ndarray, nodes: np.ndarray, last_tokens: np.ndarray
    ) -> np.ndarray:
        """Compute the distance in bytes back to the latest token boundary shared by all live paths."""
        vocabulary = self._vocabulary
        delays = vocabulary.size[last_tokens]
        rows = np.arange(len(nodes))
        while len(rows := rows[nodes != _ROOT]):
            nodes = nodes[nodes != _ROOT]
            pending, lookback = rows, vocabulary.depth[nodes]
            while (mismatch := delays[pending] != lookback).any():
                pending = pending[mismatch]
                lookback = lookback[mismatch]
                min_lookback = np.minimum(delays[pending], lookback)
                lookback = np.maximum(delays[pending], lookback)
                delays[pending] = (
                    min_lookback
                    + vocabulary.size[
                        self._states.trail(sources[pending], min_lookback - 1)
                    ]
                )
            nodes = vocabulary.live[vocabulary.suffix[nodes]]
        return delays

    def _step(self, states: np.ndarray, byte_values: np.ndarray) -> np.ndarray:
        arcs = states * 256 + byte_values
        targets = self._arcs.get(arcs)
        if len(missing := np.flatnonzero(targets == ABSENT)):
            new_arcs, inverse = np.unique(arcs[missing], return_inverse=True)
            sources = new_arcs >> 8
            next_nodes = self._advance(
                self._states.node[sources].astype(np.int64), new_arcs & 255
            )
            last_tokens = self._ending_tokens(sources, next_nodes)
            nodes = self._vocabulary.live[next_nodes]
            successors = self._states.successors(
                sources, last_tokens, nodes, self._delays(sources, nodes, last_tokens)
            )
            self._arcs.add(new_arcs, successors)
            targets[missing] = successors[inverse]
        return targets

    def _read(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the state after each byte.

        Long inputs are split into lanes that are scanned speculatively from the start state. A lane is rescanned if its
        entry state differs from the previous lane's end state. This usually converges immediately, since a state holds
        little history. In a run like ``......``, however, every boundary depends on where the run began, so lanes still
        stale after a few parallel rounds are repaired sequentially. That pass is memoised, so the run's few distinct
        lanes are scanned only once.
        """
        lane_counts = -(-np.diff(offsets) // _LANE_BYTES)
        lane_indices = concat_ranges(np.zeros_like(lane_counts), lane_counts)
        starts = np.repeat(offsets[:-1], lane_counts) + lane_indices * _LANE_BYTES
        lengths = np.diff(starts, append=len(data))
        is_continuation = np.append(lane_indices > 0, False)
        entry_states = np.full(len(starts), _START)
        state_after = np.empty(len(data), np.int64)

        def scan_lanes(lanes: np.ndarray) -> None:
            lanes = lanes[np.argsort(-lengths[lanes].astype(np.int8), kind="stable")]
            states = entry_states[lanes]
            lane_starts = starts[lanes]
            for step, n_active in enumerate(
                len(lanes) - np.cumsum(np.bincount(lengths[lanes]))[:-1]
            ):
                positions = lane_starts[:n_active] + step
                state_after[positions] = states = self._step(
                    states[:n_active], data[positions]
                )

        def find_stale_successors(lanes: np.ndarray) -> np.ndarray:
            next_lanes = lanes[is_continuation[lanes + 1]] + 1
            return next_lanes[
                entry_states[next_lanes] != state_after[starts[next_lanes] - 1]
            ]

        scan_lanes(stale := np.arange(len(starts)))
        for _ in range(_PARALLEL_REPAIRS):
            stale = find_stale_successors(stale)
            entry_states[stale] = state_after[starts[stale] - 1]
            scan_lanes(stale)

        span_cache: dict[tuple[int, bytes], slice] = {}
        for lane in find_stale_successors(stale).tolist():
            while is_continuation[lane] and entry_states[lane] != (
                state := state_after[starts[lane] - 1]
            ):
                entry_states[lane], span = state, slice(
                    starts[lane], starts[lane] + lengths[lane]
                )
                if (
                    cached_span := span_cache.setdefault(
                        (state, data[span].tobytes()), span
                    )
                ) is span:
                    scan_lanes(np.array([lane]))
                state_after[span] = state_after[cached_span]
                lane += 1
        return state_after

    def _write(
        self,
        output: np.ndarray,
        positions: np.ndarray,
        states: np.ndarray,
        lookback: np.ndarray,
    ) -> None:
        """Emit the pending tokens of the states at ``positions``, backtracking from ``lookback`` bytes earlier."""
        while (has_pending := lookback < self._states.delay[states]).any():
            positions = positions[has_pending]
            states = states[has_pending]
            lookback = lookback[has_pending]
            output[positions - lookback] = tokens = self._states.trail(states, lookback)
            lookback = lookback + self._vocabulary.size[tokens]

    def encode(
        self, data: np.ndarray, offsets: np.ndarray, final: bool = True
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode each non-empty input ``data[offsets[i]:offsets[i + 1]]``; return all tokens and their offsets.

        If ``final`` is false, the inputs are treated as prefixes and only tokens no continuation can alter are emitted.
        """
        if self._states.count > self._max_states:
            self._forget()
        state_after = self._read(data, offsets)
        output = np.full(len(data), ABSENT, np.int32)
        last_pos = offsets[1:] - 1
        inner_pos = np.delete(np.arange(len(data)), last_pos)
        self._write(
            output,
            inner_pos,
            state_after[inner_pos],
            self._states.delay[state_after[inner_pos + 1]] - 1,
        )
        if final:
            self._write(
                output, last_pos, state_after[last_pos], np.zeros_like(last_pos)
            )
        return output[output != ABSENT], lengths_to_offsets(output != ABSENT)[offsets]
