"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993)."""

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np

from sigwin.llm.batches import lengths_to_offsets
from sigwin.llm.words import RollingHash


class _TokenSequence:
    """A sequence of token hashes with a mask marking the tokens already covered by a tile."""

    def __init__(self, tokens: np.ndarray):
        self.tokens = tokens
        self.marked = np.zeros(len(tokens), bool)
        self._rolling = RollingHash(tokens)

    def free_windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start positions and Karp-Rabin hashes of the windows that contain no marked tokens."""
        marked_prefix_sums = lengths_to_offsets(self.marked)
        starts = np.flatnonzero(
            marked_prefix_sums[length:] == marked_prefix_sums[:-length]
        )
        return starts, self._rolling.windows(length)[starts]

    def is_free(self, start: int, length: int) -> bool:
        """Return whether the window is unmarked.

        Earlier tiles are at least as long as the window, so any overlapping tile covers one of its endpoints.
        """
        return not (self.marked[start] or self.marked[start + length - 1])


def _find_unmarked_matches(
    pattern: _TokenSequence, text: _TokenSequence, length: int
) -> Iterator[tuple[int, int]]:
    """Yield the start of each pattern window and of its first match in the text, where both are still unmarked."""
    pattern_starts, pattern_hashes = pattern.free_windows(length)
    text_starts, text_hashes = text.free_windows(length)
    order = np.argsort(text_hashes, kind="stable")
    text_starts, text_hashes = text_starts[order], text_hashes[order]
    lower_bounds, upper_bounds = (
        np.searchsorted(text_hashes, pattern_hashes, side) for side in ("left", "right")
    )
    for hit in np.flatnonzero(lower_bounds < upper_bounds):
        pattern_start = int(pattern_starts[hit])
        if not pattern.is_free(pattern_start, length):
            continue
        pattern_window = pattern.tokens[pattern_start : pattern_start + length]
        for text_start in map(int, text_starts[lower_bounds[hit] : upper_bounds[hit]]):
            if text.is_free(text_start, length) and np.array_equal(
                text.tokens[text_start : text_start + length], pattern_window
            ):
                yield pattern_start, text_start
                break


def greedy_tiles(
    pattern_tokens: np.ndarray, text_tokens: np.ndarray, min_match: int
) -> list[tuple[int, int, int]]:
    """Repeatedly tile the longest match of unmarked tokens until no match of at least ``min_match`` tokens remains.

    Returns ``(pattern_start, text_start, length)`` tuples. Ties are broken by the earliest position in the pattern,
    then in the text. The longest match length is found by binary search.
    """
    pattern = _TokenSequence(pattern_tokens)
    text = _TokenSequence(text_tokens)
    tiles = []
    lengths = range(min_match, min(len(pattern_tokens), len(text_tokens)) + 1)
    while n_matching_lengths := bisect_left(
        lengths,
        True,
        key=lambda length: not any(_find_unmarked_matches(pattern, text, length)),
    ):
        max_length = lengths[n_matching_lengths - 1]
        lengths = lengths[: n_matching_lengths - 1]
        for pattern_start, text_start in _find_unmarked_matches(
            pattern, text, max_length
        ):
            pattern.marked[pattern_start : pattern_start + max_length] = text.marked[
                text_start : text_start + max_length
            ] = True
            tiles.append((pattern_start, text_start, max_length))
    return tiles
