"""Vectorised word tokenization and hashing of words and n-grams, without creating a Python string for each."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from sigwin.llm.batches import to_utf8_bytes, lengths_to_offsets

_NOT_SPACE = bytes(not bytes([value]).isspace() for value in range(256))
_LANE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LONGEST_VECTORISED_WORD = 32
_HASH_BASE = 0x9E3779B97F4A7C15


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a 64-bit permutation in which each output bit depends on all input bits."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


class TokenizedTexts:
    """A batch of texts split into words. Text ``i`` spans the batch-wide word indices ``bounds[i]:bounds[i + 1]``.

    ``word_byte_table`` flags the byte values that belong to a word; by default, everything except ASCII whitespace.
    """

    def __init__(self, texts: pa.Array, word_byte_table: bytes = _NOT_SPACE):
        parts = to_utf8_bytes(texts)
        self.data = b" ".join([*parts, b" " * 8])
        self.text_offsets = lengths_to_offsets([len(part) + 1 for part in parts])
        self._edges = np.flatnonzero(
            np.diff(
                np.frombuffer(self.data.translate(word_byte_table), bool), prepend=False
            )
        )
        self.starts, self.ends = self._edges[0::2], self._edges[1::2]
        self.bounds = np.searchsorted(self.starts, self.text_offsets)
        self.counts = np.diff(self.bounds)

    def text_numbers(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts), dtype=np.int32), self.counts)

    def positions(self) -> np.ndarray:
        """Return each word's position within its text."""
        return np.arange(len(self.starts)) - np.repeat(self.bounds[:-1], self.counts)

    def window_starts(self, length: int) -> np.ndarray:
        """Return the start index of every window of ``length`` words that lies within a single text."""
        return np.flatnonzero(
            np.arange(len(self.starts)) + length
            <= np.repeat(self.bounds[1:], self.counts)
        )

    def sum_by_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word integer or boolean values for each text."""
        return np.diff(lengths_to_offsets(values)[self.bounds])

    def hashes(self, key: int = 0) -> np.ndarray:
        """Return a 64-bit hash of each word. Anyone who knows the 63-bit ``key`` can construct collisions."""
        lanes = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        lengths = self.ends - self.starts
        seeds = lengths.astype(np.uint64) * np.uint64(_HASH_BASE ^ key << 1)
        hashes = splitmix64_mix(
            seeds ^ (lanes[self.starts] & _LANE_MASKS[np.minimum(lengths, 8)])
        )
        long_words = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONGEST_VECTORISED_WORD, 8):
            remaining = lengths[long_words] - offset
            lane = (
                lanes[self.starts[long_words] + offset]
                & _LANE_MASKS[np.minimum(remaining, 8)]
            )
            hashes[long_words] = splitmix64_mix(hashes[long_words] ^ lane)
            long_words = long_words[remaining > 8]
        for word in long_words:
            hashes[word] = xxhash.xxh64_intdigest(
                self.data[self.starts[word] : self.ends[word]], key
            )
        return hashes

    def strings(self, indices: np.ndarray) -> pa.Array:
        """Return the words at ``indices`` as an Arrow string array."""
        buffers = [
            None,
            pa.py_buffer(np.append(self._edges, len(self.data))),
            pa.py_buffer(self.data),
        ]
        return pa.Array.from_buffers(pa.large_string(), len(self._edges), buffers).take(
            2 * indices
        )

    def joined(self, mask: np.ndarray) -> pa.Array:
        """For each text, join the words selected by ``mask`` with single spaces."""
        by_text = pa.LargeListArray.from_arrays(
            lengths_to_offsets(self.sum_by_text(mask)),
            self.strings(np.flatnonzero(mask)),
        )
        return pc.binary_join(by_text, pa.scalar(" ", pa.large_string())).cast(
            pa.string()
        )


def tokenize_words(texts: pa.Array, digits: bool) -> TokenizedTexts:
    """Split texts into lowercased runs of letters, marks and optionally digits, preserving code point positions."""
    separator_pattern = r"[^\x00-\x7f\pL\pM\pN]" if digits else r"[^\x00-\x7f\pL\pM]"
    is_word_char = bytes.isalnum if digits else bytes.isalpha
    word_byte_table = bytes(
        value > 127 or is_word_char(bytes([value])) for value in range(256)
    )
    return TokenizedTexts(
        pc.replace_substring_regex(pc.utf8_lower(texts), separator_pattern, " "),
        word_byte_table,
    )


class RollingHash:
    """Karp-Rabin hashes, modulo 2**64, for sliding windows of any length over a sequence of word hashes."""

    def __init__(self, hashes: np.ndarray, base: int = _HASH_BASE):
        powers = np.cumprod(np.full(len(hashes), base, np.uint64))
        self._sums = np.cumulative_sum(hashes * powers, include_initial=True)
        self._inverse_powers = np.cumprod(
            np.full(len(hashes), pow(base, -1, 1 << 64), np.uint64)
        )

    def windows(self, length: int) -> np.ndarray:
        """Return the hash of every full window of ``length`` words, indexed by start position."""
        sums = self._sums[length:] - self._sums[:-length]
        return sums * self._inverse_powers[: len(sums)]


def covered(starts: np.ndarray, length: int, size: int) -> np.ndarray:
    """Return a mask of ``size`` positions, true where covered by a window of ``length`` from any of ``starts``."""
    window_ends = np.zeros(size, np.int64)
    window_ends[starts] = starts + length
    return np.maximum.accumulate(window_ends) > np.arange(size)
