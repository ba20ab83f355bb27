"""A size-bounded Bloom filter, built with Spark and broadcast so that tasks can filter rows before a shuffle."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, expr, lit, pmod, shiftright

MAX_FILTER_BYTES = 32 << 20
BYTES_PER_HASH = 2

_HASHES_PER_WORD = 8 // BYTES_PER_HASH
# Three 6-bit fields of the hash each select a bit within one 64-bit word; the higher bits select the word.
_BIT_INDEX_SHIFTS = (0, 6, 12)
_WORD_INDEX_SHIFT = 18


class BloomFilter:
    """Bloom filter over the long ``hash`` column of a materialised DataFrame, with about 1% false positives.

    Its size is capped at ``max_bytes``. The false positive rate rises beyond ``max_bytes / 2`` hashes.
    """

    def __init__(self, hashes_df: DataFrame, max_bytes: int = MAX_FILTER_BYTES):
        words = np.zeros(
            max(min(hashes_df.count() // _HASHES_PER_WORD, max_bytes // 8), 1), np.int64
        )
        word_index = pmod(shiftright("hash", _WORD_INDEX_SHIFT), lit(len(words)))
        mask = expr(
            " | ".join(
                f"shiftleft(1L, int(shiftright(hash, {shift}) & 63))"
                for shift in _BIT_INDEX_SHIFTS
            )
        )
        indices, values = (
            hashes_df.groupBy(word_index).agg(bit_or(mask)).toArrow().columns
        )
        words[indices.to_numpy()] = values.to_numpy()
        self._words = hashes_df.sparkSession.sparkContext.broadcast(words)

    def passes(self, hashes: Sequence[int]) -> np.ndarray:
        """Return whether the filter might contain each hash. There are no false negatives."""
        hashes, words = np.asarray(hashes, np.int64), self._words.value
        masks = np.bitwise_or.reduce(
            [np.int64(1) << (hashes >> shift & 63) for shift in _BIT_INDEX_SHIFTS]
        )
        return words[(hashes >> _WORD_INDEX_SHIFT) % len(words)] & masks == masks
