"""Exact integer inner products via Kronecker substitution, which packs several vectors into each multiplication."""

import numpy as np

MACHINE_BITS = 64

# Number of scores packed into one arbitrary-precision Python int when a single score exceeds a machine word.
_UNBOUNDED_FIELDS = 16


def compute_score_bound(anchors: np.ndarray, vectors: np.ndarray) -> int:
    """Return an upper bound on the absolute anchor-vector inner product (Cauchy-Schwarz, plus a rounding margin)."""
    max_anchor_norm, max_vector_norm = (
        np.linalg.norm(matrix, axis=1).max() for matrix in (anchors, vectors)
    )
    return int(max_anchor_norm * max_vector_norm * (1 + 1e-9)) + 1


class PackedVectors:
    """Bit-packed integer vectors, with ``fields`` vectors per word and ``bits`` bits per component.

    A bias makes every component non-negative. Fields are just wide enough for scores in ``[-bound, bound]``, so three
    unit vectors quantized in steps of 1/256 fit in each machine word.
    """

    def __init__(self, vectors: np.ndarray, bound: int):
        self._count = len(vectors)
        self._bound = bound
        self._bias = -int(vectors.min(initial=0))
        self.bits = max(
            2 * bound, int(vectors.max(initial=0)) + self._bias, 1
        ).bit_length()
        self._word = np.uint64 if self.bits <= MACHINE_BITS else object
        self.fields = MACHINE_BITS // self.bits or _UNBOUNDED_FIELDS
        self._shifts = np.array(
            [field * self.bits for field in range(self.fields)], self._word
        )

        biased = (
            np.pad(vectors, ((0, -len(vectors) % self.fields), (0, 0))).astype(
                self._word
            )
            + self._bias
        )
        self._words = (
            biased.reshape(self.fields, -1, vectors.shape[1])
            << self._shifts[:, None, None]
        ).sum(axis=0)

    def scores(self, anchors: np.ndarray) -> np.ndarray:
        """Return the inner products as an array of shape (anchors, vectors).

        Intermediate values may borrow across fields and overflow the machine word. Both effects cancel out, because the
        final addition removes the bias and leaves each field holding its score plus ``bound``, which fits in the field.
        """
        anchors = anchors.astype(self._word)
        sums = np.einsum("ac,wc->aw", anchors, self._words)
        sums += (self._bound - self._bias * anchors.sum(axis=1, keepdims=True)) * (
            1 << self._shifts
        ).sum()
        fields = (sums[:, None, :] >> self._shifts[:, None]) & (1 << self.bits) - 1
        scores = fields.reshape(len(anchors), -1)[:, : self._count] - self._bound
        return scores if self._word is object else scores.view(np.int64)
