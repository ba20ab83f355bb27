"""Vectorised pre-tokenization: split texts into the pieces that a byte-level tokenizer encodes separately."""

import numpy as np
import pyarrow as pa

from sigwin.llm.characters import (
    build_char_class_table,
    to_code_points,
    concat_utf8_bytes,
)

# Each match of this pattern is one piece: a contraction, word, number, or run of symbols or whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
_LETTER, _NUMBER, _SPACE = 1, 2, 3


class PreTokenizer:
    """Finds the matches of ``SPLIT_PATTERN`` in a batch of texts, about ten times faster than a regex engine."""

    def __init__(self):
        self._classes = build_char_class_table(
            {r"\p{L}": _LETTER, r"\p{N}": _NUMBER, r"\p{White_Space}": _SPACE}
        )

    def _cuts(self, code_points: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return a mask of piece boundaries, with one entry per code point plus one for the end of the input."""
        char_classes = self._classes[code_points]
        is_text_boundary = np.zeros(len(code_points) + 1, bool)
        is_text_boundary[text_offsets] = True
        is_boundary = is_text_boundary.copy()
        is_boundary[1:-1] |= char_classes[1:] != char_classes[:-1]

        # Split off the last character of a whitespace run: a space prefixes the next piece, any other is its own piece.
        last_spaces = np.flatnonzero(
            (char_classes == _SPACE) & is_boundary[1:] & ~is_text_boundary[1:]
        )
        is_boundary[last_spaces + 1] = code_points[last_spaces] != ord(" ")
        is_boundary[last_spaces] = True

        apostrophes = np.flatnonzero((code_points == ord("'")) & is_boundary[:-1])
        for suffix in _CONTRACTIONS:
            starts = apostrophes
            for offset, letter in enumerate(suffix, 1):
                starts = starts[~is_text_boundary[starts + offset]]
                starts = starts[code_points[starts + offset] == ord(letter)]
            is_boundary[starts + 1], is_boundary[starts + 1 + len(suffix)] = False, True
        return is_boundary

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return all pieces as a flat binary array, and each text's offset into that array."""
        data = concat_utf8_bytes(texts)
        code_points, text_offsets = to_code_points(texts)
        boundaries = np.flatnonzero(self._cuts(code_points, text_offsets))
        byte_offsets = np.flatnonzero(
            np.frombuffer(data + b" ", np.uint8) & 0xC0 != 0x80
        )
        buffers = [None, pa.py_buffer(byte_offsets[boundaries]), pa.py_buffer(data)]
        return pa.Array.from_buffers(
            pa.large_binary(), len(boundaries) - 1, buffers
        ), np.searchsorted(boundaries, text_offsets)
