"""Convert texts to code point arrays and build lookup tables of Unicode properties."""

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from sigwin.llm.batches import lengths_to_offsets


def concat_utf8_bytes(texts: pa.Array) -> bytes:
    """Concatenate the UTF-8 bytes of all texts."""
    single_list = pa.ListArray.from_arrays([0, len(texts)], texts.cast(pa.binary()))
    return pc.binary_join(single_list, b"")[0].as_py()


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all texts and the offsets of the texts in that array."""
    code_points = np.frombuffer(
        concat_utf8_bytes(texts).decode().encode("utf-32-le"), "<u4"
    )
    return code_points, lengths_to_offsets(pc.utf8_length(texts).to_numpy())


def build_char_class_table(classes: dict[str, int]) -> np.ndarray:
    """Build a lookup table from code point to the id of the last matching regex character class, or 0 if none match."""
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )
    table = np.zeros(len(all_chars), np.uint8)
    for pattern, class_id in classes.items():
        for match in regex.finditer(f"{pattern}+", all_chars):
            table[match.start() : match.end()] = class_id
    return table
