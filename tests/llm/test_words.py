import numpy as np
import pyarrow as pa

from sigwin.llm.batches import slice_by_bytes
from sigwin.llm.int_table import ABSENT, IntTable
from sigwin.llm.words import RollingHash, TokenizedTexts, tokenize_words


def test_word_hashes_match_iff_words_are_equal():
    texts = [
        "",
        "a a\0 é x",
        " ".join("x" * n + suffix for n in range(45) for suffix in "xy"),
        "\ta\x0b\r",
        " ",
    ]
    expected = [word for text in texts for word in text.encode().split()]
    words = TokenizedTexts(pa.array(texts))
    assert words.counts.tolist() == [len(text.encode().split()) for text in texts]
    assert (
        len(set(zip(expected, words.hashes())))
        == len(set(expected))
        == len(set(words.hashes()))
    )
    assert words.joined(words.ends - words.starts == 1).to_pylist() == [
        "",
        "a",
        "x y",
        "a",
        "",
    ]


def test_tokenize_words_lowercases_and_strips_punctuation():
    words = tokenize_words(pa.array(["«Été» 2x—it's"]), digits=True)
    assert words.strings(np.arange(4)).to_pylist() == ["été", "2x", "it", "s"]


def test_rolling_hash_is_position_independent():
    rolling_hash = RollingHash(TokenizedTexts(pa.array(["a b c a b c b a"])).hashes())
    assert (
        np.array_equal(*rolling_hash.windows(3)[[0, 3]])
        and len(set(rolling_hash.windows(3))) == 5
    )
    assert (
        len(rolling_hash.windows(8)) == 1
        and len(rolling_hash.windows(9)) == len(rolling_hash.windows(30)) == 0
    )


def test_slice_by_bytes_covers_each_row_exactly_once():
    texts = pa.array(["abc", "", "x" * 50, "d", "e"])
    assert slice_by_bytes(texts, 10) == [slice(0, 3), slice(3, 5)]
    assert slice_by_bytes(texts[:0]) == []


def test_int_table_keeps_first_value_per_key_across_resizes():
    table, expected = IntTable(), {}
    for keys in np.random.default_rng(0).integers(0, 3000, (8, 500)) << 30:
        table.add(keys, np.full(len(keys), len(expected)))
        expected = dict.fromkeys(keys.tolist(), len(expected)) | expected
    lookup_keys = np.arange(3000) << 30
    assert table.get(lookup_keys).tolist() == [
        expected.get(key, ABSENT) for key in lookup_keys.tolist()
    ]
