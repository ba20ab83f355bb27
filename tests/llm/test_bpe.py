import random
from hashlib import sha256
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken

from sigwin.llm import queries
from sigwin.llm.bpe import Decoder, Encoder, Tokenizer, read_ranks, tokenize
from sigwin.llm.pieces import SPLIT_PATTERN, PreTokenizer
from sigwin.llm.transducer import Transducer, compile_vocabulary
from sigwin.llm.utf8 import Utf8StreamDecoder
from tests.llm.corpus import (
    LONG_TEXT,
    make_documents_df,
    collect_sorted,
    edge_case_rows,
    generate_text,
    read_documents,
)

TEXT_FRAGMENTS = [
    *"aaeilldmrstv'''   \n\t09!.-é日本я😀́ \x1c\x85 　²\0",
    "'re",
    "'ll",
    "<|endoftext|>",
]


def random_texts(n_texts):
    rng = random.Random(0)
    return [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, 25)))
        for _ in range(n_texts)
    ]


@pytest.fixture(scope="module")
def ranks():
    return read_ranks()


@pytest.fixture(scope="module")
def vocabulary(ranks):
    return compile_vocabulary(ranks)


@pytest.fixture(scope="module")
def expected_ids(ranks):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def test_pretokenizer_matches_split_regex():
    texts = random_texts(5000)
    pieces, offsets = PreTokenizer().split(pa.array(texts))
    actual = pieces.cast(pa.string()).to_pylist()
    assert [actual[start:stop] for start, stop in pairwise(offsets)] == [
        regex.findall(SPLIT_PATTERN, t) for t in texts
    ]


def test_encoder_matches_tiktoken_on_edge_cases(vocabulary, ranks, expected_ids):
    rng = random.Random(1)
    tokens = [token.decode(errors="ignore") for token in ranks]
    texts = [
        *random_texts(2000),
        *("".join(rng.choices(tokens, k=8)).replace(" ", "") for _ in range(2000)),
        *(
            prefix + unit * count
            for prefix in ("", " ", "b")
            for unit in ("ab", *"a =0")
            for count in (7, 301)
        ),
        "".join(filter(str.isalpha, LONG_TEXT))[:30_000],
    ]
    assert Encoder(vocabulary).encode(pa.array(texts)).to_pylist() == list(
        map(expected_ids, texts)
    )


def test_encoder_matches_tiktoken_on_long_runs_in_bounded_steps(
    vocabulary, expected_ids, monkeypatch
):
    step_calls, original_step = [], Transducer._step
    monkeypatch.setattr(
        Transducer, "_step", lambda *args: step_calls.append(1) or original_step(*args)
    )
    runs = [
        prefix + unit * 20_000
        for prefix, unit in ("!.", "!-", "20", "xa", "?!", ("x", "ha"))
    ]
    texts = [*runs, runs[0] + runs[1] + runs[0], runs[3] + "b" + runs[3]]
    assert Encoder(vocabulary).encode(pa.array(texts)).to_pylist() == list(
        map(expected_ids, texts)
    )
    assert len(step_calls) < 3000


def test_tokens_are_emitted_with_bounded_lookahead_and_never_retracted(
    vocabulary, expected_ids
):
    word = "".join(filter(str.isalpha, generate_text(40)))
    prefixes = [word[:length] for length in range(1, len(word))]
    data = np.frombuffer("".join(prefixes).encode(), np.uint8)
    offsets = np.cumsum(range(len(word)))
    tokens, token_offsets = Transducer(vocabulary).encode(data, offsets, final=False)
    for prefix, (start, stop) in zip(prefixes, pairwise(token_offsets)):
        assert tokens[start:stop].tolist() == expected_ids(word)[: stop - start]
        assert len(prefix) - vocabulary.size[tokens[start:stop]].sum() <= 24


def test_states_are_cached_and_eviction_does_not_change_output(vocabulary):
    inputs = np.frombuffer(b" internationalisation", np.uint8), np.array([0, 21])
    cached = Transducer(vocabulary)
    evicting = Transducer(vocabulary, max_states=5)
    tokens = cached.encode(*inputs)[0].tolist()
    n_states = cached.states_built
    assert [
        transducer.encode(*inputs)[0].tolist()
        for transducer in (cached, evicting, evicting)
    ] == [tokens] * 3
    assert cached.states_built == n_states <= 22


def test_rejects_invalid_bpe_vocabulary():
    single_bytes = {bytes([value]): value for value in range(256)}
    with pytest.raises(ValueError, match="no merge of two earlier"):
        compile_vocabulary(single_bytes | {b"abc": 256})
    with pytest.raises(ValueError, match="256 bytes"):
        compile_vocabulary({b"a": 0})


def test_stream_decoding_is_independent_of_chunk_boundaries():
    rng = random.Random(0)
    # Synthetic test data that deliberately includes invalid UTF-8.
    fragments = [
        *map(str.encode, "aé日😀"),
        *(bytes([value]) for value in b"\x80\xa0\xbf\xc0\xe0\xed\xf0\xf4\xff"),
    ]
    for _ in range(3000):
        data, decoder = b"".join(rng.choices(fragments, k=6)), Utf8StreamDecoder()
        boundaries = sorted([0, len(data), *rng.choices(range(len(data)), k=4)])
        decoded = (
            "".join(
                decoder.feed(data[start:stop]) for start, stop in pairwise(boundaries)
            )
            + decoder.close()
        )
        assert decoded == data.decode(errors="replace")


def test_multibyte_character_is_emitted_on_its_last_token(ranks):
    chunks = [[ranks[bytes([value])]] for value in "a😀é".encode()[:-1]]
    assert list(Decoder(ranks).stream([*chunks[:5], [], [-1, 10**6], chunks[5]])) == [
        *("a", "", "", "", "😀", ""),
        *("��", "", "�"),
    ]


def test_edge_case_rows_round_trip(spark, ranks, expected_ids):
    tokenizer = Tokenizer(spark, ranks)
    docs_df = make_documents_df(spark, edge_case_rows("Größe 😀"))
    rows = (
        tokenize(docs_df, tokenizer)
        .withColumn("again", tokenizer.decode(tokenizer.encode("text")))
        .collect()
    )
    assert len(rows) == 7
    for row in rows:
        assert (row.token_ids, row.n_tokens) == (
            ids := expected_ids(row.text or ""),
            len(ids),
        )
        assert row.decoded == row.again == (row.text or "")
    assert collect_sorted(
        tokenize(make_documents_df(spark, [(1, None)]), tokenizer), "token_ids"
    ) == [[]]
    assert tokenize(make_documents_df(spark, []), tokenizer).count() == 0


def test_token_digests_query_matches_tiktoken(spark, data_dir, expected_ids):
    texts = [row["text"] or "" for row in read_documents(data_dir)]
    assert collect_sorted(
        queries.token_digests(spark, data_dir),
        "n_tokens",
        "ids_sha256",
        "decoded_sha256",
    ) == [
        (
            len(ids),
            sha256(",".join(map(str, ids)).encode()).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )
        for text, ids in zip(texts, map(expected_ids, texts))
    ]
