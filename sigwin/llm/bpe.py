"""Byte-level BPE encoding and decoding in a single pass, without a shuffle.

The merges are compiled once and broadcast. Each Python worker reuses one :class:`~sigwin.llm.transducer.Transducer`
across its tasks, so the states needed for its partitions are built only once.
"""

import base64
import os
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, size

from sigwin.llm.batches import map_texts, lengths_to_offsets
from sigwin.llm.characters import concat_utf8_bytes
from sigwin.llm.pieces import PreTokenizer
from sigwin.llm.transducer import Transducer, compile_vocabulary
from sigwin.llm.utf8 import Utf8StreamDecoder

MULTILINGUAL_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
MAX_VOCAB_SIZE = 1 << 20

_SLICE_BYTES = 1 << 20
_DECODED_TOKENS_PER_STEP = 1024
_TOKEN_IDS_TYPE = pa.list_(pa.int32())
_ROUND_TRIP_TYPE = pa.struct({"token_ids": _TOKEN_IDS_TYPE, "decoded": pa.string()})


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """Read a file with one base64 token and its rank per line. Defaults to the multilingual file in ``TOKENIZER_DIR``."""
    with open(
        path or os.path.join(os.environ["TOKENIZER_DIR"], MULTILINGUAL_RANKS_FILE), "rb"
    ) as lines:
        return {
            base64.b64decode(token): int(rank)
            for token, rank in filter(None, map(bytes.split, lines))
        }


class Encoder:
    """Encodes texts as token ids. Pre-tokenized pieces are deduplicated, so each is encoded only once per call."""

    def __init__(self, vocabulary: SimpleNamespace):
        self._splitter = PreTokenizer()
        self._transducer = Transducer(vocabulary)

    def encode(self, texts: pa.Array) -> pa.Array:
        pieces, text_offsets = self._splitter.split(texts)
        pieces = pc.dictionary_encode(pieces)
        data = np.frombuffer(concat_utf8_bytes(pieces.dictionary), np.uint8)
        ids, offsets = self._transducer.encode(
            data, lengths_to_offsets(pc.binary_length(pieces.dictionary).to_numpy())
        )
        ids_by_piece = pa.ListArray.from_arrays(offsets.astype(np.int32), ids).take(
            pieces.indices
        )
        return pa.ListArray.from_arrays(
            ids_by_piece.offsets.take(text_offsets), ids_by_piece.values
        )


class Decoder:
    """Decodes token ids to text. Null ids, unknown ids and malformed UTF-8 become U+FFFD."""

    def __init__(self, ranks: dict[bytes, int]):
        tokens = {rank: token for token, rank in ranks.items()}
        self._unknown = max(tokens) + 1
        self._tokens = pa.array(
            [tokens.get(rank, b"\xff") for rank in range(self._unknown + 1)],
            pa.binary(),
        )

    def stream(self, chunks: Iterable[Sequence[int]]) -> Iterator[str]:
        """Yield the characters completed by each chunk of ids as it arrives, then flush any remaining bytes."""
        utf8_decoder = Utf8StreamDecoder()
        for chunk in chunks:
            ids = np.asarray(chunk, np.int64)
            yield utf8_decoder.feed(self._bytes(ids, [0, len(ids)])[0])
        yield utf8_decoder.close()

    def decode(self, sequences: pa.Array) -> pa.Array:
        """Decode each array of ids in chunks of bounded length. A null array decodes to the empty string."""
        bounds = lengths_to_offsets(
            sequences.value_lengths().fill_null(0).to_numpy()
        ).tolist()
        chunk_starts = [
            range(start, stop, _DECODED_TOKENS_PER_STEP)
            for start, stop in pairwise(bounds)
        ]
        offsets = [*(start for starts in chunk_starts for start in starts), bounds[-1]]
        chunks = iter(
            self._bytes(sequences.flatten().fill_null(-1).to_numpy(), offsets)
        )
        utf8_decoder = Utf8StreamDecoder()
        texts = [
            "".join(
                [
                    *(utf8_decoder.feed(next(chunks)) for _ in starts),
                    utf8_decoder.close(),
                ]
            )
            for starts in chunk_starts
        ]
        return pa.array(texts, pa.string())

    def _bytes(self, ids: np.ndarray, offsets: list[int]) -> list[bytes]:
        tokens = self._tokens.take(
            np.where((ids < 0) | (ids > self._unknown), self._unknown, ids)
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, tokens), b""
        ).to_pylist()


def _get_cached_codecs(broadcast: Broadcast) -> tuple[Encoder, Decoder]:
    """Return this worker's encoder and decoder, cached in the broadcast value so they are reused across tasks."""
    cache = broadcast.value
    if "machines" not in cache:
        cache["machines"] = Encoder(cache["vocabulary"]), Decoder(cache["ranks"])
    return cache["machines"]


class Tokenizer:
    """Column functions for BPE encoding and decoding with the given token ranks. Special tokens are not supported."""

    def __init__(self, spark: SparkSession, ranks: dict[bytes, int]):
        if max(ranks.values(), default=0) >= MAX_VOCAB_SIZE:
            raise ValueError(f"Ranks must stay below {MAX_VOCAB_SIZE}.")
        self._shared = spark.sparkContext.broadcast(
            {"ranks": ranks, "vocabulary": compile_vocabulary(ranks)}
        )

    def encode(self, text: Column | str) -> Column:
        """Encode the full text as token ids. Null or empty text produces an empty array."""
        return map_texts(
            lambda texts: _get_cached_codecs(self._shared)[0].encode(texts),
            text,
            _TOKEN_IDS_TYPE,
            _SLICE_BYTES,
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode an array of token ids to text using :class:`Decoder`."""

        def decode(sequences: pa.Array) -> pa.Array:
            return _get_cached_codecs(self._shared)[1].decode(sequences)

        return arrow_udf(decode, "string")(ids)

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode the text in a single UDF, returning a struct of ``token_ids`` and ``decoded``."""

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            encoder, decoder = _get_cached_codecs(self._shared)
            ids = encoder.encode(texts)
            return pa.StructArray.from_arrays(
                [ids, decoder.decode(ids)], fields=list(_ROUND_TRIP_TYPE)
            )

        return map_texts(encode_and_decode, text, _ROUND_TRIP_TYPE, _SLICE_BYTES)


def tokenize(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and the text ``decoded`` from the ids, replacing columns with those names.

    Rows are processed independently, so null document ids and duplicate rows need no special handling. Null text is
    treated as empty, runtime is linear in text and piece length, and empty input produces no rows.
    """
    result = col("token_ids")
    return docs.withColumn("token_ids", tokenizer.round_trip("text")).withColumns(
        {
            "token_ids": result["token_ids"],
            "n_tokens": size(result["token_ids"]).cast("long"),
            "decoded": result["decoded"],
        }
    )
