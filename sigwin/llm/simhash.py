"""Group near-duplicate documents with a SimHash similarity join that uses a covering code for bucketing.

The bucket keys (anchors) are the 2**26 codewords of the Hamming code on 31 bits of the fingerprint. Its covering radius
is 1, so each fingerprint has exactly one *home* bucket within one bit. A fingerprint is replicated to every bucket
within that radius plus the distance threshold, which includes the home bucket of each of its neighbours, and is
compared on all 64 bits with that bucket's members (Afrati et al., "Fuzzy joins using MapReduce", 2012). There are no
false negatives.

Fingerprints are deduplicated before the join. Skewed buckets are split by applying the same code to the next 31 bits,
which limits each sub-bucket to 32 * 32 * 4 members regardless of the data distribution.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import combinations, repeat
from operator import xor

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    greatest,
    lit,
    min_by,
    shiftright,
    shiftrightunsigned,
    struct,
    to_json,
    when,
)

from sigwin.llm.batches import to_utf8_bytes, map_texts
from sigwin.llm.components import connected_components
from sigwin.llm.documents import (
    extract_doc_id,
    document_key,
    prepare_join_side,
    filter_by_document_key,
)
from sigwin.runtime import materialize, create_small_dataframe

HASH_SEED = 42
CODE_BITS = 31
COVERING_RADIUS = 1
# Each fingerprint is replicated to 156 buckets at distance 2, 1,139 at distance 3 and 6,449 at distance 4.
MAX_HAMMING_DISTANCE = 4


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), "<u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2).tobytes(), "little", signed=True
    )


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute the SimHash of a text as a long, setting each bit that is set in over half of its shingles' XXH64 hashes.

    Text is split on ASCII whitespace and A-Z is lowercased. A text with fewer than ``shingle_words`` words forms a
    single shingle, and a text with no words hashes to 0.
    """
    return map_texts(
        lambda texts: pa.array(
            [
                _compute_fingerprint(text, shingle_words)
                for text in to_utf8_bytes(texts)
            ],
            pa.int64(),
        ),
        text,
        pa.int64(),
    )


def _extract_code_bits(segment: int) -> Column:
    return (
        shiftrightunsigned("fingerprint", segment * CODE_BITS)
        .bitwiseAND((1 << CODE_BITS) - 1)
        .cast("int")
    )


def _compute_syndrome(bits: Column) -> Column:
    """Return the XOR of the 1-based positions of all set bits, which is 0 for a codeword."""
    parity_checks = range(CODE_BITS.bit_length())
    masks = [
        sum(1 << bit for bit in range(CODE_BITS) if (bit + 1) >> check & 1)
        for check in parity_checks
    ]
    return sum(
        bit_count(bits.bitwiseAND(mask)) % 2 * (1 << check)
        for check, mask in enumerate(masks)
    )


def _find_nearest_codeword(bits: Column) -> Column:
    """Return the nearest codeword by flipping the bit that the syndrome identifies."""
    flip_mask = shiftright(
        call_function("shiftleft", lit(1).cast("long"), _compute_syndrome(bits)), 1
    )
    return bits.bitwiseXOR(flip_mask.cast("int"))


def _iter_flip_masks(max_radius: int) -> Iterator[tuple[int, int, int]]:
    """Yield ``(syndrome, radius, mask)`` for each mask of at most ``radius`` bits that corrects the syndrome."""
    for weight in range(max_radius + 1):
        for positions in combinations(range(1, CODE_BITS + 1), weight):
            for radius in range(weight, max_radius + 1):
                yield reduce(xor, positions, 0), radius, sum(
                    1 << position - 1 for position in positions
                )


def _replicate_to_codewords(
    df: DataFrame, masks_df: DataFrame, bits: Column, radius: Column, output_col: str
) -> DataFrame:
    """Replicate each row once per codeword within Hamming distance ``radius`` of ``bits``."""
    keyed_df = df.withColumns({"syndrome": _compute_syndrome(bits), "reach": radius})
    replicated_df = keyed_df.join(broadcast(masks_df), ["syndrome", "reach"])
    return replicated_df.withColumn(output_col, bits.bitwiseXOR(col("flip"))).drop(
        "syndrome", "reach", "flip"
    )


def link_near_fingerprints(
    fingerprints_df: DataFrame, max_distance: int = 2, max_bucket_size: int = 512
) -> DataFrame:
    """Find the pairs of distinct ``fingerprint`` values within Hamming distance ``max_distance``.

    Each output row has a ``fingerprint`` and its ``neighbours`` in one bucket. Every pair appears once. Buckets with
    more than ``max_bucket_size`` members are split, which affects the query plan but not the result.
    """
    if not 0 <= max_distance <= MAX_HAMMING_DISTANCE:
        raise ValueError(f"max_distance must lie between 0 and {MAX_HAMMING_DISTANCE}.")
    radius = COVERING_RADIUS + max_distance
    masks_df = create_small_dataframe(
        fingerprints_df.sparkSession,
        _iter_flip_masks(radius),
        "syndrome int, reach int, flip int",
    )
    bucketed_df = fingerprints_df.select(
        "fingerprint", _find_nearest_codeword(_extract_code_bits(0)).alias("home")
    )
    bucket_sizes_df = bucketed_df.groupBy(col("home").alias("anchor")).agg(
        count("*").alias("crowd")
    )
    skewed_buckets_df = prepare_join_side(
        bucket_sizes_df.filter(col("crowd") > max_bucket_size), 24
    )

    def zero_unless_skewed(value: Column) -> Column:
        return when(col("crowd").isNotNull(), value).otherwise(0)

    bucket_members_df = materialize(
        bucketed_df.withColumnRenamed("home", "anchor")
        .join(skewed_buckets_df, "anchor", "left")
        .groupBy(
            "anchor",
            zero_unless_skewed(_find_nearest_codeword(_extract_code_bits(1))).alias(
                "inner_anchor"
            ),
        )
        .agg(collect_list("fingerprint").alias("residents"))
    )

    # A pair would match in both of its home buckets, so only probe the one with the larger key.
    probes_df = _replicate_to_codewords(
        bucketed_df, masks_df, _extract_code_bits(0), lit(radius), "anchor"
    ).filter("anchor >= home")
    used_distance = greatest(
        bit_count(_extract_code_bits(0).bitwiseXOR(col("anchor"))) - COVERING_RADIUS,
        lit(0),
    )
    probes_df = probes_df.join(skewed_buckets_df, "anchor", "left")
    probes_df = _replicate_to_codewords(
        probes_df,
        masks_df,
        zero_unless_skewed(_extract_code_bits(1)),
        zero_unless_skewed(radius - used_distance),
        "inner_anchor",
    )
    probes_df = probes_df.selectExpr(
        "anchor", "inner_anchor", "fingerprint", "anchor > home AS away"
    )

    def is_neighbour(candidate: Column) -> Column:
        probe = col("fingerprint")
        return (bit_count(candidate.bitwiseXOR(probe)) <= max_distance) & (
            col("away") | (candidate < probe)
        )

    candidates_df = probes_df.join(
        bucket_members_df.hint("shuffle_hash"), ["anchor", "inner_anchor"]
    )
    matched_df = candidates_df.filter(exists("residents", is_neighbour))
    return matched_df.select(
        "fingerprint", F.filter("residents", is_neighbour).alias("neighbours")
    )


def _assign_duplicate_groups(
    docs_df: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``document`` key, its ``fingerprint`` and the smallest key in its group as ``first``."""
    hashed_df = materialize(
        docs_df.select(
            document_key().alias("document"),
            simhash("text", shingle_words).alias("fingerprint"),
        )
    )
    # Replication multiplies these rows, so set the partition count explicitly to keep AQE from coalescing them.
    num_partitions = int(docs_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    distinct_df = hashed_df.groupBy("fingerprint").agg(
        F.min("document").alias("first"), count("*").alias("copies")
    )
    distinct_df = materialize(distinct_df.repartition(num_partitions))
    roots_df = connected_components(
        link_near_fingerprints(distinct_df, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    components_df = prepare_join_side(
        roots_df.union(roots_df.select("root", "root").distinct()), 32
    )
    # Most documents have no duplicates, so filter them out before the joins below.
    duplicates_df = distinct_df.join(components_df, "fingerprint", "left").filter(
        "copies > 1 OR root IS NOT NULL"
    )
    with_root_df = duplicates_df.select(
        "fingerprint", "first", coalesce("root", "fingerprint").alias("root")
    )
    min_keys_df = with_root_df.groupBy("root").agg(F.min("first").alias("first"))
    groups_df = (
        with_root_df.drop("first")
        .join(prepare_join_side(min_keys_df), "root")
        .drop("root")
    )
    return hashed_df.join(
        prepare_join_side(groups_df), "fingerprint", "left"
    ).withColumn("first", coalesce("first", "document"))


def find_near_duplicate_groups(
    docs_df: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Null and empty texts have fingerprint 0 and are matched like any other text. Duplicate rows are preserved. Rows with
    a null id are also matched, and a group containing only such rows has a null ``component_id``. Other columns are
    ignored, and empty input returns no rows. Long texts are not truncated.
    """
    return _assign_duplicate_groups(docs_df, shingle_words, max_distance).select(
        extract_doc_id(col("document")).alias("doc_id"),
        "fingerprint",
        extract_doc_id(col("first")).alias("component_id"),
    )


def drop_near_duplicates(
    docs_df: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the row with the smallest id in each group from :func:`find_near_duplicate_groups`, with all its columns.

    Null ids sort last, ties on id are broken by a hash of the text, and identical rows are deduplicated.
    """
    members_df = _assign_duplicate_groups(docs_df, shingle_words, max_distance)
    is_first = (col("document") == col("first")).alias("is_first")
    duplicate_keys_df = materialize(
        members_df.groupBy("document", is_first)
        .count()
        .filter("NOT is_first OR count > 1")
    )
    unique_df = filter_by_document_key(docs_df, duplicate_keys_df, "anti")
    tied_keys_df = duplicate_keys_df.filter("is_first")
    if tied_keys_df.isEmpty():
        return unique_df
    row = struct("*")
    tied_rows_df = filter_by_document_key(docs_df, tied_keys_df, "semi").select(
        document_key().alias("document"), row.alias("row")
    )
    return unique_df.union(
        tied_rows_df.groupBy("document")
        .agg(min_by("row", to_json("row")).alias("row"))
        .select("row.*")
    )
