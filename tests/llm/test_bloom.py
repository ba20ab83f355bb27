import numpy as np
import pytest

from sigwin.llm.bloom import BloomFilter
from sigwin.runtime import create_small_dataframe

HELD, OTHERS = np.random.default_rng(0).integers(-(2**63), 2**63, (2, 5000))


@pytest.mark.parametrize(
    "max_bytes, least, most",
    [(1 << 20, 0, 0.02), (64, 0.9, 1)],
    ids=["roomy", "saturated"],
)
def test_no_false_negatives_and_false_positive_rate_depends_on_size(
    spark, max_bytes, least, most
):
    bloom = BloomFilter(
        create_small_dataframe(spark, zip(HELD.tolist()), "hash long"), max_bytes
    )
    assert bloom.passes(HELD).all() and least <= bloom.passes(OTHERS).mean() <= most


def test_empty_filter_rejects_all_hashes(spark):
    bloom = BloomFilter(create_small_dataframe(spark, [], "hash long"))
    assert not bloom.passes(OTHERS).any() and not len(bloom.passes([]))
