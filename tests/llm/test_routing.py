import numpy as np
import pyarrow as pa
import pytest

from sigwin.llm.routing import ShuffleRoute, unpack_messages

PEERS, VALUES = 30, 200


@pytest.mark.parametrize(
    ("max_direct_peers", "most_rows"), [(PEERS, PEERS * PEERS), (PEERS - 1, PEERS * 6)]
)
def test_delivers_all_values_and_relaying_reduces_shuffle_rows(
    spark, max_direct_peers, most_rows
):
    route = ShuffleRoute("key array<long>", PEERS, max_direct_peers)
    receivers = np.random.default_rng(0).integers(PEERS, size=(PEERS, VALUES))
    keys = np.arange(receivers.size).reshape(receivers.shape)
    message_tables = [
        route.send(pa.scalar(sender), receivers[sender], key=keys[sender])
        for sender in range(PEERS)
    ]
    empty_table = route.send(pa.scalar(0), receivers[0, :0], key=keys[0, :0])
    sent = pa.concat_tables([*message_tables, empty_table])
    delivered = route.deliver(spark.createDataFrame(sent, route.schema)).toArrow()

    senders, received_keys = unpack_messages(delivered, "key")
    actual_receivers = np.repeat(
        delivered["receiver"].to_numpy(),
        [len(row_keys) for row_keys in delivered["key"]],
    )
    assert sorted(received_keys) == list(range(keys.size))
    assert np.array_equal(senders, received_keys // VALUES) and np.array_equal(
        actual_receivers, receivers.ravel()[received_keys]
    )
    assert max(len(sent), len(delivered)) <= most_rows
