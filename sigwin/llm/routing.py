"""Shuffle values between numbered row groups (peers), packing them into arrays to amortise per-row overhead.

All values from one sender to one receiver are packed into a single row. With very many peers, each row would hold only
a value or two, so the shuffle uses two hops instead. Peers are split into blocks of about ``sqrt(peers)``, and each
pair of blocks has a *relay*, which reads one row per sender in the source block and emits one row per receiver in the
destination block. A relay handles as many values as an average peer, and the arrays stay large in both hops.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from sigwin.llm.batches import lengths_to_offsets

# With this many peers, a sender with a million values still packs about 30 values per row.
MAX_DIRECT_PEERS = 1 << 15


def _pack_messages(receivers: np.ndarray, **fields: np.ndarray) -> pa.Table:
    """Group values into one row per receiver, with an array column for each field."""
    order = np.argsort(receivers, kind="stable")
    unique_receivers, counts = np.unique(receivers, return_counts=True)
    offsets = lengths_to_offsets(counts).astype(np.int32)
    arrays = {
        name: pa.ListArray.from_arrays(offsets, values[order])
        for name, values in fields.items()
    }
    return pa.table({"receiver": unique_receivers.astype(np.int32), **arrays})


def unpack_messages(messages: pa.Table, *fields: str) -> list[np.ndarray]:
    """Return the sender of each value, followed by the flattened values of each field."""
    senders, *arrays = (messages[name].combine_chunks() for name in ("sender", *fields))
    values = [array.flatten().to_numpy() for array in arrays]
    if pa.types.is_nested(senders.type):
        return [senders.flatten().to_numpy(), *values]
    return [
        np.repeat(senders.to_numpy(), arrays[0].value_lengths().to_numpy()),
        *values,
    ]


def _relay_messages(parcels: pa.Table) -> pa.Table:
    fields = [
        name
        for name in parcels.column_names
        if name not in ("receiver", "addressee", "sender")
    ]
    senders, final_receivers, *values = unpack_messages(parcels, "addressee", *fields)
    return _pack_messages(final_receivers, **dict(zip(fields, values)), sender=senders)


@dataclass(frozen=True)
class ShuffleRoute:
    """Routes the array columns in ``fields``, a schema string, from ``peers`` senders to ``peers`` receivers."""

    fields: str
    peers: int
    max_direct_peers: int = MAX_DIRECT_PEERS

    @property
    def district_size(self) -> int:
        """The number of peers per relay block, or 1 for a direct, single-hop shuffle."""
        return 1 if self.peers <= self.max_direct_peers else math.isqrt(self.peers)

    @property
    def schema(self) -> str:
        """The schema of the rows returned by :meth:`send`."""
        return f"receiver int, {self.fields}, {'addressee array<int>, ' * (self.district_size > 1)}sender int"

    def send(
        self, sender: pa.Scalar, receivers: np.ndarray, **fields: np.ndarray
    ) -> pa.Table:
        """Build the rows that a sender's task emits to route each value to its receiver."""
        if self.district_size > 1:
            rows = _pack_messages(
                receivers // self.district_size,
                **fields,
                addressee=receivers.astype(np.int32),
            )
        else:
            rows = _pack_messages(receivers, **fields)
        return rows.append_column(
            "sender", pa.array(np.full(len(rows), sender.as_py(), np.int32))
        )

    def deliver(self, messages: DataFrame) -> DataFrame:
        """Apply the relay hop if needed. Group the result by ``receiver`` and read it with :func:`unpack_messages`."""
        if self.district_size == 1:
            return messages
        relays = messages.groupBy("receiver", expr(f"sender DIV {self.district_size}"))
        return relays.applyInArrow(
            _relay_messages, f"receiver int, {self.fields}, sender array<int>"
        )
