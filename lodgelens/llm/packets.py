"""Batch small per-word records into packets, which shuffle far more cheaply than a row per word.

All records from one sender to one receiver are serialised into a single row, with one binary column
per field. Spark partitions, shuffles and retries these rows like any others.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import col

from lodgelens.llm import arrays
from lodgelens.llm.corpus import get_shuffle_partitions

# Field type for mostly small non-negative integers, encoded as varints (seven bits per byte).
VARINT = "count"

_MAX_RECEIVERS_PER_TASK = 256


class PacketCodec:
    """Encodes and decodes records whose fields are each a NumPy dtype or ``VARINT``."""

    def __init__(self, **fields: str) -> None:
        self._fields = fields
        payload_schema = ", ".join(f"{name} binary" for name in fields)
        self.schema = f"receiver int, sender int, n_records bigint, {payload_schema}"

    def pack(
        self, sender: int, receivers: np.ndarray, **records: np.ndarray
    ) -> pa.Table:
        """Encode one packet per run of equal ``receivers``, preserving record order."""
        offsets = np.flatnonzero(np.append(arrays.run_start_mask(receivers), True))
        columns = {
            "receiver": receivers[offsets[:-1]].astype(np.int32),
            "sender": np.full(len(offsets) - 1, sender, np.int32),
            "n_records": np.diff(offsets),
        }
        for name, dtype in self._fields.items():
            if dtype == VARINT:
                data, byte_offsets = _to_varints(records[name])
                columns[name] = arrays.to_binary_array(data, byte_offsets[offsets])
            else:
                columns[name] = arrays.to_binary_array(
                    records[name].astype(dtype), offsets
                )
        return pa.table(columns)

    def unpack(self, packets: pa.Table) -> dict[str, np.ndarray]:
        """Decode each record's fields and ``sender``, sorted by sender and then packing order."""
        packets = packets.sort_by("sender")
        records = {
            "sender": packets["sender"]
            .to_numpy()
            .repeat(packets["n_records"].to_numpy())
        }
        for name, dtype in self._fields.items():
            data, _ = arrays.to_ragged_bytes(packets[name])
            records[name] = _from_varints(data) if dtype == VARINT else data.view(dtype)
        return records


def group_by_receiver(packets: DataFrame, n_receivers: int) -> GroupedData:
    """Group packets by ``receiver``.

    Receivers are assigned to partitions round-robin, and each task processes one at a time.
    """
    n_partitions = max(
        get_shuffle_partitions(packets), n_receivers // _MAX_RECEIVERS_PER_TASK
    )
    return packets.repartitionById(
        min(n_partitions, n_receivers), col("receiver")
    ).groupBy("receiver")


def assign_buckets(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    """Range-partition unsigned 64-bit hashes into equal-width buckets, preserving sort order."""
    return (hashes >> 32) * np.uint64(n_buckets) >> 32


def _to_varints(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    sizes = np.ones(len(values), np.int64)
    for shift in range(7, int(values.max(initial=0)).bit_length(), 7):
        sizes += values >= 1 << shift
    offsets = arrays.sizes_to_offsets(sizes)
    data = np.zeros(offsets[-1], np.uint8)
    positions = offsets[:-1]
    while len(positions):
        has_more = values > 127
        data[positions] = values & 127 | has_more * 128
        positions = positions[has_more] + 1
        values = values[has_more] >> 7
    return data, offsets


def _from_varints(data: np.ndarray) -> np.ndarray:
    starts = np.flatnonzero(np.roll(data, 1) < 128)
    values = (data[starts] & 127).astype(np.int64)
    pending_idx = np.flatnonzero(data[starts] > 127)
    shift = 7
    while len(pending_idx):
        byte = data[starts[pending_idx] + shift // 7]
        values[pending_idx] |= (byte & 127).astype(np.int64) << shift
        pending_idx = pending_idx[byte > 127]
        shift = shift + 7
    return values
