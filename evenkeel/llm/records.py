"""Columnar packing to shuffle per-word records without the overhead of a Spark row per word.

A task packs all records bound for the same partition into a single row, with one binary column per
field. Spark groups those rows by ``part``, and the receiving task unpacks them into arrays.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from evenkeel.llm.words import counts_to_offsets, run_start_mask

# Field type for non-negative integers that are usually small, encoded with seven bits per byte.
VARINT = "varint"


def encode_varints(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode values as varints, returning the encoded bytes and each value's byte offset."""
    widths = np.ones(len(values), np.int64)
    for shift in range(7, int(values.max(initial=0)).bit_length(), 7):
        widths += values >= 1 << shift
    offsets = counts_to_offsets(widths)
    data = np.empty(offsets[-1], np.uint8)
    positions = offsets[:-1]
    remaining = values.astype(np.int64)
    while len(positions):
        has_more = remaining > 127
        data[positions] = remaining & 127 | has_more << 7
        positions = positions[has_more] + 1
        remaining = remaining[has_more] >> 7
    return data, offsets


def decode_varints(data: np.ndarray) -> np.ndarray:
    positions = np.flatnonzero(data < 128)
    values = data[positions].astype(np.int64)
    pending = np.flatnonzero(data[positions - 1] > 127)
    positions = positions[pending] - 1
    while len(positions):
        values[pending] = values[pending] << 7 | data[positions] & 127
        has_more = data[positions - 1] > 127
        pending = pending[has_more]
        positions = positions[has_more] - 1
    return values


class RecordLayout:
    """The layout of packed records, mapping each field name to a numpy dtype or ``VARINT``."""

    def __init__(self, **fields: str):
        self.fields = fields
        self.schema = ", ".join(["part bigint", *(f"{name} binary" for name in fields)])

    def pack(self, part_ids: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
        """Pack records into one row per distinct partition id, preserving order within each."""
        if np.any(part_ids[1:] < part_ids[:-1]):
            order = np.argsort(
                part_ids.astype(np.min_scalar_type(part_ids.max())), kind="stable"
            )
            part_ids, columns = part_ids[order], {
                name: values[order] for name, values in columns.items()
            }
        bounds = np.append(np.flatnonzero(run_start_mask(part_ids)), len(part_ids))
        packed = {"part": pa.array(part_ids[bounds[:-1]], pa.int64())}
        for name, dtype in self.fields.items():
            if dtype == VARINT:
                data, offsets = encode_varints(columns[name])
                offsets = offsets[bounds]
            else:
                data = np.ascontiguousarray(columns[name], dtype)
                offsets = bounds * data.itemsize
            buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
            packed[name] = pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)
        return pa.RecordBatch.from_pydict(packed)

    def unpack(self, rows: pa.Table, name: str) -> np.ndarray:
        """Unpack one field of all records in ``rows`` into a flat array."""
        data = b"".join(rows[name].to_pylist())
        dtype = self.fields[name]
        if dtype == VARINT:
            return decode_varints(np.frombuffer(data, np.uint8))
        return np.frombuffer(data, dtype)

    def per_row(self, rows: pa.Table, name: str) -> np.ndarray:
        """Return the number of records in each row. ``name`` must be a fixed-width field."""
        return (
            pc.binary_length(rows[name]).to_numpy()
            // np.dtype(self.fields[name]).itemsize
        )
