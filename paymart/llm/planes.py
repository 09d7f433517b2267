"""Compact serialization for tables of mostly small numbers.

The three low-order bytes of each integer column are compressed separately as *byte planes*. Each plane has a simple
distribution that compresses well even at the fastest level. Larger integers and floats are appended without splitting.
"""

import json

import numpy as np
import pyarrow as pa
import zstandard

from paymart.llm.arrays import numbers

MAGIC = b"PLN1"

# Sentinel stored in place of an integer that does not fit in the byte planes.
_ESCAPE = (1 << 24) - 1


def _split_planes(values: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Split a column into the byte planes it needs and the raw values that do not fit in them."""
    if values.dtype.kind == "f":
        return [], values
    unsigned = values.view(f"u{values.itemsize}")
    max_value = min(int(unsigned.max(initial=0)), _ESCAPE)
    encoded = unsigned.astype("<u4")
    escaped = np.flatnonzero(unsigned >= _ESCAPE) if max_value == _ESCAPE else slice(0)
    encoded[escaped] = _ESCAPE
    return [
        encoded.view(np.uint8)[byte::4].copy()
        for byte in range((max_value.bit_length() + 7) // 8)
    ], values[escaped]


def _merge_planes(planes: np.ndarray, raw_values: np.ndarray) -> np.ndarray:
    if raw_values.dtype.kind == "f":
        return raw_values.copy()
    encoded = np.zeros(planes.shape[1], "<u4")
    for byte, plane in enumerate(planes):
        encoded.view(np.uint8)[byte::4] = plane
    values = encoded.astype(raw_values.dtype)
    if len(raw_values):
        values[np.flatnonzero(encoded == _ESCAPE)] = raw_values
    return values


def pack_planes(rows: pa.Table) -> bytes:
    """Serialize a table of non-null numeric and boolean columns to a single binary value."""
    column_metadata, buffers = [], []
    for name, column in zip(rows.column_names, rows.columns, strict=True):
        planes, raw_values = _split_planes(numbers(column))
        column_metadata.append(
            (name, raw_values.dtype.str, len(planes), len(raw_values))
        )
        buffers += [*planes, raw_values]
    stream = zstandard.ZstdCompressor(level=1).compressobj(
        sum(buffer.nbytes for buffer in buffers)
    )
    compressed = [
        stream.compress(buffer) + stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for buffer in buffers
        if len(buffer)
    ]
    return b"".join(
        [
            MAGIC,
            json.dumps([len(rows), column_metadata]).encode(),
            b"\n",
            *compressed,
            stream.flush(),
        ]
    )


def unpack_planes(payload: bytes) -> pa.Table:
    """Deserialize a table from the output of `pack_planes`."""
    header, _, compressed = payload.partition(b"\n")
    (n_rows, column_metadata), data = json.loads(
        header.removeprefix(MAGIC)
    ), zstandard.decompress(compressed)
    arrays, offset = {}, 0
    for name, dtype, n_planes, n_raw_values in column_metadata:
        planes = np.frombuffer(data, np.uint8, n_planes * n_rows, offset).reshape(
            n_planes, n_rows
        )
        raw_values = np.frombuffer(data, dtype, n_raw_values, offset + planes.nbytes)
        arrays[name] = _merge_planes(planes, raw_values)
        offset += planes.nbytes + raw_values.nbytes
    return pa.table(arrays)
