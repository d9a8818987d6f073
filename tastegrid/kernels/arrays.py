"""Conversions between Arrow columns and NumPy arrays."""

import io
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ArrowColumn = pa.Array | pa.ChunkedArray


def to_matrix(vectors: ArrowColumn, dtype: type = np.float64) -> np.ndarray:
    """Convert a column of equal-length lists to a matrix with one row per list."""
    values = pc.list_flatten(vectors).to_numpy(zero_copy_only=False)
    return values.reshape(len(vectors), len(values) // max(len(vectors), 1)).astype(
        dtype, copy=False
    )


def to_vectors(matrix: np.ndarray) -> pa.ListArray:
    """Convert matrix rows to an ``array<double>`` column."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(
        offsets, np.ascontiguousarray(matrix, dtype=np.float64).ravel()
    )


def to_blobs(matrix: np.ndarray) -> pa.BinaryArray:
    """Encode matrix rows as a ``binary`` column."""
    offsets = (
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1] * matrix.itemsize
    )
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(matrix.tobytes())]
    return pa.Array.from_buffers(pa.binary(), len(matrix), buffers)


def from_blobs(blobs: pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Decode the output of ``to_blobs`` into a matrix. Requires at least one row."""
    combined = blobs.combine_chunks()
    _, offsets, data = combined.buffers()
    start = int(np.frombuffer(offsets, np.int32)[combined.offset])
    return np.frombuffer(
        data.slice(start, combined.total_values_length), dtype
    ).reshape(len(combined), -1)


def find_indices(values: ArrowColumn, value_set: ArrowColumn) -> np.ndarray:
    """Return the index of each value's first occurrence in ``value_set``, or -1 if it is not found."""
    return pc.index_in(values, value_set=value_set).fill_null(-1).to_numpy()


def iter_slices(length: int, batch_size: int) -> Iterator[slice]:
    """Yield consecutive slices of at most ``batch_size`` elements that cover ``range(length)``."""
    return (
        slice(start, min(start + batch_size, length))
        for start in range(0, length, batch_size)
    )


def sum_rows_by_group(
    rows: np.ndarray, group_ids: np.ndarray, num_groups: int
) -> np.ndarray:
    """Sum ``rows`` by group id, returning one row for each of the ``num_groups`` groups."""
    width = rows.shape[1]
    sums = np.zeros(num_groups * width, rows.dtype)
    np.add.at(
        sums, (group_ids[:, None] * width + np.arange(width)).ravel(), rows.ravel()
    )
    return sums.reshape(num_groups, width)


def serialize_arrays(arrays: Iterable[np.ndarray]) -> bytes:
    """Serialize arrays into a single binary value that Spark can transfer without per-element conversion."""
    buffer = io.BytesIO()
    for array in arrays:
        np.save(buffer, array, allow_pickle=False)
    return buffer.getvalue()


def deserialize_arrays(data: bytes) -> list[np.ndarray]:
    """Deserialize arrays written by ``serialize_arrays``."""
    buffer, arrays = io.BytesIO(data), []
    while buffer.tell() < len(data):
        arrays.append(np.load(buffer, allow_pickle=False))
    return arrays
