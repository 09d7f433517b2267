"""Conversions between Arrow vector columns and NumPy matrices, for use inside Spark tasks.

A vector column either holds numeric arrays or is *packed*: each vector is one binary value of little-endian
floats, or null for a zero vector. Spark copies a packed vector as a single value, whereas it processes an array
element by element on every scan, shuffle and transfer to Python.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Maximum number of cells in a score matrix that a task builds at once: 8 MB of doubles.
MAX_SCORE_CELLS = 2**20

_PACKED_DTYPE = np.dtype("<f4")

# In radians. Well above floating-point rounding error, even for very small angles.
_ANGLE_TOLERANCE = 1e-6


def matrix_view(vectors: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    """Return arrays or packed vectors as a read-only matrix of the same dtype. Zero-copy for single-chunk columns."""
    if not len(vectors):
        return np.empty((0, dimension), _PACKED_DTYPE)
    if isinstance(vectors, pa.ChunkedArray):
        vectors = (
            vectors.chunk(0) if vectors.num_chunks == 1 else vectors.combine_chunks()
        )
    if pa.types.is_list(vectors.type):
        values = vectors.flatten().to_numpy()
    else:
        _, offsets, data = (vectors := vectors.cast(pa.large_binary())).buffers()
        bounds = np.frombuffer(offsets, np.int64, len(vectors) + 1, 8 * vectors.offset)
        values = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]].view(
            _PACKED_DTYPE
        )
    return values.reshape(len(vectors), dimension)


def to_matrix(column: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    """Convert a column of arrays or packed vectors to a float64 matrix with one row per vector."""
    return matrix_view(column, dimension).astype(np.float64)


def to_packed_column(matrix: np.ndarray) -> pa.BinaryArray:
    """Pack each row of a finite-valued matrix into a binary value. All-zero rows become null."""
    rows = zip(
        matrix.astype(_PACKED_DTYPE, copy=False), matrix.any(axis=1), strict=True
    )
    return pa.array(
        [row.tobytes() if is_nonzero else None for row, is_nonzero in rows], pa.binary()
    )


def to_column(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow column with one array per row, preserving the element type."""
    num_rows, dimension = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(num_rows + 1, dtype=np.int32) * dimension, matrix.reshape(-1)
    )


def unit_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row, leaving all-zero rows unchanged."""
    norms = np.sqrt(np.einsum("ij,ij->i", matrix, matrix))
    return matrix / np.where(norms > 0, norms, 1)[:, None]


def normalize_embeddings(rows: pa.RecordBatch | pa.Table, dimension: int) -> np.ndarray:
    """Return the `embedding` column as unit vectors, so that dot products are cosine similarities."""
    return unit_rows(to_matrix(rows["embedding"], dimension))


def compute_unit_centroids(vectors: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """Return the unit-length centroid of each non-empty group, in ascending group order."""
    order = np.argsort(groups, kind="stable")
    return unit_rows(
        np.add.reduceat(vectors[order], np.unique(groups[order], return_index=True)[1])
    )


def cosines_to_angles(similarities: np.ndarray | float) -> np.ndarray:
    """Convert cosine similarities to angles in radians."""
    return np.arccos(np.clip(similarities, -1, 1))


def may_be_within_radius(
    similarities: np.ndarray, radii: np.ndarray, search_radii: np.ndarray
) -> np.ndarray:
    """Return whether each group may have a member within each query's search radius, by the triangle inequality.

    `similarities` are query-to-centroid cosine similarities. `radii` and `search_radii` are angles.
    """
    return (
        cosines_to_angles(similarities) - radii
        <= search_radii[:, None] + _ANGLE_TOLERANCE
    )


def iter_row_blocks(rows: int, columns: int) -> Iterator[slice]:
    """Split `rows` rows into slices small enough to score against `columns` vectors at once."""
    block_size = max(1, MAX_SCORE_CELLS // max(columns, 1))
    return (slice(start, start + block_size) for start in range(0, rows, block_size))


def top_k_values(scores: np.ndarray, k: int) -> np.ndarray:
    """Return each row's top `k` scores (all if there are fewer), unsorted. Reorders `scores` in place."""
    if scores.shape[1] > k:
        scores.partition(-k, axis=1)
    return scores[:, -k:]


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the column indices of each row's top `k` scores (all if there are fewer), unsorted."""
    k = min(k, scores.shape[1])
    return (
        scores.argmax(axis=1)[:, None]
        if k == 1
        else np.argpartition(scores, -k, axis=1)[:, -k:]
    )


def find_nearest_centroids(
    vectors: np.ndarray, centres: np.ndarray, k: int = 1
) -> np.ndarray:
    """Return the indices of the `k` most similar centroids for each vector. Both inputs must be L2-normalized."""
    blocks = [
        _top_k_indices(vectors[block] @ centres.T, k)
        for block in iter_row_blocks(len(vectors), len(centres))
    ]
    return np.concatenate(
        [np.empty((0, min(k, len(centres))), np.int32), *blocks]
    ).astype(np.int32)
