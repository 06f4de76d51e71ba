"""NumPy operations on a bounded block of points, shared by the clustering and search operators."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Maximum number of distance matrix entries held in memory at once.
MAX_MATRIX_ENTRIES = 1 << 20
# A matrix with this many entries fits in the CPU cache.
_CACHE_BLOCK_ENTRIES = 1 << 15
# Up to this many dimensions, direct subtraction is as fast as a matrix product and more accurate.
_LOW_DIMENSION_THRESHOLD = 16


def as_matrix(
    vectors: pa.Array | pa.ChunkedArray, dimension: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the vectors with ``dimension`` finite elements, and those vectors as a float64 matrix."""
    has_dimension = pc.fill_null(
        pc.equal(pc.list_value_length(vectors), dimension), False
    )
    elements = pc.list_flatten(vectors.filter(has_dimension)).to_numpy(
        zero_copy_only=False
    )
    matrix = elements.astype(np.float64, copy=False).reshape(-1, dimension)
    is_finite = np.isfinite(matrix).all(axis=1)
    return (
        np.flatnonzero(has_dimension.to_numpy(zero_copy_only=False))[is_finite],
        matrix[is_finite],
    )


def as_vectors(matrix: np.ndarray) -> pa.ListArray:
    """Convert the rows of a matrix to an Arrow list array."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def squared_norms(matrix: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", matrix, matrix)


def row_outer_products(matrix: np.ndarray) -> np.ndarray:
    """Return the flattened outer product of each row with itself."""
    return (matrix[:, :, None] * matrix[:, None, :]).reshape(len(matrix), -1)


def squared_distances(points: np.ndarray, other_points: np.ndarray) -> np.ndarray:
    """Return the pairwise squared Euclidean distance matrix, with one row per entry of ``points``."""
    if points.shape[1] > _LOW_DIMENSION_THRESHOLD:
        return np.maximum(
            squared_norms(points)[:, None]
            + squared_norms(other_points)
            - 2 * points @ other_points.T,
            0,
        )
    distances = np.zeros((len(points), len(other_points)))
    for coords, other_coords in zip(points.T, other_points.T.copy()):
        diffs = np.subtract.outer(coords, other_coords)
        distances += np.square(diffs, out=diffs)
    return distances


def row_slices(
    num_rows: int, num_columns: int, max_entries: int = MAX_MATRIX_ENTRIES
) -> list[slice]:
    """Split a ``num_rows`` by ``num_columns`` matrix into row slices of at most ``max_entries`` (minimum one row)."""
    step = max(1, max_entries // max(1, num_columns))
    return [slice(start, start + step) for start in range(0, num_rows, step)]


def nearest_center(
    points: np.ndarray, centers: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each point's nearest center and the squared distance to it. Ties go to the lowest index."""
    nearest = np.empty(len(points), dtype=np.int64)
    for row_slice in row_slices(len(points), len(centers), _CACHE_BLOCK_ENTRIES):
        nearest[row_slice] = squared_distances(points[row_slice], centers).argmin(
            axis=1
        )
    return nearest, squared_norms(points - centers[nearest])


def sums_by_label(
    points: np.ndarray, labels: np.ndarray, num_labels: int
) -> np.ndarray:
    return np.column_stack(
        [np.bincount(labels, coords, num_labels) for coords in points.T]
    )


def refine_centers(
    points: np.ndarray, centers: np.ndarray, max_iterations: int
) -> np.ndarray:
    """Run up to ``max_iterations`` of Lloyd's k-means algorithm. Centers of empty clusters are left unchanged."""
    for _ in range(max_iterations):
        labels, _ = nearest_center(points, centers)
        sizes = np.bincount(labels, minlength=len(centers))[:, None]
        means = np.divide(
            sums_by_label(points, labels, len(centers)),
            sizes,
            out=centers.copy(),
            where=sizes > 0,
        )
        if np.array_equal(means, centers):
            break
        centers = means
    return centers
