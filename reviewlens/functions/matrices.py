"""Arrow/NumPy conversions and shared matrix operations that run on executors."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

ListArrayLike = pa.Array | pa.ChunkedArray

# Similarity scores per batch, small enough to fit in the CPU cache.
COSINE_BATCH_SIZE = 2**16


def udf_input(column: str) -> Column:
    """Wrap an array column so it can be passed safely to a Python UDF.

    Spark 4.1 cannot run a UDF whose argument contains nested lambdas. Referencing the column twice
    prevents the optimizer from inlining its expression into the argument.
    """
    return F.when(F.size(column) >= 0, F.col(column))


def list_sizes(lists: ListArrayLike) -> np.ndarray:
    return pc.list_value_length(lists).fill_null(0).to_numpy().astype(np.int64)


def list_parent_indices(lists: ListArrayLike) -> np.ndarray:
    """Return the index of the parent list for each element of the flattened lists."""
    return np.repeat(np.arange(len(lists)), list_sizes(lists))


def flatten_values(lists: ListArrayLike) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy(zero_copy_only=False)


def to_list_array(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given sizes."""
    return pa.ListArray.from_arrays(np.r_[0, np.cumsum(sizes)].astype(np.int32), values)


def to_matrix(vectors: ListArrayLike) -> np.ndarray:
    """Convert equal-length lists to a matrix with one row per list."""
    return flatten_values(vectors).reshape(len(vectors), -1)


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    return to_list_array(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def factorize(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, pa.Array]:
    """Encode values as integer codes; return the codes and the sorted distinct values."""
    uniques = pc.unique(values).sort()
    return pc.index_in(values, uniques).to_numpy().astype(np.int64), uniques


def sum_rows_by_group(
    matrix: np.ndarray, row_indices: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Split ``row_indices`` into groups of the given sizes and sum each group's matrix rows."""
    group_ids = np.repeat(np.arange(len(sizes)), sizes)
    sums = [
        np.bincount(group_ids, column.take(row_indices), len(sizes))
        for column in matrix.T
    ]
    return np.array(sums, dtype=np.float64).reshape(matrix.shape[1], len(sizes)).T


def normalize_rows(matrix: np.ndarray, least_length: float = 0.0) -> np.ndarray:
    """L2-normalize each row; rows with a norm of at most ``least_length`` become zero."""
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return np.divide(
        matrix, norms, out=np.zeros_like(matrix), where=norms > least_length
    )


def normalize_signs(vectors: np.ndarray) -> np.ndarray:
    """Flip each row's sign so that its largest-magnitude entry (the first on ties) is positive."""
    if not vectors.size:
        return vectors
    magnitudes = np.abs(vectors)
    max_indices = (magnitudes >= magnitudes.max(axis=1, keepdims=True) - 1e-9).argmax(
        axis=1
    )
    return vectors * np.sign(vectors[np.arange(len(vectors)), max_indices])[:, None]


def top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the column indices of each row's ``k`` highest scores.

    Scores are rounded to nine decimal places, and ties are broken by the lowest index.
    """
    remaining_scores = np.rint(scores * 1e9)
    row_indices = np.arange(len(scores))
    top_indices = np.empty((len(scores), min(k, scores.shape[1])), dtype=np.int64)
    for rank in range(top_indices.shape[1]):
        top_indices[:, rank] = remaining_scores.argmax(axis=1)
        remaining_scores[row_indices, top_indices[:, rank]] = -np.inf
    return top_indices


def top_k_cosine(
    queries: np.ndarray, candidates: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and cosine similarities of each query's ``k`` nearest candidates.

    The rows of both matrices must be L2-normalized.
    """
    top_indices = np.empty((len(queries), min(k, len(candidates))), dtype=np.int64)
    top_scores = np.empty(top_indices.shape)
    candidates_t = candidates.T.copy()
    batch_size = max(COSINE_BATCH_SIZE // len(candidates), 1)
    for start in range(0, len(queries), batch_size):
        batch = slice(start, start + batch_size)
        similarities = queries[batch] @ candidates_t
        top_indices[batch] = top_k_indices(similarities, k)
        top_scores[batch] = np.take_along_axis(similarities, top_indices[batch], axis=1)
    return top_indices, top_scores
