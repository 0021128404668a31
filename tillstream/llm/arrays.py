"""Array helpers for code that runs on executors."""

from collections.abc import Iterable, Iterator, Sized

import numpy as np
import pyarrow as pa


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the concatenated index ranges defined by `starts` and `sizes`."""
    indices = np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)
    indices += np.arange(len(indices))
    return indices


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode `values` and return (codes, uniques). Faster than sorting for low-cardinality data."""
    encoded = pa.array(values).dictionary_encode()
    return encoded.indices.to_numpy().astype(int), encoded.dictionary.to_numpy()


def find_true_runs(mask: np.ndarray) -> np.ndarray:
    """Return one [start, stop) row for each run of consecutive true values."""
    return np.flatnonzero(np.diff(mask, prepend=False, append=False)).reshape(-1, 2)


def padded_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Convert non-null lists to the rows of a matrix, zero-padded to `width`."""
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    matrix = np.zeros((len(vectors), width), values.dtype)
    matrix[np.arange(width) < vectors.value_lengths().to_numpy()[:, None]] = values
    return matrix


def batch_by_size(
    chunks: Iterable[tuple[int, Sized]], target_size: int
) -> Iterator[tuple[list[int], list]]:
    """Group (id, chunk) pairs into batches of about `target_size` elements, yielding (ids, chunks) for each."""
    chunk_ids, batch, current_size = [], [], 0
    for chunk_id, chunk in chunks:
        chunk_ids.append(chunk_id)
        batch.append(chunk)
        current_size += len(chunk)
        if current_size >= target_size:
            yield chunk_ids, batch
            chunk_ids, batch, current_size = [], [], 0
    if batch:
        yield chunk_ids, batch
