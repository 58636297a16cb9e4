"""Arrow and NumPy helpers for operators that process record batches on executors."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MAX_BATCH_TEXT_BYTES = 2 * 2**20


def split_batches_by_text_size(
    batches: Iterable[pa.RecordBatch], max_bytes: int = MAX_BATCH_TEXT_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about ``max_bytes`` of ``text`` each, to bound the size of derived arrays."""
    for batch in batches:
        if batch.num_rows:
            slice_ids = (
                np.cumsum(pc.binary_length(batch["text"]).fill_null(0).to_numpy())
                // max_bytes
            )
            starts = np.unique(slice_ids, return_index=True)[1]
            for start, stop in zip(starts, [*starts[1:], batch.num_rows], strict=True):
                yield batch.slice(start, stop - start)
        # Otherwise Arrow's pool retains several times the memory in use, even while the worker is idle.
        pa.default_memory_pool().release_unused()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each pair of start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Build an Arrow list array by splitting ``values`` into consecutive segments of the given ``lengths``."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values
    )


def to_padded_matrix(vectors: pa.ChunkedArray, min_width: int = 0) -> np.ndarray:
    """Convert a list column to a matrix with at least ``min_width`` columns, zero-padding shorter lists."""
    lengths = pc.list_value_length(vectors).to_numpy()
    values = pc.list_flatten(vectors).to_numpy()
    matrix = np.zeros(
        (len(lengths), max(min_width, lengths.max(initial=0))), values.dtype
    )
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix
