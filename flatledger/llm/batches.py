"""Convert between Arrow batches and Python or NumPy values inside a task, in chunks of bounded size."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def chunk_ranges(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Split items into contiguous index ranges whose sizes sum to at most `limit`, excluding each range's last item."""
    offsets = np.cumsum(sizes) - sizes
    return pairwise(
        [*np.flatnonzero(np.diff(offsets // limit, prepend=-1)).tolist(), len(sizes)]
    )


def text_chunk_slices(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Return slices of about `max_bytes` each over an array of non-null texts. A single text is never split."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + 1
    return (slice(start, end) for start, end in chunk_ranges(sizes, max_bytes))


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges given by `starts` and `lengths` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def batches_to_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)


def rows_to_batches(
    rows: Iterable[Sequence], schema: pa.Schema, batch_size: int = 1000
) -> Iterator[pa.RecordBatch]:
    for chunk in batched(rows, batch_size):
        columns = zip(schema.types, zip(*chunk, strict=True), strict=True)
        yield pa.record_batch(
            [pa.array(values, dtype) for dtype, values in columns], schema
        )
