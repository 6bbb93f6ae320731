"""Moving batches of texts between Arrow and NumPy inside tasks, without a loop over characters."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2**20
ROW_OVERHEAD_BYTES = 256


def iter_text_slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[slice]:
    """Runs of whole texts of about ``size`` bytes, which bounds the memory of per-byte arrays."""
    volume = np.cumsum(
        pc.binary_length(texts).to_numpy() + ROW_OVERHEAD_BYTES, dtype=np.int64
    )
    starts = np.flatnonzero(np.diff(volume // size, prepend=-1)).tolist()
    return (slice(start, stop) for start, stop in pairwise([*starts, len(texts)]))


def split_batches(
    batches: Iterable[pa.RecordBatch], size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose ``text`` column has about ``size`` bytes."""
    yield from (
        batch[rows]
        for batch in batches
        for rows in iter_text_slices(batch["text"], size)
    )
    # The worker outlives its task, and Arrow would keep the freed pages for as long.
    pa.default_memory_pool().release_unused()


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of non-null texts or binaries end to end, and the bounds between them."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """One binary value for each run of ``values`` between two neighbouring ``bounds``."""
    offsets = pa.array(bounds * values.itemsize).cast(pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, offsets, data])


def matrix_to_binary_array(matrix: np.ndarray) -> pa.Array:
    """One binary value for each row of a matrix."""
    return to_binary_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    """One list for each row of a matrix."""
    bounds = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(bounds, matrix.ravel())


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where runs of these lengths start when laid end to end, and where the last one stops."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(bounds: np.ndarray) -> np.ndarray:
    """For each item, the number of the run that it lies in."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """A well-mixed one-to-one hash of unsigned 64-bit numbers: the SplitMix64 output function."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def deterministic_random(count: int) -> np.ndarray:
    """Unsigned 64-bit numbers that look random and are the same in every task and run."""
    return splitmix64(np.arange(count, dtype=np.uint64))
