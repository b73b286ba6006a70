"""Executor-side helpers for converting between Arrow and NumPy in size-bounded slices."""

from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from shutterkeep.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

# Intermediate arrays can be tens of times larger than the input text.
SLICE_BYTES = 2 << 20


def split_batch(values: pa.Array | pa.RecordBatch) -> Iterator:
    """Recursively halve a batch until each slice fits in ``SLICE_BYTES`` or is a single row."""
    if len(values) > 1 and values.nbytes > SLICE_BYTES:
        yield from split_batch(values.slice(0, len(values) // 2))
        yield from split_batch(values.slice(len(values) // 2))
    elif len(values):
        yield values


def split_batches(batches: Iterable[pa.Array | pa.RecordBatch]) -> Iterator:
    """Apply ``split_batch`` to each batch and flatten the results."""
    return chain.from_iterable(map(split_batch, batches))


def map_slices(
    values: Column, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply ``func`` to each slice of a column in an Arrow UDF. No other column leaves the JVM."""

    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(func, split_batches(batches))

    # Marked nondeterministic only to stop the optimizer from duplicating the UDF call at each use.
    return F.arrow_udf(map_batches, return_type).asNondeterministic()(values)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def positions_in_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its run, given the run lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and rows that differ from the previous one in any column."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return is_start


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Split flat values into lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def list_lengths(lists: pa.Array) -> np.ndarray:
    """Return the length of each list, treating null as empty."""
    return pc.list_value_length(lists).fill_null(0).to_numpy()


def pack_by_address(addresses: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """Pack many small rows into one row per ``address`` key to reduce shuffle overhead."""
    downcast_addresses = addresses.astype(np.min_scalar_type(addresses.max(initial=0)))
    order = np.argsort(downcast_addresses, kind="stable")
    starts = np.flatnonzero(run_starts(addresses[order]))
    bounds = np.append(starts, len(order))
    packed = {
        name: _to_binary_array(column[order], bounds)
        for name, column in columns.items()
    }
    return pa.record_batch(
        {"address": addresses[order[starts]].astype(np.int64), **packed}
    )


def _to_binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.BinaryArray:
    offsets = (bounds * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def unpack_column(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Unpack a binary column produced by ``pack_by_address`` into a flat array."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit values uniformly with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))
