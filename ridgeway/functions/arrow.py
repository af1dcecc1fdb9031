"""Vectorized helpers for converting between Arrow batches and NumPy arrays inside Spark tasks."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ArrowColumn = pa.Array | pa.ChunkedArray


def to_numpy(column: ArrowColumn, null: object = None) -> np.ndarray:
    """Return a writable NumPy copy of the column, filling missing values with `null` if given."""
    return np.array(
        (column if null is None else column.fill_null(null)).to_numpy(
            zero_copy_only=False
        )
    )


def to_matrix(lists: ArrowColumn) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a matrix with one row per list."""
    return to_numpy(pc.list_flatten(lists)).reshape(len(lists), -1)


def to_tuples(lists: ArrowColumn) -> np.ndarray:
    """Convert a column of non-null lists to an array of tuples."""
    return np.fromiter(map(tuple, to_numpy(lists)), object, len(lists))


def list_sizes(lists: ArrowColumn) -> np.ndarray:
    """Return the length of each list, or 0 for a null list."""
    return to_numpy(pc.list_value_length(lists), null=0).astype(np.int64)


def to_list_array(values: ArrowColumn | np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    """Split `values` into consecutive lists of the given sizes."""
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), values
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive run, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def enumerate_runs(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's run index and its position within that run, given the run lengths."""
    run_ids = np.repeat(np.arange(len(sizes)), sizes)
    return run_ids, np.arange(len(run_ids)) - sizes_to_offsets(sizes)[run_ids]


def sorted_distinct_names(*columns: pa.ChunkedArray) -> pa.Array:
    """Return the distinct names in code point order, so that comparing indices is equivalent to comparing names."""
    return pc.unique(
        pa.chunked_array(
            [chunk for c in columns for chunk in c.chunks], columns[0].type
        )
    ).sort()


def positions(column: ArrowColumn, value_set: pa.Array) -> np.ndarray:
    """Return the index of each value in `value_set`, or -1 if not found."""
    return to_numpy(pc.index_in(column, value_set), null=-1).astype(np.int64)


def factorize_names(names: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the sorted distinct names and the index of each input name among them.

    A single sort is faster than hashing when there are few duplicates.
    """
    sort_indices = to_numpy(pc.sort_indices(names))
    sorted_names = names.take(sort_indices)
    is_first = np.ones(len(names), bool)
    is_first[1:] = to_numpy(pc.not_equal(sorted_names[1:], sorted_names[:-1]))
    codes = np.empty(len(names), np.int64)
    codes[sort_indices] = np.cumsum(is_first) - 1
    return sorted_names.filter(is_first), codes


def factorize_pairs(left: ArrowColumn, right: ArrowColumn) -> np.ndarray:
    """Encode each row's pair of values as a dense, zero-based integer code."""
    pair_keys = positions(left, pc.unique(left)) * len(right) + positions(
        right, pc.unique(right)
    )
    return np.searchsorted(distinct(pair_keys), pair_keys)


def distinct(values: np.ndarray) -> np.ndarray:
    """Sort and deduplicate non-negative integers. Sorting is faster here than the hash-based `np.unique`."""
    sorted_values = np.sort(values)
    return sorted_values[np.diff(sorted_values, prepend=-1) != 0]


def isin_sorted(values: np.ndarray, sorted_lookup: np.ndarray) -> np.ndarray:
    """Test membership like `np.isin`, assuming the second array is already sorted."""
    if not sorted_lookup.size:
        return np.zeros(len(values), bool)
    return (
        sorted_lookup.take(np.searchsorted(sorted_lookup, values), mode="clip")
        == values
    )


def replace_columns(table: pa.Table, **columns: ArrowColumn | np.ndarray) -> pa.Table:
    """Return the table with the given columns replaced, preserving its schema."""
    return pa.table(
        {name: columns.get(name, table[name]) for name in table.column_names}
    ).cast(table.schema)


def min_by_key(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and the minimum value per key.

    Keys must be non-negative. Values may be strings.
    """
    sort_indices = np.argsort(keys, kind="stable")
    group_starts = np.flatnonzero(np.diff(keys[sort_indices], prepend=-1))
    return keys[sort_indices[group_starts]], np.minimum.reduceat(
        values[sort_indices], group_starts
    )


def packed(**columns: ArrowColumn | np.ndarray) -> bytes:
    """Serialize columns, which may differ in length, into one compressed Arrow IPC payload.

    Spark transfers a single binary value much faster than the equivalent rows.
    """
    batch = pa.record_batch(
        {name: to_list_array(values, [len(values)]) for name, values in columns.items()}
    )
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def unpack_columns(payload: bytes) -> dict[str, pa.Array]:
    batch = pa.ipc.open_stream(
        payload, options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_next_batch()
    return {name: batch[name].flatten() for name in batch.schema.names}
