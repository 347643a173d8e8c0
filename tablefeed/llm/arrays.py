"""Arrow and NumPy helpers for executor-side code."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

SLICE_BYTES = 2 << 20


def slices(sizes: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Split rows into contiguous slices by size. A slice may exceed ``limit``, but by less than one row."""
    slice_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // limit
    boundaries = [*np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist(), len(sizes)]
    return map(slice, boundaries, boundaries[1:])


def to_list(values: pa.Array) -> list:
    """Convert a string or binary array to a Python list, several times faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False).tolist()


def iter_string_slices(batches: Iterator[pa.Array]) -> Iterator[list[str | None]]:
    """Yield the strings from all batches as Python lists of a few megabytes each."""
    return (
        to_list(texts[row_slice])
        for texts in batches
        for row_slice in slices(byte_lengths(texts))
    )


def byte_lengths(values: pa.Array) -> np.ndarray:
    return pc.binary_length(values).fill_null(0).to_numpy()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to start offsets, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def list_offsets(lists: pa.Array) -> np.ndarray:
    """Return each list's start offset in ``lists.flatten()``, followed by the flattened length."""
    return lengths_to_offsets(pc.list_value_length(lists).fill_null(0).to_numpy())


def byte_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null strings and the strings' offsets into those bytes."""
    offsets = lengths_to_offsets(byte_lengths(values))
    offset_dtype = (
        np.int64 if values.type in (pa.large_string(), pa.large_binary()) else np.int32
    )
    start = np.frombuffer(values.buffers()[1], offset_dtype)[values.offset]
    return (
        np.frombuffer(values.buffers()[2] or b"", np.uint8)[
            start : start + offsets[-1]
        ],
        offsets,
    )


def binary_array(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType = pa.binary()
) -> pa.Array:
    """Build an Arrow array from the output of ``byte_buffers``, without copying ``data``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)


def concatenate_lists(lists: pa.Array, boundaries: np.ndarray) -> pa.Array:
    """Concatenate the lists between each pair of consecutive ``boundaries``."""
    return pa.ListArray.from_arrays(
        list_offsets(lists)[boundaries].astype(np.int32), lists.flatten()
    )


def runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index of each run of consecutive equal rows, and each row's run ID."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    run_ids = is_run_start.astype(np.int64)
    run_ids[:1] = 0
    return np.flatnonzero(is_run_start), np.cumsum(run_ids, out=run_ids)


def dense_ranks(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values of a non-negative int64 array, and each input value's index into them.

    If a value and its position fit in 64 bits, they are packed and sorted directly to avoid a much slower argsort.
    """
    index_bits = len(values).bit_length()
    if int(values.max(initial=0)).bit_length() + index_bits > 64:
        return np.unique(values, return_inverse=True)
    index_dtype = np.min_scalar_type(2**index_bits - 1)
    sort_keys = values.view(np.uint64) << np.uint64(index_bits)
    sort_keys |= np.arange(len(values), dtype=index_dtype)
    sort_keys.sort()
    order = sort_keys.astype(index_dtype) & index_dtype.type(2**index_bits - 1)
    sort_keys >>= np.uint64(index_bits)
    starts, ranks = runs(sort_keys)
    distinct = sort_keys[starts].view(np.int64)
    inverse = sort_keys.view(np.int64)
    inverse[order] = ranks
    return distinct, inverse


def serialize_arrays(arrays: dict[str, np.ndarray]) -> pa.Buffer:
    """Serialize named arrays of any shape to a single buffer in Arrow IPC file format."""
    columns = {
        name: pa.StructArray.from_arrays(
            [
                pa.LargeListArray.from_arrays([0, array.size], array.ravel()),
                pa.array([array.shape]),
            ],
            ["flat", "shape"],
        )
        for name, array in arrays.items()
    }
    batch = pa.record_batch(columns)
    sink = pa.BufferOutputStream()
    with pa.ipc.new_file(sink, batch.schema) as writer:
        writer.write_batch(batch)
    return sink.getvalue()


def deserialize_arrays(buffer: pa.Buffer) -> dict[str, np.ndarray]:
    """Deserialize the output of ``serialize_arrays``. The arrays are read-only views of ``buffer``."""
    batch = pa.ipc.open_file(buffer).get_batch(0)
    return {
        name: column.field("flat")
        .values.to_numpy()
        .reshape(column.field("shape")[0].as_py())
        for name, column in zip(batch.schema.names, batch.columns)
    }


def pack_integers(values: np.ndarray) -> bytes:
    """Encode non-negative integers as byte planes with continuation bits, low byte first, and compress with zstd."""
    count, planes = len(values), []
    while len(values):
        high_bits = values >> 8
        has_more = high_bits > 0
        planes += [values.astype(np.uint8), np.packbits(has_more)]
        values = high_bits.compress(has_more)
    return count.to_bytes(4, "little") + zstandard.compress(b"".join(planes), 1)


def unpack_integers(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed[4:]), np.uint8)
    count = int.from_bytes(packed[:4], "little")
    levels = []
    while count:
        end = count + (count + 7) // 8
        continuation_indices = np.flatnonzero(
            np.unpackbits(planes[count:end], count=count).view(bool)
        )
        levels.append((planes[:count], continuation_indices))
        planes = planes[end:]
        count = len(continuation_indices)
    values = np.zeros(0, np.int64)
    for low_bytes, continuation_indices in reversed(levels):
        high_bits = values << 8
        values = np.zeros(len(low_bytes), np.int64)
        values[continuation_indices] = high_bits
        values |= low_bytes
    return values
