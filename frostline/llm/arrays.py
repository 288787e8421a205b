"""Small NumPy and Arrow idioms for the code that runs inside tasks."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

# An odd multiplier with well-spread bits: 2**64 divided by the golden ratio.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where each of consecutive groups with these sizes begins, and where the last one ends."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def expand_groups(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every member of consecutive groups with these sizes, its group and its place in it."""
    group = np.repeat(np.arange(len(sizes)), sizes)
    return group, np.arange(len(group)) - sizes_to_offsets(sizes)[group]


def sum_by_group(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The integer sum of each group ``offsets[i]:offsets[i + 1]``, which may be empty."""
    return np.diff(sizes_to_offsets(values)[offsets])


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Marks the rows that differ from the row before in any column, and the first row."""
    heads = np.zeros(len(columns[0]), bool)
    heads[:1] = True
    for column in columns:
        heads[1:] |= column[1:] != column[:-1]
    return heads


def factorize(values: np.ndarray | pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Numbers equal values alike, from 0 in order of appearance. Returns each value's number and
    each number's first position. The rows of a byte matrix count as values."""
    if isinstance(values, np.ndarray) and values.ndim == 1:
        numbers = pd.factorize(values, size_hint=len(values))[0]
    else:
        if isinstance(values, np.ndarray):
            buffers = [None, pa.py_buffer(np.ascontiguousarray(values).reshape(-1))]
            values = pa.Array.from_buffers(
                pa.binary(values.shape[1]), len(values), buffers
            )
        numbers = pc.dictionary_encode(values).indices.to_numpy()
    return numbers, np.flatnonzero(mark_run_starts(np.maximum.accumulate(numbers)))


def factorize_sorted(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Like ``number_distinct`` for unsigned 64-bit keys, but numbers them in ascending order.

    Each position rides below its key's leading bits through one plain sort, which is over twice as
    fast as a hash table. Only keys that differ in none of those bits need a second sort.
    """
    low = np.uint64((1 << len(keys).bit_length()) - 1)
    packed = keys << np.uint64(64 - int(keys.max(initial=1)).bit_length()) & ~low
    packed |= np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    order = (packed & low).view(np.int64)
    ordered = keys[order]
    if (ordered[1:] < ordered[:-1]).any():
        order = order[np.argsort(ordered, kind="stable")]
        ordered = keys[order]
    heads = mark_run_starts(ordered)
    numbers = np.empty(len(keys), np.int64)
    numbers[order] = np.cumsum(heads) - 1
    return numbers, order[heads]


def min_by_group(groups: np.ndarray, values: np.ndarray, count: int) -> np.ndarray:
    """The smallest integer among ``values`` for each of ``count`` groups."""
    least = np.full(count, np.iinfo(np.int64).max)
    np.minimum.at(least, groups, values)
    return least


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The union of half-open spans as maximal runs, in order. Spans that touch are merged."""
    order = np.argsort(starts, kind="stable")
    starts = starts[order]
    reach = np.maximum.accumulate(ends[order])
    opens = np.ones(len(starts), bool)
    opens[1:] = starts[1:] > reach[:-1]
    return starts[opens], reach[np.roll(opens, -1)]


def mix64(values: np.ndarray) -> np.ndarray:
    """A bijection of unsigned 64-bit integers after which nearby values are unrelated."""
    mixed = values * GOLDEN_RATIO_64
    mixed ^= mixed >> np.uint64(29)
    return mixed


def sliding_uint64_view(data: np.ndarray, byte_order: str = "<") -> np.ndarray:
    """A view in which item ``i`` is ``data[i:i + 8]`` read as an unsigned integer."""
    return np.ndarray(max(len(data) - 7, 0), f"{byte_order}u8", data, strides=(1,))


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """An Arrow array of the byte strings ``data[offsets[i]:offsets[i + 1]]``, without a copy."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def unpack_binary_array(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The inverse of ``binary_array``, for an array without nulls."""
    if not len(values):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(
        offsets, np.int32, len(values) + 1, 4 * values.offset
    ).astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """An Arrow array of the lists ``values[offsets[i]:offsets[i + 1]]``."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def span_list_array(
    starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    """An Arrow array of lists of ``start`` and ``end`` pairs."""
    return list_array(
        pa.StructArray.from_arrays([starts, ends], ["start", "end"]), offsets
    )


def struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    """An Arrow array of structs with these fields."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
