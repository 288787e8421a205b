"""Vectorized text utilities that process a batch as a flat byte array, without a Python loop."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from frostline.llm.arrays import binary_array, unpack_binary_array, sizes_to_offsets

SLICE_BYTES = 1 << 20


def encode_utf8(text: Column) -> Column:
    """Encode a text column as UTF-8 bytes, treating null as empty."""
    return F.coalesce(text.cast("binary"), F.lit(b""))


def iter_batch_slices(texts: pa.Array, slice_bytes: int) -> Iterator[slice]:
    """Yield row slices of about ``slice_bytes`` bytes each, without splitting any text."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    start = 0
    while start < len(ends):
        max_offset = slice_bytes + (ends[start - 1] if start else 0)
        stop = max(start + 1, int(np.searchsorted(ends, max_offset, side="right")))
        yield slice(start, stop)
        start = stop


def map_texts(
    kernel: Callable[[pa.Array], pa.Array],
    text: Column,
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``kernel`` to a text column as an Arrow UDF.

    The kernel takes an array of byte strings and returns one result per string. It receives about
    ``slice_bytes`` bytes at a time, or a single longer text, and never receives nulls.
    """

    @F.arrow_udf(return_type)
    def apply_kernel(texts: pa.Array) -> pa.Array:
        texts = texts.cast(pa.binary())
        return pa.concat_arrays(
            [kernel(texts[rows]) for rows in iter_batch_slices(texts, slice_bytes)]
        )

    # Mark the UDF nondeterministic so the optimizer does not copy it into each filter that uses it.
    return apply_kernel.asNondeterministic()(encode_utf8(text))


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == 32) | (data - np.uint8(9) < 5)


@dataclass(frozen=True)
class Words:
    """Word boundaries for a batch of texts.

    Text ``i`` is ``data[text_offsets[i]:text_offsets[i + 1]]``, including an appended newline.
    Its words have the indices ``offsets[i]:offsets[i + 1]``, and word ``w`` is
    ``data[starts[w]:ends[w]]``.
    """

    data: np.ndarray
    text_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split byte strings into words on whitespace."""
        data, text_offsets = unpack_binary_array(
            pc.binary_join_element_wise(texts, b"", b"\n")
        )
        boundaries = np.flatnonzero(np.diff(is_whitespace(data), prepend=True))
        starts = boundaries[0::2].copy()
        ends = boundaries[1::2].copy()
        return cls(
            data, text_offsets, starts, ends, np.searchsorted(starts, text_offsets)
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def strings(self, lower: bool = False) -> pa.Array:
        """Return every word as a byte string, ASCII-lowercased if ``lower`` is true."""
        word_bytes = self.data[~is_whitespace(self.data)]
        sizes = self.ends - self.starts
        return binary_array(
            lower_ascii(word_bytes) if lower else word_bytes, sizes_to_offsets(sizes)
        )


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """Lowercase ASCII letters, leaving all other bytes unchanged."""
    return data | (data - np.uint8(ord("A")) < 26).view(np.uint8) * np.uint8(32)
