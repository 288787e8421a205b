"""Tokenizes texts into terms, ignoring ASCII case, punctuation and whitespace."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from frostline.llm.arrays import binary_array, unpack_binary_array, sizes_to_offsets
from frostline.llm.texts import Words, lower_ascii


def tokenize_terms(texts: pa.Array) -> tuple[Words, pa.Array]:
    """Tokenize byte strings, and return the term spans and the ASCII-lowercased terms.

    A term is a run of ASCII letters, digits and non-ASCII characters.
    """
    data, text_offsets = unpack_binary_array(
        pc.binary_join_element_wise(texts, b"", b"\n")
    )
    lower = lower_ascii(data)
    in_term = (
        (lower - np.uint8(ord("a")) < 26)
        | (lower - np.uint8(ord("0")) < 10)
        | (lower > 127)
    )
    boundaries = np.flatnonzero(np.diff(in_term, prepend=False))
    starts = boundaries[0::2].copy()
    ends = boundaries[1::2].copy()
    spans = Words(
        data, text_offsets, starts, ends, np.searchsorted(starts, text_offsets)
    )
    return spans, binary_array(lower[in_term], sizes_to_offsets(ends - starts))


def lookup_term_ids(vocabulary: pa.Array, terms: pa.Array) -> np.ndarray:
    """Return each term's vocabulary index, or -1 for out-of-vocabulary terms."""
    return pc.index_in(terms, value_set=vocabulary).fill_null(-1).to_numpy()
