"""Tokenizes texts with the ``tokenizers`` library, encoding each distinct piece only once.

A byte-level BPE tokenizer pre-tokenizes text with a fixed regex and encodes each part
independently. A text can therefore be split at any guaranteed regex boundary and the token ids of
the pieces concatenated. Most pieces are common words, whose ids are cached per worker. For any
other tokenizer, texts are encoded without splitting.
"""

import json
import os
import string
from dataclasses import dataclass, field
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from frostline.llm.arrays import binary_array, unpack_binary_array, sizes_to_offsets
from frostline.llm.texts import iter_batch_slices

_PUNCTUATION = b",.!?;:"
_MODEL_OPTIONS = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
_MAX_CACHE_BYTES = 48 << 20
_PIECES_PER_RUN = 100
_BYTES_PER_CALL = 1 << 15

_OTHER, _LETTER, _MARK, _SPACE, _BREAK, _VISIBLE = range(6)
_BYTE_CLASSES = {
    **dict.fromkeys(range(33, 127), _VISIBLE),
    **dict.fromkeys(string.ascii_letters.encode(), _LETTER),
    **dict.fromkeys(_PUNCTUATION, _MARK),
    ord(" "): _SPACE,
    ord("\n"): _BREAK,
}
_BYTE_CLASS_LOOKUP = bytes(_BYTE_CLASSES.get(byte, _OTHER) for byte in range(256))


@dataclass(frozen=True)
class Encoder:
    """Wraps a tokenizer's JSON ``definition``, with a per-process instance and cache in ``state``."""

    definition: str
    state: dict = field(default_factory=dict)

    def encode(self, texts: pa.Array, eos_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Encode valid UTF-8 byte strings, appending ``eos_id`` to each as the only special token.
        Returns a flat array of token ids and the token count of each text."""
        if not self.state:
            self._load()
        data, offsets = unpack_binary_array(texts)
        split_mask = self._splits(data)
        split_mask[offsets] = True
        piece_offsets = np.flatnonzero(split_mask)
        pieces = binary_array(data, piece_offsets).dictionary_encode()
        packed, bounds = unpack_binary_array(
            self._recall(pieces.dictionary).take(pieces.indices)
        )
        ends = bounds[np.searchsorted(piece_offsets, offsets)] // 4
        return np.insert(packed.view(np.int32), ends[1:], eos_id), np.diff(ends) + 1

    def _load(self) -> None:
        # Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        empty = pa.array([], pa.binary())
        self.state.update(
            tokenizer=tokenizer, pieces=empty, ids=empty, token_bytes=None
        )
        if _splits_by_pattern(json.loads(self.definition)):
            # A byte-level vocabulary represents each byte as one character.
            sizes = {
                token_id: len(token)
                for token, token_id in tokenizer.get_vocab().items()
            }
            for token_id, token in tokenizer.get_added_tokens_decoder().items():
                sizes[token_id] = len(token.content.encode())
            self.state["token_bytes"] = np.bincount(
                list(sizes), list(sizes.values())
            ).astype(int)

    def _splits(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of safe split positions, including the end of the data."""
        can_split = self.state["token_bytes"] is not None
        return np.r_[
            _find_safe_splits(data) if can_split else np.zeros(len(data), bool), True
        ]

    def _recall(self, pieces: pa.Array) -> pa.Array:
        """Return each distinct piece's token ids as packed int32, using the cache if possible."""
        cached_pieces = self.state["pieces"]
        cached_ids = self.state["ids"]
        positions = pc.index_in(cached_pieces, pieces).fill_null(len(pieces)).to_numpy()
        cache_indices = np.full(len(pieces) + 1, -1)
        cache_indices[positions] = np.arange(len(cached_pieces))
        cache_indices = cache_indices[:-1]
        misses = np.flatnonzero(cache_indices < 0)
        # Group the pieces that start with a space, since they can be safely concatenated.
        misses = misses[
            np.argsort(pc.starts_with(pieces.take(misses), " "), kind="stable")
        ]
        cache_indices[misses] = len(cached_pieces) + np.arange(len(misses))
        new_pieces = pieces.take(misses)
        ids = pa.concat_arrays([cached_ids, self._encode_pieces(new_pieces)])
        if cached_pieces.nbytes + new_pieces.nbytes + ids.nbytes <= _MAX_CACHE_BYTES:
            self.state.update(
                pieces=pa.concat_arrays([cached_pieces, new_pieces]), ids=ids
            )
        # Arrow's memory pool would otherwise retain the memory of the replaced arrays.
        pa.default_memory_pool().release_unused()
        return ids.take(cache_indices)

    def _encode_pieces(self, pieces: pa.Array) -> pa.Array:
        """Encode pieces in concatenated runs, since per-call overhead rivals encoding a word."""
        data, offsets = unpack_binary_array(pieces)
        is_run_start = ~self._splits(data)[offsets]
        is_run_start[::_PIECES_PER_RUN] = is_run_start[-1] = True
        runs = binary_array(data, offsets[is_run_start]).cast(pa.string())
        ids, counts = [np.zeros(0, np.int32)], []
        for batch_slice in iter_batch_slices(runs, _BYTES_PER_CALL):
            texts = runs[batch_slice].to_pylist()
            encodings = self.state["tokenizer"].encode_batch_fast(
                texts, add_special_tokens=False
            )
            batch_ids = [encoding.ids for encoding in encodings]
            ids.append(np.fromiter(chain.from_iterable(batch_ids), np.int32))
            counts += map(len, batch_ids)
        ids = np.concatenate(ids)
        token_bytes = self.state["token_bytes"]
        if token_bytes is None:
            token_offsets = sizes_to_offsets(np.array(counts, np.int64))
        else:
            token_offsets = np.searchsorted(sizes_to_offsets(token_bytes[ids]), offsets)
        return binary_array(ids.view(np.uint8), 4 * token_offsets)


def _splits_by_pattern(definition: dict) -> bool:
    """Return whether the byte-level regex alone determines where this tokenizer splits text."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    model = definition["model"]
    added_tokens_cross_splits = any(
        token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
        or set(token["content"].encode()) & set(b" \n" + _PUNCTUATION)
        for token in definition.get("added_tokens", [])
    )
    return (
        model.get("type") == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not definition.get("normalizer")
        and not any(model.get(option) for option in _MODEL_OPTIONS)
        and set(ByteLevel.alphabet()) <= set(model["vocab"])
        and not added_tokens_cross_splits
    )


def _find_safe_splits(data: np.ndarray) -> np.ndarray:
    """Return a mask of bytes before which the byte-level regex always splits: whitespace after a
    visible character, punctuation after a letter, and a letter after a single newline.
    """
    byte_classes = np.frombuffer(data.tobytes().translate(_BYTE_CLASS_LOOKUP), np.uint8)
    is_letter = byte_classes == _LETTER
    is_visible = is_letter | (byte_classes == _MARK) | (byte_classes == _VISIBLE)
    # No two-byte character from U+00C0 onward is whitespace.
    is_visible[1:] |= data[:-1] - np.uint8(0xC3) < 0xE0 - 0xC3
    is_newline = byte_classes == _BREAK
    split_mask = np.zeros(len(data), bool)
    split_mask[1:] = is_visible[:-1] & (is_newline | (byte_classes == _SPACE))[1:]
    split_mask[2:] |= split_mask[1:-1] & is_newline[1:-1] & is_letter[2:]
    split_mask[1:] |= is_letter[:-1] & (byte_classes == _MARK)[1:]
    return split_mask
