"""Detects benchmark contamination: corpus passages that leak a benchmark's questions or answers.

Both sides are tokenized into words, so matching ignores case, punctuation and whitespace. All word
n-grams from all items go into one Aho-Corasick automaton, which is broadcast and scans each text
once. The corpus is never shuffled, however often a passage occurs in it.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from frostline.llm.arrays import (
    binary_array,
    sum_by_group,
    list_array,
    merge_spans,
    sizes_to_offsets,
    span_list_array,
    expand_groups,
    struct_array,
)
from frostline.llm.automaton import SEPARATOR, Automaton
from frostline.llm.corpus import read_table, unique_column_name
from frostline.llm.query_blocks import split_by_size
from frostline.llm.terms import tokenize_terms, lookup_term_ids
from frostline.llm.texts import Words, iter_batch_slices, encode_utf8
from frostline.sources.scratch import materialize

_SPANS_TYPE = "array<struct<start: long, end: long>>"
_SLICE_BYTES = 4 << 20


@dataclass(frozen=True)
class Benchmark:
    """Benchmark items with an ``item_id`` and text ``fields``, such as a question and an answer.

    Words are runs of letters, digits and non-ASCII characters, with A-Z lowercased. Each n-gram of
    ``window`` words in a field is matched, or the whole field if shorter. Null and empty fields are
    ignored. Rows sharing an id form one item; rows with a null id are matched but not listed.

    The automaton uses about 40 times the items' size. Above ``max_bytes``, items are split across
    several automata, and the corpus is materialized and rescanned for each. Results are unchanged.

    Documents need a ``text`` column. Rows are checked independently, so duplicates and null ids are
    preserved, and empty input gives empty output. A null text has no words. Each task holds at
    least one whole text in memory, plus about 15 times its size in working memory.
    """

    items: DataFrame
    fields: Sequence[str] = ("text",)
    window: int = 10
    max_bytes: int = 2 << 20

    def find_in(self, docs: DataFrame) -> DataFrame:
        """Return each row's word count (``n_words``), matched word count (``n_hit``), sorted
        matching ``item_ids``, and ``spans`` of consecutive matched words as end-exclusive code
        point offsets into the original text. Only ``doc_id`` and ``text`` are read."""
        scanned = self._with_findings(docs.select("doc_id", "text"), "found")
        item_ids = F.array_sort("found.item_ids").alias("item_ids")
        return scanned.select(
            "doc_id", "found.n_words", "found.n_hit", item_ids, "found.spans"
        )

    def drop_from(self, docs: DataFrame, max_share: float = 0.0) -> DataFrame:
        """Drop rows whose fraction of matched words exceeds ``max_share``. Keep all columns."""
        name = unique_column_name(docs, "_found")
        is_clean = F.col(name)["n_hit"] <= max_share * F.col(name)["n_words"]
        return self._with_findings(docs, name).filter(is_clean).drop(name)

    def cut_from(self, docs: DataFrame) -> DataFrame:
        """Remove matched spans from ``text``, keeping all rows and columns. Nulls stay null."""
        name = unique_column_name(docs, "_found")
        cleaned = F.when(F.col("text").isNotNull(), F.col(name)["rest"].cast("string"))
        return (
            self._with_findings(docs, name, cut=True)
            .withColumn("text", cleaned)
            .drop(name)
        )

    def _with_findings(
        self, docs: DataFrame, name: str, cut: bool = False
    ) -> DataFrame:
        if self.window < 1:
            raise ValueError("a window has one word at least")
        texts = F.explode(
            F.array(*(encode_utf8(self.items[field]) for field in self.fields))
        )
        items = self.items.select("item_id", texts.alias("text")).distinct()
        *earlier_blocks, last_block = split_by_size(
            items, "item_id", F.length("text"), self.max_bytes
        )
        empty_matches = F.struct(
            F.array().cast(_SPANS_TYPE).alias("runs"),
            F.array().cast(_item_ids_type(items)).alias("item_ids"),
        )
        scanned = docs.withColumn(name, empty_matches)
        for block in earlier_blocks:
            matches = _scan_item_block(block, self.window, F.col(name), cut=False)
            scanned = materialize(scanned.withColumn(name, matches), "screened")
        return scanned.withColumn(
            name, _scan_item_block(last_block, self.window, F.col(name), cut)
        )


def _item_ids_type(items: DataFrame) -> str:
    return f"array<{items.schema['item_id'].dataType.simpleString()}>"


def _scan_item_block(
    items: DataFrame, window: int, before: Column, cut: bool
) -> Column:
    """Scan for one block of items and merge its matches with the earlier ones in ``before``."""
    index = _Windows.of(items.toArrow(), window)
    # Broadcast plain tuples so executors can deserialize them without this package.
    broadcast = items.sparkSession.sparkContext.broadcast(
        (tuple(index.automaton), *index[1:])
    )
    fields = f"n_words: long, n_hit: long, runs: {_SPANS_TYPE}, spans: {_SPANS_TYPE}, rest: binary"

    @F.arrow_udf(f"struct<{fields}, item_ids: {_item_ids_type(items)}>")
    def scan(texts: pa.Array, runs: pa.Array) -> pa.Array:
        local_index, texts = _Windows(
            Automaton(*broadcast.value[0]), *broadcast.value[1:]
        ), texts.cast("binary")
        slices = iter_batch_slices(texts, _SLICE_BYTES)
        return pa.concat_arrays(
            [local_index.find(texts[rows], runs[rows], cut) for rows in slices]
        )

    matches = scan.asNondeterministic()(encode_utf8(F.col("text")), before["runs"])
    return F.transform(
        F.array(matches),
        lambda x: x.withField("item_ids", F.concat(before["item_ids"], x["item_ids"])),
    )[0]


class _Windows(NamedTuple):
    """An n-gram index over benchmark items. ``states`` is sorted, and the n-gram that ends in
    state ``states[i]`` belongs to item ``item_ids[owners[i]]``."""

    automaton: Automaton
    vocabulary: pa.Array
    item_ids: pa.Array
    states: np.ndarray
    owners: np.ndarray

    @classmethod
    def of(cls, items: pa.Table, window: int) -> "_Windows":
        words, terms = tokenize_terms(items["text"].combine_chunks().cast("binary"))
        terms, ids = map(
            pc.dictionary_encode, (terms, items["item_id"].combine_chunks())
        )
        lengths = np.minimum(words.counts, window)
        text_idx, positions = expand_groups(
            np.where(lengths > 0, words.counts - lengths + 1, 0)
        )
        symbols = terms.indices.to_numpy()
        automaton, states = Automaton.build(
            symbols, words.offsets[text_idx] + positions, lengths[text_idx]
        )
        item_idx = ids.indices.fill_null(-1).to_numpy()[text_idx]
        state_item_pairs = _distinct_pairs(
            states[item_idx >= 0], item_idx[item_idx >= 0]
        )
        return cls(automaton, terms.dictionary, ids.dictionary, *state_item_pairs)

    def find(self, texts: pa.Array, prev_runs: pa.Array, cut: bool) -> pa.Array:
        """Scan texts and merge the matches with the already matched word runs in ``prev_runs``."""
        words, terms = tokenize_terms(texts)
        symbols = np.insert(
            lookup_term_ids(self.vocabulary, terms), words.offsets[1:], SEPARATOR
        )
        positions, states = self.automaton.scan(symbols)
        text_idx = np.searchsorted(words.offsets[1:] + np.arange(len(texts)), positions)
        ends = positions - text_idx + 1

        shift = np.repeat(words.offsets[:-1], pc.list_value_length(prev_runs))
        prev_starts, prev_ends = (
            bound.to_numpy() + shift for bound in prev_runs.flatten().flatten()
        )
        starts, ends = _merge_spans_per_text(
            np.r_[ends - self.automaton.depth[states], prev_starts],
            np.r_[ends, prev_ends],
            words,
        )
        offsets = np.searchsorted(starts, words.offsets)
        run_text_idx = expand_groups(np.diff(offsets))[0]
        byte_starts = words.starts[starts]
        byte_ends = words.ends[ends - 1]
        text_starts = words.text_offsets[run_text_idx]
        text_starts, *char_bounds = _byte_to_char_offsets(
            words.data, np.stack([text_starts, byte_starts, byte_ends])
        )
        return struct_array(
            n_words=words.counts,
            n_hit=sum_by_group(ends - starts, offsets),
            runs=span_list_array(
                starts - words.offsets[run_text_idx],
                ends - words.offsets[run_text_idx],
                offsets,
            ),
            spans=span_list_array(
                char_bounds[0] - text_starts, char_bounds[1] - text_starts, offsets
            ),
            rest=(
                _remove_spans(words, byte_starts, byte_ends, offsets)
                if cut
                else pa.nulls(len(texts), "binary")
            ),
            item_ids=self._items_of(text_idx, states, len(texts)),
        )

    def _items_of(self, text: np.ndarray, states: np.ndarray, count: int) -> pa.Array:
        text, states = self.automaton.with_suffixes(*_distinct_pairs(text, states))
        starts = np.searchsorted(self.states, states)
        match_idx, positions = expand_groups(
            np.searchsorted(self.states, states, side="right") - starts
        )
        text, item_idx = _distinct_pairs(
            text[match_idx], self.owners[starts[match_idx] + positions]
        )
        return list_array(
            self.item_ids.take(item_idx), np.searchsorted(text, np.arange(count + 1))
        )


def _distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(np.unique(left.astype(np.int64) << 32 | right), 1 << 32)


def _merge_spans_per_text(
    starts: np.ndarray, ends: np.ndarray, words: Words
) -> tuple[np.ndarray, np.ndarray]:
    """Merge word spans without crossing text boundaries."""
    text_prefix = (
        np.searchsorted(words.offsets, starts, side="right").astype(np.int64) << 32
    )
    return tuple(
        bound & 0xFFFFFFFF
        for bound in merge_spans(text_prefix + starts, text_prefix + ends)
    )


def _byte_to_char_offsets(data: np.ndarray, byte_offsets: np.ndarray) -> np.ndarray:
    """Convert UTF-8 byte offsets to code point offsets."""
    return byte_offsets - np.searchsorted(
        np.flatnonzero(data >> 6 == 0b10), byte_offsets
    )


def _remove_spans(
    words: Words, starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    """Remove byte spans from the texts. The spans of text ``i`` begin at index ``offsets[i]``."""
    deltas = np.zeros(len(words.data), np.int8)
    deltas[starts], deltas[ends] = 1, -1
    keep_mask = np.cumsum(deltas, dtype=np.int8) == 0
    keep_mask[words.text_offsets[1:] - 1] = False
    sizes = np.diff(words.text_offsets) - 1 - sum_by_group(ends - starts, offsets)
    return binary_array(words.data[keep_mask], sizes_to_offsets(sizes))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word 10-gram overlap with ``benchmark`` and the items it matches."""
    benchmark = Benchmark(read_table(spark, data_dir, "benchmark"))
    matches = benchmark.find_in(read_table(spark, data_dir, "documents"))
    item_ids_csv = F.array_join(
        F.array_sort(F.col("item_ids").cast("array<string>")), ","
    )
    return matches.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
