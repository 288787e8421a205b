"""Quality rules that reject repetitive texts, using a word-level suffix array.

Adjacent suffixes with a longest common prefix (LCP) of a given length lie in the same LCP
interval, and that prefix is right-maximal. If they are also preceded by different words, it is
left-maximal too, and therefore a maximal repeat. Every repeated passage is contained in a maximal
repeat, so the union of their spans covers all repetition in a text.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frostline.llm.arrays import (
    binary_array,
    sum_by_group,
    merge_spans,
    factorize,
    sizes_to_offsets,
    mark_run_starts,
    span_list_array,
    expand_groups,
    struct_array,
)
from frostline.llm.corpus import read_table, unique_column_name
from frostline.llm.texts import Words, map_texts

# Characters that are frequent in markup, tables and spam, and rare in prose.
SYMBOLS = b"#*$%&|<>"

_COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "repeat_chars",
    "longest_repeat",
)
_METRICS_SCHEMA = (
    ", ".join(f"{name} long" for name in _COUNT_COLUMNS)
    + ", repeat_spans array<struct<start: long, end: long>>"
)


@dataclass(frozen=True)
class RepetitionRules:
    """Filter thresholds. The character limit follows Rae et al. (2021) for repeated 5-grams."""

    min_words: int = 10
    min_repeat_words: int = 5
    max_repeated_word_percent: int = 20
    max_covered_fraction: float = 0.15
    max_longest_repeat: int = 100


def apply_repetition_rules(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Compute repetition metrics on each full ``text`` and add a ``kept`` flag, dropping no rows.

    These columns are also added, overwriting any with the same name:

    - ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, and ``n_dup_lines``
      (non-blank lines that duplicate an earlier line);
    - ``repeat_spans``, the word ranges covered by passages of at least ``min_repeat_words`` that
      occur more than once in the text, with their ``n_repeat_words``, ``repeat_chars`` and
      ``longest_repeat`` (in words);
    - ``base_failed``, true if the text has too few words or too many repeated words.

    A text is kept unless ``base_failed`` is true, repeats cover too many characters, or a repeat is
    too long. Null and empty texts have no words and are rejected. Rows are evaluated independently,
    so ids and duplicate rows have no effect, and empty input gives empty output. Each task needs
    memory for at least one full text plus about 20 times its size.
    """
    min_length = rules.min_repeat_words
    metrics = map_texts(
        lambda texts: _compute_repetition_metrics(texts, min_length),
        F.col("text"),
        _METRICS_SCHEMA,
    )
    temp_col = unique_column_name(docs, "measures")
    metric_cols = {
        name: F.col(temp_col)[name] for name in (*_COUNT_COLUMNS, "repeat_spans")
    }
    base_failed = (F.col("n_words") < rules.min_words) | (
        100 * F.col("n_repeat_words")
        > rules.max_repeated_word_percent * F.col("n_words")
    )
    within_limits = (
        F.col("repeat_chars") <= rules.max_covered_fraction * F.col("word_chars")
    ) & (F.col("longest_repeat") <= rules.max_longest_repeat)
    return (
        docs.withColumn(temp_col, metrics)
        .withColumns(metric_cols)
        .withColumns({"base_failed": base_failed, "kept": ~base_failed & within_limits})
        .drop(temp_col)
    )


def _compute_repetition_metrics(texts: pa.Array, min_length: int) -> pa.Array:
    words = Words.of(texts)
    continuations = np.flatnonzero(words.data & 0xC0 == 0x80)
    extra_bytes = np.bincount(
        np.searchsorted(words.starts, continuations, side="right") - 1,
        minlength=len(words.starts),
    )
    char_offsets = sizes_to_offsets(words.ends - words.starts - extra_bytes)
    is_symbol = np.zeros(len(words.data), bool)
    for symbol in SYMBOLS:
        is_symbol |= words.data == symbol

    # Give each document its own token range and a unique sentinel so repeats cannot span documents.
    token_ids = np.insert(factorize(words.strings())[0] + 1, words.offsets[1:], 0)
    token_to_doc = np.repeat(np.arange(len(texts)), words.counts + 1)
    starts, lengths = find_maximal_repeats(token_to_doc << 32 | token_ids, min_length)
    longest = np.zeros(len(texts), np.int64)
    np.maximum.at(longest, token_to_doc[starts], lengths)
    starts, ends = merge_spans(starts, starts + lengths)
    doc_idx = token_to_doc[starts]
    starts, ends = starts - doc_idx, ends - doc_idx
    span_offsets = np.searchsorted(doc_idx, range(len(texts) + 1))

    return struct_array(
        n_words=words.counts,
        word_chars=np.diff(char_offsets[words.offsets]),
        n_symbols=np.diff(
            np.searchsorted(np.flatnonzero(is_symbol), words.text_offsets)
        ),
        n_dup_lines=_count_duplicate_lines(words),
        n_repeat_words=sum_by_group(ends - starts, span_offsets),
        repeat_chars=sum_by_group(
            char_offsets[ends] - char_offsets[starts], span_offsets
        ),
        longest_repeat=longest,
        repeat_spans=span_list_array(
            starts - words.offsets[doc_idx], ends - words.offsets[doc_idx], span_offsets
        ),
    )


def _count_duplicate_lines(words: Words) -> np.ndarray:
    line_offsets = np.r_[0, np.flatnonzero(words.data == ord("\n")) + 1]
    line_ids, _ = factorize(binary_array(words.data, line_offsets))
    doc_idx = np.searchsorted(words.text_offsets, line_offsets[:-1], side="right") - 1
    has_word = np.diff(np.searchsorted(words.starts, line_offsets)) > 0
    line_keys = np.sort((doc_idx << 32 | line_ids)[has_word])
    return np.bincount(
        line_keys[~mark_run_starts(line_keys)] >> 32, minlength=len(words.counts)
    )


def build_suffix_array(tokens: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling. The last token must be unique.

    As in Larsson and Sadakane (2007), each iteration sorts only the suffixes that are still tied.
    """
    suffixes = np.argsort(tokens)
    rank = np.empty(len(tokens), np.int64)
    positions = np.arange(len(tokens))
    keys = tokens[suffixes]
    prefix_len = 1
    while len(positions):
        is_run_start = mark_run_starts(keys)
        rank[suffixes[positions]] = np.maximum.accumulate(
            np.where(is_run_start, positions, 0)
        )
        positions = positions[~(is_run_start & np.roll(is_run_start, -1))]
        tied = suffixes[positions]
        keys = rank[tied] << 32 | rank[tied + prefix_len]
        order = np.argsort(keys, kind="stable")
        suffixes[positions], keys, prefix_len = tied[order], keys[order], 2 * prefix_len
    return suffixes


def find_maximal_repeats(
    tokens: np.ndarray, min_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and lengths of maximal repeat occurrences that together cover every repeat
    of at least ``min_length`` tokens. The last token must be unique.

    Only irreducible LCPs (adjacent suffixes preceded by different tokens) are computed. Their sum
    is O(n log n) for any sequence (Kärkkäinen, Manzini and Puglisi, 2009).
    """
    suffixes = build_suffix_array(tokens)
    first = tokens[suffixes]
    preceding = tokens[suffixes - 1]
    pairs = np.flatnonzero(
        (first[:-1] == first[1:]) & (preceding[:-1] != preceding[1:])
    )
    left, right = suffixes[pairs], suffixes[pairs + 1]
    lcp, pending, stride = np.ones(len(pairs), np.int64), np.arange(len(pairs)), 1
    while len(pending):
        pair_idx, offset = expand_groups(np.full(len(pending), stride))
        offset += lcp[pending][pair_idx]
        next_tokens = (
            tokens.take(side[pending][pair_idx] + offset, mode="clip")
            for side in (left, right)
        )
        mismatches = np.not_equal(*next_tokens).reshape(-1, stride)
        has_mismatch = mismatches.any(axis=1)
        lcp[pending] += np.where(has_mismatch, mismatches.argmax(axis=1), stride)
        pending = pending[~has_mismatch]
        stride = max(1, min(2 * stride, len(tokens) // max(len(pending), 1)))
    is_long_enough = lcp >= min_length
    return np.r_[left[is_long_enough], right[is_long_enough]], np.tile(
        lcp[is_long_enough], 2
    )


def repetition_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether it should be kept for training."""
    flagged = apply_repetition_rules(read_table(spark, data_dir, "documents"))
    return flagged.select(
        "doc_id", *_COUNT_COLUMNS[:5], "base_failed", "kept", *_COUNT_COLUMNS[5:]
    )
