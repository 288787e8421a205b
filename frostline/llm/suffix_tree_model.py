"""Scores texts with a word-level probabilistic suffix tree (Ron, Singer and Tishby, 1996).

The root is the smoothed unigram distribution of the training texts. Each deeper node prepends one
word to its parent's context. Its distribution interpolates between the observed next-word
frequencies and its parent's distribution, so no word has zero probability.

The tree is built one level at a time. A sufficiently frequent context is a candidate, and is kept
if it passes the divergence test: its leave-one-out log-likelihood must exceed its parent's by a
minimum number of bits. This gain estimates the context's count times the Kullback-Leibler
divergence between the two distributions, without the upward bias of sparse counts. The test also
selects the interpolation weight. Each word is scored in the longest kept context that precedes it.

All counts cover the whole training set and stay distributed across the cluster; see ``blocks``. If
an n-gram occurs in only one block, so do its extensions, which are counted locally with no lookup.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from frostline.llm.arrays import sum_by_group, factorize_sorted, sizes_to_offsets, mix64
from frostline.llm.blocks import (
    BLOCK_BYTES,
    Arrays,
    Blocks,
    LookupRequest,
    BlockCoroutine,
    add_up,
    integers,
)
from frostline.llm.corpus import is_held_out, read_table
from frostline.llm.texts import Words, encode_utf8

# Candidate weights for interpolating a context's own counts with its parent's distribution.
INTERPOLATION_WEIGHTS = np.array([0.05, 0.25, 0.6, 0.95])
# Gains are summed as fixed-point integers, so the result does not depend on summation order.
_UNITS_PER_BIT = 1024
# Marks the end of one text and the start of the next. Safe because words never contain a space.
_BOUNDARY = b" "
# Delimits the words of a serialized vocabulary. Safe because words never contain a newline.
_SEPARATOR = b"\n"
# Sentinel lookup result for an n-gram that occurs in no other block, even in non-training rows.
_BLOCK_LOCAL = -1
_RESULT_SCHEMA = (
    "doc_id long, trained_on boolean, n_tokens long, n_known long, train_tokens long, "
    "base_score double, score double, n_in_context long"
)


def score_with_suffix_tree(
    docs: DataFrame,
    train_filter: Column,
    max_depth: int = 3,
    min_count: int = 20,
    min_gain_bits: float = 8.0,
    block_bytes: int = BLOCK_BYTES,
    waves: int = 2,
) -> DataFrame:
    """Train a suffix tree on the rows where ``train_filter`` is true, and score every ``text``.

    Tokens are the ASCII-lowercased words plus one end token. Returns one row per input row with
    ``doc_id``, ``trained_on``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, the log10 probability under the root alone (``base_score``) and under the
    tree (``score``), and ``n_in_context`` (tokens scored below the root).

    Contexts have up to ``max_depth`` words, including the start-of-text marker, and need
    ``min_count`` occurrences and a gain of ``min_gain_bits``. Words and contexts are identified by
    64-bit hashes. A null text is treated as empty and yields only the end token. Null ids are
    preserved, duplicate rows are each counted, and other columns are ignored. With no training
    rows, every score is 0. Empty input returns no rows. Each task holds at least one whole text in
    memory, plus up to 100 times its size in working memory.

    Each level's n-grams, up to one per token, are counted in ``waves`` batches. More waves use
    less scratch space but take longer, and do not affect the result.
    """
    if min_count < 2:
        raise ValueError("min_count must be at least 2, to leave one occurrence out")
    if waves < 1:
        raise ValueError("waves must be at least 1")
    input_df = docs.select(
        F.col("doc_id").cast("long"),
        F.coalesce(train_filter, F.lit(False)).alias("train"),
        encode_utf8(F.col("text")).alias("text"),
    )
    blocks = Blocks.store(input_df, _encode_block, block_bytes)
    tree = partial(_SuffixTree, max_depth, min_count, min_gain_bits, blocks.found)
    sum_counts = partial(add_up, if_alone=_BLOCK_LOCAL)
    blocks = blocks.ask(tree(0).dialogue, {"weights": int}, sum_counts)
    tree = tree(blocks.found)
    # The last pass has no n-grams left to count, and only tests the deepest contexts.
    for n_waves in [waves] * max_depth + [1]:
        blocks = blocks.ask(
            tree.dialogue,
            {"weights": int},
            sum_counts,
            tree.test_contexts,
            waves=n_waves,
        )
    return blocks.conclude(tree.dialogue, _RESULT_SCHEMA)


def _encode_block(rows: pa.RecordBatch) -> tuple[Arrays, int]:
    """Dictionary-encode a block and return it with its training token count. Frequent words get
    the smallest ids so that the tokens compress well.

    Blocks stay on disk for all passes, so they store no derivable data. The vocabulary is stored
    as text, which compresses where hashes would not. Words that occur once come last, in order of
    appearance, so each can be encoded as zero and recovered by position.
    """
    words = Words.of(rows["text"].cast(pa.binary()))
    encoded = words.strings(lower=True).dictionary_encode()
    codes = np.insert(encoded.indices.to_numpy() + 1, words.offsets[1:], 0)
    vocabulary = pa.concat_arrays(
        [pa.array([_BOUNDARY]), encoded.dictionary.cast(pa.binary())]
    )
    counts = np.bincount(codes)
    # The boundary token is listed first but appears last, so it must not be encoded as a singleton.
    counts[0] += 1
    by_frequency = np.argsort(-counts, kind="stable")
    tokens = np.where(counts > 1, np.argsort(by_frequency) + 1, 0).astype(np.uint32)[
        codes
    ]
    vocabulary_bytes = _SEPARATOR.join(vocabulary.take(by_frequency).to_pylist())
    is_train = rows["train"].to_numpy(zero_copy_only=False)
    sizes = words.counts + 1
    return {
        "token_bytes": tokens.view(np.uint8).reshape(-1, 4).T.copy(),
        "vocabulary": np.frombuffer(vocabulary_bytes, np.uint8),
        "sizes": sizes,
        "train": is_train,
        "ids": rows["doc_id"].fill_null(0).to_numpy(),
        "no_id": rows["doc_id"].is_null().to_numpy(zero_copy_only=False),
    }, int(sizes[is_train].sum())


def _decode_block(block: Arrays) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's index in the block's vocabulary, and the hash of each vocabulary word."""
    vocabulary = block["vocabulary"].tobytes().split(_SEPARATOR)
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    tokens = block["token_bytes"].T.copy().view(np.int32).reshape(-1) - 1
    singletons = np.flatnonzero(tokens < 0)
    tokens[singletons] = np.arange(len(hashes) - len(singletons), len(hashes))
    return tokens, hashes


@dataclass
class _NgramLevel:
    """A block's distinct n-grams at one depth. Each is a context followed by one token.

    ``at`` maps each token position to its n-gram, or -1 if its context is not a candidate.
    ``probability`` is the token's probability given the context, and ``left_out`` is its
    leave-one-out estimate. ``is_shared`` is false for n-grams known to occur in no other block.
    """

    at: np.ndarray
    keys: np.ndarray
    local_counts: np.ndarray
    is_shared: np.ndarray
    counts: np.ndarray | None = None
    probability: np.ndarray | None = None
    left_out: np.ndarray | None = None
    # Non-root levels only: each n-gram's context and its backoff n-gram (leftmost word dropped),
    # both as indices into the parent level, and whether the context passed the divergence test.
    context: np.ndarray | None = None
    parent: np.ndarray | None = None
    is_kept: np.ndarray | None = None

    def question(self) -> LookupRequest:
        """Build a request for the global counts of n-grams that may also occur in other blocks."""
        mask = self.is_shared
        return LookupRequest(
            self.keys[mask], lambda: {"weights": self.local_counts[mask]}
        )

    def learn(self, response: np.ndarray) -> None:
        """Update ``counts`` and ``is_shared`` from the lookup response."""
        totals = np.full(len(self.keys), _BLOCK_LOCAL)
        totals[self.is_shared] = response
        self.is_shared = totals != _BLOCK_LOCAL
        self.counts = np.where(self.is_shared, totals, self.local_counts)


@dataclass(frozen=True)
class _SuffixTree:
    max_depth: int
    min_count: int
    min_gain_bits: float
    train_tokens: int
    vocabulary_size: int

    def dialogue(self, block: Arrays) -> BlockCoroutine:
        """Score one block. Look up the unigram counts first, then each level's n-gram counts
        together with the divergence test results for the previous level."""
        tokens, hashes = _decode_block(block)
        offsets = sizes_to_offsets(block["sizes"])
        is_train = np.repeat(block["train"], block["sizes"])
        local_counts = np.bincount(tokens[is_train], minlength=len(hashes))
        root = _NgramLevel(tokens, hashes, local_counts, np.ones(len(hashes), bool))
        (counts,) = yield [root.question()]
        root.learn(counts)
        total = self.train_tokens + 0.5 * (self.vocabulary_size + 1)
        root.probability = (root.counts + 0.5) / total
        root.left_out = np.maximum(root.counts - 0.5, 0.5) / max(total - 1, 0.5)

        levels = [root]
        for depth in range(1, self.max_depth + 2):
            level, parent = levels[-1], levels[-2] if depth > 1 else None
            next_level = self._grow(level, root, depth, offsets, is_train)
            context_keys, context_idx = _distinct_contexts(level, parent)
            counts, weight_ids = yield [
                next_level.question(),
                LookupRequest(
                    context_keys,
                    lambda: {"weights": _compute_gains(level, parent, context_idx)},
                ),
            ]
            next_level.learn(counts)
            if parent is not None:
                _interpolate_probabilities(
                    level,
                    parent,
                    np.r_[0, INTERPOLATION_WEIGHTS][weight_ids][context_idx],
                )
            levels.append(next_level)
        return self._scores(block, levels[:-1], offsets)

    def test_contexts(
        self, keys: np.ndarray, gains: np.ndarray
    ) -> tuple[np.ndarray, int]:
        """Run the divergence test. Return the 1-based index of each context's best interpolation
        weight, or 0 if the context fails."""
        codes, first = factorize_sorted(keys)
        totals = np.zeros((len(INTERPOLATION_WEIGHTS), len(first)), np.int64)
        for total, block_gains in zip(
            totals, integers(gains).reshape(-1, len(INTERPOLATION_WEIGHTS)).T
        ):
            np.add.at(total, codes, block_gains)
        passes = totals.max(axis=0) >= self.min_gain_bits * _UNITS_PER_BIT
        return np.where(passes, totals.argmax(axis=0) + 1, 0)[codes], 0

    def _grow(
        self,
        parent: _NgramLevel,
        root: _NgramLevel,
        depth: int,
        offsets: np.ndarray,
        is_train: np.ndarray,
    ) -> _NgramLevel:
        """Build the next level from the tokens whose preceding n-gram meets ``min_count``."""
        preceding = np.roll(parent.at, 1)
        if depth > 1:
            preceding[offsets[:-1]] = -1
        is_frequent = np.r_[parent.counts >= self.min_count, False] & (
            depth <= self.max_depth
        )
        positions = np.flatnonzero(is_frequent[preceding])
        ngrams = (
            preceding[positions].astype(np.int64) * len(root.keys) + root.at[positions]
        )
        codes, first = factorize_sorted(ngrams.view(np.uint64))
        ngram_ids = np.full(len(preceding), -1, np.int32)
        first = positions[first]
        ngram_ids[positions] = codes
        keys = mix64(mix64(parent.keys[preceding[first]]) + root.keys[root.at[first]])
        local_counts = np.bincount(codes[is_train[positions]], minlength=len(first))
        context = preceding[first]
        suffix = parent.at[first]
        is_shared = parent.is_shared[context] & parent.is_shared[suffix]
        return _NgramLevel(
            ngram_ids, keys, local_counts, is_shared, context=context, parent=suffix
        )

    def _scores(
        self, block: Arrays, levels: list[_NgramLevel], offsets: np.ndarray
    ) -> pa.Table:
        root = levels[0]
        base_scores = np.log10(root.probability)[root.at]
        scores = base_scores.copy()
        in_context = np.zeros(len(base_scores), bool)
        for level in levels[1:]:
            positions = np.flatnonzero(np.r_[level.is_kept, False][level.at])
            scores[positions] = np.log10(level.probability[level.at[positions]])
            in_context[positions] = True
        return pa.table(
            {
                "doc_id": pa.array(block["ids"], mask=block["no_id"]),
                "trained_on": block["train"],
                "n_tokens": block["sizes"],
                "n_known": sum_by_group((root.counts > 0)[root.at], offsets),
                "train_tokens": np.full(len(block["sizes"]), self.train_tokens),
                "base_score": np.add.reduceat(base_scores, offsets[:-1]),
                "score": np.add.reduceat(scores, offsets[:-1]),
                "n_in_context": sum_by_group(in_context, offsets),
            }
        )


def _distinct_contexts(
    level: _NgramLevel, parent: _NgramLevel | None
) -> tuple[np.ndarray, np.ndarray]:
    """Return a level's context keys and each n-gram's index into them (both empty for the root)."""
    if parent is None:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    is_context = np.zeros(len(parent.keys), bool)
    is_context[level.context] = True
    return parent.keys[is_context], (np.cumsum(is_context) - 1)[level.context]


def _compute_gains(
    level: _NgramLevel, parent: _NgramLevel | None, context_idx: np.ndarray
) -> np.ndarray:
    """Compute this block's training log-likelihood gain over the parent, per context and weight."""
    if not len(context_idx):
        return np.zeros((0, len(INTERPOLATION_WEIGHTS)), np.int64)
    ratio = _leave_one_out_probability(level, parent) / parent.left_out[level.parent]
    gains = (
        np.rint(_UNITS_PER_BIT * np.log2(weight * ratio + (1 - weight)))
        for weight in INTERPOLATION_WEIGHTS
    )
    totals = [np.bincount(context_idx, gain * level.local_counts) for gain in gains]
    return np.column_stack(totals).astype(np.int64)


def _interpolate_probabilities(
    level: _NgramLevel, parent: _NgramLevel, weight: np.ndarray
) -> None:
    """Set each n-gram's probabilities in place, giving ``weight`` to its context's own counts and
    the remainder to the parent distribution."""
    frequency = level.counts / parent.counts[level.context]
    parent_weight = 1 - weight
    level.is_kept = weight > 0
    level.probability = (
        weight * frequency + parent_weight * parent.probability[level.parent]
    )
    level.left_out = (
        weight * _leave_one_out_probability(level, parent)
        + parent_weight * parent.left_out[level.parent]
    )


def _leave_one_out_probability(level: _NgramLevel, parent: _NgramLevel) -> np.ndarray:
    """Return each n-gram's relative frequency in its context, with one occurrence left out."""
    return np.maximum(level.counts - 1, 0) / (parent.counts[level.context] - 1)


def suffix_tree_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute every document's log probability under a tree trained on 80% of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    scores = score_with_suffix_tree(docs, ~is_held_out(F.col("doc_id"), 5))
    return scores.select(
        "doc_id", (~F.col("trained_on")).alias("held_out"), *scores.columns[2:]
    )
