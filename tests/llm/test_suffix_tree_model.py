"""Test the suffix tree model against a dict-based reference and evaluate it on held-out text."""

import random
from collections import Counter, defaultdict
from math import log2, log10

import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from frostline.llm import blocks, suffix_tree_model
from frostline.llm.suffix_tree_model import (
    INTERPOLATION_WEIGHTS,
    score_with_suffix_tree,
    suffix_tree_scores,
)
from tests.helpers import assert_same_rows, collect_tuples
from tests.llm.corpora import (
    write_corpus,
    documents,
    lower_ascii,
    edge_case_texts,
    split_words,
)

END_TOKEN = " "


def reference_scores(texts, is_training, max_depth, min_count, min_gain_bits):
    def iter_ngrams(text):
        tokens = [END_TOKEN, *split_words(lower_ascii(text)), END_TOKEN]
        for i in range(1, len(tokens)):
            yield tuple(tokens[max(0, i - max_depth) : i]), tokens[i]

    token_counts = defaultdict(Counter)
    for doc_id, text in texts:
        for history, token in iter_ngrams(text) if is_training(doc_id) else ():
            for depth in range(len(history) + 1):
                token_counts[history[len(history) - depth :]][token] += 1
    context_counts = {
        context: counts.total() for context, counts in token_counts.items()
    }
    smoothed_total = context_counts[()] + 0.5 * (len(token_counts[()]) + 1)
    weights = {}

    def probability(context, token, left_out=0):
        if not context:
            return (token_counts[()][token] - left_out + 0.5) / (
                smoothed_total - left_out
            )
        weight = weights.get(context, 0)
        mle = (
            (token_counts[context][token] - left_out)
            / (context_counts[context] - left_out)
            if weight
            else 0
        )
        return weight * mle + (1 - weight) * probability(context[1:], token, left_out)

    def gain(context, weight):
        return sum(
            count * round(1024 * log2(weight * ratio + (1 - weight)))
            for token, count in token_counts[context].items()
            for ratio in [
                (count - 1)
                / (context_counts[context] - 1)
                / probability(context[1:], token, 1)
            ]
        )

    for context in sorted(
        (c for c in context_counts if c and context_counts[c] >= min_count), key=len
    ):
        best_weight = max(
            INTERPOLATION_WEIGHTS, key=lambda weight: gain(context, weight)
        )
        if gain(context, best_weight) >= 1024 * min_gain_bits:
            weights[context] = best_weight
    for doc_id, text in texts:
        ngrams = list(iter_ngrams(text))
        yield (
            doc_id,
            is_training(doc_id),
            len(ngrams),
            sum(token_counts[()][token] > 0 for _, token in ngrams),
            context_counts[()],
            sum(log10(probability((), token)) for _, token in ngrams),
            float(sum(log10(probability(history, token)) for history, token in ngrams)),
            sum(
                any(h[start:] in weights for start in range(len(h))) for h, _ in ngrams
            ),
        )


def patterned_texts():
    """Generate texts in which most words are determined by the previous two."""
    rng, texts = random.Random(2), []
    for doc_id in range(150):
        words = [0, 1]
        for _ in range(rng.randint(0, 60)):
            next_word = (2 * words[-1] + words[-2] + 1) % 7
            words.append(next_word if rng.random() < 0.8 else rng.randrange(12))
        texts.append((doc_id, " ".join(rng.choice("wW") + str(word) for word in words)))
    return texts


@pytest.mark.parametrize(
    ("max_depth", "block_bytes", "fan"),
    [(3, 4_000, 512), (1, 4_000, 10), (1, 1 << 22, 512), (0, 1 << 22, 512)],
)
def test_scores_match_reference(spark, monkeypatch, max_depth, block_bytes, fan):
    monkeypatch.setattr(blocks, "MAX_FAN", fan)
    texts = patterned_texts() + edge_case_texts()
    scores = score_with_suffix_tree(
        documents(spark, texts), F.col("doc_id") % 4 != 2, max_depth, 5, 4, block_bytes
    )
    expected = reference_scores(
        texts, lambda i: i is not None and i % 4 != 2, max_depth, 5, 4
    )
    assert_same_rows(scores, expected)


def test_second_order_pattern_requires_depth_two(spark):
    docs = documents(spark, patterned_texts())
    is_training = F.col("doc_id") < 120
    shallow, deep = (
        score_with_suffix_tree(docs, is_training, depth)
        .filter("not trained_on")
        .agg(F.sum("score"))
        for depth in (1, 2)
    )
    assert collect_tuples(deep)[0][0] > 0.7 * collect_tuples(shallow)[0][0]


def test_tree_outperforms_unigram_baseline_on_held_out_text(spark, sample_dirs):
    scores = suffix_tree_scores(spark, str(sample_dirs / "sf0.01")).filter("held_out")
    base_score, tree_score, count = scores.agg(
        F.sum("base_score"), F.sum("score"), F.count("*")
    ).first()
    assert 150 < count < 250 and base_score < tree_score < 0


@pytest.mark.parametrize("texts", [[], [(1, None), (2, "some words")]])
def test_scores_are_zero_without_training_rows(spark, texts):
    scores = score_with_suffix_tree(documents(spark, texts), F.lit(False))
    assert_same_rows(
        scores.select("doc_id", "score"), [(doc_id, 0.0) for doc_id, _ in texts]
    )


def test_job_handles_empty_table(spark, tmp_path):
    assert suffix_tree_scores(spark, write_corpus(tmp_path, [])).isEmpty()


def test_counts_ngrams_unique_to_one_block(spark):
    # Each text fills a block. The first two share words, but only one is in the training set.
    texts = [
        (0, "a b c a b d " * 40),
        (1, "a b c a b e " * 40),
        (2, "x y z x y a " * 40),
    ]
    scores = score_with_suffix_tree(
        documents(spark, texts), F.col("doc_id") != 1, 3, 5, 4, 400
    )
    assert_same_rows(scores, reference_scores(texts, lambda i: i != 1, 3, 5, 4))


def encode_texts(texts):
    ids = list(range(len(texts)))
    batch = pa.record_batch(
        {"doc_id": ids, "train": [True] * len(texts), "text": texts}
    )
    return suffix_tree_model._encode_block(batch)[0]


def test_serialized_block_is_smaller_than_word_hashes():
    words = [b"word%d" % number for number in range(20_000)]
    random.Random(1).shuffle(words)
    assert len(blocks._serialize_arrays(encode_texts([b" ".join(words)]))) < 4 * len(
        words
    )


@pytest.mark.parametrize(
    "texts", [[b""], [b"a b c"], [b"a B\nb \x00 c", b"", b"d c\te \xff"]]
)
def test_block_round_trip_preserves_tokens(texts):
    tokens, hashes = suffix_tree_model._decode_block(encode_texts(texts))
    words = [
        word for text in texts for word in (*text.lower().split(), END_TOKEN.encode())
    ]
    assert hashes[tokens].tolist() == [xxhash.xxh64_intdigest(word) for word in words]
