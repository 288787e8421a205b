"""Test the repetition rules against a brute-force reference."""

import random
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from frostline.llm.repetition import (
    apply_repetition_rules,
    repetition_rules,
    build_suffix_array,
)
from tests.helpers import assert_same_rows, read_rows, collect_tuples
from tests.llm.corpora import (
    write_corpus,
    documents,
    edge_case_texts,
    random_text,
    split_words,
)


def reference_repetition_stats(doc_id, text):
    words = split_words(text)

    def find_repeated_positions(length):
        ngrams = [tuple(words[i : i + length]) for i in range(len(words) - length + 1)]
        counts = Counter(ngrams)
        return {
            i + j
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for j in range(length)
        }

    repeated_positions = find_repeated_positions(5)
    longest_repeat = 0
    while repeated_positions and find_repeated_positions(max(longest_repeat + 1, 5)):
        longest_repeat = max(longest_repeat + 1, 5)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    n_chars = sum(map(len, words))
    n_repeat_chars = sum(len(words[i]) for i in repeated_positions)
    base_failed = len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words)
    passes_rules = (
        not base_failed and n_repeat_chars <= 0.15 * n_chars and longest_repeat <= 100
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    counts = (
        len(words),
        n_chars,
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )
    return (doc_id, *counts, base_failed, passes_rules, n_repeat_chars, longest_repeat)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(1, 3), max_size=60))
def test_suffix_array_is_sorted(symbols):
    symbols = [*symbols, 0]
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert build_suffix_array(np.array(symbols)).tolist() == expected


def test_metrics_and_filter_flags_match_reference(spark, tmp_path, sample_dirs):
    rng = random.Random(3)
    tokens = ["a", "b", "é#", "\n", "a\n\n", " \n", "<b>\r"]
    texts = [
        (i, " ".join(rng.choices(tokens, k=rng.randint(0, 70)))) for i in range(150)
    ]
    sample = read_rows(str(sample_dirs / "sf0.001"), "documents")
    texts += edge_case_texts() + [row[:2] for row in sample if len(row[1]) < 2500]
    result = repetition_rules(spark, write_corpus(tmp_path, texts))
    assert_same_rows(result, [reference_repetition_stats(*row) for row in texts])


def test_enforces_coverage_and_longest_repeat_thresholds(spark):
    def repeat_with_filler(passage: str, n_filler_words: int) -> str:
        return f"{passage} {' '.join(f'w{n}' for n in range(n_filler_words))} {passage}"

    def make_passage(length: int, prefix: str = "p") -> str:
        return " ".join(f"{prefix}{n}" for n in range(length))

    texts = [
        (1, repeat_with_filler(make_passage(100), 2000)),
        (2, repeat_with_filler(make_passage(101), 2000)),
        (3, repeat_with_filler(make_passage(5, "long" * 5), 90)),
        (4, repeat_with_filler(make_passage(4, "long" * 5), 90)),
    ]
    result = apply_repetition_rules(documents(spark, texts))
    rows = sorted(
        collect_tuples(result.select("doc_id", "base_failed", "kept", "score"))
    )
    assert [row[2] for row in rows] == [True, False, False, True]
    assert {(row[1], row[3]) for row in rows} == {(False, "score")}
    spans = result.filter("doc_id = 3").first().repeat_spans
    assert [tuple(span) for span in spans] == [(0, 5), (95, 100)]


def test_long_run_of_one_word_counts_as_single_repeat(spark):
    result = apply_repetition_rules(
        documents(spark, [(1, "a " * 200_000), (2, random_text(2, 50))])
    )
    metrics = result.select("doc_id", "n_repeat_words", "longest_repeat", "kept")
    assert_same_rows(metrics, [(1, 200_000, 199_999, False), (2, 0, 0, True)])


def test_job_handles_empty_table(spark, tmp_path):
    assert repetition_rules(spark, write_corpus(tmp_path, [])).isEmpty()


def test_rules_overwrite_only_output_columns(spark):
    docs = documents(spark, [(1, random_text(1, 80))])
    other_columns = [name for name in docs.columns if name != "kept"]
    assert_same_rows(
        apply_repetition_rules(docs).select(other_columns),
        docs.select(other_columns).toArrow(),
    )
