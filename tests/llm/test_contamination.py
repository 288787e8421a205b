"""Test contamination detection against brute-force n-gram matching. All data is synthetic."""

import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from frostline.llm import contamination
from frostline.llm.automaton import SEPARATOR, Automaton
from frostline.llm.contamination import Benchmark, benchmark_contamination
from frostline.sources.reports import create_local_dataframe
from frostline.sql_files import read_sql
from tests.helpers import assert_same_rows, run_duckdb_query, collect_tuples
from tests.llm.corpora import documents, lower_ascii, edge_case_texts, random_text

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
QUESTION = (
    "What is the boiling point of Wasser at 3000 metres, in °C, to the nearest degree?"
)
ITEMS = [
    (10, QUESTION, "About ninety"),
    (9, QUESTION, None),
    (2, random_text(1005, 400)[500:900], ""),
    (2, "ninety", "..."),
    (None, random_text(1008, 40), None),
    (7, "a " * 12, "nor 😀"),
    (7, "a " * 12, "nor 😀"),
]
TEXTS = [
    (1, "東京: " + QUESTION.upper().replace(" ", " \n-- ") + " Nobody knows."),
    (2, "what is the boiling point of wasser at 3000 feet"),
    (3, "It ends with about"),
    (4, "ninety begins this; about  NINETY, é, and about ninety ninety"),
    (5, "about ninetyfive"),
    *edge_case_texts(),
]


def reference_contamination(text, window=10):
    words = list(WORD.finditer(lower_ascii(text)))
    tokens = [word[0] for word in words]
    hit_positions = set()
    matched_ids = set()
    for item_id, *fields in ITEMS:
        for field_tokens in filter(
            None, (WORD.findall(lower_ascii(field)) for field in fields)
        ):
            size = min(window, len(field_tokens))
            ngrams = {
                tuple(field_tokens[i : i + size])
                for i in range(len(field_tokens) - size + 1)
            }
            for offset in range(len(words)):
                if tuple(tokens[offset : offset + size]) in ngrams:
                    hit_positions.update(range(offset, offset + size))
                    matched_ids.add(item_id)
    starts = [
        words[i].start() for i in sorted(hit_positions) if i - 1 not in hit_positions
    ]
    ends = [words[i].end() for i in sorted(hit_positions) if i + 1 not in hit_positions]
    spans = [{"start": start, "end": end} for start, end in zip(starts, ends)]
    return len(words), len(hit_positions), sorted(matched_ids - {None}), spans


def make_benchmark(spark, items=ITEMS, **options):
    items_df = create_local_dataframe(
        spark, "item_id BIGINT, question STRING, answer STRING", items
    )
    return Benchmark(items_df, ("question", "answer"), **options)


@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.lists(st.integers(0, 2), min_size=1, max_size=5), max_size=8),
    st.lists(st.integers(SEPARATOR, 2), max_size=60),
)
def test_automaton_finds_all_pattern_occurrences(patterns, symbols):
    symbols = symbols * 7
    lengths = np.array([len(pattern) for pattern in patterns], np.int64)
    flat_patterns = np.array([*sum(patterns, []), 2], np.int32)
    automaton, end_states = Automaton.build(
        flat_patterns, np.cumsum(lengths) - lengths, lengths
    )
    matches = automaton.with_suffixes(*automaton.scan(np.array(symbols, np.int32)))
    assert set(zip(*matches)) == {
        (start + len(pattern) - 1, state)
        for pattern, state in zip(patterns, end_states)
        for start in range(len(symbols))
        if symbols[start : start + len(pattern)] == pattern
    }


@pytest.mark.parametrize(
    ("window", "max_bytes"), [(10, 1 << 20), (3, 1 << 20), (10, 300)]
)
def test_contamination_matches_brute_force_search(
    spark, monkeypatch, window, max_bytes
):
    monkeypatch.setattr(contamination, "_SLICE_BYTES", 2000)
    benchmark = make_benchmark(spark, window=window, max_bytes=max_bytes)
    expected = [
        (doc_id, *reference_contamination(text, window)) for doc_id, text in TEXTS
    ]
    assert sum(bool(row[2]) for row in expected) >= 6
    assert_same_rows(benchmark.find_in(documents(spark, TEXTS, partitions=1)), expected)


def test_decontamination_preserves_columns_and_clean_text(spark):
    docs = documents(spark, TEXTS).withColumnRenamed("row", "_Found")
    benchmark = make_benchmark(spark)

    def remove_spans(text):
        for span in reversed(reference_contamination(text)[3]):
            text = text[: span["start"]] + text[span["end"] :]
        return text

    rows = collect_tuples(docs)
    assert_same_rows(
        benchmark.cut_from(docs),
        [(row[0], remove_spans(row[1]), *row[2:]) for row in rows],
    )
    assert_same_rows(
        benchmark.drop_from(docs),
        [r for r in rows if not reference_contamination(r[1])[1]],
    )
    assert 1005 in {
        row[0] for row in collect_tuples(benchmark.drop_from(docs, max_share=0.1))
    }


def test_corpus_is_scanned_once_without_shuffle(spark, sample_dirs, capsys):
    benchmark_contamination(spark, str(sample_dirs / "sf0.001")).explain()
    plan = capsys.readouterr().out
    assert (
        plan.count("ArrowEvalPython") == plan.count("FileScan") == 1
        and "Exchange" not in plan
    )


def test_sample_corpus_matches_duckdb_reference(spark, sample_dirs):
    data_dir = str(sample_dirs / "sf0.01")
    expected = run_duckdb_query(
        read_sql("llm", "duckdb_sql/benchmark_hits.sql"), data_dir
    )
    assert any(expected["contaminated"].to_pylist())
    assert_same_rows(benchmark_contamination(spark, data_dir), expected)


def test_empty_tables(spark):
    assert make_benchmark(spark).find_in(documents(spark, [])).isEmpty()
    result_df = make_benchmark(spark, []).find_in(
        documents(spark, [(1, "two words"), (2, None)])
    )
    assert_same_rows(result_df, [(1, 2, 0, [], []), (2, 0, 0, [], [])])
