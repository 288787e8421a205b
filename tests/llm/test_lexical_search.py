"""Test ranked lexical search against exhaustive scoring of every document."""

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from frostline.llm.lexical_search import (
    LexicalIndex,
    PostingList,
    ranked_documents,
    find_top_documents,
)
from frostline.sources.reports import create_local_dataframe
from frostline.sql_files import read_sql
from tests.helpers import assert_same_rows, run_duckdb_query
from tests.llm.corpora import documents, lower_ascii, edge_case_texts, random_text

TEXTS = [
    *((i, random_text(i, 5 + i % 60)) for i in range(150)),
    *((900 - i, random_text(7, 12)) for i in range(80)),
    *edge_case_texts(),
]
QUERIES = [
    *((f"q{i}", random_text(i, 12)) for i in range(12)),
    ("copies", random_text(1006, 40).upper()),
    ("in two rows", "one A"),
    ("in two rows", "a, nor"),
    ("unknown", "xyzzy"),
    ("blank", " ... "),
    ("null", None),
    (None, random_text(1008, 9)),
]


def extract_terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def reference_ranking(texts, k):
    doc_terms = [
        (doc_id, Counter(extract_terms(text)))
        for doc_id, text in texts
        if extract_terms(text)
    ]
    num_docs = len(doc_terms)
    total_length = sum(term_freq.total() for _, term_freq in doc_terms)
    doc_freq = Counter(term for _, term_freq in doc_terms for term in term_freq)
    query_terms = defaultdict(set)
    for item_id, text in QUERIES:
        query_terms[item_id].update(extract_terms(text))

    def score_document(term_freq, terms):
        length_norm = 50 + 50 * term_freq.total() * num_docs // total_length
        return sum(
            math.floor(1000 * math.log((2 * num_docs + 2) / (2 * doc_freq[term] + 1)))
            * (10**9 * term_freq[term] // (1000 * term_freq[term] + 20 * length_norm))
            for term in terms
        )

    for item_id, terms in query_terms.items():
        scored = [
            (score_document(term_freq, terms), doc_id)
            for doc_id, term_freq in doc_terms
        ]
        scored.sort(key=lambda pair: (-pair[0], pair[1] is None, pair[1] or 0))
        for rank, (score, doc_id) in enumerate(scored[:k], 1):
            if score > 0:
                yield item_id, rank, doc_id, score


def make_queries_df(spark, rows=QUERIES):
    return create_local_dataframe(spark, "item_id STRING, text STRING", rows)


def posting_list(gains):
    doc_ids, scores = map(np.array, zip(*sorted(gains.items())))
    return PostingList(doc_ids, scores, int(scores.max()))


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.dictionaries(st.integers(0, 11), st.integers(0, 6), min_size=1), max_size=6
    ),
    st.integers(1, 14),
    st.integers(0, 12),
)
def test_accumulator_pruning_preserves_top_k(term_scores, k, min_score):
    scores = sum(map(Counter, term_scores), Counter())
    expected = sorted(
        (pair for pair in scores.items() if pair[1] >= min_score),
        key=lambda p: (-p[1], p),
    )
    assert (
        list(
            zip(
                *find_top_documents([*map(posting_list, term_scores)], 12, k, min_score)
            )
        )
        == expected[:k]
    )


def test_common_term_is_only_looked_up_for_remaining_candidates():
    class SpyArray(np.ndarray):
        def __getitem__(self, indices):
            lookup_sizes.append(len(indices))
            return np.asarray(self)[indices]

    lookup_sizes = []
    common_postings = PostingList(
        np.arange(1000), np.ones(1000, np.int64).view(SpyArray), 1
    )
    top_docs = find_top_documents(
        [posting_list({5: 40, 70: 50, 800: 40, 9: 2}), common_postings], 1000, k=2
    )
    assert list(zip(*top_docs)) == [(70, 51), (5, 41)] and lookup_sizes == [3]


@pytest.mark.parametrize(
    ("k", "shard_bytes", "block_bytes"),
    [(5, 3000, 1 << 20), (50, 1 << 20, 600), (1000, 9000, 9000)],
)
def test_ranking_matches_exhaustive_scoring(spark, k, shard_bytes, block_bytes):
    index = LexicalIndex.build(documents(spark, TEXTS), shard_bytes=shard_bytes)
    result_df = index.search(make_queries_df(spark), k, block_bytes=block_bytes)
    assert_same_rows(result_df, reference_ranking(TEXTS, k))


def test_index_can_be_reopened_and_extended(spark, tmp_path):
    LexicalIndex.build(documents(spark, TEXTS[:100]), str(tmp_path / "index"))
    index = LexicalIndex(spark, str(tmp_path / "index"))
    index.add(documents(spark, TEXTS[100:]))
    assert_same_rows(
        index.search(make_queries_df(spark), 3), reference_ranking(TEXTS, 3)
    )


def test_term_in_every_document_of_large_corpus_scores_zero(spark):
    index = LexicalIndex.build(documents(spark, [(i, f"the {i}") for i in range(600)]))
    result_df = index.search(
        make_queries_df(spark, [("common", "the"), ("rare", "the 7")])
    )
    assert_same_rows(result_df.drop("score"), [("rare", 1, 7)])


def test_sample_corpus_matches_duckdb_reference(spark, sample_dirs):
    data_dir = str(sample_dirs / "sf0.01")
    expected = run_duckdb_query(
        read_sql("llm", "duckdb_sql/best_documents.sql"), data_dir
    )
    assert_same_rows(ranked_documents(spark, data_dir), expected)


def test_empty_tables(spark):
    assert (
        LexicalIndex.build(documents(spark, []))
        .search(make_queries_df(spark))
        .isEmpty()
    )
    assert (
        LexicalIndex.build(documents(spark, [(1, None)]))
        .search(make_queries_df(spark))
        .isEmpty()
    )
    assert (
        LexicalIndex.build(documents(spark, TEXTS[:3]))
        .search(make_queries_df(spark, []))
        .isEmpty()
    )
