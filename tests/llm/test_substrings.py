"""Test substring deduplication and the underlying suffix sort against brute-force references."""

import hashlib
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from frostline.llm import blocks
from frostline.llm.deep_shallow import sort_suffixes
from frostline.llm.substrings import remove_repeated_substrings, repeated_substrings
from tests.helpers import assert_same_rows, read_rows, collect_tuples
from tests.llm.corpora import write_corpus, documents, edge_case_texts, random_text


def reference_substring_dedup(texts, min_length):
    rows = [
        (float("inf") if i is None else i, i, (text or "").encode())
        for i, text in texts
    ]
    first_seen_rank = {}
    for rank, _, data in sorted(rows, key=lambda row: row[0]):
        for start in range(len(data) - min_length + 1):
            first_seen_rank.setdefault(data[start : start + min_length], rank)
    for rank, doc_id, data in rows:
        is_duplicate = np.zeros(len(data), bool)
        for start in range(len(data) - min_length + 1):
            if first_seen_rank[data[start : start + min_length]] < rank:
                is_duplicate[start : start + min_length] = True
        bounds = (
            np.flatnonzero(np.diff(np.r_[False, is_duplicate, False]))
            .reshape(-1, 2)
            .tolist()
        )
        spans = [{"start": start, "end": end} for start, end in bounds]
        yield doc_id, len(data), spans, np.frombuffer(data, np.uint8)[
            ~is_duplicate
        ].tobytes()


def overlapping_texts():
    rng = random.Random(1)
    passage = random_text(0, 400)
    texts = []
    for doc_id in rng.sample(range(200), 120):
        start = rng.randrange(len(passage))
        shared = passage[start : start + rng.choice([20, 47, 49, 50, 51, 80, 400])]
        periodic = rng.choice(["", "ab" * 40, "x" * rng.randint(45, 120)])
        texts.append(
            (
                doc_id,
                random_text(doc_id + 1, 10)
                + shared
                + random_text(doc_id + 500, 5)
                + periodic,
            )
        )
    return texts + edge_case_texts()


@settings(max_examples=150, deadline=None)
@given(st.text("ab", min_size=70, max_size=200), st.integers(1, 60), st.integers(1, 3))
def test_suffixes_are_sorted_within_their_buckets(text, depth, bucket_count):
    data = (text[:40] * 3 + text).encode()
    starts = np.arange(len(data) - depth + 1)
    buckets = starts * bucket_count // len(starts)
    order, is_group_start = sort_suffixes(
        np.frombuffer(data + bytes(8), np.uint8), starts, buckets, depth
    )
    keys = [(buckets[start], data[start : start + depth]) for start in order]
    assert sorted(order) == list(starts) and keys == sorted(keys)
    assert list(is_group_start) == [
        i == 0 or key != keys[i - 1] for i, key in enumerate(keys)
    ]


@pytest.mark.parametrize(
    ("length", "options"),
    [
        (50, {}),
        (50, {"block_bytes": 3_000, "hot_bucket": 3}),
        (9, {"block_bytes": 20_000}),
    ],
)
def test_removes_only_substrings_seen_in_earlier_documents(spark, length, options):
    texts = overlapping_texts()
    result = remove_repeated_substrings(documents(spark, texts), length, **options)
    assert_same_rows(result, reference_substring_dedup(texts, length))


def test_low_fan_out_limit_does_not_change_results(spark, monkeypatch):
    monkeypatch.setattr(blocks, "MAX_FAN", 6)
    docs = documents(spark, overlapping_texts())
    result = remove_repeated_substrings(docs, block_bytes=3_000, hot_bucket=3)
    assert_same_rows(result, reference_substring_dedup(overlapping_texts(), 50))


def test_match_requires_fifty_bytes_within_one_document(spark):
    text = "".join(f"{number:02d}," for number in range(40))
    texts = [
        (1, text[:60]),
        (2, text[60:]),
        (3, text[11:60]),
        (4, text[10:60]),
        (5, text[30:90]),
    ]
    spans = {
        row[0]: row[2]
        for row in collect_tuples(remove_repeated_substrings(documents(spark, texts)))
    }
    assert spans == {1: [], 2: [], 3: [], 4: [{"start": 0, "end": 50}], 5: []}


def test_job_matches_reference_on_sample_corpus(spark, sample_dirs):
    data_dir = str(sample_dirs / "sf0.001")
    texts = [row[:2] for row in read_rows(data_dir, "documents")]
    expected = [
        (
            doc_id,
            size,
            size - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, size, spans, deduplicated in reference_substring_dedup(texts, 50)
    ]
    assert any(row[2] for row in expected)
    assert_same_rows(repeated_substrings(spark, data_dir), expected)


@pytest.mark.parametrize("texts", [[], [(1, None), (2, "")]])
def test_job_handles_empty_table_and_empty_texts(spark, tmp_path, texts):
    expected = [(doc_id, 0, 0, 0, hashlib.sha256().hexdigest()) for doc_id, _ in texts]
    assert_same_rows(
        repeated_substrings(spark, write_corpus(tmp_path, texts)), expected
    )
