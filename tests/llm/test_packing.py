"""Test best-fit packing against exhaustive bin search, and reassembly of packed documents."""

import os
from collections import defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from frostline.llm.best_fit import PackingRules, pack_best_fit
from frostline.llm.packing import (
    Vocabulary,
    pack_documents,
    pack_shards,
    packed_sequences,
)
from tests.helpers import assert_same_rows, collect_tuples
from tests.llm.corpora import (
    write_corpus,
    documents,
    make_document_rows,
    edge_case_texts,
    random_text,
    split_words,
)

RULES = PackingRules(capacity=20, max_sources=2, apart=[("a", None)])
CLUSTER_STRATEGY = st.none() | st.integers(0, 4)


def satisfies_packing_rules(chunks, rules):
    sources = {source for _, source, _ in chunks}
    clusters = [cluster for _, _, cluster in chunks if cluster is not None]
    return (
        sum(size for size, _, _ in chunks) <= rules.capacity
        and len(sources) <= rules.max_sources
        and not any(
            {source_a, source_b} <= sources for source_a, source_b in rules.apart
        )
        and len(clusters) == len(set(clusters))
    )


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.tuples(
            st.integers(1, 20), st.sampled_from([*"abc", None]), CLUSTER_STRATEGY
        ),
        max_size=40,
    )
)
def test_each_chunk_is_assigned_to_fullest_compatible_bin(chunks):
    bins = defaultdict(list)
    for chunk, (bin_id, offset) in zip(
        chunks, pack_best_fit(chunks, RULES), strict=True
    ):
        bin_loads = [
            sum(c[0] for c in contents)
            for contents in bins.values()
            if satisfies_packing_rules([*contents, chunk], RULES)
        ]
        assert offset == max(bin_loads, default=0) == sum(c[0] for c in bins[bin_id])
        bins[bin_id].append(chunk)
        assert satisfies_packing_rules(bins[bin_id], RULES)


def test_packing_preserves_all_text_and_satisfies_rules(spark):
    varied_texts = [(i, random_text(i, i % 45)) for i in range(135)]
    texts = (
        varied_texts
        + [(500 + i, "a flood of copies") for i in range(60)]
        + edge_case_texts()[:6]
    )
    packed = pack_documents(documents(spark, texts), RULES, pool_size=50).collect()
    sequences = defaultdict(list)
    chunks = defaultdict(list)
    for row in packed:
        assert row.offset == sum(chunk[0] for chunk in sequences[row.sequence_id])
        sequences[row.sequence_id].append((row.n_tokens, row.source, row.cluster))
        chunks[row.doc_id].append(row)
    assert all(
        satisfies_packing_rules(sequence, RULES) for sequence in sequences.values()
    )
    for doc_id, text in texts:
        doc_chunks = sorted(chunks[doc_id], key=lambda row: row.piece)
        assert "".join(row.text for row in doc_chunks) == (text or "")
        assert all(
            row.n_tokens == len(split_words(row.text)) + (row is doc_chunks[-1])
            for row in doc_chunks
        )
        assert len(doc_chunks) == len(split_words(text)) // RULES.capacity + 1


def test_packs_null_ids_and_spreads_duplicate_rows_across_pools(spark):
    docs = documents(spark, [(1, "same row")] * 300 + [(None, "no id"), (None, None)])
    packed = collect_tuples(pack_documents(docs, with_text=False, pool_size=60))
    sequence_ids = [row[0] for row in packed if row[2] == 1]
    assert len(packed) == 302 and len(set(sequence_ids)) == 300
    assert len({sequence_id >> 32 for sequence_id in sequence_ids}) == 6


def test_sequences_are_independent_of_partitioning(spark):
    texts = [(1, random_text(i % 400, 1 + i % 400 % 9)) for i in range(1_000)]
    first, second = (
        pack_documents(documents(spark, rows, partitions), RULES, pool_size=100)
        for rows, partitions in ((texts, 1), (texts[::-1], 7))
    )
    assert_same_rows(first, collect_tuples(second))


def test_job_matches_reference_best_fit(spark, tmp_path):
    texts = [(i, random_text(i % 90, i % 90 * 53 % 2_600)) for i in range(120)]
    chunks, bins = [], []
    for doc_id, text, _, source, _ in make_document_rows(texts):
        num_tokens = len(split_words(text)) + 1
        sizes = [
            min(2_048, num_tokens - start) for start in range(0, num_tokens, 2_048)
        ]
        chunks += [
            ((size, source, text), (doc_id, index)) for index, size in enumerate(sizes)
        ]
    chunks.sort(key=lambda c: (-max(c[0][0], 256), c[0][1] or "~", -c[0][0], c[1]))
    for chunk in chunks:
        candidates = (
            b
            for b in bins
            if satisfies_packing_rules([c[0] for c in (*b, chunk)], PackingRules())
        )
        if not (
            best_bin := max(
                candidates, key=lambda b: sum(c[0][0] for c in b), default=[]
            )
        ):
            bins.append(best_bin)
        best_bin.append(chunk)
        # Break ties between equally full bins by picking the least recently updated.
        bins.append(bins.pop(bins.index(best_bin)))

    sequences = defaultdict(list)
    for row in packed_sequences(spark, write_corpus(tmp_path, texts)).collect():
        sequences[row.sequence_id].append((row.doc_id, row.piece))
    assert sorted(sequences.values()) == sorted(
        [c[1] for c in contents] for contents in bins
    )


def test_utilization_stays_high_with_thousands_of_small_sources(spark):
    docs = spark.range(60_000).selectExpr(
        "id AS doc_id",
        "string(id % 5000) AS source",
        "repeat('w ', 20 + id % 61) || id AS text",
    )
    packed = pack_documents(docs, with_text=False)
    num_tokens, num_sequences = packed.agg(
        F.sum("n_tokens"), F.count_distinct("sequence_id")
    ).first()
    assert num_tokens / (2048 * num_sequences) > 0.9


def test_token_ids_are_packed_per_shard_and_duplicates_are_rarely_adjacent(spark):
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(tokenizer_path)
    rules = PackingRules(capacity=64)
    texts = [
        (i, random_text(i, 8 + i % 30)) for i in range(300) for _ in range(2)
    ] + edge_case_texts()[:6]
    docs = documents(spark, texts, partitions=1).sortWithinPartitions("doc_id")
    shard_col = F.floor(F.col("doc_id") / 200)
    vocabulary = Vocabulary(tokenizer_path, end_id=2)
    sequences = defaultdict(list)
    chunks = defaultdict(list)
    for row in pack_shards(docs, rules, None, shard_col, 500, vocabulary).collect():
        sequences[row.sequence_id].append(row)
        chunks[row.doc_id, row.piece].append(row)

    for sequence in sequences.values():
        assert satisfies_packing_rules(
            [(len(row.ids), row.source, row.cluster) for row in sequence], rules
        )
        assert (
            len(
                {row.shard for row in sequence}
                | {row.doc_id // 200 for row in sequence}
            )
            == 1
        )
    for doc_id, text in texts:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for index, start in enumerate(range(0, len(ids), 64)):
            actual_ids = [row.ids for row in chunks[doc_id, index]]
            assert actual_ids == [ids[start : start + 64]] * texts.count((doc_id, text))
    gaps = [
        abs(copies[0].sequence_id - copies[1].sequence_id)
        for copies in chunks.values()
        if copies[1:]
    ]
    assert gaps.count(1) < 0.03 * len(gaps)


def test_custom_clusters_override_exact_text_matching(spark):
    docs = documents(spark, [(4 * i, "same text") for i in range(6)])
    packed = pack_documents(docs, cluster=F.when(F.col("doc_id") < 8, 1))
    assert packed.select("sequence_id").distinct().count() == 2


def test_sample_corpus_has_low_padding_overhead(spark, sample_dirs):
    packed = packed_sequences(spark, str(sample_dirs / "sf0.1"))
    num_tokens, num_sequences = packed.agg(
        F.sum("n_tokens"), F.count_distinct("sequence_id")
    ).first()
    assert num_tokens / (2048 * num_sequences) > 0.98


def test_empty_table(spark, tmp_path):
    assert packed_sequences(spark, write_corpus(tmp_path, [])).isEmpty()
    assert pack_shards(documents(spark, [])).isEmpty()
