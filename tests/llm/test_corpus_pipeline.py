"""Test the effect of each pipeline stage on a synthetic corpus with known cases."""

import os
from collections import Counter
from functools import partial

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from frostline.llm.mixing import MixConfig, mix_sources
from frostline.sources.scratch import materialize
from tests.helpers import assert_same_rows, collect_tuples
from tests.llm.corpora import write_corpus, documents, edge_case_texts, random_text

CLEAN_TEXTS = [(i, random_text(i, 60 + 3 * i)) for i in range(60)]
LOW_QUALITY_TEXTS = [
    (100 + i, random_text(100 + i, 80).upper().replace(" ", "!! ")) for i in range(20)
]
DUPLICATE_TEXTS = [
    (200, CLEAN_TEXTS[0][1]),
    (201, CLEAN_TEXTS[59][1].replace(" ", "  ")),
]
PII_TEXTS = [(300, f"{random_text(300, 100)} bob@example.com {random_text(301, 100)}")]
TEXTS = CLEAN_TEXTS + LOW_QUALITY_TEXTS + DUPLICATE_TEXTS + PII_TEXTS
LABELS = [(i, 1, 0) for i, _ in CLEAN_TEXTS[::2]] + [
    (i, 0, 0) for i, _ in LOW_QUALITY_TEXTS[::2]
]
TOKENIZER = Tokenizer.from_file(
    os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
)


def tokenize_into_chunks(text):
    ids = (*TOKENIZER.encode(text or "", add_special_tokens=False).ids, 2)
    return [ids[start : start + 2048] for start in range(0, len(ids), 2048)]


def iter_stage_outputs(spark, docs, data_dir):
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, data_dir), name)
        yield docs


def test_each_stage_produces_expected_output(spark, tmp_path):
    data_dir = write_corpus(tmp_path, TEXTS, LABELS)
    docs = documents(spark, TEXTS)
    *intermediate_dfs, packed = iter_stage_outputs(spark, docs, data_dir)
    assert all(df.dtypes == docs.dtypes for df in intermediate_dfs)
    filtered, deduplicated, redacted, mixed = (
        collect_tuples(df) for df in intermediate_dfs
    )

    assert (
        sorted(row[:2] for row in filtered) == CLEAN_TEXTS + DUPLICATE_TEXTS + PII_TEXTS
    )
    assert sorted(row[:2] for row in deduplicated) == CLEAN_TEXTS + PII_TEXTS
    (changed,) = set(redacted) - set(deduplicated)
    assert changed[1] == PII_TEXTS[0][1].replace("bob@example.com", "[EMAIL]")
    assert changed[4] == len(changed[1]) and len(redacted) == len(deduplicated)
    assert set(mixed) <= set(redacted) and set(Counter(mixed).values()) == {1, 2}

    packed_rows = collect_tuples(packed.select("sequence_id", "doc_id", "ids"))
    expected_chunks = Counter(
        (row[0], chunk) for row in mixed for chunk in tokenize_into_chunks(row[1])
    )
    assert Counter((row[1], tuple(row[2])) for row in packed_rows) == expected_chunks
    assert len({row[:2] for row in packed_rows}) == len(packed_rows)


def test_each_stage_handles_edge_case_rows(spark, tmp_path):
    data_dir = write_corpus(tmp_path, edge_case_texts())
    docs = documents(spark, edge_case_texts())
    counts = [
        stage(spark, docs, data_dir).count() for _, stage in corpus_pipeline.STAGES
    ]
    assert counts[:3] == [12, 8, 12] and counts[3] > 0
    assert counts[4] == sum(
        len(tokenize_into_chunks(text)) for _, text in edge_case_texts()
    )


def test_packing_preserves_shard_assignments_from_mixing(spark, tmp_path, monkeypatch):
    mix_small_shards = partial(
        mix_sources, recipe=MixConfig(block_words=300, shard_blocks=8)
    )
    monkeypatch.setattr(corpus_pipeline, "mix_sources", mix_small_shards)
    packed = corpus_pipeline.run(spark, write_corpus(tmp_path, CLEAN_TEXTS)).filter(
        "piece = 0"
    )
    sampled = mix_small_shards(documents(spark, CLEAN_TEXTS)).draws.filter(
        "share >= 0.5"
    )
    assert_same_rows(
        packed.select("doc_id", "shard"),
        collect_tuples(sampled.select("row.doc_id", "shard")),
    )
    shard_by_sequence = dict(collect_tuples(packed.select("sequence_id", "shard")))
    assert len(set(shard_by_sequence.values())) > 3
    assert (
        len(shard_by_sequence)
        == packed.select("sequence_id", "shard").distinct().count()
    )


@pytest.mark.parametrize("texts", [[], CLEAN_TEXTS[:8]])
def test_pipeline_end_to_end(spark, tmp_path, stored_tables, texts):
    packed = corpus_pipeline.run(spark, write_corpus(tmp_path, texts))
    assert stored_tables() == ["packing"]
    assert {row[0] for row in collect_tuples(packed.select("doc_id"))} <= {
        doc_id for doc_id, _ in texts
    }
    assert packed.isEmpty() == (not texts)
