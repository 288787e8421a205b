"""Test source targets against brute force and quota splits against their expected distribution."""

import random
from collections import Counter, defaultdict
from math import comb

import pytest
from pyspark.sql import functions as F

from frostline.llm.mixing import (
    MixConfig,
    sample_hypergeometric,
    mix_sources,
    mixed_sources,
    split_quotas,
)
from frostline.sources.reports import create_local_dataframe
from frostline.sources.settings import settings_applied
from tests.helpers import assert_same_rows, collect_tuples
from tests.llm.corpora import (
    write_corpus,
    documents,
    make_document_rows,
    edge_case_texts,
    random_text,
    split_words,
)

SMALL_BLOCKS = MixConfig(block_words=100, shard_blocks=4)


def reference_source_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source or ""))
    weights = {
        source: (3, 1, 2)[index % 3] for index, source in enumerate(sorted_sources)
    }
    capped = {}
    while True:
        remaining = 1.5 * sum(sizes.values()) - sum(capped.values())
        uncapped_weight = sum(
            weight for source, weight in weights.items() if source not in capped
        )
        shares = {
            s: remaining * w / uncapped_weight
            for s, w in weights.items()
            if s not in capped
        }
        newly_capped = {
            s: 2.0 * sizes[s] for s, share in shares.items() if share > 2 * sizes[s]
        }
        if not newly_capped:
            return capped | shares
        capped |= newly_capped


def varied_texts():
    rng = random.Random(6)
    return [(i, random_text(i, rng.randint(1, 20 + 40 * (i % 4)))) for i in range(240)]


def test_each_source_is_sampled_to_its_target(spark, tmp_path):
    texts = varied_texts() + edge_case_texts()
    sizes, sampled_words = Counter(), Counter()
    for _, text, _, source, _ in make_document_rows(texts):
        sizes[source] += len(split_words(text))
    targets = reference_source_targets(sizes)
    rows = collect_tuples(mixed_sources(spark, write_corpus(tmp_path, texts)))
    expected = [
        (r[0], len(split_words(r[1])), sizes[r[3]], targets[r[3]])
        for r in make_document_rows(texts)
    ]
    assert_same_rows([row[:4] for row in rows], expected)
    for _, size, _, _, words, source, _ in rows:
        assert 0 <= words <= 2 * size
        sampled_words[source] += words
    assert all(
        abs(sampled_words[source] - target) <= 1 for source, target in targets.items()
    )


def test_mix_is_independent_of_partitioning(spark):
    first, second = (
        collect_tuples(
            mix_sources(
                documents(spark, varied_texts(), partitions), SMALL_BLOCKS
            ).draws
        )
        for partitions in (1, 5)
    )
    assert first == second
    samples = [(row["doc_id"], epoch) for row, epoch, _, _ in first]
    assert len(set(samples)) == len(samples) and first[0][0]["shard"] == "shard"
    by_shard = defaultdict(list)
    for row, _, shard, _ in first:
        by_shard[shard].append(row["doc_id"])
    assert len(by_shard) > 30 and any(ids != sorted(ids) for ids in by_shard.values())


def test_thousands_of_sources_meet_targets_across_multiple_split_trees(spark):
    docs = spark.range(6_000).selectExpr(
        "id", "nullif(string(id % 3000), '7') AS source"
    )
    size_col = 1 + F.col("id") % 3_000 % 97
    sizes = Counter()
    sampled_words = Counter()
    for source, words in collect_tuples(docs.select("source", size_col)):
        sizes[source] += words
    with settings_applied(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        mix = mix_sources(
            docs, MixConfig(block_words=100, shard_blocks=400), size_col, ["id"]
        )
    targets = reference_source_targets(sizes)
    assert_same_rows(mix.sources.select("source", "target"), targets.items())
    samples = collect_tuples(mix.draws)
    for row, _, _, share in samples:
        sampled_words[row["source"]] += share * (1 + row["id"] % 3_000 % 97)
    assert all(
        abs(sampled_words[source] - target) <= 1 for source, target in targets.items()
    )
    shard_sizes = Counter(sample[2] for sample in samples).values()
    assert len(shard_sizes) > 8 and max(shard_sizes) < 1.2 * min(shard_sizes)


def test_applies_custom_weights_without_python_udfs_or_cross_joins(
    spark, without_broadcasts
):
    weights = create_local_dataframe(
        spark, "source STRING, weight DOUBLE", [("a", 1.0), (None, 3.0)]
    )
    config = MixConfig(total_share=0.2, block_words=100, shard_blocks=4)
    mix = mix_sources(documents(spark, varied_texts()), config, weights=weights)
    targets = {row[0]: row[2] for row in collect_tuples(mix.sources)}
    assert targets["b"] == targets["C"] == 0 and targets[None] == pytest.approx(
        3 * targets["a"]
    )
    assert {row[3] for row in collect_tuples(mix.documents)} == {"a", None}
    plan = mix.draws._jdf.queryExecution().executedPlan().toString()
    assert not any(
        operator in plan
        for operator in ("Python", "Arrow", "Pandas", "Cartesian", "NestedLoop")
    )


@pytest.mark.parametrize("shards", [1, 7, 70])
def test_split_quotas_assigns_each_block_once_and_balances_shards(spark, shards):
    quotas = {"a": 1000, "b": 1, "c": 0, "d": 333}
    leaves = collect_tuples(
        split_quotas(
            create_local_dataframe(spark, "key STRING, quota BIGINT", quotas.items()),
            shards,
            0,
        )
    )
    shard_sizes, blocks = Counter(), defaultdict(list)
    for shard, key, start, count in leaves:
        shard_sizes[shard] += count
        blocks[key] += range(start, start + count)
    assert all(
        sorted(blocks[key]) == list(range(quota)) for key, quota in quotas.items()
    )
    assert (
        len(shard_sizes) == shards
        and max(shard_sizes.values()) - min(shard_sizes.values()) <= 1
    )


@pytest.mark.parametrize(
    ("pool", "marked", "wanted"), [(20, 7, 12), (9, 9, 4), (500, 200, 150)]
)
def test_samples_follow_hypergeometric_distribution(spark, pool, marked, wanted):
    arguments = (F.lit(value).cast("long") for value in (pool, marked, wanted))
    histogram_df = (
        spark.range(8_000)
        .groupBy(sample_hypergeometric(*arguments, F.col("id")))
        .count()
    )
    counts = dict(collect_tuples(histogram_df))
    cdf_error = 0.0
    for outcome in range(wanted + 1):
        pmf = (
            comb(marked, outcome)
            * comb(pool - marked, wanted - outcome)
            / comb(pool, wanted)
        )
        cdf_error += counts.get(outcome, 0) / 8_000 - pmf
        assert abs(cdf_error) < 0.02


@pytest.mark.parametrize("texts", [[], [(1, None), (2, " ")]])
def test_empty_or_blank_corpus_samples_no_words(spark, tmp_path, texts):
    result_df = mixed_sources(spark, write_corpus(tmp_path, texts)).drop(
        "source", "shards"
    )
    assert_same_rows(result_df, [(doc_id, 0, 0, 0.0, 0) for doc_id, _ in texts])
