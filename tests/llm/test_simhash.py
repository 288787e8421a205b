"""Test SimHash fingerprints, pigeonring search and grouping against brute-force references."""

import random
from itertools import combinations

import pytest
import xxhash

from frostline.llm.simhash import (
    SegmentRing,
    drop_near_duplicates,
    link_fingerprints,
    simhash_groups,
)
from frostline.sources.reports import create_local_dataframe
from tests.helpers import assert_same_rows, collect_tuples
from tests.llm.corpora import (
    write_corpus,
    documents,
    lower_ascii,
    edge_case_texts,
    random_text,
    split_words,
)


def reference_fingerprint(text):
    words = split_words(lower_ascii(text))
    shingles = (
        [words[i : i + 4] for i in range(max(len(words) - 3, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def reference_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for left, right in edges:
        if right not in components[left]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return components


def reference_hamming_pairs(fingerprints, max_distance):
    pairs = combinations(set(fingerprints), 2)
    return [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance]


def near_duplicate_texts():
    rng, texts = random.Random(4), []
    for cluster in range(12):
        words = random_text(cluster, 400).split(" ")
        for variant in range(6):
            texts.append((100 - 8 * cluster - variant, " ".join(words)))
            words[rng.randrange(len(words))] = f"edit{variant}"
    return texts + [
        (200, texts[0][1].replace("a", "A").replace(" ", "\t ")),
        *edge_case_texts(),
    ]


@pytest.mark.parametrize("links", [1, 2, 3, 4, 5])
def test_key_masks_have_no_false_negatives(links):
    ring, rng = SegmentRing(4), random.Random(links)
    masks = ring.key_masks(links)
    assert len(masks) == 5 * [1, 2, 5, 14, 42][links - 1]

    def is_within_budget(diff_bits, start):
        distances = [
            (diff_bits & sum(segment)).bit_count() for segment in ring.chain(start)
        ]
        return all(
            sum(distances[:count]) <= ring.budget(count) for count in range(1, 6)
        )

    for _ in range(3_000):
        diff_bits = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(
            not diff_bits & mask and is_within_budget(diff_bits, start)
            for start, mask in masks
        )


@pytest.mark.parametrize(
    ("distance", "tile", "links"), [(4, 512, None), (4, 8, 3), (0, 8, 1), (7, 64, 2)]
)
def test_connected_components_match_reference(spark, distance, tile, links):
    rng, values = random.Random(5), set()
    for _ in range(25):
        value = rng.getrandbits(64)
        for _ in range(rng.choice([1, 5, 60])):
            value ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
            values.add(value - 2**63)
    nodes = create_local_dataframe(
        spark, "fingerprint BIGINT", [(value,) for value in values]
    )
    edges = collect_tuples(link_fingerprints(nodes, distance, tile, links))
    assert reference_connected_components(
        values, edges
    ) == reference_connected_components(
        values, reference_hamming_pairs(values, distance)
    )


def test_job_assigns_fingerprint_and_min_doc_id_of_group(spark, tmp_path):
    texts = near_duplicate_texts()
    doc_fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in texts]
    values = [value for _, value in doc_fingerprints]
    components = reference_connected_components(
        values, reference_hamming_pairs(values, 4)
    )

    def get_min_doc_id(value):
        return min(
            (
                i
                for i, v in doc_fingerprints
                if v in components[value] and i is not None
            ),
            default=None,
        )

    expected = [
        (doc_id, f"{value:016x}", get_min_doc_id(value))
        for doc_id, value in doc_fingerprints
    ]
    assert any(len(members) > 2 for members in components.values())
    assert_same_rows(simhash_groups(spark, write_corpus(tmp_path, texts)), expected)


def test_deduplication_keeps_one_unmodified_row_per_group(spark, without_broadcasts):
    duplicates = [
        (7, random_text(1, 50)),
        (3, random_text(1, 50)),
        (3, random_text(1, 50)),
        (None, random_text(1, 50)),
    ]
    other_texts = [
        (4, None),
        (5, ""),
        (None, random_text(2, 50)),
        (4, random_text(3, 50)),
    ]
    deduplicated = drop_near_duplicates(documents(spark, duplicates + other_texts))
    expected = documents(spark, [duplicates[1], other_texts[0], *other_texts[2:]])
    assert_same_rows(deduplicated, expected.toArrow())


def test_job_handles_empty_table(spark, tmp_path):
    assert simhash_groups(spark, write_corpus(tmp_path, [])).isEmpty()
