"""Test SimHash fingerprints against a reference implementation, and groups against an all-pairs comparison."""

import random
from itertools import combinations, pairwise

import pytest
import xxhash

from pixelspark.llm import joins
from pixelspark.llm.components import connected_components
from pixelspark.llm.queries import simhash_groups
from pixelspark.llm.simhash import (
    SimHashConfig,
    drop_near_duplicates,
    group_fingerprints,
)
from tests.llm.made_up import CONFLICTING_COLUMNS, EDGE_CASE_TEXTS, generate_text


def fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def label_connected_components(fingerprints, max_distance):
    labels = list(range(len(fingerprints)))
    for i, j in combinations(range(len(fingerprints)), 2):
        if (fingerprints[i] ^ fingerprints[j]).bit_count() <= max_distance and labels[
            i
        ] != labels[j]:
            low, high = sorted((labels[i], labels[j]))
            labels = [low if label == high else label for label in labels]
    return labels


def test_groups_texts_by_fingerprint(spark, corpus, folder):
    originals = [generate_text(seed, 400) for seed in range(6)]
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c d",
        *originals,
        *(f"{text} more{n}".upper() for text in originals for n in range(4)),
    ]
    fingerprints = list(map(fingerprint, texts))
    groups = label_connected_components(fingerprints, 3)
    expected = [
        (doc_id, f"{bits:016x}", groups[doc_id])
        for doc_id, bits in enumerate(fingerprints)
    ]
    assert (
        sorted(simhash_groups(spark, folder(documents=corpus(texts))).collect())
        == expected
    )
    assert len(set(groups)) < len(set(fingerprints))


@pytest.mark.parametrize(
    "settings", [SimHashConfig(), SimHashConfig(crowd=8), SimHashConfig(max_distance=4)]
)
def test_groups_match_reference_for_skewed_buckets_and_chains(
    spark, monkeypatch, settings
):
    monkeypatch.setattr(joins, "HOT_ROWS", 10)
    rng, fingerprints = random.Random(3), [0, 2**64 - 1, 2**63]

    def flip_random_bits(bits, count, width=64):
        return bits ^ sum(1 << bit for bit in rng.sample(range(width), count))

    centre = rng.getrandbits(64)
    fingerprints += [centre] * 100 + [
        flip_random_bits(centre, rng.randint(1, 7), width)
        for width in (16, 32, 64)
        for _ in range(80)
    ]
    for _ in range(250):
        fingerprints.append(
            flip_random_bits(fingerprints[-1], rng.choice([1, 2, 3, 3, 3, 4, 5]))
        )
    rng.shuffle(fingerprints)
    signed_rows = [
        (doc_id, bits - (bits >> 63 << 64)) for doc_id, bits in enumerate(fingerprints)
    ]
    groups_df = group_fingerprints(
        spark.createDataFrame(signed_rows, "doc_id long, fingerprint long"), settings
    )
    assert [
        row.component_id for row in sorted(groups_df.collect())
    ] == label_connected_components(fingerprints, settings.max_distance)


def test_long_ordered_chain_forms_single_component(spark):
    edges = spark.createDataFrame(
        [*pairwise(range(-5, 300)), (900, 800), (7, 7)], "node long, other long"
    )
    assert dict(connected_components(edges).collect()) == dict.fromkeys(
        range(-5, 300), -5
    ) | {800: 800, 900: 800}


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(corpus):
    docs = corpus(
        [
            (5, "a b c"),
            (5, "a b c"),
            (9, "A  B\nC"),
            (None, "d e f"),
            (7, None),
            (8, ""),
            (6, "g h i"),
        ]
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert sorted(deduplicated_df.collect()) == [
        (*row, *CONFLICTING_COLUMNS) for row in [(5, "a b c"), (6, "g h i"), (7, None)]
    ]
    assert drop_near_duplicates(docs.limit(0)).collect() == []


def test_duplicate_id_resolution_is_independent_of_row_order(spark):
    rows = [(1, "a b c", "web"), (1, "a b c", "books"), (1, "A B C", None)]
    dfs = (
        spark.createDataFrame(input_rows, "doc_id long, text string, place string")
        for input_rows in (rows, rows[::-1])
    )
    (forward_row,), (reverse_row,) = (
        drop_near_duplicates(docs.coalesce(1)).collect() for docs in dfs
    )
    assert forward_row == reverse_row and forward_row in rows
