"""Tests for SimHash fingerprints, covering masks and connected components."""

import itertools
import random

import pytest
import xxhash

from tests.llm.texts import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    split_ascii_words,
    documents,
    generate_text,
)
from tests.support import assert_rows, table
from voxcohort.llm.queries import simhash_components
from voxcohort.llm.simhash import (
    connected_components,
    covering_masks,
    drop_near_duplicates,
    build_hamming_edges,
    find_near_duplicates,
    simhash,
)

UINT64_MASK = (1 << 64) - 1


def signed(value):
    return value - (value >> 63 << 64)


def plain_simhash(text, length=3):
    words = split_ascii_words(text)
    shingles = [
        words[start : start + length]
        for start in range(max(len(words) - length + 1, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def find_near_duplicate_pairs(fingerprints, radius):
    pairs = itertools.combinations(fingerprints, 2)
    return [
        (a, b)
        for a, b in pairs
        if ((fingerprints[a] ^ fingerprints[b]) & UINT64_MASK).bit_count() <= radius
    ]


@pytest.mark.parametrize("length", [1, 3, 5])
def test_fingerprint_matches_reference_implementation(length):
    for text in [
        "",
        " \n",
        "One",
        "a\u00a0b É\x0bé",
        "A b c d",
        "a b a b a b a",
        "x" * 70_000 + " y z",
        LONG_TEXT,
    ]:
        assert simhash(text.encode(), length) == signed(plain_simhash(text, length))


@pytest.mark.parametrize(
    ("radius", "fixed"),
    [(0, 0), (1, 0), (2, 0), (3, 0), (2, -(1 << 9)), (2, 0x0F0F0F0F0F0F0F0F)],
)
def test_masks_cover_all_bit_flips_within_radius(radius, fixed):
    masks = covering_masks(radius, fixed)
    assert all(mask & fixed == fixed != mask for mask in masks)
    for flipped in itertools.combinations(
        [1 << bit for bit in range(64) if not fixed >> bit & 1], radius
    ):
        assert any(not mask & sum(flipped) for mask in masks)


def test_oversized_buckets_preserve_connectivity_without_emitting_all_pairs(
    spark, any_size
):
    rng = random.Random(4)
    centres = [0, UINT64_MASK, rng.getrandbits(64)]
    neighbours = {
        centre ^ sum(1 << bit for bit in rng.sample(range(0, 64, 3), 4))
        for centre in centres * 120
    }
    fingerprints = {
        value: value
        for value in map(
            signed, neighbours | {0xABC << 40 | low_bits for low_bits in range(128)}
        )
    }
    edges = (
        build_hamming_edges(
            table(spark, "fingerprint bigint", *zip(fingerprints)), radius=2
        )
        .distinct()
        .collect()
    )
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, 2)
    )
    assert len(edges) < len(find_near_duplicate_pairs(fingerprints, 2))


def test_connected_components_of_long_chain_and_star(spark, any_size):
    chain = random.Random(2).sample(range(-20, 20), 40)
    edges = [
        *itertools.pairwise(chain),
        *[(500, leaf) for leaf in range(480, 520) if leaf != 500],
        (900, 901),
    ]
    actual = connected_components(
        table(
            spark,
            "high bigint, low bigint",
            *[(max(edge), min(edge)) for edge in edges],
        )
    )
    assert_rows(
        actual,
        [
            (node, root)
            for node, root in reference_connected_components(
                sum(edges, ()), edges
            ).items()
            if node != root
        ],
    )


def test_drops_near_duplicates_and_keeps_distinct_documents(spark):
    original = generate_text(1, 6000, vocabulary=5000)
    texts = [
        " ".join(words)
        for words in (
            generate_text(2, 50),
            original,
            [*original, "more"],
            generate_text(3, 50),
        )
    ]
    deduplicated = drop_near_duplicates(documents(spark, [*texts, texts[0].upper()]))
    assert_rows(deduplicated, [(doc_id, texts[doc_id]) for doc_id in (0, 1, 3)])


def test_components_of_edited_copies_match_brute_force(spark):
    original = generate_text(1, 1500, vocabulary=5000)
    texts = [
        " ".join(
            [*original[: 25 * i], *generate_text(i, i), *original[25 * i + i % 3 :]]
        )
        for i in range(60)
    ]
    fingerprints = dict(enumerate(map(plain_simhash, texts)))
    roots = reference_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, 2)
    )
    assert 1 < len(set(roots.values())) < len(set(fingerprints.values()))
    assert_rows(
        find_near_duplicates(documents(spark, texts)),
        [(i, signed(fingerprints[i]), roots[i]) for i in fingerprints],
    )


def test_handles_edge_case_rows(odd_docs, no_docs):
    root_ids = [1, 1, 1, 4, 4, 4, 6, 6, None, 1, -7, 8]
    expected = [
        (row[0], signed(plain_simhash(row[1])), doc_id)
        for row, doc_id in zip(EDGE_CASE_ROWS, root_ids, strict=True)
    ]
    assert_rows(find_near_duplicates(odd_docs), expected)
    assert_rows(
        drop_near_duplicates(odd_docs),
        [EDGE_CASE_ROWS[i] for i in (0, 3, 6, 7, 8, 10, 11)],
    )
    assert drop_near_duplicates(no_docs).collect() == []


def test_report_matches_brute_force(spark, study_folder, corpus):
    fingerprints = {doc_id: plain_simhash(text) for doc_id, text in corpus.items()}
    roots = reference_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, 2)
    )
    assert len(set(roots.values())) < len(corpus)
    assert_rows(
        simhash_components(spark, study_folder),
        [(i, f"{fingerprints[i]:016x}", roots[i]) for i in corpus],
    )
