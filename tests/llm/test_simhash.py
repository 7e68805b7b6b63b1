"""Tests for SimHash fingerprints, the Hamming trie join and connected components, checked against brute force."""

import random
import re
from itertools import combinations

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from xxhash import xxh64_intdigest

from marketlens.llm import queries
from marketlens.llm.components import connected_components
from marketlens.llm.hamming_trie import find_hamming_pairs
from marketlens.llm.simhash import SimHashGroups, fingerprint
from tests.comparing import assert_rows_equal, collect_sorted_rows
from tests.llm.corpora import (
    components,
    edge_case_documents,
    prose,
    read_parquet_rows,
    table,
    with_conflicting_columns,
)

MASK_64_BITS = (1 << 64) - 1


def reference_simhash(text: str) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda match: match[0].lower(), text)
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) & MASK_64_BITS).bit_count()


@settings(deadline=None)
@given(st.text("abAÉé \t\n\x0b\x0c\r\x1c\xa0"))
@example("a " * 70_000)
def test_fingerprint_matches_reference_simhash(text):
    assert fingerprint(text.encode(), 3) & MASK_64_BITS == reference_simhash(text)


@pytest.mark.parametrize(
    ("budget", "capacity", "lowest_bits"), [(2, 1000, 64), (3, 40, 56), (0, 1000, 64)]
)
def test_trie_finds_each_pair_within_hamming_distance_once(
    spark, budget, capacity, lowest_bits
):
    rng = random.Random(budget)
    values = {rng.getrandbits(64) for _ in range(300)}
    for centre in (0, MASK_64_BITS, rng.getrandbits(64), rng.getrandbits(64)):
        for bits in (64, lowest_bits):
            values |= {
                centre ^ 1 << rng.randrange(bits) ^ 1 << rng.randrange(44, bits)
                for _ in range(50)
            }
    values = sorted(value - (1 << 63) for value in values)
    actual = find_hamming_pairs(
        table(spark, [(value,) for value in values], "value long"), budget, capacity
    )
    assert_rows_equal(
        actual,
        [pair for pair in combinations(values, 2) if hamming_distance(*pair) <= budget],
    )


def test_connected_components_handles_paths_stars_and_degenerate_edges(
    spark, many_slices, settings
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    random_path = random.Random(0).sample(range(100, 400), 120)
    edges = [(i, i + 1) for i in range(-30, 30)] + list(
        zip(random_path, random_path[1:], strict=False)
    )
    edges += [(999, leaf) for leaf in range(500, 560)] + [(7, 8), (8, 7), (77, 77)]
    group_by_node = components({node for edge in edges for node in edge}, edges)
    actual = connected_components(
        table(spark, [*edges, (None, 3)], "left long, right long"), at_once=20
    )
    assert_rows_equal(
        actual,
        [
            (node, min(group))
            for node, group in group_by_node.items()
            if node != min(group)
        ],
    )


def test_simhash_components_query_matches_brute_force(spark, small_shop):
    rows = read_parquet_rows(small_shop, "documents", "doc_id", "text")
    hashes = {doc_id: reference_simhash(text) for doc_id, text in rows}
    group_by_id = components(
        hashes,
        (
            pair
            for pair in combinations(hashes, 2)
            if hamming_distance(*map(hashes.get, pair)) <= 2
        ),
    )
    expected = [
        (doc_id, f"{hashes[doc_id]:016x}", min(group), len(group))
        for doc_id, group in group_by_id.items()
    ]
    assert_rows_equal(queries.simhash_components(spark, small_shop), expected)


def test_deduplicates_edge_case_rows_to_one_per_group(spark):
    long_text = prose(9, 3000)
    variants = (f"{long_text} {prose(seed, 4)}" for seed in range(100))
    near_duplicate = next(
        variant
        for variant in variants
        if hamming_distance(
            *(fingerprint(text.encode(), 3) for text in (long_text, variant))
        )
        in (1, 2)
    )
    docs = with_conflicting_columns(
        table(
            spark,
            [*edge_case_documents(), (8, long_text, "a"), (7, near_duplicate, "a")],
        )
    )
    groups = SimHashGroups(docs)
    expected = [
        (1, 1, 3),
        (1, 1, 3),
        (None, 1, 3),
        (2, 2, 1),
        (2, 2, 1),
        (None, None, 1),
        (-6, -6, 1),
    ]
    expected += [(3, 3, 4), (4, 3, 4), (5, 3, 4), (None, 3, 4), (7, 7, 2), (8, 7, 2)]
    assert_rows_equal(groups.members().drop("fingerprint"), expected)
    assert groups.links().count() == 1
    deduplicated_df = groups.survivors()
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id") == [
        (None,),
        (-6,),
        (1,),
        (2,),
        (2,),
        (3,),
        (7,),
    ]


def test_empty_input_has_no_groups(spark):
    groups = SimHashGroups(table(spark, []))
    assert groups.members().collect() == groups.survivors().collect() == []
