"""Tests for source mixing: target allocation, recursive quota splitting across shards and the resulting mixes."""

from collections import Counter
from math import comb

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from marketlens.llm import queries
from marketlens.llm.mixing import (
    Mix,
    allocate_capped_targets,
    sample_hypergeometric,
    shard_blocks,
    shard_quotas,
)
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import (
    edge_case_documents,
    prose,
    read_parquet_rows,
    table,
    with_conflicting_columns,
)


def test_redistributes_excess_from_capped_sources():
    assert allocate_capped_targets([10, 100, 890], [5, 2, 1], 1000, 3) == [30, 300, 670]
    assert allocate_capped_targets([400, 400, 0, 9], [3, 1, 5, 0], 800, 3) == [
        600,
        200,
        0,
        0,
    ]
    assert allocate_capped_targets([1, 2], [1, 1], 100, 3) == [3, 6]


def test_samples_follow_hypergeometric_distribution():
    rng = np.random.default_rng(0)
    counts = np.array([5, 3, 2])
    frequencies = Counter(
        tuple(sample_hypergeometric(rng, counts, 4)) for _ in range(8000)
    )
    for sample, frequency in frequencies.items():
        assert frequency / 8000 == pytest.approx(
            np.prod(list(map(comb, counts, sample))) / comb(10, 4), abs=0.015
        )


def test_shard_quotas_scale_to_trillions():
    quotas = np.array([3 * 10**12, 10**12, 7])
    _, shard_counts = shard_quotas(quotas, 10**6, 123_456, seed=0)
    assert shard_counts.sum() in (4 * 10**6, 4 * 10**6 + 1) and shard_counts[
        0
    ] == pytest.approx(3 * 10**6, rel=0.01)


@settings(deadline=None)
@given(st.lists(st.integers(0, 60), max_size=5), st.integers(1, 9))
def test_shards_are_balanced_and_contain_each_block_once(quotas, num_shards):
    batches = [
        shard_blocks(np.array(quotas, np.int64), num_shards, shard, seed=3)
        for shard in range(num_shards)
    ]
    blocks = [
        (row["stream"], row["block"])
        for row in pa.Table.from_batches(batches).to_pylist()
    ]
    assert sorted(blocks) == [
        (source, block) for source, quota in enumerate(quotas) for block in range(quota)
    ]
    assert max(map(len, batches)) - min(map(len, batches)) <= 1
    assert all(
        sorted(batch["slot"].to_pylist()) == list(range(len(batch)))
        for batch in batches
    )


def test_spans_fill_blocks_and_documents_are_placed_by_midpoint(spark, many_slices):
    sizes = {doc_id: 5 + doc_id % 40 for doc_id in range(200)}
    sources = {doc_id: "hot" if doc_id % 10 else "rare" for doc_id in sizes}
    docs = table(
        spark,
        [
            (doc_id, prose(doc_id, size), sources[doc_id])
            for doc_id, size in sizes.items()
        ],
    )
    mix = Mix(
        docs, {"hot": 4, "rare": 1}, block_words=16, min_shards=2, max_shard_blocks=64
    )
    targets = {"hot": 3920, "rare": 980}
    assert mix.shards == 5

    spans = mix.spans().collect()
    positions = [
        (span.shard, span.slot, span.offset + i)
        for span in spans
        for i in range(span.words)
    ]
    words = [
        (span.doc_id, span.epoch, span.start + i)
        for span in spans
        for i in range(span.words)
    ]
    assert (
        len(set(positions)) == len(set(words)) == len(words)
        and max(pos[2] for pos in positions) == 15
    )
    assert (
        Counter(sources[doc_id] for doc_id, _, i in words if i < sizes[doc_id])
        == targets
    )

    mixed_docs = mix.documents().collect()
    midpoints = [
        (*pos, word[0])
        for pos, word in zip(positions, words, strict=True)
        if word[2] == sizes[word[0]] // 2
    ]
    assert [
        (row.shard, row.slot, row.offset, row.doc_id) for row in mixed_docs
    ] == sorted(midpoints)
    assert collect_sorted_rows(
        Mix(docs.repartition(7), {"hot": 4, "rare": 1}).usage()
    ) == collect_sorted_rows(mix.usage())


def test_handles_edge_case_rows(spark):
    docs = with_conflicting_columns(table(spark, edge_case_documents()))
    mix = Mix(docs, {"a": 1, None: 1, "c": 1, "unknown": 9}, max_epochs=2)
    usage = {
        (row.doc_id, row.source): (row.size, row.taken)
        for row in mix.usage().collect()
        if row.taken
    }
    assert usage == {
        (1, "a"): (240, 480),
        (None, "a"): (120, 240),
        (2, None): (120, 240),
    }
    mixed_docs = mix.documents(with_places=False)
    assert mixed_docs.columns == docs.columns
    assert Counter(collect_sorted_rows(mixed_docs, "doc_id")) == {
        (1,): 4,
        (None,): 2,
        (2,): 2,
    }


@pytest.mark.parametrize("rows", [[], [(1, None, "a")]])
def test_mix_is_empty_when_input_has_no_words(spark, rows):
    mix = Mix(table(spark, rows), queries.repeating_weights)
    assert mix.documents().collect() == []
    assert collect_sorted_rows(
        mix.usage(), "size", "source_size", "target", "taken"
    ) == [(0, 0, 0.0, 0)] * len(rows)


def test_source_mix_query_meets_all_targets(spark, small_shop):
    sizes = Counter()
    for source, text in read_parquet_rows(small_shop, "documents", "source", "text"):
        sizes[source] += len(text.encode().split())
    weights, capped = {
        source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted(sizes))
    }, {}
    while True:
        rate = (sizes.total() - sum(capped.values())) / sum(
            weights[source] for source in sizes.keys() - capped.keys()
        )
        targets = {
            source: capped.get(source, rate * weights[source]) for source in sizes
        }
        if not (
            newly_capped := {
                source: 3 * sizes[source]
                for source in sizes
                if targets[source] > 3 * sizes[source]
            }
        ):
            break
        capped |= newly_capped
    sampled_words = Counter()
    for row in queries.source_mix(spark, small_shop).collect():
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert row.taken <= 3 * row.size
        sampled_words[row.source] += row.taken
    assert sampled_words == pytest.approx(targets, abs=0.5)
