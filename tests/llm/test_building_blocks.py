"""Tests for helpers shared by multiple operators."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, collect_list, expr, sort_array

from heliotrip.llm import arrays, census
from heliotrip.llm.components import connected_components
from heliotrip.llm.frames import bounded_sample, with_exclusive_prefix_sum
from heliotrip.llm.jaccard import SimilarityConfig
from heliotrip.llm.piece_cache import PieceCache
from heliotrip.llm.tasks import rebatch
from heliotrip.llm.words import NON_SPACE, Words
from heliotrip.sources.scratch import materialise
from tests.llm import brute_force
from tests.llm.corpora import to_multiset, make_docs_df, generate_text

TEXTS = st.lists(st.none() | st.text("aAé \n\x00", max_size=40), max_size=6)


@settings(deadline=None)
@given(TEXTS)
def test_words_match_whitespace_split_and_hash_uniquely(texts):
    words = Words.of(pa.array(texts, pa.string()), NON_SPACE)
    expected = [(text or "").encode().lower().split() for text in texts]
    assert arrays.pack_lists(words.strings(), words.offsets).to_pylist() == expected
    pairs = set(zip(words.strings().to_pylist(), words.hashes().tolist()))
    assert (
        len(pairs)
        == len({word for word, _ in pairs})
        == len({word_hash for _, word_hash in pairs})
    )


@settings(deadline=None)
@given(TEXTS, st.integers(1, 5))
def test_shingle_set_and_union_sizes_match_reference(texts, width):
    hashes, offsets = SimilarityConfig(width).shingles(pa.array(texts, pa.string()))
    expected = [brute_force.shingles(text, width) for text in texts]
    assert np.diff(offsets).tolist() == list(map(len, expected))
    assert len(set(hashes.tolist())) == len(set().union(*expected))


@settings(deadline=None)
@given(st.lists(TEXTS, max_size=4), st.integers(1, 60))
def test_rebatch_preserves_rows_and_limits_batch_size(batches, max_bytes):
    rebatched = list(
        rebatch(
            [
                pa.record_batch({"text": pa.array(texts, pa.string())})
                for texts in batches
            ],
            "text",
            max_bytes,
        )
    )
    assert [text for batch in rebatched for text in batch["text"].to_pylist()] == sum(
        batches, []
    )
    assert all(
        len(batch) and (arrays.get_lengths(batch["text"])[:-1] + 1).sum() < max_bytes
        for batch in rebatched
    )


def test_piece_cache_reuses_encodings_and_evicts_oldest_entry():
    cache_misses = []

    def encode_as_bytes(pieces):
        cache_misses.extend(pieces.to_pylist())
        return pa.array(map(list, pieces.to_pylist()), pa.list_(pa.int32()))

    cache = PieceCache(max_bytes=30)
    for pieces in ([b"a", b"b", b"a"], [b"c", b"b"], [b"a", b"b"]):
        ids = cache.encode(
            pa.array(pieces), np.array([0, 0, len(pieces)]), encode_as_bytes
        )
        assert ids.to_pylist() == [[], list(b"".join(pieces))]
    assert cache_misses == [b"a", b"b", b"c", b"a"]


def test_find_duplicate_keys_is_exact_across_multiple_shuffles(spark, monkeypatch):
    monkeypatch.setattr(census, "FAN_OUT_BITS", 2)
    rows = [(n, f"everywhere {generate_text(n, 20)}") for n in range(60)]
    hash_unigrams = SimilarityConfig(1).shingles
    keys, offsets = hash_unigrams(pa.array([text for _, text in rows]))
    occurrences = list(
        zip(
            keys.view(np.int64).tolist(),
            arrays.offsets_to_row_indices(offsets).tolist(),
        )
    )
    expected_counts = {
        key: count
        for key, count in Counter(key for key, _ in occurrences).items()
        if count > 1
    }

    docs = make_docs_df(spark, rows, ["owner", "text"])
    duplicates = census.find_duplicate_keys(
        docs, hash_unigrams, 40 * census.KEYS_PER_BUCKET
    ).collect()
    assert to_multiset(row[:2] for row in duplicates) == to_multiset(
        pair for pair in occurrences if pair[0] in expected_counts
    )
    assert to_multiset(
        (row.key, row.total) for row in duplicates if row.total
    ) == to_multiset(expected_counts.items())


def test_connected_components_handles_path_and_star_graphs_spanning_batches(spark):
    edges = (
        [(n, n + 1) for n in range(40)]
        + [(150, n) for n in range(100, 200)]
        + [(301, 300), (300, 301)]
    )
    random.Random(1).shuffle(edges)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "8")
    try:
        labels = connected_components(
            spark.createDataFrame(edges, "a long, b long"), materialise
        )
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    components = (
        labels.groupBy("component").agg(sort_array(collect_list("node"))).collect()
    )
    assert sorted(nodes for _, nodes in components) == [
        list(range(41)),
        list(range(100, 200)),
        [300, 301],
    ]


def test_bounded_sample_is_independent_of_partitioning(spark):
    single_partition, multi_partition = (
        to_multiset(bounded_sample(spark.range(0, 5000, 1, partitions), 20, ["id"]))
        for partitions in (1, 7)
    )
    assert single_partition == multi_partition and len(single_partition) == 20


def test_exclusive_prefix_sum_accumulates_across_partitions(spark):
    prefix_sums = with_exclusive_prefix_sum(
        spark.range(0, 30, 1, 4), "before", col("id"), expr("id div 7"), ["id"]
    )
    assert to_multiset(prefix_sums) == to_multiset(
        (n, sum(range(n))) for n in range(30)
    )
