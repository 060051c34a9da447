"""Tests for near-duplicate detection, checked against a brute-force pairwise comparison."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from heliotrip.errors import SettingsError
from heliotrip.llm import jaccard, tiles
from heliotrip.llm.jaccard import SimilarityConfig
from heliotrip.llm.overlaps import (
    TokenSets,
    count_filtered_overlaps,
    overlap_upper_bounds,
)
from tests.llm import brute_force
from tests.llm.corpora import (
    to_multiset,
    add_conflicting_columns,
    make_near_duplicate,
    make_docs_df,
    make_edge_case_rows,
    generate_text,
)


def families():
    """Build exact duplicates, near duplicates on both sides of the threshold, a sliding-window chain and templated pages."""
    texts = [
        make_near_duplicate(generate_text(n, 120), 10 * n + edits, edits)
        for n in range(12)
        for edits in (0, 0, 1, 2, 3, 4, 6)
    ]
    words = generate_text(50, 400).split()
    texts += [" ".join(words[start : start + 100]) for start in range(0, 300, 12)]
    texts += [
        f"{generate_text(60, 60)} {generate_text(100 + n, n, 10**9)}"
        for n in range(1, 30)
    ]
    random.Random(0).shuffle(texts)
    return list(enumerate(texts))


def test_groups_match_brute_force(spark):
    rows = [*families(), *make_edge_case_rows()]
    groups_df = jaccard.near_duplicate_groups(
        add_conflicting_columns(make_docs_df(spark, rows))
    )
    assert to_multiset(groups_df) == to_multiset(
        brute_force.find_near_duplicate_groups(rows)
    )


def test_finds_edges_between_non_hub_documents(spark):
    rows = [(n, generate_text(n, 3 + n % 9, 40)) for n in range(250)]
    groups_df = jaccard.near_duplicate_groups(
        make_docs_df(spark, rows), SimilarityConfig(1, 60)
    )
    assert to_multiset(groups_df) == to_multiset(
        brute_force.find_near_duplicate_groups(rows, 1, 60)
    )


def test_join_returns_each_pair_once_with_inclusive_threshold(spark):
    rows = [
        *families(),
        (500, "a b c d e f g"),
        (501, "A b c d e f g h"),
        (502, "a b c d e f g x y"),
    ]
    pairs_df, members_df = jaccard.jaccard_join(make_docs_df(spark, rows))
    text_ids = {text: doc_id for doc_id, text in reversed(rows)}
    ids, texts = zip(*sorted((doc_id, text) for text, doc_id in text_ids.items()))
    shingle_sets = list(map(brute_force.shingles, texts))
    expected = [
        (ids[i], ids[j], similarity)
        for (i, j), similarity in brute_force.find_similar_pairs(shingle_sets).items()
    ]
    assert (
        to_multiset(pairs_df) == to_multiset(expected) and (500, 501, 0.75) in expected
    )
    assert to_multiset(members_df) == to_multiset(
        (doc_id, text_ids[text]) for doc_id, text in rows
    )


def recorded_checks(monkeypatch):
    """Spy on ``jaccard._verify`` and return the list that records its candidate pairs."""
    candidate_pairs = []
    original_verify = jaccard._verify

    def verify_spy(pairs, *args):
        candidate_pairs.extend(pairs.collect())
        return original_verify(pairs, *args)

    monkeypatch.setattr(jaccard, "_verify", verify_spy)
    return candidate_pairs


def test_candidate_count_is_linear_for_large_near_duplicate_group(spark, monkeypatch):
    candidate_pairs = recorded_checks(monkeypatch)
    rows = [(n, make_near_duplicate(generate_text(1, 150), n, 1)) for n in range(600)]
    assert {
        row.component_id
        for row in jaccard.near_duplicate_groups(make_docs_df(spark, rows)).collect()
    } == {0}
    assert len(candidate_pairs) == len(set(candidate_pairs)) < 4 * len(rows)


def test_heavily_duplicated_text_uses_skew_join(spark):
    rows = [(n, generate_text(n if n % 3 else 0, 12)) for n in range(3000)]
    session = spark.newSession()
    groups_df = jaccard.near_duplicate_groups(make_docs_df(session, rows, partitions=8))
    # Lower the thresholds so Spark plans this small table like a large one.
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.shuffle.partitions", 64)
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    session.conf.set("spark.sql.adaptive.skewJoin.skewedPartitionFactor", 2)
    assert {row.doc_id: row.component_id for row in groups_df.collect()} == {
        n: n if n % 3 else 0 for n, _ in rows
    }
    assert "skew=true" in groups_df._jdf.queryExecution().executedPlan().toString()


def test_keeps_one_document_per_group_and_preserves_columns(spark):
    text = generate_text(1, 100)
    other_text = generate_text(2, 100)
    expected_rows = [
        (3, make_near_duplicate(text, 1, 1)),
        (None, other_text),
        (8, ""),
        (9, ""),
        (10, None),
    ]
    docs = add_conflicting_columns(
        make_docs_df(
            spark,
            [
                *expected_rows,
                (3, make_near_duplicate(text, 1, 1)),
                (5, text),
                (None, text),
                (None, other_text),
            ],
        )
    )
    deduplicated_df = jaccard.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert to_multiset(deduplicated_df) == to_multiset(
        add_conflicting_columns(make_docs_df(spark, expected_rows))
    )


def test_empty_table_has_no_groups(spark):
    assert jaccard.near_duplicate_groups(make_docs_df(spark, [])).collect() == []


def test_templated_pages_match_brute_force_with_few_candidate_pairs(spark, monkeypatch):
    def make_page(seed):
        rng = random.Random(seed)
        words = generate_text(7, 200, 10**9).split()
        words[8::12] = [f"field{i}value{rng.randrange(3)}" for i in range(16)]
        return " ".join(words)

    monkeypatch.setattr(tiles, "BAND_ROWS", 16)
    candidate_pairs = recorded_checks(monkeypatch)
    rows = [(n, make_page(n)) for n in range(300)]
    expected = brute_force.find_near_duplicate_groups(rows)
    assert to_multiset(
        jaccard.near_duplicate_groups(make_docs_df(spark, rows))
    ) == to_multiset(expected)
    assert (
        1 < len({component_id for *_, component_id in expected}) < 290
        and len(candidate_pairs) < 0.15 * 300 * 299 / 2
    )


def as_sets(sets):
    return TokenSets.of(pa.array(list(map(sorted, sets)), pa.list_(pa.int64())))


TOKEN_SETS = st.sets(st.integers(0, 40).map(lambda n: (n % 3 << 56) + n))


@settings(deadline=None)
@given(
    st.lists(st.tuples(TOKEN_SETS, TOKEN_SETS), min_size=1, max_size=5),
    st.integers(0, 7),
)
def test_suffix_filter_never_underestimates_overlap_and_converges(pairs, depth):
    for (x, y), bound in zip(
        pairs, overlap_upper_bounds(*map(as_sets, zip(*pairs)), depth)
    ):
        assert (
            len(x & y) <= bound <= (len(x & y) if depth == 7 else min(len(x), len(y)))
        )


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(TOKEN_SETS, TOKEN_SETS, st.integers(1, 8)), min_size=1, max_size=5
    )
)
def test_batched_overlaps_meeting_threshold_are_counted_exactly(cases):
    xs, ys, min_overlaps = zip(*cases * 150)
    for x, y, min_overlap, actual in zip(
        xs,
        ys,
        min_overlaps,
        count_filtered_overlaps(as_sets(xs), as_sets(ys), np.array(min_overlaps)),
    ):
        assert actual == len(x & y) or (actual == 0 and len(x & y) < min_overlap)


def test_rejects_invalid_similarity_threshold():
    with pytest.raises(SettingsError):
        SimilarityConfig(percent=0)
