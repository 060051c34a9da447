"""Tests for spelling variant grouping, checked against a brute-force enumeration of each word's edits."""

import random
from itertools import permutations

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, spark_partition_id

from heliotrip.errors import SettingsError
from heliotrip.llm import tiles
from heliotrip.llm.part_enum import PartEnum
from heliotrip.llm.spelling import (
    SpellingRules,
    group_variants,
    extract_word_occurrences,
)
from heliotrip.sources.scratch import materialise
from tests.llm import brute_force
from tests.llm.corpora import (
    to_multiset,
    add_conflicting_columns,
    make_docs_df,
    make_edge_case_rows,
)


def variants(spark, rows, rules=SpellingRules(), scheme=PartEnum()):
    return group_variants(
        extract_word_occurrences(
            add_conflicting_columns(make_docs_df(spark, rows)), rules
        ),
        rules,
        scheme,
    )


@pytest.mark.parametrize(
    ("min_length", "scheme"), [(5, PartEnum()), (1, PartEnum(groups=2, parts=3))]
)
def test_dense_vocabulary_with_anagrams_matches_brute_force(
    spark, monkeypatch, min_length, scheme
):
    monkeypatch.setattr(tiles, "BAND_ROWS", 8)
    rng = random.Random(0)
    words = ["".join(rng.choices("aBéÉ", k=rng.randint(1, 7))) for _ in range(1500)]
    words += map("".join, permutations("abcdÿ"))
    rows = [
        *(
            (n, f"{word}-1 " * int(2 ** rng.uniform(0, 6)))
            for n, word in enumerate(words)
        ),
        *make_edge_case_rows(),
    ]
    occurrences = (word for _, text in rows for word in brute_force.extract_words(text))
    expected = brute_force.find_spelling_variants(occurrences, min_length)
    assert to_multiset(
        variants(spark, rows, SpellingRules(min_length=min_length), scheme)
    ) == to_multiset(expected)
    assert any(form not in (None, root) for _, form, root, *_ in expected)


def test_variant_chains_tie_breaking_and_frequency_thresholds(spark):
    counts = {"abcde" + "x" * n: 3 * 2**n for n in range(6)}
    counts |= {
        "house": 3,
        "mouse": 6,
        "louse": 6,
        "hosue": 5,
        "table": 3,
        "cable": 5,
        "fable": 2,
    }
    actual = {
        row.word: row[1:]
        for row in variants(
            spark, [(1, f"{w} " * n) for w, n in counts.items()]
        ).collect()
    }
    assert actual["abcde"] == ("abcdex", "abcdexxxxx", 3, 1, 6)
    assert actual["house"] == ("louse", "louse", 3, 2, 6)
    assert actual["hosue"] == (None, "hosue", 5, 0, None)
    assert actual["table"] == (None, "table", 3, 1, None) and "fable" not in actual


def test_long_words_are_not_truncated(spark):
    word = "ab" * 2000
    result_df = variants(
        spark, [(1, f"{word} " * 6), (2, f"{word}c " * 3), (3, f"c{word[2:]}c " * 3)]
    )
    assert to_multiset(result_df.select("n", "form", "n_near")) == to_multiset(
        [(6, None, 1), (3, word, 1), (3, None, 0)]
    )


def test_empty_table_has_no_words(spark):
    assert variants(spark, []).collect() == []


def test_tiled_self_join_splits_skewed_key_and_emits_each_pair_once(spark, monkeypatch):
    monkeypatch.setattr(tiles, "BAND_ROWS", 20)
    skewed_df = spark.range(300).selectExpr("id", "if(id < 200, 0, id div 2) AS key")
    pairs_df = tiles.tiled_self_join(
        skewed_df, "key", col("id") % 2 == 0, "id", materialise
    )
    actual = pairs_df.select("x.id", "y.id", spark_partition_id()).collect()
    expected = [
        (x, y)
        for x in range(300)
        for y in range(0, 300, 2)
        if max(x, y) < 200 or x // 2 == y // 2
    ]
    assert to_multiset(pair[:2] for pair in actual) == to_multiset(expected)
    assert max(to_multiset(pair[2:] for pair in actual).values()) < len(actual) / 4


@settings(deadline=None)
@given(
    st.lists(st.text("abé😀", max_size=6), min_size=2, max_size=2),
    st.lists(st.text("abcé😀", max_size=1), min_size=2, max_size=2),
    st.sampled_from([PartEnum(), PartEnum(1, 7), PartEnum(2, 2), PartEnum(3, 1)]),
)
def test_words_one_edit_apart_always_share_a_signature(affixes, infixes, scheme):
    left_signatures, right_signatures = scheme.signatures(
        pa.array([infix.join(affixes) for infix in infixes])
    ).to_pylist()
    assert set(left_signatures) & set(right_signatures)


def test_unrelated_words_have_low_signature_collision_rate():
    rng = random.Random(0)
    words = [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=9)) for _ in range(1000)
    ]
    signatures = [
        set(word_signatures)
        for word_signatures in PartEnum().signatures(pa.array(words)).to_pylist()
    ]
    assert (
        sum(bool(a & b) for a in signatures[:500] for b in signatures[500:])
        < 0.01 * 500**2
    )


def test_rejects_invalid_settings():
    with pytest.raises(SettingsError):
        PartEnum(parts=2)
    with pytest.raises(SettingsError):
        SpellingRules(dominance=1)
