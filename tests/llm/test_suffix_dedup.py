"""Tests for substring deduplication, checked against a brute-force sliding-window reference."""

import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from heliotrip.errors import SettingsError
from heliotrip.llm import arrays, suffix_dedup, suffix_sort
from tests.llm import brute_force
from tests.llm.corpora import (
    to_multiset,
    add_conflicting_columns,
    make_near_duplicate,
    make_docs_df,
    make_edge_case_rows,
    generate_text,
)


def expected_rows(rows, window_size=100):
    masks = brute_force.compute_removal_masks(rows, window_size)
    for row in rows:
        spans = [match.span() for match in re.finditer(b"\1+", masks[row])]
        yield row[0], len(masks[row]), spans, brute_force.apply_removal_mask(
            row[1], masks[row]
        )


def test_repeats_match_brute_force(spark):
    digits = "".join(map(str, range(100, 200)))
    texts = [
        make_near_duplicate(generate_text(n % 7, 200), n, n % 4) for n in range(30)
    ]
    texts += [
        f"{generate_text(100 + n, 20)} {generate_text(99, 60)} {generate_text(200 + n, 20)}"
        for n in range(20)
    ]
    texts += [
        f"<{digits[:100]}>",
        f"[{digits[:100]}]",
        f"({digits[:99]})",
        "spam ham " * 40,
        digits[150:] * 2,
    ]
    rows = [*((1000 - n, text) for n, text in enumerate(texts)), *make_edge_case_rows()]
    assert to_multiset(
        suffix_dedup.find_repeats(add_conflicting_columns(make_docs_df(spark, rows)))
    ) == to_multiset(expected_rows(rows))


@pytest.mark.parametrize("crowded_runs", [3, 10**9])
def test_boilerplate_line_matches_brute_force_with_and_without_skew_splitting(
    spark, monkeypatch, crowded_runs
):
    monkeypatch.setattr(suffix_dedup, "CROWDED_RUNS", crowded_runs)
    line = "This line of some eighty bytes stands in the middle of every single document here."
    rows = [
        (n, f"{generate_text(n, 5, 4)} {line} {generate_text(-n - 1, 5, 4)}")
        for n in range(30_000)
    ]
    assert to_multiset(
        suffix_dedup.find_repeats(make_docs_df(spark, rows, partitions=8))
    ) == to_multiset(expected_rows(rows))


def test_remove_repeats_preserves_columns_and_utf8_boundaries(spark):
    shared = "".join(map(str, range(100, 140)))
    rows = [
        (1, f"é{shared}é"),
        (2, f"aũ{shared}èb"),
        (3, f"é{shared}é"),
        (4, ""),
        (5, None),
    ]
    deduped_df = suffix_dedup.remove_repeats(
        add_conflicting_columns(make_docs_df(spark, rows))
    )
    assert to_multiset(deduped_df) == to_multiset(
        add_conflicting_columns(
            make_docs_df(spark, [rows[0], (2, "ab"), (4, ""), (5, None)])
        )
    )


def test_find_repeats_accepts_empty_input_and_rejects_small_min_bytes(spark):
    assert suffix_dedup.find_repeats(make_docs_df(spark, [])).collect() == []
    with pytest.raises(SettingsError):
        suffix_dedup.find_repeats(make_docs_df(spark, []), min_bytes=5)


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(["a" * 9, "ab" * 6, "\0", "é"]), max_size=12).map(
            "".join
        ),
        max_size=5,
    ),
    st.integers(20, 45),
)
def test_suffix_sort_flags_duplicate_windows_after_first_occurrence(texts, window_size):
    data, offsets = arrays.unpack_bytes(pa.array(texts, pa.string()))
    runs = suffix_sort.find_anchor_runs(data, offsets, window_size)
    is_duplicate = suffix_sort.flag_duplicate_windows(
        data, offsets, np.arange(len(texts)) << 32, runs, window_size
    )
    windows = [
        text.encode()[start : start + window_size]
        for text in texts
        for start in range(len(text.encode()) - window_size + 1)
    ]
    assert is_duplicate.tolist() == [
        window in windows[:n] for n, window in enumerate(windows)
    ]


def test_suffixes_are_sorted_in_byte_order_when_all_anchors_collide():
    text = "".join(generate_text(n % 40, 12, 3) for n in range(90)).encode()
    positions = np.arange(len(text) - 20)
    member_indices, is_group_start = suffix_sort.group_equal_suffixes(
        np.frombuffer(text, np.uint8), positions, positions * 0, 21
    )
    windows = [text[start : start + 21] for start in positions]
    assert [windows[n] for n in member_indices] == sorted(
        window for window in windows if windows.count(window) > 1
    )
    assert is_group_start.sum() == len({windows[n] for n in member_indices})
