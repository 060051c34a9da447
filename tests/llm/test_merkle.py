"""Tests for Merkle manifests, checked against a pure-Python reference tree. The tampered rows are synthetic."""

import hashlib

import pytest

from heliotrip.errors import SettingsError, StoreError
from heliotrip.llm import merkle
from heliotrip.llm.merkle import Manifest, TreeShape
from tests.llm import brute_force
from tests.llm.corpora import (
    to_multiset,
    add_conflicting_columns,
    make_edge_case_rows,
    generate_text,
)
from tests.rows import table

SCHEMA = "doc_id bigint, source string, lang string, n_chars bigint, text string"
# In UTF-8 the emoji sorts after the full-width letter, and in UTF-16 before it.
SOURCE_SIZES = {
    "large": 100,
    "one": 1,
    "three": 3,
    "four": 4,
    None: 2,
    "": 9,
    "Ｚ": 10,
    "😀": 1,
    "Z": 1,
    "é": 28,
}
ROWS = [
    (
        1000 * source_index + n * 37 % 101,
        source,
        "en" if n % 7 else None,
        n or None,
        generate_text(n, 5),
    )
    for source_index, (source, size) in enumerate(SOURCE_SIZES.items())
    for n in range(size)
] + [(doc_id, "odd", "en", -1, text) for doc_id, text in make_edge_case_rows()]


def make_documents_df(rows):
    return add_conflicting_columns(table(SCHEMA, rows).repartition(3))


def collect_manifest_entries(manifest):
    rows = manifest.proofs.orderBy("position").collect()
    assert [row.position for row in rows] == list(range(len(rows)))
    return manifest.root, [
        (*row[1:4], [(step.before.hex(), step.after.hex()) for step in row.proof])
        for row in rows
    ]


@pytest.fixture(scope="module")
def manifest(tmp_path_factory):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(merkle, "BLOCK_LEAVES", 16)
        return Manifest.write(
            make_documents_df(ROWS), str(tmp_path_factory.mktemp("manifest"))
        )


def test_proofs_match_reference_tree(manifest):
    assert collect_manifest_entries(manifest) == brute_force.build_merkle_manifest(ROWS)
    assert dict(
        manifest.sources.select("source", "n_docs").collect()
    ) == SOURCE_SIZES | {"odd": len(make_edge_case_rows())}


def test_only_unmodified_rows_pass_verification(manifest):
    doc_id, source, lang, n_chars, text = ROWS[5]
    tampered_rows = [
        (doc_id, source, lang, n_chars, text + " "),
        (doc_id, "one", lang, n_chars, text),
        (doc_id, source + lang, "", n_chars, text),
    ]
    unknown_row = (77_777, source, lang, n_chars, text)
    result_df = manifest.verify(
        make_documents_df([*ROWS, *tampered_rows, unknown_row])
    ).select("doc_id", "folded_root", "verified")
    (proof,) = (
        entry[3]
        for entry in brute_force.build_merkle_manifest(ROWS)[1]
        if entry[0] == doc_id
    )
    expected_failures = [
        (
            doc_id,
            brute_force.compute_root_from_proof(brute_force.merkle_leaf(row), proof),
            False,
        )
        for row in tampered_rows
    ]
    assert to_multiset(result_df) == to_multiset(
        [
            *((row[0], manifest.root, True) for row in ROWS),
            *expected_failures,
            (77_777, None, False),
        ]
    )


@pytest.mark.parametrize(
    ("rows", "fan_in"), [(ROWS[:1], 3), (ROWS[:16], 2), (ROWS[99:101], 3)]
)
def test_handles_single_leaf_single_source_and_one_leaf_per_source(
    tmp_path, rows, fan_in
):
    written_manifest = Manifest.write(
        make_documents_df(rows), str(tmp_path), TreeShape(fan_in=fan_in)
    )
    assert collect_manifest_entries(
        written_manifest
    ) == brute_force.build_merkle_manifest(rows, fan_in)


def test_reports_only_changed_sources(manifest, tmp_path):
    rows = [row for row in ROWS if row[1] in (None, "three", "four")][1:] + [
        (1, "new", "en", 0, "")
    ]
    changes = manifest.changed_sources(
        Manifest.write(make_documents_df(rows), str(tmp_path))
    ).collect()
    assert {row.source for row in changes} == {*SOURCE_SIZES, "odd", "new"} - {
        None,
        "four",
    }
    assert {row.source for row in changes if row.old and row.new} == {"three"}


def test_empty_manifest_has_empty_input_hash_and_verifies_no_rows(tmp_path):
    empty_manifest = Manifest.write(make_documents_df([]), str(tmp_path))
    assert collect_manifest_entries(empty_manifest) == (
        hashlib.sha256().hexdigest(),
        [],
    )
    assert [
        row.verified
        for row in empty_manifest.verify(make_documents_df(ROWS[:1])).collect()
    ] == [False]


def test_rejects_missing_manifest_and_invalid_fan_in(spark, tmp_path):
    with pytest.raises(StoreError):
        Manifest(spark, str(tmp_path))
    with pytest.raises(SettingsError):
        TreeShape(fan_in=1)
