"""Round-trip tests for token files and their Elias-Fano encoded document boundaries."""

import math
import shutil

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from heliotrip.errors import StoreError
from heliotrip.llm import elias_fano
from heliotrip.llm.text_encoder import TextEncoder
from heliotrip.llm.token_files import read_token_files, write_token_files
from heliotrip.llm.token_format import TokenFileReader
from tests.llm.brute_force import encode_with_reference_tokenizer
from tests.llm.corpora import (
    to_multiset,
    add_conflicting_columns,
    make_docs_df,
    make_edge_case_rows,
    generate_text,
    get_vocabulary_path,
)

BYTE_LEVEL_VOCABULARY = "byte_bpe_50k.json"


@pytest.fixture(scope="module")
def encoder():
    with open(get_vocabulary_path(BYTE_LEVEL_VOCABULARY)) as vocabulary_file:
        return TextEncoder(vocabulary_file.read())


@pytest.mark.parametrize(
    ("name", "end_id", "per_file"),
    [(BYTE_LEVEL_VOCABULARY, 0, 3000), ("word_bpe_49k.json", 70_000, 1 << 28)],
)
def test_documents_round_trip_in_order_with_contiguous_offsets(
    spark, tmp_path, name, end_id, per_file
):
    rows = [
        *((n * 37 % 301, generate_text(n, n % 50)) for n in range(300)),
        *make_edge_case_rows(),
    ]
    path = str(tmp_path / "with space")
    write_token_files(
        add_conflicting_columns(make_docs_df(spark, rows)),
        path,
        get_vocabulary_path(name),
        end_id,
        per_file,
    )
    actual = sorted(read_token_files(spark, path).collect(), key=lambda row: row.start)
    expected = zip(
        rows, encode_with_reference_tokenizer([text for _, text in rows], name)
    )
    assert to_multiset((row.doc_id, row.ids) for row in actual) == to_multiset(
        (doc_id, [*ids, end_id]) for (doc_id, _), ids in expected
    )
    assert [row.start for row in actual] == np.cumsum(
        [0, *(len(row.ids) for row in actual[:-1])]
    ).tolist()
    assert [row.doc_id for row in actual] == sorted(
        (row[0] for row in rows), key=lambda doc_id: (doc_id is None, doc_id or 0)
    )


def test_ignores_orphan_files_and_rejects_corruption_and_overwrite(spark, tmp_path):
    docs_df = make_docs_df(spark, [(2, "second"), (1, "first text")])
    tokenizer_path = get_vocabulary_path(BYTE_LEVEL_VOCABULARY)
    write_token_files(docs_df, str(tmp_path), tokenizer_path, 0)
    (token_file,) = (tmp_path / "tokens").iterdir()
    shutil.copy(token_file, token_file.with_name("00000000-000000-lost.tokens"))
    assert read_token_files(spark, str(tmp_path)).count() == 2

    content = token_file.read_bytes()
    assert TokenFileReader(pa.BufferReader(content)).document(1).tolist() == [
        *encode_with_reference_tokenizer(["second"])[0],
        0,
    ]
    for corrupted in (content[:-1], content[2:], b""):
        with pytest.raises(StoreError):
            TokenFileReader(pa.BufferReader(corrupted))
    with pytest.raises(StoreError):
        write_token_files(docs_df, str(tmp_path), tokenizer_path, 0)


def test_empty_input_writes_empty_corpus(spark, tmp_path):
    write_token_files(
        make_docs_df(spark, []),
        str(tmp_path),
        get_vocabulary_path(BYTE_LEVEL_VOCABULARY),
        0,
    )
    assert read_token_files(spark, str(tmp_path)).collect() == []


def test_per_word_encoding_matches_reference_tokenizer(encoder):
    rng = np.random.default_rng(0)
    texts = [
        "".join(rng.choice(list("   \n\t  　\x85\x1c'sal1.é€漢"), 25))
        for _ in range(3000)
    ]
    assert encoder.encode(
        pa.array(texts)
    ).to_pylist() == encode_with_reference_tokenizer(texts)


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 20) | st.integers(0, (1 << 64) - 1), max_size=30).map(
        sorted
    )
)
def test_elias_fano_round_trips_sorted_sequences(values):
    sequence = elias_fano.EliasFano(elias_fano.encode(np.array(values, np.uint64)))
    assert sequence.take(np.arange(len(sequence))).tolist() == values


def test_elias_fano_has_near_optimal_size_and_supports_random_access():
    rng = np.random.default_rng(0)
    values = np.cumsum(
        np.where(rng.random(20_000) < 0.001, 10**6, rng.integers(0, 900, 20_000))
    )
    encoded = elias_fano.encode(values)
    positions = rng.integers(0, len(values), 5000)
    assert 8 * len(encoded) / len(values) < 2.25 + math.log2(values[-1] / len(values))
    assert (
        elias_fano.EliasFano(encoded).take(positions).tolist()
        == values[positions].tolist()
    )
    with pytest.raises(IndexError):
        elias_fano.EliasFano(encoded).take([len(values)])
    with pytest.raises(ValueError):
        elias_fano.encode([2, 1])
