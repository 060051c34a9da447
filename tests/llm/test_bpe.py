"""Tests for byte-level BPE: parity with tiktoken and encode/decode round trips."""

from pathlib import Path

import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from heliotrip.errors import InputError
from heliotrip.llm.bpe import BytePairCodec, ChunkingConfig, sure_boundaries
from heliotrip.llm.bpe_ranks import MergeRanks
from heliotrip.llm.pre_tokens import PreTokeniser
from tests.llm.brute_force import SPLIT_PATTERN, tiktoken_encoding
from tests.llm.corpora import (
    to_multiset,
    add_conflicting_columns,
    make_docs_df,
    make_edge_case_rows,
    generate_text,
    get_vocabulary_path,
)

EDGE_CASE_TEXTS = [
    "we'll've  'd\n\n  x",
    " " * 300 + "a",
    "'s" * 200,
    "1" * 200 + "😀" * 90,
    "\x1c\x85 a  b",
    "\n" * 150,
]
# Recent Unicode letters and digits that regex engines classify differently. Their category determines where "'s" is split.
RECENT_UNICODE_TEXTS = ["a\u088f's \ua7ce's " * 20, "1\U00011de0's \U000323b0's " * 20]


@pytest.fixture(scope="module")
def splitter():
    return PreTokeniser()


@pytest.fixture(scope="module")
def ranks():
    return MergeRanks.parse(
        Path(get_vocabulary_path("byte_bpe_50k.tiktoken")).read_text()
    )


@pytest.mark.parametrize(
    ("name", "chunking"),
    [
        ("byte_bpe_50k.tiktoken", ChunkingConfig()),
        ("byte_bpe_multi_50k.tiktoken", ChunkingConfig(61, 9)),
    ],
)
def test_encoding_matches_tiktoken_and_round_trips(spark, name, chunking):
    rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                *RECENT_UNICODE_TEXTS,
                *(generate_text(n, 10 * n) for n in range(20)),
            ]
        ),
        *make_edge_case_rows(),
    ]
    codec = BytePairCodec.from_file(spark, get_vocabulary_path(name))
    encoded = codec.encode(
        add_conflicting_columns(make_docs_df(spark, rows)), chunking
    ).withColumn("bytes", codec.decode(col("ids")))
    texts = [(doc_id, text or "") for doc_id, text in rows]
    assert to_multiset(encoded) == to_multiset(
        (doc_id, tiktoken_encoding(name).encode_ordinary(text), text.encode())
        for doc_id, text in texts
    )


def test_codec_handles_empty_input_null_token_ids_and_invalid_utf8(spark, ranks):
    codec = BytePairCodec(spark, ranks)
    assert codec.encode(make_docs_df(spark, [])).collect() == []
    assert (
        spark.range(1).select(codec.decode(lit(None).cast("array<int>"))).first()[0]
        == b""
    )
    encoded = codec.encode(
        spark.sql("SELECT id AS doc_id, CAST(X'61FF' AS string) AS text FROM range(1)")
    )
    assert encoded.first().ids == tiktoken_encoding().encode_ordinary("a�")


@settings(deadline=None, max_examples=1500)
@given(st.text("'lres 1.\n", max_size=40), st.integers(1, 12), st.integers(0, 8))
def test_stitched_chunks_match_single_pass_split(splitter, text, stride, overlap):
    chunking = ChunkingConfig(stride, overlap)
    chunks = chunking.cut(text)
    boundaries = [sure_boundaries(splitter, chunk) for chunk in chunks]
    assert chunking.stitch(splitter, chunks, boundaries) == regex.findall(
        SPLIT_PATTERN, text
    )


@pytest.mark.parametrize("plane", [0, 1, 2, 3, 14])
def test_split_matches_tiktoken_for_every_code_point(ranks, splitter, plane):
    code_points = (
        cp for cp in range(plane << 16, plane + 1 << 16) if not 0xD800 <= cp < 0xE000
    )
    text = "".join(f"a{char}1  {char}'s" for char in map(chr, code_points))
    ids = ranks.encode_pieces(pa.array(splitter.split(text), pa.binary())).flatten()
    assert ids.equals(pa.array(tiktoken_encoding().encode_ordinary(text), ids.type))


@settings(deadline=None)
@given(
    st.lists(
        st.text("aethné漢", min_size=1, max_size=70)
        | st.text("-=*", min_size=1, max_size=140),
        max_size=8,
    )
)
def test_merges_match_tiktoken_for_short_and_long_pieces(ranks, pieces):
    ids = ranks.encode_pieces(pa.array(pieces, pa.binary()))
    assert ids.to_pylist() == [
        tiktoken_encoding().encode_ordinary(piece) for piece in pieces
    ]


def test_rejects_unknown_token_ids_and_incomplete_vocabularies(ranks):
    for unknown_id in (-1, 50_256):
        with pytest.raises(InputError):
            ranks.decode(pa.array([[1, unknown_id]]))
    with pytest.raises(InputError):
        MergeRanks({b"a": 0})
