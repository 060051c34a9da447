"""Encode texts as token ids using the `tokenizers` library."""

from __future__ import annotations

import json
import os
import string
from functools import cached_property

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from heliotrip.llm.arrays import (
    lengths_to_offsets,
    pack_bytes,
    pack_lists,
    unpack_bytes,
)
from heliotrip.llm.piece_cache import PieceCache

# Bytes that can start a whitespace character in UTF-8.
_IS_WHITESPACE_LEAD_BYTE = np.isin(
    np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
)
_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))
_IS_PUNCTUATION = np.isin(np.arange(256), list(string.punctuation.encode()))
_CHUNKS_PER_TEXT = 256
_TEXTS_PER_CALL = 32


class TextEncoder:
    """Produces the same ids as `tokenizers`. Special tokens are not added, and any in the input count as plain text.

    With a byte-level vocabulary there is always a token boundary before a word's leading space, and between a letter
    and following punctuation. Texts are split there, and the chunks are cached so each distinct one is encoded once.
    """

    def __init__(self, tokenizer_json: str) -> None:
        """Initialise the encoder from the contents of a tokenizer JSON file."""
        vocabulary = Tokenizer.from_str(tokenizer_json).get_vocab()
        self.n_ids = max(vocabulary.values()) + 1
        self._definition = tokenizer_json
        self._splits_at_words = _splits_at_words(json.loads(tokenizer_json), vocabulary)
        self._token_bytes = np.zeros(self.n_ids, np.int32)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._cache = PieceCache()

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each text. Nulls produce no ids, and invalid UTF-8 is replaced with U+FFFD."""
        data, offsets = unpack_bytes(_as_valid_utf8(texts))
        if not self._splits_at_words:
            return self._encode_each(pack_bytes(data, offsets))
        is_boundary = _flag_word_starts(data)
        before_punctuation = np.flatnonzero(_IS_PUNCTUATION[data[1:]])
        is_boundary[before_punctuation[_IS_LETTER[data[before_punctuation]]] + 1] = (
            is_boundary[offsets]
        ) = True
        boundaries = np.flatnonzero(is_boundary)
        return self._cache.encode(
            pack_bytes(data, boundaries),
            np.searchsorted(boundaries, offsets),
            self._encode_pieces,
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _encode_pieces(self, chunks: pa.Array) -> pa.Array:
        """Encode concatenated chunks to amortise the per-text overhead, then split the ids by byte length."""
        data, offsets = unpack_bytes(chunks)
        is_run_start = ~_flag_word_starts(data)[offsets]
        is_run_start[::_CHUNKS_PER_TEXT] = True
        ids = self._encode_each(
            pack_bytes(data, offsets[is_run_start])
        ).values.to_numpy()
        return pack_lists(
            ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)
        )

    def _encode_each(self, texts: pa.Array) -> pa.Array:
        id_batches = [pa.array([], pa.list_(pa.int32()))]
        for start in range(0, len(texts), _TEXTS_PER_CALL):
            strings = texts.slice(start, _TEXTS_PER_CALL).cast(pa.string()).to_pylist()
            encodings = self._tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
            id_batches.append(
                pa.array([encoding.ids for encoding in encodings], id_batches[0].type)
            )
        return pa.concat_arrays(id_batches)


def _as_valid_utf8(texts: pa.Array) -> pa.Array:
    raw = texts.cast(pa.binary()).fill_null(b"").to_pylist()
    return pa.array([text.decode(errors="replace") for text in raw], pa.string())


def _flag_word_starts(data: np.ndarray) -> np.ndarray:
    """Return a mask of length `len(data) + 1` marking each space that is followed by non-whitespace."""
    is_word_start = np.zeros(len(data) + 1, bool)
    spaces = np.flatnonzero(data[:-1] == ord(" "))
    is_word_start[spaces[~_IS_WHITESPACE_LEAD_BYTE[data[spaces + 1]]]] = True
    return is_word_start


def _splits_at_words(config: dict, vocabulary: dict[str, int]) -> bool:
    """Return whether text is split only by the byte-level regex and the tokens reproduce its bytes exactly."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and config.get("normalizer") is None
        and set(ByteLevel.alphabet()) <= vocabulary.keys()
        and not any(
            map(
                config["model"].get,
                ("continuing_subword_prefix", "end_of_word_suffix", "dropout"),
            )
        )
        and all(token["special"] for token in config.get("added_tokens", []))
    )
