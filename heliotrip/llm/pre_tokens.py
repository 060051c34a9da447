"""Split text into pre-tokens, whose boundaries BPE tokens never cross.

Regex engines use different Unicode versions and disagree on whether thousands of recent characters are letters or
numbers. Token ids must match between training and inference, so the character classes are taken from `tiktoken`.
"""

from __future__ import annotations

import re
import sys

import numpy as np
import tiktoken

# The pre-tokenisation pattern for GPT-2 style vocabularies, with placeholders for its three character classes.
_PATTERN_TEMPLATE = (
    "'s|'t|'re|'ve|'m|'ll|'d| ?[{L}]+| ?[{N}]+| ?[^{S}{L}{N}]+|[{S}]+(?![^{S}])|[{S}]+"
)
_CHARACTER_CLASSES = {"L": r"\p{L}", "N": r"\p{N}", "S": r"\s"}

_BMP_SIZE = 0x10000
_NON_BMP_PATTERN = re.compile(f"[{chr(_BMP_SIZE)}-{chr(sys.maxunicode)}]")


class PreTokeniser:
    """A regex pre-tokeniser that uses explicit code point ranges, so every executor splits text identically."""

    def __init__(self) -> None:
        code_points = {
            name: _get_code_points(character_class)
            for name, character_class in _CHARACTER_CLASSES.items()
        }
        self._full = _compile_pattern(code_points)
        # `re` uses a lookup table for the BMP but scans other ranges linearly, so most texts use a BMP-only pattern.
        self._basic = _compile_pattern(
            {name: points[points < _BMP_SIZE] for name, points in code_points.items()}
        )

    def pattern_for(self, text: str) -> re.Pattern[str]:
        """Return a pattern whose successive matches are the pre-tokens of `text`."""
        return (
            self._basic
            if text.isascii() or not _NON_BMP_PATTERN.search(text)
            else self._full
        )

    def split(self, text: str) -> list[str]:
        """Split `text` into pre-tokens that concatenate back to the original."""
        return self.pattern_for(text).findall(text)


def _get_code_points(character_class: str) -> np.ndarray:
    """Return a class's sorted code points by encoding all characters with a tokeniser that matches only that class."""
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", errors="ignore")
    )
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    encoding = tiktoken.Encoding(
        "class", pat_str=character_class, mergeable_ranks=byte_ranks, special_tokens={}
    )
    return np.frombuffer(
        bytes(encoding.encode_ordinary(all_chars)).decode().encode("utf-32-le"), "<u4"
    )


def _compile_pattern(code_points: dict[str, np.ndarray]) -> re.Pattern[str]:
    return re.compile(
        _PATTERN_TEMPLATE.format_map(
            {name: _to_regex_ranges(points) for name, points in code_points.items()}
        )
    )


def _to_regex_ranges(code_points: np.ndarray) -> str:
    runs = np.split(code_points, np.flatnonzero(np.diff(code_points) > 1) + 1)
    return "".join(rf"\U{run[0]:08x}-\U{run[-1]:08x}" for run in runs)
