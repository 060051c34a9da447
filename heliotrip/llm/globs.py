"""Multi-pattern glob matching with a bit-parallel Shift-And automaton.

In a pattern, `?` matches any single character except `/`, `*` matches zero or more such characters, `**` matches any
sequence including `/`, and a backslash escapes the next character. A pattern must match the whole string.

Each pattern has a start bit plus one bit per character it consumes. The bits of all patterns are packed contiguously
into 64-bit words. A star is a self-loop on the preceding bit. Each input character advances all patterns at once:

    state = (state << 1) & enters[character]  |  state & loops[character]
"""

from __future__ import annotations

import re
from collections.abc import Sequence

import numpy as np

from heliotrip.llm.arrays import lengths_to_offsets

_TOKEN_PATTERN = re.compile(r"\\.|\*+|.", re.DOTALL)
# Maximum state size per batch of strings, in 64-bit words. A batch always holds at least one string.
_STATE_WORDS = 1 << 18


def escape(literal: str) -> str:
    """Escape glob metacharacters so that the pattern matches only the literal text."""
    return re.sub(r"[\\*?]", r"\\\g<0>", literal)


class GlobSet:
    """A compiled set of glob patterns, in order of precedence."""

    def __init__(self, patterns: Sequence[str]) -> None:
        tokenised = [_TOKEN_PATTERN.findall(pattern) for pattern in patterns]
        offsets = lengths_to_offsets(
            np.array(
                [1 + sum(t[0] != "*" for t in tokens) for tokens in tokenised], np.int64
            )
        )
        # Characters that appear in no pattern share the last row of the masks.
        self._alphabet = np.array(
            [
                *sorted(
                    {ord(character) for character in "/".join(["", "", *patterns])}
                ),
                1 << 21,
            ]
        )
        char_to_row = {chr(code): row for row, code in enumerate(self._alphabet[:-1])}
        all_rows = slice(None)
        non_slash_rows = self._alphabet != ord("/")

        n_words = offsets[-1] // 64 + 1
        self._enters, self._loops = np.zeros(
            (2, len(self._alphabet), n_words), np.uint64
        )
        self._start, self._accepting = np.zeros((2, n_words), np.uint64)
        for bit, tokens in zip(offsets.tolist(), tokenised):
            _set_bit(self._start, ..., bit)
            for token in tokens:
                if token[0] == "*":
                    _set_bit(
                        self._loops, non_slash_rows if token == "*" else all_rows, bit
                    )
                else:
                    bit += 1
                    _set_bit(
                        self._enters,
                        non_slash_rows if token == "?" else char_to_row[token[-1]],
                        bit,
                    )
            _set_bit(self._accepting, ..., bit)
        self._last_bits = offsets[1:] - 1
        # Matching can stop early once a string's only active states are accepting states that loop on any character.
        self._unsettled = ~(self._accepting & self._loops[char_to_row["/"]])

    def first_match(self, strings: Sequence[str]) -> np.ndarray:
        """Return the index of the first matching pattern for each string, or -1 if none matches."""
        batch_size = max(_STATE_WORDS // len(self._start), 1)
        matches = np.full(len(strings), -1)
        for start in range(0, len(strings), batch_size):
            accepted = self._run(strings[start : start + batch_size]) & self._accepting
            word_idx = (accepted != 0).argmax(axis=1)
            bits = accepted[np.arange(len(word_idx)), word_idx]
            lowest_bit = 64 * word_idx + np.bitwise_count(~bits & (bits - 1))
            matches[start : start + batch_size] = np.where(
                bits != 0, np.searchsorted(self._last_bits, lowest_bit), -1
            )
        return matches

    def _run(self, strings: Sequence[str]) -> np.ndarray:
        code_points = np.frombuffer("".join(strings).encode("utf-32-le"), "<u4")
        rows = np.searchsorted(self._alphabet, code_points)
        rows[self._alphabet[rows] != code_points] = -1
        offsets = lengths_to_offsets(np.array([len(string) for string in strings]))

        final_state = np.tile(self._start, (len(strings), 1))
        string_ids = np.arange(len(strings))
        positions = offsets[:-1]
        state = final_state.copy()
        while len(string_ids):
            is_active = (positions < offsets[string_ids + 1]) & (
                state & self._unsettled
            ).any(axis=1)
            if not is_active.all():
                final_state[string_ids[~is_active]] = state[~is_active]
                string_ids = string_ids[is_active]
                positions = positions[is_active]
                state = state[is_active]
            shifted = state << 1
            shifted[:, 1:] |= state[:, :-1] >> 63
            state = (
                shifted & self._enters[rows[positions]]
                | state & self._loops[rows[positions]]
            )
            positions = positions + 1
        return final_state


def _set_bit(masks: np.ndarray, rows: object, bit: int) -> None:
    masks[rows, bit // 64] |= np.uint64(1 << bit % 64)
