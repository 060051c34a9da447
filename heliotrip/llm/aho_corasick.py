"""An Aho-Corasick automaton over integer word IDs, stored in three flat arrays.

One 16-byte state per word rather than per character keeps the automaton for a large benchmark small enough to share.
States are numbered in breadth-first order, so edges are sorted by (state, symbol) and edge n leads to state n + 1.

Aho and Corasick, "Efficient String Matching: An Aid to Bibliographic Search", CACM 1975.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np

from heliotrip.llm.arrays import ranges

# Long runs of in-vocabulary words are split into lanes of this size for a vectorised scan.
_WORDS_PER_LANE = 128
_ROOT_STATE = 0


class Automaton:
    """Finds all matches of all patterns in one pass, including overlapping and nested matches."""

    def __init__(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> None:
        """Build the automaton. Patterns are non-empty slices of `symbols`, given by `starts` and `lengths`."""
        self._longest = int(lengths.max(initial=1))
        self._shortest = int(lengths.min(initial=self._longest))
        # The terminal state of each pattern. Duplicate patterns share a state.
        self.pattern_states = np.zeros(len(starts), np.int64)
        level_edges, level_offsets = [], [0, 1]
        for depth in range(self._longest):
            active = lengths > depth
            edges = self.pattern_states[active] << 32 | symbols[starts[active] + depth]
            edges, edge_indices = np.unique(edges, return_inverse=True)
            self.pattern_states[active] = level_offsets[-1] + edge_indices
            level_edges.append(edges)
            level_offsets.append(level_offsets[-1] + len(edges))
        self._edges = np.concatenate([*level_edges, [np.iinfo(np.int64).max]])
        self._level_ends = np.array(level_offsets[1:])
        del level_edges

        # A state's failure link is its longest proper suffix in the trie; its output is the longest pattern ending there.
        self._fallbacks = np.zeros(level_offsets[-1], np.int32)
        self._outputs = np.zeros(level_offsets[-1], np.int32)
        self._outputs[self.pattern_states] = self.pattern_states
        for start, end in pairwise(level_offsets[2:]):
            edges = self._edges[start - 1 : end - 1]
            failure_links = self._fallbacks[start:end] = self._step(
                self._fallbacks[edges >> 32], edges & 0xFFFFFFFF
            )
            direct_outputs = self._outputs[start:end]
            self._outputs[start:end] = np.where(
                direct_outputs != _ROOT_STATE,
                direct_outputs,
                self._outputs[failure_links],
            )

    def depths(self, states: np.ndarray) -> np.ndarray:
        """Return each state's trie depth, which is the number of symbols in its prefix."""
        return np.searchsorted(self._level_ends, states, "right")

    def scan(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the inclusive end position and terminal state of each match. Negative symbols never match."""
        outputs = self._outputs[self._states(symbols)]
        ends = np.flatnonzero(outputs)
        matches = [(ends, outputs[ends])]
        while len(matches[-1][0]):
            ends, states = matches[-1]
            suffix_outputs = self._outputs[self._fallbacks[states]]
            matches.append(
                (
                    ends[suffix_outputs != _ROOT_STATE],
                    suffix_outputs[suffix_outputs != _ROOT_STATE],
                )
            )
        ends, states = zip(*matches)
        return np.concatenate(ends), np.concatenate(states)

    def _states(self, symbols: np.ndarray) -> np.ndarray:
        """Return the state after each symbol.

        Out-of-vocabulary words reset to the root, so the runs between them are independent and advance in lockstep.
        A lane inside a run looks back by the maximum pattern length, since no state depends on earlier symbols.
        """
        starts, ends = (
            np.flatnonzero(np.diff(symbols >= 0, prepend=False, append=False))
            .reshape(-1, 2)
            .T
        )
        n_lanes = np.where(
            ends - starts >= self._shortest, -(-(ends - starts) // _WORDS_PER_LANE), 0
        )
        lane_starts = np.repeat(starts, n_lanes) + _WORDS_PER_LANE * ranges(
            np.zeros_like(starts), n_lanes
        )
        pos = np.maximum(lane_starts - self._longest + 1, np.repeat(starts, n_lanes))
        lane_ends = np.minimum(lane_starts + _WORDS_PER_LANE, np.repeat(ends, n_lanes))

        state_by_pos = np.zeros(len(symbols), np.int32)
        states = np.zeros(len(pos), np.int64)
        while len(pos):
            states = self._step(states, symbols[pos])
            state_by_pos[pos[pos >= lane_starts]] = states[pos >= lane_starts]
            active = pos + 1 < lane_ends
            states = states[active]
            pos = pos[active] + 1
            lane_starts = lane_starts[active]
            lane_ends = lane_ends[active]
        return state_by_pos

    def _step(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Advance each state by its symbol, following failure links until an edge matches or the root has no match."""
        next_states = np.zeros(len(states), np.int64)
        pending = np.arange(len(states))
        while len(pending):
            edge_keys = states.astype(np.int64) << 32 | symbols[pending]
            edge_indices = np.searchsorted(self._edges, edge_keys)
            has_edge = self._edges[edge_indices] == edge_keys
            next_states[pending[has_edge]] = edge_indices[has_edge] + 1
            retry = ~has_edge & (states != _ROOT_STATE)
            pending = pending[retry]
            states = self._fallbacks[states[retry]]
        return next_states
