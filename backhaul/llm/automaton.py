"""An Aho-Corasick automaton over word ids, stored in flat arrays (Aho and Corasick, 1975).

A character-level trie needs several kilobytes per ten-word pattern. A word-level trie needs `STATE_BYTES` per
word, so an entire benchmark suite fits in one automaton.
"""

import numpy as np

STATE_BYTES = 16

# The input is split into lanes of this many symbols, which are scanned in lockstep.
_LANE_SIZE = 128
_SYMBOL_BITS = 32
_NO_EDGE = np.iinfo(np.int64).max


class Automaton:
    """Finds all occurrences of the patterns `symbols[start : start + length]`, whose symbols must be positive.

    State 0 is the root. The others are numbered breadth-first, so `edges`, which packs each state's parent and
    symbol, is sorted, and edge `i` leads to state `i + 1`. The accepting state of pattern `p` is `ends[p]`.
    """

    def __init__(self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray):
        self.longest = int(lengths.max(initial=1))
        self.edges = np.array([_NO_EDGE])
        self.fallback = np.zeros(1, np.int32)
        self.ends = np.zeros(len(starts), np.int64)
        self.level_starts = []
        # Output links: the nearest accepting state along the failure links, including the state itself, or 0 if none.
        self.output = np.zeros(1, np.int32)
        for depth in range(self.longest):
            active = np.flatnonzero(lengths > depth)
            level_start = len(self.fallback)
            edge_keys = (
                self.ends[active] << _SYMBOL_BITS | symbols[starts[active] + depth]
            )
            edges, edge_indices = np.unique(edge_keys, return_inverse=True)
            self.ends[active] = level_start + edge_indices
            failure_links = self._advance(
                self.fallback[edges >> _SYMBOL_BITS], edges % 2**_SYMBOL_BITS
            )
            output_links = self.output[failure_links]
            accepting = edge_indices[lengths[active] == depth + 1]
            output_links[accepting] = level_start + accepting
            self.edges = np.concatenate((self.edges[:-1], edges, [_NO_EDGE]))
            self.fallback, self.output = np.append(
                self.fallback, failure_links
            ), np.append(self.output, output_links)
            self.level_starts.append(level_start)

    def _advance(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Return the next state for each state and symbol, following failure links until an edge matches."""
        next_states = np.zeros(len(states), np.int32)
        pending = np.flatnonzero(symbols)
        states = states[pending]
        while len(pending):
            edge_keys = states.astype(np.int64) << _SYMBOL_BITS | symbols[pending]
            edge_indices = np.searchsorted(self.edges, edge_keys)
            has_edge = self.edges[edge_indices] == edge_keys
            next_states[pending[has_edge]] = edge_indices[has_edge] + 1
            needs_fallback = ~has_edge & (states > 0)
            pending = pending[needs_fallback]
            states = self.fallback[states[needs_fallback]]
        return next_states

    def _states(self, text: np.ndarray) -> np.ndarray:
        """Return the state after each symbol. It depends on at most `longest` symbols, which the lane overlap covers."""
        overlap = self.longest - 1
        num_lanes = -(-len(text) // _LANE_SIZE)
        padded = np.pad(text, (overlap, num_lanes * _LANE_SIZE - len(text)))
        states_by_step = [np.zeros(num_lanes, np.int32)]
        for step in range(overlap + _LANE_SIZE):
            states_by_step.append(
                self._advance(states_by_step[-1], padded[step::_LANE_SIZE][:num_lanes])
            )
        return np.stack(states_by_step[-_LANE_SIZE:], axis=1).ravel()[: len(text)]

    def matches(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, stop and accepting state of every match. Symbol 0 represents out-of-vocabulary words."""
        states = self.output[self._states(text)]
        stops = np.arange(1, len(text) + 1)
        results = []
        while not results or len(stops):
            stops = stops[states > 0]
            states = states[states > 0]
            results.append((stops, states))
            states = self.output[self.fallback[states]]
        stops, states = map(np.concatenate, zip(*results))
        return (
            stops - np.searchsorted(self.level_starts, states, side="right"),
            stops,
            states,
        )
