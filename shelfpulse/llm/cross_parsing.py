"""Cross-parse texts into the longest phrases found in a sample, using its suffix automaton."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

# The byte that precedes each text in a stream. It ends a phrase and is not part of any phrase.
SEPARATOR = 0
_LANE_BYTES = 512
_WARMUP_BYTES = 64


class SuffixAutomaton(NamedTuple):
    """Suffix automaton transitions, fewer than three per sample byte. The initial state is 0."""

    sources: np.ndarray
    symbols: np.ndarray
    targets: np.ndarray

    @classmethod
    def of(cls, sample: bytes) -> SuffixAutomaton:
        """Build the automaton that accepts the substrings of ``sample`` (Blumer et al., 1985)."""
        transitions = [{}]
        suffix_links = [-1]
        lengths = [0]
        last = 0
        for symbol in sample:
            state, last = last, len(transitions)
            transitions.append({})
            suffix_links.append(0)
            lengths.append(lengths[state] + 1)
            while state >= 0 and symbol not in transitions[state]:
                transitions[state][symbol] = last
                state = suffix_links[state]
            if state < 0:
                continue
            suffix_links[last] = target = transitions[state][symbol]
            if lengths[target] > lengths[state] + 1:
                clone = len(transitions)
                transitions.append(dict(transitions[target]))
                suffix_links.append(suffix_links[target])
                lengths.append(lengths[state] + 1)
                suffix_links[target] = suffix_links[last] = clone
                while state >= 0 and transitions[state][symbol] == target:
                    transitions[state][symbol] = clone
                    state = suffix_links[state]
        triples = (
            (state, *edge)
            for state, outgoing in enumerate(transitions)
            for edge in outgoing.items()
        )
        return cls(*np.fromiter(triples, np.dtype((np.int32, 3))).T)

    def parser(self) -> tuple[np.ndarray, np.ndarray]:
        """Return a byte-to-column mapping and a flattened transition table.

        A missing transition starts the next phrase. Each entry is twice the offset of the next
        state's row, plus one if a phrase starts.
        """
        alphabet = np.flatnonzero(np.bincount(self.symbols))
        width = len(alphabet) + 2
        columns = np.ones(256, np.int32)
        columns[SEPARATOR] = 0
        columns[alphabet] = np.arange(2, width)

        is_initial = self.sources == 0
        restart_row = np.ones(width, np.int32)
        restart_row[0] = 0
        restart_row[columns[self.symbols[is_initial]]] += (
            2 * width * self.targets[is_initial]
        )
        table = np.tile(restart_row, self.targets.max(initial=0) + 1)
        table[self.sources * width + columns[self.symbols]] = (
            2 * width * self.targets + is_initial
        )
        return columns, table


class LaneBatch:
    """Texts packed into equal-length lanes for vectorized parsing, one byte per lane per step."""

    def __init__(self, data: np.ndarray):
        self.starts = np.flatnonzero(data == SEPARATOR)
        self.lengths = np.diff(self.starts, append=len(data)) - 1
        padded = np.pad(data, (0, -len(data) % _LANE_BYTES), constant_values=SEPARATOR)
        self._lanes = np.ascontiguousarray(padded.reshape(-1, _LANE_BYTES).T)

    def phrase_counts(self, automaton: SuffixAutomaton) -> np.ndarray:
        """Count the longest-match phrases in each text. An unknown byte counts as one phrase.

        Each lane's start state is predicted from the end of the previous lane. Mispredicted lanes
        are reparsed in batches as long as each pass halves their number. The rest contain periodic
        text, where each lane depends on all earlier ones, and are reparsed sequentially. The counts
        therefore match a sequential parse, and the running time is linear.
        """
        parser, lanes = automaton.parser(), self._lanes
        start_states = np.zeros(lanes.shape[1], np.int32)
        start_states[1:], _ = _parse_lanes(
            *parser, lanes[-_WARMUP_BYTES:, :-1], start_states[1:]
        )
        end_states, phrase_starts = _parse_lanes(*parser, lanes, start_states)
        max_lanes = len(start_states)
        while (
            0
            < len(
                mispredicted := np.flatnonzero(start_states[1:] != end_states[:-1]) + 1
            )
            <= max_lanes
        ):
            start_states[mispredicted], max_lanes = (
                end_states[mispredicted - 1],
                len(mispredicted) // 2,
            )
            end_states[mispredicted], phrase_starts[:, mispredicted] = _parse_lanes(
                *parser, lanes[:, mispredicted], start_states[mispredicted]
            )
        for lane in mispredicted.tolist():
            while (
                lane < len(start_states) and start_states[lane] != end_states[lane - 1]
            ):
                start_states[lane] = end_states[lane - 1]
                end_states[lane], phrase_starts[:, lane] = _parse_single_lane(
                    *parser, lanes[:, lane], int(start_states[lane])
                )
                lane += 1
        return np.add.reduceat(phrase_starts.T.ravel(), self.starts, dtype=np.int32)


def _parse_lanes(
    columns: np.ndarray, table: np.ndarray, lanes: np.ndarray, states: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    phrase_starts = np.empty(lanes.shape, np.uint8)
    for step, symbols in enumerate(lanes):
        entries = table.take(states + columns.take(symbols))
        phrase_starts[step] = entries & 1
        states = entries >> 1
    return states, phrase_starts


def _parse_single_lane(
    columns: np.ndarray, table: np.ndarray, lane: np.ndarray, state: int
) -> tuple[int, list[int]]:
    """Parse one lane like :func:`_parse_lanes`, without the overhead of array operations."""
    transitions, phrase_starts = table.data, []
    for column in columns.take(lane).tolist():
        entry = transitions[state + column]
        phrase_starts.append(entry & 1)
        state = entry >> 1
    return state, phrase_starts
