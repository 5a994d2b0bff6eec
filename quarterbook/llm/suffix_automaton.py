"""A generalised suffix automaton (Blumer et al., 1985) over the words of benchmark items.

The automaton consumes a text word by word and tracks the longest suffix that occurs in any item.
A window is an n-gram of an item with the minimum length that counts as contamination.
"""

from array import array
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa


class BenchmarkItem(NamedTuple):
    """A benchmark item. Matching any ``window`` consecutive ``words`` counts as contamination."""

    item_id: str | None
    words: Sequence[str]
    window: int


class _StateBuilder:
    """Builds the automaton's states incrementally. State 0 represents the empty sequence."""

    def __init__(self, sequences: Iterable[Sequence[int]]):
        self.moves: list[dict[int, int]] = [{}]
        self.links = array("i", [-1])
        self.lengths = array("i", [0])
        for sequence in sequences:
            state = 0
            for word in sequence:
                state = self._extend(state, word)

    def _add(self, transitions: dict[int, int], suffix_link: int, length: int) -> int:
        self.moves.append(transitions)
        self.links.append(suffix_link)
        self.lengths.append(length)
        return len(self.moves) - 1

    def _successor(self, state: int, word: int) -> int:
        """Return the state whose longest sequence is that of ``state`` followed by ``word``.

        The transition's target is cloned if it also represents longer sequences.
        """
        target = self.moves[state][word]
        if self.lengths[target] == self.lengths[state] + 1:
            return target
        clone = self._add(
            dict(self.moves[target]), self.links[target], self.lengths[state] + 1
        )
        self.links[target] = clone
        while state >= 0 and self.moves[state].get(word) == target:
            self.moves[state][word] = clone
            state = self.links[state]
        return clone

    def _extend(self, state: int, word: int) -> int:
        if word in self.moves[state]:
            return self._successor(state, word)
        new_state = self._add({}, 0, self.lengths[state] + 1)
        while state >= 0 and word not in self.moves[state]:
            self.moves[state][word] = new_state
            state = self.links[state]
        if state >= 0:
            self.links[new_state] = self._successor(state, word)
        return new_state


class SuffixAutomaton:
    """A suffix automaton over ``items``, stored in compact flat arrays that are cheap to broadcast.

    A word's id is its index in ``vocabulary``. Window ``w`` has ``window_lengths[w]`` words and
    occurs in the items listed in ``window_items[w]``.
    """

    def __init__(self, items: Sequence[BenchmarkItem]):
        word_to_id: dict[str, int] = {}
        sequences = [
            [word_to_id.setdefault(w, len(word_to_id)) for w in item.words]
            for item in items
        ]
        self.vocabulary = pa.array(list(word_to_id), pa.string())
        bigrams = [
            first << 32 | second
            for words in sequences
            for first, second in pairwise(words)
        ]
        self._pairs = np.unique(np.array([*bigrams, np.iinfo(np.int64).max]))
        self._flatten(_StateBuilder(sequences))
        self._mark_windows(items, sequences)

    def _flatten(self, builder: _StateBuilder) -> None:
        self._links, self._lengths = builder.links, builder.lengths
        self._first_move = array("i", accumulate(map(len, builder.moves), initial=0))
        self._move_words = array(
            "i", (word for transitions in builder.moves for word in sorted(transitions))
        )
        self._move_targets = array(
            "i",
            (
                transitions[word]
                for transitions in builder.moves
                for word in sorted(transitions)
            ),
        )

    def _mark_windows(
        self, items: Sequence[BenchmarkItem], sequences: list[list[int]]
    ) -> None:
        """Build each state's linked list of windows that end its sequences, longest first."""
        item_ids_by_window = defaultdict(set)
        for item, sequence in zip(items, sequences):
            for state, length in self.longest_matches(sequence, at_most=item.window):
                if length == item.window:
                    item_ids_by_window[length, state].add(item.item_id)
        windows = sorted(item_ids_by_window)
        self.window_lengths = array("i", (length for length, _ in windows))
        non_null_item_ids = (
            sorted(item_ids_by_window[window] - {None}) for window in windows
        )
        self.window_items = pa.array(non_null_item_ids, pa.list_(pa.string()))
        windows_by_state = defaultdict(list)
        for window_id, (_, state) in enumerate(windows):
            windows_by_state[state].append(window_id)
        self._first_window = array("i", [-1]) * len(self._links)
        self._next_window = array("i", [-1]) * len(windows)
        for state in sorted(range(1, len(self._links)), key=self._lengths.__getitem__):
            head = self._first_window[self._links[state]]
            for window_id in windows_by_state.get(state, ()):
                self._next_window[window_id], head = head, window_id
            self._first_window[state] = head

    def longest_matches(
        self, words: Iterable[int], at_most: float = float("inf")
    ) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest match ending at each word.

        All words must be in the vocabulary.
        """
        links = self._links
        lengths = self._lengths
        transition_offsets = self._first_move
        state = length = 0
        for word in words:
            while True:
                end = transition_offsets[state + 1]
                transition = bisect_left(
                    self._move_words, word, transition_offsets[state], end
                )
                if transition < end and self._move_words[transition] == word:
                    break
                state = links[state]
                length = lengths[state]
            state = self._move_targets[transition]
            length = min(length + 1, at_most)
            if lengths[links[state]] >= length:
                state = links[state]
            yield state, length

    def _promising_runs(
        self, words: np.ndarray, bounds: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Return the candidate ranges to scan. A match cannot span a bigram that occurs in no item,
        so split at those bigrams and skip ranges shorter than the shortest window.
        """
        is_known = words >= 0
        bigram_ends = np.flatnonzero(is_known[:-1] & is_known[1:]) + 1
        bigrams = words[bigram_ends - 1] << 32 | words[bigram_ends]
        is_continuation = np.zeros(len(words) + 1, bool)
        is_continuation[bigram_ends] = (
            self._pairs[np.searchsorted(self._pairs, bigrams)] == bigrams
        )
        is_continuation[bounds] = False
        starts = np.flatnonzero(is_known & ~is_continuation[:-1])
        ends = np.flatnonzero(is_known & ~is_continuation[1:]) + 1
        is_long_enough = ends - starts >= min(self.window_lengths[:1], default=1)
        return zip(starts[is_long_enough].tolist(), ends[is_long_enough].tolist())

    def occurrences(self, words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return one row per window occurrence: its end offset, its window id and the length of the
        longest match ending there. Out-of-vocabulary words must be encoded as -1.
        """
        hits = array("q")
        for start, stop in self._promising_runs(words, bounds):
            matches = self.longest_matches(words[start:stop].tolist())
            for end, (state, length) in enumerate(matches, start + 1):
                window_id = self._first_window[state]
                while window_id >= 0:
                    if self.window_lengths[window_id] <= length:
                        hits.extend((end, window_id, length))
                    window_id = self._next_window[window_id]
        return np.array(hits, np.int64).reshape(-1, 3)
