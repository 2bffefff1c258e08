"""Plan the bin packing of pieces into sequences using only a histogram of piece lengths.

The plan's size and cost depend on the sequence capacity, not on the number of pieces.
"""

from __future__ import annotations

import bisect
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

_MAX_PIECES_PER_COMPLEMENT = 3


class Pattern(NamedTuple):
    """A combination of piece `lengths` shared by `repeats` sequences."""

    lengths: tuple[int, ...]
    repeats: int


def plan_sequences(counts: Mapping[int, int], capacity: int) -> list[Pattern]:
    """Greedily pack `counts`, the number of pieces by length, aiming for the fewest sequences.

    Start a sequence with the longest remaining piece, then look up one, two or three pieces whose
    lengths sum exactly to the remaining capacity. If there are none, add the longest piece that
    fits and retry. Repeat each full pattern while enough pieces remain. Pieces with no exact fit
    are packed last using best-fit decreasing.
    """
    inventory = _PieceInventory(counts, capacity)
    full_patterns = []
    leftovers = []
    for longest in range(capacity, 0, -1):
        while inventory.counts[longest]:
            lengths = _find_exact_fit(inventory, longest, capacity)
            pattern = Pattern(
                lengths or (longest,), inventory.repeats(lengths or (longest,))
            )
            inventory.take(pattern)
            (full_patterns if lengths else leftovers).append(pattern)
    return full_patterns + _best_fit(leftovers, capacity)


class _PieceInventory:
    """Remaining piece counts by length, with an index of the sums those lengths can form."""

    def __init__(self, counts: Mapping[int, int], capacity: int) -> None:
        self.counts = [counts.get(length, 0) for length in range(capacity + 1)]
        # _ways[n][total]: number of ordered n-tuples of available lengths that sum to total.
        self._ways = np.zeros((_MAX_PIECES_PER_COMPLEMENT + 1, capacity + 1), np.int64)
        self._ways[0, 0] = 1
        for length in np.flatnonzero(self.counts):
            self._index(length, 1)

    def repeats(self, lengths: tuple[int, ...]) -> int:
        """Return how many times the remaining pieces can form this combination of lengths."""
        return min(
            self.counts[length] // count for length, count in Counter(lengths).items()
        )

    def take(self, pattern: Pattern) -> None:
        """Remove a pattern's pieces from the inventory."""
        for length in pattern.lengths:
            self.counts[length] -= pattern.repeats
            if not self.counts[length]:
                self._index(length, -1)

    def completions(
        self, selected: tuple[int, ...], remaining: int, n_pieces: int
    ) -> Iterator[tuple]:
        """Yield extensions of `selected` by `n_pieces` available lengths that sum to `remaining`.

        Combinations of similar lengths come first, saving short pieces for the gaps that need them.
        """
        if not n_pieces:
            yield selected
        elif self._ways[n_pieces, remaining]:
            min_length = -(-remaining // n_pieces)
            complement_ways = self._ways[n_pieces - 1, : remaining - min_length + 1][
                ::-1
            ]
            for length in (
                min_length
                + np.flatnonzero(
                    self._ways[1, min_length : remaining + 1] * complement_ways
                )
            ).tolist():
                if self.counts[length] > selected.count(length):
                    yield from self.completions(
                        (*selected, length), remaining - length, n_pieces - 1
                    )

    def longest_within(self, selected: tuple[int, ...], remaining: int) -> int:
        """Return the largest length up to `remaining` still available after `selected`, or 0."""
        lengths = np.flatnonzero(self._ways[1, : remaining + 1])[::-1].tolist()
        return next(
            (
                length
                for length in lengths
                if self.counts[length] > selected.count(length)
            ),
            0,
        )

    def _index(self, length: int, sign: int) -> None:
        """Add (`sign` 1) or remove (`sign` -1) a length in the sum index via the binomial theorem."""
        size = self._ways.shape[1]
        for n_pieces, coefficients in ((3, (3, 3, 1)), (2, (2, 1)), (1, (1,))):
            for power, coefficient in enumerate(coefficients, 1):
                if (shift := power * length) < size:
                    complement_ways = self._ways[n_pieces - power, : size - shift]
                    self._ways[n_pieces, shift:] += (
                        coefficient * sign**power * complement_ways
                    )


def _find_exact_fit(
    inventory: _PieceInventory, first_length: int, capacity: int
) -> tuple[int, ...] | None:
    selected = (first_length,)
    while remaining := capacity - sum(selected):
        for n_pieces in range(1, _MAX_PIECES_PER_COMPLEMENT + 1):
            for lengths in inventory.completions(selected, remaining, n_pieces):
                return lengths
        if not (length := inventory.longest_within(selected, remaining)):
            return None
        selected += (length,)
    return selected


def _best_fit(longest_first: list[Pattern], capacity: int) -> list[Pattern]:
    def get_free_space(pattern: Pattern) -> int:
        return capacity - sum(pattern.lengths)

    patterns: list[Pattern] = []
    for (length,), count in longest_first:
        while count:
            best_idx = bisect.bisect_left(patterns, length, key=get_free_space)
            target = (
                patterns.pop(best_idx)
                if best_idx < len(patterns)
                else Pattern((), count)
            )
            per_sequence = min(get_free_space(target) // length, count)
            repeats = min(target.repeats, count // per_sequence)
            count -= per_sequence * repeats
            bisect.insort(
                patterns,
                Pattern(target.lengths + (length,) * per_sequence, repeats),
                key=get_free_space,
            )
            if target.lengths and target.repeats > repeats:
                bisect.insort(
                    patterns,
                    Pattern(target.lengths, target.repeats - repeats),
                    key=get_free_space,
                )
    return patterns
