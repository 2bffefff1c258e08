"""Find all text regions that share enough words with a query text, with no false negatives.

Uses prefix filtering: a region that contains `k` of a query's `n` words must contain at least `m`
of its `n - k + m` rarest words, so only rare words are looked up. Word frequencies affect only the
number of false positives, never recall.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

from nearpast.llm.latent import STRIP
from nearpast.llm.support import arrays
from nearpast.llm.support.texts import Words

# Raise `m` up to _MAX_HITS, using words whose chance of occurring in a region is below _MAX_CHANCE.
_MAX_HITS, _MAX_CHANCE = 8, 0.5
_FILTER_BITS, _PLACES_BITS = 22, 19
_WORDS_PER_BATCH = 1 << 13
_COUNT_BATCH_SIZE = 1 << 14


class OverlapIndex:
    """An inverted index of the rare words and word n-grams in a set of query texts.

    Args:
        frequency: approximate relative frequency of each word in `query_words`.
        shared: per query, the number of its words a region must contain; 0 skips the query.
        ngram_size: number of consecutive query words that also qualifies a region.
        before, after: per query, how many words a region extends before and after its start.
    """

    def __init__(
        self,
        query_words: Words,
        frequency: np.ndarray,
        shared: np.ndarray,
        ngram_size: int,
        before: np.ndarray,
        after: np.ndarray,
    ) -> None:
        self._quoted = ngram_size
        self._before = before
        self._after = after
        lengths = np.diff(query_words.bounds)
        query_idx = arrays.parent_indices(lengths)
        positions = arrays.concat_ranges(0, lengths)
        is_active = shared[query_idx] > 0

        by_frequency = np.lexsort((query_words.hashes, frequency, query_idx))
        min_hits = positions + 1 - (lengths - shared)[query_idx]
        is_rare = frequency[by_frequency] * (before + after)[query_idx] < _MAX_CHANCE
        is_indexed = is_active & ((min_hits <= 1) | (is_rare & (min_hits <= _MAX_HITS)))
        self._words = _Postings(
            query_words.hashes[by_frequency][is_indexed], query_idx[is_indexed]
        )
        self._hits = np.bincount(
            query_idx[is_indexed & (min_hits > 0)], minlength=len(lengths)
        )

        ngram_starts = np.flatnonzero(
            is_active & (positions + ngram_size <= lengths[query_idx])
        )
        self._quotes = _Postings(
            _hash_ngrams(query_words.hashes, ngram_size)[ngram_starts],
            query_idx[ngram_starts],
        )

        # Map each (query, word) hash to a bitmask of the word's positions. Positions wrap modulo 64.
        self._shared = shared
        self._shared_bits = shared - np.maximum(lengths - 64, 0)
        self._salts = arrays.mix64(np.arange(len(lengths), dtype=np.uint64))
        self._places = np.zeros(1 << _PLACES_BITS, np.uint64)
        slots = (query_words.hashes + self._salts[query_idx]) >> 64 - _PLACES_BITS
        np.bitwise_or.at(self._places, slots, 1 << (positions % 64).astype(np.uint64))

    def may_qualify(
        self,
        words: Words,
        text_idx: np.ndarray,
        query_idx: np.ndarray,
        start: np.ndarray,
    ) -> np.ndarray:
        """Return False for regions that cannot have enough total or consecutive query words."""
        lengths = np.diff(words.bounds)[text_idx]
        offsets = (start - self._before[query_idx]).clip(0, lengths)
        sizes = (start + self._after[query_idx]).clip(0, lengths) - offsets
        is_candidate = self._shared[query_idx] <= 1
        batch_bounds = arrays.run_bounds(
            arrays.sizes_to_bounds(sizes)[:-1] // _COUNT_BATCH_SIZE
        )
        for batch in (slice(*endpoints) for endpoints in pairwise(batch_bounds)):
            keys = words.hashes[
                arrays.concat_ranges(
                    words.bounds[text_idx[batch]] + offsets[batch], sizes[batch]
                )
            ]
            keys += self._salts[query_idx[batch]].repeat(sizes[batch])
            position_masks = self._places.take(
                (keys >> 64 - _PLACES_BITS).view(np.int64)
            )
            hit_cumsum = arrays.sizes_to_bounds(position_masks > 0)
            run_starts = np.flatnonzero(
                hit_cumsum[self._quoted :] - hit_cumsum[: -self._quoted] == self._quoted
            )
            bounds = arrays.sizes_to_bounds(sizes[batch])
            matched_bits = np.bitwise_or.reduceat(
                np.append(position_masks, np.uint64(0)), bounds[:-1]
            )
            is_candidate[batch] |= (
                np.bitwise_count(matched_bits) >= self._shared_bits[query_idx[batch]]
            )
            is_candidate[batch] |= np.diff(np.searchsorted(run_starts, bounds)) > 0
        return is_candidate

    def regions(self, words: Words) -> Iterator[tuple[int, int, int]]:
        """Yield (text index, query index, start) per candidate region. Starts are strip-aligned."""
        yield from self._regions(words, words.hashes, self._words, self._hits)
        ngram_hashes = _hash_ngrams(words.hashes, self._quoted)
        yield from self._regions(
            words, ngram_hashes, self._quotes, np.ones_like(self._hits)
        )

    def _regions(
        self, words: Words, keys: np.ndarray, postings: _Postings, min_hits: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        widths = self._before + self._after
        max_width = int(widths.max())
        batch_size = max(_WORDS_PER_BATCH, max_width)
        for offset in range(0, len(keys), batch_size):
            positions, query_idx = postings.look_up(
                keys[offset : offset + batch_size + max_width]
            )
            packed_hits = np.sort(query_idx << 32 | positions + offset)
            padded = np.append(packed_hits, np.full(_MAX_HITS, np.iinfo(np.int64).max))
            query_idx = packed_hits >> 32
            span = (
                padded[np.arange(len(packed_hits)) + min_hits[query_idx] - 1]
                - packed_hits
            )
            fits_region = span < widths[query_idx]
            query_idx = query_idx[fits_region]
            positions = packed_hits[fits_region] & 0xFFFFFFFF
            span = span[fits_region]

            text_idx = np.searchsorted(words.bounds, positions, "right") - 1
            positions -= words.bounds[text_idx]
            start_strip = (positions + span - self._after[query_idx]) // STRIP + 1
            end_strip = (positions + self._before[query_idx]) // STRIP + 1
            same_pair_idx = (
                np.flatnonzero(
                    (query_idx[1:] == query_idx[:-1]) & (text_idx[1:] == text_idx[:-1])
                )
                + 1
            )
            start_strip[same_pair_idx] = np.maximum(
                start_strip[same_pair_idx], end_strip[same_pair_idx - 1]
            )
            counts = np.maximum(end_strip - start_strip, 0)
            columns = (
                text_idx.repeat(counts),
                query_idx.repeat(counts),
                STRIP * arrays.concat_ranges(start_strip, counts),
            )
            is_candidate = self.may_qualify(words, *columns)
            yield from zip(*(column[is_candidate].tolist() for column in columns))


class _Postings:
    """Posting lists that map each 64-bit key to the distinct texts containing it."""

    def __init__(self, keys: np.ndarray, text_idx: np.ndarray) -> None:
        pairs = np.unique(np.column_stack([keys, text_idx.astype(np.uint64)]), axis=0)
        self._bounds = arrays.run_bounds(pairs[:, 0])
        self._keys = pairs[self._bounds[:-1], 0]
        self._owners = pairs[:, 1].astype(np.int64)
        self._filter = np.zeros(1 << _FILTER_BITS, bool)
        self._filter[self._keys >> 64 - _FILTER_BITS] = True

    def look_up(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return all matches as parallel arrays of positions in `keys` and text indices."""
        positions = np.flatnonzero(
            self._filter.take((keys >> 64 - _FILTER_BITS).view(np.int64))
        )
        key_idx = arrays.find_in_sorted(self._keys, keys[positions])
        positions = positions[key_idx >= 0]
        key_idx = key_idx[key_idx >= 0]
        counts = self._bounds[key_idx + 1] - self._bounds[key_idx]
        return (
            positions.repeat(counts),
            self._owners[arrays.concat_ranges(self._bounds[key_idx], counts)],
        )


def _hash_ngrams(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Return a rolling hash for each window of `ngram_size` consecutive words."""
    prefix_sums = np.cumsum(np.append(np.uint64(0), hashes))
    return prefix_sums[ngram_size:] - prefix_sums[:-ngram_size]
