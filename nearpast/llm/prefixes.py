"""Prefix-filter signatures built from token combinations (Wang et al., 2016).

Two similar sets must share a token in their prefixes, that is, among their rarest tokens. When
even those are frequent, single-token signatures generate too many candidate pairs. Frequent
tokens are therefore partitioned into groups, and only k-combinations within a group are used as
signatures. A group's first k - 1 prefix tokens then produce no signature, so the prefix is
extended by that many tokens.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from nearpast.llm.shingles import FIRST_COARSE_LEVEL, TOKEN_BITS
from nearpast.llm.support.arrays import concat_ranges, run_bounds, mix64

# Minimum frequency levels for combining tokens in pairs (32 documents) and triples (1,024).
_CLASS_LEVELS = (FIRST_COARSE_LEVEL, FIRST_COARSE_LEVEL + 5)
# Number of tokens that produce no signature: one per pair group plus two per triple group.
_LOST_PER_GROUP = 1 + 2


def compute_signatures(
    shared_tokens: np.ndarray, size: int, percent: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the signatures of a set of `size` tokens and a mask of the *indexed* ones.

    `shared_tokens` lists the tokens that may occur in other sets, rarest first. Two sets with at
    least `percent` similarity share a signature that is indexed for the smaller set.
    """
    own_scale = size.bit_length() - 1
    min_candidate_size = -(-percent * size // 100)
    signatures = []
    # The group count depends on set size, so each pair is matched at the scale of its smaller set.
    for scale in range(min_candidate_size.bit_length() - 1, own_scale + 1):
        n_groups = (_overlap(1 << scale, 1 << scale, percent) - 1) // _LOST_PER_GROUP
        probe_depth = (
            len(shared_tokens)
            + 1
            - _overlap(size, max(min_candidate_size, 1 << scale), percent)
        )
        index_depth = (
            len(shared_tokens) + 1 - _overlap(size, size, percent)
            if scale == own_scale
            else 0
        )
        for hashes, depths in _hash_combinations(shared_tokens, n_groups, probe_depth):
            signatures.append((hashes, depths <= index_depth))
    hashes, is_indexed = map(np.concatenate, zip(*signatures))
    order = np.lexsort((~is_indexed, hashes))
    unique_indices = order[run_bounds(hashes[order])[:-1]]
    return hashes[unique_indices].view(np.int64), is_indexed[unique_indices]


def _overlap(size: int, other_size: int, percent: int) -> int:
    """Return the minimum overlap that sets of these sizes need to reach `percent` similarity."""
    return -(-percent * (size + other_size) // (100 + percent))


def _hash_combinations(
    tokens: np.ndarray, n_groups: int, depth: int
) -> Iterator[tuple]:
    """Yield the combination hashes of the prefix up to `depth`, and the depth that completes each.

    A set that contains none of the prefix's combinations is missing at least `depth` of its tokens.
    """
    arity = 1 + np.searchsorted(_CLASS_LEVELS, tokens >> TOKEN_BITS, "right") * (
        n_groups > 0
    )
    group_ids = np.where(arity > 1, arity * n_groups + tokens % max(n_groups, 1), 0)
    order = np.argsort(group_ids, kind="stable")
    tokens = tokens[order].view(np.uint64)
    arity = arity[order]
    rank_in_group = concat_ranges(0, np.diff(run_bounds(group_ids[order])))
    completes_combination = rank_in_group + 1 >= arity

    indices = np.flatnonzero(completes_combination)[: max(depth, 0)]
    hashes = tokens[indices]
    depths = np.arange(1, len(indices) + 1)
    for length in range(1, len(_CLASS_LEVELS) + 2):
        is_complete = arity[indices] == length
        yield hashes[is_complete], depths[is_complete]
        if is_complete.all():
            return
        n_choices = rank_in_group[indices] * ~is_complete
        indices = concat_ranges(indices - n_choices, n_choices)
        hashes = mix64(hashes).repeat(n_choices) ^ tokens[indices]
        depths = depths.repeat(n_choices)
