"""Exact Jaccard similarity join of two blocks of sets, using a dual traversal of their signature trees.

Each node stores the bitwise OR of its sets' token bitmaps and the range of their sizes. The bits that two nodes
have in common bound the token overlap of any pair of sets below them, so the traversal prunes every node pair
whose maximum possible overlap is too small for its smallest sets.
"""

from collections.abc import Sequence
from fractions import Fraction
from typing import NamedTuple

import numpy as np

FANOUT = 8
BITMAP_BITS = 1 << 28
WORDS_PER_BATCH = 1 << 18


class Level(NamedTuple):
    """The nodes at one tree level. ``hidden`` is the most tokens lost to bit collisions in any set below a node."""

    bitmaps: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray
    hidden: np.ndarray

    def parents(self) -> "Level":
        """Build the parent level by merging each group of `FANOUT` adjacent nodes."""
        starts = np.arange(0, len(self.bitmaps), FANOUT)
        reducers = (np.bitwise_or, np.minimum, np.maximum, np.maximum)
        return Level(
            *(
                reducer.reduceat(values, starts)
                for reducer, values in zip(reducers, self)
            )
        )


def find_similar_pairs(
    sets: Sequence[np.ndarray],
    left: np.ndarray,
    right: np.ndarray,
    candidate_mask: np.ndarray,
    threshold: Fraction,
    bitmap_bits: int = BITMAP_BITS,
) -> np.ndarray:
    """Return a mask of the ``left``/``right`` pairs in ``candidate_mask`` with Jaccard similarity >= ``threshold``.

    ``bitmap_bits`` is the total bit budget for the leaves. If every shared token gets its own bit, the leaf-level
    bound is the exact overlap. Otherwise tokens collide, and the remaining pairs are verified by set intersection.
    """
    leaves, is_exact = _build_leaves(sets, bitmap_bits)
    orders = [
        np.argsort(leaves.smallest[side], kind="stable") for side in (left, right)
    ]
    levels = [
        [
            Level(*(values[side[order]] for values in leaves))
            for side, order in zip((left, right), orders)
        ]
    ]
    while max(len(level.bitmaps) for level in levels[-1]) > FANOUT:
        levels.append([level.parents() for level in levels[-1]])

    pairs = np.argwhere(np.ones([len(level.bitmaps) for level in levels[-1]])).astype(
        np.int32
    )
    stack = [(len(levels) - 1, pairs)]
    match_mask = np.zeros_like(candidate_mask)
    batch_size = max(1, WORDS_PER_BATCH // max(FANOUT**2, leaves.bitmaps.shape[1]))
    while stack:
        height, pairs = stack.pop()
        if len(pairs) > batch_size:
            stack += [
                (height, pairs[start : start + batch_size])
                for start in range(0, len(pairs), batch_size)
            ]
        elif height:
            pairs = _filter_candidate_pairs(*levels[height], pairs, threshold)
            stack.append((height - 1, _expand_child_pairs(*levels[height - 1], pairs)))
        else:
            pairs = pairs[
                candidate_mask[orders[0][pairs[:, 0]], orders[1][pairs[:, 1]]]
            ]
            pairs = _filter_candidate_pairs(*levels[0], pairs, threshold)
            match_mask[orders[0][pairs[:, 0]], orders[1][pairs[:, 1]]] = True

    for row, column in () if is_exact else np.argwhere(match_mask):
        left_set = sets[left[row]]
        right_set = sets[right[column]]
        overlap = len(np.intersect1d(left_set, right_set, assume_unique=True))
        match_mask[row, column] = overlap >= threshold * (
            len(left_set) + len(right_set) - overlap
        )
    return match_mask


def _build_leaves(sets: Sequence[np.ndarray], bitmap_bits: int) -> tuple[Level, bool]:
    """Return one leaf per set, with bits for tokens shared with another set, and whether bits are collision-free."""
    tokens = np.concatenate(sets)
    tokens.sort()
    is_duplicate = tokens[1:] == tokens[:-1]
    is_duplicate[1:] &= ~is_duplicate[:-1]
    shared_tokens = np.append(tokens[1:][is_duplicate], np.iinfo(tokens.dtype).max)
    num_words = max(
        1, min(-(-len(shared_tokens) // 64), bitmap_bits // 64 // len(sets))
    )
    bitmaps = np.empty((len(sets), num_words), np.uint64)
    collisions = np.empty(len(sets), np.int64)
    for index, token_set in enumerate(sets):
        positions = np.searchsorted(shared_tokens, token_set)
        positions = positions[shared_tokens[positions] == token_set]
        bits = np.zeros(num_words * 64, bool)
        bits[positions % len(bits)] = True
        bitmaps[index], collisions[index] = np.packbits(bits).view(np.uint64), len(
            positions
        ) - np.count_nonzero(bits)
    sizes = np.array([len(token_set) for token_set in sets])
    return (
        Level(bitmaps, sizes, sizes, collisions),
        len(shared_tokens) <= num_words * 64,
    )


def _filter_candidate_pairs(
    left: Level, right: Level, pairs: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Keep the node pairs whose upper bound on Jaccard similarity meets the threshold."""
    left_idx, right_idx = pairs.T
    overlap = np.bitwise_count(left.bitmaps[left_idx] & right.bitmaps[right_idx]).sum(
        axis=1, dtype=np.int64
    )
    overlap += np.minimum(left.hidden[left_idx], right.hidden[right_idx])
    overlap = np.minimum(
        overlap, np.minimum(left.largest[left_idx], right.largest[right_idx])
    )
    union = (
        np.maximum(left.smallest[left_idx], overlap)
        + np.maximum(right.smallest[right_idx], overlap)
        - overlap
    )
    return pairs[overlap * threshold.denominator >= union * threshold.numerator]


def _expand_child_pairs(
    left: Level, right: Level, parent_pairs: np.ndarray
) -> np.ndarray:
    """Expand ``parent_pairs`` into all pairs of their children in the given levels."""
    child_offsets = np.indices((FANOUT, FANOUT), np.int32).reshape(2, -1).T
    children = (parent_pairs[:, None] * FANOUT + child_offsets).reshape(-1, 2)
    return children[
        (children[:, 0] < len(left.bitmaps)) & (children[:, 1] < len(right.bitmaps))
    ]
