"""Align two word sequences with the patience diff algorithm."""

from bisect import bisect_left
from collections import Counter
from collections.abc import Hashable, Sequence

Pair = tuple[int, int]


def align(text: Sequence[Hashable], template: Sequence[Hashable]) -> list[Pair]:
    """Return the index pairs of matching words, ascending in both sequences.

    Words that occur exactly once in each sequence are anchors, and the longest subsequence of anchors in the same
    order is kept. The gaps between anchors, where more words may be unique, are then aligned the same way. A gap
    without anchors falls back to matching the common prefix and suffix.
    """
    pairs = []
    gaps = [(0, len(text), 0, len(template))]
    while gaps:
        text_lo, text_hi, tmpl_lo, tmpl_hi = gaps.pop()
        if text_lo == text_hi or tmpl_lo == tmpl_hi:
            continue
        text_pos, tmpl_pos = _find_unique_positions(
            text, text_lo, text_hi
        ), _find_unique_positions(template, tmpl_lo, tmpl_hi)
        anchors = longest_increasing_subsequence(
            [(i, tmpl_pos[word]) for word, i in text_pos.items() if word in tmpl_pos]
        )
        endpoints = [(text_lo, tmpl_lo), (text_hi - 1, tmpl_hi - 1)]
        anchors = (
            anchors or [(i, j) for i, j in endpoints if text[i] == template[j]][:1]
        )
        if anchors:
            pairs += anchors
            boundaries = [(text_lo - 1, tmpl_lo - 1), *anchors, (text_hi, tmpl_hi)]
            gaps += [
                (a[0] + 1, b[0], a[1] + 1, b[1])
                for a, b in zip(boundaries, boundaries[1:])
            ]
    return sorted(pairs)


def longest_increasing_subsequence(pairs: Sequence[Pair]) -> list[Pair]:
    """Return a longest subsequence of pairs whose second elements increase, using patience sorting."""
    pile_tops, chains = [], []
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[1])
        pile_tops[pile : pile + 1] = [pair[1]]
        chains[pile : pile + 1] = [(pair, chains[pile - 1] if pile else None)]
    longest = []
    chain = chains[-1] if chains else None
    while chain:
        pair, chain = chain
        longest.append(pair)
    return longest[::-1]


def _find_unique_positions(
    words: Sequence[Hashable], start: int, end: int
) -> dict[Hashable, int]:
    counts = Counter(words[start:end])
    return {words[i]: i for i in range(start, end) if counts[words[i]] == 1}
