"""Align two word sequences using the patience diff algorithm."""

from bisect import bisect_left
from collections import Counter
from collections.abc import Sequence
from itertools import pairwise

Pair = tuple[int, int]


def align(text: Sequence[str], template: Sequence[str]) -> list[Pair]:
    """Return (text, template) index pairs of matching words, increasing in both sequences.

    Words that occur exactly once on each side are candidate anchors, and their longest common subsequence is kept.
    Gaps between anchors are aligned the same way, since a word may be unique within its gap. The common prefix and
    suffix of each gap are matched first, whether or not their words are unique.
    """
    pairs: list[Pair] = []
    gaps = [((-1, -1), (len(text), len(template)))]
    while gaps:
        (text_lo, template_lo), (text_hi, template_hi) = gaps.pop()
        while (
            text_lo + 1 < text_hi
            and template_lo + 1 < template_hi
            and text[text_lo + 1] == template[template_lo + 1]
        ):
            text_lo = text_lo + 1
            template_lo = template_lo + 1
            pairs.append((text_lo, template_lo))
        while (
            text_lo + 1 < text_hi
            and template_lo + 1 < template_hi
            and text[text_hi - 1] == template[template_hi - 1]
        ):
            text_hi = text_hi - 1
            template_hi = template_hi - 1
            pairs.append((text_hi, template_hi))

        text_positions, template_positions = _unique_word_positions(
            text, text_lo + 1, text_hi
        ), _unique_word_positions(template, template_lo + 1, template_hi)
        candidates = [
            (pos, template_positions[word])
            for word, pos in text_positions.items()
            if word in template_positions
        ]
        if anchors := longest_increasing_subsequence(candidates):
            pairs += anchors
            gaps += pairwise([(text_lo, template_lo), *anchors, (text_hi, template_hi)])
    return sorted(pairs)


def _unique_word_positions(
    words: Sequence[str], start: int, end: int
) -> dict[str, int]:
    counts = Counter(words[start:end])
    return {words[pos]: pos for pos in range(start, end) if counts[words[pos]] == 1}


def longest_increasing_subsequence(pairs: Sequence[Pair]) -> list[Pair]:
    """Return a longest subsequence with strictly increasing second elements, using patience sorting."""
    tails: list[int] = []
    predecessors: list[int | None] = []
    for idx, (_, value) in enumerate(pairs):
        pos = bisect_left(tails, value, key=lambda tail: pairs[tail][1])
        predecessors.append(tails[pos - 1] if pos else None)
        tails[pos : pos + 1] = [idx]

    subsequence = []
    idx = tails[-1] if tails else None
    while idx is not None:
        subsequence.append(pairs[idx])
        idx = predecessors[idx]
    return subsequence[::-1]
