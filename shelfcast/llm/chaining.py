"""Collinear chaining of seed matches and word-level alignment for a pair of texts."""

import math
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from difflib import SequenceMatcher
from itertools import pairwise, product
from typing import NamedTuple

import numpy as np

# Gap penalty per word skipped in either text. Each matched word scores 1.
GAP_COST = 1 / 16


class Match(NamedTuple):
    """A match of ``length`` words, starting at ``at`` in a text and ``source_at`` in its source."""

    at: int
    source_at: int
    length: int


class _MaxFenwick:
    """Fenwick tree of ``(score, index)`` with O(log n) point updates and prefix-maximum queries."""

    NOTHING = (-math.inf, -1)

    def __init__(self, size: int) -> None:
        self.nodes = [self.NOTHING] * (size + 1)

    def offer(self, position: int, value: tuple[float, int]) -> None:
        position += 1
        while position < len(self.nodes):
            self.nodes[position] = max(self.nodes[position], value)
            position += position & -position

    def best_before(self, position: int) -> tuple[float, int]:
        best = self.NOTHING
        while position:
            best = max(best, self.nodes[position])
            position &= position - 1
        return best


def find_chains(
    matches: Sequence[Match], seed_words: int, max_gap: int
) -> Iterator[list[Match]]:
    """Yield disjoint collinear chains of matches in descending score order.

    A chain's score is its total match length minus its gap penalties. A penalty separates into one
    term per endpoint, so the best predecessor is found with a prefix-maximum query. Adjacent
    matches may overlap by less than the seed length. Chains are split at gaps of more than
    ``max_gap`` words.
    """
    matches = sorted(matches)
    last_seeds = [
        (pos + n - seed_words, source_pos + n - seed_words)
        for pos, source_pos, n in matches
    ]
    source_positions = sorted({source_pos for _, source_pos in last_seeds})
    pending = sorted(range(len(matches)), key=last_seeds.__getitem__, reverse=True)
    tree = _MaxFenwick(len(source_positions))
    scores = []
    predecessors = []
    for match in matches:
        while pending and last_seeds[pending[-1]][0] < match.at:
            i = pending.pop()
            gap_offset = GAP_COST * (sum(last_seeds[i]) + 2 * seed_words)
            tree.offer(
                bisect_left(source_positions, last_seeds[i][1]),
                (scores[i] + gap_offset, i),
            )
        best_score, predecessor = tree.best_before(
            bisect_left(source_positions, match.source_at)
        )
        gain = best_score - GAP_COST * (match.at + match.source_at)
        scores.append(match.length + max(gain, 0))
        predecessors.append(predecessor if gain > 0 else None)

    unused = set(range(len(matches)))
    for index in sorted(unused, key=lambda index: -scores[index]):
        chain = []
        while index in unused:
            unused.remove(index)
            match, index = matches[index], predecessors[index]
            if chain and _gap(match, chain[-1]) > max_gap:
                yield chain[::-1]
                chain = []
            chain.append(match)
        if chain:
            yield chain[::-1]


def align(words: np.ndarray, source: np.ndarray, chain: Sequence[Match]) -> list[Match]:
    """Align two texts along a chain's diagonals and return the matching blocks.

    Within a match, words are only compared element-wise. The search is limited to the gaps between
    matches, which are short, so runtime is linear in the length of the chain.
    """
    pos, source_pos, _ = chain[0]
    prefix_blocks = _matching_blocks(words[:pos][::-1], source[:source_pos][::-1])
    blocks = [
        Match(pos - i - n, source_pos - j - n, n) for i, j, n in reversed(prefix_blocks)
    ]
    for match, (end, source_end, _) in pairwise([*chain, (len(words), len(source), 0)]):
        segment, source_segment = (
            words[match.at : end],
            source[match.source_at : source_end],
        )
        n = min(match.length, len(segment), len(source_segment))
        mismatches = [-1, *(segment[:n] != source_segment[:n]).nonzero()[0].tolist(), n]
        runs = [(a + 1, a + 1, b - a - 1) for a, b in pairwise(mismatches) if b > a + 1]
        runs += [
            (n + i, n + j, length)
            for i, j, length in _matching_blocks(segment[n:], source_segment[n:])
        ]
        blocks += [
            Match(match.at + i, match.source_at + j, length) for i, j, length in runs
        ]
    return blocks


def find_similar_spans(
    blocks: Sequence[Match], min_identity: float, min_words: int
) -> Iterator[tuple[int, ...]]:
    """Yield ``(start, end, source_start, source_end, n_equal)`` for an alignment's best local spans.

    The edit penalty is set so that a positive score implies an identity above ``min_identity``.
    A span shorter than ``min_words`` is extended with adjacent blocks if the result meets both the
    length and identity thresholds.
    """
    # Round off floating-point error so that four matching words exactly offset one edit at 0.8.
    edit_cost = (
        round(min_identity / (1 - min_identity), 9) if min_identity < 1 else math.inf
    )
    first = 0
    while first < len(blocks):
        score = best_score = blocks[first].length
        last = first
        for index in range(first + 1, len(blocks)):
            edits = _gap(blocks[index - 1], blocks[index])
            score -= edit_cost * edits if edits else 0
            if score < 0:
                break
            score += blocks[index].length
            if score >= best_score:
                best_score, last = score, index
        span = _extend_to_min_words(
            blocks, first, last, best_score, edit_cost, min_words
        )
        head, tail = span[0], span[-1]
        n_equal = sum(block.length for block in span)
        yield head.at, tail.at + tail.length, head.source_at, tail.source_at + tail.length, n_equal
        first = last + 1


def _extend_to_min_words(
    blocks: Sequence[Match],
    first: int,
    last: int,
    score: float,
    edit_cost: float,
    min_words: int,
) -> Sequence[Match]:
    """Return a span's best extension that reaches ``min_words`` with a non-negative score.

    If there is none, return the span unchanged.
    """

    def is_long_enough(left: int, right: int) -> bool:
        return blocks[right].at + blocks[right].length - blocks[left].at >= min_words

    def iter_gains(index: int, step: int) -> Iterator[tuple[int, float]]:
        gain = 0
        yield index, gain
        while 0 <= index + step < len(blocks) and not is_long_enough(
            min(index, first), max(index, last)
        ):
            edits = _gap(*sorted((blocks[index], blocks[index + step])))
            index += step
            gain += blocks[index].length - (edit_cost * edits if edits else 0)
            if gain < -2 * min_words:
                return
            yield index, gain

    candidates = [
        (left_gain + right_gain, left, right)
        for (left, left_gain), (right, right_gain) in product(
            iter_gains(first, -1), iter_gains(last, 1)
        )
        if score + left_gain + right_gain >= 0 and is_long_enough(left, right)
    ]
    _, first, last = max(candidates, default=(0, first, last))
    return blocks[first : last + 1]


def extend_exact_match(
    words: np.ndarray, source: np.ndarray, match: Match
) -> tuple[int, ...]:
    """Extend a match in both directions while the words are equal, and return it as a span tuple."""
    pos, source_pos, _ = match
    n_before = _common_prefix_length(words[:pos][::-1], source[:source_pos][::-1])
    n_after = _common_prefix_length(words[pos:], source[source_pos:])
    return (
        pos - n_before,
        pos + n_after,
        source_pos - n_before,
        source_pos + n_after,
        n_before + n_after,
    )


def _common_prefix_length(words: np.ndarray, source: np.ndarray) -> int:
    n, prefix_len = min(len(words), len(source)), 0
    while prefix_len < n and words[prefix_len] == source[prefix_len]:
        end = min(n, 2 * prefix_len + 256)
        mismatches = (words[prefix_len:end] != source[prefix_len:end]).nonzero()[0]
        prefix_len = prefix_len + int(mismatches[0]) if len(mismatches) else end
    return prefix_len


def _gap(left: Match, right: Match) -> int:
    return max(right.at - left.at, right.source_at - left.source_at) - left.length


def _matching_blocks(
    words: np.ndarray, source: np.ndarray
) -> list[tuple[int, int, int]]:
    """Return the matching blocks of two sequences that are aligned at their start.

    The words after the common prefix are searched only if they share a bigram.
    """
    prefix_len = _common_prefix_length(words, source)
    blocks = [(0, 0, prefix_len)]
    suffix = words[prefix_len:].tolist()
    source_suffix = source[prefix_len:].tolist()
    if not set(pairwise(suffix)).isdisjoint(pairwise(source_suffix)):
        suffix_blocks = SequenceMatcher(
            None, suffix, source_suffix, autojunk=False
        ).get_matching_blocks()
        blocks += [
            (prefix_len + i, prefix_len + j, length) for i, j, length in suffix_blocks
        ]
    return [block for block in blocks if block[2]]
