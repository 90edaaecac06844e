"""Align two sequences of lines using patience diff."""

import bisect
from collections import Counter
from collections.abc import Hashable, Sequence

Match = tuple[int, int]


def patience_diff(left: Sequence[Hashable], right: Sequence[Hashable]) -> list[Match]:
    """Return the (left, right) index pairs of matching lines, increasing on both sides.

    The common prefix and suffix are matched first. Between them, the longest common subsequence of lines that are
    unique on each side anchors the alignment, and the gaps between anchors are aligned in the same way.
    """
    matches = []
    gaps = [(0, len(left), 0, len(right))]
    while gaps:
        left_start, left_stop, right_start, right_stop = gaps.pop()
        while (
            left_start < left_stop
            and right_start < right_stop
            and left[left_start] == right[right_start]
        ):
            matches.append((left_start, right_start))
            left_start = left_start + 1
            right_start = right_start + 1
        while (
            left_start < left_stop
            and right_start < right_stop
            and left[left_stop - 1] == right[right_stop - 1]
        ):
            left_stop = left_stop - 1
            right_stop = right_stop - 1
            matches.append((left_stop, right_stop))
        if left_start == left_stop or right_start == right_stop:
            continue
        left_unique, right_unique = _index_unique_lines(
            left, left_start, left_stop
        ), _index_unique_lines(right, right_start, right_stop)
        anchors = _longest_increasing_subsequence(
            [
                (i, right_unique[line])
                for line, i in left_unique.items()
                if line in right_unique
            ]
        )
        matches += anchors
        for left_anchor, right_anchor in anchors:
            gaps.append((left_start, left_anchor, right_start, right_anchor))
            left_start = left_anchor + 1
            right_start = right_anchor + 1
        if anchors:
            gaps.append((left_start, left_stop, right_start, right_stop))
    return sorted(matches)


def find_common_blocks(
    left: Sequence[Hashable], right: Sequence[Hashable]
) -> list[tuple[int, int, int]]:
    """Return maximal blocks of matching lines as (left start, right start, length).

    Blocks are extended from the diff's matches. A diff misses moved or duplicated blocks, so each common line that
    is still uncovered seeds another block at its first occurrence in `right`.
    """
    first_index = {line: i for i, line in reversed(list(enumerate(right)))}
    fallback_matches = [
        (i, first_index[line]) for i, line in enumerate(left) if line in first_index
    ]
    blocks, covered = [], [False] * len(left)
    for left_start, right_start in [*patience_diff(left, right), *fallback_matches]:
        if covered[left_start]:
            continue
        offset = right_start - left_start
        left_stop = left_start + 1
        while (
            min(left_start, left_start + offset) > 0
            and left[left_start - 1] == right[left_start - 1 + offset]
        ):
            left_start -= 1
        while (
            left_stop < min(len(left), len(right) - offset)
            and left[left_stop] == right[left_stop + offset]
        ):
            left_stop += 1
        covered[left_start:left_stop] = [True] * (left_stop - left_start)
        blocks.append((left_start, left_start + offset, left_stop - left_start))
    return blocks


def _index_unique_lines(
    lines: Sequence[Hashable], start: int, stop: int
) -> dict[Hashable, int]:
    counts = Counter(lines[start:stop])
    return {lines[i]: i for i in range(start, stop) if counts[lines[i]] == 1}


def _longest_increasing_subsequence(matches: Sequence[Match]) -> list[Match]:
    """Return the longest subsequence of matches with increasing right indexes, using patience sorting."""
    pile_tops, chains = [], []
    for match in matches:
        pile = bisect.bisect_left(pile_tops, match[1])
        pile_tops[pile : pile + 1] = [match[1]]
        chains[pile : pile + 1] = [(match, chains[pile - 1] if pile else None)]
    subsequence = []
    node = chains[-1] if chains else None
    while node:
        match, node = node
        subsequence.append(match)
    return subsequence[::-1]
