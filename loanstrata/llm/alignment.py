"""Compute the longest common subsequence (LCS) of two pages' lines in bounded memory."""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Hashable, Iterator, Sequence
from itertools import accumulate

# Larger alignments are split recursively (Hirschberg, 1975) to keep each DP table within 8 MB.
MAX_DP_CELLS = 1 << 26


def _lcs_bit_rows(left: Sequence[Hashable], right: Sequence[Hashable]) -> Iterator[int]:
    """Yield each row of the DP table as an integer bit vector; a zero bit marks an increase in LCS length."""
    line_positions = defaultdict(list)
    for position, line in enumerate(right):
        line_positions[line].append(position)

    def build_match_mask(line: Hashable) -> int:
        return sum(1 << position for position in line_positions.get(line, ()))

    cached_masks = {
        line: build_match_mask(line)
        for line, positions in line_positions.items()
        if len(positions) ** 2 > len(right)
    }
    row = full_mask = (1 << len(right)) - 1
    yield row
    for line in left:
        matched = row & (cached_masks.get(line) or build_match_mask(line))
        row = ((row + matched) | (row - matched)) & full_mask
        yield row


def _lcs_lengths(left: Sequence[Hashable], right: Sequence[Hashable]) -> list[int]:
    """Return the LCS length of ``left`` with each prefix of ``right``."""
    bits = format(deque(_lcs_bit_rows(left, right), maxlen=1)[0], f"0{len(right)}b")
    return list(accumulate((bit == "0" for bit in reversed(bits)), initial=0))


def _align(
    left: Sequence[Hashable], right: Sequence[Hashable], max_cells: int
) -> list[int]:
    if len(left) > 1 and len(left) * len(right) > max_cells:
        mid = len(left) // 2
        forward = _lcs_lengths(left[:mid], right)
        backward = _lcs_lengths(left[mid:][::-1], right[::-1])
        split = max(
            range(len(right) + 1), key=lambda i: forward[i] + backward[len(right) - i]
        )
        suffix_positions = _align(left[mid:], right[split:], max_cells)
        return _align(left[:mid], right[:split], max_cells) + [
            mid + position for position in suffix_positions
        ]
    rows, positions, column = list(_lcs_bit_rows(left, right)), [], len(right)
    for position in reversed(range(len(left))):
        previous, current = (
            ~row & ((1 << column) - 1) for row in rows[position : position + 2]
        )
        if current.bit_count() > previous.bit_count():
            positions.append(position)
            column = current.bit_length() - 1
    return positions[::-1]


def longest_common_subsequence(
    left: Sequence[Hashable], right: Sequence[Hashable], max_cells: int = MAX_DP_CELLS
) -> list[int]:
    """Return the indices in ``left`` of one longest common subsequence with ``right``."""
    shared = set(left) & set(right)
    candidates = [position for position, line in enumerate(left) if line in shared]
    aligned = _align(
        [left[position] for position in candidates],
        [line for line in right if line in shared],
        max_cells,
    )
    return [candidates[position] for position in aligned]
