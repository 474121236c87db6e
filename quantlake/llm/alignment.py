"""Edit distance by bit-parallel dynamic programming, restricted to a band of diagonals.

A column of the alignment table is held in Python integers, one bit for each
cell, so a step costs a few machine words whatever the band's width.
"""

from __future__ import annotations

from collections.abc import Sequence


def edit_distance(a: Sequence, b: Sequence, limit: int) -> int:
    """Insertions, deletions and replacements that turn ``a`` into ``b``; ``limit + 1`` if more.

    Only cells within ``limit`` of the main diagonal can lie on such an alignment.
    """
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > limit:
        return limit + 1
    start = 0
    while start < len(a) and a[start] == b[start]:
        start += 1
    end = 0
    while end < len(a) - start and a[-1 - end] == b[-1 - end]:
        end += 1
    a, b = a[start:len(a) - end], b[start:len(b) - end]
    if not len(a):
        return len(b)
    where: dict = {}
    for i, item in enumerate(a):
        where[item] = where.get(item, 0) | 1 << i
    rows = len(a)
    full = (1 << rows) - 1
    rises, falls, distance = full, 0, rows        # of each cell against the one above it
    for j, item in enumerate(b):
        low, high = max(0, j - limit), min(rows, j + limit + 1)
        band = (1 << (high - low)) - 1
        same = where.get(item, 0) >> low & band
        up, down = rises >> low & band, falls >> low & band
        diagonal = (((same & up) + up) ^ up) | same | down
        right = down | ~(diagonal | up) & band
        left = diagonal & up
        # below the band each cell still counts as one more than the cell above it
        last = 1 << (high - low - 1)
        distance += bool(right & last) - bool(left & last)
        right = right << 1 | 1
        left <<= 1
        new_up = (left | ~(diagonal | right)) & band
        new_down = right & diagonal & band
        above = (1 << low) - 1
        below = full >> high << high
        rises = rises & above | new_up << low | rises & below
        falls = falls & above | new_down << low | falls & below
        if distance - (len(b) - j - 1) > limit and high == rows:
            return limit + 1
    return min(distance, limit + 1)


def best_match(pattern: Sequence, text: Sequence) -> tuple[int, int]:
    """The least edit distance of ``pattern`` to any stretch of ``text``, and that stretch's end."""
    where: dict = {}
    for i, item in enumerate(pattern):
        where[item] = where.get(item, 0) | 1 << i
    rows = len(pattern)
    full, last = (1 << rows) - 1, 1 << max(0, rows - 1)
    rises, falls, distance = full, 0, rows
    best = (rows, 0)
    for j, item in enumerate(text):
        same = where.get(item, 0)
        diagonal = ((((same & rises) + rises) ^ rises) | same | falls) & full
        right = falls | ~(diagonal | rises) & full
        left = diagonal & rises
        distance += bool(right & last) - bool(left & last)
        right, left = right << 1 & full, left << 1 & full      # a match may start anywhere
        rises = (left | ~(diagonal | right)) & full
        falls = right & diagonal
        if distance < best[0]:
            best = (distance, j + 1)
    return best
