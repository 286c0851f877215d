"""Longest common subsequences of two sequences of hashable items."""

from __future__ import annotations

from collections.abc import Hashable, Sequence


def _rows(short: Sequence[Hashable], long: Sequence[Hashable]) -> list[int]:
    """One bit set for each item of ``long``: after that item, the zero bits up to a
    place of ``short`` count the longest common subsequence with that prefix."""
    where: dict[Hashable, int] = {}
    for at, item in enumerate(short):
        where[item] = where.get(item, 0) | 1 << at
    full = (1 << len(short)) - 1
    row, rows = full, []
    for item in long:
        if held := row & where.get(item, 0):
            row = (row + held | row - held) & full
        rows.append(row)
    return rows


def common_length(one: Sequence[Hashable], two: Sequence[Hashable]) -> int:
    """Length of the longest common subsequence."""
    if not one or not two:
        return 0
    return len(one) - _rows(one, two)[-1].bit_count()


def common_places(one: Sequence[Hashable], two: Sequence[Hashable]) -> set[int]:
    """Places in ``one`` of the items of one longest common subsequence."""
    start, ends = 0, (len(one), len(two))
    while start < min(ends) and one[start] == two[start]:
        start += 1
    tail = 0
    while tail < min(ends) - start and one[-1 - tail] == two[-1 - tail]:
        tail += 1
    places = {*range(start), *range(len(one) - tail, len(one))}
    shared = set(one[start:len(one) - tail]) & set(two[start:len(two) - tail])
    # Items that the other side lacks cannot be common.
    own = [at for at in range(start, len(one) - tail) if one[at] in shared]
    other = [item for item in two[start:len(two) - tail] if item in shared]
    if not own:
        return places
    rows = _rows([one[at] for at in own], other)
    row, column = len(rows), len(own)
    while row and column:
        bit = 1 << column - 1
        if rows[row - 1] & bit:
            column -= 1
            continue
        row -= 1
        if not row or rows[row - 1] & bit:
            column -= 1
            places.add(own[column])
    return places
