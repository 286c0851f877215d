"""Suffix arrays by induced sorting, in numpy.

Suffixes are smaller or larger than their successor. The places where a smaller one
follows a larger one start the leftmost-smaller substrings; once the suffixes there
are in order, one pass up and one pass down the buckets of first symbols induce the
order of all others. Each bucket is handled as a whole rather than entry by entry.
"""

from __future__ import annotations

import numpy as np


def suffix_array(codes: np.ndarray) -> np.ndarray:
    """Starts of all suffixes of a sequence of whole numbers from 0, in order."""
    text = np.append(codes.astype(np.int64) + 1, 0)
    return _sort(text.astype(np.uint16) if text.max() < 1 << 16 else text)[1:]


def _sort(text: np.ndarray) -> np.ndarray:
    """Order of the suffixes of a text that ends with its only 0."""
    n, symbols = len(text), int(text.max()) + 1
    if n < 3:
        return np.arange(n)[::-1].copy()
    if symbols > 1000 and symbols > n // 256:
        return _double(text)  # so many buckets hold too few suffixes each
    # A suffix is smaller than the next one if the next other symbol is larger.
    turns = np.flatnonzero(text[1:] != text[:-1])
    smaller = np.append(np.repeat(text[turns + 1] > text[turns], np.diff(turns, prepend=-1)), True)
    leftmost = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    sizes = np.bincount(text, minlength=symbols)
    order = _induce(text, smaller, leftmost, sizes)
    chosen = np.zeros(n, bool)
    chosen[leftmost] = True
    ordered = order[chosen[order]]
    names = _names(text, leftmost, ordered)
    if names[-1] + 1 < len(ordered):
        name_at = np.empty(n, np.int64)
        name_at[ordered] = names
        ordered = leftmost[_sort(name_at[leftmost])]
    return _induce(text, smaller, ordered, sizes)


def _names(text: np.ndarray, leftmost: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    """Ranks of the leftmost-smaller substrings; equal ones share a rank."""
    length_at = np.zeros(len(text), np.int64)
    length_at[leftmost] = np.append(np.diff(leftmost) + 1, 1)
    lengths = length_at[ordered]
    new = np.append(True, lengths[1:] != lengths[:-1])
    alike, offset = np.flatnonzero(~new), 0
    while len(alike):
        same = text[ordered[alike] + offset] == text[ordered[alike - 1] + offset]
        new[alike[~same]] = True
        offset += 1
        alike = alike[same & (lengths[alike] > offset)]
    return np.cumsum(new) - 1


def _double(text: np.ndarray) -> np.ndarray:
    """Order of all suffixes by ranks of beginnings of twice the length each round;
    only suffixes that still share their rank are sorted again."""
    order = np.argsort(text)
    new = np.append(True, text[order][1:] != text[order][:-1])
    rank, width = np.empty(len(text), np.int64), 1
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(len(text)), 0))
    while len(tied := np.flatnonzero(~(new & np.append(new[1:], True)))):
        # The text ends with its only 0, so a tied suffix has this many symbols.
        suffixes = order[tied]
        pairs = rank[suffixes] * len(text) + rank[suffixes + width]
        by_pair = np.argsort(pairs)
        order[tied] = suffixes[by_pair]
        pairs = pairs[by_pair]
        new[tied] |= np.append(True, pairs[1:] != pairs[:-1])
        rank[order[tied]] = np.maximum.accumulate(np.where(new[tied], tied, 0))
        width *= 2
    return order


def _induce(
    text: np.ndarray, smaller: np.ndarray, leftmost: np.ndarray, sizes: np.ndarray,
) -> np.ndarray:
    """Order of all suffixes, given that of the leftmost-smaller ones."""
    order = np.full(len(text), -1)
    ends = np.cumsum(sizes)
    begins = ends - sizes

    def put(suffixes: np.ndarray, edge: np.ndarray, step: int) -> None:
        """Add suffixes to their buckets in turn, at the edge and moving it."""
        first = text[suffixes]
        by_symbol = np.argsort(first, kind="stable")
        first = first[by_symbol]
        groups = np.flatnonzero(np.append(True, first[1:] != first[:-1]))
        counts = np.diff(groups, append=len(first))
        inside = np.arange(len(first)) - np.repeat(groups, counts)
        order[edge[first] + step * inside - (step < 0)] = suffixes[by_symbol]
        edge[first[groups]] += step * counts

    edge = ends.copy()
    put(leftmost[::-1], edge, -1)
    seeds = edge
    head, tail = begins.copy(), ends.copy()
    for symbol in np.flatnonzero(sizes):
        done = begins[symbol]
        while done < head[symbol]:
            before = order[done:head[symbol]] - 1
            done = head[symbol]
            if len(before := before[(before >= 0) & ~smaller[before]]):
                put(before, head, 1)
        before = order[seeds[symbol]:ends[symbol]] - 1
        if len(before := before[(before >= 0) & ~smaller[before]]):
            put(before, head, 1)
    for symbol in np.flatnonzero(sizes)[::-1]:
        done = ends[symbol]
        while done > tail[symbol]:
            before = order[tail[symbol]:done][::-1] - 1
            done = tail[symbol]
            if len(before := before[(before >= 0) & smaller[before]]):
                put(before, tail, -1)
        before = order[begins[symbol]:head[symbol]][::-1] - 1
        if len(before := before[(before >= 0) & smaller[before]]):
            put(before, tail, -1)
        if symbol == 0:
            break
    order[0] = len(text) - 1
    return order
