"""Suffix arrays by induced sorting, and the common prefixes of neighbouring suffixes.

A suffix is of the smaller type if it sorts before the one that starts a symbol later, else of the larger.
The leftmost of each run of smaller ones are sorted first: by the text up to the next of them, and, where
such pieces are equal, by a recursive call on the text of their names. The order of all others follows
from theirs in one pass forwards and one backwards over the array.

A pass takes many entries at a time. They are final as long as none of the entries they lead to falls among
them, so each step ends before the first one that does.
"""

from __future__ import annotations

import numpy as np


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Sort the suffixes of a text of small numbers that ends in its only zero."""
    n = len(text)
    if n < 2:
        return np.zeros(n, np.int32)
    text = text.astype(np.min_scalar_type(text.max()))  # fewer bytes, and bytes sort faster
    differs = np.append(np.flatnonzero(text[:-1] != text[1:]), n - 1)
    decided = differs[np.searchsorted(differs, np.arange(n))]
    smaller = np.append(text[decided[:-1]] < text[decided[:-1] + 1], True)
    leftmost = (np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1).astype(np.int32)

    order = _induced(text, smaller, leftmost[np.argsort(text[leftmost], kind="stable")])
    is_leftmost = np.zeros(n, bool)
    is_leftmost[leftmost] = True
    ordered = order[is_leftmost[order]]
    new = _differ_from_previous(text, leftmost, ordered)
    if not new.all():
        names = np.zeros(n, np.int32)
        names[ordered] = np.cumsum(new) - 1
        ordered = leftmost[suffix_array(names[leftmost])]
    return _induced(text, smaller, ordered)


def _differ_from_previous(text: np.ndarray, leftmost: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    """Whether each piece, from one leftmost position up to the next, differs from the piece before it in order."""
    length = np.zeros(len(text), np.int32)
    length[leftmost[:-1]] = np.diff(leftmost) + 1
    new = np.ones(len(ordered), bool)
    same = np.flatnonzero(length[ordered[1:]] == length[ordered[:-1]]) + 1
    step = 0
    while len(same):
        same = same[text[ordered[same] + step] == text[ordered[same - 1] + step]]
        step += 1
        ended = length[ordered[same]] <= step
        new[same[ended]] = False
        same = same[~ended]
    return new


def _induced(text: np.ndarray, smaller: np.ndarray, leftmost: np.ndarray) -> np.ndarray:
    """All suffixes in order, given the leftmost smaller ones in order."""
    n = len(text)
    counts = np.bincount(text)
    ends = np.cumsum(counts)
    symbols = text[leftmost]
    last = np.cumsum(np.bincount(symbols, minlength=len(counts)))
    order = np.full(n, -1, np.int32)
    order[ends[symbols] - last[symbols] + np.arange(len(leftmost))] = leftmost
    before = np.append(text[-1:], text[:-1])
    _spread(order, before, ~smaller, ends - counts)
    order[(order >= 0) & smaller[order] & (order != n - 1)] = -1
    _spread(order[::-1], before, smaller, n - ends)
    return order


def _spread(order: np.ndarray, before: np.ndarray, wanted: np.ndarray, heads: np.ndarray) -> None:
    """From each entry in turn, put the suffix one symbol longer, if wanted, at the head of its symbol's bucket.

    ``before`` holds the symbol in front of each suffix.
    """
    low, step, n = 0, 1024, len(order)
    leads_on = np.concatenate([[False], wanted[:-1], [False]])  # the last one answers for empty places
    numbers = np.arange(n)
    while low < n:
        high = min(n, low + step)
        entries = order[low:high]
        source = leads_on[entries].nonzero()[0]
        entries = entries[source]
        symbols = before[entries]
        by_symbol = symbols.argsort(kind="stable")
        symbols = symbols[by_symbol]
        places = heads[symbols] + numbers[: len(symbols)] - symbols.searchsorted(symbols)
        clash = places.min(initial=high)
        if clash < high:
            high = int(clash)
            final = source[by_symbol] < high - low
            by_symbol, symbols, places = by_symbol[final], symbols[final], places[final]
            step = max(64, (high - low) * 2)
        else:
            step = min(1 << 15, step * 2)
        order[places] = entries[by_symbol] - 1
        heads[symbols] = places + 1  # the last place of each symbol counts
        low = high


def permuted_common_prefixes(data: np.ndarray, order: np.ndarray) -> np.ndarray:
    """For each position of some bytes, how long its suffix agrees with the one before it in order.

    Moving on by one symbol shortens an agreement by one unless the symbols before the two suffixes
    differ. Only there it is measured, eight bytes at a time.
    """
    n = len(data)
    before = np.full(n, n, np.int64)
    before[order[1:]] = order[:-1]
    padded = np.append(data, np.zeros(16, np.uint8))
    words = np.ndarray(n + 8, np.dtype("<u8"), padded.data, strides=(1,))
    here = np.arange(n)
    measured = np.flatnonzero((here == 0) | (before % n == 0) | (data[here - 1] != data[np.minimum(before, n - 1) - 1]))
    common = np.zeros(n, np.int64)
    going = measured[before[measured] < n]
    while len(going):
        a, b = going + common[going], before[going] + common[going]
        inside = np.maximum(a, b) < n
        going, a, b = going[inside], a[inside], b[inside]
        differ = words[a] ^ words[b]
        equal = np.bitwise_count((differ & -differ) - np.uint64(1)) >> 3
        common[going] += np.where(differ == 0, 8, equal)
        going = going[differ == 0]
    nearest = measured[np.searchsorted(measured, here, "right") - 1]
    return np.maximum(common[nearest] - (here - nearest), 0)
