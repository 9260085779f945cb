"""Suffix arrays by induced sorting, and common prefixes in text order, on numpy arrays."""

from __future__ import annotations

import numpy as np

from .passages import RollingHash


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes of ``text`` (an array of uint8) in order.

    A suffix is *smaller* if it sorts before the next one.  The leftmost smaller suffixes of each run split
    the text into substrings.  Those are sorted by one round of induction and named; if names repeat, the
    text of names is sorted first.  A second round induces all suffixes from their order.  Each round walks
    the alphabet, not the text: everything one letter's bucket induces is placed at once.
    """
    n = len(text)
    if n < 2:
        return np.arange(n, dtype=np.int32)
    change = np.flatnonzero(text[1:] != text[:-1])
    ends = np.r_[change, n - 1]
    rising = np.r_[text[change] < text[change + 1], False]
    smaller = np.repeat(rising, np.diff(np.r_[-1, ends]))
    leftmost = (np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1).astype(np.int32)
    order = _induce(text, smaller, leftmost)
    if len(leftmost) > 1:
        is_leftmost = np.zeros(n, bool)
        is_leftmost[leftmost] = True
        order = order[is_leftmost[order]]
        name = _names(text, leftmost, order)
        order = _induce(text, smaller, leftmost[_order_of_names(name)])
    return order


def _names(text: np.ndarray, leftmost: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Rank of the substring from each leftmost smaller suffix to the next, in text order."""
    stop = np.minimum(np.r_[leftmost[1:] + 1, len(text)], len(text))
    rolling = RollingHash(text.astype(np.uint64) + np.uint64(1))
    content = rolling.runs(leftmost, stop) + (stop - leftmost).astype(np.uint64)
    content[-1] ^= np.uint64(1)  # the last one ends with the text and equals no other
    number = np.empty(len(text), np.int32)
    number[leftmost] = np.arange(len(leftmost))
    at = number[order]
    new = np.r_[False, content[at[1:]] != content[at[:-1]]]
    name = np.empty(len(leftmost), np.int64)
    name[at] = np.cumsum(new)
    return name


def _order_of_names(name: np.ndarray) -> np.ndarray:
    """Order of the suffixes of the text of names, whose alphabet may be as long as itself.

    A suffix's rank is the number of suffixes that are smaller in their first 1, 2, 4, ... letters; each
    round sorts only those that still share their rank with another.
    """
    n, step = len(name), 1
    tied = np.argsort(name)
    rank = np.empty(n, np.int64)
    rank[tied] = _first_of_equal(name[tied])
    after = np.full(n + 1, -1, np.int64)
    tied = tied[_has_equal(rank[tied])]
    while len(tied):
        after[:n] = rank
        pair = rank[tied] * (n + 1) + after[np.minimum(tied + step, n)] + 1
        by = np.argsort(pair)
        tied, pair = tied[by], pair[by]
        old = rank[tied]
        rank[tied] = new = old + _first_of_equal(pair) - _first_of_equal(old)
        tied = tied[_has_equal(new)]
        step *= 2
    order = np.empty(n, np.int64)
    order[rank] = np.arange(n)
    return order


def _first_of_equal(values: np.ndarray) -> np.ndarray:
    """For each of sorted ``values``, where the run of its equals begins."""
    at = np.arange(len(values))
    return np.maximum.accumulate(np.where(np.r_[True, values[1:] != values[:-1]], at, 0))


def _has_equal(values: np.ndarray) -> np.ndarray:
    same = values[1:] == values[:-1]
    return np.r_[same, False] | np.r_[False, same]


def _induce(text: np.ndarray, smaller: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Order of all suffixes from that of the leftmost smaller ones (``seeds``)."""
    letters = int(text.max()) + 1
    size = np.bincount(text, minlength=letters)
    start = np.cumsum(size) - size
    larger_size = np.bincount(text[~smaller], minlength=letters)
    order = np.empty(len(text), np.int32)
    seeds = seeds[np.argsort(text[seeds], kind="stable")]
    cut = np.searchsorted(text[seeds], np.arange(letters + 1))
    present = np.flatnonzero(size)

    head = start.copy()
    last = len(text) - 1  # the last suffix is larger, and no other suffix induces it
    order[head[text[last]]] = last
    head[text[last]] += 1
    for c in present:
        done = start[c]
        while done < head[c]:
            layer, done = order[done : head[c]] - 1, head[c]
            _place(text, order, head, layer[(layer >= 0) & ~smaller[layer]], 1)
        layer = seeds[cut[c] : cut[c + 1]] - 1
        _place(text, order, head, layer[(layer >= 0) & ~smaller[layer]], 1)

    tail = start + size
    for c in present[::-1]:
        done = start[c] + size[c]
        while done > tail[c]:
            layer, done = order[tail[c] : done][::-1] - 1, tail[c]
            _place(text, order, tail, layer[(layer >= 0) & smaller[layer]], -1)
        layer = order[start[c] : start[c] + larger_size[c]][::-1] - 1
        _place(text, order, tail, layer[(layer >= 0) & smaller[layer]], -1)
    return order


def _place(text: np.ndarray, order: np.ndarray, at: np.ndarray, suffixes: np.ndarray, way: int) -> None:
    """Put ``suffixes`` one after another at the ends ``at`` of their letters' buckets, going ``way``."""
    if len(suffixes):
        letter = text[suffixes]
        by = np.argsort(letter, kind="stable")
        letter, suffixes = letter[by], suffixes[by]
        new = np.flatnonzero(np.r_[True, letter[1:] != letter[:-1]])
        count = np.diff(np.r_[new, len(letter)])
        rank = np.arange(len(letter)) - np.repeat(new, count)
        order[at[letter] + rank if way > 0 else at[letter] - 1 - rank] = suffixes
        at[letter[new]] += way * count


def common_prefixes(text: np.ndarray, order: np.ndarray) -> np.ndarray:
    """For each suffix in text order, how long a prefix it shares with the suffix sorted just before it.

    Where the letters before the two also agree, the length is one less than that of the suffix one to the
    left.  Only the other suffixes are compared, eight letters at a time.
    """
    n = len(text)
    if not n:
        return np.zeros(0, np.int64)
    before = np.full(n, -1, np.int64)
    before[order[1:]] = order[:-1]
    i = np.arange(n)
    follows = np.r_[False, (text[:-1] == text[np.maximum(before[1:], 1) - 1]) & (before[1:] > 0)]
    own = np.flatnonzero(~follows)
    length = np.zeros(n, np.int64)
    words = np.ndarray(n + 1, "<u8", np.r_[text, np.zeros(8, np.uint8)], strides=(1,))
    live = own[before[own] >= 0]
    while len(live):
        a, b = live + length[live], before[live] + length[live]
        inside = np.minimum(n - a, n - b)
        differing = words[a] ^ words[b]
        lowest = differing & (~differing + np.uint64(1))
        equal = np.minimum(np.bitwise_count(lowest - np.uint64(1)) >> 3, inside)
        length[live] += equal
        live = live[equal == 8]
    return length[own][np.cumsum(~follows) - 1] - (i - own[np.cumsum(~follows) - 1])
