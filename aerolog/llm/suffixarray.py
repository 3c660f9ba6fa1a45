"""Suffix arrays by induced sorting, and permuted common prefixes, in whole-array steps.

Suffixes are S (smaller than the one after them) or L (larger). The leftmost of
each run of S, the LMS suffixes, decide the order of all others: an L suffix's
place follows from the suffix after it, taken in rising order, and then an S
suffix's in falling order. The same two sweeps over the unsorted LMS suffixes
sort the substrings between them. Those substrings, numbered in their order,
make a string of at most half the length, whose suffix array (by recursion) is
the order of the LMS suffixes.

A sweep takes as many suffixes at once as it can without meeting one that they
place themselves.
"""

from __future__ import annotations

import numpy as np


def _place(text: np.ndarray, array: np.ndarray, at: np.ndarray, edge: np.ndarray) -> None:
    """Appends suffixes, in the order given, to the buckets of their first letters, and moves the buckets' edges."""
    if not len(at):
        return
    letters = text[at]
    order = letters.argsort(kind="stable")
    letters = letters[order]
    new = np.ones(len(letters), bool)
    np.not_equal(letters[1:], letters[:-1], out=new[1:])
    first = new.nonzero()[0]
    if len(first) == len(letters):
        array[edge[letters]] = at[order]
        edge[letters] += 1
        return
    place = np.arange(len(letters))
    array[edge[letters] + place - first[new.cumsum() - 1]] = at[order]
    last = np.append(first[1:], len(letters)) - 1
    edge[letters[last]] += last - first + 1


def _sweep(text: np.ndarray, array: np.ndarray, wanted: np.ndarray, edge: np.ndarray) -> None:
    """Goes through ``array`` and places the suffix that starts one letter before each, if it is wanted."""
    at, size = 0, 1024
    while at < len(array):
        stop = min(at + size, len(array))
        before = array[at:stop] - 1
        there = ((before >= 0) & wanted[before]).nonzero()[0]
        before = before[there]
        if len(before):
            # Only what lies before the first place to be filled is complete.
            stop = min(stop, int(edge[text[before]].min()))
            before = before[: np.searchsorted(there, stop - at)]
            _place(text, array, before, edge)
        size = 2 * (stop - at)
        at = stop


def _induce(text: np.ndarray, larger: np.ndarray, lms: np.ndarray) -> np.ndarray:
    """The order of all suffixes that follows from the order of the LMS suffixes."""
    counts = np.bincount(text)
    ends = np.cumsum(counts)
    array = np.full(len(text), -1, np.int64)
    # From its end, a bucket fills downwards: upwards in the array turned round.
    turned = array[::-1]
    _place(text, turned, lms[::-1], len(text) - ends)
    edge = ends - counts
    # The last suffix comes before all others with its letter; it is L.
    _place(text, array, np.array([len(text) - 1]), edge)
    _sweep(text, array, larger, edge)
    array[~larger[array]] = -1  # a free place reads the last suffix and stays free
    _sweep(text, turned, ~larger, len(text) - ends)
    return array


def suffix_array(text: np.ndarray) -> np.ndarray:
    """The starts of the suffixes of ``text`` (bytes or other integers from 0) in ascending order."""
    n = len(text)
    if n < 2:
        return np.arange(n)
    rises = np.append(np.sign(np.diff(text.astype(np.int64))), -1)
    # A suffix among equal letters is of the type of the next different one.
    differs = np.flatnonzero(rises)
    larger = np.repeat(rises[differs] < 0, np.diff(np.append(-1, differs)))
    lms = np.flatnonzero(~larger[1:] & larger[:-1]) + 1
    if len(lms) > 1:
        number = np.full(n, -1, np.int64)
        number[lms] = np.arange(len(lms))
        ordered = number[_induce(text, larger, lms)]
        ordered = ordered[ordered >= 0]  # the LMS substrings in order, by their number
        rank = np.empty(len(lms), np.int64)
        rank[ordered] = np.cumsum(np.append(0, _differ(text, lms, ordered)))
        lms = lms[ordered if rank[ordered[-1]] + 1 == len(lms) else suffix_array(rank)]
    return _induce(text, larger, lms)


def _differ(text: np.ndarray, lms: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    """Whether each LMS substring (to the next LMS suffix's first letter) differs from the one before in order."""
    lengths = np.append(np.diff(lms) + 1, 0)  # the last ends with the text and is like no other
    a, b = ordered[:-1], ordered[1:]
    different = lengths[a] != lengths[b]
    same = np.flatnonzero(~different)
    step = 0
    while len(same):
        still = text[lms[a[same]] + step] == text[lms[b[same]] + step]
        different[same[~still]] = True
        step += 1
        same = same[still]
        same = same[lengths[a[same]] > step]
    return different


def common_prefixes(text: np.ndarray, array: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For each place of ``text`` (bytes), how many bytes its suffix shares with the one before it in ``array``.

    ``array`` may leave suffixes out; their places get 0. Suffixes end where
    their part of the text does; part ``i`` is ``offsets[i]:offsets[i + 1]``.
    """
    shared = np.zeros(len(text), np.int64)
    if len(array) < 2:
        return shared
    before = np.full(len(text), -1, np.int64)
    before[array[1:]] = array[:-1]
    a = np.flatnonzero(before >= 0)
    b = before[a]
    ends = np.repeat(offsets[1:], np.diff(offsets))
    # Where both suffixes start one byte after the last two, which agreed on
    # that byte, they share one byte less; only the others are compared.
    follows = (np.diff(a) == 1) & (np.diff(b) == 1) & (text[a[:-1]] == text[b[:-1]])
    follows &= (ends[a[1:]] == ends[a[:-1]]) & (ends[b[1:]] == ends[b[:-1]])
    head = np.flatnonzero(np.append(True, ~follows))
    x, y = a[head], b[head]
    most = np.minimum(ends[x] - x, ends[y] - y)
    length = np.zeros(len(head), np.int64)
    eights = np.ndarray(len(text) + 1, "<u8", np.append(text, np.zeros(8, np.uint8)), strides=(1,))
    left = np.arange(len(head))
    while len(left):
        unlike = eights[x[left] + length[left]] ^ eights[y[left] + length[left]]
        ended = unlike != 0
        lowest = unlike[ended] & (~unlike[ended] + np.uint64(1))
        length[left[ended]] += np.log2(lowest.astype(np.float64)).astype(np.int64) // 8
        left = left[~ended]
        length[left] += 8
        left = left[length[left] < most[left]]
    length = np.minimum(length, most)
    group = np.repeat(np.arange(len(head)), np.diff(np.append(head, len(a))))
    shared[a] = length[group] - (a - x[group])
    return shared
