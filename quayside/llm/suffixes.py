"""Suffix arrays by induced sorting, and common prefixes of neighbours, on NumPy arrays.

Suffixes are smaller (S) or larger (L) than their successor. The leftmost S suffix after an L one
starts an LMS substring. Sorting these substrings, and from their names recursively ever longer
runs of them, gives the order of the LMS suffixes; it induces that of all others in one sweep
up for the L and one down for the S suffixes. A sweep handles a whole bucket of equal first bytes
at a time. Runs are told apart up to 64 substrings, which are more than 128 bytes; the order of
suffixes that agree on so many is left as it comes.
"""

from __future__ import annotations

import numpy as np

from quayside.llm.words import prefix_hashes, span_hashes

NAMED_RUN = 64


def is_smaller(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than the next one; the last is larger than the empty one."""
    n = len(text)
    rises = np.r_[text[:-1] < text[1:], False]
    differs = np.r_[text[:-1] != text[1:], True]
    decides = np.minimum.accumulate(np.where(differs, np.arange(n), n)[::-1])[::-1]
    return rises[decides]


def _sweep(text: np.ndarray, wanted: np.ndarray, seeds: np.ndarray, up: bool) -> np.ndarray:
    """One induction sweep. Walking over the buckets of ``seeds`` (sorted suffixes) and of what it
    has placed, it puts the predecessor of each suffix, if ``wanted``, next into its bucket."""
    step = 1 if up else -1
    seeds = seeds[::step]
    placed: list[list[np.ndarray]] = [[] for _ in range(256)]
    by_byte = np.bincount(text[seeds], minlength=256)
    bounds = np.r_[0, np.cumsum(by_byte[::step])]

    def induce(suffixes: np.ndarray) -> None:
        before = suffixes[suffixes > 0] - 1
        before = before[wanted[before]]
        first = text[before]
        order = np.argsort(first, kind="stable")
        before, first = before[order], first[order]
        cuts = np.flatnonzero(np.r_[True, first[1:] != first[:-1]][: len(first)])
        for a, b in zip(cuts, np.r_[cuts[1:], len(first)]):
            placed[first[a]].append(before[a:b])

    if up:
        induce(np.array([len(text)]))
    for k, byte in enumerate(range(256)[::step]):
        done = 0
        while done < len(placed[byte]):
            ready, done = placed[byte][done:], len(placed[byte])
            induce(np.concatenate(ready))
        if bounds[k + 1] > bounds[k]:
            induce(seeds[bounds[k] : bounds[k + 1]])
    found = [part for bucket in placed[::step] for part in bucket]
    return np.concatenate(found)[::step] if found else np.zeros(0, np.int64)


def _merge(text: np.ndarray, larger: np.ndarray, smaller: np.ndarray) -> np.ndarray:
    """Within a bucket of equal first bytes, L suffixes come before S suffixes."""
    both = np.concatenate([larger, smaller])
    return both[np.argsort(text[both], kind="stable")]


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Starts of the suffixes of ``text`` (bytes) in order, decided by at least 128 bytes."""
    n = len(text)
    smaller = is_smaller(text)
    lms = np.flatnonzero(smaller & np.r_[False, ~smaller[:-1]])
    if len(lms):
        starts = lms[np.argsort(text[lms], kind="stable")]
        larger = _sweep(text, ~smaller, starts, up=True)
        sorted_all = _sweep(text, smaller, larger, up=False)
        is_lms = np.zeros(n, bool)
        is_lms[lms] = True
        order = sorted_all[is_lms[sorted_all]]
        # Names: equal LMS substrings, the next one's first byte included, share a number.
        ends = np.minimum(np.r_[lms[1:], n - 1] + 1, n)
        number = np.empty(n, np.int64)
        number[lms] = np.arange(len(lms))
        hashes = span_hashes(prefix_hashes(text), lms, ends)[number[order]]
        name = np.empty(len(lms), np.int64)
        name[number[order]] = np.cumsum(np.r_[1, hashes[1:] != hashes[:-1]])
        run = 1
        while run < NAMED_RUN and name.max() < len(lms):
            pair = name << 32 | np.r_[name[run:], np.zeros(min(run, len(name)), np.int64)][: len(name)]
            by_pair = np.argsort(pair, kind="stable")
            name[by_pair] = np.cumsum(np.r_[1, pair[by_pair][1:] != pair[by_pair][:-1]])
            run *= 2
        lms = lms[np.argsort(name, kind="stable")]
    larger = _sweep(text, ~smaller, lms, up=True)
    return _merge(text, larger, _sweep(text, smaller, larger, up=False))


def permuted_prefixes(text: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """For each suffix, by place in the text, the length it shares with the one before it in
    order. Only where the bytes before the two differ is it measured; elsewhere it is one less
    than at the place before."""
    n = len(text)
    before = np.full(n, -1)
    before[suffixes[1:]] = suffixes[:-1]
    at = np.arange(n)
    fresh = (before <= 0) | (at == 0)
    fresh |= text[np.maximum(at - 1, 0)] != text[np.maximum(before - 1, 0)]
    fresh[1:] |= before[1:] != before[:-1] + 1
    a = np.flatnonzero(fresh & (before >= 0))
    b = before[a]
    sums = prefix_hashes(text)
    common = np.zeros(len(a), np.int64)

    def extend(which: np.ndarray, step: int) -> np.ndarray:
        """Lengthens the common part of those that agree on ``step`` more bytes; returns them."""
        x, y, more = a[which], b[which], common[which] + step
        fits = np.maximum(x, y) + more <= n
        which, x, y, more = which[fits], x[fits], y[fits], more[fits]
        which = which[span_hashes(sums, x, x + more) == span_hashes(sums, y, y + more)]
        common[which] += step
        return which

    going, step, levels = np.arange(len(a)), 8, []
    while len(going):
        levels.append((step, going))
        going, step = extend(going, step), 2 * step
    for step, going in [*levels[::-1], (4, np.arange(len(a))), (2, np.arange(len(a))), (1, np.arange(len(a)))]:
        extend(going, step)
    lengths = np.zeros(n, np.int64)
    lengths[a] = common
    last = np.maximum.accumulate(np.where(fresh, at, 0))
    return np.maximum(lengths[last] - (at - last), 0)
