"""Suffix arrays by induced sorting, with array operations in place of the scan's single steps.

The scan of induced sorting visits one first byte after another. All suffixes it finds under one byte are taken at
once, and those that fall under the same byte again form the next wave.
"""

from __future__ import annotations

import numpy as np

from shiftcast.llm.textbytes import span_hashes, window_hashes


def smaller_than_next(text: np.ndarray) -> np.ndarray:
    """Which suffixes are smaller than the one that starts a place later; the last counts as one."""
    differs = np.flatnonzero(np.r_[text[1:] != text[:-1], True])
    rises = np.r_[text[1:] > text[:-1], True][differs]
    return np.repeat(rises, np.diff(np.r_[-1, differs]))


def _waves(text: np.ndarray, wanted: np.ndarray, seeds: list[np.ndarray], letters: range) -> list[list[np.ndarray]]:
    """Find the suffixes one place before known ones, letter by letter, in the order of the scan."""
    found: list[list[np.ndarray]] = [[] for _ in seeds]

    def before(wave: np.ndarray, letter: int) -> np.ndarray:
        at = wave[wave > 0] - 1
        at = at[wanted[at]]
        first = text[at]
        order = np.argsort(first, kind="stable")
        at, first = at[order], first[order]
        cuts = np.r_[0, np.flatnonzero(first[1:] != first[:-1]) + 1, len(first)]
        same = at[:0]
        for lo, hi in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
            if hi > lo:
                found[first[lo]].append(at[lo:hi])
                if first[lo] == letter:
                    same = at[lo:hi]
        return same

    for letter in letters:
        wave = np.concatenate(found[letter]) if found[letter] else seeds[letter][:0]
        while len(wave):
            wave = before(wave, letter)
        before(seeds[letter], letter)
    return found


def induce(text: np.ndarray, small: np.ndarray, sorted_seeds: np.ndarray) -> np.ndarray:
    """All suffixes in order, given the order of those that are smaller than both neighbours (the seeds)."""
    letters = int(text.max()) + 1
    none = sorted_seeds[:0]
    cuts = np.searchsorted(text[sorted_seeds], np.arange(letters + 1))
    seeds = [sorted_seeds[cuts[c]:cuts[c + 1]] for c in range(letters)]
    large = [np.concatenate(x) if x else none for x in _waves(text, ~small, seeds, range(letters))]
    falling = _waves(text, small, [x[::-1] for x in large], range(letters - 1, -1, -1))
    parts = []
    for c in range(letters):
        parts.append(large[c])
        parts += [x[::-1] for x in reversed(falling[c])]
    order = np.concatenate(parts)
    return np.r_[len(text) - 1, order]


def suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Order the suffixes of some bytes (uint8) by at least their first ``depth`` bytes; a prefix comes first."""
    n = len(data)
    text = np.zeros(n + 1, np.uint16)  # ends with a letter smaller than any byte
    text[:n] = data
    text[:n] += 1
    small = smaller_than_next(text)
    seeds = np.flatnonzero(small & ~np.r_[True, small[:-1]]) if n else np.zeros(1, np.int64)
    # In any order within a letter, the seeds induce the order of the substrings between them.
    is_seed = np.zeros(n + 1, bool)
    is_seed[seeds] = True
    by_substring = induce(text, small, seeds[np.argsort(text[seeds], kind="stable")])
    by_substring = by_substring[is_seed[by_substring]]
    number = np.empty(n + 1, np.int64)
    number[seeds] = np.arange(len(seeds))
    at = number[by_substring]
    content = span_hashes(data, seeds, np.minimum(np.r_[seeds[1:] + 1, n], n))[at]
    to_end = at >= len(seeds) - 2
    names = np.empty(len(seeds), np.int64)
    names[at] = np.cumsum(np.r_[0, (content[1:] != content[:-1]) | to_end[1:] | to_end[:-1]])
    # Each level sorts pairs of the level before, until all differ or the pairs are deep enough.
    reach = 1
    while names.max() + 1 < len(names) and reach < depth:
        follow = np.zeros_like(names)
        follow[:len(names) - reach] = names[reach:] + 1
        _, names = np.unique(names * (len(names) + 1) + follow, return_inverse=True)
        reach *= 2
    return induce(text, small, seeds[np.argsort(names, kind="stable")])[1:]


def permuted_common_prefixes(data: np.ndarray, order: np.ndarray, most: int) -> np.ndarray:
    """For each suffix, by its start, whether it shares its first ``most`` bytes with the one before it in ``order``."""
    starts = np.arange(max(len(data) - most + 1, 0))
    windows = window_hashes(data, most)
    previous = np.full(len(data), len(data), np.int64)
    previous[order[1:]] = order[:-1]
    out = np.zeros(len(data), bool)
    both = starts[previous[:len(starts)] < len(starts)]
    out[both] = windows[both] == windows[previous[both]]
    return out
