"""How far two places of a text read alike, from the sorted suffixes of a difference cover alone.

The sampled places repeat every ``PERIOD`` letters, and any two places reach sampled ones after the same number of
steps, less than ``PERIOD``. So a query compares a few letters, and a sparse table over the sorted samples' common
prefixes gives the rest.
"""

from __future__ import annotations

import numpy as np

PERIOD = 31
_COVER = np.array([1, 5, 11, 24, 25, 27])  # every remainder modulo 31 is a difference of two of these

_PLACE = np.full(PERIOD, -1)
_PLACE[_COVER] = np.arange(len(_COVER))
_shift = np.arange(PERIOD)
_both = (_PLACE[(_shift[:, None, None] + _shift) % PERIOD] >= 0) & (_PLACE[(_shift[None, :, None] + _shift) % PERIOD] >= 0)
_STEPS = _both.argmax(axis=2)  # steps that take places with these remainders to sampled ones


class CommonPrefixes:
    """Answers for texts laid end to end in ``letters`` (whole numbers from 0), each with a last letter that it has once.

    ``owner`` numbers the texts from 0, per letter. Queries take two different places of one text.
    """

    def __init__(self, letters: np.ndarray, owner: np.ndarray):
        self.letters = np.r_[letters, np.full(2 * PERIOD, -1)]
        rounds = np.arange(0, len(letters), PERIOD)
        at = (rounds[:, None] + _COVER).ravel()
        self.at = at[at < len(letters)]
        self._sort(owner[self.at])
        self._common(owner[self.at])

    def _sample(self, places: np.ndarray) -> np.ndarray:
        return places // PERIOD * len(_COVER) + _PLACE[places % PERIOD]

    def _sort(self, owner: np.ndarray) -> None:
        """Rank the sampled suffixes of each text: by single letters first, then by ranks of later samples.

        Only suffixes that are still tied are sorted again. ``levels`` keeps the ranks by the first PERIOD letters, twice
        as many and so on, in which equal ranks mean equal letters.
        """
        n = len(self.at)
        rank = np.zeros(n, np.int64)
        order = np.arange(n)
        tied = np.arange(n)  # positions in the order

        def refine(key: np.ndarray) -> None:
            """Sort the tied suffixes by ``key`` (from -1) within their groups, and keep those that are tied still."""
            nonlocal tied
            mine = order[tied]
            both = rank[mine] * (int(key.max(initial=0)) + 2) + key + 1
            by = np.argsort(both, kind="stable")
            both, mine = both[by], mine[by]
            order[tied] = mine
            new = np.r_[True, both[1:] != both[:-1]]
            rank[mine] = tied[np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))]
            tied = tied[~(new & np.r_[new[1:], True])]

        if n:
            refine(owner[order])
        for step in range(PERIOD):
            if len(tied):
                refine(self.letters[self.at[order[tied]] + step])
        self.levels, length = [], PERIOD
        while len(tied):
            self.levels.append((length, rank.copy()))
            refine(rank[self._sample(self.at[order[tied]] + length)])
            length *= 2
        self.rank, self.order = rank, order

    def _common(self, owner: np.ndarray) -> None:
        """Common prefixes of neighbours in the order, and their minima over stretches of 1, 2, 4 and more."""
        same = np.flatnonzero(owner[self.order[1:]] == owner[self.order[:-1]])
        a, b = self.at[self.order[same]], self.at[self.order[same + 1]]
        common = np.zeros(len(same), np.int64)
        for length, rank in reversed(self.levels):
            equal = np.flatnonzero(rank[self._sample(a + common)] == rank[self._sample(b + common)])
            common[equal] += length
        common += self._compare(a + common, b + common, np.full(len(same), PERIOD))
        least = np.zeros(max(len(self.order) - 1, 0), np.int32)
        least[same] = common
        self.least = [least]
        while 1 << len(self.least) < len(self.order):
            half, last = 1 << len(self.least) - 1, self.least[-1]
            self.least.append(np.minimum(last[:-half], last[half:]))

    def _compare(self, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Count equal letters from ``a`` and ``b`` on, at most ``most``."""
        count = np.zeros(len(a), np.int64)
        open_ = np.flatnonzero(most > 0)
        while len(open_):
            open_ = open_[self.letters[a[open_] + count[open_]] == self.letters[b[open_] + count[open_]]]
            count[open_] += 1
            open_ = open_[count[open_] < most[open_]]
        return count

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        steps = _STEPS[a % PERIOD, b % PERIOD]
        common = self._compare(a, b, steps)
        far = np.flatnonzero(common == steps)
        x, y = self.rank[self._sample(a[far] + steps[far])], self.rank[self._sample(b[far] + steps[far])]
        lo, hi = np.minimum(x, y), np.maximum(x, y)
        level = np.frexp((hi - lo).astype(np.float64))[1] - 1
        for k in np.unique(level).tolist():
            of = np.flatnonzero(level == k)
            common[far[of]] += np.minimum(self.least[k][lo[of]], self.least[k][hi[of] - (1 << k)])
        return common
