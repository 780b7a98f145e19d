"""How far two places of a sequence agree, after sorting only a sample of its suffixes.

A difference cover is a set of remainders such that any two positions reach sampled
positions after the same few steps. So a comparison looks at less than ``MODULUS`` values
directly and answers the rest from the sorted sample: the common beginning of two of its
suffixes is the least one between neighbours from one to the other, which a sparse table
gives at once. All queries are answered for whole arrays of positions.
"""

from __future__ import annotations

import numpy as np

MODULUS = 13
COVER = np.array([0, 1, 3, 9])

_PLACE = np.full(MODULUS, -1)
_PLACE[COVER] = np.arange(len(COVER))
#: Steps after which positions with given remainders are both sampled.
_STEPS = np.array([[next(s for s in range(MODULUS) if _PLACE[(a + s) % MODULUS] >= 0 and _PLACE[(b + s) % MODULUS] >= 0)
                    for b in range(MODULUS)] for a in range(MODULUS)])


def _refine(ranks: np.ndarray, tied: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Order suffixes of equal rank by ``key``, in place, and return those that are still tied."""
    order = np.lexsort((key, ranks[tied]))
    tied, key = tied[order], key[order]
    old, at = ranks[tied], np.arange(len(tied))
    first_of_old = np.append(True, old[1:] != old[:-1])[:len(at)]
    first_of_new = first_of_old | np.append(True, key[1:] != key[:-1])[:len(at)]
    ranks[tied] = old + np.maximum.accumulate(np.where(first_of_new, at, 0)) - np.maximum.accumulate(np.where(first_of_old, at, 0))
    return tied[~(first_of_new & np.append(first_of_new[1:], True))]


class Extensions:
    """Common beginnings of the suffixes of ``values``, whole numbers of 0 or more; the last one must be unique."""

    def __init__(self, values: np.ndarray):
        n = len(values)
        self.values = np.append(values, np.zeros(2 * MODULUS, values.dtype)).astype(np.int64)
        positions = (np.arange(0, n, MODULUS)[:, None] + COVER).ravel()
        positions = positions[positions < n]
        ranks, tied = np.zeros(len(positions), np.int64), np.arange(len(positions))
        bits = max(1, int(self.values.max()).bit_length())
        begin = 0
        while begin < MODULUS:  # as many values as fit into one key at a time
            end = min(MODULUS, begin + max(1, 63 // bits))
            key = np.zeros(len(tied), np.int64)
            for k in range(begin, end):
                key = (key << bits) | self.values[positions[tied] + k]
            tied = _refine(ranks, tied, key)
            begin = end
        levels, shift = [ranks.copy()], len(COVER)  # equal ranks: the first MODULUS * 2**level values are equal
        while len(tied):
            tied = _refine(ranks, tied, ranks[tied + shift])
            levels.append(ranks.copy())
            shift *= 2
        self.ranks = ranks
        self._build(positions, levels)

    def _build(self, positions: np.ndarray, levels: list[np.ndarray]) -> None:
        order = np.empty(len(self.ranks), np.int64)
        order[self.ranks] = np.arange(len(order))
        a, b = order[:-1].copy(), order[1:].copy()
        for k in range(len(levels) - 2, -1, -1):
            equal = levels[k][a] == levels[k][b]
            a[equal] += len(COVER) << k
            b[equal] += len(COVER) << k
        i, j = positions[a], positions[b]
        common, open_ = i - positions[order[:-1]], np.ones(len(i), dtype=bool)
        for k in range(MODULUS):
            open_ &= self.values[i + k] == self.values[j + k]
            common += open_
        least = [common]
        while 2 << (len(least) - 1) <= len(common):
            half, last = 1 << (len(least) - 1), least[-1]
            least.append(np.append(np.minimum(last[:-half], last[half:]), last[-half:]))
        #: Row k has the least common beginning of 2**k neighbours from each rank on.
        self._least = np.stack(least)

    def common(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """How many values from ``i`` on equal those from ``j`` on, for different positions."""
        steps = _STEPS[i % MODULUS, j % MODULUS]
        found, open_ = np.zeros(len(i), np.int64), np.ones(len(i), dtype=bool)
        for k in range(MODULUS - 1):
            direct = open_ & (k < steps)
            equal = self.values[i + k] == self.values[j + k]
            found += direct & equal
            open_ &= ~direct | equal
        at = np.flatnonzero(open_)
        ranks = [self.ranks[x // MODULUS * len(COVER) + _PLACE[x % MODULUS]] for x in (i[at] + steps[at], j[at] + steps[at])]
        low, high = np.minimum(*ranks), np.maximum(*ranks)
        level = np.frexp(high - low)[1] - 1
        found[at] += np.minimum(self._least[level, low], self._least[level, high - (1 << level)])
        return found
