"""Exact similarity join of sets in the Jaccard metric space, by pivots.

A few sets of a region serve as pivots. Every set belongs to the region of its
nearest pivot, and by the triangle inequality a set it is linked with is at
most twice the link distance further from that pivot than from its own. So each
region takes in the sets of that window too and is joined by itself,
recursively, until it is small or stops shrinking. Sets already known to be
connected are not compared again, which keeps groups of near copies cheap.
"""

from __future__ import annotations

import numpy as np

PIVOTS = 8
SMALL = 48               # sets compared directly
PAIRS_PER_SET = 2_000    # with more candidate pairs a set, whole passes over the region cost less


class Region:
    """Sets of one group, with the component label of each."""

    def __init__(self, sets: list[np.ndarray], percent: int, labels: np.ndarray | None = None):
        self.percent, self.radius = percent, 1 - percent / 100
        self.sizes = np.array([len(own) for own in sets])
        self.starts = np.cumsum(self.sizes) - self.sizes
        _, self.items = np.unique(np.concatenate(sets), return_inverse=True)
        self.labels = np.arange(len(sets)) if labels is None else labels.copy()
        self._compared = np.zeros(len(sets), bool)
        self._marked = np.zeros(int(self.items.max()) + 1, bool)

    def _places(self, members: np.ndarray) -> np.ndarray:
        sizes = self.sizes[members]
        return np.arange(sizes.sum()) + np.repeat(self.starts[members] - (np.cumsum(sizes) - sizes), sizes)

    def _compare(self, one: int, others: np.ndarray, items: np.ndarray | None = None, owner: np.ndarray | None = None) -> np.ndarray:
        """Distances from one set to others; those close enough are joined with it."""
        if items is None:
            items, owner = self.items[self._places(others)], np.repeat(np.arange(len(others)), self.sizes[others])
        own = self.items[self.starts[one]:self.starts[one] + self.sizes[one]]
        self._marked[own] = True
        shared = np.bincount(owner, self._marked[items], len(others)).astype(np.int64)
        self._marked[own] = False
        union = self.sizes[one] + self.sizes[others] - shared
        close = np.unique(self.labels[others[100 * shared >= self.percent * union]])
        if len(close):
            joined = np.append(close, self.labels[one])
            self.labels[np.isin(self.labels, joined)] = joined.min()
        return 1 - shared / union

    def join(self, members: np.ndarray) -> None:
        """Join every linked pair of ``members``."""
        if len(members) < 2 or (self.labels[members] == self.labels[members[0]]).all():
            return
        if len(members) <= SMALL:
            return self._direct(members)
        items, owner = self.items[self._places(members)], np.repeat(np.arange(len(members)), self.sizes[members])
        pivots = members[np.linspace(0, len(members) - 1, PIVOTS).astype(int)]
        far = np.array([self._compare(pivot, members, items, owner) for pivot in pivots])
        nearest = far.min(axis=0)
        home = far.argmin(axis=0)
        for number in range(PIVOTS):
            if not (home == number).any():
                continue
            region = members[far[number] <= nearest + 2 * self.radius + 1e-9]
            if len(region) > 0.7 * len(members):
                return self._direct(members)
            self.join(region)

    def _direct(self, members: np.ndarray) -> None:
        """Compare pairs that share one of their rarest items, which linked pairs must."""
        items, sizes = self.items[self._places(members)], self.sizes[members]
        owner = np.repeat(np.arange(len(members)), sizes)
        counts = np.bincount(items)
        order = np.lexsort((items, counts[items], owner))
        items, place = items[order], np.arange(len(items)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        first = (place <= (sizes * (100 - self.percent) // 100)[owner]) & (counts[items] > 1)
        items, owner = items[first], owner[first]
        if (np.bincount(items).astype(np.float64) ** 2).sum() > PAIRS_PER_SET * len(members):
            return self._one_by_one(members)
        order = np.lexsort((owner, items))
        items, owner = items[order], owner[order]
        pairs = np.empty(0, np.int64)
        ends = np.searchsorted(items, items, side="right")
        step = 1
        while len(left := np.flatnonzero(np.arange(len(items)) + step < ends)):
            one, other = owner[left], owner[left + step]
            fits = ((self.labels[members[one]] != self.labels[members[other]])
                    & (100 * np.minimum(sizes[one], sizes[other]) >= self.percent * np.maximum(sizes[one], sizes[other])))
            pairs = np.union1d(pairs, one[fits] * len(members) + other[fits])
            step += 1
        one, other = pairs // len(members), pairs % len(members)
        for at, end in zip(*(edge := np.searchsorted(one, np.unique(one), side=side) for side in ("left", "right"))):
            partners = members[other[at:end]]
            partners = partners[self.labels[partners] != self.labels[members[one[at]]]]
            if len(partners):
                self._compare(members[one[at]], partners)

    def _one_by_one(self, members: np.ndarray) -> None:
        """Compare each set outside the largest component with all others, for sets that share most items."""
        items, owner = self.items[self._places(members)], np.repeat(np.arange(len(members)), self.sizes[members])
        common = np.bincount(items)[items] > 1
        items, owner = items[common], owner[common]
        while True:
            labels, counts = np.unique(self.labels[members], return_counts=True)
            apart = members[self.labels[members] != labels[counts.argmax()]]
            apart = apart[~self._compared[apart]][:SMALL]
            if not len(apart):
                break
            for one in apart:
                self._compare(one, members, items, owner)
            self._compared[apart] = True
        self._compared[members] = False


def link_sets(sets: list[np.ndarray], percent: int, known: np.ndarray | None = None) -> np.ndarray:
    """For each set, the number of the first set it is connected with by links of ``percent`` similarity or more.

    Sets with the same value in ``known`` are connected from the start.
    """
    if known is not None:
        _, first, place = np.unique(known, return_index=True, return_inverse=True)
        known = first[place]
    region = Region(sets, percent, known)
    region.join(np.arange(len(sets)))
    return region.labels
