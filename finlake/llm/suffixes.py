"""Find repeated fixed-length strings by sorting suffixes, shallow first and then deep.

The suffixes are split by their first words, eight bytes at a time, down to a
shallow depth. What still stands together shares a long prefix, so it is sorted
as a blind trie: compare every suffix of a group with the group's first one,
jump to the first word in which any differs, and branch on that word alone.
All groups take each step together.
"""

from __future__ import annotations

import numpy as np

LENGTH = 100
SHALLOW = 2                                             # words
_OFFSETS = np.append(np.arange(0, LENGTH - 8, 8), LENGTH - 8)   # the last word overlaps the one before


def _split(members: np.ndarray, groups: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Divide groups by a word of each member; members left alone are dropped."""
    order = np.lexsort((words, groups))
    members, groups, words = members[order], groups[order], words[order]
    fresh = np.ones(len(members), bool)
    fresh[1:] = (groups[1:] != groups[:-1]) | (words[1:] != words[:-1])
    groups = np.cumsum(fresh) - 1
    together = np.bincount(groups, minlength=1)[groups] > 1
    return members[together], groups[together]


def repeated_suffixes(buffer: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Which of ``starts`` begin ``LENGTH`` bytes that an earlier entry of ``starts`` begins too."""
    repeated = np.zeros(len(starts), bool)
    if len(starts) < 2:
        return repeated
    word_at = np.ndarray((len(buffer) - 7,), ">u8", buffer, strides=(1,))
    members, groups = np.arange(len(starts)), np.zeros(len(starts), np.int64)
    for depth in range(SHALLOW):
        members, groups = _split(members, groups, word_at[starts[members] + _OFFSETS[depth]].astype(np.uint64))
    while len(members):
        heads = np.flatnonzero(np.diff(groups, prepend=-1))
        sizes = np.diff(np.append(heads, len(members)))
        leaders = np.repeat(starts[members[heads]], sizes)
        differs = np.full(len(members), len(_OFFSETS))
        open_to = np.arange(len(members))
        for depth in range(SHALLOW, len(_OFFSETS)):
            same = word_at[starts[members[open_to]] + _OFFSETS[depth]] == word_at[leaders[open_to] + _OFFSETS[depth]]
            differs[open_to[~same]] = depth
            open_to = open_to[same]
        branch = np.repeat(np.minimum.reduceat(differs, heads), sizes)
        equal = branch == len(_OFFSETS)
        first = np.repeat(np.minimum.reduceat(members, heads), sizes)
        repeated[members[equal & (members != first)]] = True
        members, groups, branch = members[~equal], groups[~equal], branch[~equal]
        members, groups = _split(members, groups, word_at[starts[members] + _OFFSETS[branch]].astype(np.uint64))
    return repeated
